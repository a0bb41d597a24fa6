"""Streaming jobs: late, revised and repeated batches, restarts, and equality with batch results."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from aircast.operators import features as ft
from aircast.operators import readings as rd
from aircast.plans import streams
from aircast.sources import tables
from aircast.streaming import board, ingest, refresh


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def _close_rows(a, b):
    assert len(a) == len(b)
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert abs(u - v) <= 1e-9 * max(1.0, abs(u)), (x, y)
            else:
                assert u == v, (x, y)


@pytest.fixture(scope="module")
def landing(spark, odd_dir):
    """Readings split into arrival files by ingest_seq, plus a file that repeats the middle one."""
    root = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    folder = os.path.join(root, "air_readings.parquet")
    r = tables.readings(spark, odd_dir)
    bounds = r.approxQuantile("ingest_seq", [0.33, 0.66], 0.0)
    parts = [
        r.where(F.col("ingest_seq") <= bounds[0]),
        r.where((F.col("ingest_seq") > bounds[0]) & (F.col("ingest_seq") <= bounds[1])),
        r.where(F.col("ingest_seq") > bounds[1]),
    ]
    for i, p in enumerate(parts + [parts[1]]):
        p.coalesce(1).write.mode("overwrite").parquet(os.path.join(root, f"stage{i}"))
    return root, folder


def _land(spark, root, folder, indexes):
    """Move staged arrival files into the landing folder (as a stream source sees new files)."""
    os.makedirs(folder, exist_ok=True)
    for i in indexes:
        src = os.path.join(root, f"stage{i}")
        for name in os.listdir(src):
            if name.endswith(".parquet"):
                os.link(os.path.join(src, name), os.path.join(folder, f"arrival{i}-{name}"))


def test_incremental_refresh_equals_batch_after_late_batches_and_restart(spark, odd_dir, landing):
    root, folder = landing
    out = tempfile.mkdtemp(prefix="refresh-", dir="/tmp")
    stations = tables.stations(spark, odd_dir)
    _land(spark, root, folder, [2])            # newest deliveries first
    q = refresh.start_refresh(spark, tables.read_stream(spark, root, "air_readings", 1), stations, out, f"{out}/ck")
    q.awaitTermination()
    _land(spark, root, folder, [0, 1, 3])      # older and repeated deliveries arrive late, after a restart
    q = refresh.start_refresh(spark, tables.read_stream(spark, root, "air_readings", 1), stations, out, f"{out}/ck")
    q.awaitTermination()
    got = refresh.read_features(spark, out)
    clean = rd.clean_readings(tables.readings(spark, odd_dir), stations)
    want = ft.add_hourly_features(clean).dropna("any", subset=ft.STORE_COLUMNS).select(*ft.STORE_COLUMNS)
    _close_rows(_rows(got, ft.STORE_COLUMNS), _rows(want, ft.STORE_COLUMNS))


def test_replaying_a_batch_changes_nothing(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="replay-", dir="/tmp")
    stations = tables.stations(spark, odd_dir)
    batch = tables.readings(spark, odd_dir)
    refresh.apply_batch(spark, batch, stations, out)
    first = _rows(refresh.read_features(spark, out), ft.STORE_COLUMNS)
    refresh.apply_batch(spark, batch, stations, out)
    assert _rows(refresh.read_features(spark, out), ft.STORE_COLUMNS) == first


def test_refresh_removes_days_that_a_revision_empties(spark, odd_dir):
    stations = tables.stations(spark, odd_dir).where("station_id is not null").limit(1)
    station = stations.first().station_id
    # Made up for the test: six days of plain readings, then the last day revised to missing values.
    hours = spark.range(144).select(
        F.lit(station).alias("station_id"), F.col("id").alias("ingest_seq"),
        F.expr("timestamp '2026-01-01 00:00:00' + make_interval(0, 0, 0, 0, cast(id as int))").alias("timestamp"))
    schema = tables.readings(spark, odd_dir).schema
    known = {"station_id", "ingest_seq", "timestamp"}

    def readings(rows, value):
        return rows.select(*[F.col(f.name) if f.name in known else F.lit("openmeteo").alias(f.name) if f.name == "source"
                             else F.col("timestamp").alias(f.name) if f.name == "received_at"
                             else F.lit(value).cast(f.dataType).alias(f.name) for f in schema])

    first = readings(hours, 20.0)
    revised = readings(hours.where("ingest_seq >= 110").withColumn("ingest_seq", F.col("ingest_seq") + 1000), None)
    out = tempfile.mkdtemp(prefix="emptied-", dir="/tmp")
    refresh.apply_batch(spark, first, stations, out)
    before = refresh.read_features(spark, out).count()
    refresh.apply_batch(spark, revised, stations, out)
    clean = rd.clean_readings(first.unionByName(revised), stations)
    want = ft.add_hourly_features(clean).dropna("any", subset=ft.STORE_COLUMNS).select(*ft.STORE_COLUMNS)
    got = _rows(refresh.read_features(spark, out), ft.STORE_COLUMNS)
    _close_rows(got, _rows(want, ft.STORE_COLUMNS))
    assert 0 < len(got) < before - 24


def test_late_revisions_move_only_the_rows_after_them(spark, odd_dir):
    stations = tables.stations(spark, odd_dir).orderBy("station_id").limit(1)
    station = stations.first().station_id
    # Made up for the test: 60 days of readings every two hours, then one revised, one added and one recent reading.
    columns = {"aqi": 3.0, "co": 200.0, "no": 1.0, "no2": 9.0, "o3": 40.0, "so2": 5.0, "pm10": 30.0, "nh3": 2.0, "source": "openmeteo"}
    schema = "ingest_seq long, station_id long, timestamp timestamp, us_aqi double, pm2_5 double"

    def readings(rows):
        at = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
        made = spark.createDataFrame([(seq, station, at + dt.timedelta(hours=h), v, v / 2) for seq, h, v in rows], schema)
        return made.withColumns({c: F.lit(v) for c, v in columns.items()} | {"received_at": F.col("timestamp")})

    first = readings([(h, h, 50.0 + h % 37) for h in range(0, 1440, 2)])
    late = readings([(5000, 240, 400.0), (5001, 601, 300.0), (5002, 1440, 90.0)])
    out = tempfile.mkdtemp(prefix="late-", dir="/tmp")
    refresh.apply_batch(spark, first, stations, out)
    refresh.apply_batch(spark, late, stations, out)
    clean = rd.clean_readings(first.unionByName(late), stations)
    want = ft.add_hourly_features(clean).dropna("any", subset=ft.STORE_COLUMNS).select(*ft.STORE_COLUMNS)
    assert want.count() > 600
    _close_rows(_rows(refresh.read_features(spark, out), ft.STORE_COLUMNS), _rows(want, ft.STORE_COLUMNS))


def test_days_far_from_a_change_are_not_read(spark):
    start = dt.date(2026, 1, 1)
    days = spark.createDataFrame([(1, start + dt.timedelta(d), 24, d in (20, 70)) for d in range(100)],
                                 "station_id long, date date, n long, changed boolean")
    read = sorted((r.date - start).days for r in refresh.days_to_read(days).collect())
    # Six days of 24 rows hold the 144 rows kept on either side.
    assert read == [*range(14, 27), *range(64, 77)]


def test_board_keeps_newest_reading_across_restart(spark, odd_dir, landing):
    root, _ = landing
    src = tempfile.mkdtemp(prefix="board-src-", dir="/tmp")
    folder = os.path.join(src, "air_readings.parquet")
    out = tempfile.mkdtemp(prefix="board-", dir="/tmp")
    _land(spark, root, folder, [2])
    q = board.start_board(tables.read_stream(spark, src, "air_readings"), f"{out}/b", f"{out}/ck")
    q.awaitTermination()
    _land(spark, root, folder, [0])            # only older rows arrive after the restart
    q = board.start_board(tables.read_stream(spark, src, "air_readings"), f"{out}/b", f"{out}/ck")
    q.awaitTermination()
    got = board.read_board(spark, f"{out}/b")
    r = tables.readings(spark, odd_dir)
    newest = r.groupBy("station_id").agg(F.max_by(F.struct("timestamp", "ingest_seq"),
                                                  F.struct("timestamp", "ingest_seq")).alias("m"))
    want = newest.select("station_id", "m.timestamp", "m.ingest_seq")
    assert _rows(got, ["station_id", "timestamp", "ingest_seq"]) == _rows(want, ["station_id", "timestamp", "ingest_seq"])


def test_payload_ingest_counts_each_response_once_across_restart(spark, small_dir):
    src = tempfile.mkdtemp(prefix="payload-src-", dir="/tmp")
    folder = os.path.join(src, "api_responses.parquet")
    out = tempfile.mkdtemp(prefix="payload-", dir="/tmp")
    resp = tables.api_responses(spark, small_dir)
    ids = sorted(r.response_id for r in resp.select("response_id").collect())
    half = ids[len(ids) // 2]
    resp.where(F.col("response_id") < half).coalesce(1).write.parquet(folder + "-a")
    resp.where(F.col("response_id") >= half).coalesce(1).write.parquet(folder + "-b")
    os.makedirs(folder)
    for tag in ("a", "b"):
        for name in os.listdir(folder + "-" + tag):
            if name.endswith(".parquet"):
                os.link(os.path.join(folder + "-" + tag, name), os.path.join(folder, f"{tag}-{name}"))
        q = ingest.start_ingest(tables.read_stream(spark, src, "api_responses"), out, f"{out}/ck")
        q.awaitTermination()
    q = ingest.start_ingest(tables.read_stream(spark, src, "api_responses"), out, f"{out}/ck")
    q.awaitTermination()
    got = ingest.read_ingested(spark, out)
    want = ingest.primary_readings(resp)
    cols = ["response_id", "pos"]
    assert _rows(got, cols) == _rows(want, cols)
    assert got.count() == got.dropDuplicates(cols).count()


def test_stream_plans_run_on_landed_tables(spark, small_dir):
    out = tempfile.mkdtemp(prefix="plans-", dir="/tmp")
    assert streams.current_observation_stream(spark, small_dir, f"{out}/a").count() > 0
    assert streams.payload_stream_ingest(spark, small_dir, f"{out}/b").count() > 0
