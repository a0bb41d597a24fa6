"""Incremental feature refresh: keep the hourly feature table equal to the batch
result while readings arrive late, revised or repeated.

State lives in tables, not in a stream operator (a watermark would drop the
late revisions the batch result accepts):

* ``readings`` - de-duplicated readings, one per (station, timestamp) with the
  highest ``ingest_seq``, partitioned by local date;
* ``features`` - the hourly feature rows, partitioned by local date.

Per micro-batch: keep the batch rows that are new or newer than the state
(a replayed batch therefore changes nothing), upsert them into ``readings``,
and recompute the features of each changed row and the 72 after it.  Lags and
frames count rows and reach back 72 at most, so all others stay as they are,
also after a revision of an old reading.  Old feature rows are replaced or,
when a revision makes them incomplete, removed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aircast.operators import features as ft
from aircast.operators import readings as rd
from aircast.session import checkpoint_root
from aircast.sources import store

KEYS = ["station_id", "timestamp"]
# Rows of history a recomputed row can look back on (the longest lag), and the
# days of state read by default to find them.
CONTEXT_ROWS = 72
CONTEXT_DAYS = 7
# Rows read around a change.  More than needed, as a clock set back over midnight
# puts a few readings on the date before.
SPARE_ROWS = 2 * CONTEXT_ROWS
STATE_COLUMNS = ["station_id", "timestamp", "ingest_seq", "aqi", "us_aqi", "co", "no", "no2", "o3", "so2",
                 "pm2_5", "pm10", "nh3", "source", "timezone", "reference_aqi", "date"]


def apply_batch(spark: SparkSession, batch: DataFrame, stations: DataFrame, out: str) -> None:
    """Fold one batch of raw readings into the state and feature tables under ``out``."""
    readings_path, features_path = f"{out}/readings", f"{out}/features"
    incoming = rd.clean_readings(batch.drop("received_at"), stations)
    incoming = incoming.withColumn("date", F.to_date(F.from_utc_timestamp("timestamp", F.col("timezone"))))
    incoming = incoming.select(*STATE_COLUMNS)
    if store.exists(spark, readings_path):
        first, last = incoming.agg(F.min("date"), F.max("date")).first()
        state = spark.read.parquet(readings_path).where(F.col("date").between(F.lit(first), F.lit(last))).select(
            *KEYS, F.col("ingest_seq").alias("_seq"))
        changed = incoming.join(state, KEYS, "left").where(
            F.col("_seq").isNull() | (F.col("ingest_seq") > F.col("_seq"))).drop("_seq")
    else:
        changed = incoming
    # ``changed`` is defined against the current state, which the next step
    # overwrites; a reliable checkpoint (in the shared checkpoint folder) fixes
    # its rows first, so no later recomputation can see the new state.
    checkpoint_root(spark)
    changed = changed.checkpoint(eager=True)
    if changed.isEmpty():
        return
    store.upsert(spark, changed, readings_path)

    days = days_to_read(day_counts(spark, readings_path, changed)).checkpoint(eager=True)
    # At most the calendar's dates; as literals they prune the partitions of both tables.
    dates = F.col("date").isin([row.date for row in days.select("date").distinct().collect()])
    series = spark.read.parquet(readings_path).where(dates).join(days, ["station_id", "date"])
    marked = series.join(changed.select(*KEYS, F.lit(True).alias("_changed")), KEYS, "left")
    reach = ft.series_window().rowsBetween(-CONTEXT_ROWS, 0)
    full = ft.add_hourly_features(marked.drop("date")).withColumn("_moved", F.max("_changed").over(reach))
    moved = full.where("_moved").select(*ft.STORE_COLUMNS, "date").checkpoint(eager=True)
    fresh = moved.dropna("any", subset=ft.STORE_COLUMNS)
    replace = None
    if store.exists(spark, features_path):
        replace = store.read(spark, features_path).where(dates).select(*KEYS, "date").join(moved.select(*KEYS), KEYS, "left_semi")
    store.upsert(spark, fresh, features_path, replace=replace)


def day_counts(spark: SparkSession, readings_path: str, changed: DataFrame) -> DataFrame:
    """Rows (``n``) per affected station and local date of the state, and whether any of them ``changed``.

    Starts ``CONTEXT_DAYS`` before the earliest changed date.  Older dates are
    counted only for stations with fewer rows than a day's features may look
    back on between there and their first change (a sparse series).
    """
    state = spark.read.parquet(readings_path).select("station_id", "date")
    touched = changed.groupBy("station_id", "date").agg(F.lit(True).alias("changed"))
    starts = touched.groupBy("station_id").agg(F.min("date").alias("first"))
    begin = F.lit(changed.agg(F.min("date")).first()[0] - dt.timedelta(CONTEXT_DAYS))

    def count(rows: DataFrame) -> DataFrame:
        return rows.groupBy("station_id", "date").agg(F.count(F.lit(1)).alias("n"))

    recent = count(state.where(F.col("date") >= begin).join(starts, "station_id", "left_semi")).checkpoint(eager=True)
    before = recent.join(starts, "station_id").groupBy("station_id").agg(
        F.sum(F.when(F.col("date") < F.col("first"), F.col("n")).otherwise(0)).alias("held"))
    sparse = before.where(F.col("held") < SPARE_ROWS).select("station_id")
    if not sparse.isEmpty():
        recent = recent.unionByName(count(state.where(F.col("date") < begin).join(sparse, "station_id", "left_semi")))
    return recent.join(touched, ["station_id", "date"], "left").withColumn("changed", F.coalesce("changed", F.lit(False)))


def days_to_read(days: DataFrame) -> DataFrame:
    """The ``(station_id, date)`` that hold rows moved by a change, or rows that those look back on.

    Days apart from each other may be read without the ones between: enough rows
    follow each change and precede each moved row.
    """
    by_date = Window.partitionBy("station_id").orderBy("date")
    past = by_date.rowsBetween(Window.unboundedPreceding, 0)
    ahead = by_date.rowsBetween(0, Window.unboundedFollowing)
    summed = days.withColumn("upto", F.sum("n").over(past)).withColumn("start", F.col("upto") - F.col("n"))
    since = F.col("start") - F.max(F.when(F.col("changed"), F.col("upto"))).over(past)
    moved = summed.withColumn("moved", F.coalesce(since < SPARE_ROWS, F.lit(False)))
    until = F.min(F.when(F.col("moved"), F.col("start"))).over(ahead) - F.col("upto")
    return moved.withColumn("until", until).where(F.col("until") < SPARE_ROWS).select("station_id", "date")


def start_refresh(spark: SparkSession, readings: DataFrame, stations: DataFrame, out: str, checkpoint: str,
                  available_now: bool = True):
    """Start the refresh query over a streaming readings DataFrame."""
    def run(batch: DataFrame, batch_id: int) -> None:
        apply_batch(spark, batch, stations, out)

    writer = readings.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 minutes")
    return writer.start()


def read_features(spark: SparkSession, out: str) -> DataFrame:
    path = f"{out}/features"
    if not store.exists(spark, path):
        return spark.createDataFrame([], ft.STORE_SCHEMA)
    return store.read(spark, path).select(*ft.STORE_COLUMNS)
