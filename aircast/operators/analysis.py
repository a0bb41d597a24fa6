"""Exploratory analysis per station over raw (not de-duplicated) readings.

Every statistic is a grouped aggregate by ``station_id`` (partial aggregation
runs before the shuffle, so a station with many rows costs one small buffer
per map task) followed by work on a handful of rows per station.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aircast import config
from aircast.functions import aqi as aqi_fn
from aircast.functions import stats
from aircast.functions import timefmt

VARIABLES = ["aqi_display"] + config.POLLUTANTS
WEEKDAY_NAMES = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]

def with_display(readings: DataFrame) -> DataFrame:
    return readings.withColumn("aqi_display", F.coalesce(F.col("us_aqi"), F.col("aqi")))


def category_mix(readings: DataFrame) -> DataFrame:
    """Percent of each station's valued rows in each of the six bands (0 for unseen bands)."""
    v = with_display(readings).where(F.col("aqi_display").isNotNull())
    v = v.select("station_id", aqi_fn.category_order(aqi_fn.aqi_category("aqi_display")).alias("band"))
    counts = v.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(F.col("band") == i).alias(f"_b{i}") for i in range(1, len(config.AQI_CATEGORIES) + 1)],
    )
    bands = F.array(*[
        F.struct(F.lit(i).alias("band_order"), F.lit(name).alias("category"), F.col(f"_b{i}").alias("k"))
        for i, (_, _, name) in enumerate(config.AQI_CATEGORIES, start=1)
    ])
    long = counts.select("station_id", "_n", F.inline(bands))
    return long.select(
        "station_id", F.col("band_order").cast("int"), "category",
        (F.col("k") * 100.0 / F.col("_n")).alias("percent"),
    )


def _pairs():
    for i, x in enumerate(VARIABLES):
        for y in VARIABLES[i:]:
            yield x, y


def correlation_matrix(readings: DataFrame) -> DataFrame:
    """All 81 ordered pairs of AQI and the eight pollutants per station (Pearson r).

    One pass over the readings aggregates by station and null pattern; each of
    the 45 distinct pairs then takes its moments over its pairwise-complete
    rows from that small table, and the matrix is unfolded into long rows.  A
    pair is null with fewer than two complete rows or a constant side; the
    diagonal is exactly 1 where defined.
    """
    v = with_display(readings)
    pairs = list(_pairs())
    sums = stats.pairwise_moments(v, ["station_id"], VARIABLES, pairs, "p")
    cols = []
    for i, (x, y) in enumerate(pairs):
        r = stats.pair_correlation(f"p{i}")
        if x == y:
            r = F.when(r.isNotNull(), F.lit(1.0))
        cols.append(r.alias(f"{x}__{y}"))
    wide = sums.select("station_id", *cols)
    cells = []
    for x in VARIABLES:
        for y in VARIABLES:
            a, b = (x, y) if VARIABLES.index(x) <= VARIABLES.index(y) else (y, x)
            cells.append(F.struct(F.lit(x).alias("var_x"), F.lit(y).alias("var_y"), F.col(f"{a}__{b}").alias("r")))
    return wide.select("station_id", F.inline(F.array(*cells)))


def driver_correlations(readings: DataFrame) -> DataFrame:
    """Per station, the correlation of display AQI with each pollutant, one column each."""
    v = with_display(readings)
    pairs = [("aqi_display", p) for p in config.POLLUTANTS]
    sums = stats.pairwise_moments(v, ["station_id"], VARIABLES, pairs, "d")
    return sums.select("station_id", *[stats.pair_correlation(f"d{i}").alias(p)
                                       for i, p in enumerate(config.POLLUTANTS)])


def pollutant_drivers(readings: DataFrame) -> DataFrame:
    """Pollutants ranked by absolute correlation with AQI (nulls last, ties by name)."""
    wide = driver_correlations(readings)
    long = wide.select("station_id", F.inline(F.array(*[
        F.struct(F.lit(p).alias("pollutant"), F.col(p).alias("r")) for p in config.POLLUTANTS])))
    w = Window.partitionBy("station_id").orderBy(F.abs("r").desc_nulls_last(), F.col("pollutant").asc())
    return long.select("station_id", "pollutant", "r", F.row_number().over(w).cast("int").alias("rank"))


def pm25_trend_line(readings: DataFrame) -> DataFrame:
    """Least-squares line of display AQI on PM2.5 per station; null slope for constant PM2.5."""
    v = with_display(readings).where(F.col("aqi_display").isNotNull() & F.col("pm2_5").isNotNull())
    g = v.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_sxx("aqi_display", "pm2_5").alias("_sxx"),
        F.regr_slope("aqi_display", "pm2_5").alias("_slope"),
        F.regr_intercept("aqi_display", "pm2_5").alias("_icpt"),
    )
    ok = F.col("_sxx") > 0
    return g.select("station_id", F.col("n").cast("bigint"),
                    F.when(ok, F.col("_slope")).alias("slope"), F.when(ok, F.col("_icpt")).alias("intercept"))


def slot_means(shown: DataFrame, tz_col: str = "timezone") -> DataFrame:
    """Mean of ``shown_values`` per station, local weekday (Monday 0) and hour; empty slots absent."""
    lt = timefmt.local_time("timestamp", tz_col)
    v = shown.select("station_id", timefmt.weekday0(lt).alias("weekday_no"), F.hour(lt).cast("int").alias("hour"), "total", "n")
    return v.groupBy("station_id", "weekday_no", "hour").agg(stats.mean_of_sums("total", "n").alias("mean"))


def weekday_hour_pivot(slots: DataFrame) -> DataFrame:
    """Seven weekday rows per station with the 24 hourly means as columns (null when empty)."""
    wide = slots.groupBy("station_id", "weekday_no").pivot("hour", list(range(24))).agg(F.first("mean"))
    grid = slots.select("station_id").distinct().select(
        "station_id", F.explode(F.sequence(F.lit(0), F.lit(6))).alias("weekday_no"))
    out = grid.join(wide, ["station_id", "weekday_no"], "left")
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    return out.select(
        "station_id", F.col("weekday_no").cast("int"), F.element_at(names, F.col("weekday_no") + 1).alias("weekday"),
        *[F.col(f"`{h}`").alias(f"h{h:02d}") for h in range(24)],
    )


def extreme_slots(slots: DataFrame) -> DataFrame:
    """Highest- and lowest-mean weekday-hour slot per station; ties to the earliest slot."""
    g = slots.groupBy("station_id").agg(
        F.min_by(F.struct("weekday_no", "hour", "mean"), F.struct(-F.col("mean"), "weekday_no", "hour")).alias("_p"),
        F.min_by(F.struct("weekday_no", "hour", "mean"), F.struct(F.col("mean"), "weekday_no", "hour")).alias("_l"),
    )
    return g.select(
        "station_id",
        F.col("_p.weekday_no").alias("peak_weekday"), F.col("_p.hour").alias("peak_hour"),
        F.col("_p.mean").alias("peak_mean"),
        F.col("_l.weekday_no").alias("low_weekday"), F.col("_l.hour").alias("low_hour"),
        F.col("_l.mean").alias("low_mean"),
    )


def seeded_sample(readings: DataFrame, size: int = 2500, seed: int = 42, slack: float | None = None) -> DataFrame:
    """Up to ``size`` distinct complete (PM2.5, AQI) rows per station, repeatable by seed.

    Rows are ordered by a seeded hash of ``ingest_seq`` (so the choice does not
    depend on partitioning, and copies of one delivery share their position)
    and the ``size`` smallest are kept, exactly.  No task ever ranks a whole
    large station: an approximate distinct count per station sets a hash
    threshold that keeps about ``size`` plus ``slack`` rows (default
    ``8 * sqrt(size) + 64``; every row of a small station), only those rows are
    de-duplicated and ranked, and a station that falls short of ``size`` below
    its threshold is re-ranked exactly over all its rows.
    """
    v = with_display(readings).where(F.col("pm2_5").isNotNull() & F.col("aqi_display").isNotNull())
    u = (F.pmod(F.xxhash64(F.lit(seed), F.col("ingest_seq")), F.lit(1 << 53)).cast("double") + 0.5) / float(1 << 53)
    v = v.select("station_id", "ingest_seq", "pm2_5", "aqi_display").withColumn("_u", u)
    est = v.groupBy("station_id").agg(F.approx_count_distinct("ingest_seq", 0.02).alias("_n"))
    margin = size + (8.0 * size ** 0.5 + 64.0 if slack is None else slack)
    # The distinct-count estimate may be a few percent high; aim 10% lower so the
    # threshold keeps enough rows.
    est = est.withColumn("_f", F.least(F.lit(1.0), F.lit(margin) / (F.col("_n") * 0.9)))
    w = Window.partitionBy("station_id").orderBy("_u", "ingest_seq")
    kept = v.join(est, "station_id").where(F.col("_u") < F.col("_f")).dropDuplicates(["ingest_seq"])
    ranked = kept.withColumn("_r", F.row_number().over(w))
    got = est.join(kept.groupBy("station_id").agg(F.count(F.lit(1)).alias("_k")), "station_id", "left")
    short = got.where((F.coalesce(F.col("_k"), F.lit(0)) < size) & (F.col("_f") < 1.0)).select("station_id")
    main = ranked.join(short, "station_id", "left_anti")
    redo = v.join(short, "station_id", "left_semi").dropDuplicates(["ingest_seq"]).withColumn(
        "_r", F.row_number().over(w))
    cols = ["station_id", "ingest_seq", "pm2_5", "aqi_display"]
    return (main.where(F.col("_r") <= size).select(*cols)
            .unionByName(redo.where(F.col("_r") <= size).select(*cols)))


def eda_summary(daily: DataFrame, mix: DataFrame, drivers: DataFrame, extremes: DataFrame) -> DataFrame:
    """One summary row per station from the daily means, band mix, drivers and slots."""
    d = daily.groupBy("station_id").agg(
        F.max_by(F.struct("date", "daily_mean"), "date").alias("_last"),
        stats.exact_mean("daily_mean").alias("mean_daily"),
        F.max("daily_mean").alias("peak_daily"),
    ).select("station_id", F.col("_last.date").alias("latest_date"), F.col("_last.daily_mean").alias("latest_mean"),
             "mean_daily", "peak_daily")
    top_band = mix.groupBy("station_id").agg(
        F.min_by("category", F.struct(-F.col("percent"), F.col("band_order"))).alias("top_category"))
    order = {p: i for i, p in enumerate(config.POLLUTANTS)}
    pos = F.element_at(F.create_map(*sum([[F.lit(k), F.lit(v)] for k, v in order.items()], [])), F.col("pollutant"))
    top = drivers.where(F.col("r").isNotNull()).groupBy("station_id").agg(
        F.min_by(F.struct("pollutant", "r"), F.struct(-F.abs("r"), pos)).alias("_t"))
    top = top.select("station_id", F.col("_t.pollutant").alias("top_driver"), F.col("_t.r").alias("top_corr"))
    slots = extremes.select("station_id", "peak_weekday", "peak_hour", "low_weekday", "low_hour")
    return (d.join(top_band, "station_id", "left").join(top, "station_id", "left").join(slots, "station_id", "left")
            .select("station_id", "latest_date", "latest_mean", "mean_daily", "peak_daily", "top_category",
                    "top_driver", "top_corr", "peak_weekday", "peak_hour", "low_weekday", "low_hour"))
