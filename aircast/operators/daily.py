"""Daily tables: rollups, dense calendars, trailing trends and recent history.

A dense calendar is built per station with ``sequence(first, last)`` over the
station's own date range and left-joined to the daily aggregates on
``(station_id, date)``; both sides are small (one row per station-day).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aircast.functions import aqi as aqi_fn
from aircast.functions import stats
from aircast.functions import timefmt


def daily_rollup(clean: DataFrame, tz_col: str = "timezone") -> DataFrame:
    """Per station and local date with readings: mean, peak and sample deviation of
    the US AQI and means of five pollutants (nulls skipped)."""
    df = clean.select(
        "station_id",
        timefmt.local_date("timestamp", tz_col).alias("date"),
        aqi_fn.resolved_aqi("us_aqi", "pm2_5").alias("aqi"),
        "pm2_5", "pm10", "co", "no2", "o3",
    )
    return df.groupBy("station_id", "date").agg(
        stats.exact_mean("aqi").alias("aqi_mean"),
        F.max("aqi").alias("aqi_max"),
        F.stddev_samp("aqi").alias("aqi_std"),
        *[stats.exact_mean(c).alias(c) for c in ["pm2_5", "pm10", "co", "no2", "o3"]],
    )


def dense_calendar(dated: DataFrame, date_col: str = "date") -> DataFrame:
    """One row per station and calendar date between its first and last date."""
    span = dated.groupBy("station_id").agg(F.min(date_col).alias("_lo"), F.max(date_col).alias("_hi"))
    return span.select("station_id", F.explode(F.sequence("_lo", "_hi")).alias(date_col))


def daily_means_dense(values: DataFrame, cols: list[str]) -> DataFrame:
    """Means of ``cols`` per station and ``date`` on a dense calendar (empty days null)."""
    means = values.groupBy("station_id", "date").agg(*[stats.exact_mean(c).alias(c) for c in cols])
    return dense_calendar(values).join(means, ["station_id", "date"], "left")


def daily_resample(clean: DataFrame, tz_col: str = "timezone") -> DataFrame:
    """Dense local-date calendar of mean AQI, PM2.5 and PM10."""
    v = clean.select(
        "station_id",
        timefmt.local_date("timestamp", tz_col).alias("date"),
        aqi_fn.resolved_aqi("us_aqi", "pm2_5").alias("aqi"),
        "pm2_5", "pm10",
    )
    return daily_means_dense(v, ["aqi", "pm2_5", "pm10"]).select("station_id", "date", "aqi", "pm2_5", "pm10")


def daily_shown_means(shown: DataFrame, tz_col: str = "timezone") -> DataFrame:
    """``daily_mean`` of ``shown_values`` per station on a dense local calendar."""
    v = shown.select("station_id", timefmt.local_date("timestamp", tz_col).alias("date"), "total", "n")
    means = v.groupBy("station_id", "date").agg(stats.mean_of_sums("total", "n").alias("daily_mean"))
    return dense_calendar(means).join(means, ["station_id", "date"], "left")


def daily_trend(means: DataFrame) -> DataFrame:
    """Seven-day trailing mean of ``daily_shown_means``.

    A trend needs one non-null day in its seven-day frame.  The calendar is
    dense, so seven rows are seven days.
    """
    w = Window.partitionBy("station_id").orderBy("date").rowsBetween(-6, 0)
    trend = F.try_divide(F.sum(F.col("daily_mean").cast(stats.EXACT)).over(w).cast("double"),
                         F.count("daily_mean").over(w).cast("double"))
    return means.select("station_id", "date", "daily_mean", trend.alias("trend_7d"))


def utc_value_rows(clean: DataFrame) -> DataFrame:
    """Rows with a US-scale value (provider index normalized, else PM2.5) and UTC date."""
    return clean.select(
        "station_id", "timestamp", timefmt.utc_date("timestamp").alias("date"),
        aqi_fn.normalize_aqi(F.coalesce(F.col("us_aqi"), F.col("aqi")), "pm2_5").alias("value"),
        "pm2_5", "pm10",
    )


def recent_daily_history(clean: DataFrame, days: int = 14) -> DataFrame:
    """The last ``days`` UTC calendar days of mean value, PM2.5 and PM10 per station.

    Days are UTC, unlike the local days of the feature tables.
    """
    v = utc_value_rows(clean)
    dense = daily_means_dense(v, ["value", "pm2_5", "pm10"])
    w = Window.partitionBy("station_id").orderBy(F.col("date").desc())
    recent = dense.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= days)
    return recent.select("station_id", "date", F.col("value").alias("aqi"), "pm2_5", "pm10")


def splice_live_day(history: DataFrame, live: DataFrame) -> DataFrame:
    """Replace (or append) the history row of the live reading's date by that reading."""
    kept = history.join(live.select("station_id", "date"), ["station_id", "date"], "left_anti")
    return (
        kept.withColumn("live", F.lit(False))
        .unionByName(live.select("station_id", "date", "aqi", "pm2_5", "pm10").withColumn("live", F.lit(True)))
    )


def history_stats(history: DataFrame, spliced: DataFrame, stations: DataFrame) -> DataFrame:
    """Mean and peak AQI over the spliced days and mean PM2.5, PM10 over the history; 0 when empty."""
    a = spliced.groupBy("station_id").agg(stats.exact_mean("aqi").alias("mean_aqi"), F.max("aqi").alias("peak_aqi"))
    b = history.groupBy("station_id").agg(stats.exact_mean("pm2_5").alias("mean_pm25"),
                                          stats.exact_mean("pm10").alias("mean_pm10"))
    out = stations.select("station_id").join(a, "station_id", "left").join(b, "station_id", "left")
    return out.select("station_id", *[F.coalesce(F.col(c), F.lit(0.0)).alias(c)
                                      for c in ["mean_aqi", "peak_aqi", "mean_pm25", "mean_pm10"]])
