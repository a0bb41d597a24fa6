"""Which hours of a station's series are there, late or missing, and what to request again.

Readings are first reduced to one row per station and hour.  Only then do they
meet the station table or a window, so a station that was delivered many times
weighs no more than its hours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aircast.functions import timefmt

HOUR = 3600

# Longest range of one provider request, in hours.
REQUEST_HOURS = 720


def clock_hour(timestamp: str) -> Column:
    """Number of the UTC clock hour that a timestamp falls into."""
    return F.floor(F.unix_micros(timestamp) / (HOUR * 1_000_000)).cast("long")


def reading_coverage(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Per station and local date: clock hours with readings, with revisions, and with late readings only.

    An hour is revised if a timestamp in it came with several ``ingest_seq``.  It
    is late if nothing in it arrived within a day.  Every date from a station's
    first to its last reading has a row.
    """
    delivered = readings.groupBy("station_id", "timestamp").agg(
        (F.min("ingest_seq") < F.max("ingest_seq")).alias("revised"),
        (F.min("received_at") > F.col("timestamp") + F.expr("INTERVAL 24 HOURS")).alias("late"))
    local = timefmt.local_time("timestamp", "timezone")
    hours = (delivered.join(stations.select("station_id", "timezone"), "station_id")
             .groupBy("station_id", F.to_date(local).alias("date"), F.hour(local).alias("hour"))
             .agg(F.bool_or("revised").alias("revised"), F.bool_and("late").alias("late")))
    days = hours.groupBy("station_id", "date").agg(
        F.count(F.lit(1)).alias("hours_present"), F.count_if("revised").alias("hours_revised"), F.count_if("late").alias("hours_late"))
    # Each day also stands for the days without readings up to the next one.
    following = F.lead("date").over(Window.partitionBy("station_id").orderBy("date"))
    last = days.withColumn("last", F.coalesce(F.date_sub(following, 1), "date"))
    spread = last.withColumn("day", F.explode(F.sequence("date", "last")))
    return spread.select("station_id", F.col("day").alias("date"), *[
        F.when(F.col("day") == F.col("date"), F.col(c)).otherwise(0).cast("int").alias(c)
        for c in ("hours_present", "hours_revised", "hours_late")])


def missing_ranges(readings: DataFrame, stations: DataFrame, end: Column, longest: int = REQUEST_HOURS) -> DataFrame:
    """Request ranges over the hours without readings, from each station's first reading up to ``end``.

    Consecutive missing hours are one range, cut from its start into ranges of
    ``longest`` hours.
    """
    last = F.floor(F.unix_timestamp(end) / HOUR)
    hours = (readings.select("station_id", clock_hour("timestamp").alias("hour")).distinct()
             .join(stations.select("station_id"), "station_id", "left_semi"))
    following = F.lead("hour").over(Window.partitionBy("station_id").orderBy("hour"))
    gaps = hours.select("station_id", (F.col("hour") + 1).alias("first"), F.least(F.coalesce(following, last), last).alias("stop"))
    cut = gaps.where("first < stop").withColumn("start", F.explode(F.sequence("first", F.col("stop") - 1, F.lit(longest).cast("long"))))
    hours_in = F.least(F.lit(longest), F.col("stop") - F.col("start"))
    return cut.select(
        "station_id", F.timestamp_seconds(F.col("start") * HOUR).alias("range_start"),
        F.timestamp_seconds((F.col("start") + hours_in) * HOUR - 1).alias("range_end"),
        hours_in.cast("int").alias("missing_hours"), F.timestamp_seconds(F.col("first") * HOUR).alias("gap_start"))
