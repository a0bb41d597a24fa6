"""Cleaning of landed readings: keep-last de-duplication, known stations, AQI scale.

De-duplication is a hash-keyed aggregate on ``(station_id, timestamp)``: the
partial aggregate collapses re-deliveries before the shuffle, and the shuffle
key includes the hour, so a station that was re-delivered many times does not
land in one task.  After it a station's series is bounded by its hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aircast.functions import aqi as aqi_fn
from aircast.functions import stats

SERIES_KEYS = ["station_id", "timestamp"]


def dedup_keep_last(readings: DataFrame, keys=SERIES_KEYS, order: str = "ingest_seq") -> DataFrame:
    """One row per key: the row with the highest ``order`` value, columns unchanged.

    Rows sharing the highest value are copies of one delivery, so any of them
    is the result; the outcome does not depend on row order or partitioning.
    """
    keys = list(keys)
    rest = [c for c in readings.columns if c not in keys]
    picked = readings.groupBy(*keys).agg(F.max_by(F.struct(*rest), F.col(order)).alias("_last"))
    return picked.select(*keys, *[F.col(f"_last.{c}").alias(c) for c in rest])


def station_context(stations: DataFrame) -> DataFrame:
    """Per-station settings used by readings: zone and calibration reference."""
    return stations.select("station_id", "timezone", "reference_aqi")


def known_stations(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Readings of registered stations, with the station's zone and reference attached.

    A plain equi-join: the optimizer broadcasts the station table when its
    measured size allows and falls back to a sort-merge join otherwise.
    """
    return readings.join(station_context(stations), "station_id", "inner")


def unknown_stations(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Readings whose station is not registered (quarantined by the refresh job)."""
    return readings.join(stations.select("station_id"), "station_id", "left_anti")


def clean_readings(readings: DataFrame, stations: DataFrame, keep_arrival: bool = False) -> DataFrame:
    """De-duplicated readings of registered stations with zone and reference columns.

    The arrival time is dropped unless asked for, so the scan does not read it
    (columns inside the keep-last struct are not pruned by the optimizer).
    """
    if not keep_arrival and "received_at" in readings.columns:
        readings = readings.drop("received_at")
    return known_stations(dedup_keep_last(readings), stations)


def display_aqi(df: DataFrame) -> DataFrame:
    """``aqi_display`` = the provider's US index, else its raw index."""
    return df.withColumn("aqi_display", F.coalesce(F.col("us_aqi"), F.col("aqi")))


def resolve_aqi(df: DataFrame) -> DataFrame:
    """Put readings on the US AQI scale, keeping the provider's index as ``aqi_raw``.

    ``aqi`` becomes the US index reported by the provider, else the index of
    PM2.5.  Without a ``us_aqi`` column the PM2.5 index is used, or ``aqi * 50``
    when PM2.5 is absent as well.  ``us_aqi`` then equals ``aqi``.
    """
    cols = set(df.columns)
    if "us_aqi" in cols:
        us = aqi_fn.resolved_aqi("us_aqi", "pm2_5") if "pm2_5" in cols else F.col("us_aqi")
    elif "pm2_5" in cols:
        us = aqi_fn.pm25_to_aqi("pm2_5")
    else:
        us = F.col("aqi") * 50.0
    return df.withColumn("aqi_raw", F.col("aqi")).withColumn("aqi", us).withColumn("us_aqi", F.col("aqi"))


def shown_values(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Total and count of the shown AQI per registered station and reading time, with the station's zone.

    Repeats count, rows without a value don't.  Readings are added up before they
    meet the stations, so a station weighs no more than its hours in that join.
    """
    valued = display_aqi(readings).where(F.col("aqi_display").isNotNull())
    sums = valued.groupBy(*SERIES_KEYS).agg(
        F.sum(F.col("aqi_display").cast(stats.EXACT)).alias("total"), F.count(F.lit(1)).alias("n"))
    return sums.join(stations.select("station_id", "timezone"), "station_id")
