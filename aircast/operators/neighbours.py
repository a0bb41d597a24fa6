"""Estimates of a station's missing hours from the stations around it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aircast.functions import aqi as aqi_fn
from aircast.functions import stats
from aircast.operators.coverage import HOUR, clock_hour

EARTH_KM = 6371.0

# Stations that an estimate rests on.
NEIGHBOURS = 5

# Halvings of the cube around the earth; the smallest cells are about 1.5 m wide.
FINEST_LEVEL = 24


def nearest_stations(stations: DataFrame, count: int = NEIGHBOURS) -> DataFrame:
    """Each station's ``count`` nearest others (all, if fewer): ``station_id``, ``neighbour_id``, ``km``.

    Exact, without comparing all pairs.  A cube around the earth is halved again
    and again, and a station takes the smallest of its cells that holds ``count``
    others.  Its nearest are then no farther than that cell's diagonal, so they lie
    in or beside its cell of twice the width.  Ties go to the smaller id; stations
    lacking latitude or longitude are left out.
    """
    placed = stations.where("latitude is not null and longitude is not null").select(
        "station_id", F.radians("latitude").alias("lat"), F.radians("longitude").alias("lon"))
    # Coordinates run from 0 to 2 and the whole cube is 4 wide, so level 0 is one cell.
    axes = {"x": F.cos("lat") * F.cos("lon") + 1, "y": F.cos("lat") * F.sin("lon") + 1, "z": F.sin("lat") + 1}
    leveled = placed.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(FINEST_LEVEL))))
    cells = leveled.withColumns({a: F.floor(c * F.pow(F.lit(2.0), F.col("level") - 2)) for a, c in axes.items()})
    cell = ["level", *axes]
    filled = cells.groupBy(*cell).agg(F.count(F.lit(1)).alias("held")).where(F.col("held") > count)
    smallest = cells.join(filled, cell).groupBy("station_id").agg(F.max("level").alias("own"))
    wide = F.greatest(F.coalesce(F.col("own"), F.lit(0)) - 1, F.lit(0))
    searching = cells.join(smallest, "station_id", "left").where(F.col("level") == wide).drop("own")
    for a in axes:
        searching = searching.withColumn(a, F.explode(F.sequence(F.col(a) - 1, F.col(a) + 1)))
    others = cells.select(*cell, F.col("station_id").alias("neighbour_id"), F.col("lat").alias("lat2"), F.col("lon").alias("lon2"))
    pairs = searching.join(others, cell).where("station_id != neighbour_id")
    lat, lon = F.sin((F.col("lat2") - F.col("lat")) / 2), F.sin((F.col("lon2") - F.col("lon")) / 2)
    chord = F.sqrt(lat * lat + F.cos("lat") * F.cos("lat2") * lon * lon)
    near = pairs.select("station_id", "neighbour_id", (2 * EARTH_KM * F.asin(F.least(chord, F.lit(1.0)))).alias("km"))
    rank = F.row_number().over(Window.partitionBy("station_id").orderBy("km", "neighbour_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= count).drop("rank")


def neighbour_gap_fill(clean: DataFrame, stations: DataFrame) -> DataFrame:
    """One estimate per missing hour for which a neighbour has a value.

    An hour's value is the mean AQI of its readings.  Hours without one, between a
    station's first and last value, take the mean of its neighbours' values weighted
    by 1 / distance (at least 1 km).  Estimates don't feed other estimates.
    """
    hours = clean.select("station_id", clock_hour("timestamp").alias("hour"), aqi_fn.resolved_aqi("us_aqi", "pm2_5").alias("aqi"))
    hours = hours.groupBy("station_id", "hour").agg(stats.exact_mean("aqi").alias("value"))
    # Both uses below need all three; stated here, Spark computes the hours once for both.
    hours = hours.where("value is not null and station_id is not null and hour is not null")
    following = F.lead("hour").over(Window.partitionBy("station_id").orderBy("hour"))
    gaps = hours.select("station_id", (F.col("hour") + 1).alias("first"), (following - 1).alias("last")).where("first <= last")
    missing = gaps.select("station_id", F.explode(F.sequence("first", "last")).alias("hour"))
    values = hours.select(F.col("station_id").alias("neighbour_id"), "hour", "value")
    found = missing.join(nearest_stations(stations), "station_id").join(values, ["neighbour_id", "hour"])
    weight = 1 / F.greatest("km", F.lit(1.0))
    filled = found.groupBy("station_id", "hour").agg(
        (F.sum(F.col("value") * weight) / F.sum(weight)).alias("aqi"),
        F.count(F.lit(1)).cast("int").alias("neighbours"), F.min("km").alias("nearest_km"))
    return filled.select("station_id", F.timestamp_seconds(F.col("hour") * HOUR).alias("timestamp"), "aqi", "neighbours", "nearest_km")
