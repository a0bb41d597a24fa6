"""Daily air quality told over time and over cities: episodes of bad air, and city figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aircast import config
from aircast.functions import aqi as aqi_fn
from aircast.functions import stats


def pollution_episodes(daily: DataFrame) -> DataFrame:
    """Longest possible runs of consecutive dates at or above the alert threshold.

    ``daily`` has ``station_id``, ``date`` and ``aqi_mean``.  A date below the
    threshold, without a value or without a row ends a run.  Among dates with
    consecutive values, date minus rank is the same within a run only.
    """
    bad = daily.select("station_id", "date", F.round("aqi_mean", 6).alias("aqi")).where(F.col("aqi") >= config.ALERT_MIN_AQI)
    rank = F.row_number().over(Window.partitionBy("station_id").orderBy("date"))
    runs = bad.withColumn("run", F.date_sub("date", rank)).groupBy("station_id", "run").agg(
        F.min("date").alias("start_date"), F.max("date").alias("end_date"), F.count(F.lit(1)).cast("int").alias("days"),
        stats.exact_mean("aqi").alias("mean_aqi"), F.max("aqi").alias("peak_aqi"),
        F.min_by("date", F.struct(-F.col("aqi"), "date")).alias("peak_date"))
    return runs.withColumn("level", aqi_fn.alert_level("peak_aqi")).drop("run")


def city_daily_aqi(daily: DataFrame, stations: DataFrame) -> DataFrame:
    """Per city and date: the mean over its stations' daily values, its band, and the worst station.

    A city is a country and a name, whatever the name's case and outer spaces.
    Each station weighs the same.
    """
    cities = stations.select("station_id", "country_code", F.lower(F.trim("city")).alias("city"))
    values = daily.select("station_id", "date", F.col("aqi_mean").alias("aqi")).where("aqi is not null")
    grouped = values.join(cities, "station_id").groupBy("country_code", "city", "date").agg(
        F.count(F.lit(1)).alias("stations"), F.round(stats.exact_mean("aqi"), 6).alias("city_aqi"),
        F.min(F.struct((-F.col("aqi")).alias("less"), "station_id")).alias("worst"))
    return grouped.select("country_code", "city", "date", "stations", "city_aqi", aqi_fn.aqi_level("city_aqi").alias("level"),
                          F.col("worst.station_id").alias("worst_station"), (-F.col("worst.less")).alias("worst_aqi"))
