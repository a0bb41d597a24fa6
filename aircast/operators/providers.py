"""Comparison of the two providers on the hours that both delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aircast.functions import aqi as aqi_fn
from aircast.functions import timefmt
from aircast.sources import payloads as pl

# Compared variables and the fallback's array of each.
VARIABLES = {col: array for array, col in pl.FALLBACK_ARRAYS.items()}

DELIVERY = ["fetched_at", "response_id", "pos"]


def provider_values(responses: DataFrame, stations: DataFrame) -> DataFrame:
    """History values as delivered, missing ones null: ``primary`` tells the providers apart."""
    primary = pl.primary_records(responses, "history").join(stations.select("station_id"), "station_id", "left_semi")
    pollutant = {c: F.try_element_at("components", F.lit(c)) for c in VARIABLES if c != "us_aqi"}
    pollutant["us_aqi"] = aqi_fn.pm25_to_aqi(pollutant["pm2_5"])
    first = primary.select("station_id", timefmt.epoch_to_instant("dt").alias("timestamp"), *DELIVERY, F.lit(True).alias("primary"),
                           *[pollutant[c].alias(c) for c in VARIABLES])
    elements = pl.fallback_elements(responses).join(stations.select("station_id", "timezone"), "station_id")
    second = elements.select("station_id", timefmt.parse_local("text", "timezone").alias("timestamp"), *DELIVERY, F.lit(False).alias("primary"),
                             *[F.get(F.col(f"h.{array}"), F.col("pos")).alias(c) for c, array in VARIABLES.items()])
    return first.unionByName(second)


def provider_bias(responses: DataFrame, stations: DataFrame) -> DataFrame:
    """Per station and variable, how the fallback's values differ from the primary's.

    One aggregate by station and hour picks each provider's latest value and
    pairs them.  Differences and correlation then come from one pass over moments
    about running means, which merge across tasks.  Spark's ``corr`` takes the same
    ones, but fails on a station with a constant value.
    """
    values = F.struct(*VARIABLES)
    order = F.struct(*DELIVERY)
    latest = provider_values(responses, stations).groupBy("station_id", "timestamp").agg(
        F.max_by(F.when(F.col("primary"), values), F.when(F.col("primary"), order)).alias("x"),
        F.max_by(F.when(~F.col("primary"), values), F.when(~F.col("primary"), order)).alias("y"))
    cells = F.array(*[F.struct(F.lit(c).alias("variable"), F.col(f"x.{c}").alias("x"), F.col(f"y.{c}").alias("y")) for c in VARIABLES])
    pairs = latest.where("x is not null and y is not null").select("station_id", F.inline(cells))
    both = F.col("x").isNotNull() & F.col("y").isNotNull()
    x, y = F.when(both, F.col("x")), F.when(both, F.col("y"))
    figures = pairs.groupBy("station_id", "variable").agg(
        F.count_if(both).alias("n"), F.avg(y - x).alias("mean_diff"), F.sqrt(F.avg((y - x) * (y - x))).alias("rms_diff"),
        (F.min(x) < F.max(x)).alias("x_varies"), (F.min(y) < F.max(y)).alias("y_varies"),
        F.try_divide(F.covar_pop(y, x), F.stddev_pop(x) * F.stddev_pop(y)).alias("r"))
    return figures.select("station_id", "variable", "n", "mean_diff", "rms_diff",
                          F.when(F.col("x_varies") & F.col("y_varies"), F.col("r")).alias("r"))
