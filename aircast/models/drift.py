"""How far the model inputs have moved between two sets of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aircast import config


def feature_drift(rows: DataFrame, decimals: int = 6) -> DataFrame:
    """Per model input, the largest gap between the distributions of train and test rows, and the shift of the mean.

    ``rows`` has the inputs as doubles and ``role`` (train or test).  Values are
    counted first.  Their running counts are taken within each whole number, where
    rounding bounds how many there are, and the counts of smaller whole numbers
    added.  The shift is in deviations of the train rows; a constant input counts
    as deviation 1.  Without rows of both roles there is no output.
    """
    exact = f"decimal(38,{decimals})"
    cells = F.array(*[F.struct(F.lit(c).alias("feature"), F.round(F.col(c), decimals).alias("value")) for c in config.FEATURE_COLUMNS])
    counts = (rows.select("role", F.inline(cells)).groupBy("feature", "value")
              .agg(F.count_if(F.col("role") == "train").alias("train"), F.count_if(F.col("role") == "test").alias("test"))
              .withColumn("whole", F.floor("value")))
    before = Window.partitionBy("feature").orderBy("whole").rowsBetween(Window.unboundedPreceding, -1)
    wholes = counts.groupBy("feature", "whole").agg(F.sum("train").alias("a"), F.sum("test").alias("b"))
    wholes = wholes.select("feature", "whole", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in "ab"],
                           *[F.sum(c).over(Window.partitionBy("feature")).alias(f"{c}_rows") for c in "ab"])
    upto = Window.partitionBy("feature", "whole").orderBy("value")
    shares = counts.join(wholes, ["feature", "whole"]).withColumns({
        "a": (F.sum("train").over(upto) + F.col("a_before")) / F.col("a_rows"),
        "b": (F.sum("test").over(upto) + F.col("b_before")) / F.col("b_rows")})
    value = F.col("value").cast(exact)
    trained = F.when(F.col("train") > 0, F.col("value"))
    figures = shares.where("a_rows > 0 and b_rows > 0").groupBy("feature").agg(
        F.max("a_rows").alias("train_rows"), F.max("b_rows").alias("test_rows"), F.max(F.abs(F.col("a") - F.col("b"))).alias("distance"),
        F.sum(value * F.col("train")).cast("double").alias("a_sum"), F.sum(value * F.col("test")).cast("double").alias("b_sum"),
        F.sum(F.col("value") * F.col("value") * F.col("train")).alias("squares"),
        (F.min(trained) < F.max(trained)).alias("varies"))
    mean = F.col("a_sum") / F.col("train_rows")
    deviation = F.when(F.col("varies"), F.sqrt(F.col("squares") / F.col("train_rows") - mean * mean)).otherwise(1.0)
    return figures.select("feature", "train_rows", "test_rows", "distance", ((F.col("b_sum") / F.col("test_rows") - mean) / deviation).alias("shift"))
