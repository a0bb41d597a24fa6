"""Training rows: chronological split, validation split, train-only scaling, feature vectors.

All statistics that reach the driver are a handful of numbers per feature
(means, deviations); rows stay in partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aircast import config
from aircast.operators import features as ft


def chronological_split(labelled: DataFrame, train_share: float = 0.8, series: tuple[str, ...] = ("station_id",)) -> DataFrame:
    """Add ``role``: per station, dates before the date at zero-based position
    ``floor(train_share * n)`` of its ``n`` distinct dates train; the rest test.

    Dates are ranked newest first, as ``labelled_rows`` leaves them, so the split
    needs no extra shuffle, sort or join.  Targets of the last training dates reach
    into the test period; that overlap is part of the method and is kept.
    ``series`` names the columns that tell apart the rows to split separately.
    """
    newest = Window.partitionBy(*series).orderBy(F.col("date").desc())
    df = labelled.withColumn("_back", F.dense_rank().over(newest))
    df = df.withColumn("_n", F.max("_back").over(Window.partitionBy(*series)))
    role = F.when(F.col("_n") - F.col("_back") < F.floor(F.col("_n") * train_share), F.lit("train")).otherwise(F.lit("test"))
    return df.withColumn("role", role).drop("_back", "_n")


def validation_split(train: DataFrame, fit_share: float = 0.85) -> DataFrame:
    """Per station in time order: the first ``max(1, floor(fit_share * n))`` rows are
    ``fit``, the rest ``val``; a single row is both (two output rows)."""
    w = Window.partitionBy("station_id").orderBy("timestamp")
    df = train.withColumn("_i", F.row_number().over(w)).withColumn(
        "_n", F.count(F.lit(1)).over(Window.partitionBy("station_id")))
    k = F.greatest(F.lit(1), F.floor(F.col("_n") * fit_share))
    roles = F.when(F.col("_n") == 1, F.array(F.lit("fit"), F.lit("val"))).when(
        F.col("_i") <= k, F.array(F.lit("fit"))).otherwise(F.array(F.lit("val")))
    return df.withColumn("role", F.explode(roles)).drop("_i", "_n")


def with_feature_columns(labelled: DataFrame) -> DataFrame:
    """The 18 inputs as doubles (absent or null inputs 0) plus keys, date and targets."""
    keep = [c for c in ["station_id", "timestamp", "date", "role"] if c in labelled.columns]
    targets = [c for c in config.TARGET_COLUMNS if c in labelled.columns]
    return labelled.select(*keep, *ft.feature_vector_columns(labelled), *targets)


def fit_scaler(train: DataFrame) -> dict[str, tuple[float, float]]:
    """Mean and population deviation of each input over training rows (0 deviation counts as 1)."""
    aggs = []
    for c in config.FEATURE_COLUMNS:
        aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}")]
    row = train.agg(*aggs).first()
    out = {}
    for c in config.FEATURE_COLUMNS:
        m = row[f"m_{c}"] or 0.0
        s = row[f"s_{c}"]
        out[c] = (float(m), float(s) if s else 1.0)
    return out


def apply_scaler(df: DataFrame, scaler: dict[str, tuple[float, float]]) -> DataFrame:
    """Replace each input by its z-score; a projection with the statistics as literals."""
    cols = []
    for c in df.columns:
        if c in scaler:
            m, s = scaler[c]
            cols.append(((F.col(c) - F.lit(m)) / F.lit(s)).alias(c))
        else:
            cols.append(F.col(c))
    return df.select(*cols)


def long_features(df: DataFrame) -> DataFrame:
    """One row per (station, timestamp, feature) with its value, in model order."""
    cells = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("scaled")) for c in config.FEATURE_COLUMNS])
    return df.select("station_id", "timestamp", F.inline(cells))


def horizon_rows(df: DataFrame, value) -> DataFrame:
    """Expand each row into horizons 0..3 with ``actual`` = that horizon's target and
    ``prediction`` = ``value(h)`` (a function of the horizon returning a column)."""
    cells = F.array(*[
        F.struct(F.lit(h).alias("horizon"), value(h).alias("prediction"), F.col(f"target_day_{h}").alias("actual"))
        for h in config.HORIZONS
    ])
    return df.select("station_id", "timestamp", F.inline(cells))


def persistence_predictions(test: DataFrame) -> DataFrame:
    """Naive forecast: the 24-hour mean AQI (else the current AQI), clipped, for all horizons."""
    from aircast.functions.aqi import clip
    base = clip(F.coalesce(F.col("aqi_rolling_24"), F.col("aqi")), 0.0, config.AQI_CEILING)
    return horizon_rows(test, lambda h: base)


def regression_metrics(pred: DataFrame, model_col: str = "model") -> DataFrame:
    """Pooled holdout metrics per model: RMSE and MAE over all horizons, R² as the plain
    mean of per-horizon R² (SST around each horizon's mean), prediction range, rows."""
    per_h = pred.groupBy(model_col, "horizon").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum((F.col("prediction") - F.col("actual")) ** 2).alias("sse"),
        F.sum(F.abs(F.col("prediction") - F.col("actual"))).alias("sae"),
        (F.var_pop("actual") * F.count("actual")).alias("sst"),
        F.min("prediction").alias("pmin"), F.max("prediction").alias("pmax"),
    )
    r2 = F.when(F.col("sst") > 0, 1 - F.col("sse") / F.col("sst"))
    g = per_h.groupBy(model_col).agg(
        F.sum("n").cast("bigint").alias("n"), F.sum("sse").alias("sse"), F.sum("sae").alias("sae"),
        F.avg(r2).alias("r2"), F.min("pmin").alias("prediction_min"), F.max("pmax").alias("prediction_max"),
    )
    return g.select(model_col, "n", F.sqrt(F.col("sse") / F.col("n")).alias("rmse"),
                    (F.col("sae") / F.col("n")).alias("mae"), "r2", "prediction_min", "prediction_max")
