"""Hourly and daily feature tables, forecast targets and the labelled training set.

Every offset and frame counts rows of a station's series, not clock time, so
after a missing hour a lag reaches further back than its name says.  All lags
and rolling means share one ``(station_id)`` partitioning and one sort, so the
whole hourly table costs one shuffle of de-duplicated readings.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aircast import config
from aircast.functions import aqi as aqi_fn
from aircast.functions import stats
from aircast.functions import timefmt
from aircast.operators import readings as rd

HOURLY_COLUMNS = [
    "station_id", "timestamp", "aqi", "us_aqi", "aqi_raw",
    "co", "no", "no2", "o3", "so2", "pm2_5", "pm10", "nh3", "source",
    "hour", "day_of_week", "month", "is_weekend",
    "aqi_lag_1", "aqi_lag_24", "aqi_lag_48", "aqi_lag_72",
    "aqi_rolling_24", "pm25_rolling_24", "pm10_rolling_24", "co_rolling_24",
    "aqi_change_rate",
]

STORE_COLUMNS = ["station_id", "timestamp"] + config.FEATURE_COLUMNS
STORE_SCHEMA = T.StructType(
    [T.StructField("station_id", T.LongType()), T.StructField("timestamp", T.TimestampType())]
    + [T.StructField(c, T.IntegerType() if c in ("hour", "day_of_week", "month", "is_weekend") else T.DoubleType())
       for c in config.FEATURE_COLUMNS]
)

DAILY_COLUMNS = [
    "station_id", "date", "us_aqi", "us_aqi_max", "us_aqi_std",
    "pm2_5", "pm10", "co", "no2", "o3", "aqi",
    "day_of_week", "month", "is_weekend",
    "aqi_lag_1d", "aqi_lag_3d", "aqi_lag_7d",
    "aqi_rolling_3d", "aqi_rolling_7d", "pm25_rolling_7d", "pm10_rolling_7d", "co_rolling_7d",
    "aqi_change_1d", "aqi_change_3d",
]

ROLLING_SOURCES = [
    ("aqi_rolling_24", "aqi"),
    ("pm25_rolling_24", "pm2_5"),
    ("pm10_rolling_24", "pm10"),
    ("co_rolling_24", "co"),
]


def series_window(order: str = "timestamp"):
    return Window.partitionBy("station_id").orderBy(order)


def full_frame_mean(c: str, w, n: int):
    """Mean over a row frame of ``n`` rows, null unless all ``n`` values exist.

    Totals of a frame are those up to its last row less those before its first,
    so every value is added twice, not ``n`` times.  Decimals keep this exact;
    with 27 digits neither sum nor difference is rounded.
    """
    upto, before = w.rowsBetween(Window.unboundedPreceding, 0), w.rowsBetween(Window.unboundedPreceding, -n)
    value = F.col(c).cast("decimal(27,12)")
    total = F.sum(value).over(upto) - F.coalesce(F.sum(value).over(before), F.lit(0).cast("decimal(37,12)"))
    return F.when(F.count(c).over(upto) - F.count(c).over(before) == n, total.cast("double") / float(n))


def add_hourly_features(clean: DataFrame, tz_col: str = "timezone") -> DataFrame:
    """All hourly feature columns over clean readings, before the completeness filter.

    ``clean`` is one row per station and timestamp with the station's zone in
    ``tz_col``; the result keeps every input column plus the features and the
    local ``date``.
    """
    w = series_window()
    df = rd.resolve_aqi(clean)
    local = timefmt.local_time("timestamp", tz_col)
    df = df.withColumns({**timefmt.calendar_columns(local), "date": F.to_date(local)})
    cols = {f"aqi_lag_{k}": F.lag("aqi", k).over(w) for k in config.HOURLY_LAGS}
    for out, src in ROLLING_SOURCES:
        cols[out] = full_frame_mean(src, w, config.ROLLING_ROWS)
    cols["aqi_change_rate"] = F.try_divide(F.col("aqi"), F.lag("aqi", 1).over(w)) - 1.0
    return df.withColumns(cols)


def hourly_features(clean: DataFrame, tz_col: str = "timezone") -> DataFrame:
    """The model-ready hourly table: rows with any null feature are dropped."""
    return add_hourly_features(clean, tz_col).select(*HOURLY_COLUMNS).dropna("any")


def daily_features(hourly: DataFrame, tz_col: str | None = None) -> DataFrame:
    """Daily feature table from hourly feature rows.

    Per station and local date: mean, peak and sample deviation of the US AQI,
    pollutant means and calendar parts; then lags, differences and full-frame
    rolling means over the station's existing dates.  Rows with a null are
    dropped, which removes the first seven dates and single-reading days.
    ``hourly`` needs a local ``date`` column, or ``tz_col`` to derive one.
    """
    if "date" not in hourly.columns:
        hourly = hourly.withColumn("date", timefmt.local_date("timestamp", tz_col))
    daily = hourly.groupBy("station_id", "date").agg(
        stats.exact_mean("us_aqi").alias("us_aqi"),
        F.max("us_aqi").alias("us_aqi_max"),
        F.stddev_samp("us_aqi").alias("us_aqi_std"),
        *[stats.exact_mean(c).alias(c) for c in ["pm2_5", "pm10", "co", "no2", "o3", "aqi"]],
    )
    dow = timefmt.weekday0("date")
    daily = daily.withColumns({
        "day_of_week": dow,
        "month": F.month("date").cast("int"),
        "is_weekend": F.when(dow >= 5, F.lit(1)).otherwise(F.lit(0)),
    })
    wd = series_window("date")
    cols = {f"aqi_lag_{k}d": F.lag("us_aqi", k).over(wd) for k in (1, 3, 7)}
    cols["aqi_rolling_3d"] = full_frame_mean("us_aqi", wd, 3)
    cols["aqi_rolling_7d"] = full_frame_mean("us_aqi", wd, 7)
    cols["pm25_rolling_7d"] = full_frame_mean("pm2_5", wd, 7)
    cols["pm10_rolling_7d"] = full_frame_mean("pm10", wd, 7)
    cols["co_rolling_7d"] = full_frame_mean("co", wd, 7)
    daily = daily.withColumns(cols)
    daily = daily.withColumns({
        "aqi_change_1d": F.col("us_aqi") - F.col("aqi_lag_1d"),
        "aqi_change_3d": F.col("us_aqi") - F.col("aqi_lag_3d"),
    })
    return daily.select(*DAILY_COLUMNS).dropna("any")


def horizon_targets(clean: DataFrame, tz_col: str = "timezone") -> DataFrame:
    """Daily mean AQI (clipped 0..500) and its values 0..3 observed dates ahead."""
    df = clean.withColumn("date", timefmt.local_date("timestamp", tz_col))
    df = df.withColumn("_y", aqi_fn.clip(aqi_fn.resolved_aqi("us_aqi", "pm2_5"), 0.0, config.AQI_CEILING))
    daily = df.groupBy("station_id", "date").agg(stats.exact_mean("_y").alias("target_day_0"))
    wd = series_window("date")
    return daily.withColumns(
        {f"target_day_{h}": F.lead("target_day_0", h).over(wd) for h in config.HORIZONS if h > 0}
    ).select("station_id", "date", *config.TARGET_COLUMNS)


TRAINING_COLUMNS = ["station_id", "timestamp", "date", *config.FEATURE_COLUMNS, *config.TARGET_COLUMNS]


def labelled_rows(clean: DataFrame, tz_col: str = "timezone") -> DataFrame:
    """Rows of ``hourly_features`` labelled with the daily targets of their local date.

    ``target_day_0`` is the mean clipped AQI of the row's local date and
    ``target_day_h`` that of the h-th next date the station has readings on.
    All come from windows over each station's dates, newest first: a date's next
    target is the one before it in that order.  So labelling adds one sort to
    the station partitioning of the hourly features, no shuffle and no join.
    Targets take in all readings of a date; then rows without a complete set
    of hourly features or targets are dropped, so no model input is null.
    ``known_date`` is the date of the last target, after which all four are known.
    """
    return targeted_rows(clean, tz_col).dropna("any", subset=config.TARGET_COLUMNS)


def targeted_rows(clean: DataFrame, tz_col: str = "timezone") -> DataFrame:
    """All rows of ``hourly_features`` with their targets as in ``labelled_rows``, null where not known yet."""
    hourly = add_hourly_features(clean, tz_col)
    # Decided before the sort by date, which then carries only the columns in use.
    df = hourly.withColumn("_complete", _complete(hourly, HOURLY_COLUMNS))
    y = aqi_fn.clip(F.col("aqi"), 0.0, config.AQI_CEILING)
    dates = Window.partitionBy("station_id").orderBy(F.col("date").desc())
    same = dates.rangeBetween(Window.currentRow, Window.currentRow)
    day_mean = F.try_divide(F.sum(y.cast(stats.EXACT)).over(same).cast("double"), F.count(y).over(same).cast("double"))
    df = df.withColumns({"target_day_0": day_mean, "known_date": F.col("date")})
    for h in config.HORIZONS[1:]:
        df = df.withColumns({f"target_day_{h}": _next_date(f"target_day_{h - 1}"), "known_date": _next_date("known_date")})
    return df.where("_complete").drop("_complete")


def _next_date(c: str):
    """``c`` on the station's next date that has rows; its rows of one date have equal values."""
    return F.expr(f"last({c}) OVER (PARTITION BY station_id ORDER BY date DESC RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)")


def _complete(df: DataFrame, columns: list[str]):
    """Whether a row has a value, other than NaN, in every one of ``columns``."""
    types = dict(df.select(*columns).dtypes)
    return reduce(and_, [F.col(c).isNotNull() & ~F.isnan(c) if types[c] == "double" else F.col(c).isNotNull() for c in columns])


def training_set(clean: DataFrame, tz_col: str = "timezone") -> DataFrame:
    return labelled_rows(clean, tz_col).select(*TRAINING_COLUMNS)


def feature_vector_columns(df: DataFrame):
    """The 18 inputs in model order as doubles; absent or null inputs are 0, but an absent ``aqi`` is ``us_aqi``."""
    out = []
    for c in config.FEATURE_COLUMNS:
        if c == "aqi" and c not in df.columns and "us_aqi" in df.columns:
            out.append(F.coalesce(F.col("us_aqi").try_cast("double"), F.lit(0.0)).alias(c))
        elif c in df.columns:
            out.append(F.coalesce(F.col(c).try_cast("double"), F.lit(0.0)).alias(c))
        else:
            out.append(F.lit(0.0).alias(c))
    return out


def feature_matrix(labelled: DataFrame) -> DataFrame:
    """Features as one array of 18 doubles in model order and the four targets as an array."""
    feats = labelled.select("station_id", "timestamp", *feature_vector_columns(labelled), *config.TARGET_COLUMNS)
    return feats.select(
        "station_id", "timestamp",
        F.array(*[F.col(c) for c in config.FEATURE_COLUMNS]).alias("features"),
        F.array(*[F.col(c) for c in config.TARGET_COLUMNS]).alias("targets"),
    )


def align_features(df: DataFrame) -> DataFrame:
    """The model inputs of any feature table as one array of 18 doubles in model order.

    Missing columns, extra ones and their order don't matter: an absent ``aqi``
    is ``us_aqi``, any other absent input is 0.
    """
    return df.select("station_id", "timestamp", F.array(*feature_vector_columns(df)).alias("features"))
