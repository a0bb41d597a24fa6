"""Jobs over de-duplicated readings: cleaning, AQI scales and feature tables.

Each job takes ``(spark, data_dir)``, reads the landed tables it needs from
``data_dir`` and returns a lazy DataFrame.  The ``*_SQL`` constants state the
same results in DuckDB SQL over the tables registered as views.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aircast import config
from aircast.functions import aqi as aqi_fn
from aircast.operators import features as ft
from aircast.operators import readings as rd
from aircast.plans.sqlparts import CLEAN_CTE, KNOWN_CTE, category, clean_cte, clip, level, normalized, pm25_index
from aircast.sources import tables


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return rd.clean_readings(tables.readings(spark, data_dir), tables.stations(spark, data_dir))


# ---------------------------------------------------------------- hourly_features

def hourly_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-ready hourly row for every station and hour."""
    return ft.hourly_features(clean(spark, data_dir))


# Hourly feature columns ``f`` (with the local date) of the readings in ``clean``.
HOURLY_CTE = f"""
res AS (
  SELECT station_id, timestamp, aqi AS aqi_raw, coalesce(us_aqi, {pm25_index('pm2_5')}) AS aqi,
         co, no, no2, o3, so2, pm2_5, pm10, nh3, source, timezone(tz, timestamp) AS lt
  FROM clean
),
f AS (
  SELECT station_id, timestamp, aqi, aqi AS us_aqi, aqi_raw, co, no, no2, o3, so2, pm2_5, pm10, nh3, source,
    CAST(hour(lt) AS INTEGER) AS hour, CAST(isodow(lt) - 1 AS INTEGER) AS day_of_week,
    CAST(month(lt) AS INTEGER) AS month, CASE WHEN isodow(lt) >= 6 THEN 1 ELSE 0 END AS is_weekend,
    lag(aqi, 1) OVER w AS aqi_lag_1, lag(aqi, 24) OVER w AS aqi_lag_24,
    lag(aqi, 48) OVER w AS aqi_lag_48, lag(aqi, 72) OVER w AS aqi_lag_72,
    CASE WHEN count(aqi) OVER w24 = 24 THEN avg(aqi) OVER w24 END AS aqi_rolling_24,
    CASE WHEN count(pm2_5) OVER w24 = 24 THEN avg(pm2_5) OVER w24 END AS pm25_rolling_24,
    CASE WHEN count(pm10) OVER w24 = 24 THEN avg(pm10) OVER w24 END AS pm10_rolling_24,
    CASE WHEN count(co) OVER w24 = 24 THEN avg(co) OVER w24 END AS co_rolling_24,
    CASE WHEN lag(aqi, 1) OVER w <> 0 THEN aqi / lag(aqi, 1) OVER w - 1 END AS aqi_change_rate,
    CAST(lt AS DATE) AS date
  FROM res
  WINDOW w AS (PARTITION BY station_id ORDER BY timestamp),
         w24 AS (PARTITION BY station_id ORDER BY timestamp ROWS BETWEEN 23 PRECEDING AND CURRENT ROW)
)"""


def hourly_sql(condition: str = "true") -> str:
    """Hourly feature columns ``f`` of the readings ``r`` that fit a condition."""
    return f"WITH {clean_cte(condition).strip()},\n{HOURLY_CTE.strip()}"


HOURLY_FEATURES_SQL = hourly_sql() + """
SELECT * EXCLUDE (date) FROM f WHERE COLUMNS(*) IS NOT NULL
"""


# ---------------------------------------------------------------- readings-level jobs

def dedup_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """One reading per station and hour, the latest delivery winning."""
    out = rd.dedup_keep_last(tables.readings(spark, data_dir))
    return out.select(
        "station_id", "timestamp", "ingest_seq", "received_at", "aqi", "us_aqi",
        *config.POLLUTANTS, "source",
    )


DEDUP_KEEP_LAST_SQL = """
SELECT station_id, timestamp, ingest_seq, received_at, aqi, us_aqi, co, no, no2, o3, so2, pm2_5, pm10, nh3, source
FROM (SELECT *, row_number() OVER (PARTITION BY station_id, timestamp ORDER BY ingest_seq DESC) AS rn FROM air_readings)
WHERE rn = 1
"""


def resolve_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading on the US AQI scale, with the provider's index kept as ``aqi_raw``."""
    df = rd.resolve_aqi(tables.readings(spark, data_dir))
    return df.select("ingest_seq", "station_id", "timestamp", "aqi_raw", "aqi")


RESOLVE_AQI_SQL = f"""
SELECT ingest_seq, station_id, timestamp, aqi AS aqi_raw, coalesce(us_aqi, {pm25_index('pm2_5')}) AS aqi
FROM air_readings
"""


def pm25_to_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """US AQI of every reading's PM2.5 by the breakpoint table."""
    r = tables.readings(spark, data_dir)
    return r.select("ingest_seq", "pm2_5", aqi_fn.pm25_to_aqi("pm2_5").alias("us_aqi_pm25"))


PM25_TO_AQI_SQL = f"""
SELECT ingest_seq, pm2_5, {pm25_index('pm2_5')} AS us_aqi_pm25 FROM air_readings
"""


def normalize_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mixed-scale provider AQI brought onto the US scale, filled from PM2.5."""
    r = tables.readings(spark, data_dir)
    return r.select("ingest_seq", "aqi", "pm2_5", aqi_fn.normalize_aqi("aqi", "pm2_5").alias("aqi_normalized"))


NORMALIZE_AQI_SQL = f"""
SELECT ingest_seq, aqi, pm2_5, {normalized('aqi', 'pm2_5')} AS aqi_normalized FROM air_readings
"""


def calibrate_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored AQI pulled toward each station's reference level."""
    r = rd.known_stations(tables.readings(spark, data_dir), tables.stations(spark, data_dir))
    x = F.coalesce(F.col("us_aqi"), F.col("aqi"))
    return r.select("ingest_seq", "station_id", x.alias("x"), aqi_fn.calibrate_aqi(x, "reference_aqi").alias("calibrated"))


CALIBRATE_AQI_SQL = f"""
WITH {KNOWN_CTE.strip()},
v AS (SELECT ingest_seq, station_id, coalesce(us_aqi, aqi) AS x, coalesce(reference_aqi, 96.0) AS ref FROM known)
SELECT ingest_seq, station_id, x,
  CASE WHEN x IS NULL THEN NULL
       WHEN x > ref * 1.3 THEN least(greatest(ref + (x - ref) * 0.15, 0.0), 500.0)
       WHEN x < ref * 0.5 THEN (x + ref) / 2.0
       ELSE x END AS calibrated
FROM v
"""


def aqi_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-level health band and display colour of each reading."""
    r = tables.readings(spark, data_dir)
    x = F.coalesce(F.col("us_aqi"), F.col("aqi"))
    lv = aqi_fn.aqi_level(x)
    return r.select("ingest_seq", x.alias("x"), lv.alias("level"), aqi_fn.level_color(lv).alias("color"))


AQI_LEVEL_SQL = f"""
SELECT ingest_seq, coalesce(us_aqi, aqi) AS x, {level('coalesce(us_aqi, aqi)')} AS level,
  CASE {level('coalesce(us_aqi, aqi)')} {" ".join(f"WHEN '{k}' THEN '{v}'" for k, v in config.AQI_LEVEL_COLORS.items())}
  END AS color
FROM air_readings
"""


def aqi_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six-band analysis category of each reading with a value."""
    r = tables.readings(spark, data_dir)
    x = F.coalesce(F.col("us_aqi"), F.col("aqi"))
    return r.where(x.isNotNull()).select("ingest_seq", x.alias("x"), aqi_fn.aqi_category(x).alias("category"))


AQI_CATEGORY_SQL = f"""
SELECT ingest_seq, coalesce(us_aqi, aqi) AS x, {category('coalesce(us_aqi, aqi)')} AS category
FROM air_readings WHERE coalesce(us_aqi, aqi) IS NOT NULL
"""


def analysis_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw readings for analysis with a display AQI and its band, repeats kept."""
    r = rd.display_aqi(tables.readings(spark, data_dir)).where(F.col("aqi_display").isNotNull())
    return r.select("ingest_seq", "station_id", "timestamp", "aqi_display",
                    aqi_fn.aqi_category("aqi_display").alias("category"))


ANALYSIS_SCAN_SQL = f"""
SELECT ingest_seq, station_id, timestamp, coalesce(us_aqi, aqi) AS aqi_display,
       {category('coalesce(us_aqi, aqi)')} AS category
FROM air_readings WHERE coalesce(us_aqi, aqi) IS NOT NULL
"""


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and null count of every column of the readings table."""
    r = tables.readings(spark, data_dir)
    aggs = [F.count(F.lit(1)).alias("_rows")] + [F.count_if(F.col(c).isNull()).alias(c) for c in r.columns]
    wide = r.agg(*aggs)
    stack = ", ".join(f"'{c}', `{c}`" for c in r.columns)
    return wide.selectExpr(f"stack({len(r.columns)}, {stack}) AS (column_name, nulls)", "_rows AS rows").select(
        "column_name", F.col("rows").cast("bigint"), F.col("nulls").cast("bigint"))


NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) - count(\"{c}\") AS nulls FROM air_readings"
    for c in ["ingest_seq", "station_id", "timestamp", "received_at", "aqi", "us_aqi", "co", "no", "no2",
              "o3", "so2", "pm2_5", "pm10", "nh3", "source"]
)


def target_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station: train on ``us_aqi`` when it has values, else ``aqi`` rescaled if it looks 1-5."""
    r = tables.readings(spark, data_dir)
    s = r.groupBy("station_id").agg(
        F.count("us_aqi").alias("_n_us"),
        F.percentile(F.col("aqi"), F.lit(0.95)).alias("_p95"),
    )
    use_us = F.col("_n_us") > 0
    p95 = F.when(use_us, F.lit(None).cast("double")).otherwise(F.col("_p95"))
    return s.select(
        "station_id",
        F.when(use_us, F.lit("us_aqi")).otherwise(F.lit("aqi")).alias("choice"),
        p95.alias("p95"),
        F.when(~use_us & (F.col("_p95") <= 10), F.lit(50)).otherwise(F.lit(1)).cast("int").alias("factor"),
    )


TARGET_SCALE_SQL = """
SELECT station_id,
  CASE WHEN count(us_aqi) > 0 THEN 'us_aqi' ELSE 'aqi' END AS choice,
  CASE WHEN count(us_aqi) > 0 THEN NULL ELSE quantile_cont(aqi, 0.95) END AS p95,
  CAST(CASE WHEN count(us_aqi) = 0 AND quantile_cont(aqi, 0.95) <= 10 THEN 50 ELSE 1 END AS INTEGER) AS factor
FROM air_readings GROUP BY station_id
"""


# ---------------------------------------------------------------- daily tables

def daily_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily feature table from the hourly feature rows."""
    hourly = ft.add_hourly_features(clean(spark, data_dir)).dropna("any", subset=ft.HOURLY_COLUMNS)
    return ft.daily_features(hourly)


DAILY_FEATURES_SQL = hourly_sql() + """,
h AS (SELECT * FROM f WHERE COLUMNS(*) IS NOT NULL),
d AS (
  SELECT station_id, date, avg(us_aqi) AS us_aqi, max(us_aqi) AS us_aqi_max, stddev_samp(us_aqi) AS us_aqi_std,
         avg(pm2_5) AS pm2_5, avg(pm10) AS pm10, avg(co) AS co, avg(no2) AS no2, avg(o3) AS o3, avg(aqi) AS aqi
  FROM h GROUP BY station_id, date
),
e AS (
  SELECT *, CAST(isodow(date) - 1 AS INTEGER) AS day_of_week, CAST(month(date) AS INTEGER) AS month,
    CASE WHEN isodow(date) >= 6 THEN 1 ELSE 0 END AS is_weekend,
    lag(us_aqi, 1) OVER w AS aqi_lag_1d, lag(us_aqi, 3) OVER w AS aqi_lag_3d, lag(us_aqi, 7) OVER w AS aqi_lag_7d,
    CASE WHEN count(us_aqi) OVER w3 = 3 THEN avg(us_aqi) OVER w3 END AS aqi_rolling_3d,
    CASE WHEN count(us_aqi) OVER w7 = 7 THEN avg(us_aqi) OVER w7 END AS aqi_rolling_7d,
    CASE WHEN count(pm2_5) OVER w7 = 7 THEN avg(pm2_5) OVER w7 END AS pm25_rolling_7d,
    CASE WHEN count(pm10) OVER w7 = 7 THEN avg(pm10) OVER w7 END AS pm10_rolling_7d,
    CASE WHEN count(co) OVER w7 = 7 THEN avg(co) OVER w7 END AS co_rolling_7d,
    us_aqi - lag(us_aqi, 1) OVER w AS aqi_change_1d, us_aqi - lag(us_aqi, 3) OVER w AS aqi_change_3d
  FROM d
  WINDOW w AS (PARTITION BY station_id ORDER BY date),
         w3 AS (PARTITION BY station_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW),
         w7 AS (PARTITION BY station_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
)
SELECT station_id, date, us_aqi, us_aqi_max, us_aqi_std, pm2_5, pm10, co, no2, o3, aqi, day_of_week, month,
       is_weekend, aqi_lag_1d, aqi_lag_3d, aqi_lag_7d, aqi_rolling_3d, aqi_rolling_7d, pm25_rolling_7d,
       pm10_rolling_7d, co_rolling_7d, aqi_change_1d, aqi_change_3d
FROM e WHERE COLUMNS(*) IS NOT NULL
"""


def horizon_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean AQI clipped to 0..500 and its values 0 to 3 observed dates ahead."""
    return ft.horizon_targets(clean(spark, data_dir))


_TARGETS_CTE = f"""
td AS (
  SELECT station_id, CAST(timezone(tz, timestamp) AS DATE) AS date,
         avg({clip('coalesce(us_aqi, ' + pm25_index('pm2_5') + ')')}) AS target_day_0
  FROM clean GROUP BY 1, 2
),
targets AS (
  SELECT station_id, date, target_day_0,
    lead(target_day_0, 1) OVER w AS target_day_1, lead(target_day_0, 2) OVER w AS target_day_2,
    lead(target_day_0, 3) OVER w AS target_day_3
  FROM td WINDOW w AS (PARTITION BY station_id ORDER BY date)
)"""

HORIZON_TARGETS_SQL = f"""
WITH {CLEAN_CTE.strip()},
{_TARGETS_CTE.strip()}
SELECT * FROM targets
"""


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly feature rows labelled with the four daily targets of their local date."""
    return ft.training_set(clean(spark, data_dir))


# Complete hourly rows with their four targets.
TRAINING_CTE = hourly_sql() + f""",
{_TARGETS_CTE.strip()},
training AS (
  SELECT f.station_id, f.timestamp, f.date, {", ".join(config.FEATURE_COLUMNS)}, {", ".join(config.TARGET_COLUMNS)}
  FROM (SELECT * FROM f WHERE COLUMNS(*) IS NOT NULL) f
  JOIN (SELECT * FROM targets WHERE COLUMNS(*) IS NOT NULL) t ON t.station_id = f.station_id AND t.date = f.date
)"""

TRAINING_SET_SQL = TRAINING_CTE + "\nSELECT * FROM training"


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 18 model inputs in fixed order and the four targets as arrays."""
    return ft.feature_matrix(ft.labelled_rows(clean(spark, data_dir)))


FEATURE_MATRIX_SQL = TRAINING_CTE + f"""
SELECT station_id, timestamp, [{", ".join(f"CAST({c} AS DOUBLE)" for c in config.FEATURE_COLUMNS)}] AS features,
       [{", ".join(config.TARGET_COLUMNS)}] AS targets
FROM training"""


def daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and local day: mean, peak and spread of AQI and mean pollutants."""
    from aircast.operators import daily
    return daily.daily_rollup(clean(spark, data_dir))


DAILY_ROLLUP_SQL = f"""
WITH {CLEAN_CTE.strip()},
v AS (SELECT station_id, CAST(timezone(tz, timestamp) AS DATE) AS date,
             coalesce(us_aqi, {pm25_index('pm2_5')}) AS aqi, pm2_5, pm10, co, no2, o3 FROM clean)
SELECT station_id, date, avg(aqi) AS aqi_mean, max(aqi) AS aqi_max, stddev_samp(aqi) AS aqi_std,
       avg(pm2_5) AS pm2_5, avg(pm10) AS pm10, avg(co) AS co, avg(no2) AS no2, avg(o3) AS o3
FROM v GROUP BY station_id, date
"""


def daily_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense local-day calendar of mean AQI, PM2.5 and PM10; empty days are nulls."""
    from aircast.operators import daily
    return daily.daily_resample(clean(spark, data_dir))


DAILY_RESAMPLE_SQL = f"""
WITH {CLEAN_CTE.strip()},
v AS (SELECT station_id, CAST(timezone(tz, timestamp) AS DATE) AS date,
             coalesce(us_aqi, {pm25_index('pm2_5')}) AS aqi, pm2_5, pm10 FROM clean),
m AS (SELECT station_id, avg(aqi) AS aqi, avg(pm2_5) AS pm2_5, avg(pm10) AS pm10, date FROM v GROUP BY station_id, date),
cal AS (
  SELECT station_id, CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date
  FROM v GROUP BY station_id
)
SELECT cal.station_id, cal.date, m.aqi, m.pm2_5, m.pm10
FROM cal LEFT JOIN m ON cal.station_id = m.station_id AND cal.date = m.date
"""


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-day trailing mean of daily AQI on a dense local calendar."""
    from aircast.operators import daily
    shown = rd.shown_values(tables.readings(spark, data_dir), tables.stations(spark, data_dir))
    return daily.daily_trend(daily.daily_shown_means(shown))


DAILY_TREND_SQL = f"""
WITH {KNOWN_CTE.strip()},
v AS (SELECT station_id, CAST(timezone(tz, timestamp) AS DATE) AS date, coalesce(us_aqi, aqi) AS value
      FROM known WHERE coalesce(us_aqi, aqi) IS NOT NULL),
m AS (SELECT station_id, date, avg(value) AS daily_mean FROM v GROUP BY 1, 2),
cal AS (
  SELECT station_id, CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date
  FROM v GROUP BY station_id
),
j AS (SELECT cal.station_id, cal.date, m.daily_mean FROM cal LEFT JOIN m ON cal.station_id = m.station_id AND cal.date = m.date)
SELECT station_id, date, daily_mean,
  avg(daily_mean) OVER (PARTITION BY station_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS trend_7d
FROM j
"""


# ---------------------------------------------------------------- latest rows

def latest_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest hourly feature row of every station."""
    full = ft.add_hourly_features(clean(spark, data_dir))
    needed = ["aqi", "aqi_lag_1", "aqi_lag_24", "aqi_lag_48", "aqi_lag_72", "aqi_rolling_24"] + config.POLLUTANTS
    rows = full.dropna("any", subset=needed)
    cols = ["timestamp", "aqi", "pm2_5", "pm10", "aqi_lag_1", "aqi_lag_24", "aqi_rolling_24"]
    latest = rows.groupBy("station_id").agg(F.max_by(F.struct(*cols), "timestamp").alias("_r"))
    return latest.select("station_id", *[F.col(f"_r.{c}").alias(c) for c in cols])


LATEST_FEATURE_ROWS_SQL = f"""
WITH {CLEAN_CTE.strip()},
hr AS (SELECT station_id, timestamp, coalesce(us_aqi, {pm25_index('pm2_5')}) AS aqi, co, no, no2, o3, so2, pm2_5, pm10, nh3 FROM clean),
hl AS (
  SELECT *, lag(aqi, 1) OVER w AS aqi_lag_1, lag(aqi, 24) OVER w AS aqi_lag_24,
    lag(aqi, 48) OVER w AS aqi_lag_48, lag(aqi, 72) OVER w AS aqi_lag_72,
    CASE WHEN count(aqi) OVER w24 = 24 THEN avg(aqi) OVER w24 END AS aqi_rolling_24
  FROM hr
  WINDOW w AS (PARTITION BY station_id ORDER BY timestamp),
         w24 AS (PARTITION BY station_id ORDER BY timestamp ROWS BETWEEN 23 PRECEDING AND CURRENT ROW)
),
ok AS (SELECT * FROM hl WHERE COLUMNS(*) IS NOT NULL)
SELECT station_id, timestamp, aqi, pm2_5, pm10, aqi_lag_1, aqi_lag_24, aqi_rolling_24
FROM (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY timestamp DESC) AS rn FROM ok) WHERE rn = 1
"""


def recent_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station the newest 500 feature rows to explain and the newest 2,000 as background."""
    hourly = ft.hourly_features(clean(spark, data_dir)).select("station_id", "timestamp")
    return ft_recent_rows(hourly)


def ft_recent_rows(hourly: DataFrame, explain_rows: int = 500, background_rows: int = 2000) -> DataFrame:
    """Rank each station's rows newest first and tag the two sets; a row may be in both.

    The rank filter becomes a per-partition group limit, so only the newest
    rows of each station survive the sort.
    """
    w = Window.partitionBy("station_id").orderBy(F.col("timestamp").desc())
    ranked = hourly.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= max(explain_rows, background_rows))
    sets = F.array(
        F.when(F.col("_rank") <= explain_rows, F.lit("explain")),
        F.when(F.col("_rank") <= background_rows, F.lit("background")),
    )
    return ranked.select("station_id", "timestamp", F.explode(F.array_compact(sets)).alias("set"))


RECENT_ROWS_SQL = hourly_sql() + """,
h AS (SELECT station_id, timestamp FROM f WHERE COLUMNS(*) IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY timestamp DESC) AS rk FROM h)
SELECT station_id, timestamp, 'explain' AS set FROM r WHERE rk <= 500
UNION ALL
SELECT station_id, timestamp, 'background' AS set FROM r WHERE rk <= 2000
"""
