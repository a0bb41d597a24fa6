"""Jobs that watch the feeds and the air: coverage, outages, provider bias, episodes and cities."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from aircast import config
from aircast.functions import timefmt
from aircast.operators import coverage, neighbours, outlook, providers
from aircast.operators import readings as rd
from aircast.plans.features import DAILY_ROLLUP_SQL, daily_rollup
from aircast.plans.payloads import FALLBACK_CTE, element_sql
from aircast.plans.sqlparts import CLEAN_CTE, level, pm25_index
from aircast.sources import tables

# End of the period in which hours can be missing (replaces the wall clock).
PLAN_END = dt.datetime(2027, 1, 1, 0, 0, 0)


def reading_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and local day, hours present, revised and late."""
    return coverage.reading_coverage(tables.readings(spark, data_dir), tables.stations(spark, data_dir))


READING_COVERAGE_SQL = """
WITH r AS (SELECT a.station_id, timestamp, timezone(s.timezone, timestamp) AS lt, ingest_seq, received_at
           FROM air_readings a JOIN stations s ON s.station_id = a.station_id),
t AS (SELECT station_id, timestamp, lt, count(DISTINCT ingest_seq) AS versions FROM r GROUP BY ALL),
rev AS (SELECT DISTINCT station_id, date_trunc('hour', lt) AS h FROM t WHERE versions > 1),
intime AS (SELECT DISTINCT station_id, date_trunc('hour', lt) AS h FROM r WHERE received_at <= timestamp + INTERVAL 24 HOUR),
present AS (SELECT DISTINCT station_id, date_trunc('hour', lt) AS h FROM r),
d AS (SELECT p.station_id, CAST(p.h AS DATE) AS date, count(*) AS hours_present, count(rev.h) AS hours_revised,
             count(*) - count(intime.h) AS hours_late
      FROM present p LEFT JOIN rev ON rev.station_id = p.station_id AND rev.h = p.h
      LEFT JOIN intime ON intime.station_id = p.station_id AND intime.h = p.h GROUP BY 1, 2),
cal AS (SELECT station_id, CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date
        FROM d GROUP BY station_id)
SELECT station_id, date, CAST(coalesce(hours_present, 0) AS INTEGER) AS hours_present,
       CAST(coalesce(hours_revised, 0) AS INTEGER) AS hours_revised, CAST(coalesce(hours_late, 0) AS INTEGER) AS hours_late
FROM cal LEFT JOIN d USING (station_id, date)
"""


def outage_backfill_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request ranges over the hours that each station is missing."""
    return coverage.missing_ranges(tables.readings(spark, data_dir), tables.stations(spark, data_dir), timefmt.instant(PLAN_END))


OUTAGE_BACKFILL_PLAN_SQL = f"""
WITH hours AS (SELECT DISTINCT a.station_id, CAST(floor(epoch(timestamp) / 3600) AS BIGINT) AS h
               FROM air_readings a JOIN stations s ON s.station_id = a.station_id),
span AS (SELECT station_id, min(h) AS lo FROM hours GROUP BY 1),
missing AS (SELECT station_id, h FROM (
              SELECT station_id, unnest(range(lo + 1, CAST(epoch(TIMESTAMPTZ '{PLAN_END:%Y-%m-%d %H:%M:%S}+00') / 3600 AS BIGINT))) AS h FROM span)
            ANTI JOIN hours USING (station_id, h)),
gaps AS (SELECT station_id, h, h - row_number() OVER (PARTITION BY station_id ORDER BY h) AS gap FROM missing),
placed AS (SELECT station_id, h, min(h) OVER (PARTITION BY station_id, gap) AS first FROM gaps)
SELECT station_id, to_timestamp(min(h) * 3600) AS range_start, to_timestamp((max(h) + 1) * 3600 - 1) AS range_end,
       CAST(count(*) AS INTEGER) AS missing_hours, to_timestamp(first * 3600) AS gap_start
FROM placed GROUP BY station_id, first, (h - first) // {coverage.REQUEST_HOURS}
"""


def neighbour_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's missing hours, estimated from its nearest stations."""
    readings, stations = tables.readings(spark, data_dir), tables.stations(spark, data_dir)
    needed = readings.select("station_id", "timestamp", "ingest_seq", "us_aqi", "pm2_5")
    return neighbours.neighbour_gap_fill(rd.clean_readings(needed, stations), stations)


NEIGHBOUR_GAP_FILL_SQL = f"""
WITH {CLEAN_CTE.strip()},
v AS (SELECT station_id, date_trunc('hour', timestamp) AS h, avg(coalesce(us_aqi, {pm25_index('pm2_5')})) AS v
      FROM clean GROUP BY 1, 2 HAVING v IS NOT NULL),
cal AS (SELECT station_id, unnest(generate_series(min(h), max(h), INTERVAL 1 HOUR)) AS h FROM v GROUP BY station_id),
missing AS (SELECT * FROM cal ANTI JOIN v USING (station_id, h)),
s AS (SELECT station_id, radians(latitude) AS lat, radians(longitude) AS lon FROM stations
      WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
pairs AS (SELECT a.station_id, b.station_id AS other, 2 * {neighbours.EARTH_KM} * asin(least(1, sqrt(
            sin((b.lat - a.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ** 2))) AS km
          FROM s a JOIN s b ON a.station_id <> b.station_id),
near AS (SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY km, other) <= {neighbours.NEIGHBOURS})
SELECT m.station_id, m.h AS timestamp, sum(v.v / greatest(km, 1)) / sum(1 / greatest(km, 1)) AS aqi,
       CAST(count(*) AS INTEGER) AS neighbours, min(km) AS nearest_km
FROM missing m JOIN near n ON n.station_id = m.station_id JOIN v ON v.station_id = n.other AND v.h = m.h
GROUP BY m.station_id, m.h
"""


def pollution_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spells of consecutive days at or above the alert threshold."""
    return outlook.pollution_episodes(daily_rollup(spark, data_dir))


POLLUTION_EPISODES_SQL = f"""
WITH d AS (SELECT station_id, date, round(aqi_mean, 6) AS aqi FROM ({DAILY_ROLLUP_SQL.strip()})),
bad AS (SELECT * FROM d WHERE aqi >= {config.ALERT_MIN_AQI}),
starts AS (SELECT b.*, NOT EXISTS (SELECT 1 FROM bad p WHERE p.station_id = b.station_id AND p.date = b.date - 1) AS new FROM bad b),
runs AS (SELECT *, sum(CAST(new AS INTEGER)) OVER (PARTITION BY station_id ORDER BY date) AS run FROM starts)
SELECT station_id, min(date) AS start_date, max(date) AS end_date, CAST(count(*) AS INTEGER) AS days, avg(aqi) AS mean_aqi,
       max(aqi) AS peak_aqi, arg_min(date, (-aqi, date)) AS peak_date,
       CASE WHEN max(aqi) >= 200 THEN 'Hazardous' WHEN max(aqi) >= 150 THEN 'Unhealthy'
            ELSE 'Unhealthy for Sensitive Groups' END AS level
FROM runs GROUP BY station_id, run
"""


def city_daily_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily AQI of each city over all its stations, with its band and worst station."""
    return outlook.city_daily_aqi(daily_rollup(spark, data_dir), tables.stations(spark, data_dir))


CITY_DAILY_AQI_SQL = f"""
WITH d AS (SELECT s.country_code, lower(trim(s.city)) AS city, r.date, r.station_id, r.aqi_mean AS aqi
           FROM ({DAILY_ROLLUP_SQL.strip()}) r JOIN stations s ON s.station_id = r.station_id WHERE r.aqi_mean IS NOT NULL),
g AS (SELECT country_code, city, date, count(*) AS stations, round(avg(aqi), 6) AS city_aqi,
             arg_min(station_id, (-aqi, station_id)) AS worst_station, max(aqi) AS worst_aqi
      FROM d GROUP BY 1, 2, 3)
SELECT country_code, city, date, stations, city_aqi, {level("city_aqi")} AS level, worst_station, worst_aqi FROM g
"""


def provider_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the two providers' values differ where both delivered the same station and hour."""
    return providers.provider_bias(tables.api_responses(spark, data_dir), tables.stations(spark, data_dir))


def _provider_bias_sql() -> str:
    fallback = {"us_aqi": "us_aqi", "co": "carbon_monoxide", "no2": "nitrogen_dioxide", "o3": "ozone", "so2": "sulphur_dioxide",
                "pm2_5": "pm2_5", "pm10": "pm10"}

    def component(name: str) -> str:
        return f"CAST(json_extract(e, '$.components.{name}') AS DOUBLE)"

    def newest(rows: str) -> str:
        return f"""(SELECT * FROM {rows} QUALIFY row_number() OVER (
    PARTITION BY station_id, timestamp ORDER BY fetched_at DESC, response_id DESC, pos DESC) = 1)"""

    return f"""
WITH {FALLBACK_CTE.strip()},
p AS (
  SELECT station_id, response_id, fetched_at, pos, to_timestamp(CAST(json_extract(e, '$.dt') AS BIGINT)) AS timestamp,
    {pm25_index(component("pm2_5"))} AS us_aqi, {", ".join(f"{component(c)} AS {c}" for c in fallback if c != "us_aqi")}
  FROM (SELECT r.station_id, r.response_id, r.fetched_at, unnest(l) AS e, unnest(range(len(l))) AS pos
        FROM (SELECT *, json_extract(body, '$.list[*]') AS l FROM api_responses
              WHERE provider = 'openweather' AND kind = 'history' AND http_status = 200 AND json_valid(body)) r
        JOIN stations s ON s.station_id = r.station_id)),
q AS (
  SELECT fe.station_id, response_id, r.fetched_at, pos, timezone(tz, CAST(text AS TIMESTAMP)) AS timestamp,
    {", ".join(f"{element_sql(a)} AS {c}" for c, a in fallback.items())}
  FROM fe JOIN api_responses r USING (response_id)),
pairs AS (SELECT a.station_id, {", ".join(f"a.{c} AS x_{c}, b.{c} AS y_{c}" for c in fallback)}
          FROM {newest("p")} a JOIN {newest("q")} b ON b.station_id = a.station_id AND b.timestamp = a.timestamp),
long AS ({" UNION ALL ".join(f"SELECT station_id, '{c}' AS variable, x_{c} AS x, y_{c} AS y FROM pairs" for c in fallback)}),
g AS (SELECT station_id, variable, x, y, x IS NOT NULL AND y IS NOT NULL AS paired FROM long)
SELECT station_id, variable, count(*) FILTER (paired) AS n, avg(y - x) AS mean_diff, sqrt(avg((y - x) * (y - x))) AS rms_diff,
  CASE WHEN count(*) FILTER (paired) >= 2 AND min(x) FILTER (paired) < max(x) FILTER (paired)
        AND min(y) FILTER (paired) < max(y) FILTER (paired) THEN corr(y, x) END AS r
FROM g GROUP BY station_id, variable
"""


PROVIDER_BIAS_SQL = _provider_bias_sql()
