"""Streaming jobs over the landed tables, run until the available input is processed.

Each job keeps its progress in a checkpoint under its output folder; calling
it again with the same ``output_dir`` resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aircast.operators import features as ft
from aircast.plans.features import hourly_sql
from aircast.session import work_path
from aircast.sources import tables
from aircast.streaming import board, ingest, refresh


def current_observation_stream(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Streaming board of each station's newest reading and its band."""
    out = output_dir or work_path(spark, "observation_board")
    q = board.start_board(tables.read_stream(spark, data_dir, "air_readings"), f"{out}/board", f"{out}/checkpoint")
    q.awaitTermination()
    return board.read_board(spark, f"{out}/board")


CURRENT_OBSERVATION_STREAM_SQL = """
SELECT station_id, timestamp, ingest_seq, coalesce(us_aqi, aqi) AS x,
  CASE WHEN coalesce(us_aqi, aqi) IS NULL THEN 'N/A' WHEN coalesce(us_aqi, aqi) <= 50 THEN 'Good'
       WHEN coalesce(us_aqi, aqi) <= 100 THEN 'Moderate' WHEN coalesce(us_aqi, aqi) <= 150
       THEN 'Unhealthy for Sensitive Groups' WHEN coalesce(us_aqi, aqi) <= 200 THEN 'Unhealthy' ELSE 'Hazardous' END
    AS level
FROM (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY timestamp DESC, ingest_seq DESC) AS rk
      FROM air_readings) WHERE rk = 1
"""


def payload_stream_ingest(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Streaming ingest of landed primary-provider responses into readings."""
    out = output_dir or work_path(spark, "payload_ingest")
    q = ingest.start_ingest(tables.read_stream(spark, data_dir, "api_responses"), out, f"{out}/checkpoint")
    q.awaitTermination()
    return ingest.read_ingested(spark, out)


PAYLOAD_STREAM_INGEST_SQL = """
WITH b AS (SELECT response_id, station_id, json_extract(body, '$.list[*]') AS l FROM api_responses
           WHERE provider = 'openweather' AND http_status = 200 AND json_valid(body)),
e AS (SELECT response_id, station_id, unnest(l) AS e, unnest(range(len(l))) AS pos FROM b)
SELECT response_id, CAST(pos AS INTEGER) AS pos, station_id,
  to_timestamp(CAST(json_extract(e, '$.dt') AS BIGINT)) AS timestamp,
  CAST(json_extract(e, '$.main.aqi') AS DOUBLE) AS aqi,
  CASE WHEN json_extract(e, '$.components.pm2_5') IS NULL THEN 0.0
       ELSE CAST(json_extract(e, '$.components.pm2_5') AS DOUBLE) END AS pm2_5,
  CASE WHEN json_extract(e, '$.components.pm10') IS NULL THEN 0.0
       ELSE CAST(json_extract(e, '$.components.pm10') AS DOUBLE) END AS pm10,
  'openweather' AS source
FROM e
"""


def incremental_feature_refresh(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Streaming refresh that keeps hourly features equal to the batch result."""
    out = output_dir or work_path(spark, "incremental_refresh")
    stations = tables.stations(spark, data_dir)
    q = refresh.start_refresh(spark, tables.read_stream(spark, data_dir, "air_readings"), stations, out,
                              f"{out}/checkpoint")
    q.awaitTermination()
    return refresh.read_features(spark, out)


INCREMENTAL_FEATURE_REFRESH_SQL = hourly_sql() + """,
g AS (SELECT """ + ", ".join(ft.STORE_COLUMNS) + """ FROM f)
SELECT * FROM g WHERE COLUMNS(*) IS NOT NULL
"""
