"""Shared DuckDB SQL fragments for the reference queries that test the jobs.

The reference queries read the landed tables registered as views under their
own names and state the same results in plain SQL.
"""

from __future__ import annotations

from aircast import config


def pm25_index(c: str) -> str:
    """SQL for the US AQI of a PM2.5 expression (breakpoint table, half up to 1 decimal)."""
    parts = [f"CASE WHEN ({c}) IS NULL OR ({c}) < 0 THEN NULL"]
    for c_lo, c_hi, i_lo, i_hi in config.PM25_BREAKPOINTS:
        slope = (i_hi - i_lo) / (c_hi - c_lo)
        parts.append(
            f" WHEN ({c}) >= {c_lo!r} AND ({c}) <= {c_hi!r}"
            f" THEN round({slope!r} * (({c}) - {c_lo!r}) + {float(i_lo)!r}, 1)"
        )
    parts.append(f" ELSE {config.AQI_CEILING!r} END")
    return "".join(parts)


def normalized(x: str, pm25: str) -> str:
    """SQL for an AQI of either scale on the US scale, filled from PM2.5."""
    return (
        f"CASE WHEN ({x}) IS NULL THEN (CASE WHEN ({pm25}) < 0 THEN 500.0 ELSE {pm25_index(pm25)} END)"
        f" WHEN ({x}) > 10 THEN ({x}) ELSE least(greatest(({x}) * 50.0, 0.0), 500.0) END"
    )


def calibrated(x: str, ref: str) -> str:
    """SQL for an AQI pulled toward a station's reference (96 if null)."""
    ref = f"coalesce({ref}, {config.DEFAULT_REFERENCE_AQI!r})"
    return (f"CASE WHEN ({x}) > {ref} * 1.3 THEN least(greatest({ref} + (({x}) - {ref}) * 0.15, 0.0), 500.0)"
            f" WHEN ({x}) < {ref} * 0.5 THEN (({x}) + {ref}) / 2.0 ELSE ({x}) END")


def clip(x: str, lo: float = 0.0, hi: float = 500.0) -> str:
    """Null-safe clamp (``least``/``greatest`` skip nulls)."""
    return f"CASE WHEN ({x}) IS NOT NULL THEN least(greatest(({x}), {lo!r}), {hi!r}) END"


def level(x: str) -> str:
    return (
        f"CASE WHEN ({x}) IS NULL THEN 'N/A' WHEN ({x}) <= 50 THEN 'Good' WHEN ({x}) <= 100 THEN 'Moderate'"
        f" WHEN ({x}) <= 150 THEN 'Unhealthy for Sensitive Groups' WHEN ({x}) <= 200 THEN 'Unhealthy'"
        f" ELSE 'Hazardous' END"
    )


def category(x: str) -> str:
    return (
        f"CASE WHEN ({x}) BETWEEN 0 AND 50 THEN 'Good' WHEN ({x}) BETWEEN 51 AND 100 THEN 'Moderate'"
        f" WHEN ({x}) BETWEEN 101 AND 150 THEN 'Unhealthy for Sensitive Groups'"
        f" WHEN ({x}) BETWEEN 151 AND 200 THEN 'Unhealthy' WHEN ({x}) BETWEEN 201 AND 300 THEN 'Very Unhealthy'"
        f" ELSE 'Hazardous' END"
    )


def clean_cte(condition: str = "true") -> str:
    """De-duplicated readings ``r`` of registered stations that fit a condition, with zone and reference."""
    return f"""
clean AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT r.*, s.timezone AS tz, s.reference_aqi,
           row_number() OVER (PARTITION BY r.station_id, r.timestamp ORDER BY r.ingest_seq DESC) AS rn
    FROM air_readings r JOIN stations s ON r.station_id = s.station_id WHERE {condition}
  ) WHERE rn = 1
)"""


CLEAN_CTE = clean_cte()

# Readings of registered stations, not de-duplicated.
KNOWN_CTE = """
known AS (
  SELECT r.*, s.timezone AS tz, s.reference_aqi
  FROM air_readings r JOIN stations s ON r.station_id = s.station_id
)"""
