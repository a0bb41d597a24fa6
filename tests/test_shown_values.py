"""Readings are added up per station and time before they meet the stations."""

import datetime as dt
import re
from decimal import Decimal

from aircast.operators import readings as rd


def test_shown_values_add_up_repeats_and_skip_rows_without_value(spark):
    at = dt.datetime(2027, 1, 1, 5)
    readings = spark.createDataFrame(
        [(1, at, 10.5, None), (1, at, 99.0, 20.0), (1, at, None, None), (2, at, 5.0, None), (3, at, None, None)],
        "station_id long, timestamp timestamp, aqi double, us_aqi double")
    stations = spark.createDataFrame([(1, "UTC"), (3, "UTC")], "station_id long, timezone string")
    rows = rd.shown_values(readings, stations).collect()
    assert [(r.station_id, r.total, r.n, r.timezone) for r in rows] == [(1, Decimal("30.5"), 2, "UTC")]


def test_readings_are_not_shuffled_by_station_alone(spark, small_dir):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shown = rd.shown_values(*[spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("air_readings", "stations")])
        plan = shown._jdf.queryExecution().sparkPlan().toString() + shown._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    shuffles = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan[:plan.rindex("us_aqi")])
    assert any("station_id" in keys and "timestamp" in keys for keys in shuffles)
    scanned = plan[:plan.rindex("us_aqi")].rindex("Exchange hashpartitioning(")
    assert "timestamp" in plan[scanned:].split(")")[0]
