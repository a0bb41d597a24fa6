"""Provider comparison on responses made up for the test."""

import datetime as dt
import json

from aircast.operators import providers


def test_constant_values_have_no_correlation(spark):
    hours = range(3)
    first = json.dumps({"list": [{"dt": 1735689600 + 3600 * h, "main": {"aqi": 1}, "components": {"co": 200.0, "o3": 10.0 + h}} for h in hours]})
    second = json.dumps({"hourly": {"time": [f"2025-01-01T0{h}:00" for h in hours], "carbon_monoxide": [210.0] * 3, "ozone": [12.0, 14.0, 16.0]}})
    at = dt.datetime(2025, 1, 2)
    responses = spark.createDataFrame(
        [(1, 7, "openweather", "history", at, at, at, 200, first), (2, 7, "openmeteo", "history", at, at, at, 200, second)],
        "response_id long, station_id long, provider string, kind string, range_start timestamp, range_end timestamp, fetched_at timestamp, http_status int, body string")
    stations = spark.createDataFrame([(7, "UTC")], "station_id long, timezone string")
    found = {r.variable: r for r in providers.provider_bias(responses, stations).collect()}
    assert (found["co"].n, found["co"].mean_diff, found["co"].r) == (3, 10.0, None)
    assert abs(found["o3"].r - 1) < 1e-12
