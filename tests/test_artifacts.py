"""Stored models, the monthly backtest and drift against plain versions, on made-up rows."""

import datetime as dt

import numpy as np
import pytest

from aircast import config
from aircast.models import backtest, drift
from aircast.operators.features import align_features

FEATURES, TARGETS = config.FEATURE_COLUMNS, config.TARGET_COLUMNS


@pytest.fixture(scope="module")
def rows(spark):
    """Two stations over 150 days, one row a day; ``so2`` is constant."""
    rng = np.random.default_rng(3)
    made = []
    for station in (1, 2):
        days = [dt.date(2025, 1, 1) + dt.timedelta(days=int(d)) for d in np.flatnonzero(rng.random(150) < 0.9)]
        for i, day in enumerate(days[:-3]):
            x = rng.normal(50, 20, len(FEATURES))
            x[FEATURES.index("so2")] = 0.1
            y = x[:4] + 0.5 * x[4:8] + rng.normal(0, 3, 4)
            made.append((station, dt.datetime.combine(day, dt.time(5)), day, days[i + 3], "train" if i < 90 else "test", *map(float, x), *map(float, y)))
    schema = "station_id long, timestamp timestamp, date date, known_date date, role string, " + ", ".join(f"{c} double" for c in FEATURES + TARGETS)
    return spark.createDataFrame(made, schema).repartition(4).persist()


def test_too_few_rows_give_no_months(rows):
    assert backtest.monthly_backtest(rows, fewest=10_000).count() == 0
    assert backtest.monthly_backtest(rows.where("false")).count() == 0


def test_drift_without_test_rows_is_empty(rows):
    assert drift.feature_drift(rows.where("role = 'train'")).count() == 0
    found = {r.feature: r for r in drift.feature_drift(rows).collect()}
    assert len(found) == 18 and found["so2"].distance == 0 and abs(found["so2"].shift) < 1e-9


def test_absent_inputs_are_filled(spark):
    df = spark.createDataFrame([(1, None, 7.0, 2.0, "x")], "station_id long, timestamp timestamp, us_aqi double, co double, extra string")
    assert align_features(df).first().features == [7.0, 2.0] + [0.0] * 16
