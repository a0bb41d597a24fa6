"""Hand-worked boundary cases of the AQI scales, time parsing, features, splits and gates."""

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aircast.functions import aqi, timefmt
from aircast.models import prep
from aircast.operators import features as ft
from aircast.operators import forecast as fc
from aircast.operators import registry as reg


def one_col(spark, values, dtype=T.DoubleType()):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)],
                                 T.StructType([T.StructField("i", T.IntegerType()), T.StructField("x", dtype)]))


def evaluate(spark, values, expr, dtype=T.DoubleType()):
    rows = one_col(spark, values, dtype).select("i", expr.alias("y")).orderBy("i").collect()
    return [r.y for r in rows]


def test_pm25_index_segments_gaps_and_ceiling(spark):
    cases = [None, -1.0, 0.0, 4.5, 9.0, 9.05, 9.1, 20.0, 35.4, 35.45, 100.0, 425.4, 600.0]
    want = [None, None, 0.0, 25.0, 50.0, 500.0, 51.0, 71.3, 100.0, 500.0, 182.2, 500.0, 500.0]
    assert evaluate(spark, cases, aqi.pm25_to_aqi(F.col("x"))) == want


def test_normalize_mixed_scales(spark):
    df = spark.createDataFrame(
        [(0, -2.0, None), (1, 3.0, None), (2, 8.0, None), (3, 10.0, None), (4, 10.1, None), (5, 600.0, None),
         (6, None, 20.0), (7, None, -1.0), (8, None, None)], "i int, x double, p double")
    got = [r.y for r in df.select("i", aqi.normalize_aqi("x", "p").alias("y")).orderBy("i").collect()]
    assert got == [0.0, 150.0, 400.0, 500.0, 10.1, 600.0, 71.3, 500.0, None]


def test_calibration_is_not_monotonic(spark):
    got = evaluate(spark, [None, 40.0, 48.0, 124.0, 125.0, 500.0], aqi.calibrate_aqi(F.col("x")))
    assert got[0] is None
    assert got[1:] == pytest.approx([68.0, 48.0, 124.0, 100.35, 156.6])


def test_health_levels_and_categories(spark):
    assert evaluate(spark, [None, 50.0, 50.5, 200.0, 250.0], aqi.aqi_level(F.col("x"))) == [
        "N/A", "Good", "Moderate", "Unhealthy", "Hazardous"]
    assert evaluate(spark, [50.0, 50.5, 51.0, 250.0, -3.0, 501.0], aqi.aqi_category(F.col("x"))) == [
        "Good", "Hazardous", "Moderate", "Very Unhealthy", "Hazardous", "Hazardous"]


def test_alert_thresholds(spark):
    assert evaluate(spark, [100.5, 101.0, 150.0, 200.0], aqi.alert_level(F.col("x"))) == [
        None, "Unhealthy for Sensitive Groups", "Unhealthy", "Hazardous"]


def test_time_parsing_local_and_utc(spark):
    texts = ["2024-01-01T05:00:00.000Z", "2024-01-01 10:00:00+05:00", "2024-01-01T10:00"]
    df = spark.createDataFrame([(i, t, "Asia/Karachi") for i, t in enumerate(texts)], "i int, t string, tz string")
    rows = df.select("i", timefmt.parse_local("t", "tz").alias("a"), timefmt.parse_utc("t").alias("b")).orderBy("i").collect()
    five, ten = dt.datetime(2024, 1, 1, 5), dt.datetime(2024, 1, 1, 10)
    assert [r.a for r in rows] == [five, five, five]
    assert [r.b for r in rows] == [five, five, ten]
    bad = spark.createDataFrame([("junk", "Asia/Karachi")], "t string, tz string")
    assert bad.select(timefmt.parse_utc("t")).first()[0] is None
    with pytest.raises(Exception):
        bad.select(timefmt.parse_local("t", "tz")).collect()


def hourly_clean(spark, n, zero_at=None, start=dt.datetime(2025, 3, 1)):
    rows = []
    for k in range(n):
        v = 0.0 if k == zero_at else 50.0 + (k % 7)
        rows.append((1, start + dt.timedelta(hours=k), k, 3.0, v, 1.0, 0.5, 2.0, 3.0, 4.0, 20.0, 40.0, 1.0,
                     "openweather", "Asia/Karachi", None))
    schema = ("station_id long, timestamp timestamp, ingest_seq long, aqi double, us_aqi double, co double, "
              "no double, no2 double, o3 double, so2 double, pm2_5 double, pm10 double, nh3 double, source string, "
              "timezone string, reference_aqi double")
    return spark.createDataFrame(rows, schema)


def test_hourly_features_warm_up_and_zero_aqi(spark):
    assert ft.hourly_features(hourly_clean(spark, 72)).count() == 0
    assert ft.hourly_features(hourly_clean(spark, 100)).count() == 28
    assert ft.hourly_features(hourly_clean(spark, 100, zero_at=80)).count() == 27


def test_daily_features_need_seven_prior_days_and_two_readings(spark):
    full = hourly_clean(spark, 24 * 10 + 72, start=dt.datetime(2025, 2, 25, 19))
    hourly = ft.add_hourly_features(full).dropna("any", subset=ft.HOURLY_COLUMNS)
    assert ft.daily_features(hourly).count() == 3
    last = F.max("date").over(Window.partitionBy("station_id"))
    trimmed = hourly.withColumn("_last", last).withColumn(
        "_first_of_last", F.min(F.when(F.col("date") == F.col("_last"), F.col("timestamp"))).over(
            Window.partitionBy("station_id")))
    trimmed = trimmed.where((F.col("date") < F.col("_last")) | (F.col("timestamp") == F.col("_first_of_last")))
    assert ft.daily_features(trimmed.drop("_last", "_first_of_last")).count() == 2


def test_targets_follow_observed_dates(spark):
    rows = []
    for d, mean in enumerate([10.0, 20.0, 30.0, 40.0, 50.0]):
        for h in (6, 7):
            rows.append((1, dt.datetime(2025, 1, 1 + d, h), d * 10 + h, None, mean, 1.0, "Asia/Karachi"))
    clean = spark.createDataFrame(rows, "station_id long, timestamp timestamp, ingest_seq long, aqi double, "
                                        "us_aqi double, pm2_5 double, timezone string")
    t = ft.horizon_targets(clean).orderBy("date").collect()
    assert [t[0][f"target_day_{h}"] for h in range(4)] == [10.0, 20.0, 30.0, 40.0]
    assert sum(1 for r in t if all(r[f"target_day_{h}"] is not None for h in range(4))) == 2


def test_chronological_split_cuts_at_eighty_percent_of_dates(spark):
    rows = [(1, dt.datetime(2025, 1, 1 + d, 12), dt.date(2025, 1, 1 + d)) for d in range(10)]
    df = spark.createDataFrame(rows, "station_id long, timestamp timestamp, date date")
    roles = [r.role for r in prep.chronological_split(df).orderBy("date").collect()]
    assert roles == ["train"] * 8 + ["test"] * 2


def test_validation_split_single_row_is_both(spark):
    df = spark.createDataFrame([(1, dt.datetime(2025, 1, 1))], "station_id long, timestamp timestamp")
    assert sorted(r.role for r in prep.validation_split(df).collect()) == ["fit", "val"]


def test_fit_diagnosis_and_gate(spark):
    d = reg.fit_status(F.col("rmse"), F.col("tr"), F.col("r2"))
    df = spark.createDataFrame([(40.0, 20.0, 0.5), (30.0, 30.0, -0.1)], "rmse double, tr double, r2 double")
    rows = df.select(*[v.alias(k) for k, v in d.items()]).collect()
    assert (rows[0].gap, rows[0].ratio, rows[0].score, rows[0].status) == (20.0, 2.0, 45.0, "overfit-risk")
    assert rows[1].status == "underfit-risk"
    lines = spark.createDataFrame(
        [("metrics/r1/m.csv", 2, "Ridge Regression", "35", "1", "0", "30", "0", "ok", "35", "True"),
         ("metrics/r2/m.csv", 2, "Ridge Regression", "35.01", "1", "0.2", "30", "0", "ok", "35.01", "True")],
        "file_name string, line_no int, model string, rmse string, mae string, r2_score string, "
        "train_rmse string, rmse_gap string, fit_status string, selection_score string, is_best_model string")
    gate = {r.file_name: r.allowed for r in reg.promotion_gate(lines).collect()}
    assert gate == {"metrics/r1/m.csv": True, "metrics/r2/m.csv": False}


def test_leaderboard_orders_published_metrics(spark):
    # Holdout errors of one published training run (RMSE, R2 per model).
    published = [("aqi_ridge_model", 29.1346, 0.3281), ("aqi_rf_model", 33.6957, 0.1012),
                 ("aqi_gbt_model", 33.9861, 0.0851), ("aqi_mlp_model", 30.5359, 0.2643)]
    rows = [(i, "run", n, n, "k", 1, f"m/{n}", 18, dt.datetime(2026, 1, 1), (rmse, r2, rmse))
            for i, (n, rmse, r2) in enumerate(published)]
    rows.append((9, "run", "aqi_scaler", "aqi_scaler", "scaler", 1, "m/s", 0, dt.datetime(2026, 1, 1), None))
    runs = spark.createDataFrame(rows, "record_id long, run_id string, label string, registry_name string, "
                                       "model_kind string, version int, artifact_path string, feature_count int, "
                                       "created_at timestamp, metrics struct<rmse:double,r2:double,selection_score:double>")
    board = [r.registry_name for r in reg.leaderboard(runs).orderBy("rank").collect()]
    assert board == ["aqi_ridge_model", "aqi_mlp_model", "aqi_rf_model", "aqi_gbt_model"]
    best = {r.registry_name: r.is_best for r in reg.best_model(runs).collect()}
    assert best["aqi_ridge_model"] and sum(best.values()) == 1


def test_version_retention_keeps_newest(spark):
    rows = [(i, "r", "aqi_ridge_model", v, dt.datetime(2026, 1, v)) for i, v in enumerate([1, 2, 3, 4])]
    runs = spark.createDataFrame(rows, "record_id long, run_id string, registry_name string, version int, "
                                       "created_at timestamp")
    kept = sorted(r.version for r in reg.retention(runs, 3).where("keep").collect())
    assert kept == [2, 3, 4]
    with pytest.raises(ValueError):
        reg.retention(runs, 0)


def test_curve_blends_neighbouring_horizons_by_local_date(spark):
    forecast = spark.createDataFrame([(1, h, dt.date(2027, 1, 1 + h), v) for h, v in
                                      [(0, 90.0), (1, 100.0), (2, 120.0), (3, 140.0)]],
                                     "station_id long, horizon int, date date, aqi double")
    as_of = timefmt.instant(dt.datetime(2027, 1, 1, 7))  # local noon in a +05:00 zone
    curve = fc.hourly_curve(forecast, as_of)
    stations = spark.createDataFrame([(1, "Asia/Karachi")], "station_id long, timezone string")
    history = spark.createDataFrame([], "station_id long, date date, aqi double")
    got = fc.observed_vs_forecast(history, curve, stations).orderBy("date").collect()
    assert [r.aqi for r in got] == [100.0, 110.0, 130.0, 140.0]


def test_constant_pollutant_has_null_correlation(spark):
    from aircast.operators import analysis
    rows = [(1, k, None, float(k), 5.0, float(k % 3), 1.0, 1.0, 1.0, float(k), 1.0, 1.0) for k in range(10)]
    df = spark.createDataFrame(rows, "station_id long, ingest_seq long, us_aqi double, aqi double, co double, "
                                     "no double, no2 double, o3 double, so2 double, pm2_5 double, pm10 double, nh3 double")
    drivers = {r.pollutant: (r.r, r.rank) for r in analysis.pollutant_drivers(df).collect()}
    assert drivers["co"][0] is None and drivers["pm2_5"][0] == pytest.approx(1.0)
    assert drivers["pm2_5"][1] == 1 and drivers["co"][1] > drivers["no"][1]
