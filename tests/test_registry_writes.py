"""The registry table that publishing writes, and correlations of nearly constant sensors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from aircast.functions import stats
from aircast.operators import features
from aircast.operators import registry as reg
from aircast.plans import registry
from aircast.sources import tables


def landed(spark, small_dir, tmp_path, drop_newest_line=False):
    runs, lines = tables.model_runs(spark, small_dir), tables.metric_rows(spark, small_dir)
    newest = lines.agg(F.max("file_name")).first()[0]
    lines = lines.where(F.col("file_name") == newest).dropDuplicates(["model"])
    complete = lines.limit(0)
    for i, (label, name) in enumerate([("Ridge Regression", "a"), ("Random Forest", "b"), ("Gradient Boosting", "c"), ("MLP Network", "d")]):
        if drop_newest_line and name == "d":
            continue
        complete = complete.unionByName(lines.limit(1).withColumns({"model": F.lit(label), "line_no": F.lit(i + 2)}))
    runs.write.parquet(f"{tmp_path}/model_runs.parquet")
    complete.write.parquet(f"{tmp_path}/metric_rows.parquet")
    return runs


def test_published_models_stay_servable(spark, small_dir, tmp_path):
    runs = landed(spark, small_dir, tmp_path)
    assert registry.registry_sync(spark, str(tmp_path), f"{tmp_path}/out").count() == 4
    written = spark.read.parquet(f"{tmp_path}/out/model_runs")
    assert written.schema["metrics"].dataType == runs.schema["metrics"].dataType
    assert written.count() == written.select("record_id").distinct().count()
    # A record's path is one that its run wrote, never a made-up one.
    known = {(r.run_id, r.registry_name): r.artifact_path for r in runs.collect() if r.artifact_path}
    new = written.join(runs.select("record_id"), "record_id", "left_anti").collect()
    assert {r.registry_name: r.artifact_path for r in new} == {r.registry_name: known.get((r.run_id, r.registry_name)) for r in new}
    assert reg.leaderboard(written).count() > 0
    assert spark.read.parquet(f"{tmp_path}/out/preflight").columns == ["file_name", "registry_name", "problem"]


def test_blocked_publishing_changes_nothing(spark, small_dir, tmp_path):
    runs = landed(spark, small_dir, tmp_path, drop_newest_line=True)
    assert registry.registry_sync(spark, str(tmp_path), f"{tmp_path}/out").count() == 0
    assert spark.read.parquet(f"{tmp_path}/out/model_runs").exceptAll(runs.select("*")).count() == 0
    assert spark.read.parquet(f"{tmp_path}/out/model_runs").count() == runs.count()


def test_correlation_with_a_large_offset_and_rare_blips(spark):
    rng = np.random.default_rng(1)
    x = 1000.7 + 0.01 * (rng.random(20_000) < 0.001)
    y = rng.normal(50, 10, 20_000)
    rows = spark.createDataFrame([(1, float(a), float(b), 3.3) for a, b in zip(x, y)], "k long, x double, y double, same double")
    found = stats.pairwise_moments(rows, ["k"], ["x", "y", "same"], [("x", "y"), ("y", "same")])
    r, constant = found.select(stats.pair_correlation("p0"), stats.pair_correlation("p1")).first()
    assert r == pytest.approx(np.corrcoef(x, y)[0, 1], abs=1e-9) and constant is None


def test_absent_index_is_copied(spark):
    df = spark.createDataFrame([(7.0, 2.0)], "us_aqi double, co double")
    row = df.select(features.feature_vector_columns(df)).first()
    assert (row.aqi, row.co, row.so2) == (7.0, 2.0, 0.0)
