"""Registry and metrics jobs: imports, diagnostics, gates, versions, sync and pruning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aircast import config
from aircast.operators import registry as reg
from aircast.session import work_path
from aircast.sources import tables

_NEWEST_SQL = """
newest AS (SELECT * EXCLUDE (rk) FROM (
  SELECT *, row_number() OVER (PARTITION BY registry_name ORDER BY version DESC, created_at DESC, record_id DESC) AS rk
  FROM model_runs) WHERE rk = 1)"""

_ORDER_SQL = ("CASE registry_name WHEN 'aqi_ridge_model' THEN 1 WHEN 'aqi_rf_model' THEN 2 "
              "WHEN 'aqi_gbt_model' THEN 3 WHEN 'aqi_mlp_model' THEN 4 END")

_LABEL_SQL = ("CASE trim(model) WHEN 'Ridge Regression' THEN 'aqi_ridge_model' WHEN 'Random Forest' THEN 'aqi_rf_model' "
              "WHEN 'Gradient Boosting' THEN 'aqi_gbt_model' WHEN 'MLP Network' THEN 'aqi_mlp_model' END")

_LINES_SQL = """
lines AS (SELECT * EXCLUDE (rk) FROM (
  SELECT * REPLACE (trim(model) AS model),
         row_number() OVER (PARTITION BY file_name, trim(model) ORDER BY line_no DESC) AS rk
  FROM metric_rows WHERE trim(model) <> '') WHERE rk = 1)"""


def num(c: str) -> str:
    return f"TRY_CAST(trim({c}) AS DOUBLE)"


def latest_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest registry record per registry name."""
    return reg.newest_records(tables.model_runs(spark, data_dir)).select(
        "registry_name", "record_id", "run_id", "version", "artifact_path", "created_at")


LATEST_VERSIONS_SQL = f"""
WITH {_NEWEST_SQL.strip()}
SELECT registry_name, record_id, run_id, version, artifact_path, created_at FROM newest
"""


def available_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Configured models with an artifact in their newest record, given a scaler artifact."""
    return reg.available_models(tables.model_runs(spark, data_dir))


AVAILABLE_MODELS_SQL = f"""
WITH {_NEWEST_SQL.strip()}
SELECT registry_name, CAST({_ORDER_SQL} AS INTEGER) AS model_order FROM newest
WHERE artifact_path IS NOT NULL AND {_ORDER_SQL} IS NOT NULL
  AND EXISTS (SELECT 1 FROM newest WHERE registry_name = 'aqi_scaler' AND artifact_path IS NOT NULL)
"""


def leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Available models ranked by their newest metrics; rank 1 is the default model."""
    return reg.leaderboard(tables.model_runs(spark, data_dir))


LEADERBOARD_SQL = f"""
WITH {_NEWEST_SQL.strip()},
avail AS (
  SELECT registry_name FROM newest WHERE artifact_path IS NOT NULL AND {_ORDER_SQL} IS NOT NULL
  AND EXISTS (SELECT 1 FROM newest WHERE registry_name = 'aqi_scaler' AND artifact_path IS NOT NULL)),
m AS (SELECT * FROM newest WHERE {_ORDER_SQL} IS NOT NULL
      AND (registry_name IN (SELECT registry_name FROM avail) OR NOT EXISTS (SELECT 1 FROM avail))),
s AS (SELECT registry_name, version,
        coalesce(metrics.selection_score, coalesce(metrics.rmse, 999999.0)) AS selection_score,
        coalesce(metrics.rmse, 999999.0) AS rmse, coalesce(metrics.r2, -999999.0) AS r2 FROM m)
SELECT *, CAST(row_number() OVER (ORDER BY selection_score, rmse, r2 DESC, registry_name) AS INTEGER) AS rank FROM s
"""


def best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best model of each training run by lowest selection score."""
    return reg.best_model(tables.model_runs(spark, data_dir))


BEST_MODEL_SQL = f"""
SELECT record_id, run_id, registry_name, metrics.selection_score AS selection_score,
  row_number() OVER (PARTITION BY run_id ORDER BY metrics.selection_score, coalesce({_ORDER_SQL}, 99), record_id) = 1
    AS is_best
FROM model_runs WHERE registry_name <> 'aqi_scaler' AND metrics.selection_score IS NOT NULL
"""


def metrics_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw metrics CSV lines parsed into typed metrics per file and model."""
    return reg.metrics_import(tables.metric_rows(spark, data_dir))


METRICS_IMPORT_SQL = f"""
WITH {_LINES_SQL.strip()}
SELECT file_name, model, coalesce({num('rmse')}, 999999.0) AS rmse, coalesce({num('mae')}, 999999.0) AS mae,
  coalesce({num('r2_score')}, -999999.0) AS r2, coalesce({num('train_rmse')}, {num('rmse')}, 999999.0) AS train_rmse,
  coalesce({num('rmse_gap')}, 0.0) AS rmse_gap,
  coalesce({num('selection_score')}, {num('rmse')}, 999999.0) AS selection_score,
  coalesce(fit_status, 'unknown') AS fit_status, is_best_model = 'True' AS is_best
FROM lines
"""


def fit_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overfit and underfit diagnosis per model line of each metrics file."""
    return reg.fit_diagnostics(tables.metric_rows(spark, data_dir))


FIT_DIAGNOSTICS_SQL = f"""
WITH v AS (SELECT file_name, line_no, trim(model) AS model, {num('rmse')} AS rmse, {num('train_rmse')} AS tr,
                  {num('r2_score')} AS r2 FROM metric_rows),
d AS (SELECT *, rmse - tr AS gap, rmse / greatest(tr, 1e-9) AS ratio FROM v
      WHERE model <> '' AND rmse IS NOT NULL AND tr IS NOT NULL)
SELECT file_name, line_no, model, gap, ratio, rmse + 0.25 * greatest(gap, 0.0) AS score,
  CASE WHEN ratio > 1.8 THEN 'overfit-risk' WHEN r2 < 0 THEN 'underfit-risk' ELSE 'ok' END AS status
FROM d
"""


def promotion_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each training run's best model may be published, with the reason."""
    return reg.promotion_gate(tables.metric_rows(spark, data_dir))


PROMOTION_GATE_SQL = f"""
WITH {_LINES_SQL.strip()},
best AS (SELECT * EXCLUDE (rk) FROM (
  SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY line_no DESC) AS rk FROM lines
  WHERE is_best_model = 'True') WHERE rk = 1),
g AS (SELECT file_name, model AS best_model,
  CASE WHEN coalesce(fit_status, '') <> 'ok' THEN 'fit status ' || coalesce(fit_status, 'missing') || ' is not ok'
       WHEN coalesce({num('r2_score')}, -999999.0) < 0 THEN 'r2 below minimum'
       WHEN coalesce({num('rmse')}, 999999.0) > 35 THEN 'rmse above maximum'
       ELSE 'passed' END AS reason FROM best)
SELECT f.file_name, g.best_model, coalesce(g.reason = 'passed', false) AS allowed,
       coalesce(g.reason, 'no best model') AS reason
FROM (SELECT DISTINCT file_name FROM metric_rows) f LEFT JOIN g USING (file_name)
"""


def publish_preflight(spark: SparkSession, data_dir: str) -> DataFrame:
    """What blocks publishing each metrics file."""
    return reg.publish_preflight(tables.metric_rows(spark, data_dir), tables.model_runs(spark, data_dir))


PUBLISH_PREFLIGHT_SQL = """
WITH f AS (SELECT DISTINCT file_name, split_part(file_name, '/', 2) AS run_id FROM metric_rows),
req AS (SELECT * FROM (VALUES ('aqi_ridge_model', 'Ridge Regression'), ('aqi_rf_model', 'Random Forest'),
        ('aqi_gbt_model', 'Gradient Boosting'), ('aqi_mlp_model', 'MLP Network'), ('aqi_scaler', NULL)) t(registry_name, label))
SELECT f.file_name, r.registry_name, 'no metrics' AS problem FROM f, req r
WHERE r.label IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM metric_rows m WHERE m.file_name = f.file_name AND trim(m.model) = r.label)
UNION ALL
SELECT f.file_name, r.registry_name, 'no artifact' FROM f, req r
WHERE NOT EXISTS (SELECT 1 FROM model_runs x WHERE x.run_id = f.run_id AND x.registry_name = r.registry_name
                  AND x.artifact_path IS NOT NULL)
"""


def registry_prune(spark: SparkSession, data_dir: str, keep: int = config.KEEP_VERSIONS,
                   output_dir: str | None = None) -> DataFrame:
    """Keep the newest ``keep`` versions per registry name.

    Writes the retained registry table to ``output_dir`` (a fresh folder under
    the shared checkpoint folder by default) and returns, per name, how many
    records were kept and deleted and the newest version.
    """
    ranked = reg.retention(tables.model_runs(spark, data_dir), keep)
    out = output_dir or work_path(spark, "registry_prune")
    runs_cols = [c for c in ranked.columns if c not in ("_rank", "keep")]
    ranked.where("keep").select(*runs_cols).write.mode("overwrite").parquet(f"{out}/model_runs")
    return reg.prune_summary(ranked)


REGISTRY_PRUNE_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY registry_name ORDER BY version DESC, created_at DESC, record_id DESC) AS rk
           FROM model_runs)
SELECT registry_name, count(*) FILTER (WHERE rk <= 3) AS kept, count(*) FILTER (WHERE rk > 3) AS deleted,
       arg_min(version, rk) AS newest_version
FROM r GROUP BY registry_name
"""


def registry_sync(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Publish the newest metrics file's four models as new registry versions.

    When every configured model has a metrics line, one record per model is
    appended to a copy of the registry: with an id of its own, the artifact path
    that its run recorded for it (null if none), its creation time and all metric
    fields (null where the file has none).  The copy is then pruned to the newest three versions per name.
    When a model lacks its line, the copy is the registry unchanged.  What each
    metrics file lacks is written beside it as ``preflight``.  Returns the
    published versions (empty when blocked).
    """
    runs = tables.model_runs(spark, data_dir)
    lines = tables.metric_rows(spark, data_dir)
    out = output_dir or work_path(spark, "registry_sync")
    reg.publish_preflight(lines, runs).write.mode("overwrite").parquet(f"{out}/preflight")
    # Four rows at most, and one newest id.
    cands = reg.sync_candidates(lines, runs).withColumn("run_id", reg.file_run_id(F.col("file_name")))
    published = cands.count() > 0
    kept = runs
    if published:
        last = runs.agg(F.coalesce(F.max("record_id"), F.lit(0))).first()[0]
        known = {"rmse", "mae", "r2", "fit_status"}
        metrics = F.struct(*[(F.col(f.name) if f.name in known else F.lit(None)).cast(f.dataType).alias(f.name)
                             for f in runs.schema["metrics"].dataType.fields])
        kinds = runs.groupBy("registry_name").agg(F.max("model_kind").alias("model_kind"))
        own = runs.groupBy("run_id", "registry_name").agg(F.max("artifact_path").alias("artifact_path"))
        new_records = cands.join(kinds, "registry_name", "left").join(own, ["run_id", "registry_name"], "left").select(
            (F.lit(last) + F.row_number().over(Window.orderBy("registry_name"))).alias("record_id"), "run_id",
            F.col("model").alias("label"), "registry_name", "model_kind", "version",
            "artifact_path",
            F.lit(len(config.FEATURE_COLUMNS)).alias("feature_count"), F.current_timestamp().alias("created_at"), metrics.alias("metrics"))
        merged = runs.unionByName(new_records.select(*[F.col(f.name).cast(f.dataType) for f in runs.schema.fields]))
        kept = reg.retention(merged, config.KEEP_VERSIONS).where("keep").drop("_rank", "keep")
    kept.write.mode("overwrite").parquet(f"{out}/model_runs")
    return cands.select("registry_name", "version", "rmse", "mae", "r2", "fit_status")


REGISTRY_SYNC_SQL = f"""
WITH nf AS (SELECT max(file_name) AS file_name FROM metric_rows),
{_LINES_SQL.strip().replace("FROM metric_rows WHERE", "FROM metric_rows WHERE file_name = (SELECT file_name FROM nf) AND")},
c AS (SELECT {_LABEL_SQL} AS registry_name, * FROM lines),
ok AS (SELECT * FROM c WHERE registry_name IS NOT NULL),
v AS (SELECT registry_name, max(version) AS mv FROM model_runs GROUP BY 1)
SELECT ok.registry_name, CAST(coalesce(v.mv, 0) + 1 AS INTEGER) AS version,
  coalesce({num('rmse')}, 999999.0) AS rmse, coalesce({num('mae')}, 999999.0) AS mae,
  coalesce({num('r2_score')}, -999999.0) AS r2, coalesce(fit_status, 'unknown') AS fit_status
FROM ok LEFT JOIN v USING (registry_name)
WHERE (SELECT count(DISTINCT registry_name) FROM ok) = 4
"""
