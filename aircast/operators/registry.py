"""Model registry and metrics-file queries.

Registry records carry ``(registry_name, version)``, a metrics struct and an
artifact path.  Metrics files arrive as raw CSV lines whose numbers are text.
All rankings carry a full tie-break so results do not depend on row order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aircast import config

MODEL_NAMES = [name for name, _ in config.MODEL_REGISTRY]


def _map(pairs) -> F.Column:
    flat = []
    for k, v in pairs:
        flat += [F.lit(k), F.lit(v)]
    return F.create_map(*flat)


def model_order(name_col) -> F.Column:
    """Configured position (1..4) of a model registry name; null for other names."""
    return F.element_at(_map([(n, i) for i, n in enumerate(MODEL_NAMES, start=1)]), name_col)


def label_to_name(label_col) -> F.Column:
    """Registry name of a trimmed display label (case-sensitive)."""
    return F.element_at(_map([(label, name) for name, label in config.MODEL_REGISTRY]), label_col)


def number(text_col) -> F.Column:
    """A number written as text (spaces around it allowed); null when unreadable."""
    return F.trim(text_col).try_cast("double")


def newest_records(runs: DataFrame) -> DataFrame:
    """Newest record per registry name: greatest version, then created_at, then record_id."""
    w = Window.partitionBy("registry_name").orderBy(
        F.col("version").desc(), F.col("created_at").desc(), F.col("record_id").desc())
    return runs.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")


def available_models(runs: DataFrame) -> DataFrame:
    """Configured models whose newest record has an artifact, in configured order; none
    when the newest scaler record lacks an artifact or does not exist.

    The newest-record table has one row per registry name, so the scaler check
    is a window over that small table.
    """
    newest = newest_records(runs)
    scaler_ok = F.max(
        (F.col("registry_name") == config.SCALER_REGISTRY_NAME) & F.col("artifact_path").isNotNull()
    ).over(Window.partitionBy())
    flagged = newest.withColumn("_scaler_ok", scaler_ok)
    models = flagged.where(F.col("_scaler_ok") & F.col("registry_name").isin(MODEL_NAMES)
                           & F.col("artifact_path").isNotNull())
    return models.select("registry_name", model_order(F.col("registry_name")).cast("int").alias("model_order"))


def serving_artifacts(runs: DataFrame) -> dict[str, str]:
    """Artifact path of each available model and of the scaler, by registry name; empty when none is available."""
    newest = newest_records(runs).select("registry_name", "artifact_path")
    names = available_models(runs).select("registry_name")
    paths = {r.registry_name: r.artifact_path for r in newest.join(names, "registry_name", "left_semi").collect()}
    if paths:
        scaler = newest.where(F.col("registry_name") == config.SCALER_REGISTRY_NAME).first()
        paths[config.SCALER_REGISTRY_NAME] = scaler.artifact_path
    return paths


def leaderboard(runs: DataFrame) -> DataFrame:
    """Available models ranked by their newest metrics (all four when none is available).

    Missing errors count as 999999 and a missing R² as -999999; a missing
    selection score falls back to RMSE.  Rank by score, RMSE, descending R², name.
    """
    newest = newest_records(runs).where(F.col("registry_name").isin(MODEL_NAMES))
    avail = available_models(runs).select("registry_name", F.lit(True).alias("_avail"))
    flagged = newest.join(avail, "registry_name", "left").withColumn(
        "_n", F.count("_avail").over(Window.partitionBy()))
    chosen = flagged.where((F.col("_n") == 0) | F.col("_avail").isNotNull())
    rmse = F.coalesce(F.col("metrics.rmse"), F.lit(config.MISSING_ERROR))
    scored = chosen.select(
        "registry_name", "version",
        F.coalesce(F.col("metrics.selection_score"), rmse).alias("selection_score"),
        rmse.alias("rmse"),
        F.coalesce(F.col("metrics.r2"), F.lit(config.MISSING_R2)).alias("r2"),
    )
    w = Window.orderBy("selection_score", "rmse", F.col("r2").desc(), "registry_name")
    return scored.withColumn("rank", F.row_number().over(w).cast("int"))


def best_model(runs: DataFrame) -> DataFrame:
    """Flag each training run's lowest selection score (ties by configured order, record id)."""
    df = runs.where((F.col("registry_name") != config.SCALER_REGISTRY_NAME)
                    & F.col("metrics.selection_score").isNotNull())
    df = df.select("record_id", "run_id", "registry_name", F.col("metrics.selection_score").alias("selection_score"))
    w = Window.partitionBy("run_id").orderBy("selection_score", F.coalesce(model_order(F.col("registry_name")), F.lit(99)),
                                             "record_id")
    return df.withColumn("is_best", F.row_number().over(w) == 1)


def parsed_metric_lines(lines: DataFrame) -> DataFrame:
    """Metrics lines with a trimmed, non-empty model label; the last line of a label wins."""
    df = lines.withColumn("model", F.trim("model")).where(F.col("model") != "")
    w = Window.partitionBy("file_name", "model").orderBy(F.col("line_no").desc())
    return df.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")


def metrics_import(lines: DataFrame) -> DataFrame:
    """Typed metrics per file and model with the defaults of an incomplete file."""
    df = parsed_metric_lines(lines)
    rmse = F.coalesce(number(F.col("rmse")), F.lit(config.MISSING_ERROR))
    return df.select(
        "file_name", "model",
        rmse.alias("rmse"),
        F.coalesce(number(F.col("mae")), F.lit(config.MISSING_ERROR)).alias("mae"),
        F.coalesce(number(F.col("r2_score")), F.lit(config.MISSING_R2)).alias("r2"),
        F.coalesce(number(F.col("train_rmse")), rmse).alias("train_rmse"),
        F.coalesce(number(F.col("rmse_gap")), F.lit(0.0)).alias("rmse_gap"),
        F.coalesce(number(F.col("selection_score")), rmse).alias("selection_score"),
        F.coalesce(F.col("fit_status"), F.lit("unknown")).alias("fit_status"),
        (F.col("is_best_model") == "True").alias("is_best"),
    )


def fit_status(rmse, train_rmse, r2) -> dict[str, F.Column]:
    """Gap, ratio, selection score and overfit/underfit status of one model's errors."""
    gap = rmse - train_rmse
    ratio = rmse / F.greatest(train_rmse, F.lit(1e-9))
    score = rmse + F.lit(config.GAP_PENALTY) * F.greatest(gap, F.lit(0.0))
    status = (F.when(ratio > config.OVERFIT_RATIO, F.lit("overfit-risk"))
              .when(r2 < 0, F.lit("underfit-risk")).otherwise(F.lit("ok")))
    return {"gap": gap, "ratio": ratio, "score": score, "status": status}


def fit_diagnostics(lines: DataFrame) -> DataFrame:
    """Overfit and underfit diagnosis of every readable metrics line."""
    df = lines.withColumn("model", F.trim("model")).withColumns(
        {"_rmse": number(F.col("rmse")), "_train": number(F.col("train_rmse")), "_r2": number(F.col("r2_score"))})
    df = df.where((F.col("model") != "") & F.col("_rmse").isNotNull() & F.col("_train").isNotNull())
    d = fit_status(F.col("_rmse"), F.col("_train"), F.col("_r2"))
    return df.select("file_name", "line_no", "model", *[v.alias(k) for k, v in d.items()])


def promotion_gate(lines: DataFrame) -> DataFrame:
    """Per metrics file: its best model and whether it passes the promotion limits.

    Checks in order: fit status must be ``ok``, R² at least the minimum, RMSE at
    most the maximum (limits inclusive).
    """
    files = lines.select("file_name").distinct()
    df = parsed_metric_lines(lines).where(F.col("is_best_model") == "True")
    w = Window.partitionBy("file_name").orderBy(F.col("line_no").desc())
    best = df.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
    r2 = F.coalesce(number(F.col("r2_score")), F.lit(config.MISSING_R2))
    rmse = F.coalesce(number(F.col("rmse")), F.lit(config.MISSING_ERROR))
    reason = (
        F.when(F.coalesce(F.col("fit_status"), F.lit("")) != "ok",
               F.concat(F.lit("fit status "), F.coalesce(F.col("fit_status"), F.lit("missing")), F.lit(" is not ok")))
        .when(r2 < config.PROMOTION_MIN_R2, F.lit("r2 below minimum"))
        .when(rmse > config.PROMOTION_MAX_RMSE, F.lit("rmse above maximum"))
        .otherwise(F.lit("passed"))
    )
    best = best.select("file_name", F.col("model").alias("best_model"), reason.alias("reason"))
    out = files.join(best, "file_name", "left")
    return out.select(
        "file_name", "best_model",
        (F.coalesce(F.col("reason"), F.lit("")) == "passed").alias("allowed"),
        F.coalesce(F.col("reason"), F.lit("no best model")).alias("reason"),
    )


def file_run_id(file_col) -> F.Column:
    """The training run of a metrics file path ``metrics/RUN_ID/...``."""
    return F.element_at(F.split(file_col, "/"), 2)


REQUIRED = [(name, label) for name, label in config.MODEL_REGISTRY] + [(config.SCALER_REGISTRY_NAME, None)]


def publish_preflight(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """What blocks publishing each metrics file: missing metrics lines and missing artifacts."""
    files = lines.select("file_name").distinct().withColumn("run_id", file_run_id(F.col("file_name")))
    required = F.array(*[F.struct(F.lit(n).alias("registry_name"), F.lit(lbl).cast("string").alias("label"))
                         for n, lbl in REQUIRED])
    need = files.select("file_name", "run_id", F.inline(required))
    have_lines = lines.select("file_name", F.trim("model").alias("label")).distinct()
    no_metrics = need.where(F.col("label").isNotNull()).join(have_lines, ["file_name", "label"], "left_anti").select(
        "file_name", "registry_name", F.lit("no metrics").alias("problem"))
    have_art = runs.where(F.col("artifact_path").isNotNull()).select("run_id", "registry_name").distinct()
    no_art = need.join(have_art, ["run_id", "registry_name"], "left_anti").select(
        "file_name", "registry_name", F.lit("no artifact").alias("problem"))
    return no_metrics.unionByName(no_art)


def retention(runs: DataFrame, keep: int) -> DataFrame:
    """Registry records with ``_rank`` (newest first per name) and a ``keep`` flag."""
    if keep < 1:
        raise ValueError("keep must be at least 1")
    w = Window.partitionBy("registry_name").orderBy(
        F.col("version").desc(), F.col("created_at").desc(), F.col("record_id").desc())
    return runs.withColumn("_rank", F.row_number().over(w)).withColumn("keep", F.col("_rank") <= keep)


def prune_summary(ranked: DataFrame) -> DataFrame:
    return ranked.groupBy("registry_name").agg(
        F.count_if("keep").cast("bigint").alias("kept"),
        F.count_if(~F.col("keep")).cast("bigint").alias("deleted"),
        F.min_by("version", "_rank").alias("newest_version"),
    )


def sync_candidates(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """The newest metrics file's four models as the next registry versions.

    Empty when any configured model has no line in that file (the preflight
    blocks publishing).
    """
    newest_file = lines.agg(F.max("file_name").alias("file_name"))
    df = parsed_metric_lines(lines.join(newest_file, "file_name", "left_semi"))
    df = df.withColumn("registry_name", label_to_name(F.col("model"))).where(F.col("registry_name").isNotNull())
    present = F.size(F.collect_set("registry_name").over(Window.partitionBy("file_name")))
    df = df.withColumn("_k", present).where(F.col("_k") == len(MODEL_NAMES))
    versions = runs.groupBy("registry_name").agg(F.max("version").alias("_v"))
    df = df.join(versions, "registry_name", "left")
    return df.select(
        "registry_name",
        (F.coalesce(F.col("_v"), F.lit(0)) + 1).cast("int").alias("version"),
        F.coalesce(number(F.col("rmse")), F.lit(config.MISSING_ERROR)).alias("rmse"),
        F.coalesce(number(F.col("mae")), F.lit(config.MISSING_ERROR)).alias("mae"),
        F.coalesce(number(F.col("r2_score")), F.lit(config.MISSING_R2)).alias("r2"),
        F.coalesce(F.col("fit_status"), F.lit("unknown")).alias("fit_status"),
        "file_name", "model",
    )
