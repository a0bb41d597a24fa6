"""Spark session settings and the shared work folder."""

from __future__ import annotations

import threading
import uuid

from pyspark.sql import SparkSession

# Settings every aircast job relies on: UTC session time (timestamps are
# instants; station zones are explicit), adaptive execution for runtime
# re-planning of joins, partition counts and skewed partitions.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "aircast", **conf: str) -> SparkSession:
    """Create or reuse a session with the aircast defaults plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_utc(spark)
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Jobs compute local calendars from explicit zones, so the session runs in UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).  When
    neither is set, as on a developer machine, a folder beside the SQL warehouse
    is used and registered as the checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.getCheckpointDir()
        root = jdir.get() if jdir.isPresent() else None
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "-checkpoints"
    if not spark.sparkContext._jsc.getCheckpointDir().isPresent():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint folder for one run of a job."""
    return f"{checkpoint_root(spark)}/aircast/{name}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()
_SHIP_LOCK = threading.Lock()


def ensure_package_on_executors(spark: SparkSession) -> None:
    """Make ``aircast`` importable by Python workers (needed by ``mapInPandas`` jobs).

    A one-task probe checks whether the workers can import it (for example
    because it is installed on every node).  If not, the package is zipped
    once into the shared work folder and added with ``addPyFile``, the same
    mechanism as ``--py-files``.  Concurrent callers (models fitted from
    threads) ship it once.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    with _SHIP_LOCK:
        if app not in _SHIPPED:
            _ship(spark, sc, app)


def _ship(spark: SparkSession, sc, app: str) -> None:
    import importlib.util
    import os
    import zipfile

    def probe(_):
        import importlib.util as iu
        return iu.find_spec("aircast") is not None

    if sc.parallelize([0], 1).map(probe).first():
        _SHIPPED.add(app)
        return
    root = checkpoint_root(spark)
    if "://" in root and not root.startswith("file:"):
        raise RuntimeError("aircast is not importable on the executors; install it there or pass it with --py-files")
    folder = work_path(spark, "pyfiles").replace("file:", "")
    os.makedirs(folder, exist_ok=True)
    package_dir = os.path.dirname(importlib.util.find_spec("aircast").origin)
    archive = os.path.join(folder, "aircast.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(app)
