"""Session helpers: a tuned local session and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

WORK_DIR_CONF = "spark.checkpoint.dir"


def local_session(cores: int | str = "*", shuffle_partitions: int = 8,
                  app_name: str = "cartoflow") -> SparkSession:
    """A local session with the settings the library is tuned for.

    Adaptive execution stays on so that shuffle partitions coalesce and
    skewed join partitions split at run time; the UI stays off.
    """
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


_LOCAL_ROOTS: dict[str, str] = {}


def _configured_work_root(spark: SparkSession) -> str | None:
    root = spark.conf.get(WORK_DIR_CONF, None)
    if root:
        return root
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables.

    On a cluster this is the folder named by ``spark.checkpoint.dir`` (or
    the session's checkpoint folder), which every executor can reach. A
    local session without either gets a fresh folder of its own, which also
    becomes its checkpoint folder.
    """
    app = spark.sparkContext.applicationId
    if app in _LOCAL_ROOTS:
        return _LOCAL_ROOTS[app]
    root = _configured_work_root(spark)
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {WORK_DIR_CONF} to a folder shared by all executors; "
            "the job writes intermediate tables and checkpoints there")
    root = tempfile.mkdtemp(prefix="cartoflow-work-")
    spark.sparkContext.setCheckpointDir(root + "/checkpoints")
    _LOCAL_ROOTS[app] = root
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a reliable folder to write to."""
    root = work_root(spark)
    try:
        current = spark.sparkContext.getCheckpointDir()
    except Exception:
        current = None
    if not current:
        spark.sparkContext.setCheckpointDir(root + "/checkpoints")
    return root


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused path under the shared work folder."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return os.path.join(tables_dir, f"{name}.parquet")
