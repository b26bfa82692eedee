"""Session helpers: shared work folders and the time zone the loads assume."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local-mode session with neither set gets a fresh folder of its own
    (as the context's checkpoint folder); a cluster session without one is an
    error, because a machine-local folder would not survive the loss of an
    executor.
    """
    sc = spark.sparkContext
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not (sc.master or "").startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a shared folder before running keyloom jobs on a cluster"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="keyloom-"))
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one job run."""
    return f"{shared_dir(spark)}/keyloom/{name}-{uuid.uuid4().hex[:12]}"


def write_once(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back: the lineage ends there,
    so later steps neither recompute it nor depend on any executor."""
    spark = df.sparkSession
    path = run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


# Session settings the jobs are written for at large scale: adaptive execution
# re-plans joins and partition counts from runtime sizes (broadcasting only
# under its measured threshold) and splits skewed join partitions; streaming
# state lives in RocksDB on local disk instead of the JVM heap.
SCALE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def apply_scale_settings(builder):
    """Add :data:`SCALE_SETTINGS` to a ``SparkSession.builder``."""
    for key, value in SCALE_SETTINGS.items():
        builder = builder.config(key, value)
    return builder


def use_utc(spark: SparkSession) -> None:
    """Loads format and parse times as UTC text, so the session must use UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def read_table(spark: SparkSession, base_dir: str, name: str):
    """Read ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession | None = None) -> None:
    """Make ``keyloom`` importable in local-mode Python workers, as
    ``--py-files`` would.

    Jobs that run Python inside tasks (Arrow UDFs, ``mapInPandas``) call this
    once per application. On a cluster the package is expected to be
    installed on the executors (or passed with ``--py-files`` from shared
    storage), so nothing is shipped from a driver-local folder there.
    """
    import os
    import zipfile

    spark = spark or SparkSession.getActiveSession()
    if spark is None or not (spark.sparkContext.master or "").startswith("local"):
        return
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="keyloom-py-"), "keyloom.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for root, _, files in os.walk(package_dir):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(root, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)
