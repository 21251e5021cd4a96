"""Spark session settings and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on; all of them are public Spark SQL options.
DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.session.timeZone": "UTC",
    # Selecting a few columns of a CSV scan must not hide malformed rows.
    "spark.sql.csv.parser.columnPruning.enabled": "false",
}


def cluster_settings(total_cores: int) -> dict[str, str]:
    """Starting settings for a large cluster with ``total_cores`` executor cores.

    Shuffles start with about three partitions per core and adaptive execution
    coalesces them towards 256 MB; scans split files into 512 MB pieces; a partition
    five times the median and over 512 MB counts as skewed and is split in joins and
    rebalanced writes; broadcasts are left to the explicit, size-checked ones.
    """
    return {
        "spark.sql.shuffle.partitions": str(max(200, 3 * total_cores)),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
        "spark.sql.files.maxPartitionBytes": "512m",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
        "spark.sql.autoBroadcastJoinThreshold": "64m",
        "spark.sql.files.maxRecordsPerFile": "20000000",
    }


def build_session(app: str = "paymart", master: str | None = None, **conf: str) -> SparkSession:
    """A session with the settings above; the web UI stays off unless asked for."""
    builder = SparkSession.builder.appName(app).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_defaults(spark: SparkSession) -> None:
    for key, value in DEFAULTS.items():
        spark.conf.set(key, value)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a local master with no folder configured, a fresh one is made and registered,
    so tests and single-machine runs work without setup. On a cluster an unset folder
    is an error: a machine-local folder would not survive a lost executor.
    """
    current = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running paymart jobs")
    folder = tempfile.mkdtemp(prefix="paymart-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_workspace(spark: SparkSession, label: str) -> str:
    """A fresh folder under the checkpoint folder for one run's tables."""
    return f"{checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"
