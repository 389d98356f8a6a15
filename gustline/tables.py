"""Loading the landing and reference tables, and session settings the jobs rely on."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

READINGS = "turbine_readings"
REGISTRY = "turbine_registry"
DELIVERIES = "file_deliveries"
SITES = "wind_sites"
RUN_REQUESTS = "run_requests"


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def use_utc(spark: SparkSession) -> SparkSession:
    """Make calendar days UTC days: timestamps parse and dates truncate in the session zone."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, staged tables and stream progress.

    Read from ``spark.checkpoint.dir``. Where a session leaves that unset, a folder
    inside the warehouse is taken and set: every executor can already reach the warehouse.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new, uniquely named folder under the checkpoint root for one run's staged files."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to the checkpoint folder and cut its lineage (survives lost executors)."""
    checkpoint_root(frame.sparkSession)
    return frame.checkpoint(eager=True)


def stage_parquet(frame: DataFrame, purpose: str) -> DataFrame:
    """Write ``frame`` once as Parquet under the checkpoint root and read it back.

    Used where several branches of a plan consume the same expensive intermediate:
    each branch then scans columnar files (with pruning and pushdown) instead of
    recomputing it, and lineage is cut so a lost executor does not repeat the work.
    """
    path = scratch_folder(frame.sparkSession, purpose)
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)
