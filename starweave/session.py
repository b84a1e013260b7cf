"""Session settings and shared storage locations.

Jobs read the cluster's shared checkpoint folder from ``spark.checkpoint.dir``.
Only when that is unset (a laptop or a test) do they fall back to a folder
under the warehouse root the caller chose, which is shared storage on a cluster.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import SparkSession

# Settings a production session should carry; all are plain Spark options.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# Raise this when stored tables change, so that jobs don't continue on older ones.
TABLE_LAYOUT = 4


def configure(spark: SparkSession) -> SparkSession:
    """Apply the session options the jobs depend on (UTC dates, dynamic overwrite)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def warehouse_root(spark: SparkSession) -> str:
    """Root folder for tables this library writes when the caller names none."""
    root = spark.conf.get("starweave.warehouse.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir", None) or "spark-warehouse"
        root = root.rstrip("/") + "/starweave"
    return root


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the warehouse root for one run of a job."""
    return f"{warehouse_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def job_dir(spark: SparkSession, name: str, source_dir: str) -> str:
    """The folder under the warehouse root where a job on ``source_dir`` continues after a stop."""
    source = hashlib.sha256(f"{TABLE_LAYOUT}:{source_dir.rstrip('/')}".encode()).hexdigest()[:12]
    return f"{warehouse_root(spark)}/{name}-{source}"


def ensure_checkpoint_dir(spark: SparkSession, fallback_root: str | None = None) -> str:
    """Return the reliable checkpoint folder, setting one only when none is configured."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        base = fallback_root or warehouse_root(spark)
        configured = base.rstrip("/") + "/_checkpoints"
    if "://" not in configured:
        configured = os.path.abspath(configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured
