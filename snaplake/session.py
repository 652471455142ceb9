"""Spark session construction and output-location helpers."""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

# Settings every snaplake session wants: UTC wall clock, adaptive execution with skew-join
# splitting and partition coalescing, and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "snaplake",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with snaplake's defaults; ``conf`` entries win."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``).

    Jobs that must cut lineage or need scratch tables write below it. It must be a location every
    executor can reach (HDFS, object store, shared volume); it is never chosen here.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; configure a shared folder for checkpoints "
                "and job outputs before running jobs that write")
        # Single-machine session: every task runs on this host, so a private folder serves.
        configured = tempfile.mkdtemp(prefix="snaplake-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def output_root(spark: SparkSession, root: str, out_root: str | None = None) -> str:
    """Where a job writes its tables: ``out_root`` if given, else a stable folder under the
    checkpoint directory derived from the input ``root`` (so reruns replace, not add)."""
    if out_root:
        return out_root.rstrip("/")
    tag = hashlib.sha1(root.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{checkpoint_dir(spark)}/snaplake-output/{tag}"


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` stored as ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"
