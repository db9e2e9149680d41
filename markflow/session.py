"""Spark session settings the jobs rely on, and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job assumes. Times are computed in UTC; adaptive execution
# re-plans joins from runtime sizes, coalesces small shuffle partitions and
# splits skewed ones.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(
    master: str | None = None,
    app_name: str = "markflow",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """A session with the recommended settings. On a cluster pass no master."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.ui.enabled", "false")
    builder = builder.config("spark.ui.showConsoleProgress", "false")
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder that jobs write their snapshots, change tables and
    stream checkpoints below: ``spark.checkpoint.dir``, or a folder in the
    session's warehouse where that is unset.

    It must be on storage every executor can reach.
    """
    location = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return (location or f"{spark.conf.get('spark.sql.warehouse.dir')}/work").rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder below the work folder for one run of ``job``."""
    return f"{work_dir(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"
