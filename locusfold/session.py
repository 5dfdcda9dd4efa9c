"""Spark session settings and the shared work folder.

Jobs that cut lineage or keep streaming state write under the folder named by
``spark.checkpoint.dir``; on a cluster that must be a shared file system, so
the engine never falls back to a machine-local folder there.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the engine's plans are written for: adaptive execution re-plans
# joins at runtime (broadcast when a side turns out small, split skewed
# partitions), and timestamps are read and written in UTC.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "locusfold",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the engine's default settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Taken from the session: the SparkContext checkpoint folder if one is set,
    else the ``spark.checkpoint.dir`` setting. Raises when neither is set.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir() or root
    if not root and spark.sparkContext.master.startswith("local"):
        # A local session without a setting keeps them beside its tables.
        spark.sparkContext.setCheckpointDir(spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints")
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no checkpoint folder: set spark.checkpoint.dir to a folder on a shared file system")
    return root.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh path under the checkpoint folder for one job's output."""
    return f"{checkpoint_root(spark)}/locusfold/{name}-{uuid.uuid4().hex[:12]}"
