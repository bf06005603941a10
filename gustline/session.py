"""Session settings and scratch locations shared by every job."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: calendar dates and zone-less timestamps are UTC,
# and adaptive execution re-plans joins and shuffles at run time (skewed
# turbines are split, tiny shuffles coalesced).
_JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.caseSensitive": "false",
    # Thousands of paths are listed in so many tasks, not in one for each path.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "200",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs depend on and return the session."""
    for key, value in _JOB_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder for job state, taken from ``spark.checkpoint.dir``.

    Streaming checkpoints, versioned tables and lineage cuts must live on
    storage every executor can reach, so the location comes from the cluster
    configuration rather than a machine-local temporary folder; only a
    local-mode session, where every task runs on one machine, gets a local
    folder when none is configured.
    """
    root, chosen = spark.conf.get("spark.checkpoint.dir", None), spark.sparkContext.getCheckpointDir()
    if not root or (chosen and root.split(":", 1)[-1].strip("/") not in chosen):
        root = chosen or root  # setCheckpointDir wins over the setting, as in Spark
    if not root and spark.sparkContext.master.startswith("local"):
        # One machine runs everything in local mode, so a local folder is shared by all tasks.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="gustline-state-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example an HDFS or object-store folder) before running jobs "
            "that keep state"
        )
    return root.rstrip("/")


def fresh_workspace(spark: SparkSession, job: str) -> str:
    """A new, empty folder under the shared root for one run of ``job``."""
    return f"{shared_root(spark)}/gustline/{job}-{uuid.uuid4().hex[:12]}"
