"""Session helpers: where jobs may write their intermediate and output tables.

Jobs that write (stores, checkpoints, streaming progress) put their files in a
fresh folder below the shared folder the cluster names in
``spark.checkpoint.dir``. A local session without that setting gets a private
temporary folder, which is only acceptable because every executor of a local
session shares the driver's disk.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session, setting one for local sessions."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return sc.getCheckpointDir() or root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; a cluster job needs a shared folder for "
            "checkpoints, stores and streaming progress"
        )
    root = tempfile.mkdtemp(prefix="eventmix-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder below the checkpoint root, unique to this call."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


# Settings the jobs are written for on a large cluster: adaptive execution
# (runtime broadcast decisions, partition coalescing, skew-join splitting) and
# input splits that keep a task's share of a large day well inside memory.
CLUSTER_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
}


def apply_cluster_settings(spark: SparkSession) -> None:
    """Set ``CLUSTER_SETTINGS`` on a session (values already set by the caller win)."""
    for key, value in CLUSTER_SETTINGS.items():
        if spark.conf.get(key, None) in (None, ""):
            spark.conf.set(key, value)
