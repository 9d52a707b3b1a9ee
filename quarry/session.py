"""Session helpers: a shared work folder and a session builder for scripts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Folder every executor can reach, taken from the session's checkpoint dir.

    On a cluster this must be set (``spark.checkpoint.dir``) to a shared file
    system.  Only a local-mode session without one gets a fresh temporary
    folder, because there the driver's disk is the whole cluster.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if found:
        return found.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder on a shared "
            "file system so jobs can write intermediate tables"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="quarry-"))
    return sc.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, not yet existing folder path under :func:`shared_dir`."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


# Settings a new job session starts with (adaptive shuffle sizing, skew splits, 256 MB scan splits).
JOB_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.ui.enabled": "false",
    # Streaming state on disk, so that it does not have to fit the executors' heap.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str, master: str | None = None) -> SparkSession:
    """Session for the command-line jobs.

    An already active session is used as it is.  A new one starts with
    :data:`JOB_DEFAULTS`: adaptive execution sizes shuffle partitions at run
    time (about 256 MB each), merges small ones and splits skewed join
    partitions, and scans read 256 MB splits.
    """
    active = SparkSession.getActiveSession()
    if active is not None:
        return active
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in JOB_DEFAULTS.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
