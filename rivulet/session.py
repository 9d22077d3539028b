"""Session settings every job relies on, and shared scratch space for the jobs that write."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs need to give the same answer on every session:
# times are read and written at UTC, and a JSON object that repeats a key keeps the last value.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply ``SESSION_SETTINGS`` to the session (idempotent)."""
    for key, value in SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    On a cluster ``spark.checkpoint.dir`` must name storage every executor can reach; it is read from the
    session and never replaced. Only a local-mode session without one gets a private folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="rivulet-checkpoints-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the whole cluster")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A path that doesn't exist yet, under the checkpoint root, for one run of one job.

    It lies in a folder of its own, which is removed with everything in it when the driver's JVM ends; results that
    must last longer belong to a path of the caller's.
    """
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(
        f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}")
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files.mkdirs(folder)
    files.deleteOnExit(folder)
    return f"{folder}/{name}"
