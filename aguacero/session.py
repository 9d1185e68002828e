"""Session helpers: a tuned builder and the shared work folder.

Jobs that write (bronze, silver, quarantine, cursor logs, serving tables,
stream checkpoints) put their output below the folder the cluster names in
``spark.checkpoint.dir``.  On a cluster that folder is shared storage (HDFS,
object store), so every executor and a restarted driver see the same files.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "aguacero",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session with the settings these jobs are tuned for.

    Adaptive execution re-plans joins and coalesces or splits shuffle
    partitions at run time; the session zone is UTC so that instants and
    wall-clock values convert predictably.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local-mode session without the setting gets a fresh private folder, so
    tests and single-machine runs work; a cluster session without it is an
    error, because a machine-local folder is not visible to other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="aguacero-")
        spark.sparkContext.setCheckpointDir(root)
    elif spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A folder no earlier run has used, for the outputs of one job run."""
    return f"{checkpoint_root(spark)}/aguacero/{job}/{uuid.uuid4().hex}"
