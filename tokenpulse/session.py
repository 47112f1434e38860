"""Session settings and the shared work folder.

All time logic in the library is UTC: days are UTC calendar days and request ranges are
half-open between UTC midnights. ``prepare`` pins the session time zone so that
``to_date`` and date-to-timestamp casts mean exactly that.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


def build_session(master: str = "local[*]", app_name: str = "tokenpulse", **conf: str) -> SparkSession:
    """Create (or reuse) a session configured the way the library expects."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.session.timeZone", UTC)
        .config("spark.sql.ansi.enabled", "true")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.ui.enabled", "false")
        # Below this many folders, list files on the driver rather than in a Spark job.
        .config("spark.sql.sources.parallelPartitionDiscovery.threshold", "1024")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    spark = builder.getOrCreate()
    prepare(spark)
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the session settings every job relies on (idempotent)."""
    spark.conf.set("spark.sql.session.timeZone", UTC)
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output.

    On a cluster this is ``spark.checkpoint.dir`` (or the context's checkpoint directory),
    which must name storage every executor can reach. Only a local-mode session (one
    machine, as in tests) may fall back to a fresh local folder when neither is set; any
    other master gets an error, since a machine-local folder would not survive the loss of
    an executor or be visible to the others.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder on shared storage; jobs write their "
                "output and checkpoints there"
            )
        root = tempfile.mkdtemp(prefix="tokenpulse-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A folder for one run of a job, unique under the checkpoint root."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
