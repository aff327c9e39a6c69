"""Session settings and the shared working folder for written tables."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock (timestamps are UTC instants),
# adaptive execution for skewed shuffles, no web UI.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str | None = None, app: str = "meshlens",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the library expects."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster it must be configured (a machine-local folder would be lost
    with its executor).  In local mode an unset value is replaced by a fresh
    temporary folder, which is what tests run with.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not context.getCheckpointDir():
        if not root and not _is_local(spark):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder")
        context.setCheckpointDir(root or tempfile.mkdtemp(prefix="meshlens-"))
    return (root or context.getCheckpointDir()).rstrip("/")


def table_path(spark: SparkSession, job: str, source: str, *parts: str) -> str:
    """Location of a table written by ``job`` for the input folder ``source``.

    The input folder is part of the path (as a short digest), so runs over
    different inputs never overwrite each other while a rerun over the same
    input replaces its own output.
    """
    digest = hashlib.sha1(os.path.abspath(source).encode()).hexdigest()[:12]
    return "/".join([checkpoint_root(spark), "meshlens", job, digest, *parts])
