"""Session helpers shared by jobs and tests."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: instants are handled in UTC and converted to a
# series' local zone explicitly, and AQE is on so that joins and partition
# counts are re-planned at run time and hot partitions of a write are split.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the library depends on to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for lineage cuts and written tables, any Hadoop path.

    It is the one named in ``spark.checkpoint.dir``, else the context's own
    checkpoint folder.  A local session without either gets a new temporary
    folder; on a cluster, where executors would not see it, that is an error.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local"):
            raise ValueError("Set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="pricetide-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(f"{root}/checkpoints")
    return root


def lake_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one written table under the shared folder.

    Each call returns a new folder, so a job only ever overwrites or removes
    files that it wrote itself during the same run.
    """
    return os.path.join(shared_dir(spark), "lake", name, uuid.uuid4().hex)
