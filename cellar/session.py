"""Where jobs write their tables, models and streaming checkpoints.

A job writes below the shared folder that the cluster names in
``spark.checkpoint.dir``.  Only a local-mode session without that setting
gets a fresh temporary folder of its own; on a cluster the setting is
required, since a machine-local folder is not visible to other executors.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder configured as ``spark.checkpoint.dir``."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage "
                "that every executor can reach"
            )
        path = tempfile.mkdtemp(prefix="cellar-")
        spark.conf.set("spark.checkpoint.dir", path)
        spark.sparkContext.setCheckpointDir(f"{path}/spark-checkpoints")
    return path.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder, for one job's outputs."""
    return "/".join([shared_dir(spark), "cellar", *parts])


def tables_key(tables: str) -> str:
    """A short stable key for a tables folder, so outputs of jobs run on
    different folders never mix."""
    return hashlib.sha1(tables.encode()).hexdigest()[:12]
