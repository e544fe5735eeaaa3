"""Where jobs keep intermediate tables, checkpoints and outputs.

A cluster names one shared folder in ``spark.checkpoint.dir``; jobs that are
not given an explicit output folder write under it, one fresh sub-folder per
run.
"""

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder of the session (``spark.checkpoint.dir``)."""
    configured = spark.conf.get(CHECKPOINT_KEY, None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder every executor can reach")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_root(spark)}/{job}/{uuid.uuid4().hex}"
