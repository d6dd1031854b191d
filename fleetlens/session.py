"""Where jobs keep their written tables and streaming progress.

Everything a job writes goes below the shared folder that the cluster names in
``spark.checkpoint.dir``; that folder must be visible to every executor. Jobs never fall back to a
machine-local temporary folder.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared work folder from ``spark.checkpoint.dir`` (or the context's checkpoint dir)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext._jsc.sc().getCheckpointDir().getOrElse(None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return str(root).rstrip("/")


# Part of every job folder's key; change it when the layout of written state changes, so that a
# new build never resumes state written by an older one.
STATE_FORMAT = "3"


def job_folder(spark: SparkSession, job: str, *inputs: str) -> str:
    """A folder for one job over one input, stable across runs so that reruns resume or replace."""
    digest = hashlib.sha1("\x00".join((STATE_FORMAT, *inputs)).encode()).hexdigest()[:16]
    return f"{work_root(spark)}/fleetlens/{job}/{digest}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Let ``DataFrame.checkpoint`` use the shared work folder."""
    sc = spark.sparkContext
    if sc._jsc.sc().getCheckpointDir().isEmpty():
        sc.setCheckpointDir(f"{work_root(spark)}/fleetlens/rdd-checkpoints")


def written(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder below the shared work folder and read it back.

    This cuts the lineage at a table that outlives any executor. Folders are never reused or
    removed; ``label`` names what they hold, so that their owner can tell old ones apart.
    """
    spark = df.sparkSession
    path = f"{work_root(spark)}/fleetlens/steps/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
