"""Writing tables without removing anything: every write goes to a new, uniquely named folder.

A table folder holds ``version=<stamp>`` subfolders; a version counts once Spark's job commit has
written its ``_SUCCESS`` marker, and readers take the newest committed one. Nothing is ever
deleted or overwritten, so a retried or rerun job cannot destroy a committed result, and old
versions stay until their owner removes them.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.session import written


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def new_stamp() -> str:
    """A name that sorts by creation time and never repeats."""
    return f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}{time.time_ns() % 1_000_000_000:09d}-{uuid.uuid4().hex[:8]}"


def is_committed(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, f"{path.rstrip('/')}/_SUCCESS")
    return bool(fs.exists(p))


def subfolders(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Names of the subfolders of ``path`` that start with ``prefix`` (empty if it is missing)."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(
        st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory() and st.getPath().getName().startswith(prefix)
    )


def latest_committed(spark: SparkSession, table_dir: str, prefix: str = "version=") -> str | None:
    """Path of the newest committed subfolder, or None."""
    for name in reversed(subfolders(spark, table_dir, prefix)):
        path = f"{table_dir.rstrip('/')}/{name}"
        if is_committed(spark, path):
            return path
    return None


def write_version(df: DataFrame, table_dir: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version of the table in ``table_dir`` and return its path."""
    path = f"{table_dir.rstrip('/')}/version={new_stamp()}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_latest(spark: SparkSession, table_dir: str, schema=None) -> DataFrame:
    """The newest committed version of a table."""
    path = latest_committed(spark, table_dir)
    if path is None:
        raise FileNotFoundError(f"no committed version under {table_dir}")
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def write_changed(df: DataFrame, table_dir: str, *key: str) -> str:
    """Write ``df`` as a new version unless the newest one holds the same rows; return the path that does.

    ``key`` names columns that together have no repeats. Doubles that differ only by the order in which they were
    summed are the same.
    """
    spark = df.sparkSession
    known = latest_committed(spark, table_dir)
    if known is None:
        return write_version(df, table_dir)
    new, old = written(df, "new-version").alias("new"), spark.read.schema(df.schema).parquet(known).alias("old")

    def differs(name: str, kind: str) -> Column:
        a, b = F.col(f"new.{name}"), F.col(f"old.{name}")
        close = F.abs(a - b) <= 1e-9 * F.greatest(F.abs(a), F.abs(b)) if kind == "double" else F.lit(False)
        return ~(a.eqNullSafe(b) | F.coalesce(close, F.lit(False)))

    either = F.lit(False)
    for name, kind in df.dtypes:
        either |= differs(name, kind)
    same = [F.col(f"new.{name}").eqNullSafe(F.col(f"old.{name}")) for name in key]
    if new.join(old, same, "full").filter(either).isEmpty():
        return known
    return write_version(new, table_dir)
