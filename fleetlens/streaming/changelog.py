"""A keyed change log: each batch writes the rows it changed, and readers keep the newest per key.

A batch writes its changed rows into a new folder ``<table>/changes/batch_id=<n>/attempt=<stamp>``.
Readers use one committed attempt per batch, and a batch that already has a committed attempt is
not written again, so a batch retried after a failure (Structured Streaming replays the last
uncommitted micro-batch with the same id and the same data) counts exactly once and nothing is
ever deleted. The current table is the row with the greatest ``batch_id`` per key, a single
aggregation that combines on the map side.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from fleetlens.operators.joins import join_on
from fleetlens.versions import is_committed, new_stamp, subfolders

CHANGES = "changes"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def is_directory(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def committed_batches(spark: SparkSession, batches_dir: str) -> list[str]:
    """One committed attempt folder per batch under ``batches_dir``, oldest attempt first."""
    out = []
    for batch in subfolders(spark, batches_dir, "batch_id="):
        batch_dir = f"{batches_dir}/{batch}"
        for attempt in subfolders(spark, batch_dir, "attempt="):
            if is_committed(spark, f"{batch_dir}/{attempt}"):
                out.append(f"{batch_dir}/{attempt}")
                break
    return out


def last_batch(spark: SparkSession, table_dir: str) -> int:
    """Id of the latest committed batch of a change log, -1 when there is none."""
    paths = committed_batches(spark, f"{table_dir}/{CHANGES}")
    return max((int(p.rsplit("/batch_id=", 1)[1].split("/")[0]) for p in paths), default=-1)


def merge_unseen(spark: SparkSession, first: str, last: str, merge: Callable[[int], None]) -> None:
    """Run ``merge`` with a batch id of its own, so that input which grew since the last run counts.

    A merge writes the log ``first`` and then the log ``last``. One that an earlier run left between
    the two is finished before.
    """
    done = last_batch(spark, last)
    if last_batch(spark, first) > done:
        done += 1
        merge(done)
    merge(done + 1)


def write_batch(
    batch: DataFrame, batches_dir: str, batch_id: int, partition_by: list[str] | None = None
) -> str:
    """Write one batch into a new attempt folder, unless the batch is already committed.

    Returns the committed attempt folder of the batch.
    """
    spark = batch.sparkSession
    batch_dir = f"{batches_dir}/batch_id={int(batch_id)}"
    for attempt in subfolders(spark, batch_dir, "attempt="):
        if is_committed(spark, f"{batch_dir}/{attempt}"):
            return f"{batch_dir}/{attempt}"
    path = f"{batch_dir}/attempt={new_stamp()}"
    writer = batch.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_batches(spark: SparkSession, batches_dir: str, schema: StructType) -> DataFrame | None:
    """Rows of every committed batch with ``batch_id`` (and ``attempt``), or None if there are none."""
    paths = committed_batches(spark, batches_dir)
    if not paths:
        return None
    full = StructType(
        list(schema.fields) + [StructField("batch_id", LongType(), True), StructField("attempt", StringType(), True)]
    )
    return spark.read.schema(full).option("basePath", batches_dir).parquet(*paths)


def write_changes(batch: DataFrame, table_dir: str, batch_id: int) -> str:
    """Write one batch's changed rows (once per batch) and return the folder holding them."""
    return write_batch(batch, f"{table_dir}/{CHANGES}", batch_id)


def read_changes(spark: SparkSession, table_dir: str, schema: StructType) -> DataFrame:
    """All change rows with their ``batch_id``; empty when nothing has been written yet."""
    df = read_batches(spark, f"{table_dir}/{CHANGES}", schema)
    if df is None:
        full = StructType(list(schema.fields) + [StructField("batch_id", LongType(), True)])
        return spark.createDataFrame([], full)
    return df.drop("attempt")


def current_rows(
    spark: SparkSession, table_dir: str, schema: StructType, keys: Sequence[str], before: int | None = None
) -> DataFrame:
    """The newest row per key (optionally among batches before ``before``)."""
    changes = read_changes(spark, table_dir, schema)
    if before is not None:
        changes = changes.filter(F.col("batch_id") < F.lit(int(before)))
    values = [f.name for f in schema.fields if f.name not in keys]
    newest = changes.groupBy(*keys).agg(F.max(F.struct("batch_id", *values)).alias("_n"))
    return newest.select(*keys, *[F.col(f"_n.{v}").alias(v) for v in values])


def run_update_stream(
    updates: DataFrame,
    table_dir: str,
    checkpoint: str,
    on_batch: Callable[[DataFrame, int], None] | None = None,
    change: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Run a streaming aggregation in update mode until all available input is processed.

    Every micro-batch's updated rows, as ``change`` makes them, go to the change log; ``on_batch`` then
    gets those rows as written, to derive more from them without recomputing the micro-batch. Progress
    and aggregation state live in ``checkpoint``, so a stopped job resumes where it stopped.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = change(batch) if change else batch
        path = write_changes(batch, table_dir, batch_id)
        if on_batch is not None:
            on_batch(batch.sparkSession.read.schema(batch.schema).parquet(path), batch_id)

    query = (
        updates.writeStream.outputMode("update")
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def anti_join_all(df: DataFrame, seen: DataFrame) -> DataFrame:
    """Rows of ``df`` with no identical row (NULLs equal) in ``seen``."""
    return join_on(df, seen.select(*df.columns), df.columns, "left_anti")
