"""Incremental ingest of raw task-event lines as their files arrive.

Each micro-batch skips files already ingested (a file ledger written with every batch), drops
repeated copies of a line, parses the rest once and writes accepted rows and quarantined lines
split by outcome. Every write of batch ``n`` replaces only batch ``n``'s folders and the ledger
check only looks at earlier batches, so a replayed batch after a failure writes the same rows
again instead of adding to them, and stream progress lives in the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from fleetlens.operators.joins import join_on
from fleetlens.schemas import TASK_EVENTS
from fleetlens.sources.lines import ACCEPTED, FIELDS, HEADER, QUARANTINED, TYPED_COLUMNS, classify_lines
from fleetlens.streaming.changelog import read_batches, read_changes, write_batch, write_changes

FILES_SCHEMA = StructType([StructField("file_name", StringType(), True)])


def _ingest_batch(spark: SparkSession, batch: DataFrame, batch_id: int, table_dir: str) -> None:
    files_dir = f"{table_dir}/files"
    done = read_changes(spark, files_dir, FILES_SCHEMA).filter(F.col("batch_id") < F.lit(int(batch_id)))
    fresh = join_on(batch, done.select("file_name"), ["file_name"], "left_anti").dropDuplicates(
        ["file_name", "line_no"]
    )
    classified = classify_lines(fresh).filter(F.col("outcome") != HEADER)
    write_batch(classified, f"{table_dir}/by_outcome", batch_id, partition_by=["outcome"])
    write_changes(fresh.select("file_name").distinct(), files_dir, batch_id)


CLASSIFIED_SCHEMA = StructType(
    [
        StructField("file_name", StringType(), True),
        StructField("line_no", LongType(), True),
        StructField("line", StringType(), True),
        StructField("reason", StringType(), True),
        *[f for f in TASK_EVENTS.fields],
        StructField("outcome", StringType(), True),
    ]
)


def _by_outcome(spark: SparkSession, table_dir: str) -> DataFrame | None:
    return read_batches(spark, f"{table_dir}/by_outcome", CLASSIFIED_SCHEMA)


def ingested_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    """The typed task events written so far."""
    df = _by_outcome(spark, table_dir)
    if df is None:
        schema = "file_name string, line_no bigint, " + ", ".join(f"{n} {t}" for n, t in FIELDS)
        return spark.createDataFrame([], schema)
    return df.filter(F.col("outcome") == ACCEPTED).select(*TYPED_COLUMNS)


def quarantined(spark: SparkSession, table_dir: str) -> DataFrame:
    """The quarantined lines written so far."""
    df = _by_outcome(spark, table_dir)
    if df is None:
        return spark.createDataFrame([], "file_name string, line_no bigint, line string, reason string")
    return df.filter(F.col("outcome") == QUARANTINED).select("file_name", "line_no", "line", "reason")


def stream_ingest_lines(spark: SparkSession, lines: DataFrame, table_dir: str) -> DataFrame:
    """Ingest a stream of ``(file_name, line_no, line)`` rows until caught up; return typed rows."""
    query = (
        lines.writeStream.outputMode("append")
        .foreachBatch(lambda batch, batch_id: _ingest_batch(spark, batch, batch_id, table_dir))
        .option("checkpointLocation", f"{table_dir}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return ingested_rows(spark, table_dir)
