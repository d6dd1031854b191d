"""The machine capacity history as a maintained table, merged batch by batch.

Capacity rows (ADD or UPDATE with both values) are kept per (machine, time), the greater CPU then
memory winning at equal time. A merge adds a batch's capacity rows and recomputes the periods of
the machines it touched only, so a late row that splits an old period is handled like any other.
Each batch writes the complete new history of its machines; the table is, per machine, the
history written by the latest batch that touched it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StructField, StructType

from fleetlens.operators.joins import join_on
from fleetlens.plans.machines import capacity_periods
from fleetlens.schemas import MACHINE_ADD, MACHINE_UPDATE
from fleetlens.streaming.changelog import anti_join_all, merge_unseen, read_changes, write_changes

POINT_SCHEMA = StructType(
    [
        StructField("machine_id", LongType(), True),
        StructField("time", LongType(), True),
        StructField("cpus", DoubleType(), True),
        StructField("memory", DoubleType(), True),
    ]
)
HISTORY_SCHEMA = StructType(
    [
        StructField("machine_id", LongType(), True),
        StructField("valid_from", LongType(), True),
        StructField("valid_to", LongType(), True),
        StructField("cpus", DoubleType(), True),
        StructField("memory", DoubleType(), True),
        StructField("is_current", BooleanType(), True),
    ]
)


def _points(machine_events: DataFrame) -> DataFrame:
    rows = machine_events.filter(
        F.col("event_type").isin(MACHINE_ADD, MACHINE_UPDATE) & F.col("cpus").isNotNull() & F.col("memory").isNotNull()
    )
    best = rows.groupBy("machine_id", "time").agg(F.max(F.struct("cpus", "memory")).alias("_c"))
    return best.select("machine_id", "time", "_c.cpus", "_c.memory")


def _latest_batch_rows(changes: DataFrame, key: str) -> DataFrame:
    newest = changes.withColumn("_b", F.max("batch_id").over(Window.partitionBy(key)))
    return newest.filter(F.col("batch_id") == F.col("_b")).drop("_b", "batch_id")


def merge_machine_events(spark: SparkSession, batch: DataFrame, table_dir: str, batch_id: int) -> None:
    """Merge one batch of machine events into the history under ``table_dir`` (idempotent)."""
    points_dir, history_dir = f"{table_dir}/points", f"{table_dir}/history"
    known = read_changes(spark, points_dir, POINT_SCHEMA).filter(F.col("batch_id") < F.lit(int(batch_id)))
    path = write_changes(anti_join_all(_points(batch), known), points_dir, batch_id)
    new_points = spark.read.schema(POINT_SCHEMA).parquet(path)
    touched = new_points.select("machine_id").distinct()
    all_points = read_changes(spark, points_dir, POINT_SCHEMA).filter(F.col("batch_id") <= F.lit(int(batch_id)))
    mine = join_on(all_points.drop("batch_id"), touched, ["machine_id"], "left_semi")
    per_time = mine.groupBy("machine_id", "time").agg(F.max(F.struct("cpus", "memory")).alias("_c")).select(
        "machine_id", "time", "_c.cpus", "_c.memory"
    )
    write_changes(capacity_periods(per_time), history_dir, batch_id)


def merge_all(spark: SparkSession, machine_events: DataFrame, table_dir: str) -> None:
    """Merge the rows of a growing machine log that the history has not seen yet."""
    merge_unseen(
        spark, f"{table_dir}/points", f"{table_dir}/history", lambda i: merge_machine_events(spark, machine_events, table_dir, i)
    )


def current_history(spark: SparkSession, table_dir: str) -> DataFrame:
    """The capacity history: per machine, the periods written by the latest batch touching it."""
    changes = read_changes(spark, f"{table_dir}/history", HISTORY_SCHEMA)
    return _latest_batch_rows(changes, "machine_id").select(*HISTORY_SCHEMA.names)
