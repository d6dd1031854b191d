"""Each task's current state, kept up to date by batch merges or by a stream of task events.

The state of a task is its latest event (greatest time, after-the-trace latest, ties by the greater
event type), the machine of its latest event that names one, and counts of its distinct rows and
distinct SCHEDULE rows. All four combine associatively, so a merge only touches the tasks in the
incoming batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from fleetlens.operators.joins import join_on
from fleetlens.schemas import SCHEDULE, TASK, TASK_EVENTS
from fleetlens.streaming.changelog import (
    anti_join_all,
    current_rows,
    last_batch,
    merge_unseen,
    read_changes,
    run_update_stream,
    write_changes,
)

STATE_SCHEMA = StructType(
    [
        StructField("job_id", LongType(), True),
        StructField("task_index", IntegerType(), True),
        StructField("state", IntegerType(), True),
        StructField("state_time", LongType(), True),
        StructField("machine_id", LongType(), True),
        StructField("machine_time", LongType(), True),
        StructField("machine_event", IntegerType(), True),
        StructField("n_events", LongType(), True),
        StructField("n_schedules", LongType(), True),
    ]
)
STATE_COLUMNS = ["job_id", "task_index", "state", "state_time", "machine_id", "n_events", "n_schedules"]


def summarize(events: DataFrame) -> DataFrame:
    """Per task state over distinct event rows (works on batch and streaming DataFrames)."""
    with_machine = F.when(
        F.col("machine_id").isNotNull(), F.struct("time", "event_type", "machine_id")
    )
    return events.groupBy(*TASK).agg(
        F.max(F.struct("time", "event_type")).alias("_l"),
        F.max(with_machine).alias("_m"),
        F.count(F.lit(1)).alias("n_events"),
        F.count(F.when(F.col("event_type") == SCHEDULE, 1)).alias("n_schedules"),
    ).select(
        *TASK,
        F.col("_l.event_type").alias("state"),
        F.col("_l.time").alias("state_time"),
        F.col("_m.machine_id").alias("machine_id"),
        F.col("_m.time").alias("machine_time"),
        F.col("_m.event_type").alias("machine_event"),
        F.col("n_events").cast("long"),
        F.col("n_schedules").cast("long"),
    )


def merge_task_events(spark: SparkSession, batch: DataFrame, table_dir: str, batch_id: int) -> None:
    """Merge one batch of task events into the state table under ``table_dir``.

    Rows identical to rows merged before (or earlier in the batch) are ignored, so re-merging a
    batch changes nothing. Only tasks present in the batch are read back and rewritten; the first
    batch of an empty table skips both steps.
    """
    rows_dir, state_dir = f"{table_dir}/rows", f"{table_dir}/state"
    batch = batch.select(*TASK_EVENTS.names).distinct()
    earlier = int(batch_id) > 0 and last_batch(spark, rows_dir) >= 0
    if earlier:
        affected = batch.select(*TASK).distinct()
        seen = read_changes(spark, rows_dir, TASK_EVENTS).filter(F.col("batch_id") < F.lit(int(batch_id)))
        seen = join_on(seen.drop("batch_id"), affected, TASK, "left_semi")
        batch = anti_join_all(batch, seen)
    written = write_changes(batch, rows_dir, batch_id)
    delta = summarize(spark.read.schema(TASK_EVENTS).parquet(written))
    if earlier:
        old = current_rows(spark, state_dir, STATE_SCHEMA, TASK, before=batch_id)
        old = join_on(old, delta.select(*TASK), TASK, "left_semi")
        delta = combine_states(old, delta)
    write_changes(delta, state_dir, batch_id)


def merge_all(spark: SparkSession, events: DataFrame, table_dir: str) -> None:
    """Merge the rows of a growing task log that the state table has not seen yet."""
    merge_unseen(spark, f"{table_dir}/rows", f"{table_dir}/state", lambda i: merge_task_events(spark, events, table_dir, i))


def combine_states(old: DataFrame, new: DataFrame) -> DataFrame:
    """Merge two per-task states of the same tasks; a task may be on one side only."""
    names = [c for c in STATE_SCHEMA.names if c not in TASK]
    o = old.select(*TASK, *[F.col(c).alias(f"o_{c}") for c in names])
    n = new.select(*TASK, *[F.col(c).alias(f"n_{c}") for c in names])
    j = o.join(n, TASK, "full")

    def pick(fields: list[str]):
        o_s = F.struct(*[F.col(f"o_{f}").alias(f) for f in fields])
        n_s = F.struct(*[F.col(f"n_{f}").alias(f) for f in fields])
        return F.when(F.col(f"o_{fields[0]}").isNull(), n_s).when(
            F.col(f"n_{fields[0]}").isNull(), o_s
        ).otherwise(F.greatest(o_s, n_s))

    latest = pick(["state_time", "state"])
    mach = pick(["machine_time", "machine_event", "machine_id"])
    return j.select(
        *TASK,
        latest["state"].alias("state"),
        latest["state_time"].alias("state_time"),
        mach["machine_id"].alias("machine_id"),
        mach["machine_time"].alias("machine_time"),
        mach["machine_event"].alias("machine_event"),
        (F.coalesce("o_n_events", F.lit(0)) + F.coalesce("n_n_events", F.lit(0))).cast("long").alias("n_events"),
        (F.coalesce("o_n_schedules", F.lit(0)) + F.coalesce("n_n_schedules", F.lit(0))).cast("long").alias(
            "n_schedules"
        ),
    )


def current_task_state(spark: SparkSession, table_dir: str) -> DataFrame:
    """The state table: one row per task seen so far."""
    return current_rows(spark, f"{table_dir}/state", STATE_SCHEMA, TASK).select(*STATE_COLUMNS)


def stream_task_state(spark: SparkSession, events: DataFrame, table_dir: str) -> DataFrame:
    """Keep task states current from a stream of task events and return the state table.

    Identical rows are dropped by streaming deduplication, whose state (like the per-task state)
    never expires, so late rows only change a task when they are later by the event order.
    """
    updates = summarize(events.dropDuplicates())
    run_update_stream(updates, f"{table_dir}/state", f"{table_dir}/_checkpoint")
    return current_task_state(spark, table_dir)
