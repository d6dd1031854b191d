"""Structured Streaming jobs over the trace tables, each kept in a change log with restartable state.

Sources are folders of Parquet files read as a stream; every job runs until all available input
is processed (``availableNow``), so the same code serves a continuous deployment (run it on a
schedule or with a processing-time trigger) and a one-off catch-up. Unless a job says otherwise, its
state has no watermark, since late rows must still update their window, and is keyed by entities whose
number grows with the trace (tasks, machine-hours), not by rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StructField, StructType

from fleetlens.functions.columns import exceeds_capacity, hour_of, in_trace, is_peak, safe_ratio
from fleetlens.operators.joins import join_on
from fleetlens.schemas import AFTER_TRACE, EVICT, HOUR, KILL, SCHEDULE, SUBMIT, TABLES, TASK
from fleetlens.streaming.changelog import (
    current_rows,
    is_directory,
    read_changes,
    run_update_stream,
    write_changes,
)


def read_stream(
    spark: SparkSession, source_dir: str, table: str, file_glob: str | None = None, files_per_trigger: int | None = None
) -> DataFrame:
    """A table's Parquet files in ``source_dir`` as a stream, with the table's declared schema."""
    reader = spark.readStream.schema(TABLES[table])
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(files_per_trigger))
    return reader.parquet(source_dir)


def table_stream(spark: SparkSession, root: str, table: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stream ``<root>/<table>.parquet``, whether it is a folder of files or a single file."""
    path = f"{root.rstrip('/')}/{table}.parquet"
    if is_directory(spark, path):
        return read_stream(spark, path, table, files_per_trigger=files_per_trigger)
    return read_stream(spark, root, table, file_glob=f"{table}.parquet", files_per_trigger=files_per_trigger)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


# ---------------------------------------------------------------------------------------------
# Evictions per hour and class

EVICTION_KEYS = ["hour", "scheduling_class", "job_id", "task_index"]
EVICTION_SCHEMA = _schema(
    ("hour", LongType()),
    ("scheduling_class", IntegerType()),
    ("job_id", LongType()),
    ("task_index", IntegerType()),
    ("n", LongType()),
)


def stream_eviction_counts(spark: SparkSession, events: DataFrame, table_dir: str) -> DataFrame:
    """Evictions per event-time hour and scheduling class, with the distinct tasks evicted.

    The streaming state counts evictions per (hour, class, task), so distinct tasks per window
    stay exact; a late row updates its own window however late it is. The result sums the newest
    counts per window.
    """
    updates = (
        events.filter((F.col("event_type") == EVICT) & in_trace("time"))
        .groupBy(hour_of("time").alias("hour"), "scheduling_class", *TASK)
        .agg(F.count(F.lit(1)).cast("long").alias("n"))
    )
    run_update_stream(updates, table_dir, f"{table_dir}/_checkpoint")
    return eviction_counts(spark, table_dir)


def eviction_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """The window counts of :func:`stream_eviction_counts` as they stand."""
    cur = current_rows(spark, table_dir, EVICTION_SCHEMA, EVICTION_KEYS)
    return cur.groupBy("hour", "scheduling_class").agg(
        F.sum("n").cast("long").alias("n_evictions"), F.count(F.lit(1)).cast("long").alias("n_tasks")
    )


# ---------------------------------------------------------------------------------------------
# Machine usage per hour

USAGE_KEYS = ["machine_id", "hour"]
USAGE_SCHEMA = _schema(
    ("machine_id", LongType()),
    ("hour", LongType()),
    ("n_samples", LongType()),
    ("cpu_sum", DoubleType()),
    ("max_cpu", DoubleType()),
    ("n_peaks", LongType()),
)


def stream_machine_usage_hourly(
    spark: SparkSession, usage: DataFrame, table_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Per machine and hour of the sample start: samples, CPU total, peak CPU and peak samples."""
    updates = usage.groupBy("machine_id", hour_of("start_time").alias("hour")).agg(
        F.count(F.lit(1)).cast("long").alias("n_samples"),
        F.sum("cpu_rate").alias("cpu_sum"),
        F.max("max_cpu_rate").alias("max_cpu"),
        F.count(F.when(is_peak(threshold), 1)).cast("long").alias("n_peaks"),
    )
    run_update_stream(updates, table_dir, f"{table_dir}/_checkpoint")
    return current_rows(spark, table_dir, USAGE_SCHEMA, USAGE_KEYS)


# ---------------------------------------------------------------------------------------------
# Job abort rate

JOB_SCHEMA = _schema(("job_id", LongType()), ("hit", IntegerType()))


def stream_job_abort_rate(spark: SparkSession, job_events: DataFrame, table_dir: str) -> DataFrame:
    """The share of jobs killed or evicted, from per-job state that stays hit once hit."""
    updates = job_events.groupBy("job_id").agg(
        F.max(F.col("event_type").isin(EVICT, KILL).cast("int")).alias("hit")
    )
    run_update_stream(updates, table_dir, f"{table_dir}/_checkpoint")
    return job_abort_rate_now(spark, table_dir)


def job_abort_rate_now(spark: SparkSession, table_dir: str) -> DataFrame:
    jobs = current_rows(spark, table_dir, JOB_SCHEMA, ["job_id"])
    return jobs.agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.coalesce(F.sum("hit"), F.lit(0)).cast("long").alias("n_hit"),
        safe_ratio(F.sum("hit"), F.count(F.lit(1))).alias("rate"),
    )


# ---------------------------------------------------------------------------------------------
# Over-commit alerts

REQUEST_SCHEMA = _schema(("machine_id", LongType()), ("cpu_sum", DoubleType()), ("memory_sum", DoubleType()))
ALERT_SCHEMA = _schema(
    ("machine_id", LongType()),
    ("cpu_sum", DoubleType()),
    ("memory_sum", DoubleType()),
    ("cpus", DoubleType()),
    ("memory", DoubleType()),
)


def stream_overcommit_alerts(
    spark: SparkSession, events: DataFrame, capacity: DataFrame, table_dir: str
) -> DataFrame:
    """Flag machines once the distinct SCHEDULE requests placed on them exceed their capacity.

    Per-machine request totals are streaming state. Each micro-batch joins the machines it
    changed with ``capacity`` (machine_id, cpus, memory) and appends an alert for every machine
    that is over for the first time. Returns the machines over capacity by their latest totals.
    """
    requests_dir, alerts_dir = f"{table_dir}/requests", f"{table_dir}/alerts"
    updates = (
        events.filter((F.col("event_type") == SCHEDULE) & F.col("machine_id").isNotNull())
        .dropDuplicates()
        .groupBy("machine_id")
        .agg(F.sum("cpu_request").alias("cpu_sum"), F.sum("memory_request").alias("memory_sum"))
    )
    cap = capacity.select("machine_id", "cpus", "memory")

    def alert(batch: DataFrame, batch_id: int) -> None:
        over = batch.join(cap, "machine_id").filter(exceeds_capacity("cpu_sum", "memory_sum", "cpus", "memory"))
        earlier = read_changes(spark, alerts_dir, ALERT_SCHEMA).filter(F.col("batch_id") < F.lit(int(batch_id)))
        fresh = join_on(over.select(*ALERT_SCHEMA.names), earlier.select("machine_id"), ["machine_id"], "left_anti")
        write_changes(fresh, alerts_dir, batch_id)

    run_update_stream(updates, requests_dir, f"{table_dir}/_checkpoint", on_batch=alert)
    totals = current_rows(spark, requests_dir, REQUEST_SCHEMA, ["machine_id"])
    return (
        totals.join(cap, "machine_id")
        .filter(exceeds_capacity("cpu_sum", "memory_sum", "cpus", "memory"))
        .select(*ALERT_SCHEMA.names)
    )


def first_alerts(spark: SparkSession, table_dir: str) -> DataFrame:
    """The alert table: one row per machine, as it stood when first over capacity."""
    return read_changes(spark, f"{table_dir}/alerts", ALERT_SCHEMA)


# ---------------------------------------------------------------------------------------------
# Tasks that wait for a machine

WAITING_KEYS = [*TASK, "since"]
WAITING = _schema(("submitted_at", LongType()), ("scheduling_class", IntegerType()), ("priority", IntegerType()))
UNPLACED_SCHEMA = _schema(
    ("job_id", LongType()),
    ("task_index", IntegerType()),
    ("since", LongType()),
    ("newest", LongType()),
    ("waiting", ArrayType(WAITING)),
)


def stream_unplaced_tasks(
    spark: SparkSession, events: DataFrame, table_dir: str, limit: int = HOUR, lateness: int = 2400 * HOUR
) -> DataFrame:
    """Alert on submissions of tasks that no SCHEDULE followed within ``limit`` microseconds.

    The state holds each task's submissions and placements in windows of twice the limit, one
    starting every ``limit``: whatever may place a submission of a window's first half is in that
    window. A window's state is dropped once it ended ``lateness`` microseconds before the newest time;
    until then a late SCHEDULE withdraws the alert. Change both only together with ``table_dir``.
    """
    kind = F.col("event_type")
    counts = kind.isin(SUBMIT, SCHEDULE)
    event = F.struct("time", "event_type", *(F.when(kind == SUBMIT, F.col(c)).alias(c) for c in ("scheduling_class", "priority")))
    slices = F.window("_at", f"{2 * limit} microseconds", f"{limit} microseconds")
    # All other events share a key, as they only tell how far the log has come.
    updates = (
        events.filter(F.col("time") != AFTER_TRACE)
        .withColumn("_at", F.timestamp_micros("time"))
        .withWatermark("_at", f"{lateness} microseconds")
        .groupBy(slices.alias("_slice"), *(F.when(counts, F.col(c)).alias(c) for c in TASK))
        .agg(F.max("time").alias("newest"), F.collect_set(F.when(counts, event)).alias("_events"))
        .select(*TASK, F.unix_micros("_slice.start").alias("since"), "newest", "_events")
    )

    def waiting(batch: DataFrame) -> DataFrame:
        rows = batch.select(*WAITING_KEYS, "newest", F.explode_outer("_events").alias("_event")).select(*WAITING_KEYS, "newest", "_event.*")
        within = Window.partitionBy(*WAITING_KEYS).orderBy("time").rangeBetween(0, limit)
        placed = F.max(F.col("event_type") == SCHEDULE).over(within)
        unplaced = (F.col("event_type") == SUBMIT) & (F.col("time") < F.col("since") + limit) & ~placed
        # Keys without an alert are written too: they withdraw earlier ones.
        times = rows.withColumn("submitted_at", F.when(unplaced, F.col("time"))).groupBy(*WAITING_KEYS, "newest", "submitted_at")
        times = times.agg(F.max("scheduling_class").alias("scheduling_class"), F.max("priority").alias("priority"))
        alert = F.when(F.col("submitted_at").isNotNull(), F.struct(*WAITING.names))
        return times.groupBy(*WAITING_KEYS, "newest").agg(F.collect_list(alert).alias("waiting"))

    run_update_stream(updates, table_dir, f"{table_dir}/_checkpoint", change=waiting)
    return unplaced_tasks(spark, table_dir, limit)


def unplaced_tasks(spark: SparkSession, table_dir: str, limit: int = HOUR) -> DataFrame:
    """The alerts of :func:`stream_unplaced_tasks` as they stand, without submissions too new to judge."""
    newest = read_changes(spark, table_dir, UNPLACED_SCHEMA).agg(F.max("newest")).scalar()
    alerts = current_rows(spark, table_dir, UNPLACED_SCHEMA, WAITING_KEYS).select(*TASK, F.explode("waiting").alias("_alert"))
    return alerts.select(*TASK, "_alert.*").filter(F.col("submitted_at") <= newest - limit)
