"""Table schemas and event codes of a compute-cluster trace.

Times are microsecond offsets from the start of the trace. ``0`` means "before the trace" and
``AFTER_TRACE`` (the largest long) means "after the trace". Resources are doubles normalised to
the largest machine.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# Machine event codes.
MACHINE_ADD = 0
MACHINE_REMOVE = 1
MACHINE_UPDATE = 2

# Job and task event codes.
SUBMIT = 0
SCHEDULE = 1
EVICT = 2
FAIL = 3
FINISH = 4
KILL = 5
LOST = 6
UPDATE_PENDING = 7
UPDATE_RUNNING = 8

# Time marks.
AFTER_TRACE = 9223372036854775807
HOUR = 3_600_000_000

TASK = ["job_id", "task_index"]


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


MACHINE_EVENTS = _schema(
    ("time", LongType()),
    ("machine_id", LongType()),
    ("event_type", IntegerType()),
    ("platform_id", StringType()),
    ("cpus", DoubleType()),
    ("memory", DoubleType()),
)

JOB_EVENTS = _schema(
    ("time", LongType()),
    ("missing_info", IntegerType()),
    ("job_id", LongType()),
    ("event_type", IntegerType()),
    ("user_name", StringType()),
    ("scheduling_class", IntegerType()),
    ("job_name", StringType()),
    ("logical_job_name", StringType()),
)

TASK_EVENTS = _schema(
    ("time", LongType()),
    ("missing_info", IntegerType()),
    ("job_id", LongType()),
    ("task_index", IntegerType()),
    ("machine_id", LongType()),
    ("event_type", IntegerType()),
    ("user_name", StringType()),
    ("scheduling_class", IntegerType()),
    ("priority", IntegerType()),
    ("cpu_request", DoubleType()),
    ("memory_request", DoubleType()),
    ("disk_request", DoubleType()),
    ("different_machine", IntegerType()),
)

TASK_USAGE = _schema(
    ("start_time", LongType()),
    ("end_time", LongType()),
    ("job_id", LongType()),
    ("task_index", IntegerType()),
    ("machine_id", LongType()),
    ("cpu_rate", DoubleType()),
    ("memory_usage", DoubleType()),
    ("assigned_memory", DoubleType()),
    ("unmapped_page_cache", DoubleType()),
    ("total_page_cache", DoubleType()),
    ("max_memory_usage", DoubleType()),
    ("disk_io_time", DoubleType()),
    ("disk_usage", DoubleType()),
    ("max_cpu_rate", DoubleType()),
    ("max_disk_io_time", DoubleType()),
    ("cycles_per_instruction", DoubleType()),
    ("memory_accesses_per_instruction", DoubleType()),
    ("sample_portion", DoubleType()),
    ("aggregation_type", IntegerType()),
    ("sampled_cpu_usage", DoubleType()),
)

TASK_EVENT_LINES = _schema(
    ("file_name", StringType()),
    ("line_no", LongType()),
    ("line", StringType()),
)

TABLES: dict[str, StructType] = {
    "machine_events": MACHINE_EVENTS,
    "job_events": JOB_EVENTS,
    "task_events": TASK_EVENTS,
    "task_usage": TASK_USAGE,
    "task_event_lines": TASK_EVENT_LINES,
}

TRACE_TABLES = ["machine_events", "job_events", "task_events", "task_usage"]
