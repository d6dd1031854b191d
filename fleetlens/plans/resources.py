"""Requested versus used resources: commitments, over-commitment, top consumers and utilization."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.columns import exceeds_capacity, pearson, requested_score, safe_ratio, used_score
from fleetlens.operators.aggregates import rate_columns
from fleetlens.plans.machines import machine_current_capacity, whole_capacity_add_rows
from fleetlens.plans.workload import task_last_class_eviction
from fleetlens.schemas import AFTER_TRACE, HOUR, SCHEDULE, TASK, TASK_EVENTS, TASK_USAGE

# ---------------------------------------------------------------------------------------------
# Commitments and over-commitment


def machine_committed_requests(task_events: DataFrame) -> DataFrame:
    """Per machine: SCHEDULE rows and their CPU, memory and disk requests summed over the input.

    Totals are cumulative demand over the whole input, never net of finished tasks.
    """
    return (
        task_events.filter((F.col("event_type") == SCHEDULE) & F.col("machine_id").isNotNull())
        .groupBy("machine_id")
        .agg(
            F.count(F.lit(1)).cast("long").alias("n_schedules"),
            F.sum("cpu_request").alias("cpu_sum"),
            F.sum("memory_request").alias("memory_sum"),
            F.sum("disk_request").alias("disk_sum"),
        )
    )


def machine_overcommitment(machine_events: DataFrame, task_events: DataFrame) -> DataFrame:
    """Machines with a current capacity and SCHEDULE rows, with summed requests (identical rows once)."""
    d = task_events.filter((F.col("event_type") == SCHEDULE) & F.col("machine_id").isNotNull()).distinct()
    sums = d.groupBy("machine_id").agg(
        F.sum("cpu_request").alias("cpu_sum"), F.sum("memory_request").alias("memory_sum")
    )
    current = machine_current_capacity(machine_events).select("machine_id", "cpus", "memory")
    return sums.join(current, "machine_id").withColumn(
        "over", exceeds_capacity("cpu_sum", "memory_sum", "cpus", "memory")
    )


def overcommit_rate(machine_events: DataFrame, task_events: DataFrame) -> DataFrame:
    """Share of machines whose summed scheduled requests exceed their current CPU or memory.

    This is cumulative demand over the whole input, not the load at one instant.
    """
    m = machine_overcommitment(machine_events, task_events)
    return m.agg(*rate_columns(F.count(F.lit(1)), F.sum(F.col("over").cast("int"))))


def overcommitted_machines(machine_events: DataFrame, task_events: DataFrame, k: int = 10) -> DataFrame:
    """The original over-commit listing over whole-capacity ADD rows, first ``k`` by flag.

    Requests are summed numerically over every SCHEDULE row on the machine (repeats included) and
    compared with each of the machine's whole-capacity ADD rows.
    """
    sums = (
        task_events.filter((F.col("event_type") == SCHEDULE) & F.col("machine_id").isNotNull())
        .groupBy("machine_id")
        .agg(F.sum("cpu_request").alias("cpu_sum"), F.sum("memory_request").alias("memory_sum"))
    )
    rows = whole_capacity_add_rows(machine_events).join(sums, "machine_id").select(
        "machine_id",
        exceeds_capacity("cpu_sum", "memory_sum", "cpus", "memory").cast("int").alias("over_committed"),
    )
    return rows.orderBy(F.col("over_committed").desc(), F.col("machine_id").asc()).limit(int(k))


# ---------------------------------------------------------------------------------------------
# Request and usage pairs


def _schedule_scores(task_events: DataFrame) -> DataFrame:
    return task_events.filter(F.col("event_type") == SCHEDULE).select(*TASK, requested_score().alias("requested"))


def _usage_scores(task_usage: DataFrame) -> DataFrame:
    return task_usage.select(*TASK, "machine_id", used_score().alias("used"))


def task_request_usage_pairs(task_events: DataFrame, task_usage: DataFrame) -> DataFrame:
    """Every SCHEDULE row of a task paired with every usage sample of the same task.

    A task yields schedules x samples rows, repeats on either side pairing separately. The join
    is on the task key; skewed tasks are split by adaptive skew-join handling.
    """
    return _schedule_scores(task_events).join(_usage_scores(task_usage), TASK).select(
        *TASK, "machine_id", "requested", "used"
    )


def _top_pairs(task_events: DataFrame, task_usage: DataFrame, k: int, by_request: bool) -> DataFrame:
    """The first ``k`` (schedule, sample) pairs by one score, then the other, then the task.

    Pairs of one task are ordered by (requested, used); the first ``k`` pairs overall are among
    each task's ``k`` best schedules times its ``k`` best samples, so each side is cut to its
    per-task top ``k`` (a map-side limited window) before the join. Tied pairs are identical
    output rows, so the cut never changes the result.
    """
    k = int(k)
    sched = _schedule_scores(task_events)
    usage = _usage_scores(task_usage).select(*TASK, "used")
    ws = Window.partitionBy(*TASK).orderBy(F.col("requested").desc_nulls_last())
    wu = Window.partitionBy(*TASK).orderBy(F.col("used").desc_nulls_last())
    sched = sched.withColumn("_r", F.row_number().over(ws)).filter(F.col("_r") <= k).drop("_r")
    usage = usage.withColumn("_r", F.row_number().over(wu)).filter(F.col("_r") <= k).drop("_r")
    pairs = sched.join(usage, TASK)
    first, second = ("requested", "used") if by_request else ("used", "requested")
    return (
        pairs.orderBy(
            F.col(first).desc_nulls_last(),
            F.col(second).desc_nulls_last(),
            F.col("job_id").asc_nulls_last(),
            F.col("task_index").asc_nulls_last(),
        )
        .limit(k)
        .select(*TASK, "requested", "used")
    )


def top_requested_samples(task_events: DataFrame, task_usage: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` (schedule, usage sample) pairs with the largest requests, with what was used."""
    return _top_pairs(task_events, task_usage, k, by_request=True)


def top_used_samples(task_events: DataFrame, task_usage: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` (schedule, usage sample) pairs with the largest usage, with what was requested."""
    return _top_pairs(task_events, task_usage, k, by_request=False)


def task_request_usage(task_events: DataFrame, task_usage: DataFrame) -> DataFrame:
    """Per task with both: its greatest SCHEDULE request score and its mean usage score.

    Usage samples count once per distinct row; NULL scores are ignored on both sides. Each side is
    aggregated per task before the join.
    """
    req = (
        _schedule_scores(task_events)
        .groupBy(*TASK)
        .agg(F.max("requested").alias("requested"))
        .filter(F.col("requested").isNotNull())
    )
    use = (
        task_usage.distinct()
        .select(*TASK, used_score().alias("used"))
        .groupBy(*TASK)
        .agg(F.avg("used").alias("used"))
        .filter(F.col("used").isNotNull())
    )
    return req.join(use, TASK)


def _top_tasks(per_task: DataFrame, k: int, by_request: bool) -> DataFrame:
    first, second = ("requested", "used") if by_request else ("used", "requested")
    return per_task.orderBy(
        F.col(first).desc(), F.col(second).desc(), F.col("job_id").asc(), F.col("task_index").asc()
    ).limit(int(k)).select(*TASK, "requested", "used")


def top_tasks_requested(task_events: DataFrame, task_usage: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` tasks with the largest request, each once, with their mean usage."""
    return _top_tasks(task_request_usage(task_events, task_usage), k, by_request=True)


def top_tasks_used(task_events: DataFrame, task_usage: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` tasks with the largest mean usage, each once, with their largest request."""
    return _top_tasks(task_request_usage(task_events, task_usage), k, by_request=False)


def top_k_request_usage_overlap(task_events: DataFrame, task_usage: DataFrame, k: int = 10) -> DataFrame:
    """How many of the ``k`` most-requesting tasks are also among the ``k`` most-using tasks."""
    per_task = task_request_usage(task_events, task_usage)
    a = _top_tasks(per_task, k, True).select(*TASK, F.lit(1).alias("_a"))
    b = _top_tasks(per_task, k, False).select(*TASK, F.lit(1).alias("_b"))
    both = a.join(b, TASK, "full")
    return both.agg(
        F.lit(int(k)).cast("int").alias("k"),
        F.count(F.when(F.col("_a").isNotNull() & F.col("_b").isNotNull(), 1)).cast("long").alias("n_overlap"),
        safe_ratio(
            F.count(F.when(F.col("_a").isNotNull() & F.col("_b").isNotNull(), 1)), F.count(F.lit(1))
        ).alias("jaccard"),
    )


def request_usage_correlation(task_events: DataFrame, task_usage: DataFrame) -> DataFrame:
    """Pearson correlation of tasks' requests and usage, per last scheduling class and overall."""
    per_task = task_request_usage(task_events, task_usage)
    classes = task_last_class_eviction(task_events).select(*TASK, "scheduling_class")
    t = per_task.join(classes, TASK)
    by_class = t.groupBy("scheduling_class").agg(
        F.lit(False).alias("is_total"),
        F.count(F.lit(1)).cast("long").alias("n"),
        pearson("requested", "used").alias("pearson"),
    )
    total = t.agg(
        F.lit(None).cast("int").alias("scheduling_class"),
        F.lit(True).alias("is_total"),
        F.count(F.lit(1)).cast("long").alias("n"),
        pearson("requested", "used").alias("pearson"),
    )
    return by_class.unionByName(total)


def task_usage_efficiency(task_events: DataFrame, task_usage: DataFrame) -> DataFrame:
    """Per scheduled and sampled task: time-weighted mean usage over its largest request."""
    req = (
        task_events.filter(F.col("event_type") == SCHEDULE)
        .groupBy(*TASK)
        .agg(F.max("cpu_request").alias("cpu_request"), F.max("memory_request").alias("memory_request"))
    )
    dur = F.col("end_time") - F.col("start_time")
    use = task_usage.distinct().groupBy(*TASK).agg(
        F.count(F.lit(1)).cast("long").alias("n_samples"),
        safe_ratio(F.sum(F.col("cpu_rate") * dur), F.sum(F.when(F.col("cpu_rate").isNotNull(), dur))).alias("mean_cpu"),
        safe_ratio(F.sum(F.col("memory_usage") * dur), F.sum(F.when(F.col("memory_usage").isNotNull(), dur))).alias(
            "mean_memory"
        ),
    )
    return use.join(req, TASK).select(
        *TASK,
        "n_samples",
        "cpu_request",
        "mean_cpu",
        safe_ratio("mean_cpu", "cpu_request").alias("cpu_ratio"),
        "memory_request",
        "mean_memory",
        safe_ratio("mean_memory", "memory_request").alias("memory_ratio"),
    )


def machine_utilization(task_usage: DataFrame, machine_events: DataFrame) -> DataFrame:
    """Per sampled machine: mean CPU and memory load over its sampled time, against its capacity."""
    dur = F.col("end_time") - F.col("start_time")
    per = task_usage.distinct().groupBy("machine_id").agg(
        F.min("start_time").alias("first_start"),
        F.max("end_time").alias("last_end"),
        F.sum(F.col("cpu_rate") * dur).alias("_cpu"),
        F.sum(F.col("memory_usage") * dur).alias("_mem"),
    )
    span = F.col("last_end") - F.col("first_start")
    current = machine_current_capacity(machine_events).select("machine_id", "cpus", "memory")
    return (
        per.select(
            "machine_id",
            "first_start",
            "last_end",
            safe_ratio("_cpu", span).alias("cpu_load"),
            safe_ratio("_mem", span).alias("memory_load"),
        )
        .join(current, "machine_id", "left")
        .select(
            "machine_id",
            "first_start",
            "last_end",
            "cpu_load",
            "memory_load",
            "cpus",
            "memory",
            safe_ratio("cpu_load", "cpus").alias("cpu_util"),
            safe_ratio("memory_load", "memory").alias("memory_util"),
        )
    )


# ---------------------------------------------------------------------------------------------
# Sketches


def approx_cpu_rate_quantiles(task_usage: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per machine: exact sample count and sketch-based median, p90 and p99 of the CPU rate."""
    q = F.percentile_approx("cpu_rate", [0.5, 0.9, 0.99], accuracy)
    return (
        task_usage.filter(F.col("cpu_rate").isNotNull())
        .groupBy("machine_id")
        .agg(F.count(F.lit(1)).cast("long").alias("n"), q.alias("_q"))
        .select("machine_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
    )


def approx_distinct_tasks_per_machine(task_usage: DataFrame) -> DataFrame:
    """Per machine, the number of distinct tasks, counted without error.

    A sketch is off by one now and then even for small sets. Machine and task pairs are far fewer
    than samples and combine before the shuffle, so they are counted in two steps instead.
    """
    pairs = task_usage.select("machine_id", *TASK).distinct()
    return pairs.groupBy("machine_id").agg(F.count(F.lit(1)).cast("long").alias("approx_tasks"))


# ---------------------------------------------------------------------------------------------
# Validation


def validate_task_events(task_events: DataFrame) -> DataFrame:
    """Counts of rule violations in task events, one row per rule (all eight, 0 when clean)."""
    cols = [f.name for f in TASK_EVENTS.fields]
    dup = (
        task_events.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("_k"))
        .agg(F.sum(F.col("_k") - 1).alias("n"))
        .select(F.lit("duplicate_row").alias("rule"), "n")
    )
    reqs = ["cpu_request", "memory_request", "disk_request"]
    rules = task_events.agg(
        F.count(F.when(~F.col("event_type").between(0, 8), 1)).alias("unknown_event_type"),
        F.count(F.when((F.col("event_type") == SCHEDULE) & F.col("machine_id").isNull(), 1)).alias(
            "schedule_without_machine"
        ),
        F.count(F.when(F.col(reqs[0]).isNull() | F.col(reqs[1]).isNull() | F.col(reqs[2]).isNull(), 1)).alias(
            "null_request"
        ),
        F.count(F.when((F.col(reqs[0]) < 0) | (F.col(reqs[1]) < 0) | (F.col(reqs[2]) < 0), 1)).alias(
            "negative_request"
        ),
        F.count(F.when(F.col("time") == F.lit(AFTER_TRACE), 1)).alias("after_trace"),
        F.count(F.when(F.col("scheduling_class").isNull() | ~F.col("scheduling_class").between(0, 3), 1)).alias(
            "bad_class"
        ),
        F.count(F.when(F.col("priority").isNull() | ~F.col("priority").between(0, 11), 1)).alias("bad_priority"),
    )
    names = [
        "unknown_event_type",
        "schedule_without_machine",
        "null_request",
        "negative_request",
        "after_trace",
        "bad_class",
        "bad_priority",
    ]
    stacked = rules.select(
        F.expr(f"stack({len(names)}, " + ", ".join(f"'{n}', {n}" for n in names) + ") as (rule, n)")
    )
    return dup.unionByName(stacked).select("rule", F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def validate_task_usage(task_usage: DataFrame, task_events: DataFrame) -> DataFrame:
    """Counts of rule violations in usage samples, one row per rule (all six, 0 when clean)."""
    cols = [f.name for f in TASK_USAGE.fields]
    dup = (
        task_usage.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("_k"))
        .agg(F.sum(F.col("_k") - 1).alias("n"))
        .select(F.lit("duplicate_row").alias("rule"), "n")
    )
    dur = F.col("end_time") - F.col("start_time")
    rules = task_usage.agg(
        F.count(F.when(F.col("end_time") <= F.col("start_time"), 1)).alias("bad_window"),
        F.count(F.when(dur > F.lit(300_000_000), 1)).alias("long_window"),
        F.count(F.when(F.col("cpu_rate").isNull() | F.col("memory_usage").isNull(), 1)).alias("null_usage"),
        F.count(
            F.when(
                (F.col("max_cpu_rate") < F.col("cpu_rate")) | (F.col("max_memory_usage") < F.col("memory_usage")), 1
            )
        ).alias("max_below_mean"),
    )
    names = ["bad_window", "long_window", "null_usage", "max_below_mean"]
    stacked = rules.select(
        F.expr(f"stack({len(names)}, " + ", ".join(f"'{n}', {n}" for n in names) + ") as (rule, n)")
    )
    scheduled = (
        task_events.filter((F.col("event_type") == SCHEDULE) & F.col("machine_id").isNotNull())
        .select(*TASK, "machine_id")
        .distinct()
    )
    unscheduled = (
        task_usage.select(*TASK, "machine_id")
        .join(scheduled, [*TASK, "machine_id"], "left_anti")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.lit("unscheduled").alias("rule"), "n")
    )
    return (
        dup.unionByName(stacked)
        .unionByName(unscheduled)
        .select("rule", F.coalesce("n", F.lit(0)).cast("long").alias("n"))
    )



def user_overcommit_exposure(machine_events: DataFrame, task_events: DataFrame) -> DataFrame:
    """Per user, how much of their scheduled CPU request landed on over-committed machines.

    Machines are over-committed as in ``overcommit_rate`` (distinct SCHEDULE rows summed over the
    whole input against current capacity). Only SCHEDULE rows on machines with a known capacity
    count; identical rows count once. The per-machine flag is a small machine-level table joined to
    the schedule rows, and user totals combine on the map side.
    """
    flags = machine_overcommitment(machine_events, task_events).select("machine_id", "over")
    rows = (
        task_events.filter(
            (F.col("event_type") == SCHEDULE) & F.col("machine_id").isNotNull() & F.col("user_name").isNotNull()
        )
        .distinct()
        .join(flags, "machine_id")
    )
    per_user = rows.groupBy("user_name").agg(
        F.count(F.lit(1)).cast("long").alias("n_schedules"),
        F.sum("cpu_request").alias("cpu_requested"),
        F.sum(F.when(F.col("over"), F.col("cpu_request")).otherwise(F.lit(0.0))).alias("cpu_on_overcommitted"),
    )
    return per_user.withColumn("exposure", safe_ratio("cpu_on_overcommitted", "cpu_requested"))


def machine_load_hourly(task_usage: DataFrame, machine_events: DataFrame) -> DataFrame:
    """Per machine and hour: mean CPU and memory used in the hour, and the same over capacity.

    Identical samples count once. Each sample's window is split over the hours it overlaps, and a
    usage rate counts for the overlapping time only, so ``cpu_used`` is the machine's mean CPU use
    over the whole hour (NULL rates skipped). Capacity is the current one (NULL if none), and the
    ratios are NULL when a side is NULL or 0. Values above 1 mean more was used than the machine has.
    """
    d = task_usage.distinct().filter(F.col("end_time") > F.col("start_time"))
    pieces = d.select(
        "machine_id",
        "start_time",
        "end_time",
        "cpu_rate",
        "memory_usage",
        F.explode(
            F.sequence(
                F.floor(F.col("start_time") / F.lit(HOUR)).cast("long"),
                F.floor((F.col("end_time") - 1) / F.lit(HOUR)).cast("long"),
            )
        ).alias("hour"),
    )
    overlap = F.least(F.col("end_time"), (F.col("hour") + 1) * F.lit(HOUR)) - F.greatest(
        F.col("start_time"), F.col("hour") * F.lit(HOUR)
    )
    per_hour = pieces.groupBy("machine_id", "hour").agg(
        F.count(F.lit(1)).cast("long").alias("n_samples"),
        (F.sum(F.col("cpu_rate") * overlap) / F.lit(float(HOUR))).alias("cpu_used"),
        (F.sum(F.col("memory_usage") * overlap) / F.lit(float(HOUR))).alias("memory_used"),
    )
    current = machine_current_capacity(machine_events).select("machine_id", "cpus", "memory")
    return per_hour.join(current, "machine_id", "left").select(
        "machine_id",
        "hour",
        "n_samples",
        "cpu_used",
        "memory_used",
        safe_ratio("cpu_used", "cpus").alias("cpu_load"),
        safe_ratio("memory_used", "memory").alias("memory_load"),
    )
