"""Eviction analyses: by scheduling class, priority, machine capacity and usage peaks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.columns import in_trace, is_peak, pearson
from fleetlens.operators.aggregates import halving_fold, latest, rate_columns
from fleetlens.plans.machines import machine_current_capacity, whole_capacity_add_rows
from fleetlens.plans.workload import task_last_class_eviction
from fleetlens.schemas import EVICT, SCHEDULE, TASK


def _evicted_flag():
    return F.max((F.col("event_type") == EVICT).cast("int"))


def task_eviction_by_class(task_events: DataFrame) -> DataFrame:
    """Share of tasks ever evicted, by the class of each task's latest row (NULL a group)."""
    t = task_last_class_eviction(task_events)
    return t.groupBy("scheduling_class").agg(
        *rate_columns(F.count(F.lit(1)), F.sum(F.col("evicted").cast("int")))
    )


def job_eviction_by_class_halving(task_events: DataFrame) -> DataFrame:
    """Per job's last class, the halving fold of per-job eviction flags, as the original analysis.

    Jobs fold in order of their earliest row, then id, so the most recent job weighs one half.
    """
    jobs = task_events.groupBy("job_id").agg(
        latest(["time", "event_type", "scheduling_class"], "scheduling_class").alias("scheduling_class"),
        _evicted_flag().cast("double").alias("flag"),
        F.min("time").alias("first_seen"),
    )
    return halving_fold(jobs, ["scheduling_class"], ["first_seen", "job_id"], "flag").orderBy(
        "scheduling_class"
    )


def eviction_by_class_priority_event_weighted(task_events: DataFrame) -> DataFrame:
    """Mean of each task's ever-evicted flag over event rows, per (class, priority).

    Rows are counted per (task, class, priority) in one aggregation that also notes evictions;
    the task's flag is then the maximum over its few aggregated rows, so the log is read and
    shuffled once and no join attaches flags to events.
    """
    combos = task_events.groupBy(*TASK, "scheduling_class", "priority").agg(
        F.count(F.lit(1)).alias("_c"), _evicted_flag().alias("_e")
    )
    flagged = combos.withColumn("_flag", F.max("_e").over(Window.partitionBy(*TASK)))
    return (
        flagged.groupBy("scheduling_class", "priority")
        .agg(*rate_columns(F.sum("_c"), F.sum(F.col("_c") * F.col("_flag"))))
        .orderBy(F.col("rate").desc(), F.col("scheduling_class").asc(), F.col("priority").asc())
    )


def eviction_by_class_priority(task_events: DataFrame) -> DataFrame:
    """Share of tasks evicted while at each (class, priority), NULLs as values, highest rate first."""
    combos = task_events.groupBy(*TASK, "scheduling_class", "priority").agg(_evicted_flag().alias("_hit"))
    return (
        combos.groupBy("scheduling_class", "priority")
        .agg(*rate_columns(F.count(F.lit(1)), F.sum("_hit")))
        .orderBy(F.col("rate").desc(), F.col("scheduling_class").asc(), F.col("priority").asc())
    )


def eviction_by_capacity_event_weighted(machine_events: DataFrame, task_events: DataFrame) -> DataFrame:
    """The original capacity analysis: ever-evicted flags over (event row x whole-capacity ADD).

    Each task is flagged over all of its rows (placed or not) before any join: one aggregation
    per (task, machine) notes rows and evictions, and the task's flag is the maximum over its few
    aggregated rows. Only per-machine totals then meet the machine's capacity rows, so the
    fan-out is capacity rows per machine, not per event.
    """
    per_task_machine = task_events.groupBy(*TASK, "machine_id").agg(
        F.count(F.lit(1)).alias("_c"), _evicted_flag().alias("_e")
    )
    flagged = per_task_machine.withColumn("_flag", F.max("_e").over(Window.partitionBy(*TASK)))
    per_machine = (
        flagged.filter(F.col("machine_id").isNotNull())
        .groupBy("machine_id")
        .agg(F.sum("_c").alias("_n"), F.sum(F.col("_c") * F.col("_flag")).alias("_h"))
    )
    caps = whole_capacity_add_rows(machine_events)
    return (
        caps.join(per_machine, "machine_id")
        .groupBy("cpus", "memory")
        .agg(*rate_columns(F.sum("_n"), F.sum("_h")))
    )


def eviction_by_capacity(machine_events: DataFrame, task_events: DataFrame) -> DataFrame:
    """Share of (task, machine) placements with an EVICT on that machine, by current capacity."""
    triples = (
        task_events.filter(F.col("machine_id").isNotNull())
        .groupBy(*TASK, "machine_id")
        .agg(_evicted_flag().alias("_hit"))
    )
    per_machine = triples.groupBy("machine_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("_hit").alias("_h")
    )
    current = machine_current_capacity(machine_events).select("machine_id", "cpus", "memory")
    return (
        per_machine.join(current, "machine_id")
        .groupBy("cpus", "memory")
        .agg(*rate_columns(F.sum("_n"), F.sum("_h")))
    )


# ---------------------------------------------------------------------------------------------
# Usage peaks and evictions


def machine_peak_counts(task_usage: DataFrame, task_events: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Per sampled machine: samples, peak samples, schedules and evictions, repeats included."""
    usage = task_usage.groupBy("machine_id").agg(
        F.count(F.lit(1)).alias("n_samples"),
        F.count(F.when(is_peak(threshold), 1)).alias("n_peaks"),
    )
    events = (
        task_events.filter(F.col("machine_id").isNotNull() & F.col("event_type").isin(SCHEDULE, EVICT))
        .groupBy("machine_id")
        .agg(
            F.count(F.when(F.col("event_type") == SCHEDULE, 1)).alias("n_schedules"),
            F.count(F.when(F.col("event_type") == EVICT, 1)).alias("n_evictions"),
        )
    )
    return usage.join(events, "machine_id", "left").select(
        "machine_id",
        F.col("n_samples").cast("long"),
        F.col("n_peaks").cast("long"),
        F.coalesce("n_schedules", F.lit(0)).cast("long").alias("n_schedules"),
        F.coalesce("n_evictions", F.lit(0)).cast("long").alias("n_evictions"),
    )


def _peaks_and_evictions(task_usage: DataFrame, task_events: DataFrame, threshold: float) -> DataFrame:
    """Per sampled machine, distinct-row peak and eviction counts (evictions 0 when none).

    Only peak samples and EVICT rows need deduplicating, so each is filtered before its distinct.
    """
    machines = task_usage.select("machine_id").distinct()
    peaks = (
        task_usage.filter(is_peak(threshold))
        .distinct()
        .groupBy("machine_id")
        .agg(F.count(F.lit(1)).alias("_p"))
    )
    evictions = (
        task_events.filter((F.col("event_type") == EVICT) & F.col("machine_id").isNotNull())
        .distinct()
        .groupBy("machine_id")
        .agg(F.count(F.lit(1)).alias("evictions"))
    )
    return (
        machines.join(peaks, "machine_id", "left")
        .join(evictions, "machine_id", "left")
        .select(
            "machine_id",
            F.coalesce("_p", F.lit(0)).cast("long").alias("n_peaks"),
            F.coalesce("evictions", F.lit(0)).cast("long").alias("evictions"),
        )
    )


def evictions_by_peak_count(task_usage: DataFrame, task_events: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Mean evictions of the machines that share a number of usage peaks."""
    per = _peaks_and_evictions(task_usage, task_events, threshold)
    return per.groupBy("n_peaks").agg(
        F.count(F.lit(1)).cast("long").alias("n"), F.avg("evictions").alias("mean_evictions")
    ).orderBy("n_peaks")


def peak_eviction_correlation(task_usage: DataFrame, task_events: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Pearson correlation between machines' peak counts and eviction counts."""
    per = _peaks_and_evictions(task_usage, task_events, threshold)
    return per.agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        pearson(F.col("n_peaks").cast("double"), F.col("evictions").cast("double")).alias("corr"),
    )


def schedules_by_peak_count_halving(
    task_usage: DataFrame, task_events: DataFrame, threshold: float = 0.5
) -> DataFrame:
    """The original peak analysis: per peak count, the halving fold of machines' schedule counts.

    Machines need both usage samples and SCHEDULE rows; they fold in ``machine_id`` order.
    """
    peaks = task_usage.groupBy("machine_id").agg(
        F.count(F.when(is_peak(threshold), 1)).cast("long").alias("n_peaks")
    )
    schedules = (
        task_events.filter((F.col("event_type") == SCHEDULE) & F.col("machine_id").isNotNull())
        .groupBy("machine_id")
        .agg(F.count(F.lit(1)).cast("double").alias("events"))
    )
    joined = peaks.join(schedules, "machine_id")
    return halving_fold(joined, ["n_peaks"], ["machine_id"], "events", out="events").orderBy(
        F.col("n_peaks").desc()
    )


def machine_eviction_hotspots(
    machine_events: DataFrame, task_events: DataFrame, task_usage: DataFrame, threshold: float = 0.5
) -> DataFrame:
    """Machines ranked by evictions per placement, beside their capacity and usage peaks.

    Per machine with at least one placement (SCHEDULE row naming it): placements and EVICT rows
    on it (repeats counted), their ratio, its current capacity (NULL if none) and how many of its
    usage samples were peaks. Highest rate first, then most evictions, then machine id.
    """
    events = (
        task_events.filter(F.col("machine_id").isNotNull() & F.col("event_type").isin(SCHEDULE, EVICT))
        .groupBy("machine_id")
        .agg(
            F.count(F.when(F.col("event_type") == SCHEDULE, 1)).cast("long").alias("n_placements"),
            F.count(F.when(F.col("event_type") == EVICT, 1)).cast("long").alias("n_evictions"),
        )
        .filter(F.col("n_placements") > 0)
    )
    peaks = task_usage.groupBy("machine_id").agg(F.count(F.when(is_peak(threshold), 1)).cast("long").alias("n_peaks"))
    current = machine_current_capacity(machine_events).select("machine_id", "cpus", "memory")
    return (
        events.join(current, "machine_id", "left")
        .join(peaks, "machine_id", "left")
        .select(
            "machine_id",
            "n_placements",
            "n_evictions",
            (F.col("n_evictions") / F.col("n_placements")).alias("eviction_rate"),
            "cpus",
            "memory",
            F.coalesce("n_peaks", F.lit(0)).cast("long").alias("n_peaks"),
        )
        .orderBy(F.col("eviction_rate").desc(), F.col("n_evictions").desc(), F.col("machine_id").asc())
    )


def preemption_evictions(task_events: DataFrame, within: int = 60_000_000) -> DataFrame:
    """Each eviction with the higher-priority schedule on its machine just before it, if any.

    Identical rows count once. For an EVICT row at time t and priority p, the preemptor is the
    latest SCHEDULE row on the same machine with priority above p and time in [t - within, t]
    (ties by greater priority, job and index); NULL when there is none or the row has no machine.
    Rows are bucketed by ``time div within``: the latest candidate inside the eviction's own bucket
    comes from a window over that (machine, bucket), and the latest in the previous bucket from a
    per-(machine, bucket) maximum, so no group holds more than one machine's activity over two
    windows' time, however busy the machine is overall. One candidate is kept per priority that
    SCHEDULE rows have; these few numbers are all that Spark's driver receives.
    """
    distinct = task_events.filter(F.col("event_type").isin(SCHEDULE, EVICT)).distinct()
    distinct = distinct.select(*TASK, "machine_id", "time", "event_type", "priority")
    rows = distinct.filter(F.col("machine_id").isNotNull()).withColumn(
        "_b", F.floor(F.col("time") / F.lit(int(within))).cast("long")
    )
    scheduled = task_events.filter(F.col("event_type") == SCHEDULE)
    levels = sorted(scheduled.agg(F.collect_set("priority")).first()[0]) or [0]

    def candidate(q: int):
        return F.when(
            (F.col("event_type") == SCHEDULE) & (F.col("priority") >= q),
            F.struct(
                F.col("time").alias("t"), F.col("priority").alias("p"), F.col("job_id").alias("j"),
                F.col("task_index").alias("i"),
            ),
        )

    w = (
        Window.partitionBy("machine_id", "_b")
        .orderBy("time", "event_type", "priority", "job_id", "task_index")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    inside = rows.select(
        *TASK, "machine_id", "time", "event_type", "priority", "_b",
        F.array(*[F.last(candidate(q), ignorenulls=True).over(w) for q in levels]).alias("_in"),
    ).filter(F.col("event_type") == EVICT)
    before = rows.groupBy("machine_id", "_b").agg(
        F.array(*[F.max(candidate(q)) for q in levels]).alias("_prev")
    ).withColumn("_b", F.col("_b") + 1)
    joined = inside.join(before, ["machine_id", "_b"], "left")
    # Candidates of the lowest level above the eviction's own priority have any priority above it.
    level = F.size(F.filter(F.array(*map(F.lit, levels)), lambda q: q <= F.col("priority")))
    best = F.when(F.col("priority").isNotNull(), F.greatest(F.get(F.col("_in"), level), F.get(F.col("_prev"), level)))
    picked = joined.select(*TASK, "machine_id", "time", "priority", best.alias("_c"))
    nowhere = distinct.filter((F.col("event_type") == EVICT) & F.col("machine_id").isNull())
    picked = picked.unionByName(nowhere.select(*TASK, "machine_id", "time", "priority"), allowMissingColumns=True)
    found = F.col("_c").isNotNull() & (F.col("_c.t") >= F.col("time") - F.lit(int(within)))
    return picked.select(
        *TASK,
        "machine_id",
        "time",
        "priority",
        F.when(found, F.col("_c.j")).alias("preemptor_job_id"),
        F.when(found, F.col("_c.i")).alias("preemptor_task_index"),
        F.when(found, F.col("_c.p")).alias("preemptor_priority"),
        F.when(found, F.col("time") - F.col("_c.t")).alias("gap"),
    )


def peaks_before_evictions(
    task_events: DataFrame, task_usage: DataFrame, threshold: float = 0.5, within: int = 300_000_000
) -> DataFrame:
    """Each eviction with the number of peak usage samples on its machine just before it.

    Identical rows count once in both tables. For an EVICT row on a machine at time t, ``n_peaks``
    counts that machine's samples whose peak score is above ``threshold`` and whose window ended
    in [t - within, t]. Peaks are placed in their own ``end div within`` bucket and the next one, so
    a range-framed running count over each (machine, bucket) sees every peak that can reach an
    eviction in that bucket: no pairs are formed and no group exceeds two windows of one machine.
    """
    w_len = int(within)
    evictions = (
        task_events.filter((F.col("event_type") == EVICT) & F.col("machine_id").isNotNull())
        .select(*TASK, "machine_id", "time")
        .distinct()
        .select(
            *TASK, "machine_id", "time", F.floor(F.col("time") / F.lit(w_len)).cast("long").alias("_b"),
            F.lit(0).alias("_peak"),
        )
    )
    peaks = (
        task_usage.filter(is_peak(threshold))
        .distinct()
        .select("machine_id", F.col("end_time").alias("time"))
        .withColumn("_b", F.floor(F.col("time") / F.lit(w_len)).cast("long"))
    )
    peak_rows = peaks.select(
        F.lit(None).cast("long").alias("job_id"),
        F.lit(None).cast("int").alias("task_index"),
        "machine_id",
        "time",
        F.explode(F.array(F.col("_b"), F.col("_b") + 1)).alias("_b"),
        F.lit(1).alias("_peak"),
    )
    both = evictions.unionByName(peak_rows)
    frame = Window.partitionBy("machine_id", "_b").orderBy("time").rangeBetween(-w_len, 0)
    counted = both.withColumn("n_peaks", F.sum("_peak").over(frame))
    return counted.filter(F.col("_peak") == 0).select(
        *TASK, "machine_id", "time", F.col("n_peaks").cast("long").alias("n_peaks")
    )


DAY = 86_400_000_000


def eviction_rate_by_day(task_events: DataFrame) -> DataFrame:
    """Per day of the trace and (class, priority): tasks seen that day and the share evicted that day.

    Only times inside the trace count. A task counts under each (class, priority) it showed that
    day, and is hit when it has an EVICT row that day at that class and priority. This shows
    whether the class and priority pattern holds over time or comes from a few bursts.
    """
    combos = (
        task_events.filter(in_trace("time"))
        .withColumn("day", F.floor(F.col("time") / F.lit(DAY)).cast("long"))
        .groupBy("day", *TASK, "scheduling_class", "priority")
        .agg(_evicted_flag().alias("_hit"))
    )
    return combos.groupBy("day", "scheduling_class", "priority").agg(
        *rate_columns(F.count(F.lit(1)), F.sum("_hit"))
    )
