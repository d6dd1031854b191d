"""Analyses of the job and task logs: workload mix, aborts, placement, outcomes and delays.

Entity-level facts (a job's last class, a task's outcome) are single aggregations keyed by the
entity, so Spark combines rows on the map side and a job with a large share of the rows never
lands whole in one task. Multi-level facts (distinct tasks per job, per user) aggregate one level
at a time for the same reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.columns import hour_of, in_trace, neg, safe_ratio
from fleetlens.operators.aggregates import exact_percentiles, latest, rate_columns, share_by
from fleetlens.operators.graph import connected_components
from fleetlens.schemas import AFTER_TRACE, EVICT, FAIL, FINISH, KILL, LOST, SCHEDULE, SUBMIT, TASK

# ---------------------------------------------------------------------------------------------
# Workload mix and abort rates


def job_class_distribution(job_events: DataFrame) -> DataFrame:
    """Share of distinct (job, scheduling class) pairs per class, by class ascending."""
    pairs = job_events.select("job_id", "scheduling_class").distinct()
    return share_by(pairs, ["scheduling_class"]).select("scheduling_class", "n", "share").orderBy(
        "scheduling_class"
    )


def task_class_distribution(task_events: DataFrame) -> DataFrame:
    """Share of distinct (task, scheduling class) pairs per class, by class ascending."""
    triples = task_events.select(*TASK, "scheduling_class").distinct()
    return share_by(triples, ["scheduling_class"]).select("scheduling_class", "n", "share").orderBy(
        "scheduling_class"
    )


def _abort_rate(events: DataFrame, keys: list[str]) -> DataFrame:
    hit = F.col("event_type").isin(EVICT, KILL).cast("int")
    per = events.groupBy(*keys).agg(F.max(hit).alias("_hit"))
    return per.agg(*rate_columns(F.count(F.lit(1)), F.sum("_hit")))


def job_abort_rate(job_events: DataFrame) -> DataFrame:
    """Share of jobs with at least one EVICT or KILL event."""
    return _abort_rate(job_events, ["job_id"])


def task_abort_rate(task_events: DataFrame) -> DataFrame:
    """Share of tasks with at least one EVICT or KILL event."""
    return _abort_rate(task_events, TASK)


def total_evictions(task_events: DataFrame) -> DataFrame:
    """Number of EVICT rows, repeats included."""
    return task_events.agg(
        F.count(F.when(F.col("event_type") == EVICT, 1)).cast("long").alias("n")
    )


def sampled_task_abort_rate(task_events: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Abort rate estimated from a reproducible sample of tasks.

    A task is in the sample when a 64-bit hash of (seed, job, index) falls in the lowest
    ``fraction`` of its range, so all rows of a task are in or out together and the sample is the
    same on every run. The sample filter runs before the shuffle.
    """
    u = F.pmod(F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in TASK]), F.lit(1 << 53)).cast("double") / float(
        1 << 53
    )
    sampled = task_events.filter(u < F.lit(float(fraction)))
    per = sampled.groupBy(*TASK).agg(F.max(F.col("event_type").isin(EVICT, KILL).cast("int")).alias("_hit"))
    return per.agg(
        F.count(F.lit(1)).cast("long").alias("n_sampled"),
        safe_ratio(F.sum("_hit"), F.count(F.lit(1))).alias("rate"),
    )


# ---------------------------------------------------------------------------------------------
# Placement and locality


def placements(task_events: DataFrame) -> DataFrame:
    """SCHEDULE rows that name a machine, repeats kept."""
    return task_events.filter((F.col("event_type") == SCHEDULE) & F.col("machine_id").isNotNull())


def _job_machine_spread(task_events: DataFrame) -> DataFrame:
    return placements(task_events).groupBy("job_id").agg(
        F.count(F.lit(1)).alias("n_placements"),
        F.min("machine_id").alias("_lo"),
        F.max("machine_id").alias("_hi"),
    )


def job_locality_rate(task_events: DataFrame) -> DataFrame:
    """Of jobs placed more than once, the share whose placements all used one machine.

    Task identity is ignored, as in the original analysis: one task placed twice makes a job count.
    """
    per = _job_machine_spread(task_events).filter(F.col("n_placements") > 1)
    return per.agg(*rate_columns(F.count(F.lit(1)), F.sum((F.col("_lo") == F.col("_hi")).cast("int"))))


def single_machine_jobs(task_events: DataFrame) -> DataFrame:
    """Jobs with several placements that all landed on one machine, with that machine."""
    per = _job_machine_spread(task_events)
    return per.filter((F.col("n_placements") > 1) & (F.col("_lo") == F.col("_hi"))).select(
        "job_id", F.col("_lo").alias("machine_id"), F.col("n_placements").cast("long")
    )


def multi_task_locality_rate(task_events: DataFrame) -> DataFrame:
    """Of jobs whose placements cover at least two distinct tasks, the share on a single machine."""
    per_task = placements(task_events).groupBy("job_id", "task_index").agg(
        F.min("machine_id").alias("_lo"), F.max("machine_id").alias("_hi")
    )
    per_job = per_task.groupBy("job_id").agg(
        F.count(F.lit(1)).alias("_tasks"), F.min("_lo").alias("_lo"), F.max("_hi").alias("_hi")
    ).filter(F.col("_tasks") > 1)
    return per_job.agg(
        *rate_columns(F.count(F.lit(1)), F.sum((F.col("_lo") == F.col("_hi")).cast("int")))
    )


def job_placement_summary(task_events: DataFrame) -> DataFrame:
    """Per placed job: placements, distinct tasks and machines, and its most used machine."""
    p = placements(task_events)
    per_machine = p.groupBy("job_id", "machine_id").agg(F.count(F.lit(1)).alias("_c"))
    per_job = per_machine.groupBy("job_id").agg(
        F.sum("_c").alias("n_placements"),
        F.count(F.lit(1)).alias("n_machines"),
        F.max(F.struct(F.col("_c"), neg("machine_id").alias("_m"))).alias("_top"),
    )
    tasks = p.select("job_id", "task_index").distinct().groupBy("job_id").agg(
        F.count(F.lit(1)).alias("n_tasks")
    )
    return per_job.join(tasks, "job_id").select(
        "job_id",
        F.col("n_placements").cast("long"),
        F.col("n_tasks").cast("long"),
        F.col("n_machines").cast("long"),
        (F.col("n_machines") == 1).alias("single_machine"),
        (-F.col("_top._m")).alias("top_machine"),
        safe_ratio(F.col("_top._c"), F.col("n_placements")).alias("top_share"),
    )


# ---------------------------------------------------------------------------------------------
# Outcomes


def _final_event_col() -> Column:
    """Event type of the latest row: greatest time (after-the-trace is latest), then event type."""
    return latest(["time", "event_type"], "event_type")


def job_outcomes(job_events: DataFrame) -> DataFrame:
    """Per job: owner, first and final times, final event, eviction and kill flags, classes seen."""
    owner = F.min(
        F.when(
            F.col("user_name").isNotNull(),
            F.struct(neg("time").alias("_t"), neg("event_type").alias("_e"), F.col("user_name")),
        )
    )["user_name"]
    return job_events.groupBy("job_id").agg(
        owner.alias("user_name"),
        F.min("time").alias("first_time"),
        F.max(F.struct("time", "event_type")).alias("_f"),
        F.max((F.col("event_type") == EVICT).cast("int")).alias("_ev"),
        F.max((F.col("event_type") == KILL).cast("int")).alias("_k"),
        F.countDistinct("scheduling_class").alias("n_classes"),
    ).select(
        "job_id",
        "user_name",
        "first_time",
        F.col("_f.time").alias("final_time"),
        F.col("_f.event_type").alias("final_event"),
        (F.col("_ev") == 1).alias("evicted"),
        (F.col("_k") == 1).alias("killed"),
        F.col("n_classes").cast("long"),
    )


def job_runtime_by_class(job_events: DataFrame) -> DataFrame:
    """Runtime of finished jobs per last scheduling class: count, mean and nearest-rank median.

    A job counts when its final event is FINISH and it was scheduled at a time above 0; its
    runtime runs from its earliest such SCHEDULE to its final event.
    """
    per = job_events.groupBy("job_id").agg(
        F.max(F.struct("time", "event_type")).alias("_f"),
        F.min(F.when((F.col("event_type") == SCHEDULE) & (F.col("time") > 0), F.col("time"))).alias("_s"),
        latest(["time", "event_type", "scheduling_class"], "scheduling_class").alias("scheduling_class"),
    )
    done = per.filter(
        (F.col("_f.event_type") == FINISH)
        & F.col("_s").isNotNull()
        & (F.col("_f.time") != F.lit(AFTER_TRACE))
    ).select("scheduling_class", (F.col("_f.time") - F.col("_s")).alias("runtime"))
    p50 = exact_percentiles(done, ["scheduling_class"], "runtime", [50], ["p50_runtime"], mean="mean_runtime")
    return p50.select("scheduling_class", "n", "mean_runtime", "p50_runtime")


def task_outcomes(task_events: DataFrame) -> DataFrame:
    """Per task: counts of schedules and of each ending, machines used, and its final event.

    Identical rows count once. The log is hash-partitioned by task once; that partitioning serves
    both the whole-row deduplication and the per-task aggregation, so the log is shuffled once.
    """
    d = task_events.repartition(*TASK).distinct()

    def count_of(code: int, name: str):
        return F.count(F.when(F.col("event_type") == code, 1)).cast("long").alias(name)

    return d.groupBy(*TASK).agg(
        count_of(SCHEDULE, "n_schedules"),
        count_of(EVICT, "n_evictions"),
        count_of(FAIL, "n_fails"),
        count_of(FINISH, "n_finishes"),
        count_of(KILL, "n_kills"),
        count_of(LOST, "n_lost"),
        F.countDistinct(F.when(F.col("event_type") == SCHEDULE, F.col("machine_id"))).cast("long").alias("n_machines"),
        _final_event_col().alias("final_event"),
    )


def task_reschedule_distribution(task_events: DataFrame) -> DataFrame:
    """Tasks per number of schedules, with their share and how many of them were evicted."""
    o = task_outcomes(task_events)
    g = o.groupBy("n_schedules").agg(
        F.count(F.lit(1)).alias("n_tasks"),
        F.count(F.when(F.col("n_evictions") > 0, 1)).cast("long").alias("n_evicted"),
    )
    total = F.sum("n_tasks").over(Window.partitionBy())
    return g.select(
        "n_schedules",
        F.col("n_tasks").cast("long"),
        safe_ratio(F.col("n_tasks"), total).alias("share"),
        "n_evicted",
    ).orderBy("n_schedules")


def task_last_class_eviction(task_events: DataFrame) -> DataFrame:
    """Per task: the class of its latest row, whether it was ever evicted, and distinct evictions.

    Partitioning the log by task once serves the per-task aggregation, the deduplication of EVICT
    rows and the join of the two.
    """
    task_events = task_events.repartition(*TASK)
    per = task_events.groupBy(*TASK).agg(
        latest(["time", "event_type", "scheduling_class"], "scheduling_class").alias("scheduling_class"),
        F.max((F.col("event_type") == EVICT).cast("int")).alias("_ev"),
    )
    evictions = (
        task_events.filter(F.col("event_type") == EVICT)
        .distinct()
        .groupBy(*TASK)
        .agg(F.count(F.lit(1)).alias("n_evictions"))
    )
    return per.join(evictions, TASK, "left").select(
        *TASK,
        "scheduling_class",
        (F.col("_ev") == 1).alias("evicted"),
        F.coalesce("n_evictions", F.lit(0)).cast("long").alias("n_evictions"),
    )


def user_workload_summary(task_events: DataFrame) -> DataFrame:
    """Per user: distinct jobs and tasks, schedules, evictions, kills and CPU requested.

    Identical rows count once and user names are compared exactly as stored. One partitioning by
    task serves the deduplication and the per-task step; counts then roll up to job and user, each
    combining on the map side, so a user owning most of the trace is spread over many tasks until
    the last, already small, step.
    """
    d = task_events.filter(F.col("user_name").isNotNull()).repartition(*TASK).distinct()

    def cnt(code: int):
        return F.count(F.when(F.col("event_type") == code, 1))

    per_task = d.groupBy("user_name", *TASK).agg(
        cnt(SCHEDULE).alias("s"),
        cnt(EVICT).alias("e"),
        cnt(KILL).alias("k"),
        F.sum(F.when(F.col("event_type") == SCHEDULE, F.col("cpu_request"))).alias("c"),
    )
    per_job = per_task.groupBy("user_name", "job_id").agg(
        F.count(F.lit(1)).alias("t"),
        F.sum("s").alias("s"),
        F.sum("e").alias("e"),
        F.sum("k").alias("k"),
        F.sum("c").alias("c"),
    )
    return per_job.groupBy("user_name").agg(
        F.count(F.lit(1)).cast("long").alias("n_jobs"),
        F.sum("t").cast("long").alias("n_tasks"),
        F.sum("s").cast("long").alias("n_schedules"),
        F.sum("e").cast("long").alias("n_evictions"),
        F.sum("k").cast("long").alias("n_kills"),
        F.sum("c").alias("cpu_requested"),
    )


def top_users_by_cpu(task_events: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` users with the most CPU requested on SCHEDULE rows.

    One pass with map-side partial sums: each task emits at most one partial total per user, so
    the shuffle carries (tasks x users seen) rows, and the final top-k is a bounded heap.
    """
    totals = (
        task_events.filter((F.col("event_type") == SCHEDULE) & F.col("user_name").isNotNull())
        .groupBy("user_name")
        .agg(F.sum("cpu_request").alias("approx_cpu"))
        .filter(F.col("approx_cpu").isNotNull())
    )
    return totals.orderBy(F.col("approx_cpu").desc(), F.col("user_name")).limit(int(k))


# ---------------------------------------------------------------------------------------------
# Scheduling delay


def scheduling_delays(task_events: DataFrame) -> DataFrame:
    """Each SCHEDULE row with the delay since the latest SUBMIT of its task not after it.

    Identical rows count once. The match is an as-of lookup along each task's own timeline
    (SUBMIT sorts before SCHEDULE at equal time); pairs touching the 0 or after-the-trace marks and
    schedules with no earlier SUBMIT are skipped.
    """
    rows = task_events.filter(F.col("event_type").isin(SUBMIT, SCHEDULE)).repartition(*TASK).distinct()
    w = Window.partitionBy(*TASK).orderBy("time", "event_type").rowsBetween(Window.unboundedPreceding, 0)
    submitted = F.last(F.when(F.col("event_type") == SUBMIT, F.col("time")), ignorenulls=True).over(w)
    matched = rows.select("scheduling_class", "event_type", "time", submitted.alias("_sub")).filter(
        (F.col("event_type") == SCHEDULE) & F.col("_sub").isNotNull()
    )
    return matched.filter(in_trace("time") & in_trace("_sub")).select(
        "scheduling_class", (F.col("time") - F.col("_sub")).alias("delay")
    )


def scheduling_delay_percentiles(task_events: DataFrame) -> DataFrame:
    """Scheduling delay per class: count, mean and exact nearest-rank p50, p90 and p99."""
    d = scheduling_delays(task_events)
    pct = exact_percentiles(d, ["scheduling_class"], "delay", [50, 90, 99], ["p50", "p90", "p99"], mean="mean")
    return pct.select("scheduling_class", "n", "mean", "p50", "p90", "p99")


def approx_scheduling_delay_quantiles(task_events: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Scheduling delay percentiles per class from a mergeable quantile sketch (rank error 1/accuracy)."""
    d = scheduling_delays(task_events)
    q = F.percentile_approx("delay", [0.5, 0.9, 0.99], accuracy)
    return d.groupBy("scheduling_class").agg(F.count(F.lit(1)).cast("long").alias("n"), q.alias("_q")).select(
        "scheduling_class",
        "n",
        F.col("_q")[0].cast("long").alias("p50"),
        F.col("_q")[1].cast("long").alias("p90"),
        F.col("_q")[2].cast("long").alias("p99"),
    )


# ---------------------------------------------------------------------------------------------
# Time series


def hourly_task_event_counts(task_events: DataFrame) -> DataFrame:
    """Task events per hour and event type, leaving out the before- and after-the-trace marks."""
    return (
        task_events.filter(in_trace("time"))
        .groupBy(hour_of("time").alias("hour"), "event_type")
        .agg(F.count(F.lit(1)).cast("long").alias("n"))
    )


# ---------------------------------------------------------------------------------------------
# Task migration between machines


def migration_links(task_events: DataFrame) -> DataFrame:
    """Machine pairs linked by a task placed on one and next placed on the other.

    Identical rows count once; each task's placements are ordered by time, then machine id.
    """
    p = placements(task_events).select(*TASK, "time", "machine_id").distinct()
    w = Window.partitionBy(*TASK).orderBy("time", "machine_id")
    moves = p.select(F.lag("machine_id").over(w).alias("src"), F.col("machine_id").alias("dst"))
    return moves.filter(F.col("src").isNotNull() & (F.col("src") != F.col("dst"))).select(
        F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")
    ).distinct()


def task_migration_components(task_events: DataFrame) -> DataFrame:
    """Groups of machines linked by tasks that moved between them, with each group's size.

    Every machine with a placement is a node; a group is named by its least machine id.
    """
    nodes = placements(task_events).select(F.col("machine_id").alias("id")).distinct()
    labels = connected_components(nodes, migration_links(task_events))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).cast("long").alias("component_size"))
    return labels.join(sizes, "component").select(
        F.col("id").alias("machine_id"), "component", "component_size"
    )


# ---------------------------------------------------------------------------------------------
# Task runtimes

TERMINAL = [EVICT, FAIL, FINISH, KILL, LOST]


def task_runs(task_events: DataFrame) -> DataFrame:
    """Each run of a task: a SCHEDULE row and the task's next event if that event ends the run.

    Identical rows count once. A task's SCHEDULE and ending rows (EVICT, FAIL, FINISH, KILL, LOST)
    are ordered by time, event type, class and machine (NULL first); a run ends at the row right
    after its SCHEDULE when that row is an ending, and has no observed end otherwise. Times of 0 and
    after the trace are not used.
    """
    rows = (
        task_events.filter(F.col("event_type").isin(SCHEDULE, *TERMINAL) & in_trace("time"))
        .select(*TASK, "time", "event_type", "scheduling_class", "machine_id")
        .repartition(*TASK)
        .distinct()
    )
    w = Window.partitionBy(*TASK).orderBy(
        "time", "event_type", F.col("scheduling_class").asc_nulls_first(), F.col("machine_id").asc_nulls_first()
    )
    nxt = F.lead(F.struct("time", "event_type")).over(w)
    runs = rows.select(*TASK, "time", "event_type", "scheduling_class", "machine_id", nxt.alias("_n")).filter(
        F.col("event_type") == SCHEDULE
    )
    return runs.select(
        *TASK,
        "scheduling_class",
        "machine_id",
        F.col("time").alias("start"),
        F.when(F.col("_n.event_type").isin(*TERMINAL), F.col("_n.time")).alias("end"),
        F.when(F.col("_n.event_type").isin(*TERMINAL), F.col("_n.event_type")).alias("ending"),
    )


def task_runtime_by_class(task_events: DataFrame) -> DataFrame:
    """How long task runs that finished took, per scheduling class: count, mean, p50 and p90."""
    done = task_runs(task_events).filter(F.col("ending") == FINISH).select(
        "scheduling_class", (F.col("end") - F.col("start")).alias("runtime")
    )
    pct = exact_percentiles(
        done, ["scheduling_class"], "runtime", [50, 90], ["p50_runtime", "p90_runtime"], mean="mean_runtime"
    )
    return pct.select("scheduling_class", "n", "mean_runtime", "p50_runtime", "p90_runtime")


def job_task_failure_spread(task_events: DataFrame) -> DataFrame:
    """Per job: how many of its tasks failed, were killed, evicted or finished at least once.

    ``abort_share`` is the share of its tasks with a FAIL, KILL or EVICT row, which tells a job-wide
    abort (close to 1) from a few failing tasks. Tasks are flagged first and counted per job
    second, each step combining on the map side.
    """

    def ever(*codes: int):
        return F.max(F.col("event_type").isin(*codes).cast("int"))

    per_task = task_events.groupBy("job_id", "task_index").agg(
        ever(FAIL).alias("_f"), ever(KILL).alias("_k"), ever(EVICT).alias("_e"), ever(FINISH).alias("_d"),
        ever(FAIL, KILL, EVICT).alias("_a"),
    )
    return per_task.groupBy("job_id").agg(
        F.count(F.lit(1)).cast("long").alias("n_tasks"),
        F.sum("_f").cast("long").alias("n_failed"),
        F.sum("_k").cast("long").alias("n_killed"),
        F.sum("_e").cast("long").alias("n_evicted"),
        F.sum("_d").cast("long").alias("n_finished"),
        (F.sum("_a") / F.count(F.lit(1))).alias("abort_share"),
    )


def task_restart_delay(task_events: DataFrame) -> DataFrame:
    """How long evicted or failed tasks waited to be scheduled again, per ending and class.

    Identical rows count once. Along each task's SCHEDULE and ending rows (ordered as in
    ``task_runs``), an EVICT or FAIL row followed directly by a SCHEDULE row gives a delay of the
    gap; an ending followed by another ending, or by nothing, gives none. Grouped by the ending and
    by the class on the ending row: count, mean and exact p50 and p90.
    """
    rows = (
        task_events.filter(F.col("event_type").isin(SCHEDULE, *TERMINAL) & in_trace("time"))
        .select(*TASK, "time", "event_type", "scheduling_class", "machine_id")
        .repartition(*TASK)
        .distinct()
    )
    w = Window.partitionBy(*TASK).orderBy(
        "time", "event_type", F.col("scheduling_class").asc_nulls_first(), F.col("machine_id").asc_nulls_first()
    )
    nxt = F.lead(F.struct("time", "event_type")).over(w)
    gaps = (
        rows.select("event_type", "scheduling_class", "time", nxt.alias("_n"))
        .filter(F.col("event_type").isin(EVICT, FAIL) & (F.col("_n.event_type") == SCHEDULE))
        .select(
            F.col("event_type").alias("ending"),
            "scheduling_class",
            (F.col("_n.time") - F.col("time")).alias("delay"),
        )
    )
    pct = exact_percentiles(
        gaps, ["ending", "scheduling_class"], "delay", [50, 90], ["p50_delay", "p90_delay"], mean="mean_delay"
    )
    return pct.select("ending", "scheduling_class", "n", "mean_delay", "p50_delay", "p90_delay")


def job_wait_to_first_schedule(job_events: DataFrame) -> DataFrame:
    """How long jobs waited from their first SUBMIT to their first SCHEDULE, per class.

    Only times inside the trace count. A job's wait runs from its earliest SUBMIT to its earliest
    SCHEDULE at or after it (ties by class); its class is that SCHEDULE row's. Per class (NULL a
    group): count, mean and exact nearest-rank p50 and p90. Jobs are reduced to one submit time
    before the SCHEDULE rows are matched, so the match joins one row per job.
    """
    inside = job_events.filter(in_trace("time"))
    submits = inside.filter(F.col("event_type") == SUBMIT).groupBy("job_id").agg(F.min("time").alias("_sub"))
    first = (
        inside.filter(F.col("event_type") == SCHEDULE)
        .join(submits, "job_id")
        .filter(F.col("time") >= F.col("_sub"))
        .groupBy("job_id", "_sub")
        .agg(F.min(F.struct("time", "scheduling_class")).alias("_s"))
        .select(F.col("_s.scheduling_class").alias("scheduling_class"), (F.col("_s.time") - F.col("_sub")).alias("wait"))
    )
    pct = exact_percentiles(first, ["scheduling_class"], "wait", [50, 90], ["p50_wait", "p90_wait"], mean="mean_wait")
    return pct.select("scheduling_class", "n", "mean_wait", "p50_wait", "p90_wait")


def user_resubmission_patterns(job_events: DataFrame) -> DataFrame:
    """Per user: how often killed or evicted jobs were submitted again, and how soon.

    Only in-trace rows with a user and a logical job name count; identical rows once. Each KILL or
    EVICT row is resubmitted when a SUBMIT row with the same user and logical name follows at or
    after it (any job id, the same one included); the delay runs to the first such SUBMIT. The
    lookup never scans a whole logical name in one task: submits in the same hour come from a
    window over (user, name, hour), later ones from a minimum over the following per-hour minima,
    which has at most one row per hour of the trace.
    """
    rows = (
        job_events.filter(
            in_trace("time")
            & F.col("user_name").isNotNull()
            & F.col("logical_job_name").isNotNull()
            & F.col("event_type").isin(SUBMIT, EVICT, KILL)
        )
        .select("user_name", "logical_job_name", "job_id", "time", "event_type")
        .distinct()
        .withColumn("hour", hour_of("time"))
        .withColumn("_submit", F.col("event_type") == SUBMIT)
    )
    key = ["user_name", "logical_job_name"]
    w_hour = (
        Window.partitionBy(*key, "hour")
        .orderBy("time", F.col("_submit").asc(), "job_id", "event_type")
        .rowsBetween(1, Window.unboundedFollowing)
    )
    same_hour = rows.withColumn(
        "_next", F.first(F.when(F.col("_submit"), F.col("time")), ignorenulls=True).over(w_hour)
    ).filter(~F.col("_submit"))
    per_hour = rows.groupBy(*key, "hour").agg(F.min(F.when(F.col("_submit"), F.col("time"))).alias("_m"))
    w_later = Window.partitionBy(*key).orderBy("hour").rowsBetween(1, Window.unboundedFollowing)
    later = per_hour.select(*key, "hour", F.min("_m").over(w_later).alias("_later"))
    resolved = same_hour.join(later, [*key, "hour"]).select(
        "user_name", F.coalesce("_next", "_later").alias("_resub"), "time"
    )
    delays = resolved.select("user_name", (F.col("_resub") - F.col("time")).alias("delay"))
    counts = delays.groupBy("user_name").agg(
        F.count(F.lit(1)).cast("long").alias("n_aborts"),
        F.count("delay").cast("long").alias("n_resubmitted"),
    )
    pct = exact_percentiles(delays, ["user_name"], "delay", [50], ["p50_delay"], mean="mean_delay")
    return counts.join(pct.select("user_name", "mean_delay", "p50_delay"), "user_name", "left").select(
        "user_name",
        "n_aborts",
        "n_resubmitted",
        safe_ratio("n_resubmitted", "n_aborts").alias("share"),
        "mean_delay",
        "p50_delay",
    )
