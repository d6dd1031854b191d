"""Analyses of task runs: what ran when and where, what it used, and how it got on with its neighbours.

A run lasts from a task's placement to its ending. Usage samples are given to runs by an as-of match
inside each task; machines are swept over the starts and ends of their runs, hour by hour, so that a
busy machine is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.columns import hour_of, in_trace, is_peak, safe_ratio
from fleetlens.plans.machines import fleet_capacity_timeline, machine_capacity_history, machine_lifetimes
from fleetlens.plans.workload import job_outcomes
from fleetlens.schemas import AFTER_TRACE, EVICT, FAIL, FINISH, HOUR, KILL, LOST, MACHINE_REMOVE, SCHEDULE, SUBMIT, TASK
from fleetlens.session import written

SECOND = 1_000_000
DAY = 24 * HOUR
ENDINGS = [EVICT, FAIL, FINISH, KILL, LOST]
RUN_KEYS = [*TASK, "started_at"]
RUN_VALUES = ["run_no", "ended_at", "ending", "machine_id", "scheduling_class", "priority", "cpu_request", "memory_request"]


def _distinct_per_task(rows: DataFrame) -> DataFrame:
    """Rows without repeats, placed by task, which later steps per task can build on."""
    return rows.repartition(*TASK).distinct()


# ---------------------------------------------------------------------------------------------
# Runs and their usage


def placed_runs(task_events: DataFrame) -> DataFrame:
    """Every run of every task, from its start to its ending.

    A run is a task's SCHEDULE rows of one time; of their values the least machine and the greatest
    others hold. It ends at the task's earliest ending after its start and not after its next run's start.
    """
    scheduled = F.col("event_type") == SCHEDULE
    attributes = [
        F.min(F.when(scheduled, F.col("machine_id"))).alias("machine_id"),
        *(F.max(F.when(scheduled, F.col(c))).alias(c) for c in ("scheduling_class", "priority", "cpu_request", "memory_request")),
    ]
    # Placed by task, events serve the moments and the windows over them.
    events = task_events.filter(F.col("event_type").isin(SCHEDULE, *ENDINGS)).repartition(*TASK)
    moments = events.groupBy(*TASK, "time").agg(
        F.max(F.when(scheduled, F.col("time"))).alias("started_at"),
        F.min(F.when(~scheduled, F.struct("time", "event_type"))).alias("_end"),
        *attributes,
    )
    later = Window.partitionBy(*TASK).orderBy("time").rowsBetween(1, Window.unboundedFollowing)
    earlier = Window.partitionBy(*TASK).orderBy("time").rowsBetween(Window.unboundedPreceding, 0)
    runs = moments.withColumns(
        {
            "run_no": F.count("started_at").over(earlier),
            "_end": F.first("_end", ignorenulls=True).over(later),
            "_next": F.min("started_at").over(later),
        }
    ).filter(F.col("started_at").isNotNull())
    ended = F.col("_next").isNull() | (F.col("_end.time") <= F.col("_next"))
    runs = runs.withColumns({"ended_at": F.when(ended, F.col("_end.time")), "ending": F.when(ended, F.col("_end.event_type"))})
    return runs.select(*RUN_KEYS, *RUN_VALUES)


def task_runs(task_events: DataFrame, task_usage: DataFrame) -> DataFrame:
    """Every run of every task with the usage samples that belong to it.

    Identical rows count once. A sample belongs to the latest run that started before the sample's end,
    so no sample counts twice; samples before the first run belong to none.
    """
    runs = placed_runs(task_events)
    # Samples that end when a run starts come before it.
    samples = _distinct_per_task(task_usage).select(
        *TASK,
        F.col("end_time").alias("_at"),
        F.lit(0).alias("_order"),
        F.lit(1).alias("_sample"),
        (F.col("cpu_rate") * (F.col("end_time") - F.col("start_time")) / F.lit(float(SECOND))).alias("_cpu"),
        F.col("max_memory_usage").alias("_memory"),
    )
    starts = runs.select(*TASK, F.col("started_at").alias("_at"), F.lit(1).alias("_order"), "started_at", F.struct(*RUN_VALUES).alias("_run"))
    both = starts.unionByName(samples, allowMissingColumns=True)
    upto = Window.partitionBy(*TASK).orderBy("_at", "_order").rowsBetween(Window.unboundedPreceding, 0)
    given = both.withColumn("started_at", F.last("started_at", ignorenulls=True).over(upto)).filter(F.col("started_at").isNotNull())
    found = given.groupBy(*RUN_KEYS).agg(
        F.max("_run").alias("_run"),
        F.count("_sample").alias("n_samples"),
        F.sum("_cpu").alias("cpu_seconds"),
        F.max("_memory").alias("max_memory"),
    )
    return found.select(
        *TASK, "_run.run_no", "started_at", *(f"_run.{c}" for c in RUN_VALUES[1:]), "n_samples", "cpu_seconds", "max_memory"
    )


def cpu_time_by_ending(runs: DataFrame) -> DataFrame:
    """CPU time of runs per scheduling class, priority and ending, and its share of that class and priority.

    A NULL ending means that no end was recorded.
    """
    level = ["scheduling_class", "priority"]
    grouped = runs.groupBy(*level, "ending").agg(
        F.count(F.lit(1)).alias("n_runs"), F.coalesce(F.sum("cpu_seconds"), F.lit(0.0)).alias("cpu_seconds")
    )
    total = F.sum("cpu_seconds").over(Window.partitionBy(*level))
    return grouped.withColumn("share", safe_ratio("cpu_seconds", total))


# ---------------------------------------------------------------------------------------------
# What machines hold at the same time


def _exact(c: str) -> Column:
    """Requests as decimals, so that what ends takes away exactly what its start added."""
    return F.coalesce(F.col(c), F.lit(0.0)).cast("decimal(30,20)")


def machine_overcommitted_time(runs: DataFrame, task_events: DataFrame, machine_events: DataFrame) -> DataFrame:
    """How long the runs on a machine together requested more than it had, per machine.

    A run holds its requests from its start to its end, else its task's next start, else the trace
    end. Capacity at an instant is that of its period, before the first period that of the first one.
    Every instant at which something changes gives the state before and after it; times of changes
    into and out of a state add up to its length, so no instant needs to know the next one.
    """
    end = task_events.agg(F.max(F.when(F.col("time") != AFTER_TRACE, F.col("time")))).scalar()
    following = F.lead("started_at").over(Window.partitionBy(*TASK).orderBy("started_at"))
    held = runs.withColumn("_stop", F.least(F.coalesce("ended_at", following, end), end)).filter(F.col("machine_id").isNotNull())
    history = machine_capacity_history(machine_events)
    first = history.groupBy("machine_id").agg(F.min(F.struct("valid_from", "cpus", "memory")).alias("_first"))
    listed = held.select("machine_id").distinct().join(first, "machine_id")

    lasting = held.filter(F.col("_stop") > F.col("started_at"))
    turns = F.explode(F.create_map("started_at", F.lit(1), "_stop", F.lit(-1))).alias("time", "n")
    capacity = history.select("machine_id", F.col("valid_from").alias("time"), F.struct("valid_from", "cpus", "memory").alias("_capacity"))
    changes = lasting.select("machine_id", "cpu_request", "memory_request", turns).unionByName(capacity, allowMissingColumns=True)
    # Changes are placed by machine and hour once, for the sums of hours and for the moments inside them.
    changes = changes.withColumn("_hour", hour_of("time")).filter("machine_id IS NOT NULL AND _hour IS NOT NULL").repartition("machine_id", "_hour")

    def turned(c: str) -> Column:
        return F.when(F.col("n") > 0, _exact(c)).otherwise(-_exact(c))

    sums = {"n": F.col("n"), "cpu": turned("cpu_request"), "memory": turned("memory_request")}

    def summed(values: dict[str, Column]) -> list[Column]:
        return [*(F.coalesce(F.sum(value), F.lit(0)).alias(c) for c, value in values.items()), F.max("_capacity").alias("_capacity")]

    moments = changes.groupBy("machine_id", "_hour", "time").agg(*summed(sums))
    # State at the start of each hour, then at each moment of it.
    earlier = Window.partitionBy("machine_id").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = moments.groupBy("machine_id", "_hour").agg(*summed({c: F.col(c) for c in sums})).join(listed, "machine_id")
    hours = hours.select(
        "machine_id", "_hour", "_first", *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"_{c}") for c in sums), F.max("_capacity").over(earlier).alias("_known")
    )
    inside = Window.partitionBy("machine_id", "_hour").orderBy("time")
    states = moments.join(hours, ["machine_id", "_hour"])
    for name, frame in (("before", inside.rowsBetween(Window.unboundedPreceding, -1)), ("after", inside.rowsBetween(Window.unboundedPreceding, 0))):
        now = {c: F.col(f"_{c}") + F.coalesce(F.sum(c).over(frame), F.lit(0)) for c in sums}
        at = F.coalesce(F.max("_capacity").over(frame), "_known", "_first")
        states = states.withColumn(f"_{name}", F.struct(*(value.alias(c) for c, value in now.items()), at.alias("at")))

    def busy(state: str) -> Column:
        return F.col(f"{state}.n") > 0

    def over(state: str) -> Column:
        return (F.col(f"{state}.cpu") > F.col(f"{state}.at.cpus").cast("decimal(30,20)")) | (
            F.col(f"{state}.memory") > F.col(f"{state}.at.memory").cast("decimal(30,20)")
        )

    def length(state) -> Column:
        turn = state("_before").cast("int") - state("_after").cast("int")
        return F.sum(F.col("time").cast("decimal(19,0)") * turn).cast("long")

    found = states.groupBy("machine_id").agg(
        length(busy).alias("busy_time"),
        length(over).alias("over_time"),
        F.count(F.when(over("_after") & ~over("_before"), 1)).alias("n_episodes"),
        F.max("_after.cpu").cast("double").alias("peak_cpu"),
        F.max("_after.memory").cast("double").alias("peak_memory"),
    )
    return found.select("machine_id", "busy_time", "over_time", "n_episodes", safe_ratio("over_time", "busy_time").alias("share"), "peak_cpu", "peak_memory")


def interference_suspects(task_usage: DataFrame, k: float = 2, width: int = 300 * SECOND) -> DataFrame:
    """Samples in which a task ran slowly per instruction, each with its busiest neighbour at the time.

    Identical rows count once. A sample is slowed when its cycles per instruction exceed its job's
    mean by more than ``k`` standard deviations. Neighbours are tasks of other jobs on the machine
    whose samples overlap it; the one with most CPU time in the overlap is the suspect, NULL if there
    is none. Samples meet in slices of ``width`` microseconds, and a pair counts in the slice in which
    its overlap begins.
    """
    usage = _distinct_per_task(task_usage).withColumnRenamed("cycles_per_instruction", "cpi")
    usage = written(usage.select(*TASK, "machine_id", "start_time", "end_time", "cpu_rate", "cpi"), "distinct-samples")
    usual = usage.groupBy("job_id").agg(F.avg("cpi").alias("_mean"), F.stddev_pop("cpi").alias("_deviation"), F.min("cpi").alias("_least"))
    slowed = usage.join(usual, "job_id").filter((F.col("cpi") > F.col("_mean") + F.lit(float(k)) * F.col("_deviation")) & (F.col("cpi") > F.col("_least")))
    slowed = slowed.select(*TASK, "machine_id", "start_time", "end_time", "cpi", safe_ratio("cpi", "_mean").alias("slowdown"))
    slowed = written(slowed.withColumn("_id", F.monotonically_increasing_id()), "slowed-samples")

    def sliced(df: DataFrame) -> DataFrame:
        slices = F.sequence(F.floor(F.col("start_time") / width), F.floor((F.col("end_time") - 1) / width))
        return df.filter(F.col("end_time") > F.col("start_time")).withColumn("_slice", F.explode(slices))

    others = sliced(usage).select(
        "machine_id", "_slice", F.col("job_id").alias("_job"), F.col("task_index").alias("_task"),
        F.col("start_time").alias("_start"), F.col("end_time").alias("_end"), F.coalesce("cpu_rate", F.lit(0.0)).alias("_rate"),
    )
    begins = F.greatest("start_time", "_start")
    overlap = F.least("end_time", "_end") - begins
    met = sliced(slowed.drop("cpi", "slowdown", "task_index")).join(others, ["machine_id", "_slice"])
    met = met.filter((F.col("job_id") != F.col("_job")) & (overlap > 0) & (F.floor(begins / width) == F.col("_slice")))
    beside = met.groupBy("_id", "_job", "_task").agg(F.sum(F.col("_rate") * overlap / F.lit(float(SECOND))).alias("_cpu"))
    worst = beside.groupBy("_id").agg(F.max(F.struct("_cpu", (-F.col("_job")).alias("_job"), (-F.col("_task")).alias("_task"))).alias("_s"))
    return slowed.join(worst, "_id", "left").select(
        *TASK, "machine_id", "start_time", "end_time", "cpi", "slowdown",
        (-F.col("_s._job")).alias("suspect_job_id"), (-F.col("_s._task")).alias("suspect_task_index"), F.col("_s._cpu").alias("suspect_cpu_seconds"),
    )


# ---------------------------------------------------------------------------------------------
# What recurring jobs need


def ranked_percentile(df: DataFrame, group: list[str], value: str, percent: int, most: int = 100_000) -> DataFrame:
    """Nearest-rank percentile of any sortable column per group, exactly; NULLs do not count.

    A group of up to ``most`` values is ranked in one task, after a single shuffle. Larger groups are
    ranked in ranges, so that no task sorts a whole one. There is at most one of them for every ``most``
    rows, so the written list of them is small. ``df`` is read several times and should be a written table.
    """
    known = df.dropna(subset=group).filter(F.col(value).isNotNull()).select(*group, value)
    large = known.groupBy(*group).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > most).select(*group)
    large = written(large, "large-groups")
    whole = Window.partitionBy(*group)
    ranked = known.join(large, group, "left_anti").withColumns(
        {"_k": F.row_number().over(whole.orderBy(value)), "_all": F.count(F.lit(1)).over(whole)}
    )
    ranked = ranked.filter(F.col("_k") == _nearest_rank(percent)).select(*group, value)
    return ranked.unionByName(_ranged_percentile(known.join(large, group, "left_semi"), group, value, percent))


def _nearest_rank(percent: int) -> Column:
    return F.expr(f"(_all * {int(percent)} + 99) div 100")


def _ranged_percentile(known: DataFrame, group: list[str], value: str, percent: int) -> DataFrame:
    """The percentile of groups too large for one task.

    Distinct values are counted, dealt into ordered ranges and written. Sizes of ranges tell which
    one holds the wanted rank, and only that one is looked into.
    """
    counts = known.groupBy(*group, value).agg(F.count(F.lit(1)).alias("_n"))
    counts = written(counts.repartitionByRange(*group, value).withColumn("_range", F.spark_partition_id()), "ranged-values")
    ranges = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, 0)
    sizes = counts.groupBy(*group, "_range").agg(F.sum("_n").alias("_in"))
    sizes = sizes.withColumns({"_upto": F.sum("_in").over(ranges), "_all": F.sum("_in").over(Window.partitionBy(*group))})
    wanted = _nearest_rank(percent)
    hit = sizes.filter((F.col("_upto") >= wanted) & (F.col("_upto") - F.col("_in") < wanted))
    hit = hit.select(*group, "_range", (wanted - F.col("_upto") + F.col("_in")).alias("_rank"))
    inside = Window.partitionBy(*group, "_range").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    reached = counts.join(hit, [*group, "_range"]).withColumn("_k", F.sum("_n").over(inside)).filter("_k >= _rank")
    return reached.groupBy(*group).agg(F.min(value).alias(value))


def request_right_sizing(job_events: DataFrame, task_events: DataFrame, task_usage: DataFrame, p: int = 95) -> DataFrame:
    """What the tasks of each recurring job need, as a percentile of their peaks, beside what they request.

    Identical rows count once. Jobs belong to their least logical name; those without one are left
    out, and so are names whose jobs have no usage. Ratios above 1 mean that too little is requested.
    """
    names = job_events.groupBy("job_id").agg(F.min("logical_job_name").alias("logical_job_name")).filter("logical_job_name IS NOT NULL")
    usage = _distinct_per_task(task_usage).select("job_id", "max_cpu_rate", "max_memory_usage").join(names, "job_id")
    # Every sample has a row for each resource. Counts and percentiles both read them.
    resources = F.create_map(F.lit("cpu"), "max_cpu_rate", F.lit("memory"), "max_memory_usage")
    peaks = written(usage.select("logical_job_name", "job_id", F.explode(resources).alias("_of", "_peak")), "named-peaks")
    # Jobs are counted first and names second, so that a large job is combined where its rows are.
    used = peaks.filter("_of = 'cpu'").groupBy("logical_job_name", "job_id").agg(F.count(F.lit(1)).alias("_n")).groupBy("logical_job_name")
    used = used.agg(F.count(F.lit(1)).alias("n_jobs"), F.sum("_n").alias("n_samples"))
    requested = _distinct_per_task(task_events.filter(F.col("event_type") == SCHEDULE)).select("job_id", "cpu_request", "memory_request")
    requested = requested.join(names, "job_id").groupBy("logical_job_name").agg(
        F.avg("cpu_request").alias("cpu_request"), F.avg("memory_request").alias("memory_request")
    )
    need = ranked_percentile(peaks, ["logical_job_name", "_of"], "_peak", p).groupBy("logical_job_name").agg(
        *(F.max(F.when(F.col("_of") == of, F.col("_peak"))).alias(f"{of}_need") for of in ("cpu", "memory"))
    )
    found = used.join(requested, "logical_job_name", "left").join(need, "logical_job_name", "left")
    return found.select(
        "logical_job_name", "n_jobs", "n_samples",
        *(c for of in ("cpu", "memory") for c in (f"{of}_request", f"{of}_need", safe_ratio(f"{of}_need", f"{of}_request").alias(f"{of}_ratio"))),
    )


def job_stragglers(task_events: DataFrame, factor: float = 3) -> DataFrame:
    """Finished runs that took over ``factor`` times (1 or more) their job's median, and how long each held it up.

    Runs that started before the trace or ended after it have no known length and are left out. A job
    is held up from the end of its last run that is no straggler.
    """
    finished = placed_runs(task_events).filter((F.col("ending") == FINISH) & in_trace("started_at") & in_trace("ended_at"))
    finished = finished.select(*RUN_KEYS, "machine_id", "ended_at", (F.col("ended_at") - F.col("started_at")).alias("run_time"))
    finished = written(finished, "finished-runs")
    typical = ranked_percentile(finished, ["job_id"], "run_time", 50).withColumnRenamed("run_time", "typical_time")
    judged = finished.join(typical, "job_id").withColumn("_slow", F.col("run_time") > F.lit(float(factor)) * F.col("typical_time"))
    others = judged.filter("NOT _slow").groupBy("job_id").agg(F.max("ended_at").alias("_others"))
    return judged.filter("_slow").join(others, "job_id").select(
        *RUN_KEYS, "machine_id", "run_time", "typical_time", safe_ratio("run_time", "typical_time").alias("slowdown"),
        F.greatest(F.col("ended_at") - F.col("_others"), F.lit(0)).alias("held_up"),
    )


# ---------------------------------------------------------------------------------------------
# Trouble before removals


def machine_failure_precursors(
    machine_events: DataFrame, task_usage: DataFrame, task_events: DataFrame, threshold: float = 0.5
) -> DataFrame:
    """Each machine removal with the samples, peaks and evictions of the hour before it.

    Identical rows count once. Beside them stand the machine's hourly numbers over its whole life, NULL
    for a machine without one. Rows are placed in their own hour and the next, where removals count
    them in a window frame of one hour; no pairs are formed.
    """
    removed = machine_events.filter((F.col("event_type") == MACHINE_REMOVE) & in_trace("time")).select("machine_id", "time").distinct()
    removed = removed.withColumn("_hour", hour_of("time"))
    peak = is_peak(threshold).cast("int").alias("_peak")
    sampled = _distinct_per_task(task_usage).select("machine_id", F.col("end_time").alias("time"), F.lit(1).alias("_sample"), peak)
    evicted = _distinct_per_task(task_events.filter((F.col("event_type") == EVICT) & F.col("machine_id").isNotNull()))
    evicted = evicted.select("machine_id", "time", F.lit(1).alias("_evicted"))
    rows = sampled.unionByName(evicted, allowMissingColumns=True)

    near = rows.withColumn("_hour", F.explode(F.array(hour_of("time"), hour_of("time") + 1)))
    near = near.join(removed.select("machine_id", "_hour").distinct(), ["machine_id", "_hour"], "left_semi")
    both = removed.withColumn("_removal", F.lit(True)).unionByName(near, allowMissingColumns=True)
    hour = Window.partitionBy("machine_id", "_hour").orderBy("time")
    # Samples may end at the removal; evictions then are its result.
    ended, before = hour.rangeBetween(1 - HOUR, 0), hour.rangeBetween(-HOUR, -1)
    counted = both.select(
        "machine_id", F.col("time").alias("removed_at"), "_removal",
        F.count("_sample").over(ended).alias("n_samples"),
        F.coalesce(F.sum("_peak").over(ended), F.lit(0)).alias("n_peaks"),
        F.count("_evicted").over(before).alias("n_evictions"),
    ).filter("_removal")

    usual = rows.groupBy("machine_id").agg(F.sum("_peak").alias("_peaks"), F.count("_evicted").alias("_evictions"))
    life = machine_lifetimes(machine_events).filter("span > 0").select("machine_id", (F.col("span") / HOUR).alias("_hours"))

    def hourly(c: str) -> Column:
        return (F.coalesce(c, F.lit(0)) / F.col("_hours")).alias(f"usual{c}")

    return counted.join(usual, "machine_id", "left").join(life, "machine_id", "left").select(
        "machine_id", "removed_at", "n_samples", "n_peaks", "n_evictions", hourly("_peaks"), hourly("_evictions")
    )


# ---------------------------------------------------------------------------------------------
# Days and sessions


def daily_cluster_report(task_events: DataFrame, task_usage: DataFrame, machine_events: DataFrame) -> DataFrame:
    """Per day: work placed and ended, tasks waiting and running at its end, CPU used and CPU online.

    Identical rows count once, and times after the trace belong to no day. A task's state changes
    count on the day they happen, and running sums over days give how many tasks are in a state, so a
    task that waits for weeks costs no more than its two changes.
    """

    def day(time: str) -> Column:
        return F.floor(F.col(time) / F.lit(DAY)).cast("long").alias("day")

    events = _distinct_per_task(task_events.filter(F.col("time") != AFTER_TRACE)).select(*TASK, "time", "event_type", day("time"))
    codes = {"n_schedules": SCHEDULE, "n_evictions": EVICT, "n_fails": FAIL, "n_finishes": FINISH, "n_kills": KILL}
    counts = events.groupBy("day").agg(*(F.count(F.when(F.col("event_type") == code, 1)).alias(name) for name, code in codes.items()))

    last = events.filter(F.col("event_type") <= LOST).groupBy(*TASK, "day").agg(F.max(F.struct("time", "event_type"))["event_type"].alias("_now"))
    last = last.withColumn("_was", F.lag("_now").over(Window.partitionBy(*TASK).orderBy("day")))

    def change(state: int) -> Column:
        return F.sum((F.col("_now") == state).cast("int") - F.coalesce(F.col("_was") == state, F.lit(False)).cast("int"))

    changed = last.groupBy("day").agg(change(SUBMIT).alias("_pending"), change(SCHEDULE).alias("_running"))

    used = F.sum(F.col("cpu_rate") * (F.col("end_time") - F.col("start_time")) / F.lit(float(HOUR)))
    usage = _distinct_per_task(task_usage.filter(F.col("start_time") != AFTER_TRACE)).groupBy(day("start_time")).agg(used.alias("cpu_hours_used"))
    online = fleet_capacity_timeline(machine_events).groupBy(F.floor(F.col("hour") / 24).alias("day")).agg(F.sum("cpu_hours").alias("cpu_hours_online"))

    # One row per day from here on.
    days = counts.join(changed, "day", "left").join(usage, "day", "full").join(online, "day", "left")
    so_far = Window.partitionBy(F.lit(0)).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)

    def in_state(c: str) -> Column:
        return F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(f"{c[1:]}_tasks")

    return days.select(
        "day", *(F.coalesce(name, F.lit(0)).alias(name) for name in codes), in_state("_pending"), in_state("_running"),
        F.coalesce("cpu_hours_used", F.lit(0.0)).alias("cpu_hours_used"), "cpu_hours_online",
    )


def user_sessions(job_events: DataFrame, gap: int = 1800 * SECOND) -> DataFrame:
    """Bursts in which users submit jobs, with how many of each burst's jobs were killed or evicted.

    A job is submitted once, at its first SUBMIT, by its owner in ``job_outcomes``; those without
    either, or submitted outside the trace, are left out. A submission ``gap`` or more after the one
    before starts a session. Submissions in one slice of ``gap`` are always less than that apart, so
    they are combined first, and each user has no more slices to put in order than the trace is long.
    """
    submitted = job_events.groupBy("job_id").agg(
        F.min(F.when(F.col("event_type") == SUBMIT, F.col("time"))).alias("time"),
        F.max(F.col("event_type").isin(EVICT, KILL).cast("int")).alias("_aborted"),
    )
    owned = job_outcomes(job_events).filter("user_name IS NOT NULL").select("job_id", "user_name")
    submitted = submitted.filter(in_trace("time")).join(owned, "job_id")
    slices = submitted.groupBy("user_name", F.floor(F.col("time") / gap).alias("_slice")).agg(
        F.min("time").alias("_first"), F.max("time").alias("_last"), F.count(F.lit(1)).alias("_n"), F.sum("_aborted").alias("_aborted")
    )
    user = Window.partitionBy("user_name").orderBy("_slice")
    new = F.coalesce(F.col("_first") - F.lag("_last").over(user) >= gap, F.lit(True))
    slices = slices.withColumn("_new", new.cast("int")).withColumn("_session", F.sum("_new").over(user))
    return slices.groupBy("user_name", "_session").agg(
        F.min("_first").alias("started_at"), F.max("_last").alias("ended_at"), F.sum("_n").alias("n_jobs"), F.sum("_aborted").alias("n_aborted")
    ).drop("_session")


def user_chargeback(task_usage: DataFrame, job_events: DataFrame, task_events: DataFrame) -> DataFrame:
    """The bill: CPU and memory hours of each user's jobs per day, and with a NULL day over all days.

    Identical samples count once, each wholly for the day it starts on. Jobs belong to their owner in
    ``job_outcomes``, else to the least user name of their tasks, else to the NULL user, so that a
    day's rows add up to all use of that day. Jobs are summed first and users second.
    """

    def hours(rate: str) -> Column:
        return F.coalesce(F.sum(F.col(rate) * (F.col("end_time") - F.col("start_time")) / F.lit(float(HOUR))), F.lit(0.0))

    day = F.floor(F.col("start_time") / F.lit(DAY)).cast("long").alias("day")
    sums = ["cpu_hours", "memory_hours"]
    jobs = _distinct_per_task(task_usage).groupBy("job_id", day).agg(hours("cpu_rate").alias(sums[0]), hours("memory_usage").alias(sums[1]))
    jobs = jobs.withColumn("day", F.explode(F.array("day", F.lit(None)))).groupBy("job_id", "day").agg(*(F.sum(c).alias(c) for c in sums))

    owners = job_outcomes(job_events).select("job_id", F.col("user_name").alias("_owner"))
    runners = task_events.groupBy("job_id").agg(F.min("user_name").alias("_runner"))
    owned = jobs.join(owners, "job_id", "left").join(runners, "job_id", "left")
    bill = owned.groupBy(F.coalesce("_owner", "_runner").alias("user_name"), "day")
    bill = written(bill.agg(F.count(F.lit(1)).alias("n_jobs"), *(F.sum(c).alias(c) for c in sums)), "user-bill")
    total = bill.groupBy(F.col("day").alias("_day")).agg(F.sum("cpu_hours").alias("_all"))
    return bill.join(total, F.col("day").eqNullSafe(F.col("_day"))).select(*bill.columns, safe_ratio("cpu_hours", "_all").alias("cpu_share"))
