"""Analyses of the machine log: capacity, availability, maintenance and power loss.

Per-machine sequences (outages, capacity periods) are windows partitioned by machine. The machine
log is the smallest table of a trace (one row per machine state change), and every window below
runs after duplicate rows are removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.columns import is_whole, neg, safe_ratio
from fleetlens.operators.aggregates import halving_fold, latest, share_by
from fleetlens.schemas import AFTER_TRACE, HOUR, MACHINE_ADD, MACHINE_REMOVE, MACHINE_UPDATE

ME_COLUMNS = ["time", "machine_id", "event_type", "platform_id", "cpus", "memory"]


# ---------------------------------------------------------------------------------------------
# Capacity


def cpu_capacity_distribution(machine_events: DataFrame) -> DataFrame:
    """Share of distinct (machine, CPU capacity) pairs per capacity, NULL capacity included.

    A machine whose capacity changed counts once per value it had; rows are by ``cpus`` descending.
    """
    pairs = machine_events.select("machine_id", "cpus").distinct()
    return share_by(pairs, ["cpus"]).select("cpus", "n", "share").orderBy(F.col("cpus").desc())


def machine_current_capacity(machine_events: DataFrame) -> DataFrame:
    """Each machine's latest ADD or UPDATE row that carries both CPU and memory capacity.

    Ties on time go to the greater CPU, then the greater memory. REMOVE rows are ignored, so a
    machine that left keeps its last capacity.
    """
    rows = machine_events.filter(
        F.col("event_type").isin(MACHINE_ADD, MACHINE_UPDATE)
        & F.col("cpus").isNotNull()
        & F.col("memory").isNotNull()
    )
    best = rows.groupBy("machine_id").agg(F.max(F.struct("time", "cpus", "memory")).alias("_c"))
    return best.select("machine_id", "_c.time", "_c.cpus", "_c.memory")


def machines_by_current_cpu(machine_events: DataFrame) -> DataFrame:
    """Machines per current CPU capacity, each machine counted once."""
    current = machine_current_capacity(machine_events)
    return share_by(current, ["cpus"]).select("cpus", "n", "share").orderBy(F.col("cpus").desc())


def whole_capacity_adds(machine_events: DataFrame) -> DataFrame:
    """Number of ADD rows whose CPU and memory are both known whole numbers, repeats included."""
    return machine_events.agg(
        F.count(
            F.when(
                (F.col("event_type") == MACHINE_ADD) & is_whole("cpus") & is_whole("memory"), 1
            )
        ).cast("long").alias("n")
    )


def whole_capacity_add_rows(machine_events: DataFrame) -> DataFrame:
    """ADD rows with whole CPU and memory capacity (repeats kept), as ``machine_id, cpus, memory``."""
    return machine_events.filter(
        (F.col("event_type") == MACHINE_ADD) & is_whole("cpus") & is_whole("memory")
    ).select("machine_id", "cpus", "memory")


def machine_capacity_history(machine_events: DataFrame) -> DataFrame:
    """One row per period of constant (CPU, memory) capacity of each machine.

    Capacity rows are ADD and UPDATE rows with both values known; at equal time the greater CPU,
    then memory, wins. A new period starts whenever the capacity differs from the current one;
    ``valid_to`` is the next period's start, NULL for the current period. REMOVE rows do not end
    a period.
    """
    rows = machine_events.filter(
        F.col("event_type").isin(MACHINE_ADD, MACHINE_UPDATE)
        & F.col("cpus").isNotNull()
        & F.col("memory").isNotNull()
    )
    per_time = rows.groupBy("machine_id", "time").agg(F.max(F.struct("cpus", "memory")).alias("_c"))
    per_time = per_time.select("machine_id", "time", "_c.cpus", "_c.memory")
    return capacity_periods(per_time)


def capacity_periods(per_time: DataFrame) -> DataFrame:
    """Collapse one capacity row per (machine, time) into periods of constant capacity."""
    w = Window.partitionBy("machine_id").orderBy("time")
    changes = per_time.withColumn(
        "_changed",
        F.lag("cpus").over(w).isNull()
        | (F.lag("cpus").over(w) != F.col("cpus"))
        | (F.lag("memory").over(w) != F.col("memory")),
    ).filter("_changed")
    nxt = F.lead("time").over(w)
    return changes.select(
        "machine_id",
        F.col("time").alias("valid_from"),
        nxt.alias("valid_to"),
        "cpus",
        "memory",
        nxt.isNull().alias("is_current"),
    )


def machine_event_histories(machine_events: DataFrame) -> DataFrame:
    """Each machine's full event list, ordered by time, event type, CPU and memory (NULL first).

    The list is the result here, so it is built per machine; repeats stay in the list.
    """
    return machine_events.groupBy("machine_id").agg(
        F.sort_array(
            F.collect_list(F.struct("time", "event_type", "cpus", "memory"))
        ).alias("events")
    ).select("machine_id", F.size("events").cast("long").alias("n_events"), "events")


# ---------------------------------------------------------------------------------------------
# Trace end, lifetimes and outages


def trace_end_time(machine_events: DataFrame) -> DataFrame:
    """The last time of the log, numerically and in decimal-text order (where 800 beats 1000)."""
    return machine_events.agg(
        F.max(F.when(F.col("time") != F.lit(AFTER_TRACE), F.col("time"))).alias("end_numeric"),
        F.max(F.col("time").cast("string")).cast("long").alias("end_text"),
    )


def machine_lifetimes(machine_events: DataFrame) -> DataFrame:
    """Each machine's observed life, from its first ADD to its final REMOVE or the trace end.

    The life ends at the last REMOVE only if that is strictly after the last ADD; otherwise the
    machine is still in the cluster at the numeric trace end.
    """
    end = trace_end_time(machine_events).select("end_numeric").scalar()
    per = machine_events.groupBy("machine_id").agg(
        F.min(F.when(F.col("event_type") == MACHINE_ADD, F.col("time"))).alias("first_add"),
        F.max(F.when(F.col("event_type") == MACHINE_ADD, F.col("time"))).alias("last_add"),
        F.max(F.when(F.col("event_type") == MACHINE_REMOVE, F.col("time"))).alias("last_remove"),
    ).filter(F.col("first_add").isNotNull())
    gone = F.coalesce(F.col("last_remove") > F.col("last_add"), F.lit(False))
    return per.select(
        "machine_id",
        "first_add",
        "last_add",
        "last_remove",
        F.when(gone, F.col("last_remove")).otherwise(end).alias("ends_at"),
        gone.alias("removed_for_good"),
    ).withColumn("span", F.col("ends_at") - F.col("first_add"))


def machine_outages(machine_events: DataFrame) -> DataFrame:
    """Maintenance outages: a REMOVE followed by the next ADD of the same machine.

    Identical rows count once. ADD and REMOVE rows are ordered by time (ADD first at equal time)
    and a row of the same type as the one before it is dropped, so the log alternates. Each REMOVE
    with an ADD before and after it is an outage lasting until that ADD.
    """
    rows = (
        machine_events.filter(F.col("event_type").isin(MACHINE_ADD, MACHINE_REMOVE))
        .select("machine_id", "time", "event_type")
        .distinct()
    )
    w = Window.partitionBy("machine_id").orderBy("time", "event_type")
    alternating = rows.withColumn(
        "_keep", F.coalesce(F.lag("event_type").over(w) != F.col("event_type"), F.lit(True))
    ).filter("_keep").drop("_keep")
    return (
        alternating.select(
            "machine_id",
            "time",
            "event_type",
            F.lag("event_type").over(w).alias("_prev"),
            F.lead("time").over(w).alias("_next"),
        )
        .filter(
            (F.col("event_type") == MACHINE_REMOVE)
            & (F.col("_prev") == MACHINE_ADD)
            & F.col("_next").isNotNull()
        )
        .select(
            "machine_id",
            F.col("time").alias("removed_at"),
            F.col("_next").alias("returned_at"),
            (F.col("_next") - F.col("time")).alias("duration"),
        )
    )


def machine_outages_ordinal(machine_events: DataFrame) -> DataFrame:
    """Outages paired by position: the i-th REMOVE with the (i+1)-th ADD of a machine.

    All rows count, repeats included; ADDs and REMOVEs are numbered separately by time, then CPU,
    then memory (NULL first). Repeated ADDs can make a duration negative.
    """

    def numbered(code: int, name: str) -> DataFrame:
        w = Window.partitionBy("machine_id").orderBy(
            F.col("time").asc(), F.col("cpus").asc_nulls_first(), F.col("memory").asc_nulls_first()
        )
        return (
            machine_events.filter(F.col("event_type") == code)
            .select("machine_id", "time", (F.row_number().over(w) - 1).alias("_i"))
            .withColumnRenamed("time", name)
        )

    removes = numbered(MACHINE_REMOVE, "removed_at")
    adds = numbered(MACHINE_ADD, "returned_at").withColumn("_i", F.col("_i") - 1)
    return removes.join(adds, ["machine_id", "_i"]).select(
        "machine_id",
        F.col("_i").cast("int").alias("pair_no"),
        "removed_at",
        "returned_at",
        (F.col("returned_at") - F.col("removed_at")).alias("duration"),
    )


def _first_add_cpus(machine_events: DataFrame) -> DataFrame:
    """CPU of each machine's earliest ADD, ties going to the greater CPU."""
    return (
        machine_events.filter(F.col("event_type") == MACHINE_ADD)
        .groupBy("machine_id")
        .agg(latest([neg("time"), F.col("cpus")], "cpus").alias("cpus"))
    )


def machine_downtime_ratio(machine_events: DataFrame) -> DataFrame:
    """Per machine: CPU at first ADD, outages, downtime, observed span and downtime / span."""
    outages = machine_outages(machine_events).groupBy("machine_id").agg(
        F.count(F.lit(1)).alias("n_outages"), F.sum("duration").alias("downtime")
    )
    life = machine_lifetimes(machine_events).select("machine_id", "span")
    cpus = _first_add_cpus(machine_events)
    return (
        life.join(cpus, "machine_id")
        .join(outages, "machine_id", "left")
        .select(
            "machine_id",
            "cpus",
            F.coalesce("n_outages", F.lit(0)).cast("long").alias("n_outages"),
            F.coalesce("downtime", F.lit(0)).cast("long").alias("downtime"),
            "span",
        )
        .withColumn("ratio", safe_ratio("downtime", "span"))
    )


def machine_power_loss(machine_events: DataFrame) -> DataFrame:
    """Per machine with a known CPU: capacity-time lost to maintenance and available over its life.

    Summing ``lost`` and ``total`` over all machines gives the fleet's figures.
    """
    d = machine_downtime_ratio(machine_events).filter(F.col("cpus").isNotNull())
    return d.select(
        "machine_id",
        "cpus",
        (F.col("cpus") * F.col("downtime")).alias("lost"),
        (F.col("cpus") * F.col("span")).alias("total"),
    ).withColumn("loss_ratio", safe_ratio("lost", "total"))


def fleet_power_loss(machine_events: DataFrame) -> DataFrame:
    """Share of the fleet's CPU capacity-time lost while machines were out for maintenance."""
    return (
        machine_power_loss(machine_events)
        .agg(F.sum("lost").alias("lost"), F.sum("total").alias("total"))
        .withColumn("loss_ratio", safe_ratio("lost", "total"))
    )


def maintenance_by_cpu(machine_events: DataFrame) -> DataFrame:
    """Mean downtime ratio per CPU capacity (NULL capacity is a group of its own).

    ``n`` counts machines with a known ratio; groups with none keep a row with a NULL rate.
    """
    d = machine_downtime_ratio(machine_events)
    return d.groupBy("cpus").agg(
        F.count("ratio").cast("long").alias("n"), F.avg("ratio").alias("rate")
    ).orderBy(F.col("cpus").desc())


# ---------------------------------------------------------------------------------------------
# The original per-machine rules: positional pairing and text-ordered ends


def _text_order_downtime(machine_events: DataFrame) -> DataFrame:
    """Per machine with an ADD: first-ADD CPU, positional downtime and the text-ordered span.

    ADD and REMOVE rows keep their repeats. The first ADD is the earliest (ties: NULL CPU first).
    Downtime sums the positional outage pairs. The life ends at the last REMOVE when the last
    ADD's decimal text sorts before it, else at the text-ordered trace end.
    """
    end_text = trace_end_time(machine_events).select("end_text").scalar()
    per = machine_events.groupBy("machine_id").agg(
        F.min(F.when(F.col("event_type") == MACHINE_ADD, F.col("time"))).alias("first_add"),
        F.max(F.when(F.col("event_type") == MACHINE_ADD, F.col("time"))).alias("last_add"),
        F.max(F.when(F.col("event_type") == MACHINE_REMOVE, F.col("time"))).alias("last_remove"),
        F.min(
            F.when(
                F.col("event_type") == MACHINE_ADD,
                F.struct(F.col("time"), F.col("cpus").isNotNull().alias("_known"), F.col("cpus")),
            )
        )["cpus"].alias("cpus"),
        F.min("time").alias("first_seen"),
    ).filter(F.col("first_add").isNotNull())
    text_before = F.coalesce(
        F.col("last_add").cast("string") < F.col("last_remove").cast("string"), F.lit(False)
    )
    ends = F.when(text_before, F.col("last_remove")).otherwise(end_text)
    downtime = machine_outages_ordinal(machine_events).groupBy("machine_id").agg(
        F.sum("duration").alias("downtime")
    )
    return per.join(downtime, "machine_id", "left").select(
        "machine_id",
        "cpus",
        "first_seen",
        F.coalesce("downtime", F.lit(0)).alias("downtime"),
        (ends - F.col("first_add")).alias("span"),
    )


def mean_power_loss(machine_events: DataFrame) -> DataFrame:
    """Mean per-machine share of capacity-time lost, under the original per-machine rules.

    A machine whose first-ADD CPU is unknown or fractional scores 0; a zero span gives no value.
    """
    d = _text_order_downtime(machine_events)
    value = F.when(~is_whole("cpus"), F.lit(0.0)).otherwise(safe_ratio("downtime", "span"))
    return d.agg(F.avg(value).alias("loss_ratio"))


def maintenance_by_cpu_halving(machine_events: DataFrame) -> DataFrame:
    """Per first-ADD CPU, the halving fold of downtime ratios under the original rules.

    Machines are folded in order of their earliest row of any type, then id, so the most recently
    seen machine weighs one half.
    """
    d = _text_order_downtime(machine_events).withColumn("value", safe_ratio("downtime", "span"))
    folded = halving_fold(d, ["cpus"], ["first_seen", "machine_id"], "value")
    return folded.select("cpus", "rate").orderBy(F.col("cpus").desc_nulls_last())


# ---------------------------------------------------------------------------------------------
# Fleet capacity over time


def fleet_capacity_timeline(machine_events: DataFrame) -> DataFrame:
    """CPU and memory capacity online in each hour of the trace, in capacity-hours.

    A machine is online from its first ADD to its end of life, except during outages. Its capacity
    at an instant is that of its capacity period holding the instant, or, before its first period,
    that of its earliest ADD; unknown capacity counts 0. The per-machine timeline is swept once as
    a sequence of change points, then each constant piece is spread over the hours it overlaps.
    """
    end = trace_end_time(machine_events).select("end_numeric").scalar()
    life = machine_lifetimes(machine_events).select("machine_id", "first_add", "ends_at")
    outages = machine_outages(machine_events)
    history = machine_capacity_history(machine_events)
    first_add = machine_events.filter(F.col("event_type") == MACHINE_ADD).groupBy("machine_id").agg(
        F.max(F.struct(neg("time").alias("t"), F.col("cpus"), F.col("memory"))).alias("_c")
    )

    def point(df: DataFrame, t, delta: int, cpus=None, memory=None) -> DataFrame:
        return df.select(
            "machine_id",
            (F.col(t) if isinstance(t, str) else t).alias("t"),
            F.lit(delta).alias("d"),
            (F.lit(None).cast("double") if cpus is None else F.col(cpus)).alias("cpus"),
            (F.lit(None).cast("double") if memory is None else F.col(memory)).alias("memory"),
            F.lit(cpus is not None).alias("is_cap"),
        )

    # The earliest ADD's capacity applies from before any time until the first capacity period.
    initial = life.join(first_add, "machine_id").select(
        "machine_id",
        F.coalesce(F.col("_c.cpus"), F.lit(0.0)).alias("c0"),
        F.coalesce(F.col("_c.memory"), F.lit(0.0)).alias("m0"),
    )
    points = (
        point(life, "first_add", 1)
        .unionByName(point(life, "ends_at", -1))
        .unionByName(point(outages, "removed_at", -1))
        .unionByName(point(outages, "returned_at", 1))
        .unionByName(point(initial, F.lit(-1).cast("long"), 0, "c0", "m0"))
        .unionByName(point(history, "valid_from", 0, "cpus", "memory"))
    )
    # Collapse the changes at one instant into one row.
    per_t = points.groupBy("machine_id", "t").agg(
        F.sum("d").alias("d"),
        F.max(F.when(F.col("is_cap"), F.struct("cpus", "memory"))).alias("_c"),
    )
    w = Window.partitionBy("machine_id").orderBy("t")
    running = Window.partitionBy("machine_id").orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    pieces = per_t.select(
        "machine_id",
        F.col("t").alias("start"),
        F.lead("t").over(w).alias("stop"),
        F.sum("d").over(running).alias("online"),
        F.last(F.col("_c.cpus"), ignorenulls=True).over(running).alias("cpus"),
        F.last(F.col("_c.memory"), ignorenulls=True).over(running).alias("memory"),
    )
    # A change after the trace must not open hours beyond its last one.
    pieces = pieces.withColumn("stop", F.least("stop", (F.floor(end / HOUR).cast("long") + 1) * F.lit(HOUR)))
    pieces = pieces.filter((F.col("online") > 0) & F.col("stop").isNotNull() & (F.col("stop") > F.col("start")))

    hours = pieces.select(
        "machine_id",
        "start",
        "stop",
        F.coalesce("cpus", F.lit(0.0)).alias("cpus"),
        F.coalesce("memory", F.lit(0.0)).alias("memory"),
        F.explode(
            F.sequence(F.floor(F.col("start") / HOUR).cast("long"), F.floor((F.col("stop") - 1) / HOUR).cast("long"))
        ).alias("hour"),
    )
    overlap = F.least(F.col("stop"), (F.col("hour") + 1) * F.lit(HOUR)) - F.greatest(
        F.col("start"), F.col("hour") * F.lit(HOUR)
    )
    per_machine = hours.select("machine_id", "hour", overlap.alias("us"), "cpus", "memory").groupBy(
        "hour", "machine_id"
    ).agg(
        F.sum(F.col("us") * F.col("cpus")).alias("cpu_us"),
        F.sum(F.col("us") * F.col("memory")).alias("mem_us"),
    )
    per_hour = per_machine.groupBy("hour").agg(
        F.count(F.lit(1)).alias("machines_online"),
        (F.sum("cpu_us") / F.lit(float(HOUR))).alias("cpu_hours"),
        (F.sum("mem_us") / F.lit(float(HOUR))).alias("memory_hours"),
    )
    all_hours = (
        machine_events.limit(1)
        .select(F.explode(F.sequence(F.lit(0).cast("long"), F.floor(end / HOUR).cast("long"))).alias("hour"))
        .filter(F.lit(end).isNotNull())
    )
    return all_hours.join(per_hour, "hour", "left").select(
        "hour",
        F.coalesce("machines_online", F.lit(0)).cast("long").alias("machines_online"),
        F.coalesce("cpu_hours", F.lit(0.0)).alias("cpu_hours"),
        F.coalesce("memory_hours", F.lit(0.0)).alias("memory_hours"),
    )


# ---------------------------------------------------------------------------------------------
# Validation


def validate_machine_events(machine_events: DataFrame) -> DataFrame:
    """Counts of rule violations in the machine log, one row per rule (all six, 0 when clean)."""
    me = machine_events
    dup = (
        me.groupBy(*ME_COLUMNS)
        .agg(F.count(F.lit(1)).alias("_k"))
        .agg(F.sum(F.col("_k") - 1).alias("n"))
        .select(F.lit("duplicate_row").alias("rule"), "n")
    )

    def in_unit(c: str):
        return (F.col(c) > 0) & (F.col(c) <= 1)

    rows = me.agg(
        F.count(F.when(~F.col("event_type").isin(0, 1, 2), 1)).alias("unknown_event_type"),
        F.count(
            F.when(
                (F.col("event_type") == MACHINE_ADD) & (F.col("cpus").isNull() | F.col("memory").isNull()), 1
            )
        ).alias("add_without_capacity"),
        F.count(
            F.when(
                (F.col("cpus").isNotNull() & ~in_unit("cpus"))
                | (F.col("memory").isNotNull() & ~in_unit("memory")),
                1,
            )
        ).alias("capacity_out_of_range"),
    ).select(
        F.expr(
            "stack(3, 'unknown_event_type', unknown_event_type, 'add_without_capacity', "
            "add_without_capacity, 'capacity_out_of_range', capacity_out_of_range) as (rule, n)"
        )
    )
    seq = me.filter(F.col("event_type").isin(MACHINE_ADD, MACHINE_REMOVE)).distinct()
    w = Window.partitionBy("machine_id").orderBy("time", "event_type")
    repeated = (
        seq.withColumn("_prev", F.lag("event_type").over(w))
        .groupBy("machine_id")
        .agg(F.max(F.coalesce((F.col("event_type") == 0) & (F.col("_prev") == 0), F.lit(False)).cast("int")).alias("_r"))
        .agg(F.sum("_r").alias("n"))
        .select(F.lit("repeated_add").alias("rule"), "n")
    )
    never = (
        me.groupBy("machine_id")
        .agg(F.max((F.col("event_type") == MACHINE_ADD).cast("int")).alias("_a"))
        .agg(F.count(F.when(F.col("_a") == 0, 1)).alias("n"))
        .select(F.lit("never_added").alias("rule"), "n")
    )
    return (
        dup.unionByName(rows)
        .unionByName(repeated)
        .unionByName(never)
        .select("rule", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"))
    )


def maintenance_by_platform(machine_events: DataFrame) -> DataFrame:
    """Maintenance downtime per hardware platform, to see whether one platform is down more often.

    A machine's platform is the latest non-NULL ``platform_id`` it reported (ties by the greater
    id); machines that never reported one form a NULL group. Per platform: machines with an ADD,
    their outages, and the mean of their downtime ratios (as in ``maintenance_by_cpu``).
    """
    platform = (
        machine_events.filter(F.col("platform_id").isNotNull())
        .groupBy("machine_id")
        .agg(F.max(F.struct("time", "platform_id")).alias("_p"))
        .select("machine_id", F.col("_p.platform_id").alias("platform_id"))
    )
    d = machine_downtime_ratio(machine_events).join(platform, "machine_id", "left")
    return d.groupBy("platform_id").agg(
        F.count(F.lit(1)).cast("long").alias("n_machines"),
        F.sum("n_outages").cast("long").alias("n_outages"),
        F.count("ratio").cast("long").alias("n"),
        F.avg("ratio").alias("rate"),
    )
