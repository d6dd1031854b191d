"""Composable building blocks for trace analyses: filters, keyed counts, flags, joins and sorts.

Each operator takes and returns DataFrames (or Columns) and is a thin, plan-friendly composition
of built-in Spark operations; the analyses in ``fleetlens.plans`` are written with the same
expressions. Keys may be several columns; NULL keys form groups of their own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.columns import is_peak, safe_ratio
from fleetlens.operators.aggregates import entity_flag, halving_fold, latest, rate_by, share_by, top_k
from fleetlens.operators.joins import join_on
from fleetlens.schemas import AFTER_TRACE, MACHINE_ADD, SCHEDULE

# ---------------------------------------------------------------------------------------------
# Projections and filters


def project_fields(df: DataFrame, cols: Sequence[str | Column]) -> DataFrame:
    """Keep and rename fields; column pruning reaches the scan."""
    return df.select(*cols)


def filter_events(df: DataFrame, codes: Sequence[int]) -> DataFrame:
    """Rows whose event type is one of ``codes``."""
    return df.filter(F.col("event_type").isin(*[int(c) for c in codes]))


def placements(task_events: DataFrame) -> DataFrame:
    """SCHEDULE rows that name a machine."""
    return task_events.filter((F.col("event_type") == SCHEDULE) & F.col("machine_id").isNotNull())


def added_capacity(machine_events: DataFrame, whole_only: bool = True) -> DataFrame:
    """ADD rows with known CPU and memory; with ``whole_only`` also both whole numbers."""
    c = (F.col("event_type") == MACHINE_ADD) & F.col("cpus").isNotNull() & F.col("memory").isNotNull()
    if whole_only:
        c = c & (F.col("cpus") == F.floor("cpus")) & (F.col("memory") == F.floor("memory"))
    return machine_events.filter(c).select("machine_id", "cpus", "memory")


def entities_with_event(df: DataFrame, keys: Sequence[str], codes: Sequence[int]) -> DataFrame:
    """Distinct entities having at least one row of the given event types."""
    return filter_events(df, codes).select(*keys).distinct()


def groups_larger_than(df: DataFrame, keys: Sequence[str], n: int = 1) -> DataFrame:
    """Keys with more than ``n`` rows, with their row count (a HAVING clause)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("count")).filter(F.col("count") > F.lit(int(n)))


# ---------------------------------------------------------------------------------------------
# Aggregates


def count_rows(df: DataFrame, where: Column | None = None) -> DataFrame:
    """One row with the number of rows (meeting ``where``)."""
    n = F.count(F.lit(1)) if where is None else F.count(F.when(where, 1))
    return df.agg(n.cast("long").alias("n"))


def distinct_pairs(df: DataFrame, entity: Sequence[str], attr: str) -> DataFrame:
    """Distinct (entity, attribute) pairs; an entity whose attribute changed appears once per value."""
    return df.select(*entity, attr).distinct()


def count_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows per key, combined on the map side before the shuffle."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).cast("long").alias("n"))


def global_mean(df: DataFrame, value: str) -> DataFrame:
    """One row with the mean of a column (NULLs skipped)."""
    return df.agg(F.avg(value).alias("mean"))


def trace_end(df: DataFrame, time_order: str = "numeric") -> DataFrame:
    """The greatest time, ignoring the after-the-trace mark; ``"text"`` compares decimal text."""
    if time_order == "text":
        return df.agg(F.max(F.col("time").cast("string")).cast("long").alias("end"))
    return df.agg(F.max(F.when(F.col("time") != F.lit(AFTER_TRACE), F.col("time"))).alias("end"))


def count_above(df: DataFrame, keys: Sequence[str], threshold: float = 0.5) -> DataFrame:
    """Per key, usage samples whose peak score is strictly above ``threshold`` (0 when none)."""
    return df.groupBy(*keys).agg(F.count(F.when(is_peak(threshold), 1)).cast("long").alias("n_peaks"))


def committed_resources(task_events: DataFrame) -> DataFrame:
    """Per machine, CPU and memory requested by its SCHEDULE rows, over the whole input."""
    return placements(task_events).groupBy("machine_id").agg(
        F.sum("cpu_request").alias("cpu_sum"), F.sum("memory_request").alias("memory_sum")
    )


def halving_mean(df: DataFrame, keys: Sequence[str], value: str, order: Sequence[str]) -> DataFrame:
    """The fold ``r = (r + v) / 2`` over each group in ``order`` (see ``halving_fold``)."""
    return halving_fold(df, keys, order, value, out="halving_mean")


def collect_by(df: DataFrame, keys: Sequence[str], value: str, order: Sequence[str]) -> DataFrame:
    """Each group's values as a list in ``order``, duplicates kept.

    Use it only where the list itself is the result: a list is one value and cannot spill.
    """
    ordered = F.sort_array(F.collect_list(F.struct(*[F.col(c) for c in order], F.col(value).alias("_v"))))
    return df.groupBy(*keys).agg(F.transform(ordered, lambda s: s["_v"]).alias(value))


def first_last_by(df: DataFrame, keys: Sequence[str], value: str, order: Sequence[str], last: bool = True) -> DataFrame:
    """The value at the greatest (or least) ``order`` per group, as one aggregation."""
    if last:
        agg = latest(order, value)
    else:
        agg = F.min(F.struct(*[F.col(c) for c in order], F.col(value).alias("v")))["v"]
    return df.groupBy(*keys).agg(agg.alias(value))


def all_equal_by(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Per group, whether it holds at most one distinct value (NULL counts as a value)."""
    return df.groupBy(*keys).agg(
        (
            (F.count(value) == 0)
            | (F.min(value).eqNullSafe(F.max(value)) & (F.count(value) == F.count(F.lit(1))))
        ).alias("all_equal")
    )


# ---------------------------------------------------------------------------------------------
# Joins


def join_request_usage(requests: DataFrame, usage: DataFrame, keys: Sequence[str] = ("job_id", "task_index")) -> DataFrame:
    """Pair every request row of a task with every usage row of the same task."""
    return requests.join(usage, list(keys))


def join_machine_counts(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join two per-machine aggregates."""
    return left.join(right, "machine_id", how)


def join_capacity(df: DataFrame, capacity: DataFrame) -> DataFrame:
    """Attach machine capacity; the planner broadcasts it only when it is measured small."""
    return df.join(capacity, "machine_id")


def attach_entity_flag(df: DataFrame, keys: Sequence[str], condition: Column, name: str = "flag") -> DataFrame:
    """Every row with its entity's "any row meets ``condition``" flag, via a keyed aggregate."""
    return join_on(df, entity_flag(df, keys, condition, name), keys)


# ---------------------------------------------------------------------------------------------
# Sorts


def sort_by_key(df: DataFrame, keys: Sequence[str], descending: bool = False) -> DataFrame:
    return df.orderBy(*[F.col(k).desc() if descending else F.col(k).asc() for k in keys])


def sort_by_measure(df: DataFrame, measure: str, ties: Sequence[str] = ()) -> DataFrame:
    return df.orderBy(F.col(measure).desc(), *[F.col(t).asc() for t in ties])


def top_k_by(df: DataFrame, measure: str, ties: Sequence[str] = (), k: int = 10) -> DataFrame:
    """The first ``k`` rows by ``measure`` descending, then ``ties`` ascending."""
    return top_k(df, [F.col(measure).desc(), *[F.col(t).asc() for t in ties]], k)


__all__ = [
    "added_capacity",
    "all_equal_by",
    "attach_entity_flag",
    "collect_by",
    "committed_resources",
    "count_above",
    "count_by",
    "count_rows",
    "distinct_pairs",
    "entities_with_event",
    "entity_flag",
    "filter_events",
    "first_last_by",
    "global_mean",
    "groups_larger_than",
    "halving_mean",
    "join_capacity",
    "join_machine_counts",
    "join_request_usage",
    "placements",
    "project_fields",
    "rate_by",
    "safe_ratio",
    "share_by",
    "sort_by_key",
    "sort_by_measure",
    "top_k_by",
    "trace_end",
]
