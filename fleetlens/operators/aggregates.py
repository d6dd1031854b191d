"""Grouping operators: counts, shares, rates, ordered folds and exact percentiles.

Every operator here is a composition of built-in aggregates, so Spark combines partial results
on the map side before any shuffle, and no group of raw rows is ever handled by one task. The
only single-partition step is the total in ``share_by``, taken over rows already grouped by a
low-cardinality key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.columns import safe_ratio
from fleetlens.operators.joins import join_on
from fleetlens.session import written


def share_by(df: DataFrame, keys: Sequence[str], count_col: str = "n") -> DataFrame:
    """Rows per key and their share of all rows.

    The share is taken over the grouped result, which has one row per key value. Use it for
    low-cardinality keys (capacities, classes, counts), where that result is small.
    """
    grouped = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col))
    total = F.sum(count_col).over(Window.partitionBy())
    return grouped.withColumn("share", safe_ratio(F.col(count_col), total))


def rate_columns(n: Column, n_hit: Column) -> list[Column]:
    """``n, n_hit, rate`` aggregate columns, with ``rate`` NULL when ``n`` is 0."""
    return [
        n.cast("long").alias("n"),
        F.coalesce(n_hit, F.lit(0)).cast("long").alias("n_hit"),
        safe_ratio(F.coalesce(n_hit, F.lit(0)), n).alias("rate"),
    ]


def rate_by(df: DataFrame, keys: Sequence[str], flag: str) -> DataFrame:
    """Rows, flagged rows and their ratio per key (a 0/1 ``flag`` column)."""
    cols = rate_columns(F.count(F.lit(1)), F.sum(F.col(flag)))
    if keys:
        return df.groupBy(*keys).agg(*cols)
    return df.agg(*cols)


def entity_flag(df: DataFrame, keys: Sequence[str], condition: Column, name: str = "flag") -> DataFrame:
    """One row per entity with 1 if any of its rows meets ``condition``, else 0."""
    return df.groupBy(*keys).agg(
        F.max(F.when(condition, F.lit(1)).otherwise(F.lit(0))).alias(name)
    )


def latest(order: Sequence[str | Column], value: str | Column) -> Column:
    """The ``value`` of the greatest ``order`` struct in a group, as an aggregate.

    Struct ordering compares fields left to right with NULL lowest, so ties on earlier fields are
    broken by later ones. Rows whose value is NULL still compete.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    v = F.col(value) if isinstance(value, str) else value
    fields = [c.alias(f"k{i}") for i, c in enumerate(cols)] + [v.alias("v")]
    return F.max(F.struct(*fields))["v"]


def halving_fold(
    df: DataFrame, group: Sequence[str], order: Sequence[str], value: str, out: str = "rate"
) -> DataFrame:
    """The fold ``r = v1; r = (r + v) / 2`` over each group's rows in ``order``.

    The fold weighs the k-th newest value by ``2**-k`` and the oldest by ``2**-(m-1)`` for a group
    of ``m`` values. The rows are dealt into ranges of ``(group, order)`` and written, so that a row's
    rank is its rank inside its range plus the sizes of the group's newer ranges; no task holds more
    than one range. ``order`` must be a total order within each group. NULL values are skipped; a
    group whose values are all NULL yields NULL.
    """
    keyed = df.select(*group, *order, F.col(value).alias("_v"))
    ranged = keyed.repartitionByRange(*group, *order).withColumn("_range", F.spark_partition_id())
    ranged = written(ranged, "ordered-values")
    values = ranged.filter(F.col("_v").isNotNull())

    whole = Window.partitionBy(*group)
    newer = whole.orderBy("_range").rowsBetween(1, Window.unboundedFollowing)
    sizes = ranged.groupBy(*group, "_range").agg(F.count("_v").alias("_k"))
    sizes = sizes.select(
        *group,
        "_range",
        F.coalesce(F.sum("_k").over(newer), F.lit(0)).alias("_newer"),
        F.sum("_k").over(whole).alias("_m"),
    )
    inside = Window.partitionBy(*group, "_range").orderBy(*[F.col(c).desc() for c in order])
    ranked = join_on(values.withColumn("_j", F.row_number().over(inside)), sizes, [*group, "_range"])
    weight = F.pow(F.lit(0.5), F.least(F.col("_newer") + F.col("_j"), F.col("_m") - 1).cast("double"))
    folded = ranked.groupBy(*group).agg(F.sum(F.col("_v") * weight).alias(out))
    return join_on(sizes.select(*group).distinct(), folded, group, "left").select(*group, out)


def exact_percentiles(
    df: DataFrame,
    group: Sequence[str],
    value: str,
    percents: Sequence[float],
    names: Sequence[str],
    coarse_bits: int = 20,
    mean: str | None = None,
) -> DataFrame:
    """Nearest-rank percentiles of a non-negative integer column per group, exactly.

    For each percent p the result is the smallest value v with at least ``ceil(p * n / 100)`` of
    the group's n values at or below v. It is computed in two levels so that no task ever holds a
    whole group: values are first counted per coarse bucket (``value >> coarse_bits``), running
    counts over buckets locate the bucket holding each target rank, and only the values in those
    few buckets are looked at. With times in microseconds and 20 bits, a bucket spans about one
    second, so both levels are bounded by the time range, not by the number of rows. The input is
    computed once, into written counts per distinct value. Sums are decimals, which no number of
    large values overflows.
    """
    known = df.select(*group, F.col(value).cast("long").alias("_v")).filter(F.col("_v").isNotNull())
    base = written(known.groupBy(*group, "_v").agg(F.count(F.lit(1)).alias("_c")), "value-counts")
    base = base.withColumn("_b", F.shiftright(F.col("_v"), coarse_bits))
    coarse = base.groupBy(*group, "_b").agg(
        F.sum("_c").alias("_c"), F.sum(F.col("_v").cast("decimal(19,0)") * F.col("_c")).alias("_s")
    )
    sizes = coarse.groupBy(*group).agg(F.sum("_c").alias("_n"), F.sum("_s").alias("_sum"))

    def rank_of(p: float) -> Column:
        if float(p).is_integer():
            return F.greatest(F.lit(1).cast("long"), ((F.col("_n") * F.lit(int(p)) + F.lit(99)) / F.lit(100)).cast("long"))
        return F.greatest(F.lit(1).cast("long"), F.ceil(F.col("_n") * F.lit(float(p)) / F.lit(100.0)).cast("long"))

    targets = sizes.select(
        *group,
        F.explode(
            F.array(*[F.struct(F.lit(name).alias("_name"), rank_of(p).alias("_rank")) for p, name in zip(percents, names)])
        ).alias("_t"),
    ).select(*group, "_t._name", "_t._rank")

    w = Window.partitionBy(*group).orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    running = coarse.withColumn("_cum", F.sum("_c").over(w)).withColumn("_before", F.col("_cum") - F.col("_c"))
    hit = (
        join_on(running, targets, group)
        .filter((F.col("_before") < F.col("_rank")) & (F.col("_cum") >= F.col("_rank")))
        .select(*group, "_b", "_name", (F.col("_rank") - F.col("_before")).alias("_need"))
    )
    fine = join_on(base, hit.select(*group, "_b").distinct(), [*group, "_b"], "left_semi")
    wf = Window.partitionBy(*group, "_b").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    fine = fine.withColumn("_cum", F.sum("_c").over(wf))
    picked = (
        join_on(fine, hit, [*group, "_b"])
        .filter(F.col("_cum") >= F.col("_need"))
        .groupBy(*group, "_name")
        .agg(F.min("_v").alias("_p"))
    )
    wide = picked.groupBy(*group).pivot("_name", list(names)).agg(F.first("_p"))
    extra = [(F.col("_sum").cast("double") / F.col("_n")).alias(mean)] if mean else []
    return join_on(sizes, wide, group, "left").select(
        *group, F.col("_n").cast("long").alias("n"), *extra, *[F.col(nm) for nm in names]
    )


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order``; Spark plans this as a bounded per-task heap."""
    return df.orderBy(*order).limit(int(k))
