"""Scalar column expressions shared by the analyses. All are built-in Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlens.schemas import AFTER_TRACE, HOUR


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def task_key(job_id: str | Column = "job_id", task_index: str | Column = "task_index") -> Column:
    """Printable task identity ``"<job>_<index>"``; group and join on the two columns instead."""
    return F.concat_ws("_", _c(job_id).cast("string"), _c(task_index).cast("string"))


def resource_score(a: str | Column, b: str | Column, c: str | Column) -> Column:
    """Unweighted sum of three normalised resources; NULL if any term is NULL."""
    return _c(a) + _c(b) + _c(c)


def requested_score() -> Column:
    return resource_score("cpu_request", "memory_request", "disk_request")


def used_score() -> Column:
    return resource_score("cpu_rate", "memory_usage", "disk_usage")


def peak_score() -> Column:
    return resource_score("max_cpu_rate", "max_memory_usage", "disk_usage")


def is_peak(threshold: float) -> Column:
    """A usage sample whose peak score is strictly above ``threshold``; NULL scores are not peaks."""
    return F.coalesce(peak_score() > F.lit(float(threshold)), F.lit(False))


def indicator(condition: Column) -> Column:
    """1 where the condition holds, else 0 (NULL counts as false)."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as a double, NULL when either side is NULL or the divisor is 0."""
    return F.try_divide(_c(num).cast("double"), _c(den).cast("double"))


def capacity_time(cpus: str | Column, start: str | Column, end: str | Column) -> Column:
    """Duration weighted by capacity."""
    return _c(cpus) * (_c(end) - _c(start))


def exceeds_capacity(
    cpu_load: str | Column, memory_load: str | Column, cpus: str | Column, memory: str | Column
) -> Column:
    """True when either load is above its capacity; NULL sides never exceed."""
    return F.coalesce(_c(cpu_load) > _c(cpus), F.lit(False)) | F.coalesce(
        _c(memory_load) > _c(memory), F.lit(False)
    )


def is_whole(c: str | Column) -> Column:
    """A known value equal to its floor."""
    return _c(c).isNotNull() & (_c(c) == F.floor(_c(c)))


def in_trace(time: str | Column = "time") -> Column:
    """Times that fall inside the trace: neither the 0 nor the after-the-trace mark."""
    return (_c(time) != F.lit(0)) & (_c(time) != F.lit(AFTER_TRACE))


def hour_of(time: str | Column = "time") -> Column:
    """Hour number of a non-negative time, ``floor(time / 3600 s)``."""
    return F.floor(_c(time) / F.lit(HOUR)).cast("long")


def pearson(x: str | Column, y: str | Column) -> Column:
    """Pearson correlation as an aggregate; NULL for fewer than two pairs or a constant side."""
    sx = F.stddev_samp(_c(x))
    sy = F.stddev_samp(_c(y))
    return F.when(
        (F.count(F.when(_c(x).isNotNull() & _c(y).isNotNull(), 1)) >= 2) & (sx > 0) & (sy > 0),
        F.try_divide(F.covar_samp(_c(x), _c(y)), sx * sy),
    )


def neg(c: str | Column) -> Column:
    """Negation used to turn "least" into "greatest" inside struct orderings."""
    return -_c(c)
