"""Join helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_on(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL, keeping one copy of each key column.

    Spark still plans ``<=>`` keys as hash or sort-merge join keys, so this costs the same as a
    plain equi-join. Right-hand key columns are dropped; for a full join the key is the first
    non-NULL side.
    """
    keys = list(keys)
    lt, rt = left.alias("_lj"), right.alias("_rj")
    cond = None
    for k in keys:
        c = F.col(f"_lj.{k}").eqNullSafe(F.col(f"_rj.{k}"))
        cond = c if cond is None else cond & c
    joined = lt.join(rt, cond, how)
    if how in ("left_semi", "semi", "leftsemi", "left_anti", "anti", "leftanti"):
        return joined
    if how in ("right", "right_outer", "rightouter"):
        key_cols = [F.col(f"_rj.{k}").alias(k) for k in keys]
    elif how in ("full", "outer", "full_outer", "fullouter"):
        key_cols = [F.coalesce(F.col(f"_lj.{k}"), F.col(f"_rj.{k}")).alias(k) for k in keys]
    else:
        key_cols = [F.col(f"_lj.{k}").alias(k) for k in keys]
    rest_l = [F.col(f"_lj.{c}") for c in left.columns if c not in keys]
    rest_r = [F.col(f"_rj.{c}") for c in right.columns if c not in keys]
    return joined.select(*key_cols, *rest_l, *rest_r)
