"""Compare a Spark result with a DuckDB reference query over the same Parquet tables."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLE_NAMES = ["machine_events", "job_events", "task_events", "task_usage", "task_event_lines"]


def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables, below ``$TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLE_NAMES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "is_finite"):
        return _norm(float(v), digits)
    return v


def normalise(rows, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def assert_same_rows(spark_rows, ref_rows, digits: int = 9) -> None:
    """Equal as multisets, floats compared to ``digits`` significant digits."""
    a, b = normalise(spark_rows, digits), normalise(ref_rows, digits)
    if a != b:
        only_a = list((a - b).elements())[:5]
        only_b = list((b - a).elements())[:5]
        raise AssertionError(
            f"{sum(a.values())} Spark rows vs {sum(b.values())} reference rows; "
            f"only in Spark: {only_a}; only in reference: {only_b}"
        )


def assert_same_order(spark_rows, ref_rows, key_len: int, digits: int = 9) -> None:
    """The leading ``key_len`` columns appear in the same order in both results."""
    a = [tuple(_norm(v, digits) for v in r[:key_len]) for r in spark_rows]
    b = [tuple(_norm(v, digits) for v in r[:key_len]) for r in ref_rows]
    assert a == b, f"order differs: {a[:8]} vs {b[:8]}"
