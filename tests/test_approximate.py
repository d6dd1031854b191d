"""Sketch-based and sampled analyses stay within their stated error bounds of the exact answer."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import pytest

from compare import duckdb_rows
from fleetlens import jobs
from fleetlens.plans.workload_sql import SCHEDULING_DELAYS

SCALES = ["sf0.01", "sf0.1"]


def _root(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def _rank_ok(values: list, v, q: float) -> bool:
    """``v`` is one of ``values`` with a rank within 1 percent of n of the nearest-rank position."""
    n = len(values)
    target = math.ceil(q * n)
    below = sum(1 for x in values if x < v)
    at_or_below = sum(1 for x in values if x <= v)
    return v in values and below <= target + 0.01 * n and at_or_below >= target - 0.01 * n


@pytest.mark.parametrize("scale", SCALES)
def test_cpu_rate_quantiles_rank_error(spark, scale):
    root = _root(scale)
    got = {r.machine_id: r for r in jobs.approx_cpu_rate_quantiles(spark, root).collect()}
    _, rows = duckdb_rows(root, "SELECT machine_id, cpu_rate FROM task_usage WHERE cpu_rate IS NOT NULL")
    values = defaultdict(list)
    for m, v in rows:
        values[m].append(v)
    assert set(got) == set(values)
    for m, vals in values.items():
        r = got[m]
        assert r.n == len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(vals, v, q), (m, q, v)


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_tasks_per_machine_error(spark, scale):
    root = _root(scale)
    got = {r.machine_id: r.approx_tasks for r in jobs.approx_distinct_tasks_per_machine(spark, root).collect()}
    _, rows = duckdb_rows(
        root, "SELECT machine_id, count(*) FROM (SELECT DISTINCT machine_id, job_id, task_index FROM task_usage) GROUP BY 1"
    )
    exact = dict(rows)
    assert set(got) == set(exact)
    within5 = 0
    for m, e in exact.items():
        a = got[m]
        if e <= 100:
            assert a == e, (m, a, e)
        assert abs(a - e) <= 0.15 * e
        within5 += abs(a - e) <= 0.05 * e
    assert within5 >= 0.95 * len(exact)


@pytest.mark.parametrize("scale", SCALES)
def test_scheduling_delay_quantiles_rank_error(spark, scale):
    root = _root(scale)
    got = {r.scheduling_class: r for r in jobs.approx_scheduling_delay_quantiles(spark, root).collect()}
    _, rows = duckdb_rows(root, SCHEDULING_DELAYS)
    values = defaultdict(list)
    for c, d in rows:
        values[c].append(d)
    assert set(got) == set(values)
    for c, vals in values.items():
        r = got[c]
        assert r.n == len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(vals, v, q), (c, q, v)


@pytest.mark.parametrize("scale", SCALES)
def test_top_users_by_cpu(spark, scale):
    root = _root(scale)
    k = 20
    got = {r.user_name: r.approx_cpu for r in jobs.approx_top_users_by_cpu(spark, root).collect()}
    _, rows = duckdb_rows(
        root,
        "SELECT user_name, sum(cpu_request) FROM task_events WHERE event_type = 1 AND user_name IS NOT NULL "
        "GROUP BY 1 HAVING sum(cpu_request) IS NOT NULL",
    )
    exact = dict(rows)
    assert len(got) == min(k, len(exact))
    kth = sorted(exact.values(), reverse=True)[min(k, len(exact)) - 1]
    for u, a in got.items():
        assert abs(a - exact[u]) <= 0.01 * abs(exact[u])
        assert exact[u] >= 0.99 * kth
    for u, e in exact.items():
        if e > 1.01 * kth:
            assert u in got


@pytest.mark.parametrize("scale", SCALES)
def test_sampled_abort_rate_within_three_standard_errors(spark, scale):
    root = _root(scale)
    f = 0.01
    got = jobs.sampled_task_abort_rate(spark, root).first()
    _, rows = duckdb_rows(
        root,
        "SELECT count(*), avg(h) FROM (SELECT job_id, task_index, max(CASE WHEN event_type IN (2, 5) THEN 1.0 ELSE 0 END) h "
        "FROM task_events GROUP BY ALL)",
    )
    n_tasks, p = rows[0]
    assert abs(got.n_sampled - f * n_tasks) <= 3 * math.sqrt(n_tasks * f * (1 - f))
    assert abs(got.rate - p) <= 3 * math.sqrt(p * (1 - p) / (f * n_tasks))
    again = jobs.sampled_task_abort_rate(spark, root).first()
    assert tuple(again) == tuple(got)
