"""Operators against brute-force versions on random inputs, and the shape of their plans."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fleetlens import jobs
from fleetlens.operators.aggregates import exact_percentiles, halving_fold, share_by
from fleetlens.operators.graph import connected_components


def _fold(values):
    r = None
    for v in values:
        r = v if r is None else (r + v) / 2
    return r


rows_strategy = st.lists(
    st.tuples(
        st.one_of(st.none(), st.integers(0, 3)),
        st.integers(0, 10_000),
        st.one_of(st.none(), st.floats(-1e6, 1e6, allow_nan=False)),
    ),
    min_size=0,
    max_size=60,
    unique_by=lambda r: r[1],
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy)
def test_halving_fold_equals_left_fold(spark, rows):
    df = spark.createDataFrame(rows, "g int, o bigint, v double")
    got = {r.g: r.rate for r in halving_fold(df, ["g"], ["o"], "v").collect()}
    groups = defaultdict(list)
    for g, o, v in sorted(rows, key=lambda r: r[1]):
        groups[g].append(v)
    assert set(got) == set(groups)
    for g, vals in groups.items():
        want = _fold([v for v in vals if v is not None])
        if want is None:
            assert got[g] is None
        else:
            assert math.isclose(got[g], want, rel_tol=1e-9, abs_tol=1e-9)


def test_halving_fold_hot_group_keeps_exact_weights(spark):
    # One group holds almost every row; the oldest values fall below double precision.
    rng = random.Random(5)
    rows = [(1, i, float(rng.randint(0, 1))) for i in range(5000)] + [(2, i, 1.0) for i in range(3)]
    df = spark.createDataFrame(rows, "g int, o bigint, v double")
    got = {r.g: r.rate for r in halving_fold(df, ["g"], ["o"], "v").collect()}
    assert got[1] == pytest.approx(_fold([r[2] for r in rows if r[0] == 1]), rel=1e-12)
    assert got[2] == 1.0


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    rows=st.lists(
        st.tuples(st.one_of(st.none(), st.integers(0, 2)), st.integers(0, 5_000_000)), min_size=1, max_size=80
    )
)
def test_exact_percentiles_match_nearest_rank(spark, rows):
    df = spark.createDataFrame(rows, "g int, v bigint")
    got = {r.g: r for r in exact_percentiles(df, ["g"], "v", [50, 90, 99], ["p50", "p90", "p99"], coarse_bits=8).collect()}
    groups = defaultdict(list)
    for g, v in rows:
        groups[g].append(v)
    for g, vals in groups.items():
        vals.sort()
        n = len(vals)
        assert got[g].n == n
        for name, p in (("p50", 50), ("p90", 90), ("p99", 99)):
            assert getattr(got[g], name) == vals[max(1, math.ceil(n * p / 100)) - 1]


def test_shares_sum_to_one_and_survive_repartition(spark, sf001):
    for name in ["cpu_capacity_distribution", "job_class_distribution", "task_class_distribution"]:
        df = getattr(jobs, name)(spark, sf001)
        assert sum(r.share for r in df.collect()) == pytest.approx(1.0)
    tasks = spark.read.parquet(f"{sf001}/task_events.parquet")
    a = share_by(tasks, ["event_type"]).collect()
    b = share_by(tasks.repartition(13), ["event_type"]).collect()
    assert sorted(a) == sorted(b)


def test_connected_components_brute_force(spark):
    rng = random.Random(11)
    edges = [(rng.randint(0, 60), rng.randint(0, 60)) for _ in range(45)]
    nodes = list(range(0, 70))
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    want = {n: min(m for m in nodes if find(m) == find(n)) for n in nodes}
    got = connected_components(
        spark.createDataFrame([(n,) for n in nodes], "id bigint"),
        spark.createDataFrame(edges, "src bigint, dst bigint"),
    )
    assert {r.id: r.component for r in got.collect()} == want


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["eviction_by_class_priority", "fleet_power_loss", "scheduling_delay_percentiles", "top_tasks_requested",
     "task_usage_efficiency", "ingest_task_event_lines", "job_eviction_by_class_halving"],
)
def test_no_python_evaluation_in_plans(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_top_k_is_a_bounded_heap(spark, sf001):
    for name in ["top_tasks_requested", "top_requested_samples", "overcommitted_machines"]:
        df = getattr(jobs, name)(spark, sf001)
        assert "TakeOrderedAndProject" in _plan(df)


def _formatted(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _formatted(jobs.total_evictions(spark, sf001))
    assert "ReadSchema: struct<event_type:int>" in plan
    plan = _formatted(jobs.machine_committed_requests(spark, sf001))
    assert "EqualTo(event_type,1)" in plan and "IsNotNull(machine_id)" in plan
    assert "ReadSchema: struct<machine_id:bigint,event_type:int,cpu_request:double,memory_request:double,disk_request:double>" in plan


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(
        st.tuples(
            st.integers(1, 3), st.integers(0, 2), st.integers(1, 2), st.integers(0, 95),
            st.sampled_from([1, 2]), st.one_of(st.none(), st.integers(0, 11)),
        ),
        min_size=1,
        max_size=50,
    )
)
def test_preemption_matches_brute_force(spark, made):
    from fleetlens.plans.evictions import preemption_evictions
    from fleetlens.schemas import TABLES

    # Made-up events: (job, index, machine, time, SCHEDULE or EVICT, priority).
    rows = [(t, None, j, i, m, e, "u", 0, p, 0.1, 0.1, 0.0, 0) for j, i, m, t, e, p in set(made)]
    df = spark.createDataFrame(rows, TABLES["task_events"])
    within = 10
    got = [tuple(r) for r in preemption_evictions(df, within=within).collect()]
    want = []
    for j, i, m, t, e, p in set(made):
        if e != 2:
            continue
        cands = [
            (tt, pp, jj, ii)
            for jj, ii, mm, tt, ee, pp in set(made)
            if ee == 1 and mm == m and pp is not None and p is not None and pp > p and t - within <= tt <= t
        ]
        c = max(cands) if cands else None
        want.append((j, i, m, t, p, c and c[2], c and c[3], c and c[1], c and t - c[0]))
    assert Counter(got) == Counter(want)
