"""Every analysis that has reference SQL returns the same rows as that SQL, on three data sets."""

from __future__ import annotations

import os

import pytest

from compare import assert_same_order, assert_same_rows, duckdb_rows
from fleetlens import jobs
from fleetlens.plans import evictions_sql, machines_sql, resources_sql, runs_sql, workload_sql
from fleetlens.sources import ingest_sql, lines_sql
from fleetlens.streaming import streams_sql
from handmade import write_trace

SQL_MODULES = [machines_sql, workload_sql, evictions_sql, resources_sql, runs_sql, lines_sql, ingest_sql, streams_sql]

# Analyses whose rows come in a stated order, with the number of leading columns that fix it.
ORDERED = {
    "cpu_capacity_distribution": 1,
    "job_class_distribution": 1,
    "task_class_distribution": 1,
    "eviction_by_class_priority": 2,
    "eviction_by_class_priority_event_weighted": 2,
    "maintenance_by_cpu_halving": 1,
    "job_eviction_by_class_halving": 1,
    "schedules_by_peak_count_halving": 1,
    "overcommitted_machines": 2,
    "top_requested_samples": 4,
    "top_used_samples": 4,
    "top_tasks_requested": 4,
    "top_tasks_used": 4,
    "machine_eviction_hotspots": 4,
}


def _cases():
    out = []
    for module in SQL_MODULES:
        for name in dir(module):
            if name.isupper() and hasattr(jobs, name.lower()):
                out.append((name.lower(), getattr(module, name)))
    return sorted(set(out))


CASES = _cases()


@pytest.fixture(scope="module")
def handmade(spark, work_dir):
    return write_trace(spark, os.path.join(work_dir, "handmade"))


LINE_JOBS = {
    "ingest_task_event_lines",
    "quarantine_task_event_lines",
    "substring_filter_drops",
    "shard_task_events",
    "incremental_ingest_task_event_lines",
}


@pytest.fixture(params=["sf0.01", "odd", "handmade"])
def root(request, handmade):
    if request.param == "handmade":
        return handmade
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_cases_cover_the_analyses():
    assert len(CASES) >= 55


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, root, name, sql):
    if name in LINE_JOBS and not os.path.exists(os.path.join(root, "task_event_lines.parquet")):
        pytest.skip("the hand-made trace has no raw lines")
    df = getattr(jobs, name)(spark, root)
    got = df.collect()
    cols, want = duckdb_rows(root, sql)
    assert df.columns == cols
    assert_same_rows(got, want)
    if name in ORDERED:
        assert_same_order(got, want, ORDERED[name])
