"""Task run analyses on made-up random traces, full of ties, overlaps and gaps, against their SQL."""

from __future__ import annotations

import os
import random
import re

import pytest

from compare import assert_same_rows, duckdb_rows
from fleetlens import jobs
from fleetlens.plans import runs, runs_sql
from fleetlens.schemas import AFTER_TRACE, TABLES
from fleetlens.sources.tables import read_table
from fleetlens.versions import latest_committed, subfolders, write_changed

MINUTE = 60_000_000
NAMES = [
    "task_runs", "cpu_time_by_ending", "machine_overcommitted_time", "interference_suspects",
    "request_right_sizing", "machine_failure_precursors", "daily_cluster_report", "user_sessions",
    "job_stragglers", "user_chargeback",
]


def _rows(rng: random.Random, table: str, n: int):
    """Few machines, jobs and times, so that rows meet; binary fractions, so that sums are exact."""

    def share():
        return rng.choice([None, 0.0, 0.125, 0.25, 0.5, 1.0])

    for _ in range(n):
        start = rng.randrange(3000) * MINUTE
        row = dict.fromkeys(TABLES[table].names)
        if table == "task_usage":
            row |= {"start_time": start, "end_time": start + rng.choice([0, 1, 5, 5, 5, 600]) * MINUTE}
            row |= {c: share() for c in ("cpu_rate", "memory_usage", "max_cpu_rate", "max_memory_usage", "disk_usage", "cycles_per_instruction")}
            row["cycles_per_instruction"] = rng.choice([None, 1.0, 1.0, 1.0, 1.0, 2.0, 9.0])
        else:
            row["time"] = rng.choice([0, AFTER_TRACE]) if rng.random() < 0.05 else start
            row["event_type"] = rng.choice([0, 0, 1] if table == "machine_events" else [0, 1, 1, 2, 3, 4, 5, 6, 7, 8])
        if table == "machine_events":
            row |= {"cpus": share(), "memory": share()}
        else:
            row["job_id"] = rng.randrange(12)
        if table == "job_events":
            row |= {"user_name": rng.choice([None, "u", "v"]), "logical_job_name": rng.choice([None, "A", "a", "é"])}
        if table.startswith("task"):
            row["task_index"] = rng.randrange(3)
        if table == "task_events":
            row |= {"cpu_request": share(), "memory_request": share(), "scheduling_class": rng.choice([None, 0, 1]), "priority": rng.choice([None, 0, 9])}
            row["user_name"] = rng.choice([None, "w", "x"])
        if table != "job_events":
            row["machine_id"] = None if table == "task_events" and rng.random() < 0.2 else rng.randrange(5)
        yield tuple(row.values())
        if rng.random() < 0.1:
            yield tuple(row.values())


@pytest.fixture(scope="module", params=[1, 2])
def random_trace(spark, work_dir, request):
    rng, root = random.Random(request.param), os.path.join(work_dir, f"random-{request.param}")
    for table, n in {"machine_events": 40, "job_events": 60, "task_events": 500, "task_usage": 900}.items():
        spark.createDataFrame(list(_rows(rng, table, n)), TABLES[table]).coalesce(1).write.parquet(f"{root}/{table}.parquet")
    return root


@pytest.mark.parametrize("name", NAMES)
def test_random_trace_matches_reference_sql(spark, random_trace, name):
    found = getattr(jobs, name)(spark, random_trace)
    columns, want = duckdb_rows(random_trace, getattr(runs_sql, name.upper()))
    assert found.columns == columns and want
    assert_same_rows(found.collect(), want)


@pytest.mark.parametrize("name", ["request_right_sizing", "interference_suspects"])
def test_usage_is_read_and_freed_of_repeats_once(spark, random_trace, monkeypatch, name):
    planned, write = [], runs.written
    monkeypatch.setattr(runs, "written", lambda df, label: planned.append(df) or write(df, label))
    planned.append(getattr(jobs, name)(spark, random_trace))
    plans = [df._jdf.queryExecution().optimizedPlan().toString() for df in planned]
    assert sum(plan.count("Relation [start_time") for plan in plans) == 1


def test_runs_are_found_after_one_shuffle(spark, random_trace):
    found = runs.placed_runs(read_table(spark, random_trace, "task_events"))
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1


def test_changes_on_machines_are_shuffled_once(spark, random_trace):
    found = jobs.machine_overcommitted_time(spark, random_trace)
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"ReusedExchange .*hashpartitioning\(machine_id#\d+L, _hour#\d+L, \d+\), REPARTITION_BY_COL", plan)


def test_runs_that_request_all_of_a_machine_do_not_exceed_it(spark):
    whole = 0.0012345678901234567  # more digits than a product of decimals may keep
    row = dict.fromkeys(TABLES["task_events"].names)
    events = [row | {"time": t, "job_id": 1, "task_index": 0, "machine_id": 1, "event_type": e, "cpu_request": whole} for t, e in ((10, 1), (30, 4), (40, 0))]
    task_events = spark.createDataFrame([tuple(e.values()) for e in events], TABLES["task_events"])
    machine_events = spark.createDataFrame([(0, 1, 0, None, whole, 1.0)], TABLES["machine_events"])
    placed = runs.placed_runs(task_events)
    found = runs.machine_overcommitted_time(placed, task_events, machine_events).collect()
    assert [tuple(row) for row in found] == [(1, 20, 0, 0, 0.0, whole, 0.0)]


def test_only_large_groups_are_dealt_into_ranges_for_percentiles(spark, monkeypatch):
    values = {"small": [3.0, 1.0, None, 2.0], "large": [*map(float, range(40)), 39.0, None], None: [5.0], "none": [None]}
    df = spark.createDataFrame([(g, v) for g, of in values.items() for v in of], "g string, v double")
    kept, write = {}, runs.written
    monkeypatch.setattr(runs, "written", lambda df, label: kept.setdefault(label, []).append(write(df, label)) or kept[label][-1])
    for percent, small, large in ((50, 2.0, 20.0), (95, 3.0, 38.0), (100, 3.0, 39.0)):
        found = runs.ranked_percentile(df, ["g"], "v", percent, most=10)
        assert {tuple(row) for row in found.collect()} == {("small", small), ("large", large)}
    assert {row.g for table in kept["ranged-values"] for row in table.collect()} == {"large"}


def test_all_usage_of_runs_is_counted_by_ending(spark, sf001):
    found = jobs.task_runs(spark, sf001)
    total = runs.cpu_time_by_ending(found).groupBy().sum("cpu_seconds", "n_runs").first()
    assert total[0] == pytest.approx(found.groupBy().sum("cpu_seconds").first()[0]) and total[1] == found.count()


def test_bill_adds_up_to_all_use(spark, sf001):
    bill = jobs.user_chargeback(spark, sf001)
    used = read_table(spark, sf001, "task_usage").distinct().selectExpr("sum(cpu_rate * (end_time - start_time)) / 3.6e9").first()[0]
    days, whole = (bill.filter(f"day IS {which} NULL").groupBy().sum("cpu_hours", "cpu_share").first() for which in ("NOT", ""))
    assert days[0] == pytest.approx(used) and whole[0] == pytest.approx(used) and whole[1] == pytest.approx(1)


def test_report_is_rewritten_only_when_rows_change(spark, tmp_path):
    folder = str(tmp_path / "report")
    rows = spark.createDataFrame([(0, 0.3, None), (1, None, 2)], "day long, used double, n long")
    first = write_changed(rows, folder, "day")
    nearly = spark.createDataFrame([(1, None, 2), (0, 0.1 + 0.2, None)], "day long, used double, n long")
    assert write_changed(nearly, folder, "day").split("/")[-1] == first.split("/")[-1]
    late = spark.createDataFrame([(0, 0.3, 1), (1, None, 2)], "day long, used double, n long")
    assert write_changed(late, folder, "day") != first
    assert len(subfolders(spark, folder, "version=")) == 2
    assert spark.read.parquet(latest_committed(spark, folder)).filter("n = 1").count() == 1
