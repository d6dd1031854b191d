"""Odd input that has a defined result: values at the limits, empty tables and tables that grow."""

from __future__ import annotations

import os
import tempfile

import pytest

from fleetlens import jobs
from fleetlens.operators.aggregates import exact_percentiles
from fleetlens.plans.evictions import preemption_evictions
from fleetlens.plans.machines import fleet_capacity_timeline
from fleetlens.plans.resources import approx_distinct_tasks_per_machine
from fleetlens.schemas import MACHINE_EVENTS, TASK_EVENT_LINES, TASK_EVENTS
from fleetlens.sources.ingest import read_ingested, read_quarantine, write_ingested_lines
from fleetlens.sources.lines import classify_lines

HOUR = 3_600_000_000
AFTER = 2**63 - 1


@pytest.fixture
def folder(work_dir):
    return tempfile.mkdtemp(dir=work_dir)


def _events(spark, rows):
    """Task events from (time, job, machine, event, priority), made up for these tests."""
    return spark.createDataFrame([(t, None, j, 0, m, e, "u", 0, p, 0.1, 0.1, 0.1, 0) for t, j, m, e, p in rows], TASK_EVENTS)


@pytest.mark.parametrize(
    "line, outcome",
    [
        ("5,,1,0,,0,u,0,0,0.5,0.5,0.5,0\r", "accepted"),
        ("5,,1,0,,0,u,0,0,0.5,0.5,0.5,0\r\r", "quarantined"),
        ("5\r,,1,0,,0,u,0,0,0.5,0.5,0.5,0", "quarantined"),
        ("5,,1,0,,0,u,0,0,0.5\n,0.5,0.5,0", "quarantined"),
    ],
)
def test_line_breaks_inside_numbers_are_refused(spark, line, outcome):
    lines = spark.createDataFrame([("f", 1, line)], "file_name string, line_no bigint, line string")
    assert classify_lines(lines).first().outcome == outcome


def test_ingest_of_no_lines(spark, folder):
    write_ingested_lines(spark.createDataFrame([], TASK_EVENT_LINES), folder)
    assert read_ingested(spark, folder).count() == read_quarantine(spark, folder).count() == 0


def test_timeline_ends_with_the_trace(spark):
    rows = [(0, 1, 0, "p", 0.5, 0.25), (AFTER, 1, 1, "p", None, None), (2 * HOUR + 5, 2, 0, "p", 1.0, 1.0)]
    got = {r.hour: r.cpu_hours for r in fleet_capacity_timeline(spark.createDataFrame(rows, MACHINE_EVENTS)).collect()}
    assert sorted(got) == [0, 1, 2] and got[0] == got[1] == pytest.approx(0.5)


def test_mean_of_values_whose_sum_exceeds_a_long(spark):
    df = spark.createDataFrame([(1, 4 * 10**18)] * 3, "g int, v bigint")
    row = exact_percentiles(df, ["g"], "v", [50], ["p50"], mean="mean").first()
    assert (row.n, row.p50) == (3, 4 * 10**18) and row["mean"] == pytest.approx(4e18)


def test_distinct_tasks_are_exact(spark):
    usage = spark.range(200_000).selectExpr("id % 1000 as machine_id", "id div 2000 as job_id", "cast(0 as int) as task_index")
    assert {r.approx_tasks for r in approx_distinct_tasks_per_machine(usage).collect()} == {100}


def test_preemptors_of_any_priority(spark):
    rows = [(100, 1, 7, 1, 12), (150, 2, 7, 2, 11), (160, 3, 7, 2, -1), (170, 4, 7, 2, 12), (180, 5, None, 2, 0)]
    got = {r.job_id: r.preemptor_job_id for r in preemption_evictions(_events(spark, rows)).collect()}
    assert got == {2: 1, 3: 1, 4: None, 5: None}
    assert preemption_evictions(_events(spark, [])).count() == 0


def test_maintained_tables_take_rows_that_arrive_later(spark, folder):
    tasks, machines = os.path.join(folder, "task_events.parquet"), os.path.join(folder, "machine_events.parquet")
    _events(spark, [(1, 1, None, 0, 0), (2, 2, None, 0, 0)]).write.parquet(tasks)
    spark.createDataFrame([(0, 1, 0, "p", 0.5, 0.5)], MACHINE_EVENTS).write.parquet(machines)
    assert {r.job_id: r.state for r in jobs.task_state_upsert(spark, folder).collect()} == {1: 0, 2: 0}
    assert jobs.machine_capacity_history(spark, folder).count() == 1
    _events(spark, [(9, 1, 5, 1, 0), (9, 3, None, 0, 0)]).write.mode("append").parquet(tasks)
    spark.createDataFrame([(7, 1, 2, "p", 1.0, 0.5)], MACHINE_EVENTS).write.mode("append").parquet(machines)
    for _ in range(2):  # the second run finds nothing new
        state = {r.job_id: (r.state, r.n_events) for r in jobs.task_state_upsert(spark, folder).collect()}
        assert state == {1: (1, 2), 2: (0, 1), 3: (0, 1)}
        assert sorted(r.cpus for r in jobs.machine_capacity_history(spark, folder).collect()) == [0.5, 1.0]
