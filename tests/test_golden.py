"""Answers on the hand-made trace, worked out by hand from its rows."""

from __future__ import annotations

import os

import pytest

from fleetlens import jobs
from handmade import write_trace


@pytest.fixture(scope="module")
def trace(spark, work_dir):
    return write_trace(spark, os.path.join(work_dir, "golden"))


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_abort_rates(spark, trace):
    # Jobs 20 (KILL) and 30 (EVICT, KILL) of 10, 20, 30, 40, 50.
    assert rows(jobs.job_abort_rate(spark, trace)) == [(5, 2, 0.4)]
    # Tasks (10,0) EVICT, (20,1) KILL, (30,0) EVICT of six tasks.
    assert rows(jobs.task_abort_rate(spark, trace)) == [(6, 3, 0.5)]
    assert rows(jobs.total_evictions(spark, trace)) == [(2,)]


def test_workload_mix(spark, trace):
    # Distinct (job, class) pairs: 10/0, 20/0, 30/2, 30/3, 40/0, 50/1.
    assert rows(jobs.job_class_distribution(spark, trace)) == [
        (0, 3, 0.5), (1, 1, 1 / 6), (2, 1, 1 / 6), (3, 1, 1 / 6)
    ]


def test_locality(spark, trace):
    # Placements: job 10 on machines 1, 2, 2; job 20 on 1, 1; job 30 on 3, 3; job 40 has no machine.
    assert rows(jobs.job_locality_rate(spark, trace)) == [(3, 2, 2 / 3)]
    assert rows(jobs.single_machine_jobs(spark, trace)) == [(20, 1, 2), (30, 3, 2)]


def test_eviction_by_class_priority(spark, trace):
    # (task, class, priority) combinations and whether that combination has an EVICT row.
    assert rows(jobs.eviction_by_class_priority(spark, trace)) == sorted(
        [(2, 9, 1, 1, 1.0), (0, 1, 3, 1, 1 / 3), (0, 2, 2, 0, 0.0)]
    )


def test_machine_rules(spark, trace):
    # Whole-capacity ADD rows: machine 1 twice (cpus 1, memory 1) and machine 6 three times.
    assert rows(jobs.whole_capacity_adds(spark, trace)) == [(5,)]
    # Machine 6 logs ADD 5, ADD 10, REMOVE 20, ADD 50: positional pairing takes the repeated ADD.
    ordinal = {r.pair_no: r.duration for r in jobs.machine_outages_ordinal(spark, trace).collect() if r.machine_id == 6}
    assert ordinal == {0: -10}
    outages = [(r.removed_at, r.returned_at) for r in jobs.machine_outages(spark, trace).collect() if r.machine_id == 6]
    assert outages == [(20, 50)]
    # The numeric end is 1000; as text "800" sorts after "1000".
    assert rows(jobs.trace_end_time(spark, trace)) == [(1000, 800)]


def test_machine_load_splits_windows_across_hours(spark):
    from fleetlens.plans.resources import machine_load_hourly
    from fleetlens.schemas import HOUR, TABLES

    # Made-up sample: CPU rate 1.0 from one second before to one second after the first hour boundary.
    usage = spark.createDataFrame(
        [(HOUR - 1_000_000, HOUR + 1_000_000, 1, 0, 7, 1.0, 0.5) + (None,) * 13],
        TABLES["task_usage"],
    )
    machines = spark.createDataFrame([(0, 7, 0, "p", 0.5, 1.0)], TABLES["machine_events"])
    got = {r.hour: r for r in machine_load_hourly(usage, machines).collect()}
    assert set(got) == {0, 1}
    for h in (0, 1):
        assert got[h].cpu_used == pytest.approx(1.0 / 3600)
        assert got[h].cpu_load == pytest.approx(2.0 / 3600)
        assert got[h].memory_used == pytest.approx(0.5 / 3600)


def test_peaks_before_evictions_window_edges(spark):
    from fleetlens.plans.evictions import peaks_before_evictions
    from fleetlens.schemas import TABLES

    within = 100
    # Made-up eviction at time 250 on machine 7; peaks end at 150 (edge, counts), 149 (too early),
    # 250 (same instant, counts), 251 (after, ignored), and one at 200 on another machine.
    events = spark.createDataFrame([(250, None, 1, 0, 7, 2, "u", 0, 0, 0.1, 0.1, 0.0, 0)], TABLES["task_events"])

    def sample(end, machine):
        return (end - 10, end, 2, 0, machine, 0.5, 0.5, None, None, None, 0.5, None, 0.0, 0.5) + (None,) * 6

    usage = spark.createDataFrame(
        [sample(150, 7), sample(149, 7), sample(250, 7), sample(251, 7), sample(200, 8)], TABLES["task_usage"]
    )
    got = [tuple(r) for r in peaks_before_evictions(events, usage, within=within).collect()]
    assert got == [(1, 0, 7, 250, 2)]
