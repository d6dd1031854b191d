"""Streams and maintained tables: any batch split, restarts, late rows and repeated input."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from fleetlens.plans.machines import machine_current_capacity
from fleetlens.schemas import AFTER_TRACE, TASK_EVENTS
from fleetlens.sources.lines_sql import INGEST_TASK_EVENT_LINES, QUARANTINE_TASK_EVENT_LINES
from fleetlens.sources.tables import read_table
from fleetlens.streaming import capacity_history, ingest_stream, streams, task_state
from fleetlens.streaming import streams_sql


def _parts(df, n: int, key=None):
    """Split a DataFrame into ``n`` parts by a hash (of the whole row by default)."""
    h = F.pmod(F.xxhash64(*(key or [F.col(c) for c in df.columns])), F.lit(n))
    return [df.filter(h == i) for i in range(n)]


def _write_file(df, path: str) -> None:
    pq.write_table(df.toArrow(), path)


def _duck(sql: str, tables: dict[str, str]):
    con = duckdb.connect()
    for name, pattern in tables.items():
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{pattern}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


@pytest.fixture
def fresh():
    return tempfile.mkdtemp(prefix="stream-", dir="/tmp")


def _stream_in_two_runs(spark, fresh, table, parts, run):
    """Deliver half of the files, run the job, deliver the rest, run it again from its checkpoint."""
    src, out = os.path.join(fresh, "src"), os.path.join(fresh, "out")
    os.makedirs(src)
    half = len(parts) // 2
    for i, p in enumerate(parts[:half]):
        _write_file(p, os.path.join(src, f"part-{i}.parquet"))
    run(streams.read_stream(spark, src, table, files_per_trigger=1), out).collect()
    for i, p in enumerate(parts[half:], start=half):
        _write_file(p, os.path.join(src, f"part-{i}.parquet"))
    result = run(streams.read_stream(spark, src, table, files_per_trigger=1), out)
    return result, os.path.join(src, "*.parquet")


def test_task_state_stream_survives_restart(spark, sf001, fresh):
    te = read_table(spark, sf001, "task_events")
    got, pattern = _stream_in_two_runs(
        spark, fresh, "task_events", _parts(te, 4), lambda s, out: task_state.stream_task_state(spark, s, out)
    )
    cols, want = _duck(streams_sql.STREAMING_TASK_STATE, {"task_events": pattern})
    assert got.columns == cols
    assert_same_rows(got.collect(), want)


def test_eviction_counts_stream_survives_restart(spark, sf001, fresh):
    te = read_table(spark, sf001, "task_events")
    got, pattern = _stream_in_two_runs(
        spark, fresh, "task_events", _parts(te, 4), lambda s, out: streams.stream_eviction_counts(spark, s, out)
    )
    cols, want = _duck(streams_sql.STREAMING_EVICTION_COUNTS, {"task_events": pattern})
    assert got.columns == cols and len(want) > 10
    assert_same_rows(got.collect(), want)


def test_job_abort_rate_stream(spark, sf001, fresh):
    je = read_table(spark, sf001, "job_events")
    got, pattern = _stream_in_two_runs(
        spark, fresh, "job_events", _parts(je, 3), lambda s, out: streams.stream_job_abort_rate(spark, s, out)
    )
    cols, want = _duck(streams_sql.STREAMING_JOB_ABORT_RATE, {"job_events": pattern})
    assert_same_rows(got.collect(), want)


def test_machine_usage_stream(spark, sf001, fresh):
    tu = read_table(spark, sf001, "task_usage")
    got, pattern = _stream_in_two_runs(
        spark, fresh, "task_usage", _parts(tu, 4), lambda s, out: streams.stream_machine_usage_hourly(spark, s, out)
    )
    cols, want = _duck(streams_sql.STREAMING_MACHINE_USAGE_HOURLY, {"task_usage": pattern})
    assert got.columns == cols
    assert_same_rows(got.collect(), want)


def test_overcommit_alerts_once_per_machine(spark, sf001, fresh):
    te = read_table(spark, sf001, "task_events")
    me = read_table(spark, sf001, "machine_events")
    cap = machine_current_capacity(me)
    got, pattern = _stream_in_two_runs(
        spark, fresh, "task_events", _parts(te, 4),
        lambda s, out: streams.stream_overcommit_alerts(spark, s, cap, out),
    )
    me_path = os.path.join(sf001, "machine_events.parquet")
    cols, want = _duck(streams_sql.STREAMING_OVERCOMMIT_ALERTS, {"task_events": pattern, "machine_events": me_path})
    assert_same_rows(got.collect(), want)
    alerts = streams.first_alerts(spark, os.path.join(fresh, "out"))
    assert alerts.count() == alerts.select("machine_id").distinct().count() == len(want)


def test_unplaced_tasks_survive_restart(spark, sf001, fresh):
    te = read_table(spark, sf001, "task_events")
    got, pattern = _stream_in_two_runs(
        spark, fresh, "task_events", _parts(te, 4), lambda s, out: streams.stream_unplaced_tasks(spark, s, out)
    )
    cols, want = _duck(streams_sql.STREAMING_UNPLACED_TASKS, {"task_events": pattern})
    assert got.columns == cols and want
    assert_same_rows(got.collect(), want)


def test_late_placement_withdraws_an_alert_and_old_state_is_dropped(spark, fresh):
    hour, src, out = 3_600_000_000, os.path.join(fresh, "src"), os.path.join(fresh, "out")
    os.makedirs(src)

    def alerts(name, *rows):
        full = [tuple({"time": t, "job_id": j, "task_index": 0, "event_type": e}.get(c) for c in TASK_EVENTS.names) for t, j, e in rows]
        _write_file(spark.createDataFrame(full, TASK_EVENTS), os.path.join(src, f"{name}.parquet"))
        found = streams.stream_unplaced_tasks(spark, streams.read_stream(spark, src, "task_events"), out, lateness=10 * hour)
        return sorted((row.job_id, row.submitted_at) for row in found.collect())

    # Job 2 is placed just in time, 3 just too late, and 4 cannot be judged yet.
    first = alerts("a", (hour, 1, 0), (hour - 1, 2, 0), (2 * hour - 1, 2, 1), (5, 3, 0), (hour + 6, 3, 1), (2 * hour + 1, 4, 0), (3 * hour, 9, 8))
    assert first == [(1, hour), (3, 5)]
    assert alerts("b", (2 * hour, 1, 1), (3 * hour + 1, 9, 4), (AFTER_TRACE, 9, 0)) == [(3, 5), (4, 2 * hour + 1)]
    assert alerts("c", (100 * hour, 5, 1)) == [(3, 5), (4, 2 * hour + 1)]
    # All windows but those of the newest hours are gone.
    state = spark.read.format("statestore").load(f"{out}/_checkpoint")
    assert state.count() == 2


def test_task_state_merges_any_split_and_remerge_is_noop(spark, sf001, fresh):
    te = read_table(spark, sf001, "task_events")
    parts = _parts(te, 3)
    for i, p in enumerate(parts):
        task_state.merge_task_events(spark, p, fresh, i)
    before = task_state.current_task_state(spark, fresh).collect()
    task_state.merge_task_events(spark, parts[1], fresh, 3)
    after = task_state.current_task_state(spark, fresh).collect()
    assert_same_rows(before, after)
    cols, want = _duck(streams_sql.TASK_STATE_UPSERT, {"task_events": os.path.join(sf001, "task_events.parquet")})
    assert_same_rows(after, want)


def test_capacity_history_merge_with_late_rows(spark, sf001, fresh):
    me = read_table(spark, sf001, "machine_events")
    cut = me.agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY time)")).first()[0]
    # Later rows arrive first; the earlier half arrives late and splits existing periods.
    capacity_history.merge_machine_events(spark, me.filter(F.col("time") > cut), fresh, 0)
    capacity_history.merge_machine_events(spark, me.filter(F.col("time") <= cut), fresh, 1)
    got = capacity_history.current_history(spark, fresh)
    cols, want = _duck(streams_sql.MACHINE_CAPACITY_HISTORY, {"machine_events": os.path.join(sf001, "machine_events.parquet")})
    assert got.columns == cols
    assert_same_rows(got.collect(), want)


def test_incremental_ingest_skips_a_file_delivered_twice(spark, sf001, fresh):
    lines = read_table(spark, sf001, "task_event_lines")
    names = [r.file_name for r in lines.select("file_name").distinct().collect()]
    src, out = os.path.join(fresh, "src"), os.path.join(fresh, "out")
    os.makedirs(src)
    for i, name in enumerate(sorted(names)):
        _write_file(lines.filter(F.col("file_name") == name), os.path.join(src, f"f{i}.parquet"))
    ingest_stream.stream_ingest_lines(spark, streams.read_stream(spark, src, "task_event_lines", files_per_trigger=2), out)
    # The first file arrives again under a new landing name.
    _write_file(lines.filter(F.col("file_name") == sorted(names)[0]), os.path.join(src, "again.parquet"))
    got = ingest_stream.stream_ingest_lines(
        spark, streams.read_stream(spark, src, "task_event_lines", files_per_trigger=2), out
    )
    lines_path = os.path.join(sf001, "task_event_lines.parquet")
    _, want = _duck(INGEST_TASK_EVENT_LINES, {"task_event_lines": lines_path})
    assert_same_rows(got.collect(), want)
    _, want_q = _duck(QUARANTINE_TASK_EVENT_LINES, {"task_event_lines": lines_path})
    assert_same_rows(ingest_stream.quarantined(spark, out).collect(), want_q)
