"""Readers: declared schemas, refusal of mismatched files, CSV shards and raw-line parsing."""

from __future__ import annotations

import gzip
import os

import pytest
from pyspark.sql import functions as F

from fleetlens.schemas import TASK_EVENTS
from fleetlens.sources import lines as raw_lines
from fleetlens.sources.tables import SchemaMismatch, read_table, read_trace_csv, shard_paths


def test_strict_read_refuses_changed_types(spark, work_dir):
    root = os.path.join(work_dir, "bad_schema")
    # A made-up machine table whose cpus column is text instead of a double.
    spark.createDataFrame(
        [(0, 1, 0, "p", "0.5", 0.5)], "time bigint, machine_id bigint, event_type int, platform_id string, cpus string, memory double"
    ).write.mode("overwrite").parquet(os.path.join(root, "machine_events.parquet"))
    with pytest.raises(SchemaMismatch):
        read_table(spark, root, "machine_events", strict=True)


def test_strict_read_accepts_declared_schema(spark, sf001):
    assert read_table(spark, sf001, "task_events", strict=True).schema == TASK_EVENTS


def test_csv_shards_read_as_one_table(spark, work_dir):
    root = os.path.join(work_dir, "csv_trace")
    os.makedirs(os.path.join(root, "task_events"), exist_ok=True)
    # Two made-up shards in the original positional layout, one with a header line.
    shards = {
        85: "timestamp,missing info,job ID,task index,machine ID,event type,user name,scheduling class,priority,"
        "cpu request,memory request,disk request,different machine\n0,,10,0,,0,u,0,1,0.25,0.25,0,0\n",
        87: "10,,10,0,1,1,u,0,1,0.25,0.25,0,0\n20,,11,2,,5,u,1,3,,,,\n",
    }
    for s, text in shards.items():
        with gzip.open(os.path.join(root, "task_events", f"part-{s:05d}-of-00500.csv.gz"), "wt") as f:
            f.write(text)
    df = read_trace_csv(spark, shard_paths(root, "task_events", [85, 87]), "task_events")
    rows = sorted(df.select("time", "job_id", "event_type", "cpu_request").collect())
    assert [tuple(r) for r in rows] == [(0, 10, 0, 0.25), (10, 10, 1, 0.25), (20, 11, 5, None)]
    assert df.schema == TASK_EVENTS


def test_line_outcomes_and_reasons(spark):
    # Made-up raw lines covering each outcome.
    good = "5,,7,1,9,1,user time,0,2,0.5,1e-3,0,0"
    lines = [
        ("f/part-00001-of-00002.csv.gz", 1, "timestamp,missing info,job ID,task index"),
        ("f/part-00001-of-00002.csv.gz", 2, good + "\r"),
        ("f/part-00001-of-00002.csv.gz", 3, "5,,7,1"),
        ("f/part-00001-of-00002.csv.gz", 4, " ,,7,1,9,1,u,0,2,0.5,0.5,0,0"),
        ("f/part-00001-of-00002.csv.gz", 5, "5,,７,1,9,1,u,0,2,0.5,0.5,0,0"),
        ("f/part-00001-of-00002.csv.gz", 6, "5,,7,1,9,1,u,0,2,NaN,0.5,0,0"),
        ("f/part-00001-of-00002.csv.gz", 7, "5,,7,99999999999,9,1,u,0,2,0.5,0.5,0,0"),
        ("f/part-00001-of-00002.csv.gz", 8, '5,,7,1,9,1,"a, b",0,2,0.5,0.5,0,0'),
        ("f/part-00001-of-00002.csv.gz", 9, "\t5 ,, 7,1,9,1, u ,0,2,0.5,0.5,0,0"),
        ("f/part-00001-of-00002.csv.gz", 10, ""),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no bigint, line string")
    got = {r.line_no: (r.outcome, r.reason) for r in raw_lines.classify_lines(df).collect()}
    assert got == {
        1: ("header", None),
        2: ("accepted", None),
        3: ("quarantined", "field_count"),
        4: ("quarantined", "missing_required"),
        5: ("quarantined", "bad_number"),
        6: ("quarantined", "bad_number"),
        7: ("quarantined", "bad_number"),
        8: ("quarantined", "field_count"),
        9: ("accepted", None),
        10: ("quarantined", "field_count"),
    }
    typed = {r.line_no: r for r in raw_lines.ingest_lines(df).collect()}
    assert typed[2].memory_request == 0.001 and typed[2].user_name == "user time"
    assert typed[9].time == 5 and typed[9].job_id == 7 and typed[9].user_name == " u "


def test_substring_filter_separates_headers_from_lost_rows(spark):
    # A made-up data row whose user hash contains the token, next to a real header.
    df = spark.createDataFrame(
        [("f", 1, "timestamp,missing info,job ID"), ("f", 2, "5,,7,1,9,1,xxtimexx,0,2,0.5,0.5,0,0")],
        "file_name string, line_no bigint, line string",
    )
    got = {r.line_no: r.is_header for r in raw_lines.substring_filter_drops(df, "time").collect()}
    assert got == {1: True, 2: False}


def test_shards_union_of_single_shards(spark, sf001):
    lines = read_table(spark, sf001, "task_event_lines")
    both = raw_lines.shard_task_events(lines, [0, 2])
    one = raw_lines.shard_task_events(lines, [0]).unionByName(raw_lines.shard_task_events(lines, [2]))
    assert sorted(both.collect()) == sorted(one.collect())
    assert raw_lines.shard_task_events(lines, []).count() == 0
    assert raw_lines.shard_task_events(lines, [499]).count() == 0
    assert both.select(F.countDistinct("shard")).first()[0] == 2
