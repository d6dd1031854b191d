"""The composable operators on small made-up rows, against plain Python."""

from __future__ import annotations

import gzip
import os

from pyspark.sql import functions as F

from fleetlens.operators import relational as R
from fleetlens.sources.lines import drop_header, parse_lines
from fleetlens.sources.tables import read_shards, with_file_order


def _events(spark):
    # Made-up task events: (job, index, machine, event type, class, value).
    rows = [
        (1, 0, 10, 1, 0, 0.5),
        (1, 0, 10, 2, 0, 0.25),
        (1, 1, 11, 1, 1, None),
        (2, 0, None, 1, 2, 1.0),
        (2, 0, 12, 5, 2, 1.0),
        (3, 0, 12, 1, None, 0.0),
        (3, 0, 12, 1, None, 0.0),
    ]
    return spark.createDataFrame(rows, "job_id bigint, task_index int, machine_id bigint, event_type int, scheduling_class int, v double")


def test_filters_and_counts(spark):
    df = _events(spark)
    assert R.placements(df).count() == 4
    assert R.filter_events(df, [2, 5]).count() == 2
    assert sorted(r.job_id for r in R.entities_with_event(df, ["job_id"], [2, 5]).collect()) == [1, 2]
    assert {r.job_id: r["count"] for r in R.groups_larger_than(df, ["job_id"], 1).collect()} == {1: 3, 2: 2, 3: 2}
    assert R.count_rows(df, F.col("event_type") == 1).first().n == 5
    assert {r.scheduling_class: r.n for r in R.count_by(df, ["scheduling_class"]).collect()} == {0: 2, 1: 1, 2: 2, None: 2}
    assert R.distinct_pairs(df, ["job_id"], "scheduling_class").count() == 4
    assert R.global_mean(df, "v").first().mean == (0.5 + 0.25 + 1.0 + 1.0 + 0.0 + 0.0) / 6


def test_flags_lists_and_firsts(spark):
    df = _events(spark).withColumn("time", F.col("job_id") * 10 + F.col("event_type"))
    flagged = {(r.job_id, r.event_type): r.flag for r in R.attach_entity_flag(df, ["job_id"], F.col("event_type") == 2).collect()}
    assert flagged[(1, 1)] == 1 and flagged[(2, 5)] == 0
    lists = {r.job_id: r.v for r in R.collect_by(df, ["job_id"], "v", ["time", "task_index"]).collect()}
    assert lists[1] == [0.5, None, 0.25]
    last = {r.job_id: r.event_type for r in R.first_last_by(df, ["job_id"], "event_type", ["time"]).collect()}
    assert last == {1: 2, 2: 5, 3: 1}
    equal = {r.job_id: r.all_equal for r in R.all_equal_by(df, ["job_id"], "machine_id").collect()}
    assert equal == {1: False, 2: False, 3: True}
    assert R.halving_mean(df, ["job_id"], "v", ["time", "task_index"]).filter("job_id = 1").first().halving_mean == 0.375


def test_sorts_and_top_k(spark):
    df = _events(spark)
    assert [r.job_id for r in R.top_k_by(df.filter(F.col("v").isNotNull()), "v", ["job_id", "event_type"], 3).collect()] == [2, 2, 1]
    assert [r.v for r in R.sort_by_key(df.filter(F.col("v").isNotNull()), ["v"], True).collect()][:2] == [1.0, 1.0]


def test_readers_keep_file_order_and_drop_headers(spark, work_dir):
    root = os.path.join(work_dir, "order_trace")
    os.makedirs(os.path.join(root, "machine_events"), exist_ok=True)
    # A made-up machine log shard written out of time order.
    with gzip.open(os.path.join(root, "machine_events", "part-00000-of-00001.csv.gz"), "wt") as f:
        f.write("time,machine ID\n30,1,0,p,1,1\n10,1,1,p,1,1\n20,2,0,p,0.5,0.5\n")
    df = with_file_order(read_shards(spark, root, "machine_events", [0]))
    assert [r.time for r in df.orderBy("seq").collect()] == [30, 10, 20]
    lines = spark.createDataFrame([("f", 1, "time,job ID"), ("f", 2, "5,,1,xtimex"), ("f", 3, " 7,,2")], "file_name string, line_no bigint, line string")
    assert [r.line_no for r in drop_header(lines).collect()] == [2, 3]
    assert [r.line_no for r in drop_header(lines, "time").collect()] == [3]


def test_parse_lines_of_any_table(spark):
    # Made-up raw machine-event lines: a short line, an empty capacity and a bad number.
    lines = spark.createDataFrame(
        [("m", 1, "0,5,0,abc,0.5,0.25"), ("m", 2, "10,5,1"), ("m", 3, "20,6,0,p,,x\r")],
        "file_name string, line_no bigint, line string",
    )
    rows = {r.line_no: r for r in parse_lines(lines, "machine_events").collect()}
    assert tuple(rows[1])[2:] == (0, 5, 0, "abc", 0.5, 0.25)
    assert rows[2].event_type == 1 and rows[2].platform_id is None and rows[2].cpus is None
    assert rows[3].cpus is None and rows[3].memory is None and rows[3].machine_id == 6
