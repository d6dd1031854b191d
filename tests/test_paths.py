"""Frequent event sequences against a plain count over all subsequences of made-up histories."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from fleetlens.plans.paths import frequent_task_paths
from fleetlens.schemas import TASK_EVENTS


def _events(spark, rows):
    full = [tuple({"time": t, "job_id": j, "task_index": i, "event_type": e}.get(c) for c in TASK_EVENTS.names) for t, j, i, e in rows]
    return spark.createDataFrame(full, TASK_EVENTS)


def _plain_count(rows, percent):
    tasks = {}
    for time, job, index, kind in set(rows):
        tasks.setdefault((job, index), []).append((time, kind))
    counts = Counter()
    for events in tasks.values():
        history = [kind for _, kind in sorted(events)]
        counts.update({path for size in range(1, len(history) + 1) for path in combinations(history, size)})
    return {(path, n, n / len(tasks)) for path, n in counts.items() if n * 100 >= percent * len(tasks)}


@pytest.mark.parametrize("seed,percent", [(1, 1), (2, 7), (3, 30), (4, 100)])
def test_same_paths_as_a_plain_count(spark, seed, percent):
    rng = random.Random(seed)
    # Few times and types, so that events tie and repeat.
    rows = [(rng.randrange(9), rng.randrange(10), rng.randrange(10), rng.choice([0, 1, 1, 2, 5])) for _ in range(450)]
    rows += rows[:50]
    found = frequent_task_paths(_events(spark, rows), percent)
    assert found.columns == ["path", "n_tasks", "share"]
    got = [(tuple(row.path), row.n_tasks, row.share) for row in found.collect()]
    assert len(got) == len(set(got)) and set(got) == _plain_count(rows, percent)


def test_no_events_have_no_paths(spark):
    assert frequent_task_paths(_events(spark, [])).count() == 0
