"""Event sequences that many tasks share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.schemas import TASK
from fleetlens.session import written


def task_histories(task_events: DataFrame) -> DataFrame:
    """Distinct histories of tasks and the number of tasks with each: ``history`` and ``n``.

    A history lists a task's event types by time, ties by smaller type; identical rows count once.
    """
    events = task_events.repartition(*TASK).distinct().groupBy(*TASK)
    ordered = F.array_sort(F.collect_list(F.struct("time", "event_type")))
    return events.agg(ordered.getField("event_type").alias("history")).groupBy("history").agg(F.count(F.lit(1)).alias("n"))


def frequent_task_paths(task_events: DataFrame, percent: int = 1) -> DataFrame:
    """Paths of one or more events that at least ``percent`` percent of all tasks follow.

    A task follows a path if its history holds these events in this order, whatever lies between.
    Paths grow by one event a round, and only frequent ones grow on. A path is matched as early as it
    can be, so what is left of a history behind it tells all ways to go on; equal rests are counted
    together. Few histories differ, so rounds work on far fewer rows than there are tasks.
    """
    rests = written(task_histories(task_events).select(F.array().cast("array<int>").alias("path"), F.col("history").alias("rest"), "n"), "task-histories")
    total = rests.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    found = None
    while True:
        ahead = rests.withColumn("_event", F.explode(F.array_distinct("rest")))
        behind = F.slice("rest", F.array_position("rest", F.col("_event")).cast("int") + 1, F.size("rest"))
        grown = ahead.groupBy(F.array_append("path", F.col("_event")).alias("path"), behind.alias("rest")).agg(F.sum("n").alias("n"))
        grown = written(grown, "grown-paths")
        frequent = grown.groupBy("path").agg(F.sum("n").alias("n_tasks")).filter(F.col("n_tasks") * 100 >= total * percent)
        frequent = written(frequent.withColumn("share", F.col("n_tasks") / F.lit(total)), "frequent-paths")
        found = frequent if found is None else found.unionByName(frequent)
        if frequent.isEmpty():
            return found
        rests = grown.join(frequent, "path", "left_semi")
