"""A small hand-made trace, written as Parquet, that exercises the corner cases of the analyses.

All rows are made up for the tests. Machines 1 and 2 leave and return, 3 leaves for good, 4 is updated, 6 has a
repeated ADD that arrives late and 5 starts with unknown capacity; the greatest time is 1000 as a number but 800
as text. Resources are binary fractions so that sums are exact.
"""

from __future__ import annotations

import csv
import io
import os

from pyspark.sql import SparkSession

from fleetlens.schemas import TABLES

MACHINE_EVENTS = """\
0,1,0,p,1,1
0,2,0,p,0.5,0.5
0,3,0,p,0.5,0.25
0,4,0,p,0.5,0.5
0,5,0,p,,
100,1,1,p,1,1
200,2,1,p,0.5,0.5
300,1,0,p,1,1
400,5,2,p,0.25,0.25
600,2,0,p,0.5,0.5
800,3,1,p,0.5,0.25
1000,4,2,p,0.5,0.5
50,6,0,p,1,1
20,6,1,p,1,1
5,6,0,p,1,1
10,6,0,p,1,1
"""

JOB_EVENTS = """\
0,,10,0,u,0,j,l
10,,10,1,u,0,j,l
20,,20,0,u,0,j,l
30,,20,5,u,0,j,l
40,,30,0,u,2,j,l
50,,30,2,u,2,j,l
60,,30,5,u,3,j,l
70,,40,0,u,0,j,l
80,,50,0,u,1,j,l
90,,10,4,u,0,j,l
"""

TASK_EVENTS = """\
0,,10,0,,0,u,0,1,0.25,0.25,0,0
10,,10,0,1,1,u,0,1,0.25,0.25,0,0
20,,10,1,2,1,u,0,1,0.5,0.25,0.125,0
30,,10,0,1,2,u,0,1,0.25,0.25,0,0
40,,10,0,2,1,u,0,1,0.25,0.25,0,0
50,,20,0,1,1,u,0,2,0.125,0.125,0,0
60,,20,1,1,1,u,0,2,0.125,0.125,0,0
70,,30,0,3,1,u,2,9,0.25,0.125,0,0
80,,30,0,3,2,u,2,9,0.25,0.125,0,0
90,,30,0,3,1,u,2,9,0.25,0.125,0,0
92,,40,0,,1,u,0,1,0.125,0,0,0
95,,20,1,1,5,u,0,2,0.125,0.125,0,0
95,,20,1,1,5,u,0,2,0.125,0.125,0,0
"""

TASK_USAGE = """\
10,30,10,0,1,0.125,0.125,,,,0.25,,0,0.5,,,,,,
20,99,10,1,2,0.0625,0.0625,,,,0.25,,0,0.25,,,,,,
40,99,10,0,2,0.25,0.125,,,,0.125,,0,0.25,,,,,,
50,99,20,0,1,0.5,0.25,,,,0.25,,0.125,0.5,,,,,,
70,80,30,0,3,0.125,0.0625,,,,0.25,,0,0.5,,,,,,
"""

TEXT = {
    "machine_events": MACHINE_EVENTS,
    "job_events": JOB_EVENTS,
    "task_events": TASK_EVENTS,
    "task_usage": TASK_USAGE,
}


def _convert(value: str, type_name: str):
    if value == "":
        return None
    if type_name in ("bigint", "int"):
        return int(value)
    if type_name == "double":
        return float(value)
    return value


def write_trace(spark: SparkSession, root: str) -> str:
    """Write the four tables as ``<root>/<table>.parquet`` and return ``root``."""
    for name, text in TEXT.items():
        schema = TABLES[name]
        types = [f.dataType.simpleString() for f in schema.fields]
        rows = [
            tuple(_convert(v, t) for v, t in zip(r, types)) for r in csv.reader(io.StringIO(text))
        ]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(root, f"{name}.parquet")
        )
    return root
