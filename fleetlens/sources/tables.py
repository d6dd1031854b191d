"""Typed readers for trace tables stored as Parquet or as gzipped CSV shards."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.schemas import TABLES


class SchemaMismatch(ValueError):
    """A stored table does not have the declared column names and types."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def check_schema(found, name: str) -> None:
    """Refuse a table whose columns or types differ from the declared schema."""
    expected = TABLES[name]
    want = [(f.name, f.dataType) for f in expected.fields]
    got = [(f.name, f.dataType) for f in found.fields]
    if want != got:
        raise SchemaMismatch(
            f"{name}: expected columns {[(n, t.simpleString()) for n, t in want]}, "
            f"found {[(n, t.simpleString()) for n, t in got]}"
        )


def read_table(spark: SparkSession, root: str, name: str, strict: bool = False) -> DataFrame:
    """Read one trace table from ``<root>/<name>.parquet`` with its declared schema.

    With ``strict``, every file's footer is merged (a distributed job when the table has many
    files) and the table is refused unless its schema equals the declared one exactly. Otherwise
    the declared schema is imposed and Parquet's column projection and filter pushdown apply.
    """
    path = table_path(root, name)
    if strict:
        found = spark.read.option("mergeSchema", "true").parquet(path).schema
        check_schema(found, name)
    return spark.read.schema(TABLES[name]).parquet(path)


def shard_paths(root: str, table: str, shards: Iterable[int]) -> list[str]:
    """Glob paths of chosen ``part-NNNNN-of-MMMMM.csv.gz`` shards of one table."""
    return [f"{root.rstrip('/')}/{table}/part-{int(s):05d}-of-*.csv.gz" for s in shards]


def read_trace_csv(spark: SparkSession, paths: str | list[str], name: str) -> DataFrame:
    """Read trace files in the original positional CSV layout (gzipped or not).

    Fields are comma separated with no quoting, empty fields are NULL, and lines whose fields do
    not parse become NULLs in those fields. Header lines, if present, fail to parse as a number in
    the first column and are dropped.
    """
    schema = TABLES[name]
    df = (
        spark.read.schema(schema)
        .option("quote", "")
        .option("escape", "")
        .option("mode", "PERMISSIVE")
        .option("header", "false")
        .csv(paths)
    )
    first = schema.fields[0].name
    return df.filter(df[first].isNotNull())


def read_machine_events(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    return read_trace_csv(spark, paths, "machine_events")


def read_job_events(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    return read_trace_csv(spark, paths, "job_events")


def read_task_events(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    return read_trace_csv(spark, paths, "task_events")


def read_task_usage(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    return read_trace_csv(spark, paths, "task_usage")


def read_shards(spark: SparkSession, root: str, table: str, shards: Iterable[int]) -> DataFrame:
    """Chosen ``part-NNNNN`` shards of one table in the original CSV layout, as one DataFrame."""
    return read_trace_csv(spark, shard_paths(root, table, shards), table)


def with_file_order(df: DataFrame) -> DataFrame:
    """Add ``seq``, which orders rows as they stand in their files (file, block, position).

    Only add it where order matters: the generated id blocks predicate pushdown below it.
    """
    return df.withColumn(
        "seq",
        F.struct(
            F.col("_metadata.file_name").alias("file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("pos"),
        ),
    )
