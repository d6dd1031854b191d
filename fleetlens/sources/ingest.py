"""Batch ingest: raw task-event lines and trace tables into cleaned, typed, written tables.

Every write adds a new committed version of its table (see ``fleetlens.versions``) and readers take
the newest, so rerunning a job over the same input yields the same table and removes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.schemas import TABLES, TRACE_TABLES
from fleetlens.sources.lines import ACCEPTED, CLASSIFIED, HEADER, QUARANTINED, TYPED_COLUMNS, classify_lines
from fleetlens.sources.tables import read_table
from fleetlens.versions import read_latest, write_version

BY_OUTCOME = "task_events_by_outcome"


def write_ingested_lines(lines: DataFrame, out_dir: str) -> None:
    """Parse raw lines once and write accepted rows and quarantined lines, split by outcome.

    One pass over the raw text writes ``outcome=accepted`` (the typed task events) and
    ``outcome=quarantined`` (the rejected lines with their reason); header lines are dropped.
    """
    classified = classify_lines(lines).filter(F.col("outcome") != HEADER)
    write_version(classified, f"{out_dir}/{BY_OUTCOME}", partition_by=["outcome"])


def read_ingested(spark: SparkSession, out_dir: str) -> DataFrame:
    """The typed task events written by :func:`write_ingested_lines`."""
    rows = read_latest(spark, f"{out_dir}/{BY_OUTCOME}", CLASSIFIED)
    return rows.filter(F.col("outcome") == ACCEPTED).select(*TYPED_COLUMNS)


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """The quarantined lines written by :func:`write_ingested_lines`."""
    return (
        read_latest(spark, f"{out_dir}/{BY_OUTCOME}", CLASSIFIED)
        .filter(F.col("outcome") == QUARANTINED)
        .select("file_name", "line_no", "line", "reason")
    )


def write_distinct(df: DataFrame, table_dir: str) -> str:
    """Write a new version of a table with identical rows kept once and nothing else changed."""
    return write_version(df.distinct(), table_dir)


def load_trace_tables(spark: SparkSession, src_root: str, warehouse: str) -> DataFrame:
    """Load the four trace tables with their declared schemas into ``warehouse``, deduplicated.

    A table whose stored columns or types differ from the declared schema is refused. Returns one
    row per table with its input rows, written rows and removed repeats. The written count comes
    from the new version's Parquet files.
    """
    counts = []
    for name in TRACE_TABLES:
        df = read_table(spark, src_root, name, strict=True)
        written = write_distinct(df, f"{warehouse}/{name}")
        n_rows = df.count()
        n_written = spark.read.schema(TABLES[name]).parquet(written).count()
        counts.append((name, n_rows, n_written, n_rows - n_written))
    return spark.createDataFrame(
        counts, "table_name string, n_rows bigint, n_written bigint, n_repeats bigint"
    )


def clean_task_events(spark: SparkSession, task_events: DataFrame, path: str) -> DataFrame:
    """Write task events with repeated rows removed and return the written table."""
    return spark.read.schema(TABLES["task_events"]).parquet(write_distinct(task_events, path))
