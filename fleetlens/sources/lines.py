"""Parse raw task-event text lines into typed rows, with headers dropped and bad lines quarantined.

Raw lines arrive as ``(file_name, line_no, line)``. A trailing carriage return is removed and the
line is split at every comma; quotes carry no meaning. The whole classification is a set of
column expressions evaluated in one narrow pass, so it runs inside whole-stage code generation
with no shuffle and no Python.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.schemas import TABLES, TASK_EVENTS

# Column names of a task-event line, in field order, with the type each field parses to.
FIELDS = [(f.name, f.dataType.simpleString()) for f in TASK_EVENTS.fields]
REQUIRED = ["time", "job_id", "task_index", "event_type"]
TEXT_FIELDS = {"user_name"}

# \z is the very end; $ would also match before a line break that ends the text.
INTEGER_PATTERN = r"^-?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

ACCEPTED = "accepted"
HEADER = "header"
QUARANTINED = "quarantined"

HEADER_TOKEN = "job ID"


def is_integer_text(text: Column) -> Column:
    """Optional minus and ASCII digits only."""
    return F.coalesce(text.rlike(INTEGER_PATTERN), F.lit(False))


def split_line(line: Column) -> Column:
    """The fields of a raw line: trailing carriage return removed, split at every comma."""
    return F.split(F.regexp_replace(line, "\r\\z", ""), ",", -1)


def _parse(token: Column, dtype: str) -> tuple[Column, Column]:
    """``(value, ok)`` for one trimmed numeric token; an empty token is a valid NULL."""
    empty = token == F.lit("")
    if dtype == "double":
        value = token.try_cast("double")
        finite = value.isNotNull() & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))
        ok = empty | (F.coalesce(token.rlike(DECIMAL_PATTERN), F.lit(False)) & finite)
    else:
        value = token.try_cast(dtype)
        ok = empty | (is_integer_text(token) & value.isNotNull())
    return F.when(~empty, value), ok


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every raw line with its outcome (accepted, header or quarantined), reason and typed fields.

    A header contains ``job ID`` and its first field is not an integer. A line is accepted when it
    has exactly 13 fields, time, job, index and event type are present, and every numeric field is
    empty or parses (integers within their column's range, finite decimal requests). Otherwise it
    is quarantined with the first failing check: ``field_count``, ``missing_required`` or
    ``bad_number``. The user name is kept verbatim; an empty field is NULL.

    The work is staged as successive projections (tokens, then parsed values and checks, then the
    outcome) so that each expression is computed once per line; Spark keeps projections apart when
    merging them would repeat an expensive expression.
    """
    names = [n for n, _ in FIELDS]
    split = lines.select("file_name", "line_no", "line", split_line(F.col("line")).alias("_f"))
    tokens = split.select(
        "file_name",
        "line_no",
        "line",
        F.size("_f").alias("_n"),
        *[
            (F.get(F.col("_f"), i) if n in TEXT_FIELDS else F.btrim(F.get(F.col("_f"), i), F.lit(" \t"))).alias(
                f"_t{i}"
            )
            for i, n in enumerate(names)
        ],
    )
    parsed_cols, ok_cols = [], []
    for i, (name, dtype) in enumerate(FIELDS):
        tok = F.col(f"_t{i}")
        if name in TEXT_FIELDS:
            parsed_cols.append(F.when(tok != F.lit(""), tok).alias(f"_v{i}"))
            continue
        value, ok = _parse(tok, dtype)
        parsed_cols.append(value.alias(f"_v{i}"))
        ok_cols.append(ok)
    all_ok = ok_cols[0]
    for ok in ok_cols[1:]:
        all_ok = all_ok & ok
    missing = None
    for name in REQUIRED:
        c = F.col(f"_t{names.index(name)}") == F.lit("")
        missing = c if missing is None else missing | c
    checked = tokens.select(
        "file_name",
        "line_no",
        "line",
        (F.col("line").contains(HEADER_TOKEN) & ~is_integer_text(F.col("_t0"))).alias("_header"),
        (F.col("_n") != F.lit(len(FIELDS))).alias("_count_bad"),
        F.coalesce(missing, F.lit(True)).alias("_missing"),
        F.coalesce(all_ok, F.lit(False)).alias("_ok"),
        *parsed_cols,
    )
    bad = F.col("_count_bad") | F.col("_missing") | ~F.col("_ok")
    reason = (
        F.when(F.col("_header"), F.lit(None).cast("string"))
        .when(F.col("_count_bad"), F.lit("field_count"))
        .when(F.col("_missing"), F.lit("missing_required"))
        .when(~F.col("_ok"), F.lit("bad_number"))
    )
    outcome = F.when(F.col("_header"), F.lit(HEADER)).when(bad, F.lit(QUARANTINED)).otherwise(F.lit(ACCEPTED))
    # Typed values are only meaningful on accepted lines. The row leaves through a generator so
    # that a later filter on the outcome stays above it instead of being rewritten into the whole
    # classification, which would parse every token again.
    row = F.struct(
        "file_name",
        "line_no",
        "line",
        outcome.alias("outcome"),
        reason.alias("reason"),
        *[F.col(f"_v{i}").alias(n) for i, n in enumerate(names)],
    )
    return checked.select(F.inline(F.array(row)))


TYPED_COLUMNS = ["file_name", "line_no"] + [f for f, _ in FIELDS]


# What ``classify_lines`` returns, with the outcome last as tables split by it are read.
CLASSIFIED = ", ".join(
    ["file_name string", "line_no bigint", "line string", "reason string", *[f"{n} {t}" for n, t in FIELDS], "outcome string"]
)


def accepted_rows(classified: DataFrame) -> DataFrame:
    """Typed task events of the accepted lines, keyed by ``(file_name, line_no)``."""
    return classified.filter(F.col("outcome") == ACCEPTED).select(*TYPED_COLUMNS)


def quarantined_rows(classified: DataFrame) -> DataFrame:
    """Rejected lines with their original text and one reason."""
    return classified.filter(F.col("outcome") == QUARANTINED).select("file_name", "line_no", "line", "reason")


def ingest_lines(lines: DataFrame) -> DataFrame:
    """Typed task events from raw lines (headers dropped, bad lines left out)."""
    return accepted_rows(classify_lines(lines))


def quarantine_lines(lines: DataFrame) -> DataFrame:
    """The raw lines the ingest rejects, each with its reason."""
    return quarantined_rows(classify_lines(lines))


def parse_lines(lines: DataFrame, table: str, column: str = "line") -> DataFrame:
    """Positional fields of raw comma-separated lines of any trace table, typed by its schema.

    Quotes mean nothing, an empty field is NULL, a field that does not parse as its type is NULL,
    and missing trailing fields are NULL. Other columns of ``lines`` are kept in front.
    """
    fields = split_line(F.col(column))
    keep = [c for c in lines.columns if c != column]
    parsed = []
    for i, f in enumerate(TABLES[table].fields):
        raw = F.get(fields, i)
        if f.dataType.simpleString() == "string":
            parsed.append(F.when(raw != F.lit(""), raw).alias(f.name))
        else:
            tok = F.btrim(raw, F.lit(" \t"))
            parsed.append(F.when(tok != F.lit(""), tok.try_cast(f.dataType)).alias(f.name))
    return lines.select(*keep, *parsed)


def drop_header(lines: DataFrame, drop_containing: str | None = None) -> DataFrame:
    """Raw lines without headers.

    By default a line is dropped when its first field is not an integer. With ``drop_containing``
    every line containing that text is dropped, as a plain substring filter does (which also loses
    data lines that happen to contain it; see :func:`substring_filter_drops`).
    """
    if drop_containing is not None:
        return lines.filter(~F.col("line").contains(drop_containing))
    first = F.btrim(F.get(split_line(F.col("line")), 0), F.lit(" \t"))
    return lines.filter(is_integer_text(first))


def substring_filter_drops(lines: DataFrame, token: str = HEADER_TOKEN) -> DataFrame:
    """Lines a plain, case-sensitive substring filter on ``token`` would drop.

    ``is_header`` tells real headers (first field not an integer) from data lines lost by
    accident, such as rows whose user hash happens to contain the token.
    """
    first = F.btrim(F.get(split_line(F.col("line")), 0), F.lit(" \t"))
    return lines.filter(F.col("line").contains(token)).select(
        "file_name", "line_no", "line", (~is_integer_text(first)).alias("is_header")
    )


SHARD_PATTERN = r"part-([0-9]+)-of-"


def shard_of(file_name: Column) -> Column:
    """Shard number NNNNN of a ``.../part-NNNNN-of-MMMMM.csv.gz`` file name."""
    return F.regexp_extract(file_name, SHARD_PATTERN, 1).try_cast("int")


def shard_lines(lines: DataFrame, shards: Iterable[int] | None) -> DataFrame:
    """Raw lines of the chosen shards, with a ``shard`` column; ``None`` keeps every shard.

    The test on the file name is a plain string predicate evaluated before any line is split, so
    lines of other shards cost only their scan.
    """
    with_shard = lines.withColumn("shard", shard_of(F.col("file_name")))
    if shards is None:
        return with_shard.filter(F.col("shard").isNotNull())
    wanted = sorted({int(s) for s in shards})
    if not wanted:
        return with_shard.filter(F.lit(False))
    prefix = None
    for s in wanted:
        c = F.col("file_name").contains(f"part-{s:05d}-of-")
        prefix = c if prefix is None else prefix | c
    return with_shard.filter(prefix & F.col("shard").isin(wanted))


def shard_task_events(lines: DataFrame, shards: Iterable[int] | None = None) -> DataFrame:
    """Accepted, typed task events of the chosen shards as one table, with their shard number."""
    chosen = shard_lines(lines, shards)
    rows = accepted_rows(classify_lines(chosen.drop("shard")))
    return rows.select(shard_of(F.col("file_name")).alias("shard"), *TYPED_COLUMNS)
