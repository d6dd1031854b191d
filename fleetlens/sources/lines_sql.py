"""Reference SQL (DuckDB dialect) for parsing raw task-event lines, used to test the parser."""

from fleetlens.sources.lines import FIELDS, REQUIRED

_INT = r"'-?[0-9]+'"
_DEC = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"
_SQL_TYPES = {"bigint": "BIGINT", "int": "INTEGER", "double": "DOUBLE"}


def _tok(i: int) -> str:
    return f"trim(f[{i + 1}], ' \t')"


def _ok(i: int, dtype: str) -> str:
    t = _tok(i)
    if dtype == "double":
        parses = f"regexp_full_match({t}, {_DEC}) AND coalesce(isfinite(TRY_CAST({t} AS DOUBLE)), false)"
    else:
        parses = f"regexp_full_match({t}, {_INT}) AND TRY_CAST({t} AS {_SQL_TYPES[dtype]}) IS NOT NULL"
    return f"({t} = '' OR ({parses}))"


def _value(i: int, name: str, dtype: str) -> str:
    if dtype == "string":
        return f"CASE WHEN f[{i + 1}] <> '' THEN f[{i + 1}] END AS {name}"
    t = _tok(i)
    return f"CASE WHEN {t} <> '' THEN TRY_CAST({t} AS {_SQL_TYPES[dtype]}) END AS {name}"


_NAMES = [n for n, _ in FIELDS]
_ALL_OK = " AND ".join(_ok(i, d) for i, (n, d) in enumerate(FIELDS) if d != "string")
_MISSING = " OR ".join(f"{_tok(_NAMES.index(n))} = ''" for n in REQUIRED)

CLASSIFIED_LINES = rf"""
WITH s AS (
  SELECT file_name, line_no, line, string_split(regexp_replace(line, '\r$', ''), ',') AS f
  FROM task_event_lines),
c AS (
  SELECT *,
    contains(line, 'job ID') AND NOT coalesce(regexp_full_match(trim(f[1], ' \t'), {_INT}), false) AS is_hdr,
    CASE WHEN len(f) <> {len(FIELDS)} THEN 'field_count'
         WHEN {_MISSING} THEN 'missing_required'
         WHEN NOT ({_ALL_OK}) THEN 'bad_number' END AS reason
  FROM s)
SELECT file_name, line_no, line, is_hdr, CASE WHEN is_hdr THEN NULL ELSE reason END AS reason,
       {", ".join(_value(i, n, d) for i, (n, d) in enumerate(FIELDS))}
FROM c
"""

INGEST_TASK_EVENT_LINES = f"""
SELECT file_name, line_no, {", ".join(_NAMES)} FROM ({CLASSIFIED_LINES})
WHERE NOT is_hdr AND reason IS NULL
"""

QUARANTINE_TASK_EVENT_LINES = f"""
SELECT file_name, line_no, line, reason FROM ({CLASSIFIED_LINES}) WHERE NOT is_hdr AND reason IS NOT NULL
"""

SUBSTRING_FILTER_DROPS = r"""
SELECT file_name, line_no, line,
       NOT coalesce(regexp_full_match(trim(string_split(regexp_replace(line, '\r$', ''), ',')[1], ' \t'), '-?[0-9]+'),
                    false) AS is_header
FROM task_event_lines WHERE contains(line, 'job ID')
"""

SHARD_TASK_EVENTS = f"""
SELECT CAST(regexp_extract(file_name, 'part-([0-9]+)-of-', 1) AS INTEGER) AS shard, *
FROM ({INGEST_TASK_EVENT_LINES})
WHERE regexp_extract(file_name, 'part-([0-9]+)-of-', 1) <> ''
"""
