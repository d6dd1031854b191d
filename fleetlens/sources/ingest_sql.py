"""Reference SQL (DuckDB dialect) for the batch ingest jobs, used to test them."""

from fleetlens.schemas import TRACE_TABLES

LOAD_TRACE_TABLES = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS n_written,
       (SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS n_repeats"""
    for t in TRACE_TABLES
)

CLEAN_TASK_EVENTS = "SELECT DISTINCT * FROM task_events"
