"""Reference SQL (DuckDB dialect) for the job and task workload analyses, used to test them."""

MAX_TIME = "9223372036854775807"


def _share(table_sql: str, key: str, order: str) -> str:
    return f"""
WITH p AS ({table_sql})
SELECT {key}, count(*) AS n, count(*)::DOUBLE / (SELECT count(*) FROM p) AS share
FROM p GROUP BY {key} ORDER BY {key} {order}
"""


JOB_CLASS_DISTRIBUTION = _share(
    "SELECT DISTINCT job_id, scheduling_class FROM job_events", "scheduling_class", "ASC NULLS FIRST"
)

TASK_CLASS_DISTRIBUTION = _share(
    "SELECT DISTINCT job_id, task_index, scheduling_class FROM task_events", "scheduling_class", "ASC NULLS FIRST"
)


def _abort(table: str, keys: str) -> str:
    return f"""
WITH j AS (SELECT {keys}, max(CASE WHEN event_type IN (2, 5) THEN 1 ELSE 0 END) AS h FROM {table} GROUP BY {keys})
SELECT count(*) AS n, CAST(coalesce(sum(h), 0) AS BIGINT) AS n_hit,
       coalesce(sum(h), 0)::DOUBLE / nullif(count(*), 0) AS rate
FROM j
"""


JOB_ABORT_RATE = _abort("job_events", "job_id")

TASK_ABORT_RATE = _abort("task_events", "job_id, task_index")

TOTAL_EVICTIONS = "SELECT count(*) FILTER (WHERE event_type = 2) AS n FROM task_events"

PLACEMENTS = "SELECT * FROM task_events WHERE event_type = 1 AND machine_id IS NOT NULL"

JOB_LOCALITY_RATE = f"""
WITH p AS (
  SELECT job_id, count(*) AS c, count(DISTINCT machine_id) AS m FROM ({PLACEMENTS}) GROUP BY job_id
  HAVING count(*) > 1)
SELECT count(*) AS n, count(*) FILTER (WHERE m = 1) AS n_hit,
       (count(*) FILTER (WHERE m = 1))::DOUBLE / nullif(count(*), 0) AS rate
FROM p
"""

SINGLE_MACHINE_JOBS = f"""
SELECT job_id, min(machine_id) AS machine_id, count(*) AS n_placements FROM ({PLACEMENTS})
GROUP BY job_id HAVING count(*) > 1 AND count(DISTINCT machine_id) = 1
"""

MULTI_TASK_LOCALITY_RATE = f"""
WITH p AS (
  SELECT job_id, count(DISTINCT machine_id) AS m FROM ({PLACEMENTS}) GROUP BY job_id
  HAVING count(DISTINCT task_index) > 1)
SELECT count(*) AS n, count(*) FILTER (WHERE m = 1) AS n_hit,
       (count(*) FILTER (WHERE m = 1))::DOUBLE / nullif(count(*), 0) AS rate
FROM p
"""

JOB_PLACEMENT_SUMMARY = f"""
WITH p AS ({PLACEMENTS}),
jm AS (SELECT job_id, machine_id, count(*) AS c FROM p GROUP BY job_id, machine_id),
top AS (
  SELECT job_id, machine_id, c FROM (
    SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY c DESC, machine_id ASC) AS rn FROM jm)
  WHERE rn = 1),
j AS (
  SELECT job_id, count(*) AS n_placements, count(DISTINCT task_index) AS n_tasks,
         count(DISTINCT machine_id) AS n_machines
  FROM p GROUP BY job_id)
SELECT j.job_id, n_placements, n_tasks, n_machines, n_machines = 1 AS single_machine,
       top.machine_id AS top_machine, top.c::DOUBLE / n_placements AS top_share
FROM j JOIN top USING (job_id)
"""

JOB_OUTCOMES = """
WITH d AS (SELECT DISTINCT * FROM job_events),
f AS (
  SELECT job_id, time AS final_time, event_type AS final_event FROM (
    SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY time DESC, event_type DESC) AS rn FROM d)
  WHERE rn = 1),
u AS (
  SELECT job_id, user_name FROM (
    SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY time DESC, event_type DESC, user_name ASC) AS rn
    FROM d WHERE user_name IS NOT NULL)
  WHERE rn = 1),
a AS (
  SELECT job_id, min(time) AS first_time, bool_or(event_type = 2) AS evicted, bool_or(event_type = 5) AS killed,
         count(DISTINCT scheduling_class) AS n_classes
  FROM d GROUP BY job_id)
SELECT a.job_id, u.user_name, a.first_time, f.final_time, f.final_event, a.evicted, a.killed, a.n_classes
FROM a JOIN f USING (job_id) LEFT JOIN u USING (job_id)
"""


def _nearest_rank(values_sql: str, group: str, value: str, percents: dict[str, int], extra: str = "") -> str:
    picks = ", ".join(
        f"min({value}) FILTER (WHERE k * 100 >= n * {p}) AS {name}" for name, p in percents.items()
    )
    return f"""
WITH v AS ({values_sql}),
rk AS (
  SELECT {group}, {value},
         row_number() OVER (PARTITION BY {group} ORDER BY {value}) AS k,
         count(*) OVER (PARTITION BY {group}) AS n
  FROM v)
SELECT {group}, n{extra}, {picks} FROM rk GROUP BY {group}, n
"""


JOB_RUNTIME_BY_CLASS = _nearest_rank(
    f"""
WITH d AS (SELECT DISTINCT * FROM job_events),
f AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY job_id
                                 ORDER BY time DESC, event_type DESC, scheduling_class DESC NULLS LAST) AS rn
    FROM d)
  WHERE rn = 1),
s AS (SELECT job_id, min(time) AS st FROM d WHERE event_type = 1 AND time > 0 GROUP BY job_id)
SELECT f.scheduling_class, f.time - s.st AS runtime
FROM f JOIN s USING (job_id) WHERE f.event_type = 4 AND f.time <> {MAX_TIME}
""",
    "scheduling_class",
    "runtime",
    {"p50_runtime": 50},
    ", avg(runtime) AS mean_runtime",
)

TASK_OUTCOMES = """
WITH d AS (SELECT DISTINCT * FROM task_events),
f AS (
  SELECT job_id, task_index, event_type AS final_event FROM (
    SELECT *, row_number() OVER (PARTITION BY job_id, task_index ORDER BY time DESC, event_type DESC) AS rn FROM d)
  WHERE rn = 1),
a AS (
  SELECT job_id, task_index,
         count(*) FILTER (WHERE event_type = 1) AS n_schedules,
         count(*) FILTER (WHERE event_type = 2) AS n_evictions,
         count(*) FILTER (WHERE event_type = 3) AS n_fails,
         count(*) FILTER (WHERE event_type = 4) AS n_finishes,
         count(*) FILTER (WHERE event_type = 5) AS n_kills,
         count(*) FILTER (WHERE event_type = 6) AS n_lost,
         count(DISTINCT machine_id) FILTER (WHERE event_type = 1) AS n_machines
  FROM d GROUP BY job_id, task_index)
SELECT a.*, f.final_event FROM a JOIN f USING (job_id, task_index)
"""

TASK_RESCHEDULE_DISTRIBUTION = f"""
WITH o AS ({TASK_OUTCOMES})
SELECT n_schedules, count(*) AS n_tasks, count(*)::DOUBLE / (SELECT count(*) FROM o) AS share,
       count(*) FILTER (WHERE n_evictions > 0) AS n_evicted
FROM o GROUP BY n_schedules ORDER BY n_schedules
"""

TASK_LAST_CLASS_EVICTION = """
WITH l AS (
  SELECT job_id, task_index, scheduling_class FROM (
    SELECT *, row_number() OVER (PARTITION BY job_id, task_index
                                 ORDER BY time DESC, event_type DESC, scheduling_class DESC NULLS LAST) AS rn
    FROM task_events)
  WHERE rn = 1),
f AS (SELECT job_id, task_index, bool_or(event_type = 2) AS evicted FROM task_events GROUP BY job_id, task_index),
e AS (
  SELECT job_id, task_index, count(*) AS c FROM (SELECT DISTINCT * FROM task_events WHERE event_type = 2)
  GROUP BY job_id, task_index)
SELECT l.job_id, l.task_index, l.scheduling_class, f.evicted, CAST(coalesce(e.c, 0) AS BIGINT) AS n_evictions
FROM l JOIN f USING (job_id, task_index) LEFT JOIN e USING (job_id, task_index)
"""

USER_WORKLOAD_SUMMARY = """
WITH d AS (SELECT DISTINCT * FROM task_events WHERE user_name IS NOT NULL),
t AS (SELECT user_name, count(*) AS n_tasks FROM (SELECT DISTINCT user_name, job_id, task_index FROM d) GROUP BY user_name)
SELECT d.user_name, count(DISTINCT job_id) AS n_jobs, t.n_tasks,
       count(*) FILTER (WHERE event_type = 1) AS n_schedules,
       count(*) FILTER (WHERE event_type = 2) AS n_evictions,
       count(*) FILTER (WHERE event_type = 5) AS n_kills,
       sum(cpu_request) FILTER (WHERE event_type = 1) AS cpu_requested
FROM d JOIN t USING (user_name) GROUP BY d.user_name, t.n_tasks
"""

SCHEDULING_DELAYS = f"""
WITH d AS (SELECT DISTINCT * FROM task_events WHERE event_type IN (0, 1)),
s AS (SELECT * FROM d WHERE event_type = 1),
sub AS (SELECT job_id, task_index, time FROM d WHERE event_type = 0),
m AS (
  SELECT s.scheduling_class, s.time AS st, sub.time AS su
  FROM s ASOF JOIN sub ON s.job_id = sub.job_id AND s.task_index = sub.task_index AND s.time >= sub.time)
SELECT scheduling_class, st - su AS delay FROM m
WHERE st NOT IN (0, {MAX_TIME}) AND su NOT IN (0, {MAX_TIME})
"""

SCHEDULING_DELAY_PERCENTILES = _nearest_rank(
    SCHEDULING_DELAYS,
    "scheduling_class",
    "delay",
    {"p50": 50, "p90": 90, "p99": 99},
    ", avg(delay) AS mean",
)

HOURLY_TASK_EVENT_COUNTS = f"""
SELECT time // 3600000000 AS hour, event_type, count(*) AS n FROM task_events
WHERE time NOT IN (0, {MAX_TIME}) GROUP BY ALL
"""

TASK_MIGRATION_COMPONENTS = """
WITH RECURSIVE s AS (SELECT DISTINCT job_id, task_index, time, machine_id FROM task_events
                     WHERE event_type = 1 AND machine_id IS NOT NULL),
o AS (SELECT machine_id, lag(machine_id) OVER (PARTITION BY job_id, task_index ORDER BY time, machine_id) AS prev FROM s),
e AS (SELECT machine_id AS a, prev AS b FROM o WHERE prev IS NOT NULL AND prev <> machine_id
      UNION SELECT prev, machine_id FROM o WHERE prev IS NOT NULL AND prev <> machine_id),
nodes AS (SELECT DISTINCT machine_id FROM s),
r(node, reach) AS (
  SELECT machine_id, machine_id FROM nodes
  UNION SELECT e.b, r.reach FROM r JOIN e ON r.node = e.a),
c AS (SELECT node AS machine_id, min(reach) AS component FROM r GROUP BY node)
SELECT machine_id, component, count(*) OVER (PARTITION BY component) AS component_size FROM c
"""

_TASK_RUNTIMES = _nearest_rank(
    f"""
WITH d AS (
  SELECT DISTINCT job_id, task_index, time, event_type, scheduling_class, machine_id FROM task_events
  WHERE event_type BETWEEN 1 AND 6 AND time NOT IN (0, {MAX_TIME})),
n AS (
  SELECT *, lead(event_type) OVER w AS next_type, lead(time) OVER w AS next_time
  FROM d WINDOW w AS (PARTITION BY job_id, task_index
                      ORDER BY time, event_type, scheduling_class NULLS FIRST, machine_id NULLS FIRST))
SELECT scheduling_class, next_time - time AS runtime FROM n WHERE event_type = 1 AND next_type = 4
""",
    "scheduling_class",
    "runtime",
    {"p50_runtime": 50, "p90_runtime": 90},
    ", avg(runtime) AS mean_runtime",
)

TASK_RUNTIME_BY_CLASS = f"SELECT scheduling_class, n, mean_runtime, p50_runtime, p90_runtime FROM ({_TASK_RUNTIMES})"

JOB_TASK_FAILURE_SPREAD = """
WITH t AS (
  SELECT job_id, task_index, bool_or(event_type = 3) AS f, bool_or(event_type = 5) AS k, bool_or(event_type = 2) AS e,
         bool_or(event_type = 4) AS d, bool_or(event_type IN (2, 3, 5)) AS a
  FROM task_events GROUP BY job_id, task_index)
SELECT job_id, count(*) AS n_tasks, count(*) FILTER (WHERE f) AS n_failed, count(*) FILTER (WHERE k) AS n_killed,
       count(*) FILTER (WHERE e) AS n_evicted, count(*) FILTER (WHERE d) AS n_finished,
       (count(*) FILTER (WHERE a))::DOUBLE / count(*) AS abort_share
FROM t GROUP BY job_id
"""

_RESTART_DELAYS = f"""
WITH d AS (
  SELECT DISTINCT job_id, task_index, time, event_type, scheduling_class, machine_id FROM task_events
  WHERE event_type BETWEEN 1 AND 6 AND time NOT IN (0, {MAX_TIME})),
n AS (
  SELECT *, lead(event_type) OVER w AS next_type, lead(time) OVER w AS next_time
  FROM d WINDOW w AS (PARTITION BY job_id, task_index
                      ORDER BY time, event_type, scheduling_class NULLS FIRST, machine_id NULLS FIRST))
SELECT event_type AS ending, scheduling_class, next_time - time AS delay FROM n
WHERE event_type IN (2, 3) AND next_type = 1
"""

TASK_RESTART_DELAY = f"""
SELECT ending, scheduling_class, n, mean_delay, p50_delay, p90_delay FROM ({_nearest_rank(
    _RESTART_DELAYS, "ending, scheduling_class", "delay", {"p50_delay": 50, "p90_delay": 90}, ", avg(delay) AS mean_delay"
)})
"""

_JOB_WAITS = f"""
WITH i AS (SELECT * FROM job_events WHERE time NOT IN (0, {MAX_TIME})),
s AS (SELECT job_id, min(time) AS sub FROM i WHERE event_type = 0 GROUP BY job_id),
f AS (
  SELECT i.job_id, i.time, i.scheduling_class, s.sub,
         row_number() OVER (PARTITION BY i.job_id ORDER BY i.time, i.scheduling_class NULLS FIRST) AS rn
  FROM i JOIN s USING (job_id) WHERE i.event_type = 1 AND i.time >= s.sub)
SELECT scheduling_class, time - sub AS wait FROM f WHERE rn = 1
"""

JOB_WAIT_TO_FIRST_SCHEDULE = f"""
SELECT scheduling_class, n, mean_wait, p50_wait, p90_wait FROM ({_nearest_rank(
    _JOB_WAITS, "scheduling_class", "wait", {"p50_wait": 50, "p90_wait": 90}, ", avg(wait) AS mean_wait"
)})
"""

_RESUBMISSIONS = f"""
WITH d AS (
  SELECT DISTINCT user_name, logical_job_name, job_id, time, event_type FROM job_events
  WHERE time NOT IN (0, {MAX_TIME}) AND user_name IS NOT NULL AND logical_job_name IS NOT NULL
    AND event_type IN (0, 2, 5)),
a AS (SELECT * FROM d WHERE event_type IN (2, 5))
SELECT a.user_name,
       (SELECT min(s.time) FROM d s WHERE s.event_type = 0 AND s.user_name = a.user_name
          AND s.logical_job_name = a.logical_job_name AND s.time >= a.time) - a.time AS delay
FROM a
"""

USER_RESUBMISSION_PATTERNS = f"""
WITH r AS ({_RESUBMISSIONS}),
c AS (SELECT user_name, count(*) AS n_aborts, count(delay) AS n_resubmitted FROM r GROUP BY user_name),
p AS ({_nearest_rank("SELECT * FROM r WHERE delay IS NOT NULL", "user_name", "delay", {"p50_delay": 50},
                     ", avg(delay) AS mean_delay")})
SELECT c.user_name, c.n_aborts, c.n_resubmitted, c.n_resubmitted::DOUBLE / c.n_aborts AS share,
       p.mean_delay, p.p50_delay
FROM c LEFT JOIN p USING (user_name)
"""
