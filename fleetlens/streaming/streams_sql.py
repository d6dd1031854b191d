"""Reference SQL (DuckDB dialect) for the final results of the streams and maintained tables.

Whatever the batch split and however often a job restarts, its final table must equal these.
"""

from fleetlens.plans.machines_sql import MACHINE_CAPACITY_HISTORY as _HISTORY
from fleetlens.plans.machines_sql import MACHINE_CURRENT_CAPACITY
from fleetlens.plans.workload_sql import JOB_ABORT_RATE
from fleetlens.sources.lines_sql import INGEST_TASK_EVENT_LINES

MAX_TIME = "9223372036854775807"

TASK_STATE_UPSERT = """
WITH d AS (SELECT DISTINCT * FROM task_events),
l AS (
  SELECT job_id, task_index, event_type AS state, time AS state_time FROM (
    SELECT *, row_number() OVER (PARTITION BY job_id, task_index ORDER BY time DESC, event_type DESC) AS rn FROM d)
  WHERE rn = 1),
m AS (
  SELECT job_id, task_index, machine_id FROM (
    SELECT *, row_number() OVER (PARTITION BY job_id, task_index
                                 ORDER BY time DESC, event_type DESC, machine_id DESC) AS rn
    FROM d WHERE machine_id IS NOT NULL)
  WHERE rn = 1),
c AS (
  SELECT job_id, task_index, count(*) AS n_events, count(*) FILTER (WHERE event_type = 1) AS n_schedules
  FROM d GROUP BY job_id, task_index)
SELECT l.job_id, l.task_index, l.state, l.state_time, m.machine_id, c.n_events, c.n_schedules
FROM l JOIN c USING (job_id, task_index) LEFT JOIN m USING (job_id, task_index)
"""

STREAMING_TASK_STATE = TASK_STATE_UPSERT

STREAMING_JOB_ABORT_RATE = JOB_ABORT_RATE

STREAMING_EVICTION_COUNTS = f"""
SELECT time // 3600000000 AS hour, scheduling_class, count(*) AS n_evictions,
       count(DISTINCT CAST(job_id AS VARCHAR) || ':' || CAST(task_index AS VARCHAR)) AS n_tasks
FROM task_events WHERE event_type = 2 AND time NOT IN (0, {MAX_TIME})
GROUP BY time // 3600000000, scheduling_class
"""

STREAMING_MACHINE_USAGE_HOURLY = """
SELECT machine_id, start_time // 3600000000 AS hour, count(*) AS n_samples, sum(cpu_rate) AS cpu_sum,
       max(max_cpu_rate) AS max_cpu,
       count(*) FILTER (WHERE coalesce(max_cpu_rate + max_memory_usage + disk_usage > 0.5, false)) AS n_peaks
FROM task_usage GROUP BY machine_id, start_time // 3600000000
"""

STREAMING_OVERCOMMIT_ALERTS = f"""
WITH s AS (
  SELECT machine_id, sum(cpu_request) AS cpu_sum, sum(memory_request) AS memory_sum
  FROM (SELECT DISTINCT * FROM task_events WHERE event_type = 1 AND machine_id IS NOT NULL) GROUP BY machine_id),
c AS ({MACHINE_CURRENT_CAPACITY})
SELECT machine_id, cpu_sum, memory_sum, cpus, memory FROM s JOIN c USING (machine_id)
WHERE coalesce(cpu_sum > cpus, false) OR coalesce(memory_sum > memory, false)
"""

STREAMING_UNPLACED_TASKS = f"""
WITH s AS (
  SELECT job_id, task_index, time AS submitted_at, max(scheduling_class) AS scheduling_class, max(priority) AS priority
  FROM task_events WHERE event_type = 0 GROUP BY ALL)
SELECT * FROM s
WHERE submitted_at <= (SELECT max(time) FROM task_events WHERE time <> {MAX_TIME}) - 3600000000
  AND NOT EXISTS (
    SELECT 1 FROM task_events e WHERE e.job_id = s.job_id AND e.task_index = s.task_index AND event_type = 1
      AND time >= submitted_at AND time - 3600000000 <= submitted_at)
"""

INCREMENTAL_INGEST_TASK_EVENT_LINES = INGEST_TASK_EVENT_LINES

MACHINE_CAPACITY_HISTORY = _HISTORY
