"""Reference SQL (DuckDB dialect) for the request and usage analyses, used to test them."""

from fleetlens.plans.machines_sql import MACHINE_CURRENT_CAPACITY
from fleetlens.plans.workload_sql import TASK_LAST_CLASS_EVICTION

MACHINE_COMMITTED_REQUESTS = """
SELECT machine_id, count(*) AS n_schedules, sum(cpu_request) AS cpu_sum, sum(memory_request) AS memory_sum,
       sum(disk_request) AS disk_sum
FROM task_events WHERE event_type = 1 AND machine_id IS NOT NULL GROUP BY machine_id
"""

OVERCOMMIT_RATE = f"""
WITH s AS (
  SELECT machine_id, sum(cpu_request) AS cpu_sum, sum(memory_request) AS memory_sum
  FROM (SELECT DISTINCT * FROM task_events WHERE event_type = 1) GROUP BY machine_id),
c AS ({MACHINE_CURRENT_CAPACITY}),
j AS (SELECT coalesce(cpu_sum > cpus, false) OR coalesce(memory_sum > memory, false) AS hit
      FROM s JOIN c USING (machine_id))
SELECT count(*) AS n, count(*) FILTER (WHERE hit) AS n_hit,
       (count(*) FILTER (WHERE hit))::DOUBLE / nullif(count(*), 0) AS rate
FROM j
"""

OVERCOMMITTED_MACHINES = """
WITH s AS (
  SELECT machine_id, sum(cpu_request) AS cpu_sum, sum(memory_request) AS memory_sum
  FROM task_events WHERE event_type = 1 GROUP BY machine_id),
caps AS (
  SELECT machine_id, cpus, memory FROM machine_events
  WHERE event_type = 0 AND cpus IS NOT NULL AND memory IS NOT NULL AND cpus = floor(cpus) AND memory = floor(memory))
SELECT machine_id,
       CAST(CASE WHEN coalesce(cpu_sum > cpus, false) OR coalesce(memory_sum > memory, false) THEN 1 ELSE 0 END
            AS INTEGER) AS over_committed
FROM caps JOIN s USING (machine_id)
ORDER BY over_committed DESC, machine_id ASC LIMIT 10
"""

PAIRS = """
SELECT e.job_id, e.task_index, u.machine_id,
       e.cpu_request + e.memory_request + e.disk_request AS requested,
       u.cpu_rate + u.memory_usage + u.disk_usage AS used
FROM task_events e JOIN task_usage u ON e.job_id = u.job_id AND e.task_index = u.task_index
WHERE e.event_type = 1
"""

TASK_REQUEST_USAGE_PAIRS = PAIRS

TOP_REQUESTED_SAMPLES = f"""
SELECT job_id, task_index, requested, used FROM ({PAIRS})
ORDER BY requested DESC NULLS LAST, used DESC NULLS LAST, job_id ASC NULLS LAST, task_index ASC NULLS LAST
LIMIT 10
"""

TOP_USED_SAMPLES = f"""
SELECT job_id, task_index, requested, used FROM ({PAIRS})
ORDER BY used DESC NULLS LAST, requested DESC NULLS LAST, job_id ASC NULLS LAST, task_index ASC NULLS LAST
LIMIT 10
"""

TASK_REQUEST_USAGE = """
WITH r AS (
  SELECT job_id, task_index, max(cpu_request + memory_request + disk_request) AS requested
  FROM task_events WHERE event_type = 1 GROUP BY job_id, task_index),
u AS (
  SELECT job_id, task_index, avg(cpu_rate + memory_usage + disk_usage) AS used
  FROM (SELECT DISTINCT * FROM task_usage) GROUP BY job_id, task_index)
SELECT * FROM r JOIN u USING (job_id, task_index) WHERE requested IS NOT NULL AND used IS NOT NULL
"""

TOP_TASKS_REQUESTED = f"""
SELECT job_id, task_index, requested, used FROM ({TASK_REQUEST_USAGE})
ORDER BY requested DESC, used DESC, job_id, task_index LIMIT 10
"""

TOP_TASKS_USED = f"""
SELECT job_id, task_index, requested, used FROM ({TASK_REQUEST_USAGE})
ORDER BY used DESC, requested DESC, job_id, task_index LIMIT 10
"""

TOP_K_REQUEST_USAGE_OVERLAP = f"""
WITH a AS ({TOP_TASKS_REQUESTED}), b AS ({TOP_TASKS_USED}),
i AS (SELECT job_id, task_index FROM a INTERSECT SELECT job_id, task_index FROM b),
un AS (SELECT job_id, task_index FROM a UNION SELECT job_id, task_index FROM b)
SELECT CAST(10 AS INTEGER) AS k, (SELECT count(*) FROM i) AS n_overlap,
       (SELECT count(*) FROM i)::DOUBLE / nullif((SELECT count(*) FROM un), 0) AS jaccard
"""

REQUEST_USAGE_CORRELATION = f"""
WITH t AS (
  SELECT r.*, c.scheduling_class FROM ({TASK_REQUEST_USAGE}) r
  JOIN ({TASK_LAST_CLASS_EVICTION}) c USING (job_id, task_index))
SELECT scheduling_class, false AS is_total, count(*) AS n,
       CASE WHEN count(*) >= 2 AND stddev_samp(requested) > 0 AND stddev_samp(used) > 0
            THEN corr(requested, used) END AS pearson
FROM t GROUP BY scheduling_class
UNION ALL
SELECT CAST(NULL AS INTEGER), true, count(*),
       CASE WHEN count(*) >= 2 AND stddev_samp(requested) > 0 AND stddev_samp(used) > 0
            THEN corr(requested, used) END
FROM t
"""

TASK_USAGE_EFFICIENCY = """
WITH r AS (
  SELECT job_id, task_index, max(cpu_request) AS cpu_request, max(memory_request) AS memory_request
  FROM task_events WHERE event_type = 1 GROUP BY job_id, task_index),
u AS (
  SELECT job_id, task_index, count(*) AS n_samples,
         sum(cpu_rate * (end_time - start_time)) / nullif(sum(end_time - start_time) FILTER (WHERE cpu_rate IS NOT NULL), 0) AS mean_cpu,
         sum(memory_usage * (end_time - start_time))
           / nullif(sum(end_time - start_time) FILTER (WHERE memory_usage IS NOT NULL), 0) AS mean_memory
  FROM (SELECT DISTINCT * FROM task_usage) GROUP BY job_id, task_index)
SELECT job_id, task_index, n_samples, cpu_request, mean_cpu, mean_cpu / nullif(cpu_request, 0) AS cpu_ratio,
       memory_request, mean_memory, mean_memory / nullif(memory_request, 0) AS memory_ratio
FROM u JOIN r USING (job_id, task_index)
"""

MACHINE_UTILIZATION = f"""
WITH u AS (
  SELECT machine_id, min(start_time) AS first_start, max(end_time) AS last_end,
         sum(cpu_rate * (end_time - start_time)) AS c, sum(memory_usage * (end_time - start_time)) AS m
  FROM (SELECT DISTINCT * FROM task_usage) GROUP BY machine_id),
cap AS ({MACHINE_CURRENT_CAPACITY}),
l AS (
  SELECT machine_id, first_start, last_end, c / nullif(last_end - first_start, 0) AS cpu_load,
         m / nullif(last_end - first_start, 0) AS memory_load FROM u)
SELECT l.*, cap.cpus, cap.memory, cpu_load / nullif(cap.cpus, 0) AS cpu_util,
       memory_load / nullif(cap.memory, 0) AS memory_util
FROM l LEFT JOIN cap USING (machine_id)
"""

VALIDATE_TASK_EVENTS = """
SELECT 'duplicate_row' AS rule,
       (SELECT count(*) FROM task_events) - (SELECT count(*) FROM (SELECT DISTINCT * FROM task_events)) AS n
UNION ALL SELECT 'unknown_event_type', count(*) FILTER (WHERE event_type NOT BETWEEN 0 AND 8) FROM task_events
UNION ALL SELECT 'schedule_without_machine', count(*) FILTER (WHERE event_type = 1 AND machine_id IS NULL) FROM task_events
UNION ALL SELECT 'null_request',
  count(*) FILTER (WHERE cpu_request IS NULL OR memory_request IS NULL OR disk_request IS NULL) FROM task_events
UNION ALL SELECT 'negative_request',
  count(*) FILTER (WHERE cpu_request < 0 OR memory_request < 0 OR disk_request < 0) FROM task_events
UNION ALL SELECT 'after_trace', count(*) FILTER (WHERE time = 9223372036854775807) FROM task_events
UNION ALL SELECT 'bad_class',
  count(*) FILTER (WHERE scheduling_class IS NULL OR scheduling_class NOT BETWEEN 0 AND 3) FROM task_events
UNION ALL SELECT 'bad_priority', count(*) FILTER (WHERE priority IS NULL OR priority NOT BETWEEN 0 AND 11) FROM task_events
"""

VALIDATE_TASK_USAGE = """
WITH s AS (SELECT DISTINCT job_id, task_index, machine_id FROM task_events WHERE event_type = 1)
SELECT 'duplicate_row' AS rule,
       (SELECT count(*) FROM task_usage) - (SELECT count(*) FROM (SELECT DISTINCT * FROM task_usage)) AS n
UNION ALL SELECT 'bad_window', count(*) FILTER (WHERE end_time <= start_time) FROM task_usage
UNION ALL SELECT 'long_window', count(*) FILTER (WHERE end_time - start_time > 300000000) FROM task_usage
UNION ALL SELECT 'null_usage', count(*) FILTER (WHERE cpu_rate IS NULL OR memory_usage IS NULL) FROM task_usage
UNION ALL SELECT 'max_below_mean',
  count(*) FILTER (WHERE max_cpu_rate < cpu_rate OR max_memory_usage < memory_usage) FROM task_usage
UNION ALL SELECT 'unscheduled', count(*) FROM task_usage u
  WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.job_id = u.job_id AND s.task_index = u.task_index
                    AND s.machine_id = u.machine_id)
"""

USER_OVERCOMMIT_EXPOSURE = f"""
WITH d AS (SELECT DISTINCT * FROM task_events WHERE event_type = 1 AND machine_id IS NOT NULL),
s AS (SELECT machine_id, sum(cpu_request) AS cpu_sum, sum(memory_request) AS memory_sum FROM d GROUP BY machine_id),
c AS ({MACHINE_CURRENT_CAPACITY}),
o AS (SELECT machine_id, coalesce(cpu_sum > cpus, false) OR coalesce(memory_sum > memory, false) AS over
      FROM s JOIN c USING (machine_id))
SELECT user_name, count(*) AS n_schedules, sum(cpu_request) AS cpu_requested,
       sum(CASE WHEN over THEN cpu_request ELSE 0.0 END) AS cpu_on_overcommitted,
       sum(CASE WHEN over THEN cpu_request ELSE 0.0 END) / nullif(sum(cpu_request), 0) AS exposure
FROM d JOIN o USING (machine_id) WHERE user_name IS NOT NULL GROUP BY user_name
"""

MACHINE_LOAD_HOURLY = f"""
WITH d AS (SELECT DISTINCT * FROM task_usage),
h AS (
  SELECT d.*, g.hour FROM d,
  LATERAL (SELECT unnest(range(d.start_time // 3600000000, (d.end_time - 1) // 3600000000 + 1)) AS hour) g
  WHERE d.end_time > d.start_time),
p AS (
  SELECT machine_id, hour, count(*) AS n_samples,
         sum(cpu_rate * (least(end_time, (hour + 1) * 3600000000) - greatest(start_time, hour * 3600000000)))
           / 3600000000.0 AS cpu_used,
         sum(memory_usage * (least(end_time, (hour + 1) * 3600000000) - greatest(start_time, hour * 3600000000)))
           / 3600000000.0 AS memory_used
  FROM h GROUP BY machine_id, hour),
c AS ({MACHINE_CURRENT_CAPACITY})
SELECT p.machine_id, p.hour, p.n_samples, p.cpu_used, p.memory_used,
       p.cpu_used / nullif(c.cpus, 0) AS cpu_load, p.memory_used / nullif(c.memory, 0) AS memory_load
FROM p LEFT JOIN c USING (machine_id)
"""
