"""Reference SQL (DuckDB dialect) for the eviction analyses, used to test them."""

from fleetlens.plans.machines_sql import MACHINE_CURRENT_CAPACITY
from fleetlens.plans.workload_sql import TASK_LAST_CLASS_EVICTION

TASK_FLAGS = """
SELECT job_id, task_index, max(CASE WHEN event_type = 2 THEN 1 ELSE 0 END) AS fl
FROM task_events GROUP BY job_id, task_index
"""

TASK_EVICTION_BY_CLASS = f"""
WITH t AS ({TASK_LAST_CLASS_EVICTION})
SELECT scheduling_class, count(*) AS n, count(*) FILTER (WHERE evicted) AS n_hit,
       (count(*) FILTER (WHERE evicted))::DOUBLE / count(*) AS rate
FROM t GROUP BY scheduling_class
"""

JOB_EVICTION_BY_CLASS_HALVING = """
WITH j AS (
  SELECT job_id, scheduling_class FROM (
    SELECT *, row_number() OVER (PARTITION BY job_id
                                 ORDER BY time DESC, event_type DESC, scheduling_class DESC NULLS LAST) AS rn
    FROM task_events)
  WHERE rn = 1),
f AS (
  SELECT job_id, max(CASE WHEN event_type = 2 THEN 1.0 ELSE 0.0 END) AS flag, min(time) AS first_seen
  FROM task_events GROUP BY job_id)
SELECT scheduling_class,
       list_reduce(list(flag ORDER BY first_seen, job_id), lambda r, x: (r + x) / 2) AS rate
FROM j JOIN f USING (job_id) GROUP BY scheduling_class ORDER BY scheduling_class ASC NULLS FIRST
"""

EVICTION_BY_CLASS_PRIORITY_EVENT_WEIGHTED = f"""
WITH f AS ({TASK_FLAGS})
SELECT scheduling_class, priority, count(*) AS n, CAST(sum(fl) AS BIGINT) AS n_hit, sum(fl)::DOUBLE / count(*) AS rate
FROM task_events JOIN f USING (job_id, task_index)
GROUP BY scheduling_class, priority
ORDER BY rate DESC, scheduling_class ASC NULLS FIRST, priority ASC NULLS FIRST
"""

EVICTION_BY_CLASS_PRIORITY = """
WITH c AS (
  SELECT job_id, task_index, scheduling_class, priority, bool_or(event_type = 2) AS hit
  FROM task_events GROUP BY job_id, task_index, scheduling_class, priority)
SELECT scheduling_class, priority, count(*) AS n, count(*) FILTER (WHERE hit) AS n_hit,
       (count(*) FILTER (WHERE hit))::DOUBLE / count(*) AS rate
FROM c GROUP BY scheduling_class, priority
ORDER BY rate DESC, scheduling_class ASC NULLS FIRST, priority ASC NULLS FIRST
"""

EVICTION_BY_CAPACITY_EVENT_WEIGHTED = f"""
WITH f AS ({TASK_FLAGS}),
caps AS (
  SELECT machine_id, cpus, memory FROM machine_events
  WHERE event_type = 0 AND cpus IS NOT NULL AND memory IS NOT NULL AND cpus = floor(cpus) AND memory = floor(memory))
SELECT caps.cpus, caps.memory, count(*) AS n, CAST(sum(f.fl) AS BIGINT) AS n_hit, sum(f.fl)::DOUBLE / count(*) AS rate
FROM task_events t JOIN f USING (job_id, task_index) JOIN caps ON t.machine_id = caps.machine_id
GROUP BY caps.cpus, caps.memory
"""

EVICTION_BY_CAPACITY = f"""
WITH tr AS (
  SELECT job_id, task_index, machine_id, bool_or(event_type = 2) AS hit
  FROM task_events WHERE machine_id IS NOT NULL GROUP BY job_id, task_index, machine_id),
c AS ({MACHINE_CURRENT_CAPACITY})
SELECT c.cpus, c.memory, count(*) AS n, count(*) FILTER (WHERE hit) AS n_hit,
       (count(*) FILTER (WHERE hit))::DOUBLE / count(*) AS rate
FROM tr JOIN c USING (machine_id) GROUP BY c.cpus, c.memory
"""

PEAK = "coalesce(max_cpu_rate + max_memory_usage + disk_usage > 0.5, false)"

MACHINE_PEAK_COUNTS = f"""
WITH u AS (
  SELECT machine_id, count(*) AS n_samples, count(*) FILTER (WHERE {PEAK}) AS n_peaks
  FROM task_usage GROUP BY machine_id),
e AS (
  SELECT machine_id, count(*) FILTER (WHERE event_type = 1) AS s, count(*) FILTER (WHERE event_type = 2) AS ev
  FROM task_events GROUP BY machine_id)
SELECT u.machine_id, u.n_samples, u.n_peaks, coalesce(e.s, 0) AS n_schedules, coalesce(e.ev, 0) AS n_evictions
FROM u LEFT JOIN e USING (machine_id)
"""

PEAKS_AND_EVICTIONS = f"""
WITH u AS (SELECT machine_id, count(*) FILTER (WHERE {PEAK}) AS n_peaks FROM (SELECT DISTINCT * FROM task_usage)
           GROUP BY machine_id),
e AS (SELECT machine_id, count(*) AS ev FROM (SELECT DISTINCT * FROM task_events WHERE event_type = 2)
      GROUP BY machine_id)
SELECT u.machine_id, u.n_peaks, coalesce(e.ev, 0) AS evictions FROM u LEFT JOIN e USING (machine_id)
"""

EVICTIONS_BY_PEAK_COUNT = f"""
WITH p AS ({PEAKS_AND_EVICTIONS})
SELECT n_peaks, count(*) AS n, avg(evictions) AS mean_evictions FROM p GROUP BY n_peaks ORDER BY n_peaks
"""

PEAK_EVICTION_CORRELATION = f"""
WITH p AS ({PEAKS_AND_EVICTIONS})
SELECT count(*) AS n,
       CASE WHEN count(*) >= 2 AND stddev_samp(n_peaks) > 0 AND stddev_samp(evictions) > 0
            THEN corr(n_peaks, evictions) END AS corr
FROM p
"""

SCHEDULES_BY_PEAK_COUNT_HALVING = f"""
WITH u AS (SELECT machine_id, count(*) FILTER (WHERE {PEAK}) AS n_peaks FROM task_usage GROUP BY machine_id),
s AS (SELECT machine_id, count(*)::DOUBLE AS events FROM task_events WHERE event_type = 1 GROUP BY machine_id)
SELECT n_peaks, list_reduce(list(events ORDER BY machine_id), lambda r, x: (r + x) / 2) AS events
FROM u JOIN s USING (machine_id) GROUP BY n_peaks ORDER BY n_peaks DESC
"""

MACHINE_EVICTION_HOTSPOTS = f"""
WITH e AS (
  SELECT machine_id, count(*) FILTER (WHERE event_type = 1) AS n_placements,
         count(*) FILTER (WHERE event_type = 2) AS n_evictions
  FROM task_events WHERE machine_id IS NOT NULL GROUP BY machine_id HAVING count(*) FILTER (WHERE event_type = 1) > 0),
c AS ({MACHINE_CURRENT_CAPACITY}),
p AS (SELECT machine_id, count(*) FILTER (WHERE {PEAK}) AS n_peaks FROM task_usage GROUP BY machine_id)
SELECT e.machine_id, n_placements, n_evictions, n_evictions::DOUBLE / n_placements AS eviction_rate,
       c.cpus, c.memory, coalesce(p.n_peaks, 0) AS n_peaks
FROM e LEFT JOIN c USING (machine_id) LEFT JOIN p USING (machine_id)
ORDER BY eviction_rate DESC, n_evictions DESC, e.machine_id ASC
"""

PREEMPTION_EVICTIONS = """
WITH d AS (
  SELECT DISTINCT * FROM task_events WHERE event_type IN (1, 2)),
e AS (SELECT *, row_number() OVER () AS id FROM d WHERE event_type = 2),
c AS (
  SELECT e.id,
         s.job_id AS pj, s.task_index AS pi, s.priority AS pp, e.time - s.time AS gap,
         row_number() OVER (PARTITION BY e.id
                            ORDER BY s.time DESC, s.priority DESC, s.job_id DESC, s.task_index DESC) AS rn
  FROM e JOIN d s ON s.machine_id = e.machine_id AND s.event_type = 1 AND s.priority > e.priority
                 AND s.time <= e.time AND s.time >= e.time - 60000000)
SELECT e.job_id, e.task_index, e.machine_id, e.time, e.priority,
       c.pj AS preemptor_job_id, c.pi AS preemptor_task_index, c.pp AS preemptor_priority, c.gap
FROM e LEFT JOIN (SELECT * FROM c WHERE rn = 1) c ON c.id = e.id
"""

PEAKS_BEFORE_EVICTIONS = f"""
WITH e AS (SELECT DISTINCT job_id, task_index, machine_id, time FROM task_events WHERE event_type = 2 AND machine_id IS NOT NULL),
p AS (SELECT DISTINCT * FROM task_usage WHERE {PEAK})
SELECT e.job_id, e.task_index, e.machine_id, e.time,
       (SELECT count(*) FROM p WHERE p.machine_id = e.machine_id AND p.end_time <= e.time
                                   AND p.end_time >= e.time - 300000000) AS n_peaks
FROM e
"""

EVICTION_RATE_BY_DAY = """
WITH c AS (
  SELECT time // 86400000000 AS day, job_id, task_index, scheduling_class, priority, bool_or(event_type = 2) AS hit
  FROM task_events WHERE time NOT IN (0, 9223372036854775807)
  GROUP BY time // 86400000000, job_id, task_index, scheduling_class, priority)
SELECT day, scheduling_class, priority, count(*) AS n, count(*) FILTER (WHERE hit) AS n_hit,
       (count(*) FILTER (WHERE hit))::DOUBLE / count(*) AS rate
FROM c GROUP BY day, scheduling_class, priority
"""
