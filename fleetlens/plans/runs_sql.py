"""Reference SQL (DuckDB dialect) for the analyses of task runs, used to test them."""

from fleetlens.plans.machines_sql import FLEET_CAPACITY_TIMELINE, MACHINE_CAPACITY_HISTORY, MACHINE_LIFETIMES, MAX_TIME
from fleetlens.plans.workload_sql import JOB_OUTCOMES

TASK_RUNS = """
WITH e AS (SELECT DISTINCT * FROM task_events),
u AS (SELECT DISTINCT * FROM task_usage),
s AS (
  SELECT job_id, task_index, time AS started_at, min(machine_id) AS machine_id, max(scheduling_class) AS scheduling_class,
         max(priority) AS priority, max(cpu_request) AS cpu_request, max(memory_request) AS memory_request
  FROM e WHERE event_type = 1 GROUP BY ALL),
r AS (
  SELECT *, row_number() OVER w AS run_no, lead(started_at) OVER w AS following
  FROM s WINDOW w AS (PARTITION BY job_id, task_index ORDER BY started_at)),
t AS (
  SELECT r.job_id, r.task_index, r.started_at, min((e.time, e.event_type)) AS x
  FROM r JOIN e ON e.job_id = r.job_id AND e.task_index = r.task_index AND e.event_type BETWEEN 2 AND 6
    AND e.time > r.started_at AND (r.following IS NULL OR e.time <= r.following)
  GROUP BY ALL),
m AS (
  SELECT r.job_id, r.task_index, r.started_at, count(*) AS n_samples,
         sum(u.cpu_rate * (u.end_time - u.start_time) / 1000000) AS cpu_seconds, max(u.max_memory_usage) AS max_memory
  FROM r JOIN u ON u.job_id = r.job_id AND u.task_index = r.task_index
    AND u.end_time > r.started_at AND (r.following IS NULL OR u.end_time <= r.following)
  GROUP BY ALL)
SELECT r.job_id, r.task_index, run_no, r.started_at, x[1] AS ended_at, x[2] AS ending, machine_id, scheduling_class, priority,
       cpu_request, memory_request, coalesce(n_samples, 0) AS n_samples, cpu_seconds, max_memory
FROM r LEFT JOIN t USING (job_id, task_index, started_at) LEFT JOIN m USING (job_id, task_index, started_at)
"""

CPU_TIME_BY_ENDING = f"""
WITH g AS (
  SELECT scheduling_class, priority, ending, count(*) AS n_runs, coalesce(sum(cpu_seconds), 0) AS cpu_seconds
  FROM ({TASK_RUNS}) GROUP BY ALL)
SELECT *, cpu_seconds / nullif(sum(cpu_seconds) OVER (PARTITION BY scheduling_class, priority), 0) AS share FROM g
"""

MACHINE_OVERCOMMITTED_TIME = f"""
WITH trace AS (SELECT max(time) AS stop FROM task_events WHERE time <> {MAX_TIME}),
r AS (
  SELECT machine_id, started_at, coalesce(cpu_request, 0)::DECIMAL(38, 20) AS cpu, coalesce(memory_request, 0)::DECIMAL(38, 20) AS memory,
         least(coalesce(ended_at, lead(started_at) OVER (PARTITION BY job_id, task_index ORDER BY started_at), trace.stop), trace.stop) AS stopped_at
  FROM ({TASK_RUNS}), trace),
h AS ({MACHINE_CAPACITY_HISTORY}),
listed AS (SELECT DISTINCT machine_id FROM r WHERE machine_id IN (SELECT machine_id FROM h)),
held AS (SELECT * FROM r WHERE machine_id IN (FROM listed) AND started_at < stopped_at),
moments AS (
  SELECT machine_id, started_at AS t FROM held UNION SELECT machine_id, stopped_at FROM held
  UNION SELECT machine_id, valid_from FROM h WHERE machine_id IN (FROM listed)),
pieces AS (SELECT machine_id, t, lead(t) OVER (PARTITION BY machine_id ORDER BY t) AS following FROM moments),
loads AS (
  SELECT p.machine_id, p.t, p.following, count(held.cpu) AS n, coalesce(sum(held.cpu), 0) AS cpu, coalesce(sum(held.memory), 0) AS memory
  FROM pieces p LEFT JOIN held ON held.machine_id = p.machine_id AND started_at <= t AND stopped_at > t
  WHERE p.following IS NOT NULL GROUP BY ALL),
caps AS (
  SELECT machine_id, CASE WHEN row_number() OVER (PARTITION BY machine_id ORDER BY valid_from) = 1 THEN -1 ELSE valid_from END AS since,
         valid_to, cpus, memory FROM h),
states AS (
  SELECT l.*, l.cpu > c.cpus::DECIMAL(38, 20) OR l.memory > c.memory::DECIMAL(38, 20) AS over
  FROM loads l JOIN caps c ON c.machine_id = l.machine_id AND since <= t AND (valid_to IS NULL OR valid_to > t)),
steps AS (SELECT *, over AND NOT coalesce(lag(over) OVER (PARTITION BY machine_id ORDER BY t), false) AS begins FROM states),
found AS (
  SELECT machine_id, coalesce(sum(following - t) FILTER (WHERE n > 0), 0)::BIGINT AS busy_time,
         coalesce(sum(following - t) FILTER (WHERE over), 0)::BIGINT AS over_time, count(*) FILTER (WHERE begins) AS n_episodes,
         max(cpu)::DOUBLE AS peak_cpu, max(memory)::DOUBLE AS peak_memory
  FROM steps GROUP BY machine_id)
SELECT machine_id, coalesce(busy_time, 0) AS busy_time, coalesce(over_time, 0) AS over_time, coalesce(n_episodes, 0) AS n_episodes,
       over_time / nullif(busy_time, 0) AS share, coalesce(peak_cpu, 0) AS peak_cpu, coalesce(peak_memory, 0) AS peak_memory
FROM listed LEFT JOIN found USING (machine_id)
"""

INTERFERENCE_SUSPECTS = """
WITH u AS (SELECT row_number() OVER () AS id, * FROM (SELECT DISTINCT * FROM task_usage)),
j AS (
  SELECT job_id, avg(cycles_per_instruction) AS mean, stddev_pop(cycles_per_instruction) AS deviation, min(cycles_per_instruction) AS least
  FROM u GROUP BY job_id),
s AS (
  SELECT u.*, cycles_per_instruction AS cpi, cycles_per_instruction / nullif(mean, 0) AS slowdown
  FROM u JOIN j USING (job_id) WHERE cycles_per_instruction > mean + 2 * deviation AND cycles_per_instruction > least),
n AS (
  SELECT s.id, o.job_id, o.task_index,
         sum(coalesce(o.cpu_rate, 0) * (least(s.end_time, o.end_time) - greatest(s.start_time, o.start_time)) / 1000000) AS cpu
  FROM s JOIN u o ON o.machine_id = s.machine_id AND o.job_id <> s.job_id
    AND least(s.end_time, o.end_time) > greatest(s.start_time, o.start_time)
  GROUP BY ALL),
w AS (SELECT * FROM n QUALIFY row_number() OVER (PARTITION BY id ORDER BY cpu DESC, job_id, task_index) = 1)
SELECT s.job_id, s.task_index, machine_id, start_time, end_time, cpi, slowdown,
       w.job_id AS suspect_job_id, w.task_index AS suspect_task_index, w.cpu AS suspect_cpu_seconds
FROM s LEFT JOIN w USING (id)
"""

REQUEST_RIGHT_SIZING = """
WITH names AS (SELECT job_id, min(logical_job_name) AS logical_job_name FROM job_events GROUP BY job_id HAVING min(logical_job_name) IS NOT NULL),
u AS (SELECT * FROM (SELECT DISTINCT * FROM task_usage) JOIN names USING (job_id)),
c AS (
  SELECT logical_job_name, max_cpu_rate AS v FROM u WHERE max_cpu_rate IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY logical_job_name ORDER BY v) = (count(*) OVER (PARTITION BY logical_job_name) * 95 + 99) // 100),
m AS (
  SELECT logical_job_name, max_memory_usage AS v FROM u WHERE max_memory_usage IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY logical_job_name ORDER BY v) = (count(*) OVER (PARTITION BY logical_job_name) * 95 + 99) // 100),
r AS (
  SELECT logical_job_name, avg(cpu_request) AS cpu, avg(memory_request) AS memory
  FROM (SELECT DISTINCT * FROM task_events WHERE event_type = 1) JOIN names USING (job_id) GROUP BY logical_job_name),
n AS (SELECT logical_job_name, count(DISTINCT job_id) AS n_jobs, count(*) AS n_samples FROM u GROUP BY logical_job_name)
SELECT logical_job_name, n_jobs, n_samples, r.cpu AS cpu_request, c.v AS cpu_need, c.v / nullif(r.cpu, 0) AS cpu_ratio,
       r.memory AS memory_request, m.v AS memory_need, m.v / nullif(r.memory, 0) AS memory_ratio
FROM n LEFT JOIN r USING (logical_job_name) LEFT JOIN c USING (logical_job_name) LEFT JOIN m USING (logical_job_name)
"""

MACHINE_FAILURE_PRECURSORS = f"""
WITH r AS (SELECT DISTINCT machine_id, time AS removed_at FROM machine_events WHERE event_type = 1 AND time NOT IN (0, {MAX_TIME})),
u AS (
  SELECT machine_id, end_time, coalesce(max_cpu_rate + max_memory_usage + disk_usage > 0.5, false) AS peak FROM (SELECT DISTINCT * FROM task_usage)),
e AS (SELECT machine_id, time FROM (SELECT DISTINCT * FROM task_events) WHERE event_type = 2),
life AS (SELECT machine_id, span / 3600000000 AS hours FROM ({MACHINE_LIFETIMES}) WHERE span > 0)
SELECT machine_id, removed_at,
       (SELECT count(*) FROM u WHERE u.machine_id = r.machine_id AND end_time > removed_at - 3600000000 AND end_time <= removed_at) AS n_samples,
       (SELECT count(*) FROM u WHERE u.machine_id = r.machine_id AND peak AND end_time > removed_at - 3600000000 AND end_time <= removed_at) AS n_peaks,
       (SELECT count(*) FROM e WHERE e.machine_id = r.machine_id AND time >= removed_at - 3600000000 AND time < removed_at) AS n_evictions,
       (SELECT count(*) FROM u WHERE u.machine_id = r.machine_id AND peak) / hours AS usual_peaks,
       (SELECT count(*) FROM e WHERE e.machine_id = r.machine_id) / hours AS usual_evictions
FROM r LEFT JOIN life USING (machine_id)
"""

DAILY_CLUSTER_REPORT = f"""
WITH e AS (SELECT DISTINCT *, floor(time / 86400000000)::BIGINT AS day FROM task_events WHERE time <> {MAX_TIME}),
u AS (SELECT DISTINCT *, floor(start_time / 86400000000)::BIGINT AS day FROM task_usage WHERE start_time <> {MAX_TIME}),
days AS (SELECT day FROM e UNION SELECT day FROM u),
states AS (
  SELECT days.day, job_id, task_index, arg_max(event_type, (time, event_type)) AS state
  FROM days JOIN e ON time < (days.day + 1) * 86400000000 AND event_type < 7 GROUP BY ALL),
c AS (
  SELECT day, count(*) FILTER (WHERE event_type = 1) AS n_schedules, count(*) FILTER (WHERE event_type = 2) AS n_evictions,
         count(*) FILTER (WHERE event_type = 3) AS n_fails, count(*) FILTER (WHERE event_type = 4) AS n_finishes,
         count(*) FILTER (WHERE event_type = 5) AS n_kills
  FROM e GROUP BY day)
SELECT day, coalesce(n_schedules, 0) AS n_schedules, coalesce(n_evictions, 0) AS n_evictions, coalesce(n_fails, 0) AS n_fails,
       coalesce(n_finishes, 0) AS n_finishes, coalesce(n_kills, 0) AS n_kills,
       (SELECT count(*) FROM states WHERE states.day = days.day AND state = 0) AS pending_tasks,
       (SELECT count(*) FROM states WHERE states.day = days.day AND state = 1) AS running_tasks,
       coalesce((SELECT sum(cpu_rate * (end_time - start_time)) / 3600000000 FROM u WHERE u.day = days.day), 0) AS cpu_hours_used,
       (SELECT sum(cpu_hours) FROM ({FLEET_CAPACITY_TIMELINE}) WHERE hour // 24 = days.day) AS cpu_hours_online
FROM days LEFT JOIN c USING (day)
"""

USER_SESSIONS = f"""
WITH j AS (
  SELECT job_id, min(time) FILTER (WHERE event_type = 0) AS t, bool_or(event_type IN (2, 5)) AS aborted FROM job_events GROUP BY job_id),
s AS (
  SELECT user_name, t, aborted FROM j JOIN ({JOB_OUTCOMES}) USING (job_id) WHERE user_name IS NOT NULL AND t NOT IN (0, {MAX_TIME})),
b AS (SELECT *, coalesce(t - lag(t) OVER (PARTITION BY user_name ORDER BY t) >= 1800000000, true) AS new FROM s),
n AS (SELECT *, sum(new::INT) OVER (PARTITION BY user_name ORDER BY t) AS session FROM b)
SELECT user_name, min(t) AS started_at, max(t) AS ended_at, count(*) AS n_jobs, count(*) FILTER (WHERE aborted) AS n_aborted
FROM n GROUP BY user_name, session
"""

JOB_STRAGGLERS = f"""
WITH r AS (
  SELECT *, ended_at - started_at AS run_time FROM ({TASK_RUNS}) WHERE ending = 4 AND started_at > 0 AND ended_at <> {MAX_TIME}),
t AS (
  SELECT job_id, run_time AS typical_time FROM r
  QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY run_time) = (count(*) OVER (PARTITION BY job_id) + 1) // 2),
s AS (SELECT *, run_time > 3 * typical_time AS slow FROM r JOIN t USING (job_id)),
o AS (SELECT job_id, max(ended_at) AS others FROM s WHERE NOT slow GROUP BY job_id)
SELECT job_id, task_index, started_at, machine_id, run_time, typical_time, run_time / typical_time AS slowdown,
       greatest(ended_at - others, 0) AS held_up
FROM s JOIN o USING (job_id) WHERE slow
"""

USER_CHARGEBACK = f"""
WITH runners AS (SELECT job_id, min(user_name) AS runner FROM task_events GROUP BY job_id),
b AS (
  SELECT coalesce(user_name, runner) AS user_name, u.job_id, floor(start_time / 86400000000)::BIGINT AS day,
         cpu_rate * (end_time - start_time) / 3600000000 AS cpu, memory_usage * (end_time - start_time) / 3600000000 AS memory
  FROM (SELECT DISTINCT * FROM task_usage) u LEFT JOIN ({JOB_OUTCOMES}) USING (job_id) LEFT JOIN runners USING (job_id)),
d AS (
  SELECT user_name, day, count(DISTINCT job_id) AS n_jobs, coalesce(sum(cpu), 0) AS cpu_hours, coalesce(sum(memory), 0) AS memory_hours
  FROM b GROUP BY GROUPING SETS ((user_name, day), (user_name)))
SELECT *, cpu_hours / nullif(sum(cpu_hours) OVER (PARTITION BY day), 0) AS cpu_share FROM d
"""
