"""Reference SQL (DuckDB dialect) for the machine analyses, used to test them.

Each constant states in plain SQL what the analysis of the same name returns, over views named
after the trace tables. They favour obviousness over speed.
"""

MAX_TIME = "9223372036854775807"

TRACE_END_TIME = f"""
SELECT max(time) FILTER (WHERE time <> {MAX_TIME}) AS end_numeric,
       CAST(max(CAST(time AS VARCHAR)) AS BIGINT) AS end_text
FROM machine_events
"""

CPU_CAPACITY_DISTRIBUTION = """
WITH p AS (SELECT DISTINCT machine_id, cpus FROM machine_events)
SELECT cpus, count(*) AS n, count(*)::DOUBLE / (SELECT count(*) FROM p) AS share
FROM p GROUP BY cpus ORDER BY cpus DESC NULLS LAST
"""

MACHINE_CURRENT_CAPACITY = """
SELECT machine_id, time, cpus, memory FROM (
  SELECT *, row_number() OVER (PARTITION BY machine_id ORDER BY time DESC, cpus DESC, memory DESC) AS rn
  FROM machine_events
  WHERE event_type IN (0, 2) AND cpus IS NOT NULL AND memory IS NOT NULL)
WHERE rn = 1
"""

MACHINES_BY_CURRENT_CPU = f"""
WITH c AS ({MACHINE_CURRENT_CAPACITY})
SELECT cpus, count(*) AS n, count(*)::DOUBLE / (SELECT count(*) FROM c) AS share
FROM c GROUP BY cpus ORDER BY cpus DESC
"""

WHOLE_CAPACITY_ADDS = """
SELECT count(*) FILTER (WHERE event_type = 0 AND cpus IS NOT NULL AND memory IS NOT NULL
                        AND cpus = floor(cpus) AND memory = floor(memory)) AS n
FROM machine_events
"""

MACHINE_LIFETIMES = f"""
WITH e AS (SELECT max(time) FILTER (WHERE time <> {MAX_TIME}) AS t FROM machine_events),
m AS (
  SELECT machine_id,
         min(time) FILTER (WHERE event_type = 0) AS first_add,
         max(time) FILTER (WHERE event_type = 0) AS last_add,
         max(time) FILTER (WHERE event_type = 1) AS last_remove
  FROM machine_events GROUP BY machine_id),
x AS (
  SELECT *, coalesce(last_remove > last_add, false) AS removed_for_good FROM m
  WHERE first_add IS NOT NULL)
SELECT machine_id, first_add, last_add, last_remove,
       CASE WHEN removed_for_good THEN last_remove ELSE (SELECT t FROM e) END AS ends_at,
       removed_for_good,
       CASE WHEN removed_for_good THEN last_remove ELSE (SELECT t FROM e) END - first_add AS span
FROM x
"""

MACHINE_OUTAGES = """
WITH d AS (SELECT DISTINCT machine_id, time, event_type FROM machine_events WHERE event_type IN (0, 1)),
o AS (SELECT *, lag(event_type) OVER (PARTITION BY machine_id ORDER BY time, event_type) AS prev FROM d),
a AS (SELECT machine_id, time, event_type FROM o WHERE prev IS NULL OR prev <> event_type),
b AS (
  SELECT *, lag(event_type) OVER w AS prev, lead(time) OVER w AS nxt
  FROM a WINDOW w AS (PARTITION BY machine_id ORDER BY time, event_type))
SELECT machine_id, time AS removed_at, nxt AS returned_at, nxt - time AS duration
FROM b WHERE event_type = 1 AND prev = 0 AND nxt IS NOT NULL
"""

MACHINE_OUTAGES_ORDINAL = """
WITH r AS (
  SELECT machine_id, time,
         row_number() OVER (PARTITION BY machine_id ORDER BY time, cpus NULLS FIRST, memory NULLS FIRST) - 1 AS i
  FROM machine_events WHERE event_type = 1),
a AS (
  SELECT machine_id, time,
         row_number() OVER (PARTITION BY machine_id ORDER BY time, cpus NULLS FIRST, memory NULLS FIRST) - 1 AS i
  FROM machine_events WHERE event_type = 0)
SELECT r.machine_id, CAST(r.i AS INTEGER) AS pair_no, r.time AS removed_at, a.time AS returned_at,
       a.time - r.time AS duration
FROM r JOIN a ON r.machine_id = a.machine_id AND a.i = r.i + 1
"""

MACHINE_DOWNTIME_RATIO = f"""
WITH lt AS ({MACHINE_LIFETIMES}),
o AS ({MACHINE_OUTAGES}),
fa AS (
  SELECT machine_id, cpus FROM (
    SELECT machine_id, cpus,
           row_number() OVER (PARTITION BY machine_id ORDER BY time, cpus DESC NULLS LAST) AS rn
    FROM machine_events WHERE event_type = 0)
  WHERE rn = 1),
os AS (SELECT machine_id, count(*) AS n, sum(duration) AS d FROM o GROUP BY machine_id)
SELECT lt.machine_id, fa.cpus, CAST(coalesce(os.n, 0) AS BIGINT) AS n_outages,
       CAST(coalesce(os.d, 0) AS BIGINT) AS downtime, lt.span,
       coalesce(os.d, 0)::DOUBLE / nullif(lt.span, 0) AS ratio
FROM lt JOIN fa USING (machine_id) LEFT JOIN os USING (machine_id)
"""

MACHINE_POWER_LOSS = f"""
WITH d AS ({MACHINE_DOWNTIME_RATIO})
SELECT machine_id, cpus, cpus * downtime AS lost, cpus * span AS total,
       (cpus * downtime) / nullif(cpus * span, 0) AS loss_ratio
FROM d WHERE cpus IS NOT NULL
"""

FLEET_POWER_LOSS = f"""
WITH p AS ({MACHINE_POWER_LOSS})
SELECT sum(lost) AS lost, sum(total) AS total, sum(lost) / nullif(sum(total), 0) AS loss_ratio FROM p
"""

MAINTENANCE_BY_CPU = f"""
WITH d AS ({MACHINE_DOWNTIME_RATIO})
SELECT cpus, count(ratio) AS n, avg(ratio) AS rate FROM d GROUP BY cpus ORDER BY cpus DESC
"""

TEXT_ORDER_DOWNTIME = f"""
WITH et AS (SELECT CAST(max(CAST(time AS VARCHAR)) AS BIGINT) AS t FROM machine_events),
m AS (
  SELECT machine_id,
         min(time) FILTER (WHERE event_type = 0) AS fa,
         max(time) FILTER (WHERE event_type = 0) AS la,
         max(time) FILTER (WHERE event_type = 1) AS lr,
         min(time) AS first_seen
  FROM machine_events GROUP BY machine_id),
c AS (
  SELECT machine_id, cpus FROM (
    SELECT machine_id, cpus,
           row_number() OVER (PARTITION BY machine_id ORDER BY time, cpus NULLS FIRST) AS rn
    FROM machine_events WHERE event_type = 0)
  WHERE rn = 1),
dt AS (SELECT machine_id, sum(duration) AS d FROM ({MACHINE_OUTAGES_ORDINAL}) GROUP BY machine_id)
SELECT m.machine_id, c.cpus, m.first_seen, coalesce(dt.d, 0) AS downtime,
       CASE WHEN m.lr IS NOT NULL AND CAST(m.la AS VARCHAR) < CAST(m.lr AS VARCHAR) THEN m.lr
            ELSE (SELECT t FROM et) END - m.fa AS span
FROM m JOIN c USING (machine_id) LEFT JOIN dt USING (machine_id)
WHERE m.fa IS NOT NULL
"""

MEAN_POWER_LOSS = f"""
WITH v AS ({TEXT_ORDER_DOWNTIME})
SELECT avg(CASE WHEN cpus IS NULL OR cpus <> floor(cpus) THEN 0.0
                ELSE downtime::DOUBLE / nullif(span, 0) END) AS loss_ratio
FROM v
"""

MAINTENANCE_BY_CPU_HALVING = f"""
WITH v AS (SELECT *, downtime::DOUBLE / nullif(span, 0) AS value FROM ({TEXT_ORDER_DOWNTIME}))
SELECT cpus,
       CASE WHEN count(value) = 0 THEN NULL
            ELSE list_reduce(list(value ORDER BY first_seen, machine_id) FILTER (WHERE value IS NOT NULL),
                             lambda r, x: (r + x) / 2) END AS rate
FROM v GROUP BY cpus ORDER BY cpus DESC NULLS LAST
"""

MACHINE_CAPACITY_HISTORY = """
WITH r AS (
  SELECT machine_id, time, cpus, memory,
         row_number() OVER (PARTITION BY machine_id, time ORDER BY cpus DESC, memory DESC) AS rn
  FROM machine_events
  WHERE event_type IN (0, 2) AND cpus IS NOT NULL AND memory IS NOT NULL),
c AS (
  SELECT *, lag(cpus) OVER w AS pc, lag(memory) OVER w AS pm
  FROM r WHERE rn = 1 WINDOW w AS (PARTITION BY machine_id ORDER BY time)),
p AS (SELECT machine_id, time, cpus, memory FROM c WHERE pc IS NULL OR pc <> cpus OR pm <> memory)
SELECT machine_id, time AS valid_from, lead(time) OVER w AS valid_to, cpus, memory,
       lead(time) OVER w IS NULL AS is_current
FROM p WINDOW w AS (PARTITION BY machine_id ORDER BY time)
"""

MACHINE_EVENT_HISTORIES = """
SELECT machine_id, count(*) AS n_events,
       list({'time': time, 'event_type': event_type, 'cpus': cpus, 'memory': memory}
            ORDER BY time NULLS FIRST, event_type NULLS FIRST, cpus NULLS FIRST, memory NULLS FIRST) AS events
FROM machine_events GROUP BY machine_id
"""

FLEET_CAPACITY_TIMELINE = f"""
WITH e AS (SELECT max(time) FILTER (WHERE time <> {MAX_TIME}) AS t FROM machine_events),
lt AS ({MACHINE_LIFETIMES}),
o AS ({MACHINE_OUTAGES}),
hist AS ({MACHINE_CAPACITY_HISTORY}),
starts AS (SELECT machine_id, first_add AS s FROM lt UNION ALL SELECT machine_id, returned_at FROM o),
ends AS (SELECT machine_id, removed_at AS e FROM o UNION ALL SELECT machine_id, ends_at FROM lt),
seg AS (
  SELECT s.machine_id, s.s, min(x.e) AS e FROM starts s JOIN ends x ON s.machine_id = x.machine_id AND x.e >= s.s
  GROUP BY s.machine_id, s.s),
fp AS (SELECT machine_id, min(valid_from) AS f FROM hist GROUP BY machine_id),
fa AS (
  SELECT machine_id, cpus, memory FROM (
    SELECT machine_id, cpus, memory,
           row_number() OVER (PARTITION BY machine_id ORDER BY time, cpus DESC NULLS LAST, memory DESC NULLS LAST) AS rn
    FROM machine_events WHERE event_type = 0)
  WHERE rn = 1),
caps AS (
  SELECT machine_id, valid_from AS cs, coalesce(valid_to, {MAX_TIME}) AS ce, cpus, memory FROM hist
  UNION ALL
  SELECT fa.machine_id, -1, coalesce(fp.f, {MAX_TIME}), coalesce(fa.cpus, 0), coalesce(fa.memory, 0)
  FROM fa LEFT JOIN fp USING (machine_id)),
hours AS (SELECT range AS hour FROM range(0, (SELECT t FROM e) // 3600000000 + 1)),
pieces AS (
  SELECT seg.machine_id, greatest(seg.s, caps.cs) AS ps, least(seg.e, caps.ce) AS pe, caps.cpus, caps.memory
  FROM seg JOIN caps ON seg.machine_id = caps.machine_id
  WHERE greatest(seg.s, caps.cs) < least(seg.e, caps.ce)),
ph AS (
  SELECT h.hour, p.machine_id,
         least(p.pe, (h.hour + 1) * 3600000000) - greatest(p.ps, h.hour * 3600000000) AS us, p.cpus, p.memory
  FROM pieces p JOIN hours h ON p.ps < (h.hour + 1) * 3600000000 AND p.pe > h.hour * 3600000000)
SELECT hours.hour::BIGINT AS hour, count(DISTINCT ph.machine_id) AS machines_online,
       coalesce(sum(ph.us * ph.cpus), 0) / 3600000000 AS cpu_hours,
       coalesce(sum(ph.us * ph.memory), 0) / 3600000000 AS memory_hours
FROM hours LEFT JOIN ph USING (hour) GROUP BY hours.hour
"""

VALIDATE_MACHINE_EVENTS = """
WITH d AS (SELECT DISTINCT * FROM machine_events),
s AS (
  SELECT machine_id, event_type,
         lag(event_type) OVER (PARTITION BY machine_id ORDER BY time, event_type) AS prev
  FROM d WHERE event_type IN (0, 1))
SELECT 'duplicate_row' AS rule, (SELECT count(*) FROM machine_events) - (SELECT count(*) FROM d) AS n
UNION ALL SELECT 'unknown_event_type', count(*) FILTER (WHERE event_type NOT IN (0, 1, 2)) FROM machine_events
UNION ALL SELECT 'add_without_capacity',
  count(*) FILTER (WHERE event_type = 0 AND (cpus IS NULL OR memory IS NULL)) FROM machine_events
UNION ALL SELECT 'capacity_out_of_range',
  count(*) FILTER (WHERE (cpus IS NOT NULL AND NOT (cpus > 0 AND cpus <= 1))
                      OR (memory IS NOT NULL AND NOT (memory > 0 AND memory <= 1))) FROM machine_events
UNION ALL SELECT 'repeated_add', count(DISTINCT machine_id) FILTER (WHERE event_type = 0 AND prev = 0) FROM s
UNION ALL SELECT 'never_added', count(*) FROM (
  SELECT machine_id FROM machine_events GROUP BY machine_id HAVING count(*) FILTER (WHERE event_type = 0) = 0)
"""

MAINTENANCE_BY_PLATFORM = f"""
WITH p AS (
  SELECT machine_id, platform_id FROM (
    SELECT machine_id, platform_id,
           row_number() OVER (PARTITION BY machine_id ORDER BY time DESC, platform_id DESC) AS rn
    FROM machine_events WHERE platform_id IS NOT NULL)
  WHERE rn = 1),
d AS ({MACHINE_DOWNTIME_RATIO})
SELECT p.platform_id, count(*) AS n_machines, CAST(sum(d.n_outages) AS BIGINT) AS n_outages, count(d.ratio) AS n,
       avg(d.ratio) AS rate
FROM d LEFT JOIN p USING (machine_id) GROUP BY p.platform_id
"""
