"""Reference SQL (DuckDB dialect) for the telemetry jobs.

Each constant states what one job returns, over views named after the input
tables. Tests run them next to the Spark jobs and compare the rows.
"""

SERVICE_NODES = """
SELECT DISTINCT name FROM (
    SELECT service AS name FROM task_events
    UNION ALL SELECT unnest(dependencies) FROM task_events
    UNION ALL SELECT service FROM service_deps
    UNION ALL SELECT unnest(depends_on) FROM service_deps
) WHERE name IS NOT NULL
"""

DEPENDS_ON = """
SELECT DISTINCT src, dst FROM (
    SELECT service AS src, unnest(depends_on) AS dst FROM service_deps
) WHERE src IS NOT NULL AND dst IS NOT NULL
"""

LATEST_TASK_STATE = """
SELECT task_id, service, event, ts, coalesce(reason, '') AS reason,
       coalesce(exit_code, 0) AS exit_code
FROM task_events
QUALIFY row_number() OVER (PARTITION BY task_id ORDER BY seq DESC) = 1
"""

SERVICE_BLAST_RADIUS = f"""
WITH RECURSIVE dep AS ({DEPENDS_ON}),
walk(root, service, hops) AS (
    SELECT dst, src, 1 FROM dep
    UNION
    SELECT w.root, d.src, w.hops + 1 FROM walk w JOIN dep d ON d.dst = w.service WHERE w.hops < 3
)
SELECT root, service, CAST(min(hops) AS INTEGER) AS hops FROM walk GROUP BY root, service
"""

SERVICE_HEALTH_METRICS = f"""
WITH svc AS ({SERVICE_NODES}),
state AS ({LATEST_TASK_STATE}),
errs AS (
    SELECT e.service AS name, count(DISTINCT e.seq) AS error_count
    FROM error_logs e JOIN svc ON svc.name = e.service GROUP BY e.service
),
has_task AS (SELECT DISTINCT service, task_id FROM task_events),
tasks AS (
    SELECT h.service AS name, count(*) AS tasks,
           sum(CASE WHEN s.event = 'STOPPED' THEN 1 ELSE 0 END) AS stopped,
           sum(CASE WHEN s.event = 'RUNNING' THEN 1 ELSE 0 END) AS running
    FROM has_task h JOIN state s ON s.task_id = h.task_id GROUP BY h.service
)
SELECT svc.name AS service,
       CAST(coalesce(errs.error_count, 0) AS BIGINT) AS error_count,
       CAST(coalesce(tasks.stopped, 0) AS BIGINT) AS restart_count,
       CASE WHEN tasks.tasks > 0 THEN tasks.running / tasks.tasks ELSE 0.0 END AS avg_uptime
FROM svc LEFT JOIN errs ON errs.name = svc.name LEFT JOIN tasks ON tasks.name = svc.name
"""

TELEMETRY_HEALTH_SUMMARY = f"""
SELECT count(*) AS services,
       CAST(coalesce(sum(error_count), 0) AS BIGINT) AS total_errors,
       CAST(coalesce(sum(restart_count), 0) AS BIGINT) AS total_restarts,
       avg(avg_uptime) AS avg_uptime
FROM ({SERVICE_HEALTH_METRICS})
"""

MOST_CRITICAL_SERVICE = f"""
SELECT dst AS service, count(*) AS dependents FROM ({DEPENDS_ON})
GROUP BY dst ORDER BY dependents DESC, service LIMIT 1
"""

MOST_DEPENDENCIES_SERVICE = f"""
SELECT src AS service, count(*) AS dependencies FROM ({DEPENDS_ON})
GROUP BY src ORDER BY dependencies DESC, service LIMIT 1
"""

TOP_ERROR_SERVICES = f"""
SELECT CAST(row_number() OVER (ORDER BY error_count DESC, service) AS INTEGER) AS rank,
       service, error_count AS errors
FROM ({SERVICE_HEALTH_METRICS})
ORDER BY error_count DESC, service LIMIT 5
"""

ERROR_TRACE_CHAIN = """
WITH errs AS (
    SELECT DISTINCT seq, service, trace_id FROM error_logs WHERE trace_id IS NOT NULL
),
linked AS (
    SELECT trace_id, seq AS from_seq, service AS from_service,
           lead(seq) OVER (PARTITION BY trace_id ORDER BY seq) AS to_seq,
           lead(service) OVER (PARTITION BY trace_id ORDER BY seq) AS to_service
    FROM errs
)
SELECT * FROM linked WHERE to_seq IS NOT NULL
"""

TRACE_ERROR_CASCADE = """
WITH errs AS (
    SELECT DISTINCT seq, service, trace_id FROM error_logs WHERE trace_id IS NOT NULL
)
SELECT trace_id, count(*) AS errors, count(*) - 1 AS cascade_edges,
       list(service ORDER BY seq) AS services
FROM errs GROUP BY trace_id
"""

UNLINKED_ERRORS = f"""
SELECT DISTINCT seq, service, trace_id FROM error_logs
WHERE service NOT IN (SELECT name FROM ({SERVICE_NODES}))
"""

SERVICE_TASKS = f"""
WITH state AS ({LATEST_TASK_STATE}),
has_task AS (SELECT DISTINCT service, task_id FROM task_events)
SELECT svc.name AS service, h.task_id, s.event
FROM ({SERVICE_NODES}) svc
LEFT JOIN (has_task h JOIN state s ON s.task_id = h.task_id) ON h.service = svc.name
"""

DIRECT_DEPENDENTS = f"""
SELECT dst AS service, list_sort(list(src)) AS dependents FROM ({DEPENDS_ON}) GROUP BY dst
"""

SERVICE_IMPACT_REPORT = f"""
WITH m AS ({SERVICE_HEALTH_METRICS}),
r AS ({SERVICE_BLAST_RADIUS}),
imp AS (
    SELECT r.root AS service, count(*) AS impacted, sum(m.error_count) AS impacted_errors
    FROM r JOIN m ON m.service = r.service GROUP BY r.root
)
SELECT m.service, CAST(coalesce(imp.impacted, 0) AS BIGINT) AS impacted,
       CAST(coalesce(imp.impacted_errors, 0) AS BIGINT) AS impacted_errors,
       m.error_count AS own_errors
FROM m LEFT JOIN imp ON imp.service = m.service
"""

DEPENDENCY_UNDIRECTED_PAIRS = f"""
WITH d AS ({DEPENDS_ON})
SELECT src AS a, dst AS b, 'forward' AS orientation FROM d
UNION ALL
SELECT dst, src, 'backward' FROM d WHERE src <> dst
"""

TELEMETRY_GRAPH_EDGES = f"""
WITH svc AS ({SERVICE_NODES}),
errs AS (SELECT DISTINCT seq, service, trace_id FROM error_logs)
SELECT DISTINCT 'Service' AS src_label, service AS src, 'RUNS_ON' AS type, 'Cluster' AS dst_label,
       coalesce(cluster, 'prod-cluster') AS dst FROM task_events
UNION SELECT 'Service', service, 'HAS_TASK', 'Task', task_id FROM task_events
UNION SELECT * FROM (SELECT 'Service', service, 'COMMUNICATES_WITH', 'Service', unnest(dependencies) AS d
                     FROM task_events) WHERE d IS NOT NULL
UNION SELECT 'Service', src, 'DEPENDS_ON', 'Service', dst FROM ({DEPENDS_ON})
UNION SELECT 'Service', service, 'PRODUCED_ERROR', 'Error', CAST(seq AS VARCHAR)
      FROM errs WHERE service IN (SELECT name FROM svc)
UNION SELECT 'Error', CAST(from_seq AS VARCHAR), 'CAUSED', 'Error', CAST(to_seq AS VARCHAR)
      FROM ({ERROR_TRACE_CHAIN})
"""

EVENT_TIME_CHAIN = """
WITH errs AS (
    SELECT DISTINCT seq, ts, service, trace_id FROM error_logs WHERE trace_id IS NOT NULL
),
linked AS (
    SELECT trace_id, seq AS from_seq, service AS from_service, ts,
           lead(seq) OVER w AS to_seq, lead(service) OVER w AS to_service, lead(ts) OVER w AS to_ts
    FROM errs WINDOW w AS (PARTITION BY trace_id ORDER BY ts, seq)
)
SELECT trace_id, from_seq, from_service, to_seq, to_service FROM linked
WHERE to_seq IS NOT NULL AND to_ts - ts <= INTERVAL 30 MINUTE
"""

UNDECLARED_DEPENDENCIES = f"""
WITH observed AS (
    SELECT service, task_id, unnest(dependencies) AS callee FROM task_events
)
SELECT service, callee, count(DISTINCT task_id) AS reporting_tasks
FROM observed o
WHERE service IS NOT NULL AND callee IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM ({DEPENDS_ON}) d WHERE d.src = o.service AND d.dst = o.callee)
GROUP BY service, callee
"""

COMMUNICATES_WITH = """
SELECT DISTINCT src, dst FROM (
    SELECT service AS src, unnest(dependencies) AS dst FROM task_events
) WHERE src IS NOT NULL AND dst IS NOT NULL
"""

OBSERVED_BLAST_RADIUS = f"""
WITH RECURSIVE calls AS ({COMMUNICATES_WITH}),
walk(root, service, hops) AS (
    SELECT dst, src, 1 FROM calls WHERE dst IN (SELECT service FROM ({TOP_ERROR_SERVICES}))
    UNION
    SELECT w.root, c.src, w.hops + 1 FROM walk w JOIN calls c ON c.dst = w.service WHERE w.hops < 3
)
SELECT root, service, CAST(min(hops) AS INTEGER) AS hops FROM walk GROUP BY root, service
"""

STALE_DEPENDENCIES = f"""
SELECT src AS service, dst AS depends_on FROM ({DEPENDS_ON})
EXCEPT
SELECT src, dst FROM ({COMMUNICATES_WITH})
"""

ERROR_PROPAGATION = f"""
SELECT from_service, to_service, count(*) AS links, count(DISTINCT trace_id) AS traces, any_value(hops) AS hops
FROM ({ERROR_TRACE_CHAIN}) c
LEFT JOIN ({SERVICE_BLAST_RADIUS}) r ON r.root = c.from_service AND r.service = c.to_service
GROUP BY from_service, to_service
"""

SERVICE_HEALTH_TREND = f"""
WITH days AS (SELECT DISTINCT CAST(ts AS DATE) AS day FROM (SELECT ts FROM task_events UNION ALL SELECT ts FROM error_logs)),
svc AS ({SERVICE_NODES}),
errs AS (
    SELECT d.day, e.service, count(DISTINCT e.seq) AS n
    FROM days d JOIN error_logs e ON CAST(e.ts AS DATE) <= d.day GROUP BY ALL
),
state AS (
    SELECT d.day, t.task_id, arg_max(t.event, t.seq) AS event
    FROM days d JOIN task_events t ON CAST(t.ts AS DATE) <= d.day GROUP BY ALL
),
member AS (SELECT service, task_id, min(CAST(ts AS DATE)) AS since FROM task_events GROUP BY ALL),
tasks AS (
    SELECT s.day, m.service, count(*) AS n, count(*) FILTER (s.event = 'STOPPED') AS stopped,
           count(*) FILTER (s.event = 'RUNNING') AS running
    FROM state s JOIN member m ON m.task_id = s.task_id AND m.since <= s.day GROUP BY ALL
)
SELECT svc.name AS service, d.day, CAST(coalesce(e.n, 0) AS BIGINT) AS error_count,
       CAST(coalesce(t.stopped, 0) AS BIGINT) AS restart_count, coalesce(t.running / t.n, 0.0) AS avg_uptime
FROM svc CROSS JOIN days d
LEFT JOIN errs e ON e.service = svc.name AND e.day = d.day
LEFT JOIN tasks t ON t.service = svc.name AND t.day = d.day
"""

OOM_ERROR_CASCADES = f"""
WITH stops AS (
    SELECT DISTINCT seq, service, ts FROM task_events WHERE event = 'STOPPED' AND exit_code = 137
),
failing AS (
    SELECT root AS service, service AS hit FROM ({SERVICE_BLAST_RADIUS}) UNION SELECT service, service FROM stops
),
first_errors AS (
    SELECT s.seq, e.service, count(*) AS n, min((e.ts, e.seq)) AS first
    FROM stops s JOIN failing f ON f.service = s.service
    JOIN (SELECT DISTINCT seq, service, ts FROM error_logs) e
      ON e.service = f.hit AND e.ts BETWEEN s.ts AND s.ts + INTERVAL 30 MINUTE
    GROUP BY s.seq, e.service
)
SELECT s.seq, s.service, s.ts, CAST(coalesce(sum(f.n), 0) AS BIGINT) AS errors,
       coalesce(list(f.service ORDER BY f.first) FILTER (f.service IS NOT NULL), []) AS services
FROM stops s LEFT JOIN first_errors f ON f.seq = s.seq GROUP BY s.seq, s.service, s.ts
"""
