-- A heartbeat, or a cluster's first sign of life, is overdue if no heartbeat follows within ten minutes.
WITH events AS (SELECT cluster_name, kind, least(ts, received_at) AS ts FROM monitor_events),
signs AS (
    SELECT DISTINCT cluster_name, ts, ts + INTERVAL 10 MINUTE AS due FROM events e
    WHERE kind = 'heartbeat' OR ts = (SELECT min(ts) FROM events WHERE cluster_name = e.cluster_name)
),
answered AS (
    SELECT *, (
        SELECT min(ts) FROM events WHERE cluster_name = s.cluster_name AND kind = 'heartbeat' AND ts > s.ts
    ) AS resumed_at
    FROM signs s
),
shut_down AS (
    SELECT cluster_name FROM events GROUP BY cluster_name
    HAVING max(ts) FILTER (kind = 'node_down') + INTERVAL 10 MINUTE >= max(ts)
)
SELECT cluster_name, ts AS silent_from, resumed_at, if(resumed_at IS NULL, 'firing', 'resolved') AS state
FROM answered
WHERE coalesce(resumed_at > due, due < (SELECT max(ts) FROM events) AND cluster_name NOT IN (FROM shut_down))
