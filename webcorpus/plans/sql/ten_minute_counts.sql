-- Heartbeats and detections in every ten-minute period from a cluster's first event to its last.
-- uses: distinct_events
WITH placed AS (SELECT *, time_bucket(INTERVAL 10 MINUTE, ts) AS period_start FROM distinct_events),
grid AS (
    SELECT cluster_name,
           unnest(generate_series(min(period_start), max(period_start), INTERVAL 10 MINUTE)) AS period_start
    FROM placed GROUP BY cluster_name
)
SELECT cluster_name, period_start, count(*) FILTER (kind = 'heartbeat') AS heartbeats,
       count(*) FILTER (is_abuse) AS detections, count(DISTINCT node) FILTER (is_abuse) AS nodes
FROM grid LEFT JOIN placed USING (cluster_name, period_start)
GROUP BY ALL
