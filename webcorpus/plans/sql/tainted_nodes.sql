-- uses: distinct_events
WITH taints AS (
    SELECT cluster_name, node, ts AS tainted_at, ip FROM distinct_events WHERE is_abuse
    QUALIFY row_number() OVER (PARTITION BY cluster_name, node ORDER BY ts, event_id) = 1
)
SELECT cluster_name, node, tainted_at, t.ip, count(*) FILTER (is_abuse) AS detections,
       count(*) FILTER (ts > tainted_at) AS pods_after
FROM taints t JOIN distinct_events USING (cluster_name, node)
WHERE kind = 'exit'
GROUP BY ALL
