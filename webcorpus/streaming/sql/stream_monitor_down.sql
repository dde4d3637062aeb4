WITH marks AS (
    SELECT cluster_name, ts FROM monitor_events WHERE kind = 'heartbeat'
    UNION
    SELECT cluster_name, min(ts) FROM monitor_events GROUP BY cluster_name
),
ends AS (
    SELECT cluster_name,
           if(max(ts) FILTER (kind = 'node_down') = max(ts), max(ts), (SELECT max(ts) FROM monitor_events)) AS last_ts
    FROM monitor_events
    GROUP BY cluster_name
)
SELECT cluster_name, ts AS silent_from, lead(ts) OVER timeline AS resumed_at,
       date_diff('microsecond', ts, coalesce(lead(ts) OVER timeline, last_ts)) / 1e6 AS silent_s
FROM marks JOIN ends USING (cluster_name)
WINDOW timeline AS (PARTITION BY cluster_name ORDER BY ts)
QUALIFY silent_s > 600
