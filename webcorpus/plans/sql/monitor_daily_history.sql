-- uses: distinct_events
WITH dates AS (
    SELECT unnest(generate_series(max(ts)::date - 30, max(ts)::date, INTERVAL 1 DAY))::date AS event_date
    FROM monitor_events
),
taints AS (
    SELECT min(ts)::date AS event_date FROM distinct_events WHERE is_abuse AND node IS NOT NULL
    GROUP BY cluster_name, node
),
days AS (
    SELECT event_date, count(DISTINCT cluster_name) AS clusters, count(*) FILTER (kind = 'exit') AS pods,
           count(*) FILTER (kind = 'exit' AND exit_code = 0) AS succeeded, count(*) FILTER (is_abuse) AS ip_abuse,
           count(*) FILTER (kind = 'exit' AND exit_code = 137) AS oom_killed,
           (SELECT count(*) FROM taints WHERE taints.event_date = dates.event_date) AS nodes_tainted
    FROM dates LEFT JOIN distinct_events ON ts::date = event_date
    GROUP BY event_date
)
SELECT *, ip_abuse - lag(ip_abuse) OVER (ORDER BY event_date) AS abuse_change
FROM days
QUALIFY abuse_change IS NOT NULL
