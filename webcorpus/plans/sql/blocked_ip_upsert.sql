-- uses: distinct_events
SELECT ip, min(ts) AS first_seen, max(ts) AS last_seen, count(*) AS detections,
       last(cluster_name ORDER BY ts, event_id) AS last_cluster, last(node ORDER BY ts, event_id) AS last_node
FROM distinct_events
WHERE is_abuse AND ip IS NOT NULL
GROUP BY ip
