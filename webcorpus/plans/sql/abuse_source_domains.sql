SELECT domain, count(DISTINCT event_id) AS detections, count(DISTINCT ip) AS ips, count(DISTINCT fetch_id) AS fetches,
       count(DISTINCT fetch_id) FILTER (status IN (403, 429)) AS refused,
       (SELECT count(DISTINCT fetch_id) FROM page_fetches every WHERE every.domain = f.domain) AS all_fetches
FROM page_fetches f JOIN monitor_events USING (ip)
WHERE kind = 'exit' AND exit_code = 2 AND fetched_at BETWEEN ts - INTERVAL 10 MINUTE AND ts AND domain IS NOT NULL
GROUP BY domain
