SELECT DISTINCT fetch_id, url, ip, fetched_at
FROM page_fetches f
WHERE NOT EXISTS (
    SELECT 1 FROM monitor_events e WHERE e.kind = 'exit' AND e.exit_code = 2 AND e.ip = f.ip AND e.ts <= f.fetched_at)
