WITH ranked AS (
    SELECT duration_ms,
           row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) = 1 AS by_url,
           row_number() OVER (PARTITION BY domain, html ORDER BY fetched_at DESC, fetch_id DESC) = 1 AS by_content
    FROM page_fetches
)
SELECT 'url' AS dedup_columns, count(*) AS rows_in, count(*) FILTER (by_url) AS rows_out,
       count(*) FILTER (NOT by_url) AS rows_dropped,
       coalesce(sum(duration_ms) FILTER (by_url), 0)::bigint AS kept_duration_ms
FROM ranked
UNION ALL
SELECT 'domain,html', count(*), count(*) FILTER (by_content), count(*) FILTER (NOT by_content),
       coalesce(sum(duration_ms) FILTER (by_content), 0)::bigint
FROM ranked
