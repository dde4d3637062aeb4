WITH cells AS (
    SELECT unnest(['domain', 'url', 'ip', 'content_type']) AS column_name, unnest([domain, url, ip, content_type]) AS v
    FROM page_fetches
    UNION ALL
    SELECT unnest(['domain', 'url', 'ip', 'content_type']), NULL
),
counts AS (SELECT column_name, v, count(v) AS n FROM cells GROUP BY ALL)
SELECT column_name, sum(n)::bigint AS n, count(v) AS n_unique, first(v ORDER BY n DESC, v) AS top_value,
       max(n) AS top_count
FROM counts
GROUP BY column_name
