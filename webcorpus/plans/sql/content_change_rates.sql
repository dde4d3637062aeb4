-- uses: keyed_fetches
WITH versions AS (
    SELECT url_key, fetched_at, 0 AS origin, fetch_id, html FROM stored_pages
    UNION ALL
    SELECT url_key, fetched_at, 1, fetch_id, html FROM keyed_fetches WHERE usable
),
revisits AS (
    SELECT url_key, html <> lag(html) OVER history AS changed,
           date_diff('microsecond', lag(fetched_at) OVER history, fetched_at) / 86400e6 AS gap_days
    FROM versions
    WHERE html IS NOT NULL
    WINDOW history AS (PARTITION BY url_key ORDER BY fetched_at, origin, fetch_id)
)
SELECT regexp_extract(url_key, '//([^/:]+)', 1) AS host, count(DISTINCT url_key) AS pages, count(*) AS revisits,
       count(*) FILTER (changed) AS changes, avg(changed::int) AS change_rate, avg(gap_days) AS mean_gap_days
FROM revisits
WHERE changed IS NOT NULL
GROUP BY ALL
