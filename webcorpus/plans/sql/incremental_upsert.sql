-- uses: keyed_fetches
WITH weekly AS (
    SELECT * FROM keyed_fetches WHERE usable
    QUALIFY row_number() OVER (
        PARTITION BY url_key, date_trunc('week', fetched_at) ORDER BY fetched_at DESC, fetch_id DESC) = 1
),
versions AS (
    SELECT url_key, fetch_id, fetched_at, html, false AS merged FROM stored_pages
    UNION ALL
    SELECT url_key, w.fetch_id, w.fetched_at, w.html, true
    FROM weekly w LEFT JOIN stored_pages s USING (url_key)
    WHERE s.fetched_at IS NULL OR w.fetched_at >= s.fetched_at
),
steps AS (
    SELECT *, lead(fetch_id) OVER history IS NULL AS is_final,
           merged AND (row_number() OVER history = 1 OR html IS DISTINCT FROM lag(html) OVER history) AS changed
    FROM versions
    WINDOW history AS (PARTITION BY url_key ORDER BY fetched_at, merged)
)
SELECT url_key, max(fetch_id) FILTER (is_final) AS fetch_id, max(fetched_at) AS fetched_at,
       (max(length(html)) FILTER (is_final))::int AS html_chars,
       (count(*) FILTER (changed))::int AS changes,
       date_trunc('week', max(fetched_at) FILTER (changed))::date AS last_changed_week
FROM steps
GROUP BY url_key
