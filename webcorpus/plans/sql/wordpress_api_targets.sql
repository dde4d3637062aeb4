-- uses: pages_with_signals
WITH sites AS (
    SELECT host, unnest(['posts', 'pages']) AS endpoint,
           if(bool_or(starts_with(url_key, 'https:')), 'https', 'http') AS scheme,
           coalesce(bool_or(hidden), false) AS hidden
    FROM pages_with_signals
    GROUP BY host
    HAVING bool_or(len(shown) > 0)
)
SELECT host, endpoint, scheme || '://' || host || '/wp-json/wp/v2/' || endpoint AS api_url, hidden
FROM sites
