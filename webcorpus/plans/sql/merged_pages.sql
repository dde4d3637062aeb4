-- One row per stored or incoming key, with the winning row and what happened to it.
-- uses: keyed_fetches
WITH incoming AS (
    SELECT * FROM keyed_fetches WHERE usable
    QUALIFY row_number() OVER (PARTITION BY url_key ORDER BY fetched_at DESC, fetch_id DESC) = 1
),
decisions AS (
    SELECT url_key, i.fetch_id IS NOT NULL AS offered,
           CASE WHEN s.fetch_id IS NULL THEN 'insert'
                WHEN i.fetch_id IS NULL OR i.fetched_at < s.fetched_at THEN 'keep'
                WHEN i.html IS NOT DISTINCT FROM s.html THEN 'unchanged'
                ELSE 'update' END AS op
    FROM stored_pages s FULL JOIN incoming i USING (url_key)
)
SELECT url_key, op, fetch_id, domain, hidden, fetched_at, length(html)::int AS html_chars, offered
FROM decisions JOIN stored_pages USING (url_key) WHERE op = 'keep'
UNION ALL
SELECT url_key, op, fetch_id, domain, hidden, fetched_at, length(html)::int, offered
FROM decisions JOIN incoming USING (url_key) WHERE op <> 'keep'
