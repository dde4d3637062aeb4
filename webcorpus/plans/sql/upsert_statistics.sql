-- uses: keyed_fetches, merged_pages
SELECT (SELECT count(*) FROM page_fetches) AS rows_read,
       (SELECT count(*) - count(DISTINCT fetch_id) FROM page_fetches) AS repeated,
       (SELECT count(*) FROM keyed_fetches WHERE NOT usable) AS unusable,
       (SELECT count(*) - count(DISTINCT url_key) FROM keyed_fetches WHERE usable) AS superseded,
       count(*) FILTER (op = 'insert') AS inserted,
       count(*) FILTER (op = 'update') AS updated,
       count(*) FILTER (op = 'unchanged') AS unchanged,
       count(*) FILTER (op = 'keep' AND offered) AS stale,
       count(*) FILTER (NOT offered) AS untouched,
       count(*) AS rows_after
FROM merged_pages
