-- uses: keyed_fetches
SELECT fetch_id, host IS NOT NULL AS url_ok, host,
       CASE WHEN host IS NOT NULL THEN NULL
            WHEN coalesce(trim(url, ' '), '') = '' THEN 'missing URL'
            WHEN length(trim(url, ' ')) > 2048 THEN 'longer than 2048 characters'
            WHEN regexp_matches(trim(url, ' '), '[ \t-\r]') THEN 'contains white space'
            WHEN NOT regexp_matches(trim(url, ' '), '^[hH][tT][tT][pP][sS]?://') THEN 'scheme is not http or https'
            ELSE 'malformed host or port' END AS reason
FROM keyed_fetches
