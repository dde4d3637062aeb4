-- uses: valid_urls
WITH raw_fields AS (
    SELECT execution_id, unnest(regexp_extract(
        regexp_replace(csv_line, '\r$', ''),
        '^(?:"((?:[^"]|"")*)"|([^",]*)),(?:"(?:[^"]|"")*"|[^",]*),(?:"((?:[^"]|"")*)"|([^",]*))$',
        ['quoted_url', 'bare_url', 'quoted_flag', 'bare_flag']))
    FROM url_lists
    WHERE line_no <> 1
),
fields AS (
    SELECT execution_id, replace(quoted_url, '""', '"') || bare_url AS url,
           lower(trim(quoted_flag || bare_flag, ' ')) AS flag
    FROM raw_fields
)
SELECT execution_id, url_key, host AS domain, bool_or(flag = 'true') AS hidden, count(*) AS lines
FROM fields JOIN valid_urls USING (url)
WHERE flag IN ('true', 'false', '')
GROUP BY ALL
