-- Every valid URL among the fetches and the first fields of seed lines, with its host and key.
WITH spellings AS (
    SELECT url FROM page_fetches
    UNION
    SELECT if(starts_with(csv_line, '"'),
              replace(regexp_extract(csv_line, '^"((?:[^"]|"")*)"', 1), '""', '"'),
              split_part(csv_line, ',', 1))
    FROM url_lists
),
parts AS (
    SELECT url, unnest(regexp_extract(
        trim(url, ' '),
        '^([hH][tT][tT][pP][sS]?)://([A-Za-z0-9_.-]+)(:[0-9]+)?(/[^?#]*)?(?:\?([^#]*))?(?:#.*)?$',
        ['scheme', 'host', 'port', 'path', 'query']))
    FROM spellings
    WHERE length(trim(url, ' ')) <= 2048 AND NOT regexp_matches(trim(url, ' '), '[ \t-\r]')
)
SELECT url, lower(host) AS host,
       lower(scheme) || '://' || lower(host)
       || if(lower(scheme) || port IN ('http:80', 'https:443'), '', port)
       || coalesce(nullif(rtrim(path, '/'), ''), '/')
       || coalesce('?' || nullif(array_to_string(list_sort(
              [p FOR p IN string_split(query, '&')
                 IF p <> '' AND split_part(p, '=', 1) <> 'ref' AND NOT starts_with(p, 'utm_')]), '&'), ''), '')
       AS url_key
FROM parts
WHERE contains(host, '.')
