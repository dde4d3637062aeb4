-- uses: keyed_fetches
SELECT host,
       CASE WHEN host LIKE 'ads.%' OR host LIKE '%.parked.example' THEN 'excluded'
            WHEN host LIKE '%.example' OR host LIKE '%.example.org' OR host LIKE '%.example.net' THEN 'included'
            ELSE 'unmatched' END AS verdict,
       count(DISTINCT url_key) AS urls, count(*) AS fetches
FROM keyed_fetches
WHERE host IS NOT NULL
GROUP BY host
