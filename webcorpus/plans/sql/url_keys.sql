-- uses: keyed_fetches
SELECT url, url_key, count(*) AS fetches
FROM keyed_fetches
WHERE url_key IS NOT NULL
GROUP BY ALL
