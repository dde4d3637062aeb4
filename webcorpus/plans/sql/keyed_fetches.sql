-- Each fetch once. Host and key are null if its URL is not valid.
-- uses: valid_urls
SELECT f.*, host, url_key, coalesce(status = 200 AND url_key IS NOT NULL, false) AS usable
FROM (SELECT DISTINCT * FROM page_fetches) f
LEFT JOIN valid_urls USING (url)
