SELECT sha256(html) AS content_sha256, min(fetch_id) AS kept_fetch_id, count(DISTINCT fetch_id) AS copies,
       count(DISTINCT url) AS urls, count(DISTINCT domain) AS domains
FROM page_fetches
WHERE status = 200 AND html <> ''
GROUP BY html
