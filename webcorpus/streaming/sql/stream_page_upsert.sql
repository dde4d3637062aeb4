-- uses: merged_pages
SELECT url_key, fetch_id, fetched_at, html_chars, op <> 'keep' AS from_stream FROM merged_pages
