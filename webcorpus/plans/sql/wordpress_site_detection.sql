-- uses: pages_with_signals
SELECT host, count(*) AS pages, count(*) FILTER (len(shown) > 0) AS wp_pages,
       list_sort(list_distinct(flatten(list(shown)))) AS signals, bool_or(len(shown) > 0) AS is_wordpress
FROM pages_with_signals
GROUP BY host
