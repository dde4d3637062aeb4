-- uses: distinct_events
WITH nodes AS (
    SELECT execution_id, cluster_name, date_diff('microsecond', min(ts), max(ts)) / 3600e6 AS life,
           coalesce(date_diff('microsecond', min(ts) FILTER (is_abuse), max(ts)) / 3600e6, 0) AS wasted,
           max(hourly_price) FILTER (NOT isnan(hourly_price)) AS price
    FROM distinct_events WHERE node IS NOT NULL
    GROUP BY execution_id, cluster_name, node
)
SELECT execution_id, cluster_name, count(*) AS nodes, count(*) - count(price) AS unpriced_nodes,
       sum(life) AS node_hours, sum(wasted) AS wasted_hours,
       coalesce(sum(life * price), 0) AS cost, coalesce(sum(wasted * price), 0) AS wasted_cost
FROM nodes
GROUP BY ALL
