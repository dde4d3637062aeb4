-- Each page with the traces of WordPress that it shows. Only ASCII case is ignored.
-- uses: keyed_fetches
WITH folded AS (
    SELECT *, translate(html, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS page
    FROM keyed_fetches
    WHERE usable AND html IS NOT NULL
)
SELECT host, hidden, url_key,
       [name FOR name IN [if(contains(page, 'name="generator" content="wordpress'), 'generator', NULL),
                          if(contains(page, '/wp-content/'), 'wp-content', NULL),
                          if(contains(page, '/wp-includes/'), 'wp-includes', NULL),
                          if(contains(page, '/wp-json'), 'wp-json', NULL)] IF name IS NOT NULL] AS shown
FROM folded
