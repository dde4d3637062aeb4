-- Each execution's input if it is a JSON object, and the known stages in order.
SELECT execution_id,
       CASE WHEN json_valid(input_json) THEN if(json_type(input_json) = 'OBJECT', input_json, NULL) END AS request,
       ['crawler_arm_build', 'cluster_create', 'crawl_hidden_dom2', 'crawl_non_hidden_dom2', 'crawl_wordpress_detect',
        'crawl_sitemap_hidden', 'crawl_sitemap_non_hidden', 'delta_upsert', 'generate_sitemap_seeds',
        'crawl_urls_hidden', 'crawl_urls_non_hidden', 'cluster_resize', 'cluster_destroy', 'schedule_s3_deletion']
       AS stages
FROM crawl_executions
