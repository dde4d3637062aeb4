"""Declared schemas of the input tables. All timestamps are UTC, stored without a time zone."""

_COMMAND_RESULT_SCHEMA = "struct<exit_code: int, stdout: string, stderr: string>"

SCHEMAS = {
    # CSV files of seed URLs, one row per line.
    "url_lists": "list_id bigint, line_no int, execution_id bigint, csv_line string",
    # Raw crawl results. Rows with the same fetch_id are duplicates.
    "page_fetches": """
        fetch_id bigint, execution_id bigint, domain string, url string, hidden boolean, fetched_at timestamp_ntz,
        ip string, status int, duration_ms int, content_type string, html string""",
    # Snapshot of the page table from earlier crawls, one row per url_key.
    "stored_pages": """
        url_key string, fetch_id bigint, domain string, hidden boolean, fetched_at timestamp_ntz, html string""",
    # Responses of kind robots, sitemap and api. Rows with the same response_id are duplicates.
    "site_fetches": """
        response_id bigint, execution_id bigint, kind string, domain string, url string, hidden boolean,
        fetched_at timestamp_ntz, status int, body string, body_gz binary""",
    # One row per started crawl, with its raw request.
    "crawl_executions": """
        execution_id bigint, started_at timestamp_ntz, dataset string, env string, input_json string,
        settings_json string, clusters_param string, clusters_env string, level_env string, tag_keys string,
        tag_key string""",
    # State transitions of an execution's stages. Rows with the same checkpoint_id are duplicates.
    "stage_checkpoints": """
        checkpoint_id bigint, execution_id bigint, stage string, status string, recorded_at timestamp_ntz,
        error_text string, cpu_seconds double""",
    # An execution's stored objects before and after its cleanup.
    "object_listings": """
        object_key string, execution_id bigint, phase string, listed_at timestamp_ntz, size_bytes bigint,
        modified_at timestamp_ntz""",
    # Pod exits, heartbeats and node events. Rows with the same event_id are duplicates.
    "monitor_events": """
        event_id bigint, execution_id bigint, cluster_name string, kind string, ts timestamp_ntz,
        received_at timestamp_ntz, node string, ip string, pod string, exit_code int, duration_s double,
        hourly_price double""",
    # Raw health probe responses, one row per probe of a cluster.
    "cluster_probes": f"""
        probe_id bigint, execution_id bigint, cluster_name string, cloud_region string, probed_at timestamp_ntz,
        status string, vpc_id string, api {_COMMAND_RESULT_SCHEMA}, auth {_COMMAND_RESULT_SCHEMA},
        node_groups array<struct<name: string, issues: array<struct<code: string, message: string>>>>,
        nodes {_COMMAND_RESULT_SCHEMA}, pods {_COMMAND_RESULT_SCHEMA}""",
    # Raw JSON pages of cloud listings.
    "cloud_pages": """
        dump_id bigint, execution_id bigint, cloud_region string, kind string, listed_at timestamp_ntz,
        body string""",
    # Provisioning commands and their console output.
    "tool_runs": """
        run_id bigint, execution_id bigint, workspace string, command_name string, started_at timestamp_ntz,
        exit_code int, console string""",
    # Operational runbooks in Markdown.
    "runbooks": "runbook_id bigint, file_path string, markdown string",
}

# Status values in `stage_checkpoints`.
RUNNING = "RUNNING"
SUCCEEDED = "SUCCEEDED"
FAILED = "FAILED"

# Schema and quoting options (RFC 4180) for CSV seed lists.
SEED_LIST_SCHEMA = "url string, domain string, hidden string"
CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
