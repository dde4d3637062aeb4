"""Reference implementations of the crawl loop jobs: seed handoff, stale page detection and requested runs."""

from datetime import date

from tests.brute_force.fleet import execution_request_validation
from tests.brute_force.pages import accepted_lines, fetched_pages, links
from tests.brute_force.sites import (
    is_allowed_host,
    listed_pages,
    evaluate_robots_rules,
    sitemap_entry_extraction,
    sitemap_seed_generation,
    wordpress_post_ingest,
)
from tests.brute_force.summaries import get_completed_url_keys, usable_fetches
from tests.brute_force.text import get_nested, known, load_json, url_host, url_key
from tests.support.tables import Tables, group_rows

JOBS = ("next_crawl_handoff", "stale_page_detection", "requested_crawl_run")

# HTML substrings that identify a WordPress page.
WORDPRESS_MARKERS = (
    'name="generator" content="wordpress',
    "/wp-content/",
    "/wp-includes/",
    "/wp-json",
)


class TableSubset(dict):
    """A stand-in for `Tables` that holds a subset of its tables and rows."""

    once = Tables.once


def next_crawl_handoff(tables):
    hidden_fetch_ids = {
        row["fetch_id"] for row in tables["page_fetches"] if row["hidden"]
    }
    sitemap_seeds = {seed[0]: seed for seed in sitemap_seed_generation(tables)}
    candidates = [(key, "list", hidden) for key, hidden in accepted_lines(tables)]
    candidates += [(key, "sitemap", seed[2]) for key, seed in sitemap_seeds.items()]
    candidates += [
        (key, "link", fetch_id in hidden_fetch_ids)
        for _, key, fetch_id in links(tables)
    ]
    candidates_by_key = group_rows(candidates, lambda row: row[0])
    seeds = []
    for key, allowed, _ in evaluate_robots_rules(
        tables, candidates_by_key.keys() - get_completed_url_keys(tables)
    ):
        if allowed and is_allowed_host(url_host(key)):
            origin, (lastmod, priority) = (
                candidates_by_key[key][0][1],
                sitemap_seeds.get(key, [None] * 5)[3:],
            )
            priority_key = (
                -(0.5 if priority is None else priority),
                -(lastmod or date.min).toordinal(),
            )
            sort_key = ["list", "sitemap", "link"].index(origin), *priority_key, key
            seeds.append(
                (
                    sort_key,
                    (
                        key,
                        url_host(key),
                        any(row[2] for row in candidates_by_key[key]),
                        origin,
                    ),
                )
            )
    for group in group_rows(sorted(seeds), lambda seed: seed[1][1:3]).values():
        yield from ((*seed, rank) for rank, (_, seed) in enumerate(group, 1))


def upsert_pages(pages, tables):
    """Upsert the latest usable fetch per URL key into `pages` and return the number of inserts and HTML changes."""
    change_count = 0
    for key, (*_, fetch) in usable_fetches(tables).items():
        if key not in pages or fetch["fetched_at"] >= pages[key]["fetched_at"]:
            change_count += key not in pages or fetch["html"] != pages[key]["html"]
            pages[key] = fetch
    return change_count


def stale_page_detection(tables):
    pages = {row["url_key"]: row for row in tables["stored_pages"]}
    upsert_pages(pages, tables)
    entries = group_rows(listed_pages(tables), lambda entry: url_key(entry["loc"]))
    posts = group_rows(wordpress_post_ingest(tables), lambda post: url_key(post[2]))
    for key, page in pages.items():
        lastmod = max(
            known(entry["lastmod"] for entry in entries.get(key, [])), default=None
        )
        post_modified = max(
            (post[7].date() for post in posts.get(key, []) if post[7]), default=None
        )
        days_stale = (
            max(known([lastmod, post_modified, date.min])) - page["fetched_at"].date()
        ).days
        if days_stale > 0:
            yield key, url_host(key), bool(page["hidden"]), page[
                "fetched_at"
            ], lastmod, post_modified, days_stale


def run_stages(enabled, tables, pages):
    """Return the row count of each data stage for one execution's tables, including disabled stages."""

    def count_by_visibility(template, flags):
        return {
            template.format("hidden"): sum(flags),
            template.format("non_hidden"): len(flags) - sum(flags),
        }

    entries = sitemap_entry_extraction(tables)
    wordpress_pages = (
        page
        for page in fetched_pages(tables)
        if any(marker in page["html"].lower() for marker in WORDPRESS_MARKERS)
    )
    change_count = upsert_pages(pages, tables) if "delta_upsert" in enabled else 0
    enabled_entries = (
        e
        for e in listed_pages(tables)
        if f"crawl_sitemap_{'hidden' if e['hidden'] else 'non_hidden'}" in enabled
    )
    sitemap_keys = {
        url_key(entry["loc"])
        for entry in enabled_entries
        if is_allowed_host(url_host(entry["loc"]))
    }
    return {
        **count_by_visibility(
            "crawl_{}_dom2", [post[-1] for post in wordpress_post_ingest(tables)]
        ),
        "crawl_wordpress_detect": 2
        * len({url_host(page["url"]) for page in wordpress_pages} - {None}),
        **count_by_visibility(
            "crawl_sitemap_{}", [entry["hidden"] for entry in entries]
        ),
        "delta_upsert": change_count,
        "generate_sitemap_seeds": len(sitemap_keys - pages.keys()),
        **count_by_visibility(
            "crawl_urls_{}", [bool(page["hidden"]) for page in fetched_pages(tables)]
        ),
    }


def requested_crawl_run(tables):
    valid_execution_ids = {
        request[0] for request in execution_request_validation(tables) if request[-1]
    }
    pages_by_env = {
        env: {row["url_key"]: row for row in tables["stored_pages"]}
        for env in ("update", "test")
    }
    grouped_tables = {
        name: group_rows(tables[name], lambda row: row["execution_id"])
        for name in ("page_fetches", "site_fetches")
    }
    for execution in sorted(
        tables["crawl_executions"],
        key=lambda row: (row["started_at"], row["execution_id"]),
    ):
        execution_id, env = execution["execution_id"], execution["env"]
        if execution_id in valid_execution_ids and env in pages_by_env:
            stage_flags = get_nested(
                load_json(execution["input_json"]), "stages", kind=dict
            )
            enabled = {stage for stage, flag in stage_flags.items() if flag is True}
            counts = run_stages(
                enabled,
                TableSubset(
                    {
                        name: groups.get(execution_id, [])
                        for name, groups in grouped_tables.items()
                    }
                ),
                pages_by_env[env],
            )
            yield from (
                (execution_id, stage, env, count)
                for stage, count in counts.items()
                if stage in enabled
            )
