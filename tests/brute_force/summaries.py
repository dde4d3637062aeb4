"""Reference implementations of the table-level reporting jobs."""

import statistics

import numpy as np

from tests.brute_force.pages import links, seed_keys
from tests.brute_force.sites import (
    is_allowed_host,
    evaluate_robots_rules,
    sitemap_seed_generation,
)
from tests.brute_force.text import load_json, url_host, url_key
from tests.support.tables import group_rows

JOBS = (
    "spot_feed_flatten",
    "spot_feed_profile",
    "catalog_table_audit",
    "crawl_iteration",
    "link_seed_generation",
)


def leaves(members, prefix=""):
    for key, value in members:
        if isinstance(value, tuple):
            yield from leaves(value, f"{prefix}{key}.")
        else:
            yield prefix + key, value


def spot_feed_flatten(tables):
    json_types = {
        int: "number",
        float: "number",
        str: "string",
        bool: "boolean",
        list: "array",
        type(None): "null",
    }
    for page in tables["cloud_pages"]:
        feed = load_json(page["body"], object_pairs_hook=tuple)
        is_feed = page["kind"] == "spot_feed" and isinstance(feed, tuple)
        for path, value in dict(leaves(feed if is_feed else ())).items():
            kind = json_types[type(value)]
            text = {"string": value, "boolean": str(value).lower()}.get(kind)
            number = float(value) if kind == "number" else None
            length = len(value) if kind == "array" else None
            yield page["dump_id"], path, kind, number, text, length


def spot_feed_profile(tables):
    numeric_leaves = (leaf for leaf in spot_feed_flatten(tables) if leaf[2] == "number")
    for path, group in group_rows(numeric_leaves, lambda leaf: leaf[1]).items():
        values = [leaf[3] for leaf in group]
        stddev = statistics.stdev(values) if len(values) > 1 else None
        yield path, len(values), statistics.mean(values), stddev, *np.quantile(
            values, [0, 0.25, 0.5, 0.75, 1]
        ).tolist()


def catalog_table_audit(tables):
    for name in ("url_lists", "page_fetches", "site_fetches", "stored_pages"):
        table = tables.arrow(name)
        for col_no, column in enumerate(table.column_names, 1):
            yield name, column, col_no, table.num_rows, table[column].null_count


def usable_fetches(tables):
    """Group HTTP 200 fetches with a valid URL by URL key, oldest first."""
    valid_fetches = (
        row
        for row in tables.once("page_fetches")
        if row["status"] == 200 and url_key(row["url"])
    )
    sorted_fetches = sorted(
        valid_fetches, key=lambda row: (row["fetched_at"], row["fetch_id"])
    )
    return group_rows(sorted_fetches, lambda row: url_key(row["url"]))


def crawl_iteration(tables):
    stored = {row["url_key"]: row for row in tables["stored_pages"]}
    incoming = {key: fetches[-1] for key, fetches in usable_fetches(tables).items()}
    seeds = seed_keys(tables)
    page_keys = stored.keys() | incoming.keys()
    updated_keys = {
        key
        for key in stored.keys() & incoming.keys()
        if incoming[key]["fetched_at"] >= stored[key]["fetched_at"]
        and incoming[key]["html"] != stored[key]["html"]
    }
    next_seeds = {seed[0] for seed in sitemap_seed_generation(tables)} - page_keys
    key_sets = (
        seeds,
        seeds & page_keys,
        page_keys,
        page_keys - stored.keys(),
        updated_keys,
        next_seeds,
    )
    for host, keys in group_rows(
        seeds | page_keys | next_seeds, lambda key: url_host(key) or ""
    ).items():
        yield host, *(len(key_set.intersection(keys)) for key_set in key_sets)


def get_completed_url_keys(tables):
    completed_fetches = (
        row
        for row in tables["page_fetches"]
        if row["status"] not in (None, 429, *range(500, 600))
    )
    return {row["url_key"] for row in tables["stored_pages"]} | {
        url_key(row["url"]) for row in completed_fetches
    }


def link_seed_generation(tables):
    attempted_keys = {url_key(row["url"]) for row in tables["page_fetches"]}
    hidden_fetch_ids = {
        row["fetch_id"] for row in tables["page_fetches"] if row["hidden"]
    }
    links_by_target = group_rows(links(tables), lambda link: link[1])
    for key, allowed, _ in evaluate_robots_rules(
        tables, links_by_target.keys() - get_completed_url_keys(tables)
    ):
        sources, _, fetch_ids = map(set, zip(*links_by_target[key]))
        if allowed and is_allowed_host(url_host(key)):
            yield key, url_host(key), bool(fetch_ids & hidden_fetch_ids), len(
                sources
            ), key in attempted_keys
