"""Reference implementations of the sitemap, robots.txt, API ingestion and seed generation jobs."""

import gzip
import re
import zlib
from datetime import date, datetime
from xml.dom import expatbuilder
from xml.parsers.expat import ExpatError

from tests.brute_force.text import (
    get_nested,
    known,
    load_json,
    parse_decimal,
    url_host,
    url_key,
)
from tests.support.tables import group_rows

JOBS = (
    "wordpress_post_ingest",
    "sitemap_entry_extraction",
    "sitemap_seed_generation",
    "seed_prioritisation",
    "seed_counts_by_domain",
    "robots_rule_extraction",
    "robots_allowed_urls",
    "sitemap_index_expansion",
)


def get_successful_responses(tables, kind):
    return [
        row
        for row in tables.once("site_fetches")
        if row["kind"] == kind and row["status"] == 200
    ]


def parse_time(text, pattern):
    try:
        return (
            datetime.fromisoformat(text)
            if re.fullmatch(pattern, text or "", re.ASCII)
            else None
        )
    except ValueError:
        return None


def wordpress_post_ingest(tables):
    versions = []
    for response in get_successful_responses(tables, "api"):
        for index, post in enumerate(
            get_nested(load_json(response["body"]), kind=list)
        ):
            post_id = get_nested(post, "id", kind=int)
            if post_id is None or abs(post_id) >= 2**63:
                continue
            raw_timestamps = get_nested(post, "date_gmt"), get_nested(
                post, "modified_gmt"
            )
            timestamps = [
                parse_time(value, r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d")
                for value in raw_timestamps
            ]
            text_fields = [
                get_nested(post, *path.split("."))
                for path in ("link", "status", "title.rendered", "content.rendered")
            ]
            sort_key = (
                timestamps[1] or datetime.min,
                response["fetched_at"],
                response["response_id"],
                index,
            )
            versions.append(
                (
                    sort_key,
                    (
                        response["domain"],
                        post_id,
                        *text_fields,
                        *timestamps,
                        bool(response["hidden"]),
                    ),
                )
            )
    return [
        max(group)[1]
        for group in group_rows(versions, lambda version: version[1][:2]).values()
    ]


def children(node, *names):
    return [
        child
        for child in node.childNodes
        if getattr(child, "tagName", "").split(":")[-1] in names
    ]


def text_of(node):
    if node.nodeType in (node.TEXT_NODE, node.CDATA_SECTION_NODE):
        return node.data
    return "".join(map(text_of, node.childNodes))


def parse_sitemap(response):
    """Return the sitemap entries with a non-empty `loc`, or None if the response cannot be parsed."""
    try:
        text = (
            gzip.decompress(response["body_gz"] or b"").decode()
            if response["body"] is None
            else response["body"]
        )
        (root,) = children(
            expatbuilder.parseString(text, namespaces=False), "urlset", "sitemapindex"
        )
    except (OSError, EOFError, ValueError, zlib.error, ExpatError):
        return None
    entries = []
    for entry_no, entry in enumerate(children(root, "url", "sitemap"), 1):
        loc, lastmod, priority = (
            "".join(map(text_of, children(entry, name)[:1])).strip(" \t\r\n")
            for name in ("loc", "lastmod", "priority")
        )
        lastmod = parse_time(lastmod[:10], r"\d{4}-\d\d-\d\d")
        priority = parse_decimal(priority)
        entries.append(
            {
                "response_id": response["response_id"],
                "entry_no": entry_no,
                "entry_kind": entry.tagName.split(":")[-1],
                "loc": loc,
                "lastmod": lastmod and lastmod.date(),
                "priority": (
                    priority if priority is not None and priority <= 1 else None
                ),
                "hidden": bool(response["hidden"]),
            }
        )
    return [entry for entry in entries if entry["loc"]]


def sitemap_entry_extraction(tables):
    return [
        entry
        for response in get_successful_responses(tables, "sitemap")
        for entry in parse_sitemap(response) or []
    ]


def listed_pages(tables):
    entries = sitemap_entry_extraction(tables)
    return [
        entry
        for entry in entries
        if entry["entry_kind"] == "url" and url_key(entry["loc"])
    ]


def is_allowed_host(host):
    included = host.endswith((".example", ".example.org", ".example.net"))
    return (
        included
        and not host.startswith("ads.")
        and not host.endswith(".parked.example")
    )


def sitemap_seed_generation(tables):
    stored_keys = {row["url_key"] for row in tables["stored_pages"]}
    for key, entries in group_rows(
        listed_pages(tables), lambda entry: url_key(entry["loc"])
    ).items():
        if key not in stored_keys and is_allowed_host(url_host(key)):
            non_null_values = [
                known(entry[name] for entry in entries)
                for name in ("hidden", "lastmod", "priority")
            ]
            max_values = (max(values, default=None) for values in non_null_values)
            yield key, url_host(key), *max_values


def seed_prioritisation(tables):
    for domain, seeds in group_rows(
        sitemap_seed_generation(tables), lambda seed: seed[1]
    ).items():
        seeds.sort(key=lambda seed: seed[0])
        seeds.sort(
            key=lambda seed: (0.5 if seed[4] is None else seed[4], seed[3] or date.min),
            reverse=True,
        )
        for rank, (key, _, _, lastmod, priority) in enumerate(seeds[:100], 1):
            yield key, domain, rank, priority, lastmod, len(seeds)


def seed_counts_by_domain(tables):
    stored_keys = {row["url_key"] for row in tables["stored_pages"]}
    seeds = {seed[0] for seed in sitemap_seed_generation(tables)}
    for domain, entries in group_rows(
        listed_pages(tables), lambda entry: url_host(entry["loc"])
    ).items():
        keys = {url_key(entry["loc"]) for entry in entries}
        dates = known(entry["lastmod"] for entry in entries)
        counts = len(entries), len(keys), len(keys & stored_keys), len(keys & seeds)
        yield domain, *counts, min(dates, default=None), max(dates, default=None)


def parse_robots(body):
    """Parse robots.txt into (agents, rules) groups and sitemap directives. Each directive is (line_no, name, value)."""
    groups, sitemaps = [], []
    for line_no, line in enumerate(
        re.split("\r?\n", (body or "").removeprefix("\N{BYTE ORDER MARK}")), 1
    ):
        name, colon, value = (
            part.strip(" \t") for part in line.partition("#")[0].partition(":")
        )
        name = name.lower() if colon else None
        if name == "user-agent":
            if not groups or groups[-1][1]:
                groups.append((set(), []))
            groups[-1][0].add(value.lower())
        elif name in ("allow", "disallow") and groups:
            groups[-1][1].append((line_no, name, value))
        elif name == "sitemap":
            sitemaps.append((line_no, name, value))
    return groups, sitemaps


def robots_rule_extraction(tables):
    for response in get_successful_responses(tables, "robots"):
        groups, sitemaps = parse_robots(response["body"])
        for agents, directives in [*groups, ({"*"}, sitemaps)]:
            for line_no, name, value in directives:
                yield from (
                    (
                        response["response_id"],
                        line_no,
                        a,
                        response["domain"],
                        name,
                        value,
                    )
                    for a in agents
                    if value
                )


def evaluate_robots_rules(tables, keys):
    sorted_responses = sorted(
        get_successful_responses(tables, "robots"),
        key=lambda row: (row["fetched_at"], row["response_id"]),
    )
    groups_by_domain = {
        response["domain"]: parse_robots(response["body"])[0]
        for response in sorted_responses
    }
    for key in keys:
        groups = groups_by_domain.get(url_host(key), [])
        agent = (
            "quillfetch" if any("quillfetch" in agents for agents, _ in groups) else "*"
        )
        matching_rules = []
        for _, name, value in (
            rule for agents, rules in groups if agent in agents for rule in rules
        ):
            pattern = ".*".join(
                map(re.escape, value.removesuffix("$").split("*"))
            ) + r"\Z" * value.endswith("$")
            if value and re.match(pattern, "/" + key.split("/", 3)[3], re.DOTALL):
                matching_rules.append((len(value), name == "allow"))
        rule_length, allowed = max(matching_rules, default=(None, True))
        yield key, allowed, rule_length


def robots_allowed_urls(tables):
    return evaluate_robots_rules(
        tables, {url_key(row["url"]) for row in tables["page_fetches"]} - {None}
    )


def sitemap_index_expansion(tables):
    requested_urls = {
        row["url"] for row in tables["site_fetches"] if row["kind"] == "sitemap"
    }
    entries_by_url = {}
    for response in get_successful_responses(tables, "sitemap"):
        if (entries := parse_sitemap(response)) is not None:
            entries_by_url.setdefault(response["url"], []).extend(entries)

    def get_entry_urls(url, kind):
        return {
            entry["loc"]
            for entry in entries_by_url.get(url, [])
            if entry["entry_kind"] == kind
        }

    sitemap_directives = (
        rule for rule in robots_rule_extraction(tables) if rule[4] == "sitemap"
    )
    for domain, rules in group_rows(sitemap_directives, lambda rule: rule[3]).items():
        visited, frontier, depth = set(), {rule[5] for rule in rules}, 0
        while frontier:
            for url in frontier:
                state = (
                    "read"
                    if url in entries_by_url
                    else "failed" if url in requested_urls else "missing"
                )
                yield domain, url, depth, state, len(get_entry_urls(url, "url"))
            visited |= frontier
            frontier, depth = {
                child for url in frontier for child in get_entry_urls(url, "sitemap")
            } - visited, depth + 1
