"""Reference implementations of the jobs that extract content, metadata and links from fetched pages."""

import re

from tests.brute_force.text import get_nested, load_json, resolve, url_host, url_key
from tests.support.tables import group_rows

JOBS = (
    "page_content_extraction",
    "page_meta_tags",
    "page_json_ld",
    "link_discovery",
    "crawl_rounds_from_seeds",
)

FLAGS = re.IGNORECASE | re.DOTALL | re.ASCII
ENTITIES = {
    "&amp;": "&",
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&#39;": "'",
    "&nbsp;": " ",
}
ATTRIBUTE = re.compile(
    r"""[\s/]*([^\s/>=]*)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|[^\s>]*))?""", FLAGS
)


def fetched_pages(tables):
    return [
        row
        for row in tables.once("page_fetches")
        if row["status"] == 200 and row["html"] is not None
    ]


def match_start_tag(html, place, name):
    return re.compile(rf"<{name}(?=[\s/>]|\Z)", FLAGS).match(html, place)


def find_end_tag(html, place, name):
    return re.compile(rf"</{name}\s*>", FLAGS).search(html, place)


def find_element_end(html, place, names):
    """Return the end offset of the comment or named element starting at offset `place`, or None if there is none."""
    if html.startswith("<!--", place):
        end = html.find("-->", place + 4)
        return len(html) if end < 0 else end + 3
    for name in names:
        if match_start_tag(html, place, name):
            end = find_end_tag(html, place, name)
            return end.end() if end else len(html)
    return None


def strip_elements(html, names):
    output_chars, offset = [], 0
    while offset < len(html):
        end = find_element_end(html, offset, names) if html[offset] == "<" else None
        output_chars.append(" " if end else html[offset])
        offset = end or offset + 1
    return "".join(output_chars)


def parse_attributes(html, place):
    """Return (quoted attributes, end offset) for the start tag whose name ends at `place`, or None if truncated."""
    attributes = {}
    while place < len(html) and html[place] != ">":
        match = ATTRIBUTE.match(html, place)
        if match[2] is not None or match[3] is not None:
            attributes.setdefault(match[1].lower(), match[2] or match[3] or "")
        place = match.end()
    return (attributes, place + 1) if place < len(html) else None


def start_tags(html, name):
    """Yield (attributes, end offset) for each complete `name` start tag outside comments and scripts."""
    offset = 0
    while (offset := html.find("<", offset)) >= 0:
        start_match = match_start_tag(html, offset, name)
        tag = start_match and parse_attributes(html, start_match.end())
        if tag:
            yield tag
        offset = find_element_end(html, offset, ["script"]) or (
            tag[1] if tag else offset + 1
        )


def decode(text):
    return re.sub("|".join(ENTITIES), lambda match: ENTITIES[match[0]], text)


def clean(markup):
    return re.sub(
        r"\s+", " ", decode(re.sub("<[^>]*>", " ", markup)), flags=re.ASCII
    ).strip(" ")


def element_text(html, name):
    start_match = re.search(rf"<{name}(?=[\s/>])[^>]*>", html, FLAGS)
    end_match = start_match and find_end_tag(html, start_match.end(), name)
    return (
        (clean(html[start_match.end() : end_match.start()]) or None)
        if end_match
        else None
    )


def page_content_extraction(tables):
    for page in fetched_pages(tables):
        html = strip_elements(page["html"], ["script", "style", "nav"])
        head_end = find_end_tag(html, 0, "head")
        text = clean(html[head_end.end() :] if head_end else html)
        lang = next(start_tags(html, "html"), [{}])[0].get("lang")
        yield (
            page["fetch_id"],
            element_text(html, "title"),
            element_text(html, "h1"),
            text,
            len(text.split(" ")) if text else 0,
            lang and lang.lower(),
            bool(page["hidden"]),
        )


def page_meta_tags(tables):
    for page in fetched_pages(tables):
        tags = [tag for tag, _ in start_tags(page["html"], "meta")]
        pairs = [
            (tag.get("name", tag.get("property")), tag.get("content")) for tag in tags
        ]
        for tag_no, (key, value) in enumerate(
            (pair for pair in pairs if None not in pair), 1
        ):
            yield page["fetch_id"], tag_no, key.lower(), decode(value)


def json_ld_items(html):
    for attributes, start in start_tags(html, "script"):
        end_match = find_end_tag(html, start, "script")
        if end_match and attributes.get("type", "").lower() == "application/ld+json":
            block = load_json(html[start : end_match.start()])
            if isinstance(block, dict) and isinstance(block.get("@graph"), list):
                block = block["@graph"]
            yield from (
                item
                for item in (block if isinstance(block, list) else [block])
                if isinstance(item, dict)
            )


def page_json_ld(tables):
    for page in fetched_pages(tables):
        for item_no, item in enumerate(json_ld_items(page["html"]), 1):
            first_type = (get_nested(item, "@type", kind=list) or [item.get("@type")])[
                0
            ]
            name = (
                get_nested(item, "headline")
                if get_nested(item, "name") is None
                else item["name"]
            )
            yield page["fetch_id"], item_no, get_nested(first_type), name, get_nested(
                item, "datePublished"
            )


def links(tables):
    """Return the distinct (source URL key, target URL key, fetch id) links in the fetched pages."""
    edges = set()
    for page in fetched_pages(tables):
        for attributes, _ in (
            start_tags(page["html"], "a") if url_key(page["url"]) else ()
        ):
            href = attributes.get("href", "").strip(" ").replace("&amp;", "&")
            if (
                href
                and href[0] != "#"
                and (target := url_key(resolve(page["url"].strip(" "), href)))
            ):
                edges.add((url_key(page["url"]), target, page["fetch_id"]))
    return edges


def link_discovery(tables):
    stored_keys = {row["url_key"] for row in tables["stored_pages"]}
    for (source, target), occurrences in group_rows(
        links(tables), lambda link: link[:2]
    ).items():
        yield source, target, url_host(source) != url_host(target), len(
            occurrences
        ), target in stored_keys


def csv_fields(line):
    """Parse a CSV line into fields, or return None if its quoting is malformed."""
    fields = []
    while True:
        match = re.match(r'"((?:[^"]|"")*)"|[^",]*', line)
        fields.append(match[0] if match[1] is None else match[1].replace('""', '"'))
        separator = line[match.end() : match.end() + 1]
        line = line[match.end() + 1 :]
        if separator != ",":
            return None if separator else fields


def accepted_lines(tables):
    """Return (URL key, hidden flag) for each valid line in the URL lists."""
    lines = [
        (row["csv_line"] or "").removesuffix("\r")
        for row in tables["url_lists"]
        if row["line_no"] != 1
    ]
    records = [
        fields for fields in map(csv_fields, lines) if fields and len(fields) == 3
    ]
    normalized = ((url_key(url), flag.strip(" ").lower()) for url, _, flag in records)
    return [
        (key, flag == "true")
        for key, flag in normalized
        if key and flag in ("true", "false", "")
    ]


def seed_keys(tables):
    return {key for key, _ in accepted_lines(tables)}


def crawl_rounds_from_seeds(tables):
    fetched_keys = {
        url_key(row["url"]) for row in tables["page_fetches"] if row["status"] == 200
    }
    edges, visited, frontier, depth = links(tables), set(), seed_keys(tables), 0
    while frontier:
        yield from ((key, depth, key in fetched_keys) for key in frontier)
        visited |= frontier
        frontier, depth = {
            target for source, target, _ in edges if source in frontier
        } - visited, depth + 1
