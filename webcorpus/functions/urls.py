"""URL validation, canonical keys, link resolution and host patterns.

`parse_url` is avoided on purpose: it rejects underscores in hosts and unescaped characters in paths, both of which
are common in real-world URLs.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_join,
    concat,
    concat_ws,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    rtrim,
    sort_array,
    struct,
    substr,
    substring_index,
    trim,
    when,
)

from webcorpus.functions.basics import (
    ColumnOrName,
    as_column,
    evaluate_once,
    coalesce_false,
)

MAX_URL_CHARS = 2048

_SCHEME = r"\A(?i:https?)://"
_HOST = r"[A-Za-z0-9_-]*+\.[A-Za-z0-9_.-]*+"
_VALID_URL = rf"{_SCHEME}{_HOST}(?::[0-9]++)?(?:[/?#]\S*+)?\z"
_DEFAULT_PORT = r"\A(?:(http://[^:]++):80|(https://[^:]++):443)\z"
# A non-empty query parameter other than the tracking parameters `ref` and `utm_*`.
_NON_TRACKING_PARAMETER = r"(?:\A|&)(?!ref(?:[=&]|\z)|utm_)([^&]++)"

_ANY_SCHEME = r"\A[A-Za-z][A-Za-z0-9+.-]*+:"
_URL_PARTS = r"(?s)\A([^/?#]*+//[^/?#]*+)([^?#]*+)(.*)"
_DOT_SEGMENT = r"\A[^/?#]*+//[^/?#]*+[^?#]*?/\.\.?(?:[/?#]|\z)"


def is_valid_url(url: ColumnOrName) -> Column:
    """Return whether the URL, trimmed of spaces, is a crawlable http(s) address with a dotted host. Never null."""
    trimmed = trim(url)
    return coalesce_false(
        (length(trimmed) <= MAX_URL_CHARS) & trimmed.rlike(_VALID_URL)
    )


def url_validation_error(url: ColumnOrName) -> Column:
    """Return the reason a URL fails validation, or null if it is valid."""
    trimmed = trim(url)
    return (
        when(is_valid_url(url), None)
        .when(trimmed.isNull() | (trimmed == ""), "missing URL")
        .when(
            length(trimmed) > MAX_URL_CHARS, f"longer than {MAX_URL_CHARS} characters"
        )
        .when(trimmed.rlike(r"\s"), "contains white space")
        .when(~trimmed.rlike(_SCHEME), "scheme is not http or https")
        .otherwise("malformed host or port")
    )


def valid_url_host(url: ColumnOrName) -> Column:
    """Return the lowercase host, without the port, of an already validated URL."""
    return lower(regexp_extract(url, r"//([^:/?# ]*+)", 1))


def url_host(url: ColumnOrName) -> Column:
    """Return the lowercase host without the port, or null if the URL is invalid."""
    return when(is_valid_url(url), valid_url_host(url))


def valid_url_key(url: ColumnOrName) -> Column:
    """Canonicalize an already validated URL.

    Scheme and host are lowercased. The default port, the fragment, trailing slashes and tracking parameters are
    dropped, and the remaining parameters are sorted. Path case, percent-encoding and dot segments are preserved.

    The result is non-nullable, so using it as a join key adds no null check that would evaluate it a second time.
    """
    without_fragment = substring_index(trim(url), "#", 1)
    without_query = substring_index(without_fragment, "?", 1)
    origin = substring_index(without_query, "/", 3)
    path = rtrim(substr(without_query, length(origin) + 2), lit("/"))
    query = substr(without_fragment, length(without_query) + 2)
    parameters = array_join(
        sort_array(regexp_extract_all(query, lit(_NON_TRACKING_PARAMETER), 1)), "&"
    )
    return concat_ws(
        "?",
        concat(regexp_replace(lower(origin), _DEFAULT_PORT, "$1$2"), lit("/"), path),
        when(query.rlike(_NON_TRACKING_PARAMETER), parameters),
    )


def url_key(url: ColumnOrName) -> Column:
    """Return the canonical key used to deduplicate equivalent URLs, or null if the URL is invalid."""
    return when(is_valid_url(url), valid_url_key(url))


def key_to_seed_url(key: ColumnOrName) -> Column:
    """Convert a key to a valid URL, dropping the slash of an empty path if the key exceeds `MAX_URL_CHARS`."""
    without_root_slash = regexp_replace(key, r"\A([^/]*+//[^/]*+)/(?=\?|\z)", "$1")
    return when(length(key) > MAX_URL_CHARS, without_root_slash).otherwise(
        as_column(key)
    )


def path_and_query(key: ColumnOrName) -> Column:
    """Return the path and query string of a URL key."""
    return substr(key, length(substring_index(key, "/", 3)) + 1)


def first_path_segment(key: ColumnOrName) -> Column:
    """Return the first path segment of a URL key, such as `news`, or an empty string for the root."""
    return regexp_extract(key, r"\A[^/]*+//[^/?]*+/([^/?]*+)", 1)


def _remove_dot_segments(url: Column) -> Column:
    """Resolve the `.` and `..` segments of an absolute URL. Return null if the resolved path is far too long.

    Segments are processed in reverse, tracking how many `..` segments have yet to remove a parent segment.
    """

    def make_state(pending_skips: Column, path: Column) -> Column:
        return struct(pending_skips.alias("pending"), path.alias("path"))

    def merge_segment(acc: Column, segment: Column) -> Column:
        pending_skips, path = acc["pending"], acc["path"]
        return (
            when(segment == "/.", acc)
            .when(segment == "/..", make_state(pending_skips + 1, path))
            .when(pending_skips > 0, make_state(pending_skips - 1, path))
            .when(
                length(path) <= MAX_URL_CHARS,
                make_state(pending_skips, concat(segment, path)),
            )
        )

    origin, path, suffix = (
        regexp_extract(url, _URL_PARTS, group) for group in (1, 2, 3)
    )
    segments = regexp_extract_all(
        regexp_replace(path, r"/\.\.?\z", "$0/"), lit("/[^/]*+"), 0
    )
    resolved_path = aggregate(
        reverse(segments), make_state(lit(0), lit("")), merge_segment
    )["path"]
    return when(
        url.contains("/.") & url.rlike(_DOT_SEGMENT),
        concat(origin, resolved_path, suffix),
    ).otherwise(url)


def resolve_link(base_url: ColumnOrName, href: ColumnOrName) -> Column:
    """Resolve a non-empty `href` against a valid, trimmed `base_url` per RFC 3986, section 5.2."""
    href = as_column(href)
    without_fragment = substring_index(base_url, "#", 1)
    without_query = substring_index(without_fragment, "?", 1)
    origin = substring_index(without_query, "/", 3)
    base_dir = when(without_query == origin, concat(origin, lit("/"))).otherwise(
        regexp_extract(without_query, r"(?s)\A.*/", 0)
    )
    prefix = (
        when(href.startswith("//"), substring_index(base_url, "/", 1))
        .when(href.startswith("/"), origin)
        .when(href.rlike(_ANY_SCHEME), "")
        .otherwise(base_dir)
    )
    return (
        when(href.startswith("?"), concat(without_query, href))
        .when(href.startswith("#"), concat(without_fragment, href))
        .otherwise(evaluate_once(concat(prefix, href), _remove_dot_segments))
    )


def matches_any_pattern(host: ColumnOrName, patterns: Sequence[str]) -> Column:
    """Return whether any pattern matches the whole host, ignoring case. `*` matches any sequence of characters."""
    if not patterns:
        return lit(False)
    alternatives = "|".join(
        ".*".join(map(re.escape, pattern.split("*"))) for pattern in patterns
    )
    return as_column(host).rlike(rf"(?i)\A(?:{alternatives})\z")


@dataclass(frozen=True)
class DomainPatterns:
    """Host patterns that define the crawl scope. Exclusions take precedence over inclusions."""

    include: Sequence[str] = ("*.example", "*.example.org", "*.example.net")
    exclude: Sequence[str] = ("ads.*", "*.parked.example")

    def verdict(self, host: ColumnOrName) -> Column:
        """Classify the host as `excluded`, `included` or `unmatched`."""
        return (
            when(matches_any_pattern(host, self.exclude), "excluded")
            .when(matches_any_pattern(host, self.include), "included")
            .otherwise("unmatched")
        )

    def admits(self, host: ColumnOrName) -> Column:
        """Return whether the host is in the crawl scope."""
        return matches_any_pattern(host, self.include) & ~matches_any_pattern(
            host, self.exclude
        )
