"""Tests for column functions on hand-picked values. The malformed markup and JSON are synthetic."""

import time
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, transform

from tests.support.tables import create_df
from webcorpus.functions import html, tags, times, urls
from webcorpus.functions.jsons import parse_document


@pytest.fixture
def apply(spark):
    """Return a helper that applies a column function and maps each input value to its result."""

    def evaluate(column_fn, values, value_type="string"):
        df = create_df(spark, f"value {value_type}", [(value,) for value in values])
        return dict(df.select("value", column_fn(col("value"))).collect())

    return evaluate


def test_url_key_is_canonical_and_idempotent(apply):
    expected = {
        " HTTPS://A.Example:443/News/?b=2&utm_x=1&a=1&ref=z#top ": "https://a.example/News?a=1&b=2",
        "http://a_b.example:443": "http://a_b.example:443/",
        "http://www.a.example:80//?&": "http://www.a.example/",
        "https://a.example?next=/x/": "https://a.example/?next=/x/",
        "https://a.example/a/../%7E": "https://a.example/a/../%7E",
        "https://nodot/": None,
    }
    assert apply(urls.url_key, expected) == expected
    assert apply(lambda url: urls.url_key(urls.url_key(url)), expected) == expected


def test_resolve_link_matches_rfc_3986_examples(apply):
    expected = {
        "g:h": "g:h",
        "./g": "http://a/b/c/g",
        "g/": "http://a/b/c/g/",
        "//g": "http://g",
        "?y": "http://a/b/c/d;p?y",
        "#s": "http://a/b/c/d;p?q#s",
        ";x": "http://a/b/c/;x",
        ".": "http://a/b/c/",
        "..": "http://a/b/",
        "../../../g": "http://a/g",
        "/./g": "http://a/g",
        "..g": "http://a/b/c/..g",
        "./g/.": "http://a/b/c/g/",
        "g;x=1/../y": "http://a/b/c/y",
        "g?y/../x": "http://a/b/c/g?y/../x",
    }
    assert (
        apply(lambda href: urls.resolve_link(lit("http://a/b/c/d;p?q"), href), expected)
        == expected
    )


def test_oversized_link_resolves_if_segments_cancel_out(apply):
    child_segments = "x/" * 200_000
    parent_segments = "../" * 200_000
    resolved = apply(
        lambda href: urls.resolve_link(lit("http://a/b/"), href),
        [f"{child_segments}{parent_segments}g", f"{child_segments}../g"],
    )
    assert list(resolved.values()) == ["http://a/b/g", None]


def test_domain_patterns_match_whole_hosts_literally(apply):
    patterns = urls.DomainPatterns(include=["*.Example", "a+b.test"], exclude=["ads.*"])
    expected = {
        "x.y.example": "included",
        "a+b.test": "included",
        "aab.test": "unmatched",
        "x.example.com": "unmatched",
        "ads.x.example": "excluded",
    }
    assert apply(patterns.verdict, expected) == expected


def test_parse_document_rejects_malformed_json_and_trailing_content(apply):
    trailing_content_docs = [
        '{"a": 1}' + suffix for suffix in (" x", '{"a": 2}', ", 2", "]")
    ]
    invalid_docs = [
        *trailing_content_docs,
        "{'a': 1}",
        '{"a": 1,}',
        '[{"a": 1}]',
        "",
        None,
    ]
    expected = {
        **dict.fromkeys(invalid_docs),
        ' {"a": 1}\n': 1,
        '{"a": 1, "a": 2}': 2,
        '{"b": 1, "a": 3}': 3,
    }
    assert (
        apply(
            lambda text: parse_document(text, "struct<b: array<int>, a: int>")["a"],
            expected,
        )
        == expected
    )


def test_parse_document_validates_json_exceeding_parser_limits(apply):
    def nest_json(inner: str, depth: int = 2500) -> str:
        return '[0, {"k]": ' * depth + inner + "}, []]" * depth

    valid = [
        nest_json('"[\\""'),
        nest_json("1", 450),
        nest_json("[[1]]", 900),
        "9" * 2000,
        '{"%s": 1}' % ("k" * 60_000),
    ]
    invalid = [
        nest_json("oops"),
        nest_json("[1}"),
        nest_json("[1,]"),
        nest_json("1")[:-1],
        nest_json("1") + "]",
        nest_json("NaN", 1),
    ]
    expected = {
        f'{{"ignored": {value}, "a": 1}}': 1 if value in valid else None
        for value in valid + invalid
    }
    expected |= {
        f'{{"a": 1}}, {nest_json("1")}': None,
        '{"a": 1},"end of document"] junk': None,
    }
    assert list(
        apply(
            lambda text: parse_document(text, "struct<a: int>")["a"], expected
        ).values()
    ) == [*expected.values()]


@pytest.mark.parametrize(
    "piece",
    [
        "<",
        "<a ",
        '<a b="',
        "<a b='x' ",
        "<!--",
        "<script>",
        "<h1>",
        "<title ",
        "</head ",
        "=",
    ],
)
def test_pathological_html_is_scanned_in_linear_time(spark, piece):
    page = col("page")
    scan_exprs = [
        html.plain_text(html.after_head(page)),
        html.strip_boilerplate(page),
        html.first_element_text(page, "h1"),
        html.first_element_text(page, "title"),
        transform(
            html.start_tags(concat(page, lit(">")), "a"),
            lambda tag: html.attribute(tag, "href"),
        ),
        html.start_tags(page, "a"),
        html.attribute_values(page, "a", "b"),
        html.script_bodies(page, "application/ld+json"),
    ]
    pages_df = create_df(spark, "page string", [(piece * 400_000,)])
    start_time = time.monotonic()
    pages_df.select(F.hash(*scan_exprs)).collect()
    # A quadratic scan of this page would take many minutes.
    assert time.monotonic() - start_time < 60


def test_time_functions_ignore_dst_and_support_pre_epoch_timestamps(apply):
    dst_gap_ts = datetime(2025, 3, 9, 2, 34, 59, 999_999)
    pre_epoch_ts = datetime(1969, 12, 31, 23, 59, 59, 1)

    def evaluate(column_fn):
        return list(
            apply(column_fn, [dst_gap_ts, pre_epoch_ts], "timestamp_ntz").values()
        )

    period_starts = [datetime(2025, 3, 9, 2, 30), datetime(1969, 12, 31, 23, 55)]
    assert (
        evaluate(lambda ts: times.period_start(times.period_index(ts, 300), 300))
        == period_starts
    )
    assert evaluate(times.week_of) == [date(2025, 3, 3), date(1969, 12, 29)]
    assert evaluate(lambda ts: times.as_utc_time(times.as_instant(ts))) == [
        dst_gap_ts,
        pre_epoch_ts,
    ]


def test_tag_functions_treat_null_tags_as_empty(spark):
    resource_tags = [{"Key": "team", "Value": "crawl"}, {"Key": "Team", "Value": None}]
    resources_df = create_df(
        spark,
        "tags array<struct<Key: string, Value: string>>",
        [(resource_tags,), (None,)],
    )
    result_df = resources_df.select(
        tags.has_tag("tags", "team", ["crawl", "index"]),
        tags.tag_values("tags", "Team"),
        tags.matching_tag_keys("tags", lit(["Team", "cost"])),
    )
    assert list(map(tuple, result_df.collect())) == [
        (True, [], ["Team"]),
        (False, [], []),
    ]
