"""Test the indexed secret scan against Python's regular expressions. All credentials are fake test values."""

import re
from hashlib import sha256
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import documents, odd_rows, prose, with_conflicting_columns
from tests.support.compare import assert_same_rows
from tests.support.plans import get_physical_plan
from webcorpus.llm.queries import secret_findings
from webcorpus.llm.secret_scans import RULES, Rule, redact_secrets, with_secrets
from webcorpus.llm.trigrams import build_index, candidates, build_trigram_query
from webcorpus.sources.scratch import materialize

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
BASE_SECRET_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 8),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]
PATTERNS = [r"a(bc|de)f{2}g?h", r"(?i)(abc)+x[yz]w", r"ab[^c]def|ghi", r"(abc|d)ef"]
PATTERNS += [r"ab(?!x)cde", r"é(ab){2,}c", r"a[b-d]e"]


def base_spans(text):
    """Return the kind, start and end of each secret matched by the base rules, ordered by position."""
    matches = [
        (match.start(), rank, match.end(), kind)
        for rank, (kind, pattern, group, min_length) in enumerate(BASE_SECRET_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [
        {"kind": kind, "start": start, "end": end}
        for start, _, end, kind in sorted(matches)
    ]


def satisfies(text, query):
    if isinstance(query, str):
        return query in text.lower()
    return (all if query.needs_all else any)(
        satisfies(text, part) for part in query.parts
    )


@pytest.mark.parametrize("pattern", [*PATTERNS, *(rule.pattern for rule in RULES[:2])])
@settings(deadline=None, database=None, max_examples=30)
@given(data=st.data())
def test_every_regex_match_satisfies_trigram_query(pattern, data):
    query = build_trigram_query(pattern)
    assert satisfies(data.draw(st.from_regex(re.compile(pattern, re.ASCII))), query)
    assert not satisfies("nothing to find", query)


@pytest.mark.parametrize(
    "pattern",
    ["[0-9a-f]{32,}", "abc|d", "(abc)?", "ab.cd", r"\p{L}abc", "[a[b]]cd", "[a&&b]cde"],
)
def test_patterns_without_required_trigram_have_no_query(pattern):
    assert build_trigram_query(pattern) is None


def test_index_returns_only_documents_with_all_trigrams(spark):
    rows = [
        (0, "the NEEDLE"),
        (1, "needy handle"),
        (2, "need, edle"),
        (63, "x" * 1021 + "needle"),
        (-1, "éneedle"),
    ]
    result_df = candidates(
        materialize(build_index(documents(spark, rows))),
        {"hits": build_trigram_query("needle")},
    )
    assert_same_rows(result_df, [(0, 0b101 - 2**63), (-1, -(2**63))])


def test_spans_match_brute_force(spark):
    rng = Random(0)
    parts = [
        "password",
        "TOKEN",
        "api_Key",
        "apikey",
        "ſecret",
        "=",
        ": ",
        " ",
        '"',
        "'",
        "AKIA",
        "MADEUP0123",
        "👍é\n",
    ]
    parts += ["0123456789abcdef"] * 3 + ["secret="] * 2
    rows = [(doc_id, "".join(rng.choices(parts, k=40))) for doc_id in range(300)]
    rows += [
        *odd_rows(),
        (None, "token=madeup-value"),
        (7, "passwd:12345678"),
        (400, "é token=12345678 " * 20_000),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "secrets", "block", "rule_0", "trigram"
    )
    result_df = with_secrets(docs_df)
    assert_same_rows(
        result_df.select("doc_id", "secrets"),
        [(doc_id, base_spans(text)) for doc_id, text in rows],
    )
    assert not re.search("Python|Arrow", get_physical_plan(result_df))
    assert (
        with_secrets(redact_secrets(docs_df)).filter("size(secrets) > 0").count() == 0
    )


def test_assignment_span_includes_key_name(spark, tmp_path):
    # Each case is (text, counts, base spans, additional spans). The credentials are fake.
    cases = [
        ('👍 Token = "madeup-value"', (1, 0, 0), ["assign:2:23"], []),
        ("password=1234567 passwd:12345678", (1, 0, 0), ["assign:17:32"], []),
        ("api_key:" + "ab12" * 8, (1, 0, 1), ["assign:0:40", "hex:8:40"], []),
        ("secret=AKIA" + "MADEUP" * 2, (1, 1, 0), ["assign:0:23", "access:7:23"], []),
        (
            "token=12345678 db://me:made-up@host.example/",
            (1, 0, 0),
            ["assign:0:14"],
            ["url_password:23:30"],
        ),
        (None, (0, 0, 0), [], []),
    ]
    documents(spark, [(n, case[0]) for n, case in enumerate(cases)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    expected = [
        (
            n,
            *counts,
            sha256(",".join(base).encode()).hexdigest(),
            ",".join(base + additional),
        )
        for n, (_, counts, base, additional) in enumerate(cases)
    ]
    assert_same_rows(secret_findings(spark, str(tmp_path)), expected)


def test_redacts_additional_secret_types_and_preserves_other_text(spark):
    secrets = {
        "private_key": "-----BEGIN RSA "
        + "PRIVATE KEY-----\nbWFkZSB1cA==\nbWFkZSB1cA==",
        "github_token": "ghp" + "_" + "MadeUp" * 6,
        "slack_token": "xoxb" + "-made-up-0000",
        "stripe_key": "sk" + "_live_" + "MadeUp" * 4,
        "google_key": "AI" + "za" + "madeUp_" * 5,
        "web_token": ".".join(["eyJ" + "MadeUp" * 2] * 3),
    }
    cases = [
        (f"é {secret}\n-- end", "é [REDACTED]\n-- end") for secret in secrets.values()
    ]
    cases += [
        ("db://me:made-up@host.example/", "db://me:[REDACTED]@host.example/"),
        (None, None),
        (prose(1), prose(1)),
    ]
    cases += [
        ("Authorization: Bearer " + "madeup" * 4, "Authorization: Bearer [REDACTED]")
    ]
    cases += [(f'api_key = "{"ab12" * 10}"', 'api_key = "[REDACTED]"')]
    docs_df = with_conflicting_columns(
        documents(spark, [(n, text) for n, (text, _) in enumerate(cases)]), "secrets"
    )
    assert_same_rows(
        redact_secrets(docs_df),
        [(n, text, "mine", "mine") for n, (_, text) in enumerate(cases)],
    )


def test_verifies_only_candidates_from_prebuilt_index(spark):
    docs_df = documents(spark, [(1, "pin 1234"), (2, "pin 5678")])
    rules = [Rule("pin", r"pin (\d+)", 1), Rule("8", "8")]
    result_df = with_secrets(
        docs_df, rules, index=materialize(build_index(docs_df.filter("doc_id = 1")))
    )
    assert_same_rows(
        result_df.select("doc_id", "secrets.kind"), [(1, ["pin"]), (2, ["8"])]
    )
    assert with_secrets(documents(spark, [])).collect() == []
