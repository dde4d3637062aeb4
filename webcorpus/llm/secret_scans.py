"""Credential detection and redaction in pure Spark SQL.

Each rule's regular expression runs only on the candidate documents selected by a trigram index. A rule with no
required trigram scans all documents.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    col,
    concat,
    concat_ws,
    lit,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from webcorpus.functions.basics import evaluate_once, running_totals
from webcorpus.llm.frames import text_or_empty, unique_column_name, with_struct_fields
from webcorpus.llm.spans import mask_spans
from webcorpus.llm.trigrams import (
    posting_bit,
    posting_block,
    build_index,
    candidates,
    build_trigram_query,
)
from webcorpus.operators.frames import broadcast_if_small
from webcorpus.sources.scratch import materialize

MASK = "[REDACTED]"


@dataclass(frozen=True)
class Rule:
    """A detection rule for one kind of secret. `pattern` is a Java regex that must not match the empty string.

    Matches are found left to right, without overlap. The secret is capture `group`, which must end the match, and is
    ignored if shorter than `min_length`. The reported span covers the secret, or the full match if `whole_match` is set.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False


# Values assigned to a credential-like name, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
        whole_match=True,
    ),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)

# Publicly documented key and token formats.
RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:\s*+[A-Za-z0-9+/=]++(?=[\r\n-]|$))*+",
    ),
    Rule("github_token", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("stripe_key", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("google_key", r"\bAIza[A-Za-z0-9_-]{35}"),
    Rule(
        "web_token",
        r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}+\.eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}",
    ),
    Rule(
        "bearer",
        r"(?i)authorization: bearer ([A-Za-z0-9+/_.=~-]+)",
        group=1,
        min_length=16,
    ),
    Rule("url_password", r"://[^\s:/@]++:([^\s/@]++)(?=@)", group=1),
)


def with_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Add a `secrets` column with the `kind`, `start` and `end` (0-based code points, end exclusive) of every finding
    in the text, sorted by start and then rule order. Spans of different kinds may overlap.

    `index` is an optional stored `build_index` result for these documents. All rows are preserved. Null and empty texts
    have no findings, rows with a null doc_id are scanned by all rules, and an existing `secrets` column is replaced.
    """
    flagged_df, secret_spans, temp_columns = _scan_for_secrets(docs, rules, index)
    return with_struct_fields(flagged_df, struct(secret_spans.alias("secrets"))).drop(
        *temp_columns
    )


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    index: DataFrame | None = None,
    mask: str = MASK,
) -> DataFrame:
    """Replace each secret that `with_secrets` finds in `text` with `mask`, preserving all rows.

    The rest of a match, such as the name in an assignment, is left unchanged. Null text stays null.
    """
    flagged_df, secret_spans, temp_columns = _scan_for_secrets(
        docs, [replace(rule, whole_match=False) for rule in rules], index
    )
    return flagged_df.withColumn(
        "text",
        evaluate_once(secret_spans, lambda spans: mask_spans(col("text"), spans, mask)),
    ).drop(*temp_columns)


def listed(spans: Column) -> Column:
    """Format spans as a comma-separated string of `kind:start:end`."""
    formatted = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(formatted, ",")


def _scan_for_secrets(
    docs: DataFrame, rules: Sequence[Rule], index: DataFrame | None
) -> tuple[DataFrame, Column, list[str]]:
    """Return the documents with temporary candidate columns, the secret spans expression, and those columns' names."""
    rule_columns = [unique_column_name(docs, f"rule_{i}") for i in range(len(rules))]
    queries = {
        name: query
        for name, rule in zip(rule_columns, rules)
        if (query := build_trigram_query(rule.pattern))
    }
    temp_columns = [unique_column_name(docs, "block"), *queries]
    flagged_df = docs
    if queries:
        blocks_df = materialize(
            candidates(build_index(docs) if index is None else index, queries)
        ).toDF(*temp_columns)
        flagged_df = docs.join(
            broadcast_if_small(blocks_df),
            posting_block("doc_id") == col(temp_columns[0]),
            "left",
        )

    def apply_rule(rule_index: int, rule: Rule) -> Column:
        has_match = text_or_empty().rlike(rule.pattern)
        if rule_columns[rule_index] in queries:
            is_candidate = (
                zeroifnull(rule_columns[rule_index]).bitwiseAND(posting_bit("doc_id"))
                != 0
            )
            has_match = (col("doc_id").isNull() | is_candidate) & has_match
        return when(
            has_match, _find_match_spans(text_or_empty(), rule, rule_index)
        ).otherwise(array())

    def drop_rank(span: Column) -> Column:
        return struct(*(span[field].alias(field) for field in ("kind", "start", "end")))

    secret_spans = concat(
        *(apply_rule(rule_index, rule) for rule_index, rule in enumerate(rules))
    )
    return flagged_df, transform(sort_array(secret_spans), drop_rank), temp_columns


def _find_match_spans(text: Column, rule: Rule, rule_index: int) -> Column:
    """Compute match spans from running totals of match and gap lengths, since Spark does not report match positions."""

    def get_group_lengths(group: int) -> Column:
        return transform(
            regexp_extract_all(text, lit(rule.pattern), group),
            lambda match: F.length(match),
        )

    def build_span(end: Column, length: Column) -> Column:
        start = (end - length).alias("start")
        kind = lit(rule.kind).alias("kind")
        return struct(start, lit(rule_index).alias("rank"), end.alias("end"), kind)

    def apply_min_length(span: Column, secret_length: Column) -> Column:
        return when(secret_length >= rule.min_length, span)

    end_deltas = zip_with(
        split(text, rule.pattern),
        get_group_lengths(0),
        lambda gap, match_length: F.length(gap) + match_length,
    )
    spans = zip_with(
        running_totals(array_compact(end_deltas)),
        get_group_lengths(0 if rule.whole_match else rule.group),
        build_span,
    )
    return array_compact(
        zip_with(spans, get_group_lengths(rule.group), apply_min_length)
    )
