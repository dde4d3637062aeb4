"""Strict parsing of untrusted JSON.

`from_json` accepts trailing content and can drop the rest of a document after a single type mismatch. This module
parses each document into a variant and then casts it to the declared schema: a malformed document becomes null, while
a schema mismatch nulls only the affected value. Declare a field as `variant` where its JSON type matters, and read it
with `json_string`, `json_integer` or `is_json_true`.
"""

from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    flatten,
    floor,
    from_json,
    greatest,
    length,
    lit,
    regexp_extract_all,
    schema_of_variant,
    sha2,
    sort_array,
    struct,
    to_json,
    transform,
    try_element_at,
    try_variant_get,
    when,
)

from webcorpus.functions.basics import (
    ColumnOrName,
    evaluate_once,
    coalesce_false,
    running_totals,
)

_NO_LIMIT = str(2**31 - 1)
_STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": _NO_LIMIT,
    "maxNumLen": _NO_LIMIT,
}
# The parser's remaining limits are 1,000 levels of nesting and 50,000 characters in a key.
_MAX_DEPTH = 1000
_LAYER_DEPTH = 900
_MAX_KEY_LENGTH = 50_000
# Matches a string with an optional trailing colon, a bracket, or a run of any other characters.
_TOKEN = r'(?s)"(?:[^"\\]++|\\.?)*+"?(?:[ \t\r\n]*+:)?|[\[\]{}]|[^"\[\]{}]++'


def parse_document(text: ColumnOrName, schema: str) -> Column:
    """Parse JSON into `schema`. Return null unless the text is one well-formed document of that top-level type.

    String length, number length and nesting depth are bounded only by the 128 MB variant limit. However, in documents
    nested over 1,000 levels deep, arrays and objects beyond level 900 are read as empty. Keys longer than 50,000
    characters are also read as empty.
    """
    return try_variant_get(
        _parse_variant_cached(text) if isinstance(text, str) else _parse_variant(text),
        "$",
        schema,
    )


@cache
def _parse_variant_cached(name: str) -> Column:
    """Cache the parse expression by column name, as it is slow to build and most jobs parse the same few columns."""
    return _parse_variant(col(name))


def _parse_variant(text: Column) -> Column:
    # The parser stops after the first value, so append a sentinel to detect trailing content. The sentinel is the
    # hash of the text itself, so the input cannot forge it.
    def parse_strict(json_text: Column, sentinel: Column) -> Column:
        def is_sentinel(elements: Column, position: int) -> Column:
            return to_json(try_element_at(elements, lit(position))) == sentinel

        parsed = from_json(
            concat(lit("["), json_text, lit(","), sentinel, lit("]")),
            "array<variant>",
            _STRICT_OPTIONS,
        )
        return evaluate_once(
            parsed,
            lambda elements: when(
                is_sentinel(elements, 2) & is_sentinel(elements, -1), elements[0]
            ),
        )

    def parse_with_fallback(document: Column, sentinel: Column) -> Column:
        fallback = when(
            length(document) > _MAX_DEPTH,
            parse_strict(_split_into_layers(document, sentinel), sentinel),
        )
        return coalesce(parse_strict(document, sentinel), fallback)

    def parse_with_sentinel(document: Column) -> Column:
        return evaluate_once(
            concat(lit('"'), sha2(document, 256), lit('"')),
            lambda sentinel: parse_with_fallback(document, sentinel),
        )

    return evaluate_once(text, parse_with_sentinel)


def _split_into_layers(document: Column, sentinel: Column) -> Column:
    """Split deeply nested JSON into comma-separated layers that fit within the parser's depth limit.

    The output lists the document with its deep containers emptied, the sentinel, and then the extracted containers,
    emptied in the same way. It is well-formed if and only if the document is, and nests only `_LAYER_DEPTH` deep.
    """

    def depth_delta(token: Column) -> Column:
        return when(token.isin("[", "{"), 1).when(token.isin("]", "}"), -1).otherwise(0)

    def assign_to_layers(token: Column, index: Column, depth_after: Column) -> Column:
        outer_depth = depth_after - greatest(depth_delta(token), lit(0))
        layer = greatest(floor((outer_depth - 1) / _LAYER_DEPTH), lit(0))
        sanitized_token = when(
            token.endswith(":") & (length(token) > _MAX_KEY_LENGTH), '"":'
        ).otherwise(token)
        # Brackets at a layer boundary are emitted in both the parent and child layers.
        boundary_token = when(
            (outer_depth > 0)
            & (outer_depth % _LAYER_DEPTH == 0)
            & (depth_delta(token) != 0),
            token,
        )
        boundary_token = when(
            depth_delta(token) > 0, concat(lit(","), boundary_token)
        ).otherwise(boundary_token)
        return array(
            make_fragment(2 * layer, index, sanitized_token),
            make_fragment(2 * layer + 2, index, boundary_token),
        )

    def make_fragment(rank: Column, index: Column, text: Column) -> Column:
        return struct(
            rank.cast("bigint").alias("rank"), index.alias("place"), text.alias("text")
        )

    def assemble_layers(tokens: Column, depths: Column) -> Column:
        fragments = flatten(
            transform(
                tokens,
                lambda token, index: assign_to_layers(token, index, depths[index]),
            )
        )
        with_sentinel = array_append(
            fragments, make_fragment(lit(1), lit(0), concat(lit(","), sentinel))
        )
        return array_join(sort_array(with_sentinel)["text"], "")

    return evaluate_once(
        regexp_extract_all(document, lit(_TOKEN), 0),
        lambda tokens: evaluate_once(
            running_totals(transform(tokens, depth_delta)),
            lambda depths: assemble_layers(tokens, depths),
        ),
    )


def is_json_object(value: Column) -> Column:
    """Return whether a variant is a JSON object."""
    return try_variant_get(value, "$", "struct<>").isNotNull()


def is_json_true(value: Column) -> Column:
    """Return whether a variant is JSON `true`, as opposed to `"true"` or 1. Never null."""
    return coalesce_false(to_json(value) == "true")


def json_string(value: Column) -> Column:
    """Return a variant's string value, or null for any other type."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def json_integer(value: Column, integer_type: str = "bigint") -> Column:
    """Return a variant's integer value, or null for any other type or on overflow."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast(integer_type))


def json_strings(values: Column) -> Column:
    """Extract the strings from an array of variants, dropping other types."""
    return array_compact(transform(values, json_string))
