"""An inverted trigram index, with Boolean queries derived from regular expressions (Cox, 2012).

Documents are grouped into blocks of 64 ids. A posting consists of a trigram, a block, and a bitmap of the block's
documents that contain the trigram. Intersections and unions are therefore bitwise operations per block, and the full
posting list of a frequent trigram is never collected. Trigrams are lowercased, so one index serves all rules.
"""

import operator
import re
import warnings
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from re import _parser as syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    explode,
    greatest,
    length,
    lit,
    lower,
    pmod,
    regexp_replace,
    shiftright,
    substring,
    transform,
    when,
)

from webcorpus.llm.frames import text_or_empty

_BLOCK_BITS = 6
_CHUNK_BYTES = 1024
_MAX_EXPANSIONS = 8
# Syntax that Java and Python parse differently: nested and intersected classes, octal escapes, the Unicode case flag.
_JAVA_ONLY_SYNTAX = re.compile(r"\[(?:\\.|[^\]\\])*(?:\[|&&)|\\0|\(\?[a-z]*u")


@dataclass(frozen=True)
class Query:
    """A Boolean AND or OR over trigrams and subqueries."""

    needs_all: bool
    parts: tuple["Query | str", ...]

    def trigrams(self) -> set[str]:
        """Return all trigrams in the query and its subqueries."""
        return set().union(
            *(
                {part} if isinstance(part, str) else part.trigrams()
                for part in self.parts
            )
        )

    def evaluate(self, get_bitmap: Callable[[str], Column]) -> Column:
        """Combine the bitmaps that `get_bitmap` returns for each trigram using bitwise AND and OR."""
        bitmaps = (
            get_bitmap(part) if isinstance(part, str) else part.evaluate(get_bitmap)
            for part in self.parts
        )
        return reduce(
            lambda a, b: a.bitwiseAND(b) if self.needs_all else a.bitwiseOR(b), bitmaps
        )


def build_trigram_query(pattern: str) -> Query | None:
    """Build a query that every matching text satisfies. Return None if no trigram is required or the syntax is unsupported."""
    if _JAVA_ONLY_SYNTAX.search(pattern):
        return None
    try:
        with warnings.catch_warnings(action="error"):
            return _build_sequence_query(syntax.parse(pattern))
    except (re.error, FutureWarning):
        return None


def build_index(docs: DataFrame) -> DataFrame:
    """Build the postings (`trigram`, `block`, `documents`) for all texts. Rows with a null doc_id are not indexed.

    Persist the index for repeated searches. If it is queried directly, only the requested postings are computed.
    """
    normalized = lower(regexp_replace(text_or_empty(), r"[^\x00-\x7F]+", "?")).cast(
        "binary"
    )
    valid_docs = docs.filter(col("doc_id").isNotNull())
    texts = valid_docs.select(
        posting_block("doc_id").alias("block"),
        posting_bit("doc_id").alias("bit"),
        normalized.alias("bytes"),
    )
    starts = F.sequence(lit(1), greatest(length("bytes"), lit(1)), lit(_CHUNK_BYTES))
    overlapping_chunks = transform(
        starts, lambda start: substring("bytes", start, _CHUNK_BYTES + 2)
    )
    return (
        texts.select("block", "bit", explode(overlapping_chunks).alias("piece"))
        .filter(length("piece") >= 3)
        .select("*", explode(F.sequence(lit(1), length("piece") - 2)).alias("start"))
        .groupBy(
            substring("piece", col("start"), 3).cast("string").alias("trigram"), "block"
        )
        .agg(bit_or("bit").alias("documents"))
    )


def candidates(index: DataFrame, queries: Mapping[str, Query]) -> DataFrame:
    """Return each `block` that has candidates, with a bitmap column of matching documents named after each query."""
    query_trigrams = sorted(
        set().union(*(query.trigrams() for query in queries.values()))
    )

    def get_bitmap(trigram: str) -> Column:
        return bit_or(when(col("trigram") == trigram, col("documents")).otherwise(0))

    match_bitmaps = (
        query.evaluate(get_bitmap).alias(name) for name, query in queries.items()
    )
    blocks = (
        index.filter(col("trigram").isin(query_trigrams))
        .groupBy("block")
        .agg(*match_bitmaps)
    )
    return blocks.filter(reduce(operator.or_, (col(name) != 0 for name in queries)))


def posting_block(doc_id: str) -> Column:
    """Return the id of the block that contains a document."""
    return shiftright(col(doc_id).cast("bigint"), _BLOCK_BITS)


def posting_bit(doc_id: str) -> Column:
    """Return a document's bitmask within its block."""
    bit_position = pmod(col(doc_id).cast("bigint"), lit(1 << _BLOCK_BITS)).cast("int")
    return call_function("shiftleft", lit(1).cast("bigint"), bit_position)


def _all_of(parts: Iterable[Query | str | None]) -> Query | None:
    required = tuple(part for part in parts if part)
    return Query(True, required) if required else None


def _any_of(parts: Iterable[Query | None]) -> Query | None:
    alternatives = tuple(parts)
    return Query(False, alternatives) if all(alternatives) else None


def _build_literals_query(literals: set[str]) -> Query | None:
    return _any_of(
        _all_of(text[i : i + 3] for i in range(len(text) - 2))
        for text in sorted(literals)
    )


def _build_sequence_query(sequence: Iterable[tuple]) -> Query | None:
    """Build a query for a sequence, concatenating adjacent elements with few expansions since trigrams can span them."""
    parts, literals = [], {""}
    for opcode, value in sequence:
        expansions = _expand_element(opcode, value)
        if expansions and len(literals) * len(expansions) <= _MAX_EXPANSIONS:
            literals = {left + right for left in literals for right in expansions}
            continue
        parts.append(_build_literals_query(literals))
        literals = expansions or {""}
        if opcode is syntax.SUBPATTERN:
            parts.append(_build_sequence_query(value[-1]))
        elif opcode is syntax.BRANCH:
            parts.append(_any_of(map(_build_sequence_query, value[-1])))
        elif (
            opcode in (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT)
            and value[0] > 0
        ):
            parts.append(_build_sequence_query(list(value[-1]) * min(value[0], 3)))
    return _all_of([*parts, _build_literals_query(literals)])


def _expand_element(opcode: object, value) -> set[str] | None:
    """Return all strings a parsed regex element can match, lowercased, or None if they are not a small ASCII set."""
    if opcode is syntax.LITERAL:
        alternatives = [{chr(value).lower()} if 0x20 <= value < 0x7F else None]
    elif opcode is syntax.RANGE and value[1] - value[0] < _MAX_EXPANSIONS:
        alternatives = [
            _expand_element(syntax.LITERAL, code)
            for code in range(value[0], value[1] + 1)
        ]
    elif opcode is syntax.IN:
        alternatives = [_expand_element(*member) for member in value]
    elif opcode is syntax.BRANCH:
        alternatives = [_expand_sequence(branch) for branch in value[-1]]
    elif opcode is syntax.SUBPATTERN:
        alternatives = [_expand_sequence(value[-1])]
    elif opcode is syntax.MAX_REPEAT and value[1] <= 3:
        alternatives = [
            _expand_sequence(list(value[-1]) * repeats)
            for repeats in range(value[0], value[1] + 1)
        ]
    else:
        return None
    expansions = set().union(*alternatives) if all(alternatives) else None
    return expansions if expansions and len(expansions) <= _MAX_EXPANSIONS else None


def _expand_sequence(sequence: Iterable[tuple]) -> set[str] | None:
    literals = {""}
    for element in sequence:
        expansions = _expand_element(*element)
        if not expansions or len(literals) * len(expansions) > _MAX_EXPANSIONS:
            return None
        literals = {left + right for left in literals for right in expansions}
    return literals
