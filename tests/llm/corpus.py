"""Synthetic test documents covering typical inputs and edge cases."""

import re
from functools import cache
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support.tables import create_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string"
TOKEN_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

_SYLLABLES = "ba be do fi gu ka le mi no pé ra su ti vö wa zu".split()
_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def words(seed: object, num_words: int) -> list[str]:
    rng = Random(str(seed))
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    ]


def prose(seed: object, num_words: int = 80) -> str:
    """Generate text with ten words per sentence and three sentences per line."""
    tokens = words(seed, num_words)
    sentences = [
        " ".join(tokens[start : start + 10]).capitalize() + "."
        for start in range(0, num_words, 10)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 3]) for start in range(0, len(sentences), 3)
    )


@cache
def odd_rows() -> list[tuple]:
    """Return edge cases: null IDs and texts, empty, blank and very long texts, unusual characters, ties and duplicates."""
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c ",
        "a",
        "ÀB İ ǅ Σ\xa0non\u2003breaking ▁mark 漢字 👩\u200d👩\u200d👧 \x00\x1f\x7f end\u0085",
        "  two  spaces\n\n\nit's  we'll'd <|endoftext|> x'  \n y\r\n",
        "x" * 30_000,
        "again " * 5_000,
        prose("long", 120_000),
        prose("tie"),
        prose("tie"),
    ]
    rows = list(enumerate(texts, 1000))
    return [
        *rows,
        rows[-1],
        (None, prose("no id")),
        (None, None),
        (-(2**63), prose("least")),
        (2**63 - 1, "z"),
    ]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return create_df(spark, DOCUMENTS_SCHEMA, rows)


def with_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add columns with the given names, and one whose name needs quoting."""
    return df.withColumns({name: lit("mine") for name in (*column_names, "a.b c")})
