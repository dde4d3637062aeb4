"""Common column expressions shared by all domains."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    btrim,
    coalesce,
    col,
    element_at,
    flatten,
    greatest,
    lit,
    nanvl,
    nullif,
    pmod,
    replace,
    sequence,
    sha2,
    size,
    split,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

ColumnOrName = Column | str

PLAIN_DECIMAL = r"\A(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)\z"

_BLOCK_SIZE = 256


def as_column(column: ColumnOrName) -> Column:
    """Accept a column or its name, as the built-in functions do."""
    return col(column) if isinstance(column, str) else column


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to an expensive `value`, evaluating it only once even if `func` references it repeatedly."""
    return transform(array(value), func)[0]


def running_totals(amounts: Column) -> Column:
    """Return the cumulative sums of an integer array, computed in blocks because each append copies the array."""

    def prefix_sums(values: Column) -> Column:
        return aggregate(
            values,
            array(lit(0)),
            lambda acc, x: array_append(acc, element_at(acc, -1) + x),
        )

    def sum_blocks(values: Column) -> Column:
        starts = sequence(lit(1), greatest(size(values), lit(1)), lit(_BLOCK_SIZE))
        return transform(
            starts, lambda start: prefix_sums(F.slice(values, start, _BLOCK_SIZE))
        )

    def add_offset(block: Column, offset: Column) -> Column:
        return transform(F.slice(block, 2, _BLOCK_SIZE), lambda total: total + offset)

    def merge_blocks(block_sums: Column) -> Column:
        offsets = prefix_sums(
            transform(block_sums, lambda block: element_at(block, -1))
        )
        return flatten(
            zip_with(block_sums, F.slice(offsets, 1, size(block_sums)), add_offset)
        )

    return evaluate_once(evaluate_once(amounts, sum_blocks), merge_blocks)


def coalesce_false(condition: ColumnOrName) -> Column:
    """Replace null with false."""
    return coalesce(condition, lit(False))


def coalesce_zero(number: ColumnOrName) -> Column:
    """Replace null with 0."""
    return coalesce(number, lit(0))


def coalesce_empty_array(values: ColumnOrName) -> Column:
    """Replace null with an empty array."""
    return coalesce(values, array())


def null_if_empty(text: ColumnOrName) -> Column:
    """Replace an empty string with null."""
    return nullif(text, lit(""))


def null_if_nan(number: ColumnOrName) -> Column:
    """Replace NaN with null."""
    return nanvl(number, lit(None))


def trim_blanks(text: ColumnOrName) -> Column:
    """Trim leading and trailing spaces and tabs."""
    return btrim(text, lit(" \t"))


def split_lines(text: ColumnOrName) -> Column:
    """Split text on LF or CRLF, keeping empty lines."""
    return split(replace(text, lit("\r\n"), lit("\n")), "\n")


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse digits with an optional decimal point as a double. Return null for signs, exponents and anything else."""
    text = as_column(text)
    return when(text.rlike(PLAIN_DECIMAL), text.try_cast("double"))


def first_matching_substring(text: ColumnOrName, substrings: Sequence[str]) -> Column:
    """Return the first of `substrings` that occurs literally in the text, or null if none does."""
    text = as_column(text)
    return coalesce(
        *(when(text.contains(substring), substring) for substring in substrings),
        lit(None).cast("string")
    )


def content_digest(text: ColumnOrName) -> Column:
    """Return the 32-byte SHA-256 digest of the text, so pages can be compared without shuffling their content."""
    return unhex(sha2(text, 256))


def hash_bucket(value: ColumnOrName, num_buckets: int) -> Column:
    """Hash a value to a deterministic bucket from 0 to `num_buckets` - 1. Null is also assigned a bucket."""
    return pmod(xxhash64(value), lit(num_buckets)).cast("int")
