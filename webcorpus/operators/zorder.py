"""Z-order clustering, which enables file skipping for filters on any of the clustered columns."""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    from_json,
    get,
    getbit,
    lit,
    sequence,
    shiftleft,
    size,
    sort_array,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType

from webcorpus.functions.basics import hash_bucket

MIN_OUTPUT_FILES = 32
TARGET_FILE_BYTES = 256 << 20

_SAMPLE_ROWS_PER_CELL = 64
_MAX_SAMPLE_ROWS = 1 << 23
_MAX_BITS = 12
_TIEBREAKER_BITS = 20


def estimate_file_count(table_bytes: int) -> int:
    """Estimate the output file count from the table size, with a minimum that keeps per-file column ranges narrow."""
    return max(MIN_OUTPUT_FILES, table_bytes // TARGET_FILE_BYTES)


def _compute_cell_boundaries(
    df: DataFrame, row_count: int, columns: Sequence[str], num_cells: int
) -> list[Column]:
    """Return a constant array of `num_cells` - 1 approximate quantile boundaries for each column.

    A fixed-size sample is used only to estimate the boundaries; every row is assigned to a cell afterwards.
    """
    sample_size = min(num_cells * _SAMPLE_ROWS_PER_CELL, _MAX_SAMPLE_ROWS)
    sample = df.select(*columns).sample(
        sample_size / max(row_count, sample_size), seed=0
    )
    sorted_sample = sample.agg(
        *(sort_array(collect_list(name)).alias(name) for name in columns)
    )

    def build_quantiles_json(column: str) -> Column:
        indices = F.slice(sequence(lit(1), lit(num_cells)), 1, num_cells - 1)
        return to_json(
            transform(
                indices,
                lambda i: get(column, (i / num_cells * size(column)).cast("int")),
            )
        )

    quantiles = sorted_sample.select(*map(build_quantiles_json, columns)).first()
    return [
        from_json(lit(text), ArrayType(df.schema[name].dataType))
        for name, text in zip(columns, quantiles)
    ]


def _find_cell_index(value: Column, boundaries: Column, bits: int) -> Column:
    """Find a value's cell index by binary search over `boundaries`. Nulls map to cell 0."""
    steps = lit([1 << bit for bit in reversed(range(bits))])
    return aggregate(
        steps,
        lit(0),
        lambda cell, step: when(
            value >= get(boundaries, cell + step - 1), cell + step
        ).otherwise(cell),
    )


def interleave_bits(coordinates: Sequence[Column], bits: int) -> Column:
    """Compute the Z-value (Morton code) of a point whose coordinates have `bits` bits each."""
    shifted_bits = [
        shiftleft(
            getbit(coordinate, lit(bit)).cast("bigint"), bit * len(coordinates) + axis
        )
        for axis, coordinate in enumerate(reversed(coordinates))
        for bit in range(bits)
    ]
    return reduce(add, shifted_bits)


def cluster_by_zorder(
    df: DataFrame,
    columns: Sequence[str],
    key: str,
    num_files: int,
    row_count: int | None = None,
) -> DataFrame:
    """Repartition `df` into `num_files` evenly sized partitions, Z-ordered by `columns`.

    Values are bucketed by rank, so strings and skewed columns are distributed evenly. The unique `key` breaks ties,
    allowing identical values to span files. Boundaries are computed from these columns alone, whereas range
    partitioning would rescan full rows to sample them. Pass `row_count`, if known, to avoid an extra count.
    """
    row_count = df.count() if row_count is None else row_count
    bits = min(
        -(-num_files.bit_length() // len(columns)) + 3,
        _MAX_BITS,
        (62 - _TIEBREAKER_BITS) // len(columns),
    )
    boundaries = _compute_cell_boundaries(df, row_count, columns, 1 << bits)
    cells = {
        f"_cell_{name}": _find_cell_index(col(name), bounds, bits)
        for name, bounds in zip(columns, boundaries)
    }
    z_value = interleave_bits([col(name) for name in cells], bits)
    with_z_value = df.withColumns(cells).withColumn(
        "_z",
        shiftleft(z_value, _TIEBREAKER_BITS) + hash_bucket(key, 1 << _TIEBREAKER_BITS),
    )
    (file_bounds,) = _compute_cell_boundaries(
        with_z_value, row_count, ["_z"], num_files
    )
    with_file_id = with_z_value.withColumn(
        "_file", _find_cell_index(col("_z"), file_bounds, num_files.bit_length())
    )
    return (
        with_file_id.repartitionById(num_files, "_file")
        .sortWithinPartitions("_z")
        .select(*df.columns)
    )
