"""Helpers for comparing results regardless of row order."""

import math
from collections.abc import Iterable, Mapping
from numbers import Number

from pyspark.sql import DataFrame

from tests.support.tables import collect_rows


def _as_tuples(rows: DataFrame | Iterable) -> list[tuple]:
    rows = collect_rows(rows) if isinstance(rows, DataFrame) else rows
    values = [
        tuple(row.values()) if isinstance(row, Mapping) else tuple(row) for row in rows
    ]
    return sorted(values, key=_sort_key)


def _sort_key(row: tuple) -> list:
    def cell_key(cell: object) -> tuple:
        return (
            (1, round(cell, 6), "") if isinstance(cell, Number) else (0, 0, repr(cell))
        )

    return [cell_key(cell) for cell in row]


def _cells_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, int | float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order.

    Columns are matched by position, and floats are compared with a tolerance of 1e-9.
    """
    actual, expected = _as_tuples(actual), _as_tuples(expected)
    if len(actual) != len(expected):
        extra, missing = (
            [row for row in a if row not in b][:5]
            for a, b in ((actual, expected), (expected, actual))
        )
        raise AssertionError(
            f"{len(actual)} rows instead of {len(expected)}\nsurplus: {extra}\nlacking: {missing}"
        )
    mismatches = [
        f"\n     got {actual_row}\nexpected {expected_row}"
        for actual_row, expected_row in zip(actual, expected)
        if len(actual_row) != len(expected_row)
        or not all(map(_cells_equal, actual_row, expected_row))
    ]
    if mismatches:
        raise AssertionError(f"{len(mismatches)} rows differ" + "".join(mismatches[:4]))
