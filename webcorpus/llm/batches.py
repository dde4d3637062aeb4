"""Helpers for running NumPy code in Spark tasks on size-bounded slices of rows."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from typing import Tuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from webcorpus.llm.arrays import changes

MEGABYTE = 1 << 20

_ROW_BYTES = 512
_BLOCK_VALUES = 1 << 16
_BLOCK_SCHEMA = "start bigint, numbers binary"


def slice_batches(
    batches: Iterable[Sequence[pa.Array]], size: int = MEGABYTE
) -> Iterator[list[pa.Array]]:
    """Split column batches into slices of about `size` bytes. Rows are never split, so a large row enlarges its slice.

    Text processing allocates arrays many times the size of the input, and slicing keeps them within the CPU cache.
    """
    for columns in batches:
        cumulative_bytes = np.cumsum(sum(map(_bytes_per_row, columns)) + _ROW_BYTES)
        starts = np.flatnonzero(changes(cumulative_bytes // size)).tolist()
        for start, end in zip(starts, [*starts[1:], len(cumulative_bytes)]):
            yield [column[start:end] for column in columns]
        pa.default_memory_pool().release_unused()


def _bytes_per_row(column: pa.Array) -> np.ndarray:
    if pa.types.is_primitive(column.type):
        return np.zeros(len(column), np.int64)
    if pa.types.is_nested(column.type):
        return 4 * pc.fill_null(pc.list_value_length(column), 0).to_numpy().astype(
            np.int64
        )
    return pc.fill_null(pc.binary_length(column), 0).to_numpy().astype(np.int64)


def slice_record_batches(
    batches: Iterable[pa.RecordBatch], size: int = MEGABYTE
) -> Iterator[list[pa.Array]]:
    """Apply `slice_batches` to the record batches supplied by `mapInArrow`."""
    return slice_batches((batch.columns for batch in batches), size)


def sliced_udf(
    func: Callable[..., pa.Array], return_type: str, size: int = MEGABYTE
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls `func` on each slice from `slice_batches`. Each task has its own copy of `func`."""

    def apply(batches: Iterator[Tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for columns in slice_batches(
            (batch if isinstance(batch, tuple) else (batch,) for batch in batches), size
        ):
            yield func(*columns)

    return arrow_udf(apply, return_type)


def sum_over_tasks(
    df: DataFrame,
    partition_func: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    shape: tuple[int, ...],
    compact: bool = False,
) -> np.ndarray:
    """Sum the arrays, such as weight updates, that `partition_func` computes for each partition.

    The arrays are split into blocks and reduced on the executors, so the driver collects one array of `shape`
    regardless of the task count. If `compact`, values are serialised as bfloat16 (the upper 16 bits of a float32).
    """

    def encode_block(start: int, values: np.ndarray) -> pa.RecordBatch:
        bits = values.astype(np.float32).view(np.uint32)
        encoded = ((bits + 0x8000) >> 16).astype(np.uint16) if compact else bits
        return pa.record_batch({"start": [start], "numbers": [encoded.tobytes()]})

    def decode_block(payload: bytes) -> np.ndarray:
        bits = (
            np.frombuffer(payload, np.uint16).astype(np.uint32) << 16
            if compact
            else np.frombuffer(payload, np.uint32)
        )
        return bits.view(np.float32)

    def compute_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = partition_func(batches).ravel()
        for start in range(0, len(values), _BLOCK_VALUES):
            yield encode_block(start, values[start : start + _BLOCK_VALUES])

    def sum_blocks(
        key: Tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        blocks = (
            decode_block(payload.as_py())
            for batch in batches
            for payload in batch["numbers"]
        )
        yield encode_block(
            key[0].as_py(), sum(block.astype(np.float64) for block in blocks)
        )

    total = np.zeros(shape, np.float32)
    block_sums = (
        df.mapInArrow(compute_blocks, _BLOCK_SCHEMA)
        .groupBy("start")
        .applyInArrow(sum_blocks, _BLOCK_SCHEMA)
    )
    for start, payload in block_sums.collect():
        total.ravel()[start : start + _BLOCK_VALUES] = decode_block(payload)
    return total


def fit_by_averaging(
    examples: DataFrame,
    weights: np.ndarray,
    train_func: Callable[[np.ndarray, Iterator[pa.RecordBatch]], np.ndarray],
    num_passes: int,
    batch_repeats: int,
) -> np.ndarray:
    """Fit by iterative parameter mixing: each pass trains on every partition independently, then averages the results
    weighted by example count. The weights are returned unchanged if there are no examples.

    Each batch is repeated `batch_repeats` times so that small datasets still get enough update steps.
    """

    def train_partition(
        initial_weights: np.ndarray, batches: Iterator[pa.RecordBatch]
    ) -> np.ndarray:
        batch_sizes = []

        def repeat_batches() -> Iterator[pa.RecordBatch]:
            for batch in batches:
                batch_sizes.append(len(batch))
                yield from [batch] * batch_repeats

        local_weights = train_func(initial_weights, repeat_batches())
        return np.append(local_weights * sum(batch_sizes), sum(batch_sizes))

    for _ in range(num_passes):
        total = sum_over_tasks(
            examples, partial(train_partition, weights), (weights.size + 1,)
        )
        if total[-1]:
            weights = total[:-1].reshape(weights.shape) / total[-1]
    return weights
