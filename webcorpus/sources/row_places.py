"""Position-based filtering of Parquet rows, so that wide rows are filtered during the scan and never shuffled.

Rows are selected using narrow columns. Their positions are then broadcast to the scan as bitmasks of 64 rows each.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
    zeroifnull,
)

from webcorpus.sources.scratch import materialize

MASKS_PER_PASS = 1_000_000

_NUM_FILE_GROUPS = 1 << 16


def row_position() -> Column:
    """Return a row's position in a Parquet scan: a struct of `file` (path hash) and `row` (index within the file)."""
    return struct(
        xxhash64("_metadata.file_path").alias("file"),
        col("_metadata.row_index").alias("row"),
    )


def filter_by_position(
    scan_df: DataFrame, positions: DataFrame, keep: bool = True
) -> list[DataFrame]:
    """Keep the rows listed in the `place` column of `positions`, or exclude them if `keep` is false.

    Returns one DataFrame per scan pass, to be executed sequentially. Each pass reads only its own files and broadcasts
    at most `MASKS_PER_PASS` bitmasks plus those of one file group.
    """
    target_pos = col("place")
    scan_pos = col("_place")
    by_word = positions.groupBy(
        target_pos["file"].alias("_file"), _word(target_pos).alias("_word")
    )
    masks = materialize(by_word.agg(bit_or(_row_bitmask(target_pos)).alias("_mask")))
    is_matched = zeroifnull("_mask").bitwiseAND(_row_bitmask(scan_pos)) != 0
    join_condition = (scan_pos["file"] == col("_file")) & (
        _word(scan_pos) == col("_word")
    )

    def build_scan_pass(first_group: int, last_group: int) -> DataFrame:
        pass_df = scan_df.filter(
            _file_group(row_position()["file"]).between(first_group, last_group)
        ).withColumn("_place", row_position())
        pass_masks = masks.filter(
            _file_group(col("_file")).between(first_group, last_group)
        )
        return (
            pass_df.join(broadcast(pass_masks), join_condition, "left")
            .filter(is_matched == keep)
            .select(*scan_df.columns)
        )

    return [build_scan_pass(*group_range) for group_range in _plan_scan_passes(masks)]


def _plan_scan_passes(masks: DataFrame) -> Iterator[tuple[int, int]]:
    first_group, num_masks = 0, 0
    for group, group_size in sorted(
        masks.groupBy(_file_group(col("_file"))).count().collect()
    ):
        if num_masks >= MASKS_PER_PASS:
            yield first_group, group - 1
            first_group, num_masks = group, 0
        num_masks += group_size
    yield first_group, _NUM_FILE_GROUPS


def _file_group(file_hash: Column) -> Column:
    return pmod(file_hash, lit(_NUM_FILE_GROUPS))


def _word(position: Column) -> Column:
    return shiftright(position["row"], 6)


def _row_bitmask(position: Column) -> Column:
    return call_function(
        "shiftleft", lit(1).cast("bigint"), (position["row"] % 64).cast("int")
    )
