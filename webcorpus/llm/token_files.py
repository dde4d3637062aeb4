"""A tokenized corpus stored as Parquet files that support selective reads of tokens and metadata.

    <path>/tokens/   doc_id, shard, offset, n_tokens, ids: one file per shard, sorted by doc_id
    <path>/shards/   shard, shard_start, shard_tokens: written last, so it also marks the corpus as complete

`ids` is a list column. Row group and page sizes are set explicitly and every column has a page index, so a lookup by
doc_id or token position reads only a few pages, and a query on the other columns never scans `ids`.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
)

from webcorpus.llm.arrays import to_list_array, flatten_lists
from webcorpus.llm.batches import MEGABYTE, slice_record_batches, sliced_udf
from webcorpus.llm.frames import text_or_empty
from webcorpus.llm.tokenizing import TextEncoder
from webcorpus.operators.frames import broadcast_if_small

_TOKENS_SCHEMA = (
    "doc_id bigint, shard int, offset bigint, n_tokens bigint, ids array<int>"
)
_SHARDS_SCHEMA = "shard int, shard_start bigint, shard_tokens bigint"


@dataclass(frozen=True)
class FileLayout:
    """Parquet layout settings. Token ids use dictionary encoding if enabled, else delta encoding like the sorted columns."""

    dictionary: bool = True
    row_group_bytes: int = 16 * MEGABYTE
    page_bytes: int = 256 << 10
    page_rows: int = 256
    compression: str = "zstd"

    def options(self) -> dict[str, object]:
        """Return the Parquet writer options."""
        return {
            "compression": self.compression,
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#ids.list.element": self.dictionary,
            "parquet.dictionary.page.size": 4 * MEGABYTE,
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": 16,
        }


@dataclass(frozen=True)
class TokenFiles:
    """Reader and writer for the tokenized corpus at a path."""

    spark: SparkSession
    path: str

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        path: str,
        tokenizer_file: str | Path,
        end_id: int,
        num_shards: int,
        layout: FileLayout = FileLayout(),
    ) -> "TokenFiles":
        """Tokenize each `text` in full, append `end_id`, and write at most `num_shards` files, range-partitioned by doc_id.

        The path must not already contain a corpus. A null or empty text yields only `end_id`. Every row is written, with
        null doc_ids first and ties broken by the text's CRC. Empty input gives an empty corpus. Other columns are ignored.
        """
        texts = docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))
        # Salt with the input partition id to spread even identical rows, so that a hot doc_id cannot skew a shard.
        salted = texts.withColumns(
            {"checksum": crc32("text"), "split": spark_partition_id()}
        )
        partitioned = salted.repartitionByRange(
            num_shards, "doc_id", "checksum", "split"
        )
        ordered = partitioned.sortWithinPartitions("doc_id", "checksum").select(
            *texts.columns
        )
        encode = partial(_encode_shard, TextEncoder(tokenizer_file), end_id)
        encoded = ordered.withColumn("shard", spark_partition_id()).mapInArrow(
            encode, _TOKENS_SCHEMA
        )
        encoded.write.options(**layout.options()).parquet(f"{path}/tokens")

        files = cls(docs.sparkSession, path)
        shard_sizes = (
            files._rows().groupBy("shard").agg(F.sum("n_tokens").alias("shard_tokens"))
        )
        shard_start = F.sum("shard_tokens").over(Window.orderBy("shard")) - col(
            "shard_tokens"
        )
        shard_sizes.select(
            "shard", shard_start.alias("shard_start"), "shard_tokens"
        ).write.parquet(f"{path}/shards")
        return files

    def documents(self) -> DataFrame:
        """Return `doc_id`, `start` (global token offset), `n_tokens` and `ids`. Filters and projections are pushed down."""
        return self._placed(self._rows())

    def tokens(self, start: int, end: int) -> DataFrame:
        """Return the tokens at positions [`start`, `end`) as `documents` rows trimmed to that range."""
        overlapping = (
            self._shards()
            .filter(col("shard_start") < end)
            .filter(f"shard_start + shard_tokens > {start}")
        )
        first, last = overlapping.agg(F.min(struct("*")), F.max(struct("*"))).first()
        if first is None or end <= start:
            return self.documents().limit(0)
        shard, offset = col("shard"), col("offset")
        preceding = self._rows().filter(
            (shard == first.shard) & (offset <= start - first.shard_start)
        )
        start_filter = (shard > first.shard) | (shard == first.shard) & (
            offset >= preceding.agg(F.max(offset)).first()[0]
        )
        end_filter = (shard < last.shard) | (shard == last.shard) & (
            offset < end - last.shard_start
        )
        slice_start = greatest("start", lit(start))
        slice_length = least(col("start") + col("n_tokens"), lit(end)) - slice_start
        ids = F.slice(
            "ids",
            (slice_start - col("start") + 1).cast("int"),
            slice_length.cast("int"),
        )
        docs = self._placed(self._rows().filter(start_filter & end_filter))
        return docs.select(
            "doc_id",
            slice_start.alias("start"),
            slice_length.alias("n_tokens"),
            ids.alias("ids"),
        )

    def _rows(self) -> DataFrame:
        return self.spark.read.schema(_TOKENS_SCHEMA).parquet(f"{self.path}/tokens")

    def _shards(self) -> DataFrame:
        return self.spark.read.schema(_SHARDS_SCHEMA).parquet(f"{self.path}/shards")

    def _placed(self, df: DataFrame) -> DataFrame:
        joined = df.join(broadcast_if_small(self._shards()), "shard")
        return joined.select(
            "doc_id",
            (col("shard_start") + col("offset")).alias("start"),
            "n_tokens",
            "ids",
        )


def ids_crc32(ids: Column | str) -> Column:
    """Compute the unsigned CRC-32 of a list of token ids encoded as little-endian 32-bit integers."""

    def compute_checksums(id_lists: pa.Array) -> pa.Array:
        values, offsets = flatten_lists(id_lists)
        values = values.astype("<u4")
        return pa.array(
            [
                zlib.crc32(values[start:end])
                for start, end in pairwise(offsets.tolist())
            ],
            pa.int64(),
        )

    return sliced_udf(compute_checksums, "bigint", 4 * MEGABYTE)(ids)


def _encode_shard(
    encoder: TextEncoder, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tokens_written = 0
    for doc_ids, texts, shard in slice_record_batches(batches, 2 * MEGABYTE):
        ids, offsets = encoder.encode(texts)
        ids = np.insert(ids, offsets[1:], end_id)
        offsets = offsets + np.arange(len(offsets))
        metadata = {
            "doc_id": doc_ids,
            "shard": shard,
            "offset": tokens_written + offsets[:-1],
            "n_tokens": np.diff(offsets),
        }
        yield pa.record_batch({**metadata, "ids": to_list_array(ids, offsets)})
        tokens_written += len(ids)
    encoder.forget()
