"""The processed page table: one row per URL key, Z-ordered into tiles by domain and fetch time.

A tile is a partition covering a narrow range of both columns, so host and time filters skip most files. A merge
compares only keys, timestamps and digests. Upserted pages are shuffled into new tiles. Tiles with replaced pages are
rewritten without them, with no shuffle, and all other tiles are untouched. The table is fully reclustered only once
merges have grown it to 1.5 times its target tile count, so the cost is comparable to the volume those merges added.
"""

from datetime import date
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, spark_partition_id, when

from webcorpus.operators.frames import union_by_name
from webcorpus.operators.merge import (
    with_merge_metadata,
    get_incoming_pages,
    get_latest_pages,
    get_page_upserts,
)
from webcorpus.operators.zorder import MIN_OUTPUT_FILES, cluster_by_zorder
from webcorpus.sources.row_places import row_position, filter_by_position
from webcorpus.sources.scratch import materialize
from webcorpus.sources.versioned import Batch, VersionedTable, partition_value

TILE = "tile"
CLUSTER_COLUMNS = ("domain", "fetched_at")
PAGES_PER_TILE = 100_000

# Staging partition for pending batches that have not been merged into the tiles yet.
_UNASSIGNED_TILE = -1
# Reclustering thresholds: tile count relative to the target count, and largest tile size relative to the mean.
_MAX_TILE_COUNT_FACTOR = 1.5
_MAX_TILE_SIZE_FACTOR = 2


class PageStore:
    """A versioned page table that crawl results are upserted into.

    Until the first version is committed, the table reads from `initial`, a Parquet scan of pages from earlier crawls
    without merge metadata, and `pages_per_tile` sets its layout. Afterwards both arguments are ignored.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        initial: DataFrame | None = None,
        pages_per_tile: int = PAGES_PER_TILE,
        version: int | None = None,
    ):
        self.table = VersionedTable(spark, path, version)
        self.initial = initial
        self.tile_pages = self.table.settle("tile_pages", pages_per_tile)

    def read(self) -> DataFrame:
        """Read all pages, merging any pending batches on read."""
        pages = self._stored().drop(TILE)
        if not self.waiting_batches():
            return pages
        upserts = get_page_upserts(pages, self._waiting())
        return pages.join(upserts, "url_key", "left_anti").unionByName(upserts)

    def read_host(self, host: str) -> DataFrame:
        """Read the pages of one host. Predicate pushdown skips the row groups of other hosts."""
        return self.read().filter(col("host") == host.lower())

    def read_dates(self, start_date: date, end_date: date) -> DataFrame:
        """Read the pages fetched in an inclusive date range. Row groups outside the range are skipped."""
        return self.read().filter(col("fetched_on").between(start_date, end_date))

    def read_merged(self, batch: Batch | None = None) -> DataFrame:
        """Read all pages as of the latest merge, or the merge of `batch`, with each page's merge operation in `op`."""
        table = self.table.as_after(batch) if batch else self.table
        op = when(col(TILE) >= table.layout["first_new_tile"], col("op")).otherwise(
            "keep"
        )
        return table.read().withColumn("op", op).drop(TILE)

    def merge(
        self,
        fetches: DataFrame,
        batch: Batch | None = None,
        recluster: bool = False,
        ties_replace: bool = False,
    ) -> None:
        """Upsert the usable fetches and commit a new version, unless `batch` was already applied.

        `recluster` forces that version to be fully reclustered. For `ties_replace`, see `get_page_upserts`.
        """
        if not self.table.has_applied(batch):
            self.merge_waiting()
            self._take_in(get_incoming_pages(fetches), batch, recluster, ties_replace)

    def add(self, fetches: DataFrame, batch: Batch, max_waiting: int) -> None:
        """Like `merge`, but for batches that are too small and frequent to justify rewriting tiles each time.

        The batch is committed immediately, writing only its own rows, and is visible to `read`. It stays in the
        staging partition until `max_waiting` batches have accumulated and are merged into the tiles together.
        """
        if not self.table.exists():
            self.merge(fetches, batch)
            return
        self.table.append(
            with_merge_metadata(get_incoming_pages(fetches)).withColumn(
                TILE, lit(_UNASSIGNED_TILE)
            ),
            [TILE],
            batch,
        )
        if self.waiting_batches() >= max_waiting:
            self.merge_waiting()

    def waiting_batches(self) -> int:
        """Return the number of pending batches not yet merged into the tiles."""
        return len(self.table.folders([_UNASSIGNED_TILE]))

    def merge_waiting(self) -> None:
        """Merge pending batches into the tiles, so that reads return the same pages without a join."""
        if self.waiting_batches():
            self._take_in(self._waiting())

    def optimize(self) -> None:
        """Recluster all pages into the target number of tiles for the table's current size."""
        pages = self.read()
        num_pages = pages.count()
        self.table.replace(
            self._in_new_tiles(pages, num_pages, self._tiles_for(num_pages)), [TILE]
        )

    def _stored(self, tiles: list[int] | None = None) -> DataFrame:
        if not self.table.exists() and self.initial is not None:
            return with_merge_metadata(self.initial).withColumn(TILE, lit(0))
        all_tiles = (
            tile
            for tile in map(partition_value, self.table.version.partitions)
            if int(tile) != _UNASSIGNED_TILE
        )
        return self.table.read(all_tiles if tiles is None else tiles)

    def _waiting(self) -> DataFrame:
        return get_latest_pages(self.table.read([_UNASSIGNED_TILE]))

    def _tiles_for(self, num_pages: int) -> int:
        return max(MIN_OUTPUT_FILES, num_pages // self.tile_pages)

    def _take_in(
        self,
        source_df: DataFrame,
        batch: Batch | None = None,
        recluster: bool = False,
        ties_replace: bool = False,
    ) -> None:
        """Upsert pages into the tiles. `source_df` must include any pending pages."""
        target_df = self._stored()
        positioned_df = target_df.withColumn("place", row_position())
        changes = materialize(
            get_page_upserts(
                positioned_df, source_df, ties_replace, of_replaced=[TILE, "place"]
            )
        )
        upserts = changes.drop(TILE, "place")
        replaced_pages = changes.filter(col(TILE).isNotNull())

        # Collect one row per tile, plus a null-tile row for inserts, which replace no existing page.
        markers = union_by_name(
            target_df.select(TILE, lit(1).alias("held")),
            changes.select(TILE, lit(1).alias("lost")),
        )
        tile_stats = markers.groupBy(TILE).agg(count("held"), count("lost")).collect()
        tile_sizes = [
            size - changed for _, size, changed in tile_stats if size > changed
        ]
        num_upserts = sum(changed for *_, changed in tile_stats)
        num_pages = sum(tile_sizes) + num_upserts
        num_new_tiles = ceil(
            self._tiles_for(num_pages) * num_upserts / max(num_pages, 1)
        )

        if (
            self.table.exists()
            and not recluster
            and self._stays_tidy(num_pages, tile_sizes, num_new_tiles)
        ):
            affected_tiles = [
                tile for tile, size, changed in tile_stats if size and changed
            ]
            rewritten_dfs = (
                filter_by_position(
                    self._stored(affected_tiles), replaced_pages, keep=False
                )
                if affected_tiles
                else []
            )
            output_dfs = [
                *rewritten_dfs,
                self._in_new_tiles(upserts, num_upserts, max(num_new_tiles, 1)),
            ]
            self.table.replace_partitions(
                output_dfs, [TILE], [*affected_tiles, _UNASSIGNED_TILE], batch
            )
        else:
            scan_passes = filter_by_position(target_df, replaced_pages, keep=False)
            unchanged_df = union_by_name(
                *(
                    scan_passes
                    if len(scan_passes) == 1
                    else map(materialize, scan_passes)
                )
            )
            merged_df = (
                unchanged_df.drop(TILE)
                .withColumn("op", lit("keep"))
                .unionByName(upserts)
            )
            self.table.replace(
                self._in_new_tiles(merged_df, num_pages, self._tiles_for(num_pages)),
                [TILE],
                batch,
            )

    def _stays_tidy(
        self, num_pages: int, tile_sizes: list[int], num_new_tiles: int
    ) -> bool:
        """Return whether tile count and size skew stay within the reclustering thresholds after adding new tiles."""
        num_tiles = len(tile_sizes) + num_new_tiles
        target_count = self._tiles_for(num_pages)
        is_balanced = (
            max(tile_sizes, default=0) * num_tiles <= _MAX_TILE_SIZE_FACTOR * num_pages
        )
        return (
            is_balanced
            and target_count / _MAX_TILE_COUNT_FACTOR
            <= num_tiles
            <= target_count * _MAX_TILE_COUNT_FACTOR
        )

    def _in_new_tiles(
        self, pages: DataFrame, num_pages: int, num_tiles: int
    ) -> DataFrame:
        first_tile = self.table.layout.get("next_tile", 0)
        self.table.layout.update(
            first_new_tile=first_tile, next_tile=first_tile + num_tiles
        )
        clustered_df = cluster_by_zorder(
            pages, CLUSTER_COLUMNS, "url_key", num_tiles, num_pages
        )
        return clustered_df.withColumn(TILE, first_tile + spark_partition_id())
