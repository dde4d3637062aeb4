"""Tests that jobs minimise shuffles and rewrites of page bodies, which make up most of a crawl's data."""

import re

import pytest
from pyspark.sql.functions import col

from tests.support.compare import assert_same_rows
from tests.support.plans import (
    create_large_scale_session,
    get_physical_plan,
    count_scanned_rows,
    get_shuffle_columns,
    written_frames,
)
from tests.support.rows import make_fetch, stored
from tests.support.tables import at, create_df, collect_rows
from webcorpus.operators.frames import broadcast_if_small
from webcorpus.plans.page_table import open_page_store
from webcorpus.plans.results import crawl_dedup_metrics, partitioned_results_write
from webcorpus.sources.row_places import row_position, filter_by_position


@pytest.fixture
def store(spark, inputs, outputs):
    """Return a published page store with 40 hosts, each with one page per day for 40 days."""
    pages = [
        stored(
            f"https://{host}.example/{day}",
            domain=f"{host}.example",
            fetched_at=at(days=-day),
        )
        for host in range(10, 50)
        for day in range(1, 41)
    ]
    store = open_page_store(
        create_large_scale_session(spark), inputs(stored_pages=pages), outputs
    )
    store.merge(create_df(store.table.spark, "page_fetches", []))
    return store


def test_merge_shuffles_no_stored_bodies_and_rewrites_only_affected_partition(store):
    folders_before = set(store.table.folders())
    fetches = [
        make_fetch(1, "https://17.example/3", html="edited"),
        make_fetch(2, "https://17.example/new"),
    ]
    with written_frames() as written_dfs:
        store.merge(create_df(store.table.spark, "page_fetches", fetches))
    body_scan_dfs = [
        df
        for df in written_dfs
        if re.search(r"/pages/write=.*ReadSchema: \S*html", get_physical_plan(df))
    ]
    assert [get_shuffle_columns(df) for df in body_scan_dfs] == [[]]
    assert (
        len(folders_before),
        len(folders_before - set(store.table.folders())),
        len(store.table.folders()),
    ) == (32, 1, 33)
    assert_same_rows(
        store.read_merged().groupBy("op").count(),
        [("keep", 1599), ("update", 1), ("insert", 1)],
    )

    pages = collect_rows(store.read())
    store.optimize()
    assert len(store.table.folders()) == 32
    assert_same_rows(store.read(), pages)


def test_host_and_date_reads_skip_most_rows_after_merge(store):
    fetches = [
        make_fetch(host, f"https://{host}.example/9", domain=f"{host}.example")
        for host in range(10, 50)
    ]
    store.merge(create_df(store.table.spark, "page_fetches", fetches))
    for df in (
        store.read_host("17.EXAMPLE"),
        store.read_dates(at(days=-3).date(), at(days=-3).date()),
    ):
        assert df.count() == 40
        assert count_scanned_rows(df) < 1600 / 2


def test_deduplication_does_not_shuffle_bodies(spark, inputs):
    with written_frames() as written_dfs:
        crawl_dedup_metrics(
            create_large_scale_session(spark),
            inputs(page_fetches=[make_fetch(1), make_fetch(2)]),
        )
    assert [get_shuffle_columns(df) for df in written_dfs if "html" in df.columns] == [
        [],
        [],
    ]
    assert not any(
        "html" in columns for df in written_dfs for columns in get_shuffle_columns(df)
    )


def test_partitioned_write_shuffles_once_and_splits_large_partition(
    spark, inputs, monkeypatch
):
    monkeypatch.setattr("webcorpus.sources.dataset.FETCHES_PER_TASK", 10)
    with written_frames() as written_dfs:
        summary_df = partitioned_results_write(
            create_large_scale_session(spark),
            inputs(page_fetches=[make_fetch(n % 90) for n in range(100)]),
        )
    assert (
        sum(len(get_shuffle_columns(df)) for df in written_dfs if "html" in df.columns)
        == 1
    )
    assert_same_rows(summary_df.select("fetches", col("files") > 1), [(90, True)])


@pytest.mark.parametrize("keep", [True, False])
def test_filter_by_position_uses_multiple_passes_above_mask_limit(
    spark, tmp_path, monkeypatch, keep
):
    monkeypatch.setattr("webcorpus.sources.row_places.MASKS_PER_PASS", 8)
    spark.range(1500, numPartitions=6).write.parquet(str(tmp_path / "rows"))
    scan_df = spark.read.parquet(str(tmp_path / "rows"))
    pass_dfs = filter_by_position(
        scan_df,
        scan_df.filter("id % 7 = 0").select(row_position().alias("place")),
        keep,
    )
    assert len(pass_dfs) == 3
    assert_same_rows(
        [row for df in pass_dfs for row in df.collect()],
        scan_df.filter(f"(id % 7 = 0) = {keep}"),
    )


def test_lookup_above_size_limit_is_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr("webcorpus.operators.frames.BROADCAST_VALUES", 10)
    session = create_large_scale_session(spark)
    plans = [
        get_physical_plan(
            session.range(50).join(broadcast_if_small(session.range(size)), "id")
        )
        for size in (10, 11)
    ]
    assert ["Broadcast" in plan for plan in plans] == [True, False]
