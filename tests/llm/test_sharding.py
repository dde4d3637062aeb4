"""Tests that the shard lookup table is balanced, stable and applied without a shuffle."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, xxhash64

from tests.llm.corpus import documents, odd_rows, with_conflicting_columns
from tests.support.compare import assert_same_rows
from tests.support.plans import get_physical_plan
from webcorpus.llm.sharding import (
    ShardTable,
    find_shard_moves,
    with_shards,
    write_shards,
)


def test_assigns_preferred_slots_round_robin(monkeypatch):
    preferences = {
        "a": [3, 0, 4, 1, 5, 2, 6],
        "b": [0, 2, 4, 6, 1, 3, 5],
        "c": [3, 4, 5, 6, 0, 1, 2],
    }
    monkeypatch.setattr(
        ShardTable, "_preferences", lambda self, shard: iter(preferences[shard])
    )
    assert "".join(ShardTable(["c", "a", "b"], 7).owners()) == "babacca"


def test_slots_are_evenly_distributed_across_shards():
    assert set(Counter(ShardTable.numbered(100).owners()).values()) == {655, 656}


def test_adding_shard_rebalances_with_minimal_movement(spark):
    moved_rows = find_shard_moves(
        spark.range(20_000).toDF("doc_id"),
        ShardTable.numbered(19),
        ShardTable.numbered(20),
    ).collect()
    assert 900 < len(moved_rows) < 1200
    assert sum(row["to_shard"] != "shard-00019" for row in moved_rows) < 150


@pytest.mark.parametrize(
    ("shards", "slots"),
    [([], 7), (["a", "a"], 7), (["a"], 9), ("abc", 2), (["a"], 2**31 - 1)],
)
def test_rejects_invalid_shard_tables(shards, slots):
    with pytest.raises(ValueError, match="shard"):
        ShardTable(shards, slots)


def test_assigns_rows_to_shards_by_hash_slot(spark):
    table = ShardTable.numbered(5, 101)
    docs_df = with_conflicting_columns(
        documents(spark, odd_rows()), "slot", "owner", "shard"
    )
    hashes = docs_df.select("doc_id", xxhash64(col("doc_id").cast("string"))).collect()
    expected = [
        (doc_id, "mine", table.owners()[id_hash % 101]) for doc_id, id_hash in hashes
    ]
    assert_same_rows(
        with_shards(docs_df, table).select("doc_id", "slot", "shard"), expected
    )
    assert with_shards(documents(spark, []), table).collect() == []


def test_shard_assignment_avoids_shuffles_and_python_execution(spark):
    plan = get_physical_plan(
        with_shards(spark.range(10).toDF("doc_id"), ShardTable.numbered(4))
    )
    assert "BroadcastHashJoin" in plan
    assert not any(
        keyword in plan for keyword in ("partitioning", "Python", "Arrow", "RDD")
    )


def test_writes_output_partitioned_by_shard(spark, tmp_path):
    table = ShardTable.numbered(3)
    docs_df = documents(spark, odd_rows())
    write_shards(docs_df, table, str(tmp_path / "shards"))
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "shards")), with_shards(docs_df, table)
    )
