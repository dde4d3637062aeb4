"""Table commits are atomic, and intermediate results are written to shared storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit, raise_error

from tests.support.compare import assert_same_rows
from tests.support.faults import expect_failure_before_commit
from tests.support.tables import create_df
from webcorpus.sources.scratch import materialize, get_checkpoint_dir
from webcorpus.sources.versioned import (
    KEEP_VERSIONS_KEY,
    Batch,
    ConcurrentWriteError,
    VersionedTable,
)


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_df(spark, "value string, part int", pairs)


def test_failed_write_preserves_previous_version(outputs, rows):
    outputs.publish("t", rows(("old", 1)))
    with expect_failure_before_commit("t", 2):
        outputs.publish("t", rows(("lost", 1)))
    assert_same_rows(outputs.read("t"), [("old", 1)])
    assert len(outputs.table("t").unused_folders()) == 1


def test_overwrite_preserves_open_snapshots_and_earlier_versions(spark, outputs, rows):
    snapshot_df = outputs.publish("t", rows(("old", 1)))
    outputs.publish("t", snapshot_df.withColumn("value", lit("new")))
    assert_same_rows(snapshot_df, [("old", 1)])
    assert_same_rows(
        VersionedTable(spark, outputs.path("t"), version=1).read(), [("old", 1)]
    )
    assert_same_rows(outputs.read("t"), [("new", 1)])


def test_replace_partitions_overwrites_or_clears_only_target_partitions(outputs, rows):
    table = outputs.table("t")
    table.replace(rows(("kept", 1), ("replaced", 2), ("emptied", 3)), ["part"])
    table.replace_partitions(rows(("new", 2)), ["part"], emptied=[3])
    assert_same_rows(outputs.read("t"), [("kept", 1), ("new", 2)])
    assert_same_rows(table.read([3]), [])


def test_append_skips_replayed_batches(outputs, rows):
    for batch in (
        Batch("a", 0),
        Batch("a", 1),
        Batch("a", 1),
        Batch("a", 0),
        Batch("b", 0),
    ):
        outputs.table("t").append(rows(batch), ["part"], batch=batch)
    assert_same_rows(outputs.read("t"), [("a", 0), ("a", 1), ("b", 0)])
    assert_same_rows(outputs.table("t").read_last_write(), [("b", 0)])


def test_second_concurrent_writer_is_rejected(outputs, rows):
    first_writer = outputs.table("t")
    second_writer = outputs.table("t")
    first_writer.replace(rows(("first", 1)))
    with pytest.raises(ConcurrentWriteError):
        second_writer.replace(rows(("second", 1)))
    assert_same_rows(outputs.read("t"), [("first", 1)])


def test_table_is_readable_after_deleting_old_version_files(outputs, rows):
    outputs.publish("t", rows(("old", 1)))
    outputs.publish("t", rows(("new", 1)))
    Path(outputs.path("t/_versions/00000001.json")).unlink()
    assert_same_rows(outputs.read("t"), [("new", 1)])


def test_writer_vacuums_only_its_own_versions_and_retains_previous_version(
    spark, outputs, rows
):
    outputs.publish("t", rows(("earlier run", 1)))
    session = spark.newSession()
    session.conf.set(KEEP_VERSIONS_KEY, "2")
    table = VersionedTable(session, outputs.path("t"))
    table.replace(rows(("lasting", 0)), ["part"])
    for version in range(3, 7):
        table.replace_partitions(rows((str(version), 1)), ["part"])
    write_prefixes = sorted(
        folder.name[:8] for folder in Path(outputs.path("t")).glob("write=*")
    )
    assert write_prefixes == ["write=v1", "write=v2", "write=v5", "write=v6"]
    assert_same_rows(
        VersionedTable(spark, outputs.path("t"), version=5).read(),
        [("lasting", 0), ("5", 1)],
    )
    assert [
        Path(folder).name[:8]
        for folder in outputs.table("t").unused_folders(keep_versions=2)
    ] == ["write=v1"]


def test_version_hint_avoids_listing_version_files(outputs, rows, monkeypatch):
    monkeypatch.setattr("webcorpus.sources.versioned._HINT_EVERY", 2)
    for i in range(3):
        outputs.publish("t", rows((str(i), 1)))
    monkeypatch.delattr("webcorpus.sources.filesystem.Location.names")
    assert_same_rows(outputs.read("t"), [("2", 1)])


def test_reading_unpublished_table_raises(outputs):
    with pytest.raises(FileNotFoundError):
        outputs.read("t")


def test_side_output_failure_fails_job(outputs, rows):
    failing_df = rows(("a", 1)).select(
        raise_error("value").cast("string").alias("value")
    )
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"), outputs.publishing(
        side=failing_df
    ):
        outputs.publish("main", rows(("a", 1)))
    assert not outputs.table("side").exists()


def test_materialize_writes_to_checkpoint_dir(spark, rows):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    files = materialize(rows(("a", 1))).inputFiles()
    assert files
    assert all(file.startswith(checkpoint_uri) for file in files)


def test_checkpoint_dir_is_required_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)
