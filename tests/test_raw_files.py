"""Tests for reading raw files into the input table schemas."""

import gzip
import json

from tests.support.compare import assert_same_rows
from webcorpus.operators import markdown, sitemaps
from webcorpus.operators.health import LISTING_SCHEMAS
from webcorpus.sources import raw_files


def test_seed_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    lines = [
        f"https://a.example/{line_no},a.example,false" for line_no in range(1, 1001)
    ]
    (tmp_path / "seeds.csv").write_text("\r\n".join(lines))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    seed_lists_df = raw_files.read_seed_lists(session, str(tmp_path), execution_id=1)
    assert_same_rows(seed_lists_df.select("line_no", "csv_line"), enumerate(lines, 1))


def test_sitemap_compression_is_detected_from_content(spark, tmp_path):
    xml_template = "<urlset><url><loc>https://a.example/{}</loc></url></urlset>"
    (tmp_path / "plain.xml.gz").write_text(xml_template.format("plain"))
    (tmp_path / "packed.xml").write_bytes(
        gzip.compress(xml_template.format("é").encode())
    )
    documents_df = sitemaps.parse_sitemaps(
        raw_files.read_sitemap_files(spark, str(tmp_path), execution_id=1)
    )
    expected = [["https://a.example/plain"], ["https://a.example/é"]]
    assert_same_rows(sitemaps.sitemap_entries(documents_df).select("loc"), expected)


def test_markdown_reader_ignores_other_file_types(spark, tmp_path):
    (tmp_path / "guide.md").write_text("# Title\ntext")
    (tmp_path / "notes.txt").write_text("# Other")
    lines_df = markdown.classify_lines(
        raw_files.read_markdown_files(spark, str(tmp_path))
    )
    assert_same_rows(
        markdown.build_outline(lines_df).select("heading", "section_lines"),
        [("Title", 1)],
    )


def test_list_dumps_are_exploded_to_one_row_per_item(spark, tmp_path):
    (tmp_path / "nodes.json").write_text(
        json.dumps({"items": [{"metadata": {"name": "n1"}}, {}]}, indent=2)
    )
    (tmp_path / "cut-off.json").write_text('{"items": [{}')
    items_df = raw_files.read_list_dumps(spark, str(tmp_path), LISTING_SCHEMAS["nodes"])
    assert_same_rows(
        items_df.select("item_no", "item.metadata.name"), [(1, "n1"), (2, None)]
    )


def test_object_keys_are_relative_to_dataset_root(spark, tmp_path):
    dataset_dir = tmp_path / "data set"
    (dataset_dir / "update/seed").mkdir(parents=True)
    (dataset_dir / "update/seed/a b.csv").write_text("12345")
    listing_df = raw_files.list_objects(
        spark, str(dataset_dir), execution_id=1, phase="before"
    )
    assert_same_rows(
        listing_df.select("object_key", "phase", "size_bytes"),
        [("update/seed/a b.csv", "before", 5)],
    )
