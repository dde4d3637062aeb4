"""Test that each pipeline stage takes effect and preserves clean documents. Toxic terms and credentials are fake."""

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from tests.llm.corpus import documents, odd_rows, prose, with_conflicting_columns
from tests.support.tables import create_df
from webcorpus.llm.pieces import PieceModel, decode_pieces
from webcorpus.llm.queries import PIECE_MODEL
from webcorpus.llm.tables import SCHEMAS
from webcorpus.llm.tokenizing import resolve_vocabulary_path
from webcorpus.sources.scratch import materialize

TOXIC_DOC_IDS = range(0, 200, 8)


def write_tables(spark, data_dir, rows, labels, items):
    metadata = {
        "lang": lit(None).cast("string"),
        "source": lit("one"),
        "n_chars": length("text").cast("bigint"),
    }
    documents(spark, rows).withColumns(metadata).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    create_df(spark, SCHEMAS["labels"], labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    create_df(spark, SCHEMAS["benchmark"], items).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


@pytest.fixture
def planted(spark, tmp_path):
    rows = [
        (n, prose(n, 120) + " Snarglib snarglib!" * (n in TOXIC_DOC_IDS))
        for n in range(200)
    ]
    rows += [
        (201, rows[1][1]),
        (202, rows[2][1] + " One more."),
        (203, prose(203) + " " + prose("item", 20)),
    ]
    rows += [(204, prose(204) + " password = madeup-value"), *odd_rows()]
    return write_tables(
        spark,
        tmp_path,
        rows,
        [(n, 1, int(n in TOXIC_DOC_IDS)) for n in range(150)],
        [(1, prose("item", 20))],
    )


def test_each_stage_removes_only_targeted_documents(spark, planted):
    docs_df = with_conflicting_columns(
        spark.read.parquet(f"{planted}/documents.parquet"),
        "score",
        "class_id",
        "n_hit",
        "secrets",
    )
    input_dtypes, removed_ids = docs_df.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        input_df, docs_df = docs_df, materialize(stage(spark, docs_df, planted))
        removed_ids[name] = sorted(
            row[0]
            for row in input_df.select("doc_id")
            .exceptAll(docs_df.select("doc_id"))
            .collect()
        )
    assert list(removed_ids.values()) == [
        list(TOXIC_DOC_IDS),
        [201, 202, 1001, 1002, 1010, 1010],
        [203],
        [],
        [],
    ]
    assert docs_df.filter("NOT lossless").count() == 0
    decoded_col = decode_pieces(
        "piece_ids", PieceModel.load(resolve_vocabulary_path(PIECE_MODEL))
    )
    redacted = prose(204) + " password = [REDACTED]"
    assert tuple(
        docs_df.filter("doc_id = 204").select(decoded_col, "n_chars", "score").first()
    ) == (redacted, len(redacted), "mine")


def test_empty_tables(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [], []))
    assert (result_df.count(), result_df.columns[-3:]) == (
        0,
        ["piece_ids", "n_pieces", "lossless"],
    )
