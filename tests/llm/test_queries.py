"""Test the jobs on the sample tables against brute-force results or held-out labels."""

import hashlib
import html
import re
import zlib
from functools import cache

import pytest

from tests.llm.test_decontamination import compute_expected_overlaps
from tests.llm.test_language_model import tokens, unigram_scores
from tests.llm.test_near_duplicates import classes
from tests.llm.test_quality import base_statistics
from tests.llm.test_secret_scans import base_spans
from tests.llm.test_token_files import crc32, encode_rows
from tests.support.compare import assert_same_rows
from tests.support.tables import Tables, sample_dir
from webcorpus.llm import queries
from webcorpus.llm.__main__ import main


@pytest.fixture
def run(spark):
    return lambda job: job(spark, sample_dir("sf0.01")).collect()


@cache
def table(name, *columns):
    return [
        tuple(row[column] for column in columns)
        for row in Tables(sample_dir("sf0.01"))[name]
    ]


def texts():
    return table("documents", "doc_id", "text")


def assign_fold(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds


def sha256(parts):
    return hashlib.sha256(",".join(parts).encode()).hexdigest()


def test_benchmark_overlap(run):
    overlaps = compute_expected_overlaps(texts(), table("benchmark", "item_id", "text"))
    expected = [
        (doc_id, num_words, num_matched, len(ids), sha256(ids), contaminated)
        for doc_id, num_words, num_matched, ids, contaminated in overlaps
    ]
    assert_same_rows([row[:6] for row in run(queries.benchmark_overlap)], expected)
    assert any(row[-1] for row in expected)


def test_longest_benchmark_matches(run):
    leaked_ids = {
        item
        for *_, ids, _ in compute_expected_overlaps(
            texts(), table("benchmark", "item_id", "text")
        )
        for item in ids
    }
    assert {
        row["item_id"]
        for row in run(queries.longest_benchmark_matches)
        if row["length"] >= 13
    } == leaked_ids


def test_near_duplicate_classes(run):
    assert_same_rows(
        [row[:2] for row in run(queries.near_duplicate_classes)], classes(texts())
    )


def test_shard_placement(run):
    rows = run(queries.shard_placement)
    assert sorted(row["doc_id"] for row in rows) == sorted(dict(texts()))
    assert len({row["shard"] for row in rows}) > 240


def test_language_model_scores(run):
    rows = run(queries.language_model_scores)
    train_rows = [row for row in texts() if assign_fold(row[0], 10)]
    num_train_tokens = sum(len(tokens(text)) for _, text in train_rows)
    scores = unigram_scores(train_rows, texts())
    assert_same_rows(
        [row[:6] for row in rows],
        [
            (i, not assign_fold(i, 10), n, num_known, num_train_tokens, s)
            for i, n, num_known, s in scores
        ],
    )
    beats_baseline = [
        row["score"] > row["base_score"] for row in rows if row["held_out"]
    ]
    assert sum(beats_baseline) > 0.9 * len(beats_baseline)


def test_toxicity_scores(run):
    labels = dict(table("labels", "doc_id", "toxic"))
    rows = run(queries.toxicity_scores)
    assert_same_rows(
        [row[:2] for row in rows],
        [(doc_id, assign_fold(doc_id, 3) == 1) for doc_id, _ in texts()],
    )
    correct = [
        row["predicted"] == labels[row["doc_id"]]
        for row in rows
        if row["held_out"] and row["doc_id"] in labels
    ]
    assert sum(correct) > 0.93 * len(correct)


def test_secret_findings(run):
    def build_expected_row(doc_id, text):
        spans = base_spans(text)
        counts = (
            sum(span["kind"] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        )
        return (
            doc_id,
            *counts,
            sha256("{kind}:{start}:{end}".format(**span) for span in spans),
        )

    assert_same_rows(
        [row[:5] for row in run(queries.secret_findings)],
        [build_expected_row(*row) for row in texts()],
    )


def test_token_id_files(run):
    assert_same_rows(
        run(queries.token_id_files),
        [(*row[:3], crc32(row[3])) for row in encode_rows(texts())],
    )


def test_sampled_pieces(run):
    actual = [(row["doc_id"], row["lossless"]) for row in run(queries.sampled_pieces)]
    assert_same_rows(actual, [(doc_id, True) for doc_id, _ in texts()])


def test_quality_verdicts(run):
    labels = dict(table("labels", "doc_id", "quality"))
    rows = run(queries.quality_verdicts)
    assert_same_rows(
        [row[:7] for row in rows], [base_statistics(*row) for row in texts()]
    )
    correct = [
        row["kept"] == labels[row["doc_id"]]
        for row in rows
        if row["doc_id"] in labels and not row["base_failed"]
    ]
    assert sum(correct) > 0.98 * len(correct)


def test_page_main_texts(run):
    def build_expected_row(page_id, url, markup):
        parts = re.split(
            "<[^>]*>", markup.partition("<article>")[2].partition("</article>")[0]
        )
        text = "\n\n".join(
            " ".join(html.unescape(part).split()) for part in parts if part.strip()
        )
        return page_id, url, text, len(text)

    assert_same_rows(
        run(queries.page_main_texts),
        [build_expected_row(*row) for row in table("pages", "page_id", "url", "html")],
    )


def test_cli_lists_jobs(capsys):
    main(["list"])
    assert "toxicity_scores(" in capsys.readouterr().out
