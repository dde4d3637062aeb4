"""Test that sampled segmentations follow the lattice distribution, are reproducible and decode losslessly."""

from collections import Counter
from math import prod

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import documents, odd_rows, prose, with_conflicting_columns
from tests.support.compare import assert_same_rows
from webcorpus.llm.arrays import to_byte_buffer, mix64
from webcorpus.llm.piece_lattice import Lattice
from webcorpus.llm.pieces import PieceModel, decode_pieces, with_pieces
from webcorpus.llm.tokenizing import resolve_vocabulary_path

MODEL_FILE = resolve_vocabulary_path("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def model():
    return PieceModel.load(MODEL_FILE)


def test_segmentations_are_sampled_in_proportion_to_their_weights():
    weights = {
        "a": 0.3,
        "b": 0.2,
        "é": 0.4,
        "ab": 0.1,
        "ba": 0.25,
        "aba": 0.05,
        "éa": 0.3,
    }
    vocab, num_samples = list(weights), 40_000

    def list_segmentations(text):
        prefixes = (piece for piece in weights if text.startswith(piece))
        return (
            [
                (piece, *rest)
                for piece in prefixes
                for rest in list_segmentations(text[len(piece) :])
            ]
            if text
            else [()]
        )

    log_weights = np.log([*weights.values(), *[0.5] * 256])
    lattice = Lattice.of(
        dict(enumerate(map(str.encode, vocab))), range(7, 263), log_weights
    )
    ids, offsets = lattice.sample(
        *to_byte_buffer(pa.array(["éababbab"] * num_samples)),
        mix64(np.arange(num_samples)).view(np.int64),
    )
    path_counts = Counter(
        tuple(vocab[piece] for piece in ids[start:end])
        for start, end in zip(offsets, offsets[1:])
    )
    path_weights = {
        path: prod(map(weights.get, path)) for path in list_segmentations("éababbab")
    }
    expected = {
        path: weight / sum(path_weights.values())
        for path, weight in path_weights.items()
    }
    assert {
        path: count / num_samples for path, count in path_counts.items()
    } == pytest.approx(expected, abs=0.008)


def test_edge_cases_round_trip_with_decode_pieces_and_sentencepiece(spark, model):
    rows = [
        *odd_rows(),
        (1, " " * 3000 + "▁▁ <s> <0x41> ﬁ Ａ"),
        (2, "".join(map(chr, range(0xD800)))),
    ]
    rows += [(3, "ab" * 500_000), (4, "x" + "ст" * 9000)]
    encoded_df = with_pieces(
        with_conflicting_columns(documents(spark, rows), "piece_ids", "lossless"), model
    )
    decoded_rows = encoded_df.withColumn(
        "back", decode_pieces("piece_ids", model)
    ).collect()
    processor = SentencePieceProcessor(model_file=str(MODEL_FILE))
    assert len(decoded_rows) == len(rows)
    for row in decoded_rows:
        assert row["back"] == processor.decode(row["piece_ids"]) == (row["text"] or "")
        assert (row["lossless"], row["n_pieces"]) == (True, len(row["piece_ids"]))


def test_sampling_depends_on_key_and_seed_but_not_partitioning(spark, model):
    docs_df = documents(
        spark, [(doc_id % 20, prose("same", 200)) for doc_id in range(21)]
    )
    assert_same_rows(
        with_pieces(docs_df.repartition(5), model),
        with_pieces(docs_df.coalesce(1), model),
    )
    combined_df = with_pieces(docs_df, model).union(with_pieces(docs_df, model, seed=1))
    assert combined_df.select("piece_ids").distinct().count() == 40


def test_empty_input(spark, model):
    assert with_pieces(documents(spark, []), model).collect() == []
