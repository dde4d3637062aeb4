"""Encode texts as sampled SentencePiece segmentations and decode them losslessly.

Training on varied segmentations of the same words (subword regularisation) makes a model more robust. The
`sentencepiece` library samples from a process-wide RNG, so a retried task would produce different IDs. This module uses
the library only to read the vocabulary, and seeds sampling deterministically from each row's key.
"""

from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, xxhash64
from sentencepiece import SentencePieceProcessor

from webcorpus.llm.arrays import (
    to_binary_array,
    to_list_array,
    to_struct_array,
    sizes_to_offsets,
    to_byte_buffer,
    flatten_lists,
)
from webcorpus.llm.batches import sliced_udf
from webcorpus.llm.frames import text_or_empty, with_struct_fields
from webcorpus.llm.piece_lattice import Lattice

_SPACE_MARK = "\u2581"
_SPACE = ord(" ")


@dataclass(frozen=True)
class PieceModel:
    """A subword vocabulary: its lattice, the bytes for each piece ID, and whether to prepend a space to each text.

    Texts are not normalised. Out-of-vocabulary characters and literal SentencePiece space markers are encoded with byte
    fallback, so every text round-trips exactly.
    """

    lattice: Lattice
    spellings: pa.Array
    leading_space: bool

    @classmethod
    def load(cls, model_file: str | Path, alpha: float = 0.5) -> "PieceModel":
        """Load a model with byte fallback. Segmentations are sampled in proportion to probability ** `alpha`.

        Unigram model scores are log probabilities. BPE models only have ranks, which are converted using Zipf's law.
        """
        model = SentencePieceProcessor(model_file=str(model_file))
        ids = range(model.get_piece_size())
        byte_pieces = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(map(model.is_byte, byte_pieces)):
            raise ValueError(
                f"{model_file} has no byte pieces, so it cannot encode every text without loss"
            )
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        normal_ids = [
            piece_id
            for piece_id in ids
            if not any(check(piece_id) for check in special_checks)
        ]
        bytes_by_id = {
            piece_id: model.id_to_piece(piece_id).replace(_SPACE_MARK, " ").encode()
            for piece_id in normal_ids
        }
        scores = np.array([model.get_score(piece_id) for piece_id in ids])
        if np.all(scores == np.round(scores)):
            zipf_weights = 1 / np.arange(1, len(ids) + 1)
            scores = np.log(zipf_weights / zipf_weights.sum())
        decode_table = {
            **bytes_by_id,
            **{piece_id: bytes([byte]) for byte, piece_id in enumerate(byte_pieces)},
        }
        return cls(
            Lattice.of(bytes_by_id, byte_pieces, alpha * scores),
            pa.array(
                [decode_table.get(piece_id, b"") for piece_id in ids], pa.large_binary()
            ),
            model.encode("a", out_type=str)[0].startswith(_SPACE_MARK),
        )


def with_pieces(
    docs: DataFrame, model: PieceModel, seed: int = 0, key: str = "doc_id"
) -> DataFrame:
    """Add or replace `piece_ids`, `n_pieces` and `lossless` (whether decoding reproduces the text).

    The IDs depend only on the text, key and seed, so use a different seed for each epoch. All rows are preserved;
    duplicate rows get identical IDs, and null is a valid key. A null or empty text has no pieces.
    """
    schema = "piece_ids array<int>, n_pieces bigint, lossless boolean"
    encode_udf = sliced_udf(partial(_encode, model), schema)
    return with_struct_fields(
        docs,
        encode_udf(text_or_empty(), xxhash64(lit(str(seed)), col(key).cast("string"))),
    )


def decode_pieces(piece_ids: Column | str, model: PieceModel) -> Column:
    """Decode piece IDs to text. Null decodes to an empty string, and control IDs such as end-of-text are skipped."""

    def decode(id_lists: pa.Array) -> pa.Array:
        return _decode(model, *flatten_lists(id_lists)).cast(pa.binary())

    return sliced_udf(decode, "binary")(piece_ids).cast("string")


def _encode(model: PieceModel, texts: pa.Array, seeds: pa.Array) -> pa.Array:
    content, offsets = to_byte_buffer(texts)
    needs_prefix = (np.diff(offsets) > 0) & model.leading_space
    prefixed = np.insert(content, offsets[:-1][needs_prefix], _SPACE)
    ids, id_offsets = model.lattice.sample(
        prefixed, offsets + sizes_to_offsets(needs_prefix), seeds.to_numpy()
    )
    lossless = pc.equal(
        _decode(model, ids, id_offsets), to_binary_array(content, offsets)
    )
    return to_struct_array(
        piece_ids=to_list_array(ids, id_offsets),
        n_pieces=np.diff(id_offsets),
        lossless=lossless,
    )


def _decode(model: PieceModel, ids: np.ndarray, id_offsets: np.ndarray) -> pa.Array:
    content, piece_offsets = to_byte_buffer(model.spellings.take(ids))
    offsets = piece_offsets[id_offsets]
    has_prefix = (np.diff(offsets) > 0) & model.leading_space
    has_prefix[has_prefix] = content[offsets[:-1][has_prefix]] == _SPACE
    return to_binary_array(
        np.delete(content, offsets[:-1][has_prefix]),
        offsets - sizes_to_offsets(has_prefix),
    )
