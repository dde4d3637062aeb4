"""Tests that token files store the reference tokenizer's ids in order and support partial reads."""

import struct
import zlib
from itertools import accumulate

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import documents, odd_rows, prose, with_conflicting_columns
from tests.support.compare import assert_same_rows
from tests.support.plans import get_physical_plan
from webcorpus.llm.token_files import FileLayout, TokenFiles, ids_crc32
from webcorpus.llm.tokenizing import TextEncoder, resolve_vocabulary_path

BYTE_BPE_FILE = resolve_vocabulary_path("byte_bpe_50k.json")
TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\x1c",
    "\xa0",
    "\u2003",
    "\u3000",
    "'",
    "s",
    "ll",
    "Word",
    "é",
    "漢",
    "7",
    ".",
]
TEXT_FRAGMENTS += ["<|endoftext|>"]


def encode_rows(rows):
    """Return the expected (doc_id, start offset, token count, token ids) tuples in file order."""
    tokenizer = Tokenizer.from_file(str(BYTE_BPE_FILE))
    sorted_rows = sorted(
        rows,
        key=lambda row: (
            row[0] is not None,
            row[0] or 0,
            zlib.crc32((row[1] or "").encode()),
        ),
    )
    ids_per_doc = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for _, text in sorted_rows
    ]
    offsets = accumulate(map(len, ids_per_doc), initial=0)
    return [
        (row[0], start, len(ids), ids)
        for row, start, ids in zip(sorted_rows, offsets, ids_per_doc)
    ]


def crc32(ids):
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    return TextEncoder(resolve_vocabulary_path(request.param)), Tokenizer.from_file(
        str(resolve_vocabulary_path(request.param))
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_fragment_encoding_matches_full_text_encoding(encoders, texts):
    encoder, tokenizer = encoders
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected


@pytest.mark.parametrize(
    ("dictionary", "encoding"),
    [(True, "RLE_DICTIONARY"), (False, "DELTA_BINARY_PACKED")],
)
def test_files_use_configured_layout_and_round_trip_ids(
    spark, tmp_path, dictionary, encoding
):
    rows = [
        *odd_rows(),
        *((doc_id, prose(doc_id, 300)) for doc_id in range(300, 0, -1)),
        (7, "A second text"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows), "shard", "offset", "ids")
    layout = FileLayout(dictionary, row_group_bytes=1 << 16, page_bytes=1 << 14)
    actual_df = TokenFiles.write(
        docs_df, str(tmp_path), BYTE_BPE_FILE, 2, 3, layout
    ).documents()
    assert_same_rows(
        actual_df.withColumn("crc", ids_crc32("ids")),
        [(*row, crc32(row[-1])) for row in encode_rows(rows)],
    )

    file_metadata = [
        pq.read_metadata(path) for path in sorted(tmp_path.glob("tokens/*.parquet"))
    ]
    assert len(file_metadata) == 3
    assert all(metadata.num_row_groups > 1 for metadata in file_metadata)
    doc_id_column, *_, ids_column = map(file_metadata[1].row_group(0).column, range(5))
    assert encoding in ids_column.encodings
    assert "DELTA_BINARY_PACKED" in doc_id_column.encodings
    assert doc_id_column.has_column_index
    assert ids_column.has_offset_index


def test_supports_range_reads_filter_pushdown_and_column_pruning(spark, tmp_path):
    rows = [(doc_id, prose(doc_id, 20)) for doc_id in range(40)]
    token_files = TokenFiles.write(
        documents(spark, rows), str(tmp_path), BYTE_BPE_FILE, 2, 4
    )
    all_tokens = [token for *_, ids in encode_rows(rows) for token in ids]
    for start, end in [
        (0, 1),
        (77, 1200),
        (len(all_tokens) - 3, 10**6),
        (10**6, 10**7),
    ]:
        chunks = token_files.tokens(start, end).orderBy("start").collect()
        assert [token for chunk in chunks for token in chunk["ids"]] == all_tokens[
            start:end
        ]
    plan = get_physical_plan(
        token_files.documents().filter("doc_id = 5").select("start")
    )
    assert "EqualTo(doc_id,5)" in plan
    assert "ids" not in plan


def test_handles_empty_input(spark, tmp_path):
    assert (
        TokenFiles.write(documents(spark, []), str(tmp_path), BYTE_BPE_FILE, 2, 2)
        .documents()
        .collect()
        == []
    )
