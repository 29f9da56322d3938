"""Tests for encoding and decoding against the SentencePiece library."""

import hashlib
import struct
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from paysift.llm import queries
from paysift.llm.piece_lattice import NO_PIECE, PieceMatcher, to_code_points
from paysift.llm.sentence_pieces import (
    BPE,
    NORMAL,
    UNIGRAM,
    UNKNOWN,
    PieceModel,
    decode_pieces,
    encode_pieces,
)
from paysift.llm.tables import read_corpus_table
from paysift.sources.tables import create_local_dataframe
from tests.comparing import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df

TEXT_FRAGMENTS = [
    " ",
    "   ",
    " " * 40,
    "\n",
    "a" * 50,
    "-" * 33,
    *"▁ the ing 12 é 漢 🦩 \0 <s> <0x41>".split(),
]


@pytest.fixture(scope="module")
def model_path(vocabulary):
    return vocabulary(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def library(model_path):
    return SentencePieceProcessor(model_file=model_path)


@pytest.fixture(scope="module")
def model(model_path):
    return PieceModel(Path(model_path).read_bytes())


def build_small_model(model_type: int) -> bytes:
    """Build a minimal model protobuf with no byte fallback and one piece that crosses a word boundary."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    scores = {"▁": 3.1, "a": 2.3, "b": 2.9, "c": 3.7}
    scores |= {"ab": 3.3, "bc": 2.7, "▁a": 4.3, "abc": 7.9, "cab": 5.3, "c▁": 4.9}
    entries = [
        ("<unk>", 0, UNKNOWN),
        *((text, -score, NORMAL) for text, score in scores.items()),
    ]
    pieces = (
        encode_field(1, text.encode()) + struct.pack("<BfBB", 21, score, 24, piece_type)
        for text, score, piece_type in entries
    )
    return (
        b"".join(encode_field(1, piece) for piece in pieces)
        + encode_field(2, bytes([24, model_type]))
        + encode_field(3, b"")
    )


def test_suffix_array_finds_all_occurrences():
    pieces = dict(enumerate(["a", "ab", "aba", "b", "ba", "é", "x"]))
    text = "ababaé baab"
    edges = PieceMatcher(pieces, np.zeros(len(pieces))).lattice(to_code_points(text))
    actual = {
        (start, length, edges[start, length])
        for start, length in np.argwhere(edges != NO_PIECE)
    }
    assert actual == {
        (start, len(piece), piece_id)
        for piece_id, piece in pieces.items()
        for start in range(len(text))
        if text.startswith(piece, start)
    }


@settings(max_examples=150, deadline=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=4)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_encoding_matches_sentencepiece_on_arbitrary_text(model, library, texts):
    ids = model.encode(pa.array(texts))
    assert ids.to_pylist() == library.encode(texts)
    assert model.decode(ids).to_pylist() == [text.replace("▁", " ") for text in texts]


@pytest.mark.parametrize("model_type", [UNIGRAM, BPE])
@settings(max_examples=150, deadline=None)
@given(texts=st.lists(st.text("abc xy", max_size=90), min_size=1, max_size=4))
def test_unigram_and_bpe_match_sentencepiece_without_byte_fallback(model_type, texts):
    model_proto = build_small_model(model_type)
    expected = SentencePieceProcessor(model_proto=model_proto).encode(texts)
    assert PieceModel(model_proto).encode(pa.array(texts)).to_pylist() == expected


def test_rejects_unsupported_model_type():
    with pytest.raises(ValueError, match="unigram and BPE"):
        PieceModel(build_small_model(4))


def test_edge_case_rows_round_trip(spark, model_path, library):
    decoded = decode_pieces(
        encode_pieces(create_documents_df(spark, EDGE_CASE_ROWS), model_path),
        model_path,
    )
    assert_same_rows(
        decoded,
        [
            (doc_id, library.encode(text or ""), text or "")
            for doc_id, text in EDGE_CASE_ROWS
        ],
    )
    assert decode_pieces(
        encode_pieces(create_documents_df(spark, []), model_path), model_path
    ).isEmpty()


def test_decodes_null_special_and_invalid_ids(spark, model_path, library):
    word_id = library.piece_to_id("▁the")
    byte_id = library.piece_to_id("<0xE2>")
    id_lists = [
        None,
        [],
        [1, word_id, word_id, 2],
        [word_id, None, -1, 10**6],
        [word_id, byte_id],
    ]
    decoded = decode_pieces(
        create_local_dataframe(
            spark, enumerate(id_lists), "doc_id long, ids array<int>"
        ),
        model_path,
    )
    expected = ["", "", *library.decode([id_lists[2], [word_id, 0, 0, 0], id_lists[4]])]
    assert [row.text for row in decoded.orderBy("doc_id").collect()] == expected


def test_query_matches_sentencepiece_on_sample_data(spark, sample_dir, library):
    expected = [
        (
            row.doc_id,
            ids := library.encode(row.text),
            len(ids),
            hashlib.sha256(row.text.encode()).hexdigest(),
        )
        for row in read_corpus_table(spark, sample_dir, "documents").collect()
    ]
    assert_same_rows(queries.sentence_piece_ids(spark, sample_dir), expected)
