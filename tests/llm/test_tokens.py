"""Test that word-by-word encoding produces the same token IDs as encoding the full text."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from paysift.llm import tokens
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text

TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    " ",
    "　",
    "\x85",
    "a",
    "'",
    "'s",
    "12",
    "!",
    "é",
    "<|endoftext|>",
]


def encode_texts(encoder: tokens.TextEncoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:], end_id=7)
    return [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]


@pytest.fixture(scope="module")
def encoder(tokenizer_path):
    return tokens.TextEncoder(Path(tokenizer_path).read_text())


@settings(max_examples=300, deadline=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_token_ids_match_tokenizers_library(encoder, ids_of, texts):
    assert encode_texts(encoder, texts) == [[*ids_of(text), 7] for text in texts]


def test_full_cache_does_not_affect_token_ids(encoder, ids_of, monkeypatch):
    monkeypatch.setattr(tokens, "_MEMO_BYTES", 20_000)
    for seed in range(12):
        assert encode_texts(encoder, [generate_text(seed, 200)]) == [
            [*ids_of(generate_text(seed, 200)), 7]
        ]


def test_other_tokenizer_types_fall_back_to_full_text_encoding(vocabulary):
    path = vocabulary("word_bpe_49k.json")
    texts = [text or "" for _, text in EDGE_CASE_ROWS]
    expected = [
        [*encoding.ids, 7]
        for encoding in Tokenizer.from_file(path).encode_batch(
            texts, add_special_tokens=False
        )
    ]
    assert encode_texts(tokens.TextEncoder(Path(path).read_text()), texts) == expected
