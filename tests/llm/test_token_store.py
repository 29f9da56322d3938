"""Round-trip tests for grammar compression and the token store."""

import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from paysift.llm import queries, token_store
from paysift.llm.grammar import compress
from paysift.llm.tables import read_corpus_table
from paysift.llm.token_store import read_documents, read_range, write_token_store
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, collect_sorted_rows


def max_pair_frequency(grammar) -> int:
    """Return the highest non-overlapping count of any remaining pair. A rule saves space at five or more uses."""
    counts, last_index = Counter(), {}
    for index, pair in enumerate(pairwise(grammar.sequence.tolist())):
        if last_index.get(pair) != index - 1:
            counts[pair], last_index[pair] = counts[pair] + 1, index
    return max(counts.values(), default=0)


@settings(max_examples=300, deadline=None)
@given(
    runs=st.lists(
        st.tuples(
            st.lists(st.sampled_from([0, 1, 2, 70_000]), max_size=5), st.integers(1, 30)
        ),
        max_size=12,
    ),
    start=st.integers(0, 400),
    length=st.integers(0, 100),
)
def test_compression_round_trips_any_sequence_and_range(runs, start, length):
    ids = [symbol for phrase, repeats in runs for symbol in phrase * repeats]
    grammar = compress(np.array(ids, "<u4"))
    assert grammar.expand_all().tolist() == ids
    assert grammar.expand(start, start + length).tolist() == ids[start : start + length]
    assert max_pair_frequency(grammar) < 5


def test_repetitive_input_compresses_to_nested_rules():
    grammar = compress(np.tile(np.arange(100, dtype="<u4"), 1000))
    assert len(grammar.sequence) + 2 * len(grammar.rules) < 400
    assert len(compress(np.zeros(100_000, "<u4")).sequence) < 30


def test_more_frequent_overlapping_pair_is_replaced_first():
    ids = np.array(
        [
            symbol
            for filler in range(10, 20)
            for symbol in (1, 2, 3, filler, 2, 3, filler + 10)
        ],
        "<u4",
    )
    grammar = compress(ids)
    assert grammar.terminals[grammar.rules[0]].tolist() == [2, 3]


def test_compression_continues_until_no_frequent_pair_remains():
    ids = np.minimum(np.random.default_rng(0).zipf(1.3, 300_000), 50_000).astype("<u4")
    grammar = compress(ids)
    assert max_pair_frequency(grammar) < 5 and np.array_equal(grammar.expand_all(), ids)


@pytest.mark.parametrize("n_different", [30_000, 70_000])
def test_symbol_count_can_exceed_16_bits(n_different):
    ids = np.tile(
        np.append(
            np.arange(n_different),
            np.random.default_rng(0).integers(30_000, size=20_000),
        ),
        5,
    )
    grammar = compress(ids.astype("<u4"))
    assert (
        len(grammar.terminals) + len(grammar.rules) > 2**16
        and len(grammar.sequence) < 100
    )
    assert np.array_equal(grammar.expand_all(), ids)


@given(st.integers(8, 32), st.lists(st.integers(0, 2**32 - 1)))
def test_bit_packing_round_trips_with_minimal_size(bits, values):
    symbols = np.array(values, "<u4") >> (32 - bits)
    packed = token_store._pack_symbols(symbols, bits)
    assert len(packed) == -(-bits * len(values) // 8) and np.array_equal(
        token_store._unpack_symbols(packed, bits), symbols
    )


def test_edge_cases_round_trip_in_order_and_by_range(
    spark, tmp_path, tokenizer_path, ids_of, many_tasks
):
    docs_df = create_documents_df(spark, EDGE_CASE_ROWS)
    path = str(tmp_path / "store")
    write_token_store(docs_df, path, tokenizer_path, end_id=0, shard_tokens=200)
    stream, expected = [], []
    for doc_id, text in collect_sorted_rows(docs_df):
        ids = [*ids_of(text), 0]
        expected.append((doc_id, len(stream), len(ids), np.array(ids, "<u4").tobytes()))
        stream += ids
    assert [
        tuple(row) for row in read_documents(spark, path).orderBy("start").collect()
    ] == expected

    end = len(stream)
    for start, stop in (
        (0, 1),
        (150, 900),
        (50_000, 50_003),
        (end - 2, end + 9),
        (7, 7),
        (end, end + 5),
    ):
        parts = read_range(spark, path, start, stop).orderBy("start").collect()
        assert (
            np.frombuffer(b"".join(part.ids for part in parts), "<u4").tolist()
            == stream[start:stop]
        )
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_store(docs_df, path, tokenizer_path, end_id=0)


def test_empty_table_produces_empty_store(spark, tmp_path, tokenizer_path):
    write_token_store(
        create_documents_df(spark, []),
        str(tmp_path / "store"),
        tokenizer_path,
        end_id=0,
    )
    assert read_documents(spark, str(tmp_path / "store")).isEmpty()


def test_query_round_trips_sample_data(spark, sample_dir, ids_of):
    start, expected = 0, []
    for doc_id, text in collect_sorted_rows(
        read_corpus_table(spark, sample_dir, "documents")
    ):
        ids = np.array([*ids_of(text), 0], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert (
        sorted(map(tuple, queries.stored_token_ids(spark, sample_dir).collect()))
        == expected
    )
