"""Tests that sequence packing preserves all tokens, leaves no gaps and beats best-fit decreasing where possible."""

import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from paysift.llm import packing_search as search
from paysift.llm import queries
from paysift.llm.packing import assemble_sequences, tokenise_into_pieces, pack_pieces
from paysift.llm.tables import read_corpus_table
from paysift.sources.tables import create_local_dataframe
from tests.comparing import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df

PIECE_SCHEMA = "doc_id long, piece int, length long"


def reference_best_fit(lengths: list[int], capacity: int) -> int:
    free_space = []
    for length in sorted(lengths, reverse=True):
        candidates = [space for space in free_space if space >= length]
        if candidates:
            free_space[free_space.index(min(candidates))] -= length
        else:
            free_space.append(capacity - length)
    return len(free_space)


def reference_pieces(doc_id: int | None, ids: list[int], capacity: int) -> list[tuple]:
    ends = list(range(len(ids), 0, -capacity))[::-1]
    return [
        (doc_id, piece, start, end - start, np.array(ids[start:end], "<u4").tobytes())
        for piece, (start, end) in enumerate(zip([0, *ends], ends))
    ]


def count_gapless_sequences(rows: list, capacity: int) -> int:
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for placements in sequences.values():
        offsets, lengths = zip(*sorted(placements))
        assert (
            list(offsets) == [0, *accumulate(lengths)][:-1] and sum(lengths) <= capacity
        )
    return len(sequences)


@settings(max_examples=100, deadline=None)
@given(
    lengths=st.lists(st.integers(1, 30), min_size=1, max_size=80),
    seed=st.integers(0, 99),
)
def test_genetic_operators_keep_each_piece_exactly_once(lengths, seed):
    rng = Random(seed)
    parent_a, parent_b = search.init_population(Counter(lengths), 30, 2, rng)
    assert (
        parent_a.total()
        == reference_best_fit(lengths, 30)
        >= search.lower_bound(Counter(lengths), 30)
    )
    for packing in (
        parent_a,
        parent_b,
        search.crossover(parent_a, parent_b, 30, rng),
        search.mutate(parent_a, 30, rng),
    ):
        assert sorted(
            length for pattern in packing.elements() for length in pattern
        ) == sorted(lengths)
        assert all(0 < sum(pattern) <= 30 and n > 0 for pattern, n in packing.items())


def brute_force_min_sequences(
    lengths: list[int], capacity: int, free_space: tuple[int, ...] = ()
) -> int:
    """Return the minimum number of sequences by trying every placement of every piece."""
    if not lengths:
        return len(free_space)
    length, *rest = lengths
    next_states = {
        (*free_space[:i], space - length, *free_space[i + 1 :])
        for i, space in enumerate([*free_space, capacity])
    }
    return min(
        brute_force_min_sequences(rest, capacity, state)
        for state in next_states
        if min(state) >= 0
    )


def test_finds_optimum_on_small_inputs_where_best_fit_is_suboptimal(spark):
    random_cases = (Random(seed).choices(range(20, 55), k=9) for seed in range(1000))
    hard_cases = (
        lengths
        for lengths in random_cases
        if brute_force_min_sequences(lengths, 100) < reference_best_fit(lengths, 100)
    )
    for lengths in [next(hard_cases), next(hard_cases)]:
        pieces = create_local_dataframe(
            spark,
            [(doc_id, 0, length) for doc_id, length in enumerate(lengths)],
            PIECE_SCHEMA,
        )
        assert count_gapless_sequences(
            pack_pieces(pieces, 100).collect(), 100
        ) == brute_force_min_sequences(lengths, 100)


def test_empty_input_produces_no_sequences(spark):
    empty_df = create_local_dataframe(
        spark, [], "sequence_id long, offset long, doc_id long, ids binary"
    )
    assert assemble_sequences(empty_df).isEmpty()


def generate_exact_fit_triplets(count: int) -> list[int]:
    """Generate triplets of lengths that each fill a 1000-token sequence exactly, a packing that best fit misses."""
    rng, lengths = Random(1), []
    for _ in range(count):
        first = rng.randint(380, 490)
        second = rng.randint(250, (1000 - first) // 2)
        lengths += [first, second, 1000 - first - second]
    return lengths


def test_evolve_improves_on_initial_population():
    rng = Random(0)
    population = search.init_population(
        Counter(generate_exact_fit_triplets(300)), 1000, 8, rng
    )
    assert search.evolve(population, 1000, 8, 60, rng)[0].total() < min(
        packing.total() for packing in population
    )


def test_island_model_beats_best_fit_regardless_of_partitioning(
    spark, no_broadcasts, many_tasks
):
    lengths = generate_exact_fit_triplets(100) + [500] * 150
    pieces = create_local_dataframe(
        spark,
        [(doc_id, 0, length) for doc_id, length in enumerate(lengths)],
        PIECE_SCHEMA,
    )
    packed = pack_pieces(pieces, 1000).collect()
    assert_same_rows([row[:3] for row in packed], pieces)
    assert (
        count_gapless_sequences(packed, 1000) <= 180 < reference_best_fit(lengths, 1000)
    )
    assert_same_rows(pack_pieces(pieces.repartition(5), 1000), packed)


def test_preserves_all_tokens_of_edge_case_rows(spark, tokenizer_path, ids_of):
    packed = pack_pieces(
        tokenise_into_pieces(
            create_documents_df(spark, EDGE_CASE_ROWS), tokenizer_path, 2, capacity=64
        ),
        capacity=64,
    )
    rows = packed.collect()
    expected = [
        piece
        for doc_id, text in EDGE_CASE_ROWS
        for piece in reference_pieces(doc_id, [*ids_of(text), 2], 64)
    ]
    assert_same_rows([row[:5] for row in rows], expected)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed).collect()
    }
    assert len(sequences) == count_gapless_sequences(rows, 64)
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids) for row in rows
    )


def test_accepts_empty_input_and_rejects_invalid_lengths(spark, tokenizer_path):
    assert pack_pieces(
        tokenise_into_pieces(create_documents_df(spark, []), tokenizer_path, 2)
    ).isEmpty()
    for length in (None, 0, 1025):
        with pytest.raises(ValueError, match="from 1 to 1024"):
            pack_pieces(create_local_dataframe(spark, [(1, 0, length)], PIECE_SCHEMA))


def test_query_packs_sample_data_at_least_as_well_as_best_fit(
    spark, sample_dir, ids_of
):
    rows = queries.packed_pieces(spark, sample_dir).collect()
    docs = read_corpus_table(spark, sample_dir, "documents").collect()
    expected = [
        piece
        for doc in docs
        for piece in reference_pieces(doc.doc_id, [*ids_of(doc.text), 2], 1024)
    ]
    assert_same_rows(
        [row[:5] for row in rows],
        [(*piece[:4], zlib.crc32(piece[4])) for piece in expected],
    )
    assert count_gapless_sequences(rows, 1024) <= reference_best_fit(
        [row.length for row in rows], 1024
    )
