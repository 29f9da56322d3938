"""Tests for the permutation index against brute-force nearest-neighbour search."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from paysift.llm import queries
from paysift.llm.neighbours import (
    EXHAUSTIVE_RECALL,
    InvertedIndex,
    IndexLayout,
    build_index,
    compute_recall,
    find_nearest_neighbours,
)
from paysift.llm.tables import read_corpus_table
from paysift.sources.tables import create_local_dataframe
from tests.comparing import assert_same_rows

SCHEMA = "vec_id long, embedding array<double>"


def brute_force_neighbours(vectors: dict[int, list], query_ids, k: int) -> list[tuple]:
    ids = np.array(sorted(vectors))
    matrix = np.array([vectors[vec_id] for vec_id in sorted(vectors)], float)
    neighbours = []
    for query_id in query_ids:
        scores = (matrix * vectors[query_id]).sum(axis=1)
        top_k = [
            idx
            for idx in np.argsort(-scores, kind="stable")[: k + 1]
            if ids[idx] != query_id
        ][:k]
        neighbours += [
            (query_id, rank, int(ids[idx]), float(scores[idx]))
            for rank, idx in enumerate(top_k, 1)
        ]
    return neighbours


def recall(actual: list, expected: list) -> float:
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


@pytest.fixture(scope="module")
def clustered() -> dict[int, list]:
    """Return clustered vectors with varying norms, a third of which are duplicates of a single vector."""
    rng = np.random.default_rng(0)
    points = rng.normal(size=(20, 16))[rng.integers(20, size=3000)] + 0.5 * rng.normal(
        size=(3000, 16)
    )
    points *= rng.uniform(0.7, 1.4, size=(3000, 1))
    points[::3] = points[0]
    return dict(enumerate(points.tolist()))


def test_inverted_index_computes_footrule_distance():
    rng = np.random.default_rng(0)
    orderings = np.array([rng.permutation(30)[:5] for _ in range(50)])
    query_ordering = rng.permutation(30)[:12]

    def get_pivot_ranks(ordering) -> np.ndarray:
        return np.array(
            [
                (
                    list(ordering).index(pivot)
                    if pivot in ordering
                    else len(query_ordering)
                )
                for pivot in range(30)
            ]
        )

    expected = [
        np.abs(get_pivot_ranks(ordering) - get_pivot_ranks(query_ordering)).sum()
        for ordering in orderings
    ]
    assert InvertedIndex(orderings).footrule(query_ordering).tolist() == expected


def test_index_reaches_high_recall_with_small_shortlist(spark, clustered):
    vectors = create_local_dataframe(spark, clustered.items(), SCHEMA)
    query_vectors = vectors.filter(col("vec_id") % 10 == 0)
    index = build_index(vectors, IndexLayout(most_block_rows=200))
    assert index.entries.count() == len(clustered)

    expected = brute_force_neighbours(clustered, range(0, 3000, 10), 10)
    exact = index.search(query_vectors, 10, EXHAUSTIVE_RECALL)
    assert_same_rows(exact, expected)

    shortlist = index.calibrate(query_vectors, 10, recall=0.96)
    approximate = index.search(query_vectors, 10, shortlist)
    assert shortlist < 0.1 and approximate.count() == len(expected)
    assert compute_recall(approximate, exact) == pytest.approx(
        recall(approximate.collect(), expected)
    )
    assert recall(approximate.collect(), expected) >= 0.9
    assert index.search(query_vectors, 100, shortlist=0).count() == 300 * 100


def test_reranks_few_candidates_on_unclustered_data(spark):
    points = np.random.default_rng(1).normal(size=(10_000, 64))
    points = dict(
        enumerate((points / np.linalg.norm(points, axis=1, keepdims=True)).tolist())
    )
    vectors = create_local_dataframe(spark, points.items(), SCHEMA)
    index = build_index(vectors)
    query_vectors = vectors.filter(col("vec_id") % 40 == 0)
    shortlist = index.calibrate(vectors, 20, recall=0.96)
    assert len(index.pivots[64]) == 1600 and shortlist < 0.15
    assert (
        recall(
            index.search(query_vectors, 20, shortlist).collect(),
            brute_force_neighbours(points, range(0, 10_000, 40), 20),
        )
        >= 0.9
    )


def test_searches_only_vectors_of_same_dimension(spark, clustered):
    vectors_3d = {5000 + i: [1.0, i, -i * i] for i in range(3)}
    vectors = create_local_dataframe(spark, (clustered | vectors_3d).items(), SCHEMA)
    actual = find_nearest_neighbours(
        vectors, vectors.filter("vec_id = 0 OR vec_id >= 5000"), k=5
    )
    assert_same_rows(
        actual,
        brute_force_neighbours(clustered, [0], 5)
        + brute_force_neighbours(vectors_3d, vectors_3d, 5),
    )


def test_ignores_invalid_rows_and_breaks_ties_by_smallest_id(spark):
    valid = {
        0: [1.0, 0.0],
        1: [2.0, 1.0],
        2: [2.0, -1.0],
        3: [-1.0, 0.0],
        4: [1e150, 1e-300],
    }
    edge_cases = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
        [1.0, 1.0, 1.0],
    ]
    rows = [
        *valid.items(),
        (1, valid[1]),
        (3, [5.0, 5.0]),
        (None, [9.0, 9.0]),
        *enumerate(edge_cases, 10),
    ]
    vectors = create_local_dataframe(spark, rows, SCHEMA).withColumns(
        {name: lit("mine") for name in ("id", "score", "pivot")}
    )
    assert_same_rows(
        find_nearest_neighbours(vectors, vectors, k=20),
        brute_force_neighbours(valid, valid, 20),
    )


def test_empty_input_returns_empty_result(spark):
    empty_df = create_local_dataframe(spark, [], SCHEMA)
    single_row_df = create_local_dataframe(spark, [(1, [1.0, 2.0])], SCHEMA)
    for vectors, query_vectors in (
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ):
        assert find_nearest_neighbours(vectors, query_vectors).isEmpty()


def test_query_meets_recall_target_on_sample_data(spark, large_sample_dir):
    vectors = dict(
        read_corpus_table(spark, large_sample_dir, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    expected = brute_force_neighbours(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
    )
    actual = queries.embedding_neighbours(spark, large_sample_dir).collect()
    assert len(actual) == len(expected) and recall(actual, expected) >= 0.9
    assert all(
        row.score == pytest.approx(np.dot(vectors[row.query_id], vectors[row.vec_id]))
        for row in actual
    )
