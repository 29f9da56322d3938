"""Approximate nearest neighbour search by inner product using a permutation index (Amato and Savino, 2008).

Each vector is represented by a ranked list of its nearest pivots and is added to each pivot's posting list with
that pivot's rank. A query reads the posting lists of its own nearest pivots and computes the footrule distance
between the orderings from the postings alone. Only the shortlisted vectors are fetched and reranked.

The index is sharded by row, with separate posting lists per shard, so postings are aggregated locally and each
shard emits only its top results. Shards and query blocks are bounded in size, even with duplicate vectors.

The required shortlist size depends on the data, so it is calibrated: a sample of the queries is searched
exhaustively, and the shortlist is set to the fraction of rows needed to reach the target recall.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
)

from paysift.llm.batches import (
    to_binary_array,
    to_flat_bytes,
    hash_sample,
    sizes_to_offsets,
    cache_per_worker,
    positions_within_groups,
)
from paysift.operators.lookups import checkpoint, prepare_lookup

EXHAUSTIVE_RECALL = 1.0

_PIVOT_TYPE = np.uint16
_SIMILARITIES_PER_BATCH = 2**20
_SEARCH_RESULT_SCHEMA = "query_id long, vec_id long, score double, depth double"

Pivots = dict[int, np.ndarray]


@dataclass(frozen=True)
class IndexLayout:
    """Sizing parameters for the index.

    Pivots are sampled from the vectors. The pivot count and shard size scale with the square root of the row count.
    """

    pivots_per_root: float = 16
    most_pivots: int = 32_768
    posted_pivots: int = 32
    probed_pivots: int = 128
    shard_rows_per_root: float = 32
    most_block_rows: int = 131_072

    def pivots(self, n_rows: int) -> int:
        return min(
            math.ceil(self.pivots_per_root * n_rows**0.5),
            self.most_pivots,
            np.iinfo(_PIVOT_TYPE).max,
        )

    def shard_rows(self, n_rows: int) -> int:
        return min(
            math.ceil(self.shard_rows_per_root * n_rows**0.5) + 1, self.most_block_rows
        )


@dataclass(frozen=True, eq=False)
class PermutationIndex:
    """Pivots for each vector dimension (``length``), and every valid vector with its nearest-pivot ``ordering``."""

    pivots: Pivots
    entries: DataFrame
    shard_rows: int
    layout: IndexLayout

    def search(self, queries_df: DataFrame, k: int, shortlist: float) -> DataFrame:
        """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for the top ``k`` neighbours found per query.

        ``shortlist`` is the fraction of each shard to rerank; :data:`EXHAUSTIVE_RECALL` gives exact results.
        """
        return self._search(queries_df, k, shortlist).select(
            "query_id", "rank", "vec_id", "score"
        )

    def calibrate(
        self, queries_df: DataFrame, k: int, recall: float, sample_size: int = 128
    ) -> float:
        """Return the shortlist fraction needed to reach the target ``recall`` on a sample of the queries."""
        # Use a different hash from pivot sampling. Otherwise the sample would consist of pivots, whose neighbours are easier to find.
        sample_df = hash_sample(
            _filter_valid_vectors(queries_df), ["length", "vec_id"], sample_size
        )
        depths = self._search(sample_df, k, EXHAUSTIVE_RECALL).select("depth").collect()
        return (
            float(np.quantile(depths, recall, method="higher"))
            if depths
            else EXHAUSTIVE_RECALL
        )

    def _search(self, queries_df: DataFrame, k: int, shortlist: float) -> DataFrame:
        probes_df = _with_pivot_ordering(
            _filter_valid_vectors(queries_df), self.pivots, self.layout.probed_pivots
        )
        shard_counts_df = _count_blocks(self.entries, self.shard_rows, "shards")
        counts_df = prepare_lookup(
            shard_counts_df.join(
                _count_blocks(probes_df, self.layout.most_block_rows, "blocks"),
                "length",
            )
        )
        grouped_entries = _group_by_block_pair(
            self.entries, counts_df, own="shard", other="block"
        )
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        return (
            grouped_entries.cogroup(
                _group_by_block_pair(probes_df, counts_df, own="block", other="shard")
            )
            .applyInArrow(
                _make_shard_searcher(k, shortlist, self.layout.probed_pivots),
                _SEARCH_RESULT_SCHEMA,
            )
            .withColumn("rank", row_number().over(rank_window))
            .filter(col("rank") <= k)
        )


class InvertedIndex:
    """Posting lists mapping each pivot to the rows whose ordering contains it, and to its rank in each ordering."""

    def __init__(self, orderings: np.ndarray):
        self._n_rows, self._posted = orderings.shape
        sort_indices = np.argsort(orderings, axis=None, kind="stable").astype(np.int32)
        self._rows, self._positions = np.divmod(sort_indices, max(self._posted, 1))
        self._sizes = np.bincount(
            orderings.ravel(), minlength=np.iinfo(_PIVOT_TYPE).max
        )
        self._starts = sizes_to_offsets(self._sizes)

    def footrule(self, ordering: np.ndarray) -> np.ndarray:
        """Compute each row's Spearman footrule distance to a query ``ordering`` at least as long as its own.

        A pivot missing from either ordering is assigned rank ``len(ordering)``.
        """
        sizes = self._sizes[ordering]
        missing_rank = len(ordering)
        postings = np.repeat(self._starts[ordering], sizes) + positions_within_groups(
            sizes
        )
        max_ranks = np.maximum(
            self._positions.take(postings), np.repeat(np.arange(missing_rank), sizes)
        )
        disjoint_distance = sum(range(missing_rank + 1)) + sum(
            range(missing_rank - self._posted + 1, missing_rank + 1)
        )
        return disjoint_distance - 2 * np.bincount(
            self._rows.take(postings), missing_rank - max_ranks, self._n_rows
        )


def build_index(
    vectors_df: DataFrame, layout: IndexLayout = IndexLayout()
) -> PermutationIndex:
    """Index all valid rows of ``vec_id`` and ``embedding``; see :func:`find_nearest_neighbours`."""
    if layout.posted_pivots > layout.probed_pivots:
        raise ValueError(
            "A query must probe at least as many pivots as a vector is posted under"
        )
    valid_df = _filter_valid_vectors(vectors_df)
    n_rows = valid_df.count()
    sample = hash_sample(valid_df, ["vec_id"], layout.pivots(n_rows)).toArrow()
    pivots = {
        dim: np.unique(_to_unit_vectors(table), axis=0)
        for dim, table in _split_by_dimension(sample)
    }
    return PermutationIndex(
        pivots,
        _with_pivot_ordering(valid_df, pivots, layout.posted_pivots),
        layout.shard_rows(n_rows),
        layout,
    )


def find_nearest_neighbours(
    vectors_df: DataFrame,
    queries_df: DataFrame,
    k: int = 20,
    recall: float = 0.96,
    layout: IndexLayout = IndexLayout(),
) -> DataFrame:
    """Find the approximate top ``k`` vectors by inner product for each query, or all vectors if there are fewer.

    Both inputs must have ``vec_id`` and ``embedding``. Returns ``query_id``, a one-based ``rank``, ``vec_id`` and
    the exact ``score`` in double precision. Ties are broken by ascending id, and a query never matches its own id.

    Rows are skipped if the id is null or the vector is null, all zeros, or contains a null or non-finite value.
    Queries only match vectors of the same dimension, and dimensions too rare to have enough pivots fall back to
    exhaustive search. Rows are deduplicated by id, keeping the lexicographically smallest vector. Other columns
    are ignored. The result is empty if either input is empty.
    """
    index = build_index(vectors_df, layout)
    return index.search(queries_df, k, index.calibrate(queries_df, k, recall))


def compute_recall(results_df: DataFrame, exact_df: DataFrame) -> float:
    """Return the fraction of exact neighbours present in ``results_df``, or 1 if ``exact_df`` is empty."""
    join_keys = ["query_id", "vec_id"]
    hits_df = exact_df.select(*join_keys).join(
        results_df.select(*join_keys, lit(1.0).alias("hit")), join_keys, "left"
    )
    return hits_df.agg(coalesce(avg(coalesce("hit", lit(0.0))), lit(1.0))).first()[0]


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_float32 = dict(df.dtypes)["embedding"] == "array<float>"
    vector = col("embedding").cast("array<float>" if is_float32 else "array<double>")
    is_valid = forall(vector, lambda x: F.abs(x) < float("inf")) & exists(
        vector, lambda x: x != 0
    )
    columns = (
        col("vec_id").cast("long"),
        vector.alias("embedding"),
        size(vector).alias("length"),
    )
    return df.filter(col("vec_id").isNotNull() & is_valid).select(*columns)


def _with_pivot_ordering(valid_df: DataFrame, pivots: Pivots, count: int) -> DataFrame:
    """Deduplicate by id and add the ``ordering`` of each vector's ``count`` nearest pivots."""
    deduplicated_df = (
        valid_df.groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
        .withColumn("length", size("embedding"))
    )
    add_ordering = partial(
        _rank_pivots,
        pivots=cache_per_worker(valid_df.sparkSession, dict, pivots),
        count=count,
    )
    return checkpoint(
        deduplicated_df.mapInArrow(
            add_ordering,
            f"{deduplicated_df.schema.toNullable().toDDL()}, ordering binary",
        )
    )


def _count_blocks(df: DataFrame, rows_per_block: int, output_column: str) -> DataFrame:
    return df.groupBy("length").agg(
        ceil(F.count("*") / rows_per_block).cast("int").alias(output_column)
    )


def _group_by_block_pair(
    df: DataFrame, counts_df: DataFrame, own: str, other: str
) -> GroupedData:
    """Hash each row into one ``own`` block, replicate it across all ``other`` blocks, and group by block pair."""
    other_blocks = explode(sequence(lit(0), col(f"{other}s") - 1)).alias(other)
    own_block = pmod(F.hash("vec_id"), col(f"{own}s")).alias(own)
    return (
        df.join(counts_df, "length")
        .select(*df.columns, own_block, other_blocks)
        .groupBy("length", "shard", "block")
    )


def _split_by_dimension(table: pa.Table) -> Iterator[tuple[int, pa.Table]]:
    for dim in pc.unique(table["length"]).to_pylist():
        yield dim, table.filter(pc.equal(table["length"], dim))


def _to_embedding_matrix(table: pa.Table) -> np.ndarray:
    return (
        table["embedding"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
    )


def _to_ordering_matrix(table: pa.Table) -> np.ndarray:
    pivot_ids = to_flat_bytes(table["ordering"].combine_chunks())[0].view(_PIVOT_TYPE)
    return pivot_ids.reshape(len(table), len(pivot_ids) // len(table))


def _to_unit_vectors(table: pa.Table) -> np.ndarray:
    scaled = (vectors := _to_embedding_matrix(table)) / np.abs(vectors).max(
        axis=1, keepdims=True
    )
    return (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)).astype(np.float32)


def _rank_pivots(
    batches: Iterator[pa.RecordBatch], pivots: Callable[[], Pivots], count: int
) -> Iterator[pa.RecordBatch]:
    for dim, table in (
        group for batch in batches for group in _split_by_dimension(pa.table(batch))
    ):
        pivot_matrix = pivots().get(dim, np.empty((0, dim)))
        chunk_size = _SIMILARITIES_PER_BATCH // (len(pivot_matrix) + 1)
        for chunk in (
            table.slice(start, chunk_size) for start in range(0, len(table), chunk_size)
        ):
            distances = -_to_unit_vectors(chunk) @ pivot_matrix.T
            nearest = (
                np.argpartition(distances, count)[:, :count]
                if count < len(pivot_matrix)
                else distances.argsort()
            )
            nearest = np.take_along_axis(
                nearest, np.take_along_axis(distances, nearest, 1).argsort(), 1
            )
            ordering = to_binary_array(
                nearest.astype(_PIVOT_TYPE).ravel(),
                np.arange(len(chunk) + 1) * nearest.shape[1],
            )
            yield from chunk.append_column("ordering", ordering).to_batches()


def _make_shard_searcher(
    k: int, shortlist: float, probed_pivots: int
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def search(entries: pa.Table, queries: pa.Table) -> pa.Table:
        results = [(np.empty(0, np.int64),) * 2 + (np.empty(0),) * 2]
        if len(entries) and len(queries):
            has_enough_pivots = _to_ordering_matrix(queries).shape[1] == probed_pivots
            rerank_fraction = shortlist if has_enough_pivots else EXHAUSTIVE_RECALL
            results += _search_shard(
                _limit_duplicate_vectors(entries, k + 1), queries, k, rerank_fraction
            )
        return pa.table(
            list(map(np.concatenate, zip(*results))),
            ["query_id", "vec_id", "score", "depth"],
        )

    return search


def _limit_duplicate_vectors(entries: pa.Table, most: int) -> pa.Table:
    """Keep up to ``most`` copies of each vector, preferring the smallest ids.

    Ties are broken by ascending id, so further copies would never be returned and would only fill up shortlists.
    """
    vectors = _to_embedding_matrix(entries)
    group_ids = (
        to_binary_array(vectors.ravel(), np.arange(len(vectors) + 1) * vectors.shape[1])
        .dictionary_encode()
        .indices
    )
    sort_indices = np.lexsort((entries["vec_id"].to_numpy(), group_ids.to_numpy()))
    return entries.take(
        sort_indices[positions_within_groups(np.bincount(group_ids.to_numpy())) < most]
    )


def _search_shard(
    entries: pa.Table, queries: pa.Table, k: int, shortlist: float
) -> Iterator[tuple]:
    """Yield each query's top ``k`` matches with their ``depth``, the footrule rank as a fraction of the shard size."""
    ids = entries["vec_id"].to_numpy()
    vectors = _to_embedding_matrix(entries)
    inverted_index = InvertedIndex(_to_ordering_matrix(entries))
    # Break distance ties by largest absolute component, then by smallest id.
    tie_break = np.lexsort((ids, -np.abs(vectors).max(axis=1))).argsort() / len(ids)
    shortlist_size = min(max(math.ceil(shortlist * len(ids)), k + 1), len(ids))
    for query_id, query, ordering in zip(
        queries["vec_id"].to_numpy(),
        _to_embedding_matrix(queries),
        _to_ordering_matrix(queries),
    ):
        distances = inverted_index.footrule(ordering) + tie_break
        row_indices = np.argpartition(distances, shortlist_size - 1)[:shortlist_size]
        row_indices = row_indices[np.argsort(distances[row_indices])]
        scores = (vectors[row_indices] * query.astype(np.float64)).sum(axis=1)
        candidates = np.flatnonzero(
            ~(scores < np.sort(scores)[-min(k + 1, shortlist_size)])
            & (ids[row_indices] != query_id)
        )
        top_k = candidates[
            np.lexsort((ids[row_indices[candidates]], -scores[candidates]))[:k]
        ]
        yield np.full(len(top_k), query_id), ids[row_indices[top_k]], scores[top_k], (
            top_k + 1
        ) / len(ids)
