"""Near-duplicate document detection using SimHash, with candidates pruned by the pigeonring principle.

Split the bits of two fingerprints into a ring of ``m`` segments. If their Hamming distance is at most ``d``,
there is a starting segment from which every chain of ``n`` consecutive segments differs in at most ``n * d / m``
bits (Qin and Xiao, "Pigeonring", 2018). With ``m = 2d + 1`` the two-segment chain must match exactly,
so those bits serve as a shuffle key, and the longer chains prune candidates within each bucket.

Oversized buckets are split by applying the same principle to the bits not yet used in the key.
No matches are lost, and no pairwise comparison covers more than ``bucket_limit`` fingerprints.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import accumulate, count, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_if,
    lit,
    size,
    struct,
)
from xxhash import xxh64_intdigest

from paysift.llm.batches import (
    to_bytes_list,
    document_key,
    positions_within_groups,
    apply_text_kernel,
)
from paysift.operators.components import assign_connected_components
from paysift.operators.lookups import (
    checkpoint,
    apply_join_hint,
    prepare_lookup,
    checkpoint_with_metrics,
    size_in_memory,
)

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
BUCKET_LIMIT = 2048

_HASH_SEED = 42
_KEY_SEGMENTS = 2
_BUCKET_KEYS = ["ring_bits", "first_segment", "key"]
_ENTRY_SCHEMA = (
    "fingerprint long, ring_bits long, first_segment int, key long, free_bits long"
)


def simhash(text: Column | str = "text", shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash of a text column as a bigint.

    Words are split on ASCII whitespace, and A to Z are lowercased. A bit is set if it is set in the
    XXH64 of more than half of the shingles, including duplicates. A text with fewer than ``shingle_words``
    words is treated as one shingle; a null or blank text has a fingerprint of zero.
    """
    return apply_text_kernel(
        partial(_compute_simhashes, shingle_words=shingle_words), "bigint", text
    )


def assign_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row of ``docs``.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits, and
    ``component_id`` is the smallest non-null ID in the connected component, if there is one. Null and
    blank texts all share a component. Duplicate rows are preserved, other columns are ignored, and
    empty input produces an empty DataFrame.
    """
    fingerprints = docs.select(
        "doc_id", simhash("text", shingle_words).alias("fingerprint")
    )
    return group_fingerprints(fingerprints, max_distance, bucket_limit)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group from :func:`assign_near_duplicate_groups`, preserving all columns.

    The row with the smallest ID is kept, with nulls ordered first and ties broken by a hash of the text.
    Empty input produces an empty DataFrame.
    """
    fingerprints = docs.select(
        document_key().alias("doc_id"),
        simhash("text", shingle_words).alias("fingerprint"),
    )
    duplicate_keys = (
        group_fingerprints(fingerprints, max_distance)
        .groupBy(
            col("doc_id").alias("key"),
            (col("doc_id") == col("component_id")).alias("stays"),
        )
        .count()
        .filter(~col("stays") | (col("count") > 1))
        .drop("count")
    )
    duplicate_keys, metrics = checkpoint_with_metrics(
        duplicate_keys, size=size_in_memory(duplicate_keys), n=count_if("stays")
    )
    flagged_docs = docs.select(
        struct("*").alias("row"), document_key().alias("key")
    ).join(apply_join_hint(duplicate_keys, metrics["size"]), "key", "left")
    deduplicated = flagged_docs.filter(col("stays").isNull())
    if metrics["n"]:
        deduplicated = deduplicated.union(
            flagged_docs.filter("stays").dropDuplicates(["key"])
        )
    return deduplicated.select("row.*")


def group_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """Add ``component_id`` to rows of ``doc_id`` and bigint ``fingerprint``, comparing only distinct fingerprints."""
    if max_distance < 0 or bucket_limit < 2**max_distance:
        raise ValueError(
            "max_distance must not be negative, and bucket_limit must be at least 2 ** max_distance"
        )
    fingerprints = checkpoint(fingerprints.select("doc_id", "fingerprint"))
    distinct = checkpoint(
        fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first"), F.count("*").alias("n")
        )
    )
    labelled = checkpoint(
        assign_connected_components(
            distinct,
            "fingerprint",
            _build_similarity_edges(distinct, max_distance, bucket_limit),
        )
    )
    component_ids = (
        labelled.groupBy("component")
        .agg(F.min("first").alias("component_id"), F.sum("n").alias("n_members"))
        .filter(col("n_members") > 1)
        .drop("n_members")
    )
    component_lookup = labelled.join(prepare_lookup(component_ids), "component").select(
        "fingerprint", "component_id"
    )
    return fingerprints.join(
        prepare_lookup(component_lookup), "fingerprint", "left"
    ).select(
        "doc_id",
        "fingerprint",
        coalesce("component_id", "doc_id").alias("component_id"),
    )


def _build_similarity_edges(
    distinct_fingerprints: DataFrame, max_distance: int, bucket_limit: int
) -> DataFrame:
    """Build edges that yield the same connected components as the full set of near-duplicate pairs."""
    pending = distinct_fingerprints.select(
        "fingerprint", lit(-1).cast("long").alias("ring_bits")
    )
    final_entries = []
    while True:
        entries = pending.mapInArrow(
            partial(_assign_buckets, max_distance=max_distance), _ENTRY_SCHEMA
        )
        hot_keys = (
            entries.groupBy(*_BUCKET_KEYS)
            .count()
            .filter(col("count") > bucket_limit)
            .select(*_BUCKET_KEYS)
        )
        hot_keys, metrics = checkpoint_with_metrics(
            hot_keys, size=size_in_memory(hot_keys)
        )
        if not metrics["size"]:
            final_entries.append(entries)
            break
        hot_keys = apply_join_hint(hot_keys, metrics["size"])
        final_entries.append(entries.join(hot_keys, _BUCKET_KEYS, "left_anti"))
        to_split = entries.join(hot_keys, _BUCKET_KEYS, "left_semi")
        pending = checkpoint(
            to_split.select(
                "fingerprint", col("free_bits").alias("ring_bits")
            ).distinct()
        )
    return (
        reduce(DataFrame.unionByName, final_entries)
        .groupBy(*_BUCKET_KEYS)
        .agg(collect_set("fingerprint").alias("members"))
        .filter(size("members") > 1)
        .mapInArrow(
            partial(_find_bucket_edges, max_distance=max_distance), "a long, b long"
        )
    )


def _compute_simhashes(texts: pa.Array, shingle_words: int) -> np.ndarray:
    majority_bits = np.zeros((len(texts), 64), bool)
    for row, text in enumerate(to_bytes_list(texts)):
        words = text.lower().split()
        shingles = map(
            b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        majority_bits[row] = bit_counts > len(hashes) // 2
    return np.packbits(majority_bits).view(np.int64)


def _build_chain_masks(ring_bits: int, max_distance: int) -> np.ndarray:
    """Return bitmasks where ``[s, n - 1]`` selects the chain of ``n`` ring segments starting at segment ``s``."""
    bits = [1 << bit for bit in range(64) if ring_bits >> bit & 1]
    m = 2 * max_distance + 1
    segment_masks = [
        sum(bits[len(bits) * i // m : len(bits) * (i + 1) // m]) for i in range(m)
    ]
    return np.array(
        [list(accumulate(segment_masks[s:] + segment_masks[:s])) for s in range(m)],
        np.uint64,
    )


def _assign_buckets(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        ring_masks = batch["ring_bits"].to_numpy()
        for ring_bits in np.unique(ring_masks):
            ring_fingerprints = fingerprints[ring_masks == ring_bits]
            for first_segment, chain_masks in enumerate(
                _build_chain_masks(int(ring_bits), max_distance).view(np.int64)
            ):
                free_bits = ring_bits & ~chain_masks[:_KEY_SEGMENTS][-1]
                yield pa.record_batch(
                    {
                        "fingerprint": ring_fingerprints,
                        "ring_bits": np.full(len(ring_fingerprints), ring_bits),
                        "first_segment": np.full(
                            len(ring_fingerprints), first_segment, np.int32
                        ),
                        "key": ring_fingerprints & ~free_bits,
                        "free_bits": np.full(len(ring_fingerprints), free_bits),
                    }
                )


def _find_bucket_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare fingerprints within buckets, vectorized per batch, and emit a spanning forest of the matches."""
    m = 2 * max_distance + 1
    for batch in batches:
        ring_masks, ring_indices = np.unique(
            batch["ring_bits"].to_numpy(), return_inverse=True
        )
        chain_masks = np.array(
            [
                _build_chain_masks(int(ring_bits), max_distance)
                for ring_bits in ring_masks
            ]
        )
        chain_masks = chain_masks[ring_indices, batch["first_segment"].to_numpy()]
        members = batch["members"].flatten().to_numpy().view(np.uint64)
        sizes = pc.list_value_length(batch["members"]).to_numpy()
        bucket_ids = np.repeat(np.arange(len(sizes)), sizes)
        positions = positions_within_groups(sizes)
        nodes, node_indices = np.unique(members, return_inverse=True)
        roots = np.arange(len(nodes))
        right_indices = np.arange(len(members))
        for lag in count(1):
            right_indices = right_indices[positions[right_indices] >= lag]
            if not len(right_indices):
                break
            candidates = right_indices
            diff_bits = members[right_indices] ^ members[right_indices - lag]
            for length in range(_KEY_SEGMENTS + 1, m):
                within_limit = (
                    np.bitwise_count(
                        diff_bits & chain_masks[bucket_ids[candidates], length - 1]
                    )
                    <= length * max_distance // m
                )
                candidates = candidates[within_limit]
                diff_bits = diff_bits[within_limit]
            matches = candidates[np.bitwise_count(diff_bits) <= max_distance]
            roots = _union_components(
                roots, node_indices[matches], node_indices[matches - lag]
            )
        has_parent = roots != np.arange(len(nodes))
        yield pa.record_batch(
            {
                "a": nodes[has_parent].view(np.int64),
                "b": nodes[roots[has_parent]].view(np.int64),
            }
        )


def _union_components(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Apply union-find with path compression to the ``(src, dst)`` edges and return each node's root."""
    while (roots[src] != roots[dst]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
