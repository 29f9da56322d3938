"""Tests for SimHash near-duplicate grouping against brute-force pairwise comparison."""

import re
from random import Random

import pytest
from xxhash import xxh64_intdigest

from paysift.llm import queries
from paysift.llm.simhash import (
    drop_near_duplicates,
    group_fingerprints,
    assign_near_duplicate_groups,
)
from paysift.llm.tables import read_corpus_table
from paysift.sources.tables import create_local_dataframe
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_other_columns_untouched,
    create_documents_df,
    generate_text,
)

MASK = 2**64 - 1


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [f"{xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles]
    return to_signed_int64(
        int(
            "0"
            + "".join(
                str(int(2 * bits.count("1") > len(bits))) for bits in zip(*hashes)
            ),
            2,
        )
    )


def reference_groups(fingerprints: list[tuple], max_distance: int = 2) -> list[tuple]:
    unvisited, group_ids = {fingerprint for _, fingerprint in fingerprints}, {}
    while unvisited:
        group = [unvisited.pop()]
        for member in group:
            neighbours = {
                fingerprint
                for fingerprint in unvisited
                if ((fingerprint ^ member) & MASK).bit_count() <= max_distance
            }
            unvisited -= neighbours
            group += neighbours
        doc_ids = [
            doc_id
            for doc_id, fingerprint in fingerprints
            if fingerprint in group and doc_id is not None
        ]
        group_ids |= dict.fromkeys(group, min(doc_ids, default=None))
    return [
        (doc_id, fingerprint, group_ids[fingerprint])
        for doc_id, fingerprint in fingerprints
    ]


def test_groups_match_reference_for_edge_case_rows_and_near_duplicates(spark):
    long_text = generate_text(1, 3000)
    rows = [
        *EDGE_CASE_ROWS,
        (20, long_text),
        (21, f"{long_text} more"),
        (22, long_text.replace("k", "K").replace(" ", "\n")),
    ]
    expected = reference_groups(
        [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    )
    assert_same_rows(
        assign_near_duplicate_groups(create_documents_df(spark, rows)), expected
    )
    assert [
        group_id for doc_id, _, group_id in expected if doc_id in (1, 2, 21, 22)
    ] == [-5, -5, 20, 20]


@pytest.mark.parametrize("distance, bucket_limit", [(0, 8), (1, 8), (2, 40), (3, 2048)])
def test_splitting_oversized_buckets_preserves_groups(spark, distance, bucket_limit):
    rng, fingerprints = Random(distance), []
    for cluster_size, bit_positions in (
        (250, range(20, 40)),
        (60, range(64)),
        (3, range(64)),
        (1, range(64)),
    ):
        centre = rng.getrandbits(64)
        fingerprints += [
            centre
            ^ sum(1 << bit for bit in rng.sample(bit_positions, rng.randint(0, 5)))
            for _ in range(cluster_size)
        ]
    fingerprints = [
        (doc_id, to_signed_int64(fingerprint))
        for doc_id, fingerprint in enumerate(fingerprints)
    ]
    actual = group_fingerprints(
        create_local_dataframe(spark, fingerprints, "doc_id long, fingerprint long"),
        distance,
        bucket_limit,
    )
    assert_same_rows(actual, reference_groups(fingerprints, distance))


def test_keeps_exactly_one_row_per_group(spark, no_broadcasts):
    docs = create_documents_df(spark, EDGE_CASE_ROWS)
    deduplicated_df = drop_near_duplicates(docs)
    assert_other_columns_untouched(deduplicated_df, docs)
    assert sorted(row.doc_id or 0 for row in deduplicated_df.collect()) == [
        -5,
        0,
        3,
        4,
        5,
        6,
        7,
        7,
        9,
        10,
    ]


def test_empty_input_returns_empty_result(spark):
    assert assign_near_duplicate_groups(create_documents_df(spark, [])).isEmpty()


def test_rejects_bucket_limit_too_small_for_max_distance(spark):
    with pytest.raises(ValueError, match="bucket_limit"):
        assign_near_duplicate_groups(
            create_documents_df(spark, []), max_distance=4, bucket_limit=8
        )


def test_query_matches_reference_on_sample_data(spark, sample_dir):
    docs = read_corpus_table(spark, sample_dir, "documents").collect()
    expected = reference_groups(
        [(row.doc_id, reference_simhash(row.text)) for row in docs]
    )
    expected = [
        (doc_id, f"{fingerprint & MASK:016x}", group_id)
        for doc_id, fingerprint, group_id in expected
    ]
    assert_same_rows(queries.simhash_groups(spark, sample_dir), expected)
