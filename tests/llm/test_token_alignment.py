"""Test tokenizer alignment against a reference implementation built on the tokenizers' own libraries."""

import hashlib
from collections import Counter
from itertools import accumulate, pairwise

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from paysift.llm import queries
from paysift.llm.token_alignment import align_tokens, count_pairs, score_links
from paysift.sources.tables import write_table
from tests.comparing import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, generate_text

ROWS = [
    *EDGE_CASE_ROWS,
    (20, "the mark ▁ is a space to one of them"),
    (21, "<s> </s> <unk> <0x41> are plain text"),
    (22, "  \n\n" + "=" * 3000 + " " * 100),
    *((doc_id, generate_text(doc_id, 30)) for doc_id in range(100, 140)),
]


@pytest.fixture(scope="module")
def paths(vocabulary):
    return vocabulary(queries.BYTE_LEVEL_TOKENIZER), vocabulary(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def groups_of(paths):
    byte_tokenizer = Tokenizer.from_file(paths[0])
    sp_tokenizer = SentencePieceProcessor(model_file=paths[1])
    byte_tokenizer.encode_special_tokens = True

    def get_piece_bytes(piece_id: int) -> bytes:
        piece = sp_tokenizer.id_to_piece(piece_id)
        return (
            bytes.fromhex(piece[3:5])
            if sp_tokenizer.is_byte(piece_id)
            else piece.replace("▁", " ").encode()
        )

    def get_aligned_groups(text: str | None) -> list[tuple[list[int], list[int]]]:
        a_encoding = byte_tokenizer.encode(f" {text}", add_special_tokens=False)
        b_ids = sp_tokenizer.encode(text or "")
        if not text or b"".join(map(get_piece_bytes, b_ids)) != f" {text}".encode():
            return []
        a_boundaries, b_boundaries = (
            {
                end: index
                for index, end in enumerate(accumulate(map(len, tokens), initial=0))
            }
            for tokens in (a_encoding.tokens, map(get_piece_bytes, b_ids))
        )
        a_ids = a_encoding.ids
        spans = pairwise(sorted(a_boundaries.keys() & b_boundaries.keys()))
        return [
            (
                a_ids[a_boundaries[start] : a_boundaries[end]],
                b_ids[b_boundaries[start] : b_boundaries[end]],
            )
            for start, end in spans
        ]

    return get_aligned_groups


def reference_report(rows: list[tuple], groups_of) -> list[tuple]:
    groups_per_doc = [groups_of(text) for _, text in rows]
    links_per_doc = [Counter() for _ in rows]
    for groups, links in zip(groups_per_doc, links_per_doc):
        for a_ids, b_ids in groups:
            links.update(
                {
                    (a_id, b_id): n * m
                    for a_id, n in Counter(a_ids).items()
                    for b_id, m in Counter(b_ids).items()
                }
            )
    doc_counts = Counter(pair for links in links_per_doc for pair in links)
    max_doc_counts = {
        a_id: count for (a_id, _), count in reversed(doc_counts.most_common())
    }
    report = []
    for (doc_id, _), groups, links in zip(rows, groups_per_doc, links_per_doc):
        serialized = ";".join(
            "|".join(",".join(map(str, ids)) for ids in group) for group in groups
        )
        n_a, n_b = (sum(len(group[side]) for group in groups) for side in (0, 1))
        n_best = sum(
            n
            for pair, n in links.items()
            if doc_counts[pair] == max_doc_counts[pair[0]]
        )
        count_sum = sum(n * doc_counts[pair] for pair, n in links.items())
        digest = serialized and hashlib.sha256(serialized.encode()).hexdigest()
        report.append(
            (doc_id, n_a, n_b, len(groups), links.total(), n_best, count_sum, digest)
        )
    return report


@pytest.mark.parametrize("broadcast_bytes", [-1, 5000, 2**26])
def test_edge_cases_match_reference_at_any_broadcast_limit(
    spark, tmp_path, groups_of, configure, broadcast_bytes
):
    configure({"spark.paysift.broadcastLimitBytes": broadcast_bytes})
    write_table(create_documents_df(spark, ROWS), tmp_path / "documents.parquet")
    assert_same_rows(
        queries.token_alignments(spark, str(tmp_path)),
        reference_report(ROWS, groups_of),
    )


def test_counts_pairs_once_per_document_and_marks_all_ties_as_best(
    spark, paths, groups_of
):
    texts = ["unbelievably unbelievably", "unbelievably"]
    ((a_id,), b_ids), *_ = groups_of(texts[0])
    pair_counts_df = count_pairs(
        align_tokens(create_documents_df(spark, enumerate(texts), partitions=1), *paths)
    )
    assert len(b_ids) > 1
    assert_same_rows(
        pair_counts_df.select("a_id", "b_id", "n_documents", "is_best"),
        [(a_id, b_id, 2, True) for b_id in b_ids],
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_tables_without_tokens(spark, paths, rows):
    scores_df = score_links(
        align_tokens(create_documents_df(spark, rows, partitions=1), *paths)
    )
    assert_same_rows(scores_df, [(doc_id, 0, 0, 0, 0, "", 0, 0) for doc_id, _ in rows])


def test_query_matches_reference_on_sample_data(spark, sample_dir, groups_of):
    rows = (
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    assert_same_rows(
        queries.token_alignments(spark, sample_dir), reference_report(rows, groups_of)
    )
