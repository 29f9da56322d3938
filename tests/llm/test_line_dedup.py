"""Tests for winnowing-based line deduplication against a brute-force reference."""

from random import Random

import pytest

from paysift.llm import queries
from paysift.llm.line_dedup import MIN_CHARS, remove_repeated_lines, winnow
from paysift.llm.tables import read_corpus_table
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    Row,
    assert_other_columns_untouched,
    create_documents_df,
    collect_sorted_rows,
    generate_text,
)


def reference_dedup(rows: list[Row], min_chars: int) -> list[Row]:
    """Deduplicate lines by brute force, checking every run of consecutive lines of any length."""
    seen, results = set(), {}
    for doc_id, text in dict.fromkeys(rows):
        lines = (text or "").split("\n")
        non_blank = [
            (line_no, line.strip(" \t\r"))
            for line_no, line in enumerate(lines)
            if line.strip(" \t\r")
        ]
        line_numbers, deleted = [
            *(line_no for line_no, _ in non_blank),
            len(lines),
        ], set()
        for first in range(len(non_blank)):
            run_chars = run_hash = 0
            for last in range(first, len(non_blank)):
                run_chars = run_chars + len(non_blank[last][1])
                run_hash = hash((run_hash, non_blank[last][1]))
                if run_chars >= min_chars and run_hash in seen:
                    deleted.update(range(line_numbers[first], line_numbers[last + 1]))
                seen.add(run_hash)
        results[doc_id, text] = text and "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in deleted
        )
    return [(doc_id, results[doc_id, text]) for doc_id, text in rows]


def run_dedup(spark, rows: list[Row], min_chars: int = MIN_CHARS) -> list[Row]:
    return collect_sorted_rows(
        remove_repeated_lines(create_documents_df(spark, rows), min_chars)
    )


@pytest.mark.parametrize("min_chars", [1, 9, 25])
def test_removes_exactly_the_lines_in_repeated_runs(spark, min_chars, no_broadcasts):
    rng = Random(min_chars)
    lines = [
        "",
        " ",
        "a",
        "a\r",
        "bb",
        "ccc",
        "home",
        "  home",
        "seventeen letters",
        "é" * 30,
    ]
    rows = [
        (doc_id, "\n".join(rng.choices(lines, k=rng.randint(0, 14))))
        for doc_id in range(300)
    ]
    assert run_dedup(spark, rows, min_chars) == reference_dedup(rows, min_chars)


def test_removes_short_line_only_within_repeated_run(spark):
    passage = generate_text(1, 60)
    rows = [
        (1, f"Yes.\n{passage}\nThe end."),
        (2, f"Yes.\nNew.\n {passage}\n\nThe end.\nYes."),
        (3, "Yes."),
    ]
    assert run_dedup(spark, rows) == [rows[0], (2, "Yes.\nNew.\nYes."), rows[2]]


def test_detects_repeated_run_when_earliest_fingerprint_match_diverges(spark):
    lines = [f"short line no. {i}" for i in range(4)]
    rows = [
        *enumerate(f"{line}\n{generate_text(i, 20)}" for i, line in enumerate(lines)),
        (8, "\n".join(lines)),
    ]
    assert run_dedup(spark, [*rows, (9, "\n".join(["Mine.", *lines]))]) == [
        *rows,
        (9, "Mine."),
    ]


def test_winnowing_selects_small_fraction_of_short_lines(spark):
    docs = create_documents_df(spark, [(1, "\n".join(f"{i:05}" for i in range(2000)))])
    assert 2000 / 10 <= winnow(docs).select("position").distinct().count() < 2000 / 4


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = create_documents_df(spark, EDGE_CASE_ROWS)
    result = remove_repeated_lines(docs)
    assert_other_columns_untouched(result, docs)
    assert_same_rows(
        result.select("doc_id", "text"), [*EDGE_CASE_ROWS[:-1], (2**62, "")]
    )
    assert run_dedup(spark, []) == []


def test_deduplicates_documents_with_many_lines(spark):
    text = "\n".join(f"line {i}" for i in range(50_000))
    assert run_dedup(spark, [(1, f"{text}\nbetween\n{text}"), (2, text)]) == [
        (1, f"{text}\nbetween"),
        (2, ""),
    ]


def test_query_matches_reference_without_python_udfs(spark, sample_dir):
    rows = collect_sorted_rows(read_corpus_table(spark, sample_dir, "documents"))
    expected = [
        (*after, len(before[1]) - len(after[1]))
        for before, after in zip(rows, reference_dedup(rows, MIN_CHARS))
    ]
    result = queries.texts_without_repeats(spark, sample_dir)
    assert_same_rows(result, expected)
    assert not any(
        keyword in result._jdf.queryExecution().executedPlan().toString()
        for keyword in ("Python", "Arrow")
    )
