"""Tests for personal data (PII) detection and masking. All addresses, numbers and keys are synthetic."""

import hashlib
import re
from random import Random

from paysift.llm import queries
from paysift.llm.personal_data import (
    find_personal_data,
    mask_personal_data,
    passes_luhn,
    passes_mod97,
)
from paysift.llm.tables import read_corpus_table
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_other_columns_untouched,
    create_documents_df,
)

CARD = "4111111111111111"
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def reference_spans(text: str) -> list[tuple[str, int, int]]:
    def is_valid(kind: str, match: str) -> bool:
        digits = [int(c) for c in reversed(match) if c.isdigit()]
        is_luhn_valid = (
            sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(digits))
            % 10
            == 0
        )
        if kind == "ip":
            return all(int(octet) <= 255 for octet in match.split("."))
        return {
            "email": True,
            "card": 16 <= len(digits) <= 19 and is_luhn_valid,
            "phone": 8 <= len(digits) <= 15,
        }[kind]

    return [
        (k, *m.span())
        for k, pattern in PATTERNS.items()
        for m in re.finditer(pattern, text)
        if is_valid(k, m[0])
    ]


def collect_spans(spark, texts: list[str]) -> list[list]:
    return [
        row.spans
        for row in find_personal_data(create_documents_df(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    ]


def test_luhn_and_mod97_checksums():
    assert (
        passes_luhn(CARD)
        and passes_luhn("378282246310005")
        and not passes_luhn("4111111111111112")
    )
    assert passes_mod97("GB82 WEST 1234 5698 7654 32") and not passes_mod97(
        "GB83WEST12345698765432"
    )


def test_optimised_patterns_match_reference_patterns(spark):
    rng = Random(0)
    fragments = [
        *"a b.c @ @x.y _ . - +1 ( ) 25 007 1.2. 300 5551234 é🙂 ٣".split(),
        " ",
        CARD,
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(3000)]
    actual = [
        [span[:3] for span in spans if span.kind in PATTERNS]
        for spans in collect_spans(spark, texts)
    ]
    assert actual == [reference_spans(text) for text in texts]
    assert {span[0] for spans in actual for span in spans} == PATTERNS.keys()


def test_context_words_resolve_ambiguous_pii_types(spark):
    cases = {
        "amex card 378282246310005": ["short_card"],
        "see 378282246310005": [],
        "amex card 378282246310006": [],
        "pay to GB82 WEST 1234 5698 7654 32 today": ["iban"],
        "SSN: 123-45-6789": ["ssn"],
        "SSN: 000-45-6789": [],
        "part 123-45-6789": [],
        "call 555-010-9999": ["plain_phone"],
        "invoice (555) 010-9999": [],
        'token = "0123456789abcdef0123456789abcdef"': ["secret"],
        "commit 0123456789abcdef0123456789abcdef": [],
        f"+1 (555) 010-9999 {CARD}": ["card_among_digits", "area_code_phone"],
    }
    assert [
        [span.kind for span in spans] for spans in collect_spans(spark, list(cases))
    ] == list(cases.values())


def test_context_adjusts_score_without_dropping_unambiguous_pii_types(spark):
    actual = collect_spans(spark, ["version 10.0.0.1", "10.0.0.1", "server 10.0.0.1"])
    assert [span.score for (span,) in actual] == [0.35, 0.6, 0.95]


def test_scans_long_repetitive_text_in_linear_time(spark):
    n = 300_000
    texts = [
        "a" * n + " me@example.org",
        "0" * n + "1.2.3.4",
        "1" * n,
        "@" * n,
        "+1" + " " * n,
        "a@" * n,
    ]
    assert [[span[:3] for span in spans] for spans in collect_spans(spark, texts)] == [
        [("email", n + 1, n + 15)],
        [("ip", 0, n + 7)],
        *[[]] * 4,
    ]


def test_masking_changes_only_detected_spans(spark):
    docs = create_documents_df(
        spark,
        [*EDGE_CASE_ROWS, (20, f"é me@example.org, {CARD} or 1.2.3.4@example.org.")],
    )
    masked = mask_personal_data(docs)
    assert_other_columns_untouched(masked, docs)
    assert_same_rows(
        masked.select("doc_id", "text"),
        [*EDGE_CASE_ROWS, (20, "é <EMAIL>, <CARD> or <EMAIL>.")],
    )


def test_masks_iban_regardless_of_trailing_text(spark):
    cases = {
        "BE68 5390 0754 7034 EUR": "<IBAN> EUR",
        "ES91 2100 0418 4502 0005 1332 BIC CAIXESBB": "<IBAN> BIC CAIXESBB",
        "BE68 5390 0754 7034 BE68 5390 0754 7034": "<IBAN> <IBAN>",
        "AB13 BE68 5390 0754 7034": "AB13 <IBAN>",
        "BE69 5390 0754 7034 EUR": "BE69 5390 0754 7034 EUR",
    }
    actual = mask_personal_data(create_documents_df(spark, enumerate(cases))).select(
        "doc_id", "text"
    )
    assert_same_rows(actual, enumerate(cases.values()))


def test_edge_case_rows_and_empty_input_have_no_spans(spark):
    assert_same_rows(
        find_personal_data(create_documents_df(spark, EDGE_CASE_ROWS)),
        [(doc_id, []) for doc_id, _ in EDGE_CASE_ROWS],
    )
    assert find_personal_data(create_documents_df(spark, [])).isEmpty()


def test_query_matches_reference_on_sample_data(spark, sample_dir):
    expected = []
    for row in read_corpus_table(spark, sample_dir, "documents").collect():
        spans = reference_spans(row.text or "")
        digest = hashlib.sha256(
            ",".join(":".join(map(str, span)) for span in spans).encode()
        ).hexdigest()
        expected.append(
            (
                row.doc_id,
                *(sum(span[0] == kind for span in spans) for kind in PATTERNS),
                digest,
            )
        )
    assert_same_rows(
        queries.personal_data_report(spark, sample_dir).drop("spans"), expected
    )
