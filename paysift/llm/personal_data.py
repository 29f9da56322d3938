"""Detect and mask personal data (PII) using pattern matching, validation and context-based scoring.

Valid emails, IPv4 addresses, card numbers of 16 to 19 digits and international phone numbers are always
reported; context only affects their score. Other kinds are reported only if their score meets the
threshold, which for ambiguous kinds requires a nearby context word such as "card" or "token".
"""

import re
import string
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from paysift.llm.batches import apply_text_kernel

THRESHOLD = 0.5
CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.35
CONTEXT_PENALTY = 0.25

# Context words that raise the score of a nearby match, by kind, and words that lower it for any kind.
EMAIL_WORDS = frozenset("email mail contact write sender recipient".split())
IP_ADDRESS_WORDS = frozenset("ip address host server client login".split())
CARD_WORDS = frozenset(
    "card credit debit visa mastercard amex payment cvv karte carte tarjeta".split()
)
PHONE_WORDS = frozenset(
    "phone telephone tel mobile cell call fax telefon téléphone teléfono".split()
)
BANK_WORDS = frozenset("iban bank account transfer bic konto compte cuenta".split())
SOCIAL_SECURITY_WORDS = frozenset("ssn social security taxpayer".split())
SECRET_WORDS = frozenset(
    "token secret key apikey password passwd bearer credential".split()
)
NEGATIVE_CONTEXT_WORDS = frozenset(
    "version release isbn serial order invoice tracking sku checksum commit".split()
)

_SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint, score: double>>"
_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IBAN_PATTERN = re.compile(
    r"\b[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: [A-Z\d]{1,3})?)\b",
    re.ASCII,
)
_DIGIT_PATTERN = re.compile("[0-9]")
_WORD_PATTERN = re.compile(r"[^\W\d_]+")


class Span(NamedTuple):
    """A detected PII span. Offsets are zero-based code point indices, and ``end`` is exclusive."""

    kind: str
    start: int
    end: int
    score: float


class Recogniser(NamedTuple):
    """A detector for one kind of PII. ``score`` is the base score of a valid match, before context adjustments."""

    kind: str
    propose: Callable[[str], Iterator[tuple[int, int]]]
    confirm: Callable[[str], bool]
    score: float
    context: frozenset[str]


def passes_luhn(digits: str) -> bool:
    """Return whether a card number passes the Luhn checksum."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def passes_mod97(iban: str) -> bool:
    """Return whether an IBAN has a valid length and mod-97 checksum, ignoring spaces."""
    iban = iban.replace(" ", "")
    return (
        15 <= len(iban) <= 34
        and int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1
    )


def _extract_digits(match: str) -> str:
    return "".join(_DIGIT_PATTERN.findall(match))


def _is_card(match: str, least: int, most: int) -> bool:
    return least <= len(digits := _extract_digits(match)) <= most and passes_luhn(
        digits
    )


def _is_ip(match: str) -> bool:
    return all(
        len(octet := raw_octet.lstrip("0")) <= 3 and int(octet or 0) <= 255
        for raw_octet in match.split(".")
    )


def _is_social_security_number(match: str) -> bool:
    area, group, serial = map(int, match.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _looks_like_secret(match: str) -> bool:
    return 0 < len(_extract_digits(match)) < len(match) and len(set(match)) >= 10


def _make_regex_matcher(pattern: str) -> Callable[[str], Iterator[tuple[int, int]]]:
    compiled = re.compile(pattern, re.ASCII)
    return lambda text: (match.span() for match in compiled.finditer(text))


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield email spans by scanning back from each @, since matching at every offset is quadratic on long words."""
    last_email_end = last_domain_start = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        min_start = max(last_email_end, last_domain_start)
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        last_domain_start = domain.start()
        if start < domain.start():
            last_email_end = domain.end()
            yield start, last_email_end


def _find_ibans(text: str) -> Iterator[tuple[int, int]]:
    """Yield candidate IBAN spans, trimming trailing groups (such as the word ``EUR``) until the checksum passes."""
    position = 0
    while match := _IBAN_PATTERN.search(text, position):
        candidate = match[0]
        while " " in candidate and not passes_mod97(candidate):
            candidate = candidate.rpartition(" ")[0]
        position = match.start() + len(candidate)
        yield match.start(), position


_IP_MATCHER = _make_regex_matcher(r"\d(?<!\d\d)\d*+(?:\.\d++){3}")
_DIGIT_RUN_MATCHER = _make_regex_matcher(r"\d(?:[ -]?\d)++")
_PHONE_MATCHER = _make_regex_matcher(r"\+\d[ ().\d-]+\d")
_GROUPED_CARD_MATCHER = _make_regex_matcher(
    r"\b(?:\d{16}|\d{4}([ -])\d{4}\1\d{4}\1\d{4})\b"
)
_AREA_CODE_PHONE_MATCHER = _make_regex_matcher(
    r"(?:\+\d{1,3} ?)?\(\d{3}\) ?\d{3}[ -]\d{4}\b"
)
_PLAIN_PHONE_MATCHER = _make_regex_matcher(
    r"\b(?:\d{3}[ .-]\d{3}[ .-]\d{4}|0\d{1,4}[ /-]\d{3,8}(?:[ -]\d{2,4})?)\b"
)
_SOCIAL_SECURITY_MATCHER = _make_regex_matcher(r"\b\d{3}-\d\d-\d{4}\b")
_LONG_TOKEN_MATCHER = _make_regex_matcher(r"(?<![\w-])[\w-]{24,}+")

ALWAYS_REPORTED = (
    Recogniser("email", _find_emails, bool, 0.9, EMAIL_WORDS),
    Recogniser("ip", _IP_MATCHER, _is_ip, 0.6, IP_ADDRESS_WORDS),
    Recogniser(
        "card",
        _DIGIT_RUN_MATCHER,
        partial(_is_card, least=16, most=19),
        0.8,
        CARD_WORDS,
    ),
    Recogniser(
        "phone",
        _PHONE_MATCHER,
        lambda match: 8 <= len(_extract_digits(match)) <= 15,
        0.7,
        PHONE_WORDS,
    ),
)
REPORTED_BY_SCORE = (
    Recogniser("iban", _find_ibans, passes_mod97, 0.8, BANK_WORDS),
    Recogniser(
        "card_among_digits",
        _GROUPED_CARD_MATCHER,
        partial(_is_card, least=16, most=16),
        0.6,
        CARD_WORDS,
    ),
    Recogniser(
        "short_card",
        _DIGIT_RUN_MATCHER,
        partial(_is_card, least=13, most=15),
        0.3,
        CARD_WORDS,
    ),
    Recogniser("area_code_phone", _AREA_CODE_PHONE_MATCHER, bool, 0.6, PHONE_WORDS),
    Recogniser("plain_phone", _PLAIN_PHONE_MATCHER, bool, 0.3, PHONE_WORDS),
    Recogniser(
        "ssn",
        _SOCIAL_SECURITY_MATCHER,
        _is_social_security_number,
        0.4,
        SOCIAL_SECURITY_WORDS,
    ),
    Recogniser("secret", _LONG_TOKEN_MATCHER, _looks_like_secret, 0.3, SECRET_WORDS),
)


def find_personal_data(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Return ``doc_id`` and the detected PII ``spans`` (kind, start, end and score) for every row.

    Spans are ordered by recogniser, then by start offset. A ``REPORTED_BY_SCORE`` match is omitted if
    earlier spans fully cover it. Texts are scanned without truncation, and null or empty texts have no
    spans. Duplicate rows and null ids are preserved, other columns are ignored, and empty input
    produces empty output.
    """

    def detect_batch(texts: pa.Array) -> list[list[Span]]:
        return [_detect_spans(text, threshold) for text in texts.to_pylist()]

    return docs.select(
        "doc_id", apply_text_kernel(detect_batch, _SPANS_TYPE).alias("spans")
    )


def mask_personal_data(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``<EMAIL>``.

    Overlapping spans are merged into one placeholder. All rows and other columns are preserved, null
    texts remain null, and empty input produces empty output.
    """

    def mask_batch(texts: pa.Array) -> list[str]:
        return [
            _mask_spans(text, _detect_spans(text, threshold))
            for text in texts.to_pylist()
        ]

    masked_text = apply_text_kernel(mask_batch, "string")
    return docs.withColumn("text", when(col("text").isNotNull(), masked_text))


def _detect_spans(text: str, threshold: float) -> list[Span]:
    if not _DIGIT_PATTERN.search(text):
        return list(_run_recogniser(text, ALWAYS_REPORTED[0]))
    spans = [
        span
        for recogniser in ALWAYS_REPORTED
        for span in _run_recogniser(text, recogniser)
    ]
    covered = bytearray(len(text))
    for span in spans:
        covered[span.start : span.end] = b"\1" * (span.end - span.start)
    for recogniser in REPORTED_BY_SCORE:
        for span in _run_recogniser(text, recogniser):
            if span.score >= threshold and 0 in covered[span.start : span.end]:
                covered[span.start : span.end] = b"\1" * (span.end - span.start)
                spans.append(span)
    return spans


def _run_recogniser(text: str, recogniser: Recogniser) -> Iterator[Span]:
    for start, end in recogniser.propose(text):
        if recogniser.confirm(text[start:end]):
            context = f"{text[max(0, start - CONTEXT_CHARS) : start]} {text[end : end + CONTEXT_CHARS]}"
            words = set(_WORD_PATTERN.findall(context.lower()))
            score = recogniser.score
            score += CONTEXT_BONUS * bool(
                words & recogniser.context
            ) - CONTEXT_PENALTY * bool(words & NEGATIVE_CONTEXT_WORDS)
            yield Span(recogniser.kind, start, end, round(min(score, 1.0), 2))


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, offset = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= offset:
            parts += [text[offset : span.start], f"<{span.kind.upper()}>"]
        offset = max(offset, span.end)
    return "".join([*parts, text[offset:]])
