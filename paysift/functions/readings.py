"""Parse raw text fields into typed columns.

Parsers return null for malformed input and never raise. Leading and trailing spaces are
ignored. Spark's casts alone are too lenient (they accept ``1d``, ``0x1p3``, tabs and
time-zone suffixes), so each parser guards its cast with a regex.

A regex costs several times as much as the cast, so typical values take a fast path: they must start
with a digit and still cast after appending a suffix that is only valid after a digit.
"""

import sys
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    instr,
    lit,
    octet_length,
    substring_index,
    when,
)

from paysift.schema import CLEAN_TYPES, WIDE_TYPES

_INTEGER_PATTERN = r"^ *[+-]?[0-9]+(?:\.[0-9]*)? *\z"
_AMOUNT_PATTERN = r"^ *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"
_TIMESTAMP_PATTERN = (
    r"^ *(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2} *\z"
)
_TIMESTAMP_LENGTH = len("yyyy-MM-dd HH:mm:ss")


def _starts_with_digit(text: Column, least: str = "0") -> Column:
    return (text >= least) & (text < ":")


def _try_cast_with_suffix(text: Column, suffix: str, data_type: str) -> Column:
    return concat(text, lit(suffix)).try_cast(data_type)


def parse_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse an optionally signed integer, truncating any fraction: ``12.7`` is 12; ``1e2`` and overflows are null."""
    value_times_ten = _try_cast_with_suffix(text, "0", "bigint")
    return coalesce(
        when(_starts_with_digit(text), call_function("div", value_times_ten, lit(10))),
        when(
            text.rlike(_INTEGER_PATTERN),
            substring_index(text, ".", 1).try_cast("bigint"),
        ),
    ).try_cast(data_type)


def parse_amount(text: Column) -> Column:
    """Parse a finite number with optional sign, decimal point and exponent to the nearest double."""
    # Without an exponent, any number shorter than a timestamp is finite. Exclude timestamps, as failed casts are slow.
    use_fast_path = _starts_with_digit(text) & (octet_length(text) < _TIMESTAMP_LENGTH)
    number = text.try_cast("double")
    return coalesce(
        when(use_fast_path, _try_cast_with_suffix(text, "e0", "double")),
        when(
            text.rlike(_AMOUNT_PATTERN) & (F.abs(number) <= sys.float_info.max), number
        ),
    )


def parse_timestamp(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd HH:mm:ss`` string as ``timestamp_ntz``, accepting ``T`` in place of the space."""
    # With a four-digit year, the length only matches if every other component has two digits.
    use_fast_path = (
        _starts_with_digit(text, "1")
        & (instr(text, "-") == 5)
        & (octet_length(text) == _TIMESTAMP_LENGTH)
    )
    return coalesce(
        when(use_fast_path, _try_cast_with_suffix(text, ".0", "timestamp_ntz")),
        when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz")),
    )


@cache
def read_as(field: str, data_type: str) -> Column:
    """Parse a raw field as ``data_type``. The expression is large, so it is built once and cached."""
    text = col(field)
    if data_type == "double":
        return parse_amount(text)
    if data_type == "timestamp_ntz":
        return parse_timestamp(text)
    return parse_integer(text, data_type)


def parse_as_clean_type(field: str) -> Column:
    """Parse a raw field as its type in the clean schema."""
    return read_as(field, CLEAN_TYPES[field])


def parse_as_widest_type(field: str) -> Column:
    """Parse a raw field as its widest type, using 64 bits for all integers."""
    return read_as(field, WIDE_TYPES[field])
