"""Test the cleaning rules on individual input lines. The malformed lines are synthetic."""

from datetime import datetime

import pytest
from pyspark.sql.functions import col, lit

from paysift import Trim, clean_transactions
from paysift.operators.cleaning import amount_bounds
from paysift.operators.parsing import parse_records
from paysift.operators.repair import repair_records
from paysift.schema import CLEAN_COLUMNS, RAW_FIELDS, RAW_ID, SOURCE_COLUMN
from paysift.sources.tables import SCHEMAS, create_local_dataframe, read_table
from tests.awkward import make_line
from tests.comparing import assert_same_rows

TIME = datetime(2024, 3, 1, 0, 0, 10)

VALID_LINES = {
    make_line(): (TIME, 5, 7, 42.5, 10, 0, 1),
    make_line(customer=-5): (TIME, -5, 7, 42.5, 10, 0, 1),
    make_line(customer=12.7): (TIME, 12, 7, 42.5, 10, 0, 1),
    make_line(terminal="abc"): (TIME, 5, None, 42.5, 10, 0, 1),
    make_line(terminal=" "): (TIME, 5, None, 42.5, 10, 0, 1),
    make_line(time="2024-03-01 24:00:00"): (None, 5, 7, 42.5, 10, 0, 1),
    make_line(time=""): (None, 5, 7, 42.5, 10, 0, 1),
    make_line(amount="0.00"): (TIME, 5, 7, 0.0, 10, 0, 1),
    make_line(amount="1500.00", scenario=3): (TIME, 5, 7, 1500.0, 10, 3, 1),
    make_line(3_000_000_000): (TIME, 5, 7, 42.5, 10, 0, None),
    make_line() + ",extra,fields": (TIME, 5, 7, 42.5, 10, 0, 1),
    "1,2024-03-01 00:00:10,5,7,42.50": (TIME, 5, 7, 42.5, None, None, 1),
}
INVALID_LINES = [
    "",
    "# a banner without commas",
    "id,time,customer,terminal,amount,s,d,f,scenario",
    make_line(customer=-999_999),
    make_line(customer=""),
    make_line(customer=2**31),
    make_line(terminal=""),
    make_line(amount="abc"),
    make_line(amount="NaN"),
    "1,2024-03-01 00:00:10,5,7",
]

FILES = {
    "plain.txt": [make_line(amount=n) for n in range(1, 101)],
    "large.txt": [make_line(amount=n) for n in range(1001, 1101)],
    "unknown.txt": [
        make_line(amount=n, customer=-999_999 if n <= 20 else 5) for n in range(1, 101)
    ],
    "blank.txt": [
        make_line(amount=n, terminal="" if n <= 20 else 7) for n in range(1, 101)
    ],
    "useless.txt": [make_line(amount="n/a")],
}


def create_parsed_df(spark, files):
    rows = [(name, line) for name, lines in files.items() for line in lines]
    return parse_records(create_local_dataframe(spark, rows, SCHEMAS["tx_lines"]))


@pytest.mark.parametrize("ansi", [True, False])
def test_keeps_valid_lines_and_drops_invalid_lines(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    cleaned_df = clean_transactions(
        create_parsed_df(
            spark, {"a.txt": [*VALID_LINES, *VALID_LINES, *INVALID_LINES]}
        ).drop(SOURCE_COLUMN)
    )
    assert tuple(cleaned_df.columns) == CLEAN_COLUMNS
    assert_same_rows(cleaned_df, [*VALID_LINES.values()] * 2)


def test_bounds_include_unknown_customers_and_exclude_blank_terminals(spark):
    assert_same_rows(
        amount_bounds(create_parsed_df(spark, FILES)),
        [
            ("plain.txt", 100, 100, 5.0, 95.0),
            ("large.txt", 100, 100, 1005.0, 1095.0),
            ("unknown.txt", 100, 100, 5.0, 95.0),
            ("blank.txt", 100, 80, 24.0, 96.0),
            ("useless.txt", 1, 0, None, None),
        ],
    )


def test_trim_uses_per_file_bounds(spark):
    counts_df = (
        clean_transactions(create_parsed_df(spark, FILES), Trim())
        .groupBy(SOURCE_COLUMN)
        .count()
    )
    assert dict(counts_df.collect()) == {
        "plain.txt": 91,
        "large.txt": 91,
        "unknown.txt": 75,
        "blank.txt": 73,
    }


def test_trim_uses_global_bounds_without_source_column(spark):
    trimmed_df = clean_transactions(
        create_parsed_df(spark, {"plain.txt": FILES["plain.txt"]}).drop(SOURCE_COLUMN),
        Trim(0.1, 0.5),
    )
    assert tuple(trimmed_df.columns) == CLEAN_COLUMNS
    assert sorted(row.tx_amount for row in trimmed_df.collect()) == list(range(10, 51))


def test_large_relative_error_trims_no_rows(spark):
    parsed_df = create_parsed_df(spark, FILES)
    assert_same_rows(
        clean_transactions(parsed_df, Trim(relative_error=0.2)),
        clean_transactions(parsed_df),
    )


@pytest.mark.parametrize(
    "settings", [{"lower": 0.9, "upper": 0.1}, {"upper": 95}, {"relative_error": -1}]
)
def test_rejects_invalid_trim_settings(settings):
    with pytest.raises(ValueError):
        Trim(**settings)


def test_repair_is_idempotent(spark, awkward_dir):
    repaired_df = repair_records(
        parse_records(read_table(spark, awkward_dir, "tx_lines"))
    )
    renamed_df = repaired_df.withColumnRenamed("transaction_id", RAW_ID)
    repaired_twice_df = repair_records(
        renamed_df.select(
            SOURCE_COLUMN, *(col(field).cast("string") for field in RAW_FIELDS)
        )
    )
    cleared_flags = {
        flag: lit(False) for flag in ("day_fixed", "amount_fixed", "flag_fixed")
    }
    assert_same_rows(repaired_twice_df, repaired_df.withColumns(cleared_flags))
