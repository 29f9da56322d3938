"""The cleaning pipeline, its individual steps, and reports on what each step removes.

A record is *clean* if it has a terminal, a parseable amount and a parseable customer id other than the
unknown-customer sentinel. Trimming then *keeps* the clean records whose amount is within the quantile
bounds of their source file. Neither step shuffles the records.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from paysift.functions.fraud import total
from paysift.functions.readings import parse_as_clean_type
from paysift.operators.lookups import prepare_lookup
from paysift.operators.parsing import split_fields, with_columns_once
from paysift.operators.quantiles import quantile_rank, values_at_ranks
from paysift.operators.summaries import (
    MIN_RANK_ERROR,
    aggregate_sketches,
    quantile_from_sketch,
    quantile_sketch,
)
from paysift.schema import (
    CLEAN_TYPES,
    RAW_ID,
    REDUNDANT_FIELDS,
    SOURCE_COLUMN,
    UNKNOWN_CUSTOMER,
)

_FILTERED_FIELDS = ("customer_id", "tx_amount")


@dataclass(frozen=True)
class Trim:
    """Per-file trimming settings: keep amounts between the ``lower`` and ``upper`` quantiles, inclusive.

    Quantiles are exact unless ``relative_error`` allows a rank error of that fraction of the file.
    With an error as large as the trimmed tails, such as 0.2, the bounds can be the minimum and maximum
    amounts, in which case nothing is trimmed.
    """

    lower: float = 0.05
    upper: float = 0.95
    relative_error: float = 0.0

    def __post_init__(self):
        if not 0 <= self.lower <= self.upper <= 1:
            raise ValueError(
                f"Need 0 <= lower <= upper <= 1, got {self.lower} and {self.upper}"
            )
        if not 0 <= self.relative_error < 1:
            raise ValueError(f"Need 0 <= relative_error < 1, got {self.relative_error}")


def has_terminal() -> Column:
    """Check that the raw terminal id is neither null nor empty. It does not have to be numeric."""
    return col("terminal_id").isNotNull() & (col("terminal_id") != "")


def drop_redundant_columns(raw: DataFrame) -> DataFrame:
    """Drop the day number and the fraud flag, which can be derived from other columns."""
    return raw.drop(*REDUNDANT_FIELDS)


def drop_blank_terminal(raw: DataFrame) -> DataFrame:
    """Drop records without a terminal id. This runs before casting, so non-numeric ids are kept and become null."""
    return raw.filter(has_terminal())


def cast_columns(raw: DataFrame) -> DataFrame:
    """Cast the seven retained columns to their clean types. Unparseable or out-of-range values become null."""
    typed = with_columns_once(
        raw, {field: parse_as_clean_type(field) for field in _FILTERED_FIELDS}
    )
    return typed.withColumns(
        {
            field: parse_as_clean_type(field)
            for field in CLEAN_TYPES
            if field not in _FILTERED_FIELDS
        }
    )


def fix_id_name(records: DataFrame) -> DataFrame:
    """Rename the misspelled id column to ``transaction_id`` and move it to the end."""
    return records.withColumn("transaction_id", col(RAW_ID)).drop(RAW_ID)


def drop_unknown_customer(typed: DataFrame) -> DataFrame:
    """Drop records whose customer id is unparseable or the sentinel value. Other negative ids are kept."""
    return typed.filter(col("customer_id") != UNKNOWN_CUSTOMER)


def drop_unreadable_amount(typed: DataFrame) -> DataFrame:
    """Drop records with a null amount."""
    return typed.filter(col("tx_amount").isNotNull())


def amount_for_bounds() -> Column:
    """Parse the amount used for per-file bounds: null without a terminal, but including unknown customers."""
    return when(has_terminal(), parse_as_clean_type("tx_amount"))


def amount_bounds(raw: DataFrame, trim: Trim = Trim()) -> DataFrame:
    """Compute each file's ``lower_amount`` and ``upper_amount``, along with its record and amount counts.

    The bounds are actual amounts from the file, or null if it has no eligible amounts.
    The result is materialized eagerly and ready to join, as with :func:`prepare_lookup`.
    """
    if trim.relative_error >= MIN_RANK_ERROR:
        sketches = sketch_amounts(raw, trim.relative_error)
        return prepare_lookup(
            sketches.select(
                SOURCE_COLUMN, "n_records", "n_amounts", *approx_amount_bounds(trim)
            )
        )
    ranks = {
        "lower_amount": quantile_rank(trim.lower),
        "upper_amount": quantile_rank(trim.upper),
    }
    return values_at_ranks(
        raw, [SOURCE_COLUMN], amount_for_bounds(), ranks
    ).withColumnsRenamed({"n_rows": "n_records", "n_values": "n_amounts"})


def sketch_amounts(raw: DataFrame, rank_error: float) -> DataFrame:
    """Compute each file's ``n_records``, ``n_amounts`` and a quantile ``sketch`` of its amounts in one scan."""
    aggregations = {
        "n_records": (count("*"), F.sum),
        "n_amounts": (count("amount"), F.sum),
        "sketch": quantile_sketch("amount", rank_error),
    }
    return aggregate_sketches(
        raw.select(SOURCE_COLUMN, amount_for_bounds().alias("amount")),
        [SOURCE_COLUMN],
        aggregations,
    )


def approx_amount_bounds(trim: Trim) -> list[Column]:
    """Estimate the amount bounds from :func:`sketch_amounts`. Tails within the rank error are not trimmed."""
    lower = 0.0 if trim.lower <= trim.relative_error else trim.lower
    upper = 1.0 if 1 - trim.upper <= trim.relative_error else trim.upper
    return [
        quantile_from_sketch("sketch", "n_amounts", lower).alias("lower_amount"),
        quantile_from_sketch("sketch", "n_amounts", upper).alias("upper_amount"),
    ]


def with_bounds(typed: DataFrame, bounds: DataFrame) -> DataFrame:
    """Left-join each record to its source file's :func:`amount_bounds`. Files without bounds get nulls."""
    return typed.join(
        bounds.select(SOURCE_COLUMN, "lower_amount", "upper_amount"),
        SOURCE_COLUMN,
        "left",
    )


def within_bounds() -> Column:
    """Check that the amount is within the inclusive bounds added by :func:`with_bounds`."""
    return col("tx_amount").between(col("lower_amount"), col("upper_amount"))


def trim_amount_outliers(typed: DataFrame, bounds: DataFrame) -> DataFrame:
    """Keep the records whose amount lies within their file's bounds."""
    return with_bounds(typed, bounds).filter(within_bounds()).select(*typed.columns)


def clean_transactions(raw: DataFrame, trim: Trim | None = None) -> DataFrame:
    """Convert the raw table to clean records with seven typed columns. Duplicates are preserved.

    Without ``trim`` this is a single lazy scan. With it, an initial scan computes the bounds for each
    ``source_file``; a table without that column is treated as one file. Fraudulent amounts tend to be large, so
    check :func:`trim_loss_by_scenario` before training on trimmed data.
    """
    if trim is not None and SOURCE_COLUMN not in raw.columns:
        return clean_transactions(raw.withColumn(SOURCE_COLUMN, lit("")), trim).drop(
            SOURCE_COLUMN
        )
    clean = (
        raw.transform(drop_redundant_columns)
        .transform(drop_blank_terminal)
        .transform(cast_columns)
        .transform(fix_id_name)
        .transform(drop_unreadable_amount)
        .transform(drop_unknown_customer)
    )
    return (
        clean if trim is None else trim_amount_outliers(clean, amount_bounds(raw, trim))
    )


def judge_lines(lines: DataFrame) -> DataFrame:
    """Parse every line into typed columns and add its first rejection ``reason``, or null if it is clean."""
    return validate_records(split_fields(lines))


def validate_records(raw: DataFrame) -> DataFrame:
    """Validate records that are already split into fields. See :func:`judge_lines`."""
    pre_cast_reason = when(col("tx_datetime").isNull(), "not_a_record").when(
        ~has_terminal(), "no_terminal"
    )
    post_cast_reason = (
        when(col("tx_amount").isNull(), "bad_amount")
        .when(col("customer_id").isNull(), "bad_customer")
        .when(col("customer_id") == UNKNOWN_CUSTOMER, "unknown_customer")
    )
    records = drop_redundant_columns(raw).withColumn("reason", pre_cast_reason)
    return fix_id_name(cast_columns(records)).withColumn(
        "reason", coalesce("reason", post_cast_reason)
    )


def cleaning_audit(lines: DataFrame, trim: Trim = Trim()) -> DataFrame:
    """Count kept and rejected lines per file, attributing each rejection to the first rule the line fails."""
    amount = col("tx_amount")
    outcome = coalesce(
        "reason",
        when(amount < col("lower_amount"), "below")
        .when(amount > col("upper_amount"), "above")
        .otherwise("kept"),
    )
    count_columns = {
        "not_a_record": "n_not_record",
        "no_terminal": "n_no_terminal",
        "bad_amount": "n_bad_amount",
        "bad_customer": "n_bad_customer",
        "unknown_customer": "n_unknown_customer",
        "below": "n_below",
        "above": "n_above",
        "kept": "n_kept",
    }
    return (
        with_bounds(judge_lines(lines), amount_bounds(split_fields(lines), trim))
        .select(SOURCE_COLUMN, outcome.alias("fate"))
        .groupBy(SOURCE_COLUMN)
        .agg(
            count("*").alias("n_lines"),
            *(
                count_if(col("fate") == name).alias(column)
                for name, column in count_columns.items()
            ),
        )
    )


def scenario_totals(transactions: DataFrame) -> DataFrame:
    """Return the transaction count and total amount for each fraud scenario."""
    return transactions.groupBy("tx_fraud_scenario").agg(
        count("*").alias("n_rows"), F.sum("tx_amount").alias("total_amount")
    )


def trim_loss_by_scenario(raw: DataFrame, trim: Trim = Trim()) -> DataFrame:
    """Report the count and total amount of clean records that trimming would remove from each fraud scenario."""
    amount = col("tx_amount")
    is_below = amount < col("lower_amount")
    is_above = amount > col("upper_amount")
    return (
        with_bounds(clean_transactions(raw), amount_bounds(raw, trim))
        .groupBy("tx_fraud_scenario")
        .agg(
            count("*").alias("n_clean"),
            count_if(is_below).alias("n_below"),
            count_if(is_above).alias("n_above"),
            (count_if(is_below | is_above) / count("*")).alias("lost_share"),
            total(amount, is_below | is_above).alias("lost_amount"),
        )
    )
