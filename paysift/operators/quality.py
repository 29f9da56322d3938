"""Data quality checks on the raw table: defect types, their frequency and the affected records."""

from collections.abc import Iterable
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    substring,
    try_divide,
    when,
)

from paysift.functions.readings import parse_as_clean_type, parse_as_widest_type
from paysift.functions.times import truncate_to_day, floor_div
from paysift.operators.identifiers import distinct_ids_per_file
from paysift.operators.lookups import checkpoint_with_metrics
from paysift.operators.parsing import (
    cast_for_analysis,
    fill_blank_terminal,
    split_fields,
    with_columns_once,
)
from paysift.operators.summaries import summary_rows
from paysift.schema import CLEAN_TYPES, RAW_ID, SECONDS_PER_DAY, SOURCE_COLUMN

HIGH_AMOUNT = 100
SMALL_AMOUNT = 1
FILE_PERIOD = timedelta(days=30)


def day_index(seconds: Column) -> Column:
    """Convert elapsed seconds to whole days, rounding down."""
    return floor_div(seconds, SECONDS_PER_DAY)


def cast_to_wide_types(raw_df: DataFrame, *fields: str) -> DataFrame:
    """Cast the given string fields to their widest types, evaluating each cast once even if it is reused."""
    return with_columns_once(
        raw_df, {field: parse_as_widest_type(field) for field in fields}
    )


def defect_conditions() -> dict[str, Column]:
    """Return the known defect predicates for :func:`cast_defect_fields` output. Unparseable numbers match no comparison."""
    amount = col("tx_amount")
    return {
        "day_mismatch": col("tx_time_days") != day_index(col("tx_time_seconds")),
        "unknown_customer": col("customer_id") < 0,
        "blank_terminal": col("terminal_id") == "",
        "high_amount": amount > HIGH_AMOUNT,
        "zero_amount": amount == 0,
        "bad_amount": amount.isNull(),
    }


def cast_defect_fields(raw_df: DataFrame) -> DataFrame:
    """Cast the fields that :func:`defect_conditions` compares numerically."""
    fields = ("customer_id", "tx_amount", "tx_time_seconds", "tx_time_days")
    return raw_df.withColumns({field: parse_as_widest_type(field) for field in fields})


def defect_counts(*names: str) -> list[Column]:
    """Build an ``n_<name>`` count aggregate for each named entry of :func:`defect_conditions`."""
    conditions = defect_conditions()
    return [count_if(conditions[name]).alias(f"n_{name}") for name in names]


def defect_rates(
    raw_df: DataFrame,
    names: Iterable[str] = ("unknown_customer", "blank_terminal", "high_amount"),
) -> DataFrame:
    """Compute the count, percentage and one-in-N frequency of each named defect in a single scan."""
    conditions = defect_conditions()
    counts_df = summary_rows(
        cast_defect_fields(raw_df),
        [
            {
                "check_name": lit(name),
                "n_records": count("*"),
                "n_matched": count_if(conditions[name]),
            }
            for name in names
        ],
    )
    n_records = col("n_records")
    n_matched = col("n_matched")
    return counts_df.withColumns(
        {
            "pct": try_divide(n_matched * 100, n_records),
            "one_in": when(n_matched > 0, call_function("div", n_records, n_matched)),
        }
    )


def daily_defects(raw_df: DataFrame) -> DataFrame:
    """Count defects per payment date, with a null date for unparseable timestamps. Supports streaming input."""
    return (
        cast_defect_fields(raw_df)
        .groupBy(truncate_to_day(parse_as_widest_type("tx_datetime")).alias("tx_date"))
        .agg(
            count("*").alias("n_records"),
            *defect_counts(
                "unknown_customer", "blank_terminal", "bad_amount", "day_mismatch"
            ),
        )
    )


def profile_files(lines_df: DataFrame) -> DataFrame:
    """Compute row, distinct id, defect and fraud counts, plus amount statistics, for each file."""
    typed_df = cast_defect_fields(split_fields(lines_df)).withColumn(
        "tx_fraud_scenario", parse_as_widest_type("tx_fraud_scenario")
    )
    stats_df = typed_df.groupBy(SOURCE_COLUMN).agg(
        count("*").alias("n_lines"),
        count("tx_datetime").alias("n_records"),
        *defect_counts(
            "day_mismatch",
            "unknown_customer",
            "blank_terminal",
            "high_amount",
            "zero_amount",
        ),
        count_if(col("tx_fraud_scenario") > 0).alias("n_fraud"),
        F.min("tx_amount").alias("min_amount"),
        F.max("tx_amount").alias("max_amount"),
        avg("tx_amount").alias("mean_amount"),
    )
    # Count distinct ids separately so the only large shuffle carries just the file name and the id.
    id_counts_df = distinct_ids_per_file(lines_df).drop("n_records")
    return stats_df.join(id_counts_df, SOURCE_COLUMN, "left").select(
        *stats_df.columns[:3],
        coalesce("n_distinct_ids", lit(0)).alias("n_distinct_ids"),
        *stats_df.columns[3:],
    )


def derive_day_index(raw_df: DataFrame) -> DataFrame:
    """Cast the elapsed seconds and stored day index, and derive ``days_in_seconds`` from the seconds."""
    typed_df = cast_to_wide_types(raw_df, "tx_time_seconds", "tx_time_days")
    return typed_df.withColumn("days_in_seconds", day_index(col("tx_time_seconds")))


def flag_day_consistency(raw_df: DataFrame) -> DataFrame:
    """Add ``equality``: whether the stored and derived day indexes match, or null if either is unparseable."""
    return derive_day_index(raw_df).withColumn(
        "equality", col("tx_time_days") == col("days_in_seconds")
    )


def day_consistency_counts(raw_df: DataFrame) -> DataFrame:
    """Count the records per file whose stored day index is consistent, inconsistent or unverifiable."""
    return (
        flag_day_consistency(raw_df)
        .groupBy(SOURCE_COLUMN, "equality")
        .agg(count("*").alias("n_records"))
    )


def day_mismatch_rows(raw_df: DataFrame) -> DataFrame:
    """Return records with a mismatched day index, flagging those that fall exactly on midnight."""
    return (
        flag_day_consistency(raw_df)
        .filter(~col("equality"))
        .select(
            SOURCE_COLUMN,
            parse_as_widest_type(RAW_ID).alias("transaction_id"),
            "tx_time_seconds",
            "tx_time_days",
            "days_in_seconds",
            (col("tx_time_seconds") % SECONDS_PER_DAY == 0).alias("on_boundary"),
        )
    )


def customer_sign_counts(raw_df: DataFrame) -> DataFrame:
    """Count records and customers by whether the customer id is positive, non-positive or unparseable."""
    per_customer_df = raw_df.groupBy(
        parse_as_widest_type("customer_id").alias("customer_id")
    ).agg(count("*").alias("n"))
    return per_customer_df.groupBy((col("customer_id") > 0).alias("greater_0")).agg(
        F.sum("n").alias("n_records"), count("customer_id").alias("n_customers")
    )


def unknown_customer_rows(raw_df: DataFrame) -> DataFrame:
    """Return records with a negative customer id, along with their fraud scenario."""
    return (
        raw_df.withColumn("customer_id", parse_as_widest_type("customer_id"))
        .filter(defect_conditions()["unknown_customer"])
        .select(
            SOURCE_COLUMN,
            parse_as_widest_type(RAW_ID).alias("transaction_id"),
            "customer_id",
            parse_as_widest_type("tx_fraud_scenario").alias("tx_fraud_scenario"),
        )
    )


def unknown_customer_scenarios(raw_df: DataFrame) -> DataFrame:
    """Compare the fraud scenario distributions of unknown and known customers."""
    is_unknown = defect_conditions()["unknown_customer"]
    counts_df = (
        cast_to_wide_types(raw_df, "customer_id")
        .filter(col("customer_id").isNotNull())
        .groupBy(parse_as_widest_type("tx_fraud_scenario").alias("tx_fraud_scenario"))
        .agg(
            count_if(is_unknown).alias("n_unknown"),
            count_if(~is_unknown).alias("n_known"),
        )
    )
    counts_df, totals = checkpoint_with_metrics(
        counts_df, unknown=F.sum("n_unknown"), known=F.sum("n_known")
    )
    return counts_df.withColumns(
        {
            f"share_{kind}": try_divide(f"n_{kind}", lit(totals[kind] or 0))
            for kind in ("unknown", "known")
        }
    )


def zero_amount_rows(raw_df: DataFrame) -> DataFrame:
    """Return records whose amount is exactly zero, cast for analysis."""
    return cast_for_analysis(raw_df).filter(defect_conditions()["zero_amount"])


def small_amount_rows(raw_df: DataFrame, threshold: float = SMALL_AMOUNT) -> DataFrame:
    """Return small-amount records, cast for analysis. Many near-zero amounts suggest that zeros come from rounding."""
    return (
        cast_for_analysis(raw_df)
        .filter(col("tx_amount") < threshold)
        .withColumn("is_zero", defect_conditions()["zero_amount"])
    )


def scenario_flag_counts(raw_df: DataFrame) -> DataFrame:
    """Count records and parseable fields per scenario and fraud flag, and check that the two are consistent."""
    count_aliases = {
        RAW_ID: "with_id",
        "tx_datetime": "with_time",
        "customer_id": "with_customer",
        "terminal_id": "with_terminal",
        "tx_amount": "with_amount",
        "tx_time_seconds": "with_seconds",
        "tx_time_days": "with_days",
    }
    group_cols = ["tx_fraud_scenario", "tx_fraud"]
    return (
        cast_to_wide_types(fill_blank_terminal(raw_df), *group_cols)
        .dropna(subset=group_cols)
        .groupBy(*group_cols)
        .agg(
            count("*").alias("n_records"),
            *(
                count(parse_as_widest_type(field)).alias(column)
                for field, column in count_aliases.items()
            ),
        )
        .withColumn(
            "is_consistent",
            col("tx_fraud") == (col("tx_fraud_scenario") > 0).cast("bigint"),
        )
    )


def unparseable_field_values(raw_df: DataFrame) -> DataFrame:
    """Return the raw values that cleaning would silently cast to null, with their record and file counts."""
    unparseable_exprs = {
        field: when(parse_as_clean_type(field).isNull(), col(field))
        for field in CLEAN_TYPES
    }
    return (
        with_columns_once(raw_df, unparseable_exprs)
        .dropna(how="all", subset=list(CLEAN_TYPES))
        .unpivot(SOURCE_COLUMN, list(CLEAN_TYPES), "field_name", "field_text")
        .filter(col("field_text").isNotNull())
        .groupBy("field_name", "field_text")
        .agg(
            count("*").alias("n_records"),
            count_distinct(SOURCE_COLUMN).alias("n_files"),
        )
    )


def file_period_check(raw_df: DataFrame, period: timedelta = FILE_PERIOD) -> DataFrame:
    """Count each file's records before, within and after the period starting on the date in its name."""
    event_time = col("time")
    period_start = substring(SOURCE_COLUMN, 1, len("yyyy-MM-dd")).try_cast(
        "timestamp_ntz"
    )
    return (
        raw_df.select(
            SOURCE_COLUMN,
            parse_as_widest_type("tx_datetime").alias("time"),
            period_start.alias("start"),
        )
        .withColumn("end", col("start") + lit(period))
        .groupBy(SOURCE_COLUMN)
        .agg(
            count_if(event_time < col("start")).alias("n_before"),
            count_if((event_time >= col("start")) & (event_time < col("end"))).alias(
                "n_inside"
            ),
            count_if(event_time >= col("end")).alias("n_after"),
            count_if(event_time.isNull()).alias("n_no_time"),
            F.min(event_time).alias("first_time"),
            F.max(event_time).alias("last_time"),
        )
    )
