"""Individual parsing and cleaning steps on the raw files, for inspecting the effect of each rule in isolation."""

from pyspark.sql import DataFrame, SparkSession

from paysift.operators import cleaning, parsing, quality
from paysift.plans import inputs
from paysift.plans.definitions import (
    CLEAN_COLUMNS_SQL,
    DERIVED_DAY_SQL,
    RAW_FIELDS_SQL,
    RECORD_CTES,
)
from paysift.schema import RAW_ID, SOURCE_COLUMN

_KEPT_FIELDS = "tranaction_id, tx_datetime, customer_id, terminal_id, tx_amount, tx_time_seconds, tx_fraud_scenario"


def split_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each raw line into nine string fields, keeping the original line."""
    return parsing.split_fields(inputs.read_raw_lines(spark, data_dir))


SPLIT_FIELDS_SQL = (
    f"WITH {RECORD_CTES} SELECT source_file, raw_line, {RAW_FIELDS_SQL} FROM split"
)


def drop_non_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop banners, log messages and empty lines from the split lines."""
    return parsing.drop_non_records(split_fields(spark, data_dir))


DROP_NON_RECORDS_SQL = (
    f"WITH {RECORD_CTES} SELECT source_file, raw_line, {RAW_FIELDS_SQL} FROM raw"
)


def drop_redundant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the day index and fraud flag columns."""
    return cleaning.drop_redundant_columns(inputs.read_raw_records(spark, data_dir))


DROP_REDUNDANT_COLUMNS_SQL = (
    f"WITH {RECORD_CTES} SELECT source_file, {_KEPT_FIELDS} FROM raw"
)


def drop_blank_terminal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop records with a blank terminal ID."""
    return cleaning.drop_blank_terminal(inputs.read_raw_records(spark, data_dir))


DROP_BLANK_TERMINAL_SQL = f"WITH {RECORD_CTES} SELECT source_file, {RAW_FIELDS_SQL} FROM raw WHERE terminal_id <> ''"


def cast_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the seven retained fields to their target types, keeping all records."""
    return cleaning.cast_columns(drop_redundant_columns(spark, data_dir))


CAST_COLUMNS_SQL = f"""
WITH {RECORD_CTES}
SELECT source_file, {_KEPT_FIELDS} FROM (SELECT * REPLACE (transaction_id AS tranaction_id) FROM typed)
"""


def fix_id_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all typed records with the misspelled ID column renamed to ``transaction_id``."""
    return cleaning.fix_id_name(cast_columns(spark, data_dir))


FIX_ID_NAME_SQL = (
    f"WITH {RECORD_CTES} SELECT source_file, {CLEAN_COLUMNS_SQL} FROM typed"
)


def drop_unknown_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop typed records with an unknown customer ID."""
    return cleaning.drop_unknown_customer(fix_id_name(spark, data_dir))


DROP_UNKNOWN_CUSTOMER_SQL = f"{FIX_ID_NAME_SQL} WHERE customer_id <> -999999"


def trim_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep typed records within their file's amount bounds, without applying any other cleaning filters."""
    bounds = cleaning.amount_bounds(inputs.read_raw_records(spark, data_dir))
    return cleaning.trim_amount_outliers(fix_id_name(spark, data_dir), bounds)


TRIM_AMOUNT_OUTLIERS_SQL = f"""
{FIX_ID_NAME_SQL} JOIN bounds USING (source_file) WHERE tx_amount BETWEEN lower_amount AND upper_amount
"""


def fill_blank_terminal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace blank terminal IDs with -1."""
    return parsing.fill_blank_terminal(inputs.read_raw_records(spark, data_dir))


FILL_BLANK_TERMINAL_SQL = f"""
WITH {RECORD_CTES}
SELECT source_file, {RAW_FIELDS_SQL}
FROM (SELECT * REPLACE (CASE WHEN terminal_id = '' THEN '-1' ELSE terminal_id END AS terminal_id) FROM raw)
"""


def cast_for_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the numeric fields for analysis, keeping all records."""
    return parsing.cast_for_analysis(inputs.read_raw_records(spark, data_dir))


CAST_FOR_ANALYSIS_SQL = (
    f"WITH {RECORD_CTES} SELECT source_file, {RAW_FIELDS_SQL} FROM analysis"
)


def derive_day_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each record's day index from its elapsed seconds."""
    derived_df = quality.derive_day_index(inputs.read_raw_records(spark, data_dir))
    return derived_df.select(
        SOURCE_COLUMN, RAW_ID, "tx_time_seconds", "days_in_seconds"
    )


DERIVE_DAY_INDEX_SQL = f"""
WITH {RECORD_CTES}
SELECT source_file, id_text AS tranaction_id, tx_time_seconds, {DERIVED_DAY_SQL} AS days_in_seconds FROM wide
"""


def flag_day_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's stored and derived day index, with a flag for whether they match."""
    flagged_df = quality.flag_day_consistency(inputs.read_raw_records(spark, data_dir))
    return flagged_df.select(
        SOURCE_COLUMN,
        RAW_ID,
        "tx_time_seconds",
        "tx_time_days",
        "days_in_seconds",
        "equality",
    )


FLAG_DAY_CONSISTENCY_SQL = f"""
WITH {RECORD_CTES}
SELECT source_file, id_text AS tranaction_id, tx_time_seconds, tx_time_days, {DERIVED_DAY_SQL} AS days_in_seconds,
       tx_time_days = days_in_seconds AS equality
FROM wide
"""
