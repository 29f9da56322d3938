"""Data quality checks on the raw files."""

from pyspark.sql import DataFrame, SparkSession

from paysift.operators import identifiers, quality
from paysift.plans import inputs
from paysift.plans.definitions import (
    DERIVED_DAY_SQL,
    RAW_FIELDS_SQL,
    RECORD_CTES,
    parse_amount_sql,
    parse_integer_sql,
    parse_timestamp_sql,
)


def _rates_sql(**conditions: str) -> str:
    counts_sql = " UNION ALL ".join(
        f"SELECT '{name}' AS check_name, count(*) AS n_records, count(*) FILTER ({condition}) AS n_matched FROM wide"
        for name, condition in conditions.items()
    )
    return f"""
WITH {RECORD_CTES}
SELECT *, 100 * n_matched / nullif(n_records, 0) AS pct, n_records // nullif(n_matched, 0) AS one_in FROM ({counts_sql})
"""


def defect_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rates of unknown customers, blank terminal IDs and amounts above 100."""
    return quality.defect_rates(inputs.read_raw_records(spark, data_dir))


DEFECT_RATES_SQL = _rates_sql(
    unknown_customer="customer_id < 0",
    blank_terminal="terminal_text = ''",
    high_amount="tx_amount > 100",
)


def unknown_customer_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rate of negative customer IDs."""
    return quality.defect_rates(
        inputs.read_raw_records(spark, data_dir), ["unknown_customer"]
    )


UNKNOWN_CUSTOMER_RATE_SQL = _rates_sql(unknown_customer="customer_id < 0")


def blank_terminal_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rate of blank terminal IDs."""
    return quality.defect_rates(
        inputs.read_raw_records(spark, data_dir), ["blank_terminal"]
    )


BLANK_TERMINAL_RATE_SQL = _rates_sql(blank_terminal="terminal_text = ''")


def high_amount_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rate of amounts above 100."""
    return quality.defect_rates(
        inputs.read_raw_records(spark, data_dir), ["high_amount"]
    )


HIGH_AMOUNT_RATE_SQL = _rates_sql(high_amount="tx_amount > 100")


def day_consistency_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per file by whether the stored day index is consistent with the elapsed seconds."""
    return quality.day_consistency_counts(inputs.read_raw_records(spark, data_dir))


DAY_CONSISTENCY_COUNTS_SQL = f"""
WITH {RECORD_CTES}
SELECT source_file, tx_time_days = {DERIVED_DAY_SQL} AS equality, count(*) AS n_records FROM wide GROUP BY ALL
"""


def day_mismatch_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records whose stored day index is inconsistent with the elapsed seconds."""
    return quality.day_mismatch_rows(inputs.read_raw_records(spark, data_dir))


DAY_MISMATCH_ROWS_SQL = f"""
WITH {RECORD_CTES}
SELECT source_file, tranaction_id AS transaction_id, tx_time_seconds, tx_time_days, {DERIVED_DAY_SQL} AS days_in_seconds,
       tx_time_seconds % 86400 = 0 AS on_boundary
FROM wide WHERE tx_time_days <> days_in_seconds
"""


def customer_sign_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count positive and non-positive customer IDs to reveal sentinel values."""
    return quality.customer_sign_counts(inputs.read_raw_records(spark, data_dir))


CUSTOMER_SIGN_COUNTS_SQL = f"""
WITH {RECORD_CTES}
SELECT customer_id > 0 AS greater_0, count(*) AS n_records, count(DISTINCT customer_id) AS n_customers
FROM wide GROUP BY ALL
"""


def unknown_customer_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records with a negative customer ID."""
    return quality.unknown_customer_rows(inputs.read_raw_records(spark, data_dir))


UNKNOWN_CUSTOMER_ROWS_SQL = f"""
WITH {RECORD_CTES}
SELECT source_file, tranaction_id AS transaction_id, customer_id, tx_fraud_scenario FROM wide WHERE customer_id < 0
"""


def unknown_customer_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the fraud scenario distributions of unknown and known customers."""
    return quality.unknown_customer_scenarios(inputs.read_raw_records(spark, data_dir))


UNKNOWN_CUSTOMER_SCENARIOS_SQL = f"""
WITH {RECORD_CTES}
SELECT *, n_unknown / nullif(sum(n_unknown) OVER (), 0) AS share_unknown,
       n_known / nullif(sum(n_known) OVER (), 0) AS share_known
FROM (SELECT tx_fraud_scenario, count(*) FILTER (customer_id < 0) AS n_unknown,
             count(*) FILTER (customer_id >= 0) AS n_known
      FROM wide WHERE customer_id IS NOT NULL GROUP BY ALL)
"""


def zero_amount_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records with an amount of zero."""
    return quality.zero_amount_rows(inputs.read_raw_records(spark, data_dir))


ZERO_AMOUNT_ROWS_SQL = f"WITH {RECORD_CTES} SELECT source_file, {RAW_FIELDS_SQL} FROM analysis WHERE tx_amount = 0"


def small_amount_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records with an amount below 1."""
    return quality.small_amount_rows(inputs.read_raw_records(spark, data_dir))


SMALL_AMOUNT_ROWS_SQL = f"""
WITH {RECORD_CTES} SELECT source_file, {RAW_FIELDS_SQL}, tx_amount = 0 AS is_zero FROM analysis WHERE tx_amount < 1
"""


def scenario_flag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records by fraud scenario and fraud flag to check whether the scenario determines the flag."""
    return quality.scenario_flag_counts(inputs.read_raw_records(spark, data_dir))


SCENARIO_FLAG_COUNTS_SQL = f"""
WITH {RECORD_CTES}
SELECT tx_fraud_scenario, tx_fraud, count(*) AS n_records, count(tranaction_id) AS with_id,
       count(tx_datetime) AS with_time, count(customer_id) AS with_customer,
       count(*) FILTER (terminal_id IS NOT NULL OR terminal_text = '') AS with_terminal,
       count(tx_amount) AS with_amount, count(tx_time_seconds) AS with_seconds, count(tx_time_days) AS with_days,
       (tx_fraud = 1 AND tx_fraud_scenario > 0) OR (tx_fraud = 0 AND tx_fraud_scenario <= 0) AS is_consistent
FROM wide WHERE tx_fraud_scenario IS NOT NULL AND tx_fraud IS NOT NULL GROUP BY tx_fraud_scenario, tx_fraud
"""


def unreadable_field_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unparseable field values that would become null when cast."""
    return quality.unparseable_field_values(inputs.read_raw_records(spark, data_dir))


UNREADABLE_FIELD_VALUES_SQL = f"""
WITH {RECORD_CTES}
SELECT field_name, field_text, count(*) AS n_records, count(DISTINCT source_file) AS n_files
FROM (UNPIVOT (SELECT source_file, {RAW_FIELDS_SQL} FROM raw) ON {RAW_FIELDS_SQL} INTO NAME field_name VALUE field_text)
WHERE field_name NOT IN ('tx_time_days', 'tx_fraud')
  AND CASE field_name WHEN 'tx_datetime' THEN {parse_timestamp_sql("field_text")} IS NULL
                      WHEN 'tx_amount' THEN {parse_amount_sql("field_text")} IS NULL
                      WHEN 'tx_fraud_scenario' THEN {parse_integer_sql("field_text", "SMALLINT")} IS NULL
                      ELSE {parse_integer_sql("field_text", "INTEGER")} IS NULL END
GROUP BY ALL
"""


def file_period_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each file's transactions fall within the 30 days starting on the date in its name."""
    return quality.file_period_check(inputs.read_raw_records(spark, data_dir))


FILE_PERIOD_CHECK_SQL = f"""
WITH {RECORD_CTES}
SELECT source_file, count(*) FILTER (tx_datetime < start) AS n_before,
       count(*) FILTER (tx_datetime >= start AND tx_datetime < start + INTERVAL 30 DAY) AS n_inside,
       count(*) FILTER (tx_datetime >= start + INTERVAL 30 DAY) AS n_after,
       count(*) FILTER (tx_datetime IS NULL) AS n_no_time, min(tx_datetime) AS first_time, max(tx_datetime) AS last_time
FROM (SELECT *, CAST(left(source_file, 10) AS TIMESTAMP) AS start FROM wide) GROUP BY source_file
"""


def id_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether transaction IDs are unique within each file and across all files."""
    return identifiers.id_uniqueness(inputs.read_raw_lines(spark, data_dir))


ID_UNIQUENESS_SQL = f"""
WITH {RECORD_CTES}
SELECT coalesce(source_file, 'all') AS source_file, count(*) AS n_records,
       count(DISTINCT tranaction_id) AS n_distinct_ids, n_records = n_distinct_ids AS all_unique
FROM raw GROUP BY ROLLUP (raw.source_file)
"""


def repeated_id_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate transaction IDs, distinguishing exact duplicates from conflicting versions."""
    return identifiers.find_duplicate_ids(inputs.read_raw_lines(spark, data_dir))


REPEATED_ID_REPORT_SQL = f"""
WITH {RECORD_CTES}
SELECT tranaction_id AS transaction_id, count(*) AS n_records, count(DISTINCT raw_line) AS n_versions,
       count(DISTINCT source_file) AS n_files, min(source_file) AS first_file, max(source_file) AS last_file
FROM wide WHERE tranaction_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1
"""


def missing_id_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the transaction ID sequence."""
    return identifiers.find_missing_id_ranges(inputs.read_raw_lines(spark, data_dir))


MISSING_ID_RANGES_SQL = f"""
WITH {RECORD_CTES},
ids AS (SELECT DISTINCT CAST(transaction_id AS BIGINT) AS id FROM typed WHERE transaction_id IS NOT NULL)
SELECT *, last_missing - first_missing + 1 AS n_missing
FROM (SELECT lag(id) OVER (ORDER BY id) + 1 AS first_missing, id - 1 AS last_missing FROM ids) WHERE n_missing > 0
"""
