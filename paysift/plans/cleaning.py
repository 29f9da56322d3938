"""Reports on cleaned and repaired data, and on the data lost during cleaning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from paysift.operators import cleaning, clipping, repair
from paysift.plans import inputs
from paysift.plans.definitions import (
    CLEAN_COLUMNS_SQL,
    DERIVED_DAY_SQL,
    VALIDATION_CTE,
    RECORD_CTES,
)
from paysift.sources.scratch import new_scratch_path
from paysift.sources.tables import write_table


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned, typed records without trimming outliers."""
    return cleaning.clean_transactions(inputs.read_raw_records(spark, data_dir))


CLEAN_TRANSACTIONS_SQL = (
    f"WITH {RECORD_CTES} SELECT source_file, {CLEAN_COLUMNS_SQL} FROM clean"
)


def clean_transactions_trimmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned records with amounts between their file's 5th and 95th percentiles."""
    return cleaning.clean_transactions(
        inputs.read_raw_records(spark, data_dir), cleaning.Trim()
    )


CLEAN_TRANSACTIONS_TRIMMED_SQL = (
    f"WITH {RECORD_CTES} SELECT source_file, {CLEAN_COLUMNS_SQL} FROM kept"
)


def amount_quantile_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact amount quantiles used to trim each file."""
    return (
        cleaning.amount_bounds(inputs.read_raw_records(spark, data_dir))
        .filter(col("n_amounts") > 0)
        .drop("n_records")
    )


AMOUNT_QUANTILE_BOUNDS_SQL = f"WITH {RECORD_CTES} SELECT * FROM bounds"


def scenario_totals_after_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the transaction count and total amount per fraud scenario after cleaning and trimming."""
    return cleaning.scenario_totals(clean_transactions_trimmed(spark, data_dir))


SCENARIO_TOTALS_AFTER_CLEANING_SQL = f"""
WITH {RECORD_CTES} SELECT tx_fraud_scenario, count(*) AS n_rows, sum(tx_amount) AS total_amount FROM kept GROUP BY ALL
"""


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines kept and the lines rejected by each cleaning rule, per file."""
    return cleaning.cleaning_audit(inputs.read_raw_lines(spark, data_dir))


CLEANING_AUDIT_SQL = f"""
WITH {RECORD_CTES}, {VALIDATION_CTE}
SELECT source_file, count(*) AS n_lines,
       count(*) FILTER (reason = 'not_a_record') AS n_not_record,
       count(*) FILTER (reason = 'no_terminal') AS n_no_terminal,
       count(*) FILTER (reason = 'bad_amount') AS n_bad_amount,
       count(*) FILTER (reason = 'bad_customer') AS n_bad_customer,
       count(*) FILTER (reason = 'unknown_customer') AS n_unknown_customer,
       count(*) FILTER (reason IS NULL AND amount < lower_amount) AS n_below,
       count(*) FILTER (reason IS NULL AND amount > upper_amount) AS n_above,
       count(*) FILTER (reason IS NULL AND amount BETWEEN lower_amount AND upper_amount) AS n_kept
FROM judged LEFT JOIN bounds USING (source_file) GROUP BY source_file
"""


def trim_loss_by_scenario(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much data trimming would remove from each fraud scenario."""
    return cleaning.trim_loss_by_scenario(inputs.read_raw_records(spark, data_dir))


TRIM_LOSS_BY_SCENARIO_SQL = f"""
WITH {RECORD_CTES}
SELECT tx_fraud_scenario, count(*) AS n_clean,
       count(*) FILTER (tx_amount < lower_amount) AS n_below, count(*) FILTER (tx_amount > upper_amount) AS n_above,
       (n_below + n_above) / n_clean AS lost_share,
       coalesce(sum(tx_amount) FILTER (tx_amount NOT BETWEEN lower_amount AND upper_amount), 0) AS lost_amount
FROM clean JOIN bounds USING (source_file) GROUP BY tx_fraud_scenario
"""


def iterative_amount_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each file's inlier amount range by sigma clipping until no outliers remain."""
    return clipping.clip_amounts(inputs.read_raw_records(spark, data_dir))


ITERATIVE_AMOUNT_CLIPPING_SQL = f"""
WITH RECURSIVE {RECORD_CTES},
clipping AS (
  SELECT source_file, tx_amount, 0 AS n_rounds FROM wide WHERE tx_amount IS NOT NULL
  UNION ALL
  SELECT source_file, tx_amount, n_rounds + 1
  FROM (SELECT *, abs(tx_amount - avg(tx_amount) OVER one_file) > 3 * stddev_samp(tx_amount) OVER one_file
                  AND min(tx_amount) OVER one_file < max(tx_amount) OVER one_file AS is_outlier
        FROM clipping WINDOW one_file AS (PARTITION BY source_file))
  QUALIFY bool_or(is_outlier) OVER (PARTITION BY source_file) AND NOT is_outlier)
SELECT source_file, max(count(*)) OVER (PARTITION BY source_file) AS n_amounts, count(*) AS n_kept,
       min(tx_amount) AS min_kept, max(tx_amount) AS max_kept, avg(tx_amount) AS mean_kept, n_rounds
FROM clipping GROUP BY source_file, n_rounds
QUALIFY n_rounds = max(n_rounds) OVER (PARTITION BY source_file)
"""


def repair_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair day numbers, zero amounts and fraud flags, write all records to Parquet, and return the stored table."""
    return write_table(
        repair.repair_records(inputs.read_raw_records(spark, data_dir)),
        new_scratch_path(spark, "repaired"),
    )


REPAIR_TRANSACTIONS_SQL = f"""
WITH {RECORD_CTES},
repaired AS (
  SELECT *, coalesce({DERIVED_DAY_SQL}, tx_time_days) AS new_day,
         CASE WHEN tx_amount = 0 THEN 0.01 ELSE tx_amount END AS new_amount,
         coalesce(CAST(tx_fraud_scenario > 0 AS BIGINT), tx_fraud) AS new_flag
  FROM wide)
SELECT source_file, tranaction_id AS transaction_id, tx_datetime, customer_id, terminal_id, new_amount AS tx_amount,
       tx_time_seconds, new_day AS tx_time_days, new_flag AS tx_fraud, tx_fraud_scenario,
       new_day IS DISTINCT FROM repaired.tx_time_days AS day_fixed,
       new_amount IS DISTINCT FROM repaired.tx_amount AS amount_fixed,
       new_flag IS DISTINCT FROM repaired.tx_fraud AS flag_fixed
FROM repaired
"""


def restore_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records with unparseable or shifted timestamps, along with the time derived from elapsed seconds."""
    return repair.restore_event_times(inputs.read_raw_records(spark, data_dir))


RESTORE_EVENT_TIMES_SQL = f"""
WITH {RECORD_CTES},
origins AS (
  SELECT source_file, tx_datetime - to_seconds(tx_time_seconds) AS origin
  FROM typed WHERE origin IS NOT NULL GROUP BY source_file, origin
  QUALIFY row_number() OVER (PARTITION BY source_file ORDER BY count(*) DESC, origin) = 1)
SELECT source_file, id_text AS tranaction_id, time_text AS tx_datetime,
       origin + to_seconds(tx_time_seconds) AS restored_time,
       date_diff('second', restored_time, typed.tx_datetime) AS shift_seconds
FROM typed JOIN origins USING (source_file)
WHERE restored_time IS NOT NULL AND typed.tx_datetime IS DISTINCT FROM restored_time
"""
