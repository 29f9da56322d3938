"""Write jobs for cleaned data. Each plan writes to a new scratch folder and reads the output back."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from paysift.jobs import backfill, deliveries, exports, pseudonyms
from paysift.operators.cleaning import clean_transactions
from paysift.plans import inputs
from paysift.plans.definitions import (
    CLEAN_COLUMNS_SQL,
    VALIDATION_CTE,
    RECORD_CTES,
    build_record_ctes,
)
from paysift.sources.datasets import read_datasets
from paysift.sources.runs import RunSnapshot
from paysift.sources.scratch import new_scratch_path
from paysift.sources.tables import read_table

# Dummy secret that provides no security. The ``pseudonymise`` command reads a real secret from a file.
EXAMPLE_SECRET = "example-secret"

_ALL_LINES = """
all_lines AS (
  SELECT source_file, CAST(NULL AS TIMESTAMP) AS delivered_at, raw_line FROM tx_lines
  UNION ALL SELECT source_file, delivered_at, raw_line FROM tx_resent_lines)
"""


def write_run_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a snapshot of the cleaned records by run label and source file stem, and read it back."""
    snapshot = RunSnapshot(
        spark, new_scratch_path(spark, "runs"), datetime.now(timezone.utc)
    )
    snapshot.write(clean_transactions(inputs.read_raw_records(spark, data_dir)))
    return snapshot.read()


WRITE_RUN_SNAPSHOT_SQL = f"WITH {RECORD_CTES} SELECT replace(source_file, '.txt', '') AS source, {CLEAN_COLUMNS_SQL} FROM clean"


def write_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned records to one Parquet dataset per source file and read them back."""
    folder = new_scratch_path(spark, "datasets")
    return read_datasets(
        spark,
        folder,
        backfill.clean_into_datasets(
            inputs.read_raw_records(spark, data_dir), folder, trim=None
        ),
    )


WRITE_BY_SOURCE_SQL = f"WITH {RECORD_CTES} SELECT replace(source_file, '.txt', '.parquet') AS dataset, {CLEAN_COLUMNS_SQL} FROM clean"


def write_by_event_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned records partitioned by event month and return the monthly totals."""
    table = exports.store_by_event_month(
        inputs.read_raw_records(spark, data_dir), new_scratch_path(spark, "by-month")
    )
    return exports.compute_monthly_totals(table.read())


WRITE_BY_EVENT_MONTH_SQL = f"""
WITH {RECORD_CTES}
SELECT coalesce(strftime(tx_datetime, '%Y-%m'), 'unknown') AS event_month, count(*) AS n_rows,
       count(DISTINCT source_file) AS n_files, sum(tx_amount) AS total_amount
FROM clean GROUP BY event_month
"""


def quarantine_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the raw lines, write the accepted and rejected ones, and return the rejected lines with reasons."""
    return exports.quarantine(
        inputs.read_raw_lines(spark, data_dir), new_scratch_path(spark, "validated")
    ).rejected


QUARANTINE_REJECTED_LINES_SQL = f"""
WITH {RECORD_CTES}, {VALIDATION_CTE} SELECT source_file, raw_line, reason FROM judged WHERE reason IS NOT NULL
"""


def approx_trim_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare per-file retention under loose and tight approximate bounds, writing the rows within the tight bounds."""
    return exports.compare_approximate_trims(
        inputs.read_raw_records(spark, data_dir), new_scratch_path(spark, "trimmed")
    )


def export_pseudonymised_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the cleaned records with IDs replaced by HMAC tokens keyed with the example secret."""
    clean_df = clean_transactions(inputs.read_raw_records(spark, data_dir))
    return pseudonyms.export_pseudonymised(
        clean_df, new_scratch_path(spark, "export"), EXAMPLE_SECRET
    )


def _token_sql(kind: str) -> str:
    key = EXAMPLE_SECRET.encode().ljust(64, b"\0")
    inner_key, outer_key = (
        bytes(byte ^ pad for byte in key).hex() for pad in (0x36, 0x5C)
    )
    message = f"encode('{kind}:' || {kind}_id)"
    return f"sha256(unhex('{outer_key}') || unhex(sha256(unhex('{inner_key}') || {message}))) AS {kind}_token"


EXPORT_PSEUDONYMISED_TRANSACTIONS_SQL = f"""
WITH {RECORD_CTES}
SELECT source_file, {", ".join(map(_token_sql, pseudonyms.ID_KINDS))},
       tx_datetime, tx_amount, tx_time_seconds, tx_fraud_scenario
FROM clean
"""


def replace_resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the original files, overwrite the data of redelivered files, and return the cleaned table."""
    path = new_scratch_path(spark, "by-file")
    deliveries.replace_files(inputs.read_raw_lines(spark, data_dir), path)
    return deliveries.replace_files(
        read_table(spark, data_dir, "tx_resent_lines"), path
    ).read()


REPLACE_RESENT_FILES_SQL = f"""
WITH {_ALL_LINES},
current_lines AS (
  SELECT * FROM all_lines QUALIFY delivered_at IS NOT DISTINCT FROM max(delivered_at) OVER (PARTITION BY source_file)),
{build_record_ctes("current_lines")}
SELECT source_file, delivered_at, {CLEAN_COLUMNS_SQL} FROM clean
"""


def upsert_resent_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the original files, upsert later deliveries, and return one row per transaction ID."""
    transactions = deliveries.KeyedTransactions(spark, new_scratch_path(spark, "by-id"))
    transactions.merge(inputs.read_raw_lines(spark, data_dir))
    transactions.merge(read_table(spark, data_dir, "tx_resent_lines"))
    return transactions.read()


UPSERT_RESENT_TRANSACTIONS_SQL = f"""
WITH {_ALL_LINES}, {build_record_ctes("all_lines")}
SELECT source_file, delivered_at, {CLEAN_COLUMNS_SQL} FROM clean WHERE transaction_id IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY transaction_id ORDER BY delivered_at DESC NULLS LAST, source_file DESC, raw_line DESC) = 1
"""
