"""Reports that run a streaming job over all available input and read back its stored output."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from paysift.functions.times import to_epoch_micros, micros
from paysift.models.baseline import MODEL_FILE, train_on_all
from paysift.plans import inputs
from paysift.plans.definitions import DERIVED_DAY_SQL, RECORD_CTES
from paysift.sources.scratch import new_scratch_path
from paysift.sources.storage import join_path
from paysift.sources.tables import stream_table
from paysift.streaming import alerts, bursts, latest, monitors, outcomes, scoring

# Initial period of the feed used to train the model, which then scores the remaining payments.
TRAINING_PERIOD = timedelta(days=60)


def _read_payments_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "payments")


def stream_defect_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality violations per payment date."""
    lines_df = stream_table(spark, data_dir, "tx_lines")
    return monitors.defect_monitor(
        lines_df, new_scratch_path(spark, "defects")
    ).catch_up()


STREAM_DEFECT_MONITOR_SQL = f"""
WITH {RECORD_CTES}
SELECT tx_datetime::DATE AS tx_date, count(*) AS n_records, count(*) FILTER (customer_id < 0) AS n_unknown_customer,
       count(*) FILTER (terminal_text = '') AS n_blank_terminal, count(*) FILTER (tx_amount IS NULL) AS n_bad_amount,
       count(*) FILTER (tx_time_days <> {DERIVED_DAY_SQL}) AS n_day_mismatch
FROM wide GROUP BY tx_date
"""


def stream_hourly_fraud_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payments and fraud loss per hour, excluding rows that arrived more than a day late."""
    return monitors.hourly_fraud_totals(
        _read_payments_stream(spark, data_dir), new_scratch_path(spark, "hourly")
    ).catch_up()


STREAM_HOURLY_FRAUD_TOTALS_SQL = """
SELECT date_trunc('hour', tx_datetime) AS hour_start, count(*) FILTER (NOT late) AS n_payments,
       coalesce(sum(tx_amount) FILTER (NOT late), 0) AS total_amount, count(*) FILTER (NOT late AND fraud) AS n_fraud,
       coalesce(sum(tx_amount) FILTER (NOT late AND fraud), 0) AS fraud_amount, count(*) FILTER (late) AS n_late
FROM (SELECT *, received_at > tx_datetime + INTERVAL 24 HOUR AS late, tx_fraud_scenario > 0 AS fraud FROM payments)
WHERE tx_datetime IS NOT NULL GROUP BY hour_start
"""


def stream_customer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each customer's spending profile."""
    return monitors.customer_profiles(
        _read_payments_stream(spark, data_dir), new_scratch_path(spark, "profiles")
    ).catch_up()


STREAM_CUSTOMER_PROFILES_SQL = """
SELECT customer_id, count(*) AS n_payments, avg(tx_amount) AS mean_amount, stddev_samp(tx_amount) AS stddev_amount,
       max(tx_amount) AS max_amount, max(tx_datetime) AS last_time,
       first(tx_amount ORDER BY tx_datetime DESC, tx_amount DESC) FILTER (tx_datetime IS NOT NULL) AS last_amount
FROM payments GROUP BY customer_id
"""


def stream_latest_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate payments by transaction ID, keeping the latest version."""
    return latest.latest_payments(
        _read_payments_stream(spark, data_dir), new_scratch_path(spark, "latest")
    ).catch_up()


STREAM_LATEST_PAYMENTS_SQL = """
SELECT *, count(*) OVER (PARTITION BY transaction_id) AS n_deliveries FROM payments WHERE transaction_id IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY transaction_id
  ORDER BY received_at DESC, tx_amount DESC, tx_fraud_scenario DESC NULLS LAST, tx_datetime DESC NULLS LAST,
           customer_id DESC, terminal_id DESC NULLS LAST, tx_time_seconds DESC NULLS LAST) = 1
"""


def stream_terminal_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 7-day sliding windows in which a terminal appears compromised."""
    return alerts.terminal_alerts(
        _read_payments_stream(spark, data_dir), new_scratch_path(spark, "alerts")
    ).catch_up()


STREAM_TERMINAL_ALERTS_SQL = """
SELECT terminal_id, CAST(tx_datetime::DATE - back::INT AS TIMESTAMP) AS span_start, count(*) AS n_payments,
       count(*) FILTER (tx_fraud_scenario > 0) AS n_fraud, sum(tx_amount) FILTER (tx_fraud_scenario > 0) AS fraud_amount
FROM payments, range(7) AS days(back)
WHERE terminal_id IS NOT NULL AND tx_datetime IS NOT NULL AND tx_fraud_scenario IS NOT NULL
GROUP BY terminal_id, span_start HAVING n_fraud >= 3 AND 5 * n_fraud >= n_payments
"""


def stream_customer_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of rapid payments by the same customer."""
    return bursts.customer_bursts(
        _read_payments_stream(spark, data_dir), new_scratch_path(spark, "bursts")
    ).catch_up()


STREAM_CUSTOMER_BURSTS_SQL = """
WITH timed AS (
  SELECT *, tx_datetime > lag(tx_datetime) OVER (PARTITION BY customer_id ORDER BY tx_datetime) + INTERVAL 600 SECOND
            AS opens
  FROM payments WHERE tx_datetime IS NOT NULL)
SELECT customer_id, min(tx_datetime) AS started_at, max(tx_datetime) AS ended_at, count(*) AS n_payments,
       sum(tx_amount) AS total_amount, count(DISTINCT terminal_id) AS n_terminals
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY customer_id ORDER BY tx_datetime) AS burst FROM timed)
GROUP BY customer_id, burst HAVING count(*) >= 3
"""


def stream_score_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-join each payment to the scores produced within one minute of its arrival."""
    payments_df = _read_payments_stream(spark, data_dir)
    scores_df = stream_table(spark, data_dir, "tx_scores")
    return outcomes.score_outcomes(
        payments_df, scores_df, new_scratch_path(spark, "outcomes")
    ).catch_up()


STREAM_SCORE_OUTCOMES_SQL = """
SELECT p.transaction_id, received_at, tx_amount, model_name, score,
       (epoch_us(scored_at) - epoch_us(received_at)) // 1000 AS lag_ms
FROM payments p LEFT JOIN tx_scores s
  ON s.transaction_id = p.transaction_id AND score IS NOT NULL
 AND scored_at BETWEEN received_at AND received_at + INTERVAL 60 SECOND
"""


def stream_fraud_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on the feed's first 60 days, then score later payments as they arrive."""
    output_dir = new_scratch_path(spark, "live-scoring")
    model_path = join_path(output_dir, MODEL_FILE)
    history_df = inputs.read_payments(spark, data_dir)
    received_micros = to_epoch_micros(col("received_at"))
    cutoff = (history_df.agg(F.min(received_micros)).first()[0] or 0) + micros(
        TRAINING_PERIOD
    )

    train_on_all(history_df.filter(received_micros < cutoff), model_path)
    scored_df = scoring.fraud_scoring(
        _read_payments_stream(spark, data_dir).filter(received_micros >= cutoff),
        model_path,
        output_dir,
    ).catch_up()
    return scored_df.select(
        "transaction_id", "received_at", "tx_amount", "is_fraud", "probability"
    )
