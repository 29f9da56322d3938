"""Reports on fraud patterns in the payment feed."""

from pyspark.sql import DataFrame, SparkSession

from paysift.operators import fraud_patterns, networks, outliers, sketches
from paysift.plans import inputs


def customer_fraud_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fraud per customer, comparing mean fraudulent and legitimate amounts."""
    return fraud_patterns.customer_fraud_profile(inputs.read_payments(spark, data_dir))


CUSTOMER_FRAUD_PROFILE_SQL = """
SELECT customer_id, count(*) AS n_payments, count(*) FILTER (fraud) AS n_fraud,
       count(DISTINCT terminal_id) FILTER (fraud) AS n_fraud_terminals,
       avg(tx_amount) FILTER (tx_fraud_scenario = 0) AS mean_legit_amount,
       avg(tx_amount) FILTER (fraud) AS mean_fraud_amount,
       min(tx_datetime) FILTER (fraud) AS first_fraud_at, max(tx_datetime) FILTER (fraud) AS last_fraud_at
FROM (SELECT *, tx_fraud_scenario > 0 AS fraud FROM payments) GROUP BY customer_id
"""


def fraud_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of all fraud from the top 1%, 5%, 10% and 25% of terminals and customers by fraud count."""
    return fraud_patterns.fraud_concentration(inputs.read_payments(spark, data_dir))


FRAUD_CONCENTRATION_SQL = " UNION ALL ".join(
    f"""SELECT '{key_kind}' AS key_kind, {pct} AS top_pct, count(*) FILTER (top) AS n_keys,
               CAST(coalesce(sum(fraud) FILTER (top), 0) AS BIGINT) AS n_fraud,
               n_fraud / nullif(sum(fraud), 0) AS fraud_share, sum(n) FILTER (top) / sum(n) AS payment_share
        FROM (SELECT *, row_number() OVER (ORDER BY fraud DESC, id) <= (count(*) OVER () * {pct} + 99) // 100 AS top
              FROM (SELECT {key_kind}_id AS id, count(*) FILTER (tx_fraud_scenario > 0) AS fraud, count(*) AS n
                    FROM payments WHERE id IS NOT NULL GROUP BY id))"""
    for key_kind in ("terminal", "customer")
    for pct in (1, 5, 10, 25)
)


def terminal_fraud_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each terminal's fraudulent payments into episodes, with affected customer counts and total loss."""
    return fraud_patterns.terminal_fraud_episodes(inputs.read_payments(spark, data_dir))


TERMINAL_FRAUD_EPISODES_SQL = """
WITH fraud AS (
  SELECT *, tx_datetime > lag(tx_datetime) OVER (PARTITION BY terminal_id ORDER BY tx_datetime) + INTERVAL 7 DAY
            AS opens
  FROM payments WHERE tx_fraud_scenario > 0 AND terminal_id IS NOT NULL AND tx_datetime IS NOT NULL),
episodes AS (
  SELECT terminal_id, min(tx_datetime) AS started_at, max(tx_datetime) AS ended_at, count(*) AS n_fraud,
         count(DISTINCT customer_id) AS n_customers, sum(tx_amount) AS fraud_amount
  FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY terminal_id ORDER BY tx_datetime) AS episode FROM fraud)
  GROUP BY terminal_id, episode)
SELECT *, (SELECT count(*) FROM payments p
           WHERE p.terminal_id = e.terminal_id AND p.tx_datetime BETWEEN started_at AND ended_at) AS n_payments
FROM episodes e
"""


def daily_fraud_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily volume, fraud loss and trailing fraud rate, including outage days with no payments."""
    return fraud_patterns.daily_fraud_trend(inputs.read_payments(spark, data_dir))


DAILY_FRAUD_TREND_SQL = """
WITH calendar AS (
  SELECT unnest(generate_series(min(tx_datetime)::DATE, max(tx_datetime)::DATE, INTERVAL 1 DAY))::DATE AS tx_date
  FROM payments),
daily AS (
  SELECT tx_date, count(tx_datetime) AS n_payments, count(tx_fraud_scenario) AS n_labelled,
         count(*) FILTER (tx_fraud_scenario > 0) AS n_fraud,
         coalesce(sum(tx_amount) FILTER (tx_fraud_scenario > 0), 0) AS fraud_amount
  FROM calendar LEFT JOIN payments ON tx_datetime::DATE = tx_date GROUP BY tx_date)
SELECT *, sum(n_fraud) OVER week / nullif(sum(n_labelled) OVER week, 0) AS fraud_rate_7d
FROM daily WINDOW week AS (ORDER BY tx_date ROWS 6 PRECEDING)
"""


def peak_load_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's peak load with the planned capacity of 400 requests per second."""
    return fraud_patterns.peak_load_by_day(inputs.read_payments(spark, data_dir))


PEAK_LOAD_BY_DAY_SQL = """
SELECT moment::DATE AS tx_date, CAST(sum(n) AS BIGINT) AS n_payments, max(n) AS peak_load,
       first(moment ORDER BY n DESC, moment) AS peak_at, count(*) FILTER (n > 400) AS n_seconds_over
FROM (SELECT date_trunc('second', tx_datetime) AS moment, count(*) AS n
      FROM payments WHERE tx_datetime IS NOT NULL GROUP BY moment)
GROUP BY tx_date
"""


def fraud_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers and terminals linked by fraudulent payments into connected components."""
    return networks.find_fraud_rings(inputs.read_payments(spark, data_dir))


FRAUD_RINGS_SQL = """
WITH RECURSIVE links AS (
  SELECT DISTINCT customer_id, terminal_id FROM payments WHERE tx_fraud_scenario > 0 AND terminal_id IS NOT NULL),
edges AS (
  SELECT 'customer' AS kind, customer_id AS id, 'terminal' AS to_kind, terminal_id AS to_id FROM links
  UNION ALL SELECT 'terminal', terminal_id, 'customer', customer_id FROM links),
reached AS (
  SELECT 'customer' AS kind, customer_id AS id, customer_id AS origin FROM links
  UNION SELECT to_kind, to_id, origin FROM reached JOIN edges USING (kind, id))
SELECT *, count(*) FILTER (node_kind = 'customer') OVER ring AS n_customers,
       count(*) FILTER (node_kind = 'terminal') OVER ring AS n_terminals
FROM (SELECT kind AS node_kind, id AS node_id, min(origin) AS ring_id FROM reached GROUP BY ALL)
WINDOW ring AS (PARTITION BY ring_id)
"""


def fraud_risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate known fraud rates over the customer-terminal graph to identify exposed nodes early."""
    return networks.propagate_fraud_risk(inputs.read_payments(spark, data_dir))


FRAUD_RISK_PROPAGATION_SQL = """
WITH RECURSIVE used AS (SELECT * FROM payments WHERE terminal_id IS NOT NULL AND tx_fraud_scenario IS NOT NULL),
ends AS (
  SELECT 'customer' AS kind, customer_id AS id, 'terminal' AS other_kind, terminal_id AS other_id,
         CAST(tx_fraud_scenario > 0 AS DOUBLE) AS fraud FROM used
  UNION ALL SELECT 'terminal', terminal_id, 'customer', customer_id, CAST(tx_fraud_scenario > 0 AS DOUBLE) FROM used),
risks AS (
  SELECT kind AS node_kind, id AS node_id, avg(fraud) AS own_rate, avg(fraud) AS risk, 0 AS step FROM ends GROUP BY ALL
  UNION ALL
  SELECT kind, id, avg(fraud), avg(fraud) / 2 + avg(risk) / 2, step + 1
  FROM ends JOIN risks ON node_kind = other_kind AND node_id = other_id WHERE step < 10 GROUP BY kind, id, step)
SELECT * EXCLUDE (step) FROM risks WHERE step = 10
"""


def multivariate_outlier_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an unsupervised outlier score from each payment's amount, hour, terminal and customer history."""
    scored_df = outliers.score_outliers(inputs.read_payments(spark, data_dir))
    return scored_df.drop("tx_time_seconds", "received_at")


def approx_amount_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount percentiles per scenario, by month and overall."""
    return sketches.amount_percentiles(inputs.read_payments(spark, data_dir))


def approx_active_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of active customers and terminals, daily and over 30 days."""
    return sketches.estimate_active_keys(inputs.read_payments(spark, data_dir))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find terminals and customers that account for at least 1% of payments, such as gateways and placeholder IDs."""
    return sketches.heavy_hitters(inputs.read_payments(spark, data_dir))
