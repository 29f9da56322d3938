"""Reports that evaluate the external fraud detectors on the payment feed."""

from pyspark.sql import DataFrame, SparkSession

from paysift.operators import evaluation
from paysift.plans import inputs

# Defines ``scored`` (one row per labelled payment and detector) and ``curve`` (TP and FP counts per threshold).
_SCORED = """
scored AS (
  SELECT model_name, score, tx_fraud_scenario > 0 AS fraud
  FROM payments
  JOIN (SELECT transaction_id, model_name, max(score) AS score FROM tx_scores GROUP BY ALL) USING (transaction_id)
  WHERE score IS NOT NULL AND tx_fraud_scenario IS NOT NULL),
ranked AS (
  SELECT *, count(*) FILTER (fraud) OVER above AS tp, count(*) FILTER (NOT fraud) OVER above AS fp,
         count(*) FILTER (fraud) OVER model AS n_fraud, count(*) FILTER (NOT fraud) OVER model AS n_other,
         count(*) FILTER (NOT fraud) OVER (PARTITION BY model_name, score) AS n_tied
  FROM scored WINDOW model AS (PARTITION BY model_name), above AS (PARTITION BY model_name ORDER BY score DESC)),
curve AS (SELECT DISTINCT model_name, score AS threshold, tp, fp, n_fraud, n_other FROM ranked)
"""


def detector_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each detector against the quality targets at an alert threshold of 0.5."""
    return evaluation.detector_quality(
        inputs.read_payments(spark, data_dir), inputs.read_scores(spark, data_dir)
    )


DETECTOR_QUALITY_SQL = f"""
WITH {_SCORED}
SELECT model_name,
       count(*) FILTER (fraud AND score >= 0.5) AS tp, count(*) FILTER (NOT fraud AND score >= 0.5) AS fp,
       count(*) FILTER (fraud AND score < 0.5) AS fn, count(*) FILTER (NOT fraud AND score < 0.5) AS tn,
       tp / nullif(tp + fp, 0) AS alert_precision, tp / nullif(tp + fn, 0) AS fraud_recall,
       fp / nullif(fp + tn, 0) AS false_alarm_rate,
       2 * tp / nullif(2 * tp + fn + fp, 0) AS f1, 10 * tp / nullif(10 * tp + 9 * fn + fp, 0) AS f3,
       17 * tp / nullif(17 * tp + 16 * fn + fp, 0) AS f4,
       coalesce(alert_precision >= 0.3 AND false_alarm_rate <= 0.05, false) AS meets_goals
FROM scored GROUP BY model_name
"""


def operating_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold with the highest recall that meets the quality targets, per detector."""
    return evaluation.operating_threshold(
        inputs.read_payments(spark, data_dir), inputs.read_scores(spark, data_dir)
    )


OPERATING_THRESHOLD_SQL = f"""
WITH {_SCORED},
best AS (
  SELECT model_name, threshold, tp, fp FROM curve WHERE 10 * tp >= 3 * (tp + fp) AND 20 * fp <= n_other
  QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY tp DESC, threshold DESC) = 1)
SELECT model_name, n_fraud + n_other AS n_rows, n_fraud, threshold, tp, fp, tp / n_fraud AS fraud_recall
FROM (SELECT DISTINCT model_name, n_fraud, n_other FROM curve) LEFT JOIN best USING (model_name)
"""


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each detector's precision, recall and false positive rate at every threshold."""
    return evaluation.precision_recall_curve(
        inputs.read_payments(spark, data_dir), inputs.read_scores(spark, data_dir)
    )


PRECISION_RECALL_CURVE_SQL = f"""
WITH {_SCORED}
SELECT model_name, threshold, tp, fp, tp / (tp + fp) AS alert_precision, tp / nullif(n_fraud, 0) AS fraud_recall,
       fp / nullif(n_other, 0) AS false_alarm_rate
FROM curve
"""


def ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each detector's exact ROC AUC and average precision."""
    return evaluation.ranking_quality(
        inputs.read_payments(spark, data_dir), inputs.read_scores(spark, data_dir)
    )


RANKING_QUALITY_SQL = f"""
WITH {_SCORED}
SELECT model_name, count(*) AS n_rows, n_fraud,
       avg((n_other - fp + n_tied / 2) / nullif(n_other, 0)) FILTER (fraud) AS roc_area,
       avg(tp / (tp + fp)) FILTER (fraud) AS average_precision
FROM ranked GROUP BY model_name, n_fraud
"""


def missed_fraud_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly customer loss from missed fraud per detector, flagging cumulative loss over the 500,000 limit."""
    return evaluation.missed_fraud_loss(
        inputs.read_payments(spark, data_dir), inputs.read_scores(spark, data_dir)
    )


MISSED_FRAUD_LOSS_SQL = """
WITH judged AS (
  SELECT model_name, date_trunc('month', tx_datetime)::DATE AS month_start, tx_amount,
         NOT EXISTS (SELECT 1 FROM tx_scores s
                     WHERE s.model_name = m.model_name AND s.transaction_id = p.transaction_id
                       AND score >= 0.5) AS missed
  FROM payments p, (SELECT DISTINCT model_name FROM tx_scores) m
  WHERE tx_datetime IS NOT NULL AND tx_fraud_scenario > 0)
SELECT *, sum(missed_amount) OVER (PARTITION BY model_name ORDER BY month_start) AS missed_to_date,
       missed_to_date > 500000 AS over_limit
FROM (SELECT model_name, month_start, count(*) AS n_fraud, count(*) FILTER (missed) AS n_missed,
             coalesce(sum(tx_amount) FILTER (missed), 0) AS missed_amount
      FROM judged GROUP BY ALL)
"""
