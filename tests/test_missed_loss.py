"""Test missed fraud loss with many detectors and amounts of widely different magnitudes."""

from datetime import date, datetime

from pyspark.sql.functions import col, lit

from paysift.operators.evaluation import missed_fraud_loss
from paysift.sources.tables import create_local_dataframe
from tests.comparing import assert_same_rows

N_DETECTORS = 10_001


def test_reports_every_detector_without_losing_precision_on_small_amounts(spark):
    amounts = [1e18, 0.25, -3.0]
    payments = create_local_dataframe(
        spark,
        [
            (tx_id, datetime(2024, 3, 5), amount, 1)
            for tx_id, amount in enumerate(amounts)
        ],
        "transaction_id bigint, tx_datetime timestamp_ntz, tx_amount double, tx_fraud_scenario smallint",
    )
    scores = spark.range(N_DETECTORS).select(
        (col("id") % 4).alias("transaction_id"),
        col("id").cast("string").alias("model_name"),
        lit(0.5).alias("score"),
    )
    expected = []
    for detector in range(N_DETECTORS):
        missed = [
            amount for tx_id, amount in enumerate(amounts) if tx_id != detector % 4
        ]
        expected.append(
            (
                str(detector),
                date(2024, 3, 1),
                3,
                len(missed),
                sum(missed),
                sum(missed),
                sum(missed) > 5e5,
            )
        )
    assert_same_rows(missed_fraud_loss(payments, scores), expected)
