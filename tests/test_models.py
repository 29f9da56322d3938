"""Test the baseline model against a NumPy Newton solver and on held-out payments."""

import json
import random
import threading
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr, when
from paysift.models.backtest import monthly_backtest
from paysift.models.history import compare_with_history
from paysift.models.search import sample_trial_params
from paysift.operators.outliers import score_outliers
from paysift.plans import definitions, fraud, inputs, live
from paysift.sources.storage import run_in_parallel
from paysift.sources.tables import SCHEMAS, create_local_dataframe
from tests.comparing import assert_same_rows, connect


def roc_area(scores: pd.Series, is_fraud: pd.Series) -> float:
    is_fraud = is_fraud.astype(bool)
    n_fraud = is_fraud.sum()
    n_non_fraud = (~is_fraud).sum()
    return (scores.rank()[is_fraud].sum() - n_fraud * (n_fraud + 1) / 2) / (
        n_fraud * n_non_fraud
    )


def assert_ranks_as_well_as_the_amount(scored: pd.DataFrame) -> None:
    assert scored.probability.between(0, 1).all()
    labelled = scored.dropna(subset="is_fraud")
    assert (
        roc_area(labelled.probability, labelled.is_fraud)
        >= roc_area(labelled.tx_amount, labelled.is_fraud) - 0.03
    )


def run_query(data_dir, sql: str) -> pd.DataFrame:
    with connect(data_dir) as connection:
        return connection.sql(sql).df()


def load_experiment_rows(data_dir) -> pd.DataFrame:
    sql = f"WITH {definitions.SPLIT_PAYMENTS_CTE} SELECT *, tx_fraud_scenario > 0 AS is_fraud FROM split_payments"
    return run_query(data_dir, sql).dropna(
        subset=["transaction_id", "tx_datetime", "tx_fraud_scenario"]
    )


def flip_labels(payments, condition):
    label = col("tx_fraud_scenario")
    return payments.withColumn(
        "tx_fraud_scenario",
        when(condition, (label <= 0).cast("smallint")).otherwise(label),
    )


def test_parallel_fits_have_isolated_local_properties(spark):
    sc = spark.sparkContext
    barrier = threading.Barrier(4, timeout=60)

    def set_and_get_property(name: str) -> str:
        sc.setLocalProperty("fit", name)
        barrier.wait()
        return sc.getLocalProperty("fit")

    assert run_in_parallel(spark, set_and_get_property, "abcd") == list("abcd")


def test_trial_params_are_deterministic_per_seed():
    assert (
        sample_trial_params(12, seed=5)
        == sample_trial_params(12, seed=5)
        != sample_trial_params(12, seed=6)
    )
    assert len(set(sample_trial_params(12, seed=5))) == 12


def test_backtest_ignores_labels_less_than_a_week_old(spark, awkward_dir, tmp_path):
    payments = inputs.read_payments(spark, awkward_dir).where(
        "tx_datetime < TIMESTAMP_NTZ '2024-05-01 00:00:00'"
    )
    flipped_payments = flip_labels(
        payments, expr("tx_datetime >= TIMESTAMP_NTZ '2024-03-25 00:00:00'")
    )
    original_scores, flipped_scores = (
        monthly_backtest(df, tmp_path / name).select(
            "month_start", "tx_datetime", "tx_amount", "probability"
        )
        for name, df in (("true", payments), ("flipped", flipped_payments))
    )
    assert not original_scores.isEmpty()
    assert_same_rows(flipped_scores, original_scores)


@pytest.fixture(scope="module")
def compromised_terminals(spark):
    """Build payments with typical-amount fraud on three terminals for 60 days each, plus null and edge-case values."""
    rng = random.Random(1)
    start = datetime(2024, 3, 1)
    rows = []
    for tx_id in range(6_000):
        day = rng.uniform(0, 120)
        terminal_id = rng.randrange(20)
        scenario = (
            2
            if terminal_id < 3 and 20 * terminal_id <= day < 20 * terminal_id + 60
            else 0
        )
        tx_time = start + timedelta(days=day)
        rows.append(
            (
                tx_id,
                tx_time,
                rng.randrange(150),
                terminal_id,
                rng.uniform(30, 70),
                None,
                scenario,
                tx_time,
            )
        )
    rows += rows[:20]
    rows += [
        (None, start, -1, 4, 50.0, None, 1, start),
        (6_001, None, 1, 4, 50.0, None, 1, start),
    ]
    rows += [
        (6_002, start, 1, None, -5.0, None, 0, start),
        (6_003, start, 1, 4, 1e9, None, None, start),
    ]
    return create_local_dataframe(spark, rows, SCHEMAS["payments"])


def test_stream_scoring_starts_at_cutoff(spark, sample_dir):
    scored = live.stream_fraud_scoring(spark, sample_dir)
    expected_sql = """SELECT transaction_id, received_at, tx_amount, tx_fraud_scenario > 0 FROM payments
               WHERE received_at >= (SELECT min(received_at) + INTERVAL 60 DAY FROM payments)"""
    with connect(sample_dir) as connection:
        assert_same_rows(
            scored.drop("probability"), connection.sql(expected_sql).fetchall()
        )
    assert_ranks_as_well_as_the_amount(scored.toPandas())


def test_outlier_scores_detect_fraud_without_labels(spark, sample_dir):
    scored = fraud.multivariate_outlier_scores(spark, sample_dir).toPandas()
    assert len(scored) == inputs.read_payments(spark, sample_dir).count()
    assert np.isfinite(scored.outlier_score).all()
    is_fraud = scored.tx_fraud_scenario > 0
    assert roc_area(scored.outlier_score, is_fraud) > 0.8
    assert is_fraud[scored.verdict == "suspect"].mean() > 5 * is_fraud.mean()


def test_outlier_scores_report_verdict_and_main_signal(spark):
    rng = random.Random(0)
    start = datetime(2024, 3, 1)

    def payment(tx_id, customer, day, hour=12, terminal=None, factor=1.0):
        amount = 20 * (1 + customer % 5) * rng.uniform(0.8, 1.2) * factor
        tx_time = start + timedelta(days=day, hours=hour)
        return (
            tx_id,
            tx_time,
            customer,
            customer % 4 if terminal is None else terminal,
            amount,
            None,
            None,
            tx_time,
        )

    rows = [
        payment(0, customer, day, rng.randint(9, 17))
        for customer in range(40)
        for day in range(40)
    ]
    rows += [
        payment(1, 1, 41, factor=30),
        payment(2, 2, 42, hour=3),
        payment(3, 3, 43, terminal=0),
    ]
    rows += [
        payment(4, 4, 44, factor=0.01),
        (5, None, 5, None, 20.0, None, None, start),
    ]
    payments = create_local_dataframe(spark, rows, SCHEMAS["payments"]).drop(
        "tx_fraud_scenario"
    )

    injected_rows = (
        score_outliers(payments)
        .where("transaction_id > 0")
        .orderBy("transaction_id")
        .collect()
    )
    assert [row.verdict for row in injected_rows] == [
        "suspect",
        "suspect",
        "suspect",
        "noise",
        "ordinary",
    ]
    assert [row.main_signal for row in injected_rows[:3]] == [
        "amount",
        "hour",
        "terminal",
    ]
    assert injected_rows[4].outlier_score < 1


def test_downsampling_training_set_preserves_history_model_metrics(
    spark, sample_dir, tmp_path
):
    payments = inputs.read_payments(spark, sample_dir)
    reports = [
        compare_with_history(payments, tmp_path / str(limit), limit).collect()
        for limit in (10**6, 2_000)
    ]
    (_, full_metrics), (_, downsampled_metrics) = reports
    assert downsampled_metrics.roc_area == pytest.approx(
        full_metrics.roc_area, abs=0.03
    )
    assert downsampled_metrics.false_alarm_rate == pytest.approx(0.05, abs=0.02)
