"""Random hyperparameter search for the baseline model."""

import json
import random
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from paysift.functions.fraud import BETA, TEST_BUCKETS_END, VALIDATION_BUCKETS_END
from paysift.models.baseline import experiment_rows, save_with_test_report
from paysift.models.logistic import FraudModel, TrainingSet, count_cases
from paysift.sources.storage import run_in_parallel
from paysift.sources.tables import create_local_dataframe

# Search ranges, each sampled on a log scale.
REG_PARAM_RANGE = (1e-5, 1e-1)
FRAUD_WEIGHT_RANGE = (1.0, 50.0)
FALSE_ALARM_BUDGET_RANGE = (0.002, 0.2)

_TRIAL_SCHEMA = "trial_no int, settings string, n_rows bigint, n_fraud bigint, tp bigint, fp bigint, f3 double, is_best boolean"


class TrialParams(NamedTuple):
    """Hyperparameters for one trial. The threshold is sampled as a false positive rate on the training set,
    because probability thresholds are not comparable across class weights."""

    penalty: float
    fraud_weight: float
    false_alarm_budget: Fraction


def sample_trial_params(n_trials: int, seed: int) -> list[TrialParams]:
    """Sample a Latin hypercube: split each range into ``n_trials`` strata and draw one value from each."""
    rng = random.Random(seed)

    def sample_log_uniform(low: float, high: float) -> list[float]:
        positions = [(stratum + rng.random()) / n_trials for stratum in range(n_trials)]
        rng.shuffle(positions)
        return [
            float(f"{low * (high / low) ** position:.3g}") for position in positions
        ]

    param_values = (
        sample_log_uniform(*REG_PARAM_RANGE),
        sample_log_uniform(*FRAUD_WEIGHT_RANGE),
        sample_log_uniform(*FALSE_ALARM_BUDGET_RANGE),
    )
    return [
        TrialParams(penalty, weight, Fraction(str(budget)))
        for penalty, weight, budget in zip(*param_values)
    ]


def random_search(
    payments: DataFrame, folder: str, n_trials: int = 12, seed: int = 0
) -> DataFrame:
    """Fit one model per sampled hyperparameter set and return each model's metrics on the validation buckets.

    The model with the highest F3 is saved in ``folder`` with its test metrics; ties go to the earliest trial.
    The test buckets are not used for training or model selection.
    """
    spark = payments.sparkSession
    bucket = col("bucket_no")
    split = (
        when(bucket < TEST_BUCKETS_END, "test")
        .when(bucket < VALIDATION_BUCKETS_END, "validate")
        .otherwise("fit")
    )
    cases = count_cases(experiment_rows(payments).withColumn("role", split), "role")
    training = TrainingSet(cases.filter(col("role") == "fit"))

    def run_trial(params: TrialParams) -> tuple[FraudModel, dict]:
        fitted = training.fit(params.penalty, params.fraud_weight)
        model = training.with_threshold(fitted, params.false_alarm_budget)
        return model, model.evaluate(cases.filter(col("role") == "validate"))

    trials = run_in_parallel(spark, run_trial, sample_trial_params(n_trials, seed))
    scores = [metrics[f"f{BETA}"] or 0.0 for _, metrics in trials]
    best_index = scores.index(max(scores))
    save_with_test_report(
        trials[best_index][0], cases.filter(col("role") == "test"), folder
    )

    rows = [
        (
            index + 1,
            json.dumps(model.settings | {"threshold": model.threshold}),
            sum(metrics[name] for name in ("tp", "fp", "fn", "tn")),
            metrics["tp"] + metrics["fn"],
            metrics["tp"],
            metrics["fp"],
            scores[index],
            index == best_index,
        )
        for index, (model, metrics) in enumerate(trials)
    ]
    return create_local_dataframe(spark, rows, _TRIAL_SCHEMA)
