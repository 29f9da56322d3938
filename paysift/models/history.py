"""Compare the baseline with a model that adds history features, to assess whether they justify their cost.

The baseline needs only the current payment at serving time. The history model also needs recent payments for
the customer and the terminal, but it can detect a compromised terminal whose amounts look normal.
"""

import logging
import math
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, ln, when, xxhash64

from paysift.functions.fraud import (
    BETA,
    is_fraud,
    assign_split_bucket,
    assign_split_name,
)
from paysift.models.baseline import REPORT_FILE
from paysift.models.logistic import (
    FEATURES,
    FraudModel,
    TrainingSet,
    log_amount,
    with_features,
)
from paysift.operators.evaluation import (
    compute_ranking_metrics,
    confusion_counts_by_threshold,
)
from paysift.operators.features import customer_spend_features, terminal_risk_features
from paysift.operators.lookups import checkpoint, checkpoint_with_metrics
from paysift.schema import UNKNOWN_TERMINAL
from paysift.sources.storage import Storage, run_in_parallel, join_path
from paysift.sources.tables import create_local_dataframe

log = logging.getLogger(__name__)

HISTORY_FEATURES = (
    "amount_vs_month",
    "week_vs_month",
    "payments_today",
    "risk_1d",
    "risk_7d",
    "risk_30d",
)
MODELS = {"baseline": FEATURES, "history": FEATURES + HISTORY_FEATURES}

# Fraud rates lie between 0 and 1 and need large coefficients, which the default regularization would shrink.
REG_PARAM = 1e-5

# Approximate limit on training rows per class for the history model.
MAX_ROWS_PER_CLASS = 500_000

_COUNT_COLUMNS = ("n_fraud", "n_other")
_REPORT_SCHEMA = (
    "model_name string, tp bigint, fp bigint, fn bigint, tn bigint, alert_precision double, fraud_recall double, "
    f"false_alarm_rate double, f{BETA} double, roc_area double, average_precision double"
)


def add_history_features(payments: DataFrame) -> DataFrame:
    """Add history features to payments that have a timestamp. Null terminal ids are grouped under terminal -1."""
    spend_features = {
        "amount_vs_month": log_amount("tx_amount") - log_amount("mean_30d"),
        "week_vs_month": log_amount("mean_7d") - log_amount("mean_30d"),
        "payments_today": ln("n_1d"),
    }
    with_spending = checkpoint(
        customer_spend_features(payments.fillna({"terminal_id": UNKNOWN_TERMINAL}))
        .withColumns(spend_features)
        .select(*payments.columns, *spend_features)
    )
    with_risks = terminal_risk_features(with_spending).select(
        *payments.columns, *HISTORY_FEATURES
    )
    return with_risks.fillna(0, HISTORY_FEATURES)


def compare_with_history(
    payments: DataFrame, folder: str, max_rows_per_class: int = MAX_ROWS_PER_CLASS
) -> DataFrame:
    """Fit both models on the training split and return their metrics on the fixed test set.

    All payments with a timestamp feed the history features, but test labels are masked to prevent leakage.
    The baseline is fitted on aggregated counts covering all training payments. History features make nearly every
    row unique, so for that model a class larger than ``max_rows_per_class`` is downsampled and upweighted.
    Both models, their thresholds for the false-alarm budget, and the report are saved in ``folder``.
    """
    spark = payments.sparkSession
    is_test = col("split_name") == "test"
    count_exprs = {name: F.sum(when(~is_test, col(name))) for name in _COUNT_COLUMNS}
    cases, class_sizes = checkpoint_with_metrics(
        _build_labelled_examples(payments), **count_exprs
    )
    training_cases = {
        "baseline": cases.filter(~is_test)
        .groupBy(*FEATURES)
        .agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS)),
        "history": _downsample_by_class(
            cases.filter(~is_test), class_sizes, max_rows_per_class
        ),
    }

    def train_and_evaluate(name: str) -> dict:
        training = TrainingSet(training_cases[name], MODELS[name])
        model = training.with_threshold(training.fit(REG_PARAM))
        model.save(spark, join_path(folder, f"{name}.json"))
        return {
            "model_name": name,
            **model.evaluate(cases.filter(is_test)),
            **_compute_ranking_metrics(model, cases.filter(is_test)),
        }

    reports = run_in_parallel(spark, train_and_evaluate, MODELS)
    Storage(spark).create_document(join_path(folder, REPORT_FILE), reports)
    log.info("On the test set: %s", reports)
    return create_local_dataframe(
        spark, [report.values() for report in reports], _REPORT_SCHEMA
    )


def _build_labelled_examples(payments: DataFrame) -> DataFrame:
    """Build one example per labelled payment with an id. ``draw`` is a hash of the id for deterministic sampling."""
    split = col("split_name")
    masked_payments = payments.withColumn(
        "split_name", assign_split_name(assign_split_bucket())
    ).select(
        "tx_datetime",
        "customer_id",
        "terminal_id",
        "tx_amount",
        "split_name",
        xxhash64("transaction_id").alias("draw"),
        when(split != "test", col("tx_fraud_scenario")).alias("tx_fraud_scenario"),
        is_fraud().cast("bigint").alias("n_fraud"),
    )
    return (
        with_features(add_history_features(masked_payments))
        .filter((split != "unassigned") & col("n_fraud").isNotNull())
        .select(
            split,
            "draw",
            *MODELS["history"],
            "n_fraud",
            (1 - col("n_fraud")).alias("n_other"),
        )
    )


def _downsample_by_class(
    cases: DataFrame, class_sizes: Mapping[str, int | None], most: int
) -> DataFrame:
    """Cap each class at roughly ``most`` rows, weighting the sampled rows by the inverse sampling rate."""
    strides = {
        name: max(1, math.ceil((size or 0) / most))
        for name, size in class_sizes.items()
    }
    stride = when(col("n_fraud") > 0, strides["n_fraud"]).otherwise(strides["n_other"])
    return cases.filter(col("draw") % stride == 0).withColumns(
        {name: col(name) * stride for name in _COUNT_COLUMNS}
    )


def _compute_ranking_metrics(
    model: FraudModel, cases: DataFrame
) -> dict[str, float | None]:
    confusion_counts = confusion_counts_by_threshold(
        cases.withColumn("probability", model.probability()), [], "probability"
    )
    return (
        compute_ranking_metrics(confusion_counts, [])
        .select("roc_area", "average_precision")
        .first()
        .asDict()
    )
