"""Expressions for the fraud label, the deterministic train/test split and alert evaluation metrics."""

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    conv,
    count_if,
    lit,
    md5,
    substring,
    try_divide,
    when,
)

# Detector performance targets. Recall matters more than precision, so beta is well above 1.
MAX_FALSE_ALARM_RATE = Fraction(1, 20)
MIN_PRECISION = Fraction(3, 10)
BETA = 3

# Transactions are hashed into buckets; the first 20% form the test set and the next 20% the validation set.
N_BUCKETS = 10_000
TEST_BUCKETS_END = 2_000
VALIDATION_BUCKETS_END = 4_000


def is_fraud() -> Column:
    """Return whether the scenario indicates fraud, or null for an unlabelled payment."""
    return col("tx_fraud_scenario") > 0


def assign_split_bucket(seed: int = 0) -> Column:
    """Assign a bucket from a seeded MD5 hash of the transaction ID, so other systems can reproduce the split."""
    digest = md5(concat(lit(f"{seed}:"), col("transaction_id").cast("string")))
    return (conv(substring(digest, 1, 8), 16, 10).cast("bigint") % N_BUCKETS).cast(
        "int"
    )


def assign_split_name(bucket: Column) -> Column:
    """Map a bucket to ``test`` or ``train``, or to ``unassigned`` if it is null."""
    return (
        when(bucket < TEST_BUCKETS_END, "test")
        .when(bucket.isNotNull(), "train")
        .otherwise("unassigned")
    )


def total(value: Column, condition: Column) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning 0 if none match."""
    return coalesce(F.sum(when(condition, value)), lit(0))


def confusion_counts(is_flagged: Column) -> list[Column]:
    """Return ``tp``, ``fp``, ``fn`` and ``tn`` aggregates over rows with ``n_fraud`` and ``n_other`` counts."""
    n_fraud = col("n_fraud")
    n_other = col("n_other")
    return [
        total(n_fraud, is_flagged).alias("tp"),
        total(n_other, is_flagged).alias("fp"),
        total(n_fraud, ~is_flagged).alias("fn"),
        total(n_other, ~is_flagged).alias("tn"),
    ]


def class_counts() -> list[Column]:
    """Return ``n_fraud`` and ``n_other`` aggregates over labelled payments."""
    return [
        count_if(is_fraud()).alias("n_fraud"),
        count_if(~is_fraud()).alias("n_other"),
    ]


def alert_rates() -> dict[str, Column]:
    """Compute precision, recall and false-alarm rate from the confusion counts; null where undefined."""
    tp, fp, fn, tn = (col(name) for name in ("tp", "fp", "fn", "tn"))
    return {
        "alert_precision": try_divide(tp, tp + fp),
        "fraud_recall": try_divide(tp, tp + fn),
        "false_alarm_rate": try_divide(fp, fp + tn),
    }


def f_beta(beta: int = BETA) -> Column:
    """Compute the F-beta score, weighting recall ``beta`` times as much as precision; null where undefined."""
    weighted_tp = col("tp") * (1 + beta**2)
    return try_divide(weighted_tp, weighted_tp + col("fn") * beta**2 + col("fp"))


def within_false_alarm_budget() -> Column:
    """Return whether the false-alarm rate is within budget, using integer arithmetic for an exact boundary."""
    fp, tn = col("fp"), col("tn")
    return (
        fp * MAX_FALSE_ALARM_RATE.denominator
        <= (fp + tn) * MAX_FALSE_ALARM_RATE.numerator
    )


def meets_min_precision() -> Column:
    """Return whether the confusion counts give a precision of at least ``MIN_PRECISION``."""
    tp, fp = col("tp"), col("fp")
    return tp * MIN_PRECISION.denominator >= (tp + fp) * MIN_PRECISION.numerator
