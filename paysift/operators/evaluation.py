"""Evaluate fraud detectors against labelled payments.

Each payment takes the detector's maximum score for its transaction id. Unlabelled and unscored
payments are excluded unless stated otherwise. Payments are not deduplicated.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    floor,
    inline,
    lit,
    log2,
    max_by,
    signum,
    struct,
    try_divide,
    when,
)

from paysift.functions.fraud import (
    alert_rates,
    class_counts,
    confusion_counts,
    f_beta,
    is_fraud,
    meets_min_precision,
    total,
    within_false_alarm_budget,
)
from paysift.functions.times import truncate_to_month
from paysift.operators.features import assign_splits
from paysift.operators.lookups import checkpoint
from paysift.operators.running import running_totals
from paysift.operators.summaries import summary_rows

ALERT_SCORE = 0.5
LOSS_LIMIT = 500_000

_BITS_PER_SIZE_CLASS = 8


def join_scores_with_labels(payments: DataFrame, scores: DataFrame) -> DataFrame:
    """Return the ``score`` and the ``n_fraud`` and ``n_other`` payment counts per detector and transaction id.

    Both sides are aggregated before the join, so duplicates and retries cause neither fan-out nor skew.
    """
    labels = payments.dropna(subset=["transaction_id", "tx_fraud_scenario"]).groupBy(
        "transaction_id"
    )
    grouped_scores = scores.filter(col("score").isNotNull()).groupBy(
        "transaction_id", "model_name"
    )
    return grouped_scores.agg(F.max("score").alias("score")).join(
        labels.agg(*class_counts()), "transaction_id"
    )


def confusion_counts_by_threshold(
    scored: DataFrame, group_cols: Sequence[str], score_col: str
) -> DataFrame:
    """Compute confusion counts with each distinct score as the ``threshold``; scores at or above it are flagged.

    ``scored`` holds payment counts in ``n_fraud`` and ``n_other``. In the result, these columns count
    the payments whose score equals the threshold.
    """
    score_counts = scored.groupBy(*group_cols, col(score_col).alias("threshold")).agg(
        F.sum("n_fraud").alias("n_fraud"), F.sum("n_other").alias("n_other")
    )
    tp = col("running_n_fraud")
    fp = col("running_n_other")
    return running_totals(
        score_counts, group_cols, [desc("threshold")], ["n_fraud", "n_other"]
    ).select(
        *score_counts.columns,
        tp.alias("tp"),
        fp.alias("fp"),
        (col("total_n_fraud") - tp).alias("fn"),
        (col("total_n_other") - fp).alias("tn"),
    )


def _detector_thresholds(payments: DataFrame, scores: DataFrame) -> DataFrame:
    return confusion_counts_by_threshold(
        join_scores_with_labels(payments, scores), ["model_name"], "score"
    )


def detector_quality(
    payments: DataFrame, scores: DataFrame, threshold: float = ALERT_SCORE
) -> DataFrame:
    """Return each detector's confusion counts, rates and F-scores at ``threshold``, and whether it meets the goals."""
    rates_defined = (col("tp") + col("fp") > 0) & (col("fp") + col("tn") > 0)
    return (
        join_scores_with_labels(payments, scores)
        .groupBy("model_name")
        .agg(*confusion_counts(col("score") >= threshold))
        .withColumns(
            {
                **alert_rates(),
                **{f"f{beta}": f_beta(beta) for beta in (1, 3, 4)},
                "meets_goals": rates_defined
                & meets_min_precision()
                & within_false_alarm_budget(),
            }
        )
    )


def precision_recall_curve(payments: DataFrame, scores: DataFrame) -> DataFrame:
    """Compute each detector's precision, recall and false positive rate at each of its distinct scores."""
    rates = (rate.alias(name) for name, rate in alert_rates().items())
    return _detector_thresholds(payments, scores).select(
        "model_name", "threshold", "tp", "fp", *rates
    )


def operating_threshold(payments: DataFrame, scores: DataFrame) -> DataFrame:
    """Select each detector's threshold with the best recall that meets the goals; ties go to the highest threshold."""
    candidate = when(
        meets_min_precision() & within_false_alarm_budget(),
        struct("tp", "threshold", "fp"),
    )
    return (
        _detector_thresholds(payments, scores)
        .groupBy("model_name")
        .agg(
            F.sum(col("n_fraud") + col("n_other")).alias("n_rows"),
            F.sum("n_fraud").alias("n_fraud"),
            F.max(candidate).alias("best"),
        )
        .select(
            "model_name",
            "n_rows",
            "n_fraud",
            "best.threshold",
            "best.tp",
            "best.fp",
            try_divide("best.tp", "n_fraud").alias("fraud_recall"),
        )
    )


def compute_ranking_metrics(
    thresholds: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute exact ROC AUC (ties count half) and average precision from :func:`confusion_counts_by_threshold`."""
    n_fraud = col("n_fraud").cast("double")
    concordant_pairs = F.sum(n_fraud * (col("tn") + col("n_other") / 2))
    return thresholds.groupBy(*group_cols).agg(
        F.sum(col("n_fraud") + col("n_other")).alias("n_rows"),
        F.sum("n_fraud").alias("n_fraud"),
        try_divide(concordant_pairs, F.sum(n_fraud) * F.sum("n_other")).alias(
            "roc_area"
        ),
        try_divide(
            F.sum(n_fraud * alert_rates()["alert_precision"]), F.sum(n_fraud)
        ).alias("average_precision"),
    )


def ranking_quality(payments: DataFrame, scores: DataFrame) -> DataFrame:
    """Compute threshold-independent ranking metrics for each detector."""
    return compute_ranking_metrics(
        _detector_thresholds(payments, scores), ["model_name"]
    )


def missed_fraud_loss(
    payments: DataFrame,
    scores: DataFrame,
    threshold: float = ALERT_SCORE,
    loss_limit: float = LOSS_LIMIT,
) -> DataFrame:
    """Compute each detector's monthly and cumulative loss from missed fraud. Unscored fraud counts as missed.

    Detected fraud is subtracted from the monthly totals to avoid cross joining detectors with fraud payments.
    Amounts are subtracted within magnitude buckets, so floating-point error in huge values cannot erase small ones.
    """
    amount = col("tx_amount")
    bucket_cols = ["month_start", "size_class"]
    size_class = struct(
        signum(amount), floor(log2(F.abs(amount)) / _BITS_PER_SIZE_CLASS)
    )
    fraud = checkpoint(
        payments.filter(is_fraud() & col("tx_datetime").isNotNull())
        .groupBy(
            "transaction_id",
            truncate_to_month(col("tx_datetime")).alias("month_start"),
            size_class.alias("size_class"),
        )
        .agg(count("*").alias("n"), F.sum(amount).alias("amount"))
    )
    alerts = (
        scores.filter(col("score") >= threshold)
        .select("transaction_id", "model_name")
        .distinct()
    )
    detected = (
        fraud.join(alerts, "transaction_id")
        .groupBy("model_name", *bucket_cols)
        .agg(F.sum("n").alias("n_caught"), F.sum("amount").alias("caught_amount"))
    )
    totals = fraud.groupBy(*bucket_cols).agg(
        F.sum("n").alias("n"), F.sum("amount").alias("amount")
    )
    n_missed = col("n") - col("n_caught")
    cumulative_window = Window.partitionBy("model_name").orderBy("month_start")
    return (
        scores.select("model_name")
        .distinct()
        .withColumn("totals", totals.agg(collect_list(struct("*"))).scalar())
        .select("model_name", inline("totals"))
        .join(detected, ["model_name", *bucket_cols], "left")
        .fillna(0, ["n_caught", "caught_amount"])
        .groupBy("model_name", "month_start")
        .agg(
            F.sum("n").alias("n_fraud"),
            F.sum(n_missed).alias("n_missed"),
            total(col("amount") - col("caught_amount"), n_missed > 0).alias(
                "missed_amount"
            ),
        )
        .withColumn("missed_to_date", F.sum("missed_amount").over(cumulative_window))
        .withColumn("over_limit", col("missed_to_date") > loss_limit)
    )


def amount_rule_baseline(payments: DataFrame) -> DataFrame:
    """Fit an amount threshold within the false-alarm budget and evaluate it on the train and test splits.

    A model is only worth running if it beats this baseline. The threshold maximises F3 on the training split.
    The result is empty if every threshold exceeds the budget.
    """
    labelled = assign_splits(
        payments.dropna(subset=["transaction_id", "tx_fraud_scenario"])
    )
    amount_counts = checkpoint(
        labelled.groupBy("split_name", "tx_amount").agg(*class_counts())
    )
    best_threshold = (
        confusion_counts_by_threshold(
            amount_counts.filter(col("split_name") == "train"),
            ["split_name"],
            "tx_amount",
        )
        .filter(within_false_alarm_budget())
        .agg(max_by("threshold", struct(f_beta(), "threshold")))
        .first()[0]
    )
    threshold = lit(best_threshold).cast("double")
    summaries = []
    for split in ("train", "test"):
        in_split = col("split_name") == split
        flagged = col("tx_amount") >= threshold
        summaries.append(
            {
                "split_name": lit(split),
                "threshold": threshold,
                "tp": total(col("n_fraud"), in_split & flagged),
                "fp": total(col("n_other"), in_split & flagged),
                "fn": total(col("n_fraud"), in_split & ~flagged),
                "tn": total(col("n_other"), in_split & ~flagged),
            }
        )
    return (
        summary_rows(amount_counts, summaries)
        .filter(col("threshold").isNotNull())
        .withColumn("f3", f_beta())
    )
