"""Unsupervised outlier scoring for payments."""

from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    get,
    greatest,
    inline,
    lit,
    ln,
    log1p,
    sqrt,
    struct,
    unix_date,
    when,
)

from paysift.functions.times import truncate_to_day
from paysift.operators.lookups import (
    checkpoint,
    apply_join_hint,
    checkpoint_with_metrics,
    size_in_memory,
)

SIGNALS = ("amount", "hour", "terminal", "terminal_day", "pace")

# Smoothing pseudo-count: a history with this many payments has the same weight as the prior.
_PRIOR_PAYMENTS = 5
# Keeps the correlation matrix invertible when signals are collinear.
_MIN_VARIANCE = 1e-3
_NO_DAY = -(2**31)
# The (entity key, subgroup key) columns of each history that a payment is compared against.
_HISTORY_KEYS = {
    "customer": ("customer_id", "day_no"),
    "terminal": ("terminal_id", "day_no"),
    "visit": ("customer_id", "terminal_id"),
}

# The conventional outlier threshold, in standard deviations.
OUTLIER_THRESHOLD = 3.5


def score_outliers(
    payments: DataFrame, threshold: float = OUTLIER_THRESHOLD
) -> DataFrame:
    """Add an ``outlier_score``, its top contributor ``main_signal``, and a ``verdict`` to each payment.

    The score uses five signals, which increase with a payment's amount, rarity or velocity:

    * ``amount``: its log amount relative to the customer's other payments.
    * ``hour``: how rare its hour of the day is.
    * ``terminal``: how unlikely its terminal is for this customer.
    * ``terminal_day``: the terminal's other amounts that day relative to its baseline.
    * ``pace``: the customer's payment count that day relative to their mean per active day.

    Signals are standardised and decorrelated to avoid double counting, and returned as ``<signal>_z``.
    A signal that is null due to a missing timestamp or terminal is imputed with its mean. The score is the
    Mahalanobis distance over above-average signals only, so a frequently used terminal or a common hour
    does not raise it. The verdict is ``suspect`` if the score exceeds ``threshold``, ``noise`` if
    ``amount_z`` is below ``-threshold`` (e.g. a zero amount), and otherwise ``ordinary``.
    """
    signals = checkpoint(_with_signals(payments))
    z_scores = {
        f"{name}_z": value for name, value in zip(SIGNALS, _whiten_signals(signals))
    }
    score = sqrt(sum(F.pow(greatest(name, lit(0.0)), 2) for name in z_scores))
    main_signal = greatest(
        *(
            struct(col(f"{name}_z").alias("z"), lit(name).alias("name"))
            for name in SIGNALS
        )
    )
    verdict = (
        when(score > threshold, "suspect")
        .when(col("amount_z") < -threshold, "noise")
        .otherwise("ordinary")
    )
    return signals.withColumns(z_scores).select(
        *payments.columns,
        *z_scores,
        score.alias("outlier_score"),
        main_signal["name"].alias("main_signal"),
        verdict.alias("verdict"),
    )


def _whiten_signals(signals: DataFrame) -> list[Column]:
    """Apply ZCA-cor whitening, giving uncorrelated, unit-variance signals as close as possible to the originals."""
    moments = signals.agg(
        array(*(avg(name) for name in SIGNALS)),
        array(
            *(
                array(*(covar_pop(min(a, b), max(a, b)) for b in SIGNALS))
                for a in SIGNALS
            )
        ),
    ).first()
    means, covariance = (
        np.nan_to_num(np.array(values, dtype=float)) for values in moments
    )
    stddevs = np.sqrt(np.diag(covariance))
    stddevs[stddevs < 1e-9] = 1.0
    eigenvalues, eigenvectors = np.linalg.eigh(covariance / np.outer(stddevs, stddevs))
    whitening = (
        (eigenvectors / np.sqrt(np.maximum(eigenvalues, _MIN_VARIANCE)))
        @ eigenvectors.T
        / stddevs
    )
    centred = [
        coalesce(col(name) - mean, lit(0.0))
        for name, mean in zip(SIGNALS, means.tolist())
    ]
    return [
        sum(value * weight for value, weight in zip(centred, weights))
        for weights in whitening.tolist()
    ]


def _with_signals(payments: DataFrame) -> DataFrame:
    tx_time = col("tx_datetime")
    log_amount = col("size")
    df = payments.withColumns(
        {
            "size": log1p(greatest("tx_amount", lit(0.0))),
            "day_no": coalesce(unix_date(truncate_to_day(tx_time)), lit(_NO_DAY)),
        }
    )
    histories, metrics = _aggregate_histories(df)
    n_payments = max(metrics["n_payments"] or 0, 1)
    mean_log_amount = (metrics["total_size"] or 0.0) / n_payments
    hour_shares = lit(
        [(metrics[f"hour_{hour}"] or 0) / n_payments for hour in range(24)]
    )

    joined = df
    for kind, (key, subkey) in _HISTORY_KEYS.items():
        lookup = histories.filter(col("kind") == kind).select(
            col("key").alias(key),
            col("part").alias(subkey),
            *(
                col(name).alias(f"{kind}_{name}")
                for name in ("part_n", "part_size", "n", "size", "parts")
            ),
        )
        joined = joined.join(
            apply_join_hint(lookup, metrics["size_bytes"]), [key, subkey], "left"
        )

    def smoothed_mean(total: Column, n: Column, prior: Column | float) -> Column:
        return (total + _PRIOR_PAYMENTS * prior) / (n + _PRIOR_PAYMENTS)

    def leave_one_out_mean(prefix: str, prior: Column | float) -> Column:
        return smoothed_mean(
            col(f"{prefix}_size") - log_amount, col(f"{prefix}_n") - 1, prior
        )

    terminal_mean = leave_one_out_mean("terminal", mean_log_amount)
    visit_prob = smoothed_mean(
        col("visit_part_n") - 1, col("customer_n") - 1, col("terminal_n") / n_payments
    )
    mean_daily_count = col("customer_n") / col("customer_parts")
    return joined.select(
        *payments.columns,
        (log_amount - leave_one_out_mean("customer", mean_log_amount)).alias("amount"),
        (-ln(get(hour_shares, F.hour(tx_time)))).alias("hour"),
        (-ln(visit_prob)).alias("terminal"),
        when(
            tx_time.isNotNull(),
            leave_one_out_mean("terminal_part", terminal_mean) - terminal_mean,
        ).alias("terminal_day"),
        when(tx_time.isNotNull(), ln(col("customer_part_n") / mean_daily_count)).alias(
            "pace"
        ),
    )


def _aggregate_histories(df: DataFrame) -> tuple[DataFrame, dict[str, Any]]:
    """Count payments and sum log amounts per key and subgroup, and per key overall, in a single scan.

    Global totals and counts per hour of the day are collected as metrics in the same pass.
    """
    groupings = {
        kind: (col(key), col(subkey)) for kind, (key, subkey) in _HISTORY_KEYS.items()
    }
    groupings["hour"] = (coalesce(F.hour("tx_datetime"), lit(-1)), lit(0))
    key_structs = [
        struct(
            lit(kind).alias("kind"),
            key.cast("bigint").alias("key"),
            subkey.cast("bigint").alias("part"),
        )
        for kind, (key, subkey) in groupings.items()
    ]
    key_window = Window.partitionBy("kind", "key")
    is_hour = col("kind") == "hour"
    histories = (
        df.select("size", inline(array(*key_structs)))
        .dropna(subset=["key", "part"])
        .groupBy("kind", "key", "part")
        .agg(count("*").alias("part_n"), F.sum("size").alias("part_size"))
        .withColumns(
            {name: F.sum(f"part_{name}").over(key_window) for name in ("n", "size")}
        )
        .withColumn("parts", count("*").over(key_window))
    )
    return checkpoint_with_metrics(
        histories,
        size_bytes=size_in_memory(histories),
        n_payments=F.sum(when(is_hour, col("n"))),
        total_size=F.sum(when(is_hour, col("size"))),
        **{
            f"hour_{hour}": F.sum(when(is_hour & (col("key") == hour), col("n")))
            for hour in range(24)
        },
    )
