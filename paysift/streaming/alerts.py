"""Alerts for potentially compromised terminals."""

import math
from datetime import timedelta
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, when

from paysift.functions.fraud import is_fraud
from paysift.functions.times import truncate_to_period
from paysift.operators.lookups import prepare_lookup
from paysift.sources.storage import join_path
from paysift.sources.versioned import Partitioning, VersionedTable
from paysift.streaming.job import (
    PARTITION_PERIOD,
    ChangeLog,
    StreamJob,
    build_batch_writer,
    is_new_batch,
    get_affected_partitions,
)

WINDOW_DAYS = 7
MIN_FRAUD_ROWS = 3
MIN_FRAUD_SHARE = Fraction(1, 5)

_DAY = timedelta(days=1)
_WINDOW_KEYS = ["terminal_id", "span_start"]
_TOTAL_COLUMNS = ("n_payments", "n_fraud", "fraud_amount")


def terminal_alerts(
    payments: DataFrame, folder: str, period: timedelta = PARTITION_PERIOD
) -> StreamJob:
    """Maintain an alert for each terminal and seven-day sliding window that meets the fraud thresholds.

    A window starts every midnight. The state is a table of daily totals per terminal, to which each batch
    appends. Only windows containing a payment from the batch are re-evaluated, and an alert is retracted
    if later rows bring its window below the thresholds.
    """
    partitioning = Partitioning.by_period("span_start", period)
    daily_totals = VersionedTable(
        payments.sparkSession,
        join_path(folder, "days"),
        Partitioning.by_period("day", period),
    )
    alerts = ChangeLog(
        _compute_alerts(_explode_windows(_bucket_by_day(payments))),
        join_path(folder, "table"),
        _WINDOW_KEYS,
        partitioning,
    )
    partition_offsets = range(math.ceil((WINDOW_DAYS - 1) * _DAY / period) + 1)

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        if is_new_batch(daily_totals, batch_no):
            daily_totals.append(
                _aggregate_daily_totals(_bucket_by_day(batch_df)),
                _aggregate_daily_totals,
                batch_no=batch_no,
            )
        windows = prepare_lookup(
            _explode_windows(
                _bucket_by_day(batch_df).select("terminal_id", "day").distinct()
            )
            .select(*_WINDOW_KEYS)
            .distinct()
        )
        partitions = get_affected_partitions(windows, partitioning)
        totals_df = daily_totals.read(
            partition + offset
            for partition in partitions
            for offset in partition_offsets
        )
        windowed_df = _explode_windows(
            totals_df.join(windows, "terminal_id", "left_semi")
        ).join(windows, _WINDOW_KEYS, "left_semi")
        existing_alerts = alerts.read(
            partitions, lambda df: df.join(windows, _WINDOW_KEYS, "left_semi")
        )
        alerts.update(existing_alerts, _compute_alerts(windowed_df), batch_no)

    return StreamJob([build_batch_writer(payments, folder, process_batch)], alerts.read)


def _bucket_by_day(payments: DataFrame) -> DataFrame:
    return payments.dropna(
        subset=["terminal_id", "tx_datetime", "tx_fraud_scenario"]
    ).select(
        "terminal_id",
        truncate_to_period(col("tx_datetime"), _DAY).alias("day"),
        lit(1).cast("bigint").alias("n_payments"),
        is_fraud().cast("bigint").alias("n_fraud"),
        when(is_fraud(), col("tx_amount")).otherwise(0.0).alias("fraud_amount"),
    )


def _aggregate_daily_totals(days: DataFrame) -> DataFrame:
    return _aggregate_totals(days, "day")


def _aggregate_totals(df: DataFrame, time_column: str) -> DataFrame:
    return df.groupBy("terminal_id", time_column).agg(
        *(F.sum(name).alias(name) for name in _TOTAL_COLUMNS)
    )


def _explode_windows(days: DataFrame) -> DataFrame:
    window_starts = array(
        *(col("day") - lit(offset * _DAY) for offset in range(WINDOW_DAYS))
    )
    return days.withColumn("span_start", explode(window_starts))


def _compute_alerts(windowed_df: DataFrame) -> DataFrame:
    n_fraud = col("n_fraud")
    n_payments = col("n_payments")
    return _aggregate_totals(windowed_df, "span_start").filter(
        (n_fraud >= MIN_FRAUD_ROWS)
        & (
            n_fraud * MIN_FRAUD_SHARE.denominator
            >= n_payments * MIN_FRAUD_SHARE.numerator
        )
    )
