"""Detection of rapid payment bursts by one customer, as seen in card testing fraud."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from paysift.functions.times import period_index
from paysift.operators.lookups import checkpoint, prepare_lookup
from paysift.operators.sessions import session_slots, time_slot
from paysift.sources.storage import join_path
from paysift.sources.versioned import Partitioning
from paysift.streaming.job import (
    PARTITION_PERIOD,
    ChangeLog,
    StreamJob,
    build_batch_writer,
    is_new_batch,
)

MAX_SESSION_GAP = timedelta(seconds=600)
MIN_PAYMENTS = 3

_SESSION_KEYS = ("customer_id", "started_at", "ended_at")


def customer_bursts(
    payments: DataFrame, folder: str, period: timedelta = PARTITION_PERIOD
) -> StreamJob:
    """Maintain a table of customer sessions with at least three payments and no gap over ten minutes.

    A late row can extend a session or merge two, so sessions of any length are kept as state, with one row
    per terminal. For each customer in a batch, only sessions ending no earlier than ``MAX_SESSION_GAP``
    before their first new payment are recomputed, and only those that change are written.
    """
    partitioning = Partitioning.by_period("ended_at", period)
    sessions = ChangeLog(
        _to_single_payment_sessions(payments),
        join_path(folder, "runs"),
        [*_SESSION_KEYS, "terminal_id"],
        partitioning,
    )
    bursts = ChangeLog(
        _aggregate_bursts(_to_single_payment_sessions(payments)),
        join_path(folder, "table"),
        _SESSION_KEYS,
        partitioning,
    )

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        new_sessions = _to_single_payment_sessions(batch_df)
        cutoff = (F.min("started_at") - lit(MAX_SESSION_GAP)).alias("since")
        customer_cutoffs = prepare_lookup(
            new_sessions.groupBy(col("customer_id").alias("customer")).agg(cutoff)
        )
        min_partition = customer_cutoffs.agg(
            period_index(F.min("since"), period)
        ).first()[0]
        is_affected = col("customer_id").eqNullSafe(col("customer")) & (
            col("ended_at") >= col("since")
        )

        def read_affected_rows(change_log: ChangeLog) -> DataFrame:
            partitions = (
                []
                if min_partition is None
                else [
                    value
                    for value in change_log.table.partitions()
                    if int(value) >= min_partition
                ]
            )
            return change_log.read(
                partitions,
                lambda df: df.join(customer_cutoffs, is_affected, "left_semi"),
            )

        if is_new_batch(sessions.table, batch_no):
            existing_sessions = checkpoint(read_affected_rows(sessions))
            sessions.update(
                existing_sessions,
                _merge_sessions(existing_sessions.unionByName(new_sessions)),
                batch_no,
            )
        bursts.update(
            read_affected_rows(bursts),
            _aggregate_bursts(read_affected_rows(sessions)),
            batch_no,
        )

    return StreamJob([build_batch_writer(payments, folder, process_batch)], bursts.read)


def _to_single_payment_sessions(payments: DataFrame) -> DataFrame:
    """Convert each payment with a non-null timestamp into its own session."""
    event_time = col("tx_datetime")
    return payments.filter(event_time.isNotNull()).select(
        "customer_id",
        event_time.alias("started_at"),
        event_time.alias("ended_at"),
        "terminal_id",
        lit(1).cast("bigint").alias("n_payments"),
        col("tx_amount").alias("total_amount"),
    )


def _merge_sessions(sessions: DataFrame) -> DataFrame:
    start = col("started_at")
    end = col("ended_at")
    session_bounds = session_slots(sessions, "customer_id", start, end, MAX_SESSION_GAP)
    return (
        sessions.select(
            "customer_id",
            time_slot(start, MAX_SESSION_GAP),
            "terminal_id",
            "n_payments",
            "total_amount",
        )
        .join(prepare_lookup(session_bounds), ["customer_id", "slot"])
        .groupBy(*_SESSION_KEYS, "terminal_id")
        .agg(
            F.sum("n_payments").alias("n_payments"),
            F.sum("total_amount").alias("total_amount"),
        )
    )


def _aggregate_bursts(sessions: DataFrame) -> DataFrame:
    return (
        sessions.groupBy(*_SESSION_KEYS)
        .agg(
            F.sum("n_payments").alias("n_payments"),
            F.sum("total_amount").alias("total_amount"),
            count("terminal_id").alias("n_terminals"),
        )
        .filter(col("n_payments") >= MIN_PAYMENTS)
    )
