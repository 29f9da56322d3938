"""Join the payment stream with the fraud models' scores."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, explode, lit, sequence, when

from paysift.functions.times import (
    to_epoch_micros,
    floor_div,
    micros,
    period_index,
    truncate_to_period,
)
from paysift.operators.lookups import prepare_lookup
from paysift.sources.storage import join_path
from paysift.sources.tables import create_local_dataframe
from paysift.sources.versioned import Partitioning, VersionedTable
from paysift.streaming.job import (
    PARTITION_PERIOD,
    ChangeLog,
    StreamJob,
    build_batch_writer,
    is_new_batch,
    get_affected_partitions,
)

SCORE_DEADLINE = timedelta(seconds=60)


def match_scores(payments: DataFrame, scores: DataFrame) -> DataFrame:
    """Left join each payment to the scores that arrived within the deadline.

    The arrival minute is part of the join key to avoid skew from transaction IDs that are null or
    reused over time.
    """
    received_at = col("received_at")
    scored_at = col("scored_at")
    minute = period_index(scored_at, SCORE_DEADLINE)
    bucketed_scores = scores.filter(col("score").isNotNull()).select(
        col("transaction_id").alias("scored_id"),
        explode(array(minute - 1, minute)).alias("minute"),
        "model_name",
        "scored_at",
        "score",
    )
    join_condition = (
        (col("transaction_id") == col("scored_id"))
        & (period_index(received_at, SCORE_DEADLINE) == col("minute"))
        & scored_at.between(received_at, received_at + lit(SCORE_DEADLINE))
    )
    lag_ms = floor_div(
        to_epoch_micros(scored_at) - to_epoch_micros(received_at),
        micros(timedelta(milliseconds=1)),
    )
    return payments.join(bucketed_scores, join_condition, "left").select(
        "transaction_id",
        "received_at",
        "tx_amount",
        "model_name",
        "score",
        lag_ms.alias("lag_ms"),
    )


def score_outcomes(
    payments: DataFrame,
    scores: DataFrame,
    folder: str,
    period: timedelta = PARTITION_PERIOD,
) -> StreamJob:
    """Incrementally maintain :func:`match_scores` over two streams, either of which may lag.

    A watermarked join would drop late rows from a stream that falls far behind, and would not emit the
    unmatched payments at the end of the stream. Instead, both streams are appended to one event log. Each
    micro-batch recomputes the join only for its affected transactions and minutes, and writes the changes.
    """
    if period % SCORE_DEADLINE:
        raise ValueError(f"A partition must cover a multiple of {SCORE_DEADLINE}")
    events = VersionedTable(
        payments.sparkSession,
        join_path(folder, "events"),
        Partitioning.by_period("at", period),
    )
    event_stream = payments.select(
        "transaction_id", col("received_at").alias("at"), "tx_amount"
    ).unionByName(
        scores.filter(col("score").isNotNull()).withColumnRenamed("scored_at", "at"),
        allowMissingColumns=True,
    )
    template_df = create_local_dataframe(
        payments.sparkSession, [], event_stream.schema.toNullable()
    )
    template_df = _count_outcomes(template_df, template_df)
    arrival_partitioning = Partitioning.by_period("received_at", period)
    outcomes = ChangeLog(
        template_df,
        join_path(folder, "table"),
        template_df.columns[:-1],
        arrival_partitioning,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_new_batch(events, batch_id):
            events.append(batch_df, batch_no=batch_id)
        # A score may match a payment from the previous minute.
        event_minute = truncate_to_period(col("at"), SCORE_DEADLINE)
        minutes = when(col("score").isNull(), array(event_minute)).otherwise(
            array(event_minute, event_minute - lit(SCORE_DEADLINE))
        )
        affected_keys = prepare_lookup(
            batch_df.select(
                col("transaction_id").alias("id"), explode(minutes).alias("minute")
            ).distinct()
        )
        partitions = get_affected_partitions(
            affected_keys, Partitioning.by_period("minute", period)
        )

        def filter_affected_rows(df: DataFrame, time_col: Column) -> DataFrame:
            join_condition = col("transaction_id").eqNullSafe(col("id")) & (
                truncate_to_period(time_col, SCORE_DEADLINE) == col("minute")
            )
            return df.join(affected_keys, join_condition, "left_semi")

        payment_events = filter_affected_rows(events.read(partitions), col("at"))
        score_events = events.read(
            partition + offset for partition in partitions for offset in (0, 1)
        )
        score_events = score_events.join(
            affected_keys, col("transaction_id") == col("id"), "left_semi"
        )
        previous_outcomes = outcomes.read(
            partitions, lambda df: filter_affected_rows(df, col("received_at"))
        )
        outcomes.update(
            previous_outcomes, _count_outcomes(payment_events, score_events), batch_id
        )

    def read_outcomes() -> DataFrame:
        return (
            outcomes.read()
            .withColumn("copies", explode(sequence(lit(1), "copies")))
            .drop("copies")
        )

    return StreamJob(
        [build_batch_writer(event_stream, folder, process_batch)], read_outcomes
    )


def _count_outcomes(payment_events: DataFrame, score_events: DataFrame) -> DataFrame:
    """Run :func:`match_scores` on two event log subsets, counting duplicates so that each row is a unique key."""
    matched_df = match_scores(
        payment_events.filter(col("score").isNull()).select(
            "transaction_id", col("at").alias("received_at"), "tx_amount"
        ),
        score_events.withColumnRenamed("at", "scored_at"),
    )
    return matched_df.groupBy(*matched_df.columns).agg(count("*").alias("copies"))
