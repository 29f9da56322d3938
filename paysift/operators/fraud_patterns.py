"""Fraud aggregations by customer, terminal and time over typed payments. Rows are not deduplicated."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    desc,
    explode,
    inline,
    lead,
    lit,
    max_by,
    sequence,
    struct,
    try_divide,
    when,
)

from paysift.functions.fraud import is_fraud, total
from paysift.functions.times import (
    truncate_to_day,
    from_epoch_micros,
    micros,
    period_index,
)
from paysift.operators.lookups import prepare_lookup
from paysift.operators.running import running_totals
from paysift.operators.sessions import session_slots, time_slot
from paysift.operators.summaries import summary_rows

KEY_COLUMNS = {"terminal": "terminal_id", "customer": "customer_id"}
EPISODE_GAP = timedelta(days=7)
CAPACITY_PER_SECOND = 400


def explode_by_key_kind(payments: DataFrame) -> DataFrame:
    """Explode each payment into a terminal row and a customer row with ``key_kind`` and ``id``, dropping null ids."""
    key_structs = [
        struct(lit(kind).alias("key_kind"), col(key).alias("id"))
        for kind, key in KEY_COLUMNS.items()
    ]
    return payments.select("*", inline(array(*key_structs))).filter(
        col("id").isNotNull()
    )


def customer_fraud_profile(payments: DataFrame) -> DataFrame:
    """Aggregate fraud statistics per customer, including mean fraudulent and legitimate amounts."""
    fraud_time = when(is_fraud(), col("tx_datetime"))
    return payments.groupBy("customer_id").agg(
        count("*").alias("n_payments"),
        count_if(is_fraud()).alias("n_fraud"),
        count_distinct(when(is_fraud(), col("terminal_id"))).alias("n_fraud_terminals"),
        avg(when(col("tx_fraud_scenario") == 0, col("tx_amount"))).alias(
            "mean_legit_amount"
        ),
        avg(when(is_fraud(), col("tx_amount"))).alias("mean_fraud_amount"),
        F.min(fraud_time).alias("first_fraud_at"),
        F.max(fraud_time).alias("last_fraud_at"),
    )


def fraud_concentration(
    payments: DataFrame, top_pcts: Sequence[int] = (1, 5, 10, 25)
) -> DataFrame:
    """Compute the share of fraud and of payments in the top N% of terminals and customers by fraud count."""
    key_counts = (
        explode_by_key_kind(payments)
        .groupBy("key_kind", "id")
        .agg(
            count_if(is_fraud()).alias("fraud"),
            count("*").alias("rows"),
            lit(1).alias("keys"),
        )
    )
    ranked = running_totals(
        key_counts, ["key_kind"], [desc("fraud"), asc("id")], ["keys", "fraud", "rows"]
    )

    summaries = []
    for kind in KEY_COLUMNS:
        matches_kind = col("key_kind") == kind
        for pct in top_pcts:
            in_top = matches_kind & (
                (col("running_keys") - 1) * 100 < col("total_keys") * pct
            )
            n_fraud = total(col("fraud"), in_top)
            summaries.append(
                {
                    "key_kind": lit(kind),
                    "top_pct": lit(pct),
                    "n_keys": count_if(in_top),
                    "n_fraud": n_fraud,
                    "fraud_share": try_divide(
                        n_fraud, total(col("fraud"), matches_kind)
                    ),
                    "payment_share": try_divide(
                        total(col("rows"), in_top), total(col("rows"), matches_kind)
                    ),
                }
            )
    return summary_rows(ranked, summaries)


def terminal_fraud_episodes(
    payments: DataFrame, max_gap: timedelta = EPISODE_GAP
) -> DataFrame:
    """Sessionize each terminal's fraud payments into episodes with no gap longer than ``max_gap``.

    ``n_payments`` counts all the terminal's payments during the episode, fraudulent or not.
    """
    tx_time = col("tx_datetime")
    valid_payments = payments.dropna(subset=["terminal_id", "tx_datetime"])
    # Every time slot that an episode spans contains a fraud payment, and no two episodes share a slot.
    episodes = session_slots(
        valid_payments.filter(is_fraud()), "terminal_id", tx_time, tx_time, max_gap
    )
    return (
        valid_payments.select("*", time_slot(tx_time, max_gap))
        .join(prepare_lookup(episodes), ["terminal_id", "slot"])
        .filter(tx_time.between(col("started_at"), col("ended_at")))
        .groupBy("terminal_id", "started_at", "ended_at")
        .agg(
            count_if(is_fraud()).alias("n_fraud"),
            count_distinct(when(is_fraud(), col("customer_id"))).alias("n_customers"),
            total(col("tx_amount"), is_fraud()).alias("fraud_amount"),
            count("*").alias("n_payments"),
        )
    )


def daily_fraud_trend(payments: DataFrame) -> DataFrame:
    """Compute daily volume, fraud loss and the trailing seven-day fraud rate, including days with no payments."""
    daily = (
        payments.filter(col("tx_datetime").isNotNull())
        .groupBy(truncate_to_day(col("tx_datetime")).alias("day"))
        .agg(
            count("*").alias("n_payments"),
            count("tx_fraud_scenario").alias("n_labelled"),
            count_if(is_fraud()).alias("n_fraud"),
            total(col("tx_amount"), is_fraud()).alias("fraud_amount"),
        )
    )
    # Only one row per day remains, so unpartitioned windows are cheap.
    fill_end_date = coalesce(
        date_sub(lead("day").over(Window.orderBy("day")), 1), "day"
    )
    gap_filled = (
        daily.withColumn("last_covered", fill_end_date)
        .withColumn("tx_date", explode(sequence("day", "last_covered")))
        .select(
            "tx_date",
            *(
                when(col("tx_date") == col("day"), col(c)).otherwise(0).alias(c)
                for c in daily.columns[1:]
            ),
        )
    )
    window_7d = Window.orderBy("tx_date").rowsBetween(-6, Window.currentRow)
    return gap_filled.withColumn(
        "fraud_rate_7d",
        try_divide(
            F.sum("n_fraud").over(window_7d), F.sum("n_labelled").over(window_7d)
        ),
    )


def peak_load_by_day(
    payments: DataFrame, capacity: int = CAPACITY_PER_SECOND
) -> DataFrame:
    """Find each day's peak-load second (the earliest on a tie) and count the seconds that exceed ``capacity``."""
    one_second = timedelta(seconds=1)
    load_per_second = (
        payments.filter(col("tx_datetime").isNotNull())
        .groupBy(period_index(col("tx_datetime"), one_second).alias("second_no"))
        .agg(count("*").alias("load"))
        .withColumn("second", from_epoch_micros(col("second_no") * micros(one_second)))
    )
    return load_per_second.groupBy(truncate_to_day(col("second")).alias("tx_date")).agg(
        F.sum("load").alias("n_payments"),
        F.max("load").alias("peak_load"),
        max_by("second", struct("load", -col("second_no"))).alias("peak_at"),
        count_if(col("load") > capacity).alias("n_seconds_over"),
    )
