"""Streaming aggregates by day, hour and customer."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    lit,
    stddev_samp,
    struct,
    when,
)

from paysift.functions.fraud import is_fraud, total
from paysift.functions.times import truncate_to_period
from paysift.operators.parsing import parse_records
from paysift.operators.quality import daily_defects
from paysift.sources.versioned import Partitioning
from paysift.streaming.job import StreamJob, build_parquet_writer, build_upsert_job

ALLOWED_DELAY = timedelta(hours=24)
DIVERTED_TABLE = "diverted"


def defect_monitor(lines: DataFrame, folder: str) -> StreamJob:
    """Maintain daily data quality metrics as raw lines arrive. Late lines count toward their payment date."""
    return build_upsert_job(
        daily_defects(parse_records(lines)), folder, ["tx_date"], Partitioning.whole()
    )


def hourly_fraud_totals(
    payments: DataFrame, folder: str, allowed_delay: timedelta = ALLOWED_DELAY
) -> StreamJob:
    """Maintain hourly payment and fraud loss totals, excluding rows that arrive more than ``allowed_delay`` late.

    Late rows are counted in ``n_late`` and written to ``<folder>/diverted``, along with rows without a timestamp.
    Lateness is based on each row's own arrival time, so it does not depend on batch boundaries.
    """
    event_time = col("tx_datetime")
    amount = col("tx_amount")
    is_late = col("received_at") > event_time + lit(allowed_delay)
    totals = (
        payments.filter(event_time.isNotNull())
        .groupBy(truncate_to_period(event_time, timedelta(hours=1)).alias("hour_start"))
        .agg(
            count_if(~is_late).alias("n_payments"),
            total(amount, ~is_late).alias("total_amount"),
            count_if(~is_late & is_fraud()).alias("n_fraud"),
            total(amount, ~is_late & is_fraud()).alias("fraud_amount"),
            count_if(is_late).alias("n_late"),
        )
    )
    reason = when(is_late, "late").otherwise("no_time")
    diverted_df = payments.filter(event_time.isNull() | is_late).withColumn(
        "reason", reason
    )
    job = build_upsert_job(totals, folder, ["hour_start"], Partitioning.whole())
    return replace(
        job,
        writers=[
            *job.writers,
            build_parquet_writer(diverted_df, folder, DIVERTED_TABLE),
        ],
    )


def customer_profiles(
    payments: DataFrame, folder: str, customers_per_partition: int = 2**20
) -> StreamJob:
    """Maintain each customer's spending profile as a lookup table for online scoring."""
    timestamped_amount = when(
        col("tx_datetime").isNotNull(), struct("tx_datetime", "tx_amount")
    )
    profiles = payments.groupBy("customer_id").agg(
        count("*").alias("n_payments"),
        avg("tx_amount").alias("mean_amount"),
        stddev_samp("tx_amount").alias("stddev_amount"),
        F.max("tx_amount").alias("max_amount"),
        F.max(timestamped_amount)["tx_datetime"].alias("last_time"),
        F.max(timestamped_amount)["tx_amount"].alias("last_amount"),
    )
    return build_upsert_job(
        profiles,
        folder,
        ["customer_id"],
        Partitioning.by_range("customer_id", customers_per_partition),
    )
