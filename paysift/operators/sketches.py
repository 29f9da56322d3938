"""Approximate aggregates from mergeable sketches, computed in one scan without shuffling payment rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    inline,
    lit,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    unix_date,
)

from paysift.functions.times import (
    truncate_to_day,
    floor_div,
    format_month,
    truncate_to_month,
)
from paysift.operators.fraud_patterns import explode_by_key_kind
from paysift.operators.summaries import (
    aggregate_sketches,
    quantile_from_sketch,
    quantile_sketch,
)

_PERCENTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}

# 2**14 hashes give a standard error of 0.8%, and counts below that number are exact.
_THETA_LG_NOM_ENTRIES = 14
_TRAILING_DAYS = 30


def amount_percentiles(payments_df: DataFrame, rank_error: float = 0.002) -> DataFrame:
    """Estimate monthly and overall amount percentiles per scenario, with normalized rank error at most ``rank_error``."""
    periods = array(format_month(truncate_to_month(col("tx_datetime"))), lit("all"))
    labelled_df = payments_df.dropna(subset=["tx_datetime", "tx_fraud_scenario"])
    group_cols = ["tx_fraud_scenario", "period_name"]
    aggregates = {
        "n_rows": (count("*"), F.sum),
        "n_amounts": (count("tx_amount"), F.sum),
        "sketch": quantile_sketch("tx_amount", rank_error),
    }
    return aggregate_sketches(
        labelled_df.withColumn("period_name", explode(periods)), group_cols, aggregates
    ).select(
        *group_cols,
        "n_rows",
        *(
            quantile_from_sketch("sketch", "n_amounts", p).alias(name)
            for name, p in _PERCENTILES.items()
        ),
    )


def estimate_active_keys(payments_df: DataFrame) -> DataFrame:
    """Estimate distinct customers and terminals for each day and for the 30-day window ending on that day.

    Theta sketches retain the smallest hashes, so estimates are unaffected by duplicates or row order.
    """
    key_cols = {"customers": "customer_id", "terminals": "terminal_id"}
    aggregates = {"n_payments": (count("*"), F.sum)} | {
        name: (
            theta_sketch_agg(key_col, _THETA_LG_NOM_ENTRIES),
            lambda sketch_col: theta_union_agg(sketch_col, _THETA_LG_NOM_ENTRIES),
        )
        for name, key_col in key_cols.items()
    }
    dated_df = payments_df.filter(col("tx_datetime").isNotNull()).withColumn(
        "tx_date", truncate_to_day(col("tx_datetime"))
    )
    daily_df = aggregate_sketches(dated_df, ["tx_date"], aggregates).withColumn(
        "day_no", unix_date("tx_date")
    )
    # Replicate each day into the next 30-day bucket so every window partition has its full lookback.
    bucket = floor_div(col("day_no"), _TRAILING_DAYS)
    trailing_window = (
        Window.partitionBy("stretch")
        .orderBy("day_no")
        .rangeBetween(1 - _TRAILING_DAYS, Window.currentRow)
    )
    return (
        daily_df.withColumn("stretch", explode(array(bucket, bucket + 1)))
        .withColumns(
            {
                f"{name}_30d": theta_union_agg(name, _THETA_LG_NOM_ENTRIES).over(
                    trailing_window
                )
                for name in key_cols
            }
        )
        .filter(col("stretch") == bucket)
        .select(
            "tx_date",
            "n_payments",
            *(theta_sketch_estimate(name).alias(f"{name}_1d") for name in key_cols),
            *(
                theta_sketch_estimate(f"{name}_30d").alias(f"{name}_30d")
                for name in key_cols
            ),
        )
    )


def heavy_hitters(payments_df: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find the terminals and customers that account for at least ``min_share`` of payments with that kind of id.

    There are no false negatives, and no id below half that share is reported. The frequent-items
    sketch tracks enough ids to keep its frequency error below a tenth of ``min_share``.
    """
    top_k = int(2 / min_share)
    max_items_tracked = int(40 / min_share)
    aggregates = {
        "n_rows": (count("*"), F.sum),
        "sketch": (
            call_function("approx_top_k_accumulate", col("id"), lit(max_items_tracked)),
            lambda sketch_col: call_function(
                "approx_top_k_combine", col(sketch_col), lit(max_items_tracked)
            ),
        ),
    }
    return (
        aggregate_sketches(explode_by_key_kind(payments_df), ["key_kind"], aggregates)
        .withColumn(
            "top", call_function("approx_top_k_estimate", col("sketch"), lit(top_k))
        )
        .select("key_kind", inline("top").alias("key_id", "estimated_rows"), "n_rows")
        .filter(col("estimated_rows") >= 0.75 * min_share * col("n_rows"))
    )
