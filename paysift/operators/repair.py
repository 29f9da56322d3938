"""Repair defective records from the log's redundant fields instead of dropping them."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, min_by, struct, when

from paysift.functions.fraud import is_fraud
from paysift.functions.readings import parse_as_clean_type, parse_as_widest_type
from paysift.functions.times import (
    to_epoch_micros,
    floor_div,
    from_epoch_micros,
    micros,
)
from paysift.operators.lookups import prepare_lookup
from paysift.operators.parsing import with_columns_once
from paysift.operators.quality import day_index
from paysift.schema import RAW_FIELDS, RAW_ID, SOURCE_COLUMN

MIN_AMOUNT = 0.01

_SECOND = micros(timedelta(seconds=1))


def repair_records(raw_df: DataFrame, min_amount: float = MIN_AMOUNT) -> DataFrame:
    """Cast all fields, recompute the day index and fraud flag, and replace zero amounts with ``min_amount``.

    ``day_fixed``, ``amount_fixed`` and ``flag_fixed`` indicate which values changed.
    """
    typed_df = raw_df.withColumns(
        {field: parse_as_widest_type(field) for field in RAW_FIELDS}
    )
    amount = col("tx_amount")
    repairs = {
        "day_fixed": (
            "tx_time_days",
            coalesce(day_index(col("tx_time_seconds")), "tx_time_days"),
        ),
        "amount_fixed": ("tx_amount", when(amount == 0, min_amount).otherwise(amount)),
        "flag_fixed": ("tx_fraud", coalesce(is_fraud().cast("bigint"), "tx_fraud")),
    }
    return (
        typed_df.withColumns(
            {
                flag: ~value.eqNullSafe(col(field))
                for flag, (field, value) in repairs.items()
            }
        )
        .withColumns(dict(repairs.values()))
        .withColumnRenamed(RAW_ID, "transaction_id")
    )


def restore_event_times(raw_df: DataFrame) -> DataFrame:
    """Return records with an unparseable or shifted timestamp, along with the one derived from elapsed seconds.

    Elapsed seconds are relative to the log's start time, which is inferred per file as the mode of
    timestamp minus elapsed seconds. Ties resolve to the earliest value.
    """
    parsed_df = with_columns_once(
        raw_df,
        {
            "written": to_epoch_micros(parse_as_widest_type("tx_datetime")),
            "elapsed": parse_as_clean_type("tx_time_seconds").cast("bigint") * _SECOND,
        },
    ).filter(col("elapsed").isNotNull())
    origins_df = (
        parsed_df.filter(col("written").isNotNull())
        .groupBy(SOURCE_COLUMN, (col("written") - col("elapsed")).alias("origin"))
        .count()
        .groupBy(SOURCE_COLUMN)
        .agg(min_by("origin", struct(-col("count"), "origin")).alias("origin"))
    )
    restored_micros = col("origin") + col("elapsed")
    return (
        parsed_df.join(prepare_lookup(origins_df), SOURCE_COLUMN)
        .filter(~col("written").eqNullSafe(restored_micros))
        .select(
            SOURCE_COLUMN,
            RAW_ID,
            "tx_datetime",
            from_epoch_micros(restored_micros).alias("restored_time"),
            floor_div(col("written") - restored_micros, _SECOND).alias("shift_seconds"),
        )
    )
