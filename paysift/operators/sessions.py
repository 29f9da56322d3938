"""Gap-based sessionization that scales to any number of events per key."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from paysift.functions.times import period_index


def time_slot(timestamp: Column, gap: timedelta) -> Column:
    """Return the ``slot`` column used as the join key for :func:`session_slots`."""
    return period_index(timestamp, gap).alias("slot")


def session_slots(
    df: DataFrame, key_col: str, start: Column, end: Column, gap: timedelta
) -> DataFrame:
    """Return the session's ``started_at`` and ``ended_at`` for each key and ``slot`` in which a row starts.

    Each row spans ``start`` to ``end``, which are equal for a point event. A row extends a session if it
    starts at most ``gap`` after the session's end. Time is bucketed into slots of length ``gap``, so all
    rows starting in the same slot share a session. Rows are pre-aggregated by slot, which bounds the
    per-key sort by the time range rather than by the key's row count.
    """
    slots_df = df.groupBy(key_col, time_slot(start, gap)).agg(
        F.min(start).alias("first"), F.max(end).alias("last")
    )
    key_window = Window.partitionBy(key_col).orderBy("slot")
    session_expiry = F.max("last").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    ) + lit(gap)
    session_window = Window.partitionBy(key_col, "started_at")
    return (
        slots_df.withColumn(
            "opens",
            when(
                session_expiry.isNull() | (col("first") > session_expiry), col("first")
            ),
        )
        .withColumn("started_at", F.max("opens").over(key_window))
        .select(
            key_col,
            "slot",
            "started_at",
            F.max("last").over(session_window).alias("ended_at"),
        )
    )
