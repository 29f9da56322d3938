"""Trailing time-window sums per row, with skew handling for hot keys."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    when,
)

from paysift.functions.times import to_epoch_micros, micros
from paysift.operators.lookups import (
    checkpoint,
    fits_broadcast,
    apply_join_hint,
    prepare_lookup,
    checkpoint_with_metrics,
    size_in_memory,
)

# Spark recomputes a sliding frame's sum for every row, so the cost is quadratic in a key's row count.
HOT_KEY_ROWS = 2_000

# Target rows per time block. A hot key is split using the longest block length that roughly meets it.
BLOCK_ROWS = 100_000
_BLOCK_LENGTHS = (timedelta(days=1), timedelta(hours=1), timedelta(minutes=5))

_DAY = micros(timedelta(days=1))


@dataclass(frozen=True)
class _TrailingWindows:
    key: str
    measures: Sequence[str]
    days: Sequence[int]
    delay: int

    def results(self) -> list[tuple[str, str, int]]:
        """Return the name, measure and window length in microseconds of each output column."""
        return [
            (f"{measure}_{days}d", measure, days * _DAY)
            for measure in self.measures
            for days in self.days
        ]


def trailing_totals(
    df: DataFrame,
    key: str,
    time_col: str,
    measures: Sequence[str],
    days: Sequence[int],
    delay: timedelta = timedelta(0),
    hot_key_rows: int = HOT_KEY_ROWS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add a ``<measure>_<n>d`` sum for each measure column and window length, plus ``micros_since_last``.

    For a row at time ``t``, a window covers rows with the same key in ``(t - delay - n days, t - delay]``.
    ``micros_since_last`` is the time elapsed since the key's latest strictly earlier timestamp.
    Keys and timestamps must not be null.

    Regular keys use one shuffle and Spark's range frames. Hot keys, with more than ``hot_key_rows`` rows,
    are split into time blocks. Both strategies use only addition, so one very large value cannot cause
    precision loss in later sums, as it would when subtracting running totals.
    """
    windows = _TrailingWindows(key, measures, days, micros(delay))
    events_df = df.withColumn("at", to_epoch_micros(col(time_col)))
    hot_keys_df = _find_hot_keys(events_df, key, hot_key_rows, block_rows)
    hot_keys_df, metrics = checkpoint_with_metrics(
        hot_keys_df, size_bytes=size_in_memory(hot_keys_df)
    )
    if not metrics["size_bytes"]:
        totals_df = _aggregate_by_frames(events_df, windows)
    elif fits_broadcast(df.sparkSession, metrics["size_bytes"]):
        hot_keys_df = apply_join_hint(hot_keys_df, metrics["size_bytes"])
        regular_totals_df = _aggregate_by_frames(
            events_df.join(hot_keys_df, key, "left_anti"), windows
        )
        totals_df = regular_totals_df.unionByName(
            _aggregate_by_blocks(events_df.join(hot_keys_df, key), windows)
        )
    else:
        # Too many hot keys to broadcast: separating them would itself shuffle by key, so use blocks for all keys.
        dense_keys_df = prepare_lookup(hot_keys_df.filter(col("block_length") < _DAY))
        totals_df = _aggregate_by_blocks(
            events_df.join(dense_keys_df, key, "left").fillna({"block_length": _DAY}),
            windows,
        )
    return totals_df.select(
        *df.columns,
        *(name for name, _, _ in windows.results()),
        (col("at") - col("previous_at")).alias("micros_since_last"),
    )


def _find_hot_keys(
    events_df: DataFrame, key: str, hot_key_rows: int, block_rows: int
) -> DataFrame:
    *longer_lengths, min_length = map(micros, _BLOCK_LENGTHS)
    time_span = F.max("at") - F.min("at") + 1
    rows_per_block = {
        length: count("*") * least(length / time_span, lit(1.0))
        for length in longer_lengths
    }
    candidate_lengths = [
        when(n_rows <= block_rows, length) for length, n_rows in rows_per_block.items()
    ]
    return (
        events_df.groupBy(key)
        .agg(
            count("*").alias("n_rows"),
            coalesce(*candidate_lengths, lit(min_length)).alias("block_length"),
        )
        .filter(col("n_rows") > hot_key_rows)
        .drop("n_rows")
    )


def _coalesce_zero(value: Column) -> Column:
    return coalesce(value, lit(0))


def _aggregate_by_frames(events_df: DataFrame, windows: _TrailingWindows) -> DataFrame:
    key_window = Window.partitionBy(windows.key).orderBy("at")
    sums = {
        name: _coalesce_zero(
            F.sum(measure).over(
                key_window.rangeBetween(1 - windows.delay - length, -windows.delay)
            )
        )
        for name, measure, length in windows.results()
    }
    previous_at = F.max("at").over(
        key_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    return events_df.withColumns({**sums, "previous_at": previous_at})


def _aggregate_by_blocks(events_df: DataFrame, windows: _TrailingWindows) -> DataFrame:
    """Compute the same result as :func:`_aggregate_by_frames`, sorting a key's timestamps one block at a time.

    A row enters all windows at the same time and leaves each one later. A window's sum therefore has
    three parts: rows that leave later in the current block, rows that have entered so far in the current
    block, and rows that entered in the full blocks in between.
    """
    key, delay = windows.key, windows.delay
    preaggregated_df = checkpoint(
        events_df.groupBy(key, "block_length", "at").agg(
            *(F.sum(name).alias(name) for name in windows.measures)
        )
    )
    window_lengths = [length for _, _, length in windows.results()]
    event_time = when(col("shift") == 0, col("at"))

    def sum_at_shift(shift: int, measure: str) -> Column:
        return F.sum(when(col("shift") == shift, col(measure)))

    key_window = Window.partitionBy(key).orderBy("block")
    cross_block_df = (
        _shift_timestamps(preaggregated_df, {0, delay})
        .groupBy(key, "block")
        .agg(
            F.max(event_time).alias("last_at"),
            *(sum_at_shift(delay, name).alias(name) for name in windows.measures),
        )
        .select(
            key,
            "block",
            F.max("last_at")
            .over(key_window.rowsBetween(Window.unboundedPreceding, -1))
            .alias("earlier_at"),
            *(
                F.sum(measure)
                .over(key_window.rangeBetween(1 - length, -1))
                .alias(f"between_{name}")
                for name, measure, length in windows.results()
            ),
        )
    )

    block_window = Window.partitionBy(key, "block")
    later_frame = block_window.orderBy(desc("at")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    cumulative_frame = block_window.orderBy("at").rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    earlier_frame = block_window.orderBy("at").rangeBetween(
        Window.unboundedPreceding, -1
    )
    within_block_df = (
        _shift_timestamps(
            preaggregated_df, {0, delay, *(delay + length for length in window_lengths)}
        )
        .withColumns(
            {
                f"leaving_{name}": sum_at_shift(delay + length, measure).over(
                    later_frame
                )
                for name, measure, length in windows.results()
            }
        )
        .filter(col("shift").isin(0, delay))
        .withColumns(
            {"previous_at": F.max(event_time).over(earlier_frame)}
            | {
                f"entered_{name}": sum_at_shift(delay, name).over(cumulative_frame)
                for name in windows.measures
            }
        )
        .filter(col("shift") == 0)
    )
    sums = [
        _coalesce_zero(col(f"leaving_{name}"))
        + _coalesce_zero(col(f"between_{name}"))
        + _coalesce_zero(col(f"entered_{measure}"))
        for name, measure, _ in windows.results()
    ]
    totals_df = within_block_df.join(cross_block_df, [key, "block"]).select(
        key,
        "at",
        coalesce("previous_at", "earlier_at").alias("previous_at"),
        *(value.alias(name) for value, (name, _, _) in zip(sums, windows.results())),
    )
    return events_df.drop("block_length").join(prepare_lookup(totals_df), [key, "at"])


def _shift_timestamps(df: DataFrame, shifts: set[int]) -> DataFrame:
    """Explode each row per ``shift``, offset its timestamp, and set ``block`` to the start of its new time block."""
    return (
        df.withColumn("shift", explode(lit(sorted(shifts)).cast("array<bigint>")))
        .withColumn("at", col("at") + col("shift"))
        .withColumn("block", col("at") - pmod("at", "block_length"))
        .drop("block_length")
    )
