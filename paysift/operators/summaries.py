"""Helpers for aggregating a whole table into a few rows."""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    spark_partition_id,
    struct,
    when,
)

# A partial aggregate expression, paired with a function that merges a column of partial results.
MergeableAggregate = tuple[Column, Callable[[str], Column]]

# A conservative rank error bound for the largest KLL sketch Spark supports.
MIN_RANK_ERROR = 0.0001

_FAN_IN = 512
_LEAST_KLL_SIZE, _MOST_KLL_SIZE = 200, 65_535


def aggregate_sketches(
    df: DataFrame,
    group_cols: Sequence[str],
    aggregates: Mapping[str, MergeableAggregate],
) -> DataFrame:
    """Group by ``group_cols`` and merge the partial results with a two-level tree aggregation.

    Each scan task produces one sketch per group. A single-level merge would send one task as many
    sketches as there are scan tasks, so they are first merged into a bounded number of buckets.
    """
    return (
        df.withColumn("lot", spark_partition_id() % _FAN_IN)
        .groupBy(*group_cols, "lot")
        .agg(
            *(partial_agg.alias(name) for name, (partial_agg, _) in aggregates.items())
        )
        .groupBy(*group_cols)
        .agg(
            *(merge_fn(name).alias(name) for name, (_, merge_fn) in aggregates.items())
        )
    )


def quantile_sketch(column: str, rank_error: float) -> MergeableAggregate:
    """Build a KLL sketch aggregate over doubles, sized so that ``rank_error`` is about twice its 99% error bound."""
    size = min(max(math.ceil(6.5 / rank_error), _LEAST_KLL_SIZE), _MOST_KLL_SIZE)
    return kll_sketch_agg_double(column, size), lambda sketch_col: kll_merge_agg_double(
        sketch_col, size
    )


def quantile_from_sketch(sketch_col: str, count_col: str, probability: float) -> Column:
    """Return a quantile from a :func:`quantile_sketch` without interpolation, or null if ``count_col`` is zero."""
    return when(
        col(count_col) > 0,
        kll_sketch_get_quantile_double(sketch_col, lit(float(probability))),
    )


def summary_rows(df: DataFrame, summaries: Sequence[Mapping[str, Column]]) -> DataFrame:
    """Aggregate a whole table in one pass, returning one row per set of named aggregates.

    Unlike a ``groupBy``, this returns every summary row even when it has no input rows.
    """
    structs = [
        struct(*(value.alias(name) for name, value in summary.items()))
        for summary in summaries
    ]
    return df.agg(array(*structs).alias("summaries")).select(inline("summaries"))
