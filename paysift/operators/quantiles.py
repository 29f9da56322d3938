"""Exact order statistics per group, without sorting a group or holding its values in one task."""

from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_if,
    floor,
    greatest,
    inline,
    lit,
    map_from_arrays,
    struct,
    when,
)

from paysift.functions.bins import magnitude_bin
from paysift.functions.times import floor_div
from paysift.operators.lookups import (
    apply_join_hint,
    prepare_lookup,
    checkpoint_with_metrics,
    size_in_memory,
)

Rank = Callable[[Column], Column]

_REFINEMENT_BINS = 2**16


def quantile_rank(probability: float | Fraction) -> Rank:
    """Return the rank function ``max(ceil(n * probability), 1)``, using integer arithmetic to avoid rounding errors."""
    fraction = Fraction(probability).limit_denominator(10**6)
    return lambda n: greatest(
        -floor_div(-n * fraction.numerator, fraction.denominator), lit(1)
    )


def values_at_ranks(
    df: DataFrame,
    group_cols: Sequence[str],
    value: Column,
    ranks: Mapping[str, Rank],
    weight: Column | None = None,
) -> DataFrame:
    """Return the values at the given 1-based ascending ranks for each group.

    ``ranks`` maps each output column to a function from the value count to the target rank.
    ``value`` must be a finite double or null, and ``weight`` is each row's frequency weight. The
    result also includes the group's row count (``n_rows``) and non-null value count (``n_values``).
    It is materialized eagerly and ready to join, as with :func:`prepare_lookup`.

    The first scan builds a histogram to locate the bin containing each rank. For monetary amounts,
    that bin almost always has a single distinct value, which ends the search. Otherwise, further
    scans subdivide only the unresolved bins until each has one. Only bin counts are shuffled or sorted.
    """
    values_df = df.select(
        *group_cols,
        value.alias("value"),
        (lit(1) if weight is None else weight).alias("weight")
    )
    is_unresolved = col("low") < col("high")
    targets_df = _locate_rank_bins(values_df, group_cols, ranks)
    key_cols = [*group_cols, "n_rows", "n_values"]
    while True:
        targets_agg = collect_list(struct("target", "rank", "low", "high")).alias(
            "targets"
        )
        per_group_df = targets_df.groupBy(*key_cols).agg(
            targets_agg, count_if(is_unresolved).alias("n_open")
        )
        per_group_df, metrics = checkpoint_with_metrics(
            per_group_df, n_open=F.sum("n_open"), size=size_in_memory(per_group_df)
        )
        if not metrics["n_open"]:
            break
        targets_df = per_group_df.select(*key_cols, inline("targets"))
        refined_df = _refine_rank_bins(
            values_df, group_cols, prepare_lookup(targets_df.filter(is_unresolved))
        )
        targets_df = targets_df.filter(col("low").eqNullSafe(col("high"))).unionByName(
            refined_df
        )
    value_by_target = map_from_arrays("targets.target", "targets.low")
    return apply_join_hint(
        per_group_df.select(
            *key_cols, *(value_by_target[name].alias(name) for name in ranks)
        ),
        metrics["size"],
    )


def _bin_summary() -> list[Column]:
    return [
        F.sum("weight").alias("n"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    ]


def _locate_rank_bins(
    values_df: DataFrame, group_cols: Sequence[str], ranks: Mapping[str, Rank]
) -> DataFrame:
    bins_df = values_df.groupBy(
        *group_cols, magnitude_bin(col("value")).alias("bin")
    ).agg(*_bin_summary())
    group_window = Window.partitionBy(*group_cols)
    n_values = when(col("bin").isNotNull(), col("n")).otherwise(0)
    counts_df = bins_df.withColumns(
        {
            "n_rows": F.sum("n").over(group_window),
            "n_values": F.sum(n_values).over(group_window),
            "before": F.sum(n_values).over(group_window.orderBy("bin")) - n_values,
            "n": n_values,
        }
    )
    target_ranks = [
        struct(
            lit(name).alias("target"),
            rank_fn(col("n_values")).cast("bigint").alias("rank"),
        )
        for name, rank_fn in ranks.items()
    ]
    return _filter_bins_containing_rank(
        counts_df.select("*", inline(array(*target_ranks))), group_cols
    )


def _refine_rank_bins(
    values_df: DataFrame, group_cols: Sequence[str], targets_df: DataFrame
) -> DataFrame:
    value = col("value")
    low = col("low")
    high = col("high")
    # A bin's bounds have the same sign, so their difference cannot overflow.
    sub_bin = floor((value - low) / (high - low) * _REFINEMENT_BINS)
    bins_df = (
        values_df.join(targets_df, list(group_cols))
        .filter(value.between(low, high))
        .groupBy(
            *group_cols, "target", "rank", "n_rows", "n_values", sub_bin.alias("bin")
        )
        .agg(*_bin_summary())
    )
    n_preceding = F.sum("n").over(
        Window.partitionBy(*group_cols, "target").orderBy("bin")
    ) - col("n")
    return _filter_bins_containing_rank(
        bins_df.withColumn("before", n_preceding), group_cols
    )


def _filter_bins_containing_rank(
    bins_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    rank_in_bin = col("rank") - col("before")
    return bins_df.filter(
        rank_in_bin.between(1, col("n")) | (col("n_values") == 0)
    ).select(
        *group_cols,
        "target",
        rank_in_bin.alias("rank"),
        "n_rows",
        "n_values",
        "low",
        "high"
    )
