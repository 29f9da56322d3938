"""Sigma clipping to find each file's range of non-outlier amounts, as an alternative to quantile trimming."""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from paysift.functions.bins import magnitude_bin
from paysift.functions.readings import parse_as_widest_type
from paysift.operators.lookups import (
    checkpoint,
    prepare_lookup,
    checkpoint_with_metrics,
)
from paysift.operators.parsing import with_columns_once
from paysift.schema import SOURCE_COLUMN

_RESULT_SCHEMA = f"{SOURCE_COLUMN} string, n_amounts bigint, n_kept bigint, min_kept double, max_kept double, mean_kept double"
_PROGRESS_SCHEMA = f"{_RESULT_SCHEMA}, n_rounds int, finished boolean"


def clip_amounts(raw: DataFrame, n_sigma: float = 3.0) -> DataFrame:
    """Summarize each file after iteratively removing amounts over ``n_sigma`` standard deviations from the mean.

    A single scan counts records by file and amount. These counts are aggregated into moments for a bounded
    number of narrow bins, and clipping iterates on the bins as long as every cutoff falls between two bins.
    A cutoff inside a bin is applied to the per-amount counts instead, so the result is exact.
    """
    amount_counts = checkpoint(
        with_columns_once(raw, {"amount": parse_as_widest_type("tx_amount")})
        .filter(col("amount").isNotNull())
        .groupBy(SOURCE_COLUMN, "amount")
        .agg(count("*").alias("copies"))
    )
    amount = col("amount")
    frequency = col("copies")
    bin_window = Window.partitionBy(SOURCE_COLUMN, "bin")
    remaining = amount_counts.withColumns(
        {"n_amounts": lit(None).cast("bigint"), "n_rounds": lit(0)}
    )
    results = None
    while True:
        bins = (
            remaining.withColumn("bin", magnitude_bin(amount))
            .withColumn("share", frequency / F.sum(frequency).over(bin_window))
            .withColumn("mean", F.sum(col("share") * amount).over(bin_window))
            .groupBy(SOURCE_COLUMN, "bin", "n_amounts", "n_rounds", "mean")
            .agg(
                F.sum(frequency).alias("n"),
                F.min(amount).alias("low"),
                F.max(amount).alias("high"),
                F.sum(col("share") * F.pow(amount - col("mean"), 2)).alias("variance"),
            )
        )
        progress, metrics = checkpoint_with_metrics(
            bins.groupBy(SOURCE_COLUMN).applyInArrow(
                _make_clip_function(n_sigma), _PROGRESS_SCHEMA
            ),
            n_open=count_if(~col("finished")),
        )
        converged = progress.filter("finished").drop("finished")
        results = converged if results is None else results.unionByName(converged)
        if not metrics["n_open"]:
            return results
        remaining = amount_counts.join(
            prepare_lookup(progress.filter(~col("finished"))), SOURCE_COLUMN
        ).filter(amount.between(col("min_kept"), col("max_kept")))


def _make_clip_function(n_sigma: float) -> Callable[[pa.Table], pa.Table]:
    """Build the per-file clipping closure. It is serialized with the task, so executors do not need this package."""

    def clip(bins: pa.Table) -> pa.Table:
        bins = bins.sort_by("low")
        n, low, high, mean, variance = (
            bins[name].to_numpy() for name in ("n", "low", "high", "mean", "variance")
        )
        is_constant = low == high
        mean = np.where(is_constant, low, mean)
        variance = np.where(is_constant, 0.0, variance)
        n_amounts = bins["n_amounts"][0].as_py() or int(n.sum())
        n_rounds = bins["n_rounds"][0].as_py()

        start, end = 0, len(n)
        while True:
            inliers = slice(start, end)
            n_kept = int(n[inliers].sum())
            min_kept = low[start]
            max_kept = high[end - 1]
            mean_kept = float(np.dot(n[inliers] / n_kept, mean[inliers]))
            if min_kept == max_kept:
                mean_kept, converged = min_kept, True
                break
            # Rescale before squaring to avoid overflow on very large amounts.
            scale = max(abs(min_kept), abs(max_kept))
            squared_deviations = (
                variance[inliers] / scale / scale
                + (mean[inliers] / scale - mean_kept / scale) ** 2
            )
            max_deviation = (
                n_sigma
                * scale
                * math.sqrt(np.dot(n[inliers], squared_deviations) / (n_kept - 1))
            )
            lower_cutoff = mean_kept - max_deviation
            upper_cutoff = mean_kept + max_deviation
            converged = not (min_kept < lower_cutoff or upper_cutoff < max_kept)
            if converged:
                break
            n_rounds += 1
            min_kept = max(min_kept, lower_cutoff)
            max_kept = min(max_kept, upper_cutoff)
            start = np.searchsorted(high, min_kept, "left")
            end = np.searchsorted(low, max_kept, "right")
            if low[start] < min_kept or max_kept < high[end - 1]:
                break

        return pa.table(
            {
                SOURCE_COLUMN: bins[SOURCE_COLUMN].slice(0, 1),
                "n_amounts": [n_amounts],
                "n_kept": [n_kept],
                "min_kept": [float(min_kept)],
                "max_kept": [float(max_kept)],
                "mean_kept": [float(mean_kept)],
                "n_rounds": pa.array([n_rounds], pa.int32()),
                "finished": [bool(converged)],
            }
        )

    return clip
