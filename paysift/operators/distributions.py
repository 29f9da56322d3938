"""Aggregations for the exploratory charts, computed over all records instead of a sample."""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import combinations
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    lag,
    lit,
    ln,
    struct,
    try_divide,
    zip_with,
)

from paysift.functions.bins import equal_width_bin
from paysift.functions.readings import parse_as_widest_type
from paysift.operators.parsing import fill_blank_terminal
from paysift.operators.quality import cast_to_wide_types
from paysift.schema import SOURCE_COLUMN

CHARTED_FIELDS = ("tx_amount", "tx_time_seconds", "tx_time_days")
N_BINS = 20

# Drift is measured over ten bins of this width, plus one overflow bin.
_BAND_WIDTH = 10
_N_BANDS = 11


def _count_joint_bins(
    raw: DataFrame, fields: Sequence[str], n_bins: int
) -> tuple[DataFrame, dict[str, list[Column]]]:
    """Return record counts per scenario and bin combination, and the min/max range of each field."""
    values = (
        cast_to_wide_types(raw, "tx_fraud_scenario", *fields)
        .filter(col("tx_fraud_scenario").isNotNull())
        .select("tx_fraud_scenario", *(col(field).cast("double") for field in fields))
    )
    min_max = values.agg(
        *(array(F.min(field), F.max(field)).alias(field) for field in fields)
    ).first()
    ranges = {
        field: [lit(bound).cast("double") for bound in min_max[field]]
        for field in fields
    }
    bins = [
        equal_width_bin(col(field), *ranges[field], n_bins).alias(field)
        for field in fields
    ]
    return values.groupBy("tx_fraud_scenario", *bins).agg(count("*").alias("n")), ranges


def histograms(
    raw: DataFrame, fields: Sequence[str] = CHARTED_FIELDS, n_bins: int = N_BINS
) -> DataFrame:
    """Compute a histogram per field and scenario. All scenarios share a field's bin edges."""
    bin_counts, ranges = _count_joint_bins(raw, fields, n_bins)
    field_structs = [
        struct(
            lit(field).alias("field_name"),
            col(field).alias("bin_no"),
            low.alias("range_low"),
            high.alias("range_high"),
        )
        for field, (low, high) in ranges.items()
    ]
    group_cols = ["field_name", "tx_fraud_scenario", "bin_no"]
    return (
        bin_counts.select("tx_fraud_scenario", "n", inline(array(*field_structs)))
        .filter(col("bin_no").isNotNull())
        .groupBy(*group_cols, "range_low", "range_high")
        .agg(F.sum("n").alias("n_records"))
        .select(*group_cols, "n_records", "range_low", "range_high")
    )


def pair_densities(
    raw: DataFrame, fields: Sequence[str] = CHARTED_FIELDS, n_bins: int = N_BINS
) -> DataFrame:
    """Compute a 2D histogram per field pair and scenario, for a binned scatter matrix."""
    bin_counts, _ = _count_joint_bins(raw, fields, n_bins)
    pair_structs = [
        struct(
            lit(x).alias("x_field"),
            lit(y).alias("y_field"),
            col(x).alias("x_bin"),
            col(y).alias("y_bin"),
        )
        for x, y in combinations(fields, 2)
    ]
    return (
        bin_counts.select("tx_fraud_scenario", "n", inline(array(*pair_structs)))
        .dropna(subset=["x_bin", "y_bin"])
        .groupBy("x_field", "y_field", "tx_fraud_scenario", "x_bin", "y_bin")
        .agg(F.sum("n").alias("n_records"))
    )


def scenario_profile(
    raw: DataFrame, kind: Literal["terminal", "customer"] = "terminal"
) -> DataFrame:
    """Aggregate counts and amounts by scenario and terminal or customer. Blank terminals are grouped under -1."""
    key_col = f"{kind}_id"
    fields = [key_col, "tx_fraud_scenario", "tx_amount"]
    return (
        cast_to_wide_types(fill_blank_terminal(raw), *fields)
        .dropna(subset=fields)
        .groupBy(key_col, "tx_fraud_scenario")
        .agg(
            count("*").alias("n_records"),
            F.min("tx_amount").alias("min_amount"),
            avg("tx_amount").alias("mean_amount"),
            F.max("tx_amount").alias("max_amount"),
        )
        .withColumn(
            f"{kind}_share",
            col("n_records") / F.sum("n_records").over(Window.partitionBy(key_col)),
        )
    )


def scenario_clustering(profiles: Mapping[str, DataFrame]) -> DataFrame:
    """Measure how strongly each scenario clusters by key, given a :func:`scenario_profile` per key kind.

    ``repeat_rate`` is the probability that another record with the same key has the same scenario, and
    ``chance_rate`` is the baseline probability for any other record. Their ratio, ``clustering``, is near 1
    when the scenario is independent of the key. Negative keys are placeholders and are excluded.
    """
    profile_cols = ["tx_fraud_scenario", "n_records"]
    keyed_profiles = [
        profile.select(
            lit(kind).alias("key_kind"), col(f"{kind}_id").alias("key"), *profile_cols
        )
        for kind, profile in profiles.items()
    ]
    n_records = col("n_records").cast("double")
    key_total = col("of_key")
    chance_rate = try_divide(
        n_records - 1, F.sum("n_records").over(Window.partitionBy("key_kind")) - 1
    )
    return (
        reduce(DataFrame.union, keyed_profiles)
        .filter(col("key") >= 0)
        .withColumn(
            "of_key", F.sum("n_records").over(Window.partitionBy("key_kind", "key"))
        )
        .groupBy("key_kind", "tx_fraud_scenario")
        .agg(
            F.sum("n_records").alias("n_records"),
            count("*").alias("n_keys"),
            try_divide(
                F.sum(n_records * (n_records - 1)), F.sum(n_records * (key_total - 1))
            ).alias("repeat_rate"),
        )
        .withColumn("chance_rate", chance_rate)
        .withColumn("clustering", try_divide("repeat_rate", "chance_rate"))
    )


def amount_drift_by_file(raw: DataFrame) -> DataFrame:
    """Compute the population stability index (PSI) of each file's amounts against the previous file by name.

    A PSI below 0.1 is commonly considered stable, and above 0.25 significant drift. Add-one smoothing
    prevents an empty bin from making the index infinite.
    """
    amount = col("amount")
    bin_conditions = [
        (amount >= i * _BAND_WIDTH if i else lit(True))
        & (amount < (i + 1) * _BAND_WIDTH if i < _N_BANDS - 1 else lit(True))
        for i in range(_N_BANDS)
    ]
    n_amounts = count(amount)
    file_stats = (
        raw.select(SOURCE_COLUMN, parse_as_widest_type("tx_amount").alias("amount"))
        .groupBy(SOURCE_COLUMN)
        .agg(
            n_amounts.alias("n_amounts"),
            array(
                *(
                    (count_if(in_bin) + 1) / (n_amounts + _N_BANDS)
                    for in_bin in bin_conditions
                )
            ).alias("shares"),
        )
        .filter(col("n_amounts") > 0)
    )
    # Only one row per file remains, so an unpartitioned window is cheap.
    window = Window.orderBy(SOURCE_COLUMN)
    psi_terms = zip_with(
        "shares", "previous_shares", lambda curr, prev: (curr - prev) * ln(curr / prev)
    )
    return file_stats.withColumns(
        {
            "previous_file": lag(SOURCE_COLUMN).over(window),
            "previous_shares": lag("shares").over(window),
        }
    ).select(
        SOURCE_COLUMN,
        "n_amounts",
        "previous_file",
        aggregate(psi_terms, lit(0.0), lambda acc, term: acc + term).alias(
            "stability_index"
        ),
    )
