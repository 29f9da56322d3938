"""Descriptive statistics, previews and samples of the raw table. No data is collected to the driver for plotting."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    inline,
    lit,
    pmod,
    row_number,
    stddev_pop,
    stddev_samp,
    struct,
    try_divide,
    when,
    xxhash64,
)

from paysift.functions.readings import read_as, parse_integer, parse_as_widest_type
from paysift.operators.parsing import id_text, is_record, with_columns_once
from paysift.operators.summaries import (
    MIN_RANK_ERROR,
    aggregate_sketches,
    quantile_from_sketch,
    quantile_sketch,
    summary_rows,
)
from paysift.schema import LINE_COLUMN, RAW_FIELDS, SOURCE_COLUMN

CORRELATED_FIELDS = (
    "tx_amount",
    "tx_time_seconds",
    "tx_time_days",
    "tx_fraud",
    "tx_fraud_scenario",
)

_SAMPLE_RESOLUTION = 2**40


def table_shape(df: DataFrame) -> DataFrame:
    """Return one row per column with its position, data type and null count, plus the table dimensions."""
    return summary_rows(
        df,
        [
            {
                "column_name": lit(name),
                "column_no": lit(position),
                "column_type": lit(data_type.removesuffix("_ntz")),
                "n_columns": lit(len(df.columns)),
                "n_rows": count("*"),
                "n_null": count("*") - count(name),
            }
            for position, (name, data_type) in enumerate(df.dtypes, start=1)
        ],
    )


def describe_fields(raw_df: DataFrame, fields: Sequence[str] = RAW_FIELDS) -> DataFrame:
    """Compute the count, mean, standard deviation and range of string fields parsed as numbers.

    The lexicographic min and max are also included. They expose blank and non-numeric values but
    do not reflect magnitude: as a string, ``999.92`` is greater than ``1500.00``.
    """
    numeric_df = raw_df.withColumns(
        {f"{field}_number": read_as(field, "double") for field in fields}
    )
    return summary_rows(
        numeric_df,
        [
            {
                "field_name": lit(field),
                "n_present": count(field),
                "min_text": F.min(field),
                "max_text": F.max(field),
                "n_numeric": count(f"{field}_number"),
                "mean_value": avg(f"{field}_number"),
                "stddev_value": stddev_samp(f"{field}_number"),
                "min_value": F.min(f"{field}_number"),
                "max_value": F.max(f"{field}_number"),
            }
            for field in fields
        ],
    )


def field_quartiles(raw_df: DataFrame, rank_error: float = MIN_RANK_ERROR) -> DataFrame:
    """Estimate quartiles of the numeric fields from sketches, with normalized rank error at most ``rank_error``."""
    fields = [field for field in RAW_FIELDS if field != "tx_datetime"]
    aggregates, quartiles = {}, []
    for field in fields:
        count_col, sketch_col = f"{field}_count", f"{field}_sketch"
        aggregates |= {
            count_col: (count(field), F.sum),
            sketch_col: quantile_sketch(field, rank_error),
        }
        values = (
            quantile_from_sketch(sketch_col, count_col, percent / 100).alias(
                f"q{percent}"
            )
            for percent in (25, 50, 75)
        )
        n_values = coalesce(count_col, lit(0)).alias("n_values")
        quartiles.append(struct(lit(field).alias("field_name"), n_values, *values))
    # Sketch aggregation runs without codegen, so parse the strings in a separate step.
    numeric_df = with_columns_once(
        raw_df.select(*fields), {field: read_as(field, "double") for field in fields}
    )
    return aggregate_sketches(numeric_df, [], aggregates).select(
        inline(array(*quartiles))
    )


def field_correlations(
    raw_df: DataFrame, fields: Sequence[str] = CORRELATED_FIELDS
) -> DataFrame:
    """Compute the Pearson correlation for each pair of fields, over records where both can be parsed."""
    numeric_df = raw_df.select(
        *(parse_as_widest_type(field).cast("double").alias(field) for field in fields)
    )
    summaries = []
    for field_a, field_b in combinations(fields, 2):
        x = when(col(field_b).isNotNull(), col(field_a))
        y = when(col(field_a).isNotNull(), col(field_b))
        # Computed manually because corr() raises on a constant column in ANSI mode.
        pearson = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
        both_non_constant = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
        summaries.append(
            {
                "field_a": lit(field_a),
                "field_b": lit(field_b),
                "n_pairs": count(x),
                "correlation": when(both_non_constant, pearson),
            }
        )
    return summary_rows(numeric_df, summaries)


def first_records(lines_df: DataFrame, n: int = 20) -> DataFrame:
    """Return a deterministic preview of each file's first ``n`` records by id, with unparseable ids last.

    Spark applies the limit in every task before the shuffle, so no file is shuffled in full to one partition.
    """
    file_window = Window.partitionBy(SOURCE_COLUMN).orderBy(
        col("transaction_id").asc_nulls_last(), LINE_COLUMN
    )
    return (
        lines_df.filter(is_record())
        .withColumn("id_text", id_text())
        .withColumn("transaction_id", parse_integer(col("id_text")))
        .select(
            SOURCE_COLUMN,
            row_number().over(file_window).alias("row_no"),
            "transaction_id",
            LINE_COLUMN,
        )
        .filter(col("row_no") <= n)
    )


def sample_records(
    lines_df: DataFrame,
    fraction: float = 0.01,
    seed: int = 0,
    place: Sequence[str] = (),
) -> DataFrame:
    """Sample each record with probability ``fraction``, independently of its content.

    Spark's built-in sampling depends on the partitioning. If ``place`` names columns that uniquely identify
    a row, such as its storage position, they are hashed instead so the sample is reproducible on any cluster.
    """
    records_df = lines_df.filter(is_record())
    if not place:
        return records_df.sample(fraction=fraction, seed=seed)
    hash_bucket = pmod(xxhash64(lit(seed), *place), lit(_SAMPLE_RESOLUTION))
    return records_df.filter(hash_bucket < fraction * _SAMPLE_RESOLUTION)
