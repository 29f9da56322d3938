"""Jobs that export raw lines to purpose-specific tables."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from paysift.functions.times import truncate_to_day, format_month
from paysift.operators.cleaning import (
    Trim,
    clean_transactions,
    judge_lines,
    sketch_amounts,
    approx_amount_bounds,
    trim_amount_outliers,
    within_bounds,
)
from paysift.operators.lookups import prepare_lookup
from paysift.schema import CLEAN_COLUMNS, LINE_COLUMN, SOURCE_COLUMN
from paysift.sources.storage import Storage, join_path, literal_path
from paysift.sources.tables import write_table
from paysift.sources.versioned import Partitioning, VersionedTable

log = logging.getLogger(__name__)

EVENT_MONTH = "event_month"

# The loose relative error trims nothing; the tight one closely approximates the exact bounds.
TRIM_SETTINGS = {
    "loose": Trim(relative_error=0.2),
    "tight": Trim(relative_error=0.0001),
}


class QuarantineResult(NamedTuple):
    """The accepted and rejected tables written by :func:`quarantine`."""

    accepted: DataFrame
    rejected: DataFrame


def quarantine(lines_df: DataFrame, folder: str) -> QuarantineResult:
    """Write clean records as typed rows, and quarantine all other lines with a rejection reason.

    The input is read and parsed once. Raises ``RuntimeError`` if the output and input row counts do not reconcile.
    """
    spark = lines_df.sparkSession
    storage = Storage(lines_df.sparkSession)
    observation = Observation()
    columns_by_table = {
        "accepted": [SOURCE_COLUMN, *CLEAN_COLUMNS],
        "quarantine": [SOURCE_COLUMN, LINE_COLUMN, "reason"],
    }
    if existing_tables := [
        name for name in columns_by_table if storage.exists(join_path(folder, name))
    ]:
        raise FileExistsError(
            f"Refusing to overwrite {', '.join(existing_tables)} in {folder}"
        )
    is_clean = col("reason").isNull()
    classified_df = judge_lines(
        lines_df.observe(observation, count("*").alias("n_lines"))
    ).select(
        when(is_clean, "accepted").otherwise("quarantine").alias("table"),
        SOURCE_COLUMN,
        *(when(is_clean, col(name)).alias(name) for name in CLEAN_COLUMNS),
        when(~is_clean, col(LINE_COLUMN)).alias(LINE_COLUMN),
        "reason",
    )
    with storage.staging_folder(folder) as staging_path:
        classified_df.write.partitionBy("table").parquet(staging_path)
        for name, columns in columns_by_table.items():
            if not storage.exists(
                partition_path := join_path(staging_path, f"table={name}")
            ):
                classified_df.select(*columns).limit(0).write.parquet(partition_path)
            storage.rename(partition_path, join_path(folder, name))
    result = QuarantineResult(
        *(
            spark.read.schema(classified_df.select(*columns).schema).parquet(
                literal_path(join_path(folder, name))
            )
            for name, columns in columns_by_table.items()
        )
    )
    n_lines = observation.get["n_lines"]
    n_accepted = result.accepted.count()
    n_rejected = result.rejected.count()
    if n_accepted + n_rejected != n_lines:
        raise RuntimeError(
            f"{n_accepted} accepted and {n_rejected} rejected lines do not add up to {n_lines}"
        )
    log.info("Accepted %d and rejected %d of %d lines", n_accepted, n_rejected, n_lines)
    return result


def store_by_event_month(raw_df: DataFrame, table_path: str) -> VersionedTable:
    """Overwrite the table with all clean records, partitioned by event month (``unknown`` if there is none).

    Late-arriving records land in their event month's partition, and filters on ``event_month`` get partition pruning.
    """
    month = coalesce(format_month(truncate_to_day(col("tx_datetime"))), lit("unknown"))
    table = VersionedTable(
        raw_df.sparkSession, table_path, Partitioning.by_column(EVENT_MONTH)
    )
    table.overwrite(clean_transactions(raw_df).withColumn(EVENT_MONTH, month))
    return table


def compute_monthly_totals(transactions_df: DataFrame) -> DataFrame:
    """Return the row count, source file count and total amount per month of a :func:`store_by_event_month` table."""
    return transactions_df.groupBy(EVENT_MONTH).agg(
        count("*").alias("n_rows"),
        count_distinct(SOURCE_COLUMN).alias("n_files"),
        F.sum("tx_amount").alias("total_amount"),
    )


def compare_approximate_trims(raw_df: DataFrame, output_path: str) -> DataFrame:
    """Write the records within the tight approximate bounds, and return bounds and retained counts per file and setting."""
    bounds_per_setting = [
        struct(lit(name).alias("setting"), *approx_amount_bounds(trim))
        for name, trim in TRIM_SETTINGS.items()
    ]
    # Sketch results depend on merge order, so materialise the bounds before using them twice.
    bounds_df = prepare_lookup(
        sketch_amounts(
            raw_df, min(trim.relative_error for trim in TRIM_SETTINGS.values())
        )
        .filter(col("n_amounts") > 0)
        .select(SOURCE_COLUMN, "n_amounts", inline(array(*bounds_per_setting)))
    )
    clean_df = clean_transactions(raw_df)
    write_table(
        trim_amount_outliers(clean_df, bounds_df.filter(col("setting") == "tight")),
        output_path,
    )

    counts_df = (
        clean_df.join(bounds_df, SOURCE_COLUMN)
        .groupBy(SOURCE_COLUMN, "setting")
        .agg(count_if(within_bounds()).alias("n_kept"))
    )
    return bounds_df.join(counts_df, [SOURCE_COLUMN, "setting"], "left").fillna(
        0, ["n_kept"]
    )
