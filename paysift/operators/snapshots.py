"""Select and compare snapshots across cleaning runs. A snapshot is one run's output for one source file."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, least, max_by, when

from paysift.operators.lookups import prepare_lookup
from paysift.schema import CLEAN_COLUMNS, SOURCE_COLUMN


def get_latest_per_file(df: DataFrame, time_col: str) -> DataFrame:
    """Return all rows with the latest ``time_col`` value for their file, without shuffling the input rows."""
    latest_df = df.groupBy(SOURCE_COLUMN).agg(F.max(time_col).alias(time_col))
    return df.join(
        prepare_lookup(latest_df), [SOURCE_COLUMN, time_col], "left_semi"
    ).select(*df.columns)


def current_snapshots(snapshots_df: DataFrame) -> DataFrame:
    """Return each file's latest snapshot in full. Files skipped by the latest run fall back to an earlier run."""
    return get_latest_per_file(snapshots_df, "run_time")


def snapshot_changes(snapshots_df: DataFrame) -> DataFrame:
    """Count the unchanged, added and removed rows in each snapshot relative to the file's previous snapshot.

    Snapshots are compared as multisets, so a changed row counts as one removed and one added.
    """
    record_window = Window.partitionBy(SOURCE_COLUMN, *CLEAN_COLUMNS).orderBy(
        "run_time"
    )
    overlaps_df = (
        snapshots_df.groupBy(SOURCE_COLUMN, "run_time", *CLEAN_COLUMNS)
        .agg(count("*").alias("n"))
        .select(
            SOURCE_COLUMN,
            "run_time",
            "n",
            lag("run_time").over(record_window).alias("last_seen"),
            least("n", lag("n", default=0).over(record_window)).alias("n_again"),
        )
        .groupBy(SOURCE_COLUMN, "run_time", "last_seen")
        .agg(F.sum("n").alias("n"), F.sum("n_again").alias("n_again"))
    )
    # A row is unchanged only if it was last seen in the file's previous run. Since last_seen cannot
    # be later than that run, only its maximum needs checking.
    file_window = Window.partitionBy(SOURCE_COLUMN).orderBy("run_time")
    n_unchanged = when(
        col("last_seen") == col("previous_run"), col("n_again")
    ).otherwise(0)
    return (
        overlaps_df.groupBy(SOURCE_COLUMN, "run_time")
        .agg(
            F.sum("n").alias("n_rows"),
            F.max("last_seen").alias("last_seen"),
            max_by("n_again", "last_seen").alias("n_again"),
        )
        .withColumns(
            {
                "previous_run": lag("run_time").over(file_window),
                "n_before": lag("n_rows", default=0).over(file_window),
            }
        )
        .select(
            SOURCE_COLUMN,
            "run_time",
            "previous_run",
            n_unchanged.alias("n_same"),
            (col("n_rows") - n_unchanged).alias("n_added"),
            (col("n_before") - n_unchanged).alias("n_removed"),
        )
    )
