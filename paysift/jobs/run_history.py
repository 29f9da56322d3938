"""Read the history of scheduled runs from their output folder. Unfinished runs are ignored."""

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from paysift.jobs.cleaning_run import CleaningRun
from paysift.operators.snapshots import snapshot_changes
from paysift.sources.runs import list_run_times


def iter_finished_runs(
    spark: SparkSession, output_folder: str
) -> Iterator[CleaningRun]:
    """Iterate over the finished runs in the folder, newest first."""
    runs = (
        CleaningRun(spark, output_folder, run_time)
        for run_time in reversed(list_run_times(spark, output_folder))
    )
    return (run for run in runs if run.is_finished())


def read_current_records(spark: SparkSession, output_folder: str) -> DataFrame:
    """Return each source file's records from the latest run that wrote any, tagged with that ``run_time``.

    Current snapshots are identified from the run reports, so superseded snapshots are never read.
    """
    seen_files, snapshots = set(), []
    for run in iter_finished_runs(spark, output_folder):
        source_files = {
            outcome.source_file for outcome in run.outcomes() if outcome.rows_out
        } - seen_files
        if source_files or not snapshots:
            snapshots.append(_read_with_run_time(run, source_files))
        seen_files |= source_files
    return _union_snapshots(snapshots, output_folder)


def diff_latest_runs(spark: SparkSession, output_folder: str) -> DataFrame:
    """Count the unchanged, added and removed rows per file in the latest run compared with the previous run."""
    runs = list(islice(iter_finished_runs(spark, output_folder), 2))
    changes_df = snapshot_changes(
        _union_snapshots([_read_with_run_time(run) for run in runs], output_folder)
    )
    return changes_df.filter(col("run_time") == _run_time_literal(runs[0]))


def _run_time_literal(run: CleaningRun) -> Column:
    return lit(run.run_time.isoformat()).cast("timestamp_ntz")


def _read_with_run_time(
    run: CleaningRun, source_files: Iterable[str] | None = None
) -> DataFrame:
    return run.rows(source_files).select(_run_time_literal(run).alias("run_time"), "*")


def _union_snapshots(snapshots: list[DataFrame], output_folder: str) -> DataFrame:
    if not snapshots:
        raise FileNotFoundError(f"No finished run in {output_folder}")
    return reduce(DataFrame.unionByName, snapshots)
