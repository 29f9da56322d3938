"""Scheduled job that cleans a list of raw files into a new snapshot identified by its run time.

Files are cleaned in groups that run concurrently. Each file's outcome is recorded in its own folder as
soon as its group's records are committed. The run folder also contains::

    _attempts/<number>.json   the files scheduled for each attempt
    _report.json              every file's outcome; marks the run as finished
"""

import logging
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from datetime import datetime
from functools import partial, reduce
from os.path import splitext
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit

from paysift.operators.cleaning import (
    Trim,
    amount_bounds,
    validate_records,
    with_bounds,
    within_bounds,
)
from paysift.schema import CLEAN_COLUMNS, SOURCE_COLUMN
from paysift.sources.runs import (
    ATTEMPTS_FOLDER,
    RUN_REPORT,
    SOURCE_STEM_COLUMN,
    RunSnapshot,
    file_stem,
)
from paysift.sources.storage import Storage, run_in_parallel, join_path
from paysift.sources.tables import create_local_dataframe
from paysift.sources.text import (
    UnreadableFileCollector,
    batch_files_by_size,
    get_file_sizes,
    read_transactions,
)

log = logging.getLogger(__name__)

# Files are cleaned in groups of this size. An interruption loses only the groups in progress.
BYTES_PER_GROUP = 16 * 1024**3
GROUPS_AT_ONCE = 16

# A file of at least this fraction of the group size produces enough tasks to run as its own group.
_SHARE_OF_LARGE_FILE = 1 / 8
_REPORT_SCHEMA = f"{SOURCE_COLUMN} string, status string, rows_in bigint, rows_out bigint, attempt int"


class FileOutcome(NamedTuple):
    """Result of cleaning one file. ``status`` is ``ok``, ``no_valid_rows`` or ``missing_or_empty``."""

    source_file: str
    status: str
    rows_in: int
    rows_out: int
    attempt: int


def clean_files(
    spark: SparkSession,
    input_folder: str,
    file_names: Iterable[str] | None,
    output_folder: str,
    run_time: datetime,
    *,
    trim: Trim | None = Trim(),
    resume: bool = False,
    bytes_per_group: int = BYTES_PER_GROUP,
    groups_at_once: int = GROUPS_AT_ONCE,
) -> "CleaningRun":
    """Clean and trim the given files in ``input_folder`` (all if ``None``) into the snapshot for ``run_time``.

    A missing or unusable file is reported and does not block the others. Retrying after an interruption
    processes the remaining files. A finished run is never overwritten: the call raises ``FileExistsError``,
    or is a no-op with ``resume``, so a scheduler can safely retry a task that already succeeded.
    Increase ``groups_at_once`` until the groups' tasks, one per 128 MiB, saturate the cluster.
    """
    run = CleaningRun(spark, output_folder, run_time)
    if not (resume and run.is_finished()):
        run.attempt(input_folder, file_names, trim, bytes_per_group, groups_at_once)
        run.finish()
    return run


class CleaningRun:
    """The persisted output of a finished or partial cleaning run."""

    def __init__(self, spark: SparkSession, output_folder: str, run_time: datetime):
        self.spark = spark
        self._snapshot = RunSnapshot(spark, output_folder, run_time)
        self.folder, self.run_time = self._snapshot.folder, self._snapshot.run_time
        self._attempts = join_path(self.folder, ATTEMPTS_FOLDER)
        self._report = join_path(self.folder, RUN_REPORT)
        self._storage = Storage(spark)

    def is_finished(self) -> bool:
        return self._storage.exists(self._report)

    def outcomes(self) -> list[FileOutcome]:
        """Return the outcomes of the files completed so far."""
        outcome_dicts = (
            self._storage.read_document(self._report)
            if self.is_finished()
            else self._snapshot.markers()
        )
        return sorted(FileOutcome(**outcome) for outcome in outcome_dicts)

    def file_names(self) -> set[str]:
        """Return the names of the files scheduled by any attempt, whether or not they completed."""
        return {
            name
            for path in self._attempt_paths()
            for name in self._storage.read_document(path)
        }

    def report(self) -> DataFrame:
        """Return :meth:`outcomes` as a DataFrame."""
        return create_local_dataframe(self.spark, self.outcomes(), _REPORT_SCHEMA)

    def rows(self, file_names: Iterable[str] | None = None) -> DataFrame:
        """Read the records of completed files, optionally limited to ``file_names``. Partial writes are skipped."""
        stored_files = {
            outcome.source_file for outcome in self.outcomes() if outcome.rows_out
        }
        return self._read(
            sorted(
                stored_files
                if file_names is None
                else stored_files.intersection(file_names)
            )
        )

    def totals(self) -> DataFrame:
        """Return each stored file's row count, total amount and the attempt that wrote it."""
        return (
            self.report()
            .select(SOURCE_COLUMN, "attempt")
            .join(self._stored_totals(), SOURCE_COLUMN)
        )

    def audit(self) -> DataFrame:
        """Return each file's outcome with its actual row count and total amount, and whether the run is finished.

        Only the run folder is read, so this also works on a published copy.
        """
        audit_df = (
            self.report()
            .drop("attempt")
            .join(self._stored_totals(), SOURCE_COLUMN, "left")
            .fillna(0, ["n_rows"])
        )
        return audit_df.withColumn("run_finished", lit(self.is_finished()))

    def attempt(
        self,
        input_folder: str,
        file_names: Iterable[str] | None,
        trim: Trim | None = Trim(),
        bytes_per_group: int = BYTES_PER_GROUP,
        groups_at_once: int = GROUPS_AT_ONCE,
    ) -> None:
        """Clean the given files, skipping those completed by an earlier attempt.

        A group containing an unreadable file is retried without that file, and
        :class:`~paysift.sources.text.UnreadableFilesError` is raised at the end.
        """
        if self.is_finished():
            raise FileExistsError(
                f"Refusing to overwrite the finished run at {self.folder}"
            )
        sizes = get_file_sizes(self.spark, input_folder)
        completed = {outcome.source_file for outcome in self.outcomes()}
        pending = [
            name
            for name in dict.fromkeys(sizes if file_names is None else file_names)
            if name not in completed
        ]
        if len({file_stem(name) for name in [*completed, *pending]}) < len(
            completed
        ) + len(pending):
            raise ValueError(
                "Two file names differ only in their extension, and would share a snapshot"
            )

        build_marker = partial(
            _build_outcome, sizes=sizes, attempt=self.begin_attempt(pending)
        )

        def clean_group(group_files: list[str]) -> None:
            raw_df = read_transactions(
                self.spark,
                [
                    join_path(input_folder, name)
                    for name in group_files
                    if sizes.get(name)
                ],
            )
            self._snapshot.write_files(
                *_parse_with_keep_condition(raw_df, trim), group_files, build_marker
            )

        self._snapshot.clear(pending)
        unreadable_files = UnreadableFileCollector(self._snapshot.clear)
        groups = _batch_files_by_size(pending, sizes, bytes_per_group)
        run_in_parallel(
            self.spark,
            partial(unreadable_files.work_around, clean_group),
            groups,
            groups_at_once,
        )
        unreadable_files.check()

    def begin_attempt(self, file_names: Sequence[str]) -> int:
        """Record the files scheduled for a new attempt and return the attempt number."""
        attempt = len(self._attempt_paths()) + 1
        self._storage.create_document(
            join_path(self._attempts, f"{attempt:06d}.json"), list(file_names)
        )
        return attempt

    def finish(self) -> None:
        """Write the report, which marks the run as finished and immutable."""
        self._storage.create_document(
            self._report, [outcome._asdict() for outcome in self.outcomes()]
        )
        log.info("Finished %s", self.folder)

    def _stored_totals(self) -> DataFrame:
        return (
            self.rows()
            .groupBy(SOURCE_COLUMN)
            .agg(count("*").alias("n_rows"), F.sum("tx_amount").alias("total_amount"))
        )

    def _read(self, file_names: Sequence[str]) -> DataFrame:
        stems_by_extension = defaultdict(list)
        for stem, extension in map(splitext, file_names):
            stems_by_extension[extension].append(stem)
        dfs = (
            self._snapshot.read(stems_by_extension[extension]).select(
                concat(SOURCE_STEM_COLUMN, lit(extension)).alias(SOURCE_COLUMN),
                *CLEAN_COLUMNS,
            )
            for extension in list(stems_by_extension) or [""]
        )
        return reduce(DataFrame.unionByName, dfs)

    def _attempt_paths(self) -> list[str]:
        return [
            join_path(self._attempts, name)
            for name in self._storage.names(self._attempts)
        ]


def _parse_with_keep_condition(
    raw_df: DataFrame, trim: Trim | None
) -> tuple[DataFrame, Column]:
    """Return all parsed records and the filter condition that selects the ones to keep."""
    records_df = validate_records(raw_df)
    is_valid = col("reason").isNull()
    if trim is None:
        return records_df, is_valid
    return (
        with_bounds(records_df, amount_bounds(raw_df, trim)),
        is_valid & within_bounds(),
    )


def _build_outcome(
    name: str, rows_in: int, rows_out: int, sizes: Mapping[str, int], attempt: int
) -> dict:
    status = (
        "ok" if rows_out else "no_valid_rows" if sizes.get(name) else "missing_or_empty"
    )
    level = logging.INFO if rows_out else logging.WARNING
    log.log(level, "%s: %s, kept %d of %d records", name, status, rows_out, rows_in)
    return FileOutcome(name, status, rows_in, rows_out, attempt)._asdict()


def _batch_files_by_size(
    file_names: Sequence[str], sizes: Mapping[str, int], limit: int
) -> Iterator[list[str]]:
    """Yield each large file as its own group, largest first to avoid stragglers, then group the rest by size."""
    large_files = {
        name
        for name in file_names
        if sizes.get(name, 0) >= limit * _SHARE_OF_LARGE_FILE
    }
    yield from (
        [name]
        for name in sorted(large_files, key=lambda name: (-sizes.get(name, 0), name))
    )
    yield from batch_files_by_size(
        {name: sizes.get(name, 0) for name in file_names if name not in large_files},
        limit,
    )
