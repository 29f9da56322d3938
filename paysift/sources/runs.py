"""Snapshots of cleaning runs, stored as ``<output>/run_id=<run time>/source=<file stem>/*.parquet``.

A snapshot is complete once its directory contains ``_SUCCESS``, a small JSON marker with the file's record
counts. The marker is the only commit step, so records are written directly to their final location.
"""

import logging
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from datetime import datetime, timezone
from itertools import compress
from os.path import splitext
from typing import Any

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    lit,
    regexp_replace,
    when,
)

from paysift.schema import CLEAN_COLUMNS, CLEAN_SCHEMA, SOURCE_COLUMN
from paysift.sources.joint_writes import ConcurrentWriteError, SharedOutputFolder
from paysift.sources.storage import (
    NO_SUCCESS_MARKER_OPTIONS,
    SUCCESS_MARKER,
    Storage,
    run_in_parallel,
    join_path,
    literal_path,
)
from paysift.sources.tables import create_local_dataframe
from paysift.sources.text import extract_file_stem

log = logging.getLogger(__name__)

RUN_ID_COLUMN = "run_id"
SOURCE_STEM_COLUMN = "source"
RUN_REPORT = "_report.json"
ATTEMPTS_FOLDER = "_attempts"

_KEPT_COLUMN = "kept"
# Characters that Spark escapes as %XX in partition directory names.
_PARTITION_ESCAPE_CHARS = frozenset(
    "\"#%'*/:=?\\{[]^\x7f" + "".join(map(chr, range(1, 32)))
)


def list_run_times(spark: SparkSession, output_folder: str) -> list[datetime]:
    """Return the sorted timestamps of all runs that have started writing to ``output_folder``."""
    return sorted(
        map(
            datetime.fromisoformat,
            Storage(spark).partitions(output_folder, RUN_ID_COLUMN),
        )
    )


def run_label(run_time: datetime) -> str:
    """Format a run time as a label that is safe in Hadoop paths (no spaces or colons) and sorts chronologically."""
    return run_time.isoformat().replace("-", "").replace(":", "")


def parse_run_label(label: Column) -> Column:
    """Parse a :func:`run_label` label, or one like ``2024-10-20 04:00:53.230200``. Return null if invalid."""
    normalized = regexp_replace(
        label, r"^(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)", "$1-$2-$3 $4:$5:"
    )
    return when(
        normalized.rlike(r"^[\d-]{10} [\d:]{8}(\.\d+)?\z"),
        normalized.try_cast("timestamp_ntz"),
    )


def file_stem(file_name: str) -> str:
    return splitext(file_name)[0]


class RunSnapshot:
    """Reads and writes one run's output without affecting other runs. Timezone-aware run times are converted to UTC."""

    def __init__(self, spark: SparkSession, output_folder: str, run_time: datetime):
        if run_time.tzinfo is not None:
            run_time = run_time.astimezone(timezone.utc)
        self.spark = spark
        self.run_time = run_time.replace(tzinfo=None)
        self.folder = join_path(
            output_folder, f"{RUN_ID_COLUMN}={run_label(self.run_time)}"
        )
        self._storage = Storage(spark)
        self._joint_folder = SharedOutputFolder(spark, self.folder)

    def folder_of(self, file_name: str) -> str:
        """Return the partition directory for a raw file's records."""
        return join_path(self.folder, _format_partition_name(file_name))

    def write(self, clean_df: DataFrame) -> None:
        """Write the cleaned records of all files in one job. Fail if the run already exists."""
        _build_partitioned_writer(clean_df).mode("errorifexists").parquet(self.folder)

    def write_files(
        self,
        records_df: DataFrame,
        keep_condition: Column,
        file_names: Sequence[str],
        build_marker: Callable[[str, int, int], Any],
    ) -> None:
        """Write the records matching ``keep_condition`` in one pass, then mark each file complete separately.

        ``build_marker`` builds a file's success marker content from its name and its total and kept record
        counts, which are collected in the same pass. The files' partition directories must be cleared first.
        Multiple threads may call this concurrently for different files. If one thread's output is lost
        because another fails, it is rewritten through a separate staging directory.
        """
        flagged_df = records_df.withColumn(
            _KEPT_COLUMN, coalesce(keep_condition, lit(False))
        )
        try:
            total_counts, kept_counts = _write_and_count(
                flagged_df,
                len(file_names),
                lambda df: self._write_records(df, file_names),
            )
            if len(file_names) > 1:
                self._joint_folder.confirm(
                    lambda: self.read(map(file_stem, file_names)), kept_counts.total()
                )
        except ConcurrentWriteError as error:
            log.warning("%s; writing its %d files again", error, len(file_names))
            self.clear(file_names)
            total_counts, kept_counts = _write_and_count(
                flagged_df, len(file_names), self._write_apart
            )

        def mark_file_complete(file_name: str) -> None:
            content = build_marker(
                file_name, total_counts[file_name], kept_counts[file_name]
            )
            self._storage.mark_complete(self.folder_of(file_name), content)

        run_in_parallel(self.spark, mark_file_complete, file_names)

    def clear(self, file_names: Iterable[str]) -> None:
        """Archive any output left for these files by an interrupted or failed write."""
        partitions = self._stored()
        run_in_parallel(
            self.spark,
            self._storage.set_aside,
            [self.folder_of(n) for n in file_names if file_stem(n) in partitions],
        )

    def markers(self) -> list[Any]:
        """Return the success marker contents of all completed files."""
        paths = [
            join_path(self.folder, partition_dir, SUCCESS_MARKER)
            for partition_dir in self._stored().values()
        ]
        existing_paths = compress(
            paths, run_in_parallel(self.spark, self._storage.exists, paths)
        )
        return run_in_parallel(self.spark, self._storage.read_document, existing_paths)

    def read(self, stems: Iterable[str] | None = None) -> DataFrame:
        """Read the records for the given file stems (all by default), with the stem in the ``source`` column."""
        partitions = self._stored()
        selected_stems = (
            partitions.keys() if stems is None else partitions.keys() & set(stems)
        )
        schema = f"{SOURCE_STEM_COLUMN} string, {CLEAN_SCHEMA}"
        if not selected_stems:
            return create_local_dataframe(self.spark, [], schema)
        paths = [
            literal_path(join_path(self.folder, partitions[stem]))
            for stem in sorted(selected_stems)
        ]
        reader = self.spark.read.schema(schema).option("basePath", self.folder)
        return reader.parquet(*paths).select(SOURCE_STEM_COLUMN, *CLEAN_COLUMNS)

    def _write_records(self, records_df: DataFrame, file_names: Sequence[str]) -> None:
        """Write a single file directly to its partition, or append multiple files to the run directory."""
        if len(file_names) == 1:
            records_df.select(*CLEAN_COLUMNS).write.options(
                **NO_SUCCESS_MARKER_OPTIONS
            ).parquet(self.folder_of(file_names[0]))
        else:
            self._joint_folder.append(_build_partitioned_writer(records_df))

    def _write_apart(self, records_df: DataFrame) -> None:
        with self._storage.staging_folder(self.folder) as staging:
            _build_partitioned_writer(records_df).parquet(staging)
            for partition_dir in self._storage.partitions(staging).values():
                self._storage.rename(
                    join_path(staging, partition_dir),
                    join_path(self.folder, partition_dir),
                )

    def _stored(self) -> dict[str, str]:
        return self._storage.partitions(self.folder, SOURCE_STEM_COLUMN)


def _build_partitioned_writer(records_df: DataFrame) -> DataFrameWriter:
    return records_df.select(
        extract_file_stem(col(SOURCE_COLUMN)).alias(SOURCE_STEM_COLUMN), *CLEAN_COLUMNS
    ).write.partitionBy(SOURCE_STEM_COLUMN)


def _write_and_count(
    flagged_df: DataFrame, n_files: int, write_fn: Callable[[DataFrame], None]
) -> tuple[Counter, Counter]:
    """Write the records flagged as kept and return the total and kept record counts per file."""
    observation = Observation()
    # The sketch is sized to track every file name, so its counts are exact.
    metrics = (
        call_function(
            "approx_top_k", source_col, lit(n_files + 1), lit(n_files + 16)
        ).alias(metric_name)
        for metric_name, source_col in (
            ("all", col(SOURCE_COLUMN)),
            ("dropped", when(~col(_KEPT_COLUMN), col(SOURCE_COLUMN))),
        )
    )
    write_fn(flagged_df.observe(observation, *metrics).filter(_KEPT_COLUMN))
    total_counts, dropped_counts = (
        Counter(dict(observation.get[metric_name]))
        for metric_name in ("all", "dropped")
    )
    return total_counts, total_counts - dropped_counts


def _format_partition_name(file_name: str) -> str:
    return f"{SOURCE_STEM_COLUMN}=" + "".join(
        f"%{ord(c):02X}" if c in _PARTITION_ESCAPE_CHARS else c
        for c in file_stem(file_name)
    )
