"""Byte-for-byte file copies between stores, run as Spark jobs over a DataFrame of byte ranges.

A file that fits in one range is compared, copied, verified and committed by a single task. Larger files are
split across tasks by range, and the store concatenates the parts. The number of jobs does not depend on the
number of files. Every step is idempotent, so a transient storage error retries only one range, and a lost
executor or an interrupted run affects only the files that were not yet committed.
"""

import logging
import time
from collections.abc import Callable, Collection, Iterator
from functools import partial
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    collect_list,
    count,
    count_if,
    explode,
    flatten,
    greatest,
    least,
    lit,
    regexp_extract,
    sequence,
    sort_array,
    struct,
    when,
)

from paysift.functions.times import floor_div
from paysift.operators.lookups import checkpoint, checkpoint_with_metrics
from paysift.schema import LINE_COLUMN, SOURCE_COLUMN
from paysift.sources.listing import list_objects
from paysift.sources.storage import (
    NO_SUCCESS_MARKER_OPTIONS,
    Storage,
    run_in_parallel,
    join_path,
)
from paysift.sources.stores import (
    ByteRange,
    Store,
    get_staging_path,
    map_batches,
    open_store,
)
from paysift.sources.tables import create_local_dataframe
from paysift.sources.text import decode_file_name

log = logging.getLogger(__name__)

RANGE_BYTES = 128 * 1024**2
WHOLE_FILES = 2**62
COPIED = "copied"
UNCHANGED = "unchanged"
FAILED = "failed"
OUTCOME_COLUMNS = ("path", "size_bytes", "status", "error")

_PENDING = "pending"
_NAMES_IN_MESSAGE = 50
_SECONDS_BEFORE_RETRIES = (0.1, 1.0)
_RANGE_SCHEMA = (
    "path string, size_bytes bigint, offset bigint, length bigint, "
    "spans array<struct<path: string, size_bytes: bigint, start: bigint, length: bigint>>, status string, error string"
)

Preparation = Callable[[Store, Store, str], None]


class TransferError(OSError):
    """Raised when some files failed to copy, after all others completed. ``outcomes`` has one row per file."""

    def __init__(self, message: str, outcomes: DataFrame):
        super().__init__(message)
        self.outcomes = outcomes


class Outcomes(NamedTuple):
    """Transfer results. ``files`` has each file's ``path``, ``size_bytes``, ``status``, and ``error`` if it failed."""

    files: DataFrame
    n_failed: int

    def together_with(self, other: "Outcomes") -> "Outcomes":
        return Outcomes(
            self.files.unionByName(other.files), self.n_failed + other.n_failed
        )

    def checked(self) -> DataFrame:
        """Return ``files``, or log each failure and raise :class:`TransferError` if any file failed."""
        if not self.n_failed:
            return self.files
        failures = self.files.filter(col("error").isNotNull()).orderBy("path")
        for failure in failures.toLocalIterator():
            log.error("%s: %s: %s", failure.path, failure.status, failure.error)
        failed_paths = ", ".join(
            failure.path for failure in failures.take(_NAMES_IN_MESSAGE)
        )
        raise TransferError(
            f"{self.n_failed} of the files did not arrive, among them {failed_paths}",
            self.files,
        )


def copy_files(
    spark: SparkSession,
    source: str,
    destination: str,
    names: Collection[str] | None = None,
    *,
    range_bytes: int = RANGE_BYTES,
    trust_sizes: bool = False,
) -> DataFrame:
    """Copy all files under ``source``, or only the relative paths in ``names``, and return their outcomes.

    Each source file produces one destination file, regardless of type, size or depth. Hidden and empty files
    are included. See :class:`FileTransfer`. Raises ``FileNotFoundError`` if the source is missing. If any file
    fails, raises :class:`TransferError` after copying the rest.
    """
    transfer = FileTransfer(spark, source, destination, range_bytes, trust_sizes)
    files, total_bytes = transfer.listing.files, None
    if names is not None:
        files = files.join(
            create_local_dataframe(spark, zip(names), "path string"),
            "path",
            "left_semi",
        )
        if len(names) < transfer.listing.n_files:
            total_bytes = files.agg(F.sum("size_bytes")).first()[0] or 0
    return transfer.copy(files, total_bytes).checked()


def write_lines(
    lines: DataFrame,
    folder: str,
    range_bytes: int = RANGE_BYTES,
    compression: str = "none",
    line_sep: str = "\n",
) -> None:
    """Write the lines of each ``source_file`` to one file at that path under ``folder``, without a shuffle.

    Each task writes a part file per ``source_file`` it holds, and the parts are concatenated in task order.
    Input that is sorted by ``source_file`` first therefore keeps its line order, regardless of file size.
    """
    with Storage(lines.sparkSession).staging_folder(folder) as staging:
        writer = (
            lines.select(SOURCE_COLUMN, LINE_COLUMN)
            .write.options(maxRecordsPerFile=0, **NO_SUCCESS_MARKER_OPTIONS)
            .partitionBy(SOURCE_COLUMN)
        )
        writer.text(staging, compression, line_sep)
        transfer = FileTransfer(lines.sparkSession, staging, folder, range_bytes)
        encoded_name, task_id = (
            regexp_extract("path", f"(?s)^{SOURCE_COLUMN}=([^/]*)/part-([0-9]+)", group)
            for group in (1, 2)
        )
        transfer.join(
            transfer.listing.files,
            decode_file_name(encoded_name),
            task_id.cast("bigint"),
        ).checked()


def split_into_byte_ranges(files: DataFrame, step: Column) -> DataFrame:
    """Split files into ranges of up to ``step`` bytes (``offset``, ``length``, ``spans``). Empty files get one row."""
    size = col("size_bytes")
    offset = col("offset")
    length = least(size - offset, step).alias("length")
    span = struct("path", "size_bytes", offset.alias("start"), length)
    offsets = sequence(lit(0), greatest(size - 1, lit(0)), step)
    return files.withColumn("offset", explode(offsets)).select(
        "path", "size_bytes", "offset", length, array(span).alias("spans")
    )


class FileTransfer:
    """Copies files from a source folder's ``listing`` to a destination folder, which is created if needed.

    An existing destination file is compared with its source and skipped if identical. With ``trust_sizes``,
    matching sizes are enough and neither file is read. A file that differs is replaced, and the old version is
    retained as described in :meth:`~paysift.sources.stores.Store.set_aside`. Writes are verified by reading back.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        destination: str,
        range_bytes: int = RANGE_BYTES,
        trust_sizes: bool = False,
    ):
        self.spark = spark
        self.destination = destination
        self._storage = Storage(spark)
        source_prefix, destination_prefix = (
            join_path(self._storage.qualified(folder), "")
            for folder in (source, destination)
        )
        if destination_prefix.startswith(source_prefix):
            raise ValueError(f"Cannot copy {source} into itself")
        self.listing = list_objects(spark, source)
        self.is_new_destination = not self._storage.exists(destination)
        self._storage.make_folder(destination)
        self.source = open_store(spark, source)
        self.target = open_store(spark, destination)
        self._range_bytes = range_bytes
        self._trust_sizes = trust_sizes
        self._step = range_bytes if self.target.takes_ranges else WHOLE_FILES

    def copy(
        self,
        files: DataFrame,
        total_bytes: int | None = None,
        prepare: Preparation | None = None,
    ) -> Outcomes:
        """Copy the given files from the listing, preserving their relative paths.

        ``total_bytes`` determines the number of tasks and defaults to the size of the whole listing. Tasks call
        ``prepare`` with both stores and a file's path before processing it. Its errors are attributed to that file.
        """
        total_bytes = self.listing.total_bytes if total_bytes is None else total_bytes
        return self._send(
            split_into_byte_ranges(files, lit(self._step)), total_bytes, prepare
        )

    def join(self, files: DataFrame, target: Column, order: Column) -> Outcomes:
        """Concatenate the given files from the listing into one file per ``target`` path, sorted by ``order``."""
        size = col("size_bytes")
        ordered_window = Window.partitionBy("target").orderBy(order, "path")
        span = struct(
            "path",
            "size_bytes",
            lit(0).cast("bigint").alias("start"),
            size.alias("length"),
        )
        parts = files.withColumn("target", target).select(
            col("target").alias("path"),
            F.sum(size).over(Window.partitionBy("target")).alias("size_bytes"),
            (F.sum(size).over(ordered_window) - size).alias("offset"),
            span.alias("span"),
        )
        ranges = parts.groupBy(
            "path", "size_bytes", floor_div(col("offset"), self._step).alias("range")
        ).agg(
            F.min("offset").alias("offset"),
            F.sum("span.length").alias("length"),
            sort_array(collect_list(struct("offset", "span")))["span"].alias("spans"),
        )
        return self._send(ranges, self.listing.total_bytes)

    def _send(
        self, ranges: DataFrame, total_bytes: int, prepare: Preparation | None = None
    ) -> Outcomes:
        is_multipart = col("length") < col("size_bytes")
        with self._storage.staging_folder(self.destination) as staging:
            steps = _Steps(
                self.source,
                self.target,
                staging.rpartition("/")[2],
                self._trust_sizes,
                prepare,
            )
            results, metrics = checkpoint_with_metrics(
                self._apply(steps.begin, ranges, total_bytes),
                bytes_in_parts=F.sum(when(is_multipart, col("length"))),
                n_failed=count_if(~is_multipart & (col("status") == FAILED)),
            )
            outcomes = Outcomes(
                results.filter(~is_multipart).select(*OUTCOME_COLUMNS),
                metrics["n_failed"],
            )
            if multipart_bytes := metrics["bytes_in_parts"]:
                return outcomes.together_with(
                    self._send_in_parts(
                        results.filter(is_multipart), steps, multipart_bytes
                    )
                )
            return outcomes

    def _send_in_parts(
        self, compared_ranges: DataFrame, steps: "_Steps", total_bytes: int
    ) -> Outcomes:
        """Copy multipart files. A file is rewritten if any range differs, and committed only if all parts succeed."""
        is_unchanged = bool_and(col("status") == UNCHANGED).over(
            Window.partitionBy("path")
        )
        status = when(is_unchanged, UNCHANGED).otherwise(_PENDING)
        no_error = lit(None).cast("string")
        ranges = compared_ranges.withColumns({"status": status, "error": no_error})
        part_results = checkpoint(self._apply(steps.write_part, ranges, total_bytes))
        sorted_parts = sort_array(collect_list(struct("offset", "spans")))
        files = part_results.groupBy("path", "size_bytes").agg(
            F.min("offset").alias("offset"),
            sorted_parts["offset"].alias("offsets"),
            flatten(sorted_parts["spans"]).alias("spans"),
            when(count("error") > 0, FAILED).otherwise(F.max("status")).alias("status"),
            F.max("error").alias("error"),
        )
        if self.target.joins_parts:
            staged_files = files.filter(col("status") == _PENDING).toLocalIterator()
            run_in_parallel(
                self.spark,
                partial(self._concatenate, staging=steps.staging),
                staged_files,
            )
        results, metrics = checkpoint_with_metrics(
            self._apply(steps.finish, files), n_failed=count("error")
        )
        return Outcomes(results.select(*OUTCOME_COLUMNS), metrics["n_failed"])

    def _apply(
        self, step: Callable[[dict], str], rows: DataFrame, total_bytes: int = 0
    ) -> DataFrame:
        n_ranges = -(-total_bytes // self._range_bytes)
        n_tasks = (
            n_ranges
            if self.target.takes_ranges
            else min(n_ranges, self.listing.n_files)
        )
        return map_batches(
            self.listing.spread(rows, n_tasks),
            partial(_attempt, step=step),
            _RANGE_SCHEMA,
        )

    def _concatenate(self, file: Row, staging: str) -> None:
        """Concatenate a file's staged parts without copying data, which only the Hadoop client supports.

        If this leaves the staged file incomplete, it is rejected at commit time.
        """
        parts = [
            join_path(self.destination, get_staging_path(file.path, staging, offset))
            for offset in file.offsets
        ]
        try:
            self._storage.concatenate(
                parts, join_path(self.destination, get_staging_path(file.path, staging))
            )
        except Py4JJavaError as error:
            log.error("%s: %s", file.path, error.java_exception.toString())


class _Steps(NamedTuple):
    """Per-row transfer steps that run on executors. Each step returns the row's new status."""

    source: Store
    target: Store
    staging: str
    trust_sizes: bool
    prepare: Preparation | None

    def begin(self, row: dict) -> str:
        """Compare a range with the destination, and copy it immediately if it differs and covers the whole file."""
        if self.prepare and not row["offset"]:
            self.prepare(self.source, self.target, row["path"])
        if self._has_arrived(row, self.trust_sizes):
            return UNCHANGED
        if row["length"] < row["size_bytes"]:
            return _PENDING
        self.target.put(row["path"], self._chunks(row), self.staging)
        self.target.take_checksums(self.source, row["path"], self.staging)
        return COPIED

    def write_part(self, row: dict) -> str:
        self.target.put_range(
            row["path"], row["offset"], self._chunks(row), self.staging
        )
        return _PENDING

    def finish(self, row: dict) -> str:
        """Commit the staged file, or verify the destination if a lost task attempt has already committed it."""
        staged_path = get_staging_path(row["path"], self.staging)
        if self.target.size_of(staged_path) == row["size_bytes"]:
            self.target.place(staged_path, row["path"])
        elif not self._has_arrived(row, trust_sizes=False):
            raise OSError("The store did not join the parts")
        self.target.take_checksums(self.source, row["path"], self.staging)
        return COPIED

    def _has_arrived(self, row: dict, trust_sizes: bool) -> bool:
        if self.target.size_of(row["path"]) != row["size_bytes"]:
            return False
        return trust_sizes or self.target.holds(
            row["path"], row["offset"], self._chunks(row)
        )

    def _chunks(self, row: dict) -> Iterator[bytes]:
        return self.source.chunks(ByteRange(**span) for span in row["spans"])


def _attempt(rows: list[dict], step: Callable[[dict], str]) -> Iterator[tuple]:
    """Run ``step`` on each pending row. An ``OSError`` is recorded on the row instead of failing the task."""
    for row in rows:
        status = row.get("status", _PENDING)
        error = row.get("error")
        try:
            status = _run_with_retries(step, row) if status == _PENDING else status
        except OSError as exc:
            status, error = FAILED, str(exc)
        yield row["path"], row["size_bytes"], row.get("offset"), row.get(
            "length"
        ), row.get("spans"), status, error


def _run_with_retries(step: Callable[[dict], str], row: dict) -> str:
    for delay_seconds in _SECONDS_BEFORE_RETRIES:
        try:
            return step(row)
        except OSError:
            time.sleep(delay_seconds)
    return step(row)
