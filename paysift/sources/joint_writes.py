"""Support for concurrent Spark jobs appending disjoint partitions to the same output folder.

Hadoop's committer stages a job's completed task output in ``_temporary/<attempt ID>`` and commits everything under
that path. Each job therefore gets a unique attempt ID and skips cleanup on success to preserve other jobs' output.
There is no equivalent setting for failures: an aborted job deletes all of ``_temporary``, so concurrent jobs may
silently lose data. Row counts are therefore verified after concurrent writes.
"""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from itertools import count
from threading import Lock

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from paysift.sources.storage import (
    NO_SUCCESS_MARKER_OPTIONS,
    PENDING_FOLDER,
    Storage,
    join_path,
)
from paysift.sources.text import find_unreadable_file

_ATTEMPT_ID_KEY = "mapreduce.job.application.attempt.id"
# Prevent FileOutputCommitter and the S3A committers from cleaning up other jobs' pending output.
_CONCURRENT_WRITE_OPTIONS = {
    "mapreduce.fileoutputcommitter.cleanup.skipped": "true",
    "fs.s3a.committer.abort.pending.uploads": "false",
}


class ConcurrentWriteError(OSError):
    """Raised when a job fails or loses rows during concurrent writes. It may succeed if retried in isolation."""


class SharedOutputFolder:
    """An output folder to which threads in a single process append disjoint Parquet partitions."""

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folder
        self._storage = Storage(spark)
        self._lock = Lock()
        self._numbers = count(1)
        self._while_in_use = ExitStack()
        self._n_writing, self._was_shared = 0, False

    def append(self, writer: DataFrameWriter) -> None:
        """Run a partitioned write. Unreadable input errors are unrelated to concurrency and propagate unchanged."""
        staging_path = join_path(self._folder, PENDING_FOLDER)
        with self._admitted() as attempt_id, self._storage.staging_folder(
            staging_path, str(attempt_id)
        ):
            options = (
                NO_SUCCESS_MARKER_OPTIONS
                | _CONCURRENT_WRITE_OPTIONS
                | {_ATTEMPT_ID_KEY: attempt_id}
            )
            try:
                writer.options(**options).mode("append").parquet(self._folder)
            except (Py4JJavaError, PySparkException) as error:
                if self._was_shared and not find_unreadable_file(error):
                    raise ConcurrentWriteError(
                        f"A job failed beside others in {self._folder}"
                    ) from error
                raise

    def confirm(
        self, read_output: Callable[[], DataFrame], expected_count: int
    ) -> None:
        """Verify the row count of a job's partitions if any writes overlapped. Reads only Parquet footers."""
        if (
            self._was_shared
            and (actual_count := read_output().count()) != expected_count
        ):
            raise ConcurrentWriteError(
                f"{actual_count} of a job's {expected_count} rows arrived in {self._folder}"
            )

    @contextmanager
    def _admitted(self) -> Iterator[int]:
        """Yield a unique attempt ID. The first active writer recreates ``_temporary`` and the last removes it."""
        with self._lock:
            if self._n_writing:
                self._was_shared = True
            else:
                self._while_in_use.enter_context(
                    self._storage.staging_folder(self._folder, PENDING_FOLDER)
                )
            self._n_writing += 1
            attempt_id = next(self._numbers)
        try:
            yield attempt_id
        finally:
            with self._lock:
                self._n_writing -= 1
                if not self._n_writing:
                    self._while_in_use.close()
