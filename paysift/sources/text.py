"""List raw text files and read their lines along with the source file name."""

import logging
import os
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    left,
    length,
    lit,
    replace,
    substring_index,
    url_decode,
    when,
)

from paysift.operators.parsing import parse_records
from paysift.schema import LINE_COLUMN, RAW_SUFFIX, SOURCE_COLUMN
from paysift.sources.storage import Storage, join_path, literal_path
from paysift.sources.tables import (
    UNLIMITED_FILE_AGE_OPTIONS,
    SCHEMAS,
    create_local_dataframe,
)

log = logging.getLogger(__name__)

_FILES_PER_BATCH = 10_000
_READ_ERROR_PATTERN = re.compile(
    r"\[FAILED_READ_FILE\S*\] Encountered error while reading file \S*/(\S+)\.(?:\s|$)"
)


class UnreadableFilesError(RuntimeError):
    """Raised when some files could not be cleaned. All others are complete, so a retry processes only the failed files."""


class UnreadableFileCollector:
    """Collects read errors so that a job fails only after all readable files have been processed.

    ``rollback`` removes any partial output from a failed attempt on a batch of files.
    """

    def __init__(self, rollback: Callable[[list[str]], None] = lambda file_names: None):
        self._clear = rollback
        self._errors: dict[str, Exception] = {}

    def work_around(
        self, process_files: Callable[[list[str]], object], file_names: list[str]
    ) -> None:
        """Run ``process_files``, retrying without any file Spark reports as unreadable. Each one costs an extra pass."""
        while file_names:
            try:
                process_files(file_names)
                return
            except (Py4JJavaError, PySparkException) as error:
                if (unreadable_file := find_unreadable_file(error)) not in file_names:
                    raise
                log.error("%s: failed: %s", unreadable_file, error)
                self._errors[unreadable_file] = error
                self._clear(file_names)
                file_names = [name for name in file_names if name != unreadable_file]

    def check(self) -> None:
        """Raise :class:`UnreadableFilesError` if any files could not be read."""
        if self._errors:
            file_names = sorted(self._errors)
            raise UnreadableFilesError(
                f"Could not clean {', '.join(file_names)}"
            ) from self._errors[file_names[0]]


def extract_file_stem(file_name: Column) -> Column:
    """Return the file name without its extension."""
    extension = substring_index(file_name, ".", -1)
    return when(
        file_name.contains("."),
        left(file_name, length(file_name) - length(extension) - 1),
    ).otherwise(file_name)


def get_file_sizes(spark: SparkSession, folder: str) -> dict[str, int]:
    """Map each file name in ``folder`` to its size in bytes, excluding directories and hidden files."""
    return {
        entry.name: entry.size_bytes
        for entry in Storage(spark).entries(folder)
        if not entry.is_folder
    }


def batch_files_by_size(
    sizes: Mapping[str, int], max_bytes: int
) -> Iterator[list[str]]:
    """Yield file names in input order, in batches of at most ``max_bytes``. An oversized file gets its own batch."""
    batch, batch_bytes = [], 0
    for name, size in sizes.items():
        if batch and (batch_bytes + size > max_bytes or len(batch) == _FILES_PER_BATCH):
            yield batch
            batch, batch_bytes = [], 0
        batch.append(name)
        batch_bytes += size
    if batch:
        yield batch


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the result of :func:`get_file_sizes` as a DataFrame without opening any files."""
    return create_local_dataframe(
        spark,
        get_file_sizes(spark, folder).items(),
        f"{SOURCE_COLUMN} string, size_bytes bigint",
    )


def build_file_manifest(folder: str, file_list_df: DataFrame) -> DataFrame:
    """Reconcile the files in ``folder`` with the expected file names in the single-column ``file_list_df``."""
    expected_df = (
        file_list_df.toDF(SOURCE_COLUMN).distinct().withColumn("is_listed", lit(True))
    )
    return (
        list_files(file_list_df.sparkSession, folder)
        .join(expected_df, SOURCE_COLUMN, "full")
        .select(
            SOURCE_COLUMN,
            extract_file_stem(col(SOURCE_COLUMN)).alias("stem"),
            "size_bytes",
            col("size_bytes").isNotNull().alias("is_present"),
            col("is_listed").isNotNull().alias("is_listed"),
        )
    )


def decode_file_name(file_name: Column) -> Column:
    """Decode a file name from the ``_metadata`` column, which URL-encodes spaces and some other characters."""
    return when(
        file_name.contains("%"), url_decode(replace(file_name, lit("+"), lit("%2B")))
    ).otherwise(file_name)


def _select_lines_with_source(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        decode_file_name(col("_metadata.file_name")).alias(SOURCE_COLUMN),
        col("value").alias(LINE_COLUMN),
    )


def read_lines(
    spark: SparkSession, paths: str | os.PathLike | Iterable[str], **options: str
) -> DataFrame:
    """Read all lines from the given text files or directories in a single scan, splitting large files across tasks."""
    paths = [paths] if isinstance(paths, (str, os.PathLike)) else list(paths)
    if not paths:
        return create_local_dataframe(spark, [], SCHEMAS["tx_lines"])
    return _select_lines_with_source(
        spark.read.options(**options).text([literal_path(path) for path in paths])
    )


def read_folder(
    spark: SparkSession, folder: str, file_names: Iterable[str] | None = None
) -> DataFrame:
    """Read lines from the files in ``folder``, optionally limited to ``file_names``. Missing files are skipped."""
    existing_names = get_file_sizes(spark, folder).keys()
    selected_names = (
        existing_names if file_names is None else existing_names & set(file_names)
    )
    return read_lines(
        spark, [join_path(folder, name) for name in sorted(selected_names)]
    )


def read_transactions(
    spark: SparkSession, paths: str | os.PathLike | Iterable[str]
) -> DataFrame:
    """Parse one or more text files into raw transaction records with ``source_file`` and nine string fields."""
    return parse_records(read_lines(spark, paths))


def find_unreadable_file(error: Exception) -> str | None:
    """Return the file name from a Spark ``FAILED_READ_FILE`` error, or ``None`` for any other error."""
    match = _READ_ERROR_PATTERN.search(str(error))
    return match and unquote(match[1])


def stream_lines(
    spark: SparkSession,
    folder: str,
    pattern: str = f"*{RAW_SUFFIX}",
    **options: str | int,
) -> DataFrame:
    """Stream lines from files arriving in ``folder``, oldest first. Files are never split across micro-batches.

    ``options`` are passed to Spark's file source; ``maxBytesPerTrigger`` controls the micro-batch size.
    """
    reader = spark.readStream.options(**UNLIMITED_FILE_AGE_OPTIONS | options)
    return _select_lines_with_source(
        reader.text(join_path(literal_path(folder), pattern))
    )
