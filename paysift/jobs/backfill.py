"""One-off backfill of an entire raw folder."""

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from paysift.jobs.publishing import publish
from paysift.operators.cleaning import Trim, clean_transactions
from paysift.schema import CLEAN_COLUMNS, SOURCE_COLUMN
from paysift.sources.datasets import (
    DATASET_COLUMN,
    DATASET_SUFFIX,
    list_complete_datasets,
    dataset_name_for_file,
    read_datasets,
    raise_if_datasets_exist,
    write_datasets,
)
from paysift.sources.runs import file_stem
from paysift.sources.storage import Storage, join_path
from paysift.sources.text import (
    UnreadableFileCollector,
    batch_files_by_size,
    get_file_sizes,
    read_transactions,
)
from paysift.sources.transfer import copy_files

log = logging.getLogger(__name__)

BYTES_PER_COMMIT = 1024**4


def clean_into_datasets(
    raw_df: DataFrame,
    folder: str,
    trim: Trim | None = Trim(),
    datasets: Collection[str] | None = None,
) -> list[str]:
    """Clean ``raw_df`` and write one new dataset per source file to ``folder`` using :func:`write_datasets`."""
    clean_df = clean_transactions(raw_df, trim).select(
        dataset_name_for_file(col(SOURCE_COLUMN)), *CLEAN_COLUMNS
    )
    return write_datasets(clean_df, folder, datasets)


def backfill(
    spark: SparkSession,
    source_folder: str,
    working_folder: str,
    published_folder: str,
    trim: Trim | None = Trim(),
    resume: bool = False,
    bytes_per_batch: int = BYTES_PER_COMMIT,
) -> DataFrame:
    """Stage the raw files, clean and trim each into its own dataset, publish the datasets, and return a summary.

    Files are staged in ``<working_folder>/raw`` and datasets written to ``<working_folder>/cleaned``. If a dataset
    already exists there or in ``published_folder``, the job raises ``FileExistsError`` before doing any work.
    With ``resume``, it continues an interrupted backfill instead and leaves completed datasets unchanged.
    Batches are committed sequentially, so an interruption loses at most ``bytes_per_batch`` of progress.

    Compressed files are staged as is and decompressed on read. File names that differ only in their
    extension raise ``ValueError``. An unreadable file does not block the others: they are published before
    :class:`~paysift.sources.text.UnreadableFilesError` is raised for it, and ``resume`` stages it again.
    """
    raw_folder = join_path(working_folder, "raw")
    cleaned_folder = join_path(working_folder, "cleaned")
    dataset_by_file = {
        name: file_stem(name) + DATASET_SUFFIX
        for name in get_file_sizes(spark, source_folder)
    }
    if len(set(dataset_by_file.values())) < len(dataset_by_file):
        raise ValueError(
            "Two file names differ only in their extension, and would share a dataset"
        )
    if not resume:
        for folder in (cleaned_folder, published_folder):
            raise_if_datasets_exist(spark, folder, dataset_by_file.values())

    completed_datasets = set(
        list_complete_datasets(spark, cleaned_folder, dataset_by_file.values())
    )
    pending = {
        name: dataset
        for name, dataset in dataset_by_file.items()
        if dataset not in completed_datasets
    }
    copy_files(spark, source_folder, raw_folder, pending)
    staged_sizes = {
        name: size
        for name, size in get_file_sizes(spark, raw_folder).items()
        if name in pending
    }
    Storage(spark).make_folder(cleaned_folder)

    def clean_batch(file_names: list[str]) -> None:
        raw_df = read_transactions(
            spark, [join_path(raw_folder, name) for name in file_names]
        )
        completed_datasets.update(
            clean_into_datasets(
                raw_df, cleaned_folder, trim, [pending[name] for name in file_names]
            )
        )
        log.info(
            "Cleaned %s to %s; %d datasets are finished",
            file_names[0],
            file_names[-1],
            len(completed_datasets),
        )

    unreadable_files = UnreadableFileCollector()
    for batch in batch_files_by_size(staged_sizes, bytes_per_batch):
        unreadable_files.work_around(clean_batch, batch)
    publish(spark, cleaned_folder, published_folder)
    unreadable_files.check()
    return (
        read_datasets(spark, published_folder, sorted(completed_datasets))
        .groupBy(DATASET_COLUMN)
        .agg(
            count("*").alias("n_rows"),
            F.sum("tx_amount").alias("total_amount"),
            F.min("tx_amount").alias("min_amount"),
            F.max("tx_amount").alias("max_amount"),
        )
    )
