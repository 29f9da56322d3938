"""Read and write one Parquet dataset per cleaned file, named ``<file stem>.parquet``.

Each dataset is written directly to its final path, ``dataset=<name>/``, and is complete once its marker is written.
Datasets can be read individually, or together as one partitioned table.
"""

from collections.abc import Collection, Iterable
from itertools import compress

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat, lit

from paysift.schema import CLEAN_COLUMNS, CLEAN_SCHEMA
from paysift.sources.storage import (
    NO_SUCCESS_MARKER_OPTIONS,
    PENDING_FOLDER,
    Storage,
    run_in_parallel,
    join_path,
    literal_path,
)
from paysift.sources.tables import create_local_dataframe
from paysift.sources.text import extract_file_stem

DATASET_COLUMN = "dataset"
DATASET_SUFFIX = ".parquet"


def dataset_name_for_file(file_name: Column) -> Column:
    """Derive the output dataset name from a raw file name."""
    return concat(extract_file_stem(file_name), lit(DATASET_SUFFIX)).alias(
        DATASET_COLUMN
    )


def raise_if_datasets_exist(
    spark: SparkSession, folder: str, datasets: Iterable[str]
) -> None:
    """Raise ``FileExistsError`` if any of the datasets already exists in ``folder``."""
    storage = Storage(spark)
    if conflicts := sorted(
        {
            *storage.names(folder),
            *storage.partitions(folder, DATASET_COLUMN),
        }.intersection(datasets)
    ):
        raise FileExistsError(
            f"Refusing to overwrite {', '.join(conflicts)} in {folder}"
        )


def write_datasets(
    df: DataFrame, folder: str, datasets: Collection[str] | None = None
) -> list[str]:
    """Write ``df`` partitioned by ``dataset`` in a single job and return the names of the datasets written.

    Nothing is written if any target dataset is already complete. Partial output from an interrupted run is replaced.
    Passing the candidate names as ``datasets`` avoids a scan of ``df`` when the folder is not empty.
    """
    spark = df.sparkSession
    storage = Storage(df.sparkSession)
    if existing := storage.partitions(folder, DATASET_COLUMN):
        names = (
            [row[0] for row in df.select(DATASET_COLUMN).distinct().collect()]
            if datasets is None
            else datasets
        )
        raise_if_datasets_exist(
            spark, folder, list_complete_datasets(spark, folder, names)
        )
        run_in_parallel(
            spark,
            storage.set_aside,
            [join_path(folder, existing.pop(name)) for name in existing.keys() & names],
        )
    storage.set_aside(join_path(folder, PENDING_FOLDER))
    df.write.options(**NO_SUCCESS_MARKER_OPTIONS).mode("append").partitionBy(
        DATASET_COLUMN
    ).parquet(str(folder))
    written = {
        name: subfolder
        for name, subfolder in storage.partitions(folder, DATASET_COLUMN).items()
        if name not in existing
    }
    run_in_parallel(
        spark,
        lambda subfolder: storage.mark_complete(join_path(folder, subfolder), {}),
        written.values(),
    )
    return list(written)


def list_complete_datasets(
    spark: SparkSession, folder: str, datasets: Iterable[str]
) -> list[str]:
    """Return the subset of ``datasets`` that exist in ``folder`` and have a completion marker."""
    storage = Storage(spark)
    partitions = storage.partitions(folder, DATASET_COLUMN)
    existing = [dataset for dataset in datasets if dataset in partitions]
    complete_flags = run_in_parallel(
        spark,
        storage.is_complete,
        [join_path(folder, partitions[dataset]) for dataset in existing],
    )
    return list(compress(existing, complete_flags))


def read_datasets(
    spark: SparkSession, folder: str, datasets: Iterable[str]
) -> DataFrame:
    """Read the given datasets from ``folder``, including the ``dataset`` partition column."""
    partitions = Storage(spark).partitions(folder, DATASET_COLUMN)
    schema = f"{DATASET_COLUMN} string, {CLEAN_SCHEMA}"
    paths = [
        literal_path(join_path(folder, partitions[dataset])) for dataset in datasets
    ]
    if not paths:
        return create_local_dataframe(spark, [], schema)
    return (
        spark.read.schema(schema)
        .option("basePath", str(folder))
        .parquet(*paths)
        .select(DATASET_COLUMN, *CLEAN_COLUMNS)
    )
