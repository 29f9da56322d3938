"""Distributed recursive file listing. Spark's built-in listing hides marker files and collects to the driver.

The traversal is breadth-first: folders are distributed across tasks, which return unvisited subfolders for the next
job. A task with few folders descends further, so a small tree needs one job and any tree at most one job per level.
"""

import posixpath
from collections import Counter, deque
from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

from pyarrow.fs import FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from paysift.operators.lookups import checkpoint_with_metrics
from paysift.sources.stores import Store, map_batches, open_store

# Target files or folders per task, to amortize startup overhead. Beyond the wave limit, each task gets more items.
_ITEMS_PER_TASK = 64
_MAX_TASK_WAVES = 16
_LISTING_SCHEMA = "path string, size_bytes bigint, modified_at timestamp_ntz"


class Listing(NamedTuple):
    """A file listing. ``files`` contains each file's relative ``path``, ``size_bytes`` and ``modified_at`` (UTC)."""

    files: DataFrame
    n_files: int
    total_bytes: int

    def spread(self, df: DataFrame, min_partitions: int = 1) -> DataFrame:
        """Repartition a DataFrame of per-file work items based on the number of listed files."""
        return _repartition_by_item_count(df, self.n_files, min_partitions)


def list_objects(spark: SparkSession, folder: str) -> Listing:
    """Recursively list all files, including hidden and empty ones. Raise ``FileNotFoundError`` if ``folder`` is missing.

    Only counts are collected to the driver. A folder is listed before its subfolders, so if the listing includes
    a completion marker, it also includes the output that was complete when that marker was written.
    """
    walk = partial(_walk_folders, store=open_store(spark, folder))
    is_folder = col("size_bytes").isNull()
    folders = spark.range(1, numPartitions=1).select(lit("").alias("path"))
    file_dfs = []
    totals = Counter()
    while True:
        entries_df, metrics = checkpoint_with_metrics(
            map_batches(folders, walk, _LISTING_SCHEMA),
            n_folders=count_if(is_folder),
            n_files=count("size_bytes"),
            total_bytes=coalesce(F.sum("size_bytes"), lit(0)),
        )
        file_dfs.append(entries_df.filter(~is_folder))
        totals.update(metrics)
        if not metrics["n_folders"]:
            return Listing(
                reduce(DataFrame.union, file_dfs),
                totals["n_files"],
                totals["total_bytes"],
            )
        folders = _repartition_by_item_count(
            entries_df.filter(is_folder), metrics["n_folders"]
        )


def _repartition_by_item_count(
    df: DataFrame, n_items: int, min_partitions: int = 1
) -> DataFrame:
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(
        min_partitions,
        min(-(-n_items // _ITEMS_PER_TASK), _MAX_TASK_WAVES * parallelism),
    )
    return df.repartition(n_partitions) if n_partitions > 1 else df


def _walk_folders(folders: list[dict], store: Store) -> Iterator[tuple]:
    """Yield the files found by a bounded breadth-first traversal, then any unvisited folders with a null size."""
    pending = deque(folder["path"] for folder in folders)
    for _ in range(max(len(pending), _ITEMS_PER_TASK)):
        if not pending:
            return
        folder = pending.popleft()
        for entry in store.entries(folder):
            path = posixpath.join(folder, entry.base_name)
            if entry.is_file:
                yield path, entry.size, entry.mtime_ns // 1000
            elif entry.type == FileType.Directory:
                pending.append(path)
    yield from ((path, None, None) for path in pending)
