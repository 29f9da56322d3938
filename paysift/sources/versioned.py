"""A partitioned Parquet table with atomic updates.

Overwriting Parquet in place cannot read and replace the same rows, cannot empty a partition, and
corrupts the table if it is interrupted. Here every update writes new folders, followed by a small
commit manifest that lists the active folders::

    <table>/data/version=<id>/<partition column>=<value>/*.parquet
    <table>/commits/<number>.json

Unaffected partitions are not rewritten, and nothing is ever deleted. Commits are numbered without
gaps, so the latest is found by probing instead of listing. A single writer is assumed.
"""

import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce
from operator import and_
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, count_if, lit, pmod, xxhash64
from pyspark.sql.types import StringType, StructType

from paysift.functions.times import floor_div, period_index
from paysift.operators.lookups import (
    fits_broadcast,
    apply_join_hint,
    checkpoint_with_metrics,
    size_in_memory,
)
from paysift.sources.storage import Storage, join_path, literal_path
from paysift.sources.tables import create_local_dataframe

# Number of small fragments a partition can have before compaction is worthwhile.
_MAX_PIECES = 32
# Changed ids are tracked in blocks of this size. A block with far more rows than that has heavily duplicated ids.
_BLOCK_IDS = 256
_CROWDED_BLOCK_ROWS = 100_000


@dataclass(frozen=True)
class Partitioning:
    """Maps rows to partitions, the unit in which a table is rewritten.

    The name encodes the parameters, which prevents accidentally writing to a table with a different layout.
    With ``regroup``, rows scattered by a wide shuffle are rebalanced by partition before writing,
    which avoids a small file per task and partition. Adaptive query execution splits large partitions again.
    ``block`` is an optional block id shared by a small range of adjacent keys.
    """

    name: str
    value: Column
    regroup: bool = True
    block: Column | None = None

    @classmethod
    def whole(cls) -> "Partitioning":
        """Use a single partition, for tables that stay small."""
        return cls("part", lit("all"))

    @classmethod
    def by_column(cls, column: str) -> "Partitioning":
        """Partition by a non-null, non-empty string column. Input is expected to be clustered by it already."""
        return cls(column, col(column), regroup=False)

    @classmethod
    def by_period(cls, column: str, length: timedelta) -> "Partitioning":
        """Partition by fixed-length time period, numbered from the Unix epoch."""
        return cls(
            f"{column}_per_{length.total_seconds():.0f}s",
            period_index(col(column), length),
        )

    @classmethod
    def by_range(
        cls, column: str, width: int = 2**24, count: int = 4096
    ) -> "Partitioning":
        """Assign ranges of ``width`` ids round-robin to ``count`` partitions, keeping nearby ids co-located."""
        value = pmod(floor_div(col(column), width), lit(count))
        return cls(
            f"{column}_per_{width}_of_{count}",
            value,
            block=floor_div(col(column), _BLOCK_IDS),
        )


class VersionedTable:
    """A versioned table at ``path``. Readers need no ``partitioning``; all writers must use the same one.

    Each update accepts ``notes``, metadata that is committed with its rows and merged into the table's notes.
    Jobs record their progress there so that it is always consistent with the data. If a ``schema`` is given,
    the table reads as empty until its first commit.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partitioning: Partitioning | None = None,
        schema: StructType | None = None,
    ):
        self.spark = spark
        self.path = str(path)
        self.partitioning = partitioning or Partitioning.whole()
        self._schema = schema
        self._storage = Storage(spark)
        self._latest = {"number": 0, "folders": {}, "notes": {}}

    def _commit_path(self, number: int) -> str:
        return join_path(self.path, "commits", f"{number:012d}.json")

    def _current(self) -> dict[str, Any]:
        number, step = self._latest["number"], 1
        while step:
            if self._storage.exists(self._commit_path(number + step)):
                number, step = number + step, step * 2
            else:
                step //= 2
        if number > self._latest["number"]:
            self._latest = self._storage.read_document(self._commit_path(number))
        return self._latest

    def exists(self) -> bool:
        return self._current()["number"] > 0

    def notes(self) -> dict[str, Any]:
        return self._current()["notes"]

    def partitions(self) -> list[str]:
        """Return the non-empty partitions."""
        return sorted(self._current()["folders"])

    def folders(self, partitions: Iterable[str | int] | None = None) -> list[str]:
        """Return the active Parquet folders. Inactive ones under ``data`` can be deleted once no reader uses them."""
        return self._folders(self._current(), partitions)

    def _folders(
        self, commit: dict[str, Any], partitions: Iterable[str | int] | None
    ) -> list[str]:
        selected = (
            commit["folders"]
            if partitions is None
            else sorted({str(value) for value in partitions})
        )
        return [
            join_path(self.path, "data", folder)
            for value in selected
            for folder in commit["folders"].get(value, [])
        ]

    def read(self, partitions: Iterable[str | int] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions. Later updates do not affect the result."""
        commit = self._current()
        if not commit["number"]:
            if self._schema is not None:
                return create_local_dataframe(self.spark, [], self._schema)
            raise FileNotFoundError(f"No table has been committed at {self.path}")
        schema = StructType.fromJson(commit["schema"])
        folders = self._folders(commit, partitions)
        if not folders:
            return create_local_dataframe(self.spark, [], schema)
        columns = list(schema.names)
        for name in {"version", commit["partitioning"]}.difference(columns):
            schema = schema.add(name, StringType())
        reader = self.spark.read.schema(schema).option(
            "basePath", join_path(self.path, "data")
        )
        return reader.parquet(*map(literal_path, folders)).select(*columns)

    def append(
        self,
        df: DataFrame,
        compact: Callable[[DataFrame], DataFrame] | None = None,
        **notes: Any,
    ) -> None:
        """Append rows. Partitions fragmented by many appends are compacted in the same commit.

        If given, ``compact`` reduces the existing rows of those partitions to a smaller, equivalent set.
        """
        fragmented = [
            value
            for value, folders in self._current()["folders"].items()
            if len(folders) >= _MAX_PIECES
        ]
        if fragmented:
            df = df.unionByName(
                compact(self.read(fragmented)) if compact else self.read(fragmented)
            )
        self.replace(df, fragmented, **notes)

    def overwrite(self, df: DataFrame, **notes: Any) -> None:
        """Overwrite the entire table with ``df``."""
        self.replace(df, self.partitions(), **notes)

    def replace(
        self, df: DataFrame, partitions: Iterable[str | int] | None = None, **notes: Any
    ) -> None:
        """Replace the given partitions with ``df``. Defaults to the partitions present in ``df``."""
        self._commit(self._placed(df), partitions, notes, df.schema)

    def merge(
        self,
        changes: DataFrame,
        keys: Sequence[str],
        combine: Callable[[DataFrame], DataFrame] | None = None,
        **notes: Any,
    ) -> None:
        """Upsert ``changes`` by ``keys``, using null-safe key equality.

        ``changes`` must have the table's columns, and its keys must determine the partition. Its rows replace
        the matching existing rows, or are aggregated with them by ``combine``, which must group by the keys,
        be idempotent and support partial aggregation. Only the affected partitions are read.
        If the changed keys can be broadcast, unchanged rows in those partitions are copied without a shuffle.
        """
        if combine:
            self._merge_combining(changes, keys, combine, notes)
            return
        if not self.partitions():
            self.replace(changes, **notes)
            return
        changed_keys = changes.select(*keys).distinct()
        changed_keys, metrics = checkpoint_with_metrics(
            changed_keys, size_bytes=size_in_memory(changed_keys)
        )
        affected_partitions = [
            row[0]
            for row in changed_keys.select(self.partitioning.value.cast("string"))
            .distinct()
            .collect()
        ]
        changed_keys = apply_join_hint(
            changed_keys.toDF(*(f"new_{key}" for key in keys)), metrics["size_bytes"]
        )
        join_condition = reduce(
            and_, (col(key).eqNullSafe(col(f"new_{key}")) for key in keys)
        )

        existing_df = self.read(affected_partitions)
        unchanged_df = existing_df.join(changed_keys, join_condition, "left_anti")
        if fits_broadcast(self.spark, metrics["size_bytes"]):
            partitioned_df = self._placed(unchanged_df, regroup=False).unionByName(
                self._placed(changes)
            )
        else:
            partitioned_df = self._placed(unchanged_df.unionByName(changes))
        self._commit(partitioned_df, affected_partitions, notes, existing_df.schema)

    def _merge_combining(
        self,
        changes: DataFrame,
        keys: Sequence[str],
        combine: Callable[[DataFrame], DataFrame],
        notes: dict[str, Any],
    ) -> None:
        """Merge with ``combine``, using one range shuffle both to group the rows and to cluster them for writing.

        Only existing rows in changed blocks are shuffled, unless there are too many such blocks to broadcast,
        in which case all are. If key skew could overload a task, the changes are pre-aggregated.
        """
        block = (
            xxhash64(*keys)
            if self.partitioning.block is None
            else self.partitioning.block
        )
        partition = self.partitioning.value.cast("string")
        block_counts = changes.groupBy(
            partition.alias("partition"), block.alias("changed_block")
        ).count()
        block_counts, metrics = checkpoint_with_metrics(
            block_counts,
            size_bytes=size_in_memory(block_counts.select("changed_block")),
            n_crowded=count_if(col("count") > _CROWDED_BLOCK_ROWS),
        )
        versions = combine(changes) if metrics["n_crowded"] else changes

        affected_partitions, unchanged_df = [], None
        if self.partitions():
            affected_partitions = [
                row[0] for row in block_counts.select("partition").distinct().collect()
            ]
            existing_df = self.read(affected_partitions)
            if fits_broadcast(self.spark, metrics["size_bytes"]):
                changed_blocks = broadcast(block_counts.select("changed_block"))
                join_condition = block.eqNullSafe(col("changed_block"))
                unchanged_df, existing_df = (
                    existing_df.join(changed_blocks, join_condition, how)
                    for how in ("left_anti", "left_semi")
                )
            versions = existing_df.unionByName(versions)
        merged_df = combine(versions.repartitionByRange(*keys))
        output_df = (
            merged_df if unchanged_df is None else unchanged_df.unionByName(merged_df)
        )
        self._commit(
            self._placed(output_df, regroup=False),
            affected_partitions,
            notes,
            output_df.schema,
        )

    def _placed(self, df: DataFrame, regroup: bool = True) -> DataFrame:
        partitioned_df = df.withColumn(self.partitioning.name, self.partitioning.value)
        is_wide_shuffle = (
            int(self.spark.conf.get("spark.sql.shuffle.partitions")) > _MAX_PIECES
        )
        if regroup and self.partitioning.regroup and is_wide_shuffle:
            return partitioned_df.hint("rebalance", self.partitioning.name)
        return partitioned_df

    def _commit(
        self,
        df: DataFrame,
        replaced_partitions: Iterable[str | int] | None,
        notes: dict[str, Any],
        schema: StructType,
    ) -> None:
        previous = self._current()
        partition_column = self.partitioning.name
        if previous.get("partitioning", partition_column) != partition_column:
            raise ValueError(
                f"{self.path} is partitioned by {previous['partitioning']}, not by {partition_column}"
            )

        number = previous["number"] + 1
        version = f"version={number:08d}-{uuid.uuid4().hex[:8]}"
        df.write.partitionBy(partition_column).parquet(
            join_path(self.path, "data", version)
        )

        written_partitions = self._storage.partitions(
            join_path(self.path, "data", version)
        )
        replaced_partitions = set(
            written_partitions
            if replaced_partitions is None
            else map(str, replaced_partitions)
        )
        folders = {
            value: paths
            for value, paths in previous["folders"].items()
            if value not in replaced_partitions
        }
        for value, folder in written_partitions.items():
            folders[value] = [*folders.get(value, []), join_path(version, folder)]
        commit = {
            "number": number,
            "schema": schema.toNullable().jsonValue(),
            "partitioning": partition_column,
            "folders": folders,
            "notes": previous["notes"] | notes,
        }
        self._storage.create_document(self._commit_path(number), commit)
