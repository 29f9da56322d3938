"""Shared utilities for the streaming jobs.

Each job owns one folder, which holds its tables and streaming checkpoints. On restart, Spark replays
the interrupted batch, so every table update either is idempotent or commits the batch number
along with its rows and is skipped on replay.

No job uses a watermark, so late rows are always processed. State that is bounded by the number of
time periods or customers lives in Spark's state store. Where state grows with payment volume, the
stored table itself is the state, and a batch appends only the rows that it changes.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from paysift.operators.lookups import checkpoint
from paysift.sources.storage import join_path
from paysift.sources.versioned import Partitioning, VersionedTable

# Time range covered by one table partition. Use a shorter period for higher-volume feeds.
PARTITION_PERIOD = timedelta(days=1)


@dataclass(frozen=True)
class StreamJob:
    """Stream writers that are ready to start, and a function to ``read`` the table they maintain."""

    writers: Sequence[DataStreamWriter]
    read: Callable[[], DataFrame]

    def catch_up(self) -> DataFrame:
        """Process all currently available data, stop, and return the table."""
        queries = []
        try:
            for writer in self.writers:
                queries.append(writer.trigger(availableNow=True).start())
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
        return self.read()

    def start(self, interval: str = "1 minute") -> list[StreamingQuery]:
        """Start the queries, triggering one micro-batch per ``interval``."""
        return [
            writer.trigger(processingTime=interval).start() for writer in self.writers
        ]


def build_batch_writer(
    stream: DataFrame, folder: str, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Build a writer that passes each micro-batch and its number to ``process_batch``."""
    return stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", join_path(folder, "progress")
    )


def build_parquet_writer(stream: DataFrame, folder: str, name: str) -> DataStreamWriter:
    """Build a writer that appends to the Parquet table ``<folder>/<name>``, exactly once via the file sink log."""
    writer = stream.writeStream.format("parquet").option(
        "path", join_path(folder, name)
    )
    return writer.option("checkpointLocation", join_path(folder, f"{name}_progress"))


def is_new_batch(table: VersionedTable, batch_no: int) -> bool:
    """Return whether the batch is not yet committed, based on the ``batch_no`` that updates record in the notes."""
    return batch_no > table.notes().get("batch_no", -1)


class ChangeLog:
    """A merge-on-read table with one row per key, stored as per-batch changes. Key equality is null-safe.

    A batch writes only the rows it changes, regardless of partition size. Reads select the latest
    change for each key, and a partition is compacted once it becomes fragmented.
    ``template_df`` is any DataFrame with the table's columns, and the keys must determine the partition.
    """

    def __init__(
        self,
        template_df: DataFrame,
        path: str,
        keys: Sequence[str],
        partitioning: Partitioning,
    ):
        self._columns = template_df.columns
        self._keys = list(keys)
        self._values = struct(
            *(name for name in template_df.columns if name not in keys)
        )
        log_df = template_df.select(
            *keys, self._values.alias("values"), lit(0).cast("bigint").alias("batch_no")
        )
        self.table = VersionedTable(
            template_df.sparkSession, path, partitioning, log_df.schema.toNullable()
        )

    def read(
        self,
        partitions: Iterable[str | int] | None = None,
        key_filter: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Return the current rows. ``key_filter`` filters them by key before any shuffle."""
        return (
            self._in_force(key_filter(self.table.read(partitions)))
            .select(*self._keys, "values.*")
            .select(*self._columns)
        )

    def update(self, old_df: DataFrame, new_df: DataFrame, batch_no: int) -> None:
        """Replace the rows in ``old_df`` with those in ``new_df``, unless this batch is already committed."""
        if not is_new_batch(self.table, batch_no):
            return
        changes = (
            old_df.select(*self._keys, self._values.alias("old"))
            .unionByName(
                new_df.select(*self._keys, self._values.alias("values")),
                allowMissingColumns=True,
            )
            .groupBy(*self._keys)
            .agg(F.max("old").alias("old"), F.max("values").alias("values"))
            .filter(~col("old").eqNullSafe(col("values")))
            .select(
                *self._keys, "values", lit(batch_no).cast("bigint").alias("batch_no")
            )
        )
        self.table.append(changes, self._in_force, batch_no=batch_no)

    def _in_force(self, changes: DataFrame) -> DataFrame:
        """Return the latest change per key, excluding deleted keys. A null ``values`` struct is a tombstone."""
        latest = F.max(struct("batch_no", "values")).alias("last")
        return (
            changes.groupBy(*self._keys)
            .agg(latest)
            .select(*self._keys, "last.*")
            .filter(col("values").isNotNull())
        )


def get_affected_partitions(df: DataFrame, partitioning: Partitioning) -> list[int]:
    """Collect the distinct partition values of ``df``. The result is bounded by the number of time periods."""
    return [row[0] for row in df.select(partitioning.value).distinct().collect()]


def build_upsert_job(
    aggregates: DataFrame, folder: str, keys: Sequence[str], partitioning: Partitioning
) -> StreamJob:
    """Build a job that stores a streaming aggregation in a table, upserting the groups that each batch changes."""
    table = VersionedTable(
        aggregates.sparkSession,
        join_path(folder, "table"),
        partitioning,
        aggregates.schema,
    )

    def upsert_batch(batch_df: DataFrame, batch_no: int) -> None:
        table.merge(checkpoint(batch_df), keys)

    return StreamJob(
        [build_batch_writer(aggregates, folder, upsert_batch).outputMode("update")],
        table.read,
    )
