"""Streaming deduplication that keeps the latest version of each payment."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from paysift.sources.storage import join_path
from paysift.sources.versioned import Partitioning, VersionedTable
from paysift.streaming.job import StreamJob, build_batch_writer, is_new_batch

WITHOUT_ID_TABLE = "without_id"

# Versions are compared on these columns in order, and the greatest is kept. Nulls sort lowest.
_PRECEDENCE_COLUMNS = (
    "received_at",
    "tx_amount",
    "tx_fraud_scenario",
    "tx_datetime",
    "customer_id",
    "terminal_id",
    "tx_time_seconds",
)


def latest_payments(payments: DataFrame, folder: str) -> StreamJob:
    """Deduplicate payments by transaction id, keeping the most recently received row and a delivery count.

    Each batch appends its own latest versions. These are merged with existing rows on read, and compacted
    once an id range has accumulated many batches. Rows without an id are written to ``<folder>/without_id``.
    """
    spark = payments.sparkSession
    has_id = col("transaction_id").isNotNull()
    initial_count = lit(1).cast("bigint")
    schema = payments.withColumn("n_deliveries", initial_count).schema
    table = VersionedTable(
        spark,
        join_path(folder, "table"),
        Partitioning.by_range("transaction_id"),
        schema,
    )
    without_id_table = VersionedTable(spark, join_path(folder, WITHOUT_ID_TABLE))

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        if is_new_batch(without_id_table, batch_no):
            without_id_table.append(batch_df.filter(~has_id), batch_no=batch_no)
        if is_new_batch(table, batch_no):
            versions = _get_latest_versions(
                batch_df.filter(has_id).withColumn("n_deliveries", initial_count)
            )
            table.append(versions, _get_latest_versions, batch_no=batch_no)

    return StreamJob(
        [build_batch_writer(payments, folder, process_batch)],
        lambda: _get_latest_versions(table.read()),
    )


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    return (
        versions.groupBy("transaction_id")
        .agg(
            F.max(struct(*_PRECEDENCE_COLUMNS)).alias("latest"),
            F.sum("n_deliveries").alias("n_deliveries"),
        )
        .select("transaction_id", "latest.*", "n_deliveries")
        .select(*versions.columns)
    )
