"""Jobs that apply redelivered source files to stored tables.

A *delivery* is a full copy of one file: all lines that share a ``source_file`` and ``delivered_at``. The
original delivery has a null ``delivered_at`` and is treated as the oldest. Both jobs are idempotent
and produce the same table regardless of the order in which deliveries are applied.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from paysift.functions.readings import parse_integer
from paysift.functions.times import to_epoch_micros
from paysift.operators.cleaning import clean_transactions
from paysift.operators.lookups import checkpoint, prepare_lookup
from paysift.operators.parsing import (
    drop_non_records,
    id_text,
    parse_records,
    split_fields,
)
from paysift.schema import (
    CLEAN_COLUMNS,
    CLEAN_TYPES,
    LINE_COLUMN,
    RAW_ID,
    SOURCE_COLUMN,
)
from paysift.sources.storage import join_path
from paysift.sources.tables import create_local_dataframe
from paysift.sources.versioned import Partitioning, VersionedTable

DELIVERED_AT = "delivered_at"

_COLUMNS = (SOURCE_COLUMN, DELIVERED_AT, *CLEAN_COLUMNS)
_MIN_LONG = -(2**63)


def _select_delivery_columns(lines_df: DataFrame) -> DataFrame:
    if DELIVERED_AT not in lines_df.columns:
        lines_df = lines_df.withColumn(DELIVERED_AT, lit(None).cast("timestamp_ntz"))
    return lines_df.select(SOURCE_COLUMN, DELIVERED_AT, LINE_COLUMN)


def replace_files(lines_df: DataFrame, table_path: str) -> VersionedTable:
    """Overwrite each source file's partition with the clean records from its latest delivery.

    Only files with a delivery newer than the stored one are rewritten. A newer delivery with no clean
    records empties the partition and is still recorded in the table's metadata.
    """
    spark = lines_df.sparkSession
    table = VersionedTable(spark, table_path, Partitioning.by_column(SOURCE_COLUMN))
    watermarks = table.notes().get("deliveries", {})

    deliveries_df = _select_delivery_columns(lines_df).withColumn(
        "recency", coalesce(to_epoch_micros(col(DELIVERED_AT)), lit(_MIN_LONG))
    )
    latest_deliveries = (
        deliveries_df.groupBy(SOURCE_COLUMN).agg(F.max("recency")).collect()
    )
    updates = {
        name: recency
        for name, recency in latest_deliveries
        if name not in watermarks or recency > watermarks[name]
    }
    if updates or not table.exists():
        updates_df = create_local_dataframe(
            spark, updates.items(), f"{SOURCE_COLUMN} string, recency bigint"
        )
        latest_df = deliveries_df.join(
            prepare_lookup(updates_df), [SOURCE_COLUMN, "recency"], "left_semi"
        )
        table.replace(
            clean_transactions(parse_records(latest_df)).select(*_COLUMNS),
            updates,
            deliveries=watermarks | updates,
        )
    return table


class KeyedTransactions:
    """A table that holds the latest clean record for each transaction id.

    Ties are broken by the greatest file name, then the greatest raw line, which is stored for that purpose.
    Ids are never deleted. Clean records without a valid id are stored in ``without_id``.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.table = VersionedTable(
            spark, join_path(folder, "table"), Partitioning.by_range("transaction_id")
        )
        self.without_id = VersionedTable(spark, join_path(folder, "without_id"))

    def merge(self, lines_df: DataFrame) -> None:
        """Upsert records by transaction id. Readers see the previous version until the merge commits."""
        deliveries_df = _select_delivery_columns(lines_df)
        has_no_id = parse_integer(id_text(), CLEAN_TYPES[RAW_ID]).isNull()
        self.without_id.merge(
            checkpoint(_clean_with_raw_line(deliveries_df.filter(has_no_id))),
            [SOURCE_COLUMN, DELIVERED_AT],
        )
        with_id_df = _clean_with_raw_line(deliveries_df).filter(
            col("transaction_id").isNotNull()
        )
        self.table.merge(with_id_df, ["transaction_id"], _get_latest_versions)

    def read(self) -> DataFrame:
        return self.table.read().drop(LINE_COLUMN)


def _clean_with_raw_line(deliveries_df: DataFrame) -> DataFrame:
    return clean_transactions(drop_non_records(split_fields(deliveries_df))).select(
        *_COLUMNS, LINE_COLUMN
    )


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    # The typed columns derive from the raw line, so re-parse them after aggregating instead of shuffling them.
    latest_df = versions.groupBy("transaction_id").agg(
        F.max(struct(DELIVERED_AT, SOURCE_COLUMN, LINE_COLUMN)).alias("latest")
    )
    return _clean_with_raw_line(latest_df.select("latest.*"))
