"""Incrementally refresh the clean table as raw files arrive."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from paysift.operators.cleaning import Trim, clean_transactions
from paysift.operators.parsing import parse_records
from paysift.schema import CLEAN_SCHEMA, SOURCE_COLUMN
from paysift.sources.storage import Storage
from paysift.sources.text import stream_lines
from paysift.sources.versioned import Partitioning, VersionedTable
from paysift.streaming.job import StreamJob, build_batch_writer

log = logging.getLogger(__name__)

BYTES_PER_BATCH = 256 * 1024**3


def refresh_clean_table(
    spark: SparkSession,
    input_dir: str,
    table_path: str,
    checkpoint_dir: str,
    trim: Trim | None = Trim(),
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Clean, trim and load the ``.txt`` files added since the last refresh, and return the table.

    A backlog is processed in batches of whole files, oldest first. Each batch commits before the next starts,
    so an interruption loses at most ``bytes_per_batch`` of progress. A larger file gets its own batch.

    Files must arrive by atomic rename and are tracked by name, so a file modified in place is not
    reprocessed. Nothing is written if there are no new files.
    """
    if not Storage(spark).exists(input_dir):
        raise FileNotFoundError(f"No such folder: {input_dir}")
    schema = StructType.fromDDL(f"{SOURCE_COLUMN} string, {CLEAN_SCHEMA}")
    table = VersionedTable(
        spark, table_path, Partitioning.by_column(SOURCE_COLUMN), schema
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.replace(clean_transactions(parse_records(batch_df), trim))
        log.info("Added batch %d to %s", batch_id, table_path)

    line_stream = stream_lines(spark, input_dir, maxBytesPerTrigger=bytes_per_batch)
    return StreamJob(
        [build_batch_writer(line_stream, checkpoint_dir, process_batch)], table.read
    ).catch_up()
