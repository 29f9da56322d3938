"""I/O for the input tables, each stored as ``<name>.parquet`` in one directory and read with an explicit schema."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from paysift.sources.storage import join_path, literal_path

_TRANSACTION_SCHEMA = (
    "transaction_id bigint, tx_datetime timestamp_ntz, customer_id bigint, terminal_id bigint, "
    "tx_amount double, tx_time_seconds int, tx_fraud_scenario smallint"
)

SCHEMAS = {
    "tx_lines": "source_file string, raw_line string",
    "tx_files": "file_name string, list_position int",
    "tx_resent_lines": "source_file string, delivered_at timestamp_ntz, raw_line string",
    "payments": f"{_TRANSACTION_SCHEMA}, received_at timestamp_ntz",
    "tx_scores": "transaction_id bigint, model_name string, scored_at timestamp_ntz, score double",
    "tx_snapshots": f"run_time timestamp_ntz, source_file string, {_TRANSACTION_SCHEMA}",
    "store_objects": (
        "object_key string, store_name string, size_bytes bigint, modified_at timestamp_ntz, checksum string"
    ),
}

# By default, the streaming file source ignores files modified more than a week before the newest file it has seen.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        literal_path(join_path(data_dir, f"{name}.parquet"))
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, **options: str | int
) -> DataFrame:
    """Read an input table as a stream that picks up new files as they arrive.

    ``options`` are passed to Spark's file source; ``maxBytesPerTrigger`` controls the micro-batch size.
    """
    # A glob pattern matches the table whether it is a single file or a directory.
    pattern = join_path(literal_path(data_dir), f"{{{name}.parquet}}")
    return (
        spark.readStream.schema(SCHEMAS[name])
        .options(**UNLIMITED_FILE_AGE_OPTIONS | options)
        .parquet(pattern)
    )


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` as a new Parquet table and read it back. Fail if the path already exists."""
    df.write.mode("errorifexists").partitionBy(*partition_by).parquet(str(path))
    return (
        df.sparkSession.read.schema(df.schema)
        .parquet(literal_path(path))
        .select(*df.columns)
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, such as file names or settings, without starting Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
