"""Materialize DataFrames and prepare lookup tables for joins on potentially skewed keys."""

from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, broadcast, coalesce, lit, octet_length
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    StringType,
    StructType,
)

from paysift.sources.scratch import new_scratch_path, get_checkpoint_folder
from paysift.sources.tables import write_table

BROADCAST_LIMIT_SETTING = "spark.paysift.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024**2
_BYTES_PER_ROW = 32
_BYTES_PER_FIELD = 8


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage, so the data survives executor loss."""
    get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Return a :func:`checkpoint` of ``rows`` and the aggregate metrics observed in the same pass."""
    return _save_with_metrics(rows, checkpoint, metrics)


def materialize_with_metrics(
    rows: DataFrame, label: str, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`checkpoint_with_metrics`, but write to Parquet, for state that is self-joined in a loop.

    A checkpoint inherits the size estimate of its plan, which for a join is the product of both sides'
    sizes. In a loop, the estimate's digit count multiplies with each iteration until computing it exhausts
    the driver. Reading the table back resets the estimate to the size of its files.
    """
    path = new_scratch_path(rows.sparkSession, label)
    return _save_with_metrics(
        rows, lambda observed: write_table(observed, path), metrics
    )


def _save_with_metrics(
    rows: DataFrame, save: Callable[[DataFrame], DataFrame], metrics: dict[str, Column]
) -> tuple[DataFrame, dict[str, Any]]:
    observation = Observation()
    materialized = save(
        rows.observe(observation, *(expr.alias(name) for name, expr in metrics.items()))
    )
    return materialized, observation.get


def size_in_memory(rows: DataFrame) -> Column:
    """Return an aggregate expression estimating a table's size in bytes as the build side of a hash join."""
    row_size = sum(
        (_field_size(rows[field.name], field.dataType) for field in rows.schema),
        lit(_BYTES_PER_ROW),
    )
    return coalesce(F.sum(row_size), lit(0))


def _field_size(value: Column, kind: DataType) -> Column:
    fixed_size = lit(_BYTES_PER_FIELD).cast("bigint")
    if isinstance(kind, (StringType, BinaryType)):
        return fixed_size + coalesce(octet_length(value), lit(0))
    if isinstance(kind, StructType):
        return sum(
            (_field_size(value[field.name], field.dataType) for field in kind),
            fixed_size * 2,
        )
    if isinstance(kind, ArrayType):
        array_size = aggregate(
            value,
            fixed_size,
            lambda acc, element: acc + _field_size(element, kind.elementType),
        )
        return fixed_size + coalesce(array_size, lit(0))
    if isinstance(kind, AtomicType):
        return fixed_size
    raise TypeError(f"Cannot measure a column of type {kind.simpleString()}")


def fits_broadcast(spark: SparkSession, size_bytes: int) -> bool:
    """Return whether a :func:`size_in_memory` estimate is within the broadcast limit."""
    return size_bytes <= int(
        spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )


def apply_join_hint(df: DataFrame, size_bytes: int) -> DataFrame:
    """Hint a broadcast join if the checkpointed table fits the broadcast limit, otherwise a sort-merge join."""
    return (
        broadcast(df)
        if fits_broadcast(df.sparkSession, size_bytes)
        else df.hint("merge")
    )


def prepare_lookup(rows: DataFrame) -> DataFrame:
    """Prepare ``rows`` as the right side of a join with a larger, possibly skewed table.

    The lookup is checkpointed and its size measured. If it fits the limit, it is broadcast and the large
    side is not shuffled. Otherwise both sides are shuffled, and adaptive query execution (AQE) splits
    skewed partitions; it can do so only because the checkpoint separates the join from the
    upstream aggregation.
    """
    checkpointed, metrics = checkpoint_with_metrics(
        rows, size_bytes=size_in_memory(rows)
    )
    return apply_join_hint(checkpointed, metrics["size_bytes"])
