"""Running totals over groups too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from paysift.operators.lookups import checkpoint


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    count_cols: Sequence[str],
) -> DataFrame:
    """Add ``running_<name>`` and ``total_<name>`` for each column in ``count_cols``.

    ``order_by`` must be unique within a group, so aggregate ties first. Rows are range-partitioned
    into partitions of similar size. Each partition's running sum is computed independently and offset
    by the totals of the preceding partitions, so the group-wide sort covers only one row per partition.
    """
    # Checkpoint to keep the partitions stable: recomputation could sample different range boundaries.
    partitioned_df = checkpoint(
        df.repartitionByRange(*group_cols, *order_by).withColumn(
            "slice", spark_partition_id()
        )
    )
    key_cols = [*group_cols, "slice"]

    group_window = Window.partitionBy(*group_cols)
    offsets_df = (
        partitioned_df.groupBy(*key_cols)
        .agg(*(F.sum(name).alias(name) for name in count_cols))
        .select(
            *key_cols,
            *(
                (F.sum(name).over(group_window.orderBy("slice")) - col(name)).alias(
                    f"running_{name}"
                )
                for name in count_cols
            ),
            *(
                F.sum(name).over(group_window).alias(f"total_{name}")
                for name in count_cols
            ),
        )
    )
    running_window = (
        Window.partitionBy(*key_cols)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        partitioned_df.join(offsets_df, key_cols)
        .withColumns(
            {
                f"running_{name}": col(f"running_{name}")
                + F.sum(name).over(running_window)
                for name in count_cols
            }
        )
        .drop("slice")
    )
