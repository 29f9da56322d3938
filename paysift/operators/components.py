"""Connected components of a graph, computed in a logarithmic number of iterations.

Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
analysis", 2020). Label propagation would instead need as many iterations as the graph's diameter.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from paysift.operators.lookups import prepare_lookup, materialize_with_metrics


def assign_connected_components(
    df: DataFrame, node_col: str, edges: DataFrame
) -> DataFrame:
    """Add a ``component`` id that two rows share if and only if ``edges`` connect their ``node_col`` values.

    ``edges`` is an undirected edge list with two node id columns. Each iteration merges every node into its
    neighbour with the smallest hash, shrinking the graph by a constant factor, until no edges remain.
    """
    labelled = df.withColumn("component", col(node_col))
    edges = edges.toDF("a", "b")
    for iteration in count():
        edges, metrics = materialize_with_metrics(
            _normalize_edges(edges), "edges", n_edges=F.count("*")
        )
        if not metrics["n_edges"]:
            return labelled
        merges = prepare_lookup(_compute_node_merges(edges, iteration))
        edges = _relabel(_relabel(edges, "a", merges), "b", merges)
        labelled = _relabel(labelled, "component", merges)


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return ordered.filter(col("a") != col("b")).distinct()


def _compute_node_merges(edges: DataFrame, seed: int) -> DataFrame:
    target = when(
        xxhash64(lit(seed), "a") < xxhash64(lit(seed), "b"), col("a")
    ).otherwise(col("b"))
    return (
        edges.select(target.alias("winner"), explode(array("a", "b")).alias("merged"))
        .groupBy("merged")
        .agg(min_by("winner", xxhash64(lit(seed), "winner")).alias("merged_into"))
        .filter(col("merged") != col("merged_into"))
    )


def _relabel(df: DataFrame, column: str, merges: DataFrame) -> DataFrame:
    joined = df.join(merges.toDF(column, "merged_into"), column, "left")
    return joined.withColumn(column, coalesce("merged_into", column)).select(
        *df.columns
    )
