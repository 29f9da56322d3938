"""Fraud analysis on the customer-terminal graph. A customer and a terminal with the same id are distinct nodes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct, when

from paysift.functions.fraud import is_fraud
from paysift.operators.components import assign_connected_components
from paysift.operators.lookups import checkpoint, prepare_lookup


def find_fraud_rings(payments: DataFrame) -> DataFrame:
    """Find the connected components of customers and terminals linked by fraud payments.

    A ring's id is its smallest customer id. Each customer's terminals are linked to the one with the smallest
    id (the anchor), which gives the same connectivity as linking all pairs. Components are then computed
    on the much smaller terminal-only graph.
    """
    edges = checkpoint(
        payments.filter(is_fraud() & col("terminal_id").isNotNull())
        .select("customer_id", "terminal_id")
        .distinct()
    )
    anchors = prepare_lookup(
        edges.groupBy("customer_id").agg(F.min("terminal_id").alias("anchor"))
    )
    anchored_edges = edges.join(anchors, "customer_id")

    endpoints = array(
        struct(
            lit("customer").alias("node_kind"),
            col("customer_id").alias("node_id"),
            "anchor",
        ),
        struct(
            lit("terminal").alias("node_kind"),
            col("terminal_id").alias("node_id"),
            col("terminal_id").alias("anchor"),
        ),
    )
    nodes = anchored_edges.select(inline(endpoints)).distinct()
    members = checkpoint(
        assign_connected_components(
            nodes, "anchor", anchored_edges.select("anchor", "terminal_id")
        )
    )

    is_customer = col("node_kind") == "customer"
    rings = members.groupBy("component").agg(
        F.min(when(is_customer, col("node_id"))).alias("ring_id"),
        count_if(is_customer).alias("n_customers"),
        count_if(~is_customer).alias("n_terminals"),
    )
    return members.join(prepare_lookup(rings), "component").select(
        "node_kind", "node_id", "ring_id", "n_customers", "n_terminals"
    )


def propagate_fraud_risk(
    payments: DataFrame, steps: int = 10, self_weight: float = 0.5
) -> DataFrame:
    """Compute each node's own fraud rate and a risk score propagated from its neighbours.

    Each step updates all nodes synchronously, blending a node's own rate with the weighted mean of its
    neighbours' previous risk. Payments are first aggregated into edges weighted by payment count.
    """
    pair_counts = (
        payments.dropna(subset=["terminal_id", "tx_fraud_scenario"])
        .groupBy("customer_id", "terminal_id")
        .agg(count("*").alias("n"), count_if(is_fraud()).alias("n_fraud"))
    )
    directions = [
        struct(
            lit(is_customer).alias("is_customer"),
            col(src).alias("node_id"),
            col(dst).alias("other_id"),
        )
        for is_customer, src, dst in (
            (True, "customer_id", "terminal_id"),
            (False, "terminal_id", "customer_id"),
        )
    ]
    edges = checkpoint(pair_counts).select(inline(array(*directions)), "n", "n_fraud")

    node_cols = ["is_customer", "node_id"]
    own_rate = F.sum("n_fraud") / F.sum("n")
    risks = edges.groupBy(*node_cols).agg(
        own_rate.alias("own_rate"), own_rate.alias("risk")
    )
    for _ in range(steps):
        neighbours = risks.select(
            (~col("is_customer")).alias("is_customer"),
            col("node_id").alias("other_id"),
            "risk",
        )
        updated_risk = self_weight * own_rate + (1 - self_weight) * F.sum(
            col("risk") * col("n")
        ) / F.sum("n")
        risks = (
            edges.join(prepare_lookup(neighbours), ["is_customer", "other_id"])
            .groupBy(*node_cols)
            .agg(own_rate.alias("own_rate"), updated_risk.alias("risk"))
        )
    node_kind = when(col("is_customer"), "customer").otherwise("terminal")
    return risks.select(node_kind.alias("node_kind"), "node_id", "own_rate", "risk")
