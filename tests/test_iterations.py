"""Check the iterative operators against brute-force reference results."""

import random
import statistics

from pyspark.sql.functions import col

from paysift.operators.clipping import clip_amounts
from paysift.operators.components import assign_connected_components
from paysift.operators.networks import find_fraud_rings
from paysift.sources.tables import create_local_dataframe
from tests.comparing import assert_same_rows


def test_fraud_rings_span_long_chains_and_distinguish_customer_and_terminal_ids(
    spark, many_tasks
):
    chain_edges = [(1000 + i + offset, i) for i in range(400) for offset in (0, 1)]
    hub_edges = [(2000 + i, -1) for i in range(300)]
    id_collision_edges = [(5, 5000), (5000, 6000)]
    payments = [
        (*edge, 1)
        for edge in [*chain_edges, *hub_edges, *hub_edges, *id_collision_edges]
    ]
    payments += [(1000, -1, 0), (1000, -1, None), (9, None, 2)]

    expected = [("customer", 1000 + i, 1000, 401, 400) for i in range(401)]
    expected += [("terminal", i, 1000, 401, 400) for i in range(400)]
    expected += [("customer", customer, 2000, 300, 1) for customer, _ in hub_edges] + [
        ("terminal", -1, 2000, 300, 1)
    ]
    for customer, terminal in id_collision_edges:
        expected += [
            ("customer", customer, customer, 1, 1),
            ("terminal", terminal, customer, 1, 1),
        ]
    df = create_local_dataframe(
        spark,
        payments,
        "customer_id bigint, terminal_id bigint, tx_fraud_scenario smallint",
    )
    assert_same_rows(find_fraud_rings(df), expected)


def get_max_size_estimate(df) -> int:
    """Return the largest size estimate, in bytes, among the leaf nodes of the optimized plan for ``df``."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return max(leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size()))


def test_size_estimates_do_not_compound_across_contraction_iterations(spark):
    edges_df = spark.range(40).select("id", (col("id") + 1).alias("next"))
    components_df = assign_connected_components(spark.range(43), "id", edges_df)
    assert_same_rows(
        components_df.groupBy("component").count().select("count"), [(41,), (1,), (1,)]
    )
    assert get_max_size_estimate(components_df) < 10**6


def reference_clipping_stats(amounts: list[float]) -> tuple:
    retained, n_iterations = amounts, 0
    while len(retained) > 1:
        mean, max_deviation = statistics.mean(retained), 3 * statistics.stdev(retained)
        inliers = [amount for amount in retained if abs(amount - mean) <= max_deviation]
        if len(inliers) == len(retained):
            break
        retained, n_iterations = inliers, n_iterations + 1
    return (
        len(amounts),
        len(retained),
        min(retained),
        max(retained),
        statistics.mean(retained),
        n_iterations,
    )


def test_clipping_is_exact_when_thresholds_fall_inside_bins(spark):
    rng = random.Random(0)
    amounts_by_file = {
        "cents": [round(rng.lognormvariate(4, 0.8), 2) for _ in range(3_000)],
        "all in one bin": [1e6 + rng.expovariate(1) for _ in range(500)],
        "huge outliers": [rng.gauss(50, 5) for _ in range(200)] + [1e300, -1e200],
        "constant": [0.1] * 50,
        "constant but one": [0.1] * 50 + [9.0],
        "single": [4.0],
    }
    rows = [
        (name, repr(amount))
        for name, amounts in amounts_by_file.items()
        for amount in amounts
    ]
    raw_df = create_local_dataframe(
        spark,
        [*rows, ("single", "n/a"), ("none", None)],
        "source_file string, tx_amount string",
    )
    assert_same_rows(
        clip_amounts(raw_df),
        [
            (name, *reference_clipping_stats(amounts))
            for name, amounts in amounts_by_file.items()
        ],
    )
