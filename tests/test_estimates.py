"""Check sketches and samples against exact results to verify their stated error bounds."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import lit

from paysift.jobs.exports import compare_approximate_trims
from paysift.operators.profiling import sample_records
from paysift.operators.sketches import estimate_active_keys, heavy_hitters
from paysift.plans import definitions, fraud, inputs, profiling
from paysift.sources.tables import create_local_dataframe
from tests.comparing import assert_same_rows, connect


@pytest.fixture(params=["awkward_dir", "large_sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def run_exact_query(data_dir, sql: str) -> list[tuple]:
    with connect(data_dir) as connection:
        return connection.sql(f"WITH {definitions.RECORD_CTES} {sql}").fetchall()


def assert_near_rank(
    value: float, sorted_values: list[float], probability: float, relative_error: float
) -> None:
    min_rank = bisect_left(sorted_values, value) + 1
    max_rank = bisect_right(sorted_values, value)
    tolerance = relative_error * len(sorted_values) + 1
    assert min_rank <= max_rank, f"{value} does not occur"
    assert (
        min_rank - tolerance <= probability * len(sorted_values) <= max_rank + tolerance
    )


def test_field_quartiles(spark, data_dir):
    rows = profiling.summary_quartiles(spark, data_dir).collect()
    assert len(rows) == 8
    for field, n_values, *quartiles in rows:
        sql = f"SELECT {definitions.parse_amount_sql(field)} AS number FROM raw WHERE number IS NOT NULL ORDER BY 1"
        sorted_values = [number for (number,) in run_exact_query(data_dir, sql)]
        assert n_values == len(sorted_values)
        for value, probability in zip(quartiles, (0.25, 0.5, 0.75), strict=True):
            assert_near_rank(value, sorted_values, probability, 1e-4)


def test_amount_percentiles(spark, data_dir):
    groups = defaultdict(list)
    sql = """SELECT tx_fraud_scenario, strftime(tx_datetime, '%Y-%m'), tx_amount FROM payments
             WHERE tx_datetime IS NOT NULL AND tx_fraud_scenario IS NOT NULL ORDER BY tx_amount"""
    for scenario, month, amount in run_exact_query(data_dir, sql):
        groups[scenario, month].append(amount)
        groups[scenario, "all"].append(amount)
    rows = fraud.approx_amount_percentiles(spark, data_dir).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (*group, len(amounts)) for group, amounts in groups.items()
    )
    for scenario, period, _, *estimates in rows:
        for value, probability in zip(estimates, (0.05, 0.5, 0.95, 0.99), strict=True):
            assert_near_rank(value, groups[scenario, period], probability, 1e-3)


def test_approximate_trims(spark, data_dir, tmp_path):
    amounts = defaultdict(list)
    clean_amounts = defaultdict(list)
    amounts_sql = "SELECT source_file, tx_amount FROM typed WHERE terminal_text <> '' AND tx_amount IS NOT NULL ORDER BY 2"
    for amounts_by_file, sql in (
        (amounts, amounts_sql),
        (clean_amounts, "SELECT source_file, tx_amount FROM clean"),
    ):
        for name, amount in run_exact_query(data_dir, sql):
            amounts_by_file[name].append(amount)

    rows = compare_approximate_trims(
        inputs.read_raw_records(spark, data_dir), tmp_path / "kept"
    ).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (name, s) for name in amounts for s in ("loose", "tight")
    )
    for name, setting, n_amounts, lower, upper, n_kept in rows:
        relative_error = {"loose": 0.2, "tight": 1e-4}[setting]
        assert_near_rank(lower, amounts[name], 0.05, relative_error)
        assert_near_rank(upper, amounts[name], 0.95, relative_error)
        assert (n_amounts, n_kept) == (
            len(amounts[name]),
            sum(lower <= amount <= upper for amount in clean_amounts[name]),
        )
    n_written = spark.read.parquet(str(tmp_path / "kept")).count()
    assert n_written == sum(row.n_kept for row in rows if row.setting == "tight")


def test_active_key_estimates_when_cardinality_exceeds_sketch_size(spark):
    rng = random.Random(0)
    start = datetime(1969, 12, 1)
    days = [0, 1, 29, 30, 31, 59, 60, 95]
    rows = [
        (start + timedelta(days=day), rng.randrange(10**5), day or None)
        for day in days
        for _ in range(22_000)
    ]
    schema = "tx_datetime timestamp_ntz, customer_id long, terminal_id long"
    payments = create_local_dataframe(spark, [*rows, (None, 1, 1)], schema)

    actual = estimate_active_keys(payments).collect()
    assert len(actual) == len(days)
    for day, n_payments, *estimates in actual:
        windows = [
            [row for row in rows if 0 <= (day - row[0].date()).days < n]
            for n in (1, 30)
        ]
        exact_counts = [
            len({row[key_index] for row in window} - {None})
            for window in windows
            for key_index in (1, 2)
        ]
        assert n_payments == len(windows[0])
        assert estimates == pytest.approx(exact_counts, rel=0.05)
    with_duplicates_df = estimate_active_keys(
        payments.unionByName(payments.sample(0.5, seed=1)).repartition(5)
    )
    assert_same_rows(
        with_duplicates_df.drop("n_payments"), [(row[0], *row[2:]) for row in actual]
    )


def test_heavy_hitters_when_cardinality_exceeds_sketch_size(spark):
    frequencies = {1: 100_000, 2: 3_000, 3: 1_499}
    customers = [key for key, n in frequencies.items() for _ in range(n)]
    customers += range(10, 10 + 300_000 - len(customers))
    random.Random(0).shuffle(customers)
    rows = [(customer, 7 if i < 3 else None) for i, customer in enumerate(customers)]
    actual = heavy_hitters(
        create_local_dataframe(
            spark, rows, "customer_id long, terminal_id long"
        ).repartition(6)
    ).collect()

    assert sorted((row.key_kind, row.key_id, row.n_rows) for row in actual) == [
        ("customer", 1, 300_000),
        ("customer", 2, 300_000),
        ("terminal", 7, 3),
    ]
    for row in actual:
        assert (
            abs(row.estimated_rows - (frequencies | {7: 3})[row.key_id])
            <= row.n_rows / 1_000
        )


def test_sample_is_unbiased_and_independent_of_partitioning(spark, data_dir, configure):
    population = Counter(
        run_exact_query(data_dir, "SELECT source_file, raw_line FROM raw")
    )
    sample = Counter(map(tuple, profiling.sample_rows(spark, data_dir).collect()))
    assert sample <= population
    for key_fn in (
        lambda row: "all",
        lambda row: row[0],
        lambda row: row[1].split(",")[8:9] == ["0"],
    ):
        sample_counts = Counter(map(key_fn, sample.elements()))
        for group, n in Counter(map(key_fn, population.elements())).items():
            assert abs(sample_counts[group] - n / 100) <= math.sqrt(n) / 2 + 3

    configure({"spark.sql.files.maxPartitionBytes": "200k"})
    assert (
        Counter(map(tuple, profiling.sample_rows(spark, data_dir).collect())) == sample
    )


@pytest.mark.parametrize("place", [(), ("id",)])
def test_duplicate_lines_are_sampled_independently(spark, place):
    duplicates_df = spark.range(20_000).withColumn("raw_line", lit("1,2"))
    assert 130 <= sample_records(duplicates_df, place=place).count() <= 270
