"""Check quantiles, running totals, windows and sessions against brute force, with a third of rows on one hot key."""

import math
import random
from collections import defaultdict
from datetime import datetime, timedelta
from fractions import Fraction
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, desc

from paysift.operators.quantiles import quantile_rank, values_at_ranks
from paysift.operators.running import running_totals
from paysift.operators.sessions import session_slots
from paysift.operators.trailing import trailing_totals
from paysift.sources.tables import create_local_dataframe
from tests.comparing import assert_same_rows

pytestmark = pytest.mark.usefixtures("many_tasks")

START = datetime(1969, 12, 20)


def random_skewed_key(rng: random.Random) -> int:
    return 0 if rng.random() < 1 / 3 else rng.randrange(1, 12)


def test_values_at_ranks_are_exact_for_close_and_extreme_values(spark):
    rng = random.Random(0)
    groups = {
        "cents": [round(rng.lognormvariate(4, 1), 2) for _ in range(999)],
        "adjacent doubles": [1e6 + n * math.ulp(1e6) for n in range(300)],
        "around zero": [n * 5e-324 for n in range(-50, 50)] + [-0.0],
        "extremes": [
            rng.choice([-1, 1]) * 10 ** rng.uniform(-300, 308) for _ in range(200)
        ],
        "mostly tied": [7.0] * 95 + [7.0000001, 8.0, 6.0],
        "single": [3.0],
    }
    rows = [
        (name, value, rng.randint(1, 3))
        for name, values in groups.items()
        for value in values
    ]
    df = create_local_dataframe(
        spark,
        [*rows, ("single", None, 1), ("nulls", None, 2)],
        "name string, value double, n int",
    )
    probabilities = [
        Fraction(0),
        Fraction(1, 20),
        Fraction(1, 2),
        Fraction(19, 20),
        Fraction(1),
    ]
    ranks = {
        f"at_{i}": quantile_rank(float(probability))
        for i, probability in enumerate(probabilities)
    }

    result = values_at_ranks(df, ["name"], col("value"), ranks, col("n"))
    actual = {name: stats for name, *stats in result.collect()}
    assert actual.pop("nulls") == [2, 0, *[None] * len(probabilities)]
    for name in groups:
        values = sorted(
            value
            for group, value, weight in rows
            if group == name
            for _ in range(weight)
        )
        quantiles = [
            values[max(math.ceil(len(values) * probability), 1) - 1]
            for probability in probabilities
        ]
        assert actual[name] == [
            len(values) + (name == "single"),
            len(values),
            *quantiles,
        ]


def test_running_totals_accumulate_across_partitions(spark):
    rng = random.Random(1)
    rows = [(random_skewed_key(rng), i, rng.randrange(5)) for i in range(2_000)]
    expected = []
    for key in {row[0] for row in rows}:
        key_rows = sorted((row for row in rows if row[0] == key), reverse=True)
        running_sums = list(accumulate(n for _, _, n in key_rows))
        expected += [
            (*row, running_sum, running_sums[-1])
            for row, running_sum in zip(key_rows, running_sums)
        ]
    totals = running_totals(
        create_local_dataframe(spark, rows, "key int, no int, n int"),
        ["key"],
        [desc("no")],
        ["n"],
    )
    assert_same_rows(totals.select("key", "no", "n", "running_n", "total_n"), expected)


@pytest.mark.parametrize(
    "delay",
    [timedelta(0), timedelta(days=1), timedelta(hours=7, microseconds=1)],
    ids=str,
)
@pytest.mark.parametrize(
    "busy_key_rows, block_rows, broadcast_limit",
    [(10**6, 1, 10**6), (60, 10**6, 10**6), (0, 0.1, 10**6), (60, 2, -1)],
    ids=["none busy", "one busy", "all in short blocks", "too many busy"],
)
def test_trailing_totals_match_for_regular_and_hot_keys(
    spark, configure, delay, busy_key_rows, block_rows, broadcast_limit
):
    configure({"spark.paysift.broadcastLimitBytes": broadcast_limit})
    rng = random.Random(2)
    rows = [
        (
            random_skewed_key(rng),
            START
            + timedelta(days=rng.randrange(20), minutes=30 * rng.randrange(6))
            + timedelta(microseconds=rng.randint(-1, 1)),
            rng.choice([None, 0.0, 0.01, 12.34, 56.78]),
        )
        for _ in range(500)
    ]
    rows += [*rows[:40], (0, START + timedelta(days=3), 1e30)]

    def compute_expected(key, event_time):
        window_end = event_time - delay
        sums = [
            sum(
                amount or 0.0
                for k, t, amount in rows
                if k == key and window_end - timedelta(days=days) < t <= window_end
            )
            for days in (1, 7)
        ]
        previous_time = max(
            (t for k, t, _ in rows if k == key and t < event_time), default=None
        )
        return *map(float, sums), previous_time and (
            event_time - previous_time
        ) // timedelta(microseconds=1)

    df = create_local_dataframe(
        spark, rows, "key int, time timestamp_ntz, amount double"
    )
    totals = trailing_totals(
        df, "key", "time", ["amount"], [1, 7], delay, busy_key_rows, block_rows
    )
    assert_same_rows(totals, [(*row, *compute_expected(*row[:2])) for row in rows])


def test_sessions_merge_intervals_within_inclusive_gap(spark):
    rng, gap = random.Random(3), timedelta(minutes=10)
    rows = []
    for _ in range(600):
        start = START + timedelta(
            minutes=5 * rng.randrange(500), microseconds=rng.choice([0, 0, 1])
        )
        rows.append(
            (
                random_skewed_key(rng),
                start,
                start + timedelta(minutes=rng.choice([0, 0, 0, 5, 45])),
            )
        )

    sessions = defaultdict(list)
    for key, start, end in sorted(rows):
        if sessions[key] and start <= sessions[key][-1][1] + gap:
            sessions[key][-1][1] = max(sessions[key][-1][1], end)
        else:
            sessions[key].append([start, end])

    df = create_local_dataframe(
        spark, rows, "key int, start timestamp_ntz, end timestamp_ntz"
    )
    actual = (
        session_slots(df, "key", col("start"), col("end"), gap).drop("slot").distinct()
    )
    assert_same_rows(
        actual,
        [
            (key, *session)
            for key, key_sessions in sessions.items()
            for session in key_sessions
        ],
    )
