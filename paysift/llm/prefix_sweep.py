"""A sort-merge range join that matches keys to their prefixes using only built-in Spark functions.

In byte order, the keys that start with ``p`` fall in the interval from ``p`` to ``p`` followed by the byte 0xFF,
which never occurs in UTF-8. Any two such intervals are nested or disjoint. With endpoints and keys sorted together,
a sweep line that pushes at each start and pops at each end holds exactly the current key's prefixes on its stack.

The key space is range-partitioned into similarly sized slices that are swept independently. Each interval is
replicated to every slice it overlaps. Keys are salted with a row hash so that hot keys are also split across slices.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    explode,
    expr,
    get,
    inline,
    last,
    lit,
    sequence,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from paysift.llm.batches import hash_sample

_PUSH, _VISIT, _POP = 1, 0, -1
_SLICES_PER_PARTITION = 4
_SAMPLES_PER_SLICE = 16


def join_on_prefix(
    df: DataFrame, key: Column, prefixes: DataFrame, longest_only: bool = False
) -> DataFrame:
    """Join ``df`` to the ``value`` of every ``prefix`` that ``key`` starts with, or of the longest match only.

    Inputs must be non-null, keys and prefixes must be valid UTF-8, and prefixes must be unique. Both inputs are
    scanned more than once, and ``df`` is shuffled once. Only a fixed-size sample is collected to the driver.
    Prefixes may be nested to any depth, since each key reads only the stack levels that it returns.
    """
    salt = shiftrightunsigned(xxhash64("*"), 1)
    key_events = df.select(
        struct("*").alias("point"),
        _salted_sort_key(key.cast("binary"), salt).alias("place"),
    )
    upper_bound = concat(col("prefix").cast("binary"), lit(b"\xff"))
    start, end = (
        _salted_sort_key(bound, lit(-1))
        for bound in (col("prefix").cast("binary"), upper_bound)
    )
    split_points = _cuts(key_events.select("place").union(prefixes.select(start)))

    overlapping_slices = sequence(
        _find_slice_index(start, split_points), _find_slice_index(end, split_points)
    )
    endpoints = (
        struct(sort_key.alias("place"), lit(step).alias("step"))
        for sort_key, step in ((start, _PUSH), (end, _POP))
    )
    prefix_events = prefixes.withColumn("slice", explode(overlapping_slices)).select(
        "slice", "value", inline(array(*endpoints))
    )
    key_events = key_events.withColumns(
        {"slice": _find_slice_index(col("place"), split_points), "step": lit(_VISIT)}
    )

    stack_height = col("height")
    is_key_event = col("step") == _VISIT
    min_level = (
        stack_height if longest_only else when(is_key_event, 1).otherwise(stack_height)
    )
    # "height" is the number of stack levels in use, and each level holds the value most recently pushed to it.
    return (
        key_events.unionByName(prefix_events, allowMissingColumns=True)
        .withColumn("height", F.sum("step").over(_cumulative_window("slice")))
        .filter((col("step") != _POP) & (stack_height > 0))
        .withColumn("level", explode(sequence(min_level, stack_height)))
        .withColumn(
            "value",
            last("value", ignorenulls=True).over(_cumulative_window("slice", "level")),
        )
        .filter(is_key_event)
        .select("point.*", "value")
    )


def _cumulative_window(*partition_cols: str) -> WindowSpec:
    return (
        Window.partitionBy(*partition_cols)
        .orderBy("place.key", "place.salt")
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def _salted_sort_key(key: Column, salt: Column) -> Column:
    return struct(key.alias("key"), salt.cast("bigint").alias("salt"))


def _cuts(sort_keys: DataFrame) -> list[tuple[bytes, int]]:
    """Sample the sort keys to choose each slice's lower bound. These split points affect only load balancing."""
    n_slices = _SLICES_PER_PARTITION * int(
        sort_keys.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    sample = hash_sample(
        sort_keys.select("place.*"), ["key", "salt"], _SAMPLES_PER_SLICE * n_slices
    ).collect()
    return sorted([(b"", -1), *((bytes(key), salt) for key, salt in sample)])[
        ::_SAMPLES_PER_SLICE
    ]


def _find_slice_index(
    sort_key: Column, split_points: list[tuple[bytes, int]]
) -> Column:
    """Return the index of the last split point less than or equal to ``sort_key``, using binary search."""
    structs_sql = ", ".join(
        f"named_struct('key', X'{key.hex()}', 'salt', {salt}L)"
        for key, salt in split_points
    )
    lower_bounds = expr(f"array({structs_sql})")
    steps = lit(
        [1 << power for power in reversed(range(len(split_points).bit_length()))]
    )
    return aggregate(
        steps,
        lit(0),
        lambda idx, step: when(
            get(lower_bounds, idx + step) <= sort_key, idx + step
        ).otherwise(idx),
    )
