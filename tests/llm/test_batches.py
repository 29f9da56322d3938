"""Tests for the helpers that limit batch and sample sizes."""

import numpy as np
from pyspark.sql.functions import xxhash64

from paysift.llm.batches import hash_sample, slice_by_size
from tests.comparing import assert_same_rows


def test_slice_by_size_assigns_each_row_to_exactly_one_slice():
    assert list(slice_by_size(np.array([4, 4, 4, 50, 0, 1]), limit=10)) == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 6),
    ]
    assert list(slice_by_size(np.array([], int))) == []


def test_hash_sample_returns_rows_with_smallest_hashes(spark):
    df = spark.range(0, 20_000, 1, 7)
    assert_same_rows(hash_sample(df, ["id"], 50), df.orderBy(xxhash64("id")).limit(50))
    assert hash_sample(df.filter("id < 10"), ["id"], 50).count() == 10
