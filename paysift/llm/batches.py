"""Shared utilities for running Arrow and NumPy code on text with bounded memory."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

Built = TypeVar("Built")

SLICE_BYTES = 4 * 1024**2


def whole_text(text: Column | str = "text") -> Column:
    """Sanitise text for all operators: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def document_key() -> Column:
    """Return a key that identifies and sorts documents by id (nulls first), with a text hash as the tiebreaker."""
    return struct(col("doc_id").alias("id"), xxhash64("text").alias("text_hash"))


def hash_sample(df: DataFrame, keys: Sequence[str], most: int) -> DataFrame:
    """Return up to ``most`` rows with the smallest hashes of ``keys``, regardless of partitioning.

    Pre-filters to about twice the sample size; otherwise every task would send ``most`` rows to a single partition.
    """
    key_hash = xxhash64(*keys)
    fraction = (2 * most + 100) / max(df.count(), 1)
    return (
        df.where(key_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(key_hash, *keys)
        .limit(most)
    )


def slice_by_size(sizes: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices, each with a total size of about ``limit``. Rows are never split."""
    if len(sizes):
        start_offsets = np.cumsum(sizes, dtype=np.int64) - sizes
        boundaries = np.flatnonzero(np.diff(start_offsets // limit)) + 1
        yield from (
            slice(start, stop)
            for start, stop in pairwise([0, *boundaries.tolist(), len(sizes)])
        )


def split_text_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of a few megabytes of text, regardless of the session's Arrow batch size."""
    for batch in batches:
        yield from (
            batch[row_slice]
            for row_slice in slice_by_size(pc.binary_length(batch[column]).to_numpy())
        )
    # Workers are reused across tasks, and Arrow's memory pool would otherwise retain the freed memory.
    pa.default_memory_pool().release_unused()


def apply_text_kernel(
    kernel: Callable[[pa.Array], Any], return_type: str, text: Column | str = "text"
) -> Column:
    """Apply ``kernel`` as an Arrow UDF. It receives a few megabytes of whole texts and returns one value per text."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(texts: pa.Array) -> pa.Array:
        chunks = [
            pa.array(kernel(texts[row_slice]), arrow_type)
            for row_slice in slice_by_size(pc.binary_length(texts).to_numpy())
        ]
        return pa.concat_arrays(chunks or [pa.array([], arrow_type)])

    return arrow_udf(apply, spark_type)(whole_text(text))


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., Built], *args: Any
) -> Callable[[], Built]:
    """Return a getter for use in tasks that lazily computes ``factory(*args)`` once per Python worker.

    The arguments are broadcast, so they must be plain data of a fixed size, such as a vocabulary.
    """
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> Built:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(*cache["arguments"])
        return cache["built"]

    return get_or_create


def to_bytes_list(texts: pa.Array) -> list[bytes]:
    """Convert an array to a list of bytes. For short values, going through NumPy is much faster than ``to_pylist``."""
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def to_flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous data buffer and value offsets of a string or binary array."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array where row ``i`` holds the bytes of ``values[offsets[i]:offsets[i + 1]]``."""
    byte_offsets = pa.array(np.asarray(offsets, np.int64) * values.itemsize, pa.int32())
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: Iterable[int]) -> np.ndarray:
    """Convert sizes to cumulative start offsets, with the total size as the last element."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def positions_within_groups(sizes: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its group, given the sizes of consecutive groups."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the SplitMix64 finaliser."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values
