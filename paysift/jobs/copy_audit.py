"""Audit a copied folder by checksumming its files and comparing them with the source."""

from collections.abc import Iterator
from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_list, regexp_extract, sort_array, struct, when

from paysift.sources.listing import list_objects
from paysift.sources.stores import (
    CHUNK_BYTES,
    ByteRange,
    Store,
    map_batches,
    open_store,
    compute_length_and_crc32,
)
from paysift.sources.transfer import RANGE_BYTES, WHOLE_FILES, split_into_byte_ranges

# File extensions that Arrow uses to detect compression.
COMPRESSED_EXTENSIONS = (".gz", ".bz2", ".lz4", ".zst")

# The CRC-32 polynomial and x^8 (a one-byte shift), in reflected bit order (lowest power in the highest bit).
_POLYNOMIAL = 0xEDB88320
_X_TO_THE_EIGHTH = 1 << 23
_AUDIT_SCHEMA = "relative_path string, size_bytes bigint, content_bytes bigint, content_crc32 bigint, matches_source boolean"


def audit_copy(
    spark: SparkSession, source: str, destination: str, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Return one row per file under ``destination``, with ``matches_source`` set by a byte-for-byte comparison.

    ``content_bytes`` and ``content_crc32`` are computed after decompression for files with a compressed extension,
    and are null for unreadable files. Compressed files are read by a single task; others are split into byte ranges.
    """
    listing = list_objects(spark, destination)
    audit_batch = partial(
        _audit_ranges,
        original=open_store(spark, source),
        copy=open_store(spark, destination),
    )
    is_compressed = regexp_extract("path", r"\.[^.]*\z", 0).isin(*COMPRESSED_EXTENSIONS)
    ranges_df = split_into_byte_ranges(
        listing.files, when(is_compressed, WHOLE_FILES).otherwise(range_bytes)
    )
    sorted_parts = sort_array(
        collect_list(
            struct("offset", "content_bytes", "content_crc32", "matches_source")
        )
    )
    files_df = (
        map_batches(
            listing.spread(ranges_df, listing.total_bytes // range_bytes),
            audit_batch,
            f"offset bigint, {_AUDIT_SCHEMA}",
        )
        .groupBy("relative_path", "size_bytes")
        .agg(sorted_parts.alias("parts"))
    )
    return map_batches(files_df, _combine_range_results, _AUDIT_SCHEMA)


def combine_crc32(first_crc: int, second_crc: int, second_length: int) -> int:
    """Return the CRC-32 of two concatenated blocks: ``first_crc * x^(8 * second_length) + second_crc`` over GF(2)."""
    factor = _X_TO_THE_EIGHTH
    while second_length and first_crc:
        if second_length & 1:
            first_crc = _gf2_multiply(first_crc, factor)
        factor = _gf2_multiply(factor, factor)
        second_length = second_length >> 1
    return first_crc ^ second_crc


def _gf2_multiply(left: int, right: int) -> int:
    product = 0
    for bit in range(31, -1, -1):
        product ^= right * (left >> bit & 1)
        right = right >> 1 ^ _POLYNOMIAL * (right & 1)
    return product


def _audit_ranges(ranges: list[dict], original: Store, copy: Store) -> Iterator[tuple]:
    for row in ranges:
        path = row["path"]
        spans = [ByteRange(**span) for span in row["spans"]]
        matches_source = False
        length_and_crc = (None, None)
        with suppress(OSError):
            if original.size_of(path) == row["size_bytes"]:
                matches_source = original.holds(path, row["offset"], copy.chunks(spans))
            length_and_crc = compute_length_and_crc32(
                _read_decompressed_chunks(copy, path)
                if path.endswith(COMPRESSED_EXTENSIONS)
                else copy.chunks(spans)
            )
        yield row["offset"], path, row["size_bytes"], *length_and_crc, matches_source


def _read_decompressed_chunks(store: Store, path: str) -> Iterator[bytes]:
    with store.files.open_input_stream(store.locate(path)) as stream:
        yield from iter(partial(stream.read, CHUNK_BYTES), b"")


def _combine_range_results(files: list[dict]) -> Iterator[tuple]:
    for file in files:
        length = checksum = 0
        for part in file["parts"]:
            if part["content_bytes"] is None:
                length = checksum = None
                break
            length += part["content_bytes"]
            checksum = combine_crc32(
                checksum, part["content_crc32"], part["content_bytes"]
            )
        matches_source = all(part["matches_source"] for part in file["parts"])
        yield file["relative_path"], file[
            "size_bytes"
        ], length, checksum, matches_source
