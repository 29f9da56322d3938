"""Random-access storage for a tokenized corpus, ordered by ``doc_id`` and compressed per shard.

A store is a directory containing two Parquet tables. Spark's writer commits them, so any file system
is supported and task retries leave no partial output.

``shards``
    One row per sequence of whole documents: their ``doc_ids`` and ``doc_lengths``, and the arrays of a
    :class:`~paysift.llm.grammar.Grammar` in little-endian binary. ``terminals`` and ``rule_lengths``
    use 4 bytes per entry. ``rules`` and ``sequence`` use ``symbol_bits`` bits, enough for the shard's largest symbol.
``index``
    Each shard's ``start`` offset in the global token stream, and its ``n_tokens``. This table is written last.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from paysift.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    split_text_batches,
    whole_text,
)
from paysift.llm.grammar import Grammar, compress
from paysift.llm.tokens import ID_TYPE, TextEncoder, make_encoder_factory
from paysift.operators.lookups import prepare_lookup
from paysift.operators.running import running_totals
from paysift.sources.storage import join_path, literal_path

SHARD_TOKENS = 1_500_000

_SHARD_SCHEMA = (
    "shard long, n_tokens long, doc_ids array<long>, doc_lengths array<long>, symbol_bits int, "
    "terminals binary, rules binary, rule_lengths binary, sequence binary"
)
_INDEX_SCHEMA = "shard long, start long, n_tokens long"
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"
# Rows are large, so check sizes after every row. Dictionary encoding offers no benefit here.
_WRITE_OPTIONS = {
    "parquet.block.size": str(8 * 1024**2),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.enable.dictionary": "false",
}


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Tokenize each document, append ``end_id``, and write the token IDs to ``path``, which must not exist yet.

    A shard is flushed once it reaches ``shard_tokens``; documents are never split across shards.
    A null or empty text is stored as just ``end_id``. Null document IDs sort first, and rows with duplicate IDs
    are all stored, ordered by text hash. Other columns are ignored, and empty input produces an empty store.
    """
    spark = docs.sparkSession
    encode = partial(
        _encode_shards,
        encoder=make_encoder_factory(spark, tokenizer_path),
        end_id=end_id,
        shard_tokens=shard_tokens,
        schema=to_arrow_schema(StructType.fromDDL(_SHARD_SCHEMA)),
    )
    (
        docs.select(col("doc_id").cast("long"), whole_text().alias("text"))
        .orderBy("doc_id", xxhash64("text"))
        .mapInArrow(encode, _SHARD_SCHEMA)
        .write.options(**_WRITE_OPTIONS)
        .parquet(join_path(path, "shards"))
    )
    shard_sizes = _read(spark, path, "shards", _SHARD_SCHEMA).select(
        "shard", "n_tokens"
    )
    index = running_totals(shard_sizes, [], [col("shard")], ["n_tokens"])
    start = col("running_n_tokens") - col("n_tokens")
    index.select("shard", start.alias("start"), "n_tokens").write.parquet(
        join_path(path, "index")
    )


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read all documents as ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (little-endian 32-bit integers)."""
    shard_offsets = prepare_lookup(
        _read(spark, path, "index", _INDEX_SCHEMA).drop("n_tokens")
    )
    return (
        _read(spark, path, "shards", _SHARD_SCHEMA)
        .join(shard_offsets, "shard")
        .mapInArrow(_decode_documents, _DOCUMENT_SCHEMA)
    )


def read_range(spark: SparkSession, path: str, start: int, stop: int) -> DataFrame:
    """Read positions ``[start, stop)`` of the token stream as one row of ``start`` and ``ids`` per shard.

    Only overlapping shards are read, and only the grammar rules that overlap the range are expanded.
    """
    index = _read(spark, path, "index", _INDEX_SCHEMA)
    overlapping = index.where(
        (col("start") < stop)
        & (col("start") + col("n_tokens") > start)
        & lit(start < stop)
    )
    first_shard, last_shard = overlapping.agg(F.min("shard"), F.max("shard")).first()
    return (
        _read(spark, path, "shards", _SHARD_SCHEMA)
        .where(col("shard").between(first_shard, last_shard))
        .join(prepare_lookup(overlapping.drop("n_tokens")), "shard")
        .mapInArrow(
            partial(_decode_ranges, start=start, stop=stop), "start long, ids binary"
        )
    )


def _read(spark: SparkSession, path: str, table: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(literal_path(join_path(path, table)))


def _encode_shards(
    batches: Iterator[pa.RecordBatch],
    encoder: Callable[[], TextEncoder],
    end_id: int,
    shard_tokens: int,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    # The input is range-partitioned by doc_id, so shard numbers follow document order.
    first_shard = TaskContext.get().partitionId() << 32
    for shard, (doc_ids, token_arrays) in enumerate(
        _group_documents_into_shards(batches, encoder, end_id, shard_tokens),
        first_shard,
    ):
        grammar = compress(np.concatenate(token_arrays))
        # Use at least 8 bits per symbol so padding in the last byte cannot be decoded as an extra symbol.
        symbol_bits = max(
            (len(grammar.terminals) + len(grammar.rules) - 1).bit_length(), 8
        )
        row = {
            "terminals": grammar.terminals.tobytes(),
            "rule_lengths": grammar.rule_lengths.tobytes(),
        }
        row |= {
            "rules": _pack_symbols(grammar.rules, symbol_bits),
            "sequence": _pack_symbols(grammar.sequence, symbol_bits),
        }
        row |= {
            "shard": shard,
            "doc_ids": doc_ids,
            "doc_lengths": list(map(len, token_arrays)),
        }
        row |= {"n_tokens": sum(row["doc_lengths"]), "symbol_bits": symbol_bits}
        yield pa.RecordBatch.from_pylist([row], schema)


def _group_documents_into_shards(
    batches: Iterator[pa.RecordBatch],
    encoder: Callable[[], TextEncoder],
    end_id: int,
    shard_tokens: int,
) -> Iterator[tuple[list[int | None], list[np.ndarray]]]:
    doc_ids, token_arrays, n_tokens = [], [], 0
    for batch in split_text_batches(batches):
        ids, offsets = encoder().encode(batch["text"], end_id)
        for doc_id, doc_tokens in zip(
            batch["doc_id"].to_pylist(), np.split(ids, offsets[1:-1])
        ):
            doc_ids.append(doc_id)
            token_arrays.append(doc_tokens)
            n_tokens += len(doc_tokens)
            if n_tokens >= shard_tokens:
                yield doc_ids, token_arrays
                doc_ids, token_arrays, n_tokens = [], [], 0
    if token_arrays:
        yield doc_ids, token_arrays


def _pack_symbols(symbols: np.ndarray, symbol_bits: int) -> bytes:
    all_bits = np.unpackbits(symbols.ravel().view(np.uint8), bitorder="little").reshape(
        -1, 8 * ID_TYPE.itemsize
    )
    return np.packbits(all_bits[:, :symbol_bits], bitorder="little").tobytes()


def _unpack_symbols(packed: bytes, symbol_bits: int) -> np.ndarray:
    """Decode bit-packed symbols, extracting each from the 8-byte window that starts at its first byte."""
    bit_offsets = np.arange(8 * len(packed) // symbol_bits) * symbol_bits
    windows = np.ndarray(len(packed), "<i8", packed + bytes(8), strides=1)
    return (
        windows[bit_offsets >> 3] >> (bit_offsets & 7) & (1 << symbol_bits) - 1
    ).astype(ID_TYPE)


def _deserialize_shards(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, Grammar]]:
    for batch in batches:
        for row_index in range(len(batch)):
            (shard,) = batch.slice(row_index, 1).to_pylist()
            grammar = Grammar(
                np.frombuffer(shard["terminals"], ID_TYPE),
                _unpack_symbols(shard["rules"], shard["symbol_bits"]).reshape(-1, 2),
                np.frombuffer(shard["rule_lengths"], ID_TYPE),
                _unpack_symbols(shard["sequence"], shard["symbol_bits"]),
            )
            yield shard, grammar


def _decode_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for shard, grammar in _deserialize_shards(batches):
        offsets = sizes_to_offsets(shard["doc_lengths"])
        yield pa.record_batch(
            {
                "doc_id": pa.array(shard["doc_ids"], pa.int64()),
                "start": shard["start"] + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": to_binary_array(grammar.expand_all(), offsets),
            }
        )


def _decode_ranges(
    batches: Iterator[pa.RecordBatch], start: int, stop: int
) -> Iterator[pa.RecordBatch]:
    for shard, grammar in _deserialize_shards(batches):
        ids = grammar.expand(start - shard["start"], stop - shard["start"])
        yield pa.record_batch(
            {"start": [max(start, shard["start"])], "ids": [ids.tobytes()]}
        )
