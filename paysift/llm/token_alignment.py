"""Token alignment between two tokenizers, A and B, for cross-tokenizer distillation or model transfer.

A group ends wherever an A token and a B token end at the same byte offset. Every A token in a group is linked to
every B token in that group. Linked ID pairs are counted by document, and each ID's most frequent matches are its best.

Each batch is aligned entirely in Arrow: the ID lists are flattened with their parent indices, cumulative sums give
each token's end offset within its document, and Acero's hash join matches the offsets. Tokens are aggregated by ID
within each group before linking, so the cost of a long unaligned span depends only on its distinct IDs.
"""

import json
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    coalesce,
    col,
    floor,
    inline,
    log2,
    monotonically_increasing_id,
    shiftright,
    when,
)
from sentencepiece import SentencePieceProcessor

from paysift.llm.batches import (
    sizes_to_offsets,
    cache_per_worker,
    slice_by_size,
    split_text_batches,
    whole_text,
)
from paysift.llm.sentence_pieces import PieceModel
from paysift.llm.tokens import TextEncoder
from paysift.operators.lookups import checkpoint, fits_broadcast, size_in_memory
from paysift.sources.scratch import new_scratch_path
from paysift.sources.storage import literal_path

# An ID pair is packed into one integer, with the A ID shifted left by this many bits.
ID_BITS = 32

_ALIGNED_SCHEMA = (
    "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, "
    "pairs array<bigint>, times array<bigint>"
)
_TEXT_BYTES_PER_JOIN = 256 * 1024
# Keep row groups small because the reader decodes all lists in a row group at once.
_WRITE_OPTIONS = {"compression": "zstd", "parquet.block.size": str(4 * 1024**2)}


def align_tokens(
    docs: DataFrame, byte_level_path: str, piece_model_path: str
) -> DataFrame:
    """Return each row's token, group and link counts, its alignment ``groups``, and its linked ID ``pairs``.

    A is a byte-level tokenizer whose input is prefixed with a space. B is a SentencePiece model, which adds its own.
    Both treat special token strings as plain text. ``groups`` is formatted as ``a1,a2|b1;a3|b2,b3``. ``pairs``
    holds the distinct linked pairs, and ``times`` holds the number of links for each pair.

    A text yields no tokens if it is null or empty, or if either tokenizer fails to round-trip it byte for byte.
    Texts of any length are aligned whole, in one pass without a shuffle. Duplicate rows and null IDs are preserved,
    other columns are ignored, and empty input produces an empty DataFrame.
    """
    definitions = (
        Path(byte_level_path).read_text(encoding="utf-8"),
        Path(piece_model_path).read_bytes(),
    )
    align = partial(
        _align_batches,
        aligner=cache_per_worker(docs.sparkSession, _Aligner, *definitions),
    )
    return docs.select(
        col("doc_id").cast("bigint"), whole_text().alias("text")
    ).mapInArrow(align, _ALIGNED_SCHEMA)


def count_pairs(aligned: DataFrame) -> DataFrame:
    """Return each linked ``pair`` with its ``a_id``, ``b_id``, document frequency ``n_documents`` and ``is_best``.

    Each row from :func:`align_tokens` counts as one document. ``is_best`` flags the most frequent pairs
    for each A ID, including ties.
    """
    counts = (
        aligned.select("pairs")
        .mapInArrow(_partial_counts, "pair bigint, n bigint")
        .groupBy("pair")
    )
    a_id = shiftright("pair", ID_BITS)
    b_id = col("pair") % 2**ID_BITS
    return (
        counts.agg(F.sum("n").alias("n_documents"))
        .withColumns({"a_id": a_id, "b_id": b_id})
        .withColumn(
            "is_best",
            col("n_documents") == F.max("n_documents").over(Window.partitionBy("a_id")),
        )
    )


def score_links(aligned: DataFrame) -> DataFrame:
    """Replace the pairs from :func:`align_tokens` with ``n_best`` and ``count_sum``, summed over each row's links.

    The input is materialized first so texts are encoded only once. The most frequent pairs, which account for nearly
    all links, are broadcast up to the session's threshold. Only links for rarer pairs need a shuffle join.
    """
    spark = aligned.sparkSession
    path = new_scratch_path(aligned.sparkSession, "alignments")
    with_row_ids = aligned.withColumn("row", monotonically_increasing_id())
    with_row_ids.write.options(**_WRITE_OPTIONS).parquet(path)
    staged = spark.read.schema(with_row_ids.schema).parquet(literal_path(path))
    counts = checkpoint(count_pairs(staged).select("pair", "n_documents", "is_best"))
    is_frequent = col("n_documents") >= _min_broadcast_count(counts)

    link_count = col("times")
    scores = {
        "n_best": link_count * col("is_best").cast("bigint"),
        "count_sum": link_count * col("n_documents"),
    }
    # Links matched by the broadcast join get a per-row key that matches no pair; a shared key would cause skew.
    join_key = (
        when(col("n_documents").isNull(), col("pair"))
        .otherwise(-1 - col("row"))
        .alias("pair")
    )
    totals = (
        staged.select(
            "row", inline(arrays_zip("pairs", "times")).alias("pair", "times")
        )
        .join(broadcast(counts.filter(is_frequent)), "pair", "left")
        .groupBy("row", join_key)
        .agg(
            F.sum(link_count).alias("times"),
            *(F.sum(score).alias(name) for name, score in scores.items()),
        )
        .join(counts.filter(~is_frequent).hint("merge"), "pair", "left")
        .groupBy("row")
        .agg(
            *(
                F.sum(coalesce(name, score)).alias(name)
                for name, score in scores.items()
            )
        )
    )
    return (
        staged.drop("pairs", "times")
        .join(totals.hint("merge"), "row", "left")
        .fillna(0, list(scores))
        .drop("row")
    )


def _min_broadcast_count(counts: DataFrame) -> float:
    """Return the minimum document count at which pairs fit in a broadcast, measured in power-of-two buckets."""
    bucket_sizes = counts.groupBy(floor(log2("n_documents"))).agg(
        F.min("n_documents"), size_in_memory(counts)
    )
    min_count, total_size = float("inf"), 0
    for _, bucket_min_count, size in sorted(bucket_sizes.collect(), reverse=True):
        if not fits_broadcast(counts.sparkSession, total_size := total_size + size):
            break
        min_count = bucket_min_count
    return min_count


class _Aligner:
    """Encodes texts with both tokenizers and aligns their tokens by byte offset."""

    def __init__(self, tokenizer_json: str, piece_model: bytes):
        config = json.loads(tokenizer_json)
        config["added_tokens"] = [
            token for token in config["added_tokens"] if not token["special"]
        ]
        self._encoder_a = TextEncoder(json.dumps(config))
        self._encoder_b = PieceModel(piece_model)
        self._token_bytes = _byte_level_vocab_bytes(config), _sentencepiece_vocab_bytes(
            piece_model
        )
        self._names = pa.array(np.arange(max(map(len, self._token_bytes)))).cast(
            pa.string()
        )

    def align(self, ids: list[pa.ListArray]) -> dict[str, pa.Array]:
        """Compute the :func:`align_tokens` output columns from each tokenizer's IDs for the same texts."""
        shared_ends = _inner_join(
            *map(_token_end_offsets, ids, self._token_bytes), ["doc", "end"]
        )
        # Document indices and both sides' token positions increase together, so each can be sorted independently.
        group_docs, *last_positions = (
            np.sort(shared_ends[name].to_numpy())
            for name in ("doc", "place_a", "place_b")
        )
        bounds = [np.append(0, positions + 1) for positions in last_positions]
        doc_indices = np.arange(len(ids[0]) + 1, dtype=np.int32)
        group_offsets = np.searchsorted(group_docs, doc_indices)
        group_strings = (
            _join_strings(self._names.take(token_ids.flatten()), starts, ",")
            for token_ids, starts in zip(ids, bounds)
        )

        links = _inner_join(*map(_count_ids_per_group, ids, bounds), ["group"])
        pairs = pc.bit_wise_or(
            pc.shift_left(links["id_a"].cast(pa.int64()), ID_BITS), links["id_b"]
        )
        link_docs = pc.take(group_docs, links["group"])
        link_counts = pc.multiply(links["count_all_a"], links["count_all_b"])
        links = pa.table(
            {"doc": link_docs, "pair": pairs, "times": link_counts}
        ).group_by(["doc", "pair"], use_threads=False)
        links = links.aggregate([("times", "sum")]).combine_chunks().sort_by("doc")
        pair_offsets = np.searchsorted(links["doc"].to_numpy(), doc_indices)
        return {
            "n_a": pc.list_value_length(ids[0]).cast(pa.int64()),
            "n_b": pc.list_value_length(ids[1]).cast(pa.int64()),
            "n_groups": np.diff(group_offsets),
            "n_links": np.diff(
                sizes_to_offsets(links["times_sum"].to_numpy())[pair_offsets]
            ),
            "groups": _join_strings(
                pc.binary_join_element_wise(*group_strings, "|"), group_offsets, ";"
            ),
            "pairs": pa.ListArray.from_arrays(
                pair_offsets, links["pair"].combine_chunks()
            ),
            "times": pa.ListArray.from_arrays(
                pair_offsets, links["times_sum"].combine_chunks()
            ),
        }

    def encode(self, texts: pa.Array) -> list[pa.ListArray]:
        """Return each tokenizer's IDs, with empty lists for texts that are empty or fail to round-trip in either."""
        prefixed_texts = pc.binary_join_element_wise(" ", texts, "")
        terminated_ids, offsets = self._encoder_a.encode(prefixed_texts, end_id=0)
        flat_ids = np.delete(terminated_ids, offsets[1:] - 1).view(np.int32)
        ids = [
            pa.ListArray.from_arrays(offsets - np.arange(len(offsets)), flat_ids),
            self._encoder_b.encode(texts),
        ]
        is_valid = pc.greater(pc.binary_length(texts), 0)
        for token_ids, token_bytes in zip(ids, self._token_bytes):
            decoded = _join_strings(
                token_bytes.take(token_ids.flatten()), token_ids.offsets, b""
            )
            is_valid = pc.and_(
                is_valid, pc.equal(decoded, prefixed_texts.cast(pa.binary()))
            )
        return [
            pc.if_else(is_valid, token_ids, pa.scalar([], token_ids.type))
            for token_ids in ids
        ]


def _align_batches(
    batches: Iterator[pa.RecordBatch], aligner: Callable[[], _Aligner]
) -> Iterator[pa.RecordBatch]:
    """Encode megabytes of text at a time to reuse repeated words, then align in slices that fit the CPU cache."""
    for batch in split_text_batches(batches):
        ids = aligner().encode(batch["text"].cast(pa.string()))
        for rows in slice_by_size(
            pc.binary_length(batch["text"]).to_numpy(), _TEXT_BYTES_PER_JOIN
        ):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][rows],
                    **aligner().align([token_ids[rows] for token_ids in ids]),
                }
            )


def _token_end_offsets(ids: pa.ListArray, token_bytes: pa.Array) -> pa.Table:
    """Return each token's ``doc`` index, ``end`` byte offset in that document, and flattened position (``place``)."""
    flat_ids = pc.list_flatten(ids)
    doc_indices = pc.list_parent_indices(ids).cast(pa.int32())
    cumulative_bytes = pc.cumulative_sum(pc.binary_length(token_bytes).take(flat_ids))
    doc_token_offsets = pc.subtract(ids.offsets, ids.offsets[0])
    doc_byte_offsets = pa.concat_arrays(
        [pa.array([0], cumulative_bytes.type), cumulative_bytes]
    ).take(doc_token_offsets)
    end_offsets = pc.subtract(cumulative_bytes, doc_byte_offsets.take(doc_indices))
    return pa.table(
        {
            "doc": doc_indices,
            "end": end_offsets,
            "place": np.arange(len(flat_ids), dtype=np.int32),
        }
    )


def _count_ids_per_group(ids: pa.ListArray, bounds: np.ndarray) -> pa.Table:
    grouped = pa.ListArray.from_arrays(bounds, ids.flatten())
    tokens = pa.table(
        {
            "group": pc.list_parent_indices(grouped).cast(pa.int32()),
            "id": pc.list_flatten(grouped),
        }
    )
    return tokens.group_by(["group", "id"], use_threads=False).aggregate(
        [([], "count_all")]
    )


def _inner_join(a: pa.Table, b: pa.Table, keys: list[str]) -> pa.Table:
    return a.join(
        b,
        keys,
        join_type="inner",
        left_suffix="_a",
        right_suffix="_b",
        use_threads=False,
    ).combine_chunks()


def _join_strings(
    parts: pa.Array, offsets: np.ndarray | pa.Array, separator: str | bytes
) -> pa.Array:
    return pc.binary_join(pa.ListArray.from_arrays(offsets, parts), separator)


def _partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = pa.table({"pair": pc.list_flatten(batch["pairs"])}).group_by(
            "pair", use_threads=False
        )
        yield from pairs.aggregate([([], "count_all")]).rename_columns(
            ["pair", "n"]
        ).to_batches()
    pa.default_memory_pool().release_unused()


def _byte_level_vocab_bytes(config: dict) -> pa.Array:
    """Return the bytes of each token in a byte-level vocabulary, indexed by token ID.

    Printable non-space bytes represent themselves; the rest are mapped to code points starting at U+0100.
    """
    printable_bytes = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    byte_decoder = dict(
        enumerate(sorted(set(range(256)).difference(printable_bytes)), start=256)
    )
    bytes_by_id = {
        token_id: text.translate(byte_decoder).encode("latin-1")
        for text, token_id in config["model"]["vocab"].items()
    }
    bytes_by_id |= {
        token["id"]: token["content"].encode() for token in config["added_tokens"]
    }
    return pa.array(
        [bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 1)],
        pa.binary(),
    )


def _sentencepiece_vocab_bytes(model_proto: bytes) -> pa.Array:
    model = SentencePieceProcessor(model_proto=model_proto)

    def decode_token(token_id: int) -> bytes:
        piece = model.id_to_piece(token_id)
        return (
            bytes([int(piece[1:-1], 16)])
            if model.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )

    return pa.array(map(decode_token, range(len(model))), pa.binary())
