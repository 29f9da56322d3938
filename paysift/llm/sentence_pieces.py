"""SentencePiece encoding and decoding that matches the library's output for the same model.

The library is used only for text normalisation. :mod:`paysift.llm.piece_lattice` matches and segments the
distinct words of each batch. Unigram and BPE models without user-defined pieces are supported.
"""

import re
import struct
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from paysift.llm.batches import (
    to_bytes_list,
    to_binary_array,
    to_flat_bytes,
    sizes_to_offsets,
    cache_per_worker,
    slice_by_size,
    split_text_batches,
    whole_text,
)
from paysift.llm.piece_lattice import NO_PIECE, PieceMatcher, to_code_points
from paysift.llm.tokens import ID_TYPE, SPACE, WordEncodingCache

# Enum values and field numbers of the model file, from sentencepiece_model.proto.
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE, _ADD_PREFIX = 3, 3

_DECODED_SCHEMA = "doc_id long, ids array<int>, text string"
_SPACE_MARK = "▁"
_UNKNOWN_TEXT = " ⁇ "
_CHARS_PER_INDEX = 256 * 1024
_IDS_PER_SLICE = 1024**2


class PieceModel:
    """A parsed SentencePiece model for batch encoding and decoding."""

    def __init__(self, model_proto: bytes):
        fields = list(_fields(model_proto))
        trainer_spec, normalizer_spec = (
            dict(
                _fields(
                    b"".join(
                        value
                        for field_number, value in fields
                        if field_number == spec_field
                    )
                )
            )
            for spec_field in (_TRAINER, _NORMALIZER)
        )
        entries = [
            dict(_fields(value))
            for field_number, value in fields
            if field_number == _PIECES
        ]
        texts = [entry[_TEXT].decode().replace(_SPACE_MARK, " ") for entry in entries]
        kinds = [entry.get(_KIND, NORMAL) for entry in entries]
        self._model_type = trainer_spec.get(_MODEL_TYPE, UNIGRAM)
        if self._model_type not in (UNIGRAM, BPE) or {USER_DEFINED, UNUSED} & set(
            kinds
        ):
            raise ValueError(
                "Only unigram and BPE models without user-defined or unused pieces are supported"
            )
        pieces = {
            piece_id: text
            for piece_id, text in enumerate(texts)
            if kinds[piece_id] == NORMAL
        }
        scores = np.array(
            [struct.unpack("<f", entry.get(_SCORE, bytes(4)))[0] for entry in entries]
        )
        self._matcher = PieceMatcher(pieces, scores)
        self._splits_at_spaces = not any(
            re.search("[^ ] ", text) for text in pieces.values()
        )
        self._byte_ids = {
            int(text[1:-1], 16): piece_id
            for piece_id, text in enumerate(texts)
            if kinds[piece_id] == BYTE
        }
        self._unknown_id = kinds.index(UNKNOWN)
        self._surfaces = pa.array(map(_surface_bytes, texts, kinds), pa.large_binary())
        add_dummy_prefix = bool(normalizer_spec.get(_ADD_PREFIX, True))
        self._drops_first_space = np.array(
            [add_dummy_prefix and text.startswith(" ") for text in texts]
        )
        self._normalizer = SentencePieceProcessor(model_proto=model_proto)
        self._memo = WordEncodingCache(self._encode_words)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        normalised = [
            self._normalizer.normalize(text).replace(_SPACE_MARK, " ")
            for text in texts.to_pylist()
        ]
        data, offsets = to_flat_bytes(pa.array(normalised, pa.large_string()))
        is_word_start = (data == SPACE) & self._splits_at_spaces
        is_word_start[1:] &= data[:-1] != SPACE
        ids, offsets = self._memo.encode(data, offsets, is_word_start)
        return pa.ListArray.from_arrays(offsets, ids.view(np.int32))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        flat_ids = ids.flatten().fill_null(self._unknown_id).to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self._surfaces)),
            flat_ids,
            self._unknown_id,
        )
        data, byte_offsets = to_flat_bytes(self._surfaces.take(flat_ids))
        row_offsets = sizes_to_offsets(
            pc.list_value_length(ids).fill_null(0).to_numpy()
        )
        texts = []
        for start, end in zip(
            byte_offsets[row_offsets[:-1]], byte_offsets[row_offsets[1:]]
        ):
            if start < end:
                start += self._drops_first_space[
                    flat_ids[np.searchsorted(byte_offsets, start, "right") - 1]
                ]
            texts.append(data[start:end].tobytes().decode(errors="replace"))
        return pa.array(texts, pa.string())

    def _encode_words(self, words: pa.Array) -> pa.Array:
        words = [word.decode() for word in to_bytes_list(words)]
        sizes = np.array(list(map(len, words)))
        return pa.concat_arrays(
            [
                self._segment(words[rows], sizes[rows])
                for rows in slice_by_size(sizes, _CHARS_PER_INDEX)
            ]
        )

    def _segment(self, words: list[str], sizes: np.ndarray) -> pa.Array:
        joined = "\0".join(words) + "\0"
        code_points = to_code_points(joined)
        ends = np.cumsum(sizes + 1) - 1
        code_points[ends] = 0
        edges = self._matcher.lattice(code_points)
        find_piece_starts = (
            self._matcher.merged_paths
            if self._model_type == BPE
            else self._matcher.best_paths
        )
        is_start = find_piece_starts(edges, ends - sizes, ends)
        starts = np.flatnonzero(is_start)
        boundaries = np.flatnonzero(is_start | (code_points == 0))
        ids = edges[starts, np.diff(boundaries)[is_start[boundaries[:-1]]]]
        unknown_idx = np.flatnonzero(ids == NO_PIECE)
        counts = np.ones(len(ids), np.intp)
        if self._byte_ids:
            unknown_bytes = [
                joined[pos].replace(" ", _SPACE_MARK).encode()
                for pos in starts[unknown_idx]
            ]
            counts[unknown_idx] = list(map(len, unknown_bytes))
            fallback_ids = [self._byte_ids[byte] for byte in b"".join(unknown_bytes)]
        else:
            # Without byte fallback, consecutive unknown characters collapse into one unknown piece.
            counts[unknown_idx[1:][np.diff(starts[unknown_idx]) == 1]] = 0
            fallback_ids = self._unknown_id
        ids, starts = np.repeat(ids, counts), np.repeat(starts, counts)
        ids[ids == NO_PIECE] = fallback_ids
        return to_binary_array(
            ids.astype(ID_TYPE), np.append(0, np.searchsorted(starts, ends))
        )


def encode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """Encode each row's full text in one pass without a shuffle, returning ``doc_id`` and ``ids``.

    Null or empty texts produce no tokens. Duplicate rows and null ids are preserved, other columns are
    ignored, and empty input produces empty output. The model file only needs to exist on the driver.
    """
    encode = partial(
        _encode_batches, model=_make_model_loader(docs.sparkSession, model_path)
    )
    return _select_texts(docs).mapInArrow(encode, "doc_id long, ids array<int>")


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode each row's token ids, returning ``doc_id``, ``ids`` and ``text``.

    Null lists and control pieces decode to the empty string. Null or out-of-range token ids are treated as
    the unknown piece, and invalid UTF-8 bytes are replaced with U+FFFD. Other columns are ignored, and empty
    input produces empty output.
    """
    decode = partial(
        _decode_batches, model=_make_model_loader(encoded.sparkSession, model_path)
    )
    token_ids = encoded.select(
        col("doc_id").cast("long"), col("ids").cast("array<int>")
    )
    return token_ids.mapInArrow(decode, _DECODED_SCHEMA)


def round_trip(docs: DataFrame, model_path: str) -> DataFrame:
    """Combine :func:`encode_pieces` and :func:`decode_pieces` in one pass to show where tokenisation is lossy.

    Edge cases are handled as in those functions. A literal U+2581 decodes to a space, matching the library.
    """
    model = _make_model_loader(docs.sparkSession, model_path)
    return _select_texts(docs).mapInArrow(
        lambda batches: _decode_batches(_encode_batches(batches, model), model),
        _DECODED_SCHEMA,
    )


def _select_texts(docs: DataFrame) -> DataFrame:
    return docs.select(col("doc_id").cast("long"), whole_text().alias("text"))


def _make_model_loader(
    spark: SparkSession, model_path: str
) -> Callable[[], PieceModel]:
    return cache_per_worker(spark, PieceModel, Path(model_path).read_bytes())


def _encode_batches(
    batches: Iterator[pa.RecordBatch], model: Callable[[], PieceModel]
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "ids": model().encode(batch["text"])}
        )


def _decode_batches(
    batches: Iterator[pa.RecordBatch], model: Callable[[], PieceModel]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slice_by_size(
            pc.list_value_length(batch["ids"]).fill_null(0).to_numpy(), _IDS_PER_SLICE
        ):
            yield batch[rows].append_column("text", model().decode(batch["ids"][rows]))


def _surface_bytes(text: str, kind: int) -> bytes:
    if kind == BYTE:
        return bytes([int(text[1:-1], 16)])
    return {UNKNOWN: _UNKNOWN_TEXT, CONTROL: ""}.get(kind, text).encode()


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Parse a Protocol Buffers message into (field number, value) pairs."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if wire_type == 2
                else (8 if wire_type == 1 else 4, offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        yield field_number, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while True:
        value |= (message[offset] & 0x7F) << shift
        offset, shift = offset + 1, shift + 7
        if message[offset - 1] < 0x80:
            return value, offset
