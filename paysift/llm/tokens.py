"""Text tokenization inside Spark tasks, with a word-level cache to avoid re-encoding repeated words."""

import json
import os
import string
from collections.abc import Callable
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from xxhash import xxh3_64_intdigest

from paysift.llm.batches import (
    to_bytes_list,
    to_binary_array,
    to_flat_bytes,
    sizes_to_offsets,
    cache_per_worker,
)

ID_TYPE = np.dtype("<u4")
SPACE = ord(" ")

_MEMO_BYTES = 56 * 1024**2
_WORDS_PER_CALL = 512
# UTF-8 leading bytes of all possible whitespace characters.
_WHITE_SPACE_LEADS = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]


def vocabulary_path(name: str) -> str:
    """Return the path of a vocabulary file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class WordEncodingCache:
    """Encodes texts word by word, caching each word's token IDs within a fixed memory budget.

    ``encode_words`` takes a binary array of words and returns each word's IDs as bytes. The cache is stored in
    flat arrays, indexed by sorted word hashes. Once full, it stops adding entries, since frequent words tend
    to appear early. It resets when the total size of cache misses exceeds several times its capacity.
    """

    def __init__(self, encode_words: Callable[[pa.Array], pa.Array]):
        self._encode_words = encode_words
        self._forget()

    def encode(
        self, data: np.ndarray, offsets: np.ndarray, is_word_start: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the texts at ``offsets`` in ``data``, returning concatenated token IDs and per-text offsets."""
        is_boundary = np.append(is_word_start, True)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_array(data, boundaries).dictionary_encode()
        ids, word_offsets = to_flat_bytes(
            self._look_up(words.dictionary).take(words.indices)
        )
        return (
            ids.view(ID_TYPE),
            word_offsets[np.searchsorted(boundaries, offsets)] // ID_TYPE.itemsize,
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        if self._missed_bytes > 4 * _MEMO_BYTES:
            self._forget()
        hashes = np.fromiter(
            map(xxh3_64_intdigest, to_bytes_list(words)), np.uint64, len(words)
        )
        order = np.argsort(hashes)
        positions = np.searchsorted(self._hashes, hashes[order])
        entries = self._entries[positions]
        is_hit = pc.equal(self._words.take(entries), words.take(order)).to_numpy(
            zero_copy_only=False
        )
        misses = order[~is_hit]
        new_words = words.take(misses)
        new_ids = self._encode_words(new_words) if len(misses) else new_words
        encodings = pa.concat_arrays([self._ids.take(entries[is_hit]), new_ids])
        if self._missed_bytes < _MEMO_BYTES:
            self._hashes = np.insert(self._hashes, positions[~is_hit], hashes[misses])
            self._entries = np.insert(
                self._entries,
                positions[~is_hit],
                len(self._words) + np.arange(len(misses)),
            )
            self._words = pa.concat_arrays([self._words, new_words])
            self._ids = pa.concat_arrays([self._ids, new_ids])
        self._missed_bytes += (
            new_words.nbytes
            + new_ids.nbytes
            + len(misses) * (hashes.itemsize + entries.itemsize)
        )
        inverse_order = np.empty(len(words), np.intp)
        inverse_order[np.concatenate([order[is_hit], misses])] = np.arange(len(words))
        return encodings.take(inverse_order)

    def _forget(self) -> None:
        """Reset the cache to one sentinel entry: the empty word at the maximum hash, which keeps lookups in bounds."""
        self._words = self._ids = pa.array([b""], pa.binary())
        self._hashes, self._entries = np.array([2**64 - 1], np.uint64), np.zeros(
            1, np.int32
        )
        self._missed_bytes = 0


class TextEncoder:
    """Produces the same token IDs as ``Tokenizer.encode(text, add_special_tokens=False)``.

    A standard byte-level tokenizer starts a new token at a space before a visible character, at punctuation after a
    letter, and at a line feed after a visible character. For these tokenizers, texts are split at those boundaries
    and encoded through a :class:`WordEncodingCache`. Other tokenizers encode each text whole.
    """

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memo = None
        if _supports_wordwise_encoding(json.loads(tokenizer_json)):
            self._memo = WordEncodingCache(self._encode_words)
            vocabulary = self._tokenizer.get_vocab()
            self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
            self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
            self._cut_before, self._cut_between = np.zeros((2, 256, 256), bool)
            self._cut_before[SPACE] = True
            self._cut_before[SPACE, _WHITE_SPACE_LEADS] = False
            self._cut_between[
                np.ix_(
                    list(string.ascii_letters.encode()),
                    list(string.punctuation.encode()),
                )
            ] = True
            self._cut_between[ord("!") : ord("~") + 1, ord("\n")] = True
            for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
                content = token.content.encode()
                self._token_bytes[token_id] = len(content)
                self._cut_before[SPACE, content[0]] = False
                for byte_pair in pairwise(content):
                    self._cut_between[byte_pair] = False

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs, with ``end_id`` appended to each text, and the per-text offsets."""
        if self._memo is None:
            ids, offsets = self._encode_texts(texts.to_pylist())
        else:
            data, offsets = to_flat_bytes(texts)
            ids, offsets = self._memo.encode(data, offsets, self._cuts(data, offsets))
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of the bytes that start a new word. Lookahead never crosses into the next text."""
        byte_pairs = data[:-1].astype(np.uint16) << 8 | data[1:]
        is_word_start = np.zeros(len(data), bool)
        is_word_start[:-1] = self._cut_before.ravel()[byte_pairs]
        is_word_start[offsets[offsets > 0] - 1] = False
        is_word_start[1:] |= self._cut_between.ravel()[byte_pairs]
        return is_word_start

    def _encode_texts(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encodings = (
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
            for text in texts
        )
        ids_per_text = [np.array(encoding.ids, ID_TYPE) for encoding in encodings]
        return np.concatenate(ids_per_text), sizes_to_offsets(
            list(map(len, ids_per_text))
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words in concatenated chunks, then split the IDs by word using each token's byte length."""
        data, offsets = to_flat_bytes(words)
        word_starts = offsets[:-1]
        is_chunk_start = ~self._cuts(data, offsets)[word_starts]
        is_chunk_start[::_WORDS_PER_CALL] = True
        chunks = to_binary_array(
            data, np.append(word_starts[is_chunk_start], len(data))
        )
        ids, _ = self._encode_texts([chunk.decode() for chunk in to_bytes_list(chunks)])
        return to_binary_array(
            ids, np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), offsets)
        )


def make_encoder_factory(
    spark: SparkSession, tokenizer_path: str
) -> Callable[[], TextEncoder]:
    """Return a factory for the per-worker :class:`TextEncoder`. The file only needs to exist on the driver."""
    return cache_per_worker(
        spark, TextEncoder, Path(tokenizer_path).read_text(encoding="utf-8")
    )


def _supports_wordwise_encoding(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and sum(len(token) == 1 for token in model["vocab"]) >= 256
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and not any(
            " " in token["content"]
            or token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            for token in config.get("added_tokens", [])
        )
    )
