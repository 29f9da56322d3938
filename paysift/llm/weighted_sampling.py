"""Weighted MinHash document fingerprints (Ioffe, "Improved consistent sampling", 2010).

In consistent weighted sampling, each sample is the minimum sampling key over a text's terms and identifies one
term and its quantized weight. The probability that two texts share a sample equals their generalized Jaccard
similarity: the sum of per-term minimum weights divided by the sum of per-term maximum weights.

Texts are ASCII-lowercased and split into terms on ASCII whitespace. A term's weight is ``1 + ln(count)``,
so that common words do not dominate the similarity.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    length,
    lit,
    sequence,
    size,
    struct,
    substring,
    transform,
    when,
)
from xxhash import xxh3_64_intdigest

from paysift.llm.batches import (
    to_bytes_list,
    mix64,
    slice_by_size,
    apply_text_kernel,
    whole_text,
)

SAMPLES = 64

_HEX_PER_SAMPLE = 8
_DRAWS_PER_SAMPLE = 3


def weighted_fingerprint(
    text: Column | str = "text", samples: int = SAMPLES, seed: int = 0
) -> Column:
    """Fingerprint the full text, using eight hex digits per sample. Null and blank texts produce all zeros."""
    return apply_text_kernel(
        partial(_compute_fingerprints, samples=samples, seed=seed), "string", text
    )


def fingerprint_documents(
    docs: DataFrame, samples: int = SAMPLES, seed: int = 0
) -> DataFrame:
    """Return ``doc_id`` and :func:`weighted_fingerprint` for every row, in one pass without a shuffle.

    A fingerprint depends only on the text, so duplicate rows get identical fingerprints. Null ids are preserved,
    other columns are ignored, and empty input gives empty output.
    """
    return docs.select(
        "doc_id", weighted_fingerprint("text", samples, seed).alias("fingerprint")
    )


def compare_texts(
    docs: DataFrame, other_columns: Sequence[str], samples: int = SAMPLES, seed: int = 0
) -> DataFrame:
    """Add the ``fingerprint`` of ``text`` and compare it with the fingerprints of ``other_columns``.

    For each of those columns, add ``<name>_fingerprint`` and its :func:`fingerprint_similarity` as ``near_<name>``.
    A row's texts are sampled together, and duplicate texts within a batch are sampled only once. Texts are never
    truncated, and nulls are treated as empty strings. All rows are preserved, including duplicates, as are all
    columns except those replaced by the new ones. Empty input gives empty output.
    """
    fingerprint_cols = [
        "fingerprint",
        *(f"{name}_fingerprint" for name in other_columns),
    ]
    similarity_cols = [f"near_{name}" for name in other_columns]

    def compare(*columns: pa.Array) -> pa.Array:
        chunks = []
        for row_slice in slice_by_size(
            sum(pc.binary_length(texts).to_numpy() for texts in columns)
        ):
            texts = pa.concat_arrays(
                [texts[row_slice] for texts in columns]
            ).dictionary_encode()
            signatures = _compute_minhash_samples(texts.dictionary, samples, seed)[
                texts.indices
            ].reshape(len(columns), -1, samples)
            similarities = (signatures[1:] == signatures[0]).mean(axis=2)
            chunks.append(
                pa.StructArray.from_arrays(
                    [*map(_to_hex, signatures), *similarities],
                    fingerprint_cols + similarity_cols,
                )
            )
        return pa.concat_arrays(chunks)

    schema = ", ".join(
        [
            *(f"`{name}` string" for name in fingerprint_cols),
            *(f"`{name}` double" for name in similarity_cols),
        ]
    )
    comparison = arrow_udf(compare, schema)(*map(whole_text, ["text", *other_columns]))
    rows = docs.select(
        struct("*").dropFields(*fingerprint_cols, *similarity_cols).alias("row"),
        comparison.alias("compared"),
    )
    return rows.select("row.*", "compared.*")


def fingerprint_similarity(a: Column, b: Column) -> Column:
    """Estimate the similarity of two texts as the fraction of matching samples in their fingerprints."""

    def compute_match_fraction(pair: Column) -> Column:
        def get_sample(side: str, pos: Column) -> Column:
            return substring(pair[side], pos, _HEX_PER_SAMPLE)

        starts = sequence(lit(1), length(pair["a"]), lit(_HEX_PER_SAMPLE))
        matches = F.filter(
            starts, lambda pos: get_sample("a", pos) == get_sample("b", pos)
        )
        return when(
            length(pair["a"]) == length(pair["b"]), size(matches) / size(starts)
        )

    # Cast to binary for constant-time indexing; indexing a string requires scanning its characters.
    # Evaluate the fingerprints outside the lambdas, so they are computed once and can use Python UDFs.
    pair = struct(a.cast("binary").alias("a"), b.cast("binary").alias("b"))
    return transform(array(pair), compute_match_fraction)[0]


def _compute_fingerprints(texts: pa.Array, samples: int, seed: int) -> list[str]:
    return _to_hex(_compute_minhash_samples(texts, samples, seed))


def _to_hex(drawn: np.ndarray) -> list[str]:
    return [row.tobytes().hex() for row in drawn]


def _compute_minhash_samples(texts: pa.Array, samples: int, seed: int) -> np.ndarray:
    vocabulary, rows, term_ids, counts = _count_words(texts)
    signatures = np.zeros((len(texts), samples), ">u4")
    if len(rows):
        starts = np.flatnonzero(np.diff(rows, prepend=-1))
        is_repeated = counts > 1
        # The same (count, term) pair usually occurs in many texts, so deduplicate the pairs before hashing.
        unique_pairs, pair_indices = np.unique(
            counts[is_repeated] << 32 | term_ids[is_repeated], return_inverse=True
        )
        pair_counts, pair_term_ids = divmod(unique_pairs, 2**32)
        repeated_terms = vocabulary[pair_term_ids]
        log_weights = np.log(1 + np.log(pair_counts))
        term_ids[is_repeated] = len(vocabulary) + pair_indices
        all_multipliers = (
            mix64(
                np.arange(1, samples * _DRAWS_PER_SAMPLE + 1, dtype=np.uint64)
                + np.uint64(seed << 32)
            )
            | 1
        )
        for sample, multipliers in enumerate(all_multipliers.reshape(samples, -1)):
            keys = np.concatenate(
                [
                    _multiply_shift_hash(vocabulary, multipliers[0]),
                    _compute_sample_keys(repeated_terms, log_weights, multipliers),
                ]
            )
            signatures[rows[starts], sample] = np.minimum.reduceat(
                keys.take(term_ids), starts
            )
    return signatures


def _count_words(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the hashed vocabulary and parallel arrays of row index, vocabulary index and count, sorted by row."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.not_equal(tokens.flatten(), "")
    words = tokens.flatten().filter(is_word).dictionary_encode()
    rows = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
    pairs, counts = np.unique(rows << 32 | words.indices.to_numpy(), return_counts=True)
    vocabulary = np.fromiter(
        map(xxh3_64_intdigest, to_bytes_list(words.dictionary)), np.uint64
    )
    return vocabulary, *divmod(pairs, 2**32), counts


def _compute_sample_keys(
    term_hashes: np.ndarray, log_weights: np.ndarray, multipliers: np.ndarray
) -> np.ndarray:
    """Compute each term's key for one sample from its hash and weight level, as a 32-bit quantile of Exp(1).

    ``c`` and ``r`` follow Gamma(2, 1), ``beta`` is uniform, and all three are independent. They are constructed
    so that ``c / exp(r * (level - beta + 1))`` equals ``e1 / exp(r * level)``. A term of weight 1 is at
    level 0, so its key is its first :func:`_multiply_shift_hash` value and no further hashes are needed.
    """
    e1, e2, e3 = (
        -np.log1p((_multiply_shift_hash(term_hashes, multiplier) + 0.5) / -(2**32))
        for multiplier in multipliers
    )
    c = e1 + e2
    r = np.log(c / e1) + e3
    beta = e3 / r
    level = np.floor(log_weights / r + beta)
    return (np.expm1(-e1 * np.exp(-r * level)) * -(2**32)).astype(np.uint32)


def _multiply_shift_hash(term_hashes: np.ndarray, multiplier: np.uint64) -> np.ndarray:
    """Map each term hash to a uniform 32-bit value by multiply-shift hashing. ``multiplier`` must be odd."""
    return (term_hashes * multiplier >> 32).astype(np.uint32)
