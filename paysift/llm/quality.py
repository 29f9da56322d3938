"""A text quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

The update rule follows McMahan et al., "Ad click prediction: a view from the trenches", 2013. Each task
trains on its own shard of the examples, and the learner states are averaged after every epoch.
Scoring takes one sparse dot product per document and requires no shuffle.
"""

import re
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, lit, pmod, xxhash64
from xxhash import xxh3_64_intdigest

from paysift.llm.batches import (
    to_bytes_list,
    hash_sample,
    mix64,
    cache_per_worker,
    apply_text_kernel,
)
from paysift.operators.lookups import (
    checkpoint,
    apply_join_hint,
    checkpoint_with_metrics,
    size_in_memory,
)
from paysift.sources.storage import Storage

THRESHOLD = 0.3

_TOKEN = re.compile(rb"[A-Za-z0-9\x80-\xff]+|[^\sA-Za-z0-9\x80-\xff]+")
_EXAMPLES_PER_LEARNER = 4096
# The first weights are reserved for the bias and three repetition features, which are not hashed.
_RESERVED = 4
_REPETITION_SCALE = 2


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. ``max_documents`` caps the labelled sample, which is selected by id hash."""

    max_documents: int = 20_000
    ngram_words: int = 2
    hash_bits: int = 18
    epochs: int = 4
    alpha: float = 3.0
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.01


@dataclass(frozen=True, eq=False)
class QualityModel:
    """A trained classifier, with one weight per hash bucket and its training configuration."""

    weights: np.ndarray
    training: TrainingConfig

    def score(self, spark: SparkSession, text: Column | str = "text") -> Column:
        """Return the probability of high quality, based only on the full text. Null is treated as empty."""
        get_weights = cache_per_worker(spark, np.asarray, self.weights)
        training = self.training

        def score_batch(texts: pa.Array) -> np.ndarray:
            features = (
                _extract_features(text, training) for text in to_bytes_list(texts)
            )
            return _sigmoid(
                np.array(
                    [
                        np.sum(get_weights()[buckets] * values)
                        for buckets, values in features
                    ]
                )
            )

        return apply_text_kernel(score_batch, "double", text)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the non-zero weights and training configuration to a new JSON file."""
        buckets = np.flatnonzero(self.weights)
        content = {
            "training": asdict(self.training),
            "buckets": buckets.tolist(),
            "weights": self.weights[buckets].tolist(),
        }
        Storage(spark).create_document(path, content)


def load_quality_model(spark: SparkSession, path: str) -> QualityModel:
    """Load a model written by :meth:`QualityModel.save`."""
    content = Storage(spark).read_document(path)
    training = TrainingConfig(**content["training"])
    weights = np.zeros(1 << training.hash_bits)
    weights[content["buckets"]] = content["weights"]
    return QualityModel(weights, training)


def train_quality_model(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Train a model to predict ``labels.quality`` (0 or 1) from the texts in ``docs``, joined on ``doc_id``.

    Null ids and labels are ignored, multiple labels per document are averaged, and duplicate documents count
    as separate examples. With no training examples, every text scores 0.5. No other columns are read.
    """
    doc_labels = (
        labels.dropna(subset=["doc_id", "quality"])
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
    )
    sample = hash_sample(doc_labels, ["doc_id"], training.max_documents)
    sample, metrics = checkpoint_with_metrics(
        sample, n=count("*"), size=size_in_memory(sample)
    )
    n_learners = max(1, -(-metrics["n"] // _EXAMPLES_PER_LEARNER))
    features = apply_text_kernel(
        partial(_extract_packed_features, training=training),
        "struct<buckets: binary, values: binary>",
    )
    id_hash = xxhash64("doc_id")
    examples = checkpoint(
        docs.select("doc_id", "text")
        .join(apply_join_hint(sample, metrics["size"]), "doc_id")
        .select(
            pmod(id_hash, lit(n_learners)).alias("learner"),
            id_hash.alias("order"),
            "label",
            features.alias("x"),
        )
        .repartition(n_learners, "learner")
        .sortWithinPartitions("learner", "order", "x")
        .select("learner", "label", "x.*")
    )
    state = np.zeros((2, 1 << training.hash_bits))
    for _ in range(training.epochs):
        train_epoch = partial(
            _train_learners,
            start=cache_per_worker(docs.sparkSession, np.asarray, state),
            training=training,
        )
        state_rows = sorted(
            examples.mapInArrow(train_epoch, "learner long, state binary").collect()
        )
        if state_rows:
            states = [
                np.frombuffer(row.state, np.float32).reshape(state.shape)
                for row in state_rows
            ]
            state = np.mean(states, axis=0, dtype=float)
    return QualityModel(_compute_ftrl_weights(*state, training), training)


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 if ``score >= threshold``, else 0) for every row.

    Null, empty and very long texts are all scored. Duplicate rows and null ids are preserved,
    other columns are ignored, and empty input produces empty output.
    """
    scored = docs.select("doc_id", model.score(docs.sparkSession).alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that :func:`score_quality` classifies as high quality, unchanged. The input may be empty."""
    return docs.filter(model.score(docs.sparkSession) >= threshold)


def _extract_features(
    text: bytes, training: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct buckets and their values, weighting n-grams by sqrt(relative frequency) to normalise length."""
    word_hashes = np.fromiter(map(xxh3_64_intdigest, _TOKEN.findall(text)), np.uint64)
    ngrams = [word_hashes]
    for n in range(1, training.ngram_words):
        ngrams.append(mix64(ngrams[-1][:-1]) + word_hashes[n:])
    ngram_buckets = (
        np.concatenate(ngrams) % np.uint64((1 << training.hash_bits) - _RESERVED)
    ).astype(np.int32)
    buckets, counts = np.unique(ngram_buckets, return_counts=True)
    # Repeating an unseen word produces n-grams with no learned weight, so add explicit repetition features.
    adjacent_repeats = np.count_nonzero(word_hashes[1:] == word_hashes[:-1])
    ngram_repeats = len(ngrams[-1]) - len(np.unique(ngrams[-1]))
    max_word_repeats = np.unique(word_hashes, return_counts=True)[1].max(initial=1) - 1
    repetition = (
        _REPETITION_SCALE
        * np.array([adjacent_repeats, ngram_repeats, max_word_repeats])
        / max(len(word_hashes), 1)
    )
    return (
        np.concatenate([np.arange(_RESERVED), buckets + _RESERVED], dtype=np.int32),
        np.concatenate(
            [[1], repetition, np.sqrt(counts / max(len(ngram_buckets), 1))],
            dtype=np.float32,
        ),
    )


def _extract_packed_features(
    texts: pa.Array, training: TrainingConfig
) -> list[tuple[bytes, bytes]]:
    return [
        tuple(array.tobytes() for array in _extract_features(text, training))
        for text in to_bytes_list(texts)
    ]


def _train_learners(
    batches: Iterator[pa.RecordBatch],
    start: Callable[[], np.ndarray],
    training: TrainingConfig,
) -> Iterator[pa.RecordBatch]:
    examples = (example for batch in batches for example in batch.to_pylist())
    for learner_id, shard in groupby(examples, key=lambda example: example["learner"]):
        z, n = state = start().copy()
        for example in shard:
            buckets = np.frombuffer(example["buckets"], np.int32)
            values = np.frombuffer(example["values"], np.float32)
            old_z, old_n = z[buckets], n[buckets]
            weights = _compute_ftrl_weights(old_z, old_n, training)
            gradient = (_sigmoid(np.sum(weights * values)) - example["label"]) * values
            n[buckets] = new_n = old_n + gradient**2
            z[buckets] = (
                old_z
                + gradient
                - (np.sqrt(new_n) - np.sqrt(old_n)) / training.alpha * weights
            )
        yield pa.record_batch(
            {"learner": [learner_id], "state": [state.astype(np.float32).tobytes()]}
        )


def _compute_ftrl_weights(
    z: np.ndarray, n: np.ndarray, training: TrainingConfig
) -> np.ndarray:
    """Compute the closed-form FTRL-Proximal weights from the gradient accumulators ``z`` and ``n``."""
    soft_thresholded = np.sign(z) * np.maximum(np.abs(z) - training.l1, 0)
    return -soft_thresholded / (
        (training.beta + np.sqrt(n)) / training.alpha + training.l2
    )


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -35, 35)))
