"""Extract the main text of web pages by scoring DOM nodes with boosted trees and decoding over the DOM tree.

A node's label indicates whether it contains any main text. Classifying nodes independently could keep a
paragraph inside a dropped comment section. Decoding instead finds the most likely labelling in which every
kept node has a kept parent, using one bottom-up pass and one top-down pass.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from paysift.llm.batches import (
    hash_sample,
    sizes_to_offsets,
    slice_by_size,
    apply_text_kernel,
    split_text_batches,
    whole_text,
)
from paysift.llm.boosting import BoostedTrees, fit_boosted_trees
from paysift.llm.page_layouts import generate_synthetic_pages
from paysift.llm.page_tree import PageTree, extract_node_features

MAX_TRAINING_PAGES = 800

_HTML_BATCH_SIZE = 512 * 1024


def train_extractor(
    labelled_df: DataFrame, max_pages: int = MAX_TRAINING_PAGES
) -> BoostedTrees:
    """Train a node classifier on ``html`` and its expected ``main_text`` (one block per line).

    Samples at most ``max_pages`` pages by hash and treats nulls as empty strings. Raises ``ValueError`` if
    there are no pages.
    """
    pages_df = labelled_df.select(
        whole_text("html").alias("html"), whole_text("main_text").alias("main_text")
    )
    sample_df = hash_sample(pages_df, pages_df.columns, max_pages)
    examples = sample_df.mapInArrow(
        _build_training_examples, "features array<float>, label boolean"
    ).toArrow()
    if not len(examples):
        raise ValueError("There are no labelled pages to learn from")
    feature_matrix = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(examples), -1)
    )
    return fit_boosted_trees(feature_matrix, examples["label"].to_numpy())


def train_default_extractor(spark: SparkSession) -> BoostedTrees:
    """Train a model for unseen sites on synthetic page layouts. The result is deterministic."""
    return train_extractor(generate_synthetic_pages(spark, MAX_TRAINING_PAGES))


def extract_main_text(pages: DataFrame, model: BoostedTrees) -> DataFrame:
    """Replace ``html`` with a ``text`` column containing the article's blocks, one per line in document order.

    Character references are decoded, and whitespace within a block is collapsed to a single space. Pages of
    any size and depth are parsed in full, in one pass without a shuffle. Null, empty or malformed markup yields
    any main text found, or an empty string. All rows and other columns are preserved, except that an existing
    ``text`` column is overwritten.
    """
    return pages.withColumn(
        "text",
        apply_text_kernel(partial(_extract_texts, model=model), "string", "html"),
    ).drop("html")


def decode_tree(parents: list[int], log_odds: list[float]) -> list[bool]:
    """Return the node mask that maximises total log-odds, subject to every kept node having a kept parent."""
    subtree_scores = list(log_odds)
    for node in range(len(parents) - 1, 0, -1):
        subtree_scores[parents[node]] += max(subtree_scores[node], 0)
    keep_mask = [subtree_scores[0] > 0]
    for node in range(1, len(parents)):
        keep_mask.append(subtree_scores[node] > 0 and keep_mask[parents[node]])
    return keep_mask


def _extract_texts(pages: pa.Array, model: BoostedTrees) -> list[str]:
    pages, texts = pages.to_pylist(), []
    for batch_slice in slice_by_size(
        np.array([len(html) for html in pages]), _HTML_BATCH_SIZE
    ):
        trees = [PageTree(html) for html in pages[batch_slice]]
        offsets = sizes_to_offsets([len(tree.parents) for tree in trees])
        for tree, log_odds in zip(
            trees, np.split(model.log_odds(extract_node_features(trees)), offsets[1:-1])
        ):
            texts.append(
                "\n".join(tree.blocks(decode_tree(tree.parents, log_odds.tolist())))
            )
    return texts


def _build_training_examples(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches, "html"):
        trees = [PageTree(html) for html in batch["html"].to_pylist()]
        labels = []
        for tree, main_text in zip(trees, batch["main_text"].to_pylist()):
            labels += tree.holders_of(set(main_text.split("\n")))
        feature_matrix = extract_node_features(trees)
        features = pa.ListArray.from_arrays(
            np.arange(len(feature_matrix) + 1) * feature_matrix.shape[1],
            feature_matrix.ravel(),
        )
        yield pa.record_batch({"features": features, "label": labels})
