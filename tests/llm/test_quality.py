"""Tests for the quality classifier on held-out documents. The low-quality text is synthetic."""

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, crc32, when, xxhash64

from paysift.llm import quality, queries
from paysift.llm.tables import read_corpus_table
from paysift.sources.tables import create_local_dataframe, write_table
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_other_columns_untouched,
    create_documents_df,
    generate_text,
)

LABEL_SCHEMA = "doc_id long, quality int"


def generate_document_text(doc_id: int) -> str:
    """Generate a document's text. Every fourth document gets one of three low-quality variants."""
    text = generate_text(doc_id, 30 + doc_id % 90)
    low_quality_texts = {
        0: text.replace(" ", " $$$ "),
        4: f"word{doc_id} " * 80,
        8: f"{text} click here to win " * 3,
    }
    return low_quality_texts.get(doc_id % 12, text)


@pytest.fixture(scope="module")
def training_data(spark):
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(400)] + [
        (None, 0),
        (1, None),
        (2, 1),
        (9999, 0),
    ]
    docs = [(doc_id, generate_document_text(doc_id)) for doc_id in range(400)] + [
        (None, "no id"),
        (5, generate_document_text(5)),
    ]
    return create_documents_df(spark, docs), create_local_dataframe(
        spark, labels, LABEL_SCHEMA
    )


@pytest.fixture(scope="module")
def model(training_data):
    return quality.train_quality_model(*training_data)


def test_scores_match_reference_ftrl_implementation(spark, training_data, model):
    config = quality.TrainingConfig()
    z = defaultdict(float)
    n = defaultdict(float)

    def compute_weight(bucket: int) -> float:
        if abs(z[bucket]) <= config.l1:
            return 0
        denominator = (config.beta + math.sqrt(n[bucket])) / config.alpha + config.l2
        return -(z[bucket] - math.copysign(config.l1, z[bucket])) / denominator

    def extract_features(text: str) -> list[tuple[int, float]]:
        return list(
            zip(
                *(
                    array.tolist()
                    for array in quality._extract_features(text.encode(), config)
                )
            )
        )

    def predict_probability(text: str) -> float:
        return 1 / (
            1
            + math.exp(
                -sum(
                    compute_weight(bucket) * value
                    for bucket, value in extract_features(text)
                )
            )
        )

    examples = (
        training_data[0]
        .dropna()
        .orderBy(xxhash64("doc_id"))
        .select("doc_id", "text")
        .collect()
    )
    for doc_id, text in examples * config.epochs:
        error = predict_probability(text) - (doc_id % 4 > 0)
        for bucket, value in extract_features(text):
            gradient = error * value
            sigma = (
                math.sqrt(n[bucket] + gradient**2) - math.sqrt(n[bucket])
            ) / config.alpha
            z[bucket], n[bucket] = (
                z[bucket] + gradient - sigma * compute_weight(bucket),
                n[bucket] + gradient**2,
            )

    held_out = {doc_id: generate_document_text(doc_id) for doc_id in range(1000, 1024)}
    actual = dict(
        quality.score_quality(create_documents_df(spark, held_out.items()), model)
        .select("doc_id", "score")
        .collect()
    )
    assert actual == pytest.approx(
        {doc_id: predict_probability(text) for doc_id, text in held_out.items()},
        rel=1e-4,
    )


def test_held_out_labels_do_not_affect_scores(spark, training_data, tmp_path):
    docs, labels = training_data
    is_held_out = crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0
    flipped = labels.withColumn(
        "quality", when(is_held_out, 1 - col("quality")).otherwise(col("quality"))
    )
    for name, variant_labels in {"true": labels, "flipped": flipped}.items():
        write_table(docs, tmp_path / name / "documents.parquet")
        write_table(variant_labels, tmp_path / name / "labels.parquet")
    assert_same_rows(
        *(
            queries.quality_scores(spark, str(tmp_path / name))
            for name in ("true", "flipped")
        )
    )


def test_classifies_and_filters_unseen_documents(spark, model):
    docs = create_documents_df(
        spark,
        [(doc_id, generate_document_text(doc_id)) for doc_id in range(1000, 1200)],
    )
    high_quality_ids = [doc_id for doc_id in range(1000, 1200) if doc_id % 4]
    assert (
        sorted(
            row.doc_id
            for row in quality.score_quality(docs, model)
            .filter("predicted = 1")
            .collect()
        )
        == high_quality_ids
    )
    filtered_df = quality.filter_by_quality(docs, model)
    assert_other_columns_untouched(filtered_df, docs)
    assert sorted(row.doc_id for row in filtered_df.collect()) == high_quality_ids


def test_multi_learner_training_is_independent_of_partitioning(
    spark, training_data, monkeypatch, no_broadcasts
):
    monkeypatch.setattr(quality, "_EXAMPLES_PER_LEARNER", 100)
    docs, labels = training_data
    first_model, second_model = (
        quality.train_quality_model(docs.repartition(n), labels) for n in (1, 5)
    )
    assert np.array_equal(first_model.weights, second_model.weights)
    scored = quality.score_quality(
        docs.filter("doc_id IS NOT NULL"), first_model
    ).collect()
    assert np.mean([row.predicted == (row.doc_id % 4 > 0) for row in scored]) > 0.98


def test_l1_penalty_produces_sparse_weights(training_data, model):
    sparse_model = quality.train_quality_model(
        *training_data, quality.TrainingConfig(l1=0.2)
    )
    assert (
        0
        < np.count_nonzero(sparse_model.weights)
        < np.count_nonzero(model.weights) / 10
    )


def test_edge_case_scores_depend_only_on_text_and_match_after_model_reload(
    spark, model, tmp_path
):
    scored = quality.score_quality(
        create_documents_df(spark, EDGE_CASE_ROWS), model
    ).collect()
    scores = {row.doc_id: row.score for row in scored}
    assert len(scored) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert scores[-5] == scores[1] == scores[2] and scores[6] == scores[2**62]
    model.save(spark, tmp_path / "model.json")
    loaded_model = quality.load_quality_model(spark, tmp_path / "model.json")
    assert_same_rows(
        quality.score_quality(
            create_documents_df(spark, EDGE_CASE_ROWS, partitions=1), loaded_model
        ),
        scored,
    )


def test_untrained_model_scores_every_text_one_half(spark):
    untrained_model = quality.train_quality_model(
        create_documents_df(spark, []), create_local_dataframe(spark, [], LABEL_SCHEMA)
    )
    assert {
        row.score
        for row in quality.score_quality(
            create_documents_df(spark, EDGE_CASE_ROWS), untrained_model
        ).collect()
    } == {0.5}
    assert quality.score_quality(
        create_documents_df(spark, []), untrained_model
    ).isEmpty()


def test_query_is_accurate_on_held_out_sample_data(spark, large_sample_dir):
    labels = read_corpus_table(spark, large_sample_dir, "labels")
    held_out = (
        queries.quality_scores(spark, large_sample_dir)
        .filter("held_out")
        .join(labels, "doc_id")
    )
    recall_by_class = dict(
        held_out.groupBy("quality")
        .agg(avg((col("predicted") == col("quality")).cast("int")))
        .collect()
    )
    assert recall_by_class[0] > 0.95 and recall_by_class[1] > 0.99
