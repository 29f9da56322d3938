"""Integration tests for the corpus pipeline stages. The low-quality text and email address are synthetic."""

import pytest
from pyspark.sql.functions import col, length

import corpus_pipeline
from paysift.sources.tables import create_local_dataframe, write_table
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_other_columns_untouched,
    create_documents_df,
    generate_text,
)

PASSAGE = generate_text(1, 60)
LINES = [generate_text(1000 + i, 60) for i in range(100)]
PLANTED_DOCS = {
    100: f"{generate_text(100, 80)}\n{PASSAGE}",
    101: f"{PASSAGE}\n{generate_text(101, 80)}",
    102: generate_text(102, 4000),
    103: generate_text(102, 4000) + " more",
    104: generate_text(104, 80) + " me@example.org",
    105: generate_text(105, 80).replace(" ", " $$$ "),
    106: "\n".join(LINES),
    107: "\n".join([*LINES[:50], f"changed {LINES[50]}", *LINES[51:]]),
    108: PASSAGE,
}
LABELLED_DOCS = {
    doc_id: generate_text(doc_id, 80).replace(" ", " " if doc_id % 4 else " $$$ ")
    for doc_id in range(200, 400)
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    docs = create_documents_df(
        spark, [*EDGE_CASE_ROWS, *PLANTED_DOCS.items(), *LABELLED_DOCS.items()]
    )
    write_table(
        docs.withColumn("n_chars", length("text").cast("long")),
        corpus_dir / "documents.parquet",
    )
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in LABELLED_DOCS]
    write_table(
        create_local_dataframe(spark, labels, "doc_id long, quality int"),
        corpus_dir / "labels.parquet",
    )
    return str(corpus_dir)


def test_every_stage_takes_effect_and_preserves_clean_documents(
    spark, data_dir, tmp_path, tokenizer_path, ids_of
):
    docs, texts_by_stage = spark.read.parquet(f"{data_dir}/documents.parquet"), {}
    for name, stage in corpus_pipeline.PIPELINE_STAGES[:-1]:
        result = write_table(stage(spark, docs, data_dir), tmp_path / name)
        assert_other_columns_untouched(result, docs)
        assert result.filter(~col("n_chars").eqNullSafe(length("text"))).isEmpty()
        docs, texts_by_stage[name] = result, dict(
            result.select("doc_id", "text").collect()
        )

    assert 105 not in texts_by_stage["quality"]
    assert texts_by_stage["line_dedup"][101] == generate_text(101, 80)
    assert (
        103 in texts_by_stage["line_dedup"] and 103 not in texts_by_stage["near_dedup"]
    )
    assert (
        texts_by_stage["line_dedup"][107] == f"changed {LINES[50]}"
        and 107 not in texts_by_stage["near_dedup"]
    )
    assert texts_by_stage["line_dedup"][108] == "" and all(
        (text or "").strip() for text in texts_by_stage["near_dedup"].values()
    )
    assert texts_by_stage["personal_data"][104] == generate_text(104, 80) + " <EMAIL>"
    clean_docs = {doc_id: PLANTED_DOCS[doc_id] for doc_id in (100, 102, 106)}
    clean_docs |= {doc_id: text for doc_id, text in LABELLED_DOCS.items() if doc_id % 4}
    assert texts_by_stage["personal_data"].items() >= clean_docs.items()

    spark.conf.unset(corpus_pipeline.ARROW_BATCH_SETTING)
    original_conf = spark.conf.getAll
    pieces = corpus_pipeline.run(spark, data_dir).collect()
    assert spark.conf.getAll == original_conf
    assert {piece.doc_id for piece in pieces} == texts_by_stage["personal_data"].keys()
    assert sum(piece.length for piece in pieces) == sum(
        len(ids_of(row.text)) + 1 for row in docs.collect()
    )


def test_cli_writes_packed_pieces(
    spark, data_dir, tmp_path, tokenizer_path, monkeypatch
):
    monkeypatch.setattr(
        "sys.argv",
        [
            "corpus_pipeline.py",
            "--tables",
            data_dir,
            "--output",
            str(tmp_path / "plan"),
        ],
    )
    corpus_pipeline.main()
    assert (
        spark.read.parquet(str(tmp_path / "plan")).filter("doc_id = 100").count() == 1
    )


def test_each_stage_handles_edge_case_rows_in_isolation(
    spark, data_dir, tokenizer_path, ids_of
):
    docs = create_documents_df(spark, EDGE_CASE_ROWS)
    non_blank_rows = [row for row in EDGE_CASE_ROWS[:-1] if (row[1] or "").strip()]
    expected = {
        "quality": EDGE_CASE_ROWS,
        "line_dedup": [*EDGE_CASE_ROWS[:-1], (2**62, "")],
        "near_dedup": list(dict.fromkeys(non_blank_rows)),
        "personal_data": EDGE_CASE_ROWS,
    }
    for name, stage in corpus_pipeline.PIPELINE_STAGES[:-1]:
        result = stage(spark, docs, data_dir)
        assert_other_columns_untouched(result, docs)
        assert_same_rows(result.select("doc_id", "text"), expected[name])
    pieces = corpus_pipeline.pack_sequences(spark, docs, data_dir).collect()
    assert sum(piece.length for piece in pieces) == sum(
        len(ids_of(text)) + 1 for _, text in EDGE_CASE_ROWS
    )


def test_near_dedup_ignores_unrelated_source_documents_with_same_id(spark, data_dir):
    rows = [(106, generate_text(2, 50)), (107, generate_text(3, 50))]
    deduplicated_df = corpus_pipeline.drop_near_duplicates(
        spark, create_documents_df(spark, rows), data_dir
    )
    assert_same_rows(deduplicated_df.select("doc_id", "text"), rows)


@pytest.mark.parametrize("name, stage", corpus_pipeline.PIPELINE_STAGES)
def test_stage_accepts_empty_input(spark, data_dir, tokenizer_path, name, stage):
    assert stage(spark, create_documents_df(spark, []), data_dir).isEmpty()
