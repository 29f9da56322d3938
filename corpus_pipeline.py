"""Convert raw documents into packed training sequences in five stages, persisting each stage's output.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables. All but the
last preserve the columns of ``docs``. Every stage accepts nulls in any column, empty and very long texts,
duplicate rows, extra columns and empty input; see the underlying operators for how each case is handled.

Stages that run Python code lower the session's Arrow batch size, and :func:`run` restores it. Executors and
their Python workers are reused across stages and retain the buffers of the largest batch they have processed.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from paysift.llm import line_dedup, personal_data, quality, queries, remnants, simhash
from paysift.llm.batches import SLICE_BYTES
from paysift.llm.tables import read_corpus_table
from paysift.sources.scratch import new_scratch_path
from paysift.sources.storage import join_path
from paysift.sources.tables import write_table

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labels. Keep all of them if there are no labels."""
    _configure_arrow_batch_size(spark)
    return quality.filter_by_quality(
        docs, queries.build_quality_model(spark, docs, sf_dir)
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate line sequences, keeping the first occurrence, and update ``n_chars`` if present.

    A fully duplicated text becomes empty, and a null text stays null.
    """
    return _refresh_char_count(line_dedup.remove_repeated_lines(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each SimHash group and drop null or blank texts.

    Line deduplication has already removed the content that near-duplicates share, so grouping runs twice: on the
    original text in ``documents``, for rows that come from that table, and then on the current text.
    """
    _configure_arrow_batch_size(spark)
    return simhash.drop_near_duplicates(
        remnants.drop_remnants(docs, read_corpus_table(spark, sf_dir, "documents"))
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with type placeholders and update ``n_chars`` if present. Texts without PII are unchanged."""
    _configure_arrow_batch_size(spark)
    return _refresh_char_count(personal_data.mask_personal_data(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a 1024-token sequence. Null text is treated as empty."""
    _configure_arrow_batch_size(spark)
    return queries.build_packing_plan(docs)


PIPELINE_STAGES = [
    ("quality", keep_quality),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each output to the shared scratch directory and reading it back."""
    scratch_dir = new_scratch_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    original_batch_bytes = spark.conf.get(ARROW_BATCH_SETTING, None)
    try:
        for name, stage in PIPELINE_STAGES:
            docs = write_table(stage(spark, docs, sf_dir), join_path(scratch_dir, name))
    finally:
        if original_batch_bytes is None:
            spark.conf.unset(ARROW_BATCH_SETTING)
        else:
            spark.conf.set(ARROW_BATCH_SETTING, original_batch_bytes)
    return docs


def _configure_arrow_batch_size(spark: SparkSession) -> None:
    spark.conf.set(ARROW_BATCH_SETTING, SLICE_BYTES)


def _refresh_char_count(docs: DataFrame) -> DataFrame:
    return (
        docs.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "--tables", required=True, help="folder with the tables documents and labels"
    )
    parser.add_argument(
        "--output",
        required=True,
        help="the Parquet table to create for the packed pieces",
    )
    args = parser.parse_args()
    write_table(
        run(SparkSession.builder.appName("corpus pipeline").getOrCreate(), args.tables),
        args.output,
    )


if __name__ == "__main__":
    main()
