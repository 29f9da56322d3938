"""Remove the near-duplicate fragments left behind by line deduplication.

Line deduplication strips every line that a near duplicate shares with its source, so the remaining text no
longer matches it. Its SimHash group must therefore be computed from the text before line deduplication.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_except, col, size, split, struct, transform

from paysift.llm.batches import document_key
from paysift.llm.simhash import group_fingerprints, simhash
from paysift.operators.lookups import prepare_lookup


def drop_remnants(docs: DataFrame, original_docs: DataFrame) -> DataFrame:
    """Drop null and blank texts, and keep only the first of any documents whose originals are near duplicates.

    A document's original is the row of ``original_docs`` with the same id that contains all of its lines.
    Documents with no original or a null id are kept. Duplicate rows are kept or dropped together. Texts are
    read without truncation, all columns are preserved, and either input may be empty.
    """
    non_blank_docs = docs.filter(col("text").rlike(r"[^\x20\x09-\x0D]"))
    current_hashes = non_blank_docs.select(
        "doc_id", document_key().alias("key"), _line_hashes().alias("lines")
    ).distinct()
    original_hashes = original_docs.select(
        "doc_id", simhash().alias("fingerprint"), _line_hashes().alias("all_lines")
    ).distinct()
    fingerprints = (
        current_hashes.join(original_hashes.hint("merge"), "doc_id")
        .filter(size(array_except("lines", "all_lines")) == 0)
        .groupBy(col("key").alias("doc_id"))
        .agg(F.min("fingerprint").alias("fingerprint"))
    )
    duplicate_keys = (
        group_fingerprints(fingerprints)
        .filter(col("doc_id") != col("component_id"))
        .select("doc_id")
        .toDF("key")
    )
    keyed_docs = non_blank_docs.select(
        struct("*").alias("row"), document_key().alias("key")
    )
    return keyed_docs.join(prepare_lookup(duplicate_keys), "key", "left_anti").select(
        "row.*"
    )


def _line_hashes() -> Column:
    return transform(split("text", "\n"), lambda line: F.hash(line))
