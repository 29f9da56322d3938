"""Queries that run each operator on its full input table in ``data_dir`` with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
    when,
)

from paysift.llm import (
    line_dedup,
    main_text,
    neighbours,
    packing,
    personal_data,
    quality,
    sentence_pieces,
    simhash,
    token_alignment,
    token_store,
    url_filters,
)
from paysift.llm.tables import read_corpus_table
from paysift.llm.tokens import vocabulary_path
from paysift.sources.scratch import new_scratch_path
from paysift.sources.tables import create_local_dataframe

BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
PACKING_END_ID = 2
STORE_END_ID = 0
N_NEIGHBOURS = 20
QUERY_ID_MODULUS = 20
N_FOLDS = 5
# URL allow/block rules for pages, as (verdict, host, path).
URL_RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    groups = simhash.assign_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents")
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts of each always-reported PII kind, a digest of those spans, and all spans."""
    kinds = [recogniser.kind for recogniser in personal_data.ALWAYS_REPORTED]

    def filter_spans(*selected_kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*selected_kinds))

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return personal_data.find_personal_data(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        *(size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed 1024-token sequences and a checksum of its token ids."""
    return build_packing_plan(read_corpus_table(spark, data_dir, "documents"))


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Build the sequence packing plan described in :func:`packed_pieces` for the given documents."""
    pieces = packing.tokenise_into_pieces(
        docs, vocabulary_path(BYTE_LEVEL_TOKENIZER), PACKING_END_ID
    )
    return packing.pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as compressed token ids, then read them back and return a summary of each."""
    path = new_scratch_path(spark, "token-store")
    docs = read_corpus_table(spark, data_dir, "documents")
    token_store.write_token_store(
        docs, path, vocabulary_path(BYTE_LEVEL_TOKENIZER), STORE_END_ID
    )
    return (
        token_store.read_documents(spark, path)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours by inner product for every vector whose id is divisible by 20."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return neighbours.find_nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % QUERY_ID_MODULUS == 0), N_NEIGHBOURS
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, its prediction, and whether it is in the holdout set."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored = quality.score_quality(docs, build_quality_model(spark, docs, data_dir))
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def build_quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> quality.QualityModel:
    """Train the quality classifier on ``docs``, excluding the labels in the 20% holdout set."""
    return quality.train_quality_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~_is_held_out())
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extracted main text of each page and its length."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url", "html")
    texts = main_text.extract_main_text(pages, main_text.train_default_extractor(spark))
    return texts.withColumn("n_chars", length("text").cast("long"))


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text after deduplicating runs of lines, and the number of characters removed."""
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", length("text").alias("before")
    )
    n_chars_removed = coalesce(col("before") - length("text"), lit(0)).cast("long")
    return line_dedup.remove_repeated_lines(docs).select(
        "doc_id", "text", n_chars_removed.alias("n_chars_removed")
    )


def sentence_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and a digest of the decoded text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return sentence_pieces.round_trip(docs, vocabulary_path(PIECE_MODEL)).select(
        "doc_id",
        "ids",
        size("ids").cast("long").alias("n_tokens"),
        sha2("text", 256).alias("decoded_sha256"),
    )


def token_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and score the links by corpus frequency."""
    docs = read_corpus_table(spark, data_dir, "documents")
    aligned = token_alignment.align_tokens(
        docs, vocabulary_path(BYTE_LEVEL_TOKENIZER), vocabulary_path(PIECE_MODEL)
    )
    digest = when(col("n_groups") > 0, sha2("groups", 256)).otherwise("")
    scored = token_alignment.score_links(
        aligned.withColumn("groups_sha256", digest).drop("groups")
    )
    return scored.select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, applied rule and verdict. Pages that match no rule are allowed."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return url_filters.classify_urls(
        pages, create_local_dataframe(spark, URL_RULES, url_filters.RULE_SCHEMA)
    ).drop("url")


URL_VERDICTS_SQL = f"""
WITH rules (verdict, rule_host, rule_path) AS (VALUES {", ".join(map(repr, URL_RULES))}),
addresses AS (
  SELECT page_id, regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
         translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                   'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
  FROM pages)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM addresses LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % N_FOLDS == 0
