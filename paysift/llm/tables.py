"""Reader for the corpus tables, each stored as ``<name>.parquet`` in a single directory."""

from pyspark.sql import DataFrame, SparkSession

from paysift.sources.storage import join_path, literal_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the corpus tables used by this package's queries.

    - ``documents``: ``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``
    - ``labels``: ``doc_id``, ``quality`` (0 or 1), for a subset of documents
    - ``embeddings``: ``vec_id``, ``embedding``
    - ``pages``: ``page_id``, ``url``, ``html``
    - ``conversations``: ``conv_id``, ``turn``, ``role``, ``text``
    """
    return spark.read.parquet(literal_path(join_path(data_dir, f"{name}.parquet")))
