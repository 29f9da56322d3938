"""Small test corpora. All words, addresses and numbers are synthetic."""

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, xxhash64

from paysift.sources.tables import create_local_dataframe

Row = tuple[int | None, str | None]

# Column names that the operators use internally.
CLASHING_COLUMNS = "row key doc lines deleted stays fingerprint score spans ids label component_id length salt start".split()

_SYLLABLES = "ka lo mi ne su ta ri vo pe da zu fi é ß ón".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate ``n_words`` random words of one to four syllables each."""
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


EDGE_CASE_ROWS: list[Row] = [
    (-5, None),
    (1, ""),
    (2, " \t\n "),
    (3, "One"),
    (4, "Two  WORDS"),
    (5, "Ünïcödé 漢字 🙂 é \x00  no-break em <|endoftext|> it's 12345 \r\n  end  "),
    (6, generate_text(6, 60)),
    (6, generate_text(6, 60)),
    (7, generate_text(7, 60)),
    (7, generate_text(70, 60)),
    (None, generate_text(8, 60)),
    (9, generate_text(9, 40_000)),
    (10, "x" * 20_000),
    (2**62, generate_text(6, 60)),
]


def create_documents_df(
    spark: SparkSession, rows: Iterable[Row], partitions: int = 3
) -> DataFrame:
    """Create a repartitioned DataFrame with extra columns that collide with the operators' internal columns."""
    docs = create_local_dataframe(spark, rows, "doc_id long, text string").repartition(
        partitions
    )
    return docs.withColumns({name: lit(f"my {name}") for name in CLASHING_COLUMNS})


def collect_sorted_rows(docs: DataFrame) -> list[Row]:
    """Collect rows sorted by document ID, nulls first, breaking ties by text hash."""
    return [
        tuple(row)
        for row in docs.orderBy("doc_id", xxhash64("text"))
        .select("doc_id", "text")
        .collect()
    ]


def assert_other_columns_untouched(result: DataFrame, docs: DataFrame) -> None:
    assert result.columns == docs.columns
    assert {tuple(row) for row in result.select(*CLASHING_COLUMNS).collect()} <= {
        tuple(f"my {name}" for name in CLASHING_COLUMNS)
    }
