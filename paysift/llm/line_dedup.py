"""Deduplicate runs of lines across a corpus using winnowing (Schleimer et al., 2003).

A window is the shortest run of lines, starting or ending at a given line, with at least ``min_chars``
characters. A long line forms its own window, while a short line is only matched together with its neighbours.

1. Select the line with the minimum hash in each window as its fingerprint. Any repeated run of
   ``min_chars`` characters contains a full window, so it shares a fingerprint with the original.
2. Join each selected position to the earliest one with the same fingerprint. Most are unique and are dropped.
3. Extend the match left and right while the line hashes are equal.
4. If the match covers the window, delete the window's lines. Overlapping windows together cover the full run.

A position with only a partial match may still duplicate a position other than the earliest, but only one whose
match ended at the same lines. Steps 2 to 4 are repeated within those groups, advancing at least one line per
iteration. Each position is compared with one candidate at a time, which avoids an all-pairs join however many
documents contain a line. Only built-in Spark functions are used, and only hashes are shuffled until the texts
are rewritten.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_except,
    array_join,
    array_position,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    crc32,
    explode,
    get,
    inline,
    lead,
    length,
    lit,
    reverse,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from paysift.llm.batches import document_key
from paysift.operators.lookups import (
    checkpoint,
    prepare_lookup,
    checkpoint_with_metrics,
)

MIN_CHARS = 50

_PADDING = " \t\r"


def remove_repeated_lines(docs_df: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Remove runs of lines that have at least ``min_chars`` characters and appear earlier in the corpus.

    Occurrences are ordered by ``doc_id`` (nulls first), then by line number. Lines are trimmed before
    comparison. Empty lines do not break a run and are kept or removed with the preceding line. The first
    occurrence of a line is always kept.

    All rows and other columns are preserved. Null text stays null, and text with every line removed becomes
    empty. Rows with the same id and text are treated as one document and get the same result; other ties on
    id are broken by a hash of the text. Texts may have any number of lines, and the input may be empty.
    """
    lines = when(col("deleted").isNotNull(), split("row.text", "\n"))
    retained_indices = array_except(sequence(lit(0), size("lines") - 1), "deleted")
    deduplicated_text = array_join(
        transform(retained_indices, lambda index: get("lines", index)), "\n"
    )
    text = when(col("deleted").isNull(), col("row.text")).otherwise(deduplicated_text)
    return (
        docs_df.select(struct("*").alias("row"), document_key().alias("doc"))
        .join(prepare_lookup(find_repeated_lines(docs_df, min_chars)), "doc", "left")
        .withColumn("lines", lines)
        .select(col("row").withField("text", text).alias("row"))
        .select("row.*")
    )


def find_repeated_lines(docs_df: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Return the ``doc`` key and zero-based line numbers to remove (``deleted``) for each document with duplicates."""
    if min_chars < 1:
        raise ValueError("min_chars must be at least 1")
    positions_df = checkpoint(winnow(docs_df, min_chars))
    position_hash = xxhash64("position")
    shared_fingerprints_df = (
        positions_df.groupBy("fingerprint")
        .agg((F.min(position_hash) < F.max(position_hash)).alias("is_shared"))
        .filter("is_shared")
    )
    pending_df = positions_df.join(
        prepare_lookup(shared_fingerprints_df.drop("is_shared")),
        "fingerprint",
        "left_semi",
    )
    match_dfs = []
    while True:
        extended_df, metrics = checkpoint_with_metrics(
            _extend_matches(pending_df), n_short=count_if(~col("is_covered"))
        )
        match_dfs.append(extended_df.filter("is_covered"))
        if metrics["n_short"] < 2:
            break
        pending_df = extended_df.filter(~col("is_covered")).drop("is_covered")
    return (
        reduce(DataFrame.union, match_dfs)
        .select("position.doc", explode(sequence("first", "last")).alias("line"))
        .groupBy("doc")
        .agg(collect_set("line").alias("deleted"))
    )


def winnow(docs_df: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Return one row per window with its ``first`` and ``last`` line and selected ``position`` and ``fingerprint``.

    ``left`` holds the hashes before the selected line, nearest first; ``right`` holds those from that line onwards.
    """
    doc_window = Window.partitionBy("doc")
    forward_summary = _summarise_window(
        doc_window.orderBy("begin").rangeBetween(Window.currentRow, min_chars - 1)
    )
    backward_summary = _summarise_window(
        doc_window.orderBy("end").rangeBetween(1 - min_chars, Window.currentRow)
    )
    min_hash_position = array_position("hashes", col("minimum.hash")).cast("int")
    return (
        _explode_lines(docs_df)
        .select("doc", array(forward_summary, backward_summary).alias("windows"))
        .select("doc", inline(array_distinct("windows")))
        .filter(col("size") >= min_chars)
        .select(
            struct("doc", "minimum.line").alias("position"),
            col("minimum.hash").alias("fingerprint"),
            "minimum.checksum",
            "first",
            "last",
            reverse(F.slice("hashes", 1, min_hash_position - 1)).alias("left"),
            F.slice("hashes", min_hash_position, size("hashes")).alias("right"),
        )
    )


def _extend_matches(positions_df: DataFrame) -> DataFrame:
    """Extend each match, set ``is_covered`` if it spans the full window, and drop first occurrences.

    The updated ``fingerprint`` also encodes the offsets and line hashes at which the match ended.
    """
    join_keys = ["fingerprint", "checksum"]
    earliest = F.min(struct("position", "left", "right")).alias("earliest")
    earliest_df = (
        positions_df.groupBy(*join_keys)
        .agg(earliest, count("*").alias("n"))
        .filter(col("n") > 1)
        .drop("n")
    )
    left_mismatch = get("left", "to_left")
    right_mismatch = get("right", "to_right")
    next_fingerprint = xxhash64(
        "fingerprint", "to_left", left_mismatch, "to_right", right_mismatch
    )
    return (
        positions_df.join(prepare_lookup(earliest_df), join_keys)
        .withColumns(
            {
                f"to_{side}": _common_prefix_length(side, f"earliest.{side}")
                for side in ("left", "right")
            }
        )
        .withColumns(
            {
                "is_covered": left_mismatch.isNull() & right_mismatch.isNull(),
                "fingerprint": next_fingerprint,
            }
        )
        .filter(~col("is_covered") | (col("position") != col("earliest.position")))
        .select(*positions_df.columns, "is_covered")
    )


def _common_prefix_length(column: str, other_column: str) -> Column:
    """Return the length of the common prefix of two hash arrays."""
    is_equal = zip_with(column, other_column, lambda x, y: x.eqNullSafe(y))
    return (array_position(array_append(is_equal, False), False) - 1).cast("int")


def _explode_lines(docs_df: DataFrame) -> DataFrame:
    """Return one row per non-empty line. ``last`` is its line number, extended over any empty lines that follow."""

    def build_line_metadata(line: Column, line_number: Column) -> Column:
        hashes = xxhash64(line).alias("hash"), crc32(line.cast("binary")).alias(
            "checksum"
        )
        return struct(line_number.alias("line"), length(line).alias("size"), *hashes)

    trimmed_lines = transform(
        split("text", "\n"), lambda line: btrim(line, lit(_PADDING))
    )
    line_window = Window.partitionBy("doc").orderBy("line")
    return (
        docs_df.select(
            document_key().alias("doc"),
            transform(trimmed_lines, build_line_metadata).alias("lines"),
        )
        .dropDuplicates(["doc"])
        .select("doc", size("lines").alias("n_lines"), inline("lines"))
        .filter(col("size") > 0)
        .withColumns(
            {
                "last": coalesce(lead("line").over(line_window), "n_lines") - 1,
                "end": F.sum("size").over(
                    line_window.rowsBetween(
                        Window.unboundedPreceding, Window.currentRow
                    )
                ),
            }
        )
        .withColumn("begin", col("end") - col("size"))
    )


def _summarise_window(window_spec: WindowSpec) -> Column:
    return struct(
        F.min(struct("hash", "line", "checksum")).over(window_spec).alias("minimum"),
        F.sum("size").over(window_spec).alias("size"),
        F.min("line").over(window_spec).alias("first"),
        F.max("last").over(window_spec).alias("last"),
        collect_list("hash").over(window_spec).alias("hashes"),
    )
