"""Exact checks that transaction ids are unique and consecutive."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bit_count,
    bit_or,
    bitwise_not,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    getbit,
    inline,
    lag,
    lit,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    transform,
    when,
)

from paysift.functions.readings import parse_integer
from paysift.operators.lookups import checkpoint, prepare_lookup
from paysift.operators.parsing import id_text, is_record, with_columns_once
from paysift.schema import LINE_COLUMN, SOURCE_COLUMN
from paysift.sources.tables import create_local_dataframe

ALL_FILES = "all"

# Each bitmap word holds 2**6 ids, and each block holds 2**10 words.
_WORD_SHIFT = 6
_BLOCK_SHIFT = 16


def distinct_ids_per_file(lines: DataFrame) -> DataFrame:
    """Count the records and distinct id strings in each file."""
    counts = count("*").alias("n_records"), count_distinct(id_text()).alias(
        "n_distinct_ids"
    )
    return lines.filter(is_record()).groupBy(SOURCE_COLUMN).agg(*counts)


def id_uniqueness(lines: DataFrame) -> DataFrame:
    """Check whether id strings are unique within each file and, in the ``all`` row, across files.

    Both levels share one scan and one shuffle of ids. Ids in canonical integer form are packed into
    bitmaps, one bit per id; only other ids, such as ``007``, are shuffled as full strings.
    """
    raw_id = col("id_text")
    numeric_id = col("id_text").try_cast("bigint")
    ids = lines.filter(is_record()).select(SOURCE_COLUMN, id_text().alias("id_text"))
    ids = ids.withColumn("id", when(numeric_id.cast("string") == raw_id, numeric_id))
    bitmap_counts = (
        ids.withColumn(SOURCE_COLUMN, explode(array(SOURCE_COLUMN, lit(ALL_FILES))))
        .groupBy(
            SOURCE_COLUMN,
            shiftright("id", _WORD_SHIFT),
            when(col("id").isNull(), raw_id),
        )
        .agg(
            count("*").alias("n_records"),
            bit_or(coalesce(_bit_in_word(), lit(1))).alias("bits"),
        )
        .select(SOURCE_COLUMN, "n_records", bit_count("bits").alias("n_distinct_ids"))
    )
    # Add a zero-count row so that the total is present even for empty input.
    return (
        bitmap_counts.union(
            create_local_dataframe(
                lines.sparkSession, [(ALL_FILES, 0, 0)], bitmap_counts.schema
            )
        )
        .groupBy(SOURCE_COLUMN)
        .agg(*(F.sum(name).alias(name) for name in ("n_records", "n_distinct_ids")))
        .withColumn("all_unique", col("n_records") == col("n_distinct_ids"))
    )


def _bit_in_word() -> Column:
    return expr("shiftleft(1L, int(id & 63))")


def _parse_records_with_id(lines: DataFrame, data_type: str) -> DataFrame:
    records = lines.filter(is_record()).withColumn("id_text", id_text())
    typed = with_columns_once(
        records, {"transaction_id": parse_integer(col("id_text"), data_type)}
    )
    return typed.filter(col("transaction_id").isNotNull()).drop("id_text")


def find_duplicate_ids(lines: DataFrame) -> DataFrame:
    """Return the ids that occur in multiple records, with their distinct line and file counts.

    Duplicates are found from the id column alone, so full lines are compared only for those few ids.
    """
    records = _parse_records_with_id(lines, "bigint")
    duplicate_ids = (
        records.groupBy("transaction_id")
        .count()
        .filter(col("count") > 1)
        .select("transaction_id")
    )
    return (
        records.join(prepare_lookup(duplicate_ids), "transaction_id", "left_semi")
        .groupBy("transaction_id")
        .agg(
            count("*").alias("n_records"),
            count_distinct(LINE_COLUMN).alias("n_versions"),
            count_distinct(SOURCE_COLUMN).alias("n_files"),
            F.min(SOURCE_COLUMN).alias("first_file"),
            F.max(SOURCE_COLUMN).alias("last_file"),
        )
    )


def find_missing_id_ranges(lines: DataFrame) -> DataFrame:
    """Find gaps in the 32-bit id sequence across all files, which indicate missing records.

    Ids are packed into bitmaps before the shuffle and unpacked as runs of consecutive ids. Gaps are
    then found within blocks of 65,536 ids, and between blocks, of which there are at most 65,536.
    """
    ids = _parse_records_with_id(lines, "int").select(
        col("transaction_id").cast("bigint").alias("id")
    )
    bitmaps = ids.groupBy(shiftright("id", _WORD_SHIFT).alias("word_no")).agg(
        bit_or(_bit_in_word()).alias("bits")
    )
    bits = col("bits")
    run_starts = _unpack_bitmap_ids(bits.bitwiseAND(bitwise_not(shiftleft(bits, 1))))
    run_ends = _unpack_bitmap_ids(
        bits.bitwiseAND(bitwise_not(shiftrightunsigned(bits, 1)))
    )
    runs = checkpoint(
        bitmaps.select(
            inline(arrays_zip(run_starts.alias("first"), run_ends.alias("last")))
        ).withColumn("block", shiftright("first", _BLOCK_SHIFT))
    )
    blocks = runs.groupBy("block").agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )
    return _find_gaps(runs, Window.partitionBy("block")).unionByName(
        _find_gaps(blocks, Window.partitionBy())
    )


def _unpack_bitmap_ids(bits: Column) -> Column:
    positions = F.filter(
        sequence(lit(0), lit(63)), lambda position: getbit(bits, position) == 1
    )
    return transform(
        positions, lambda position: shiftleft("word_no", _WORD_SHIFT) + position
    )


def _find_gaps(runs: DataFrame, window) -> DataFrame:
    return (
        runs.select(
            (lag("last").over(window.orderBy("first")) + 1).alias("first_missing"),
            (col("first") - 1).alias("last_missing"),
        )
        .withColumn("n_missing", col("last_missing") - col("first_missing") + 1)
        .filter(col("n_missing") > 0)
    )
