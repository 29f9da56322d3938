"""Parse raw lines into nine string fields and cast them to the types used in analysis.

Each step passes unrelated columns, such as the file name, through unchanged.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    get,
    inline,
    split,
    struct,
    substring_index,
    when,
)

from paysift.functions.readings import parse_as_widest_type
from paysift.schema import LINE_COLUMN, RAW_FIELDS, UNKNOWN_TERMINAL


def with_columns_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Like ``withColumns``, but evaluate expensive expressions only once, even if later filters use them.

    Predicate pushdown inlines a projection's expression into every filter pushed below it, which would
    parse each line several times. Filters on a generator's output are not pushed down.
    """
    temp_names = {name: f"_once_{name}" for name in columns}
    struct_array = array(
        struct(*(expr.alias(temp_names[name]) for name, expr in columns.items()))
    )
    exploded = df.select("*", inline(struct_array))
    return exploded.withColumns(
        {name: col(temp) for name, temp in temp_names.items()}
    ).drop(*temp_names.values())


def is_record() -> Column:
    """Check whether a raw line contains a comma, which excludes banners, log messages and empty lines."""
    return col(LINE_COLUMN).contains(",")


def id_text() -> Column:
    """Extract the first field of a raw line without the cost of splitting the rest."""
    return substring_index(LINE_COLUMN, ",", 1)


def split_fields(lines: DataFrame) -> DataFrame:
    """Split each line into nine string fields and add them as columns.

    Lines are split on every comma, with no quote handling or trimming. Missing fields are null, empty fields
    are empty strings, and extra fields are ignored. The CSV reader would not distinguish these cases.
    """
    split_df = with_columns_once(
        lines, {"pieces": split(LINE_COLUMN, ",", len(RAW_FIELDS) + 1)}
    )
    return split_df.select(
        *lines.columns,
        *(get("pieces", i).alias(field) for i, field in enumerate(RAW_FIELDS)),
    )


def drop_non_records(df: DataFrame) -> DataFrame:
    """Drop split lines that had no comma and therefore have a null second field."""
    return df.filter(col("tx_datetime").isNotNull())


def parse_records(lines: DataFrame) -> DataFrame:
    """Parse lines into the raw table, with one row of nine string fields per record."""
    return drop_non_records(split_fields(lines)).drop(LINE_COLUMN)


def fill_blank_terminal(raw: DataFrame) -> DataFrame:
    """Replace empty-string terminal ids with -1, so that those records are kept for analysis."""
    terminal = col("terminal_id")
    return raw.withColumn(
        "terminal_id", when(terminal == "", str(UNKNOWN_TERMINAL)).otherwise(terminal)
    )


def cast_for_analysis(raw: DataFrame) -> DataFrame:
    """Cast the eight numeric fields without dropping any records. ``tx_datetime`` remains a raw string."""
    numeric_fields = [field for field in RAW_FIELDS if field != "tx_datetime"]
    return fill_blank_terminal(raw).withColumns(
        {field: parse_as_widest_type(field) for field in numeric_fields}
    )
