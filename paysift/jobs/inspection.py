"""Exploratory data profiling for a folder of raw files."""

from pyspark.sql import DataFrame, SparkSession

from paysift.operators.quality import profile_files
from paysift.schema import SOURCE_COLUMN
from paysift.sources.text import list_files, read_folder


def profile_folder(spark: SparkSession, input_folder: str) -> DataFrame:
    """Profile the size, id uniqueness, defects, amounts and fraud count of every file, including empty files."""
    profiles_df = profile_files(read_folder(spark, input_folder))
    count_columns = [name for name in profiles_df.columns if name.startswith("n_")]
    return (
        list_files(spark, input_folder)
        .select(SOURCE_COLUMN)
        .join(profiles_df, SOURCE_COLUMN, "left")
        .fillna(0, count_columns)
    )
