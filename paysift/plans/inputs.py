"""Readers for the input tables used by most reports."""

from pyspark.sql import DataFrame, SparkSession

from paysift.operators.parsing import parse_records
from paysift.sources.tables import read_table


def read_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every raw line with its source file name."""
    return read_table(spark, data_dir, "tx_lines")


def read_raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw records as nine string fields, skipping non-record lines."""
    return parse_records(read_raw_lines(spark, data_dir))


def read_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed payment feed, which holds the more recent transactions."""
    return read_table(spark, data_dir, "payments")


def read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the scores produced by the fraud detectors."""
    return read_table(spark, data_dir, "tx_scores")
