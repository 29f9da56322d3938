"""Exploratory profiling of the raw files: shape, summary statistics and distributions."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from paysift.operators import distributions, profiling
from paysift.operators.cleaning import clean_transactions
from paysift.plans import inputs
from paysift.plans.definitions import RECORD_CTES, parse_amount_sql
from paysift.schema import CLEAN_COLUMNS, LINE_COLUMN, RAW_FIELDS, SOURCE_COLUMN
from paysift.sources.scratch import new_scratch_path
from paysift.sources.tables import write_table


def dataset_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row counts, column counts, data types and null counts before and after cleaning."""
    raw_df = inputs.read_raw_records(spark, data_dir).drop(SOURCE_COLUMN)
    before_df = profiling.table_shape(raw_df).select(lit("raw").alias("stage"), "*")
    after_df = profiling.table_shape(clean_transactions(raw_df)).select(
        lit("clean").alias("stage"), "*"
    )
    return before_df.unionByName(after_df)


def _shape_sql(stage: str, columns: tuple[str, ...], types: list[str]) -> str:
    return " UNION ALL ".join(
        f"""SELECT '{stage}' AS stage, '{name}' AS column_name, {position} AS column_no, '{data_type}' AS column_type,
                   {len(columns)} AS n_columns, count(*) AS n_rows, count(*) - count({name}) AS n_null FROM {stage}"""
        for position, (name, data_type) in enumerate(zip(columns, types), start=1)
    )


DATASET_SHAPE_SQL = f"""
WITH {RECORD_CTES} {_shape_sql("raw", RAW_FIELDS, ["string"] * 9)}
UNION ALL {_shape_sql("clean", CLEAN_COLUMNS, ["timestamp", "int", "int", "double", "int", "smallint", "int"])}
"""


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min and max of each raw field."""
    return profiling.describe_fields(inputs.read_raw_records(spark, data_dir))


DESCRIBE_COLUMNS_SQL = f"WITH {RECORD_CTES} " + " UNION ALL ".join(
    f"""SELECT '{name}' AS field_name, count(text) AS n_present, min(text) AS min_text, max(text) AS max_text,
               count(number) AS n_numeric, avg(number) AS mean_value, stddev_samp(number) AS stddev_value,
               min(number) AS min_value, max(number) AS max_value
        FROM (SELECT {name} AS text, {parse_amount_sql(name)} AS number FROM raw)"""
    for name in RAW_FIELDS
)


def summary_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles for each numeric raw field."""
    return profiling.field_quartiles(inputs.read_raw_records(spark, data_dir))


def column_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pairwise correlations that show the day index and fraud flag are redundant."""
    return profiling.field_correlations(inputs.read_raw_records(spark, data_dir))


COLUMN_CORRELATIONS_SQL = f"WITH {RECORD_CTES} " + " UNION ALL ".join(
    f"""SELECT '{a}' AS field_a, '{b}' AS field_b, count(*) AS n_pairs,
               CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END AS correlation
        FROM wide WHERE {a} IS NOT NULL AND {b} IS NOT NULL"""
    for a, b in combinations(profiling.CORRELATED_FIELDS, 2)
)


def first_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 records of each file, ordered by transaction ID."""
    return profiling.first_records(inputs.read_raw_lines(spark, data_dir))


FIRST_ROWS_SQL = f"""
WITH {RECORD_CTES}
SELECT source_file,
       CAST(row_number() OVER (PARTITION BY source_file ORDER BY tranaction_id NULLS LAST, raw_line) AS INT) AS row_no,
       tranaction_id AS transaction_id, raw_line
FROM wide QUALIFY row_no <= 20
"""


def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 1% random sample of the records, deterministic for a given stored table."""
    lines_df = inputs.read_raw_lines(spark, data_dir).select(
        "*", "_metadata.file_name", "_metadata.row_index"
    )
    return profiling.sample_records(lines_df, place=["file_name", "row_index"]).select(
        SOURCE_COLUMN, LINE_COLUMN
    )


def _binned_sql(field: str) -> str:
    value = f"CAST({field} AS DOUBLE)"
    low = f"{field}_low"
    high = f"{field}_high"
    return f"""min({value}) OVER () AS {low}, max({value}) OVER () AS {high},
      CASE WHEN {field} IS NULL THEN NULL WHEN {low} = {high} THEN 0
           ELSE CAST(least(floor(({value} - {low}) * 20 / ({high} - {low})), 19) AS INT) END AS {field}_bin"""


_BINNED = f"""
binned AS (
  SELECT tx_fraud_scenario, {", ".join(map(_binned_sql, distributions.CHARTED_FIELDS))}
  FROM wide WHERE tx_fraud_scenario IS NOT NULL)
"""


def histogram_by_scenario(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of amount, elapsed seconds and day index per fraud scenario."""
    return distributions.histograms(inputs.read_raw_records(spark, data_dir))


HISTOGRAM_BY_SCENARIO_SQL = f"WITH {RECORD_CTES}, {_BINNED} " + " UNION ALL ".join(
    f"""SELECT '{name}' AS field_name, tx_fraud_scenario, {name}_bin AS bin_no, count(*) AS n_records,
               {name}_low AS range_low, {name}_high AS range_high
        FROM binned WHERE {name}_bin IS NOT NULL GROUP BY ALL"""
    for name in distributions.CHARTED_FIELDS
)


def pair_density_by_scenario(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise 2D histograms of amount, elapsed seconds and day index per fraud scenario."""
    return distributions.pair_densities(inputs.read_raw_records(spark, data_dir))


PAIR_DENSITY_BY_SCENARIO_SQL = f"WITH {RECORD_CTES}, {_BINNED} " + " UNION ALL ".join(
    f"""SELECT '{x}' AS x_field, '{y}' AS y_field, tx_fraud_scenario, {x}_bin AS x_bin, {y}_bin AS y_bin,
               count(*) AS n_records
        FROM binned WHERE {x}_bin IS NOT NULL AND {y}_bin IS NOT NULL GROUP BY ALL"""
    for x, y in combinations(distributions.CHARTED_FIELDS, 2)
)


def terminal_fraud_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate record counts, shares and amount statistics by terminal and fraud scenario."""
    return distributions.scenario_profile(
        inputs.read_raw_records(spark, data_dir), "terminal"
    )


TERMINAL_FRAUD_PROFILE_SQL = f"""
WITH {RECORD_CTES}
SELECT terminal_id, tx_fraud_scenario, count(*) AS n_records, min(tx_amount) AS min_amount,
       avg(tx_amount) AS mean_amount, max(tx_amount) AS max_amount,
       count(*) / sum(count(*)) OVER (PARTITION BY terminal_id) AS terminal_share
FROM analysis WHERE terminal_id IS NOT NULL AND tx_amount IS NOT NULL AND tx_fraud_scenario IS NOT NULL
GROUP BY terminal_id, tx_fraud_scenario
"""


def customer_scenario_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate raw record counts, shares and amount statistics by customer and fraud scenario."""
    return distributions.scenario_profile(
        inputs.read_raw_records(spark, data_dir), "customer"
    )


CUSTOMER_SCENARIO_PROFILE_SQL = f"""
WITH {RECORD_CTES}
SELECT customer_id, tx_fraud_scenario, count(*) AS n_records, min(tx_amount) AS min_amount,
       avg(tx_amount) AS mean_amount, max(tx_amount) AS max_amount,
       count(*) / sum(count(*)) OVER (PARTITION BY customer_id) AS customer_share
FROM analysis WHERE customer_id IS NOT NULL AND tx_amount IS NOT NULL AND tx_fraud_scenario IS NOT NULL
GROUP BY customer_id, tx_fraud_scenario
"""


def fraud_clustering_by_scenario(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how each fraud scenario clusters by customer and terminal, materializing the customer profile first."""
    customers_df = write_table(
        customer_scenario_profile(spark, data_dir),
        new_scratch_path(spark, "customer-profile"),
    )
    terminals_df = terminal_fraud_profile(spark, data_dir)
    return distributions.scenario_clustering(
        {"customer": customers_df, "terminal": terminals_df}
    )


FRAUD_CLUSTERING_BY_SCENARIO_SQL = f"""
WITH {RECORD_CTES},
keyed AS (
  SELECT key_kind, tx_fraud_scenario, count(*) AS m, sum(count(*)) OVER (PARTITION BY key_kind, key) AS t
  FROM (SELECT 'customer' AS key_kind, customer_id AS key, * FROM wide
        UNION ALL SELECT 'terminal', terminal_id, * FROM wide)
  WHERE key >= 0 AND tx_amount IS NOT NULL AND tx_fraud_scenario IS NOT NULL GROUP BY key_kind, key, tx_fraud_scenario)
SELECT *, repeat_rate / nullif(chance_rate, 0) AS clustering
FROM (SELECT key_kind, tx_fraud_scenario, CAST(sum(m) AS BIGINT) AS n_records, count(*) AS n_keys,
             sum(m * (m - 1)) / nullif(sum(m * (t - 1)), 0) AS repeat_rate,
             (sum(m) - 1) / nullif(sum(sum(m)) OVER (PARTITION BY key_kind) - 1, 0) AS chance_rate
      FROM keyed GROUP BY key_kind, tx_fraud_scenario)
"""


def amount_drift_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the population stability index (PSI) of each file's amounts against the previous file."""
    return distributions.amount_drift_by_file(inputs.read_raw_records(spark, data_dir))


AMOUNT_DRIFT_BY_FILE_SQL = f"""
WITH {RECORD_CTES},
shares AS (
  SELECT source_file, band, count(*) AS n_amounts,
         (count(*) FILTER ((band = 0 OR tx_amount >= band * 10) AND (band = 10 OR tx_amount < band * 10 + 10)) + 1)
           / (count(*) + 11) AS share
  FROM wide, range(11) AS bands(band) WHERE tx_amount IS NOT NULL GROUP BY source_file, band)
SELECT source_file, n_amounts, previous_file, sum((share - before) * ln(share / before)) AS stability_index
FROM (SELECT *, lag(source_file) OVER by_name AS previous_file, lag(share) OVER by_name AS before
      FROM shares WINDOW by_name AS (PARTITION BY band ORDER BY source_file))
GROUP BY ALL
"""
