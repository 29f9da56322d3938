"""SQL expressions and common table expressions (CTEs) shared by the reports' reference queries."""

from paysift.schema import RAW_FIELDS

RAW_FIELDS_SQL = ", ".join(RAW_FIELDS)
CLEAN_COLUMNS_SQL = "tx_datetime, customer_id, terminal_id, tx_amount, tx_time_seconds, tx_fraud_scenario, transaction_id"


def parse_integer_sql(expr: str, data_type: str = "BIGINT") -> str:
    return rf"TRY_CAST(regexp_extract({expr}, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1) AS {data_type})"


def parse_amount_sql(expr: str) -> str:
    cast_expr = f"TRY_CAST(trim({expr}) AS DOUBLE)"
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') AND isfinite({cast_expr}) THEN {cast_expr} END"


def parse_timestamp_sql(expr: str) -> str:
    pattern = r" *\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d *"
    is_valid = f"regexp_full_match({expr}, '{pattern}') AND NOT starts_with(trim({expr}), '0000')"
    return f"CASE WHEN {is_valid} THEN TRY_CAST(trim({expr}) AS TIMESTAMP) END"


def floor_div_sql(dividend: str, divisor: int) -> str:
    return f"({dividend} // {divisor} - CAST({dividend} % {divisor} < 0 AS BIGINT))"


def build_record_ctes(lines_table: str = "tx_lines") -> str:
    """Build the following CTEs over a table of raw lines:

    * ``split``: every line with its nine string fields.
    * ``raw``: the lines that are records.
    * ``wide``: the records parsed to 64-bit types.
    * ``analysis``: ``wide`` with string timestamps and -1 for blank terminal IDs.
    * ``typed``: the records cast to the types used for cleaning.
    * ``clean``: the records that pass validation.
    * ``bounds``: each file's 5th and 95th percentile amounts.
    * ``kept``: the clean records within those bounds.
    """
    split_columns = ", ".join(
        f"string_split(raw_line, ',')[{i}] AS {name}"
        for i, name in enumerate(RAW_FIELDS, start=1)
    )
    numeric_columns = ", ".join(
        f"{parse_amount_sql(name) if name == 'tx_amount' else parse_integer_sql(name)} AS {name}"
        for name in RAW_FIELDS
        if name != "tx_datetime"
    )
    return f"""
split AS (SELECT *, {split_columns} FROM {lines_table}),
raw AS (SELECT * FROM split WHERE contains(raw_line, ',')),
wide AS (
  SELECT * REPLACE ({numeric_columns}, {parse_timestamp_sql("tx_datetime")} AS tx_datetime),
         tranaction_id AS id_text, tx_datetime AS time_text, terminal_id AS terminal_text
  FROM raw),
analysis AS (
  SELECT * REPLACE (time_text AS tx_datetime, CASE WHEN terminal_text = '' THEN -1 ELSE terminal_id END AS terminal_id)
  FROM wide),
typed AS (
  SELECT * REPLACE (
           TRY_CAST(customer_id AS INTEGER) AS customer_id, TRY_CAST(terminal_id AS INTEGER) AS terminal_id,
           TRY_CAST(tx_time_seconds AS INTEGER) AS tx_time_seconds,
           TRY_CAST(tx_fraud_scenario AS SMALLINT) AS tx_fraud_scenario),
         TRY_CAST(tranaction_id AS INTEGER) AS transaction_id
  FROM wide),
clean AS (SELECT * FROM typed WHERE terminal_text <> '' AND tx_amount IS NOT NULL AND customer_id <> -999999),
bounds AS (
  SELECT source_file, n AS n_amounts,
         max(tx_amount) FILTER (place = (n + 19) // 20) AS lower_amount,
         max(tx_amount) FILTER (place = (19 * n + 19) // 20) AS upper_amount
  FROM (SELECT source_file, tx_amount, count(*) OVER (PARTITION BY source_file) AS n,
               row_number() OVER (PARTITION BY source_file ORDER BY tx_amount) AS place
        FROM typed WHERE terminal_text <> '' AND tx_amount IS NOT NULL)
  GROUP BY source_file, n),
kept AS (SELECT * FROM clean JOIN bounds USING (source_file) WHERE tx_amount BETWEEN lower_amount AND upper_amount)
"""


RECORD_CTES = build_record_ctes()
DERIVED_DAY_SQL = floor_div_sql("tx_time_seconds", 86_400)

# Defines ``judged``: every line with its first rejection reason, or NULL if it is valid.
VALIDATION_CTE = f"""
judged AS (
  SELECT source_file, raw_line, {parse_amount_sql("tx_amount")} AS amount,
         CASE WHEN NOT contains(raw_line, ',') THEN 'not_a_record'
              WHEN coalesce(terminal_id, '') = '' THEN 'no_terminal'
              WHEN {parse_amount_sql("tx_amount")} IS NULL THEN 'bad_amount'
              WHEN {parse_integer_sql("customer_id", "INTEGER")} IS NULL THEN 'bad_customer'
              WHEN {parse_integer_sql("customer_id", "INTEGER")} = -999999 THEN 'unknown_customer' END AS reason
  FROM split)
"""

# Defines ``split_payments``: the payments with their deterministic hash bucket and train/test split.
SPLIT_PAYMENTS_CTE = """
split_payments AS (
  SELECT *, CAST(CAST('0x' || left(md5('0:' || transaction_id), 8) AS BIGINT) % 10000 AS INTEGER) AS bucket_no,
         CASE WHEN bucket_no < 2000 THEN 'test' WHEN bucket_no >= 2000 THEN 'train' ELSE 'unassigned' END AS split_name
  FROM payments)
"""
