"""Column names, data types and sentinel values for the payment log."""

SOURCE_COLUMN = "source_file"
LINE_COLUMN = "raw_line"
RAW_SUFFIX = ".txt"

# The comma-separated fields of a raw line, in order. The first name is misspelled in the source export.
RAW_ID = "tranaction_id"
RAW_FIELDS = (
    RAW_ID,
    "tx_datetime",
    "customer_id",
    "terminal_id",
    "tx_amount",
    "tx_time_seconds",
    "tx_time_days",
    "tx_fraud",
    "tx_fraud_scenario",
)

# The day index can be derived from the elapsed seconds, and the fraud flag from the scenario.
REDUNDANT_FIELDS = ("tx_time_days", "tx_fraud")

# Target types for the fields retained by cleaning.
CLEAN_TYPES = {
    RAW_ID: "int",
    "tx_datetime": "timestamp_ntz",
    "customer_id": "int",
    "terminal_id": "int",
    "tx_amount": "double",
    "tx_time_seconds": "int",
    "tx_fraud_scenario": "smallint",
}

# Analysis keeps every field and casts integers to bigint so that out-of-range values can be inspected.
WIDE_TYPES = {field: "bigint" for field in RAW_FIELDS} | {
    "tx_datetime": "timestamp_ntz",
    "tx_amount": "double",
}

# The columns of cleaned data, in order.
CLEAN_COLUMNS = (
    "tx_datetime",
    "customer_id",
    "terminal_id",
    "tx_amount",
    "tx_time_seconds",
    "tx_fraud_scenario",
    "transaction_id",
)
CLEAN_SCHEMA = ", ".join(
    f"{name} {CLEAN_TYPES.get(name, CLEAN_TYPES[RAW_ID])}" for name in CLEAN_COLUMNS
)

# Sentinel values: the source export's unknown customer ID, and the fill value for blank terminal IDs in analysis.
UNKNOWN_CUSTOMER = -999_999
UNKNOWN_TERMINAL = -1

SECONDS_PER_DAY = 86_400
