"""Export cleaned records with all ids replaced by keyed tokens.

A token is the HMAC-SHA-256 (RFC 2104) of an id and its kind. Tokens are deterministic across files and exports,
so fraud can still be traced to customers and terminals. Ids cannot be brute-forced without the secret.
"""

import hashlib
import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, sha2, unhex

from paysift.schema import CLEAN_COLUMNS, SOURCE_COLUMN
from paysift.sources.storage import Storage, literal_path
from paysift.sources.tables import create_local_dataframe, write_table

log = logging.getLogger(__name__)

ID_KINDS = ("transaction", "customer", "terminal")

# The SHA-256 block size and the HMAC inner and outer padding bytes (ipad and opad).
_BLOCK_BYTES = 64
_INNER_PAD = 0x36
_OUTER_PAD = 0x5C


def pseudonymise(clean_df: DataFrame, secret: str | bytes | None) -> DataFrame:
    """Replace each id with a ``<kind>_token`` of 64 hex digits. Null ids produce null tokens.

    Only the clean columns and the source file name are retained, so raw lines and other columns cannot leak an id.
    Raises ``ValueError`` if the secret is missing or empty.
    """
    if not secret:
        raise ValueError("Pseudonyms need a secret that is not empty")
    key = secret.encode() if isinstance(secret, str) else secret
    key = (key if len(key) <= _BLOCK_BYTES else hashlib.sha256(key).digest()).ljust(
        _BLOCK_BYTES, b"\0"
    )
    # Pass the keys as data, because literals would be exposed in query plans and the event log.
    inner_key, outer_key = (
        create_local_dataframe(
            clean_df.sparkSession, [[bytes(byte ^ pad for byte in key)]], "key binary"
        ).scalar()
        for pad in (_INNER_PAD, _OUTER_PAD)
    )

    def build_token(kind: str) -> Column:
        message = concat(lit(f"{kind}:"), col(f"{kind}_id").cast("string")).cast(
            "binary"
        )
        return sha2(
            concat(outer_key, unhex(sha2(concat(inner_key, message), 256))), 256
        ).alias(f"{kind}_token")

    non_id_columns = [
        name for name in CLEAN_COLUMNS if name.removesuffix("_id") not in ID_KINDS
    ]
    return clean_df.select(
        *{SOURCE_COLUMN}.intersection(clean_df.columns),
        *map(build_token, ID_KINDS),
        *non_id_columns,
    )


def export_pseudonymised(
    clean_df: DataFrame, destination: str, secret: str | bytes | None
) -> DataFrame:
    """Write the output of :func:`pseudonymise` to Parquet in one scan with no shuffle, and return the written table.

    ``_SUCCESS`` marks a complete export. Any previous export, complete or partial, is moved to a sibling path,
    so reruns create no duplicates. Raises ``FileExistsError`` if the destination contains anything else.
    """
    pseudonymised_df = pseudonymise(clean_df, secret)
    storage = Storage(clean_df.sparkSession)
    destination = storage.qualified(destination)
    if storage.exists(destination) and (entries := storage.entries(destination)):
        is_table = all(
            entry.name.endswith(".parquet") and not entry.is_folder for entry in entries
        )
        if (
            not is_table
            or "customer_token"
            not in clean_df.sparkSession.read.parquet(literal_path(destination)).columns
        ):
            raise FileExistsError(
                f"Refusing to replace {destination}, which is not an export"
            )
    storage.set_aside(destination)
    exported_df = write_table(pseudonymised_df, destination)
    log.info("Exported to %s", destination)
    return exported_df
