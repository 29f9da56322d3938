"""Test the pseudonymised export and its HMAC tokens. All secrets are dummy test values."""

import hmac

import pytest

from paysift import clean_transactions
from paysift.jobs.pseudonyms import export_pseudonymised, pseudonymise
from paysift.operators.parsing import drop_non_records, split_fields
from paysift.sources.tables import create_local_dataframe, write_table
from tests.awkward import make_line
from tests.comparing import assert_same_rows
from tests.stored import read_tree, get_modification_times

LINES = [
    make_line(7, customer=7, terminal=7),
    make_line("007", customer="7.0", terminal="x"),
    make_line(2**31, customer=-7),
]
IDS = [(7, 7, 7), (7, 7, None), (None, -7, 7)]
KINDS = ["transaction", "customer", "terminal"]


@pytest.fixture
def clean(spark):
    """Cleaned records that still include the ``raw_line`` column."""
    lines_df = create_local_dataframe(
        spark,
        [("a.txt", line) for line in LINES],
        "source_file string, raw_line string",
    )
    return clean_transactions(drop_non_records(split_fields(lines_df)))


@pytest.mark.parametrize("secret", ["sécret", "k" * 64, bytes(range(200))])
def test_tokens_match_standard_hmac_sha256(clean, secret):
    key = secret.encode() if isinstance(secret, str) else secret
    expected = [
        [
            raw_id and hmac.digest(key, f"{kind}:{raw_id}".encode(), "sha256").hex()
            for kind, raw_id in zip(KINDS, ids)
        ]
        for ids in IDS
    ]
    assert_same_rows(
        pseudonymise(clean, secret).select([f"{kind}_token" for kind in KINDS]),
        expected,
    )


def test_export_and_plan_do_not_leak_ids_raw_lines_or_secret(
    clean, tmp_path, configure
):
    configure({"spark.sql.parquet.compression.codec": "none"})
    exported_df = export_pseudonymised(clean, tmp_path / "export", "open sesame")
    assert not any(
        name.endswith("_id") or name == "raw_line" for name in exported_df.columns
    )
    plan = pseudonymise(clean, "open sesame")._jdf.queryExecution().toString()
    assert "Python" not in plan and "Exchange" not in plan
    for key in (
        bytes(byte ^ pad for byte in b"open sesame") for pad in (0, 0x36, 0x5C)
    ):
        assert key.hex() not in plan.lower() and key not in b"".join(
            [plan.encode(), *read_tree(tmp_path).values()]
        )


def test_rerun_does_not_duplicate_rows(spark, clean, tmp_path):
    export_pseudonymised(clean, tmp_path / "export", "old")
    export_pseudonymised(clean, f"{tmp_path}/export/", "new")
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "export")), pseudonymise(clean, "new")
    )


def test_rejects_missing_secret_and_destination_with_unrelated_data(clean, tmp_path):
    stored_df = write_table(clean, tmp_path / "clean")
    mtimes_before = get_modification_times(tmp_path)
    for secret in (None, "", b""):
        with pytest.raises(ValueError, match="secret"):
            export_pseudonymised(clean, tmp_path / "export", secret)
    for existing_dir in (tmp_path, tmp_path / "clean"):
        with pytest.raises(FileExistsError):
            export_pseudonymised(stored_df, existing_dir, "key")
    assert get_modification_times(tmp_path) == mtimes_before
