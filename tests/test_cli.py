"""End-to-end tests that each CLI command runs its job."""

from datetime import datetime

import pytest

from paysift.cli import main
from paysift.jobs.deliveries import KeyedTransactions
from paysift.plans.catalog import discover_reports
from paysift.sources.versioned import VersionedTable
from tests.awkward import make_line, write_files
from tests.comparing import assert_same_rows


@pytest.fixture
def run(spark, capsys):
    def run_command(*args) -> str:
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def raw_folder(tmp_path):
    return write_files(
        tmp_path / "raw", {"a.txt": [make_line(amount=n) for n in range(1, 101)]}
    )


def test_clean_changes_and_current_commands(spark, run, raw_folder, tmp_path):
    command = [
        "clean",
        "--input",
        raw_folder,
        "--output",
        tmp_path / "runs",
        "--run-time",
        "2024-02-01T10:00",
    ]
    report = run(*command, "--files", "a.txt", "b.txt", "--trim", 0.1, 0.9).replace(
        " ", ""
    )
    assert "|a.txt|ok|100|81|1|" in report and "|b.txt|missing_or_empty|" in report
    assert run(*command, "--resume").replace(" ", "") == report

    assert "|NULL|0|81|0|" in run("changes", "--runs", tmp_path / "runs").replace(
        " ", ""
    )
    run("current", "--runs", tmp_path / "runs", "--output", tmp_path / "current")
    assert spark.read.parquet(str(tmp_path / "current")).count() == 81


def test_inventory_and_publish_commands(spark, run, raw_folder, tmp_path):
    run(
        "clean",
        "--input",
        raw_folder,
        "--output",
        tmp_path / "runs",
        "--no-trim",
        "--group-bytes",
        1,
    )
    inventory = run(
        "inventory", "--runs", tmp_path / "runs", "--listing", tmp_path / "listing"
    )
    assert "|a.txt|complete|100|false|" in inventory.replace(" ", "")
    for _ in range(2):
        run(
            "publish",
            "--source",
            tmp_path / "runs",
            "--destination",
            tmp_path / "published",
        )
        assert spark.read.parquet(str(tmp_path / "published")).count() == 100


def test_audit_and_pseudonymise_commands(spark, run, raw_folder, tmp_path):
    runs_dir = tmp_path / "runs"
    run_time_args = ["--run-time", "2024-02-01T10:00"]
    run(
        "clean",
        "--input",
        raw_folder,
        "--output",
        runs_dir,
        "--no-trim",
        *run_time_args,
    )
    assert "|a.txt|ok|100|100|100|5050.0|true|" in run(
        "audit", "--runs", runs_dir, *run_time_args
    ).replace(" ", "")
    # Dummy secret, used only in this test.
    (tmp_path / "key").write_text("not a real secret\n")
    run(
        "pseudonymise",
        "--runs",
        runs_dir,
        "--output",
        tmp_path / "export",
        "--keyfile",
        tmp_path / "key",
    )
    assert (
        spark.read.parquet(str(tmp_path / "export"))
        .filter("length(customer_token) = 64")
        .count()
        == 100
    )


def test_trial_saves_no_model_for_single_class_data(run, raw_folder, tmp_path):
    run("trial", "--input", raw_folder, "--output", tmp_path / "trial")
    assert {
        path.name: path.read_text() for path in (tmp_path / "trial").glob("*.json")
    } == {"report.json": "{}"}


def test_copy_verify_profile_and_refresh_commands(spark, run, raw_folder, tmp_path):
    run("copy", "--source", raw_folder, "--destination", tmp_path / "inbox")
    assert "|true|" in run(
        "verify", "--source", raw_folder, "--destination", tmp_path / "inbox"
    ).replace(" ", "")
    assert "|a.txt|100|100|1|" in run("profile", "--input", tmp_path / "inbox").replace(
        " ", ""
    )
    run(
        "refresh",
        "--input",
        tmp_path / "inbox",
        "--table",
        tmp_path / "t",
        "--progress",
        tmp_path / "p",
        "--no-trim",
    )
    assert VersionedTable(spark, tmp_path / "t").read().count() == 100


def test_backfill_command(run, raw_folder, tmp_path):
    summary = run(
        "backfill",
        "--source",
        raw_folder,
        "--working",
        tmp_path / "w",
        "--published",
        tmp_path / "p",
    )
    assert "|a.parquet|91|" in summary.replace(" ", "")


def test_replace_and_merge_commands_handle_redelivered_files(spark, run, tmp_path):
    original_dir = write_files(
        tmp_path / "first",
        {"a.txt": [make_line(1, amount=10), make_line(2, amount=20)]},
    )
    redelivery_dir = write_files(
        tmp_path / "again", {"a.txt": [make_line(2, amount=25)]}
    )
    for delivery_args in (
        ["--input", redelivery_dir, "--delivered-at", "2024-02-01T10:00"],
        ["--input", original_dir],
    ):
        run("replace", *delivery_args, "--table", tmp_path / "files")
        run("merge", *delivery_args, "--folder", tmp_path / "ids")

    columns = ["transaction_id", "tx_amount", "delivered_at"]
    corrected = (2, 25.0, datetime(2024, 2, 1, 10))
    assert_same_rows(
        VersionedTable(spark, tmp_path / "files").read().select(columns), [corrected]
    )
    assert_same_rows(
        KeyedTransactions(spark, tmp_path / "ids").read().select(columns),
        [(1, 10.0, None), corrected],
    )


def test_quarantine_and_monthly_commands(run, tmp_path):
    raw_dir = write_files(
        tmp_path / "raw", {"a.txt": ["banner", make_line(1), make_line(2)]}
    )
    assert "|not_a_record|1|" in run(
        "quarantine", "--input", raw_dir, "--output", tmp_path / "q"
    ).replace(" ", "")
    assert "|2|1|85.0|" in run(
        "monthly", "--input", raw_dir, "--table", tmp_path / "m"
    ).replace(" ", "")


def test_train_then_score_batch_and_stream(
    spark, run, raw_folder, awkward_dir, tmp_path
):
    model_path = tmp_path / "m" / "model.json"
    run("train", "baseline", "--tables", awkward_dir, "--output", model_path.parent)
    run(
        "score",
        "--input",
        raw_folder,
        "--model",
        model_path,
        "--output",
        tmp_path / "scored",
    )
    run(
        "stream",
        "scoring",
        "--tables",
        awkward_dir,
        "--model",
        model_path,
        "--folder",
        tmp_path / "live",
    )
    assert (
        spark.read.parquet(str(tmp_path / "scored"))
        .filter("flagged IS NOT NULL")
        .count()
        == 100
    )
    assert (
        spark.read.parquet(str(tmp_path / "live" / "table"))
        .filter("probability > 0")
        .count()
        > 3_000
    )


def test_list_and_run_reports(spark, run, awkward_dir, tmp_path):
    assert [line.split()[0] for line in run("reports").splitlines()] == list(
        discover_reports()
    )
    assert "blank_terminal" in run(
        "report",
        "defect_rates",
        "--tables",
        awkward_dir,
        "--output",
        tmp_path / "rates",
    )
    assert spark.read.parquet(str(tmp_path / "rates")).count() == 3
