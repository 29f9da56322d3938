"""Test outcomes, retries and input validation for scheduled cleaning runs and backfills."""

import gzip
import json
import logging
from datetime import datetime, timedelta, timezone
from functools import partial
from itertools import count
from pathlib import Path
from threading import Barrier

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrameWriter

from paysift import Trim, clean_files, clean_transactions, read_transactions
from paysift.jobs import cleaning_run
from paysift.jobs.backfill import backfill, clean_into_datasets
from paysift.jobs.cleaning_run import CleaningRun
from paysift.jobs.inventory import build_inventory
from paysift.jobs.run_history import read_current_records, diff_latest_runs
from paysift.operators import store_audit
from paysift.operators.parsing import parse_records
from paysift.schema import CLEAN_COLUMNS
from paysift.sources.datasets import list_complete_datasets
from paysift.sources.runs import RunSnapshot
from paysift.sources.storage import Storage
from paysift.sources.tables import create_local_dataframe
from paysift.sources.text import UnreadableFilesError, read_folder
from tests.awkward import make_line, write_files
from tests.comparing import assert_same_rows
from tests.stored import (
    get_modification_times,
    stop_before_commit,
    stop_before_publishing,
    write_tree,
)

RUN_TIME = datetime(2024, 2, 1, 10)
FILES = {
    "a.txt": [make_line(amount=n) for n in range(1, 101)],
    "007.txt": ["# banner", *(make_line(amount=n) for n in range(1001, 1101))],
    "banner.txt": ["# banner"],
    "unusable.txt": [make_line(amount="n/a")],
    "empty.txt": [],
    "unlisted.txt": [make_line()],
}
LISTED_FILES = [
    "a.txt",
    "absent.txt",
    "007.txt",
    "banner.txt",
    "unusable.txt",
    "empty.txt",
]


@pytest.fixture
def raw_folder(tmp_path):
    return write_files(tmp_path / "raw", FILES)


def clean_in_memory(spark, folder, names=None):
    return clean_transactions(parse_records(read_folder(spark, folder, names)), Trim())


def test_reports_outcome_for_every_listed_file(spark, raw_folder, tmp_path, caplog):
    with caplog.at_level(logging.INFO, "paysift"):
        run = clean_files(spark, raw_folder, LISTED_FILES, tmp_path / "out", RUN_TIME)
    expected = [
        ("007.txt", "ok", 100, 91, 1),
        ("a.txt", "ok", 100, 91, 1),
        ("absent.txt", "missing_or_empty", 0, 0, 1),
        ("banner.txt", "no_valid_rows", 0, 0, 1),
        ("empty.txt", "missing_or_empty", 0, 0, 1),
        ("unusable.txt", "no_valid_rows", 1, 0, 1),
    ]
    assert_same_rows(run.report(), expected)
    assert_same_rows(run.rows(), clean_in_memory(spark, raw_folder, LISTED_FILES))
    assert all(f"{name}: {status}" in caplog.text for name, status, *_ in expected)

    folder = tmp_path / "out" / "run_id=20240201T100000"
    assert [
        tuple(outcome.values())
        for outcome in json.loads((folder / "_report.json").read_text())
    ] == expected
    assert tuple(spark.read.parquet(str(folder / "source=a")).columns) == CLEAN_COLUMNS


@pytest.mark.parametrize("trim", [None, Trim()])
@pytest.mark.parametrize(
    "names", [[], ["absent.txt"], ["absent.txt", "empty.txt"], ["banner.txt"]]
)
def test_run_without_records_is_marked_finished(
    spark, raw_folder, tmp_path, names, trim
):
    run = clean_files(spark, raw_folder, names, tmp_path / "out", RUN_TIME, trim=trim)
    assert run.is_finished()
    assert_same_rows(
        run.report().select("source_file", "rows_in", "rows_out"),
        [(name, 0, 0) for name in names],
    )


def test_finished_runs_are_never_overwritten(spark, raw_folder, tmp_path):
    first_run = clean_files(
        spark, raw_folder, ["a.txt"], tmp_path / "out", RUN_TIME, trim=None
    )
    mtimes_before = get_modification_times(first_run.folder)
    same_instant = datetime(2024, 2, 1, 13, tzinfo=timezone(timedelta(hours=3)))
    with pytest.raises(FileExistsError):
        clean_files(spark, raw_folder, LISTED_FILES, tmp_path / "out", same_instant)
    with pytest.raises(AnalysisException, match="already exists"):
        RunSnapshot(spark, tmp_path / "out", RUN_TIME).write(first_run.rows())
    clean_files(
        spark, raw_folder, LISTED_FILES, tmp_path / "out", RUN_TIME, resume=True
    )
    clean_files(
        spark,
        raw_folder,
        ["unlisted.txt"],
        tmp_path / "out",
        RUN_TIME + timedelta(hours=5),
    )
    assert get_modification_times(first_run.folder) == mtimes_before
    assert first_run.rows().count() == 100


def test_retry_completes_interrupted_run(spark, raw_folder, tmp_path):
    output = tmp_path / "out"
    with stop_before_commit(within="source=007"):
        clean_files(spark, raw_folder, LISTED_FILES, output, RUN_TIME)
    interrupted_run = CleaningRun(spark, output, RUN_TIME)
    Path(interrupted_run.folder, "source=007", "part-torn.parquet").write_bytes(
        b"PAR1 made-up half of a file"
    )
    mtimes_before = get_modification_times(Path(interrupted_run.folder, "source=a"))
    assert not interrupted_run.is_finished() and interrupted_run.rows().count() == 91

    run = clean_files(spark, raw_folder, LISTED_FILES, output, RUN_TIME)
    assert run.is_finished()
    assert get_modification_times(Path(run.folder, "source=a")) == mtimes_before
    assert_same_rows(
        run.totals(), [("a.txt", 1, 91, 4550.0), ("007.txt", 2, 91, 95550.0)]
    )
    assert_same_rows(run.rows(), clean_in_memory(spark, raw_folder, LISTED_FILES))


def test_unreadable_file_fails_run_after_other_files_are_processed(
    spark, raw_folder, tmp_path
):
    Path(raw_folder, "broken.gz").write_bytes(b"made-up bytes that are not gzip")
    with pytest.raises(UnreadableFilesError, match="broken.gz"):
        clean_files(
            spark, raw_folder, ["broken.gz", "a.txt"], tmp_path / "out", RUN_TIME
        )
    run = CleaningRun(spark, tmp_path / "out", RUN_TIME)
    assert not run.is_finished()
    assert run.outcomes() == [("a.txt", "ok", 100, 91, 1)]


@pytest.fixture
def passes(monkeypatch):
    """Record the file names passed to each ``read_transactions`` call during a run."""
    groups = []

    def record_and_read(spark, paths):
        groups.append([Path(path).name for path in paths])
        return read_transactions(spark, paths)

    monkeypatch.setattr(cleaning_run, "read_transactions", record_and_read)
    return groups


@pytest.mark.parametrize("trim", [None, Trim()])
def test_group_is_retried_once_without_unreadable_file(spark, tmp_path, passes, trim):
    valid_files = {f"{i}.txt": [make_line(i)] for i in range(8)}
    folder = write_files(
        tmp_path / "raw",
        valid_files | {"3 broken+%.gz": ["made-up bytes that are not gzip"]},
    )
    with pytest.raises(UnreadableFilesError, match="3 broken"):
        clean_files(spark, folder, None, tmp_path / "out", RUN_TIME, trim=trim)
    assert list(map(len, passes)) == [9, 8]
    assert CleaningRun(spark, tmp_path / "out", RUN_TIME).outcomes() == [
        (name, "ok", 1, 1, 1) for name in valid_files
    ]


def test_unwritable_output_fails_without_retry(
    spark, raw_folder, tmp_path, monkeypatch, passes
):
    def write_to_invalid_path(snapshot, records, names):
        records.write.parquet(f"{raw_folder}/a.txt/output")

    monkeypatch.setattr(RunSnapshot, "_write_records", write_to_invalid_path)
    with pytest.raises(Py4JJavaError):
        clean_files(spark, raw_folder, LISTED_FILES, tmp_path / "out", RUN_TIME)
    assert len(passes) == 1


@pytest.fixture
def three_groups(tmp_path):
    """Return a folder of 30 equal-sized files and the group size in bytes that fits ten of them."""
    folder = write_files(
        tmp_path / "raw",
        {
            f"{i}.txt": [make_line(i), make_line(i, amount="n/a..")]
            for i in range(10, 40)
        },
    )
    return folder, 10 * Path(folder, "10.txt").stat().st_size


def test_groups_are_written_concurrently(spark, three_groups, tmp_path, monkeypatch):
    (folder, group_bytes), barrier, write = (
        three_groups,
        Barrier(3, timeout=120),
        DataFrameWriter.parquet,
    )
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: (barrier.wait(), write(writer, path)),
    )
    run = clean_files(
        spark, folder, None, tmp_path / "out", RUN_TIME, bytes_per_group=group_bytes
    )
    assert_same_rows(
        run.audit(), [(f"{i}.txt", "ok", 2, 1, 1, 42.5, True) for i in range(10, 40)]
    )


@pytest.fixture
def three_writes_at_once(monkeypatch):
    """Synchronize the first three write jobs on a barrier and record every job's output path."""
    barrier = Barrier(3, timeout=120)
    paths = []
    write = DataFrameWriter.parquet
    call_counter = count()

    def wait_and_write(writer, path):
        paths.append(path)
        if next(call_counter) < barrier.parties:
            barrier.wait()
        write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", wait_and_write)
    return paths


def test_concurrent_groups_write_directly_to_final_folder(
    spark, three_groups, tmp_path, three_writes_at_once
):
    folder, group_bytes = three_groups
    run = clean_files(
        spark,
        folder,
        None,
        tmp_path / "out",
        RUN_TIME,
        trim=None,
        bytes_per_group=group_bytes,
    )
    assert three_writes_at_once == [run.folder] * 3
    assert {path.name for path in Path(run.folder).glob("_*")} == {
        "_attempts",
        "_report.json",
    }
    assert_same_rows(
        run.rows().select("source_file", "transaction_id"),
        [(f"{i}.txt", i) for i in range(10, 40)],
    )


def test_failed_job_causes_no_data_loss_in_concurrent_jobs(
    spark, three_groups, tmp_path, three_writes_at_once
):
    folder, group_bytes = three_groups
    Path(folder, "15 broken.gz").write_bytes(b"made-up, not gzip")
    with pytest.raises(UnreadableFilesError, match="15 broken"):
        clean_files(
            spark,
            folder,
            None,
            tmp_path / "out",
            RUN_TIME,
            trim=None,
            bytes_per_group=group_bytes + 20,
        )
    audit_df = CleaningRun(spark, tmp_path / "out", RUN_TIME).audit()
    assert_same_rows(
        audit_df, [(f"{i}.txt", "ok", 2, 1, 1, 42.5, False) for i in range(10, 40)]
    )


def test_retry_reprocesses_only_unfinished_groups(
    spark, three_groups, tmp_path, monkeypatch, passes
):
    (folder, group_bytes), write = three_groups, RunSnapshot._write_records

    def write_and_maybe_fail(snapshot, records, names):
        write(snapshot, records, names)
        if "20.txt" in names:
            raise RuntimeError("stopped on purpose")

    run_cleaning = partial(
        clean_files, spark, folder, None, tmp_path / "out", RUN_TIME, trim=None
    )
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="on purpose"
    ):
        patch.setattr(RunSnapshot, "_write_records", write_and_maybe_fail)
        run_cleaning(bytes_per_group=group_bytes)
    assert_same_rows(
        run_cleaning().totals(),
        [(f"{i}.txt", 1 + (20 <= i < 30), 1, 42.5) for i in range(10, 40)],
    )
    assert passes[3:] == [[f"{i}.txt" for i in range(20, 30)]]


def test_records_are_written_in_place_without_folder_renames(
    spark, raw_folder, tmp_path, monkeypatch
):
    renamed_paths, rename = [], Storage.rename
    monkeypatch.setattr(
        Storage,
        "rename",
        lambda storage, src, dst: renamed_paths.append(dst)
        or rename(storage, src, dst),
    )
    clean_files(
        spark, raw_folder, LISTED_FILES, tmp_path / "together", RUN_TIME, trim=None
    )
    clean_files(
        spark,
        raw_folder,
        ["a.txt", "007.txt"],
        tmp_path / "singly",
        RUN_TIME,
        trim=None,
        bytes_per_group=1,
    )
    clean_into_datasets(
        read_transactions(spark, raw_folder), tmp_path / "datasets", trim=None
    )
    assert renamed_paths and all(Path(path).is_file() for path in renamed_paths)


def test_pending_output_from_killed_job_is_not_committed(spark, raw_folder, tmp_path):
    pending_path = "run_id=20240201T100000/_temporary/0/task_1_0001_m_000000/source=a/part-old.parquet"
    output = write_tree(
        tmp_path / "out", {pending_path: b"PAR1 made-up output of a task"}
    )
    assert (
        clean_files(
            spark, raw_folder, ["a.txt", "007.txt"], output, RUN_TIME, trim=None
        )
        .rows()
        .count()
        == 200
    )


def test_handles_small_groups_and_special_characters_in_file_names(spark, tmp_path):
    folder = write_files(
        tmp_path / "raw",
        {
            "a=b %41#.txt": [make_line()],
            "ü[1].txt": [make_line(), make_line()],
            "c": [make_line()],
        },
    )
    run = clean_files(
        spark,
        folder,
        None,
        tmp_path / "out",
        RUN_TIME.replace(microsecond=250),
        bytes_per_group=1,
    )
    assert_same_rows(run.rows(), clean_in_memory(spark, folder))
    inventory_df = build_inventory(
        spark, tmp_path / "out", "cluster", tmp_path / "listing"
    )
    expected = [
        (run.run_time, outcome.source_file, outcome.rows_out)
        for outcome in run.outcomes()
    ]
    assert_same_rows(inventory_df.select("run_time", "source_file", "n_rows"), expected)


def test_rejects_file_names_with_duplicate_stems(spark, raw_folder, tmp_path):
    with pytest.raises(ValueError, match="extension"):
        clean_files(spark, raw_folder, ["a.txt", "a.csv"], tmp_path / "out", RUN_TIME)


def test_backfill_publishes_one_dataset_per_file_without_overwriting(
    spark, raw_folder, tmp_path
):
    publish_dir = tmp_path / "published"
    assert_same_rows(
        backfill(spark, raw_folder, tmp_path / "work", publish_dir),
        [
            ("a.parquet", 91, 4550.0, 5.0, 95.0),
            ("007.parquet", 91, 95550.0, 1005.0, 1095.0),
            ("unlisted.parquet", 1, 42.5, 42.5, 42.5),
        ],
    )
    expected = (
        clean_in_memory(spark, raw_folder, ["a.txt"]).drop("source_file").collect()
    )
    for folder in (tmp_path / "work" / "cleaned", publish_dir):
        assert_same_rows(
            spark.read.parquet(str(folder / "dataset=a.parquet")), expected
        )

    mtimes_before = get_modification_times(tmp_path)
    for work_dir, target_dir in (
        (tmp_path / "work", tmp_path / "elsewhere"),
        (tmp_path / "other", publish_dir),
    ):
        with pytest.raises(FileExistsError, match="a.parquet"):
            backfill(spark, raw_folder, work_dir, target_dir)
    assert get_modification_times(tmp_path) == mtimes_before


def test_backfill_handles_compressed_files(spark, tmp_path):
    source = write_tree(
        tmp_path / "raw",
        {
            "a.txt": make_line().encode(),
            "b.gz": gzip.compress(make_line(amount=7).encode()),
        },
    )
    summary_df = backfill(
        spark, source, tmp_path / "work", tmp_path / "published", trim=None
    )
    assert_same_rows(
        summary_df.select("dataset", "total_amount"),
        [("a.parquet", 42.5), ("b.parquet", 7.0)],
    )


@pytest.mark.parametrize("stage", ["cleaned", "published"])
def test_interrupted_backfill_resumes_without_rewriting_finished_datasets(
    spark, raw_folder, tmp_path, stage
):
    work_dir = tmp_path / "work"
    publish_dir = tmp_path / "published"
    with (stop_before_commit if stage == "cleaned" else stop_before_publishing)(
        within="dataset=007.parquet"
    ):
        backfill(spark, raw_folder, work_dir, publish_dir)
    finished_dir = (
        work_dir / "cleaned" if stage == "cleaned" else publish_dir
    ) / "dataset=a.parquet"
    mtimes_before = get_modification_times(finished_dir)

    summary_df = backfill(spark, raw_folder, work_dir, publish_dir, resume=True)
    expected = [("a.parquet", 91), ("007.parquet", 91), ("unlisted.parquet", 1)]
    assert_same_rows(summary_df.select("dataset", "n_rows"), expected)
    assert mtimes_before and get_modification_times(finished_dir) == mtimes_before


def test_backfill_failure_preserves_earlier_batches(spark, tmp_path):
    record = make_line(amount=7).encode()
    source = write_tree(
        tmp_path / "raw",
        {"a.txt": record, "b.txt": record, "c.gz": b"made-up bytes, not gzip"},
    )
    run_backfill = partial(
        backfill,
        spark,
        source,
        tmp_path / "work",
        tmp_path / "to",
        None,
        bytes_per_batch=2 * len(record),
    )
    with pytest.raises(Exception, match="c.gz"):
        run_backfill()
    mtimes_before = get_modification_times(tmp_path / "work" / "cleaned")
    assert sum(path.endswith("/_SUCCESS") for path in mtimes_before) == 2

    write_tree(source, {"c.gz": gzip.compress(record)})
    assert_same_rows(
        run_backfill(resume=True).select("dataset", "n_rows"),
        [(f"{stem}.parquet", 1) for stem in "abc"],
    )
    assert (
        get_modification_times(tmp_path / "work" / "cleaned").items()
        > mtimes_before.items()
    )


@pytest.mark.parametrize("trim", [None, Trim()])
def test_unreadable_files_do_not_block_publishing_rest_of_batch(spark, tmp_path, trim):
    record = make_line(amount=7).encode()
    publish_dir = tmp_path / "to"
    # Simulate corruption with a truncated gzip file and a file that is not gzip at all.
    corrupt_files = {"b.gz": gzip.compress(record)[:20], "d.gz": b"not gzip"}
    source = write_tree(
        tmp_path / "raw", {"a.txt": record, "c.txt": record} | corrupt_files
    )
    with pytest.raises(UnreadableFilesError, match="b.gz, d.gz"):
        backfill(spark, source, tmp_path / "work", publish_dir, trim)
    datasets = [f"{stem}.parquet" for stem in "abcd"]
    mtimes_before = get_modification_times(publish_dir)
    assert list_complete_datasets(spark, publish_dir, datasets) == [
        "a.parquet",
        "c.parquet",
    ]

    write_tree(source, dict.fromkeys(corrupt_files, gzip.compress(record)))
    summary_df = backfill(
        spark, source, tmp_path / "work", publish_dir, trim, resume=True
    )
    assert_same_rows(
        summary_df.select("dataset", "n_rows"), [(dataset, 1) for dataset in datasets]
    )
    assert get_modification_times(publish_dir).items() > mtimes_before.items()


def test_backfill_handles_empty_input_and_rejects_duplicate_stems(spark, tmp_path):
    source = write_tree(tmp_path / "raw", {"_notes": b""})
    assert backfill(spark, source, tmp_path / "work", tmp_path / "to").isEmpty()
    with pytest.raises(ValueError, match="share a dataset"):
        backfill(
            spark,
            write_tree(source, {"a.txt": b"", "a.gz": b""}),
            tmp_path / "work",
            tmp_path / "to",
        )


def test_inventory_and_audits_read_run_output_without_modifying_it(
    spark, raw_folder, tmp_path
):
    output = tmp_path / "out"
    later_time = RUN_TIME + timedelta(hours=5)
    clean_files(spark, raw_folder, [*LISTED_FILES, "unlisted.txt"], output, RUN_TIME)
    with stop_before_commit(within="source=007"):
        clean_files(spark, raw_folder, LISTED_FILES, output, later_time)
    mtimes_before = get_modification_times(output)

    assert_same_rows(
        build_inventory(spark, output, "cluster", tmp_path / "listing").drop(
            "n_objects", "total_bytes"
        ),
        [
            (RUN_TIME, "a.txt", "complete", 91, True),
            (RUN_TIME, "007.txt", "complete", 91, False),
            (RUN_TIME, "unlisted.txt", "complete", 1, False),
            (later_time, "a.txt", "complete", 91, False),
            (later_time, "007.txt", "incomplete", None, False),
            (later_time, "unlisted.txt", "missing", None, False),
        ],
    )
    listing_df = spark.read.parquet(str(tmp_path / "listing"))
    assert all(
        (output / row.object_key).stat().st_size == row.size_bytes
        for row in listing_df.collect()
    )
    folders_df = store_audit.snapshot_folders(listing_df, prefix="")
    assert_same_rows(
        store_audit.superseded_folders(folders_df).select("run_label", "stem"),
        [("20240201T100000", "a")],
    )
    assert_same_rows(
        store_audit.run_completeness(
            folders_df, create_local_dataframe(spark, [("a",), ("007",)], "stem string")
        ),
        [("20240201T100000", 2, 0, 0, True), ("20240201T150000", 1, 1, 0, False)],
    )
    assert get_modification_times(output) == mtimes_before


def test_current_records_come_from_latest_finished_run_per_file(spark, tmp_path):
    output = tmp_path / "out"
    run_times = [RUN_TIME + timedelta(hours=5 * i) for i in range(3)]
    with pytest.raises(FileNotFoundError, match="No finished run"):
        read_current_records(spark, output)

    first_files = {
        "a.txt": [make_line(1), make_line(2)],
        "b.txt": [make_line(3)],
        "c.txt": [make_line(4)],
    }
    second_files = {
        "a.txt": [make_line(2), make_line(5), make_line(5)],
        "b.txt": ["# export failed"],
    }
    for run_time, files in zip(run_times, (first_files, second_files)):
        clean_files(
            spark,
            write_files(tmp_path / f"raw-{run_time:%H}", files),
            None,
            output,
            run_time,
            trim=None,
        )
    CleaningRun(spark, output, run_times[2]).attempt(
        write_files(tmp_path / "unfinished", {"c.txt": [make_line(6)]}), None
    )
    (output / "notes").mkdir()

    expected = [(run_times[1], "a.txt", tx_id) for tx_id in (2, 5, 5)] + [
        (run_times[0], "b.txt", 3),
        (run_times[0], "c.txt", 4),
    ]
    assert_same_rows(
        read_current_records(spark, output).select(
            "run_time", "source_file", "transaction_id"
        ),
        expected,
    )
    assert_same_rows(
        diff_latest_runs(spark, output),
        [("a.txt", run_times[1], run_times[0], 1, 2, 1)],
    )
