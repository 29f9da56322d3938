"""Test publishing whole runs and building an inventory from the published copy alone. Corrupt data is synthetic."""

import os
from datetime import datetime, timedelta
from shutil import copytree, ignore_patterns

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from paysift import clean_files
from paysift.jobs.cleaning_run import CleaningRun
from paysift.jobs.inventory import build_inventory
from paysift.jobs.publishing import publish
from paysift.sources.transfer import TransferError
from tests.awkward import make_line, write_files
from tests.comparing import assert_same_rows
from tests.stored import (
    read_tree,
    get_modification_times,
    stop_before_commit,
    stop_before_publishing,
    count_tasks_per_job,
    write_tree,
)

FIRST = datetime(2024, 2, 1, 10)
SECOND = datetime(2024, 2, 1, 15)
FIRST_RUN = "run_id=20240201T100000"
FILES = {
    "a.txt": [make_line(1), make_line(2)],
    "b.csv": [make_line(3)],
    "banner.txt": ["# banner"],
}
EXPECTED_INVENTORY = [
    (FIRST, "a.txt", "complete", 2, True),
    (FIRST, "b.csv", "complete", 1, False),
    (SECOND, "a.txt", "complete", 2, False),
    (SECOND, "b.csv", "incomplete", None, False),
]


@pytest.fixture(scope="module")
def runs(spark, tmp_path_factory):
    """Output of one completed run and one interrupted before writing the success marker for one of its files."""
    base_dir = tmp_path_factory.mktemp("runs")
    raw_dir = write_files(base_dir / "raw", FILES)
    clean_files(
        spark, raw_dir, [*FILES, "absent.txt"], base_dir / "out", FIRST, trim=None
    )
    with stop_before_commit(within="source=b/"):
        clean_files(spark, raw_dir, None, base_dir / "out", SECOND, trim=None)
    return base_dir / "out"


def get_inventory(spark, runs_dir):
    return build_inventory(spark, runs_dir, "any", f"{runs_dir}-listing").drop(
        "n_objects", "total_bytes"
    )


def get_paths_with_status(outcomes, status: str) -> list[str]:
    return sorted(
        outcome.path for outcome in outcomes.collect() if outcome.status == status
    )


def test_published_run_is_complete_and_auditable_without_source(spark, runs, tmp_path):
    other_run = {"run_id=20200101T000000/_report.json": b"[]"}
    published = write_tree(tmp_path / "published", other_run)
    source_mtimes = get_modification_times(runs)
    publish(spark, runs, published)
    assert (
        read_tree(published) == read_tree(runs) | other_run
        and get_modification_times(runs) == source_mtimes
    )
    assert_same_rows(
        CleaningRun(spark, published, FIRST).audit(),
        [
            ("a.txt", "ok", 2, 2, 2, 85.0, True),
            ("absent.txt", "missing_or_empty", 0, 0, 0, None, True),
            ("b.csv", "ok", 1, 1, 1, 42.5, True),
            ("banner.txt", "no_valid_rows", 0, 0, 0, None, True),
        ],
    )
    assert not CleaningRun(spark, published, SECOND).is_finished()
    other_run_inventory = [
        (datetime(2020, 1, 1), name, "missing", None, False)
        for name in ("a.txt", "b.csv")
    ]
    assert_same_rows(get_inventory(spark, runs), EXPECTED_INVENTORY)
    assert_same_rows(
        get_inventory(spark, published), EXPECTED_INVENTORY + other_run_inventory
    )

    mtimes_before = get_modification_times(published)
    assert (
        get_paths_with_status(publish(spark, runs, published), "copied") == []
        and get_modification_times(published) == mtimes_before
    )


def test_retry_copies_only_missing_or_corrupt_files(spark, runs, tmp_path):
    published = tmp_path / "not" / "there"
    with stop_before_publishing(within=f"{FIRST_RUN}/source=a/"):
        publish(spark, runs, published)
    partial_run = CleaningRun(spark, published, FIRST)
    assert not partial_run.is_finished() and "a.txt" not in {
        outcome.source_file for outcome in partial_run.outcomes()
    }
    (part_file,) = (published / FIRST_RUN / "source=b").glob("*.parquet")
    part_file.write_bytes(bytes(part_file.stat().st_size))

    expected = [
        f"{FIRST_RUN}/{path}"
        for path in ("_report.json", "source=a/_SUCCESS", f"source=b/{part_file.name}")
    ]
    assert get_paths_with_status(publish(spark, runs, published), "copied") == expected
    assert read_tree(published) == read_tree(runs)


def test_complete_datasets_recheck_only_files_with_changed_size_or_mtime(
    spark, tmp_path
):
    names = ["decayed", "overwritten", "corrected", "cut", "intact"]
    files = {f"done/{name}": b"good" for name in names} | {
        "done/_SUCCESS": b"",
        "unmarked/decayed": b"good",
    }
    source = write_tree(tmp_path / "source", files)
    published = tmp_path / "published"
    publish(spark, source, published)

    for path, content in {
        "done/decayed": b"g00d",
        "unmarked/decayed": b"g00d",
        "done/cut": b"go",
    }.items():
        original_stat = (published / path).stat()
        write_tree(published, {path: content})
        os.utime(
            published / path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns)
        )
    write_tree(published, {"done/overwritten": b"evil"})
    write_tree(source, {"done/corrected": b"best", "new/part": b"new"})

    outcomes = publish(spark, source, published)
    expected_copied = [
        "done/corrected",
        "done/cut",
        "done/overwritten",
        "new/part",
        "unmarked/decayed",
    ]
    assert get_paths_with_status(outcomes, "copied") == expected_copied
    assert get_paths_with_status(outcomes, "unchanged") == [
        "done/_SUCCESS",
        "done/decayed",
        "done/intact",
    ]
    assert get_paths_with_status(
        publish(spark, source, published, recheck=True), "copied"
    ) == ["done/decayed"]
    assert read_tree(published) == read_tree(source)


def test_publishing_rewritten_snapshot_does_not_duplicate_rows(spark, runs, tmp_path):
    output = copytree(runs, tmp_path / "out")
    published = copytree(runs, tmp_path / "published")
    clean_files(spark, runs.parent / "raw", None, output, SECOND, trim=None)
    assert not any(
        path.startswith(FIRST_RUN)
        for path in get_paths_with_status(publish(spark, output, published), "copied")
    )
    assert read_tree(published) == read_tree(output)
    assert CleaningRun(spark, published, SECOND).rows().count() == 3


def test_copy_failure_raises_and_leaves_dataset_and_run_incomplete(
    spark, runs, tmp_path
):
    output = copytree(runs, tmp_path / "out")
    published = copytree(runs / FIRST_RUN, tmp_path / "to" / FIRST_RUN).parent
    blocked_paths = [
        f"{FIRST_RUN}/source={stem}/extra.parquet" for stem in ("a", "banner")
    ]
    write_tree(output, dict.fromkeys(blocked_paths, b"PAR1"))
    write_tree(published, {f"{path}/in the way": b"" for path in blocked_paths})
    with pytest.raises(
        TransferError, match="source=a/extra.parquet, .*source=banner/extra.parquet"
    ) as exc_info:
        publish(spark, output, published)
    withheld_markers = [
        f"{FIRST_RUN}/{path}"
        for path in ("_report.json", "source=a/_SUCCESS", "source=banner/_SUCCESS")
    ]
    assert get_paths_with_status(exc_info.value.outcomes, "failed") == blocked_paths
    assert (
        get_paths_with_status(exc_info.value.outcomes, "withheld") == withheld_markers
    )
    assert {
        path
        for path in read_tree(output).keys() - read_tree(published)
        if "/." not in path
    } == {*blocked_paths, *withheld_markers}


def test_stale_file_cleanup_failure_leaves_only_affected_dataset_incomplete(
    spark, tmp_path
):
    files = {
        f"{dataset}/{file_name}": b"x"
        for dataset in "ab"
        for file_name in ("new.parquet", "_SUCCESS")
    }
    published = write_tree(
        tmp_path / "to", {"a/old.parquet": b"x", "_replaced": b"", "../_replaced": b""}
    )
    with pytest.raises(TransferError, match="1 of the files .* a/_SUCCESS"):
        publish(spark, write_tree(tmp_path / "source", files), published)
    assert files.keys() - read_tree(published).keys() == {"a/_SUCCESS"}


def test_job_count_is_independent_of_dataset_count(spark, tmp_path):
    def count_publish_jobs(n_datasets: int) -> int:
        paths = (
            f"dataset={i}/{name}"
            for i in range(n_datasets)
            for name in ("part.parquet", "_SUCCESS")
        )
        source = write_tree(tmp_path / f"{n_datasets}", dict.fromkeys(paths, b"x"))
        published = tmp_path / f"to{n_datasets}"
        tasks_per_job = count_tasks_per_job(
            spark, lambda: publish(spark, source, published)
        )
        assert read_tree(published) == read_tree(source)
        return len(tasks_per_job)

    assert count_publish_jobs(150) == count_publish_jobs(450)


def test_empty_source_yields_empty_publish_result_and_inventory(spark, tmp_path):
    (tmp_path / "empty").mkdir()
    assert publish(spark, tmp_path / "empty", tmp_path / "copy").isEmpty()
    assert get_inventory(spark, tmp_path / "copy").isEmpty()


def test_inventory_is_complete_without_attempt_metadata(spark, runs, tmp_path):
    assert_same_rows(
        get_inventory(
            spark,
            copytree(runs, tmp_path / "bare", ignore=ignore_patterns("_attempts")),
        ),
        EXPECTED_INVENTORY,
    )


def test_inventory_tolerates_corrupt_markers_and_attempt_metadata(
    spark, runs, tmp_path
):
    corrupt_files = {
        "source=a/_SUCCESS": b"7",
        "source=b/_SUCCESS": b'{"rows_out": "many"}',
        "_attempts/000001.json": b"[1]",
    }
    runs_dir = copytree(runs, tmp_path / "damaged")
    write_tree(
        runs_dir / FIRST_RUN, corrupt_files | {"source=a/._part.parquet": b"not data"}
    )
    assert_same_rows(get_inventory(spark, runs_dir), EXPECTED_INVENTORY)


def test_external_snapshot_row_counts_come_from_parquet_footers(spark, tmp_path):
    legacy_prefix = "2024-02-01 10:00:00.250000"
    files = [
        f"{legacy_prefix}_a/_SUCCESS",
        f"{legacy_prefix}_b/part.parquet",
        "my_notes/readme",
        "run_id=20241345T000000/source=a/x",
    ]
    runs_dir = write_tree(tmp_path / "out", dict.fromkeys(files, b""))
    for i in range(2):
        pq.write_table(
            pa.table({"tx_amount": [1.0, 2.0, 3.0]}),
            runs_dir / f"{legacy_prefix}_a" / f"part-{i}.parquet",
        )
    run_time = FIRST + timedelta(seconds=0.25)
    expected = [
        (run_time, "a.txt", "complete", 6, False),
        (run_time, "b.txt", "incomplete", None, False),
    ]
    assert_same_rows(get_inventory(spark, runs_dir), expected)
