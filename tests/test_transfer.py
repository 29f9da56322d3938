"""Tests for distributed folder listing and copying. File contents, corruption and credentials are synthetic."""

import gzip
import os
import zlib
from datetime import datetime
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyarrow import fs

from paysift.jobs.copy_audit import audit_copy, combine_crc32
from paysift.sources import stores, transfer
from paysift.sources.listing import list_objects
from paysift.sources.transfer import FileTransfer, TransferError, copy_files
from tests.comparing import assert_same_rows
from tests.stored import (
    read_tree,
    get_modification_times,
    count_tasks_per_job,
    write_tree,
)

LARGE_PAYLOAD = Random(0).randbytes(50_000)
FILES = {
    "plain.txt": b"1,2\r\n3\rno end of line",
    "packed.txt.gz": gzip.compress(b"4,5\n" * 10),
    "_SUCCESS": b"",
    "deep/er/.keep me": b"",
    "deep/wild[1]{a,b}*: ü%41.bin": bytes(range(256)),
    "deep/.alone.crc": b"no file of this name lies beside it",
    "large.bin": LARGE_PAYLOAD,
}


@pytest.fixture
def source(tmp_path):
    return write_tree(tmp_path / "source", FILES)


@pytest.fixture(params=[stores.MountedStore, stores.Store, stores.ObjectStore])
def kind_of_store(request, monkeypatch, configure):
    """Back each store type with local folders. Hadoop's RawLocalFileSystem supports concat, as HDFS does."""
    configure(
        {
            "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "fs.file.impl.disable.cache": True,
        }
    )
    monkeypatch.setattr(
        transfer,
        "open_store",
        lambda spark, folder: request.param(fs.LocalFileSystem(), str(folder)),
    )


def collect_statuses(outcomes_df) -> dict[str, str]:
    return {outcome.path: outcome.status for outcome in outcomes_df.collect()}


def test_listing_includes_hidden_and_empty_files_but_excludes_checksum_sidecars(
    spark, source
):
    write_tree(source, {".plain.txt.crc": b"crc"})
    os.utime(source / "plain.txt", ns=(0, 86_400_000_250_000))
    listing = list_objects(spark, source)
    assert_same_rows(
        listing.files.drop("modified_at"),
        [(path, len(content)) for path, content in FILES.items()],
    )
    assert listing[1:] == (len(FILES), sum(map(len, FILES.values())))
    assert listing.files.filter("path = 'plain.txt'").first().modified_at == datetime(
        1970, 1, 2, 0, 0, 0, 250
    )


def test_wide_tree_is_listed_in_parallel_with_at_most_one_pass_per_level(
    spark, tmp_path
):
    files = {f"run{run}/file{i}/part": b"x" for run in range(100) for i in range(10)}
    write_tree(tmp_path, files)
    listings = []
    task_counts = count_tasks_per_job(
        spark, lambda: listings.append(list_objects(spark, tmp_path))
    )
    assert max(task_counts) >= 10 and len(task_counts) <= 2 * 3
    assert sorted(row.path for row in listings[0].files.collect()) == sorted(files)


def test_copy_preserves_contents_and_rerun_replaces_only_changed_files(
    spark, source, tmp_path, kind_of_store
):
    destination = tmp_path / "not" / "there"
    assert collect_statuses(
        copy_files(spark, source, destination, range_bytes=16_000)
    ) == dict.fromkeys(FILES, "copied")
    assert read_tree(destination) == FILES

    corrupted_files = {
        "plain.txt": b"1,2",
        "large.bin": LARGE_PAYLOAD[:30_000] + b"damage" + LARGE_PAYLOAD[30_006:],
        "_SUCCESS": b"x",
    }
    write_tree(destination, corrupted_files)
    write_tree(source, {"new.txt": b"new"})
    mtimes_before = get_modification_times(destination / "deep")
    rerun_statuses = collect_statuses(
        copy_files(spark, source, destination, range_bytes=16_000)
    )
    assert rerun_statuses == dict.fromkeys(FILES, "unchanged") | dict.fromkeys(
        [*corrupted_files, "new.txt"], "copied"
    )
    assert (
        read_tree(destination) == read_tree(source)
        and get_modification_times(destination / "deep") == mtimes_before
    )
    assert sorted(read_tree(destination.parent / "_replaced").values()) == sorted(
        corrupted_files.values()
    )


def test_large_file_is_copied_in_parallel_and_skipped_on_rerun(spark, source, tmp_path):
    def run_copy():
        return copy_files(
            spark, source, tmp_path / "copy", ["large.bin"], range_bytes=5000
        )

    assert max(count_tasks_per_job(spark, run_copy)) >= 10
    mtimes_before = get_modification_times(tmp_path / "copy")
    assert collect_statuses(run_copy()) == {"large.bin": "unchanged"}
    assert (
        read_tree(tmp_path / "copy") == {"large.bin": LARGE_PAYLOAD}
        and get_modification_times(tmp_path / "copy") == mtimes_before
    )


def test_trust_sizes_skips_content_comparison(spark, source, tmp_path):
    destination = write_tree(
        tmp_path / "copy", {"large.bin": bytes(len(LARGE_PAYLOAD)), "plain.txt": b"1"}
    )
    outcomes_df = copy_files(
        spark, source, destination, ["large.bin", "plain.txt"], trust_sizes=True
    )
    assert collect_statuses(outcomes_df) == {
        "large.bin": "unchanged",
        "plain.txt": "copied",
    }


def test_failed_files_are_reported_without_blocking_others(
    spark, source, tmp_path, caplog
):
    destination = write_tree(tmp_path / "copy", {"plain.txt/in the way": b""})
    file_transfer = FileTransfer(spark, source, destination, range_bytes=16_000)
    write_tree(source, {"large.bin": LARGE_PAYLOAD + b"grown since the listing"})
    with pytest.raises(
        TransferError, match="2 of the files .* large.bin, plain.txt"
    ) as exc_info:
        file_transfer.copy(file_transfer.listing.files).checked()
    failed = dict.fromkeys(["large.bin", "plain.txt"], "failed")
    assert (
        collect_statuses(exc_info.value.outcomes)
        == dict.fromkeys(FILES, "copied") | failed
    )
    assert read_tree(destination).keys() == FILES.keys() - failed.keys() | {
        "plain.txt/in the way"
    }
    assert (
        "has changed since it was listed" in caplog.text
        and "is a folder" in caplog.text
    )


@pytest.mark.parametrize("kind", [stores.MountedStore, stores.ObjectStore])
def test_failed_write_verification_leaves_no_target_file(tmp_path, monkeypatch, kind):
    store = kind(
        fs.LocalFileSystem(), str(write_tree(tmp_path / "store", {"other": b""}))
    )
    monkeypatch.setattr(stores, "_read", lambda file, start, length: [b"abd"])
    with pytest.raises(OSError, match="differ"):
        store.put("file", [b"abc"], "_staging")
    assert store.size_of("file") is None


@pytest.mark.parametrize("kind", [stores.MountedStore, stores.Store])
def test_put_range_is_idempotent(tmp_path, kind):
    store = kind(fs.LocalFileSystem(), str(tmp_path))
    for _ in range(2):
        store.put_range("file", 0, [b"ab", b"c"], "_staging")
    assert (
        store.read_bytes(
            stores.get_staging_path(
                "file", "_staging", 0 if store.joins_parts else "whole"
            )
        )
        == b"abc"
    )


@pytest.mark.parametrize("mishap", ["lost task", "passing error"])
def test_every_copy_step_is_safe_to_retry(
    spark, source, tmp_path, monkeypatch, kind_of_store, mishap
):
    def attempt_with_faults(rows, step):
        from paysift.sources.transfer import _attempt

        attempted_rows = []

        def run_step_with_fault(row):
            if mishap == "lost task":
                step(row)
            elif row not in attempted_rows:
                attempted_rows.append(row)
                raise OSError("made-up slowdown of the store")
            return step(row)

        return _attempt(rows, run_step_with_fault)

    monkeypatch.setattr(transfer, "_attempt", attempt_with_faults)
    destination = write_tree(
        tmp_path / "copy", {"large.bin": bytes(len(LARGE_PAYLOAD))}
    )
    assert (
        collect_statuses(
            copy_files(spark, source, destination, range_bytes=16_000)
        ).keys()
        == FILES.keys()
    )
    assert read_tree(destination) == FILES


def test_stale_copy_does_not_mask_failed_concatenation(
    spark, source, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        transfer,
        "open_store",
        lambda spark, folder: stores.Store(fs.LocalFileSystem(), str(folder)),
    )
    monkeypatch.setattr(
        stores.Storage, "concatenate", lambda storage, parts, target: None
    )
    destination = write_tree(
        tmp_path / "copy", {"large.bin": LARGE_PAYLOAD[:-1] + b"?"}
    )
    with pytest.raises(TransferError, match="1 of the files .* large.bin"):
        copy_files(spark, source, destination, range_bytes=30_000)


def test_unselected_files_do_not_launch_tasks(spark, source, tmp_path):
    task_counts = count_tasks_per_job(
        spark,
        lambda: copy_files(
            spark, source, tmp_path / "copy", ["plain.txt"], range_bytes=100
        ),
    )
    assert max(task_counts) <= spark.sparkContext.defaultParallelism


def test_overwrite_removes_stale_checksum_sidecar(spark, tmp_path):
    spark.range(1, numPartitions=1).selectExpr("'old'").write.text(
        str(tmp_path / "copy")
    )
    (part_file,) = (tmp_path / "copy").glob("part-*")
    copy_files(
        spark,
        write_tree(tmp_path / "source", {part_file.name: b"new\n"}),
        tmp_path / "copy",
    )
    assert_same_rows(spark.read.text(str(tmp_path / "copy")), [("new",)])


def test_audit_detects_content_mismatches(spark, source, tmp_path):
    changed_files = {
        "large.bin": LARGE_PAYLOAD[:-1] + b"?",
        "stray.gz": b"not gzip at all",
    }
    destination = write_tree(tmp_path / "copy", FILES | changed_files)
    decompressed_files = FILES | changed_files | {"packed.txt.gz": b"4,5\n" * 10}
    summaries = {
        path: (len(content), zlib.crc32(content))
        for path, content in decompressed_files.items()
    }
    summaries["stray.gz"] = None, None
    expected = [
        (path, len(stored_bytes), *summaries[path], path not in changed_files)
        for path, stored_bytes in read_tree(destination).items()
    ]
    assert_same_rows(audit_copy(spark, source, destination, range_bytes=7000), expected)


@given(st.binary(), st.binary())
def test_combine_crc32_matches_checksum_of_concatenated_ranges(first, second):
    assert combine_crc32(
        zlib.crc32(first), zlib.crc32(second), len(second)
    ) == zlib.crc32(first + second)


def test_viewfs_mount_resolves_to_backing_store(spark, source, configure):
    configure(
        {
            "fs.viewfs.mounttable.here.link./raw": source.as_uri(),
            "fs.viewfs.impl.disable.cache": True,
        }
    )
    assert list_objects(spark, "viewfs://here/raw/deep").n_files == 3


def test_s3_store_uses_hadoop_configuration(spark, configure, monkeypatch):
    s3a_config = {
        "fs.s3a.access.key": "made-up",
        "fs.s3a.secret.key": "made-up too",
        "fs.s3a.endpoint.region": "eu-west-1",
    }
    configure(
        s3a_config
        | {
            "fs.s3a.endpoint": "other.invalid",
            "fs.s3a.bucket.logs.endpoint": "store.invalid",
        }
    )
    monkeypatch.setattr(
        stores.Storage,
        "resolved",
        lambda storage, folder: (folder.split(":")[0], "logs", "/raw"),
    )
    store = stores.open_store(spark, "s3a://logs/raw")
    (options,) = store.files.__reduce__()[1]
    assert (type(store), store.locate("a.txt")) == (
        stores.ObjectStore,
        "logs/raw/a.txt",
    )
    assert (options["endpoint_override"], options["access_key"]) == (
        "store.invalid",
        "made-up",
    )
    with pytest.raises(ValueError, match="no file system for ftp"):
        stores.open_store(spark, "ftp://logs/raw")
