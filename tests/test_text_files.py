"""Tests for listing, reading and copying raw files. The unusual file names and corrupt lines are synthetic."""

import gzip
from pathlib import Path

import pytest

from paysift import read_transactions
from paysift.jobs.inspection import profile_folder
from paysift.sources.tables import create_local_dataframe
from paysift.sources.text import build_file_manifest, get_file_sizes, read_folder
from paysift.sources.transfer import copy_files, write_lines
from tests.awkward import make_line, write_files
from tests.comparing import assert_same_rows
from tests.stored import read_tree, count_tasks_per_job

FILES = {
    "2024-03-01.txt": [make_line(), make_line(), "", "  no comma ", '"a,b",ü\t,'],
    "with space+plus%25.txt": [make_line(2)],
    "wild[1]{a,b}*.txt": [make_line(3)],
    "part-one.txt": [make_line(4)],
    "empty.txt": [],
}
LINES = [(name, line) for name, lines in FILES.items() for line in lines]


@pytest.fixture
def folder(tmp_path):
    write_files(tmp_path / "raw" / "archive", {"old.txt": [make_line(9)]})
    return write_files(
        tmp_path / "raw", {**FILES, "_SUCCESS": [], ".hidden": [make_line(8)]}
    )


def read_visible_files(folder: Path) -> dict[str, bytes]:
    return {
        path.name: path.read_bytes()
        for path in folder.iterdir()
        if path.is_file() and path.name[0] not in "._"
    }


def test_read_folder_preserves_exact_source_file_names(spark, folder):
    assert_same_rows(read_folder(spark, folder), LINES)
    assert_same_rows(
        read_folder(spark, folder, ["part-one.txt", "absent.txt"]),
        [("part-one.txt", make_line(4))],
    )
    assert read_folder(spark, folder, []).isEmpty()


def test_fields_are_split_without_quoting_or_trimming(spark, folder):
    records_df = read_transactions(spark, Path(folder, "2024-03-01.txt")).drop(
        "source_file"
    )
    assert_same_rows(
        records_df,
        [
            make_line().split(","),
            make_line().split(","),
            ['"a', 'b"', "ü\t", "", *[None] * 5],
        ],
    )


def test_manifest_reconciles_files_with_listed_names(spark, folder):
    listed_df = create_local_dataframe(
        spark, [("empty.txt",), ("absent.txt",), ("archive",)], "name string"
    )
    manifest = {
        row.source_file: row[1:]
        for row in build_file_manifest(folder, listed_df).collect()
    }
    assert manifest.keys() == {*FILES, "absent.txt", "archive"}
    assert manifest["empty.txt"] == ("empty", 0, True, True)
    assert manifest["absent.txt"] == ("absent", None, False, True)
    assert manifest["part-one.txt"] == ("part-one", len(make_line(4)) + 1, True, False)


def test_profile_includes_empty_files(spark, folder):
    profiles = {row.source_file: row for row in profile_folder(spark, folder).collect()}
    assert profiles.keys() == FILES.keys()
    assert profiles["empty.txt"][1:] == (*[0] * 9, None, None, None)
    assert profiles["2024-03-01.txt"][1:] == (
        5,
        3,
        2,
        0,
        0,
        1,
        0,
        0,
        0,
        42.5,
        42.5,
        42.5,
    )


def test_copy_preserves_names_and_bytes_and_overwrites_previous_copies(
    spark, folder, tmp_path
):
    destination = tmp_path / "not" / "yet" / "there"
    Path(folder, "foreign.txt").write_bytes(b"caf\xe9,1\r\n2\r3\n")
    copy_files(spark, folder, destination)
    assert read_visible_files(destination) == read_visible_files(Path(folder))

    write_files(Path(folder), {"part-one.txt": [], "empty.txt": [make_line(5)]})
    write_files(destination, {"unrelated.txt": [make_line(6)]})
    copy_files(spark, folder, destination)
    assert read_visible_files(destination) == read_visible_files(Path(folder)) | {
        "unrelated.txt": f"{make_line(6)}\n".encode()
    }
    assert read_folder(spark, destination, ["empty.txt", "part-one.txt"]).count() == 1


def test_multi_split_file_is_copied_as_single_file(spark, tmp_path, configure):
    files = {
        "large.txt": [make_line(i) for i in range(500)],
        "small.txt": [make_line()],
    }
    source = write_files(tmp_path / "source", files)
    destination = tmp_path / "copy"
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "4k",
            "spark.sql.files.maxRecordsPerFile": 100,
        }
    )
    assert read_folder(spark, source).rdd.getNumPartitions() > 5

    copy_files(spark, source, destination, range_bytes=4096)
    assert read_visible_files(destination) == read_visible_files(Path(source))
    assert (
        spark.read.text(str(destination)).count()
        == read_transactions(spark, destination).count()
        == 501
    )
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "4k"


def test_write_lines_merges_partitions_into_one_file_per_source(
    spark, tmp_path, many_tasks
):
    write_lines(
        create_local_dataframe(
            spark, LINES, "source_file string, raw_line string"
        ).repartition(5),
        tmp_path / "out",
    )
    assert get_file_sizes(spark, tmp_path / "out").keys() == {name for name, _ in LINES}
    assert_same_rows(read_folder(spark, tmp_path / "out"), LINES)


@pytest.mark.parametrize(
    "compression, unpack", [("none", bytes), ("gzip", gzip.decompress)]
)
def test_parallel_write_of_large_file_preserves_line_order(
    spark, tmp_path, compression, unpack
):
    lines_df = spark.range(0, 3000, 1, 12).selectExpr(
        "'deep/large' AS source_file", "string(id) AS raw_line"
    )
    task_counts = count_tasks_per_job(
        spark, lambda: write_lines(lines_df, tmp_path / "out", 1024, compression)
    )
    assert sorted(task_counts)[-2] > 4 and read_tree(tmp_path / "out").keys() == {
        "deep/large"
    }
    assert unpack((tmp_path / "out/deep/large").read_bytes()).decode().split() == list(
        map(str, range(3000))
    )


def test_copy_rejects_missing_source_and_overlapping_destination(
    spark, folder, tmp_path
):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        copy_files(spark, tmp_path / "nowhere", tmp_path / "copy")
    with pytest.raises(ValueError, match="itself"):
        copy_files(spark, folder, f"file://{folder}/")
    with pytest.raises(ValueError, match="itself"):
        copy_files(spark, folder, f"{folder}/archive")
    assert not (tmp_path / "copy").exists()
