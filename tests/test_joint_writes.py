"""Test concurrent writes: one job is blocked mid-write while another commits or fails in the same directory."""

import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, format_string, lit

from paysift.operators.cleaning import judge_lines
from paysift.sources.runs import RunSnapshot
from tests.awkward import make_line
from tests.comparing import assert_same_rows

TIMEOUT_SECONDS = 120


def create_records_df(ids_df, prefix: str):
    """Create one record per ID, with ``<prefix>0.txt`` or ``<prefix>1.txt`` as its source file."""
    source_file = format_string(f"{prefix}%d.txt", col("id") % 2)
    return judge_lines(
        ids_df.select(
            source_file.alias("source_file"), lit(make_line()).alias("raw_line")
        )
    )


def create_df_with_blocked_task(spark, signal_file: Path):
    """Create a four-row DataFrame whose second task blocks until ``signal_file`` exists."""
    polls = range(TIMEOUT_SECONDS * 20)

    def wait_for_signal(batches):
        for batch in batches:
            for _ in polls:
                if batch["id"][0].as_py() == 0 or signal_file.exists():
                    break
                time.sleep(0.05)
            yield batch

    return spark.range(0, 4, 1, 2).mapInArrow(wait_for_signal, "id bigint")


@pytest.mark.parametrize("neighbour_fails", [False, True])
def test_committed_task_output_survives_concurrent_job(
    spark, tmp_path, caplog, neighbour_fails
):
    snapshot = RunSnapshot(spark, tmp_path / "out", datetime(2024, 2, 1))
    signal_file = tmp_path / "gate"

    def write_records(ids_df, prefix: str) -> None:
        file_names = [f"{prefix}0.txt", f"{prefix}1.txt"]
        snapshot.write_files(
            create_records_df(ids_df, prefix),
            lit(True),
            file_names,
            lambda *counts: counts,
        )

    concurrent_df = spark.range(0, 4, 1, 1)
    if neighbour_fails:
        concurrent_df = concurrent_df.filter(
            assert_true(col("id") < 3, "failed on purpose").isNull()
        )

    with ThreadPoolExecutor(1) as pool:
        blocked_write = pool.submit(
            write_records, create_df_with_blocked_task(spark, signal_file), "a"
        )
        deadline = time.monotonic() + TIMEOUT_SECONDS
        try:
            while not any(Path(snapshot.folder).glob("_temporary/*/task_*")):
                assert time.monotonic() < deadline and not blocked_write.done()
                time.sleep(0.05)
            with (
                pytest.raises(PySparkException, match="on purpose")
                if neighbour_fails
                else nullcontext()
            ):
                write_records(concurrent_df, "b")
            assert not any(Path(snapshot.folder).glob("source=a*"))
        finally:
            signal_file.touch()
        blocked_write.result()

    stems = ["a0", "a1"] if neighbour_fails else ["a0", "a1", "b0", "b1"]
    assert_same_rows(
        snapshot.read().groupBy("source").count(), [(stem, 2) for stem in stems]
    )
    assert sorted(snapshot.markers()) == [[f"{stem}.txt", 2, 2] for stem in stems]
    assert ("2 of a job's 4 rows arrived" in caplog.text) == neighbour_fails
    assert not Path(snapshot.folder, "_temporary").exists()
