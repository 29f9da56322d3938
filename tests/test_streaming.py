"""Tests that streaming jobs match batch results regardless of arrival order, batching and restarts."""

import os
import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from paysift import Trim, clean_transactions
from paysift.operators.parsing import parse_records
from paysift.plans import live
from paysift.sources import versioned
from paysift.sources.tables import create_local_dataframe, stream_table
from paysift.sources.text import read_folder
from paysift.sources.transfer import copy_files
from paysift.sources.versioned import VersionedTable
from paysift.streaming import alerts, bursts, latest, monitors, outcomes
from paysift.streaming.job import ChangeLog
from paysift.streaming.refresh import refresh_clean_table
from tests import awkward
from tests.awkward import START, make_line, write_files, write_rows
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.stored import get_modification_times, stop_before_commit

TABLES = awkward.tables()


class StreamFeeder:
    """Appends rows to streaming source tables, one file at a time."""

    def __init__(self, spark, folder: Path):
        self.spark = spark
        self.folder = folder
        self.n_files = 0

    def add(self, table: str, rows) -> None:
        self.n_files += 1
        write_rows(
            self.folder / f"{table}.parquet" / f"{self.n_files}.parquet", table, rows
        )

    def stream(self, table: str):
        return stream_table(self.spark, self.folder, table, maxFilesPerTrigger=1)


@pytest.fixture
def feed(spark, tmp_path):
    return StreamFeeder(spark, tmp_path / "feed")


def split_into_out_of_order_batches(
    rows: list[tuple], time_column_index: int | None
) -> list[list[tuple]]:
    """Split rows into three batches: up to roughly mid-range in time, the rest, then randomly sampled late rows."""
    rows = random.Random(0).sample(rows, len(rows))
    late_rows = rows[: len(rows) // 5]
    on_time_rows = rows[len(rows) // 5 :]
    if time_column_index is not None:
        on_time_rows.sort(key=lambda row: row[time_column_index])
    return [
        on_time_rows[: len(on_time_rows) // 2],
        on_time_rows[len(on_time_rows) // 2 :],
        late_rows,
    ]


def run_with_restart(
    feed: StreamFeeder, table: str, create_job, stop_within: str = "/table/"
):
    """Process the first batch, interrupt the second just before a commit, then restart and process the rest."""
    first_batch, second_batch, third_batch = split_into_out_of_order_batches(
        TABLES[table], 7 if table == "payments" else None
    )
    feed.add(table, first_batch)
    create_job().catch_up()
    feed.add(table, second_batch)
    with stop_before_commit(within=stop_within):
        create_job().catch_up()
    feed.add(table, third_batch)
    return create_job().catch_up()


def make_payment(minutes: float, customer=1, terminal=1, scenario=0) -> tuple:
    event_time = START + timedelta(minutes=minutes)
    return 1, event_time, customer, terminal, 10.0, 0, scenario, event_time


@pytest.mark.parametrize(
    "build, table, sql",
    [
        (monitors.defect_monitor, "tx_lines", live.STREAM_DEFECT_MONITOR_SQL),
        (monitors.customer_profiles, "payments", live.STREAM_CUSTOMER_PROFILES_SQL),
        (alerts.terminal_alerts, "payments", live.STREAM_TERMINAL_ALERTS_SQL),
        (bursts.customer_bursts, "payments", live.STREAM_CUSTOMER_BURSTS_SQL),
    ],
    ids=["defects", "profiles", "alerts", "bursts"],
)
def test_restart_does_not_lose_or_duplicate_rows(feed, tmp_path, build, table, sql):
    result_df = run_with_restart(
        feed, table, lambda: build(feed.stream(table), tmp_path / "job")
    )
    assert_matches_sql(result_df, sql, feed.folder)


def test_latest_payments_recover_after_restart_and_quarantine_null_ids(
    spark, feed, tmp_path
):
    job_dir = tmp_path / "job"
    result_df = run_with_restart(
        feed,
        "payments",
        lambda: latest.latest_payments(feed.stream("payments"), job_dir),
    )
    assert_matches_sql(result_df, live.STREAM_LATEST_PAYMENTS_SQL, feed.folder)
    null_id_df = VersionedTable(spark, job_dir / latest.WITHOUT_ID_TABLE).read()
    assert_matches_sql(
        null_id_df, "FROM payments WHERE transaction_id IS NULL", feed.folder
    )


def test_hourly_totals_recover_after_restart_and_divert_late_rows(
    spark, feed, tmp_path
):
    job_dir = tmp_path / "job"
    result_df = run_with_restart(
        feed,
        "payments",
        lambda: monitors.hourly_fraud_totals(feed.stream("payments"), job_dir),
    )
    assert_matches_sql(result_df, live.STREAM_HOURLY_FRAUD_TOTALS_SQL, feed.folder)
    diverted_sql = """SELECT *, CASE WHEN tx_datetime IS NULL THEN 'no_time' ELSE 'late' END AS reason FROM payments
                  WHERE tx_datetime IS NULL OR received_at > tx_datetime + INTERVAL 24 HOUR"""
    assert_matches_sql(
        spark.read.parquet(str(job_dir / monitors.DIVERTED_TABLE)),
        diverted_sql,
        feed.folder,
    )


def test_late_payment_merges_two_bursts_across_partitions(feed, tmp_path):
    def create_job():
        return bursts.customer_bursts(
            feed.stream("payments"), tmp_path / "job", period=timedelta(minutes=15)
        )

    feed.add(
        "payments", [make_payment(minute) for minute in (0, 10, 20, 40, 50, 60, 200)]
    )
    assert create_job().catch_up().count() == 2
    feed.add("payments", [make_payment(30, terminal=2)])
    feed.add("payments", [(1, None, 1, 1, 10.0, 0, 0, START)])
    assert_same_rows(
        create_job().catch_up(), [(1, START, START + timedelta(minutes=60), 7, 70.0, 2)]
    )


def test_later_payments_retract_alerts(feed, tmp_path):
    def create_job():
        return alerts.terminal_alerts(
            feed.stream("payments"), tmp_path / "job", period=timedelta(days=2)
        )

    feed.add("payments", [make_payment(0, scenario=1)] * 3)
    assert create_job().catch_up().count() == 7
    feed.add("payments", [make_payment(5 * 24 * 60)] * 13)
    assert sorted(
        (START - row.span_start).days for row in create_job().catch_up().collect()
    ) == [2, 3, 4, 5, 6]


@pytest.mark.parametrize(
    "ahead, behind", [("payments", "tx_scores"), ("tx_scores", "payments")]
)
def test_outcomes_are_independent_of_stream_arrival_order(
    feed, tmp_path, ahead, behind
):
    def create_job():
        return outcomes.score_outcomes(
            feed.stream("payments"), feed.stream("tx_scores"), tmp_path / "job"
        )

    first_batch, *remaining_batches = split_into_out_of_order_batches(
        TABLES[behind], 7 if behind == "payments" else 2
    )
    feed.add(ahead, TABLES[ahead])
    feed.add(behind, first_batch)
    create_job().catch_up()
    for batch in remaining_batches:
        feed.add(behind, batch)
    with stop_before_commit(within="/table/"):
        create_job().catch_up()
    assert_matches_sql(
        create_job().catch_up(), live.STREAM_SCORE_OUTCOMES_SQL, feed.folder
    )


def test_score_joins_to_payment_from_previous_period(feed, tmp_path):
    def create_job():
        streams = feed.stream("payments"), feed.stream("tx_scores")
        return outcomes.score_outcomes(
            *streams, tmp_path / "job", period=timedelta(hours=1)
        )

    feed.add("payments", [make_payment(59.5)])
    feed.add("tx_scores", [])
    assert [row.lag_ms for row in create_job().catch_up().collect()] == [None]
    feed.add("tx_scores", [(1, "sharp", START + timedelta(minutes=60.5), 0.5)])
    assert [row.lag_ms for row in create_job().catch_up().collect()] == [60_000]


def count_stored_rows(folder: Path) -> int:
    return sum(
        pq.read_metadata(path).num_rows for path in folder.rglob("part-*.parquet")
    )


@pytest.mark.parametrize(
    "build, sql, most_rows",
    [
        (latest.latest_payments, live.STREAM_LATEST_PAYMENTS_SQL, 1),
        (bursts.customer_bursts, live.STREAM_CUSTOMER_BURSTS_SQL, 2),
        (alerts.terminal_alerts, live.STREAM_TERMINAL_ALERTS_SQL, 8),
        (outcomes.score_outcomes, live.STREAM_SCORE_OUTCOMES_SQL, 2),
    ],
    ids=["latest", "bursts", "alerts", "outcomes"],
)
def test_late_row_writes_only_affected_rows(feed, tmp_path, build, sql, most_rows):
    def create_job():
        tables = (
            ["payments", "tx_scores"]
            if build is outcomes.score_outcomes
            else ["payments"]
        )
        return build(*map(feed.stream, tables), tmp_path / "job")

    feed.add(
        "payments",
        [(i, *make_payment(i, i // 3, i % 50, i % 3)[1:]) for i in range(20_000)],
    )
    feed.add("tx_scores", [])
    create_job().catch_up()
    n_rows_before = count_stored_rows(tmp_path / "job")
    feed.add("payments", [make_payment(1.5, customer=0)])
    assert_matches_sql(create_job().catch_up(), sql, feed.folder)
    assert 0 < count_stored_rows(tmp_path / "job") - n_rows_before <= most_rows


def test_change_log_is_compacted_when_fragmented(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versioned, "_MAX_PIECES", 3)
    snapshots = [
        [(1, "a"), (None, "b")],
        [(1, "c"), (None, "b")],
        [(None, None)],
        [(None, None), (2, "d")],
    ]
    snapshot_dfs = [
        create_local_dataframe(spark, rows, "key int, value string")
        for rows in snapshots
    ]
    change_log = ChangeLog(
        snapshot_dfs[0], tmp_path / "log", ["key"], versioned.Partitioning.whole()
    )
    for batch_id, snapshot_df in enumerate(snapshot_dfs):
        change_log.update(change_log.read(), snapshot_df, batch_id)
        assert_same_rows(change_log.read(), snapshot_df)
    change_log.update(change_log.read(), snapshot_dfs[0], len(snapshot_dfs) - 1)
    assert_same_rows(change_log.read(), snapshot_dfs[-1])
    assert change_log.table.read().count() == 2


@pytest.mark.parametrize(
    "build",
    [
        monitors.customer_profiles,
        latest.latest_payments,
        alerts.terminal_alerts,
        bursts.customer_bursts,
    ],
)
def test_empty_source_produces_empty_table(feed, tmp_path, build):
    (feed.folder / "payments.parquet").mkdir(parents=True)
    assert build(feed.stream("payments"), tmp_path / "job").catch_up().isEmpty()


def test_running_job_processes_new_files(feed, tmp_path):
    feed.add("payments", [make_payment(0)])
    job = monitors.customer_profiles(feed.stream("payments"), tmp_path / "job")
    (query,) = job.start("100 milliseconds")
    try:
        feed.add("payments", [make_payment(1)])
        query.processAllAvailable()
    finally:
        query.stop()
    assert job.read().first().n_payments == 2


def test_refresh_is_incremental_and_recovers_after_interruption(
    spark, tmp_path, configure
):
    input_dir = tmp_path / "inbox"
    table_dir = tmp_path / "table"

    def refresh():
        return refresh_clean_table(spark, input_dir, table_dir, tmp_path / "progress")

    write_files(input_dir, {})
    assert refresh().isEmpty()
    write_files(
        input_dir,
        {
            "a.txt": [make_line(amount=n) for n in range(1, 101)],
            "part-1.txt": [make_line()],
            "c.txt": [""],
        },
    )
    assert refresh().count() == 92
    mtimes_before = get_modification_times(table_dir)
    assert (
        refresh().count() == 92 and get_modification_times(table_dir) == mtimes_before
    )

    configure({"spark.sql.files.maxPartitionBytes": "2k"})
    copy_files(
        spark,
        write_files(
            tmp_path / "sent",
            {"b.txt": [make_line(amount=n) for n in range(1001, 1101)]},
        ),
        input_dir,
    )
    write_files(input_dir, {"years-old.txt": [make_line()]})
    os.utime(input_dir / "years-old.txt", (0, 0))
    with stop_before_commit():
        refresh()
    assert_same_rows(
        refresh(),
        clean_transactions(parse_records(read_folder(spark, input_dir)), Trim()),
    )
    assert get_modification_times(table_dir).items() >= mtimes_before.items()


def test_backlog_is_batched_by_whole_files_and_interruption_keeps_committed_batches(
    spark, tmp_path
):
    line_counts = {"a.txt": 20, "b.txt": 20, "large.txt": 100, "c.txt": 20}
    files = {
        name: [make_line(amount=100 + i) for i in range(n_lines)]
        for name, n_lines in line_counts.items()
    }
    input_dir = write_files(tmp_path / "inbox", files)
    table_dir = tmp_path / "table"
    for mtime, name in enumerate(line_counts):
        os.utime(f"{input_dir}/{name}", (mtime, mtime))

    def refresh():
        batch_bytes = 2 * os.path.getsize(f"{input_dir}/a.txt")
        return refresh_clean_table(
            spark,
            input_dir,
            table_dir,
            tmp_path / "progress",
            bytes_per_batch=batch_bytes,
        )

    with stop_before_commit(number=3):
        refresh()
    assert VersionedTable(spark, table_dir).partitions() == [
        "a.txt",
        "b.txt",
        "large.txt",
    ]
    committed_folders = VersionedTable(spark, table_dir).folders()
    assert_same_rows(
        refresh(),
        clean_transactions(parse_records(read_folder(spark, input_dir)), Trim()),
    )
    assert set(VersionedTable(spark, table_dir).folders()) > set(committed_folders)
