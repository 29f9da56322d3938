"""Tests for table updates: resent files, upserts, rebuilds and quarantine."""

import re
from datetime import timedelta

import pytest
from pyspark.sql.functions import dayofmonth, lit

from paysift.jobs import deliveries, exports
from paysift.plans import cleaning, inputs, storing
from paysift.plans.definitions import RECORD_CTES
from paysift.sources import versioned
from paysift.sources.tables import SCHEMAS, create_local_dataframe, read_table
from paysift.sources.versioned import Partitioning, VersionedTable
from tests.awkward import START, make_line
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.stored import get_modification_times, stop_before_commit


def create_delivery_df(spark, day: int, files: dict[str, list[str]]):
    rows = [
        (name, START + timedelta(days=day), line)
        for name, lines in files.items()
        for line in lines
    ]
    return create_local_dataframe(spark, rows, SCHEMAS["tx_resent_lines"])


def make_reversed_deliveries_with_duplicates(spark, data_dir):
    resent_df = read_table(spark, data_dir, "tx_resent_lines")
    is_first_day = dayofmonth("delivered_at") == 2
    return [
        resent_df.filter(~is_first_day),
        resent_df.filter(is_first_day),
        inputs.read_raw_lines(spark, data_dir),
        resent_df,
    ]


@pytest.mark.parametrize("broadcast_limit", [10**6, -1])
def test_merge_rewrites_only_affected_partitions(
    spark, tmp_path, configure, broadcast_limit
):
    configure({"spark.paysift.broadcastLimitBytes": broadcast_limit})
    schema = "id bigint, tag string, n int"
    table = VersionedTable(spark, tmp_path, Partitioning.by_range("id", width=10))
    table.merge(
        create_local_dataframe(
            spark, [(1, None, 1), (2, "a", 1), (15, "a", 1)], schema
        ),
        ["id", "tag"],
        step=1,
    )
    snapshot_df = table.read()
    unchanged_folders = table.folders([1])

    table.merge(
        create_local_dataframe(spark, [(1, None, 2), (-3, "a", 2)], schema),
        ["id", "tag"],
        other="x",
    )
    assert_same_rows(
        table.read(), [(1, None, 2), (2, "a", 1), (15, "a", 1), (-3, "a", 2)]
    )
    assert_same_rows(snapshot_df, [(1, None, 1), (2, "a", 1), (15, "a", 1)])
    assert table.folders([1]) == unchanged_folders
    assert table.notes() == {"step": 1, "other": "x"}


def test_repeated_appends_trigger_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versioned, "_MAX_PIECES", 3)
    table = VersionedTable(spark, tmp_path)
    for i in range(5):
        table.append(spark.range(i, i + 1))
    assert len(table.folders()) == 2
    assert_same_rows(table.read(), [(i,) for i in range(5)])


def test_many_shuffle_partitions_do_not_produce_one_file_per_task(
    spark, tmp_path, configure
):
    configure({"spark.sql.shuffle.partitions": 40})
    table = VersionedTable(spark, tmp_path, Partitioning.by_range("id", width=500))
    table.overwrite(spark.range(1_000).repartition(40))
    assert len(table.read().inputFiles()) == 2


def test_table_rejects_read_before_commit_and_mismatched_partitioning(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        VersionedTable(spark, tmp_path).read()
    VersionedTable(spark, tmp_path).append(spark.range(3))
    with pytest.raises(ValueError, match="partitioned by"):
        VersionedTable(spark, tmp_path, Partitioning.by_range("id")).append(
            spark.range(3)
        )


def test_resent_file_replaces_only_its_own_rows(spark, tmp_path):
    table = deliveries.replace_files(
        create_delivery_df(
            spark, 1, {"a": [make_line(1)], "b": [make_line(2)], "c": [make_line(3)]}
        ),
        tmp_path,
    )
    unchanged_folders = table.folders(["c"])
    resent_df = create_delivery_df(
        spark,
        3,
        {
            "a": [make_line(4), make_line(4)],
            "b": ["ERROR export failed"],
            "d": [make_line(5)],
        },
    )
    deliveries.replace_files(resent_df, tmp_path)
    assert_same_rows(
        table.read().select("source_file", "transaction_id"),
        [("a", 4), ("a", 4), ("c", 3), ("d", 5)],
    )
    assert table.folders(["c"]) == unchanged_folders

    mtimes_before = get_modification_times(tmp_path)
    deliveries.replace_files(resent_df, tmp_path)
    deliveries.replace_files(
        create_delivery_df(spark, 2, {"b": [make_line(6)]}), tmp_path
    )
    assert get_modification_times(tmp_path) == mtimes_before


def test_replace_files_is_order_independent(spark, awkward_dir, tmp_path):
    for delivery_df in make_reversed_deliveries_with_duplicates(spark, awkward_dir):
        table = deliveries.replace_files(delivery_df, tmp_path)
    assert_matches_sql(table.read(), storing.REPLACE_RESENT_FILES_SQL, awkward_dir)


def test_transaction_merge_is_order_independent(spark, awkward_dir, tmp_path):
    transactions = deliveries.KeyedTransactions(spark, tmp_path)
    for delivery_df in make_reversed_deliveries_with_duplicates(spark, awkward_dir):
        transactions.merge(delivery_df)
    assert_matches_sql(
        transactions.read(), storing.UPSERT_RESENT_TRANSACTIONS_SQL, awkward_dir
    )

    null_id_df = (
        transactions.without_id.read().filter("delivered_at IS NULL").select("raw_line")
    )
    null_id_sql = (
        f"WITH {RECORD_CTES} SELECT raw_line FROM clean WHERE transaction_id IS NULL"
    )
    assert_matches_sql(null_id_df, null_id_sql, awkward_dir)


@pytest.fixture
def shuffles(monkeypatch) -> list[list[str]]:
    """Record the shuffle types in the plan of each transactions table write, last shuffle first."""
    original_commit = VersionedTable._commit
    shuffles_per_write = []

    def record_shuffles_and_commit(
        table: VersionedTable, partitioned_df, *args
    ) -> None:
        if table.path.endswith("table"):
            shuffles_per_write.append(
                re.findall(
                    r"\bExchange (\w+)",
                    partitioned_df._jdf.queryExecution().executedPlan().toString(),
                )
            )
        original_commit(table, partitioned_df, *args)

    monkeypatch.setattr(VersionedTable, "_commit", record_shuffles_and_commit)
    return shuffles_per_write


@pytest.mark.parametrize("broadcast_limit", [1_000, -1])
def test_large_delivery_is_merged_in_one_shuffle(
    spark, tmp_path, configure, shuffles, broadcast_limit
):
    configure(
        {
            "spark.paysift.broadcastLimitBytes": broadcast_limit,
            "spark.sql.shuffle.partitions": 40,
        }
    )
    original_ids = range(-300, 900)
    corrected_ids = [*range(100, 400, 2), 2**31 - 1]
    transactions = deliveries.KeyedTransactions(spark, tmp_path)
    transactions.merge(
        create_delivery_df(
            spark, 1, {"a": [make_line(tx_id, amount=10) for tx_id in original_ids]}
        )
    )
    transactions.merge(
        create_delivery_df(
            spark, 2, {"a": [make_line(tx_id, amount=11) for tx_id in corrected_ids]}
        )
    )

    expected = dict.fromkeys(original_ids, 10.0) | dict.fromkeys(corrected_ids, 11.0)
    assert_same_rows(
        transactions.read().select("transaction_id", "tx_amount"),
        list(expected.items()),
    )
    assert shuffles == [["rangepartitioning"]] * 2


def test_merge_combines_only_changed_blocks(spark, tmp_path, configure):
    configure({"spark.paysift.broadcastLimitBytes": 1_000})
    table = VersionedTable(spark, tmp_path, Partitioning.by_range("id"))
    table.overwrite(spark.range(2_000).withColumn("is_combined", lit(False)))
    changes_df = spark.range(300, 600).withColumn("is_combined", lit(False))
    table.merge(
        changes_df,
        ["id"],
        lambda df: df.select("id").distinct().withColumn("is_combined", lit(True)),
    )
    assert_same_rows(table.read(), [(i, 256 <= i < 768) for i in range(2_000)])


def test_skewed_id_is_deduplicated_before_range_partitioning(
    spark, tmp_path, monkeypatch, shuffles
):
    monkeypatch.setattr(versioned, "_CROWDED_BLOCK_ROWS", 20)
    transactions = deliveries.KeyedTransactions(spark, tmp_path)
    transactions.merge(
        create_delivery_df(
            spark,
            1,
            {
                "a": [
                    make_line(2, amount=5),
                    *(make_line(1, amount=amount) for amount in range(10, 60)),
                ]
            },
        )
    )
    assert_same_rows(
        transactions.read().select("transaction_id", "tx_amount"), [(1, 59.0), (2, 5.0)]
    )
    assert shuffles == [["rangepartitioning", "hashpartitioning"]]


def test_interrupted_merge_preserves_previous_version(spark, tmp_path):
    transactions = deliveries.KeyedTransactions(spark, tmp_path)
    transactions.merge(
        create_delivery_df(
            spark, 1, {"a": [make_line(1, amount=10), make_line(2, amount=20)]}
        )
    )
    corrected_df = create_delivery_df(
        spark, 2, {"a": [make_line(1, amount=11), make_line("x", amount=5)]}
    )
    with stop_before_commit(within="/table/"):
        transactions.merge(corrected_df)
    assert_same_rows(
        transactions.read().select("transaction_id", "tx_amount"),
        [(1, 10.0), (2, 20.0)],
    )

    transactions.merge(corrected_df)
    assert_same_rows(
        transactions.read().select("transaction_id", "tx_amount"),
        [(1, 11.0), (2, 20.0)],
    )
    assert transactions.without_id.read().count() == 1


def test_monthly_rebuild_is_idempotent_and_drops_stale_partitions(
    spark, awkward_dir, tmp_path
):
    raw_df = inputs.read_raw_records(spark, awkward_dir)
    exports.store_by_event_month(
        raw_df.withColumn("tx_datetime", lit("1999-01-01 00:00:00")), tmp_path
    )
    exports.store_by_event_month(raw_df, tmp_path)
    stored_df = exports.store_by_event_month(raw_df, tmp_path).read()
    assert_matches_sql(
        exports.compute_monthly_totals(stored_df),
        storing.WRITE_BY_EVENT_MONTH_SQL,
        awkward_dir,
    )


def test_quarantine_accepts_exactly_the_clean_records(spark, awkward_dir, tmp_path):
    accepted_df, _ = exports.quarantine(
        inputs.read_raw_lines(spark, awkward_dir), tmp_path
    )
    assert_matches_sql(accepted_df, cleaning.CLEAN_TRANSACTIONS_SQL, awkward_dir)


def test_quarantine_raises_on_row_count_mismatch(
    spark, awkward_dir, tmp_path, monkeypatch
):
    original_judge_lines = exports.judge_lines
    monkeypatch.setattr(
        exports,
        "judge_lines",
        lambda lines_df: original_judge_lines(lines_df.filter("raw_line <> ''")),
    )
    with pytest.raises(RuntimeError, match="do not add up"):
        exports.quarantine(inputs.read_raw_lines(spark, awkward_dir), tmp_path)
