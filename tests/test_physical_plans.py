"""Check that physical plans have the properties needed to scale to large inputs."""

import re
import tempfile
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col, lit, md5, repeat, when

from paysift import Trim, clean_transactions, read_transactions
from paysift.jobs.exports import store_by_event_month
from paysift.operators.lookups import prepare_lookup
from paysift.plans import fraud, inputs, profiling, stores
from paysift.sources.scratch import new_scratch_path
from tests.awkward import make_line, write_files


def get_final_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture
def raw(spark, tmp_path):
    raw_dir = write_files(
        tmp_path,
        {"a.txt": [make_line(amount=n) for n in range(40)], "b.txt": [make_line()]},
    )
    return read_transactions(spark, [f"{raw_dir}/a.txt", f"{raw_dir}/b.txt"])


def test_cleaning_scans_and_splits_once_without_shuffle_or_python_udfs(raw):
    plan = get_final_plan(clean_transactions(raw))
    assert plan.count("FileScan") == plan.count("split(") == 1
    assert not re.search("Exchange|Python", plan)


def test_trimming_does_not_shuffle_records(raw):
    plan = get_final_plan(clean_transactions(raw, Trim()))
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_lookup_is_broadcast_only_within_size_limit(spark, configure):
    lookup_df = spark.range(100).select("id", repeat(lit("x"), 1_000).alias("name"))
    assert "BroadcastHashJoin" in get_final_plan(
        spark.range(500).join(prepare_lookup(lookup_df), "id", "left")
    )
    configure({"spark.paysift.broadcastLimitBytes": 100_000})
    assert "SortMergeJoin" in get_final_plan(
        spark.range(500).join(prepare_lookup(lookup_df), "id", "left")
    )


def test_skew_join_is_used_when_lookup_cannot_be_broadcast(
    spark, configure, no_broadcasts
):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_df = spark.range(0, 60_000, 1, 8).withColumn(
        "key", when(col("id") % 3 == 0, -1).otherwise(col("id") % 999)
    )
    wide_df = skewed_df.withColumn("payload", md5(col("id").cast("string")))
    joined_df = wide_df.join(prepare_lookup(skewed_df.groupBy("key").count()), "key")
    assert "skew=true" in get_final_plan(joined_df)


def test_preview_applies_limit_before_shuffle(spark, sample_dir):
    plan = get_final_plan(profiling.first_rows(spark, sample_dir))
    assert re.search(r"Exchange.*WindowGroupLimit[^\n]*Partial", plan, re.DOTALL)


def test_scans_use_column_pruning_and_predicate_pushdown(spark, sample_dir):
    assert "ReadSchema: struct<tx_datetime:timestamp_ntz>" in get_final_plan(
        fraud.peak_load_by_day(spark, sample_dir)
    )
    assert re.search(
        r"PushedFilters: \[[^\]]*store_name",
        get_final_plan(stores.publish_sync_plan(spark, sample_dir)),
    )


def test_month_filter_uses_partition_pruning(spark, awkward_dir, tmp_path):
    partitioned_df = store_by_event_month(
        inputs.read_raw_records(spark, awkward_dir), tmp_path
    ).read()
    march_df = partitioned_df.filter(col("event_month") == "2024-03")
    assert re.search(r"PartitionFilters: \[[^\]]*event_month", get_final_plan(march_df))


def mock_session(master: str, checkpoint_dir: str | None) -> Mock:
    session = Mock(sparkContext=Mock(master=master))
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_scratch_path_uses_configured_checkpoint_dir():
    session = mock_session("yarn", "hdfs:///shared")
    assert new_scratch_path(session, "work").startswith("hdfs:///shared/work-")
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_scratch_path_falls_back_to_temp_dir_only_in_local_mode(tmp_path, monkeypatch):
    monkeypatch.setattr(tempfile, "tempdir", str(tmp_path))
    assert new_scratch_path(mock_session("local[8]", None), "work").startswith(
        str(tmp_path)
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(mock_session("spark://somewhere:7077", None), "work")
