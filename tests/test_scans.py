"""Tests for the number of times each job scans its raw input."""

from datetime import datetime

import pytest
from pyspark.sql.functions import col, format_string

from paysift import Trim, clean_files, read_transactions
from paysift.jobs import cleaning_run
from paysift.jobs.exports import quarantine
from paysift.operators import lookups
from paysift.operators.cleaning import clean_transactions
from paysift.operators.clipping import clip_amounts
from paysift.operators.identifiers import id_uniqueness
from paysift.operators.outliers import score_outliers
from paysift.operators.parsing import parse_records
from paysift.operators.profiling import field_quartiles
from paysift.plans import inputs
from paysift.sources.text import read_folder
from tests.awkward import make_line, write_files
from tests.comparing import assert_same_rows
from tests.test_iterations import reference_clipping_stats

N_LINES = 400


class RowCounter:
    """Counts the rows that pass through a DataFrame, over all jobs that use it."""

    def __init__(self, spark):
        self._rows = spark.sparkContext.accumulator(0)

    def watch(self, df):
        accumulator = self._rows

        def count_rows(batches):
            for batch in batches:
                accumulator.add(len(batch))
                yield batch

        return df.mapInArrow(count_rows, df.schema)

    def scans(self, n_rows: int = N_LINES) -> float:
        return self._rows.value / n_rows


@pytest.fixture
def meter(spark):
    return RowCounter(spark)


@pytest.fixture
def folder(tmp_path):
    lines = [make_line(i, amount=i % 90 or "n/a") for i in range(N_LINES)]
    return write_files(tmp_path / "raw", {"a.txt": lines[:300], "b.txt": lines[300:]})


@pytest.mark.parametrize(
    "trim, scans", [(None, 1), (Trim(), 2), (Trim(relative_error=0.01), 2)]
)
def test_clean_files_scans_once_without_trim_and_twice_with_trim(
    spark, folder, tmp_path, meter, monkeypatch, trim, scans
):
    monkeypatch.setattr(
        cleaning_run,
        "read_transactions",
        lambda *args: meter.watch(read_transactions(*args)),
    )
    run = clean_files(
        spark, folder, None, tmp_path / "out", datetime(2024, 2, 1), trim=trim
    )
    assert meter.scans() == scans
    assert [outcome.rows_in for outcome in run.outcomes()] == [300, 100]


def test_trim_bounds_are_checkpointed_once(spark, folder, monkeypatch):
    original_checkpoint = lookups.checkpoint
    checkpointed_dfs = []
    monkeypatch.setattr(
        lookups,
        "checkpoint",
        lambda df: checkpointed_dfs.append(df) or original_checkpoint(df),
    )
    clean_transactions(read_transactions(spark, folder), Trim()).count()
    assert len(checkpointed_dfs) == 1


def test_id_uniqueness_scans_once(spark, folder, meter):
    assert len(id_uniqueness(meter.watch(read_folder(spark, folder))).collect()) == 3
    assert meter.scans() == 1


def test_quarantine_scans_once(spark, folder, tmp_path, meter):
    result = quarantine(meter.watch(read_folder(spark, folder)), tmp_path / "out")
    assert (result.accepted.count(), result.rejected.count(), meter.scans()) == (
        395,
        5,
        1,
    )
    with pytest.raises(FileExistsError):
        quarantine(read_folder(spark, folder), tmp_path / "out")


def test_clipping_scans_once_when_multiple_cutoffs_fall_inside_bins(
    spark, tmp_path, meter
):
    amounts = [round(3000 + 0.3 * 1.012**i, 2) for i in range(N_LINES)] + [
        3000.3
    ] * 2000
    folder = write_files(
        tmp_path / "raw", {"a.txt": [make_line(amount=amount) for amount in amounts]}
    )
    result_df = clip_amounts(parse_records(meter.watch(read_folder(spark, folder))))
    assert_same_rows(result_df, [("a.txt", *reference_clipping_stats(amounts))])
    assert meter.scans(len(amounts)) == 1 and reference_clipping_stats(amounts)[-1] == 8


def test_score_outliers_scans_twice(spark, sample_dir, meter):
    payments_df = inputs.read_payments(spark, sample_dir)
    assert meter.scans(score_outliers(meter.watch(payments_df)).count()) == 2


def test_quantile_sketches_stay_accurate_when_partitions_exceed_fan_in(
    spark, monkeypatch
):
    monkeypatch.setattr("paysift.operators.summaries._FAN_IN", 4)
    n = 400_000
    lines_df = spark.range(0, n, 1, 40).select(
        format_string("%d,x", col("id") * 7 % n).alias("raw_line")
    )
    quartiles_df = field_quartiles(parse_records(lines_df))
    assert (
        "Coalesce" not in quartiles_df._jdf.queryExecution().executedPlan().toString()
    )
    id_stats = quartiles_df.filter("field_name = 'tranaction_id'").first()
    assert list(id_stats[1:]) == pytest.approx(
        [n, n / 4, n / 2, 3 * n / 4], abs=n / 10_000
    )
