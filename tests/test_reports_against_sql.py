"""Check that each report with a reference SQL query returns the same columns, types and rows as that query."""

import pytest

from paysift.plans.catalog import discover_reports, get_reference_sql
from tests.comparing import assert_matches_sql

parametrize_sql_reports = pytest.mark.parametrize(
    "name",
    [name for name, report in discover_reports().items() if get_reference_sql(report)],
)


@parametrize_sql_reports
def test_matches_sql_on_sample_data(spark, sample_dir, name):
    report = discover_reports()[name]
    assert_matches_sql(report(spark, sample_dir), get_reference_sql(report), sample_dir)


@parametrize_sql_reports
def test_matches_sql_on_edge_cases_in_non_utc_time_zone_without_broadcasts(
    spark, awkward_dir, configure, no_broadcasts, name
):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    report = discover_reports()[name]
    assert_matches_sql(
        report(spark, awkward_dir), get_reference_sql(report), awkward_dir
    )
