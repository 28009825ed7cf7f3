"""Quality reports on hand-built rows, and how often reports read the log."""

import re

import pytest

from auditlens.jobs import groups, quality, usage
from auditlens.operators import quality as Q
from auditlens.settings import ReportSettings
from helpers import events, utc


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_quality_report_counts_events_and_repeated_rows(spark):
    at = utc(2024, 3, 1)
    log = events(
        spark,
        [
            (1, at, ["/A"]),
            (1, at, ["/A"]),
            (2, at, [None, "/A", None], "Birth"),
            (2, at, [None, "/A", None], "Birth"),
            (3, at, ["", "/A", "/A"], "hidden"),
            (4, utc(2024, 12, 20, 12), []),
            (5, utc(2024, 12, 20, 13), [], "birth", "api", "ann "),
        ],
    )
    catalog = spark.createDataFrame(
        [("birth", 1, "Births", True), ("hidden", 2, "Hidden", False)],
        "dataset string, display_order int, label string, in_daily_series boolean",
    )
    report = Q.audit_quality_report(log, catalog, "2024-12-20T12:00:00Z")
    assert {r.issue: r.rows for r in report.collect()} == {
        "repeated_rows": 2,
        "unknown_dataset": 2,
        "null_group_element": 1,
        "empty_group_element": 1,
        "repeated_group_element": 1,
        "future_dated": 1,
        "padded_username": 1,
    }
    empty = Q.audit_quality_report(log.limit(0), catalog, "2024-12-20T12:00:00Z")
    assert sorted(r.rows for r in empty.collect()) == [0] * 7


def test_duplicate_ids_compare_every_column(spark):
    at = utc(2024, 3, 1)
    log = events(spark, [(1, at, ["/A", None]), (1, at, ["/A", None]), (2, at, ["/A"]), (2, at, ["/A", None]), (2, at, ["/A"]), (3, at, [])])
    assert sorted(map(tuple, Q.duplicate_audit_ids(log).collect())) == [(1, 2, True), (2, 3, False)]


@pytest.mark.parametrize("job", [quality.audit_quality_report, quality.duplicate_audit_ids])
def test_quality_reports_do_not_sort_the_log(spark, sf001, job):
    assert "SortAggregate" not in _plan(job(spark, sf001))


@pytest.mark.parametrize("job", [usage.approx_daily_active_users, usage.approx_group_users, groups.group_filtered_totals])
def test_reports_read_the_log_once_more_at_most(spark, sf001, job):
    # One read happened before the checkpoint; the plan left may hold one more.
    assert len(re.findall(r"FileScan parquet", _plan(job(spark, sf001)))) <= 1


def test_zones_off_the_whole_hour_are_refused():
    assert ReportSettings(local_tz="America/New_York").local_tz == "America/New_York"
    with pytest.raises(ValueError, match="whole hours"):
        ReportSettings(local_tz="Asia/Kolkata")
