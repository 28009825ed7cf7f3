"""The command-line runner writes a job's result."""

import json
import tempfile
from dataclasses import replace

import pytest

from auditlens.__main__ import find_job, main
from auditlens.jobs.params import EXAMPLE
from auditlens.jobs.usage import usage_report
from helpers import events, utc


def test_runner_writes_json(spark, sf001):
    out = tempfile.mkdtemp(prefix="auditlens-cli-") + "/dashboard"
    main(["dashboard", sf001, "--out", out, "--format", "json"])
    row = spark.read.json(out).first()
    assert row.all_time > 0 and row.customer_cost_saving > 0


def test_unknown_job_is_an_error():
    with pytest.raises(SystemExit):
        find_job("no_such_job")


def test_runner_filters_a_usage_report(spark, sf001):
    out = tempfile.mkdtemp(prefix="auditlens-cli-") + "/usage"
    window = ["--start", "2024-03-01", "--end", "2024-04-01", "--group", "revenue", "--as-of", "2024-12-20T12:00:00Z"]
    main(["usage_report", sf001, "--out", out, "--format", "json", *window])
    rows = {r.part: json.loads(r.body) for r in spark.read.json(out).where("part in ('parameters', 'total')").collect()}
    assert rows["parameters"] == {"from": "2024-03-01", "to": "2024-04-01", "current_group": "revenue", "without_group": None, "without_groups": []}
    everything = usage_report(spark, sf001, replace(EXAMPLE, end="2024-04-01")).where("part = 'total'").first()
    assert 0 < rows["total"]["count"] < json.loads(everything.body)["count"]


def _count(spark, folder, *options):
    out = tempfile.mkdtemp(prefix="auditlens-cli-") + "/count"
    main(["filtered_count", folder, "--out", out, *options])
    return spark.read.parquet(out).first()["count"]


def test_windows_may_lack_a_date(spark):
    folder = tempfile.mkdtemp(prefix="auditlens-log-")
    # The last of February, two instants of March 1 in London, one in April.
    times = [utc(2024, 2, 29, 23, 59), utc(2024, 3, 1), utc(2024, 3, 1, 12), utc(2024, 4, 2)]
    groups = [["/Team A"], ["/Team A"], ["/Team B"], ["/Team A", "/x"]]
    events(spark, [(i, t, g) for i, (t, g) in enumerate(zip(times, groups, strict=True))]).write.parquet(folder + "/audit_log.parquet")
    now = ["--as-of", "2024-03-20T12:00:00Z"]
    assert _count(spark, folder, *now) == 3
    assert _count(spark, folder, *now, "--end", "2024-03-02") == 2
    assert _count(spark, folder, "--start", "2024-02-01") == 4
    assert _count(spark, folder, "--start", "2024-02-01", "--end", "2024-03-01") == 1
    assert _count(spark, folder, *now, "--group", "team a") == 2
    assert _count(spark, folder, *now, "--group", "team", "--without-groups", "/x") == 2
    assert _count(spark, folder, *now, "--without-group", "TEAM A") == 1


@pytest.mark.parametrize("options", [["daily_usage", "x", "--group", "a"], ["group_match", "x"], ["usage_report", "x", "--without-group", "a", "--without-groups", "b"]])
def test_filters_are_applied_or_refused(options):
    with pytest.raises(SystemExit):
        main(options)
