"""The usage report's parts, derived from one hour cube, agree with the standalone queries."""

import json
import os

from pyspark.sql import functions as F

from auditlens.functions import timezones as TZ
from auditlens.jobs.params import EXAMPLE, audit, catalog
from auditlens.operators import counts as C
from auditlens.operators import grouptree as GT
from auditlens.operators import hourly as HR
from auditlens.plans import reports as R


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_parts_match_standalone_queries(spark, sf01):
    events, cat = audit(spark, sf01), catalog(spark, sf01)
    p = EXAMPLE
    window = p.window()
    parts = R.usage_report_parts(events, cat, p.start, p.end, p.as_of)
    assert _rows(parts["totals"]) == _rows(C.dataset_totals(events, window))
    assert _rows(parts["groups"]) == _rows(GT.group_tree(C.usage_by_group(events, window)))
    assert _rows(parts["datasets"]) == _rows(R.daily_series(C.daily_usage(events, window), cat))
    hourly = HR.hourly_counts(events, window)
    assert _rows(parts["hourly"]) == _rows(HR.hourly_profile(hourly, *p.day_types()))
    in_window = events.where(window.condition())
    assert parts["total"].first()["count"] == C.total_events(in_window).first()["count"]
    assert parts["dates"].count() == 61


def test_filters_reach_parts_unevenly(spark, sf01):
    events, cat = audit(spark, sf01), catalog(spark, sf01)
    p = EXAMPLE
    window = p.window()
    parts = R.usage_report_parts(
        events, cat, p.start, p.end, p.as_of, group="revenue", without_group=["/Monitoring/Uptime"]
    )
    filtered = R.filtered_count(events, window, "revenue", ["/Monitoring/Uptime"]).first()["count"]
    assert parts["total"].first()["count"] == filtered
    series_total = sum(pt.usage for r in parts["datasets"].collect() for pt in r.points)
    in_series = [r.dataset for r in cat.where("in_daily_series").collect()]
    shown = R.filtered_count(
        events.where(F.col("dataset").isin(*in_series)), window, "revenue", ["/Monitoring/Uptime"]
    ).first()["count"]
    # The daily series take both filters; only report datasets are drawn.
    assert series_total == shown
    # Totals and the group table ignore the group filters.
    assert _rows(parts["totals"]) == _rows(C.dataset_totals(events, window))
    # The hourly profile takes the include pattern in place of the client test.
    hourly = HR.hourly_counts(events, window, group="revenue")
    assert _rows(parts["hourly"]) == _rows(HR.hourly_profile(hourly, *p.day_types()))


def test_report_rows_are_json(spark, sf001):
    rep = R.usage_report(audit(spark, sf001), catalog(spark, sf001), "2024-03-01", "2024-05-01", "2024-12-20T12:00:00Z")
    parts = {r.part for r in rep.select("part").distinct().collect()}
    assert parts == {"parameters", "dates", "datasets", "groups", "totals", "total", "hourly"}
    for r in rep.collect():
        json.loads(r.body)


def test_month_to_date_window_without_start(spark, sf001):
    events = audit(spark, sf001)
    w = TZ.report_window(None, None, "Europe/London", "2024-06-06T10:00:00Z")
    assert w.start.isoformat() == "2024-05-31T23:00:00+00:00" and w.end is None
    assert os.path.isdir(sf001)
    assert events.where(w.condition()).count() >= 0


def test_json_export_writes_three_reports(spark, sf001):
    import tempfile

    target = tempfile.mkdtemp(prefix="auditlens-export-")
    paths = R.export_reports(
        audit(spark, sf001), catalog(spark, sf001), target, "2024-03-01", "2024-05-01",
        "2024-12-20T12:00:00Z",
    )
    assert set(paths) == {"usage", "dashboard", "history"}
    dash = spark.read.json(paths["dashboard"]).first()
    assert dash.customer_cost_saving == int(dash.all_time * 0.55 * 1.81 + 0.5)
    hist = spark.read.json(paths["history"]).orderBy("month").collect()
    assert [r["count"] for r in hist] == sorted(r["count"] for r in hist)
    usage = spark.read.json(paths["usage"])
    assert {r.part for r in usage.select("part").distinct().collect()} == {
        "parameters", "dates", "datasets", "groups", "totals", "total", "hourly"
    }
