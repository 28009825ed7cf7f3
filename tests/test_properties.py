"""Laws relating queries to each other, checked on the sf0.01 tables."""

from pyspark.sql import functions as F

from auditlens.functions import timezones as TZ
from auditlens.jobs.params import EXAMPLE, audit
from auditlens.operators import counts as C
from auditlens.operators import filters as FL
from auditlens.operators import history as H
from auditlens.operators import hourly as HR
from auditlens.sources.audit import distinct_events
from helpers import events, utc


def test_match_and_exclude_partition_the_events(spark, sf01):
    events = audit(spark, sf01)
    def ids(df):
        return {r.id for r in distinct_events(df).select("id").collect()}

    everything = ids(events)
    for pattern in ("revenue", "monitoring", "_", "{}", "%/%", "No group"):
        inc, exc = ids(FL.group_match(events, pattern)), ids(FL.group_exclude_pattern(events, pattern))
        assert inc | exc == everything and not inc & exc


def test_daily_usage_sums_to_the_window_count(spark, sf01):
    events = audit(spark, sf01)
    w = EXAMPLE.window()
    total = C.daily_usage(events, w).agg(F.sum("count")).first()[0]
    assert total == C.total_events(FL.in_window(events, w)).first()["count"]


def test_cube_sums_to_report_counts(spark, sf01):
    events = audit(spark, sf01)
    w = EXAMPLE.window()
    cube = C.usage_hour_cube(events).where(w.condition("hour_start"))
    by_dataset = {r.dataset: r["sum(count)"] for r in cube.groupBy("dataset").sum("count").collect()}
    direct = {r.dataset: r["count"] for r in C.usage_by_dataset(events, w).collect()}
    assert by_dataset == direct


def test_group_union_equals_usage_by_group(spark, sf01):
    events = audit(spark, sf01)
    w = EXAMPLE.window()
    a = sorted(tuple(r) for r in C.group_union(events, w).collect())
    b = sorted(tuple(r) for r in C.usage_by_group(events, w).collect())
    assert a == b


def test_history_ends_before_the_current_month(spark, sf01):
    events = audit(spark, sf01)
    as_of = EXAMPLE.as_of
    last = H.cumulative_usage(events, as_of).orderBy(F.desc("month")).first()
    before = C.total_events(events.where(F.col("date_time") < F.lit(TZ.utc_month_start(TZ.as_instant(as_of)))))
    assert last["count"] == before.first()["count"]
    filled = [r["count"] for r in H.cumulative_usage_filled(events, as_of).orderBy("month").collect()]
    assert filled == sorted(filled) and filled[0] == 0


def test_each_trace_has_24_points(spark, sf01):
    events = audit(spark, sf01)
    hourly = HR.hourly_counts(events, EXAMPLE.window())
    prof = HR.hourly_profile(hourly, *EXAMPLE.day_types())
    assert {r.trace: r.n for r in prof.groupBy("trace").agg(F.count(F.lit(1)).alias("n")).collect()} == {
        "weekday": 24, "weekend": 24, "average": 24
    }


def test_repartitioning_changes_nothing(spark, sf01):
    events = audit(spark, sf01)
    w = EXAMPLE.window()
    a = sorted(tuple(r) for r in C.usage_by_group(events, w).collect())
    b = sorted(tuple(r) for r in C.usage_by_group(events.repartition(13, "username"), w).collect())
    assert a == b


def test_monitoring_exclusion_is_opt_in(spark, sf01):
    events = audit(spark, sf01)
    web = FL.web_traffic(events)
    kept = FL.exclude_monitoring(web)
    dropped = web.join(kept, "id", "left_anti")
    assert dropped.where(~F.exists("groups", lambda g: g.startswith("/Monitor"))).count() == 0


def test_whole_events_are_dealt_out_before_copies_are_removed(spark):
    rows = distinct_events(events(spark, [(1, utc(2024, 3, 1), ["/A"])] * 3))
    plan = rows._jdf.queryExecution().executedPlan().toString()
    # The lowest step comes last: no task combines whole events of the files it reads.
    assert plan.rindex("Exchange hashpartitioning(id") > plan.rindex("Aggregate(")
    assert rows.count() == 1
