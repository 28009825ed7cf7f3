"""Loading, JDBC range splits, approximate counts and the shape of physical plans."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from auditlens.jobs import events as EJ
from auditlens.jobs import groups as GJ
from auditlens.jobs import quality as QJ
from auditlens.jobs import usage as UJ
from auditlens.operators import counts as C
from auditlens.operators import filters as FL
from auditlens.sources.audit import SchemaMismatch, check_audit_schema, load_audit_exports, read_audit, read_event_table
from auditlens.sources.jdbc import id_boundaries, id_range_predicates


def test_schema_is_enforced_not_coerced(spark):
    wrong = spark.createDataFrame([(1, "x")], "id long, date_time string")
    with pytest.raises(SchemaMismatch):
        check_audit_schema(wrong)


def test_export_load_is_stable_under_rerun_and_order(spark, sf001):
    path = os.path.join(sf001, "audit_log.parquet")
    target = tempfile.mkdtemp(prefix="auditlens-load-")
    first = sorted(load_audit_exports(spark, [path, path], f"{target}/t").collect())
    again = sorted(load_audit_exports(spark, [path], f"{target}/t").collect())
    assert first == again
    raw = read_audit(spark, path)
    assert len(first) == raw.select("id").distinct().count()
    assert all(None not in r.groups for r in first)
    assert read_event_table(spark, f"{target}/t").where(F.col("event_date") == F.lit("2024-03-01")).count() > 0


def test_jdbc_ranges_cover_every_id_once(spark, sf001):
    ids = read_audit(spark, os.path.join(sf001, "audit_log.parquet")).select("id")
    lo, hi = ids.agg(F.min("id"), F.max("id")).first()
    for parts in (1, 3, 64):
        preds = id_range_predicates(id_boundaries(lo, hi, parts))
        counts = [ids.where(p).count() for p in preds]
        assert sum(counts) == ids.count()
    skewed = [1, 2, 3, 10**12]
    assert id_range_predicates(skewed)[0] == "id < 1"
    assert id_range_predicates([])[-1] == "id IS NULL"


def test_approx_users_within_bounds(spark, sf01):
    est = {r.date: r.users_estimate for r in UJ.approx_daily_active_users(spark, sf01).collect()}
    exact = {r.date: r.users for r in UJ.daily_active_users(spark, sf01).collect()}
    assert est.keys() == exact.keys()
    for d, n in exact.items():
        if n < 100:
            assert est[d] == n
        else:
            assert abs(est[d] - n) <= 0.05 * n
    g_est = {r.name: r.users_estimate for r in UJ.approx_group_users(spark, sf01).collect()}
    g_exact = {r.name: r.users for r in GJ.group_catalog(spark, sf01).collect()}
    assert g_est.keys() == g_exact.keys()
    for k, n in g_exact.items():
        assert (g_est[k] == n) if n < 100 else abs(g_est[k] - n) <= 0.05 * n


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_time_filter_reaches_the_scan(spark, sf001):
    target = tempfile.mkdtemp(prefix="auditlens-plan-")
    table = load_audit_exports(spark, os.path.join(sf001, "audit_log.parquet"), f"{target}/t")
    windowed = C.daily_usage(table, EJ.EXAMPLE.window())
    plan = windowed._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(date_time), GreaterThanOrEqual(date_time" in plan
    assert "PartitionFilters: [isnotnull(event_date" in plan and "(event_date#" in plan
    raw = read_audit(spark, os.path.join(sf001, "audit_log.parquet"))
    for w in (EJ.EXAMPLE.window(), summer_window()):
        assert sorted(C.daily_usage(table, w).collect()) == sorted(C.daily_usage(raw, w).collect())
    selected = FL.group_match(table, "revenue").select("id")
    assert "ReadSchema: struct<id:bigint,groups:array<string>>" in _plan(selected)


def summer_window():
    from auditlens.functions.timezones import local_date_window

    return local_date_window("2024-06-01", "2024-07-01", "Europe/London")


@pytest.mark.parametrize(
    "job",
    [UJ.daily_usage, UJ.dashboard, GJ.group_tree, GJ.group_filtered_totals, QJ.request_totals, UJ.usage_report],
)
def test_no_cross_products_or_python_in_plans(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, f"{bad} in plan of {job.__name__}"
