"""Group tree, hourly averaging and monthly history on hand-built rows."""

import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from auditlens.operators import counts as C
from auditlens.operators import grouptree as GT
from auditlens.operators import history as H
from auditlens.operators import hourly as HR
from auditlens.operators.ordering import with_position
from auditlens.operators.patterns import pattern_pairs
from auditlens.plans import reports as R
from helpers import events, utc


def _names(spark, names):
    return spark.createDataFrame([(n,) for n in names], "name string")


def test_parent_rules(spark):
    names = [
        "/Team North", "/Team South", "/Team Far East", "/North/Claims", "/North/Priority 1",
        "/Northern Office", "/South - Fraud", "/Units/Fraud", "/Far East/Desk", "/team north",
        "No group",
    ]
    parents = {r.name: r.parent_name for r in GT.group_parents(_names(spark, names)).collect()}
    assert parents["/North/Claims"] == "/Team North"
    assert parents["/North/Priority 1"] == "/Team North"
    assert parents["/Northern Office"] is None
    assert parents["/South - Fraud"] == "/Team South"
    assert parents["/Units/Fraud"] == "/South - Fraud"
    # A multi-word team's id loses its space, so its units are not found.
    assert parents["/Far East/Desk"] is None
    assert parents["/team north"] is None
    assert parents["/Team North"] is None


def test_empty_id_is_parent_of_any_name_with_a_word(spark):
    parents = {r.name: r.parent_name for r in GT.group_parents(_names(spark, ["/", "/A", "/-"])).collect()}
    assert parents == {"/": None, "/-": None, "/A": "/"}


def test_tree_order_and_flags(spark):
    rows = [
        (1, utc(2024, 3, 1), ["/Team North"], "birth"),
        (2, utc(2024, 3, 1), ["/Team North", "/North/Claims"], "death"),
        (3, utc(2024, 3, 1), ["/North/Claims", "/North/Claims"], "other"),
        (4, utc(2024, 3, 1), [], "birth"),
        (5, utc(2024, 3, 1), ["No group"], "birth"),
    ]
    usage = C.usage_by_group(events(spark, rows))
    tree = {r.name: r for r in GT.group_tree(usage).collect()}
    assert [tree[n].position for n in ["/Team North", "/North/Claims", "No group"]] == [1, 2, 3]
    assert tree["/North/Claims"].parent == "North" and tree["/North/Claims"].total == 3
    assert tree["/North/Claims"].death == 1 and tree["/North/Claims"].birth == 0
    assert tree["/Team North"].has_children and not tree["/North/Claims"].has_children
    assert tree["No group"].total == 2 and tree["No group"].id == "Nogroup"


def test_ancestry_follows_deep_chains(spark):
    parents = spark.createDataFrame(
        [("a", None), ("b", "a"), ("c", "b"), ("d", "c"), ("e", "d"), ("x", None), ("y", "x")],
        "name string, parent_name string",
    )
    got = {r.name: (r.root_name, r.depth) for r in GT.group_ancestry(parents).collect()}
    assert got == {
        "a": ("a", 0), "b": ("a", 1), "c": ("a", 2), "d": ("a", 3), "e": ("a", 4),
        "x": ("x", 0), "y": ("x", 1),
    }


def test_positions_are_contiguous(spark):
    df = spark.range(0, 5000, numPartitions=7).select(
        (F.col("id") * 7919 % 5000).alias("k"), (F.col("id") % 3).alias("tie")
    )
    out = with_position(df, ["tie", "k"]).collect()
    assert sorted(r.position for r in out) == list(range(1, 5001))
    ordered = sorted(out, key=lambda r: r.position)
    assert [(r.tie, r.k) for r in ordered] == sorted((r.tie, r.k) for r in out)


def test_hourly_average_worked_example(spark):
    hourly = spark.createDataFrame([(0, 7, 377), (1, 7, 12)], "weekend int, hour int, count long")
    prof = {(r.trace, r.hour): r["count"] for r in HR.hourly_profile(hourly, 5, 2).collect()}
    assert len(prof) == 72
    assert prof[("weekday", 7)] == pytest.approx(377 / 5)
    assert prof[("weekend", 7)] == pytest.approx(12 / 2)
    assert prof[("average", 7)] == pytest.approx(389 / 7)
    assert prof[("weekday", 8)] == 0


def test_hourly_single_day_type(spark):
    hourly = spark.createDataFrame([(0, 9, 5), (0, 12, 12), (0, 13, 15), (1, 3, 4)], "weekend int, hour int, count long")
    prof = HR.hourly_profile(hourly, 1, 0).collect()
    assert {r.trace for r in prof} == {"weekday"} and len(prof) == 24
    assert {r.hour: r["count"] for r in prof}[12] == 12.0


def test_hourly_needs_a_start(spark):
    from auditlens.functions.timezones import Window

    with pytest.raises(ValueError):
        HR.hourly_counts(events(spark, []), Window(None, None))


def test_history_gap_month_and_epoch(spark):
    rows = [(i, utc(2024, m, 15), []) for i, m in enumerate([1, 1, 2, 4, 4, 4, 5], start=1)]
    df = events(spark, rows)
    hist = [(r.month, r["count"]) for r in H.cumulative_usage(df, "2024-06-10T00:00:00Z").orderBy("month").collect()]
    assert [m.month for m, _ in hist] == [2, 3, 5, 6]  # no point for April: March was empty
    assert [c for _, c in hist] == [2, 3, 6, 7]
    filled = H.cumulative_usage_filled(df, "2024-06-10T00:00:00Z").orderBy("month").collect()
    assert [r["count"] for r in filled] == [0, 2, 3, 3, 6, 7]
    one = events(spark, [(1, utc(2020, 3, 15), [])])
    h = H.history(one, "2020-04-10T00:00:00Z").collect()
    assert [(r.month, r["count"]) for r in h] == [(1585699200, 1)]


def test_month_start_epoch_seconds(spark):
    df = spark.createDataFrame([(utc(2020, 3, 31, 23),)], "m timestamp")
    assert df.select(F.unix_seconds("m").alias("s")).first().s == 1585695600


def test_date_axis_and_series(spark):
    axis = R.date_axis(spark, "2000-01-30", "2000-02-02", "2000-03-01T00:00:00Z", R.DEFAULT_SETTINGS).collect()
    assert [r.date for r in axis] == [date(2000, 1, 30), date(2000, 1, 31), date(2000, 2, 1)]
    usage = spark.createDataFrame(
        [(date(2000, 1, 1), "birth", 5), (date(2000, 1, 2), "birth", 2), (date(2000, 1, 3), "birth", 4), (date(2000, 1, 1), "other", 9)],
        "date date, dataset string, count long",
    )
    catalog = spark.createDataFrame(
        [("birth", 1, "Births", True), ("death", 2, "Deaths", True), ("adoption", 5, "Adoptions", False)],
        "dataset string, display_order int, label string, in_daily_series boolean",
    )
    series = {r.name: r for r in R.daily_series(usage, catalog).collect()}
    assert set(series) == {"birth", "death"}
    assert [(p.date, p.usage) for p in series["birth"].points] == [
        (946684800000, 5), (946771200000, 2), (946857600000, 4)
    ]
    assert series["death"].points == []


def test_empty_log(spark):
    df = events(spark, [])
    assert C.all_time_count(df).first()["count"] == 0
    totals = C.dataset_totals(df).collect()
    assert [(r.dataset, r.is_total, r["count"]) for r in totals] == [(None, True, 0)]
    assert H.cumulative_usage(df, "2024-12-20T12:00:00Z").count() == 0
    assert H.month_axis(df, "2024-12-20T12:00:00Z").count() == 0
    assert R.dashboard(df, "2024-12-20T12:00:00Z").first().asDict() == {
        "all_time": 0, "today_searches": 0, "customer_cost_saving": 0
    }


def _brute(patterns, texts):
    import re

    out = set()
    for p in patterns:
        rx = "".join(".*" if c == "%" else "." if c == "_" else re.escape(c) for c in p.lower())
        for t in texts:
            if re.search(rx, t.lower(), re.S):
                out.add((p, t))
    return out


def test_pattern_pairs_equal_brute_force(spark):
    rnd = random.Random(7)
    alphabet = "ab/{}\",_% \\Éé"
    texts = ["{}"] + ["{" + "".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 14))) + "}" for _ in range(60)]
    patterns = ["", "%", "_", "__", "%_%", "{}", "a_b", "%b%", "ÉÉ"] + [
        "".join(rnd.choice(alphabet) for _ in range(rnd.randint(1, 12))) for _ in range(60)
    ]
    got = {
        (r.pattern, r.text)
        for r in pattern_pairs(
            spark.createDataFrame([(p,) for p in patterns], "pattern string"),
            spark.createDataFrame([(t,) for t in texts], "text string"),
        ).collect()
    }
    assert got == _brute(set(patterns), set(texts))


def test_two_phase_top_accounts_equals_brute_force(spark):
    rnd = random.Random(3)
    rows, i = [], 0
    for user in range(40):
        for _ in range(rnd.choice([1, 2, 2, 3, 5, 8])):
            i += 1
            rows.append((i, utc(2024, 3, 1 + i % 20), [], rnd.choice(["birth", "death"]), "web-ui", f"u{user:02d}"))
    rows.append(rows[0])  # a copy counts once
    df = events(spark, rows)
    got = sorted(tuple(r) for r in C.top_accounts(df, None, k=4, buckets=3).collect())
    counts = {}
    for r in {r[0]: r for r in rows}.values():
        counts[(r[3], r[5])] = counts.get((r[3], r[5]), 0) + 1
    expected = []
    for ds in ("birth", "death"):
        ranked = sorted(((-n, u) for (d, u), n in counts.items() if d == ds))[:4]
        expected += [(ds, rank, u, -n) for rank, (n, u) in enumerate(ranked, start=1)]
    assert got == sorted(expected)
