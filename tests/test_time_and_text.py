"""Windows, local hours, day counts, group text and group ids on hand-built rows."""

from datetime import date

import pytest

from auditlens.functions import groups as G
from auditlens.functions import timezones as TZ
from auditlens.functions.money import cost_saving
from auditlens.operators import filters as FL
from auditlens.operators import hourly as HR
from helpers import events, utc

TZN = "Europe/London"


def test_local_midnight_follows_daylight_saving():
    assert TZ.local_midnight(date(2019, 6, 3), TZN) == utc(2019, 6, 2, 23)
    assert TZ.local_midnight(date(2019, 12, 3), TZN) == utc(2019, 12, 3)


@pytest.mark.parametrize("bad", ["2019-09-50", "2020-20-20", "2024-3-1", " 2024-03-01", "2024-02-30", ""])
def test_bad_report_dates_raise(bad):
    with pytest.raises(ValueError):
        TZ.parse_report_date(bad)


def test_reversed_window_raises():
    with pytest.raises(ValueError):
        TZ.local_date_window("2024-05-01", "2024-03-01", TZN)


def test_month_and_day_start_from_clock():
    assert TZ.month_start(utc(2020, 12, 14, 10), TZN) == utc(2020, 12, 1)
    assert TZ.month_start(utc(2020, 6, 6, 10), TZN) == utc(2020, 5, 31, 23)
    assert TZ.day_start(utc(2020, 6, 6, 10), TZN) == utc(2020, 6, 5, 23)


@pytest.mark.parametrize(
    "start,end,expected",
    [
        ("2020-03-11", "2020-03-11", (1, 0)),
        ("2020-03-14", "2020-03-14", (0, 1)),
        ("2020-03-11", "2020-03-12", (2, 0)),
        ("2020-03-14", "2020-03-15", (0, 2)),
        ("2020-03-09", "2020-03-15", (5, 2)),
        ("2024-03-01", "2024-05-01", (44, 18)),
    ],
)
def test_day_type_counts(start, end, expected):
    assert TZ.day_type_counts(start, end, TZN, "2024-12-20T12:00:00Z") == expected


def test_day_type_counts_without_end_day():
    assert TZ.day_type_counts("2024-03-01", "2024-05-01", TZN, "2024-12-20T12:00:00Z", count_end_day=False) == (43, 18)


def test_window_bounds_half_open(spark):
    df = events(spark, [(1, utc(2024, 3, 1), []), (2, utc(2024, 4, 30, 23), [])])
    kept = FL.local_date_window(df, "2024-03-01", "2024-05-01").select("id").collect()
    assert [r.id for r in kept] == [1]


def test_local_hours_across_clock_changes(spark):
    df = events(
        spark,
        [
            (1, utc(2024, 3, 31, 0, 30), []),
            (2, utc(2024, 3, 31, 1, 30), []),
            (3, utc(2024, 10, 27, 0, 30), []),
            (4, utc(2024, 10, 27, 1, 30), []),
            (5, utc(2024, 5, 31, 23, 30), []),
        ],
    )
    rows = {r.id: (r.hour, r.weekend, r.utc_day) for r in HR.with_local_hour(df).select(
        "id", "hour", "weekend", TZ.utc_date("date_time").alias("utc_day")
    ).collect()}
    assert rows[1][0] == 0 and rows[2][0] == 2
    assert rows[3][0] == 1 and rows[4][0] == 1
    # Friday 23:30 UTC in summer is Saturday 00:30 in London, dated 31 May in UTC.
    assert rows[5] == (0, 1, date(2024, 5, 31))


@pytest.mark.parametrize(
    "groups,text",
    [
        ([], "{}"),
        (["/Team X"], '{"/Team X"}'),
        (["/a", "/b"], "{/a,/b}"),
        (["", "x"], '{"",x}'),
        (["null"], '{"null"}'),
        (["NuLL"], '{"NuLL"}'),
        (['a"b'], '{"a\\"b"}'),
        (["a\\b"], '{"a\\\\b"}'),
        (["a,b", "{c}"], '{"a,b","{c}"}'),
        (["tab\there"], '{"tab\there"}'),
        (["/Café Liaison"], '{"/Café Liaison"}'),
        (["/x", None, "/y"], "{/x,/y}"),
    ],
)
def test_group_text(spark, groups, text):
    df = spark.createDataFrame([(groups,)], "groups array<string>")
    assert df.select(G.group_text("groups").alias("t")).first().t == text


@pytest.mark.parametrize(
    "name,gid",
    [
        ("/Team Far East", "FarEast"),
        ("/South - Fraud", "Fraud"),
        ("/North/Priority 1", "NorthPriority1"),
        ("/Café Liaison", "CafLiaison"),
        ("/Café", "Caf"),
        ("/", ""),
        ("No group", "Nogroup"),
        ("/Teamwork - Ops", "Ops"),
        ("/Team - X", "X"),
    ],
)
def test_group_id(spark, name, gid):
    df = spark.createDataFrame([(name,)], "name string")
    assert df.select(G.group_id("name").alias("i")).first().i == gid


def test_pattern_semantics(spark):
    df = events(
        spark,
        [
            (1, utc(2024, 3, 1), []),
            (2, utc(2024, 3, 1), ["/Team Revenue"]),
            (3, utc(2024, 3, 1), ["/team revenue", "/X"]),
            (4, utc(2024, 3, 1), ["No group"]),
            (5, utc(2024, 3, 1), ["50%_off\\x"]),
        ],
    )
    def ids(d):
        return sorted(r.id for r in d.select("id").collect())

    assert ids(FL.group_match(df, "REVENUE")) == [2, 3]
    assert ids(FL.group_match(df, "_")) == [1, 2, 3, 4, 5]
    assert ids(FL.group_match(df, "{}")) == [1]
    assert ids(FL.group_match(df, "No group")) == [4]
    # The element holding a space is quoted, so a match spanning two elements
    # includes the closing quote.
    assert ids(FL.group_match(df, 'revenue",/x')) == [3]
    assert ids(FL.group_match(df, "revenue,/x")) == []
    assert ids(FL.group_match(df, "%\\x")) == [5]
    assert ids(FL.group_match(df, "t_am")) == [2, 3]
    assert ids(FL.group_exclude_pattern(df, "revenue")) == [1, 4, 5]
    assert ids(FL.group_exclude_any(df, ["/Team Revenue", "/Team Revenue"])) == [1, 3, 4, 5]
    assert ids(FL.group_exclude_any(df, [])) == [1, 2, 3, 4, 5]
    assert ids(FL.ungrouped_events(df)) == [1]


@pytest.mark.parametrize(
    "n,saving", [(0, 0), (1, 1), (897, 893), (1000, 996), (3000, 2987), (10000, 9955)]
)
def test_cost_saving(spark, n, saving):
    df = spark.createDataFrame([(n,)], "n long")
    assert df.select(cost_saving("n").alias("s")).first().s == saving


def test_null_group_elements_never_match_exclusion(spark):
    df = events(spark, [(1, utc(2024, 3, 1), [None, "/a"]), (2, utc(2024, 3, 1), [None])])
    kept = FL.group_exclude_any(df, ["/b"]).select("id").collect()
    assert sorted(r.id for r in kept) == [1, 2]
