"""Accounts, group subtrees and the forecast on hand-built rows."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from auditlens.functions import timezones as TZ
from auditlens.jobs.params import audit
from auditlens.operators import accounts as A
from auditlens.operators import grouptree as GT
from auditlens.operators.counts import daily_usage
from auditlens.operators.forecast import usage_forecast
from helpers import events, utc


def _rows(df, *columns):
    # Instants as UTC text, whatever the zone of the machine running the tests.
    as_text = [F.date_format(c, "dd HH:mm").alias(c) if t == "timestamp" else c for c, t in df.dtypes]
    return sorted(map(tuple, df.select(*as_text).select(*columns or df.columns).collect()))


def test_sessions_end_after_more_than_the_gap(spark):
    def at(day, hour, minute, second=0):
        return utc(2024, 3, day, hour, minute, second)

    log = events(
        spark,
        [
            (1, at(1, 23, 45), [], "birth", "api", "ann"),
            (1, at(1, 23, 45), [], "birth", "api", "ann"),
            (2, at(2, 0, 15), [], "death", "api", "ann"),
            (3, at(2, 0, 45, 1), [], "death", "api", "ann"),
            (4, at(2, 0, 46), [], "death", "api", "ann"),
            (5, at(2, 0, 46), [], "death", "api", "ann "),
        ],
    )
    assert _rows(A.account_sessions(log)) == [
        ("ann", "01 23:45", "02 00:15", 2, 2),
        ("ann", "02 00:45", "02 00:46", 2, 1),
        ("ann ", "02 00:46", "02 00:46", 1, 1),
    ]
    assert A.account_sessions(log.limit(0)).collect() == []


def test_activity_is_scored_against_the_28_days_before(spark):
    first = utc(2024, 3, 1, 12)
    days = [0] + [28] * 2 + [29] * 28
    log = events(spark, [(i, first + timedelta(days=d), [], "birth", "api", "ann") for i, d in enumerate(days)])
    got = [tuple(r)[2:] for r in A.account_activity_scores(log).orderBy("date").collect()]
    assert got[0] == (1, 0.0, 0.0, None)
    assert got[1] == pytest.approx((2, 1 / 28, 27**0.5 / 28, (2 - 1 / 28) / (27**0.5 / 28)))
    # The first day has left the baseline, which now holds one day with two searches.
    assert got[2] == pytest.approx((28, 2 / 28, 2 * 27**0.5 / 28, (28 - 2 / 28) / (2 * 27**0.5 / 28)))


def test_equal_counts_have_no_score(spark):
    log = events(spark, [(d, utc(2024, 3, 1) + timedelta(days=d), [], "birth", "api", "ann") for d in range(29)])
    assert tuple(A.account_activity_scores(log).orderBy(F.desc("date")).first())[2:] == (1, 1.0, 0.0, None)


def test_group_periods_ignore_order_and_repeats(spark):
    def row(i, day, groups, user="ann"):
        return i, utc(2024, 3, day), groups, "birth", "api", user

    log = events(
        spark,
        [
            row(1, 1, ["/B", "/A"]),
            row(2, 1, ["/A", "/B", None, "/A"]),
            row(3, 2, ["/A", "/B"]),
            row(4, 3, []),
            row(4, 3, []),
            row(5, 3, [""]),
            row(6, 4, ["/B", "/A"]),
            row(7, 4, ["/B"], "bob"),
        ],
    )
    assert _rows(A.account_group_history(log), "username", "period", "valid_from", "valid_to", "groups", "searches") == [
        ("ann", 1, "01 00:00", "03 00:00", ["/A", "/B"], 3),
        ("ann", 2, "03 00:00", "03 00:00", [], 1),
        ("ann", 3, "03 00:00", "04 00:00", [""], 1),
        ("ann", 4, "04 00:00", None, ["/A", "/B"], 1),
        ("bob", 1, "04 00:00", None, ["/B"], 1),
    ]


def test_record_history_takes_the_record_from_the_uri(spark):
    log = events(spark, [(i, utc(2024, 3, i), [], "birth", "api", "ann" if i < 4 else "bob") for i in range(1, 9)])
    uris = ["/details/7", "/details/7?x=/1", "/details/7/8", "/details/7#a", "/details//7", "/Details/7", "/search?q=/details/7", "/details/"]
    log = log.withColumn("uri", F.array(*map(F.lit, uris))[F.col("id").cast("int") - 1])
    assert _rows(A.record_access_history(log.union(log))) == [
        ("birth", "7", "ann", 3, "01 00:00", "03 00:00", 2),
        ("birth", "7", "bob", 1, "04 00:00", "04 00:00", 2),
    ]


def test_subtrees_count_an_event_once(spark):
    at = utc(2024, 3, 5)
    log = events(
        spark,
        [
            (1, at, ["/Team Tax", "/Tax/Audit", "/Tax/Audit"], "birth", "api", "ann"),
            (2, at, ["/Tax/Audit"], "birth", "api", "ann"),
            (3, at, ["/Tax/Refunds"], "birth", "api", "bob"),
            (4, at, [None], "birth", "api", "cat"),
            (5, utc(2024, 5, 1), ["/Tax/Refunds"], "birth", "api", "dan"),
        ],
    )
    window = TZ.local_date_window("2024-03-01", "2024-05-01", "Europe/London")
    assert _rows(GT.group_subtree_usage(log, window)) == [
        ("/Tax/Audit", 2, 2, 1),
        ("/Tax/Refunds", 1, 1, 1),
        ("/Team Tax", 3, 1, 2),
        ("No group", 1, 1, 1),
    ]


def test_ancestors_of_a_long_chain(spark):
    chain = [(f"g{i}", f"g{i - 1}" if i else None) for i in range(9)]
    found = GT.group_ancestors(spark.createDataFrame(chain, "name string, parent_name string"))
    assert sorted(map(tuple, found.collect())) == sorted((f"g{i}", f"g{j}") for i in range(9) for j in range(i + 1))


def test_forecast_beats_repeating_the_last_week(spark, sf01):
    cutoff, log = utc(2024, 12, 1), audit(spark, sf01)
    counts = {}
    for r in daily_usage(log).collect():
        counts[r.date] = counts.get(r.date, 0) + r["count"]
    forecast = {r.date: r.forecast for r in usage_forecast(log, cutoff).collect()}
    assert sorted(forecast) == [date(2024, 12, 1) + timedelta(days=d) for d in range(28)]
    error = sum(abs(counts.get(d, 0) - f) for d, f in forecast.items())
    last_week = sum(abs(counts.get(d, 0) - counts.get(date(2024, 11, 24) + timedelta(days=(d - date(2024, 12, 1)).days % 7), 0)) for d in forecast)
    assert error < last_week


def test_forecast_learns_only_from_events_before_the_cutoff(spark):
    cutoff = utc(2024, 12, 1)
    past = [(i, cutoff - timedelta(days=i % 70 + 1), []) for i in range(210)]
    future = [(1000 + i, cutoff + timedelta(days=i), []) for i in range(20)]
    for rows in (past, past + past + future):
        assert [r.forecast for r in usage_forecast(events(spark, rows), cutoff).collect()] == pytest.approx([3.0] * 28)
    assert [r.forecast for r in usage_forecast(events(spark, future), cutoff).collect()] == [0.0] * 28
