"""Gaps, levels, drivers, retention, outcomes, group conflicts and pseudonyms on small logs."""

import hashlib
import hmac
import itertools
import random
from datetime import date, timedelta

import numpy as np
import pytest

from auditlens.operators import accounts as A
from auditlens.operators import changes as CH
from auditlens.operators.privacy import pseudonymise
from auditlens.sources.audit import AUDIT_SCHEMA
from helpers import events, utc


def test_gaps_are_judged_by_weekday(spark):
    # Ten searches every day of seven weeks from a Monday; then an outage, a half day and quiet Sundays.
    start, counts = utc(2024, 1, 1, 9), {n: 10 for n in range(49)}
    counts |= {n: 1 for n in range(6, 49, 7)} | {16: 0, 17: 4, 30: 5}
    rows = [(100 * n + k, start + timedelta(days=n), None) for n, c in counts.items() for k in range(c)]
    found = CH.log_gaps(events(spark, [*rows, *rows[:5], (9999, utc(2024, 2, 19), None)]), date(2024, 2, 19)).collect()
    assert [tuple(r) for r in found] == [(date(2024, 1, 17), date(2024, 1, 18), 4, 20.0)]
    assert CH.log_gaps(events(spark, rows[:1]), date(2024, 1, 3)).count() == 0
    assert CH.log_gaps(events(spark, []), date(2024, 1, 3)).count() == 0


def test_levels_cost_least():
    rng = random.Random(6)
    series = [[rng.choice([0, 1, 5, 9]) for _ in range(rng.randint(1, 9))] for _ in range(40)]
    for s in [*series, [4] * 9, [0] * 5, [3]]:
        x, n = np.array(s, float), len(s)
        noise = (np.diff(x) ** 2).mean() / 2 if n > 1 else 0.0
        costs = []
        for cuts in itertools.chain.from_iterable(itertools.combinations(range(1, n), k) for k in range(n)):
            parts = np.split(x, cuts)
            costs.append((round(sum(((p - p.mean()) ** 2).sum() for p in parts) + 3 * np.log(n) * noise * len(parts), 7), len(parts)))
        found = CH.split_levels(x)
        parts = [x[a : a + k] for a, k, _ in found]
        cost = sum(((p - p.mean()) ** 2).sum() for p in parts) + 3 * np.log(n) * noise * len(parts)
        assert (round(cost, 7), len(parts)) == min(costs)
        assert [m for _, _, m in found] == [pytest.approx(p.mean()) for p in parts] and sum(k for _, k, _ in found) == n


def test_change_points_of_groups(spark):
    # From a Wednesday on; /A doubles after six whole weeks, the rest is one level.
    rows, number = [(0, utc(2024, 1, 3), ["/A"])], itertools.count(1)
    for week in range(12):
        at = utc(2024, 1, 8) + timedelta(weeks=week)
        rows += [(next(number), at, ["/A", "/A", None]) for _ in range(10 if week < 6 else 20)]
        rows += [(next(number), at + timedelta(days=6, hours=23), [None])]
    found = CH.usage_change_points(events(spark, [*rows, *rows]), "2024-04-03T00:00:00Z").orderBy("name", "level").collect()
    assert [tuple(r) for r in found] == [
        ("/A", 1, date(2024, 1, 8), 6, 10.0), ("/A", 2, date(2024, 2, 19), 6, 20.0), ("No group", 1, date(2024, 1, 8), 12, 1.0),
    ]
    assert CH.usage_change_points(events(spark, []), "2024-04-03T00:00:00Z").count() == 0


def test_drivers_equal_the_full_cube(spark):
    rng, rows = random.Random(3), []
    for i in range(400):
        at = utc(2024, 3, 1) + timedelta(minutes=rng.randrange(87_780))
        rows.append((i, at, rng.choice([["/A"], ["/A", "/B"], ["/B", "/B"], [], None]), rng.choice(["birth", "death"]), rng.choice(["api", "web-ui"])))
    found = CH.usage_drivers(events(spark, [*rows, *rows[:50]]), "2024-03-01", "2024-04-01", "2024-05-01").collect()
    cells = {}
    for _, at, groups, dataset, client in rows:
        later, local = at >= utc(2024, 3, 31, 23), at + timedelta(hours=at >= utc(2024, 3, 31, 1))
        keys = set()
        for name in set(groups or ["No group"]):
            keys |= set(itertools.product((dataset, None), (client, None), (name, None), (local.hour, None)))
        for key in keys:
            cells.setdefault(key, [0, 0])[later] += 1
    least = max(cells[None, None, None, None]) * 0.01
    expected = {key: (a, b, b - a) for key, (a, b) in cells.items() if abs(b - a) >= least}
    assert {tuple(r)[:4]: tuple(r)[4:] for r in found} == expected and len(found) == len(expected)
    assert CH.usage_drivers(events(spark, []), "2024-03-01", "2024-04-01", "2024-05-01").count() == 0


def test_retention_counts_idle_months(spark):
    rows = [(1, utc(2024, 1, 31, 23, 59), None), (2, utc(2024, 2, 1), None), (3, utc(2024, 4, 1), None), (4, utc(2024, 4, 2), None)]
    log = events(spark, [(*r, "birth", "api", u) for r, u in zip(rows, ["a", "A", "a", "a"], strict=True)] * 2)
    found = A.account_retention(log).orderBy("cohort", "months_later").collect()
    jan, feb = date(2024, 1, 1), date(2024, 2, 1)
    assert [tuple(r) for r in found] == [(jan, 0, 1, 1, 1), (jan, 1, 1, 0, 0), (jan, 2, 1, 0, 0), (jan, 3, 1, 1, 2), (feb, 0, 1, 1, 1), (feb, 1, 1, 0, 0), (feb, 2, 1, 0, 0)]
    assert A.account_retention(events(spark, [])).count() == 0


def test_a_search_succeeds_if_a_record_follows_in_time(spark):
    def at(minute, second=0, operation="search", username="u", dataset="birth"):
        return utc(2024, 1, 31, 23) + timedelta(minutes=minute, seconds=second), username, "api", "/", None, operation, dataset

    log = [
        at(0), at(30, 0, "lookup"),  # exactly 30 minutes later
        at(40), at(41), at(59, 30, "lookup"),  # the first is followed by another search
        at(50, 0, "lookup", "U"), at(59, 0, "search", "U"), at(89, 1, "lookup", "U"),  # a second too late
        at(58, 0, "search", "w"), at(61, 0, "other", "w"), at(62, 0, "lookup", "w"),  # over the end of the month
        at(61, 0, "search", "w"), at(61, 0, "search", "x", "death"),
    ]
    rows = [(i, *r) for i, r in enumerate(log)]
    found = A.search_outcomes(spark.createDataFrame(rows * 2, AUDIT_SCHEMA)).orderBy("month", "dataset").collect()
    assert [tuple(r) for r in found] == [
        (date(2024, 1, 1), "birth", 5, 2, (1800 + 1110) / 2), (date(2024, 2, 1), "birth", 1, 1, 60.0), (date(2024, 2, 1), "death", 1, 0, None),
    ]


def test_conflicts_with_the_period_an_account_was_in(spark):
    periods = [(1, utc(2024, 1, 1, 8), ["/A"]), (2, utc(2024, 1, 5, 12), ["/B", "/A"]), (3, utc(2024, 1, 5, 13), ["/A"])]
    log = events(spark, [(*r, "birth", "api", "u") for r in periods])
    sent = [
        (11, utc(2024, 1, 1, 7), ["/X"], "u", 1),  # before the first period
        (12, utc(2024, 1, 3), ["/A", "/A"], "u", 1), (13, utc(2024, 1, 3), ["/B"], "u", 1),
        (14, utc(2024, 1, 5, 12), ["/A", "/B"], "u", 1), (15, utc(2024, 1, 5, 12, 30), ["/A"], "u", 1),
        (16, utc(2024, 1, 5, 13), ["/A", "/B"], "u", 1), (17, utc(2024, 3, 1), [], "u", 1),
        (18, utc(2024, 3, 1), ["/X"], "U", 1), (1, utc(2024, 1, 3), ["/X"], "u", 1),
        (19, utc(2024, 3, 1), ["/X"], "u", 1), (19, utc(2024, 3, 1), ["/A"], "u", 2),  # corrected later
    ]
    messages = spark.createDataFrame([(n, i, t, g, u, utc(2024, 4, 1, v)) for n, (i, t, g, u, v) in enumerate(sent)], "feed_seq long, id long, date_time timestamp, groups array<string>, username string, received_at timestamp")
    found = A.group_conflicts(log, messages).orderBy("id").collect()
    assert [(r.id, r.feed_groups, r.log_groups, r.period) for r in found] == [
        (13, ["/B"], ["/A"], 1), (15, ["/A"], ["/A", "/B"], 2), (16, ["/A", "/B"], ["/A"], 3), (17, [], ["/A"], 3),
    ]


def test_pseudonyms_need_the_secret(spark):
    secret, cutoff = b"made up for this test", utc(2024, 1, 2)
    uris = ["/details/77?x", "/search?q=smith?", "/Details/7", "/details/1"]
    rows = [(i, cutoff - timedelta(days=i < 3), u, "api", uri, ["/A", None], "search", "birth") for i, (u, uri) in enumerate(zip(["a", "A", "a", "a"], uris, strict=True))]
    found = pseudonymise(spark.createDataFrame(rows * 2, AUDIT_SCHEMA), cutoff, secret).orderBy("id").collect()
    names = ["account-" + hmac.new(secret, u, hashlib.sha256).hexdigest() for u in (b"a", b"A", b"a")]
    assert [(r.username, r.uri) for r in found] == [*zip(names, ["/details/", "/search", "/Details/7"], strict=True), ("a", "/details/1")]
    assert all(r.groups == ["/A"] for r in found)
    with pytest.raises(ValueError):
        pseudonymise(events(spark, []), cutoff, b"short")
