"""Accounts behind requested reports, against an exact count of every request."""

import random
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from auditlens.functions import groups as G
from auditlens.jobs.params import audit, requests
from auditlens.plans import audience as AU
from auditlens.plans import requests as RQ
from helpers import events, utc
from test_requests import _requests


def _exact(log, asked):
    """Distinct usernames of each valid request by testing every event against it."""
    valid = RQ.valid_requests(asked)
    log = log.select("date_time", "username", "groups", G.group_text("groups").alias("text"))
    after = F.col("date_time") >= F.col("window_start")
    before = F.col("window_end").isNull() | (F.col("date_time") < F.col("window_end"))
    with_group = F.col("current_group").isNull() | G.text_matches(F.col("text"), F.col("current_group"))
    without = F.col("without_group").isNull() | ~G.text_matches(F.col("text"), F.col("without_group"))
    names = F.coalesce(F.arrays_overlap("without_groups", F.filter("groups", lambda g: g.isNotNull())), F.lit(False))
    pairs = valid.join(log, after & before & with_group & without & ~names, "left")
    return {r.request_id: r.n for r in pairs.groupBy("request_id").agg(F.count_distinct("username").alias("n")).collect()}


def _estimated(log, asked):
    return {r.request_id: r.accounts for r in AU.window_users(AU.account_sketches(log), asked).collect()}


def test_blocks_make_up_the_interval(spark):
    rows = [(a, b) for a in range(18) for b in range(18)]
    blocks = AU._blocks(F.col("a"), F.col("b"), 5)
    for r in spark.createDataFrame(rows, "a int, b int").select("a", "b", blocks.alias("blocks")).collect():
        held = [i for level, block in r.blocks for i in range(block << level, (block + 1) << level)]
        assert sorted(held) == list(range(r.a, r.b))
        assert len(r.blocks) <= 2 * max(1, (r.b - r.a).bit_length())


def test_small_log_is_counted_exactly(spark):
    rng = random.Random(4)
    lists = [[], ["/Team A"], ["/Team A", "/b"], ["/b", None], ["/c"], ["NULL", ""], ["/d%"], ["/Team E"]]
    log = [
        (i, utc(2024, 3, 25) + timedelta(hours=rng.randrange(24 * 12)), rng.choice(lists), "birth", "api", rng.choice(["", "ann", "Ann", "bob", "é", "ann "]))
        for i in range(150)
    ]
    groups = [None, "team", "b", "No group", "%", "", "d%", "{}"]
    names = [None, [], ["/b"], ["/Team A", "/c"], ["/x", None]]
    asked = []
    for i in range(60):
        start = date(2024, 3, 20) + timedelta(days=rng.randrange(20))
        end = rng.choice([None, "", str(start + timedelta(days=rng.randrange(9)))])
        asked.append((i, utc(2024, 4, 2), "/", str(start), end, rng.choice(groups), rng.choice(groups), rng.choice(names)))
    asked += [(60, utc(2024, 4, 2), "/", None, "2024-03-30", None, None, None), (61, utc(2024, 4, 2), "/", "x", None, None, None, None)]
    log, asked = events(spark, [*log, *log[:20]]), _requests(spark, asked)
    exact = _exact(log, asked)
    assert _estimated(log, asked) == exact
    assert len(exact) == 61 and exact[60] == 0 and len(set(exact.values())) > 4
    assert set(_estimated(log.limit(0), asked).values()) == {0}


def test_estimates_stay_close_and_ignore_order(spark):
    people = spark.range(60_000).select(
        "id", F.timestamp_seconds(1_710_000_000 + F.col("id") % 40 * 86_400).alias("date_time"),
        F.concat(F.lit("u"), F.pmod(F.xxhash64("id"), F.lit(30_000))).alias("username"),
        F.array(F.concat(F.lit("/g"), F.col("id") % 5)).alias("groups"),
    )
    rows = [(i, utc(2024, 4, 2), "/", str(date(2024, 3, 9) + timedelta(days=i)), None, None, g, None) for i, g in enumerate([None, "g1", None, "g3"] * 9)]
    asked = _requests(spark, rows)
    exact, got = _exact(people, asked), _estimated(people, asked)
    assert all(got[i] == pytest.approx(n, rel=0.05, abs=1) for i, n in exact.items())
    assert _estimated(people.union(people).repartition(5).sortWithinPartitions(F.desc("id")), asked) == got


def test_logged_requests(spark, odd):
    log, asked = audit(spark, odd), requests(spark, odd)
    exact, got = _exact(log, asked), _estimated(log, asked)
    assert got.keys() == exact.keys()
    assert all(got[i] == pytest.approx(n, rel=0.05, abs=1) for i, n in exact.items())
