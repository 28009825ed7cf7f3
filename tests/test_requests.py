"""Validating and replaying logged report requests on hand-built rows."""

from auditlens.plans import requests as RQ
from auditlens.sources.requests import REQUEST_COLUMNS
from helpers import events, utc

SCHEMA = (
    "request_id long, requested_at timestamp, route string, from_date string, to_date string, "
    "current_group string, without_group string, without_groups array<string>"
)


def _requests(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).select(*REQUEST_COLUMNS)


def test_validation_rules(spark):
    at = utc(2024, 6, 6, 10)
    rows = [
        (1, at, "/", "2024-03-01", "2024-05-01", None, None, None),
        (2, at, "/data", "2024-09-50", "2024-3-1", None, None, None),
        (3, at, "/", "2024-03-01", "2024-02-30", None, None, None),
        (4, at, "/", "2024-05-01", "2024-03-01", None, None, None),
        (5, at, "/", "", None, None, None, None),
        (6, at, "/", " 2024-03-01", None, None, None, None),
        (7, at, "/dashboard", None, None, None, None, None),
        (8, utc(2024, 1, 15), "/", None, "", None, None, None),
    ]
    got = {r.request_id: r for r in RQ.validate_requests(_requests(spark, rows)).collect()}
    assert set(got) == {1, 2, 3, 4, 5, 6, 8}
    assert got[1].is_valid and got[1].window_start == utc(2024, 3, 1).replace(tzinfo=None)
    assert got[1].window_end == utc(2024, 4, 30, 23).replace(tzinfo=None)
    assert got[2].problem == "bad_from" and got[2].window_start is None
    assert got[3].problem == "bad_to"
    assert got[4].problem == "reversed"
    # No start: London midnight of the first day of the request's London month.
    assert got[5].is_valid and got[5].window_start == utc(2024, 5, 31, 23).replace(tzinfo=None)
    assert got[5].window_end is None
    assert got[6].problem == "bad_from"
    assert got[8].window_start == utc(2024, 1, 1).replace(tzinfo=None)


def test_replay_counts(spark):
    log = events(
        spark,
        [
            (1, utc(2024, 3, 1, 9), ["/Team Revenue"]),
            (1, utc(2024, 3, 1, 9), ["/Team Revenue"]),
            (2, utc(2024, 3, 2, 9), ["/Team Revenue", "/Monitoring/Uptime"]),
            (3, utc(2024, 3, 3, 9), []),
            (4, utc(2024, 4, 30, 22, 59), ["/Units/Appeals"]),
            (5, utc(2024, 4, 30, 23), ["/Units/Appeals"]),
            (6, utc(2025, 1, 1), ["/Team Revenue"]),
        ],
    )
    at = utc(2024, 6, 6, 10)
    rows = [
        (1, at, "/", "2024-03-01", "2024-05-01", None, None, None),
        (2, at, "/", "2024-03-01", "2024-05-01", "revenue", None, None),
        (3, at, "/", "2024-03-01", "2024-05-01", "revenue", None, ["/Monitoring/Uptime"]),
        (4, at, "/", "2024-03-01", "2024-05-01", None, "appeals", None),
        (5, at, "/", "2024-03-01", None, None, None, ["/Team Revenue", "/Team Revenue"]),
        (6, at, "/", "2024-03-01", "2024-05-01", "{}", None, None),
        (7, at, "/", "2024-03-01", "2024-05-01", "No group", None, None),
        (8, at, "/", "2024-03-01", "2024-05-01", None, None, []),
        (9, at, "/", "2024-03-01", "2024-05-01", "%", "", None),
        (10, at, "/", None, "2024-03-01", None, None, None),
        (11, at, "/", "2024-09-50", None, None, None, None),
    ]
    got = {r.request_id: r.searches for r in RQ.request_totals(log, _requests(spark, rows)).collect()}
    assert got == {1: 4, 2: 2, 3: 1, 4: 3, 5: 3, 6: 1, 7: 0, 8: 4, 9: 4, 10: 0}


def _request(id_, start, end, group=None, without=None, names=None):
    return (id_, utc(2024, 3, 15), "/", start, end, group, without, names)


def test_each_request_is_answered_once_whatever_its_dates(spark):
    log = events(spark, [(1, utc(2024, 3, 1, 10), ["/Team A"]), (2, utc(2024, 3, 2, 10), ["/Team B"]), (3, utc(2024, 3, 3, 10), [])])
    requests = [
        _request(1, "0001-01-01", "9999-12-31"),
        _request(2, "2024-03-01", None),
        _request(3, "2024-03-02", "9999-12-31"),
        _request(4, "0001-01-01", "2024-03-02", group="team"),
        _request(5, "2024-03-01", "9999-12-31", without="team a"),
        _request(6, "2024-03-01", "2024-03-04", names=["/Team B"]),
        *[_request(n, "2024-03-01", "2024-03-04", group="team") for n in range(10, 40)],
    ]
    found = RQ.request_totals(log, _requests(spark, requests)).collect()
    expected = {1: 3, 2: 3, 3: 2, 4: 1, 5: 2, 6: 2} | dict.fromkeys(range(10, 40), 2)
    assert len(found) == len(requests)
    assert {r.request_id: r.searches for r in found} == expected
