"""Tasks hold a bounded number of events, however large the log is."""

import re

import pytest

from auditlens.jobs import accounts
from auditlens.sources.audit import distinct_events
from helpers import events, utc

ROWS = 200


def test_events_in_order_are_shuffled_once(spark):
    rows = distinct_events(events(spark, [(i % 3, utc(2024, 3, 1), ["/A"]) for i in range(9)]), "id")
    assert rows._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    assert rows.count() == 3
