"""Monthly history: cumulative searches at each month start.

Months are UTC calendar months shown by their first instant.  The point
labelled month M counts every search *before* M, so a search is labelled with
the start of the month after its own; the current month (that of ``as_of``)
and anything later never count.  The range join "event in the month before
M" is written as that projection, so no join over events is needed.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from auditlens.functions import timezones as TZ
from auditlens.operators.counts import count_events
from auditlens.operators.filters import in_window
from auditlens.sources.audit import distinct_events


def _before_current_month(df: DataFrame, as_of: datetime | str) -> DataFrame:
    return in_window(df, TZ.Window(None, TZ.utc_month_start(TZ.as_instant(as_of))))


def _next_month(ts: str = "date_time"):
    return F.date_trunc("month", F.col(ts)) + F.expr("INTERVAL 1 MONTH")


def month_assignment(df: DataFrame, as_of: datetime | str) -> DataFrame:
    """``id, month``: each event before the current month, labelled with the next month start."""
    events = distinct_events(_before_current_month(df, as_of).select("id", "date_time"))
    return events.select("id", _next_month().alias("month"))


def monthly_counts(df: DataFrame, as_of: datetime | str) -> DataFrame:
    """``month, count``: events per month label (label M covers the month before M)."""
    labelled = _before_current_month(df, as_of).withColumn("month", _next_month())
    return count_events(labelled, "month")


def month_axis(df: DataFrame, as_of: datetime | str) -> DataFrame:
    """``month``: month starts from the earliest event's month to ``as_of``'s month, inclusive."""
    current = TZ.utc_month_start(TZ.as_instant(as_of))
    first = df.agg(F.min("date_time").alias("first"))
    return first.select(
        F.explode(
            F.when(
                F.date_trunc("month", "first") <= F.lit(current),
                F.sequence(
                    F.date_trunc("month", "first"), F.lit(current), F.expr("INTERVAL 1 MONTH")
                ),
            ).otherwise(F.array().cast("array<timestamp>"))
        ).alias("month")
    )


def _running(counts: DataFrame) -> DataFrame:
    # One row per month: the window holds as many rows as the log spans months.
    return counts.withColumn(
        "count",
        F.sum("count")
        .over(Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow))
        .cast("long"),
    )


def cumulative_usage(df: DataFrame, as_of: datetime | str) -> DataFrame:
    """``month, count``: running total at each month whose previous month had searches."""
    return _running(monthly_counts(df, as_of)).select("month", "count")


def cumulative_usage_filled(df: DataFrame, as_of: datetime | str) -> DataFrame:
    """``month, count``: running total at every axis month, gap months included (first is 0)."""
    counts = monthly_counts(df, as_of)
    axis = month_axis(df, as_of)
    filled = axis.join(counts, "month", "left").select(
        "month", F.coalesce("count", F.lit(0)).alias("count")
    )
    return _running(filled).select("month", "count")


def history(df: DataFrame, as_of: datetime | str) -> DataFrame:
    """``month, count`` with months as epoch seconds, in month order."""
    return cumulative_usage(df, as_of).select(
        F.unix_seconds("month").alias("month"), "count"
    ).orderBy("month")
