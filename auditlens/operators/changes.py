"""What changed in the use of the service: gaps in the log, new levels, and their causes.

Everything starts from counts per day, week or combination of properties, so what is
compared grows with the calendar and the number of groups, not with the traffic.
"""

from __future__ import annotations

from datetime import date, datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditlens.functions import timezones as TZ
from auditlens.operators.counts import count_events
from auditlens.operators.filters import in_window
from auditlens.settings import DEFAULT_SETTINGS, ReportSettings
from auditlens.sources.audit import distinct_events


def _median(values: Column) -> Column:
    """Median of an array without nulls; null if it is empty."""
    ordered, n = F.array_sort(values), F.size(values)
    return F.when(n > 0, (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2)


def log_gaps(df: DataFrame, before: date, weeks: int = 4) -> DataFrame:
    """``first_date, last_date, searches, expected``: runs of dates with under half the usual events.

    A UTC date's expected count is the median of the same weekday in the ``weeks`` before
    and after it, within the dates from the first event to the day before ``before``.
    """
    daily = count_events(df.withColumn("date", TZ.utc_date("date_time")).where(F.col("date") < F.lit(before)), "date", name="n")
    span = daily.agg(F.min("date").alias("first")).where("first is not null")
    dates = span.select(F.explode(F.sequence("first", F.date_sub(F.lit(before), 1))).alias("date"))
    # One row per date of the log's span.
    filled = dates.join(daily, "date", "left").select("date", F.coalesce("n", F.lit(0)).alias("n"))
    weekday = Window.partitionBy(F.dayofweek("date")).orderBy("date")
    near = F.concat(*(F.collect_list("n").over(weekday.rowsBetween(*side)) for side in ((-weeks, -1), (1, weeks))))
    low = filled.withColumn("expected", _median(near)).where(2 * F.col("n") < F.col("expected"))
    run = F.date_sub("date", F.row_number().over(Window.orderBy("date")))
    return (
        low.withColumn("run", run)
        .groupBy("run")
        .agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.sum("n").alias("searches"), F.sum("expected").alias("expected"))
        .drop("run")
    )


def usage_drivers(df: DataFrame, start: str, middle: str, end: str, share: float = 0.01, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Which combinations of dataset, client, group and local hour explain a change in use.

    Compares events from ``start`` to ``middle`` with those from there to ``end`` (local
    dates).  A cell fixes any of the four properties, null marks the others:
    ``dataset, client, group_name, hour, searches_before, searches_after, change``.  Cells
    stay whose count changed by at least ``share`` of the busier window's events.  An event
    with several groups is in the cells of each, but once in a cell that fixes no group.
    """
    tz = settings.local_tz
    split = TZ.local_midnight(TZ.parse_report_date(middle), tz)
    events = distinct_events(in_window(df, TZ.local_date_window(start, end, tz)).select("id", "date_time", "dataset", "client", "groups"))
    later = F.col("date_time") >= F.lit(split)
    # Counted once by all four properties; the cells below add these few rows up.
    cells = events.groupBy("dataset", "client", TZ.local_hour("date_time", tz).cast("int").alias("hour"), F.array_distinct("groups").alias("groups")).agg(
        F.count_if(~later).alias("before"), F.count_if(later).alias("after")
    ).checkpoint()
    counts = [F.sum("before").alias("searches_before"), F.sum("after").alias("searches_after")]
    names = F.when(F.size("groups") > 0, F.col("groups")).otherwise(F.array(F.lit(settings.ungrouped_label)))
    grouped = cells.withColumn("group_name", F.explode(names))
    free = [F.col(c) for c in ("dataset", "client", "hour")]
    any_group = cells.cube(*free).agg(*counts).withColumn("group_name", F.lit(None).cast("string"))
    # Subtotals over groups would count an event once for each, so only the other three are added up.
    fixed = grouped.groupBy("dataset", "client", "hour", "group_name").agg(*[F.sum(c).alias(c) for c in ("before", "after")])
    sets = [[c for k, c in enumerate(("dataset", "client", "hour")) if mask >> k & 1] for mask in range(8)]
    by_group = fixed.groupingSets([["group_name", *s] for s in sets], "group_name", *free).agg(*counts)
    total = cells.agg(F.greatest(F.sum("before"), F.sum("after")).alias("_busier"))
    change = (F.col("searches_after") - F.col("searches_before")).alias("change")
    rows = any_group.unionByName(by_group).select("dataset", "client", "group_name", "hour", "searches_before", "searches_after", change)
    busier = total.first()[0] or 0
    return rows.where((F.abs("change") >= F.lit(share * busier)) & F.lit(busier > 0))


def split_levels(series: np.ndarray, price: float = 3.0) -> list[tuple[int, int, float]]:
    """Start, length and mean of the levels that divide a series at the least cost.

    A level costs its squared differences from its mean and ``price`` times ln(n) times the
    noise, half the mean squared step between neighbours.  Ties go to fewer levels.
    """
    n = len(series)
    sums, squares = np.concatenate([[0], np.cumsum(series)]), np.concatenate([[0], np.cumsum(series * series)])
    noise = float((np.diff(series) ** 2).mean()) / 2 if n > 1 else 0.0
    per_level = price * np.log(n) * noise
    slack = 1e-9 * (1 + float(squares[-1]))  # what rounding may add
    cost, levels, came = np.zeros(n + 1), np.zeros(n + 1, np.int64), np.zeros(n + 1, np.int64)
    for end in range(1, n + 1):
        starts = np.arange(end)
        spread = squares[end] - squares[:end] - (sums[end] - sums[:end]) ** 2 / (end - starts)
        total = cost[:end] + np.maximum(spread, 0) + per_level
        tied = np.flatnonzero(total <= total.min() + slack)
        best = tied[levels[tied].argmin()]
        cost[end], levels[end], came[end] = total[best], levels[best] + 1, best
    out, end = [], n
    while end:
        start = int(came[end])
        out.append((start, end - start, float(sums[end] - sums[start]) / (end - start)))
        end = start
    return out[::-1]


def usage_change_points(df: DataFrame, as_of: datetime | str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """``name, level, first_week, weeks, weekly_searches``: when each group's use moved to a new level.

    Weeks run from Monday to Sunday (UTC); those count that lie between the log's first
    event and ``as_of``.  Weeks without events count 0.
    """
    week = F.to_date(F.date_trunc("week", "date_time"))
    # The first Monday midnight at or after the first event, and the last one by as_of.
    almost = F.expr("INTERVAL 7 DAYS") - F.expr("INTERVAL 1 MICROSECOND")
    bounds = df.agg(
        F.to_date(F.date_trunc("week", F.min("date_time") + almost)).alias("low"),
        F.to_date(F.date_trunc("week", F.lit(TZ.as_instant(as_of)))).alias("high"),
    ).first()
    n = max(0, (bounds.high - bounds.low).days // 7) if bounds.low else 0
    events = distinct_events(df.where((week >= F.lit(bounds.low)) & (week < F.lit(bounds.high))).select("id", "date_time", "groups"))
    names = F.when(F.size("groups") > 0, F.array_distinct("groups")).otherwise(F.array(F.lit(settings.ungrouped_label)))
    place = F.floor(F.datediff(week, F.lit(bounds.low)) / 7).cast("int")
    weekly = events.select(place.alias("week"), F.explode(names).alias("name")).groupBy("name", "week").agg(F.count("*").alias("n"))

    @F.arrow_udf("array<struct<start int, weeks int, mean double>>")
    def levels(places: pa.Array, counts: pa.Array) -> pa.Array:
        out = []
        for at, count in zip(places.to_pylist(), counts.to_pylist(), strict=True):
            series = np.zeros(n)
            series[at] = count
            out.append([{"start": s, "weeks": k, "mean": m} for s, k, m in split_levels(series)])
        return pa.array(out, pa.list_(pa.struct([("start", pa.int32()), ("weeks", pa.int32()), ("mean", pa.float64())])))

    # A group's series has at most one entry per week of the log.
    series = weekly.groupBy("name").agg(F.collect_list(F.struct("week", "n")).alias("s"))
    found = series.select("name", F.posexplode(levels("s.week", "s.n")).alias("level", "l"))
    first_week = F.date_add(F.lit(bounds.low), F.col("l.start") * 7).alias("first_week")
    return found.select("name", (F.col("level") + 1).alias("level"), first_week, "l.weeks", F.col("l.mean").alias("weekly_searches"))
