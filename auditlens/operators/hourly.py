"""Hourly usage profiles: searches per local hour, averaged per weekday and weekend day.

Hours and weekends are read in the local zone with daylight saving, so when
clocks go back two UTC hours fall into local hour 1.  Averages divide by the
number of calendar days of each type in the window, idle days included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlens.functions import groups as G
from auditlens.functions import timezones as TZ
from auditlens.operators.counts import count_events
from auditlens.operators.filters import group_match, in_window, web_traffic
from auditlens.operators.patterns import pattern_pairs
from auditlens.session import checkpoint_root
from auditlens.settings import DEFAULT_SETTINGS, ReportSettings

TRACES = (("weekday", 0, 1), ("weekend", 1, 2))


def with_local_hour(df: DataFrame, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    return df.withColumn("weekend", TZ.local_weekend("date_time", settings.local_tz)).withColumn(
        "hour", TZ.local_hour("date_time", settings.local_tz)
    )


def hourly_counts(
    df: DataFrame,
    window: TZ.Window,
    group: str | None = None,
    settings: ReportSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """``weekend, hour, count`` for a window.

    Default traffic is the web client; a group pattern, if given, replaces the
    client test.  The window must have a start: averages need a first day, and
    an unbounded scan of the whole log is not a report.
    """
    if window.start is None:
        raise ValueError("hourly usage needs a window start")
    f = in_window(df, window)
    f = group_match(f, group) if group else web_traffic(f, settings)
    return count_events(with_local_hour(f, settings), "weekend", "hour")


def trace_frame(spark: SparkSession, weekdays: int, weekend_days: int) -> DataFrame:
    """``trace, weekend, position, days`` for each day type present in the window."""
    days = {0: weekdays, 1: weekend_days}
    rows = [(t, w, pos, days[w]) for t, w, pos in TRACES if days[w] > 0]
    return spark.createDataFrame(
        rows, "trace string, weekend int, position int, days int"
    )


def _with_hours(df: DataFrame) -> DataFrame:
    return df.withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))


def hour_grid_fill(hourly: DataFrame, weekdays: int, weekend_days: int) -> DataFrame:
    """``trace, hour, count``: 24 hours per present day type, missing hours 0."""
    grid = _with_hours(trace_frame(hourly.sparkSession, weekdays, weekend_days))
    return grid.join(hourly, ["weekend", "hour"], "left").select(
        "trace", "hour", F.coalesce("count", F.lit(0)).cast("long").alias("count")
    )


def hourly_average_by_day_type(hourly: DataFrame, weekdays: int, weekend_days: int) -> DataFrame:
    """``trace, hour, count``: hourly count divided by the days of its type."""
    grid = _with_hours(trace_frame(hourly.sparkSession, weekdays, weekend_days))
    return grid.join(hourly, ["weekend", "hour"], "left").select(
        "trace",
        "hour",
        (F.coalesce("count", F.lit(0)).cast("double") / F.col("days")).alias("count"),
    )


def hourly_average_overall(hourly: DataFrame, weekdays: int, weekend_days: int) -> DataFrame:
    """``hour, count``: all searches at that hour over all days; needs both day types."""
    spark = hourly.sparkSession
    if weekdays <= 0 or weekend_days <= 0:
        return spark.createDataFrame([], "hour int, count double")
    per_hour = hourly.groupBy("hour").agg(F.sum("count").alias("n"))
    hours = spark.range(24).select(F.col("id").cast("int").alias("hour"))
    return hours.join(per_hour, "hour", "left").select(
        "hour",
        (F.coalesce("n", F.lit(0)).cast("double") / F.lit(weekdays + weekend_days)).alias("count"),
    )


def hourly_profile(hourly: DataFrame, weekdays: int, weekend_days: int) -> DataFrame:
    """``trace, position, hour, count``: weekday (1), weekend (2) and average (3) traces."""
    by_type = hourly_average_by_day_type(hourly, weekdays, weekend_days)
    pos = F.when(F.col("trace") == "weekday", 1).otherwise(2)
    typed = by_type.select("trace", pos.alias("position"), "hour", "count")
    overall = hourly_average_overall(hourly, weekdays, weekend_days).select(
        F.lit("average").alias("trace"), F.lit(3).alias("position"), "hour", "count"
    )
    return typed.unionByName(overall)


def group_hourly_profiles(
    df: DataFrame,
    window: TZ.Window,
    weekdays: int,
    weekend_days: int,
    settings: ReportSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """``name, trace, hour, count``: the hourly profile under each group name's text filter.

    Names are the distinct group elements of events in the window.  Events are
    first counted per (group text, weekend, hour), checkpointed once, and
    names are matched to the distinct texts with :func:`pattern_pairs`, so the
    log is scanned once and the work grows with texts and names, never with
    names x events.
    """
    listed = with_local_hour(
        in_window(df, window).select(
            "id", "date_time", F.filter("groups", lambda g: g.isNotNull()).alias("groups")
        ),
        settings,
    )
    checkpoint_root(df.sparkSession)
    cells = (
        count_events(listed, "groups", "weekend", "hour", name="n")
        .withColumn("text", G.group_text("groups"))
        .checkpoint(eager=True)
    )
    names = cells.select(F.explode("groups").alias("pattern")).distinct()
    pairs = pattern_pairs(names, cells.select("text"))
    counts = (
        pairs.join(cells, "text")
        .groupBy("pattern", "weekend", "hour")
        .agg(F.sum("n").alias("count"))
    )
    types = [(t, w, {0: weekdays, 1: weekend_days}[w]) for t, w, _ in TRACES]
    types = [x for x in types if x[2] > 0]
    trace_rows = [
        F.struct(F.lit(t).alias("trace"), F.lit(w).alias("weekend"), F.lit(d).alias("days"))
        for t, w, d in types
    ]
    grid = names.select("pattern", F.explode(F.array(*trace_rows)).alias("t")).select(
        "pattern", "t.*"
    )
    grid = _with_hours(grid)
    typed = grid.join(counts, ["pattern", "weekend", "hour"], "left").select(
        F.col("pattern").alias("name"),
        "trace",
        "hour",
        (F.coalesce("count", F.lit(0)).cast("double") / F.col("days")).alias("count"),
        F.coalesce("count", F.lit(0)).alias("_n"),
    )
    out = typed.drop("_n")
    if weekdays > 0 and weekend_days > 0:
        overall = (
            typed.groupBy("name", "hour")
            .agg(F.sum("_n").alias("_n"))
            .select(
                "name",
                F.lit("average").alias("trace"),
                "hour",
                (F.col("_n").cast("double") / F.lit(weekdays + weekend_days)).alias("count"),
            )
        )
        out = out.unionByName(overall)
    return out
