"""Forecast of daily searches from a trend line and the shape of the week."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from auditlens.functions import timezones as TZ
from auditlens.operators.counts import count_events

TREND_DAYS = 56


def usage_forecast(
    df: DataFrame, cutoff: datetime, days: int = 28, history_days: int = 364
) -> DataFrame:
    """``date, forecast`` for the ``days`` UTC dates from ``cutoff`` (a UTC midnight) on.

    Learns from the ``history_days`` dates before the cutoff, or from the log's first
    event if that is later: a straight line through the daily counts, times the share
    that each day of the week has of it.  A history under ``TREND_DAYS`` days is too
    short to tell growth from chance and is taken as level.  Without events every
    forecast is 0.
    """
    first = cutoff - timedelta(days=history_days)
    learned = df.where((F.col("date_time") >= F.lit(first)) & (F.col("date_time") < F.lit(cutoff)))
    daily = count_events(learned.withColumn("date", TZ.utc_date("date_time")), "date")
    calendar = df.sparkSession.range(history_days + days).select(
        F.col("id").cast("int").alias("day"),
        F.date_add(F.lit(first.date()), F.col("id").cast("int")).alias("date"),
    )
    # One row per date, so these windows hold about a year of rows however large the log is.
    everything, weekday = Window.partitionBy(), Window.partitionBy(F.weekday("date"))
    known = (F.col("day") < history_days) & (F.col("day") >= F.col("first_day"))
    counted = (
        calendar.join(daily, "date", "left")
        .withColumn("first_day", F.min(F.when(F.col("count") > 0, F.col("day"))).over(everything))
        .withColumn("count", F.when(known, F.coalesce("count", F.lit(0))).cast("double"))
    )
    slope = F.when(
        F.count("count").over(everything) >= TREND_DAYS, F.regr_slope("count", "day").over(everything)
    )
    middle = F.avg(F.when(F.col("count").isNotNull(), F.col("day"))).over(everything)
    line = F.avg("count").over(everything) + F.coalesce(slope, F.lit(0.0)) * (F.col("day") - middle)
    fitted = counted.withColumn("line", F.greatest(F.coalesce(line, F.lit(0.0)), F.lit(0.0)))
    on_line = F.sum(F.when(F.col("count").isNotNull(), F.col("line"))).over(weekday)
    share = F.when(on_line > 0, F.sum("count").over(weekday) / on_line)
    return (
        fitted.withColumn("forecast", F.col("line") * F.coalesce(share, F.lit(1.0)))
        .where(F.col("day") >= history_days)
        .select("date", "forecast")
    )
