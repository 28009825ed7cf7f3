"""The three reports: usage (for a window and group filters), dashboard and history.

The usage report reads the log once.  Events in the window are deduplicated
and reduced to the hour cube (UTC hour, dataset, client, group list), and
every part of the report is a sum over that cube: the daily series, the group
table, dataset totals, the filtered total and the hourly profile.  London's
offset from UTC is a whole number of hours, so local hours and dates of a UTC
hour bucket are exact.

Filters reach the parts the way users of the report expect: the daily series
and filtered total take the include and exclude filters, the hourly profile
takes the include filter (which replaces its default web-client filter), and
the dataset totals and group table take neither.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlens.functions import groups as G
from auditlens.functions import timezones as TZ
from auditlens.functions.money import cost_saving
from auditlens.operators import counts as C
from auditlens.operators import history as H
from auditlens.operators import hourly as HR
from auditlens.operators.filters import combined_filter, exclude_any_condition
from auditlens.operators.grouptree import group_tree
from auditlens.session import checkpoint_root
from auditlens.settings import DEFAULT_SETTINGS, ReportSettings
from auditlens.sources.audit import distinct_events
from auditlens.sources.catalog import report_datasets


def daily_series(usage: DataFrame, catalog: DataFrame) -> DataFrame:
    """``name, position, points``: one series per catalog dataset drawn daily.

    ``usage`` is a daily-usage result (``date, dataset, count``).  Points are
    ``(date as epoch ms of UTC midnight, usage)`` sorted by date; a dataset
    with no events has an empty series and other dataset values are not drawn.
    A series holds one point per day of the window, so collecting it is bounded
    by the window, not by the number of events.
    """
    points = usage.groupBy("dataset").agg(
        F.sort_array(
            F.collect_list(
                F.struct(TZ.epoch_millis(F.col("date")).alias("date"), F.col("count").alias("usage"))
            )
        ).alias("points")
    )
    empty = F.array().cast("array<struct<date:bigint,usage:bigint>>")
    return report_datasets(catalog).join(points, "dataset", "left").select(
        F.col("dataset").alias("name"),
        F.col("display_order").alias("position"),
        F.coalesce("points", empty).alias("points"),
    )


def dashboard(
    events: DataFrame, as_of: datetime | str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """``all_time, today_searches, customer_cost_saving`` in one pass over the log."""
    midnight = F.lit(TZ.day_start(TZ.as_instant(as_of), settings.local_tz))
    counts = distinct_events(events.select("id", "date_time")).agg(
        F.count(F.lit(1)).alias("all_time"),
        F.count_if(F.col("date_time") >= midnight).alias("today_searches"),
    )
    return counts.select(
        "all_time", "today_searches", cost_saving("all_time", settings).alias("customer_cost_saving")
    )


def cost_saving_report(events: DataFrame, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """``searches, cost_saving`` for the whole log."""
    n = C.total_events(events, "searches")
    return n.select("searches", cost_saving("searches", settings).alias("cost_saving"))


def date_axis(spark, start: str, end: str | None, as_of: datetime | str, settings: ReportSettings):
    """``date``: each local date from ``start`` up to but excluding ``end`` (or through today)."""
    s = TZ.parse_report_date(start)
    if end:
        last = TZ.parse_report_date(end) - timedelta(days=1)
    else:
        last = TZ.local_date_of(TZ.as_instant(as_of), settings.local_tz)
    return spark.range(1).select(
        F.explode(
            F.when(F.lit(s) <= F.lit(last), F.sequence(F.lit(s), F.lit(last))).otherwise(
                F.array().cast("array<date>")
            )
        ).alias("date")
    )


def _cube_filter(
    cube: DataFrame, group: str | None, without_group: str | Sequence[str] | None
) -> DataFrame:
    text = G.group_text("groups")
    cond: Column = F.lit(True)
    if group:
        cond = cond & G.text_matches(text, group)
    if isinstance(without_group, str):
        if without_group:
            cond = cond & ~G.text_matches(text, without_group)
    elif without_group:
        cond = cond & exclude_any_condition(list(without_group))
    return cube.where(cond)


def usage_report_parts(
    events: DataFrame,
    catalog: DataFrame,
    start: str | None,
    end: str | None,
    as_of: datetime | str,
    group: str | None = None,
    without_group: str | Sequence[str] | None = None,
    settings: ReportSettings = DEFAULT_SETTINGS,
    count_end_day: bool = True,
) -> dict[str, DataFrame]:
    """The usage report as named DataFrames, all derived from one hour cube.

    Parts: ``parameters`` (window and filters as given), ``dates`` (the date axis), ``datasets`` (daily series), ``groups``
    (group table), ``totals`` (dataset totals), ``total`` (filtered count)
    and ``hourly`` (hourly profile).  ``count_end_day=False`` stops the hourly
    day counts at the day before the exclusive end date.
    """
    spark = events.sparkSession
    window = TZ.report_window(start, end, settings.local_tz, as_of)
    start_text = start or TZ.local_date_of(window.start, settings.local_tz).isoformat()
    # Every part reads the cube, each with its own filters; checkpointing it
    # once means the log is scanned and deduplicated once per report.
    checkpoint_root(spark)
    cube = C.usage_hour_cube(events, window).checkpoint(eager=True)

    filtered = _cube_filter(cube, group, without_group)
    daily = (
        filtered.withColumn("date", TZ.utc_date("hour_start"))
        .groupBy("date", "dataset")
        .agg(F.sum("count").cast("long").alias("count"))
    )
    by_group = (
        cube.select(F.explode_outer("groups").alias("name"), "dataset", "count")
        .withColumn("name", F.coalesce("name", F.lit(settings.ungrouped_label)))
        .groupBy("name", "dataset")
        .agg(F.sum("count").cast("long").alias("count"))
    )
    per_dataset = cube.groupBy("dataset").agg(F.sum("count").cast("long").alias("count"))
    totals = per_dataset.select("dataset", F.lit(False).alias("is_total"), "count").unionByName(
        per_dataset.agg(
            F.lit(None).cast("string").alias("dataset"),
            F.lit(True).alias("is_total"),
            F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("count"),
        )
    )
    total = filtered.agg(F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("count"))

    hourly_src = _cube_filter(cube, group, None) if group else cube.where(
        F.col("client") == F.lit(settings.web_client)
    )
    hourly = (
        HR.with_local_hour(hourly_src.withColumnRenamed("hour_start", "date_time"), settings)
        .groupBy("weekend", "hour")
        .agg(F.sum("count").cast("long").alias("count"))
    )
    weekdays, weekend_days = TZ.day_type_counts(
        start_text, end, settings.local_tz, as_of, count_end_day=count_end_day
    )
    pattern = without_group if isinstance(without_group, str) else None
    exact = list(without_group or []) if pattern is None else []
    parameters = spark.range(1).select(
        F.lit(start_text).alias("from"),
        F.lit(end).cast("string").alias("to"),
        F.lit(group).cast("string").alias("current_group"),
        F.lit(pattern).cast("string").alias("without_group"),
        F.array(*map(F.lit, exact)).cast("array<string>").alias("without_groups"),
    )
    return {
        "parameters": parameters,
        "dates": date_axis(spark, start_text, end, as_of, settings).select(
            TZ.epoch_millis(F.col("date")).alias("date")
        ),
        "datasets": daily_series(daily, catalog),
        "groups": group_tree(by_group, settings, materialize=False),
        "totals": totals,
        "total": total,
        "hourly": HR.hourly_profile(hourly, weekdays, weekend_days),
    }


def usage_report(
    events: DataFrame,
    catalog: DataFrame,
    start: str | None,
    end: str | None,
    as_of: datetime | str,
    group: str | None = None,
    without_group: str | Sequence[str] | None = None,
    settings: ReportSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """The usage report as one long table: ``part, body`` with one JSON document per row.

    Each row is one element of a report part (a date, a series, a group row,
    a total, a trace point); rows of all parts are unioned, so the report is
    produced by a single distributed plan and written by any sink.
    """
    parts = usage_report_parts(
        events, catalog, start, end, as_of, group, without_group, settings
    )
    out = None
    for name, df in parts.items():
        rows = df.select(
            F.lit(name).alias("part"),
            F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("body"),
        )
        out = rows if out is None else out.unionByName(rows)
    return out


def history_report(events: DataFrame, as_of: datetime | str) -> DataFrame:
    """``month, count``: cumulative searches before each month start, months as epoch seconds."""
    return H.history(events, as_of)


def export_reports(
    events: DataFrame,
    catalog: DataFrame,
    target: str,
    start: str | None,
    end: str | None,
    as_of: datetime | str,
    group: str | None = None,
    without_group: str | Sequence[str] | None = None,
    settings: ReportSettings = DEFAULT_SETTINGS,
) -> dict[str, str]:
    """Write the usage, dashboard and history reports as JSON Lines under ``target``.

    Returns the folder written for each report.  Null fields are written out
    (``ignoreNullFields=false``) so every document has the same keys.
    """
    out = {
        "usage": usage_report(events, catalog, start, end, as_of, group, without_group, settings),
        "dashboard": dashboard(events, as_of, settings),
        "history": history_report(events, as_of),
    }
    paths = {}
    for name, df in out.items():
        path = f"{target.rstrip('/')}/{name}"
        df.write.mode("overwrite").option("ignoreNullFields", "false").json(path)
        paths[name] = path
    return paths


def filtered_count(
    events: DataFrame,
    window: TZ.Window | None,
    group: str | None = None,
    without_group: str | Sequence[str] | None = None,
) -> DataFrame:
    """``count``: searches in the window under the include and exclude filters (0 if none)."""
    return C.total_events(combined_filter(events, window, group, without_group))
