"""Row filters over audit events: time windows and group conditions.

Every filter keeps the input's columns and rows (copies included), so filters
compose freely and run before the per-id deduplication; time conditions
compare the raw ``date_time`` with literal instants so they reach the Parquet
scan as pushed filters.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlens.functions import groups as G
from auditlens.functions import timezones as TZ
from auditlens.settings import DEFAULT_SETTINGS, ReportSettings


def time_range(
    df: DataFrame, lo: datetime | str | None = None, hi: datetime | str | None = None
) -> DataFrame:
    """Keep events with ``lo <= date_time < hi``; either bound may be ``None``."""
    w = TZ.Window(
        TZ.as_instant(lo) if lo is not None else None,
        TZ.as_instant(hi) if hi is not None else None,
    )
    return in_window(df, w)


def in_window(df: DataFrame, window: TZ.Window) -> DataFrame:
    """Keep events inside a resolved window.

    On a loaded event table (which has the UTC ``event_date`` partition
    column) the implied date bounds are added too, so whole date folders
    outside the window are never listed or read.
    """
    cond = window.condition("date_time")
    if "event_date" in df.columns:
        if window.start is not None:
            cond = cond & (F.col("event_date") >= F.lit(window.start.date()))
        if window.end is not None:
            cond = cond & (F.col("event_date") <= F.lit(window.end.date()))
    return df.where(cond)


def local_date_window(
    df: DataFrame,
    start: str | None,
    end: str | None,
    settings: ReportSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Keep events from local midnight of ``start`` to local midnight of ``end``.

    Dates must be exactly ``YYYY-MM-DD``; a malformed date or a reversed window
    raises ``ValueError`` instead of returning an empty result.
    """
    return in_window(df, TZ.local_date_window(start, end, settings.local_tz))


def month_to_date(
    df: DataFrame, as_of: datetime | str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Keep events since the local month of ``as_of`` began, with no upper bound."""
    start = TZ.month_start(TZ.as_instant(as_of), settings.local_tz)
    return in_window(df, TZ.Window(start, None))


def group_match_condition(pattern: str | Column, groups: str = "groups") -> Column:
    return G.text_matches(G.group_text(groups), pattern)


def group_match(df: DataFrame, pattern: str) -> DataFrame:
    """Keep events whose group text contains ``pattern``, ignoring case.

    ``%`` matches any run and ``_`` any one character; ``{}`` finds events
    without groups.
    """
    return df.where(group_match_condition(pattern))


def group_exclude_pattern(df: DataFrame, pattern: str) -> DataFrame:
    """Drop events whose group text contains ``pattern``; complement of :func:`group_match`."""
    return df.where(~group_match_condition(pattern))


def exclude_any_condition(names: Sequence[str] | Column, groups: str = "groups") -> Column:
    listed = names if isinstance(names, Column) else F.array(*[F.lit(n) for n in names])
    g = F.filter(F.col(groups), lambda e: e.isNotNull())
    hit = F.exists(g, lambda e: F.array_contains(listed, e))
    return ~F.coalesce(hit, F.lit(False))


def group_exclude_any(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop events holding any listed group name, by exact element equality.

    Null elements never match and an empty list drops nothing.
    """
    names = list(dict.fromkeys(names))
    if not names:
        return df
    return df.where(exclude_any_condition(names))


def ungrouped_events(df: DataFrame) -> DataFrame:
    """Keep events whose group list is empty once null elements are removed."""
    return df.where(F.size(F.filter("groups", lambda g: g.isNotNull())) == 0)


def web_traffic(df: DataFrame, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Keep events made through the web client (exact, case-sensitive)."""
    return df.where(F.col("client") == F.lit(settings.web_client))


def exclude_monitoring(df: DataFrame, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Drop events holding a monitoring group (an element starting with the prefix).

    Optional: the default hourly traffic filter tests only the client.
    """
    prefix = settings.monitoring_prefix
    return df.where(
        ~F.coalesce(F.exists("groups", lambda g: g.startswith(prefix)), F.lit(False))
    )


def combined_filter(
    df: DataFrame,
    window: TZ.Window | None = None,
    group: str | None = None,
    without_group: str | Sequence[str] | None = None,
) -> DataFrame:
    """Apply whichever of a window, an include pattern and an exclusion were given.

    An empty string counts as absent.  A string exclusion is a pattern
    (:func:`group_exclude_pattern`); a list is a set of exact names
    (:func:`group_exclude_any`).
    """
    if window is not None:
        df = in_window(df, window)
    if group:
        df = group_match(df, group)
    if isinstance(without_group, str):
        if without_group:
            df = group_exclude_pattern(df, without_group)
    elif without_group is not None:
        df = group_exclude_any(df, without_group)
    return df
