"""Dates, local times and report windows.

Report dates are calendar dates in the local zone (London by default); a date
stands for the instant of local midnight, daylight saving applied.  Day and
month buckets are UTC.  Column expressions here assume a UTC session
(:func:`auditlens.session.use_utc`).
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import date, datetime, timedelta, timezone
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

_REPORT_DATE = re.compile(r"\d{4}-\d{2}-\d{2}")
# Spark regular expression for a strict report date: four, two and two digits.
REPORT_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def parse_report_date(text: str) -> date:
    """Parse a report date given as exactly ``YYYY-MM-DD`` naming a real day.

    Anything else (spaces, one-digit months, 2024-02-30) raises ``ValueError``.
    """
    if not isinstance(text, str) or not _REPORT_DATE.fullmatch(text):
        raise ValueError(f"report dates must be YYYY-MM-DD, got {text!r}")
    return date.fromisoformat(text)


def local_midnight(day: date, tz: str) -> datetime:
    """The UTC instant at which ``day`` begins in zone ``tz``."""
    return datetime(day.year, day.month, day.day, tzinfo=ZoneInfo(tz)).astimezone(timezone.utc)


def as_instant(value: datetime | str) -> datetime:
    """An aware UTC datetime from an aware datetime or ISO-8601 text with offset."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        raise ValueError("instants must carry a time zone offset")
    return value.astimezone(timezone.utc)


def local_date_of(instant: datetime, tz: str) -> date:
    """The calendar date in zone ``tz`` at ``instant``."""
    return as_instant(instant).astimezone(ZoneInfo(tz)).date()


def day_start(as_of: datetime, tz: str) -> datetime:
    """Local midnight of the local day containing ``as_of``, as a UTC instant."""
    return local_midnight(local_date_of(as_of, tz), tz)


def month_start(as_of: datetime, tz: str) -> datetime:
    """Local midnight of the first day of the local month containing ``as_of``."""
    d = local_date_of(as_of, tz)
    return local_midnight(d.replace(day=1), tz)


def utc_month_start(as_of: datetime) -> datetime:
    """First instant of the UTC calendar month containing ``as_of``."""
    t = as_instant(as_of)
    return datetime(t.year, t.month, 1, tzinfo=timezone.utc)


@dataclass(frozen=True)
class Window:
    """A half-open window of instants ``[start, end)``; either end may be open."""

    start: datetime | None
    end: datetime | None

    def condition(self, ts: Column | str = "date_time") -> Column:
        ts = F.col(ts) if isinstance(ts, str) else ts
        cond = F.lit(True)
        if self.start is not None:
            cond = cond & (ts >= F.lit(self.start))
        if self.end is not None:
            cond = cond & (ts < F.lit(self.end))
        return cond


def local_date_window(start: str | None, end: str | None, tz: str) -> Window:
    """The window from local midnight of ``start`` to local midnight of ``end``.

    ``end`` is exclusive.  Empty strings count as absent.  Malformed dates, or
    an end before the start, raise ``ValueError``.
    """
    s = parse_report_date(start) if start else None
    e = parse_report_date(end) if end else None
    if s is not None and e is not None and e < s:
        raise ValueError(f"window ends ({end}) before it starts ({start})")
    return Window(
        local_midnight(s, tz) if s is not None else None,
        local_midnight(e, tz) if e is not None else None,
    )


def report_window(
    start: str | None, end: str | None, tz: str, as_of: datetime | str
) -> Window:
    """The usage report window: with no start, it begins at the local month start."""
    w = local_date_window(start, end, tz)
    if w.start is None:
        w = Window(month_start(as_of_instant(as_of), tz), w.end)
    return w


def as_of_instant(as_of: datetime | str) -> datetime:
    return as_instant(as_of)


def day_type_counts(
    start: str, end: str | None, tz: str, as_of: datetime | str, count_end_day: bool = True
) -> tuple[int, int]:
    """Weekdays and weekend days (Saturday, Sunday) in a report window.

    Both the start and end dates are counted (``count_end_day=False`` leaves the
    exclusive end date out).  With no end date the count runs through the local
    date of ``as_of``.  A reversed range counts the days between, as a span.
    """
    s = parse_report_date(start)
    if end:
        e = parse_report_date(end)
        if not count_end_day:
            e = e - timedelta(days=1)
    else:
        e = local_date_of(as_of_instant(as_of), tz)
    if e < s:
        s, e = e, s
    weekdays = weekend = 0
    n = (e - s).days + 1
    full, rest = divmod(n, 7)
    weekdays, weekend = full * 5, full * 2
    for i in range(rest):
        if (s + timedelta(days=full * 7 + i)).weekday() >= 5:
            weekend += 1
        else:
            weekdays += 1
    return weekdays, weekend


# ---- column expressions -------------------------------------------------


def utc_date(ts: Column | str = "date_time") -> Column:
    """UTC calendar date of an instant."""
    return F.to_date(ts)


def utc_hour_start(ts: Column | str = "date_time") -> Column:
    """The instant truncated to its UTC hour."""
    return F.date_trunc("hour", ts)


def utc_month(ts: Column | str = "date_time") -> Column:
    """First instant of the instant's UTC calendar month."""
    return F.date_trunc("month", ts)


def local_time(ts: Column | str, tz: str) -> Column:
    """Wall-clock time in ``tz``, as a timestamp rendered in the UTC session."""
    return F.from_utc_timestamp(ts, tz)


def local_hour(ts: Column | str, tz: str) -> Column:
    """Local hour of day 0-23, daylight saving applied."""
    return F.hour(local_time(ts, tz))


def local_weekend(ts: Column | str, tz: str) -> Column:
    """1 if the local calendar day is a Saturday or Sunday, else 0."""
    return F.when(F.weekday(local_time(ts, tz)) >= 5, 1).otherwise(0)


def local_midnight_col(day: Column, tz: str) -> Column:
    """UTC instant of local midnight for a date column."""
    return F.make_timestamp(
        F.year(day), F.month(day), F.dayofmonth(day), F.lit(0), F.lit(0), F.lit(0), F.lit(tz)
    )


def epoch_millis(day: Column) -> Column:
    """Epoch milliseconds of UTC midnight of a date."""
    return F.unix_millis(F.to_timestamp(day))


def strict_date(text: Column) -> Column:
    """The date a ``YYYY-MM-DD`` text names, or null if it is not one exactly."""
    return F.when(text.rlike(REPORT_DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))
