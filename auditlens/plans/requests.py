"""Validating and replaying logged usage-report requests.

Each logged request names a window of local dates and optional group filters.
:func:`validate_requests` resolves every request to a UTC window or a problem.
:func:`request_totals` answers all valid requests at once: the filtered
search count each one would have shown.

Answering one request means summing events in its window whose group text
passes its filters.  Requests repeat few filter combinations, so each distinct
combination is answered once, as cumulative counts per local date, and a
request's count is the difference of two lookups.  The work grows with
combinations x days plus requests, never with requests x events.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditlens.functions import groups as G
from auditlens.functions import timezones as TZ
from auditlens.operators.patterns import pattern_pairs
from auditlens.session import checkpoint_root
from auditlens.settings import DEFAULT_SETTINGS, ReportSettings
from auditlens.operators.counts import count_events
from auditlens.sources.requests import USAGE_ROUTES


FILTERS = ("current_group", "without_group", "without_groups")


def _absent_if_empty(c: str) -> Column:
    return F.when(F.col(c) != F.lit(""), F.col(c))


def validate_requests(
    requests: DataFrame, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """``request_id, is_valid, window_start, window_end, problem`` for usage-report requests.

    A present date must be exactly ``YYYY-MM-DD`` and real (``bad_from`` is
    checked before ``bad_to``); an end before the start is ``reversed``.
    With no start the window begins at local midnight of the first day of the
    request's local month.  Also returns the local start and end dates
    (``start_date``, ``end_date``) used to replay the request.
    """
    tz = settings.local_tz
    f = _absent_if_empty("from_date")
    t = _absent_if_empty("to_date")
    fd = TZ.strict_date(f)
    td = TZ.strict_date(t)
    problem = (
        F.when(f.isNotNull() & fd.isNull(), "bad_from")
        .when(t.isNotNull() & td.isNull(), "bad_to")
        .when(fd.isNotNull() & td.isNotNull() & (td < fd), "reversed")
    )
    month_of_request = F.trunc(F.to_date(TZ.local_time("requested_at", tz)), "month")
    start_date = F.coalesce(fd, month_of_request)
    ok = problem.isNull()
    return requests.where(F.col("route").isin(*USAGE_ROUTES)).select(
        "request_id",
        ok.alias("is_valid"),
        F.when(ok, TZ.local_midnight_col(start_date, tz)).alias("window_start"),
        F.when(ok, TZ.local_midnight_col(td, tz)).alias("window_end"),
        problem.alias("problem"),
        F.when(ok, start_date).alias("start_date"),
        F.when(ok, td).alias("end_date"),
        _absent_if_empty("current_group").alias("current_group"),
        _absent_if_empty("without_group").alias("without_group"),
        "without_groups",
    )


def valid_requests(requests: DataFrame, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The valid requests, with ``filter`` naming their combination of group filters."""
    valid = validate_requests(requests, settings).where("is_valid")
    return valid.withColumn("filter", F.to_json(F.struct(*FILTERS)))


def _text_day_cells(events: DataFrame, settings: ReportSettings) -> DataFrame:
    """``text, groups, day, n``: distinct events per group list and local date.

    Events are counted per group list first and the list is rendered as text
    once per distinct list afterwards (rendering is one-to-one, so the text
    identifies the list).
    """
    day = F.to_date(TZ.local_time("date_time", settings.local_tz)).alias("day")
    listed = events.select("id", F.filter("groups", lambda g: g.isNotNull()).alias("groups"), day)
    return (
        count_events(listed, "groups", "day", name="n")
        .withColumn("text", G.group_text("groups"))
        .select("text", "groups", "day", "n")
    )


def _excluded() -> Column:
    """Whether a (request, text) pair is removed by the request's exclusions."""
    by_pattern = F.col("without_group").isNotNull() & F.coalesce(
        G.text_matches(F.col("text"), F.col("without_group")), F.lit(False)
    )
    listed = F.coalesce(
        F.exists("groups", lambda e: F.array_contains(F.col("without_groups"), e)),
        F.lit(False),
    )
    return by_pattern | listed


def request_totals(
    events: DataFrame, requests: DataFrame, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """``request_id, searches`` for every valid usage-report request.

    Counts events with ``window_start <= date_time < window_end`` whose group
    text matches ``current_group`` (if set), does not match ``without_group``
    (if set) and holds none of ``without_groups`` exactly.
    """
    valid = valid_requests(requests, settings)
    # The cells feed every branch below; checkpointing them means the log is
    # scanned and deduplicated once.
    checkpoint_root(events.sparkSession)
    cells = _text_day_cells(events, settings).checkpoint(eager=True)
    first, last = cells.agg(F.min("day"), F.date_add(F.max("day"), 1)).first()
    if first is None:
        return valid.select("request_id", F.lit(0).cast("long").alias("searches"))
    combinations = valid.select("filter", *FILTERS).dropDuplicates(["filter"])
    counts = _cumulative(_signed_days(combinations, cells), combinations, cells, first, last)

    # Dates outside the log's span count what its first or last day does.
    within = lambda c: F.least(F.greatest(c, F.lit(first)), F.lit(last))
    asked = valid.select(
        "request_id",
        "filter",
        within(F.col("start_date")).alias("_s"),
        within(F.coalesce("end_date", F.lit(last))).alias("_e"),
    )
    lo = counts.select("filter", F.col("day").alias("_s"), F.col("before").alias("_lo"))
    hi = counts.select("filter", F.col("day").alias("_e"), F.col("before").alias("_hi"))
    # A window whose end precedes its start (possible when the start defaults
    # to the month start) holds no events.
    searches = F.greatest(F.col("_hi") - F.col("_lo"), F.lit(0)).cast("long")
    return asked.join(lo, ["filter", "_s"]).join(hi, ["filter", "_e"]).select("request_id", searches.alias("searches"))


def filtered_texts(combinations: DataFrame, texts: DataFrame) -> DataFrame:
    """``filter, text, sign``: the group texts a filter's patterns and names find.

    With an include pattern these are the texts to count (sign 1); without one
    they are the excluded ones, to be taken from all texts (sign -1).
    """
    including = combinations.where(F.col("current_group").isNotNull())
    other = combinations.where(F.col("current_group").isNull())
    patterns = including.select(F.col("current_group").alias("pattern")).unionByName(
        other.select(F.col("without_group").alias("pattern"))
    )
    found = pattern_pairs(patterns, texts.select("text")).checkpoint(eager=True)
    included = (
        including.join(found, including["current_group"] == found["pattern"])
        .join(texts, "text")
        .where(~_excluded())
        .select("filter", "text", F.lit(1).alias("sign"))
    )
    by_pattern = other.join(found, other["without_group"] == found["pattern"]).select("filter", "text")
    elements = texts.select("text", F.explode(F.array_distinct("groups")).alias("_name"))
    listed = other.select("filter", F.explode(F.array_distinct("without_groups")).alias("_name"))
    by_name = listed.join(elements, "_name").select("filter", "text")
    excluded = by_pattern.unionByName(by_name).distinct().withColumn("sign", F.lit(-1))
    return included.unionByName(excluded)


def _signed_days(combinations: DataFrame, cells: DataFrame) -> DataFrame:
    """``filter, day, n``: events of :func:`filtered_texts`, excluded ones as negative numbers."""
    texts = cells.groupBy("text").agg(F.first("groups").alias("groups"))
    return (
        filtered_texts(combinations, texts)
        .join(cells.select("text", "day", "n"), "text")
        .groupBy("filter", "day")
        .agg(F.sum(F.col("sign") * F.col("n")).alias("n"))
    )


def _cumulative(
    signed: DataFrame, combinations: DataFrame, cells: DataFrame, first: date, last: date
) -> DataFrame:
    """``filter, day, before``: events a filter counts before each day of the log's span.

    The running sum is a window per filter, with one row per day.
    """
    per_day = cells.groupBy("day").agg(F.sum("n").alias("every"))
    calendar = combinations.select(
        "filter",
        F.col("current_group").isNull().alias("_all"),
        F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day"),
    )
    n = F.when(F.col("_all"), F.coalesce("every", F.lit(0))).otherwise(0) + F.coalesce("n", F.lit(0))
    w = Window.partitionBy("filter").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    return (
        calendar.join(per_day, "day", "left")
        .join(signed, ["filter", "day"], "left")
        .select("filter", "day", F.coalesce(F.sum(n).over(w), F.lit(0)).alias("before"))
    )
