"""Search counts by day, dataset, group, user, client and month.

Counting rule: an event is an id.  Rows repeated across overlapping exports
are copies of one event, so each count first reduces rows to distinct
``(keys, id)`` pairs.  That step shuffles on the keys *and* the id, so a hot
key (one account making a third of all searches) still spreads evenly, and
the second, per-key step works on already partially aggregated rows.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from auditlens.functions import groups as G
from auditlens.functions import timezones as TZ
from auditlens.operators.filters import in_window
from auditlens.session import checkpoint_root
from auditlens.settings import DEFAULT_SETTINGS, ReportSettings
from auditlens.sources.audit import distinct_events
from auditlens.sources.catalog import small_dimension


def count_events(df: DataFrame, *keys: str, name: str = "count") -> DataFrame:
    """Number of distinct event ids per key combination (keys must be columns of ``df``)."""
    return (
        df.select(*keys, "id")
        .distinct()
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias(name))
    )


def total_events(df: DataFrame, name: str = "count") -> DataFrame:
    """One row: the number of distinct event ids (0 for no rows)."""
    return df.agg(F.count_distinct("id").alias(name))


def _windowed(df: DataFrame, window: TZ.Window | None) -> DataFrame:
    return in_window(df, window) if window is not None else df


def daily_usage(df: DataFrame, window: TZ.Window | None = None) -> DataFrame:
    """Searches per UTC day and dataset (``date, dataset, count``); idle days have no row."""
    return count_events(
        _windowed(df, window).withColumn("date", TZ.utc_date("date_time")), "date", "dataset"
    )


def usage_by_dataset(df: DataFrame, window: TZ.Window | None = None) -> DataFrame:
    """Searches per dataset value as stored (``dataset, count``)."""
    return count_events(_windowed(df, window), "dataset")


def dataset_totals(df: DataFrame, window: TZ.Window | None = None) -> DataFrame:
    """Per-dataset counts plus one grand-total row (``dataset`` null, ``is_total`` true).

    The total row is present even when the window holds no events.
    """
    per = usage_by_dataset(df, window)
    rows = per.select("dataset", F.lit(False).alias("is_total"), "count")
    total = per.agg(
        F.lit(None).cast("string").alias("dataset"),
        F.lit(True).alias("is_total"),
        F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("count"),
    )
    return rows.unionByName(total)


def grouped_events(df: DataFrame) -> DataFrame:
    """Distinct events with one row per remaining group element (``name``).

    Null elements are removed; an element repeated in one list yields one row
    per occurrence; an event with no elements yields ``name`` null.
    """
    events = distinct_events(df.select("id", "date_time", "dataset", "groups"))
    return events.select(
        "id", "date_time", "dataset", F.explode_outer("groups").alias("name")
    )


def usage_by_group(
    df: DataFrame,
    window: TZ.Window | None = None,
    settings: ReportSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Searches per group name and dataset (``name, dataset, count``).

    An event counts once per element it holds (a repeated element twice);
    events without groups count under the ungrouped label, and a real group of
    that name adds to the same row.
    """
    g = grouped_events(_windowed(df, window))
    return (
        g.withColumn("name", F.coalesce("name", F.lit(settings.ungrouped_label)))
        .groupBy("name", "dataset")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def group_union(
    df: DataFrame,
    window: TZ.Window | None = None,
    settings: ReportSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Usage by group written as two counts combined: grouped and ungrouped searches.

    Part one counts events per (element, dataset); part two counts events
    without groups per dataset under the ungrouped label.  Rows are added,
    never collapsed, so the result equals :func:`usage_by_group`.
    """
    g = grouped_events(_windowed(df, window))
    grouped = g.where(F.col("name").isNotNull()).groupBy("name", "dataset").agg(
        F.count(F.lit(1)).alias("count")
    )
    ungrouped = (
        g.where(F.col("name").isNull())
        .groupBy("dataset")
        .agg(F.count(F.lit(1)).alias("count"))
        .select(F.lit(settings.ungrouped_label).alias("name"), "dataset", "count")
    )
    return (
        grouped.unionByName(ungrouped)
        .groupBy("name", "dataset")
        .agg(F.sum("count").cast("long").alias("count"))
    )


def group_daily_usage(
    df: DataFrame,
    window: TZ.Window | None = None,
    settings: ReportSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Searches per UTC day, group name and dataset; sums over days to :func:`usage_by_group`."""
    g = grouped_events(_windowed(df, window))
    return (
        g.select(
            TZ.utc_date("date_time").alias("date"),
            F.coalesce("name", F.lit(settings.ungrouped_label)).alias("name"),
            "dataset",
        )
        .groupBy("date", "name", "dataset")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def usage_by_user(df: DataFrame, window: TZ.Window | None = None) -> DataFrame:
    """Searches per UTC day, dataset and username as stored."""
    return count_events(
        _windowed(df, window).withColumn("date", TZ.utc_date("date_time")),
        "date",
        "dataset",
        "username",
    )


def client_dataset_mix(df: DataFrame, window: TZ.Window | None = None) -> DataFrame:
    """Searches per calling client and dataset."""
    return count_events(_windowed(df, window), "client", "dataset")


def monthly_usage_by_dataset(df: DataFrame) -> DataFrame:
    """Searches per UTC calendar month (its first instant) and dataset."""
    return count_events(df.withColumn("month", TZ.utc_month("date_time")), "month", "dataset")


def all_time_count(df: DataFrame) -> DataFrame:
    """One row: every search ever logged, future-dated ones included."""
    return total_events(df)


def today_count(
    df: DataFrame, as_of: datetime | str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """One row: searches since local midnight of ``as_of``'s day, with no upper bound."""
    start = TZ.day_start(TZ.as_instant(as_of), settings.local_tz)
    return total_events(in_window(df, TZ.Window(start, None)))


def usage_hour_cube(df: DataFrame, window: TZ.Window | None = None) -> DataFrame:
    """Searches per (UTC hour, dataset, client, group list).

    The group list (null elements removed, order and repeats kept) is a key.
    Every report count is a sum over this cube for windows on whole hours, so
    a report can scan and deduplicate the log once and derive all its parts
    from a table whose size grows with hours x group lists, not with events.
    """
    events = distinct_events(
        _windowed(df, window).select("id", "date_time", "dataset", "client", "groups")
    )
    return (
        events.withColumn("hour_start", TZ.utc_hour_start("date_time"))
        .groupBy("hour_start", "dataset", "client", "groups")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def daily_active_users(df: DataFrame) -> DataFrame:
    """Distinct usernames (exact strings) and searches per UTC day."""
    per_user = count_events(
        df.withColumn("date", TZ.utc_date("date_time")), "date", "username", name="searches"
    )
    return per_user.groupBy("date").agg(
        F.count(F.lit(1)).alias("users"), F.sum("searches").cast("long").alias("searches")
    )


def user_activity_summary(df: DataFrame) -> DataFrame:
    """Per username: searches, first and last search, active UTC days, datasets used.

    Events are first reduced to (username, day, dataset) cells, so the per-user
    distinct counts run over cells, not events, and one very busy account
    costs no more than its number of active days.
    """
    cells = (
        distinct_events(df.select("id", "date_time", "username", "dataset"))
        .withColumn("date", TZ.utc_date("date_time"))
        .groupBy("username", "date", "dataset")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("date_time").alias("first_seen"),
            F.max("date_time").alias("last_seen"),
        )
    )
    return cells.groupBy("username").agg(
        F.sum("n").cast("long").alias("searches"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.count_distinct("date").alias("active_days"),
        F.count_distinct("dataset").alias("datasets"),
    )


def group_catalog(df: DataFrame) -> DataFrame:
    """Every group name seen: events holding it, distinct users, first and last seen."""
    events = distinct_events(df.select("id", "date_time", "username", "groups"))
    per = events.select(
        "id", "date_time", "username", F.explode(F.array_distinct("groups")).alias("name")
    )
    return per.groupBy("name").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("username").alias("users"),
        F.min("date_time").alias("first_seen"),
        F.max("date_time").alias("last_seen"),
    )


def _estimate_with_exact_tail(
    pairs: DataFrame, key: str, exact_below: int, rsd: float
) -> DataFrame:
    """Distinct usernames per key: HyperLogLog++ estimate, exact for small keys.

    The sketch aggregates map-side, so even a key holding a third of the log
    moves only one sketch per task.  Keys whose estimate is below
    ``exact_below`` are recounted exactly from their (key, username) pairs,
    which are few by construction.  The estimates (one row per key) are
    checkpointed, so the log is read once for them and once for the recount.
    """
    checkpoint_root(pairs.sparkSession)
    est = (
        pairs.groupBy(key)
        .agg(F.approx_count_distinct("username", rsd).alias("estimate"))
        .checkpoint()
    )
    small = small_dimension(est.where(F.col("estimate") < exact_below).select(key))
    exact = (
        pairs.join(small, key, "left_semi")
        .groupBy(key)
        .agg(F.count_distinct("username").alias("exact"))
    )
    return (
        est.join(exact, key, "left")
        .select(key, F.coalesce("exact", "estimate").cast("double").alias("users_estimate"))
    )


def approx_daily_active_users(
    df: DataFrame, rsd: float = 0.01, exact_below: int = 200
) -> DataFrame:
    """Estimated distinct usernames per UTC day, exact for small days."""
    pairs = df.select(TZ.utc_date("date_time").alias("date"), "username")
    return _estimate_with_exact_tail(pairs, "date", exact_below, rsd)


def approx_group_users(df: DataFrame, rsd: float = 0.01, exact_below: int = 200) -> DataFrame:
    """Estimated distinct usernames per group name over the whole log, exact for small groups."""
    pairs = df.select(F.explode("groups").alias("name"), "username").where(
        F.col("name").isNotNull()
    )
    return _estimate_with_exact_tail(pairs, "name", exact_below, rsd)


def top_accounts(
    df: DataFrame, window: TZ.Window | None = None, k: int = 10, buckets: int = 64
) -> DataFrame:
    """The ``k`` accounts with most searches per dataset: ``dataset, rank, username, count``.

    Ties are broken by username.  Two phases keep any ranking window small:
    accounts are first ranked inside ``buckets`` hash buckets per dataset and
    only each bucket's top ``k`` survive; the global top ``k`` is then picked
    from at most ``k x buckets`` rows per dataset.  It is exact, because an
    account in the global top ``k`` is in the top ``k`` of its own bucket.
    """
    per = count_events(_windowed(df, window), "dataset", "username").withColumn(
        "_bucket", F.pmod(F.xxhash64("username"), F.lit(buckets))
    )
    order = [F.desc("count"), F.asc("username")]
    local = per.withColumn(
        "_r", F.row_number().over(Window.partitionBy("dataset", "_bucket").orderBy(*order))
    ).where(F.col("_r") <= k)
    return (
        local.withColumn("rank", F.row_number().over(Window.partitionBy("dataset").orderBy(*order)))
        .where(F.col("rank") <= k)
        .select("dataset", "rank", "username", "count")
    )


def groups_text(df: DataFrame) -> DataFrame:
    """Each event's group list rendered as the text pattern filters search."""
    events = distinct_events(df.select("id", "groups"))
    return events.select("id", G.group_text("groups").alias("groups_text"))
