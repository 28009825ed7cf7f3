"""What single accounts do: sessions, unusual days, group membership, opened records.

One account can make a large share of all searches, so no step sorts an
account's events in one place.  Events are first reduced by hash aggregates or
windows over (account, short time span), and only those summaries, whose number
grows with the length of the log and not with its traffic, meet per account.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditlens.functions import timezones as TZ
from auditlens.operators.counts import count_events
from auditlens.sources.audit import distinct_events
from auditlens.sources.feed import latest_messages

RECORD_PREFIX = "/details/"


def account_sessions(df: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Working sessions: ``username, session_start, session_end, searches, datasets``.

    A session ends where the account's next event is more than ``gap_minutes``
    later.  Events within one slot of that length always share a session, so each
    (account, slot, dataset) is one interval, and overlapping or close intervals
    are then joined.
    """
    gap = gap_minutes * 60_000_000
    at = F.unix_micros("date_time")
    slots = (
        distinct_events(df.select("id", "username", "dataset", "date_time"))
        .groupBy("username", "dataset", (at - F.pmod(at, F.lit(gap))).alias("slot"))
        .agg(
            F.min("date_time").alias("first"),
            F.max("date_time").alias("last"),
            F.count(F.lit(1)).alias("searches"),
        )
    )
    in_order = Window.partitionBy("username").orderBy("first", "last", "dataset")
    reached = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce(F.unix_micros("first") - F.unix_micros(reached) > gap, F.lit(True))
    return (
        slots.withColumn("starts", starts.cast("int"))
        .withColumn(
            "session", F.sum("starts").over(in_order.rowsBetween(Window.unboundedPreceding, 0))
        )
        .groupBy("username", "session")
        .agg(
            F.min("first").alias("session_start"),
            F.max("last").alias("session_end"),
            F.sum("searches").alias("searches"),
            F.size(F.collect_set("dataset")).cast("long").alias("datasets"),
        )
        .drop("session")
    )


def account_activity_scores(df: DataFrame, days: int = 28) -> DataFrame:
    """``username, date, searches, usual, spread, score`` for every account's active UTC days.

    ``usual`` and ``spread`` are the mean and population standard deviation of the
    account's counts on the ``days`` dates before, idle dates counting as 0.
    ``score`` is the distance from ``usual`` in spreads, null if the spread is 0.
    """
    daily = count_events(
        df.withColumn("date", TZ.utc_date("date_time")), "username", "date", name="searches"
    )
    before = Window.partitionBy("username").orderBy(F.unix_date("date")).rangeBetween(-days, -1)
    count = F.col("searches").cast("decimal(18,0)")
    total = F.coalesce(F.sum("searches").over(before), F.lit(0)).cast("decimal(18,0)")
    squares = F.coalesce(F.sum(count * count).over(before), F.lit(0))
    # Whole numbers up to here, so equal counts give a spread of exactly 0.
    spread = F.sqrt((squares * days - total * total).cast("double")) / days
    return (
        daily.withColumn("usual", total.cast("double") / days)
        .withColumn("spread", spread)
        .withColumn(
            "score", F.when(F.col("spread") > 0, (F.col("searches") - F.col("usual")) / F.col("spread"))
        )
    )


def account_group_history(df: DataFrame) -> DataFrame:
    """Dated periods in which an account's events carried the same set of groups.

    Returns ``username, period, valid_from, valid_to, groups, searches``; order and
    repeats within a group list don't matter, and the last period is open
    (``valid_to`` null).  Runs are found within each account's hour, then runs
    that meet with equal groups are joined.
    """
    events = distinct_events(df.select("id", "username", "date_time", "groups")).select(
        "username",
        F.date_trunc("hour", "date_time").alias("hour"),
        F.struct("date_time", "id").alias("at"),
        F.array_sort(F.array_distinct("groups")).alias("groups"),
    )
    in_hour = _runs(events, ["username", "hour"]).groupBy("username", "hour", "run", "groups").agg(
        F.min("at").alias("at"), F.count(F.lit(1)).alias("searches")
    )
    periods = _runs(in_hour.drop("run"), ["username"]).groupBy("username", "run", "groups").agg(
        F.min("at").alias("at"), F.sum("searches").alias("searches")
    )
    next_start = F.lead("at.date_time").over(Window.partitionBy("username").orderBy("run"))
    return periods.select(
        "username",
        F.col("run").cast("int").alias("period"),
        F.col("at.date_time").alias("valid_from"),
        next_start.alias("valid_to"),
        "groups",
        "searches",
    )


def _runs(df: DataFrame, keys: list[str]) -> DataFrame:
    """Number the runs of equal ``groups`` in order of ``at`` within ``keys``, from 1."""
    in_order = Window.partitionBy(*keys).orderBy("at")
    same = F.coalesce(F.lag("groups").over(in_order) == F.col("groups"), F.lit(False))
    return df.withColumn("starts", (~same).cast("int")).withColumn(
        "run", F.sum("starts").over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    )


def opened_record() -> Column:
    """The record that an event's ``uri`` opens, an empty string if none."""
    return F.regexp_extract("uri", f"^{RECORD_PREFIX}([^/?&#]+)", 1)


def record_access_history(df: DataFrame) -> DataFrame:
    """Who opened which record: one row per (dataset, record, username).

    The record is the part of the uri after ``/details/`` up to the next ``/``,
    ``?``, ``&`` or ``#``.  ``lookups``, ``first_opened`` and ``last_opened`` describe
    the account's own lookups; ``record_accounts`` counts the accounts that ever
    opened the record.
    """
    opened = distinct_events(
        df.where(F.col("uri").startswith(RECORD_PREFIX))
        .select("id", "dataset", opened_record().alias("record"), "username", "date_time")
        .where("record <> ''")
    )
    by_account = opened.groupBy("dataset", "record", "username").agg(
        F.count(F.lit(1)).alias("lookups"),
        F.min("date_time").alias("first_opened"),
        F.max("date_time").alias("last_opened"),
    )
    accounts = F.count(F.lit(1)).over(Window.partitionBy("dataset", "record"))
    return by_account.withColumn("record_accounts", accounts)


def records_in_reach(openings: DataFrame, limit: int, hours: int = 24) -> DataFrame:
    """``username, date, first_alert, most_records``: how many records accounts open in ``hours``.

    ``openings`` has ``username, dataset, record, date_time``.  An opening's reach is the
    number of distinct records its account opened in the ``hours`` that end with it.  Each
    UTC date with an opening has a row with its greatest reach and the first opening that
    reached ``limit``, null if none did.

    A record counts from its first opening until ``hours`` after its last, so reach is a
    running sum of records gained and lost.  It only grows when a record is opened for the
    first time in an hour, so one row per record and hour is enough; the sum runs over
    an account's hours first and then within each hour.
    """
    hour = 3_600_000_000
    at = F.unix_micros("date_time")
    opened = openings.groupBy("username", "dataset", "record", F.floor(at / hour).alias("hour")).agg(
        F.min(at).alias("first"), F.max(at).alias("last")
    )
    again = F.lead("first").over(Window.partitionBy("username", "dataset", "record").orderBy("hour"))
    lost = F.least(F.col("last") + hours * hour, again)
    step = lambda at, change: F.struct(F.col(at).alias("at"), F.lit(change).alias("change"))
    steps = (
        opened.withColumn("lost", lost)
        .select("username", F.inline(F.array(step("first", 1), step("lost", -1))))
        .groupBy("username", "at")
        .agg(F.sum("change").alias("change"), (F.max("change") > 0).alias("opens"))
        .withColumn("hour", F.floor(F.col("at") / hour))
    )
    earlier = F.sum("change").over(Window.partitionBy("username").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1))
    hourly = steps.groupBy("username", "hour").agg(F.sum("change").alias("change"))
    carried = hourly.select("username", "hour", F.coalesce(earlier, F.lit(0)).alias("carried"))
    in_hour = F.sum("change").over(Window.partitionBy("username", "hour").orderBy("at"))
    reach = steps.withColumn("in_hour", in_hour).where("opens").join(carried, ["username", "hour"])
    reach = reach.select("username", F.timestamp_micros("at").alias("at"), (F.col("carried") + F.col("in_hour")).alias("reach"))
    return reach.groupBy("username", TZ.utc_date("at").alias("date")).agg(
        F.min(F.when(F.col("reach") >= limit, F.col("at"))).alias("first_alert"), F.max("reach").alias("most_records")
    )


def account_retention(df: DataFrame) -> DataFrame:
    """``cohort, months_later, cohort_accounts, active_accounts, searches``: who stays with the service.

    An account's cohort is the UTC month of its first event.  Every cohort has a row for
    each month up to the log's last, idle ones included.
    """
    monthly = count_events(df.withColumn("month", F.to_date(TZ.utc_month("date_time"))), "username", "month", name="n")
    joined = monthly.withColumn("cohort", F.min("month").over(Window.partitionBy("username")))
    later = F.months_between("month", "cohort").cast("int").alias("months_later")
    # One row per pair of months from here on.
    active = joined.groupBy("cohort", later).agg(F.count("*").alias("active_accounts"), F.sum("n").alias("searches")).checkpoint()
    last = active.agg(F.max(F.add_months("cohort", F.col("months_later")))).first()[0]
    cohorts = active.where("months_later = 0").select("cohort", F.col("active_accounts").alias("cohort_accounts"))
    grid = cohorts.withColumn("months_later", F.explode(F.sequence(F.lit(0), F.months_between(F.lit(last), "cohort").cast("int"))))
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("active_accounts", "searches")]
    return grid.join(active, ["cohort", "months_later"], "left").select("cohort", "months_later", "cohort_accounts", *counts)


def search_outcomes(df: DataFrame, minutes: int = 30) -> DataFrame:
    """``month, dataset, queries, successes, median_seconds``: how often a search leads to a record.

    A search succeeds if the same account's next event in the dataset opens a record
    within ``minutes``.  Only events that close matter, so time is cut into slots, each with
    the first ``minutes`` of the next: a busy account's events are compared in many tasks.
    """
    wait, slot = minutes * 60_000_000, max(60, minutes) * 60_000_000
    events = distinct_events(df.where(F.col("operation").isin("search", "lookup")).select("id", "username", "dataset", "date_time", "operation"))
    at = F.unix_micros("date_time")
    slots = F.array_distinct(F.array(F.floor(at / slot), F.floor((at - wait) / slot)))
    placed = events.select("*", at.alias("at"), F.floor(at / slot).alias("own"), F.explode(slots).alias("slot"))
    follows = F.lead(F.struct("at", "operation")).over(Window.partitionBy("username", "dataset", "slot").orderBy("at", "id"))
    queries = placed.withColumn("next", follows).where("operation = 'search' and slot = own")
    waited = F.when((F.col("next.operation") == "lookup") & (F.col("next.at") - F.col("at") <= wait), F.col("next.at") - F.col("at"))
    # Equal waits are counted first, so the median adds up few rows.
    waits = queries.groupBy(F.to_date(TZ.utc_month("date_time")).alias("month"), "dataset", waited.alias("waited")).agg(F.count("*").alias("n"))
    successes = F.coalesce(F.sum(F.when(F.col("waited").isNotNull(), F.col("n"))), F.lit(0)).alias("successes")
    median = (F.percentile("waited", 0.5, F.col("n")) / 1_000_000).alias("median_seconds")
    return waits.groupBy("month", "dataset").agg(F.sum("n").alias("queries"), successes, median)


def group_conflicts(events: DataFrame, messages: DataFrame) -> DataFrame:
    """Landed events whose groups differ from those their account had at that time.

    ``events`` is the log and ``messages`` are the valid feed messages; of an id sent more than
    once the last message counts, and ids in the log are left out.  Returns ``id, date_time,
    username, feed_groups, log_groups, period``, with periods as in
    :func:`account_group_history`.  An event meets only the periods that hold on its UTC day:
    those that begin then, and the last one to begin before.
    """
    landed = latest_messages(messages).join(events.select("id"), "id", "left_anti").select(
        "id", "date_time", "username", F.array_sort(F.array_distinct("groups")).alias("feed_groups"), TZ.utc_date("date_time").alias("date")
    ).checkpoint()
    periods = account_group_history(events).select("username", F.struct("valid_from", "valid_to", "groups", "period").alias("p")).checkpoint()
    starting = periods.withColumn("date", TZ.utc_date("p.valid_from"))
    # Days with landed events and beginnings of periods, in order: few rows per account.
    days = landed.select("username", "date").distinct().withColumn("p", F.lit(None).cast(periods.schema["p"].dataType))
    in_order = Window.partitionBy("username").orderBy("date", F.col("p.period").asc_nulls_first())
    carried = days.unionByName(starting).withColumn("held", F.last("p", True).over(in_order.rowsBetween(Window.unboundedPreceding, -1)))
    holding = carried.where("p is null and held is not null").select("username", "date", F.col("held").alias("p")).unionByName(starting)
    inside = (F.col("date_time") >= F.col("p.valid_from")) & (F.col("p.valid_to").isNull() | (F.col("date_time") < F.col("p.valid_to")))
    found = landed.join(holding, ["username", "date"]).where(inside & (F.col("feed_groups") != F.col("p.groups")))
    return found.select("id", "date_time", "username", "feed_groups", F.col("p.groups").alias("log_groups"), "p.period")
