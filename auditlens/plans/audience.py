"""How many accounts stand behind each requested report, answered from stored summaries.

Distinct accounts can't be added up over days or groups, but sketches of them can be
merged.  :func:`account_sketches` reads the log once and keeps one sketch per group
list and local date; further days can be appended to that table.
:func:`window_users` answers any number of requests from it.

A request asks for many lists and many dates, so sketches are also merged in blocks of
2, 4, 8, ... neighbours, and an interval of length n is put together from at most
2 log2(n) blocks.  That serves both the dates of a window and the lists that an
exclusion leaves, which are the intervals between the few excluded ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditlens.functions import groups as G
from auditlens.functions import timezones as TZ
from auditlens.operators.ordering import with_position
from auditlens.plans.requests import FILTERS, filtered_texts, valid_requests
from auditlens.settings import DEFAULT_SETTINGS, ReportSettings

# Sketches of 2**14 registers: a standard error of 0.8 %, and at most 16 KB each.
REGISTERS = 14


def account_sketches(events: DataFrame, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """``groups, day, accounts``: a sketch of the usernames per group list and local date.

    Copies of an event add nothing to a sketch, so the log needs no clean-up first.
    Usernames are hashed, so an empty one counts like any other.
    """
    seen = events.select(
        F.filter("groups", lambda g: g.isNotNull()).alias("groups"),
        F.to_date(TZ.local_time("date_time", settings.local_tz)).alias("day"),
        F.xxhash64("username").alias("account"),
    ).distinct()
    return seen.groupBy("groups", "day").agg(F.hll_sketch_agg("account", REGISTERS).alias("accounts"))


def _blocks(start: Column, end: Column, levels: int) -> Column:
    """The fewest aligned blocks that make up ``start <= i < end``, as (level, block) structs.

    Block b of level k holds the numbers from b * 2**k on.  What remains at a level is an
    interval of its blocks; an end that has no partner in the next level is taken here.
    """

    def ends(k: Column) -> Column:
        size = F.call_function("shiftleft", F.lit(1), k)
        low, high = F.ceil(start / size).cast("int"), F.floor(end / size).cast("int")
        take = lambda odd, block: F.when((low < high) & (odd % 2 == 1), F.struct(k.alias("level"), block.alias("block")))
        return F.array_compact(F.array(take(low, low), take(high, high - 1)))

    return F.flatten(F.transform(F.sequence(F.lit(0), F.lit(levels)), ends))


def _merged_in_blocks(sketches: DataFrame, number: str, levels: int, *keys: str) -> DataFrame:
    """Sketches of every block of ``number`` up to ``levels``: ``level, block, *keys, accounts``."""
    level = F.explode(F.sequence(F.lit(0), F.lit(levels))).alias("level")
    placed = sketches.select(*keys, number, "accounts", level)
    block = F.expr(f"shiftright({number}, level)").alias("block")
    return placed.groupBy("level", block, *keys).agg(F.hll_union_agg("accounts").alias("accounts"))


def window_users(
    sketches: DataFrame, requests: DataFrame, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """``request_id, accounts``: estimated distinct usernames behind every valid request.

    ``sketches`` comes from :func:`account_sketches`.  Windows and filters are those of
    :func:`auditlens.plans.requests.request_totals`; a request without events gives 0.
    Equal windows and filters are answered once, so they always agree.
    """
    valid = valid_requests(requests, settings)
    first, last = sketches.agg(F.min("day"), F.max("day")).first()
    if first is None:
        return valid.select("request_id", F.lit(0).cast("long").alias("accounts"))
    lists = sketches.select("groups").distinct().withColumn("text", G.group_text("groups"))
    texts = with_position(lists, ["text"], "list").withColumn("list", F.col("list") - 1).checkpoint()
    n_lists, n_days = texts.count(), (last - first).days + 1

    # Numbers of the lists a filter counts, as intervals.
    combinations = valid.select("filter", *FILTERS).dropDuplicates(["filter"]).checkpoint()
    found = filtered_texts(combinations, texts.select("text", "groups")).join(texts.select("text", "list"), "text")
    included = found.where("sign = 1").select("filter", F.col("list").alias("start"), (F.col("list") + 1).alias("end"))
    beyond = combinations.where("current_group is null").select("filter", F.lit(n_lists).alias("end"))
    excluded = found.where("sign = -1").select("filter", F.col("list").alias("end")).unionByName(beyond)
    previous = F.lag("end", 1, -1).over(Window.partitionBy("filter").orderBy("end"))
    left = excluded.select("filter", (previous + 1).alias("start"), "end")
    levels = n_lists.bit_length()
    counted = included.unionByName(left).select("filter", F.inline(_blocks(F.col("start"), F.col("end"), levels)))

    numbered = sketches.join(texts.select("groups", "list"), "groups").select(
        "list", F.date_diff("day", F.lit(first)).alias("date"), "accounts"
    )
    by_filter = (
        _merged_in_blocks(numbered, "list", levels, "date")
        .join(counted, ["level", "block"])
        .groupBy("filter", "date")
        .agg(F.hll_union_agg("accounts").alias("accounts"))
    )

    # Dates outside the log's span count what its first or last day does.
    offset = lambda day: F.least(F.greatest(F.date_diff(day, F.lit(first)), F.lit(0)), F.lit(n_days))
    end = F.when(F.col("end_date").isNull(), n_days).otherwise(offset(F.col("end_date")))
    asked = valid.select("request_id", "filter", offset(F.col("start_date")).alias("start"), end.alias("end"))
    levels = n_days.bit_length()
    windows = asked.select("filter", "start", "end").distinct()
    parts = windows.select("*", F.inline(_blocks(F.col("start"), F.col("end"), levels)))
    # A sketch merged with itself is read by its registers alone, whatever order they were filled in.
    estimate = F.hll_sketch_estimate(F.hll_union("accounts", "accounts"))
    answers = (
        parts.join(_merged_in_blocks(by_filter, "date", levels, "filter"), ["filter", "level", "block"])
        .groupBy("filter", "start", "end")
        .agg(F.hll_union_agg("accounts").alias("accounts"))
        .select("filter", "start", "end", estimate.alias("accounts"))
    )
    return asked.join(answers, ["filter", "start", "end"], "left").select(
        "request_id", F.coalesce("accounts", F.lit(0)).cast("long").alias("accounts")
    )
