"""Matching many search patterns against many group texts without forming all pairs.

Several reports ask "which group texts does each pattern find?" for a whole
column of patterns (every group name, every logged request).  Testing every
pattern against every text is a cross join.  Instead each pattern is reduced
to an *anchor*: a literal piece it must contain (up to ``GRAM`` characters of
its longest run without wildcards).  Each distinct text is indexed by all of
its substrings of 1..``GRAM`` characters, and an equi-join on (length,
substring) finds the texts containing the anchor.  The full ``LIKE`` test then
confirms each candidate, so the result is exact.

Patterns made only of wildcards have no anchor; ``%`` matches any run and
``_`` one character, so such a pattern finds exactly the texts at least as
long as its number of ``_``.  Those are found by an equi-join on that length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlens.functions import groups as G

GRAM = 8


def _anchor(lowered):
    runs = F.split(lowered, "[%_]")
    longest = F.array_max(
        F.transform(runs, lambda r: F.struct(F.length(r).alias("len"), r.alias("run")))
    )
    return longest["run"]


def pattern_pairs(patterns: DataFrame, texts: DataFrame) -> DataFrame:
    """``pattern, text`` for each distinct pattern and distinct text it matches.

    ``patterns`` has a column ``pattern``; ``texts`` has a column ``text``.
    A pattern matches a text when the lower-cased text contains the
    lower-cased pattern, with ``%`` and ``_`` as wildcards and all else literal.
    """
    p = (
        patterns.select("pattern")
        .where(F.col("pattern").isNotNull())
        .distinct()
        .withColumn("_pl", F.lower("pattern"))
        .withColumn("_anchor", _anchor(F.col("_pl")))
        .withColumn("_q", F.least(F.length("_anchor"), F.lit(GRAM)))
        .withColumn("_gram", F.right("_anchor", F.lit(GRAM)))
        .withColumn(
            "_under", F.length("_pl") - F.length(F.regexp_replace("_pl", "_", ""))
        )
    )
    t = (
        texts.select("text")
        .where(F.col("text").isNotNull())
        .distinct()
        .withColumn("_tl", F.lower("text"))
        .withColumn("_n", F.length("_tl"))
    )

    grams = (
        t.where(F.col("_n") > 0)
        .select("text", F.explode(F.sequence(F.lit(1), F.col("_n"))).alias("_pos"), "_tl", "_n")
        .select(
            "text",
            F.explode(
                F.sequence(F.lit(1), F.least(F.lit(GRAM), F.col("_n") - F.col("_pos") + 1))
            ).alias("_q"),
            "_tl",
            "_pos",
        )
        .select("text", "_q", F.expr("substring(_tl, _pos, _q)").alias("_gram"))
    )
    anchored = (
        p.where(F.col("_q") > 0)
        .select("pattern", "_q", "_gram")
        .join(grams, ["_q", "_gram"])
        .select("pattern", "text")
    )

    lengths = t.select("text", F.explode(F.sequence(F.lit(0), F.col("_n"))).alias("_under"))
    bare = (
        p.where(F.col("_q") == 0)
        .select("pattern", "_under")
        .join(lengths, "_under")
        .select("pattern", "text")
    )

    # Repeated patterns, and anchors occurring several times in one text, give
    # repeated candidates; one distinct over the pairs removes them all.
    candidates = anchored.unionByName(bare).distinct()
    return candidates.where(G.text_matches(F.col("text"), F.col("pattern")))
