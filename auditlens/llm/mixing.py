"""Mixing sources to target weights, without sorting documents.

A source's target is some number of whole passes over it and a rest.  Every document
has a fixed place between 0 and 2^BITS, its hash, and the rest is taken from the places
below a threshold.  The thresholds come from histograms: words summed by source and
leading digit of the place tell in which bucket the rest is reached.  Only that bucket
is counted again by its next digit, until it holds a single place.  A larger budget has
higher targets, so its mix contains the mixes of all smaller ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BITS, DIGIT = 60, 15
BROADCAST_SOURCES = 50_000
SALTS = 64


def count_words(text: Column) -> Column:
    """Words end at ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long"), F.lit(0))


def with_source(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Add the columns that ``sources`` has for each ``source``, null included; rows without a partner go.

    Many sources are too large to broadcast, and one may hold most rows, so each is then
    spread over SALTS tasks.
    """
    if sources.limit(BROADCAST_SOURCES + 1).count() <= BROADCAST_SOURCES:
        few = F.broadcast(sources.withColumnRenamed("source", "_source"))
        return rows.join(few, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    salted = sources.withColumnRenamed("source", "_source").withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    same = F.col("source").eqNullSafe(F.col("_source")) & (F.pmod("place", F.lit(SALTS)) == F.col("_salt"))
    return rows.join(salted, same).drop("_source", "_salt")


def set_targets(sources: DataFrame, budget: float, most: float) -> DataFrame:
    """Add ``target`` to ``source``, ``weight`` and ``source_size``.

    The targets share ``budget`` times all words by weight.  None exceeds ``most`` times its
    source's size: what is over goes to the others by weight.  That is one level of words per
    weight for all, which rises until the budget is used.
    """
    full, level = F.col("source_size") * float(most), 0.0
    total = budget * (sources.agg(F.sum("source_size")).first()[0] or 0)
    while True:
        below = full > level * F.col("weight")
        used, weight = sources.agg(F.sum(F.when(~below, full)), F.sum(F.when(below, F.col("weight")))).first()
        raised = (total - (used or 0.0)) / weight if weight else level
        if raised <= level:
            return sources.withColumn("target", F.least(full, F.lit(level) * F.col("weight")))
        level = raised


def thresholds(placed: DataFrame, rests: DataFrame) -> DataFrame:
    """For each ``source`` the place ``below`` which its documents hold about ``rest`` words.

    The last document is taken if that comes nearer to the rest.
    """
    edge, rows = rests.select("source", F.lit(0).cast("long").alias("below"), "rest"), placed
    for shift in range(BITS - DIGIT, -1, -DIGIT):
        digit = F.shiftright("place", shift)
        buckets = rows.groupBy("source", digit.alias("digit")).agg(F.sum("size").alias("n"))
        passed = F.sum("n").over(Window.partitionBy("source").orderBy("digit")) - F.col("n")
        reached = with_source(buckets.withColumn("passed", passed).withColumn("place", F.col("digit")), edge.select("source", "rest")).where("passed <= rest")
        # The last bucket that begins within the rest.
        last = reached.groupBy("source").agg(F.max(F.struct("digit", "passed", "n", "rest")).alias("b"))
        found = [F.shiftleft("b.digit", shift).alias("below"), (F.col("b.rest") - F.col("b.passed")).alias("rest"), F.col("b.n").alias("n")]
        edge = last.select("source", *found).checkpoint()
        if shift:
            inside = F.shiftright("place", shift) == F.shiftright("below", shift)
            rows = with_source(rows, edge.select("source", "below")).where(inside).drop("below").checkpoint()
    return edge.select("source", (F.col("below") + (2 * F.col("rest") >= F.col("n")).cast("long")).alias("below"))


def mix_sources(
    docs: DataFrame, weights: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", budget: float = 1.0, most: float = 3.0
) -> DataFrame:
    """How often the mix takes each document: the key, ``source``, ``size``, ``source_size``, ``target``, ``copies`` and ``taken``.

    ``weights`` gives each ``source`` its positive ``weight``; documents of others are left
    out.  Sizes and targets are in words, ``taken`` is ``copies`` times ``size``.  A null
    source is one like any other.  Null and empty texts have size 0.  A document's place
    depends on its key and text alone, so reruns agree and repeated rows share their fate.
    An empty table gives an empty result.
    """
    place = F.xxhash64(key, text).bitwiseAND(F.lit((1 << BITS) - 1)).alias("place")
    rows = docs.select(F.col(key).alias("id"), F.col(source).alias("source"), count_words(F.col(text)).alias("size"), place).checkpoint()
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    given = weights.select(F.col("source").alias("_source"), F.col("weight").cast("double").alias("weight"))
    sizes = sizes.join(given, F.col("source").eqNullSafe(F.col("_source"))).drop("_source").checkpoint()
    targets = set_targets(sizes, budget, most)
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = targets.withColumn("passes", passes).withColumn("rest", F.greatest(F.col("target") - F.col("passes") * F.col("source_size"), F.lit(0.0))).checkpoint()
    below = thresholds(rows, targets.select("source", "rest")).withColumnRenamed("source", "_source")
    plan = targets.join(below, F.col("source").eqNullSafe(F.col("_source"))).select("source", "source_size", "target", "passes", "below").checkpoint()
    copies = (F.col("passes") + (F.col("place") < F.col("below")).cast("long")).alias("copies")
    taken = with_source(rows, plan).select(F.col("id").alias(key), "source", "size", "source_size", "target", copies)
    return taken.withColumn("taken", F.col("copies") * F.col("size"))
