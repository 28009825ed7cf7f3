"""URL filter: explicit host and path rules, and a character model for the rest.

Two smoothed variable-order Markov models read URLs character by character, one
trained on accepted and one on rejected URLs.  A URL without a rule is allowed if
its mean log-likelihood difference per character reaches a threshold, set so that
few held-back accepted URLs fall below it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BITS, ORDER, SMOOTHING = 6, 4, 2.0
START, OTHER, DIGIT = 1, 2, 3


@dataclass(frozen=True)
class Rule:
    """Allow or block a host with its subdomains where the path begins with ``path``."""

    host: str
    path: str
    allow: bool


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lowered; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def spelling_of(url: Column) -> Column:
    """All that follows the first ``://``, query and fragment included, A-Z lowered; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://(.*)\z", 1), F.lit("")), UPPER, LOWER)


def rule_of(host: Column, path: Column, rules: list[Rule]) -> tuple[Column, Column]:
    """The longest fitting rule's text and whether it allows; null without one.  Of equally long rules a blocking one wins."""
    text, allow = F.lit(None).cast("string"), F.lit(None).cast("boolean")
    for rule in sorted(rules, key=lambda r: (len(r.host + r.path), not r.allow)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        text, allow = F.when(fits, F.lit(rule.host + rule.path)).otherwise(text), F.when(fits, F.lit(rule.allow)).otherwise(allow)
    return text, allow


def _symbols() -> np.ndarray:
    """Six-bit symbols of bytes: letters, all digits as one, common URL marks, the rest as one."""
    out = np.full(256, OTHER, np.int64)
    for i, c in enumerate(LOWER + "./-_%~=&:@+,;"):
        out[ord(c)] = DIGIT + 1 + i
    out[ord("0") : ord("9") + 1] = DIGIT
    return out


def _windows(urls: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """For every character the packed last ORDER + 1 symbols, and its URL's number."""
    symbols, pad = _symbols(), np.full(ORDER, START)
    rows = [np.concatenate([pad, symbols[np.frombuffer(u.encode(), np.uint8)]]) for u in urls]
    packed = []
    for row in rows:
        n = len(row) - ORDER
        packed.append(sum(row[k : k + n] << BITS * (ORDER - k) for k in range(ORDER + 1)))
    return np.concatenate(packed), np.repeat(np.arange(len(rows)), [len(p) for p in packed])


@dataclass(frozen=True)
class MarkovModel:
    """Counts of every context with and without its next symbol, for orders 0 to ORDER."""

    followed: list[tuple[np.ndarray, np.ndarray]]
    contexts: list[tuple[np.ndarray, np.ndarray]]

    @staticmethod
    def train(urls: list[str]) -> MarkovModel:
        return MarkovModel.of_windows(*np.unique(_windows(urls)[0], return_counts=True))

    @staticmethod
    def of_windows(windows: np.ndarray, counts: np.ndarray) -> MarkovModel:
        """From distinct windows and how often each occurs."""
        suffixes = [windows & ((1 << BITS * (k + 1)) - 1) for k in range(ORDER + 1)]
        return MarkovModel([_tally(s, counts) for s in suffixes], [_tally(s >> BITS, counts) for s in suffixes])

    def log_likelihood(self, windows: np.ndarray) -> np.ndarray:
        """Of each last symbol: every order's estimate is smoothed towards the next shorter one's."""
        chance = np.full(len(windows), 1 / (1 << BITS))
        for k in range(ORDER + 1):
            suffix = windows & ((1 << BITS * (k + 1)) - 1)
            chance = (_count(self.followed[k], suffix) + SMOOTHING * chance) / (_count(self.contexts[k], suffix >> BITS) + SMOOTHING)
        return np.log(chance)


def _tally(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and the sum of each one's counts."""
    distinct, at = np.unique(keys, return_inverse=True)
    return distinct, np.bincount(at, counts, len(distinct)).astype(np.int64)


def _count(table: tuple[np.ndarray, np.ndarray], keys: np.ndarray) -> np.ndarray:
    at = np.minimum(np.searchsorted(table[0], keys), len(table[0]) - 1)
    return np.where(table[0][at] == keys, table[1][at], 0)


def differences(models: tuple[MarkovModel, MarkovModel], urls: list[str]) -> np.ndarray:
    """Mean log-likelihood difference per character, accepted minus rejected; 0 for empty URLs."""
    if not urls:
        return np.empty(0)
    windows, owner = _windows(urls)
    gain = models[0].log_likelihood(windows) - models[1].log_likelihood(windows)
    sizes = np.bincount(owner, minlength=len(urls))
    return np.bincount(owner, gain, len(urls)) / np.maximum(sizes, 1)


def _count_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct windows of each batch's accepted and rejected URLs, with their counts."""
    for batch in batches:
        texts, allowed = batch.column("_text").to_pylist(), batch.column("_allow").to_pylist()
        for kind in set(allowed):
            found, n = np.unique(_windows([t for t, a in zip(texts, allowed, strict=True) if a == kind])[0], return_counts=True)
            yield pa.RecordBatch.from_pydict({"allow": pa.array([kind] * len(found), pa.bool_()), "window": found, "n": n})


def train_models(known: DataFrame) -> tuple[MarkovModel, MarkovModel]:
    """Models of the accepted and the rejected URLs in ``_text``, told apart by ``_allow``.

    Windows are counted in tasks; only distinct ones are gathered, whose number the alphabet bounds.
    """
    counted = known.select("_text", "_allow").mapInArrow(_count_windows, "allow boolean, window bigint, n bigint")
    table = counted.groupBy("allow", "window").agg(F.sum("n").alias("n")).toArrow()
    allow, windows, counts = (table[c].to_numpy() for c in ("allow", "window", "n"))
    accepted, rejected = (MarkovModel.of_windows(windows[allow == kind], counts[allow == kind]) for kind in (True, False))
    return accepted, rejected


def filter_urls(pages: DataFrame, rules: list[Rule], key: str = "page_id", url: str = "url", loss: float = 0.01) -> DataFrame:
    """Judge every row's URL: key, ``host``, ``path``, ``rule``, ``verdict`` and the model's ``score``.

    The models learn from four in five of the distinct URLs that the rules decide, and the
    threshold loses at most ``loss`` of the other accepted ones.  Without examples of both
    kinds, URLs without a rule are allowed.  Null and malformed URLs have empty hosts and
    paths and no rule.  Repeated rows get the same verdict.
    """
    rows = pages.select(F.col(key), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"), spelling_of(F.col(url)).alias("_text"))
    rule, allow = rule_of(F.col("host"), F.col("path"), rules)
    rows = rows.select("*", rule.alias("rule"), allow.alias("_allow"))
    held = (F.pmod(F.xxhash64("_text"), F.lit(5)) == 4).alias("_held")
    known = rows.where("_allow is not null").select("_text", "_allow").distinct().select("*", held).persist()
    parts = {tuple(r) for r in known.select("_allow", "_held").distinct().collect()}
    verdict, score_column = F.coalesce("_allow", F.lit(True)), F.lit(0.0)
    if {allowed for allowed, _ in parts} == {True, False}:
        # Where all URLs of a kind, which are few then, fell to one side, they serve for both.
        for_training = ~F.col("_held") | F.col("_allow").isin([a for a in (True, False) if (a, False) not in parts])
        shared = pages.sparkSession.sparkContext.broadcast(train_models(known.where(for_training)))

        @F.arrow_udf("double")
        def score(texts: pa.Array) -> pa.Array:
            return pa.array(differences(shared.value, texts.to_pylist()))

        tested = known.where(F.col("_allow") & (F.col("_held") | F.lit((True, True) not in parts)))
        # Rounded, scores have few distinct values, which is what an exact percentile holds in memory.
        lowest = tested.select(F.round(score("_text"), 4).alias("score")).agg(F.percentile("score", loss)).first()[0]
        verdict, score_column = F.coalesce("_allow", F.col("score") >= min(0.0, lowest)), score("_text")
    known.unpersist()
    return rows.withColumn("score", score_column).select(key, "host", "path", "rule", F.when(verdict, "allow").otherwise("block").alias("verdict"), "score")
