"""Periodic runs: stretches of words that say the same again and again.

A run is a stretch whose words repeat with a period, at least POWER times over, and
that no neighbouring word continues.  Let its first and second period begin at i and
j.  The words from i and from j on agree up to the end of the run, where they part, and
the words left of i and j differ: a maximal pair.  Conversely, every maximal pair that
is close enough for its length spans a run.  So pairs are all that has to be found.

They come from the intervals of the sorted suffixes.  Visited bottom-up, each interval
unites the suffixes that share ever shorter beginnings.  An interval keeps its positions
in text order, classed by the word on their left.  When two intervals unite, each
position of the smaller is held against its neighbours in the larger.  Neighbours of
different class are a maximal pair, and none farther apart has a smaller period.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlens.llm.bpe import WordNumbers

LEAST, POWER = 6, 4  # words of a run, and how often its period fits into it
# Words that both members of a maximal pair share at least: the shortest run less its period.
SHARED = min(max(LEAST, POWER * p) - p for p in range(1, LEAST + 1))
CHUNK_WORDS = 200_000
FOUND = pa.struct([("runs", pa.list_(pa.struct([(k, pa.int64()) for k in ("start", "length", "period")]))), ("n_words", pa.int64()), ("collapsed", pa.string())])


def repeats_itself(texts: list[list[bytes]]) -> np.ndarray:
    """Which texts hold some SHARED words in a row twice; equal hashes may add a few others."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    owner = np.repeat(np.arange(len(texts)), sizes)
    if len(owner) < SHARED:
        return np.zeros(len(texts), bool)
    hashes = np.fromiter((hash(w) for words in texts for w in words), np.int64, len(owner)).view(np.uint64)
    last, row = len(owner) - SHARED + 1, owner.astype(np.uint64)
    window = row[:last]
    for k in range(SHARED):
        window = window * np.uint64(0x9E3779B97F4A7C15) + (hashes[k : last + k] ^ (hashes[k : last + k] >> np.uint64(29)))
    inside = owner[:last] == owner[SHARED - 1 :]
    window, of = window[inside], owner[:last][inside]
    order = np.argsort(window)
    again = order[1:][window[order[1:]] == window[order[:-1]]]
    return np.bincount(of[again], minlength=len(texts)) > 0


def _ranks(*keys: np.ndarray) -> np.ndarray:
    """Where each row's group begins among all rows sorted by ``keys``, the last one first."""
    order = np.lexsort(keys)
    new = np.zeros(len(order), bool)
    new[:1] = True
    for key in keys:
        new[1:] |= key[order[1:]] != key[order[:-1]]
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    return ranks


def _after(ranks: np.ndarray, by: int) -> np.ndarray:
    return np.concatenate([ranks[by:], np.full(min(by, len(ranks)), -1)])


def sorted_suffixes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes that share SHARED words or more with another, sorted, and how many each shares with the next.

    Prefixes double in length until all suffixes differ; each round sorts only those that don't yet.
    """
    pair = _ranks(_after(words, 1), words)
    ranks = _ranks(_after(pair, 2), pair)
    for k in range(4, SHARED):
        ranks = _ranks(_after(words, k), ranks)
    levels, size = [], SHARED
    alike = np.flatnonzero(np.bincount(ranks, minlength=len(ranks))[ranks] > 1)
    chosen = alike
    while len(alike):
        levels.append((size, ranks))
        order = alike[np.lexsort((_after(ranks, size)[alike], ranks[alike]))]
        group, then = ranks[order], _after(ranks, size)[order]
        places, at = np.arange(len(order)), np.ones(len(order), bool)
        at[1:] = group[1:] != group[:-1]
        first = np.maximum.accumulate(np.where(at, places, 0))
        at[1:] |= then[1:] != then[:-1]
        ranks = ranks.copy()
        ranks[order] = group + np.maximum.accumulate(np.where(at, places, 0)) - first
        alike = order[np.bincount(ranks[order], minlength=len(ranks))[ranks[order]] > 1]
        size *= 2
    chosen = chosen[np.argsort(ranks[chosen])]
    left, right = chosen[:-1], chosen[1:]
    shared = np.zeros(len(left), np.int64)
    for size, level in [*reversed(levels), *[(1, words)] * (SHARED - 1)]:
        shared += size * (level[left + shared] == level[right + shared])
    return chosen, np.append(shared, 0)


def maximal_pairs(suffixes: np.ndarray, shared: np.ndarray, before: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Maximal pairs that span a run, as the run's start, length and period."""
    before = before.tolist()
    intervals: list[tuple[int, list[int]]] = []  # how much each shares with what follows it, and its positions
    for suffix, depth in zip(suffixes.tolist(), shared.tolist(), strict=True):
        united = [suffix]
        while intervals and intervals[-1][0] >= depth:
            common, other = intervals.pop()
            if common < SHARED:
                continue
            if len(other) < len(united):
                united, other = other, united
            for i in united:
                at = bisect_left(other, i)
                for a, b in ((other[at - 1], i) if at else (i, i), (i, other[at]) if at < len(other) else (i, i)):
                    period = b - a
                    if 0 < period * (POWER - 1) <= common and period + common >= LEAST and before[a] != before[b]:
                        yield a, period + common, period
            for i in united:
                insort(other, i)
            united = other
        intervals.append((depth, united))


def find_runs(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """Start, length and period of every text's runs, in order of start and period."""
    out: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    chosen = np.flatnonzero(repeats_itself(texts)).tolist()
    if not chosen:
        return out
    numbers, parts = WordNumbers(), []
    for t in chosen:
        parts += [np.fromiter(map(numbers.__getitem__, texts[t]), np.int64, len(texts[t])), np.array([-1])]
    words = np.concatenate(parts)
    ends = np.flatnonzero(words == -1)
    # Every text has words and an end of its own, so that suffixes of different texts share nothing.
    owner = np.repeat(np.arange(len(chosen)), np.diff(ends, prepend=-1))
    own = words + 1 + owner * (len(numbers) + 1)
    starts, best = np.concatenate([[0], ends[:-1] + 1]).tolist(), {}
    for start, length, period in maximal_pairs(*sorted_suffixes(own), np.concatenate([[-1], own[:-1]])):
        best[start, length] = min(period, best.get((start, length), period))
    for (start, length), period in best.items():
        text = owner[start]
        out[chosen[text]].append((start - starts[text], length, period))
    return [sorted(runs, key=lambda r: (r[0], r[2])) for runs in out]


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> str:
    """The words without those that any run has after its first period, joined by single spaces."""
    if not runs:
        return b" ".join(words).decode()
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period : start + length] = False
    return b" ".join(words[i] for i in np.flatnonzero(kept)).decode()


def _chunks(texts: list[str | None]) -> Iterator[list[list[bytes]]]:
    chunk, size = [], 0
    for text in texts:
        chunk.append((text or "").encode().split())
        size += len(chunk[-1])
        if size >= CHUNK_WORDS:
            yield chunk
            chunk, size = [], 0
    yield chunk


def periodic_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Find the runs of every text: the key, ``runs``, ``n_words`` and ``collapsed``.

    ``runs`` lists start (word number from 0), length and period, by start and period.
    ``collapsed`` is the text with each run cut to its first period.  Words end at ASCII
    white space.  Null and empty texts have no runs and collapse to an empty text.
    Repeated rows stay; an empty table gives an empty result.
    """

    @F.arrow_udf("struct<runs array<struct<start bigint, length bigint, period bigint>>, n_words bigint, collapsed string>")
    def search(texts: pa.Array) -> pa.Array:
        rows = []
        for chunk in _chunks(texts.to_pylist()):
            for words, runs in zip(chunk, find_runs(chunk), strict=True):
                listed = [{"start": s, "length": n, "period": p} for s, n, p in runs]
                rows.append({"runs": listed, "n_words": len(words), "collapsed": collapse(words, runs)})
        return pa.array(rows, FOUND)

    return docs.select(F.col(key), search(F.col(text)).alias("_found")).select(key, "_found.*")


def summarise_runs(found: DataFrame, key: str = "doc_id") -> DataFrame:
    """One line a text: number of runs, the longest one, and digests of all runs and of the collapsed text.

    Of equally long runs the first counts, then that of the smallest period.  Without
    runs its columns are null.
    """
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("minus"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")), F.lit("\n")))
    digests = [F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")]
    rows = found.select(key, F.size("runs").cast("long").alias("n_runs"), longest.alias("top"), *digests)
    length = (-F.col("top.minus")).alias("length")
    milli = F.floor(-1000 * F.col("top.minus") / F.col("top.period")).alias("exponent_milli")
    return rows.select(key, "n_runs", F.col("top.start").alias("start"), length, F.col("top.period").alias("period"), milli, "runs_sha256", "collapsed_sha256")
