"""Spelling variants: words one edit apart, each grouped under its frequent form.

Two words one edit apart agree in the first or in the last half of the shorter one, so
they meet in a list of words with that half in common (for the last half, spelled
backwards).  The lists are sorted.  A word is held against its list by the edit
distance table, of which only the three cells around the diagonal matter.  Rows are
kept for the beginning that an entry shares with the next, and where a beginning is
already more than one edit away, all entries with it are skipped.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import groupby
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile("[A-Za-zÀ-ÿ]+")
HELD_WORDS = 500_000  # distinct words a task counts before it passes them on
ASKING = 8192  # words of a list that one task looks up
TOP = chr(0x10FFFF)
NEAR = pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("form_n", pa.int64()), ("form", pa.string())])


def count_words(texts: DataFrame, least_length: int) -> DataFrame:
    """``word`` and ``n``, its occurrences, A-Z lowered; ``texts`` has one column."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            words = [w for w in held if len(w) >= least_length]
            return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array([held[w] for w in words], pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                held.update(WORD.findall((text.as_py() or "").encode().lower().decode()))
                if len(held) > HELD_WORDS:
                    yield counted()
                    held.clear()
        yield counted()

    return texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def one_edit_away(word: str, entries: list[str], shared: list[int], start: int) -> Iterator[int]:
    """Places in the sorted ``entries`` of words exactly one edit away from ``word``.

    ``entries`` are as long as ``word`` or one letter longer and all share its first
    ``start`` letters; ``shared[i]`` is what entry i has in common with entry i - 1.
    Row d holds the distances of an entry's first d letters to the first d - 1, d and
    d + 1 letters of ``word``.
    """
    letters, size, i = word + "  ", len(word), 0
    rows = [(1, 0, 1)] * (start + 1)
    while i < len(entries):
        entry = entries[i]
        depth = min(shared[i], len(rows) - 1)
        del rows[depth + 1 :]
        a, b, c = rows[depth]
        for depth in range(depth, len(entry)):
            letter = entry[depth]
            if b or letter != letters[depth]:
                # Each cell is the least of three: one more letter in either word, or both moved on.
                a += letter != letters[depth - 1]
                if a > b:
                    a = b + 1
                b += letter != letters[depth]
                if b > a or b > c:
                    b = min(a, c) + 1
                c += letter != letters[depth + 1]
                if c > b:
                    c = b + 1
            rows.append((a, b, c))
            if a > 1 and b > 1 and c > 1:
                i += 1
                if i < len(entries) and shared[i] > depth:
                    i = bisect_left(entries, entry[: depth + 1] + TOP, i)
                break
        else:
            if (b if len(entry) == size else a) == 1:
                yield i
            i += 1


def _near_in_list(backwards: bool, size: int, rows: list[tuple[str, int, bool]]) -> Iterator[tuple[str, int, int, str]]:
    """For words of one list their near ones found here: how many, and the most frequent one with its count."""
    half, entries = size // 2, [r[0] for r in rows]
    shared = [0, *(len(commonprefix(pair)) for pair in zip(entries, entries[1:], strict=False))]
    number, best = Counter(), {}
    spelled = [e[::-1] for e in entries] if backwards else entries

    def note(i: int, j: int) -> None:
        number[i] += 1
        best[i] = min(best.get(i, (1, "")), (-rows[j][1], spelled[j]))

    for i, (word, _, asks) in enumerate(rows):
        if asks and len(word) == size:
            for j in one_edit_away(word, entries, shared, half):
                # Words that agree in their first halves too have met in that list.
                if not backwards or spelled[i][:half] != spelled[j][:half]:
                    note(i, j)
                    if len(entries[j]) > size:
                        note(j, i)
    for i, n in number.items():
        yield spelled[i], n, -best[i][0], best[i][1]


def _near_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words within every list; a list's rows follow one another and may span batches."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
    found = []
    for (backwards, size, _, _), members in groupby(rows, key=lambda r: r[:4]):
        found += _near_in_list(backwards, size, [r[4:] for r in members])
        if len(found) > 50_000:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found, strict=True), NEAR.types, strict=True)], schema=NEAR)
            found = []
    if found:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found, strict=True), NEAR.types, strict=True)], schema=NEAR)


def near_words(words: DataFrame) -> DataFrame:
    """For every word with a near one: ``n_near`` and the most frequent near word, ``form``, with its ``form_n``."""
    size = F.length("word")
    lists = [
        F.struct(F.lit(backwards).alias("backwards"), length.alias("size"), F.substring(spelled, F.lit(1), F.floor(length / 2).cast("int")).alias("half"), spelled.alias("entry"))
        for backwards, spelled in ((False, F.col("word")), (True, F.reverse("word")))
        for length in (size, size - 1)
    ]
    key = ["backwards", "size", "half"]
    filed = words.select("n", F.explode(F.array(*lists)).alias("l")).select("l.*", "n")
    # In long lists, several tasks share the looking up; each has the whole list.
    long = filed.groupBy(*key).agg(F.ceil(F.count("*") / ASKING).cast("int").alias("parts")).where("parts > 1")
    parts = filed.join(long, key, "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    own = F.pmod(F.xxhash64("entry"), "parts")
    rows = parts.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(*key, "part", "entry", "n", (own == F.col("part")).alias("asks"))
    tasks = max(1, int(words.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    ordered = rows.repartition(tasks, *key, "part").sortWithinPartitions(*key, "part", "entry")
    found = ordered.mapInArrow(_near_words, "word string, n_near long, form_n long, form string")
    best = F.min(F.struct((-F.col("form_n")).alias("minus"), "form")).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select("word", "n_near", "best.form", (-F.col("best.minus")).alias("form_n"))


def spelling_variants(
    docs: DataFrame, text: str = "text", least_length: int = 6, least_count: int = 5, ratio: int = 5
) -> DataFrame:
    """Group the words of all texts: ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    Words are runs of Latin letters, A-Z lowered, of ``least_length`` letters or more that
    occur ``least_count`` times or more.  A word's form is its most frequent near word (of
    equals the first in code-point order), if ``ratio`` times as frequent as the word; its
    root is where following the forms ends, the word itself without one.  Null and empty
    texts have no words, repeated rows count again, and an empty table gives an empty result.
    """
    if ratio < 2 or least_length < 4:
        raise ValueError("forms must be at least twice as frequent as their variants, and words have four letters")
    words = count_words(docs.select(text), least_length).where(F.col("n") >= least_count).checkpoint()
    out = words.join(near_words(words), "word", "left")
    common = F.col("form_n") >= ratio * F.col("n")
    forms = [F.when(common, F.col(c)).alias(c) for c in ("form", "form_n")]
    out = out.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), *forms).checkpoint()
    # Each round doubles the steps followed; counts grow with every step, so 2^6 are more than enough.
    roots = out.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        on = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = roots.join(on, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        roots = joined.select("word", "root")
        if joined.where("moved").isEmpty():
            break
    return out.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
