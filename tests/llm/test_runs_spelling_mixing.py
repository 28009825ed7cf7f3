"""Periodic runs, spelling variants and source mixing against plain versions."""

import hashlib
import random
import re
from collections import Counter

import pytest

from auditlens.llm import mixing, periods, spelling

SCHEMA = "doc_id long, text string, source string, runs string, n string, place string, word string"
# Made-up texts: no words, odd white space, one long word, one word over and over, a cut-off period.
ODD = [None, "", " \t\n\x0b", " a a a", "x" * 20_000, "ha " * 5000, "a b c a b c a b c a b c a b", "a b a b a b a b x a b a b a b a b"]


def _docs(spark, texts, sources=("s",)):
    return spark.createDataFrame([(i, t, sources[i % len(sources)], "r", "n", "p", "w") for i, t in enumerate(texts)], SCHEMA)


def _plain_runs(words):
    """Extends every period from every place; keeps what has no smaller period."""
    found, n = {}, len(words)
    for p in range(1, n // 4 + 1):
        i = 0
        while i + p < n:
            j = i
            while j + p < n and words[j] == words[j + p]:
                j += 1
            if j - i + p >= max(6, 4 * p):
                found.setdefault((i, j - i + p), p)
            i = j + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def test_runs_equal_brute_force(spark):
    rng, texts = random.Random(4), list(ODD)
    for _ in range(300):
        words = [rng.choice("abcde"[: rng.randint(1, 5)]) for _ in range(rng.randint(1, 70))]
        at = rng.randrange(len(words))
        texts.append(" ".join(words[:at] + words[at : at + rng.randint(1, 5)] * rng.randint(0, 9) + words[at:]))
    found = periods.periodic_runs(_docs(spark, texts))
    summary = {r.doc_id: r for r in periods.summarise_runs(found).collect()}
    rows = found.orderBy("doc_id").collect()
    assert len(rows) == len(texts)
    for text, row in zip(texts, rows, strict=True):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = [(0, 5000, 1)] if text == ODD[5] else _plain_runs(words)
        assert [tuple(r) for r in row.runs] == runs and row.n_words == len(words)
        dropped = {i for s, n, p in runs for i in range(s + p, s + n)}
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
        line = summary[row.doc_id]
        assert line.n_runs == len(runs)
        assert line.runs_sha256 == hashlib.sha256("".join(f"{s},{n},{p}\n" for s, n, p in runs).encode()).hexdigest()
        assert line.collapsed_sha256 == hashlib.sha256(row.collapsed.encode()).hexdigest()
        top = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None,) * 3)
        assert (line.start, line.length, line.period) == top
        assert line.exponent_milli == (1000 * top[1] // top[2] if runs else None)


def test_one_phrase_after_many_words_stays_fast():
    words = [b"w%d" % i if k == 0 else b"ha" for i in range(20_000) for k in range(7)]
    assert len(periods.find_runs([words])[0]) == 20_000


def _near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


@pytest.mark.parametrize("asking", [8192, 5])
def test_variants_equal_brute_force(spark, monkeypatch, asking):
    monkeypatch.setattr(spelling, "ASKING", asking)
    rng = random.Random(asking)
    words = ["".join(rng.choice("abÉé") for _ in range(rng.randint(5, 8))) for _ in range(120)]
    texts = [*ODD, *(",".join(rng.choices(words, [1.06**i for i in range(120)], k=60)).upper() for _ in range(150))]
    texts += ["letter " * 500, "letters " * 70, "lettters " * 6]
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t or "")))
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    forms, expected = {}, {}
    for w, n in counts.items():
        near = [v for v in counts if _near(v, w)]
        best = min(near, key=lambda v: (-counts[v], v), default=None)
        forms[w] = best if best and counts[best] >= 5 * n else None
        expected[w] = n, len(near)
    rows = spelling.spelling_variants(_docs(spark, texts)).collect()
    assert {r.word: (r.n, r.n_near) for r in rows} == expected and len(rows) == len(expected)
    for r in rows:
        root = r.word
        while forms[root]:
            root = forms[root]
        assert (r.form, r.root, r.form_n) == (forms[r.word], root, counts.get(forms[r.word]))
    assert {r.word: r.root for r in rows}["lettters"] == "letter"


SIZES = {"a": 4000, "b": 100, "c": 1000, None: 3000}


def _plain_targets(weights, budget, most):
    left, targets, open_ = budget * sum(SIZES.values()), {}, set(SIZES)
    while open_:
        level = left / sum(weights[s] for s in open_)
        over = {s for s in open_ if level * weights[s] > most * SIZES[s]}
        for s in over or open_:
            targets[s] = most * SIZES[s] if over else level * weights[s]
            left -= targets[s]
        open_ -= over or open_
    return targets


@pytest.mark.parametrize("few", [50_000, 1])
def test_mix_reaches_its_targets(spark, monkeypatch, few):
    monkeypatch.setattr(mixing, "BROADCAST_SOURCES", few)
    rows = [(f"{source} {i}", "word " * 10, source, None, 1) for source, n in SIZES.items() for i in range(n // 10)]
    rows += [("empty", None, "a", None, 1), ("other", "not weighed", "z", None, 1)]
    docs = spark.createDataFrame(rows, "doc_id string, text string, source string, size string, below int")
    weights = {"a": 5.0, "b": 2.0, "c": 1.0, None: 5.0}
    table = spark.createDataFrame(list(weights.items()), "source string, weight double")
    before = {}
    for budget in (0.3, 1.0, 1.7):
        mix = mixing.mix_sources(docs, table, budget=budget).collect()
        targets = _plain_targets(weights, budget, 3.0)
        assert len(mix) == len(rows) - 1
        for source, target in targets.items():
            own = [r for r in mix if r.source == source]
            assert all(abs(r.target - target) < 1e-6 and r.source_size == SIZES[source] for r in own)
            assert abs(sum(r.taken for r in own) - target) <= 5 and all(r.taken <= 3 * r.size for r in own)
        copies = {r.doc_id: r.copies for r in mix}
        assert all(n <= copies[d] for d, n in before.items())
        before = copies


def test_empty_tables(spark):
    none = _docs(spark, ["x"]).limit(0)
    assert periods.summarise_runs(periods.periodic_runs(none)).count() == 0
    assert spelling.spelling_variants(none).count() == 0
    assert mixing.mix_sources(none, spark.createDataFrame([("s", 1)], "source string, weight int")).count() == 0
    empty = mixing.mix_sources(_docs(spark, ODD[:3]), spark.createDataFrame([("s", 1)], "source string, weight int")).collect()
    assert [(r.size, r.target, r.taken) for r in empty] == [(0, 0.0, 0)] * 3
