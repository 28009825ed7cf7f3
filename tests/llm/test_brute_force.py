"""Page texts, packing and URL scores against the plainest way to compute them."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from auditlens.llm import urls
from auditlens.llm.html import RUN, extract_text
from auditlens.llm.packing import best_fit


def test_repeated_passages_are_removed_as_by_comparing_all_pages(spark):
    rng = random.Random(21)
    words = lambda n: [rng.choice("abcdefgh") + rng.choice("xyz") + str(rng.randrange(9)) for _ in range(n)]
    passages = [words(n) for n in (3, 7, 8, 9, 20, 60)]
    pages = []
    for i in range(40):
        blocks = [rng.choice(passages) + words(rng.choice([0, 2, 9, 30])) if rng.random() < 0.6 else words(rng.randint(1, 25)) for _ in range(6)]
        pages.append((i, f"https://{'ab'[i % 2]}.example/{i}", blocks))
    pages += [(40, *pages[0][1:]), (41, "https://c.example/", pages[1][2]), (42, "https://c.example/", pages[1][2])]

    def runs(blocks):
        flat = [w for b in blocks for w in b]
        return [tuple(flat[i : i + RUN]) for i in range(len(flat) - RUN + 1)]

    expected = {}
    for i, url, blocks in pages:
        host = url.split("/")[2]
        others = {r for _, u, other in pages if u.split("/")[2] == host and (u, other) != (url, blocks) for r in runs(other)}
        # Rows 40 and 42 have ids of their own, so they are pages like others.
        others |= {r for j, u, other in pages if j != i and (u, other) == (url, blocks) for r in runs(other)}
        covered = {i + k for i, run in enumerate(runs(blocks)) if run in others for k in range(RUN)}
        at, kept = 0, []
        for block in blocks:
            if 2 * len(covered & set(range(at, at + len(block)))) <= len(block):
                kept.append(" ".join(block))
            at += len(block)
        expected[i] = "\n".join(kept)
    rows = [(i, url, "".join(f"<div>{' '.join(b)}</div>" for b in blocks), "clash", "clash") for i, url, blocks in pages]
    table = spark.createDataFrame(rows, "page_id long, url string, html string, text string, _page string")
    found = {r.page_id: r.text for r in extract_text(table.repartition(7)).collect()}
    assert found == expected
    assert found[41] == "" and 0 < sum(map(len, found.values())) < sum(len(r[2]) for r in rows)


@pytest.mark.parametrize("seed", range(6))
def test_bins_are_those_of_a_search_through_all(seed):
    rng = np.random.default_rng(seed)
    sizes = -np.sort(-rng.integers(0, 60, 900))
    sources, clusters = rng.integers(-1, 30, 900), rng.integers(-1, 200, 900)
    bins, expected = [], []  # room left, when it was last changed, what it holds
    for step, (size, source, cluster) in enumerate(zip(sizes.tolist(), sources.tolist(), clusters.tolist(), strict=True)):
        own = {("source", source), ("cluster", cluster)} - {("source", -1), ("cluster", -1)}
        fits = [(room, -changed, n) for n, (room, changed, held) in enumerate(bins) if room and room >= size and not own & held]
        number = min(fits)[2] if fits else len(bins)
        if not fits:
            bins.append((100, step, set()))
        room, _, held = bins[number]
        bins[number] = (room - size, step, held | own)
        expected.append(number)
    assert best_fit(sizes, sources, clusters, 100).tolist() == expected


def test_url_scores_equal_plain_counting():
    rng = random.Random(5)
    made = lambda letters, n: ["".join(rng.choices(letters, k=rng.randint(1, 20))) for _ in range(n)]
    accepted, rejected, asked = made("abcde", 80), made("cdefg", 50), [*made("abcdefgh", 30), "", "a"]

    def mean_log(examples, url):
        contexts, followed = Counter(), Counter()
        for text in examples:
            text = "^" * urls.ORDER + text
            for i in range(urls.ORDER, len(text)):
                for k in range(urls.ORDER + 1):
                    contexts[text[i - k : i]] += 1
                    followed[text[i - k : i + 1]] += 1
        padded, total = "^" * urls.ORDER + url, 0.0
        for i in range(urls.ORDER, len(padded)):
            chance = 1 / (1 << urls.BITS)
            for k in range(urls.ORDER + 1):
                chance = (followed[padded[i - k : i + 1]] + urls.SMOOTHING * chance) / (contexts[padded[i - k : i]] + urls.SMOOTHING)
            total += math.log(chance)
        return total / max(1, len(url))

    models = urls.MarkovModel.train(accepted), urls.MarkovModel.train(rejected)
    plain = [mean_log(accepted, u) - mean_log(rejected, u) for u in asked]
    assert urls.differences(models, asked) == pytest.approx(plain)
