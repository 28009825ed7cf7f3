"""Quality classifier on random-indexing word vectors.

Every frequent token of a bounded labelled sample gets a vector by random
indexing: each token owns a sparse random index vector, and a token's vector sums
the index vectors of its neighbours in the sample.  Rare and unseen tokens share
the vector of their shape (``Xx``, ``XX``, ``x9`` ...), and so do all tokens that
merely repeat the one before.  A document is the mean of its tokens' vectors and
own index vectors, with a few average tokens added so that short texts are judged
by more than a handful of words.  A two-layer network scores it, and a
temperature fitted on sample documents it was not trained on calibrates the
probability.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlens.llm.sampling import smallest_hashes

TOKENS = re.compile(r"\w+|[^\w\s]+")
SHAPES = [(re.compile(r"[^\W\d_]+"), lambda m: "XX" if m[0].isupper() and len(m[0]) > 1 else "Xx" if m[0][0].isupper() else "x"), (re.compile(r"\d+"), "9")]


AGAIN = ""  # stands for a token equal to the one before it
PRIOR_TOKENS = 10


@dataclass(frozen=True)
class QualityModel:
    vocabulary: dict[str, int]
    shapes: dict[str, int]  # shape -> row; unknown shapes take row 0
    vectors: np.ndarray
    average: np.ndarray  # mean vector of the sample's tokens
    mean: np.ndarray
    spread: np.ndarray
    layers: tuple[np.ndarray, ...]
    temperature: float


def tokenize(text: str | None) -> list[str]:
    tokens = TOKENS.findall(text or "")
    return [t if t != before else AGAIN for before, t in zip([None, *tokens], tokens, strict=False)]


def shape_of(token: str) -> str:
    """Letters as x, Xx or XX, digits as 9, punctuation as its distinct characters."""
    if token == AGAIN:
        return "again"
    if not (token[0].isalnum() or token[0] == "_"):
        return "".join(sorted(set(token)))[:4]
    for pattern, by in SHAPES:
        token = pattern.sub(by, token)
    return token[:6]


class _Rows(dict):
    """Vector row of a token; tokens outside the vocabulary take their shape's row."""

    def __init__(self, model: QualityModel):
        super().__init__(model.vocabulary)
        self.shapes = model.shapes

    def __missing__(self, token: str) -> int:
        return self.shapes.get(shape_of(token), 0)


def random_index(count: int, width: int, seed: int, filled: int = 4) -> np.ndarray:
    """Sparse random vectors: ``filled`` entries of +1 or -1 each."""
    rng, out = np.random.default_rng(seed), np.zeros((count, width), np.float32)
    for _ in range(filled):
        out[np.arange(count), rng.integers(0, width, count)] += rng.choice((-1.0, 1.0), count)
    return out


def word_vectors(texts: list[list[str]], width: int, least: int, seed: int) -> tuple[dict[str, int], dict[str, int], np.ndarray, np.ndarray]:
    """Vocabulary, shapes, vectors (context half, then index half) and the average token's vector."""
    counts = Counter(t for tokens in texts for t in tokens)
    vocabulary = {t: i + 1 for i, t in enumerate(sorted(t for t, n in counts.items() if n >= least))}
    rare = sorted({shape_of(t) for t, n in counts.items() if n < least} | {shape_of(t) for t in vocabulary})
    shapes = {s: len(vocabulary) + 1 + i for i, s in enumerate(rare)}
    index = random_index(1 + len(vocabulary) + len(shapes), width, seed)
    index[0], context = 0, np.zeros_like(index)
    used = np.zeros(len(index))
    for tokens in texts:
        rows = np.array([vocabulary.get(t) or shapes[shape_of(t)] for t in tokens], np.int64)
        np.add.at(context, rows[1:], index[rows[:-1]])
        np.add.at(context, rows[:-1], index[rows[1:]])
        np.add.at(used, rows, 1)
    context /= np.maximum(np.linalg.norm(context, axis=1, keepdims=True), 1e-9)
    vectors = np.concatenate([context, index], axis=1)
    return vocabulary, shapes, vectors, used @ vectors / max(used.sum(), 1)


def pool(model: QualityModel, rows: dict[str, int], text: str | None) -> np.ndarray:
    """Mean vector of a text's tokens and the prior ones."""
    tokens = tokenize(text)
    if not tokens:
        return model.average
    counts = np.bincount(np.fromiter(map(rows.__getitem__, tokens), np.int64, len(tokens)))
    used = np.flatnonzero(counts)
    return (counts[used] @ model.vectors[used] + PRIOR_TOKENS * model.average) / (len(tokens) + PRIOR_TOKENS)


def logits(layers: tuple[np.ndarray, ...], x: np.ndarray) -> np.ndarray:
    w1, b1, w2, b2 = layers
    return np.tanh(x @ w1 + b1) @ w2 + b2[0]


def fit_network(x: np.ndarray, y: np.ndarray, hidden: int, seed: int, steps: int = 1500) -> tuple[np.ndarray, ...]:
    """Logistic loss by Adam over the whole (bounded) sample, both classes weighing the same."""
    rng = np.random.default_rng(seed)
    layers = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], hidden)), np.zeros(hidden), rng.normal(0, hidden**-0.5, hidden), np.zeros(1)]
    first, second = [np.zeros_like(p) for p in layers], [np.zeros_like(p) for p in layers]
    weight = np.where(y == 1, 0.5 / max(y.mean(), 1e-9), 0.5 / max(1 - y.mean(), 1e-9)) / len(y)
    for step in range(1, steps + 1):
        h = np.tanh(x @ layers[0] + layers[1])
        error = weight * (1 / (1 + np.exp(-np.clip(h @ layers[2] + layers[3][0], -30, 30))) - y)
        back = np.outer(error, layers[2]) * (1 - h * h)
        grads = [x.T @ back + 1e-4 * layers[0], back.sum(axis=0), h.T @ error + 1e-4 * layers[2], error.sum(keepdims=True)]
        for p, g, m, v in zip(layers, grads, first, second, strict=True):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            p -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return tuple(layers)


def fit_temperature(z: np.ndarray, y: np.ndarray) -> float:
    """The divisor of the logits that makes held-back labels likeliest."""
    grid = np.geomspace(0.25, 16, 49)
    loss = [np.logaddexp(0, np.where(y == 1, -z, z) / t).mean() for t in grid]
    return float(grid[int(np.argmin(loss))])


def train(texts: list[str], labels: list[int], width: int = 48, hidden: int = 24, least: int = 5, seed: int = 7) -> QualityModel:
    """Fit vectors, network and temperature; every fifth text only calibrates."""
    split = [tokenize(t) for t in texts]
    vocabulary, shapes, vectors, average = word_vectors(split, width, least, seed)
    model = QualityModel(vocabulary, shapes, vectors, average, np.zeros(2 * width), np.ones(2 * width), (), 1.0)
    rows, y = _Rows(model), np.array(labels, np.float64)
    x = np.array([pool(model, rows, t) for t in texts])
    held = np.arange(len(y)) % 5 == 4
    mean, spread = x.mean(axis=0), x.std(axis=0) + 1e-3
    x = (x - mean) / spread
    layers = fit_network(x[~held], y[~held], hidden, seed)
    temperature = fit_temperature(logits(layers, x[held]), y[held]) if held.any() else 1.0
    return QualityModel(vocabulary, shapes, vectors, average, mean, spread, layers, temperature)


def sample_labelled(docs: DataFrame, labels: DataFrame, key: str, text: str, label: str, most: int, longest: int) -> list[tuple[str, int]]:
    """Texts and labels of up to ``most`` labelled rows, those with the smallest key hashes.

    Rows whose text is null or longer than ``longest`` are left out of the sample
    (never out of the scoring), which bounds what the driver holds.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull())
    chosen = smallest_hashes(known.groupBy(F.col(key).alias("_key")).agg(F.min(label).cast("int").alias("_label")), ["_key"], most)
    rows = docs.where(F.length(text) <= longest).select(F.col(key).alias("_key"), F.col(text).alias("_text"))
    found = rows.join(F.broadcast(chosen), "_key").select(F.xxhash64("_key"), "_key", "_text", "_label").collect()
    return [(r[2], r[3]) for r in sorted(found)]


def score_column(docs: DataFrame, model: QualityModel, text: str) -> Column:
    """Probability of label 1 for a text column, read whole."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        model = shared.value
        rows = _Rows(model)
        x = np.array([pool(model, rows, t.as_py()) for t in texts]).reshape(len(texts), -1)
        z = logits(model.layers, (x - model.mean) / model.spread) / model.temperature if len(x) else np.empty(0)
        return pa.array(1 / (1 + np.exp(-np.clip(z, -500, 500))))

    return score(F.col(text))


def fit_quality(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality", most: int = 4000, longest: int = 20_000
) -> QualityModel | None:
    """Train on a bounded sample of the labelled documents; None if it lacks one of the classes."""
    sample = sample_labelled(docs, labels, key, text, label, most, longest)
    if len({y for _, y in sample}) < 2:
        return None
    return train([t for t, _ in sample], [y for _, y in sample])


def score_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality") -> DataFrame:
    """Score every row of ``docs``, learning from ``labels`` (key, label 0 or 1).

    Returns the key and ``score`` in 0..1.  Null, empty and blank texts all get the
    score of a text without tokens.  Without labels of both classes every score is
    0.5.
    """
    rows = docs.select(F.col(key), F.col(text).alias("_text"))
    model = fit_quality(docs, labels, key, text, label)
    return rows.select(key, (score_column(rows, model, "_text") if model else F.lit(0.5)).alias("score"))
