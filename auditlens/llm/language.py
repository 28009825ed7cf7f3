"""Language identification by cross-parsing.

For every language a suffix automaton is built over sampled labelled text.  A
document is parsed greedily against each automaton: a phrase runs as long as it
still occurs in the sample, then the next begins.  Text needs few, long phrases
against its own language.  Pointing at a phrase in a sample of ``n`` symbols
takes about ``log2(n)`` bits, so phrase counts are weighted by that and the
language with the cheapest parse wins; ties go to the first in name order.

The automata are flattened into one integer table, so a batch of documents is
parsed in lockstep: texts are cut into windows that all advance one symbol per
step.  A window costs at most one phrase more than an uncut text, alike for
every language.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"
WINDOW = 512
SEPARATOR = 0


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    symbols: np.ndarray  # of every byte; those that no sample has share one
    width: int  # symbols in a table row, padding included
    table: np.ndarray  # [state row + symbol] -> (next state row << 1) | phrase ended
    roots: np.ndarray
    bits: np.ndarray  # bits per phrase and language


@lru_cache(maxsize=1)
def _letter_points() -> np.ndarray:
    """Marks every code point that is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def _spell(text: str) -> np.ndarray:
    """The UTF-8 bytes of the text's letters, lowered; any other character is a space."""
    points = np.frombuffer(text.lower().encode("utf-32-le"), np.uint32)
    letters = np.where(_letter_points()[points], points, ord(" ")).astype(np.uint32)
    return np.frombuffer(letters.tobytes().decode("utf-32-le").encode(), np.uint8)


def _encode(text: str, symbols: np.ndarray) -> np.ndarray:
    """Symbols of the letters' bytes; any run of other characters is one separator."""
    codes = symbols[_spell(text)]
    keep = codes != SEPARATOR
    keep[1:] |= keep[:-1].copy()
    return codes[keep]


def suffix_automaton(codes: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton whose paths are the substrings of ``codes``."""
    steps: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in codes:
        state = len(steps)
        steps.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and c not in steps[at]:
            steps[at][c] = state
            at = link[at]
        if at >= 0:
            target = steps[at][c]
            if length[target] == length[at] + 1:
                link[state] = target
            else:
                copy = len(steps)
                steps.append(dict(steps[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                while at >= 0 and steps[at].get(c) == target:
                    steps[at][c] = copy
                    at = link[at]
                link[target] = link[state] = copy
        last = state
    return steps


def train(samples: dict[str, list[str]]) -> LanguageModel:
    """Build the automata from sampled texts per language.

    Letters are spelled in bytes, so every alphabet is told apart with few symbols.
    """
    languages = sorted(samples)
    seen = np.setdiff1d(np.unique(np.concatenate([_spell(t) for texts in samples.values() for t in texts])), [ord(" ")])
    symbols, width = np.full(256, len(seen) + 1, np.uint8), len(seen) + 3
    symbols[seen], symbols[ord(" ")] = np.arange(1, len(seen) + 1), SEPARATOR
    tables, roots, bits, offset = [], [], [], 0
    for language in languages:
        codes = np.concatenate([np.append(_encode(t, symbols), SEPARATOR) for t in samples[language]])
        steps = suffix_automaton(codes.tolist())
        rows = np.full((len(steps), width), -1, np.int64)
        for state, out in enumerate(steps):
            rows[state, list(out)] = list(out.values())
        # No way on: the phrase ends and the symbol starts the next one.
        ended = rows < 0
        restart = np.where(rows[0] < 0, 0, rows[0])
        rows = np.where(ended, restart, rows)
        rows[:, -1], ended[:, -1] = np.arange(len(steps)), False  # padding changes nothing
        tables.append(((((rows + offset) * width) << 1) | ended).astype(np.int32).ravel())
        roots.append(offset * width)
        bits.append(np.log2(len(codes) + 1))
        offset += len(steps)
    return LanguageModel(languages, symbols, width, np.concatenate(tables), np.array(roots, np.int32), np.array(bits))


def _phrases(model: LanguageModel, windows: np.ndarray) -> np.ndarray:
    """Phrases per (language, window); ``windows`` is [position, window]."""
    state = np.repeat(model.roots[:, None], windows.shape[1], axis=1)
    count = np.ones(state.shape, np.int32)
    for symbols in windows:
        after = model.table[state + symbols]
        count += after & 1
        state = after >> 1
    return count


def identify(model: LanguageModel, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
    """Language and confidence of each text.

    The confidence reads parse lengths as code lengths: the share of the best
    language in the sum of ``2 ** -bits`` over all languages.
    """
    found, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
    codes = [_encode(t, model.symbols) if t else np.empty(0, np.uint8) for t in texts]
    spelled = [i for i, c in enumerate(codes) if c.any()]
    if not spelled or not model.languages:
        return found, scores
    parts = np.array([-(-len(codes[i]) // WINDOW) for i in spelled])
    grid = np.full((int(parts.sum()), WINDOW), model.width - 1, np.uint8)
    first = np.cumsum(parts) - parts
    flat = grid.reshape(-1)
    for i, at in zip(spelled, first, strict=True):
        flat[at * WINDOW : at * WINDOW + len(codes[i])] = codes[i]
    counts = np.concatenate([_phrases(model, np.ascontiguousarray(grid[k : k + 4096].T)) for k in range(0, len(grid), 4096)], axis=1)
    cost = np.add.reduceat(counts, first, axis=1) * model.bits[:, None]
    best = cost.argmin(axis=0)
    share = 1 / np.exp2(np.maximum(cost.min(axis=0) - cost, -1000)).sum(axis=0)
    for i, b, s in zip(spelled, best, share, strict=True):
        found[i], scores[i] = model.languages[b], s
    return found, scores


def sample_texts(
    docs: DataFrame, text: str, lang: str, key: str, passages: int = 64, passage_chars: int = 600
) -> dict[str, list[str]]:
    """A bounded sample of labelled text: from up to ``passages`` documents of each
    language (those with the smallest key hashes) a passage of ``passage_chars``."""
    labelled = docs.where(F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}"))
    order = Window.partitionBy("lang").orderBy("order", "key")
    chosen = (
        labelled.select(F.col(lang).alias("lang"), F.col(key).alias("key"), F.xxhash64(key).alias("order"))
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= passages)
        .select("key")
        .where(F.col("key").isNotNull())
    )
    keys = [r[0] for r in chosen.collect()]
    start = F.greatest(F.lit(1), (F.length(text) / 3).cast("int"))
    out: dict[str, list[str]] = {}
    rows = labelled.where(F.col(key).isin(keys)).select(lang, F.substring(F.col(text), start, F.lit(passage_chars)).alias("passage"))
    for language, passage in sorted(rows.collect()) if keys else []:
        out.setdefault(language, []).append(passage)
    return out


def language_column(docs: DataFrame, model: LanguageModel, text: str) -> Column:
    """Struct of ``lang_pred`` and ``score`` for a text column, read whole."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang_pred string, score double>")
    def predict(texts: pa.Array) -> pa.Array:
        langs, scores = [], []
        for at in range(0, len(texts), 256):
            found, share = identify(shared.value, texts.slice(at, 256).to_pylist())
            langs += found
            scores.append(share)
        return pa.StructArray.from_arrays(
            [pa.array(langs, pa.string()), pa.array(np.concatenate(scores) if scores else [], pa.float64())], ["lang_pred", "score"]
        )

    return predict(F.col(text))


def identify_languages(docs: DataFrame, labelled: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """Predict the language of every row of ``docs``, learning from ``labelled``.

    Returns ``docs``' key column with ``lang_pred`` and ``score``.  Null, empty
    and letterless texts get ``und`` with score 0, and so does every text when
    ``labelled`` is empty.  Repeated rows are predicted alike; other columns are
    never read.
    """
    samples = sample_texts(labelled, text, lang, key)
    model = train(samples) if samples else LanguageModel([], np.zeros(256, np.uint8), 3, np.empty(0, np.int32), np.empty(0, np.int32), np.empty(0))
    rows = docs.select(F.col(key), F.col(text).alias("_text"))
    return rows.select(F.col(key), language_column(docs, model, "_text").alias("_p")).select(key, "_p.lang_pred", "_p.score")
