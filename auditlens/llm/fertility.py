"""Quality rules: plain text counts and tokeniser fertility.

A public vocabulary splits ordinary text into few, varied tokens.  Text it was
not made for (encoded data, broken characters, one phrase over and over) falls
into single characters and bytes, or into few distinct tokens.  For each document
we measure characters per token, the share of byte-fallback tokens and the entropy
of its tokens, and reject what lies outside the bands of its language.  How many
tokens a language needs differs more between languages than between prose and junk,
so its bands come from the corpus itself.  The fewer examples a language has, the more
the bands of its script count, and for scripts with few examples wide bands given here.

Words are encoded one by one, each distinct word once per worker.
"""

from __future__ import annotations

from dataclasses import astuple, dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from auditlens.llm.bpe import WordNumbers

SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
PACK = 21  # bits for a word's number in a packed three-word window


@dataclass(frozen=True)
class Band:
    """What passes: characters per token, byte-fallback share, entropy in bits."""

    chars_low: float
    chars_high: float
    bytes_high: float
    entropy_low: float


# By script, for want of examples; the scripts a mostly Latin vocabulary covers thinly may fall back to bytes more often.
BANDS = {
    "latin": Band(1.25, 9.0, 0.10, 3.5),
    "greek": Band(0.8, 6.0, 0.20, 3.0),
    "cyrillic": Band(1.0, 7.0, 0.20, 3.5),
    "other": Band(0.2, 6.0, 1.0, 2.5),
}
SCRIPTS = list(BANDS)
# First and last code point of the blocks told apart; other letters count as "other".
BLOCKS = [("latin", 0x41, 0x24F), ("greek", 0x370, 0x3FF), ("cyrillic", 0x400, 0x52F), ("latin", 0x1E00, 0x1EFF), ("greek", 0x1F00, 0x1FFF)]
FIELDS = {
    "n_words": "bigint", "word_chars": "bigint", "n_symbols": "bigint", "n_dup_lines": "bigint", "n_repeat_words": "bigint",
    "base_failed": "boolean", "kept": "boolean", "script": "string", "chars_per_token": "double", "byte_share": "double",
    "token_entropy": "double",
}


@lru_cache(maxsize=1)
def _script_of_point() -> np.ndarray:
    """Script number of every code point; the last number stands for no letter."""
    out = np.fromiter((SCRIPTS.index("other") if chr(c).isalpha() else len(SCRIPTS) for c in range(0x110000)), np.uint8, 0x110000)
    for script, first, last in BLOCKS:
        block = out[first : last + 1]
        block[block < len(SCRIPTS)] = SCRIPTS.index(script)
    return out


def main_script(text: str) -> str:
    """Script of most letters; Latin if there is none."""
    if text.isascii():
        return "latin"
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    counts = np.bincount(_script_of_point()[points], minlength=len(SCRIPTS) + 1)[:-1]
    return SCRIPTS[int(counts.argmax())]


def repeated_words(words: np.ndarray) -> int:
    """Words inside three-word windows that occur more than once in the text."""
    if len(words) < 4:
        return 0
    if words.max() >> PACK:
        words = np.unique(words, return_inverse=True)[1]
    if words.max() >> PACK:
        pairs = np.unique(words[:-2] * (words.max() + 1) + words[1:-1], return_inverse=True)[1]
        windows = pairs * (words.max() + 1) + words[2:]
    else:
        windows = (words[:-2] << 2 * PACK) | (words[1:-1] << PACK) | words[2:]
    ordered = np.sort(windows)
    repeated = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(repeated):
        return 0
    at = np.minimum(np.searchsorted(repeated, windows), len(repeated) - 1)
    inside = np.zeros(len(words), bool)
    hits = np.flatnonzero(repeated[at] == windows)
    for k in range(3):
        inside[hits + k] = True
    return int(inside.sum())


def passes(bands: dict[str, Band], lang: str | None, script: str, per_token: float, by_byte: float, entropy: float) -> bool:
    """Whether a text lies in the band of its language, or else of its script."""
    band = bands.get(f"language {lang}") or bands.get(f"script {script}") or BANDS[script]
    return band.chars_low <= per_token <= band.chars_high and by_byte <= band.bytes_high and entropy >= band.entropy_low


class FertilityMeter:
    """Measures texts with one SentencePiece model; remembers the tokens of words seen."""

    def __init__(self, model: bytes, cached_words: int = 300_000):
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.is_byte = np.array([self.pieces.is_byte(i) for i in range(self.pieces.vocab_size())])
        self.cached_words = cached_words
        self._forget()

    def _forget(self) -> None:
        self.numbers = WordNumbers()
        self.starts, self.sizes, self.tokens = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int32)

    def _learn(self, words: list[bytes]) -> None:
        encoded = self.pieces.encode([w.decode() for w in words], num_threads=1)
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
        flat = np.fromiter((t for ids in encoded for t in ids), np.int32, int(sizes.sum()))
        self.starts = np.concatenate([self.starts, np.cumsum(sizes) - sizes + len(self.tokens)])
        self.sizes, self.tokens = np.concatenate([self.sizes, sizes]), np.concatenate([self.tokens, flat])

    def measure(self, texts: list[str], languages: list[str | None], bands: dict[str, Band]) -> list[tuple]:
        if len(self.numbers) > self.cached_words:
            self._forget()
        split = [np.fromiter(map(self.numbers.__getitem__, w), np.int64, len(w)) for w in (t.encode().split() for t in texts)]
        if self.numbers.new:
            self._learn(self.numbers.new)
            self.numbers.new = []
        return [self._row(text, words, lang, bands) for text, words, lang in zip(texts, split, languages, strict=True)]

    def _row(self, text: str, words: np.ndarray, lang: str | None, bands: dict[str, Band]) -> tuple:
        n = len(words)
        lines = [line for line in text.split("\n") if line.strip(SPACES)]
        chars, repeats = len(text) - sum(map(text.count, SPACES)), repeated_words(words)
        failed = n < 50 or 100 * repeats > 50 * n
        sizes = self.sizes[words]
        ends = np.cumsum(sizes)
        total = int(ends[-1]) if n else 0
        tokens = self.tokens[np.repeat(self.starts[words] - ends + sizes, sizes) + np.arange(total)]
        counts = np.bincount(tokens, minlength=1)
        share = counts[counts > 0] / max(total, 1)
        entropy, by_byte = float(-(share * np.log2(share)).sum()) + 0.0, float(self.is_byte[tokens].mean()) if total else 0.0
        script, per_token = main_script(text), chars / total if total else 0.0
        fits = passes(bands, lang, script, per_token, by_byte, entropy)
        dup_lines = len(lines) - len(set(lines))
        symbols = sum(map(text.count, SYMBOLS))
        return n, chars, symbols, dup_lines, repeats, failed, not failed and fits, script, per_token, by_byte, entropy


@lru_cache(maxsize=1)
def _meter(model: bytes) -> FertilityMeter:
    return FertilityMeter(model)


def quality_column(docs: DataFrame, model: bytes, text: str, lang: str = "lang", bands: dict[str, Band] | None = None) -> Column:
    """Struct of all measures and the verdict ``kept`` for a text column, read whole.

    ``bands`` come from ``fit_bands``; ``docs`` may lack the column ``lang``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    bands = bands or {}

    @F.arrow_udf("struct<" + ", ".join(f"{k} {v}" for k, v in FIELDS.items()) + ">")
    def judge(texts: pa.Array, languages: pa.Array) -> pa.Array:
        meter, rows = _meter(shared.value), []
        for at in range(0, len(texts), 256):
            rows += meter.measure([t or "" for t in texts.slice(at, 256).to_pylist()], languages.slice(at, 256).to_pylist(), bands)
        kinds = {"bigint": pa.int64(), "boolean": pa.bool_(), "string": pa.string(), "double": pa.float64()}
        columns = zip(*rows, strict=True) if rows else [[]] * len(FIELDS)
        return pa.StructArray.from_arrays([pa.array(c, kinds[k]) for c, k in zip(columns, FIELDS.values(), strict=True)], list(FIELDS))

    return judge(F.col(text), F.col(lang) if lang in docs.columns else F.lit(None).cast("string"))


def _limits(found: Row, spread: float) -> np.ndarray:
    """A band's four limits from quartiles: junk lies below the median, so the quarter above it tells the spread."""
    chars, by_byte, entropy = found["chars_per_token"], found["byte_share"], found["token_entropy"]
    low = [middle - spread * (upper - middle) / 0.6745 for middle, upper in (chars, entropy)]
    return np.array([low[0], 1.5 * chars[0], by_byte[0] + 0.1, low[1]])


def measure_documents(docs: DataFrame, model: bytes, key: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """Every document's key, its language as ``_lang`` and the measures in FIELDS, stored so that each text is read once."""
    language = F.col(lang) if lang in docs.columns else F.lit(None).cast("string")
    rows = docs.select(F.col(key), language.alias("_lang"), quality_column(docs, model, text, lang).alias("_q"))
    return rows.select(key, "_lang", "_q.*").checkpoint()


def fit_bands(measured: DataFrame, prior: int = 20, spread: float = 4.0) -> dict[str, Band]:
    """Bands of every language and script, from all measured documents that pass the text counts.

    Copies and near copies count once.  A language with ``prior`` examples has limits halfway
    to its script's, and a script with as few halfway to those in BANDS.  More examples soon
    outweigh them (by the square), so a growing table shifts limits but never swaps rules.
    """
    measures = ("chars_per_token", "byte_share", "token_entropy")
    alike = [F.round("chars_per_token", 2), F.round("token_entropy", 1), F.round(F.log2("n_words"), 2)]
    # The rounded measures bound the rows of a language, whose exact quartiles are held in memory.
    groups = measured.where("not base_failed").groupBy(F.col("_lang").alias("lang"), "script", *alike)
    distinct = groups.agg(*[F.min(c).alias(c) for c in measures]).checkpoint()
    quartiles = [F.percentile(c, F.array(F.lit(0.5), F.lit(0.75))).alias(c) for c in measures]
    limits = {script: np.array(astuple(band)) for script, band in BANDS.items()}
    out = {}
    for found in distinct.groupBy("script").agg(F.count("*").alias("n"), *quartiles).collect():
        limits[found["script"]] = np.average([_limits(found, spread), limits[found["script"]]], axis=0, weights=[found["n"] ** 2, prior**2])
        out[f"script {found['script']}"] = Band(*limits[found["script"]].tolist())
    known = distinct.where("lang is not null").groupBy("lang").agg(F.count("*").alias("n"), F.mode("script", True).alias("script"), *quartiles)
    for found in known.collect():
        own = np.average([_limits(found, spread), limits[found["script"]]], axis=0, weights=[found["n"] ** 2, prior**2])
        out[f"language {found['lang']}"] = Band(*own.tolist())
    return out


def judge_quality(docs: DataFrame, model: bytes, key: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """Measure and judge every row of ``docs``: its key and the measures in FIELDS.

    A text fails outright with fewer than 50 words or if over half of its words
    lie in repeated three-word windows; otherwise the band of its language decides, or of
    its script if the language is null or has no text that passes.
    Null and empty texts have zeros everywhere and fail.
    """
    measured = measure_documents(docs, model, key, text, lang)
    bands = fit_bands(measured)

    @F.arrow_udf("boolean")
    def fits(*columns: pa.Array) -> pa.Array:
        rows = zip(*(c.to_pylist() for c in columns), strict=True)
        return pa.array([passes(bands, *row) for row in rows], pa.bool_())

    kept = ~F.col("base_failed") & fits("_lang", "script", "chars_per_token", "byte_share", "token_entropy")
    return measured.select(key, *[kept.alias(c) if c == "kept" else c for c in FIELDS])
