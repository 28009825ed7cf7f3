"""Byte-pair encoding and decoding with a public word-level vocabulary.

Each distinct word is first cut greedily into the longest vocabulary tokens.
Such a cut is the true encoding exactly if every token encodes to itself and no
merge would ever have fired across the border of two neighbours, so one
vectorised check over all neighbouring pairs of a batch decides which guesses
stand.  Only the words that fail are merged pair by pair.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import re
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

END = " "  # marks a word's last character; never a symbol of its own
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
SPACES = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
BEYOND_PLANE_0 = re.compile("[\U00010000-\U0010ffff]")
NEVER = np.int64(1) << 40
SHORT = 24  # longest word, in symbols, merged in lockstep with others


@lru_cache(maxsize=1)
def byte_symbols() -> dict[int, str]:
    """The printable stand-in of every byte: itself if printable Latin-1, else from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(rest)}


def _plane_0(category: str) -> str:
    """Character class of the first plane's code points of a general category."""
    inside = np.array([unicodedata.category(chr(c))[0] == category for c in range(0x10000)] + [False])
    edges = np.flatnonzero(np.diff(inside.astype(np.int8), prepend=0)).reshape(-1, 2)
    return "".join(f"\\u{a:04x}-\\u{b - 1:04x}" for a, b in edges)


@lru_cache(maxsize=1)
def _plane_0_words() -> re.Pattern:
    """WORDS for texts without astral characters, as fixed character tables."""
    letters, numbers = _plane_0("L"), _plane_0("N")
    return re.compile(f"[{letters}]+|'(?:s|t|re|ve|m|ll|d)|[{numbers}]|[^{SPACES}{letters}{numbers}]+")


class WordNumbers(dict):
    """Numbers words in order of first sight and lists the new ones."""

    def __init__(self):
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        self.new.append(word)
        return number


class Spellings:
    """Byte strings by number, each followed by a space, joined by vectorised copying."""

    def __init__(self, texts: list[bytes]):
        self.sizes = np.fromiter((len(t) + 1 for t in texts), np.int64, len(texts))
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)

    def join(self, numbers: np.ndarray) -> tuple[memoryview, np.ndarray]:
        """All strings on end, and where each begins (with the total length last)."""
        ends = np.concatenate([[0], np.cumsum(self.sizes[numbers])])
        at = np.repeat(self.starts[numbers] - ends[:-1], self.sizes[numbers]) + np.arange(ends[-1])
        return memoryview(self.data[at]), ends


class WordBpe:
    """Encoder for one vocabulary file (lower-casing, word ends marked ``</w>``)."""

    def __init__(self, spec: str, cached_words: int = 300_000):
        spec = json.loads(spec)
        model, suffix = spec["model"], spec["model"]["end_of_word_suffix"]
        inner = lambda t: t[: -len(suffix)] + END if t.endswith(suffix) else t
        self.ids = {inner(t): i for t, i in model["vocab"].items()}
        self.names = {i: t for t, i in model["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.names |= {i: t for t, i in self.special.items()}
        self.split = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.size = max(self.names) + 1
        self.merges: dict[int, tuple[int, int]] = {}
        self.left, self.right = (np.full(self.size, -1, np.int64) for _ in range(2))
        self.born = np.full(self.size, -1, np.int64)  # rank of the merge that makes a token
        for rank, (a, b) in enumerate(model["merges"]):
            a, b = self.ids[inner(a)], self.ids[inner(b)]
            made = self.ids[inner(model["merges"][rank][0] + model["merges"][rank][1])]
            self.merges[a * self.size + b] = (rank, made)
            if self.born[made] < 0:
                self.left[made], self.right[made], self.born[made] = a, b, rank
        self.keys = np.array(sorted(self.merges), np.int64)
        self.ranks, self.made = np.array([self.merges[k] for k in self.keys.tolist()], np.int64).T.copy()
        made = np.flatnonzero(self.born >= 0)
        self.sound = np.ones(self.size, bool)  # tokens that encode to themselves
        self.sound[made] = self.compatible(self.left[made], self.right[made], self.born[made])
        for token in made[np.argsort(self.born[made])]:
            self.sound[token] &= self.sound[self.left[token]] and self.sound[self.right[token]]
        self.guess = {t: i for t, i in self.ids.items() if self.sound[i]}
        self.reach: dict[str, int] = {}  # longest guess by its first two symbols
        for token in self.guess:
            self.reach[token[:2]] = max(self.reach.get(token[:2], 1), len(token))
        self.bytes = byte_symbols()
        self.cached_words = cached_words
        self.id_text = Spellings([str(i).encode() for i in range(self.size)])
        self.name_text = Spellings([self.names.get(i, "").encode() for i in range(self.size)])
        self._grow_trie()
        self._forget()

    def _forget(self) -> None:
        """Start the memory of encoded words anew; it only saves time."""
        self.numbers = WordNumbers()
        self.word_starts, self.word_sizes = np.empty(0, np.int64), np.empty(0, np.int64)
        self.word_tokens = np.empty(0, np.int32)

    def compatible(self, a: np.ndarray, b: np.ndarray, limit: np.ndarray | None = None) -> np.ndarray:
        """Whether no merge fires across the border of tokens ``a`` and ``b``.

        Walks both tokens' merges backwards, latest first.  While two parts faced
        each other, a merge across the border would have fired if its rank was
        below that of the merge that ended this state.
        """
        fine, live = np.ones(len(a), bool), np.arange(len(a))
        limit = np.full(len(a), NEVER) if limit is None else limit.copy()
        a, b = a.copy(), b.copy()
        while len(live):
            key = a * self.size + b
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            crossed = (self.keys[at] == key) & (self.ranks[at] < limit)
            fine[live[crossed]] = False
            from_a = self.born[a] > self.born[b]  # of equal merges, the left one fires first
            limit = np.where(from_a, self.born[a], self.born[b] + 1)
            go = ~crossed & (np.maximum(self.born[a], self.born[b]) >= 0)
            a, b = np.where(from_a, self.right[a], a)[go], np.where(from_a, b, self.left[b])[go]
            limit, live = limit[go], live[go]
        return fine

    def _propose(self, word: str) -> list[int]:
        """Longest sound tokens from left to right; ``word`` ends with END."""
        out, i, n, guess, reach = [], 0, len(word), self.guess, self.reach
        while i < n:
            for j in range(min(n, i + reach.get(word[i : i + 2], 1)), i, -1):
                if j != n - 1 and (token := guess.get(word[i:j])) is not None:
                    out.append(token)
                    i = j
                    break
        return out

    def merge(self, word: str) -> list[int]:
        """Exact encoding: the lowest-ranked pair merges first, leftmost among equals."""
        tokens: list[int] = [self.ids[c] for c in word[:-2]] + [self.ids[word[-2:]]]
        after, before = list(range(1, len(tokens) + 1)), list(range(-1, len(tokens) - 1))
        queue: list[tuple[int, int, int, int]] = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] < len(tokens):
                found = self.merges.get(tokens[i] * self.size + tokens[after[i]])
                if found:
                    heapq.heappush(queue, (found[0], i, tokens[i], tokens[after[i]]))

        for i in range(len(tokens)):
            offer(i)
        while queue:
            _, i, a, b = heapq.heappop(queue)
            j = after[i]
            if tokens[i] != a or j >= len(tokens) or tokens[j] != b:
                continue
            tokens[i], tokens[j], after[i] = self.merges[a * self.size + b][1], -1, after[j]
            if after[j] < len(tokens):
                before[after[j]] = i
            offer(before[i])
            offer(i)
        return [t for t in tokens if t >= 0]

    def _pair(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank of each pair's merge (NEVER if there is none) and the token it makes."""
        key = a * self.size + b
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        found = (self.keys[at] == key) & (a >= 0) & (b >= 0)
        return np.where(found, self.ranks[at], NEVER), self.made[at]

    def _grow_trie(self) -> None:
        """Edges from (node, base symbol) to nodes, for all prefixes of the guessable tokens."""
        nodes: dict[tuple[int, str], int] = {}
        token_at = [-1]
        for text, token in self.guess.items():
            node, symbols = 0, [*text[:-2], text[-2:]] if text.endswith(END) else text
            for symbol in symbols:
                edge = (node, symbol)
                if edge not in nodes:
                    nodes[edge] = len(token_at)
                    token_at.append(-1)
                node = nodes[edge]
            token_at[node] = token
        edges = sorted((n * self.size + self.ids[s], to) for (n, s), to in nodes.items())
        self.edges, self.edge_to = np.array(edges, np.int64).T.copy()
        self.token_at = np.array(token_at, np.int64)
        self.base = np.array([[self.ids[c], self.ids[c + END]] for _, c in sorted(self.bytes.items())], np.int64)

    def _base_tokens(self, words: list[str]) -> np.ndarray:
        """One row of byte symbols per word, filled up with -1."""
        raw = [w.encode() for w in words]
        sizes = np.fromiter(map(len, raw), np.int64, len(raw))
        inside = np.arange(sizes.max() + 1) < sizes[:, None]
        out = np.full(inside.shape, -1, np.int64)
        data = np.frombuffer(b"".join(raw), np.uint8)
        out[inside] = self.base[data, 0]
        out[np.arange(len(raw)), sizes - 1] = self.base[data[np.cumsum(sizes) - 1], 1]
        return out

    def propose_all(self, tokens: np.ndarray) -> np.ndarray:
        """Longest guessable tokens from left to right, all words in lockstep."""
        out, used = np.full_like(tokens, -1), np.zeros(len(tokens), np.int64)
        live = np.arange(len(tokens))
        node, at, best, best_end = (np.zeros(len(tokens), np.int64) for _ in range(4))
        while len(live):
            symbol = tokens[live, at]
            key = node * self.size + symbol
            edge = np.minimum(np.searchsorted(self.edges, key), len(self.edges) - 1)
            on = (self.edges[edge] == key) & (symbol >= 0)
            node, at = np.where(on, self.edge_to[edge], 0), np.where(on, at + 1, best_end)
            token = self.token_at[node]
            better = on & (token >= 0)
            best, best_end = np.where(better, token, best), np.where(better, at, best_end)
            cut = live[~on]
            out[cut, used[cut]] = best[~on]
            used[cut] += 1
            go = on | (tokens[live, at] >= 0)
            live, node, at, best, best_end = live[go], node[go], at[go], best[go], best_end[go]
        return out

    def merge_all(self, tokens: np.ndarray) -> np.ndarray:
        """``merge`` for many short words at once: each round applies every word's next merge."""
        width = tokens.shape[1] - 1
        ranks, made = self._pair(tokens[:, :-1], tokens[:, 1:])
        out, live, columns = np.full_like(tokens, -1), np.arange(len(tokens)), np.arange(width + 1)
        while len(live):
            at = ranks.argmin(axis=1)
            go = ranks[np.arange(len(live)), at] < NEVER
            out[live[~go]] = tokens[~go]
            live, tokens, ranks, made, at = live[go], tokens[go], ranks[go], made[go], at[go]
            row = np.arange(len(live))
            tokens[row, at] = made[row, at]
            # Close the gap that the merged right part leaves.
            moved = np.minimum(columns + (columns > at[:, None]), width)
            tokens = np.take_along_axis(tokens, moved, axis=1)
            tokens[:, -1] = -1
            ranks, made = (np.take_along_axis(x, np.minimum(moved[:, :-1], width - 1), axis=1) for x in (ranks, made))
            ranks[:, -1] = NEVER
            for left in (np.maximum(at - 1, 0), np.minimum(at, width - 1)):
                ranks[row, left], made[row, left] = self._pair(tokens[row, left], tokens[row, left + 1])
        return out

    def encode_short(self, words: list[str]) -> np.ndarray:
        """Tokens of words of up to SHORT bytes, a row each: guess, check all neighbours, mend failures."""
        base = self._base_tokens(words)
        guess = self.propose_all(base)
        row, column = np.nonzero(guess[:, 1:] >= 0)
        failed = np.unique(row[~self.compatible(guess[row, column], guess[row, column + 1])])
        guess[failed] = self.merge_all(base[failed])
        return guess

    def encode_long(self, word: str) -> list[int]:
        """The same for one word of any length."""
        spelled = "".join(map(self.bytes.__getitem__, word.encode())) + END
        guess = np.array(self._propose(spelled), np.int64)
        return guess.tolist() if self.compatible(guess[:-1], guess[1:]).all() else self.merge(spelled)

    def _learn(self, words: list[str]) -> None:
        """Encode new words and append their tokens in the order given."""
        sizes, tokens = np.zeros(len(words), np.int64), {}
        short = np.fromiter((len(w.encode()) <= SHORT and w not in self.special for w in words), bool, len(words))
        for i in np.flatnonzero(~short).tolist():
            tokens[i] = np.array([self.special[words[i]]] if words[i] in self.special else self.encode_long(words[i]), np.int64)
            sizes[i] = len(tokens[i])
        rows = self.encode_short([w for w, s in zip(words, short.tolist(), strict=True) if s]) if short.any() else np.empty((0, 1), np.int64)
        sizes[short] = (rows >= 0).sum(axis=1)
        starts = np.cumsum(sizes) - sizes
        flat, from_long = np.empty(int(sizes.sum()), np.int64), np.zeros(int(sizes.sum()), bool)
        for i, ids in tokens.items():
            flat[starts[i] : starts[i] + len(ids)], from_long[starts[i] : starts[i] + len(ids)] = ids, True
        flat[~from_long] = rows[rows >= 0]
        self.word_starts = np.concatenate([self.word_starts, starts + len(self.word_tokens)])
        self.word_sizes = np.concatenate([self.word_sizes, sizes])
        self.word_tokens = np.concatenate([self.word_tokens, flat.astype(np.int32)])

    def words(self, text: str) -> list[str]:
        """The words of a text; control tokens are cut from the raw text first."""
        out: list[str] = []
        for part in self.split.split(text) if self.split else [text]:
            if part in self.special:
                out.append(part)
            elif part:
                # Letters are lowered one by one, without the final form of sigma.
                part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                plain = part.isascii() or not BEYOND_PLANE_0.search(part)
                out += (_plane_0_words() if plain else WORDS).findall(part)
        return out

    def encode_batch(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts on end, and each text's first position (with the total last)."""
        if len(self.numbers) > self.cached_words:
            self._forget()
        number = self.numbers.__getitem__
        words = [np.fromiter(map(number, w), np.int64, len(w)) for w in map(self.words, texts)]
        if self.numbers.new:
            self._learn(self.numbers.new)
            self.numbers.new = []
        ends = np.cumsum([0, *map(len, words)])
        words = np.concatenate(words)
        sizes = self.word_sizes[words]
        firsts = np.concatenate([[0], np.cumsum(sizes)])
        at = np.repeat(self.word_starts[words] - firsts[:-1], sizes) + np.arange(firsts[-1])
        return self.word_tokens[at], firsts[ends]


@lru_cache(maxsize=1)
def _encoder(spec: str) -> WordBpe:
    return WordBpe(spec)


def encode_documents(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text", keep_tokens: bool = True) -> DataFrame:
    """Encode and decode every text of ``docs`` with the vocabulary file's contents.

    Returns the key, ``n_tokens``, digests of the id sequence and of the decoded
    text, and with ``keep_tokens`` also ``ids`` (decimal, joined by one space) and
    ``decoded``.  Null texts count as empty: no tokens, digests of the empty string.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    names = ["n_tokens", "ids_sha256", "decoded_sha256"] + ["ids", "decoded"] * keep_tokens
    schema = "struct<" + ", ".join(f"{n} {'bigint' if n == 'n_tokens' else 'string'}" for n in names) + ">"

    @F.arrow_udf(schema)
    def encode(texts: pa.Array) -> pa.Array:
        encoder, columns = _encoder(shared.value), [[] for _ in names]
        for at in range(0, len(texts), 256):
            tokens, firsts = encoder.encode_batch([t or "" for t in texts.slice(at, 256).to_pylist()])
            columns[0] += np.diff(firsts).tolist()
            for k, spellings in enumerate((encoder.id_text, encoder.name_text)):
                joined, starts = spellings.join(tokens)
                for a, b in zip(starts[firsts[:-1]].tolist(), starts[firsts[1:]].tolist(), strict=True):
                    text = joined[a : max(a, b - 1)]
                    columns[1 + k].append(hashlib.sha256(text).hexdigest())
                    if keep_tokens:
                        columns[3 + k].append(str(text, "utf-8"))
        types = [pa.int64()] + [pa.string()] * (len(names) - 1)
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    encoded: Column = encode(F.col("_text")).alias("_e")
    return docs.select(F.col(key), F.col(text).alias("_text")).select(key, encoded).select(key, "_e.*")
