"""Corpus operators on small texts, against plain versions and public tokenisers."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from auditlens.llm import bpe, fertility, language, packing, simhash
from auditlens.llm.classifier import score_quality

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _text string, score double"
# Made-up texts: odd letters, control tokens, one long word, broken spacing.
ODD = [None, "", "   \n\t", "ΟΔΟΣ İstanbul ﬁ ½ ²", "a<|endoftext|>b", "x" * 5000, "\u00a0z\u2028q\x1c!", "中文字符没有空格", "'S it'S I'LL", "ab " * 3000]


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, "en", "s", 1, "clash", 0.5) for i, t in enumerate(texts)], SCHEMA)


def _words(rng, syllables, n):
    return " ".join("".join(rng.choice(syllables) for _ in range(rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    return ODD + [_words(rng, ["the", "ing", "er", "on", "é", "X", "!!", "7"], rng.randint(1, 200)) for _ in range(60)]


def test_bpe_equals_the_library(spark, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as f:
        rows = bpe.encode_documents(_docs(spark, texts), f.read()).orderBy("doc_id").collect()
    library = Tokenizer.from_file(path)
    for text, row in zip(texts, rows, strict=True):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert row.ids == " ".join(map(str, ids)) and row.n_tokens == len(ids)
        assert row.decoded == library.decode(ids, skip_special_tokens=False)
        assert row.decoded_sha256 == hashlib.sha256(row.decoded.encode()).hexdigest()


def _plain_fingerprint(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [" ".join(words)]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_brute_force(spark, texts):
    long = texts[-1] + " " + texts[-2]
    near = [*texts, long, long + " end", long.upper(), *[long] * 5]
    rows = simhash.near_duplicate_groups(_docs(spark, near)).orderBy("doc_id").collect()
    prints = [_plain_fingerprint(t) for t in near]
    assert [r.fingerprint for r in rows] == [f"{p:016x}" for p in prints]
    labels = list(range(len(near)))
    for _ in near:
        labels = [min(b for p, b in zip(prints, labels) if (p ^ q).bit_count() <= 3) for q in prints]
    assert [r.component_id for r in rows] == labels


def test_links_connect_a_chain_across_batches():
    chain = np.array([(1 << k) - 1 for k in range(0, 33, 3)], np.uint64)
    reached = {int(b) for _, found in simhash._links(chain, 3) for b in found}
    assert len(reached) == len(chain) - 1


def test_quality_counts_equal_plain_ones(spark, texts):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        rows = fertility.judge_quality(_docs(spark, texts), f.read()).orderBy("doc_id").collect()
    for text, row in zip(texts, rows, strict=True):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = list(zip(words, words[1:], words[2:], strict=False))
        repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)} if len(words) < 500 else None
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert (row.n_words, row.word_chars, row.n_dup_lines) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)))
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", text or ""))
        assert row.n_repeat_words == (len(repeated) if repeated is not None else len(words))
        assert row.base_failed == (len(words) < 50 or 100 * row.n_repeat_words > 50 * len(words))
        assert not (row.base_failed and row.kept)


def test_bands_reject_marked_up_words_and_keep_prose(spark):
    # Two invented languages; every tenth text is made-up junk with marks on its words.
    rng, rows = random.Random(11), []
    speech = {"aa": ["the", "ing", "er", "on", "and "], "bb": ["gru", "sk", "ort", "en ", "dva"]}
    for i in range(600):
        lang = ("aa", "bb")[i % 2]
        text = _words(rng, speech[lang], rng.randint(80, 300))
        rows.append((i, " ".join(w + rng.choice(["$$$", "***", "%%%"]) for w in text.split()) if i % 20 < 2 else text, lang))
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        found = fertility.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string"), f.read()).collect()
    assert not any(r.base_failed for r in found)
    junk, prose = [r.kept for r in found if r.doc_id % 20 < 2], [r.kept for r in found if r.doc_id % 20 >= 2]
    # Fertility separates most junk, not all of it.
    assert sum(junk) <= 0.25 * len(junk) and sum(prose) >= 0.97 * len(prose)


def test_language_and_quality_on_held_out_texts(spark):
    # Two invented languages, and junk made of symbols or repeated words.
    rng, rows = random.Random(5), []
    speech = {"aa": ["ba", "lo", "mi", "ta", "re"], "bb": ["gru", "sk", "ort", "en", "dva"]}
    for i in range(160):
        lang = ("aa", "bb")[i % 2]
        text = _words(rng, speech[lang], 80)
        junk = i % 4 == 3 or i % 8 == 0
        rows.append((i, " ".join(w + "$$$" for w in text.split()) if junk else text, lang, int(not junk)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, good int")
    learned, held = docs.where("doc_id < 120"), docs.where("doc_id >= 120")
    found = {r.doc_id: r for r in language.identify_languages(held, learned).collect()}
    assert all(found[i].lang_pred == lang and 0 <= found[i].score <= 1 for i, _, lang, _ in rows[120:])
    scores = {r.doc_id: r.score for r in score_quality(docs, learned.select("doc_id", "good"), label="good").collect()}
    assert all((scores[i] >= 0.5) == bool(good) for i, _, _, good in rows[120:])
    odd = language.identify_languages(_docs(spark, [None, "", "12 !?"]), learned).collect()
    assert [(r.lang_pred, r.score) for r in odd] == [("und", 0.0)] * 3
    nothing = docs.limit(0)
    assert {r.score for r in score_quality(docs, nothing.select("doc_id", "good"), label="good").collect()} == {0.5}
    assert {r.lang_pred for r in language.identify_languages(docs, nothing).collect()} == {"und"}


def test_packing_keeps_everything_and_obeys_conflicts(spark):
    from pyspark.sql import functions as F

    rows = [(i, n, None if i % 5 == 0 else f"s{i % 40}", i % 50) for i, n in enumerate([0, 1, 250, 99, 100, 100, None, 40, 60, 30] * 20)]
    docs = spark.createDataFrame(rows, "doc_id long, size long, source string, cluster long")
    pieces = packing.pack(docs, "doc_id", F.col("size"), F.col("source"), F.col("cluster"), 100).collect()
    held, sizes, clusters = {}, {}, {r[0]: r[3] for r in rows}
    for p in pieces:
        held.setdefault(p.bin_id, []).append(p)
        sizes[p.doc_id] = sizes.get(p.doc_id, 0) + p.length
    assert sizes == {i: n or 0 for i, n, _, _ in rows}
    for items in held.values():
        assert sum(p.length for p in items) <= 100
        assert len({clusters[p.doc_id] for p in items}) == len(items)


def test_no_bin_holds_a_frequent_source_twice(spark):
    from pyspark.sql import functions as F

    rows = [(i, 10 + i % 30, "hot" if i % 3 == 0 else f"s{i}") for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, size long, source string")
    pieces = packing.pack(docs, "doc_id", F.col("size"), F.col("source"), F.col("doc_id"), 100).collect()
    hot = [p.bin_id for p in pieces if p.doc_id % 3 == 0]
    assert len(pieces) == 600 and len(set(hot)) == len(hot) == 200


def test_empty_tables(spark):
    from pyspark.sql import functions as F

    docs = _docs(spark, ["x"]).limit(0)
    assert simhash.near_duplicate_groups(docs).count() == 0
    assert packing.pack(docs, "doc_id", F.length("text"), F.col("source"), F.col("lang"), 10).count() == 0
    assert language.identify_languages(docs, docs).count() == 0


def test_every_alphabet_is_told_apart(spark):
    # Six invented languages with an alphabet each; the last has few texts.
    rng, rows = random.Random(9), []
    starts = [0x61, 0x3B1, 0x430, 0x561, 0x10D0, 0x4E00]
    for i in range(300):
        n = i % 6 if i % 60 < 6 or i % 6 < 5 else 0
        letters = [chr(starts[n] + k) for k in range(24)]
        rows.append((i, " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(40)), f"l{n}"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r.lang_pred for r in language.identify_languages(docs, docs.where("doc_id < 200")).collect()}
    assert found == {i: lang for i, _, lang in rows}


def test_bands_are_fitted_on_a_sample_of_each_language(spark):
    docs = spark.range(5000).selectExpr("id doc_id", "'some text' text", "case when id % 100 = 0 then 'rare' when id % 7 > 0 then 'hot' end lang")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        measured = fertility.measure_documents(docs, f.read())
    counts = {r._lang: r["count"] for r in measured.groupBy("_lang").count().collect()}
    assert counts == {"rare": 50, "hot": 4243, None: 707}


def test_bands_follow_from_all_documents(spark):
    # Invented measures of more documents than any sample took; none are near copies.
    values = "'aa' _lang, 'latin' script, false base_failed, 1 + id * 0.01D chars_per_token, 0D byte_share, 10D token_entropy, 100 n_words"
    band = fertility.fit_bands(spark.range(6001).selectExpr(*values.split(", ")), prior=0)["language aa"]
    assert band.chars_high == pytest.approx(1.5 * 31) and band.chars_low == pytest.approx(31 - 4 * 15 / 0.6745)


def test_near_copies_never_share_a_sequence(spark):
    from auditlens.llm.jobs import pack_apart

    rng = random.Random(12)
    base = [_words(rng, ["ab", "cd", "ef", "gh"], 200) for _ in range(5)]
    docs = _docs(spark, [f"{b} {'end' if k else 'stop'}" for b in base for k in range(4)])
    near = {r.doc_id: r.component_id for r in simhash.near_duplicate_groups(docs).collect()}
    pieces = pack_apart(docs.withColumn("source", docs.doc_id.cast("string"))).collect()
    assert len({p.doc_id for p in pieces}) == 20
    assert len({(p.bin_id, near[p.doc_id]) for p in pieces}) == len(pieces)
