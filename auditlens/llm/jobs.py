"""The corpus operators applied to a folder of tables, one function per job."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlens.llm.bpe import encode_documents
from auditlens.llm.classifier import score_quality
from auditlens.llm.fertility import judge_quality
from auditlens.llm.html import extract_text
from auditlens.llm.language import identify_languages
from auditlens.llm.mixing import mix_sources
from auditlens.llm.packing import pack
from auditlens.llm.simhash import near_duplicate_groups
from auditlens.llm.urls import Rule, filter_urls
from auditlens.llm.vectors import near_duplicate_vectors
from auditlens.operators.ordering import with_position


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def fold(key: str, folds: int) -> Column:
    """A stable fold number from the decimal text of an id."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the labels of three folds in four.

    The fourth fold (``held_out``) never contributes a label, so accuracy can be
    measured on it.
    """
    docs = table(spark, data_dir, "documents")
    found = identify_languages(docs, docs.where(fold("doc_id", 4) != 2))
    held_out = F.coalesce(fold("doc_id", 4) == 2, F.lit(False)).alias("held_out")
    return found.select("doc_id", held_out, "lang_pred", "score")


def document_tokens(spark: SparkSession, data_dir: str, vocabulary_file: str | None = None) -> DataFrame:
    """Token count and digests of every document's encoding and decoding.

    ``vocabulary_file`` defaults to ``word_bpe_49k.json`` in ``$TOKENIZER_DIR``; it
    is read once here and sent to the executors.
    """
    path = vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as f:
        vocabulary = f.read()
    return encode_documents(table(spark, data_dir, "documents"), vocabulary, keep_tokens=False)


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document: 3-word shingles, up to 3 differing bits."""
    return near_duplicate_groups(table(spark, data_dir, "documents"), shingle=3, distance=3)


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels of two folds in three."""
    scored = score_quality(table(spark, data_dir, "documents"), training_labels(spark, data_dir))
    held_out = F.coalesce(fold("doc_id", 3) == 1, F.lit(False)).alias("held_out")
    return scored.select("doc_id", held_out, "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_quality_rules(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Text counts, tokeniser fertility and verdict of every document."""
    return judge_quality(table(spark, data_dir, "documents"), read_pieces(model_file))


def read_pieces(model_file: str | None = None) -> bytes:
    """The SentencePiece model used for fertility, by default from ``$TOKENIZER_DIR``."""
    with open(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality labels of two folds in three; the third measures accuracy."""
    return table(spark, data_dir, "labels").where(fold("doc_id", 3) != 1)


def pack_documents(docs: DataFrame, capacity: int = 8192) -> DataFrame:
    """Pack documents into sequences of ``capacity`` characters.

    No sequence holds two documents with the same text, letter case and white space
    aside, or of one source.
    """
    text = F.regexp_replace(F.lower(F.trim("text")), r"\s+", " ")
    return pack(docs, "doc_id", F.length("text"), F.col("source"), F.xxhash64(text), capacity)


def document_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in the training sequences, none of which holds two near copies."""
    return pack_apart(table(spark, data_dir, "documents"))


def pack_apart(docs: DataFrame, capacity: int = 8192) -> DataFrame:
    """Like ``pack_documents``, but near copies count as copies too."""
    row = F.struct("doc_id", F.length("text").alias("size"), "source").alias("row")
    groups = near_duplicate_groups(docs.select(row, "text"), "row", shingle=3, distance=3)
    rows = groups.select("row.*", F.xxhash64("component_id").alias("cluster"))
    return pack(rows, "doc_id", F.col("size"), F.col("source"), F.col("cluster"), capacity)


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often a mix as large as the corpus takes each document.

    Sources in order of name weigh 5, 2, 1, 5 and so on; documents without one come last.
    """
    docs = table(spark, data_dir, "documents")
    ordered = with_position(docs.select("source").distinct(), [F.col("source").asc_nulls_last()])
    weight = F.element_at(F.array(*map(F.lit, (5, 2, 1))), (F.col("position") - 1) % 3 + 1)
    return mix_sources(docs, ordered.select("source", weight.alias("weight"))).drop("source", "copies")


URL_RULES = [
    Rule("net", "/", allow=False),
    Rule("example.net", "/en/", allow=True),
    Rule("example.com", "/de/", allow=False),
    Rule("org", "/fr/", allow=True),
]


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its URL, under URL_RULES and the character models."""
    return filter_urls(table(spark, data_dir, "pages"), URL_RULES)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_text(table(spark, data_dir, "pages"))


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links, component and verdict of every embedding, at a cosine of 0.95 or more."""
    return near_duplicate_vectors(table(spark, data_dir, "embeddings"))
