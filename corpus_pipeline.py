"""From raw documents to packed training sequences.

    python corpus_pipeline.py /data/corpus

Each stage takes the documents its predecessor kept and is written to the shared
folder of ``spark.checkpoint.dir`` before the next one reads it, so a stage can be
inspected and a failure costs one stage.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlens.llm import jobs
from auditlens.llm.classifier import fit_quality, score_column
from auditlens.llm.fertility import fit_bands, measure_documents, quality_column
from auditlens.llm.simhash import near_duplicate_groups
from auditlens.session import new_work_dir


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the text counts or the tokeniser fertility bands."""
    pieces = jobs.read_pieces()
    bands = fit_bands(measure_documents(docs, pieces))
    return docs.where(quality_column(docs, pieces, "text", bands=bands)["kept"])


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the classifier finds likelier bad than good; without labels keep all."""
    model = fit_quality(docs, jobs.training_labels(spark, sf_dir))
    if model is None:
        return docs
    return docs.where(score_column(docs, model, "text") >= 0.5)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of every near-duplicate group: that with the smallest id.

    Rows are told apart by id and text, so an id that occurs with several texts is
    judged once for each.  Rows without an id come last.
    """
    key = F.struct(F.coalesce("doc_id", F.lit(2**63 - 1)), F.xxhash64("text")).alias("key")
    rows = docs.select(key, F.struct("*").alias("doc"))
    groups = near_duplicate_groups(rows, "key", "doc.text", shingle=3, distance=3)
    first = groups.where("key = component_id").select("key").distinct()
    return rows.join(first, "key", "left_semi").dropDuplicates(["key"]).select("doc.*")


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into training sequences; pieces refer to spans of the texts."""
    return jobs.pack_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("quality classifier", quality_classifier),
    ("near duplicates", near_duplicates),
    ("best-fit packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed pieces."""
    docs, folder = jobs.table(spark, sf_dir, "documents"), new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.appName("corpus pipeline").getOrCreate(), sys.argv[1]).show()
