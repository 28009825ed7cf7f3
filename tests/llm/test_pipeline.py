"""The corpus pipeline's stages on small made-up documents, and the whole run."""

import os

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, source string, key string, _verdict int"
FIRST, SECOND = ("one two three four five six seven " * 9, "red green blue black white brown pink " * 9)


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, "s", "clash", 1) for i, t in rows], SCHEMA)


def test_one_row_of_each_group_stays(spark):
    # The id 5 occurs with two texts, the row 2 twice, and two rows lack an id.
    rows = [(2, FIRST), (2, FIRST), (5, FIRST.upper()), (5, SECOND), (None, SECOND), (None, "only here " * 40), (9, None), (8, "")]
    kept = pipeline.near_duplicates(spark, _docs(spark, rows), "")
    assert kept.schema.fieldNames() == ["doc_id", "text", "source", "key", "_verdict"]
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted(
        [(2, FIRST), (5, SECOND), (None, "only here " * 40), (8, "")], key=str
    )
    assert pipeline.near_duplicates(spark, _docs(spark, []), "").count() == 0


def test_rules_drop_short_and_empty_texts(spark):
    prose = (
        "The old house stood near the river, where a miller had once ground corn for three villages. In spring the water "
        "rose over the lower meadow and children came to sail small boats. Nobody remembers who planted the walnut trees, "
        "but every autumn their fruit was shared among the neighbours, and what remained was sold at the market in town."
    )
    kept = pipeline.quality_rules(spark, _docs(spark, [(1, prose), (2, "too short"), (3, None), (4, "")]), "")
    assert [r.doc_id for r in kept.collect()] == [1]
    assert kept.schema.fieldNames() == ["doc_id", "text", "source", "key", "_verdict"]


def test_every_kept_document_is_packed_whole(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    for _, stage in pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf001).checkpoint()
    packed = pipeline.run(spark, sf001).groupBy("doc_id").sum("length").collect()
    assert packed and sorted(map(tuple, packed)) == sorted((r.doc_id, len(r.text)) for r in docs.collect())
