"""The whole way from documents to sequences on small and odd tables."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from panelcast.llm.quality_model import score_quality
from panelcast.session import table_path


@pytest.mark.parametrize("table", ["small_root", "odd_root"])
def test_stages_hand_on_what_they_keep(spark, request, table):
    root = request.getfixturevalue(table)
    docs = spark.read.parquet(table_path(root, "documents"))
    columns, n = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.store(stage(spark, docs, root), "stage")
        assert docs.columns == columns and n / 2 < docs.count() <= n, name
        n = docs.count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, root)
    assert packed.where("piece = 0").count() == n


def test_an_empty_table_passes(spark, small_root):
    docs = spark.read.parquet(table_path(small_root, "documents")).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, small_root)
    assert docs.count() == 0


def test_rows_without_an_id_or_with_a_common_one(spark, small_root):
    """Rows made up for the test hold texts of other documents and have no id, or one that repeats."""
    known = spark.read.parquet(table_path(small_root, "documents")).select("doc_id", "text").dropDuplicates(["text"])
    labels = spark.read.parquet(table_path(small_root, "labels"))
    scored = score_quality(known, labels).join(known, "doc_id").orderBy("score", "doc_id").collect()
    bad, good, other = scored[0].text, scored[-1].text, scored[-2].text
    assert scored[0].predicted == 0 and scored[-2].predicted == 1
    rows = [(None, bad), (-1, bad), (-1, good), (-1, good), (None, good), (None, other)]
    odd = spark.createDataFrame(rows, "doc_id long, text string")
    docs = corpus_pipeline.store(known.unionByName(odd).withColumn("text_hash", F.lit("x")), "made-up")
    kept = corpus_pipeline.keep_good_quality(spark, docs, small_root)
    texts = Counter((r.doc_id, r.text) for r in kept.where("doc_id is null or doc_id < 0").collect())
    assert kept.columns == docs.columns and texts == Counter(r for r in rows if r[1] != bad)

    docs = corpus_pipeline.store(odd.unionByName(odd.where("doc_id is null")).withColumn("text_hash", F.lit("x")), "made-up")
    left = corpus_pipeline.drop_near_copies(spark, docs, small_root)
    assert left.columns == docs.columns
    assert Counter((r.doc_id, r.text) for r in left.collect()) == Counter([(-1, bad), (-1, good), (None, other)])
    assert corpus_pipeline.cut_repeated_passages(spark, docs, small_root).columns == docs.columns
