"""From raw documents to packed training sequences.

Each stage takes (spark, docs, root) and returns a DataFrame, which is written as Parquet before the next
stage reads it. All but the last return the columns of ``documents``. ``root`` is the folder that holds the
labels and the benchmark.

Every row is judged by its own text, also if its ``doc_id`` is null or repeats. A null text is an empty one. A table
without rows gives one without rows, and columns other than ``doc_id`` and ``text`` are handed on as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm import contamination, packing, quality_model, repeats, simhash
from panelcast.llm.encoding import tokenizer_json
from panelcast.llm.storage import store
from panelcast.session import table_path


def _are(docs: DataFrame, some: DataFrame) -> Column:
    """Whether a row has the ``doc_id``, which may be null, and the text of one of ``some``."""
    return docs["doc_id"].eqNullSafe(some["doc_id"]) & (F.xxhash64(docs["text"]) == some["text_hash"])


def keep_good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    labels = spark.read.parquet(table_path(root, "labels"))
    rejected = quality_model.score_quality(docs, labels).where("predicted = 0").select("doc_id", "text_hash")
    return docs.join(rejected, _are(docs, rejected), "left_anti")


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the smallest id.

    One without an id stays only if no other of its group has one. Of rows with equal ids and texts one stays.
    """
    found = simhash.near_duplicates(docs)
    copies = found.where("not is_first").select("doc_id", "text_hash")
    kept = docs.join(copies, _are(docs, copies), "left_anti")
    equal = store(found.where("is_first").groupBy("doc_id", "text_hash").count().where("count > 1"), "equal-rows")
    if equal.isEmpty():
        return kept
    one_each = kept.join(equal, _are(kept, equal), "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(equal, _are(kept, equal), "left_anti").unionByName(one_each)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages that an earlier document holds, and keep the rest of each text. ``n_chars`` follows, if there is one."""
    cut = repeats.remove_repeats(docs)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cut


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return contamination.without_items(docs, spark.read.parquet(table_path(root, "benchmark")))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack what is left into training sequences: one row per piece of a document."""
    return packing.pack_documents(docs, tokenizer_json("byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("SimHash near-dedup", drop_near_copies),
    ("suffix-array dedup", cut_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents under ``root``."""
    docs = spark.read.parquet(table_path(root, "documents"))
    for name, stage in STAGES:
        docs = store(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
