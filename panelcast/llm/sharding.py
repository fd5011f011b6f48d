"""Weighted rendezvous hashing of rows over shards.

A row goes to the shard that scores highest for its key, where a shard's score depends on the key, the
shard's number and its weight alone. A new shard can therefore only take rows, never cause a move between
old ones, and a shard that goes away gives its rows to the others in proportion to their weights.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.llm.storage import store
from panelcast.session import table_path


def rendezvous(key: Column, weights: Sequence[float]) -> Column:
    """The shard, from 0, of a row with this key. Rows without a key share one shard."""
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a positive weight")

    def score(shard: int, weight: float) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) * F.lit(2.0 ** -53)
        return F.struct((F.lit(-float(weight)) / F.log(uniform)).alias("score"), F.lit(shard).alias("shard"))

    return F.array_max(F.array(*[score(k, w) for k, w in enumerate(weights)]))["shard"]


def number_slots(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``slot``: the place of each row in its ``shard``, from 0 without gaps.

    Rows are numbered within the part of the table that they came from; each part starts where the
    parts before it end. No task sees a whole shard, whatever the keys are.
    """
    parts = store(rows.withColumn("_part", F.spark_partition_id()), "shards")
    counts = parts.groupBy("shard", "_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    begins = counts.select("shard", "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_begin"))
    within = F.row_number().over(Window.partitionBy("shard", "_part").orderBy(*order)) - 1
    return (parts.withColumn("_k", within).join(begins, ["shard", "_part"])
            .withColumn("slot", F.col("_begin") + F.col("_k")).drop("_part", "_k", "_begin"))


def write_shards(rows: DataFrame, path: str) -> None:
    """Write rows with a ``shard`` column as one folder of Parquet files per shard."""
    rows.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents under ``root`` over eight equal shards by id, and their shard if there were nine."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = spark.read.parquet(table_path(root, "documents")).select(
        "doc_id", (F.octet_length(text).cast("long") + 1).alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"), rendezvous(F.col("doc_id"), [1.0] * 8).alias("shard"),
        rendezvous(F.col("doc_id"), [1.0] * 9).alias("grown_shard"))
    return number_slots(rows, ["doc_id", "text_crc32", "size"]).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
