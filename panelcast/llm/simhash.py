"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A fingerprint has one bit for each bit of a 64-bit hash: set if it is set in more than half of the
document's word shingles. Documents are near duplicates if their fingerprints differ in few bits.

Two fingerprints that differ in at most ``r`` bits agree in all but ``r`` of their eight bytes. They are dealt into
shards by each choice of the bytes that agree, and each shard gets a BK-tree. A shard holds fingerprints
that differ in ``r`` given bytes alone, so its size has a bound whatever the documents are: 65,536 for two
bits. Copies share one fingerprint, and only that travels.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.components import connected_components
from panelcast.llm.storage import store
from panelcast.llm.textbytes import text_slices
from panelcast.session import table_path

SEED = 42


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of a text's lower-case word shingles. A text without words has fingerprint 0."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    width = min(shingle_words, len(words))
    starts = np.append(0, ends[:-1] + 1)[:len(words) - width + 1]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts.tolist(), ends[width - 1:].tolist())], ">u8")
    count = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 1 << 14):
        count += np.unpackbits(hashes[k:k + (1 << 14)].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * count > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``bits``, the fingerprint as a signed 64-bit integer."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", 16 << 20):
            bits = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_hash"), pa.array(bits.view(np.int64))], names=["doc_id", "text_hash", "bits"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(sign, "doc_id long, text_hash long, bits long")


class BKTree:
    """Values in a tree whose children are keyed by their integer Hamming distance to the parent."""

    def __init__(self, values: np.ndarray):
        self.value, rest = values[0], values[1:]
        away = np.bitwise_count(rest ^ self.value)
        self.children = {int(d): BKTree(rest[away == d]) for d in np.unique(away)} if len(rest) else {}

    def search(self, queries: np.ndarray, radius: int) -> Iterator[tuple[np.uint64, np.ndarray]]:
        """Each value of the tree with the queries near it. Follows only edges within the radius."""
        away = np.bitwise_count(queries ^ self.value).astype(np.int64)
        near = queries[away <= radius]
        if len(near):
            yield self.value, near
        for d, child in self.children.items():
            if len(some := queries[np.abs(away - d) <= radius]):
                yield from child.search(some, radius)


def linked(values: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Edges that connect all values with a chain of near ones between them."""
    root = {int(v): int(v) for v in values}

    def top(v: int) -> int:
        while root[v] != v:
            root[v] = v = root[root[v]]
        return v

    for value, near in BKTree(values).search(values, radius):
        for other in near.tolist():
            a, b = top(int(value)), top(other)
            root[max(a, b)] = min(a, b)
    return [(v, r) for v in root if (r := top(v)) != v]


def near_links(bits: DataFrame, radius: int) -> DataFrame:
    """Edges (a, b) that connect all distinct values of ``bits`` within ``radius`` of each other."""
    masks = [~sum(255 << 8 * k for k in free) for free in combinations(range(8), radius)]
    signed = lambda x: (x + 2 ** 63) % 2 ** 64 - 2 ** 63
    keys = F.explode(F.array(*[F.struct(F.lit(k).alias("choice"), F.col("bits").bitwiseAND(F.lit(signed(m)).cast("long")).alias("agree")) for k, m in enumerate(masks)]))
    shards = bits.select("bits", keys.alias("key")).groupBy("key").agg(F.collect_list("bits").alias("bits")).where(F.size("bits") > 1)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = [e for x in batch.column("bits") for e in linked(x.values.to_numpy().view(np.uint64), radius)]
            ends = np.array(edges, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(ends[:, k])) for k in (0, 1)], names=["a", "b"])

    return shards.select("bits").mapInArrow(search, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """Each document's ``fingerprint`` and ``component_id``, the smallest ``doc_id`` that it is linked to.

    Links join fingerprints that differ in at most ``radius`` bits, and components follow links of links.
    ``is_first`` marks the document that has this id; of several, the one with the least ``text_hash``. Rows equal in
    both are all marked. Null and empty texts have fingerprint 0 and are linked like any other. A null ``doc_id`` comes
    after all others, and ``component_id`` is null if a group has no other. Other columns are left out.
    """
    signed = store(fingerprints(docs, shingle_words), "fingerprints")
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    distinct = store(signed.groupBy("bits").agg(F.min(place).alias("first")), "distinct")
    roots = connected_components(near_links(distinct.select("bits"), radius)).toDF("bits", "root")
    classes = store(distinct.join(roots, "bits", "left").select("bits", "first", F.coalesce("root", "bits").alias("root")), "classes")
    first = classes.groupBy("root").agg(F.min("first").alias("least"))
    return signed.join(classes.join(first, "root").select("bits", "least"), "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), F.col("least.doc_id").alias("component_id"),
        "text_hash", place.eqNullSafe(F.col("least")).alias("is_first"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups among all documents under ``root``."""
    return near_duplicates(spark.read.parquet(table_path(root, "documents")))
