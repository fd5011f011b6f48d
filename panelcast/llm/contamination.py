"""Test items inside training documents, by MinHash containment search.

An item is contained in a document if the document holds most of its five-word shingles. A document may be
thousands of times as long, so their MinHash similarity says nothing. Instead, items are partitioned by size,
and a partition fixes how many of an item's smallest shingle hashes make its sketch: more than an item of that
size may lack. So every document that contains an item holds a part of the item's sketch, and none is missed.
Such documents are then compared with the item's shingles word by word.

Words are runs of letters, digits and non-ASCII characters, in lower case. An item of fewer than five words has
one shingle, which is all of it, and is compared with runs of as many words; one without words is never found.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.storage import store
from panelcast.llm.textbytes import RangeHashes, flat_texts, mix, text_slices, word_spans
from panelcast.session import table_path

WORDS, CONTAINED = 5, 0.8
BLOCK_BYTES = 16 << 20
IN_WORD = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
FILTER_BITS = 20


def shingles(data: np.ndarray, offsets: np.ndarray, size: int = WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text number, start and end of every shingle of ``size`` words, or of the whole text if it has fewer."""
    start, end, text = word_spans(data, offsets, IN_WORD)
    words = RangeHashes(data).ranges(start, end)
    n = np.bincount(text, minlength=len(offsets) - 1)
    count = np.where(n >= size, n - size + 1, np.minimum(n, 1))
    first = np.repeat(np.cumsum(n) - n, count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    owner = np.repeat(np.arange(len(n)), count)
    width = np.minimum(n, size)[owner]
    total = width.astype(np.uint64)
    for k in range(size):
        word = words[np.minimum(first + k, len(words) - 1)] if len(words) else words
        total = np.where(k < width, mix(total + word), total)
    return total, owner, start[first], end[first + width - 1]


def shingle_texts(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> list[tuple[bytes, ...]]:
    """The words of the shingles between ``start`` and ``end``."""
    raw = np.where(IN_WORD[data], data, 32).astype(np.uint8).tobytes()
    return [tuple(raw[a:b].split()) for a, b in zip(start.tolist(), end.tolist())]


class ItemIndex:
    """Sketches and shingles of a block of items.

    With ``short_inside``, items of fewer than five words are found anywhere in a text, else only as a whole text.
    """

    def __init__(self, texts: list[str], contained: float, short_inside: bool):
        data, offsets = flat_texts(pc.utf8_lower(pa.array(texts, pa.string())))
        hashes, owner, start, end = shingles(data, offsets)
        words = shingle_texts(data, start, end)
        cut = np.searchsorted(owner, np.arange(len(texts) + 1))
        self.contained = contained
        self.shingles = [frozenset(words[a:b]) for a, b in zip(cut, cut[1:])]
        items = defaultdict(list)
        self.short: dict[int, dict[int, list[int]]] = defaultdict(lambda: defaultdict(list))
        for k, (a, b) in enumerate(zip(cut, cut[1:])):
            if b > a and short_inside and len(words[a]) < WORDS:
                self.short[len(words[a])][int(hashes[a])].append(k)
            elif b > a:
                own = np.unique(hashes[a:b])
                largest = 1 << int(len(own) - 1).bit_length()  # sizes of the item's partition end here
                for h in own[:int((1 - contained) * largest + 1e-9) + 1].tolist():
                    items[h].append(k)
        self.items = dict(items)
        self.may = np.zeros(1 << FILTER_BITS, bool)
        self.may[np.array(list(self.items), np.uint64) & np.uint64((1 << FILTER_BITS) - 1)] = True
        self.sketches = np.sort(np.array(list(self.items), np.uint64))

    def find(self, column: pa.Array) -> Iterator[tuple[int, int, int]]:
        """(text number, item number, shared shingles) of every item contained in one of the texts."""
        data, offsets = flat_texts(pc.utf8_lower(column))
        hashes, owner, start, end = shingles(data, offsets)
        some = np.flatnonzero(self.may[hashes & np.uint64((1 << FILTER_BITS) - 1)])
        some = some[np.isin(hashes[some], self.sketches)]
        found = defaultdict(set)
        for h, text in zip(hashes[some].tolist(), owner[some].tolist()):
            found[text].update(self.items[h])
        for text, items in found.items():
            a, b = np.searchsorted(owner, [text, text + 1])
            own = set(shingle_texts(data[start[a]:end[b - 1]], start[a:b] - start[a], end[a:b] - start[a]))
            for k in sorted(items):
                shared = len(self.shingles[k] & own)
                if shared >= self.contained * len(self.shingles[k]) - 1e-9:
                    yield text, k, shared
        for size, short in self.short.items():
            yield from self._find_short(data, offsets, size, short)

    def _find_short(self, data: np.ndarray, offsets: np.ndarray, size: int, short: dict[int, list[int]]) -> Iterator[tuple[int, int, int]]:
        """The same for items of ``size`` words, which have one shingle each."""
        hashes, owner, start, end = shingles(data, offsets, size)
        some = np.flatnonzero(np.isin(hashes, np.array(list(short), np.uint64)))
        # One place for each text and shingle is enough.
        some = some[np.unique(np.stack([owner[some].astype(np.uint64), hashes[some]]), axis=1, return_index=True)[1]]
        for at in some.tolist():
            words = shingle_texts(data[start[at]:end[at]], np.array([0]), end[at:at + 1] - start[at])
            for k in short[int(hashes[at])]:
                if self.shingles[k].issuperset(words):
                    yield int(owner[at]), k, 1


def item_blocks(items: DataFrame) -> Iterator[list[tuple[int, int, str]]]:
    """Distinct item texts as (smallest item id, number of items, text), in blocks of bounded size."""
    texts = items.where("text is not null").groupBy(F.col("text").cast("string").alias("text")).agg(
        F.min("item_id").alias("item_id"), F.count(F.lit(1)).alias("n_items"))
    size = texts.agg(F.sum(F.octet_length("text").cast("long") + 64)).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES)
    for k in range(blocks):
        yield [(r.item_id, r.n_items, r.text) for r in texts.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == k).collect()]


def contained_items(docs: DataFrame, items: DataFrame, contained: float = CONTAINED) -> DataFrame:
    """One row for each document and item text that it contains.

    ``item_id`` is the smallest id among ``n_items`` items with that text (see ``item_copies``). ``containment`` is the share of the item's
    shingles that the document holds. Null texts are empty, a null ``doc_id`` stays null, rows that repeat are
    searched each, and other columns are left out. Items are taken in blocks, each against all documents.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    schema = "doc_id long, item_id long, n_items long, n_shared long, containment double"
    out = docs.sparkSession.createDataFrame([], schema)
    for block in item_blocks(items):
        def search(batches: Iterator[pa.RecordBatch], block=block) -> Iterator[pa.RecordBatch]:
            index = ItemIndex([x[2] for x in block], contained, short_inside=True)
            for batch in text_slices(batches, "text", 8 << 20):
                ids = batch.column("doc_id")
                rows = [(ids[t].as_py(), block[k][0], block[k][1], n, n / len(index.shingles[k])) for t, k, n in index.find(batch.column("text"))]
                yield pa.RecordBatch.from_pylist([dict(zip(("doc_id", "item_id", "n_items", "n_shared", "containment"), r)) for r in rows], pa.schema(
                    [("doc_id", pa.int64()), ("item_id", pa.int64()), ("n_items", pa.int64()), ("n_shared", pa.int64()), ("containment", pa.float64())]))

        out = out.union(texts.mapInArrow(search, schema))
    return out


def without_items(docs: DataFrame, items: DataFrame, contained: float = CONTAINED) -> DataFrame:
    """The rows of ``docs`` that contain no item, with all their columns.

    An item of fewer than five words only counts where it is the whole text: clean texts hold such words by chance.
    """
    for block in item_blocks(items):
        def keep(batches: Iterator[pa.RecordBatch], block=block) -> Iterator[pa.RecordBatch]:
            index = ItemIndex([x[2] for x in block], contained, short_inside=False)
            for batch in text_slices(batches, "text", 8 << 20):
                clean = np.ones(batch.num_rows, bool)
                clean[[t for t, _, _ in index.find(batch.column("text"))]] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs


def item_copies(items: DataFrame) -> DataFrame:
    """``item_id`` and ``copy_of`` of each item whose text an item with a smaller id has too."""
    texts = items.where("text is not null").select("item_id", F.col("text").cast("string").alias("text"))
    first = texts.groupBy("text").agg(F.min("item_id").alias("copy_of"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return texts.join(first, "text").where("item_id > copy_of").select(F.col("item_id").cast("long").alias("item_id"), F.col("copy_of").cast("long").alias("copy_of"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items contained in documents under ``root``.

    Further items with the text of a leaked one follow once each, with no ``doc_id`` and with ``copy_of``.
    """
    docs, items = [spark.read.parquet(table_path(root, t)) for t in ("documents", "benchmark")]
    leaks = store(contained_items(docs, items), "leaks")
    copies = item_copies(items).join(leaks.select(F.col("item_id").alias("copy_of")).distinct(), "copy_of", "left_semi")
    return leaks.unionByName(copies, allowMissingColumns=True)
