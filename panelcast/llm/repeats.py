"""Removal of byte strings that a corpus holds more than once, by sorting suffixes bucket by bucket.

A suffix matters only by its first ``LENGTH`` bytes. Suffixes are dealt into buckets by an anchor, the
sample of their first bytes with the smallest hash: equal strings have equal anchors, and neighbours in a
text mostly share one, so they travel together as one short piece of text. The anchors play the part of
a cover sample. Their precomputed ranks split a bucket into groups, a suffix whose anchor occurs once
can't have a tie, and only the others are sorted. A task holds one bucket at a time, and of a bucket no
more than its distinct strings, however many copies there are.

A phrase that stands between varying values gives one anchor to any number of distinct strings. Buckets are
therefore measured first, and the suffixes of oversized ones are dealt one by one by a hash of all their bytes.
Spark sorts these, and a task holds one string's first place at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.textbytes import RangeHashes, flat_texts, mix, spread, text_slices
from panelcast.session import table_path

LENGTH, ANCHOR = 100, 14
SLICE_BYTES, BUCKET_BYTES = 4 << 20, 5 << 20
HELD_BYTES = 16 * BUCKET_BYTES  # buckets with more text than this are oversized

# A stretch of suffixes with one anchor: the row that it is from, its start, its number, its anchor's rank.
STRETCH = np.dtype([("doc", "<i8"), ("tie", "<i4"), ("start", "<i4"), ("count", "u1"), ("rank", "<u4")])


def window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` neighbouring values."""
    span = 1
    while 2 * span <= width:
        values, span = np.minimum(values[:-span], values[span:]), 2 * span
    rest = width - span
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def stretches(hashes: RangeHashes, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, number of suffixes and anchor hash of each stretch of the texts between ``offsets``."""
    grams = hashes.windows(ANCHOR)
    width = LENGTH - ANCHOR + 1
    if len(grams) < width:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    least = window_minimum(grams, width)
    new = np.ones(len(least), bool)
    new[1:] = (least[1:] != least[:-1]) | (grams[:len(least) - 1] == least[:-1])
    sizes = np.diff(offsets)
    long = sizes >= LENGTH
    first, last = offsets[:-1][long], offsets[1:][long] - LENGTH
    new[first] = True
    starts = np.flatnonzero(new)
    text = np.searchsorted(first, starts, "right") - 1
    ends = np.minimum(np.append(starts[1:], len(least)), last[text] + 1) if len(first) else starts
    own = (text >= 0) & (ends > starts)
    return starts[own], (ends - starts)[own], least[starts[own]]


@dataclass(frozen=True)
class Slice:
    """Texts in order of their rows, and their stretches with the bucket of each."""

    batch: pa.RecordBatch
    data: np.ndarray
    offsets: np.ndarray
    hashes: RangeHashes
    start: np.ndarray
    count: np.ndarray
    anchor: np.ndarray
    bucket: np.ndarray

    def copies(self) -> np.ndarray:
        """Which stretches have the same text as another one before them."""
        _, originals = np.unique(self.hashes.ranges(self.start, self.start + self.count + LENGTH - 1), return_index=True)
        copy = np.ones(len(self.start), bool)
        copy[originals] = False
        return copy


def sorted_slices(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[Slice]:
    for batch in text_slices(batches, "text", SLICE_BYTES):
        doc, tie = batch.column("doc").to_numpy(), batch.column("tie").to_numpy()
        order = np.lexsort((tie, doc))
        order = order[np.append(True, (np.diff(doc[order]) != 0) | (np.diff(tie[order]) != 0))]  # equal rows are one document
        batch = batch.take(pa.array(order))
        data, offsets = flat_texts(batch.column("text"))
        hashes = RangeHashes(data)
        start, count, anchor = stretches(hashes, offsets)
        yield Slice(batch, data, offsets, hashes, start, count, anchor, (anchor % np.uint64(buckets)).astype(np.int64))


def measure_buckets(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """Bytes of text that each slice puts into each bucket."""
    for part in sorted_slices(batches, buckets):
        own = ~part.copies()
        size = np.bincount(part.bucket[own], part.count[own] + LENGTH - 1, buckets).astype(np.int64)
        some = np.flatnonzero(size)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(size[some])], names=["bucket", "size"])


def deal_suffixes(batches: Iterator[pa.RecordBatch], buckets: int, oversized: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Single suffixes of oversized buckets. Only the first of equal ones in a slice has to be compared; the others are ``known`` copies."""
    for part in sorted_slices(batches, buckets):
        some = np.isin(part.bucket, oversized)
        at = spread(part.start[some], part.count[some])
        if not len(at):
            continue
        suffix = part.hashes.windows(LENGTH)[at]
        _, firsts = np.unique(suffix, return_index=True)
        known = np.ones(len(at), bool)
        known[firsts] = False
        goes_on = np.append(False, known[1:] & known[:-1] & (np.diff(at) == 1))
        heads = np.flatnonzero(~goes_on)
        count = np.diff(np.append(heads, len(at)))
        row = np.searchsorted(part.offsets, at[heads], "right") - 1
        doc, tie = (part.batch.column(c).to_numpy()[row] for c in ("doc", "tie"))
        start = (at[heads] - part.offsets[row]).astype(np.int32)
        key = np.where(known[heads], mix(doc.view(np.uint64) + start.astype(np.uint64)), suffix[heads]).view(np.int64)  # copies of one string are spread
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (known[heads], key, doc, tie, start, count.astype(np.int32))], names=["known", "suffix", "doc", "tie", "start", "count"])


def later_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Removed ranges among suffixes that come sorted by string and place."""
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        known, suffix, doc, tie, start, count = (batch.column(c).to_numpy(zero_copy_only=False) for c in batch.schema.names)
        columns = [np.append(x[:1] if last is None else last[k], x) for k, x in enumerate((known, suffix, doc, tie, start))]
        new = np.append(True, (np.diff(columns[1]) != 0) | (columns[0][1:] != columns[0][:-1]))
        first = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
        later = np.any([x != x[first] for x in columns[2:]], axis=0)[1:]  # equal rows are one document
        last = [x[first[-1]] for x in columns]
        out = known | later
        yield pa.RecordBatch.from_arrays([pa.array(x[out]) for x in (doc, tie, start, count + np.int32(LENGTH - 1))], names=["doc", "tie", "start", "length"])


def deal(batches: Iterator[pa.RecordBatch], buckets: int, oversized: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Stretches of all texts by bucket, but for oversized ones. Copies within a slice go without their text: one is enough to compare."""
    for part in sorted_slices(batches, buckets):
        batch, data, offsets, start, count, anchor, bucket = part.batch, part.data, part.offsets, part.start, part.count, part.anchor, part.bucket
        row = np.searchsorted(offsets, start, "right") - 1
        found = np.zeros(len(start), STRETCH)
        found["doc"], found["tie"] = (batch.column(c).to_numpy()[row] for c in ("doc", "tie"))
        found["start"], found["count"], found["rank"] = start - offsets[row], count, mix(anchor) >> np.uint64(32)
        copy = part.copies()
        order = np.lexsort((copy, bucket))
        order = order[~np.isin(bucket[order], oversized)]
        cut = np.flatnonzero(np.diff(bucket[order], prepend=-1))
        rows, pack = [], pa.Codec("zstd", compression_level=6)
        for some in np.split(order, cut[1:]) if len(order) else []:
            own = some[~copy[some]]
            text = data[spread(start[own], count[own] + LENGTH - 1)].tobytes()
            columns = b"".join(np.ascontiguousarray(found[c][some] if c != "doc" else np.diff(found[c][some], prepend=0)).tobytes() for c in STRETCH.names)
            rows.append((int(bucket[some[0]]), len(some), len(text), pack.compress(columns, asbytes=True), pack.compress(text, asbytes=True)))
        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows) if rows else [[]] * 5, DEALT.types)], schema=DEALT)


DEALT = pa.schema([("bucket", pa.int32()), ("n", pa.int32()), ("n_text", pa.int32()), ("stretches", pa.binary()), ("text", pa.binary())])
REMOVED = "doc long, tie int, start int, length int"


def unpacked(row: dict) -> tuple[np.ndarray, np.ndarray]:
    """Stretches and text of one dealt row."""
    raw = pa.decompress(row["stretches"], row["n"] * STRETCH.itemsize, "zstd", asbytes=True)
    found, at = np.zeros(row["n"], STRETCH), 0
    for c in STRETCH.names:
        found[c] = np.frombuffer(raw, STRETCH[c], row["n"], at)
        at += row["n"] * STRETCH[c].itemsize
    found["doc"] = np.cumsum(found["doc"])
    return found, np.frombuffer(pa.decompress(row["text"], row["n_text"], "zstd", asbytes=True) if row["n_text"] else b"", np.uint8)


def string_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the ``LENGTH`` bytes at each place, worked out piece by piece, since sums over all places take much room."""
    out = np.empty(max(0, len(data) - LENGTH + 1), np.uint64)
    for at in range(0, len(out), 1 << 20):
        piece = RangeHashes(data[at:at + (1 << 20) + LENGTH - 1]).windows(LENGTH)
        out[at:at + len(piece)] = piece
    return out


def later_copies(found: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs of suffixes that have an equal one earlier, and which stretches hold a first one."""
    size = found["count"].astype(np.int64) + LENGTH - 1
    begin = np.cumsum(size) - size
    by_rank = np.argsort(found["rank"])
    rank = found["rank"][by_rank]
    tied = np.zeros(len(found), bool)
    tied[by_rank] = np.append(rank[1:] == rank[:-1], False) | np.append(False, rank[1:] == rank[:-1])
    some = np.flatnonzero(tied)
    some = some[np.lexsort((found["start"][some], found["tie"][some], found["doc"][some]))]
    again = np.append(False, np.all([found[c][some[1:]] == found[c][some[:-1]] for c in ("doc", "tie", "start")], axis=0)) if len(some) else tied[:0]
    repeated, some = some[again], some[~again]  # equal rows are one document
    if not len(some):
        return np.zeros(0, STRETCH), np.ones(len(found), bool)
    count = found["count"][some].astype(np.int64)
    suffix = string_hashes(text[spread(begin[some], size[some])])[spread(np.cumsum(size[some]) - size[some], count)]
    order = np.argsort(suffix)
    group = np.flatnonzero(np.append(True, suffix[order][1:] != suffix[order][:-1]))
    later = np.ones(len(suffix), bool)
    later[np.minimum.reduceat(order, group)] = False
    first_of = np.cumsum(count) - count
    holds_first = np.ones(len(found), bool)
    holds_first[repeated] = False
    holds_first[some] = np.add.reduceat(~later, first_of) > 0
    head = np.zeros(len(suffix) + 1, bool)
    head[first_of] = True
    starts = np.flatnonzero(later & (head[:-1] | ~np.append(False, later[:-1])))
    ends = np.flatnonzero(later & (head[1:] | (np.arange(len(later)) == len(later) - 1) | ~np.append(later[1:], False))) + 1
    own = np.searchsorted(first_of, starts, "right") - 1
    out = found[some[own]]
    out["start"] += (starts - first_of[own]).astype(np.int32)
    out["count"] = ends - starts
    return out, holds_first


def sort_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Removed ranges, one bucket after the other. Rows come ordered by bucket."""

    def ranges(found: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(found["doc"]), pa.array(found["tie"]), pa.array(found["start"]), pa.array(found["count"].astype(np.int32) + LENGTH - 1)],
                                          names=["doc", "tie", "start", "length"])

    rows = (row for batch in batches for k in range(batch.num_rows) for row in batch.slice(k, 1).to_pylist())
    for _, bucket in groupby(rows, lambda r: r["bucket"]):
        held, texts, size = [], [], 0

        def settle(last: bool) -> np.ndarray:
            """Find the copies in what is held, and hold on to stretches with a first string only."""
            found, text = np.concatenate(held), np.concatenate(texts)
            out, keep = later_copies(found, text)
            if last:
                return out
            length = found["count"].astype(np.int64) + LENGTH - 1
            texts[:] = [text[spread((np.cumsum(length) - length)[keep], length[keep])]] if not keep.all() else [text]
            held[:] = [found[keep]]
            return out

        limit = 4 * BUCKET_BYTES
        for row in bucket:
            found, text = unpacked(row)
            n = int(np.searchsorted(np.cumsum(found["count"].astype(np.int64) + LENGTH - 1), row["n_text"], "right")) if row["n_text"] else 0
            if n < len(found):
                yield ranges(found[n:])
            held.append(found[:n])
            texts.append(text)
            size += len(text)
            if size > limit:
                yield ranges(settle(last=False))
                size = len(texts[0])
                limit = max(limit, 2 * size)
        yield ranges(settle(last=True))


def find_repeats(docs: DataFrame) -> DataFrame:
    """Ranges of bytes to remove, as (doc, tie, start, length). Ranges may overlap."""
    n_bytes = docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    buckets = max(1, n_bytes // BUCKET_BYTES)
    width = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select("doc", "tie", "text")
    sizes = texts.mapInArrow(lambda b: measure_buckets(b, buckets), "bucket long, size long").groupBy("bucket").agg(F.sum("size").alias("size"))
    oversized = np.array([r.bucket for r in sizes.where(F.col("size") > HELD_BYTES).collect()], np.int64)
    dealt = texts.mapInArrow(lambda b: deal(b, buckets, oversized), "bucket int, n int, n_text int, stretches binary, text binary")
    removed = dealt.repartition(width, "bucket").sortWithinPartitions("bucket").mapInArrow(sort_buckets, REMOVED)
    if not len(oversized):
        return removed
    single = texts.mapInArrow(lambda b: deal_suffixes(b, buckets, oversized), "known boolean, suffix long, doc long, tie int, start int, count int")
    by_string = single.repartition(width, "suffix").sortWithinPartitions("known", "suffix", "doc", "tie", "start")
    return removed.union(by_string.mapInArrow(later_suffixes, REMOVED))


def cut_ranges(column: pa.Array, lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """Size, removed bytes, removed runs and remaining bytes of each text, given its list of ranges."""
    data, offsets = flat_texts(column)
    n = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    ranges = lists.flatten()
    begin = ranges.field("start").to_numpy() + np.repeat(offsets[:-1], n)
    step = np.zeros(len(data) + 1, np.int32)
    np.add.at(step, begin, 1)
    np.add.at(step, begin + ranges.field("length").to_numpy(), -1)
    gone = np.cumsum(step[:-1]) > 0
    head = gone & ~np.append(False, gone)[:-1]
    first = offsets[:-1][np.diff(offsets) > 0]
    head[first] = gone[first]
    before = np.append(0, np.cumsum(gone))[offsets]
    runs = np.diff(np.append(0, np.cumsum(head))[offsets])
    kept = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(column), [None, pa.py_buffer((offsets - before).astype(np.int64)), pa.py_buffer(data[~gone])])
    return np.diff(offsets), np.diff(before), runs, kept


def with_ranges(docs: DataFrame) -> DataFrame:
    """Each row as ``row``, with its ``text`` and the ``ranges`` to remove from it."""
    rows = docs.select(F.struct("*").alias("row"), F.coalesce(F.col("doc_id").cast("long"), F.lit(-2 ** 63)).alias("doc"),
                       F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    rows = rows.withColumn("tie", (F.crc32("text") - F.lit(2 ** 31)).cast("int"))
    removed = find_repeats(rows).groupBy("doc", "tie").agg(F.collect_list(F.struct("start", "length")).alias("ranges"))
    return rows.join(removed, ["doc", "tie"], "left").select("row", "text", "ranges")


def measure_repeats(docs: DataFrame) -> DataFrame:
    """What the removal of every byte in a string of ``LENGTH`` bytes that also starts earlier leaves.

    Earlier is a smaller ``doc_id``, or the same document and a smaller place; strings never cross documents
    and are judged on the texts as given. Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and the ``kept``
    bytes. Other columns are left out. A null text is empty. A null ``doc_id`` comes before all others; rows
    with one ``doc_id`` are ordered by a checksum of their texts, and if the texts agree too, they are one
    document and all get its result.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", SLICE_BYTES):
            size, removed, runs, kept = cut_ranges(batch.column("text"), batch.column("ranges"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(size), pa.array(removed), pa.array(runs), kept.cast(pa.binary())],
                                             names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    rows = with_ranges(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"))
    return rows.select("row.doc_id", "text", "ranges").mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with all their columns, their texts without what ``measure_repeats`` removes.

    Where a removal ends inside a character, the rest of that character goes too.
    """
    rows = with_ranges(docs)
    schema = rows.select("row", "text").schema

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", SLICE_BYTES):
            kept = cut_ranges(batch.column("text"), batch.column("ranges"))[3]
            texts = pa.array([t.as_py().decode(errors="ignore") for t in kept], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("row"), texts], names=["row", "text"])

    return rows.mapInArrow(cut, schema).select(*[F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """All documents under ``root`` without the strings that appear earlier, as digests."""
    found = measure_repeats(spark.read.parquet(table_path(root, "documents")))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
