"""Token ids on disk as patched frame-of-reference blocks.

A file holds runs of whole documents in ascending id order. The ids of a run are cut into blocks of 1024.
A block stores its smallest id, the other ids less that, packed at a bit width that covers a set
percentile of them, and an exception list with the place and the high bits of the few that are wider.
``block_starts`` gives the byte at which each block begins, so a reader can decode any range of ids
without the blocks before it.

Runs are rows of Parquet files: Spark commits them as a whole, on any storage that it can write to.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.llm.encoding import encoder, tokenizer_json
from panelcast.llm.storage import store
from panelcast.session import table_path

BLOCK = 1024
PERCENTILE = 95
HEADER = np.dtype([("least", "<u4"), ("n", "<u2"), ("width", "u1"), ("high_width", "u1"), ("n_exceptions", "<u2")])

# One row per run of documents. ``part`` and ``run`` order the runs of a table.
RUN = ("part int, run int, first_doc_id long, n_ids long, doc_ids array<long>, doc_lengths array<long>, "
       "block_starts array<long>, blocks binary")


def pack_bits(values: np.ndarray, width: int) -> bytes:
    """The low ``width`` bits of each value, one after the other."""
    if not width or not len(values):
        return b""
    bits = np.unpackbits(values.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little", count=width)
    return np.packbits(bits, bitorder="little").tobytes()


def unpack_bits(data: np.ndarray, n: int, width: int) -> np.ndarray:
    if not width or not n:
        return np.zeros(n, np.uint32)
    bits = np.unpackbits(data, count=n * width, bitorder="little").reshape(n, width)
    packed = np.zeros((n, 4), np.uint8)
    packed[:, :(width + 7) // 8] = np.packbits(bits, axis=1, bitorder="little")
    return packed.view("<u4")[:, 0]


def encode_blocks(ids: np.ndarray) -> tuple[bytes, list[int]]:
    """All blocks of ``ids`` and the byte at which each begins."""
    out, starts, size = [], [], 0
    for at in range(0, len(ids), BLOCK):
        values = ids[at:at + BLOCK].astype("<u4")
        least = values.min()
        values = values - least
        usual = np.partition(values, k := (len(values) - 1) * PERCENTILE // 100)[k]
        width = int(usual).bit_length()
        high = values >> np.uint32(width) if width < 32 else np.zeros_like(values)
        wide = np.flatnonzero(high)
        high_width = int(high.max()).bit_length()
        head = np.array([(least, len(values), width, high_width, len(wide))], HEADER).tobytes()
        block = head + pack_bits(values, width) + wide.astype("<u2").tobytes() + pack_bits(high[wide], high_width)
        starts.append(size)
        size += len(block)
        out.append(block)
    return b"".join(out), starts


def decode_block(data: np.ndarray, start: int) -> np.ndarray:
    """The ids of the block that begins at byte ``start``."""
    head = data[start:start + HEADER.itemsize].view(HEADER)[0]
    n, width, n_wide = int(head["n"]), int(head["width"]), int(head["n_exceptions"])
    at = start + HEADER.itemsize
    values = unpack_bits(data[at:], n, width).copy()
    at += (n * width + 7) // 8
    if n_wide:
        wide = data[at:at + 2 * n_wide].view("<u2")
        high = unpack_bits(data[at + 2 * n_wide:], n_wide, int(head["high_width"]))
        values[wide] |= high << np.uint32(width)
    return values + head["least"]


def encode_runs(docs: DataFrame, tokenizer: str, end_id: int, run_ids: int = 1 << 20) -> DataFrame:
    """Runs of encoded documents in ascending ``doc_id`` order.

    ``tokenizer`` is the text of a tokenizer file. Each text is followed by ``end_id``; a null text is an
    empty one. Documents without an id come first, and rows with the same id stay rows of their own, in
    the order of their texts. A run has about ``run_ids`` ids, more only if one document does.
    """

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, k, part = encoder(tokenizer).encode, 0, None
        for batch in batches:
            part = part if part is not None else batch.column("part")[0].as_py()
            for first in range(0, batch.num_rows, 2000):
                some = batch.slice(first, 2000)
                ids, at = encode(some.column("text"), end_id)
                doc_ids = some.column("doc_id")
                begin = 0
                while begin < len(at) - 1:
                    end = max(begin + 1, int(np.searchsorted(at, at[begin] + run_ids, "right")) - 1)
                    blocks, starts = encode_blocks(ids[at[begin]:at[end]])
                    own = doc_ids.slice(begin, end - begin)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([part], pa.int32()), pa.array([k], pa.int32()), own.slice(0, 1), pa.array([int(at[end] - at[begin])]),
                         pa.array([own.to_pylist()], pa.list_(pa.int64())), pa.array([np.diff(at[begin:end + 1])], pa.list_(pa.int64())),
                         pa.array([starts], pa.list_(pa.int64())), pa.array([blocks], pa.binary())],
                        names=["part", "run", "first_doc_id", "n_ids", "doc_ids", "doc_lengths", "block_starts", "blocks"])
                    begin, k = end, k + 1

    width = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ordered = texts.repartitionByRange(width, "doc_id", F.xxhash64("text")).withColumn("part", F.spark_partition_id())
    return ordered.sortWithinPartitions("doc_id", "text").mapInArrow(runs, RUN)


def read_documents(runs: DataFrame) -> DataFrame:
    """Decode runs: one row per document with its ids as little-endian 32-bit integers.

    ``start`` is the number of ids in all documents before it. It needs only the sizes of the runs, which
    are summed per part and then over the parts.
    """
    parts = runs.groupBy("part").agg(F.sum("n_ids").alias("_n"))
    before = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    begins = parts.select("part", F.coalesce(F.sum("_n").over(before(Window.orderBy("part"))), F.lit(0)).alias("_part_start"))
    sizes = runs.select("part", "run", F.coalesce(F.sum("n_ids").over(before(Window.partitionBy("part").orderBy("run"))), F.lit(0)).alias("_run_start"))
    starts = sizes.join(begins, "part").select("part", "run", (F.col("_part_start") + F.col("_run_start")).alias("run_start"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                data = np.frombuffer(row["blocks"], np.uint8)
                raw = memoryview(np.concatenate([decode_block(data, s) for s in row["block_starts"]]).astype("<u4").tobytes())
                lengths = np.array(row["doc_lengths"], np.int64)
                ends = np.cumsum(lengths)
                texts = [bytes(raw[4 * a:4 * b]) for a, b in zip((ends - lengths).tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(row["run_start"] + ends - lengths), pa.array(lengths),
                     pa.array([zlib.crc32(t) for t in texts], pa.int64()), pa.array(texts, pa.binary())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32", "ids"])

    return (runs.join(starts, ["part", "run"]).select("run_start", "doc_ids", "doc_lengths", "block_starts", "blocks")
            .mapInArrow(decode, "doc_id long, start long, n_tokens long, ids_crc32 long, ids binary"))


def token_file_index(spark: SparkSession, root: str) -> DataFrame:
    """Write the ids of all documents under ``root`` and list the documents as read back."""
    docs = spark.read.parquet(table_path(root, "documents"))
    runs = store(encode_runs(docs, tokenizer_json("word_bpe_49k.json"), end_id=1), "token-ids")
    return read_documents(runs).drop("ids")
