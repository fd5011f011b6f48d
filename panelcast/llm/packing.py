"""Packing documents into training sequences by vector best fit.

A sequence has three capacities: tokens, documents, and attention cost (the sum of squared piece
lengths). Pieces are placed largest first; a piece goes to the open sequence that has room under every
capacity and scores best, either by the weighted norm of what would be left free ("norm") or by the
weighted dot product of the piece's demand and the free room ("dot").

Pieces are dealt at random into groups of bounded size, and each group is packed in one task, so the
work spreads over the cluster and costs at most a part-filled sequence per group.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.encoding import encoder, tokenizer_json
from panelcast.llm.storage import store
from panelcast.session import table_path

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


@dataclass(frozen=True)
class Capacities:
    """What one sequence can hold, and how much each capacity weighs in the choice of a sequence."""

    tokens: int = 2048
    documents: int = 2048
    attention: int = 2048 * 2048
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)
    rule: str = "norm"


def cut_lengths(length: int, most: int) -> list[int]:
    """Piece lengths of a document: all are ``most`` long except perhaps the first."""
    full, first = divmod(length, most)
    return [first] * bool(first) + [most] * full


def token_pieces(docs: DataFrame, tokenizer: str, most: int, end_id: int = 0) -> DataFrame:
    """Cut the token ids of each text, with ``end_id`` appended, into pieces of at most ``most``.

    ``tokenizer`` is the text of a tokenizer file. A null text is an empty one and gives one piece
    that holds the end id. ``ids_crc32`` covers the piece's ids as little-endian 32-bit integers.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        for batch in batches:
            ids, at = encode(batch.column("text"), end_id)
            lengths = [cut_lengths(int(n), most) for n in np.diff(at)]
            count = np.fromiter(map(len, lengths), np.int64, len(lengths))
            length = np.array([x for part in lengths for x in part], np.int64)
            begin = np.cumsum(length) - length
            first = np.repeat(np.cumsum(count) - count, count)
            raw = memoryview(ids.tobytes())
            crc = [zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(begin.tolist(), (begin + length).tolist())]
            row = np.repeat(np.arange(len(count)), count)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row)), pa.array((np.arange(len(row)) - first).astype(np.int32)),
                 pa.array(begin - at[row]), pa.array(length), pa.array(crc, pa.int64())],
                names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(cut, PIECES)


def best_fit(lengths: np.ndarray, room: Capacities) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, for the pieces of one group.

    Raises ValueError for a piece that no sequence can hold.
    """
    full = np.array([room.tokens, room.documents, room.attention], float)
    weights = np.array(room.weights, float) / full
    order = np.argsort(-lengths, kind="stable")
    sequence = np.zeros(len(lengths), np.int64)
    offset = np.zeros(len(lengths), np.int64)
    free = np.zeros((3, len(lengths)))
    number = np.zeros(len(lengths), np.int64)  # of the sequence in each column of free
    columns = opened = 0
    smallest = lengths.min() if len(lengths) else 0
    for k, i in enumerate(order):
        size = lengths[i]
        need = np.array([size, 1, size * size], float)
        if (need > full).any():
            raise ValueError(f"a piece of {size} tokens exceeds the capacity of a sequence")
        if k % 512 == 0 and columns:  # forget sequences that no piece fits any more
            live = np.flatnonzero((free[0, :columns] >= smallest) & (free[1, :columns] >= 1))
            free[:, :len(live)], number[:len(live)] = free[:, live], number[live]
            columns = len(live)
        fits = np.flatnonzero((free[0, :columns] >= size) & (free[1, :columns] >= 1) & (free[2, :columns] >= need[2]))
        if len(fits):
            if room.rule == "dot":
                best = fits[np.argmax((need * weights) @ (free[:, fits] * weights[:, None]))]
            else:
                left = (free[:, fits] - need[:, None]) * weights[:, None]
                best = fits[np.argmin(np.einsum("ij,ij->j", left, left))]
        else:
            best = columns
            free[:, best], number[best] = full, opened
            columns, opened = columns + 1, opened + 1
        sequence[i], offset[i] = number[best], room.tokens - free[0, best]
        free[:, best] -= need
    return sequence, offset


def pack(pieces: DataFrame, room: Capacities = Capacities(), group_rows: int = 8192) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to a table of pieces with a ``length`` column.

    Pieces keep all their columns. Offsets in a sequence have no gaps. Repeated rows are pieces of
    their own. An empty table gives an empty table.
    """
    pieces = store(pieces, "pieces")
    groups = max(1, -(-pieces.count() // group_rows))
    schema = pieces.drop("sequence_id", "offset").schema.add("sequence_id", "long").add("offset", "long")

    def place(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        sequence, offset = best_fit(group["length"].to_numpy(), room)
        return group.drop(columns="_group").assign(sequence_id=sequence + (int(key[0]) << 32), offset=offset)

    dealt = pieces.drop("sequence_id", "offset").withColumn(
        "_group", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))
    return dealt.groupBy("_group").applyInPandas(place, schema)


def pack_documents(docs: DataFrame, tokenizer: str, room: Capacities = Capacities(), end_id: int = 0) -> DataFrame:
    """Pack whole documents: one row per piece with its place in a sequence.

    Extra columns are ignored, a null ``doc_id`` stays null, and rows that repeat are packed each.
    """
    return pack(token_pieces(docs, tokenizer, room.tokens, end_id), room)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents under ``root`` packed into sequences of at most 2048 tokens."""
    docs = spark.read.parquet(table_path(root, "documents"))
    return pack_documents(docs, tokenizer_json("byte_bpe_50k.json"))
