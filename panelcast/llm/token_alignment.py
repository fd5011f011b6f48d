"""Which tokens of one tokenizer correspond to which of another, over a whole corpus.

Both tokenizers cut the same bytes: a space and the text. Where tokens of both end, a group of tokens ends; two
tokens are linked where their bytes overlap. How many documents link an id of the first tokenizer to one of the
second tells how well the pair translates.

The documents are read twice. The first pass lists each task's linked pairs with their numbers of documents.
A minimal perfect hash then gives every distinct pair a slot, so the tasks' counts become plain vectors that are
added up as a tree. The second pass aligns the documents again and looks the totals up; a pair stored beside its
count confirms each slot. The table of totals is cut into blocks of bounded size by the first tokenizer's
ids, and each block is sent to the tasks in a pass of its own. Most corpora need one.

A text that is null or empty, or that either tokenizer doesn't give back byte for byte, has no tokens and counts
nowhere. Each row counts as a document of its own, also where ids or texts repeat.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2
from tokenizers import Tokenizer

from panelcast.llm.encoding import tokenizer_json
from panelcast.llm.perfect_hash import PerfectHash
from panelcast.llm.storage import store
from panelcast.llm.textbytes import flat_texts, slices, spread, text_slices, worker_state
from panelcast.session import table_path

SLICE_BYTES = 2 << 20  # text that a task aligns at once
RUN_BYTES = 20_000  # text of the words that are encoded together
KEPT_BYTES = 160 << 20  # aligned words that a Python worker remembers
SHARD_PAIRS, BLOCK_PAIRS = 100_000, 4_000_000  # distinct pairs about: in one hash, in the table sent to tasks at once
HELD_PAIRS = 4_000_000  # pairs that a task of the first pass adds up before it passes them on
SPACE, BREAK = 0x20, 0x0A


# ---------------------------------------------------------------- both tokenizers on the same bytes

def byte_symbols() -> dict[str, int]:
    """The characters by which byte-level vocabularies write bytes: printable ones stand for themselves."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


def after_letter(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether the character before each offset is surely no white space, in any script."""
    one, two, three = (data[np.maximum(at - k, 0)] for k in (1, 2, 3))
    high = ((two >= 0xC3) & (two < 0xE0)) | ((three >= 0xE4) & (three < 0xF0))
    return (at > 0) & np.where(one < 0x80, (one > SPACE) & (one < 0x7F), high)


def word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Offsets at which both tokenizers start a new token, text starts included: white space after a letter or mark."""
    cut = np.zeros(len(data) + 1, bool)
    at = np.flatnonzero((data == SPACE) | (data == BREAK))
    cut[at[after_letter(data, at)]] = True
    cut[offsets] = True
    return np.flatnonzero(cut)


class Ragged:
    """Lists of numbers of unequal length in one array, added in bulk."""

    def __init__(self):
        self.data, self.ends = np.zeros(1 << 16, np.int64), np.zeros(1, np.int64)

    def add(self, values: np.ndarray, lengths: np.ndarray) -> None:
        used = self.ends[-1]
        if used + len(values) > len(self.data):
            self.data = np.concatenate([self.data[:used], np.zeros(used + 2 * len(values), np.int64)])
        self.data[used:used + len(values)] = values
        self.ends = np.concatenate([self.ends, used + np.cumsum(lengths)])

    def take(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        lengths = self.ends[rows + 1] - self.ends[rows]
        return self.data[spread(self.ends[rows], lengths)], lengths


class Vocabulary:
    """The bytes of every id of a tokenizer, and its decimal text."""

    def __init__(self, tokens: list[bytes]):
        self.length = np.array([len(t) for t in tokens])
        self.start = np.cumsum(self.length) - self.length
        self.pool = np.frombuffer(b"".join(tokens), np.uint8)

    def gives_back(self, ids: np.ndarray, owner: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Whether the ids of each word (``owner`` of an id) join to exactly its bytes."""
        n = len(offsets) - 1
        same = np.bincount(owner, self.length[ids], n).astype(np.int64) == np.diff(offsets)
        kept = same[owner]
        got = self.pool[spread(self.start[ids[kept]], self.length[ids[kept]])]
        rows = np.flatnonzero(same)
        wanted = data[spread(offsets[rows], np.diff(offsets)[rows])]
        wrong = np.repeat(rows, np.diff(offsets)[rows])[got != wanted]
        same[wrong] = False
        return same


class Aligner:
    """Aligns words by both tokenizers and remembers them.

    Of each word it keeps: its numbers of tokens and groups, the text of its groups, and its linked pairs, written
    as first id times the size of the second vocabulary plus second id.
    """

    def __init__(self, byte_bpe: str, piece_bpe: bytes):
        self.first = Tokenizer.from_str(byte_bpe)
        self.first.encode_special_tokens = True  # their strings in a text are ordinary text
        self.first.no_truncation()
        self.first.no_padding()
        model = sentencepiece_model_pb2.ModelProto.FromString(piece_bpe)
        model.normalizer_spec.add_dummy_prefix = False  # words come with their own space
        self.second = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())
        symbols, entries = byte_symbols(), self.first.get_vocab()
        tokens = [b""] * (max(entries.values()) + 1)
        for text, i in entries.items():
            tokens[i] = bytes(symbols[c] for c in text if c in symbols)
        self.a = Vocabulary(tokens)
        kind = sentencepiece_model_pb2.ModelProto.SentencePiece
        self.b = Vocabulary([bytes([int(p.piece[3:-1], 16)]) if p.type == kind.BYTE else
                             b"" if p.type in (kind.UNKNOWN, kind.CONTROL) else p.piece.replace("▁", " ").encode()
                             for p in model.pieces])
        self.width, self.first_names = len(model.pieces), 2 * len(tokens)
        self.names = pa.array([f"{i}{m}".encode() for size, marks in ((len(tokens), ",|"), (self.width, ",;"))
                               for i in range(size) for m in marks], pa.binary())
        self.pairs = len(tokens) * self.width
        self.forget()

    def forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.kept, self.groups, self.links = 0, [], Ragged()
        self.counts = np.zeros((0, 4), np.int64)  # tokens of both, groups, links; no tokens in a word not given back
        self.sound = np.zeros(0, bool)
        self.table, self.worth = None, np.zeros((0, 2), np.int64)

    def _encode(self, data: np.ndarray, ends: np.ndarray, vocabulary: Vocabulary, ids_of: Callable[[str], list[int]]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words in ``data``, and the word that each belongs to.

        A call costs more than a short word, so many words share one where they stand as in a text: each starts
        with white space, and the one before it ends without. The bytes of the ids tell where words end; if
        they aren't those of the text, each word has a call of its own.
        """
        ids, owner, low, start, text = [], [], 0, 0, data.tobytes()
        stops = np.append(np.flatnonzero(~after_letter(data, ends)), len(ends) - 1)
        while low < len(ends):
            high = max(low, int(np.searchsorted(ends, start + RUN_BYTES)) - 1)
            high = min(high, int(stops[np.searchsorted(stops, low)])) + 1
            found = np.array(ids_of(text[start:ends[high - 1]].decode()), np.int64)
            at = start + np.cumsum(vocabulary.length[found])
            of = low + np.minimum(np.searchsorted(ends[low:high], at), high - low - 1)
            if high > low + 1 and not vocabulary.gives_back(found, np.zeros_like(found), data, np.array([start, ends[high - 1]]))[0]:
                alone = [ids_of(text[s:e].decode()) for s, e in pairwise([start, *ends[low:high].tolist()])]
                found, of = np.array([i for word in alone for i in word], np.int64), np.repeat(np.arange(low, high), [len(word) for word in alone])
            ids.append(found)
            owner.append(of)
            low, start = high, int(ends[high - 1])
        return np.concatenate(ids), np.concatenate(owner)

    def _learn(self, words: list[bytes]) -> None:
        data, offsets = flat_texts(pa.array(words, pa.binary()).cast(pa.string()))
        a, of_a = self._encode(data, offsets[1:], self.a, lambda text: self.first.encode(text, add_special_tokens=False).ids)
        b, of_b = self._encode(data, offsets[1:], self.b, self.second.encode)
        sound = self.a.gives_back(a, of_a, data, offsets) & self.b.gives_back(b, of_b, data, offsets)
        a, of_a, b, of_b = a[sound[of_a]], of_a[sound[of_a]], b[sound[of_b]], of_b[sound[of_b]]

        end_a, end_b = np.cumsum(self.a.length[a]), np.cumsum(self.b.length[b])
        shared = np.intersect1d(end_a, end_b, assume_unique=True)
        group_a, group_b = np.searchsorted(shared, end_a), np.searchsorted(shared, end_b)
        low = np.searchsorted(end_b, end_a - self.a.length[a], "right")
        many = np.searchsorted(end_b - self.b.length[b], end_a, "left") - low
        link = np.repeat(a, many) * self.width + b[spread(low, many)]
        of_link = np.repeat(of_a, many)
        of_group = np.zeros(len(shared), np.int64)
        of_group[group_a] = of_a
        n = len(words)
        self.links.add(link, np.bincount(of_link, minlength=n))
        self.counts = np.vstack([self.counts, np.stack([np.bincount(x, minlength=n) for x in (of_a, of_b, of_group, of_link)], 1)])
        self.sound = np.concatenate([self.sound, sound])

        # Text of the groups: ids of a group's first kind, then of its second, each with the mark that follows it.
        order = np.argsort(np.concatenate([group_a * 2, group_b * 2 + 1]), kind="stable")
        last_a, last_b = np.append(group_a[1:], -1) != group_a, np.append(group_b[1:], -1) != group_b
        parts = self.names.take(pa.array(np.concatenate([a * 2 + last_a, self.first_names + b * 2 + last_b])[order]))
        stops = np.concatenate([[0], np.cumsum(np.bincount(np.concatenate([of_a, of_b]), minlength=n))])
        texts = pc.binary_join(pa.ListArray.from_arrays(pa.array(stops, pa.int32()), parts), b"").to_pylist()
        self.groups.extend(texts)
        for w in words:
            self.known[w] = len(self.known)
        self.kept += sum(map(len, texts)) + len(data) + 8 * len(link) + 250 * n

    def words(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the words of all texts, each text led by a space, and the offsets of the texts in them."""
        if self.kept > KEPT_BYTES:
            self.forget()
        data, offsets = flat_texts(column)
        data = np.insert(data, offsets[:-1][np.diff(offsets) > 0], SPACE) if len(data) else data
        offsets = offsets + np.concatenate([[0], np.cumsum(np.diff(offsets) > 0)])
        if not len(data):
            return np.zeros(0, np.int64), offsets
        cuts = word_starts(data, offsets)
        pieces = slices(data, cuts).dictionary_encode()
        words = pieces.dictionary.to_pylist()
        new = [w for w in words if w not in self.known]
        if new:
            self._learn(new)
        number = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        return number[pieces.indices.to_numpy(zero_copy_only=False)], np.searchsorted(cuts, offsets)

    def sound_texts(self, words: np.ndarray, at: np.ndarray) -> np.ndarray:
        bad = np.concatenate([[0], np.cumsum(~self.sound[words])])
        return (np.diff(at) > 0) & (np.diff(bad[at]) == 0)

    def value(self, table: PairTable) -> np.ndarray:
        """For each known word: how many of its links are their first id's best, and the sum of their counts."""
        if self.table != table.name:
            self.table, self.worth = table.name, np.zeros((0, 2), np.int64)
        links, lengths = self.links.take(np.arange(len(self.worth), len(self.counts)))
        if len(lengths):
            sums = np.vstack([np.zeros((1, 2), np.int64), np.cumsum(table.look_up(links, self.width), 0)])
            self.worth = np.vstack([self.worth, np.diff(sums[np.concatenate([[0], np.cumsum(lengths)])], axis=0)])
        return self.worth


@dataclass(frozen=True)
class Tokenizers:
    """Files of both tokenizers, as tasks receive them."""

    byte_bpe: str
    piece_bpe: bytes

    def aligner(self) -> Aligner:
        key = hashlib.sha1(self.byte_bpe.encode() + self.piece_bpe).hexdigest()
        return worker_state(("aligner", key), lambda: Aligner(self.byte_bpe, self.piece_bpe))


# ---------------------------------------------------------------- counts of linked pairs

def _added(pairs: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    pair, count = np.concatenate(pairs), np.concatenate(counts)
    order = np.argsort(pair, kind="stable")
    pair, count = pair[order], count[order]
    first = np.flatnonzero(np.append(True, pair[1:] != pair[:-1])) if len(pair) else np.zeros(0, np.int64)
    return pair[first], np.add.reduceat(count, first) if len(first) else count


def linked_pairs(docs: DataFrame, tokenizers: Tokenizers) -> DataFrame:
    """(first_id, pair, n): each task's linked pairs and how many of its documents link them."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = tokenizers.aligner()
        pairs, counts, held = [], [], 0

        def out(pair, n):
            for s in range(0, len(pair), 100_000):
                p = pair[s:s + 100_000]
                yield pa.RecordBatch.from_arrays([pa.array((p // aligner.width).astype(np.int32)), pa.array(p), pa.array(n[s:s + 100_000])],
                                                 ["first_id", "pair", "n"])

        for batch in text_slices(batches, "text", SLICE_BYTES):
            words, at = aligner.words(batch.column("text"))
            sound = np.repeat(aligner.sound_texts(words, at), np.diff(at))
            doc = np.repeat(np.arange(batch.num_rows), np.diff(at))[sound]
            once = np.unique(doc * len(aligner.counts) + words[sound])
            doc, word = np.divmod(once, max(1, len(aligner.counts)))
            link, many = aligner.links.take(word)
            pair, n = np.unique(np.unique(np.repeat(doc, many) * aligner.pairs + link) % aligner.pairs, return_counts=True)
            pairs.append(pair)
            counts.append(n)
            held += len(pair)
            if held > HELD_PAIRS:
                pair, n = _added(pairs, counts)
                if len(pair) > HELD_PAIRS // 2:
                    yield from out(pair, n)
                    pair, n = pair[:0], n[:0]
                pairs, counts, held = [pair], [n], len(pair)
        if pairs:
            yield from out(*_added(pairs, counts))

    return docs.select("text").mapInArrow(count, "first_id int, pair bigint, n bigint")


@dataclass(frozen=True)
class PairTable:
    """Counts of the pairs of some first ids, by slot. ``shards`` deals first ids over the hashes."""

    name: str
    shards: int
    hashes: dict[int, PerfectHash]
    pairs: dict[int, np.ndarray]
    counts: dict[int, np.ndarray]
    best: dict[int, np.ndarray]

    def look_up(self, pairs: np.ndarray, width: int) -> np.ndarray:
        """(is the first id's best, count) of each pair; zeros for pairs that are not in this table."""
        out = np.zeros((len(pairs), 2), np.int64)
        shard = pairs // width % self.shards
        order = np.argsort(shard, kind="stable")
        stops = np.searchsorted(shard[order], np.arange(self.shards + 1))
        for s in self.hashes:
            rows = order[stops[s]:stops[s + 1]]
            slot = self.hashes[s].slots(pairs[rows])
            same = (slot >= 0) & (self.pairs[s][slot] == pairs[rows])
            out[rows[same], 0] = self.best[s][slot[same]]
            out[rows[same], 1] = self.counts[s][slot[same]]
        return out


def _build_hash(group: pa.Table) -> pa.Table:
    pairs = group.column("pair").to_numpy()
    found = PerfectHash.build(pairs)
    by_slot = np.zeros(len(pairs), np.int64)
    by_slot[found.slots(pairs)] = pairs
    return pa.Table.from_pydict({"shard": group.column("shard").slice(0, 1), "sizes": [found.sizes],
                                 "words": [found.words.tobytes()], "pairs": [by_slot.tobytes()]})


def _add_vectors(df: DataFrame, *keys: str) -> DataFrame:
    """Add up the vectors of each shard within every value of ``keys``."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            for shard, lot, vector in zip(*(batch.column(c).to_pylist() for c in ("shard", "lot", "vector"))):
                v, key = np.frombuffer(vector, np.int64), (shard, lot if "lot" in keys else 0)
                total[key] = total[key] + v if key in total else v
        for (shard, lot), v in total.items():
            yield pa.RecordBatch.from_pydict({"shard": pa.array([shard], pa.int32()), "lot": pa.array([lot // 16], pa.int32()), "vector": [v.tobytes()]})

    return df.repartition(*keys).mapInArrow(add, "shard int, lot int, vector binary")


def pair_tables(partial: DataFrame, width: int) -> Iterator[PairTable]:
    """The corpus-wide counts of the pairs that tasks counted, a bounded block at a time."""
    spark = partial.sparkSession
    distinct = store(partial.select("first_id", "pair").distinct(), "linked-pairs")
    n = distinct.count()
    shards, blocks = max(1, -(-n // SHARD_PAIRS)), max(1, -(-n // BLOCK_PAIRS))
    shard = F.pmod("first_id", F.lit(shards)).alias("shard")
    hashes = store(distinct.select(shard, "pair").groupBy("shard").applyInArrow(
        _build_hash, "shard int, sizes array<bigint>, words binary, pairs binary"), "pair-hashes")
    for block in range(blocks):
        mine = F.pmod("shard", F.lit(blocks)) == block
        rows = hashes.where(mine).collect()  # at most about BLOCK_PAIRS pairs
        found = {r.shard: PerfectHash.of(r.sizes, np.frombuffer(r.words, "<u8")) for r in rows}
        pairs = {r.shard: np.frombuffer(r.pairs, np.int64) for r in rows}
        shared = spark.sparkContext.broadcast((found, {s: len(p) for s, p in pairs.items()}))

        def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known, sizes = shared.value
            total = {}
            for batch in batches:
                shard, pair, count = (batch.column(c).to_numpy() for c in ("shard", "pair", "n"))
                for s in np.unique(shard).tolist():
                    own = shard == s
                    vector = total.setdefault(s, np.zeros(sizes[s], np.int64))
                    np.add.at(vector, known[s].slots(pair[own]), count[own])
            lot = TaskContext.get().partitionId()
            for s, v in total.items():
                yield pa.RecordBatch.from_pydict({"shard": pa.array([s], pa.int32()), "lot": pa.array([lot // 16], pa.int32()), "vector": [v.tobytes()]})

        dense = partial.select(shard, "pair", "n").where(mine).mapInArrow(vectors, "shard int, lot int, vector binary")
        summed = _add_vectors(_add_vectors(dense, "shard", "lot"), "shard").collect()
        counts = {r.shard: np.frombuffer(r.vector, np.int64) for r in summed}
        shared.unpersist()
        best = {}
        for s, c in counts.items():
            first = pairs[s] // width
            highest = np.zeros(first.max() + 1, np.int64)
            np.maximum.at(highest, first, c)
            best[s] = c == highest[first]
        yield PairTable(uuid.uuid4().hex, shards, found, pairs, counts, best)


# ---------------------------------------------------------------- alignment of each document

COLUMNS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]


def align_tokens(docs: DataFrame, byte_bpe: str, piece_bpe: bytes, key: str = "doc_id") -> DataFrame:
    """One row per document: ``key``, numbers of tokens (``n_a``, ``n_b``), groups and links, how many links are
    the best known for their first id, the sum of the links' counts, and a SHA-256 of the groups.

    ``byte_bpe`` is the text of a byte-level tokenizer file, ``piece_bpe`` a sentencepiece model with byte pieces.
    """
    tokenizers = Tokenizers(byte_bpe, piece_bpe)
    width = sentencepiece.SentencePieceProcessor(model_proto=piece_bpe).vocab_size()
    rows = docs.select(F.col(key).alias("key"), "text", *[F.lit(0).cast("long").alias(c) for c in COLUMNS], F.lit("").alias("groups_sha256"))
    partial = store(linked_pairs(docs, tokenizers), "link-counts")

    def step(rows: DataFrame, table: PairTable) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast(table)

        def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            aligner = tokenizers.aligner()
            for batch in text_slices(batches, "text", SLICE_BYTES):
                words, at = aligner.words(batch.column("text"))
                sound = aligner.sound_texts(words, at)
                each = np.hstack([aligner.counts, aligner.value(shared.value)])[words]
                sums = np.vstack([np.zeros((1, 6), np.int64), np.cumsum(each, 0)])
                totals = np.diff(sums[at], axis=0) * sound[:, None]
                totals[:, 4:] += np.stack([batch.column(c).to_numpy() for c in COLUMNS[4:]], 1)
                texts, numbers = aligner.groups, words.tolist()
                digests = [hashlib.sha256(b"".join([texts[w] for w in numbers[s:e]])[:-1]).hexdigest() if ok else ""
                           for s, e, ok in zip(at[:-1].tolist(), at[1:].tolist(), sound.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key"), batch.column("text"), *[pa.array(c) for c in totals.T], pa.array(digests, pa.string())], batch.schema.names)

        return rows.mapInArrow(align, rows.schema)

    for i, table in enumerate(pair_tables(partial, width)):
        rows = step(store(rows, "aligned") if i else rows, table)  # a further block reads what the one before wrote
    return rows.select(F.col("key").alias(key), *COLUMNS, "groups_sha256")


def aligned_documents(spark: SparkSession, root: str) -> DataFrame:
    """Alignment of every document's tokens by a byte-level and a piece tokenizer."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        piece_bpe = f.read()
    return align_tokens(spark.read.parquet(table_path(root, "documents")), tokenizer_json("byte_bpe_50k.json"), piece_bpe)
