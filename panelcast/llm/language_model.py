"""Scores of documents by a masked language model.

A window network predicts each word from the three words on either side. Its vocabulary grows with the square root
of the corpus, and with it the vectors that hold what it knows of contexts. The sum of a document's conditional
log-probabilities, its pseudo-likelihood, is its score.

The softmax has two steps: first a group of words of similar frequency, then the word in its group. Words outside
the vocabulary are predicted as one of 32 shapes by length and ending; such a word's probability is its share of the
shape in the corpus. These words stay a table, which scoring joins to the distinct words of a slice of texts. It
lists the words that occur twice or more; any other counts as one that occurs once. Words of the vocabulary need
no look-up, so no word can crowd the join.

Each task trains a copy of the network on its share of the texts. Spark adds up what the copies have learnt, after
every round, and each weight moves to the mean of its copies, weighted by the gradients they met.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.storage import short_shuffles, store
from panelcast.llm.textbytes import RangeHashes, flat_texts, text_slices, word_spans
from panelcast.session import table_path

SIDE, WIDTH, SHAPES = 3, 32, 32
GROWTH = 8  # words in the vocabulary for each unit of the square root of the corpus's words
ROUNDS, ROUND_WORDS, RATE = 6, 1 << 20, 0.1
PLACES = [k for k in range(2 * SIDE + 1) if k != SIDE]
SLICE_BYTES, BLOCK_WORDS, PART = 2 << 20, 1 << 15, 1 << 18
NOT_BLANK = np.array([b not in b" \t\n\x0b\f\r" for b in range(256)])


def word_shapes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return np.minimum(end - start, 8) - 1 + 8 * (data[end - 1] % 4).astype(np.int64)


def word_ids(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """An id for every word, and which text it is in. The lowest bits of an id say the word's shape, the others are a hash."""
    data, offsets = flat_texts(column)
    start, end, text = word_spans(data, offsets, NOT_BLANK)
    return (RangeHashes(data).ranges(start, end).view(np.int64) & -SHAPES) | word_shapes(data, start, end), text


def count_numbers(docs: DataFrame, of: Callable[[pa.Array], np.ndarray]) -> DataFrame:
    """How often each number occurs (``number``, ``n``) in what ``of`` makes of the texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", SLICE_BYTES):
            number, n = np.unique(of(batch.column("text")), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(number), pa.array(n)], names=["number", "n"])

    texts = docs.select(F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(count, "number long, n long").groupBy("number").agg(F.sum("n").alias("n"))


@dataclass(frozen=True)
class Vocabulary:
    """Numbers of words: 0 is the end of a text, then come the known words by frequency, then the shapes of all others."""

    ids: np.ndarray  # ids of the known words in ascending order
    numbers: np.ndarray  # their numbers
    first: np.ndarray  # the first number of each group, and the end of the last

    @classmethod
    def of(cls, by_frequency: np.ndarray) -> Vocabulary:
        n = len(by_frequency)
        order = np.argsort(by_frequency)
        group = np.floor(np.ceil(np.sqrt(n) / 2) * np.sqrt(np.arange(n) / max(1, n)))
        return cls(by_frequency[order], 1 + order, np.append(1 + np.flatnonzero(np.diff(group, prepend=-1)), n + 1 + np.arange(SHAPES + 1)))

    def number(self, ids: np.ndarray) -> np.ndarray:
        numbers = 1 + len(self.ids) + (ids & (SHAPES - 1))
        if len(self.ids):
            at = np.minimum(np.searchsorted(self.ids, ids), len(self.ids) - 1)
            numbers = np.where(self.ids[at] == ids, self.numbers[at], numbers)
        return numbers


def in_line(numbers: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All texts in one line, with so many ends around each that none sees another. Also the places of the words."""
    at = np.arange(len(numbers)) + SIDE * (1 + np.cumsum(np.diff(text, prepend=text[:1]) != 0))
    line = np.zeros((at[-1] + 1 if len(at) else 0) + SIDE, np.int32)
    line[at] = numbers
    return line, at


def softmax(x: np.ndarray, at: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Log-probabilities of the cells ``at``, one in each row, and all probabilities, which take the place of ``x``."""
    x -= x.max(1, keepdims=True)
    picked = x[at]
    np.exp(x, out=x)
    total = x.sum(1)
    return picked - np.log(total), np.divide(x, total[:, None], out=x)


class Network:
    """Adds up the vectors of the words around a gap, each scaled by its place, squashes the sum and predicts the gap's word."""

    def __init__(self, first: np.ndarray, weights: list[np.ndarray], met: list[np.ndarray] | None = None):
        self.first, self.weights = first, weights
        self.met = met  # squared gradients so far; only training needs them

    @classmethod
    def untrained(cls, first: np.ndarray, counts: np.ndarray) -> Network:
        """Predicts every word by its frequency alone. ``counts`` go by number."""
        inputs = np.random.default_rng(0).normal(0, 0.3, (len(counts), WIDTH))
        groups, words = np.zeros((len(first) - 1, WIDTH + 1)), np.zeros((len(counts), WIDTH + 1))
        groups[:, -1] = np.log(np.add.reduceat(counts, first[:-1]) + 1)
        words[:, -1] = np.log(counts + 1)
        weights = [w.astype(np.float32) for w in (inputs, np.ones((2 * SIDE, WIDTH)), groups, words)]
        return cls(first, weights, [np.ones_like(w) for w in weights])

    def adapt(self, k: int, rows: slice | np.ndarray, gradient: np.ndarray) -> None:
        self.met[k][rows] += gradient ** 2
        self.weights[k][rows] -= RATE * gradient / np.sqrt(self.met[k][rows])

    def predict(self, line: np.ndarray, learn: bool = False) -> np.ndarray:
        """Log-probability of each number but the ``SIDE`` outer ones, given its neighbours; 0 for ends. Can learn from them."""
        inputs, places, groups, words = self.weights
        n, first = len(line) - 2 * SIDE, self.first
        vectors, own = inputs[line], line[SIDE:-SIDE]
        around = sum(places[k] * vectors[at:at + n] for k, at in enumerate(PLACES))
        order = np.argsort(own)
        order = order[np.searchsorted(own[order], 1):]
        own = own[order]
        hidden = np.ones((len(own), WIDTH + 1), np.float32)
        hidden[:, :-1] = np.tanh(around[order])
        every, cuts = np.arange(len(own)), np.searchsorted(own, first)
        at = every, np.repeat(np.arange(len(first) - 1), np.diff(cuts))
        score, error = softmax(hidden @ groups.T, at)
        if learn:
            error[at] -= 1
            back = error @ groups
            self.adapt(2, slice(None), error.T @ hidden)
        for g in np.flatnonzero((np.diff(cuts) > 0) & (np.diff(first) > 1)):
            part, members = slice(cuts[g], cuts[g + 1]), slice(first[g], first[g + 1])
            at = every[:cuts[g + 1] - cuts[g]], own[part] - first[g]
            log_p, error = softmax(hidden[part] @ words[members].T, at)
            score[part] += log_p
            if learn:
                error[at] -= 1
                back[part] += error @ words[members]
                self.adapt(3, members, error.T @ hidden[part])
        out = np.zeros(n)
        out[order] = score
        if learn and len(own):
            inner, outer = np.zeros((n, WIDTH), np.float32), np.zeros((len(line), WIDTH), np.float32)
            inner[order] = back[:, :-1] * (1 - hidden[:, :-1] ** 2)
            for k, at in enumerate(PLACES):
                outer[at:at + n] += places[k] * inner
            self.adapt(1, slice(None), np.array([np.einsum("ij,ij->j", inner, vectors[at:at + n]) for at in PLACES]))
            order = np.argsort(line)
            starts = np.flatnonzero(np.diff(line[order], prepend=-1))
            self.adapt(0, line[order][starts], np.add.reduceat(outer[order], starts))
        return out


def blocks(line: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """Stretches of a line with the neighbours they need."""
    for at in range(SIDE, len(line) - SIDE, size):
        yield line[at - SIDE:min(at + size, len(line) - SIDE) + SIDE]


def flat(arrays: list[np.ndarray]) -> np.ndarray:
    return np.concatenate([a.ravel() for a in arrays])


def train_round(docs: DataFrame, vocabulary: Vocabulary, network: Network) -> Network:
    """The network after every task has trained a copy of it on its texts."""
    sc = docs.sparkSession.sparkContext
    shared = sc.broadcast((vocabulary, network.weights, network.met))

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, weights, met = shared.value
        copy = Network(words.first, [w.copy() for w in weights], [m.copy() for m in met])
        size = min(BLOCK_WORDS, max(1024, len(words.ids) // 2))
        for batch in text_slices(batches, "text", SLICE_BYTES):
            ids, text = word_ids(batch.column("text"))
            for block in blocks(in_line(words.number(ids), text)[0], size):
                copy.predict(block, learn=True)
        gain = flat(copy.met) - flat(met)
        moved = gain * (flat(copy.weights) - flat(weights))
        for k in range(0, len(gain), PART):
            sums = np.concatenate([np.ones(1, np.float32), gain[k:k + PART], moved[k:k + PART]])
            yield pa.RecordBatch.from_arrays([pa.array([k // PART], pa.int32()), pa.array([sums.tobytes()], pa.binary())], names=["part", "sums"])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, raw in zip(batch.column("part").to_pylist(), batch.column("sums")):
                sums[part] = sums.get(part, 0) + np.frombuffer(raw.as_buffer(), np.float32)
        for part, total in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([total.tobytes()], pa.binary())], names=["part", "sums"])

    learnt = docs.select(F.col("text").cast("string").alias("text")).coalesce(sc.defaultParallelism).mapInArrow(train, "part int, sums binary")
    summed = store(learnt.repartition("part").mapInArrow(add_up, "part int, sums binary"), "learnt")
    shared.destroy()
    weights, met = flat(network.weights), flat(network.met)
    for r in summed.toLocalIterator():  # the sums of all parts are larger than the network
        copies, both = np.split(np.frombuffer(r.sums, np.float32), [1])
        gain, moved = np.split(both, 2)
        part = slice(r.part * PART, r.part * PART + len(gain))
        weights[part] += moved / np.maximum(gain, 1e-20)
        met[part] += gain / copies
    cuts = np.cumsum([w.size for w in network.weights])[:-1]
    shaped = lambda line: [x.reshape(w.shape) for x, w in zip(np.split(line, cuts), network.weights)]
    return Network(network.first, shaped(weights), shaped(met))


@dataclass(frozen=True)
class MaskedModel:
    vocabulary: Vocabulary
    network: Network
    others: DataFrame  # how often each word outside the vocabulary occurs, if more than once
    shape_totals: np.ndarray  # how many other words have each shape, with one more for an unknown word


def train_masked_model(docs: DataFrame) -> MaskedModel:
    """Learn from every word of every text. Null and empty texts have none. Small corpora are read several times."""

    def shapes(column: pa.Array) -> np.ndarray:
        data, offsets = flat_texts(column)
        return word_shapes(data, *word_spans(data, offsets, NOT_BLANK)[:2])

    totals = np.zeros(SHAPES, np.int64)
    for r in count_numbers(docs, shapes).collect():
        totals[r.number] = r.n
    n_words = int(totals.sum())
    words = store(count_numbers(docs, lambda column: word_ids(column)[0]).where("n > 1"), "vocabulary")
    known = words.orderBy(F.desc("n"), "number").limit(int(GROWTH * n_words ** 0.5)).toPandas().sort_values(["n", "number"], ascending=[False, True])
    ids, counts = known["number"].to_numpy(np.int64), known["n"].to_numpy(np.int64)
    np.subtract.at(totals, ids & (SHAPES - 1), counts)
    vocabulary = Vocabulary.of(ids)
    network = Network.untrained(vocabulary.first, np.concatenate([[0], counts, totals]))
    shares = min(ROUNDS, max(1, n_words // ROUND_WORDS))
    for k in range(ROUNDS if n_words else 0):
        network = train_round(docs.where(F.pmod(F.xxhash64("text"), F.lit(shares)) == k % shares), vocabulary, network)
    least, last = (int(counts[-1]), int(ids[-1])) if len(ids) else (2 ** 62, 0)
    others = words.where((F.col("n") < least) | ((F.col("n") == least) & (F.col("number") > last)))
    return MaskedModel(vocabulary, network, others.select(F.col("number").alias("word"), "n"), totals + 1)


CODED = "doc_id array<long>, n_words array<long>, between array<double>, n_rare array<long>, words array<long>, shapes array<byte>, picks array<int>"


def score_documents(docs: DataFrame, model: MaskedModel) -> DataFrame:
    """``doc_id``, ``n_words``, ``log_likelihood`` (the sum over all words) and ``mean_log_likelihood``.

    A text without words has a sum of 0 and no mean. Rows that repeat are scored each; other columns are left out.
    A word that the model hasn't met counts as one that occurs once.
    """
    totals = model.shape_totals
    shared = docs.sparkSession.sparkContext.broadcast((model.vocabulary, model.network.weights))

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row for each slice of texts: the network's scores, and the words to look up with the places that need them."""
        vocabulary, weights = shared.value
        network = Network(vocabulary.first, weights)
        for batch in text_slices(batches, "text", SLICE_BYTES):
            ids, text = word_ids(batch.column("text"))
            numbers = vocabulary.number(ids)
            rare = numbers > len(vocabulary.ids)
            line, at = in_line(numbers, text)
            between = np.concatenate([np.zeros(SIDE), *(network.predict(block) for block in blocks(line, BLOCK_WORDS))])[at]
            words, picks = np.unique(ids[rare], return_inverse=True)
            n = batch.num_rows
            lists = [batch.column("doc_id"), np.bincount(text, minlength=n), np.bincount(text, between, n).astype(float),
                     np.bincount(text[rare], minlength=n), words, (words & (SHAPES - 1)).astype(np.int8), picks.astype(np.int32)]
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays([0, len(x)], pa.array(x)) for x in lists],
                                             names=["doc_id", "n_words", "between", "n_rare", "words", "shapes", "picks"])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                part = {c: batch.column(c)[k].values for c in batch.schema.names}
                doc_id, n_words, score, n_rare, shapes, picks = (part[c] for c in ("doc_id", "n_words", "between", "n_rare", "shapes", "picks"))
                n_words, occurs = n_words.to_numpy(), np.ones(len(shapes))
                if part["at"] is not None:
                    occurs[part["at"].to_numpy()] = part["n"].to_numpy()
                shares = np.log(occurs / totals[shapes.to_numpy()])
                text = np.repeat(np.arange(len(n_words)), n_rare.to_numpy())
                total = score.to_numpy() + np.bincount(text, shares[picks.to_numpy()], len(n_words))
                mean = pa.array(total / np.maximum(n_words, 1), mask=n_words == 0)
                yield pa.RecordBatch.from_arrays([doc_id, pa.array(n_words), pa.array(total), mean], names=["doc_id", "n_words", "log_likelihood", "mean_log_likelihood"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    coded = store(texts.mapInArrow(code, CODED).withColumn("slice", F.monotonically_increasing_id()), "coded")
    found = (coded.select("slice", F.posexplode("words").alias("at", "word")).join(model.others, "word")
             .groupBy("slice").agg(F.collect_list("at").alias("at"), F.collect_list("n").alias("n")))  # one pass fills both, in one order
    return coded.join(found, "slice", "left").drop("slice", "words").mapInArrow(
        add_up, "doc_id long, n_words long, log_likelihood double, mean_log_likelihood double")


def document_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """Scores of all documents under ``root`` by a model trained on all of them."""
    docs = spark.read.parquet(table_path(root, "documents"))
    with short_shuffles(spark):
        model = train_masked_model(docs)
    return score_documents(docs, model)
