"""The quality classifier and the masked language model, by what they tell apart."""

import os
import random

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, SparkContext
from pyspark.sql import functions as F

from panelcast.llm import language_model, quality_model
from panelcast.session import table_path


def test_quality_of_held_out_documents(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    rows = quality_model.document_quality(spark, root).join(spark.read.parquet(table_path(root, "labels")), "doc_id").where("held_out").toPandas()
    good, bad = rows[rows.quality == 1], rows[rows.quality == 0]
    assert min(len(good), len(bad)) > 50
    assert (good.predicted == 1).mean() > 0.98 and (bad.predicted == 0).mean() > 0.9
    assert (good.score.sample(2000, replace=True, random_state=1).to_numpy() > bad.score.sample(2000, replace=True, random_state=1).to_numpy()).mean() > 0.97


def test_scores_of_odd_rows_and_labels(spark):
    docs = spark.createDataFrame([(1, None, 1), (2, "", 1), (3, "a b", 0), (3, "a b", 0), (None, "c", 0)], "doc_id long, text string, score int")
    labels = spark.createDataFrame([(1, 1), (2, None), (9, 0)], "doc_id long, quality int")
    for some in (labels, labels.limit(0)):
        rows = quality_model.score_quality(docs, some).collect()
        assert len(rows) == 5 and all(0 <= r.score <= 1 for r in rows)
    assert quality_model.score_quality(docs.limit(0), labels).count() == 0


def test_compiled_rules_match_their_conditions(spark):
    rule = frozenset({("a", True, 1.0), ("a", False, 3.0), ("b", False, 0.0)})
    rows = spark.createDataFrame([(1.0, 0.0), (2.0, 0.0), (3.0, 0.0), (3.5, 0.0), (2.0, 1.0)], "a double, b double")
    scores = [round(r[0], 4) for r in rows.select(quality_model.RuleEnsemble(-1.0, {rule: 2.0}).score()).collect()]
    assert scores == [0.2689, 0.7311, 0.7311, 0.2689, 0.2689]


def test_real_word_order_is_likelier_than_shuffled(spark, small_root):
    docs = spark.read.parquet(table_path(small_root, "documents"))
    seen, unseen = docs.where("doc_id % 2 = 0"), [r.text for r in docs.where("doc_id % 2 = 1").collect() if len(set(r.text.split())) > 50]
    model = language_model.train_masked_model(seen)
    rng = random.Random(0)
    mixed = [" ".join(rng.sample(t.split(), len(t.split()))) for t in unseen]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(unseen + mixed)], "doc_id long, text string")
    score = {r.doc_id: r.log_likelihood for r in language_model.score_documents(rows, model).collect()}
    assert len(score) == 2 * len(unseen) and np.mean([score[i] > score[i + len(unseen)] for i in range(len(unseen))]) > 0.8


def test_likelihoods_by_hand(spark, monkeypatch):
    monkeypatch.setattr(language_model, "GROWTH", 0.4)  # one word
    docs = spark.createDataFrame([(1, "the cat the dog the"), (2, "the cow cat"), (3, None), (3, None), (None, " ")], "doc_id long, text string")
    model = language_model.train_masked_model(docs)
    assert len(model.vocabulary.ids) == 1 and [r.n for r in model.others.collect()] == [2]
    new = docs.union(spark.createDataFrame([(4, "the cat the yak the"), (5, "the the")], docs.schema))

    inputs, places, groups, words = model.network.weights
    known = {r.word: r.n for r in model.others.collect()}

    def by_hand(text):
        ids, _ = language_model.word_ids(pa.array([text], pa.string()))
        line, total = [0, 0, 0, *model.vocabulary.number(ids), 0, 0, 0], 0.0
        for i, word in enumerate(ids, 3):
            around = [line[i + d] for d in (-3, -2, -1, 1, 2, 3)]
            hidden = np.append(np.tanh(sum(p * inputs[w] for p, w in zip(places, around))), 1)
            logits = groups @ hidden  # each group has one member here
            total += logits[line[i] - 1] - np.log(np.exp(logits).sum())
            total += 0.0 if line[i] == 1 else np.log(known.get(int(word), 1) / model.shape_totals[word & 31])
        return total

    rows = language_model.score_documents(new, model).collect()
    assert len(rows) == 7
    texts = {r.doc_id: r.text for r in new.collect()}
    for r in rows:
        assert np.isclose(r.log_likelihood, by_hand(texts[r.doc_id]), rtol=1e-4) and r.n_words == len((texts[r.doc_id] or "").split())
        assert (r.mean_log_likelihood is None) == (r.n_words == 0)


def test_model_of_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    model = language_model.train_masked_model(docs)
    assert all(np.isfinite(w).all() for w in model.network.weights) and language_model.score_documents(docs, model).count() == 0
    assert language_model.score_documents(spark.createDataFrame([(1, "new words")], docs.schema), model).first().log_likelihood < 0


def test_rounds_pass_the_network_on_in_parts_and_free_it(spark, monkeypatch):
    held, broadcast, destroy = [], SparkContext.broadcast, Broadcast.destroy
    monkeypatch.setattr(SparkContext, "broadcast", lambda self, value: held.append(broadcast(self, value)) or held[-1])
    monkeypatch.setattr(Broadcast, "destroy", lambda self, blocking=False: held.remove(self) or destroy(self, blocking))
    docs = spark.createDataFrame([(i, f"made up text {i % 3} of a few words") for i in range(20)], "doc_id long, text string").coalesce(1)
    whole = language_model.train_masked_model(docs).network
    assert not held
    monkeypatch.setattr(language_model, "PART", 50)
    for a, b in zip(whole.weights + whole.met, (parts := language_model.train_masked_model(docs).network).weights + parts.met):
        assert np.allclose(a, b)


def test_probabilities_of_all_words_add_up_to_one():
    vocabulary = language_model.Vocabulary.of(np.arange(100) * 32)
    network = language_model.Network.untrained(vocabulary.first, np.arange(133, 0, -1))
    rng = np.random.default_rng(1)
    for _ in range(20):
        network.predict(rng.integers(0, 133, 500), learn=True)
    p = [np.exp(network.predict(np.array([5, 0, 9, k, 2, 120, 7])))[0] for k in range(1, 133)]
    assert np.isclose(sum(p), 1, atol=1e-4) and max(np.diff(vocabulary.first)) > 1


def test_network_learns_what_stands_around_a_word():
    vocabulary = language_model.Vocabulary.of(np.arange(8) * 32)
    network = language_model.Network.untrained(vocabulary.first, np.ones(41))
    seen = {(1, 2): [3] * 6, (2, 1): [4] * 2, (1, 1): [3, 4, 4, 4]}
    line = np.concatenate([[0, 0, 0, a, w, b] for (a, b), words in seen.items() for w in words] * 10 + [[0, 0, 0]])
    for _ in range(400):
        network.predict(line, learn=True)
    p = lambda a, w, b: np.exp(network.predict(np.array([0, 0, a, w, b, 0, 0])))[0]
    assert p(1, 3, 2) > 0.9 and p(2, 4, 1) > 0.9 and abs(p(1, 4, 1) - 0.75) < 0.1


def test_words_of_one_shape_and_frequency_differ_by_context(spark):
    pairs = [(f"{a}{b}left", f"{a}{b}best") for a in "bcdfghklmn" for b in "aeiou"]  # made up; all end in t and have six letters
    rng = random.Random(4)
    docs = spark.createDataFrame([(i, " ".join(w for p in rng.sample(pairs, 50) for w in p)) for i in range(400)], "doc_id long, text string")
    right, wrong = (" ".join(w for k, (a, _) in enumerate(pairs) for w in (a, pairs[(k + shift) % 50][1])) for shift in (0, 7))
    rows = spark.createDataFrame([(1, right), (2, wrong)], docs.schema)
    score = {r.doc_id: r.mean_log_likelihood for r in language_model.score_documents(rows, language_model.train_masked_model(docs)).collect()}
    assert score[1] > score[2] + 1
