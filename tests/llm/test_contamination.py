"""Containment search against a plain comparison, on texts made up for the test."""

import random
import re

from panelcast.llm import contamination


def plain_words(text):
    return re.findall(r"[0-9a-z\u0080-\U0010ffff]+", (text or "").lower())


def plain_shingles(text, size=5):
    words = plain_words(text)
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def test_every_contained_item_is_found(spark):
    rng = random.Random(1)
    prose = lambda n: " ".join(rng.choices([f"w{i}" for i in range(90)] + ["É", "中"], k=n))
    items = [prose(rng.randint(5, 60)) for _ in range(40)] + ["", None, "two words", "!!", "Two  words.", "w7", "É w1 w2"]
    items += items[:3]
    docs = [None, "", "two\nwords", "two words more"]
    for _ in range(150):
        words = rng.choice(items[:40]).upper().split()
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(len(words))] = "other"
        docs.append(prose(rng.randint(0, 300)) + ", " + ";\n".join(words) + " " + prose(rng.randint(0, 300)))
    table = spark.createDataFrame([(i, t, 0) for i, t in enumerate(docs)], "doc_id long, text string, item_id int")
    tests = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {(r.doc_id, r.item_id): (r.n_shared, r.n_items) for r in contamination.contained_items(table, tests).collect()}
    want, long_items = {}, set()
    for i, doc in enumerate(docs):
        for k, item in enumerate(items):
            s, own = plain_shingles(item), plain_shingles(doc, min(5, max(1, len(plain_words(item)))))
            if s and item not in items[:k] and len(s & own) >= 0.8 * len(s):
                want[i, k] = len(s & own), items.count(item)
                if len(plain_words(item)) >= 5 or plain_words(item) == plain_words(doc):
                    long_items.add(i)
    assert got == want and (2, 42) in got and (3, 42) in got
    copies = {(r.item_id, r.copy_of) for r in contamination.item_copies(tests).collect()}
    assert copies == {(len(items) - 3 + k, k) for k in range(3)}
    clean = contamination.without_items(table, tests)
    assert clean.columns == table.columns
    assert {r.doc_id for r in clean.collect()} == set(range(len(docs))) - long_items
    assert contamination.contained_items(table, tests.limit(0)).count() == contamination.contained_items(table.limit(0), tests).count() == 0
