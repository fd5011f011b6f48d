"""SimHash groups against a plain comparison of all pairs, on texts made up for the test."""

import random
import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

from panelcast.llm import simhash
from panelcast.llm.components import connected_components


def plain_fingerprint(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(ids, bits, radius=2):
    group = list(range(len(ids)))
    for i in range(len(ids)):
        for j in range(i):
            if (bits[i] ^ bits[j]).bit_count() <= radius and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    return {ids[i]: min(ids[j] for j in range(len(ids)) if group[j] == group[i]) for i in range(len(ids))}


def test_groups_match_a_comparison_of_all_pairs(spark):
    rng = random.Random(2)
    base = [" ".join(rng.choices(["Alpha", "beta", "é", "中", "D", "fox", "gnu"], k=300)) for _ in range(6)]
    texts = [None, "", " \t", "one", "one  TWO", "One two three", "É a b", "\x1cx\x1c y z"] + base
    for _ in range(80):
        words = rng.choice(base).split()
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(300)] = "new"
        texts.append(" ".join(words))
    ids = [7 * i - 30 for i in range(len(texts))]
    docs = spark.createDataFrame([(i, t, 5) for i, t in zip(ids, texts)], "doc_id long, text string, bits int")
    rows = simhash.near_duplicates(docs).collect()
    bits = [plain_fingerprint(t) for t in texts]
    assert {r.doc_id: r.fingerprint for r in rows} == {i: f"{b:016x}" for i, b in zip(ids, bits)}
    assert {r.doc_id: r.component_id for r in rows} == plain_groups(ids, bits)
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_tree_search_finds_all_near_values():
    rng = np.random.default_rng(4)
    values = np.unique(rng.integers(0, 1 << 12, 600).astype(np.uint64))
    found = {(int(v), q) for v, near in simhash.BKTree(values).search(values, 2) for q in near.tolist()}
    assert found == {(a, b) for a in values.tolist() for b in values.tolist() if (a ^ b).bit_count() <= 2}


def test_components_of_chains_and_stars(spark):
    chain = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    star = spark.range(1000, 1300).select(F.lit(5000).cast("long").alias("a"), F.col("id").alias("b"))
    rows = {r.node: r.root for r in connected_components(chain.union(star).union(chain)).collect()}
    assert len(rows) == 502 and {rows[i] for i in range(201)} == {0} and rows[5000] == rows[1299] == 1000
