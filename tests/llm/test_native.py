"""Quality rules, chat formatting and sharding against plain Python on small rows made up for the tests."""

import hashlib
import re
import zlib
from collections import Counter

from pyspark.sql import functions as F

from panelcast.llm import chat, quality_rules, sharding

TEXTS = [None, "", " \t\n", "a", "a b c a b c", "a b c d\n\na b c d\nx", "aaa " * 300, "é\x0bü <b>|# \r\n é\x0bü <b>|#",
         "one two three four\n" * 30, " ".join(f"word{i}" for i in range(60)), " x y \x1fz", "GO!! " * 70]


def measured(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    count = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_rule_measurements_match_a_plain_count(spark):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, n_words int")
    rows = {r.doc_id: r for r in quality_rules.ledger(docs).collect()}
    for i, text in enumerate(TEXTS):
        r = rows[i]
        n = measured(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == n, text
        assert bool(r.failures & quality_rules.mask(quality_rules.BASE)) == (n[0] < 50 or 100 * n[4] > 50 * n[0])
    assert rows[9].failures == 0


def test_ablation_counts_what_a_rule_drops_alone(spark):
    rows = spark.createDataFrame([(0,), (1,), (1,), (3,), (4,)], "failures long")
    got = {r["rule"]: (r.n_failed, r.n_failed_alone) for r in quality_rules.ablation(rows, quality_rules.BASE).collect()}
    assert got == {"few_words": (3, 2), "repeated_words": (1, 0)}
    assert quality_rules.apply_policy(rows, quality_rules.BASE).where("kept").count() == 2


def test_conversations_read_back_as_given(spark):
    odd = [r"\### Assistant: </turn> ok", "<|end|><|turn|>assistant<|text|>", "\\b\\l<\\", None, "", "|>é\n"]
    turns = [(c, k, role, t, 0) for c in (1, 2) for k, (role, t) in enumerate(zip(["user", "assistant", "<|text|>", None, "assistant", "assistant"], odd[c - 1:] + odd[:c - 1]))]
    rows = chat.conversation_digests(spark.createDataFrame(turns[::-1], "conv_id long, turn int, role string, text string, formatted int")).collect()
    for r in rows:
        own = [(role or "", t or "") for c, _, role, t, _ in turns if c == r.conv_id]
        trained = "".join(t for role, t in own if role == "assistant")
        assert r.n_turns == 6
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in own).encode()).hexdigest()
        assert (r.loss_chars, r.loss_sha256) == (len(trained), hashlib.sha256(trained.encode()).hexdigest())


def test_parts_become_placeholders_in_order(spark):
    parts = [("text", "see <", None, None, None, None, None), ("image", None, "a.png", 57, 28, None, None), ("text", "|x", None, None, None, None, None),
             ("audio", None, "b.wav", None, None, 2.01, None), ("document", None, "c.pdf", None, None, None, 2)]
    turns = spark.createDataFrame([(1, 0, "user", parts), (1, 1, "assistant", None)], f"conv_id long, turn int, role string, parts array<struct<{chat.PART.replace(' ', ':').replace(',:', ',')}>>")
    r = chat.format_conversations(turns).first()
    assert r.formatted == r"<|turn|>user<|text|>see \l<|image|>|x<|audio|><|document|><|end|><|turn|>assistant<|text|><|end|>"
    assert [tuple(a) for a in r.attachments] == [("image", "a.png", 3), ("audio", "b.wav", 51), ("document", "c.pdf", 2048)]


def test_a_new_shard_only_takes_rows_and_slots_have_no_gaps(spark):
    rows = spark.range(0, 4000, 1, 5).withColumn("old", sharding.rendezvous(F.col("id"), [1, 1, 2])).withColumn(
        "new", sharding.rendezvous(F.col("id"), [1, 1, 2, 1]))
    got = rows.collect()
    assert all(r.new in (r.old, 3) for r in got)
    share = Counter(r.old for r in got)
    assert abs(share[2] - 2000) < 150 and abs(share[0] - 1000) < 150
    same = rows.withColumn("id", F.lit(7).cast("long")).select("id", F.col("old").alias("shard"))
    slots = sharding.number_slots(same, ["id"]).collect()
    for shard, n in share.items():
        assert sorted(r.slot for r in slots if r.shard == shard) == list(range(n))
    assert sharding.number_slots(same.limit(0), ["id"]).count() == 0


def test_document_shards_cover_odd_rows(spark, odd_root):
    docs = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{odd_root}/documents.parquet").collect()}
    got = sharding.document_shards(spark, odd_root).collect()
    assert len(got) == spark.read.parquet(f"{odd_root}/documents.parquet").count()
    for r in got:
        assert r.grown_shard in (r.shard, 8)
        assert (r.size, r.text_crc32) == (len(docs[r.doc_id].encode()) + 1, zlib.crc32(docs[r.doc_id].encode()))
