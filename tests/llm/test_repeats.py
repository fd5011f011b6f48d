"""Removal of repeated strings against a plain search, on small texts made up for the test."""

import random

import pytest

from panelcast.llm import repeats


def plain(texts, length=repeats.LENGTH):
    """Removed byte places by document, for documents in order."""
    seen, out = set(), {}
    for doc, text in texts:
        gone = set()
        for p in range(len(text) - length + 1):
            if text[p:p + length] in seen:
                gone.update(range(p, p + length))
            seen.add(text[p:p + length])
        out[doc] = gone
    return out


@pytest.mark.parametrize("held", [repeats.HELD_BYTES, 0])
def test_removed_bytes_match_a_plain_search(spark, monkeypatch, held):
    monkeypatch.setattr(repeats, "HELD_BYTES", held)  # with 0, all strings are dealt one by one
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdeé中", k=rng.randint(1, 7))) for _ in range(300)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    shared = [prose(40) for _ in range(4)]
    texts = ["", None, "x" * 99, "x" * 100, "x" * 101, "ab" * 400, "short", shared[0], shared[0], "z" + shared[0]]
    texts += [prose(rng.randint(0, 80)) + rng.choice(shared) + prose(rng.randint(0, 60)) for _ in range(60)]
    texts += [texts[20]] * 5 + [texts[30][:150] + texts[31][50:]]
    docs = spark.createDataFrame([(3 * i - 50, t, "a", 1) for i, t in enumerate(texts)], "doc_id long, text string, kept string, start int").repartition(7)
    want = plain([(3 * i - 50, (t or "").encode()) for i, t in enumerate(texts)])
    rows = repeats.measure_repeats(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = (texts[(r.doc_id + 50) // 3] or "").encode()
        gone = want[r.doc_id]
        assert bytes(r.kept) == bytes(b for i, b in enumerate(text) if i not in gone), r.doc_id
        assert (r.n_bytes, r.n_removed) == (len(text), len(gone))
        assert r.n_spans == sum(i - 1 not in gone for i in gone)
    assert repeats.measure_repeats(docs.limit(0)).count() == 0


def test_rows_without_an_id_of_their_own(spark):
    a, b = "one two three " * 9, "".join(random.Random(1).choices("abcdefgh", k=150))
    rows = repeats.measure_repeats(spark.createDataFrame([(None, b), (4, b), (5, a), (5, b + "!"), (5, a)], "doc_id long, text string")).collect()
    kept = sorted((r.doc_id or 0, r.n_removed) for r in rows)
    assert kept[:2] == [(0, 0), (4, 150)] and kept[2][1] == kept[3][1] and kept[4] == (5, 150)


def test_rows_keep_their_columns_and_valid_text(spark):
    text = "é" * 60 + "".join(random.Random(2).choices("abcdefgh", k=90))
    docs = spark.createDataFrame([(1, text, "a", 7), (2, "x" + text[1:], "b", 8), (3, None, "c", 9)], "doc_id long, text string, ranges string, doc int")
    rows = {r.doc_id: r for r in repeats.remove_repeats(docs).collect()}
    assert rows[1].text != text and set(rows[1].text) <= set(text)  # its run of one letter repeats
    assert (rows[2].text[0], rows[2].ranges, rows[2].doc) == ("x", "b", 8) and len(rows[2].text) < 10 and rows[3].text == ""


def test_no_task_holds_all_strings_around_a_common_phrase(spark, monkeypatch):
    monkeypatch.setattr(repeats, "HELD_BYTES", 100_000)
    monkeypatch.setattr(repeats, "sort_buckets", lambda batches: (b.slice(0, 1 // (b.num_rows == 0)) for b in batches))  # fails on any row
    rng = random.Random(5)
    value = lambda: "".join(rng.choices("0123456789", k=60))
    docs = spark.createDataFrame([(i, value() + " is the value that was read at " + value()) for i in range(3000)], "doc_id long, text string")
    assert {r.n_removed for r in repeats.measure_repeats(docs).collect()} == {0}
