"""Personal data against Python's own regular expressions. All addresses and numbers are made up for the tests."""

import hashlib
import random
import re

from panelcast.llm import private_data

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(number):
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(number))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def valid(kind, match):
    number = re.sub("[^0-9]", "", match)
    return {"email": True, "ip": all(int(p) < 256 for p in match.split(".")) if kind == "ip" else None,
            "card": 16 <= len(number) <= 19 and luhn(number), "phone": 8 <= len(number) <= 15}[kind]


def plain_spans(text):
    return [(k, m.start(), m.end()) for k, p in PLAIN.items() for m in re.finditer(p, text or "") if valid(k, m.group())]


def listed(found):
    return ",".join(f"{k}:{s}:{e}" for k, s, e in found)


def test_exact_spans_match_a_plain_search(spark):
    rng = random.Random(4)
    texts = [None, "", "é🎉 a.b@c-d.ef é 1.2.3.4.5.6.7.8 256.1.1.1 001.02.0003.4", "4111 1111 1111 1111 and 4111-1111-1111-1112, +1 (555) 010-9999.",
             "a@b.c_d@e.f a@@b.c x@y", "+1" + " " * 30_000, "7" * 40_000, "a" * 40_000, "9.9.9.9 " * 3000, "+49 30 1234567, " * 600, "((((" * 5000]
    texts += ["".join(rng.choices(["1", "25", "4111111111111111", ".", "@", "a", " ", "-", "+", "(", ")", "é", "_", "\n"], k=60)) for _ in range(1500)]
    rows = spark.createDataFrame([(i, t, 3) for i, t in enumerate(texts)], "doc_id long, text string, n_ip int").repartition(8)
    for r in private_data.private_spans(rows).collect():
        want = plain_spans(texts[r.doc_id])
        assert r.base_sha256 == hashlib.sha256(listed(want).encode()).hexdigest(), texts[r.doc_id][:200]
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(sum(k == kind for k, *_ in want) for kind in PLAIN)
        assert {listed([s]) for s in want} <= set(r.spans.split(","))


def test_the_model_adds_numbers_and_addresses_that_no_exact_check_covers(spark):
    rng = random.Random(2)
    digits = lambda n: "".join(rng.choices("0123456789", k=n))
    texts = []
    for i in range(2000):
        area, a, b = digits(3), digits(3), digits(4)
        texts.append([f"please call +1 ({area}) {a}-{b} today", f"order 20{digits(2)}-0{rng.randint(1, 9)}-{rng.randint(10, 28)} no {digits(9)} shipped",
                      f"mail to u{a}@host{area}.example.org now", f"size {digits(2)}x{digits(2)} at {digits(1)}.{digits(2)}"][i % 4])
    new = ["please call 1 (555) 010-9999 today", "mail to u123 (at) host555.example (dot) org now", "order 2024-03-12 no 123456789 shipped"]
    rows = spark.createDataFrame(list(enumerate(texts + new)), "doc_id long, text string")
    got = {r.doc_id: r.spans for r in private_data.private_spans(rows).collect()}
    assert got[2000] == "phone:12:28"
    assert got[2001] == "email:8:43"
    assert got[2002] == ""
    assert all(got[i] == listed(plain_spans(t)) for i, t in enumerate(texts))


def test_tables_without_spans(spark):
    assert private_data.private_spans(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    r = private_data.private_spans(spark.createDataFrame([(None, "none here")], "doc_id long, text string")).first()
    assert (r.doc_id, r.spans, r.n_email) == (None, "", 0)


def test_the_model_learns_from_every_text(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(private_data, "fit_redactor", lambda found: seen.append(found.count()) or private_data.Redactor())
    private_data.private_spans(spark.range(110_000).selectExpr("id as doc_id", "concat('number ', id) as text"))
    assert seen == [110_000]
