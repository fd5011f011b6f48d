"""Token alignment against a plain computation with both tokenizers, on texts made up for the tests."""

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from panelcast.llm import token_alignment
from panelcast.llm.perfect_hash import PerfectHash

TEXTS = [None, "", " ", "a", "Hello  world,\n\n it's unbelievable — naïve café x.", "Hello world", "Hello world", "déjà vu 12345 €uro 東京 タワー 🎉🎉 x",
         "<s> <|endoftext|> </s> <0x41> <unk>", "a▁b", "tab\tand\r\nbreak\x0b\x00 end ", "\n\nlead", "supercalifragilistic" * 40,
         "internationalization " * 300, " ".join(f"w{i}x" for i in range(500))]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/byte_bpe_50k.json", encoding="utf-8") as a, open(f"{folder}/piece_bpe_32k.model", "rb") as b:
        return a.read(), b.read()


def plain(texts, byte_bpe, piece_bpe):
    a, b = Tokenizer.from_str(byte_bpe), SentencePieceProcessor(model_proto=piece_bpe)
    a.encode_special_tokens = True
    symbols = token_alignment.byte_symbols()
    docs = []
    for text in texts:
        ids = [a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)] if text else [[], []]
        tokens = [[bytes(symbols[c] for c in a.id_to_token(i)) for i in ids[0]],
                  [bytes([int(b.id_to_piece(i)[3:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids[1]]]
        if not text or any(b"".join(t) != (" " + text).encode() for t in tokens):
            docs.append(None)
            continue
        spans = []
        for side, t in zip(ids, tokens):
            ends = np.cumsum([len(x) for x in t]).tolist()
            spans.append(list(zip(side, [0] + ends, ends)))
        links = [(i, j) for i, s, e in spans[0] for j, u, v in spans[1] if s < v and u < e]
        common = sorted({e for *_, e in spans[0]} & {e for *_, e in spans[1]})
        groups = [",".join(str(i) for i, _, e in spans[0] if low < e <= high) + "|" + ",".join(str(i) for i, _, e in spans[1] if low < e <= high)
                  for low, high in zip([0] + common, common)]
        docs.append((len(ids[0]), len(ids[1]), groups, links))
    return docs


@pytest.mark.parametrize("shard,block", [(100_000, 4_000_000), (50, 400)])
def test_alignment_matches_a_plain_computation(spark, files, monkeypatch, shard, block):
    monkeypatch.setattr(token_alignment, "SHARD_PAIRS", shard)
    monkeypatch.setattr(token_alignment, "BLOCK_PAIRS", block)
    docs = plain(TEXTS, *files)
    count, best = Counter(p for d in docs if d for p in set(d[3])), defaultdict(int)
    for (i, _), n in count.items():
        best[i] = max(best[i], n)
    rows = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, n_a int").repartition(4)
    got = {r.doc_id: r for r in token_alignment.align_tokens(rows, *files).collect()}
    assert len(got) == len(TEXTS)
    for i, d in enumerate(docs):
        want = (0, 0, 0, 0, 0, 0, "") if d is None else (
            d[0], d[1], len(d[2]), len(d[3]), sum(count[p] == best[p[0]] for p in d[3]), sum(count[p] for p in d[3]),
            hashlib.sha256(";".join(d[2]).encode()).hexdigest())
        assert tuple(got[i])[1:] == want, TEXTS[i]


def test_a_word_that_is_not_given_back_spoils_no_other(files):
    aligner = token_alignment.Aligner(*files)
    texts = pa.array(["plain words", "a▁b", "more of them", "x▁▁y and the rest"])
    assert aligner.sound_texts(*aligner.words(texts)).tolist() == [True, False, True, False]
    together = [aligner.groups[w] for w in aligner.words(texts)[0]]
    aligner.forget()
    alone = [aligner.groups[w] for t in texts for w in aligner.words(pa.array([t]))[0]]
    assert together == alone


def test_a_table_without_texts(spark, files):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment.align_tokens(empty, *files).count() == 0
    nulls = spark.createDataFrame([(None, None), (1, "")], "doc_id long, text string")
    assert [r.n_a for r in token_alignment.align_tokens(nulls, *files).collect()] == [0, 0]


def test_perfect_hash_gives_each_key_its_own_slot():
    rng = np.random.default_rng(5)
    for n in (0, 1, 2, 1000, 50_000):
        keys = rng.choice(10 ** 9, n, replace=False)
        found = PerfectHash.build(keys)
        assert sorted(found.slots(keys).tolist()) == list(range(n))
        assert len(found.words) * 64 < 4 * n + 2000
        if n > 1:
            assert np.isin(found.slots(keys + 10 ** 9), np.arange(-1, n)).all()
