"""Packing and token pieces on small rows made up for the tests."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from panelcast.llm.encoding import PieceEncoder, tokenizer_json
from panelcast.llm.packing import Capacities, best_fit, pack_documents

ODD = ["", None, "a  b\n\nc \n d\t e f　g h", "\n", "x \n y\n z", "don't  'll\n's <|endoftext|>", "a\x1c b\x85 c\x7f d", "the of and " * 900,
       "日本 語 \n 中", "c\ń", "x." * 2048]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_are_those_of_the_whole_text(name):
    import pyarrow as pa

    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    plain.encode_special_tokens = True
    rng = np.random.default_rng(5)
    signs = [" ", "\n", "\t", "a", "B", "é", "'s", "1", ".", " ", " ", "́", "|", "\x85", "中", "\r"]
    texts = ODD + ["".join(rng.choice(signs, rng.integers(0, 12))) for _ in range(3000)]
    ids, at = PieceEncoder(tokenizer_json(name), keep=50).encode(pa.array(texts), 7)
    for i, text in enumerate(texts):
        assert ids[at[i]:at[i + 1]].tolist() == plain.encode(text or "", add_special_tokens=False).ids + [7], repr(text)


def test_documents_are_packed_whole_and_without_gaps(spark):
    docs = spark.createDataFrame([(i, t, "x", 3) for i, t in enumerate(ODD * 6)] + [(None, "no id", "x", 3)], "doc_id long, text string, piece string, length int")
    rows = pack_documents(docs, tokenizer_json("byte_bpe_50k.json"), Capacities(tokens=512)).collect()
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    plain.encode_special_tokens = True
    sequences, by_doc = defaultdict(list), defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
        by_doc[r.doc_id].append(r)
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 512
    for i, text in enumerate(ODD * 6):
        ids = np.array(plain.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        parts = sorted(by_doc[i], key=lambda r: r.piece)
        assert [r.piece for r in parts] == list(range(len(parts))) and sum(r.length for r in parts) == len(ids)
        assert all(r.length == 512 for r in parts[1:])
        assert all(zlib.crc32(ids[r.start:r.start + r.length].tobytes()) == r.ids_crc32 for r in parts)
    assert len(sequences) <= -(-sum(r.length for r in rows) // 512) + 1
    assert pack_documents(docs.limit(0), tokenizer_json("byte_bpe_50k.json")).count() == 0


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_every_capacity_holds(rule):
    lengths = np.random.default_rng(1).integers(1, 90, 700)
    room = Capacities(tokens=100, documents=3, attention=6000, weights=(1, 1, 1), rule=rule)
    lengths = lengths[lengths ** 2 <= 6000]
    sequence, _ = best_fit(lengths, room)
    assert np.bincount(sequence, lengths).max() <= 100 and np.bincount(sequence).max() <= 3
    assert np.bincount(sequence, lengths.astype(float) ** 2).max() <= 6000
    with pytest.raises(ValueError):
        best_fit(np.array([101]), room)
