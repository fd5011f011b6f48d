"""Token files against plain encoding, on texts made up for the test."""

import os
import random

import numpy as np
from tokenizers import Tokenizer

from panelcast.llm import token_files
from panelcast.llm.encoding import tokenizer_json
from panelcast.llm.storage import store


def test_blocks_hold_any_ids():
    rng = np.random.default_rng(1)
    cases = [np.zeros(0), np.zeros(5), [2 ** 32 - 1], [0, 2 ** 32 - 1], np.full(3000, 7), rng.integers(0, 2 ** 32, 2500), rng.integers(0, 50, 1024)]
    few_wide = rng.integers(100, 200, 5000)
    few_wide[::97] = rng.integers(0, 2 ** 32, len(few_wide[::97]))
    for ids in [*cases, few_wide]:
        ids = np.array(ids, np.uint32)
        data, starts = token_files.encode_blocks(ids)
        blocks = [token_files.decode_block(np.frombuffer(data, np.uint8), s) for s in starts]
        assert len(blocks) == -(-len(ids) // token_files.BLOCK)
        assert np.array_equal(np.concatenate([*blocks, np.zeros(0, np.uint32)]), ids)
    # Outliers don't widen the other ids: 7 bits each, not 32.
    assert len(token_files.encode_blocks(few_wide)[0]) < 5000 * 1.2


def test_documents_read_back_as_encoded(spark):
    rng = random.Random(2)
    words = ["the", "Straße", "中文", "x1,", "<|endoftext|>", "\n\n", "  ", " ", "🙂"]
    texts = [None, "", " ", "a" * 3000] + [" ".join(rng.choices(words, k=rng.randint(1, 80))) for _ in range(60)]
    texts.append(" ".join(rng.choices(words, k=120_000)))
    ids = [None, 5, 5, -3, *range(100, 100 + len(texts) - 4)]
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in zip(ids, texts)], "doc_id long, text string, start long, blocks string").repartition(5)
    runs = store(token_files.encode_runs(docs, tokenizer_json("word_bpe_49k.json"), end_id=1, run_ids=500), "runs")
    assert runs.count() > 5
    got = sorted(token_files.read_documents(runs).collect(), key=lambda r: (r.start, r.n_tokens))

    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    plain.encode_special_tokens = True
    want = {i: [] for i in ids}
    for i, text in zip(ids, texts):
        want[i].append(plain.encode(text or "", add_special_tokens=False).ids + [1])
    assert [r.doc_id for r in got] == sorted(ids, key=lambda i: (i is not None, i))
    begin = 0
    for r in got:
        own = np.frombuffer(r.ids, "<u4").tolist()
        assert r.start == begin and r.n_tokens == len(own)
        want[r.doc_id].remove(own)
        begin += len(own)
    assert not any(want.values())
    assert token_files.read_documents(token_files.encode_runs(docs.limit(0), tokenizer_json("word_bpe_49k.json"), 1)).count() == 0
