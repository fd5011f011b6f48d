"""Token ids of whole texts, by the ``tokenizers`` library, with each distinct piece encoded once.

Texts repeat most of their words, while a BPE encoder works each one out anew. Texts are cut where
every tokenizer of the supported kinds starts a new token anyway: before a space or line break that
follows a character other than white space, around a single line break, and between a letter or digit
and a mark such as a comma. The pieces are encoded one by one, so the ids of a text are those of its pieces in order, and a piece that a Python worker
has met before costs a lookup.
"""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from panelcast.llm.textbytes import flat_texts, slices, spread, worker_state

SPACE, BREAK = 0x20, 0x0A
ALPHANUMERIC = np.array([b < 0x80 and chr(b).isalnum() for b in range(256)])
MARK = np.array([SPACE < b < 0x7F and not chr(b).isalnum() for b in range(256)])


def piece_offsets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Offsets at which the texts can be cut without changing any token, text starts included.

    The byte before a cut ends a character that is surely not white space: printable ASCII, or a
    character of more bytes other than those among which Unicode has white space.
    """
    n = len(data)
    if not n:
        return offsets[:1]
    blank = (data == SPACE) | (data == BREAK)
    solid = (data > SPACE) & (data != 0x7F)
    high = np.flatnonzero(data >= 0x80)
    before = data[np.maximum(high - 1, 0)]
    lead3 = data[np.maximum(high - 2, 0)]
    solid[high[((before == 0xC2) & ((data[high] == 0x85) | (data[high] == 0xA0))) | ((lead3 >= 0xE1) & (lead3 <= 0xE3))]] = False
    cut = np.zeros(n + 1, bool)
    cut[1:n] = blank[1:] & solid[:-1]
    # A mark never shares a token with a letter or digit before it, so "word," needs no entry beside "word".
    alphanumeric = ALPHANUMERIC[data]
    alphanumeric[high[(before == 0xC3) & (data[high] != 0x97) & (data[high] != 0xB7)]] = True  # letters with accents
    cut[1:n] |= alphanumeric[:-1] & MARK[data[1:]]
    # A lone line break between two other characters is a token of its own.
    if n > 2:
        lone = (data[1:-1] == BREAK) & solid[:-2] & (data[2:] > SPACE) & (data[2:] < 0x7F)
        cut[2:n] |= lone
    cut[offsets] = True
    return np.flatnonzero(cut)


class PieceEncoder:
    """Encodes texts with one tokenizer and remembers up to ``keep`` pieces."""

    def __init__(self, tokenizer_json: str, keep: int = 1_000_000):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.keep = keep
        self.known: dict[bytes, bytes] = {}

    def _encode_joined(self, texts: list[str]) -> list[bytes]:
        """Ids of pieces without inner white space, encoded as lines of one text.

        A call costs more than a short piece, so many share one; a token belongs to the line in
        which it starts, and tokens of the line breaks themselves are left out.
        """
        coded = self.tokenizer.encode("\n".join(texts), add_special_tokens=False)
        ids = np.array(coded.ids, "<u4")
        at = np.fromiter((x[0] for x in coded.offsets), np.int64, len(ids))
        ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1) - 1
        line = np.searchsorted(ends, at)
        own = at != ends[np.minimum(line, len(ends) - 1)]
        ids, line = ids[own], line[own]
        cut = np.searchsorted(line, np.arange(len(texts) + 1)) * 4
        raw = ids.tobytes()
        return [raw[a:b] for a, b in zip(cut[:-1].tolist(), cut[1:].tolist())]

    def _ids(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of each piece as little-endian 32-bit integers."""
        known = self.known
        found = [known.get(p) for p in pieces]
        new = [i for i, x in enumerate(found) if x is None]
        simple, other = [], []
        for i in new:
            text = pieces[i].decode()
            bare = text[1:] if text[0] == " " else text
            (simple if bare.split() == [bare] else other).append((i, text))
        for at in range(0, len(simple), 200):
            part = simple[at:at + 200]
            for (i, _), ids in zip(part, self._encode_joined([x for _, x in part])):
                found[i] = ids
        for i, text in other:
            found[i] = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        for i in new[:max(0, self.keep - len(known))]:
            known[pieces[i]] = found[i]
        return found

    def encode(self, column: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each followed by ``end_id``, and the offsets of the texts in them."""
        data, offsets = flat_texts(column)
        cuts = piece_offsets(data, offsets)
        if len(cuts) < 2:
            return np.full(len(column), end_id, "<u4"), np.arange(len(column) + 1, dtype=np.int64)
        pieces = slices(data, cuts).dictionary_encode()
        coded = self._ids(pieces.dictionary.to_pylist())
        lengths = np.fromiter(map(len, coded), np.int64, len(coded)) // 4
        starts = np.cumsum(lengths) - lengths
        pool = np.frombuffer(b"".join(coded), "<u4")
        kind = pieces.indices.to_numpy(zero_copy_only=False)
        ids = pool[spread(starts[kind], lengths[kind])]
        before = np.concatenate([[0], np.cumsum(lengths[kind])])
        ends = before[np.searchsorted(cuts, offsets)]
        out = np.insert(ids, ends[1:], np.uint32(end_id)) if len(column) else ids
        return out.astype("<u4", copy=False), ends + np.arange(len(offsets))


def tokenizer_json(name: str, folder: str | None = None) -> str:
    """Text of a tokenizer file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def encoder(text: str) -> PieceEncoder:
    """This Python worker's encoder for the tokenizer whose file has this text."""
    return worker_state(("encoder", hashlib.sha1(text.encode()).hexdigest()), lambda: PieceEncoder(text))
