"""UTF-8 texts of an Arrow batch as one flat byte buffer, and state that outlives a task."""

from __future__ import annotations

import sys
import types
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa


def flat_texts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts of a STRING column, and the offsets at which each text starts.

    ``offsets`` has one entry more than there are texts. A null text is an empty one.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    if data is None or at[-1] == at[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def slices(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The pieces of ``data`` between neighbouring offsets, as an Arrow array of bytes."""
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(offsets) - 1,
        [None, pa.py_buffer(np.ascontiguousarray(offsets, np.int64)), pa.py_buffer(np.ascontiguousarray(data))])


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of the ranges ``[start, start + length)``, one range after the other."""
    total = int(lengths.sum())
    if not total:
        return np.zeros(0, np.int64)
    full = lengths > 0
    starts, lengths = starts[full], lengths[full]
    step = np.ones(total, np.int64)
    step[0] = starts[0]
    step[np.cumsum(lengths)[:-1]] = starts[1:] - (starts[:-1] + lengths[:-1] - 1)
    return np.cumsum(step)


def worker_state(key: Any, build: Callable[[], Any]) -> Any:
    """What ``build`` returns, made once in each Python worker and kept between its tasks."""
    home = sys.modules.setdefault("_worker_state", types.ModuleType("_worker_state"))
    kept = home.__dict__.setdefault("kept", {})
    if key not in kept:
        kept[key] = build()
    return kept[key]


STEP = np.uint64(0x9E3779B97F4A7C15)
BYTE_VALUES = np.random.default_rng(7).integers(0, 2 ** 63, 256, dtype=np.uint64) * 2 + 1


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class RangeHashes:
    """64-bit hashes of any byte range of ``data``, equal for equal bytes wherever they stand.

    Prefix sums of byte values times powers of an odd number give the hash of a range as a
    difference, which the inverse power brings to a common origin.
    """

    def __init__(self, data: np.ndarray):
        n = len(data) + 1
        kept = worker_state("powers", dict)
        if len(kept.get("up", ())) < n:
            room = max(n, 1 << 20)
            for name, base in (("up", int(STEP)), ("down", pow(int(STEP), -1, 2 ** 64))):
                powers = np.full(room, base, np.uint64)
                powers[0] = 1
                kept[name] = np.multiply.accumulate(powers)
        self.down = kept["down"]
        self.sums = np.zeros(n, np.uint64)
        np.cumsum(BYTE_VALUES[data] * kept["up"][:n - 1], out=self.sums[1:])

    def windows(self, width: int) -> np.ndarray:
        """Hash of the ``width`` bytes at every place that has so many after it."""
        n = max(0, len(self.sums) - width)
        return mix((self.sums[width:] - self.sums[:n]) * self.down[:n])

    def ranges(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.down[start])


def text_slices(batches: Iterator[pa.RecordBatch], column: str, most: int) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with about ``most`` bytes of text, more only if one text has more."""
    for batch in batches:
        at = flat_texts(batch.column(column))[1]
        begin = 0
        while begin < batch.num_rows:
            end = max(begin + 1, int(np.searchsorted(at, at[begin] + most, "right")) - 1)
            yield batch.slice(begin, end - begin)
            begin = end


def word_spans(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word, and its text's number. ``inside`` marks the byte values of words."""
    in_word = np.zeros(len(data) + 2, bool)
    in_word[1:-1] = inside[data]
    begins = in_word[1:-1] & ~in_word[:-2]
    ends = in_word[1:-1] & ~in_word[2:]
    first = offsets[:-1][np.diff(offsets) > 0]
    begins[first] = in_word[first + 1]
    last = offsets[1:][np.diff(offsets) > 0] - 1
    ends[last] = in_word[last + 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return start, end, np.repeat(np.arange(len(offsets) - 1), np.diff(np.searchsorted(start, offsets)))
