"""Minimal perfect hashing: each of m known keys gets a slot of its own from 0 to m - 1.

Keys are dealt over a row of bits; those that land alone set their bit and are done, the others are dealt over
the next, shorter row with another hash. A key's slot is the number of bits set before its own. The bits take
about three for each key, whatever the keys are.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from panelcast.llm.textbytes import STEP, mix

WORD = 64


def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    seed = np.uint64((level + 1) * 0xC2B2AE3D27D4EB4F % 2 ** 64)
    return (mix(keys.astype(np.uint64) * STEP + seed) % np.uint64(size)).astype(np.int64)


@dataclass(frozen=True)
class PerfectHash:
    """``sizes`` holds the number of bits of each level, ``words`` the bits of all levels in order."""

    sizes: list[int]
    words: np.ndarray
    before: np.ndarray

    @classmethod
    def of(cls, sizes: list[int], words: np.ndarray) -> PerfectHash:
        set_bits = np.bitwise_count(words).astype(np.int64)
        return cls(list(sizes), words, np.cumsum(set_bits) - set_bits)

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        left, sizes, levels = np.unique(keys), [], []
        while len(left):
            size = WORD * (1 + len(left) * 5 // 4 // WORD)
            at = _places(left, len(sizes), size)
            alone = np.bincount(at, minlength=size) == 1
            levels.append(np.packbits(alone, bitorder="little").view("<u8"))
            sizes.append(size)
            left = left[~alone[at]]
        return cls.of(sizes, np.concatenate(levels) if levels else np.zeros(0, "<u8"))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Slot of each key. A key that was not among those given has any slot, or -1."""
        out = np.full(len(keys), -1)
        left, start = np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            at = _places(keys[left], level, size) + start
            word, bit = self.words[at // WORD], (at % WORD).astype(np.uint64)
            here = (word >> bit) & np.uint64(1) == 1
            lower = word[here] & ((np.uint64(1) << bit[here]) - np.uint64(1))
            out[left[here]] = self.before[at[here] // WORD] + np.bitwise_count(lower)
            left, start = left[~here], start + size
        return out
