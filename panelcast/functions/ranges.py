"""Statistics of many ranges of an array at once, at a cost that hardly grows with their lengths.

A range is put together from blocks of 1, 2, 4, ... neighbouring values, at most one of each size. No total is
subtracted from another, so large values elsewhere leave no trace in a range, and its result depends on nothing
but its own values. Quantiles descend through the bits of the values' ranks and count, at each bit, how many
values of the range lie on either side.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np

# What is merged has several parts, each an array with one row per value or block.
Parts = tuple[np.ndarray, ...]


def merge_ranges(values: Parts, empty: Sequence[float], merge: Callable[[Parts, Parts], Parts], lo: np.ndarray, hi: np.ndarray) -> Parts:
    """``merge`` over the values ``lo`` to ``hi`` (exclusive) of each range; ``empty`` is merged with no effect."""
    length, at = hi - lo, lo.copy()
    out = tuple(np.full((len(lo), *v.shape[1:]), e, v.dtype) for v, e in zip(values, empty))
    blocks, size, longest = values, 1, length.max(initial=0)
    while size <= longest:
        some = np.flatnonzero(length & size)
        for o, merged in zip(out, merge(tuple(o[some] for o in out), tuple(b[at[some]] for b in blocks))):
            o[some] = merged
        at[some] += size
        blocks = merge(tuple(b[:-size] for b in blocks), tuple(b[size:] for b in blocks))
        size *= 2
    return out


def _merge_moments(a: Parts, b: Parts) -> Parts:
    """Count, mean and sum of squared distances from the mean."""
    (n_a, mean_a, apart_a), (n_b, mean_b, apart_b) = a, b
    n, away = n_a + n_b, mean_b - mean_a
    share = n_b / np.maximum(n, 1)
    gap = np.where((n_a > 0) & (n_b > 0), away, 0)
    return n, mean_a + away * share, apart_a + apart_b + gap * gap * n_a * share


def range_statistic(kind: str, x: np.ndarray, known: np.ndarray, lo: np.ndarray, hi: np.ndarray) -> np.ndarray:
    """``sum``, ``count``, ``min``, ``max`` or ``var`` (over the count) of the ``known`` values of each range.

    ``x`` has a row for each value and may have several columns. A range without known values gives 0 for sums,
    counts and variances; for the other two the result is not defined. NaN is the largest number.
    """
    if kind == "count":
        return merge_ranges((known.astype(np.int64),), (0,), lambda a, b: (a[0] + b[0],), lo, hi)[0]
    if kind == "var":
        n, _, apart = merge_ranges((known.astype(float), np.where(known, x, 0), np.zeros(x.shape)), (0, 0, 0), _merge_moments, lo, hi)
        return apart / np.maximum(n, 1)
    neutral, join = {"sum": (0.0, np.add), "min": (np.nan, np.fmin), "max": (-np.inf, np.maximum)}[kind]
    return merge_ranges((np.where(known, x, neutral),), (neutral,), lambda a, b: (join(a[0], b[0]),), lo, hi)[0]


def range_quantiles(x: np.ndarray, lo: np.ndarray, hi: np.ndarray, q: np.ndarray) -> np.ndarray:
    """The interpolated quantile ``q`` of each range; NaN for an empty one."""
    if not len(x):
        return np.full(len(lo), np.nan)
    order = np.argsort(x, kind="stable")
    ranks = np.empty(len(x), np.int64)
    ranks[order] = np.arange(len(x))
    place = q * np.maximum(hi - lo - 1, 0)
    below = np.floor(place).astype(np.int64)
    nth = np.concatenate([below, np.ceil(place).astype(np.int64)])
    a, b, found = np.tile(lo, 2), np.tile(hi, 2), np.zeros(2 * len(lo), np.int64)
    for bit in reversed(range(int(len(x) - 1).bit_length())):
        upper = (ranks >> bit & 1).astype(bool)
        lower_before = np.concatenate([[0], np.cumsum(~upper)])
        lower_a, lower_b = lower_before[a], lower_before[b]
        up = nth >= lower_b - lower_a
        found += up << bit
        nth = np.where(up, nth - (lower_b - lower_a), nth)
        a = np.where(up, lower_before[-1] + a - lower_a, lower_a)
        b = np.where(up, lower_before[-1] + b - lower_b, lower_b)
        ranks = np.concatenate([ranks[~upper], ranks[upper]])
    low, high = x[order[np.minimum(found, len(x) - 1)]].reshape(2, -1)
    part = place - below
    return np.where(hi > lo, np.where(part > 0, low * (1 - part) + high * part, low), np.nan)
