"""Interpolated Kneser-Ney models of several classes at once, kept in sorted hash arrays.

A symbol takes ``bits`` bits, and an n-gram packs its symbols into 64 bits, the
newest lowest. So the context of an n-gram is a shift, and the next shorter
n-gram a mask. For every n-gram seen in any class, a row holds its
log-probability under each class. Below single symbols all classes share one
distribution, from their pooled counts. N-grams rarer than ``least`` in all
classes together tell nothing about a class: they count for the shared
distribution alone.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

from pedalflow.llm.word_hashes import mix


class SortedHashes:
    """Finds 64-bit keys in an array sorted by their hashes, from the bucket that a hash's first bits name."""

    def __init__(self, keys: np.ndarray):
        hashes = mix(keys)
        self.order = np.argsort(hashes)
        self.shift = np.uint64(64 - max(1, int(len(keys)).bit_length() + 1))
        buckets = np.arange((1 << (64 - int(self.shift))) + 1, dtype=np.uint64)
        self.first = np.searchsorted(hashes[self.order], buckets[:-1] << self.shift).astype(np.int32)
        self.hashes = np.append(hashes[self.order], np.uint64(0))  # one more, so that reading behind the end is safe
        self.size = len(keys)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Place of each key in hash order, or -1."""
        wanted = mix(keys)
        at = self.first[wanted >> self.shift]
        left = np.flatnonzero((self.hashes[at] < wanted) & (at < self.size))
        while len(left):
            at[left] += 1
            now = at[left]
            left = left[(self.hashes[now] < wanted[left]) & (now < self.size)]
        return np.where((self.hashes[at] == wanted) & (at < self.size), at, -1)


def count_grams(parts: Iterable[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of all parts with their counts. One part is held at a time."""
    keys, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    for part in parts:
        found, n = np.unique(part, return_counts=True)
        merged, at = np.unique(np.concatenate([keys, found]), return_inverse=True)
        keys, counts = merged, np.bincount(at, np.concatenate([counts, n]), len(merged)).astype(np.int64)
    return keys, counts


class _Level:
    """The distinct n-grams of one length, and for each class only those that it has, with their counts."""

    def __init__(self, keys: np.ndarray, cells: list[tuple[np.ndarray, np.ndarray]]):
        self.keys, self.cells = keys, cells

    def shorter(self, mask: np.uint64) -> _Level:
        """The n-grams without their first symbol, each counted once for every longer one that a class has."""
        keys, suffix = np.unique(self.keys & mask, return_inverse=True)
        return _Level(keys, [np.unique(suffix[own], return_counts=True) for own, _ in self.cells])

    def pooled(self) -> np.ndarray:
        counts = np.zeros(len(self.keys))
        for own, n in self.cells:
            counts[own] += n
        return counts


class KneserNey:
    """Fitted on the packed n-grams of each class and how often each occurs, as ``count_grams`` gives them.

    Fitting takes one class at a time. So besides the finished tables, of four
    bytes for each n-gram and class, it holds single columns only.
    """

    def __init__(self, grams: list[tuple[np.ndarray, np.ndarray]], order: int, bits: int, symbols: int, least: int = 1):
        self.order, self.bits = order, np.uint64(bits)
        self.mask = [np.uint64((1 << (bits * k)) - 1) for k in range(order + 1)]
        keys = np.zeros(0, np.uint64)
        for found, _ in grams:
            keys = np.union1d(keys, found)
        levels = {order: _Level(keys, [(np.searchsorted(keys, found), n) for found, n in grams])}
        for k in range(order - 1, 0, -1):
            levels[k] = levels[k + 1].shorter(self.mask[k])
        pooled = levels[1].pooled()
        everything = pooled.sum() + 0.5 * symbols
        self.floor = float(np.log(0.5 / everything))
        self.tables, places_of = {}, {}
        for k in range(1, order + 1):
            keys = levels[k].keys
            common = levels[k].pooled() >= least
            contexts, at = np.unique(keys >> self.bits if k > 1 else np.zeros_like(keys), return_inverse=True)
            held = common if k > 1 else np.ones(len(keys), bool)
            used = np.unique(at[held])
            index, known = SortedHashes(keys[held]), SortedHashes(contexts[used])
            # A row of zeros behind the others is what place -1 finds.
            tables = [np.zeros((found.size + 1, len(grams)), np.float32) for found in (index, known)]
            self.tables[k] = index, tables[0], known, tables[1]
            suffix = np.searchsorted(levels[k - 1].keys, keys & self.mask[k - 1]) if k > 1 else slice(None)
            places_of[k] = common, at, suffix, np.flatnonzero(held)[index.order], used[known.order]
        for c in range(len(grams)):
            lower = (pooled + 0.5) / everything
            for k in range(1, order + 1):
                common, at, suffix, held, used = places_of[k]
                own, n = levels[k].cells[c]
                once, twice = (n == 1).sum(), (n == 2).sum()
                discount = np.clip(once / max(once + 2 * twice, 1), 0.1, 0.9)
                total = np.bincount(at[own], n)
                # What rare n-grams would take goes to the shorter ones, like the discounts.
                kept = (n - discount) * common[own] / total[at[own]]
                rest = np.clip(1 - np.bincount(at[own], kept, at.max(initial=-1) + 1), 1e-9, 1)
                lower = rest[at] * lower[suffix]
                lower[own] += kept
                self.tables[k][1][:-1, c] = np.log(lower[held])
                self.tables[k][3][:-1, c] = np.log(rest[used])

    def log_probabilities(self, grams: np.ndarray, k: int | None = None) -> np.ndarray:
        """For each packed n-gram, the natural logarithm of its last symbol's probability under each class."""
        k = self.order if k is None else k
        index, values, contexts, rest = self.tables[k]
        found = index.find(grams)
        out = values[found]
        missing = np.flatnonzero(found < 0)
        if len(missing):
            own = grams[missing]
            place = contexts.find(own >> self.bits if k > 1 else np.zeros_like(own))
            out[missing] = rest[place] + (self.log_probabilities(own & self.mask[k - 1], k - 1) if k > 1 else np.float32(self.floor))
        return out


def sum_by_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of the rows that each text has."""
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    return np.stack([np.bincount(text, values[:, c], len(offsets) - 1) for c in range(values.shape[1])], 1)
