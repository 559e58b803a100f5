"""64-bit hashes of all words of an Arrow text array, computed with NumPy.

Words are maximal runs of the bytes that an alphabet keeps. A word's hash is a
polynomial over its bytes, taken from running sums, so no Python loop runs over
words. Two different words share a hash with probability 2^-64 or so.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

BLOCK = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _alphabet(keep) -> np.ndarray:
    """Value of each byte in the polynomial; 0 separates words. A-Z count as a-z."""
    values = np.zeros(256, np.uint64)
    for b in range(256):
        low = b + 32 if 65 <= b <= 90 else b
        if keep(low):
            values[b] = low + 1
    return values


#: Letters, digits and everything outside ASCII.
WORDS = _alphabet(lambda b: 48 <= b <= 57 or 97 <= b <= 122 or b >= 128)
#: Everything but white space.
TOKENS = _alphabet(lambda b: b != 0x20 and not 9 <= b <= 13)

_tables: dict[str, np.ndarray] = {}


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts on end, and the offset at which each begins (one more at the end)."""
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[at[0] : at[-1]], at.astype(np.int64) - at[0]


def hash_words(texts: pa.Array, alphabet: np.ndarray = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, offsets): text i has the words hashes[offsets[i]:offsets[i + 1]], in order."""
    if not len(texts):
        return np.zeros(0, np.uint64), np.zeros(1, np.int64)
    data, at = text_bytes(texts)
    hashes, starts, low = [], [], 0
    while low < len(data):
        high = _cut(data, at, low, alphabet)
        h, s = _hash_block(data[low:high], at[(at >= low) & (at < high)] - low, alphabet)
        hashes.append(h)
        starts.append(s + low)
        low = high
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(at), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), at)


def _cut(data: np.ndarray, at: np.ndarray, low: int, alphabet: np.ndarray) -> int:
    """End of the block that begins at ``low``: at a text's start or behind a separator, never in a word."""
    size = BLOCK
    while low + size < len(data):
        begins = at[np.searchsorted(at, low + size, "right") - 1]
        if begins > low:
            return int(begins)
        gaps = np.flatnonzero(alphabet[data[low : low + size]] == 0)
        if len(gaps):
            return low + int(gaps[-1]) + 1
        size *= 2
    return len(data)


def _hash_block(data: np.ndarray, begins: np.ndarray, alphabet: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if len(_tables.get("up", ())) < len(data) + 1:
        n = max(BLOCK, len(data)) + 1
        _tables["up"], _tables["down"] = _powers(_BASE, n), _powers(pow(_BASE, -1, 1 << 64), n)
    values = alphabet[data]
    inside = values != 0
    before, after = np.empty_like(inside), np.empty_like(inside)
    before[0], before[1:] = False, inside[:-1]
    after[-1], after[:-1] = False, inside[1:]
    before[begins] = False
    after[begins[begins > 0] - 1] = False
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after)
    sums = np.cumsum(values * _tables["up"][: len(data)], dtype=np.uint64)
    words = sums[ends] - sums[starts] + values[starts] * _tables["up"][starts]
    return mix(words * _tables["down"][starts]), starts


def hash_shingles(hashes: np.ndarray, offsets: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, with offsets as above; a text of fewer words, but not none, is one run."""
    counts = np.diff(offsets)
    length = np.minimum(np.maximum(counts, 1), size)
    sums = np.zeros(len(hashes), np.uint64)
    doc = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(hashes)) - offsets[:-1][doc]
    for k in range(size):
        if k == 0:
            sums += hashes * np.uint64(_BASE)
            continue
        moved = np.zeros_like(sums)
        moved[: len(hashes) - k] = hashes[k:] if len(hashes) > k else 0
        inside = (k < length[doc]) & (place + k < counts[doc])
        sums += np.where(inside, mix(moved + np.uint64(k)), np.uint64(0))
    valid = place + length[doc] <= counts[doc]
    runs = np.where(counts > 0, counts - length + 1, 0)
    return mix(sums[valid]), np.concatenate([[0], np.cumsum(runs)])
