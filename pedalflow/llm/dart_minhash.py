"""DartMinHash: signatures of weighted sets for estimating their weighted Jaccard similarity.

Every element has a region as wide as its weight, and darts rain on all regions
at one rate. An element's darts come from its hash alone, so two texts that
share it see the same darts. Each dart belongs to one of the signature's
coordinates, which keeps its earliest. About k ln k darts settle all k
coordinates, however many elements a text has.
"""

from __future__ import annotations

import numpy as np

from pedalflow.llm.word_hashes import mix

_STEP = np.uint64(0x9E3779B97F4A7C15)


def weighted_elements(hashes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(elements, weights, offsets): each text's distinct hashes with how often they occur."""
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    order = np.lexsort((hashes, text))
    h, t = hashes[order], text[order]
    new = np.ones(len(h), bool)
    new[1:] = (h[1:] != h[:-1]) | (t[1:] != t[:-1])
    at = np.flatnonzero(new)
    return h[at], np.diff(np.append(at, len(h))).astype(float), np.searchsorted(t[at], np.arange(len(offsets)))


def signatures(elements: np.ndarray, weights: np.ndarray, offsets: np.ndarray, k: int = 256) -> np.ndarray:
    """For each text the ``k`` hashes of its earliest darts. A text without elements has zeros."""
    n = len(offsets) - 1
    text = np.repeat(np.arange(n), np.diff(offsets))
    units = np.ceil(weights).astype(np.int64)  # regions are cut into cells of width 1, the last one partly filled
    cell = np.repeat(np.arange(len(elements)), units)
    place = np.arange(len(cell)) - np.repeat(np.cumsum(units) - units, units)
    seeds = mix(elements[cell] + place.astype(np.uint64) * _STEP)
    width = np.minimum(1.0, weights[cell] - place)
    text = text[cell]
    total = np.bincount(text, width, n)
    out = np.zeros((n, k), np.uint64)
    until = k * (np.log(k) + 4) / np.maximum(total, 1e-9)
    open_ = total > 0
    while open_.any():
        chosen = open_[text]
        _throw(seeds[chosen], width[chosen], text[chosen], until, out, k)
        open_ = open_ & (out == 0).any(1)
        until = np.where(open_, until * 2, until)
        out[open_] = 0
    return out


def _throw(seeds: np.ndarray, width: np.ndarray, text: np.ndarray, until: np.ndarray, out: np.ndarray, k: int) -> None:
    """Throw all darts that land before each text's time is up, and note the earliest of each coordinate in ``out``."""
    slots, times, darts = [], [], []

    def note(dart: np.ndarray, time: np.ndarray, cells: np.ndarray) -> None:
        hit = time < until[text[cells]]
        if (width < 1).any():
            hit &= mix(dart + np.uint64(7)) / 2.0**64 < width[cells]
        slots.append(text[cells[hit]] * k + (dart[hit] % np.uint64(k)).astype(np.int64))
        times.append(time[hit])
        darts.append(dart[hit])

    limit = until[text]
    cells, now, turn = np.flatnonzero(limit <= 8), np.zeros(int((limit <= 8).sum())), 0
    while len(cells):  # few darts in each cell: one at a time in all of them
        dart = mix(seeds[cells] + np.uint64(turn * int(_STEP) % 2**64))
        now = now - np.log((mix(dart) >> np.uint64(11)) / 2.0**53 + 1e-17)
        note(dart, now, cells)
        going = now < limit[cells]
        cells, now, turn = cells[going], now[going], turn + 1
    scale = np.where(limit > 8, np.ceil(np.log2(np.maximum(limit, 1))), 0)
    for power in np.unique(scale[scale > 0]):  # many in each: all of a cell's darts at once
        most = int(2**power + 7 * 2 ** (power / 2) + 10)
        every = np.flatnonzero(scale == power)
        for at in range(0, len(every), max(1, 2_000_000 // most)):
            cells = every[at : at + max(1, 2_000_000 // most)]
            dart = mix(seeds[cells][:, None] + np.arange(most, dtype=np.uint64) * _STEP)
            time = np.cumsum(-np.log((mix(dart) >> np.uint64(11)) / 2.0**53 + 1e-17), axis=1)
            note(dart.ravel(), time.ravel(), np.repeat(cells, most))
    slot, time, dart = np.concatenate(slots), np.concatenate(times), np.concatenate(darts)
    first = np.full(out.size, np.inf)
    np.minimum.at(first, slot, time)
    won = time == first[slot]
    out.reshape(-1)[slot[won]] = dart[won] | np.uint64(1 << 63)
