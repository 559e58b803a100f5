"""Models against their definitions: Kneser-Ney counted n-gram by n-gram, and a line field summed over all labellings."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest

from pedalflow.llm.kneser_ney import KneserNey, count_grams
from pedalflow.llm.quality_lines import LineField

ORDER, BITS, SYMBOLS = 3, 8, 12


def packed(gram):
    return sum(symbol << (BITS * i) for i, symbol in enumerate(reversed(gram)))


def by_definition(classes, least):
    """(probability of a gram's last symbol, in class c) from dictionaries."""
    counts = {ORDER: [Counter(c) for c in classes]}
    for k in range(ORDER - 1, 0, -1):
        counts[k] = [Counter(gram[1:] for gram in c) for c in counts[k + 1]]  # distinct longer ones
    pooled = sum(counts[1], Counter())

    def probability(gram, c):
        k = len(gram)
        if k == 0:
            return None
        own, all_classes = counts[k][c], sum(counts[k], Counter())
        lower = probability(gram[1:], c) if k > 1 else (pooled[gram] + 0.5) / (pooled.total() + 0.5 * SYMBOLS)
        once, twice = (sum(n == m for n in own.values()) for m in (1, 2))
        discount = min(max(once / max(once + 2 * twice, 1), 0.1), 0.9)
        same = {g: n for g, n in own.items() if g[:-1] == gram[:-1]}
        total = max(sum(same.values()), 1)
        kept = {g: (n - discount) / total for g, n in same.items() if all_classes[g] >= least}
        return kept.get(gram, 0) + (1 - sum(kept.values())) * lower

    return probability


@pytest.mark.parametrize("least", [1, 3])
def test_kneser_ney_follows_its_definition(least):
    pick = random.Random(5)
    classes = []
    for c in range(3):
        text = [min(int(pick.expovariate(0.3 + 0.1 * c)) + 1, SYMBOLS - 1) for _ in range(300)]
        classes.append([tuple(text[i : i + ORDER]) for i in range(len(text) - ORDER + 1)])
    classes.append(classes[0][:1])  # a class with a single n-gram
    model = KneserNey([count_grams([np.array([packed(g) for g in c], np.uint64)]) for c in classes], ORDER, BITS, SYMBOLS, least)
    expected = by_definition(classes, least)
    grams = [*pick.sample(sorted({g for c in classes for g in c}), 60), *[tuple(pick.randrange(1, SYMBOLS) for _ in range(ORDER)) for _ in range(60)]]
    got = np.exp(model.log_probabilities(np.array([packed(g) for g in grams], np.uint64)))
    for row, gram in zip(got, grams, strict=True):
        assert row == pytest.approx([expected(gram, c) for c in range(len(classes))], rel=1e-4)


def test_lines_have_the_marginals_of_all_labellings():
    pick = np.random.default_rng(3)
    field = LineField(4)
    field.weights, field.links = pick.normal(size=4), pick.normal(size=(2, 2))
    sizes = [1, 0, 6, 3]
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    x = pick.normal(size=(offsets[-1], 4))
    got = field.marginals(x, offsets)
    for first, n in zip(offsets, sizes):
        own, sums, whole = x[first : first + n] @ field.weights, np.zeros(n), 0.0
        for labels in itertools.product((0, 1), repeat=n):
            weight = math.exp(sum(y * o for y, o in zip(labels, own)) + sum(field.links[a, b] for a, b in itertools.pairwise(labels)))
            sums += weight * np.array(labels)
            whole += weight
        assert got[first : first + n] == pytest.approx(sums / whole)
