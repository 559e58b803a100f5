"""Spelling variants against a comparison of all pairs."""

from __future__ import annotations

import random

import pytest

from pedalflow.llm import spelling_variants


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def expected(words):
    out = {}
    for w, n in words.items():
        near = [v for v in words if one_edit(w, v)]
        best = min(near, key=lambda v: (-words[v], v), default=None)
        form = best if near and words[best] >= 2 * n else None
        out[w] = [n, len(near), form, words.get(form)]
    for w, row in out.items():
        root = w
        while out[root][2]:
            root = out[root][2]
        row.append(root)
    return out


@pytest.mark.parametrize("tile", [20, 1 << 14])
def test_variants_match_a_comparison_of_all_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr(spelling_variants, "TILE", tile)
    pick = random.Random(3)
    words = {"".join(pick.choices("abé漢", k=pick.randrange(1, 8))): pick.randrange(1, 40) for _ in range(500)}
    words |= {"aaaa": 3, "aaaaa": 7, "aaaaaa": 14, "aaaaaaa": 30, "x" * 2000: 5, "x" * 2001: 50, "alone": 1}
    df = spark.createDataFrame(list(words.items()), "word string, n long")
    got = {r.word: [r.n, r.n_near, r.form, r.form_n, r.root] for r in spelling_variants.group_variants(df).collect()}
    assert got == expected(words)


def test_words_are_counted_over_all_texts(spark, monkeypatch):
    monkeypatch.setattr(spelling_variants, "HELD", 2)
    rows = [(1, "The the THE, Été x1y", 1), (2, None, 2), (3, "", 3), (4, "the  endĀend", 4), (4, "the", 5), (None, "end", 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, word int")
    count = lambda **more: {r.word: r.n for r in spelling_variants.count_words(docs, **more).collect()}
    assert count() == {"the": 5, "Été": 1, "x": 1, "y": 1, "end": 3}
    assert count(rewrite=lambda name, word: word[:-1] if name == 1 else word) == {"th": 3, "Ét": 1, "the": 2, "end": 3}


def test_no_words_and_lone_words(spark):
    none = spark.createDataFrame([], "word string, n long")
    assert spelling_variants.group_variants(none).count() == 0
    with pytest.raises(ValueError, match="ratio"):
        spelling_variants.group_variants(none, ratio=1)
