"""Languages of very different alphabets are kept, unknown ones and letterless texts are not."""

from __future__ import annotations

import random

import numpy as np
import pytest

from pedalflow.llm import language_id
from pedalflow.llm.language_id import LanguageModel, letter_grams


def writer(letters, seed, width):
    """Texts of an invented language: its words are drawn from a fixed, uneven list of its own."""
    pick = random.Random(seed)
    words = ["".join(pick.choices(letters, k=pick.randint(*width))) for _ in range(4000)]
    weights = [1 / (i + 3) for i in range(len(words))]
    return lambda n: " ".join(pick.choices(words, weights, k=n))


@pytest.fixture(scope="module")
def languages():
    many = [chr(0x4E00 + i) for i in range(3000)]
    return {"aa": writer("abcdefgh", 1, (2, 8)), "bb": writer("ghijklmn", 2, (2, 8)), "cc": writer("opqrstuv", 3, (2, 8)), "zz": writer(many, 4, (1, 4))}


@pytest.fixture(scope="module")
def model(languages):
    rows = [(write(random.Random(i).randint(30, 300)), lang) for i in range(120) for lang, write in languages.items()]
    return LanguageModel(*map(list, zip(*rows, strict=True)))


def test_every_known_language_is_kept(languages, model):
    for lang, write in languages.items():
        names, scores, known = model.predict([write(n) for n in range(100, 800, 10)])
        assert set(names) == {lang} and known.all() and scores.min() > 0.9


def test_unknown_languages_are_rejected(model):
    others = writer("αβγδεζηθικλμ", 5, (2, 8)), writer([chr(0xAC00 + i) for i in range(2000)], 6, (1, 4)), writer("abghopqr", 7, (2, 8))
    for write in others:
        assert not model.predict([write(400) for _ in range(20)])[2].any()


def test_a_language_with_few_texts_is_learned(languages):
    rows = [(languages["aa"](200), "aa") for _ in range(20)] + [(languages["zz"](2000), "zz")]
    few = LanguageModel(*map(list, zip(*rows, strict=True)))
    assert few.predict([languages["zz"](500)])[0] == ["zz"]
    alone = LanguageModel([languages["aa"](200)], ["aa"])
    assert alone.predict([languages["aa"](100)])[2].all()


def test_marks_and_symbols_are_no_letters(spark, model):
    texts = ["🙂🙂 🎉", "́̂", "123 !?", "", "a", "𐌰𐌱", "é", "é"]
    assert letter_grams(texts)[2].tolist() == [0, 0, 0, 0, 1, 2, 1, 1]
    assert model.predict(texts)[0][:4] == ["und"] * 4
    assert np.array_equal(model.predict(texts)[1][:4], np.zeros(4))
    df = spark.createDataFrame([(i, t, "aa") for i, t in enumerate(texts[:4])], "doc_id long, text string, lang string")
    assert language_id.fit_languages(df) is None
