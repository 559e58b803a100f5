"""Toxicity scores from class-conditional Kneser-Ney word models.

One model is fitted on toxic and one on ordinary documents; both fall back to
the same distribution for words too rare to tell them apart. A document's score
comes from the difference of its log-likelihoods under the two. A few insults
make a long text toxic, so beside the difference per word a logistic regression
also sees the part of it that clear words contribute.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from pedalflow.llm.batches import append_columns
from pedalflow.llm.dart_minhash import weighted_elements
from pedalflow.llm.kneser_ney import KneserNey, count_grams, sum_by_text
from pedalflow.llm.logistic import Logistic
from pedalflow.llm.sampling import labelled_texts
from pedalflow.llm.word_hashes import hash_words

ORDER = 2
#: Words and pairs of words rarer than this in the sample count for neither class; the value that fits best is taken.
LEAST = (3, 6, 15)
#: Difference of log-probabilities from which a word tells the classes apart by itself.
CLEAR = 1.5


def word_grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A packed pair of words for every word, with offsets by text."""
    hashes, offsets = hash_words(texts)
    words = hashes >> np.uint64(32)
    before = np.zeros_like(words)
    before[1:] = words[:-1]
    before[offsets[:-1][offsets[:-1] < len(words)]] = 0
    return (before << np.uint64(32)) | words, offsets


def new_lines(texts: Iterable[str]) -> list[str]:
    """The texts without lines that an earlier one has: a passage that texts share by copying isn't typical of their class."""
    seen: set[str] = set()
    out = []
    for text in texts:
        lines = dict.fromkeys(text.split("\n"))
        out.append("\n".join(line for line in lines if line not in seen))
        seen |= lines.keys()
    return out


def distinct_grams(texts: pa.Array) -> np.ndarray:
    """Each text's pairs of words, once each: one text that repeats a word at length doesn't make it typical of a class."""
    return weighted_elements(*word_grams(texts))[0]


class ToxicityModel:
    """Fitted on texts and their labels: 1 for toxic, 0 for ordinary. ``prior`` is the share of toxic documents at large.

    Two thirds of the texts fit the word models, and the others the regression on them.
    """

    def __init__(self, texts: list[str], labels: list[int], prior: float | None = None):
        y = np.array(labels)
        fit = np.arange(len(y)) % 3 != 2
        grams = [
            count_grams([distinct_grams(pa.array(new_lines(t for t, own, f in zip(texts, y, fit, strict=True) if f and own == c), pa.string()))])
            for c in (0, 1)
        ]
        rest = pa.array([t for t, f in zip(texts, fit, strict=True) if not f], pa.string())
        tried = []
        for least in LEAST:
            self.model = KneserNey(grams, ORDER, 32, 1 << 20, least)
            self.head = Logistic(self._features(rest), y[~fit], prior)
            tried.append((self.head.loss, -least, self.model, self.head))
        _, _, self.model, self.head = min(tried, key=lambda t: t[:2])

    def _features(self, texts: pa.Array) -> np.ndarray:
        grams, offsets = word_grams(texts)
        p = self.model.log_probabilities(grams)
        gain = p[:, 1] - p[:, 0]
        clear = np.where(gain > CLEAR, gain, 0)
        sums = sum_by_text(np.stack([gain, clear, gain > CLEAR], 1), offsets)
        n = np.maximum(np.diff(offsets), 1)
        return np.stack([sums[:, 0] / n, sums[:, 1] / n, sums[:, 2] / n, np.log1p(sums[:, 1]), np.log(n)], 1)

    def score(self, texts: pa.Array) -> np.ndarray:
        return self.head.predict(self._features(texts))


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = 2000) -> ToxicityModel | None:
    """Fit on about ``per_class`` labelled documents of each class. None unless both classes have some."""
    rows, prior = labelled_texts(docs, labels, "toxic", per_class)
    if len(rows) < 6 or len({label for _, label in rows}) < 2:
        return None
    return ToxicityModel([text for text, _ in rows], [label for _, label in rows], prior)


def score_toxicity(docs: DataFrame, model: ToxicityModel | None, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with toxic_score (0 to 1). Null and empty texts score like the shortest texts; without a model all score 0."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make_scorer():
        known = shared.value
        return lambda texts: [pa.array(known.score(texts) if known else np.zeros(len(texts)), pa.float64())]

    return append_columns(docs, text_col, [T.StructField("toxic_score", T.DoubleType())], make_scorer, keep)
