"""Document quality from a linear-chain conditional random field over lines.

The field labels every line good or bad, from its own features, those of its
neighbours and the labels next to it. Only documents carry labels, so the fit
starts with each line labelled as its document and then, in two more rounds,
lets the lines of bad documents that look good count as good. The marginals of
the lines, weighted by their lengths, sum up to the document's quality.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from pedalflow.llm.batches import append_columns, slices
from pedalflow.llm.logistic import Logistic
from pedalflow.llm.sampling import labelled_texts
from pedalflow.llm.word_hashes import hash_words, text_bytes

#: Kinds of bytes whose shares describe a line.
LOWER, UPPER, DIGIT, STOP, MARK, BAR, WIDE, SPACE = range(8)


def _kind(b: int) -> int:
    if b >= 128:
        return WIDE
    c = chr(b)
    if c.isalpha():
        return LOWER if c.islower() else UPPER
    if c.isdigit():
        return DIGIT
    if c in ".,;:'\"-()?":
        return STOP
    return BAR if c in "|\t" else SPACE if b <= 32 else MARK


KINDS = np.array([_kind(b) for b in range(256)])


def line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(features, sizes, offsets): a row for every line, its bytes, and where each text's lines begin. An empty text has none."""
    data, at = text_bytes(texts)
    begins = np.zeros(len(data) + 1, bool)
    begins[at] = True
    begins[1:] |= data == 10
    begins[-1] = False
    starts = np.flatnonzero(begins)
    offsets = np.searchsorted(starts, at)
    n = len(starts)
    sizes = np.diff(np.append(starts, len(data)))
    line = np.repeat(np.arange(n), sizes)
    kinds = np.bincount(line * 8 + KINDS[data], minlength=8 * n).reshape(n, 8) / np.maximum(sizes, 1)[:, None]
    edges = pa.array(np.append(starts, len(data)), pa.int64()).buffers()[1]
    lines = pa.Array.from_buffers(pa.large_binary(), n, [None, edges, pa.py_buffer(data)])
    words, word_at = hash_words(lines)
    same = np.zeros(len(words))
    same[1:] = words[1:] == words[:-1]
    sums = np.concatenate([[0], np.cumsum(same)])
    count = np.maximum(np.diff(word_at), 1)
    own = np.column_stack([
        kinds[:, :SPACE],
        np.log1p(sizes) / 5,
        (sums[word_at[1:]] - sums[word_at[:-1]]) / count,
        np.minimum(sizes / count, 20) / 10,
    ])
    first = np.zeros(n, bool)
    first[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
    above, below = np.zeros_like(own), np.zeros_like(own)
    above[1:] = np.where(first[1:, None], 0, own[:-1])
    below[:-1] = np.where(first[1:, None], 0, own[1:])
    return np.hstack([np.ones((n, 1)), own, above, below, first[:, None]]), sizes, offsets


class LineField:
    """Binary linear-chain field. Messages are log-odds of *good*, one number for each text and step."""

    def __init__(self, width: int):
        self.weights = np.zeros(width)
        self.links = np.zeros((2, 2))  # from the label above to the label below

    @staticmethod
    def _pass(odds: np.ndarray, links: np.ndarray) -> np.ndarray:
        return np.logaddexp(odds + links[1, 1], links[0, 1]) - np.logaddexp(odds + links[1, 0], links[0, 0])

    def messages(self, x: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(own, above, below): log-odds of each line from itself, from the lines above and from those below."""
        own = x @ self.weights
        above, below = np.zeros(len(own)), np.zeros(len(own))
        counts = np.diff(offsets)
        order = np.argsort(-counts, kind="stable")
        counts, first, last = counts[order], offsets[:-1][order], offsets[1:][order] - 1
        for step in range(1, int(counts.max(initial=0))):
            n = np.searchsorted(-counts, -step, "left")  # texts with more lines than that
            i, j = first[:n] + step, last[:n] - step
            above[i] = self._pass(own[i - 1] + above[i - 1], self.links)
            below[j] = self._pass(own[j + 1] + below[j + 1], self.links.T)
        return own, above, below

    def marginals(self, x: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Probability that each line is good."""
        return 1 / (1 + np.exp(-np.clip(sum(self.messages(x, offsets)), -50, 50)))

    def fit(self, x: np.ndarray, offsets: np.ndarray, y: np.ndarray, steps: int = 80, rate: float = 0.1) -> None:
        """Follow the gradient of the likelihood: observed less expected features and pairs of labels."""
        inner = np.ones(len(y), bool)
        inner[offsets[:-1][offsets[:-1] < offsets[1:]]] = False
        inner = np.flatnonzero(inner)
        seen = np.bincount(y[inner - 1] * 2 + y[inner], minlength=4).reshape(2, 2) / len(y)
        speed, scale = np.zeros(len(self.weights) + 4), np.zeros(len(self.weights) + 4)
        for step in range(1, steps + 1):
            own, above, below = self.messages(x, offsets)
            p = 1 / (1 + np.exp(-np.clip(own + above + below, -50, 50)))
            up, down = (own + above)[inner - 1], (own + below)[inner]
            pairs = np.stack([a * up + b * down + self.links[a, b] for a in (0, 1) for b in (0, 1)])
            pairs = np.exp(pairs - pairs.max(0))
            expected = (pairs / pairs.sum(0)).sum(1).reshape(2, 2) / len(y)
            slope = np.concatenate([x.T @ (y - p) / len(y) - 1e-4 * self.weights, (seen - expected).ravel() - 1e-3 * self.links.ravel()])
            speed, scale = 0.9 * speed + 0.1 * slope, 0.99 * scale + 0.01 * slope**2
            move = rate * (speed / (1 - 0.9**step)) / (np.sqrt(scale / (1 - 0.99**step)) + 1e-8)
            self.weights += move[:-4]
            self.links += move[-4:].reshape(2, 2)


class QualityModel:
    """Fitted on texts and their labels: 1 for good, 0 for bad. ``prior`` is the share of good documents at large."""

    def __init__(self, texts: list[str], labels: list[int], prior: float | None = None):
        every = pa.array(texts, pa.string())
        parts = [line_features(every.slice(at, n)) for at, n in slices(every)]
        x, sizes = np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])
        offsets = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(p[2]) for p in parts]))])
        document = np.repeat(np.array(labels), np.diff(offsets))
        self.field = LineField(x.shape[1])
        y = document
        for _ in range(3):
            self.field.fit(x, offsets, y)
            y = np.where((document == 0) & (self.field.marginals(x, offsets) > 0.5), 1, document)
        self.head = Logistic(self._summary(x, sizes, offsets), np.array(labels), prior)

    def _summary(self, x: np.ndarray, sizes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        good = self.field.marginals(x, offsets)
        sums = np.concatenate([[0], np.cumsum(good * sizes)])
        total = np.concatenate([[0], np.cumsum(sizes)])
        n = total[offsets[1:]] - total[offsets[:-1]]
        share = np.where(n > 0, (sums[offsets[1:]] - sums[offsets[:-1]]) / np.maximum(n, 1), 0.5)
        return np.column_stack([share, np.log1p(n * (1 - share))])

    def score(self, texts: pa.Array) -> np.ndarray:
        return self.head.predict(self._summary(*line_features(texts)))


def fit_quality(docs: DataFrame, labels: DataFrame, per_class: int = 600) -> QualityModel | None:
    """Fit on about ``per_class`` labelled documents of each class. None unless both classes have some."""
    rows, prior = labelled_texts(docs, labels, "quality", per_class)
    if len({label for _, label in rows}) < 2:
        return None
    return QualityModel([text for text, _ in rows], [label for _, label in rows], prior)


def score_quality(docs: DataFrame, model: QualityModel | None, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with quality_score (0 to 1). A null or empty text has no lines and counts as undecided; without a model all score 1."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make_scorer():
        known = shared.value
        return lambda texts: [pa.array(known.score(texts) if known else np.ones(len(texts)), pa.float64())]

    return append_columns(docs, text_col, [T.StructField("quality_score", T.DoubleType())], make_scorer, keep)
