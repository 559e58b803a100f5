"""Language identification with interpolated Kneser-Ney character models.

Every language has a model of up to four letters, within words. A text goes to
the language with the lowest cross-entropy per letter. A fitted scale turns the
distances into a probability. Each language also has a limit, fitted on texts of its
own that its model has not seen: a text beyond it is unlike every known language.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pedalflow.llm.batches import append_columns
from pedalflow.llm.kneser_ney import KneserNey, count_grams, sum_by_text
from pedalflow.llm.sampling import MOST_CHARS, sample_per_class, shortest_texts

ORDER = 4
#: Texts, and their characters, whose letters are held at once while the models are fitted. A longer text is held alone.
TEXTS, CHARS = 100, 1 << 21
UNKNOWN = "und"


@lru_cache(1)
def _letters() -> np.ndarray:
    """For each code point: 2 for a letter, 1 for a mark that may stand on one, else 0."""
    return np.array([{"L": 2, "M": 1}.get(unicodedata.category(chr(u))[0], 0) for u in range(0x110000)], np.uint8)


def _kinds(units: np.ndarray) -> np.ndarray:
    """What :func:`_letters` says of each UTF-16 unit. The second half of a letter's pair counts as a mark."""
    kinds = _letters()[units]
    first = np.flatnonzero(units >> 10 == 0xD800 >> 10)
    wide = _letters()[0x10000 + ((units[first].astype(np.int64) & 0x3FF) << 10) + (units[first + 1] & 0x3FF)]
    kinds[first], kinds[first + 1] = wide, np.minimum(wide, 1)
    return kinds


def letter_grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(grams, offsets, letters): a packed gram for every letter or mark and every end of a word, and how many letters each text has."""
    units = [np.frombuffer((t.lower() + " ").encode("utf-16-le", "replace"), np.uint16) for t in texts]
    ends = np.cumsum([len(u) for u in units])
    symbols = np.concatenate(units) if units else np.zeros(0, np.uint16)
    kinds = _kinds(symbols)
    symbols = np.where(kinds > 0, symbols, 0).astype(np.uint64)
    kept = symbols != 0
    counts = np.concatenate([[0], np.cumsum(kinds == 2)])
    kept[1:] |= symbols[:-1] != 0  # one end behind each word
    offsets = np.concatenate([[0], np.concatenate([[0], np.cumsum(kept)])[ends]]) if units else np.zeros(1, np.int64)
    letters = np.diff(np.concatenate([[0], counts[ends]])) if units else np.zeros(0, np.int64)
    symbols = symbols[kept]
    grams, inside = symbols.copy(), np.ones(len(symbols), bool)
    for k in range(1, ORDER):
        before = np.zeros_like(symbols)
        before[k:] = symbols[:-k]
        inside &= before != 0
        grams |= np.where(inside, before, np.uint64(0)) << np.uint64(16 * k)
    return grams, offsets, letters


def _runs(texts: list[str]) -> Iterator[list[str]]:
    run, size = [], 0
    for text in texts:
        if run and (len(run) == TEXTS or size + len(text) > CHARS):
            yield run
            run, size = [], 0
        run.append(text)
        size += len(text)
    if run:
        yield run


class LanguageModel:
    def __init__(self, texts: list[str], langs: list[str]):
        """Three quarters of each language's texts fit its model, the others the scale and its limit."""
        self.langs = sorted(set(langs))
        seen: Counter[str] = Counter()
        fit = []
        for lang in langs:
            fit.append(seen[lang] % 4 != 3)
            seen[lang] += 1
        chosen = [[t for t, own, f in zip(texts, langs, fit, strict=True) if f and own == lang] for lang in self.langs]
        grams = [count_grams(letter_grams(run)[0] for run in _runs(own)) for own in chosen]
        self.model = KneserNey(grams, ORDER, 16, 1 << 16)
        held = [i for i, f in enumerate(fit) if not f] or range(len(texts))
        parts = [self._entropy(run) for run in _runs([texts[i] for i in held])]
        entropy, letters = np.concatenate([e for e, _ in parts]), np.concatenate([n for _, n in parts])
        own = np.array([self.langs.index(langs[i]) for i in held])
        rows = np.arange(len(own))
        losses = {s: -np.log(_softmax(entropy, letters, s)[rows, own] + 1e-9).mean() for s in (0.5, 1, 2, 3, 5, 8)}
        self.scale = min(losses, key=losses.get)
        best = entropy[rows, own]
        self.mean, self.spread = np.full(len(self.langs), np.nan), np.full(len(self.langs), np.nan)
        for c in np.unique(own):
            self.mean[c] = np.median(best[own == c])
            self.spread[c] = 1.5 * np.median(np.abs(best - self.mean[c])[own == c] * np.sqrt(letters[own == c]))
        # A language of fewer than four texts has none to measure: it gets the widest limit of all.
        self.mean = np.where(np.isnan(self.mean), np.nanmax(self.mean), self.mean)
        self.spread = np.maximum(self.spread, np.nanmedian(self.spread))
        self.spread = np.where(np.isnan(self.spread), np.nanmax(self.spread), self.spread)

    def _entropy(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        grams, offsets, letters = letter_grams(texts)
        sums = sum_by_text(self.model.log_probabilities(grams), offsets)
        return -sums / np.maximum(np.diff(offsets), 1)[:, None], letters

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """(language, its probability, whether the text is like it); ``und``, 0 and False for a text without letters."""
        entropy, letters = self._entropy(texts)
        best = entropy.argmin(1)
        rows = np.arange(len(texts))
        score = np.where(letters > 0, _softmax(entropy, letters, self.scale)[rows, best], 0.0)
        limit = self.mean[best] + 1.0 + 6 * self.spread[best] / np.sqrt(np.maximum(letters, 1))
        names = [self.langs[b] if n else UNKNOWN for b, n in zip(best, letters, strict=True)]
        return names, score, (letters > 0) & (entropy[rows, best] <= limit)


def _softmax(entropy: np.ndarray, letters: np.ndarray, scale: float) -> np.ndarray:
    z = (entropy.min(1, keepdims=True) - entropy) * scale * np.sqrt(np.maximum(letters, 1))[:, None]
    e = np.exp(z)
    return e / e.sum(1, keepdims=True)


def fit_languages(docs: DataFrame, per_language: int = 1500, total: int = 12_000, most_chars: int = MOST_CHARS) -> LanguageModel | None:
    """Fit on about ``per_language`` documents (doc_id, text, lang) of each non-null language, ``total`` at most.

    If they have more than ``most_chars`` together, the longest are left out, but each language keeps one.
    None without any text that has a language.
    """
    usable = docs.where(F.col("text").rlike(r"\p{L}"))
    sample = sample_per_class(usable.select("doc_id", "text", "lang"), "lang", "doc_id", per_language, total)
    rows = shortest_texts(sample, "lang", "doc_id", most_chars).collect()
    rows = sorted((r for r in rows if letter_grams([r.text])[2][0]), key=lambda r: (r.doc_id, r.text))
    return LanguageModel([r.text for r in rows], [r.lang for r in rows]) if rows else None


def identify_languages(docs: DataFrame, model: LanguageModel | None, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with lang_pred, lang_score (0 to 1) and lang_known (false: rejected).

    A text that is null, or has no letter, gets ``und``, 0 and false; so does every text when there is no model.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make_scorer():
        known = shared.value

        def score(texts: pa.Array) -> list[pa.Array]:
            n = len(texts)
            names, scores, good = known.predict(texts.to_pylist()) if known else ([UNKNOWN] * n, np.zeros(n), np.zeros(n, bool))
            return [pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(good, pa.bool_())]

        return score

    fields = [T.StructField("lang_pred", T.StringType()), T.StructField("lang_score", T.DoubleType()), T.StructField("lang_known", T.BooleanType())]
    return append_columns(docs, text_col, fields, make_scorer, keep)
