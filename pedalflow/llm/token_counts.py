"""Exact token counts of whole texts under a SentencePiece BPE model.

BPE merges can only build pieces of the vocabulary. So no merge ever crosses a
boundary between two characters that stand side by side in no piece: the tokens
on either side of such a *stable boundary* do not depend on what lies beyond it.
Two things follow, both exact:

* A huge text is encoded in overlapping chunks with offsets. Each pair of chunks
  is spliced at a stable boundary in their overlap. Where the overlap has none it
  is widened, up to the whole text.
* In shorter texts, the stretches between stable boundaries at spaces are encoded
  once for all their repetitions.

A null or empty text has 0 tokens.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pedalflow.llm.batches import append_columns

SPACE = "▁"


class TokenCounter:
    """Counts tokens with the model whose file has the bytes ``model``.

    ``chunk`` and ``overlap`` are in characters. ``memo`` bounds the stretches
    whose counts are kept, none of them longer than ``longest`` characters.
    """

    def __init__(self, model: bytes, chunk: int = 32_768, overlap: int = 512, memo: int = 400_000, longest: int = 40):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.chunk, self.overlap, self.memo, self.longest = chunk, overlap, memo, longest
        ids = range(self.model.get_piece_size())
        pieces = [self.model.id_to_piece(i) for i in ids if not (self.model.is_control(i) or self.model.is_byte(i))]
        self.inside = {p[i : i + 2] for p in pieces for i in range(len(p) - 1)}
        same = "".join(self.model.encode("ﬁ  a", out_type=str)) == f"{SPACE}ﬁ{SPACE}{SPACE}a"
        #: False for a model that rewrites its input or joins unknown characters: texts then stay whole.
        self.local = same and self.model.is_byte(self.model.piece_to_id("<0x00>"))
        self.splits = self.local and not any(x[1] == SPACE != x[0] for x in self.inside)
        self.known: dict[str, int] = {}

    def count(self, texts: list[str]) -> list[int]:
        if not self.splits:
            return [self._long(t) if self.local and len(t) > self.chunk else len(self.model.encode(t)) for t in texts]
        parts = [None if len(t) > self.chunk else self._stretches(t) for t in texts]
        if len(self.known) > self.memo:
            self.known.clear()
        new = list(set().union(*(p for p in parts if p)) - self.known.keys())
        counts = dict(zip(new, map(len, self.model.encode(new, num_threads=1)), strict=True))
        self.known.update((s, n) for s, n in counts.items() if len(s) <= self.longest)
        self.known[""] = 1  # what is left of a space at the end of a text
        long = {s: n for s, n in counts.items() if len(s) > self.longest}
        known = (lambda s: self.known[s] if s in self.known else long[s]) if long else self.known.__getitem__
        return [self._long(t) if p is None else sum(map(known, p)) for t, p in zip(texts, parts, strict=True)]

    @staticmethod
    def _stretches(text: str) -> list[str]:
        """The text cut at each space behind another character. The encoder puts that space back."""
        if not text:
            return []
        parts = text.split(" ")
        if "" not in parts[:-1]:
            return parts
        joined, spaces = [], 0
        for i, part in enumerate(parts):
            if not part and (i == 0 or i < len(parts) - 1):
                spaces += 1
            else:
                joined.append(" " * spaces + part)
                spaces = 0
        return joined or [text]

    def _begins(self, text: str) -> np.ndarray:
        """Byte offset at which each token begins."""
        return np.array([p.begin for p in self.model.encode(text, return_type="proto").pieces], np.int64)

    def _stable(self, text: str, low: int, high: int) -> int | None:
        """The first stable boundary in text[low:high], as the position behind it."""
        marked = text[low - 1 : high].replace(" ", SPACE)
        return next((low + i for i in range(len(marked) - 1) if marked[i : i + 2] not in self.inside), None)

    def _long(self, text: str) -> int:
        total = start = done = 0
        size = self.chunk
        while True:
            end = min(start + size, len(text))
            at = None
            overlap = self.overlap
            while end < len(text) and at is None:
                low = max(end - overlap, done + 1)
                at = self._stable(text, low, end)
                if low == done + 1:
                    break
                overlap *= 2
            if at is None and end < len(text):
                size *= 2  # no boundary in the whole chunk
                continue
            begins = self._begins(text[start:end])
            from_byte = len(text[start:done].encode())
            if end == len(text):
                return total + int((begins >= from_byte).sum())
            to_byte = from_byte + len(text[done:at].encode())
            total += int(((begins >= from_byte) & (begins < to_byte)).sum())
            start, done, size = low - 1, at, self.chunk


def count_tokens(
    docs: DataFrame, model_path: str, text_col: str = "text", keep: list[str] | None = None, limit: int = 4096
) -> DataFrame:
    """``docs`` with n_bytes (UTF-8), n_tokens and over_limit (more than ``limit`` tokens).

    ``model_path`` is read on the driver, and the model (under a MB) goes along
    with the tasks. One pass, no shuffle. Repeated rows are counted each.
    """
    with open(model_path, "rb") as f:
        model = f.read()

    def make_scorer():
        counter = TokenCounter(model)
        return lambda texts: [
            pa.compute.cast(pa.compute.binary_length(texts), pa.int64()),
            pa.array(counter.count(texts.to_pylist()), pa.int64()),
        ]

    fields = [T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType())]
    kept = [c for c in (docs.columns if keep is None else keep) if c.lower() != "over_limit"]
    counted = append_columns(docs, text_col, fields, make_scorer, kept)
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
