"""Find passages of benchmark items in documents by Wu-Manber multi-pattern search.

Texts are sequences of lower-case words. The patterns are all windows of
``window`` consecutive item words; an item of fewer words is one window. Windows
of one length form a matcher. Its shift table tells from the last two words
under the current position how far the search can jump without missing any
window. Where it cannot jump, a bucket of windows with one hash holds those that
may end here, and direct comparison decides. Tables and buckets are sorted arrays.

The documents are read once and never shuffled. Item windows are held in passes
of at most PASS_WINDOWS, so a benchmark of any size is searched whole with
bounded memory.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pedalflow.llm.batches import append_columns
from pedalflow.llm.kneser_ney import SortedHashes
from pedalflow.llm.tables import written
from pedalflow.llm.word_hashes import hash_words, mix

PASS_WINDOWS = 1_000_000
#: Letters and digits in lower case, other ASCII as a space, and the rest of UTF-8 as it is.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def words(text: str | None) -> list[bytes]:
    """Lower-case words: runs of ASCII letters and digits and of any other non-ASCII characters."""
    return (text or "").encode().translate(_WORD_BYTES).split()


class Matcher:
    """Wu-Manber search for item windows that all have ``length`` words.

    ``hashes`` are those of all item words, ``offsets`` tells where each item
    begins, and ``chosen`` which items have windows of this length.
    """

    def __init__(self, length: int, hashes: np.ndarray, offsets: np.ndarray, chosen: np.ndarray):
        self.length, self.block = length, min(2, length)
        counts = np.diff(offsets)[chosen]
        place = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        word = np.repeat(offsets[chosen], counts) + place
        whole = place >= self.block - 1  # a block ends here
        keys, shifts = self._blocks(hashes)[word[whole]], np.maximum(length - 1 - place[whole], 0)
        order = np.lexsort((shifts, keys))
        keys, shifts = keys[order], shifts[order]
        first = np.append(True, keys[1:] != keys[:-1])
        self.table = SortedHashes(keys[first])
        # A block that is not in the table finds the last entry.
        self.shifts = np.append(shifts[first][self.table.order], length - self.block + 1).astype(np.uint16)
        ends = word[place >= length - 1]
        windows = self._windows(hashes, ends)
        order = np.argsort(windows, kind="stable")
        self.windows, self.starts = windows[order], ends[order] - length + 1

    def _blocks(self, hashes: np.ndarray) -> np.ndarray:
        """For each word the hash of the block that ends with it."""
        if self.block == 1:
            return hashes
        return mix(hashes + np.append(np.uint64(0), mix(hashes[:-1] + np.uint64(1))))

    def _windows(self, hashes: np.ndarray, ends: np.ndarray) -> np.ndarray:
        out = np.zeros(len(ends), np.uint64)
        for k in range(self.length):
            out = mix(out + hashes[ends - k])
        return out

    def search(self, hashes: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """(last word, first words of item windows) wherever the hashes of a text's words match some window."""
        shifts, found, block, length = self.shifts[self.table.find(self._blocks(hashes))].tolist(), [], self.block, self.length
        for begin, behind in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
            at = begin + length - 1
            while at < behind:
                jump = shifts[at]
                if not jump:
                    found.append(at)
                at += jump or 1
        ends = np.array(found, np.int64)
        own = self._windows(hashes, ends)
        low, high = np.searchsorted(self.windows, own), np.searchsorted(self.windows, own, "right")
        for i in np.flatnonzero(high > low):
            yield found[i], self.starts[low[i] : high[i]]


class Passages:
    """The windows of all items, given as (number, text): one matcher for each length."""

    def __init__(self, items: list[tuple[int, str | None]], window: int):
        texts = [words(text) for _, text in items]
        sizes = np.array([len(t) for t in texts], np.int64)
        self.offsets = np.append(0, np.cumsum(sizes))
        self.numbers = np.array([number for number, _ in items], np.int64)
        lengths = np.fromiter((len(w) for t in texts for w in t), np.int64, int(sizes.sum()))
        self.text = b" ".join(b" ".join(t) for t in texts if t)
        self.at = np.append(0, np.cumsum(lengths + 1))
        hashes = hash_words(pa.array([text or "" for _, text in items], pa.string()))[0]
        own = np.minimum(sizes, window)
        self.matchers = [Matcher(int(n), hashes, self.offsets, np.flatnonzero(own == n)) for n in np.unique(own[own > 0])]

    def find(self, texts: pa.Array) -> tuple[np.ndarray, list[list[tuple[int, int]]], list[set[int]]]:
        """For each text its number of words, the disjoint runs of words in windows, and the numbers of the items found."""
        hashes, offsets = hash_words(texts)
        runs, items = [[] for _ in range(len(texts))], [set() for _ in range(len(texts))]
        held, own = -1, []
        for matcher in self.matchers:
            for last, starts in matcher.search(hashes, offsets) if len(hashes) else ():
                i = int(np.searchsorted(offsets, last, "right")) - 1
                if i != held:
                    held, own = i, words(texts[i].as_py())
                behind = last + 1 - int(offsets[i])
                text = b" ".join(own[behind - matcher.length : behind])
                same = [s for s in starts.tolist() if self.text[self.at[s] : self.at[s + matcher.length] - 1] == text]
                if same:
                    runs[i].append((behind - matcher.length, behind))
                    items[i].update(self.numbers[np.searchsorted(self.offsets, same, "right") - 1].tolist())
        return np.diff(offsets), [merge_spans(r) for r in runs], items


_built: dict[str, Passages] = {}


def _passages(key: str, items: list[tuple[int, str | None]], window: int) -> Passages:
    """The passages called ``key``, built once in each worker process. The last ones are kept."""
    if key not in _built:
        _built.clear()
        _built[key] = Passages(items, window)
    return _built[key]


def _passes(benchmark: DataFrame, id_col: str, text_col: str) -> Iterator[list[tuple[str | None, str | None]]]:
    """The items in runs of about PASS_WINDOWS words, fetched one partition at a time."""
    run, size = [], 0
    rows = benchmark.select(F.col(f"`{id_col}`").cast("string"), F.col(f"`{text_col}`"))
    for item, text in rows.toLocalIterator():
        run.append((item, text))
        size += len(text or "") // 5 + 1
        if size >= PASS_WINDOWS:
            yield run
            run, size = [], 0
    if run:
        yield run


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    keep: list[str] | None = None,
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    window: int = 10,
) -> DataFrame:
    """``docs`` with n_words, hit_spans and item_ids.

    ``hit_spans`` lists the runs of words, as [first, behind last), that lie in
    an occurrence of any item window; ``item_ids`` the items whose windows occur,
    as sorted distinct strings. A null text, or one without words, has no hits.
    Neither has an item without words. An item whose id is null marks words but
    cannot be listed. An empty benchmark hits nothing.
    """
    keep = list(docs.columns if keep is None else keep)
    spans_type = T.ArrayType(T.StructType([T.StructField("first", T.IntegerType()), T.StructField("behind", T.IntegerType())]))
    fields = [
        T.StructField("n_words", T.LongType()),
        T.StructField("hit_spans", spans_type),
        T.StructField("item_ids", T.ArrayType(T.StringType())),
    ]
    arrow_spans = pa.list_(pa.struct([("first", pa.int32()), ("behind", pa.int32())]))

    def scan(rows: DataFrame, items: list, kept: list[str]) -> DataFrame:
        shared, key = rows.sparkSession.sparkContext.broadcast(items), uuid.uuid4().hex

        def make_scorer():
            names = [name for name, _ in shared.value]
            passages = _passages(key, [(i, text) for i, (_, text) in enumerate(shared.value)], window)

            def score(texts: pa.Array) -> list[pa.Array]:
                counts, runs, items = passages.find(texts)
                spans = [[{"first": a, "behind": b} for a, b in own] for own in runs]
                found = [sorted({names[i] for i in own} - {None}) for own in items]
                return [pa.array(counts, pa.int64()), pa.array(spans, arrow_spans), pa.array(found, pa.list_(pa.string()))]

            return score

        return append_columns(rows, text_col, fields, make_scorer, kept)

    passes = _passes(benchmark, item_id_col, item_text_col)
    held = next(passes, [])
    more = next(passes, None)
    if more is None:
        return scan(docs, held, keep)
    # A benchmark of several passes: each adds its hits, and a written table between them keeps one pass in memory.
    carry = list(dict.fromkeys([*keep, text_col]))
    out = scan(docs, held, carry)
    while more is not None:
        before = written(out.withColumnsRenamed({"hit_spans": "_spans", "item_ids": "_items"}), "benchmark-pass")
        out = scan(before, more, [*carry, "_spans", "_items"])
        out = out.withColumn("hit_spans", F.concat("_spans", "hit_spans"))
        out = out.withColumn("item_ids", F.array_sort(F.array_union("_items", "item_ids"))).drop("_spans", "_items")
        more = next(passes, None)
    return out.select(*[F.col(f"`{c}`") for c in keep if c not in {f.name for f in fields}], *[f.name for f in fields])


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for first, behind in sorted(spans):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(behind, out[-1][1]))
        else:
            out.append((first, behind))
    return out


def count_hit_words(spans: str = "hit_spans"):
    """Words that lie in any span; spans may overlap."""
    ordered = F.array_sort(spans)
    start = F.struct(F.lit(0).alias("words"), F.lit(0).alias("upto"))

    def add(acc, s):
        gain = F.greatest(F.lit(0), s["behind"] - F.greatest(s["first"], acc["upto"]))
        return F.struct((acc["words"] + gain).alias("words"), F.greatest(acc["upto"], s["behind"]).alias("upto"))

    return F.aggregate(ordered, start, add, lambda acc: acc["words"]).cast("long")
