"""Group spelling variants: words that differ by one inserted, deleted or replaced character.

The shorter of two such words, or either of two equally long ones, is cut into PARTS
stretches. Outside the stretch that holds the difference both words are the same. So
they meet in the block for that stretch, whose key is all that lies before and behind
it. Within a block the words are rows of padded code-point matrices, one aligned left
and one right. These give every pair's common prefix and suffix, and two words are
near if both together reach the longer length less one.

Large blocks are cut into tiles, and every pair of tiles is compared by a task of its
own. Tasks return each word's count of near words and the most frequent of them, never
the pairs.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalflow.llm.batches import whole_groups
from pedalflow.llm.tables import written

PARTS = 4
#: Characters in a tile, and in the matrices that are compared at once.
TILE, CELLS = 1 << 14, 1 << 22
#: Distinct words that a counting task holds.
HELD = 300_000
#: Words of Latin letters. A to Z count as a to z; accented letters keep their case.
WORD = re.compile("[A-Za-zÀ-ÿ]+")


def count_words(
    docs: DataFrame, rewrite: Callable[[object, str], str] | None = None, id_col: str = "doc_id", text_col: str = "text", pattern: re.Pattern = WORD
) -> DataFrame:
    """(word, n) of all texts: how often each run of ``pattern`` occurs, A to Z in lower case. Null texts have none.

    ``rewrite`` may replace a word by another, such as a known correction. It is
    called once for each document id and distinct word. What it makes empty goes.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            found = pa.RecordBatch.from_arrays([pa.array(total.keys(), pa.string()), pa.array(total.values(), pa.int64())], names=["word", "n"])
            total.clear()
            return found

        for batch in batches:
            for name, text in zip(*batch.columns, strict=True):
                words = (m[0] for m in pattern.finditer((text.as_py() or "").encode().lower().decode()))
                own = Counter(words)
                if rewrite:
                    name = name.as_py()
                    for word, n in own.items():
                        total[rewrite(name, word)] += n
                else:
                    total.update(own)
                if len(total) > HELD:
                    yield counted()
        yield counted()

    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    return rows.mapInArrow(run, "word string, n long").where("word != ''").groupBy("word").agg(F.sum("n").alias("n"))


def _blocks(words: DataFrame) -> DataFrame:
    """(bucket, m, first, behind, word, n): every word in its blocks, among words of m and m + 1 characters."""
    keys = []
    for extra in (0, 1):
        m = F.char_length("word") - extra
        for k in range(PARTS):
            first, behind = F.floor(m * k / PARTS).cast("int"), F.floor(m * (k + 1) / PARTS).cast("int")
            ahead, after = F.substring("word", F.lit(1), first), F.substring("word", behind + 1 + extra, m - behind)
            bucket = F.xxhash64(F.lit(k), m, ahead, after)
            keys.append(F.when(behind > first, F.struct(bucket.alias("bucket"), m.alias("m"), first.alias("first"), behind.alias("behind"))))
    return words.select("word", "n", F.explode(F.array_compact(F.array(*keys))).alias("key")).select("key.*", "word", "n")


def _tiled(blocks: DataFrame) -> DataFrame:
    """``blocks`` with (part, other), the pair of tiles that a row belongs to, and ``tile``, its own of the two."""
    tiles = F.ceil(F.count(F.lit(1)) * (F.max("m") + 1) / TILE)
    large = written(blocks.groupBy("bucket").agg(tiles.alias("tiles")).where("tiles > 1"), "large-blocks")
    if large.count() <= 1_000_000:
        large = F.broadcast(large)
    tiles = F.coalesce("tiles", F.lit(1))
    rows = blocks.join(large, "bucket", "left").withColumn("tile", F.pmod(F.xxhash64("word"), tiles))
    rows = rows.withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), tiles - 1)))
    return rows.select("bucket", F.least("tile", "with").alias("part"), F.greatest("tile", "with").alias("other"), "tile", "m", "first", "behind", "word", "n")


def _near_in_blocks(rows: pa.Table) -> pa.RecordBatch:
    """For each row with near words in its block: the word, how many there are, and the most frequent (ties: the smallest)."""
    block = np.column_stack([rows[c].to_numpy() for c in ("bucket", "part", "other")])
    tile, m, low, high, n = (rows[c].to_numpy() for c in ("tile", "m", "first", "behind", "n"))
    names = rows["word"].to_pylist()
    words = np.array(names)
    left = words.view(np.uint32).reshape(len(words), -1)
    right = np.array([w[::-1] for w in names]).view(np.uint32).reshape(len(words), -1)
    length = np.array([len(w) for w in names])
    order = np.lexsort((words, -n))
    rank = np.empty(len(n), np.int64)
    rank[order] = np.arange(len(n))
    count, best = np.zeros(len(n), np.int64), np.full(len(n), len(n))
    a = np.arange(len(n))
    for apart in range(1, len(n)):
        a = a[a + apart < len(n)]
        a = a[(block[a] == block[a + apart]).all(1)]
        if not len(a):
            break
        # Two of the longer words meet in a block of their own, and two of one tile where it is compared with itself.
        i = a[((length[a] == m[a]) | (length[a + apart] == m[a])) & ((tile[a] != tile[a + apart]) | (block[a, 1] == block[a, 2]))]
        j = i + apart
        longer = np.maximum(length[i], length[j])
        prefix, suffix = _common(left, i, j, longer), _common(right, i, j, longer)
        turn = np.minimum(prefix, m[i] - 1)  # equal letters side by side may bring a pair into two blocks
        near = (prefix + suffix >= longer - 1) & (turn >= low[i]) & (turn < high[i])
        for x, y in ((i[near], j[near]), (j[near], i[near])):  # no row occurs twice in either
            count[x] += 1
            best[x] = np.minimum(best[x], rank[y])
    some = np.flatnonzero(count)
    top = order[best[some]]
    texts = pa.array(names)
    columns = [texts.take(pa.array(some)), pa.array(count[some]), pa.array(n[top]), texts.take(pa.array(top))]
    return pa.RecordBatch.from_arrays(columns, names=["word", "n_near", "near_n", "near"])


def _common(codes: np.ndarray, i: np.ndarray, j: np.ndarray, longer: np.ndarray) -> np.ndarray:
    """Length of the common beginning of the rows i and j. Shorter rows end in zeros."""
    differ = codes[i] != codes[j]
    return np.where(differ.any(1), differ.argmax(1), longer)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, edges in whole_groups(batches, ["m", "bucket", "part", "other"]):
        widest = rows["m"].to_numpy()[edges[1:] - 1] + 1  # ascends, as rows are sorted by m
        start = 0
        for g in range(1, len(edges)):
            if g == len(edges) - 1 or (edges[g + 1] - edges[start]) * widest[g] > CELLS:
                if edges[g] - edges[start] > 1:
                    yield _near_in_blocks(rows.slice(edges[start], edges[g] - edges[start]))
                start = g


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, near_n, near) for each of the distinct ``words`` (word, n) that has near words.

    ``near`` is the most frequent one, the smallest in code-point order of several, and ``near_n`` its n.
    """
    key = ["m", "bucket", "part", "other"]
    found = _tiled(_blocks(words)).repartition(*key).sortWithinPartitions(*key).mapInArrow(_compare, "word string, n_near long, near_n long, near string")
    top = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("near"))).alias("top")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), top).select("word", "n_near", (-F.col("top.less")).alias("near_n"), "top.near")


def group_variants(words: DataFrame, ratio: float = 2.0) -> DataFrame:
    """(word, n, n_near, form, form_n, root) for each of ``words`` (word, n), which are distinct and not null.

    A word's ``form`` is its most frequent near word, if that is at least ``ratio``
    times as frequent. ``root`` is where following the forms ends, the word itself
    without one. ``ratio`` must exceed 1, so that forms never lead in a circle.
    """
    if ratio <= 1:
        raise ValueError("ratio must exceed 1")
    words = written(words.where("word is not null").select("word", F.col("n").cast("long")), "words")
    is_form = F.coalesce(F.col("near_n") >= F.col("n") * ratio, F.lit(False))
    found = words.join(near_words(words), "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, F.col("near")).alias("form"),
        F.when(is_form, F.col("near_n")).alias("form_n"),
    )
    found = written(found, "forms")
    steps = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:  # each round doubles the steps taken
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        steps = written(steps.join(further, "root", "left").select("word", F.coalesce("beyond", "root").alias("root"), F.col("beyond").isNotNull().alias("more")), "roots")
        going = steps.where("more").limit(1).count()
        steps = steps.drop("more")
        if not going:
            return found.join(steps, "word", "left").select("word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))
