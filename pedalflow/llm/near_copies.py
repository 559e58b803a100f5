"""Group documents that are copies or near copies of each other.

Documents are compared as sets of five-word shingles, weighted by how often they
occur. DartMinHash signatures are cut into bands, and documents that agree in a
whole band meet in a bucket. There their signatures settle all pairs that are
clearly alike or clearly not. The other pairs are compared by their shingles, unless
other links connect them already. Connected documents form a class.

Equal texts are one node from the start, and texts that meet in several buckets with
the same others are compared in one. A bucket yields at most one link for each
member. A bucket of more than BUCKET different texts is dealt over several tasks:
first each part alone, then, block by block, all pairs that are not yet connected.
So only members outside a bucket's largest class are sent to more than a few tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pedalflow.llm.batches import append_columns, free_name, slices, whole_groups
from pedalflow.llm.dart_minhash import signatures, weighted_elements
from pedalflow.llm.tables import written
from pedalflow.llm.word_hashes import hash_shingles, hash_words, mix, text_bytes

SHINGLE, BANDS, ROWS = 5, 32, 8
#: Weighted similarity from which two texts are near copies.
ALIKE = 0.8
#: Shares of equal coordinates that settle a pair, five standard errors from ALIKE: below the first it is not alike, from the second on it is.
UNLIKE, SURE = 0.675, 0.925
#: Weight of the texts that are compared with each other in one task. A text weighs 1 and 1 more for every SHINGLES it has.
BUCKET, SHINGLES = 2048, 500
#: Classes whose first document is broadcast, at most. They are the largest.
LARGE_CLASSES = 100_000
#: Cells of the tables in which shared shingles are counted.
CELLS = 1 << 22


def _content_hashes(words: np.ndarray, offsets: np.ndarray, texts: pa.Array) -> np.ndarray:
    """One hash for each text's sequence of words, or for its bytes if it has no words."""
    place = np.arange(len(words)) - np.repeat(offsets[:-1], np.diff(offsets))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(words + place.astype(np.uint64) * np.uint64(0xD1342543DE82EF95)), dtype=np.uint64)])
    out = mix(sums[offsets[1:]] - sums[offsets[:-1]] + np.diff(offsets).astype(np.uint64))
    data, at = text_bytes(texts)
    for i in np.flatnonzero(np.diff(offsets) == 0):
        own = data[at[i] : at[i + 1]].astype(np.uint64)
        out[i] = mix(np.array([len(own)], np.uint64) + mix(own + np.arange(len(own), dtype=np.uint64) * np.uint64(257)).sum(dtype=np.uint64))[0]
    return out


def sign(texts: pa.Array) -> list[pa.Array]:
    """(node, sketch, bands, weight) of each text. A text without words has no bands: only equal texts join it."""
    words, offsets = hash_words(texts)
    node = _content_hashes(words, offsets, texts)
    darts = signatures(*weighted_elements(*hash_shingles(words, offsets, SHINGLE)), BANDS * ROWS)
    bands = np.zeros((len(texts), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
    for row in range(ROWS):
        bands = mix(bands + darts.reshape(-1, BANDS, ROWS)[:, :, row])
    some = np.diff(offsets) > 0
    edges = np.concatenate([[0], np.cumsum(some * BANDS)]).astype(np.int32)
    sketch = (darts >> np.uint64(40)).astype(np.uint8)
    return [
        pa.array(node.view(np.int64)),
        pa.array([row.tobytes() for row in sketch], pa.binary()),
        pa.ListArray.from_arrays(pa.array(edges), pa.array(bands[some].ravel().view(np.int64))),
        pa.array(1 + np.diff(offsets) // SHINGLES),
    ]


def unit_shingles(texts: pa.Array) -> list[pa.Array]:
    """The shingles of each text as a plain set: one that occurs n times gives n different units."""
    hashes, offsets = hash_shingles(*hash_words(texts), SHINGLE)
    text = np.repeat(np.arange(len(texts)), np.diff(offsets))
    hashes = hashes[np.lexsort((hashes, text))]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    at = np.flatnonzero(new)
    turn = np.arange(len(hashes)) - np.repeat(at, np.diff(np.append(at, len(hashes))))
    units = mix(hashes + turn.astype(np.uint64) * np.uint64(0xD1342543DE82EF95))
    return [pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(units.view(np.int64)))]


def connected(sketches: np.ndarray) -> np.ndarray:
    """For each row the first row that it is connected to through rows that are surely alike."""
    leader = np.arange(len(sketches))
    left = np.arange(len(sketches))
    while len(left):
        first, left = left[0], left[1:]
        going = [first]
        while going and len(left):
            like = (sketches[left] == sketches[going.pop()]).mean(1) >= SURE
            leader[left[like]] = first
            going.extend(left[like])
            left = left[~like]
    return leader


def in_doubt(sketches: np.ndarray, roots: np.ndarray) -> np.ndarray:
    """Whether each row may be alike to one of another root."""
    out = np.zeros(len(roots), bool)
    for i in range(len(roots) - 1):
        others = i + 1 + np.flatnonzero(roots[i + 1 :] != roots[i])
        like = others[np.count_nonzero(sketches[others] == sketches[i], axis=1) >= UNLIKE * sketches.shape[1]]
        out[like] = True
        out[i] |= len(like) > 0
    return out


def joined_by_shingles(units: np.ndarray, offsets: np.ndarray, roots: np.ndarray) -> np.ndarray:
    """For each row a row of another root that is alike and connects it to those before, or itself."""
    n, size = len(roots), np.diff(offsets)
    _, column, times = np.unique(units, return_inverse=True, return_counts=True)
    held = times[column] > 1
    column, row = (np.cumsum(times > 1) - 1)[column[held]], np.repeat(np.arange(n), size)[held]
    order = np.argsort(column, kind="stable")
    column, row = column[order], row[order]
    both, wide = np.zeros((n, n), np.float32), max(1, CELLS // n)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, wide):
        own = slice(*np.searchsorted(column, [start, start + wide]))
        cells = np.zeros((n, min(wide, int(column[-1]) + 1 - start)), np.float32)
        cells[row[own], column[own] - start] = 1
        both += cells @ cells.T
    link, left = np.arange(n), np.ones(n, bool)
    for first in range(n):
        going = [first] if left[first] else []
        left[first] = False
        while going:
            i = going.pop()
            shared = both[i].astype(float)
            new = np.flatnonzero(left & (roots != roots[i]) & (shared / (size + size[i] - shared) >= ALIKE))
            link[new], left[new] = i, False
            going.extend(new)
    return link


KEY = ["bucket", "part", "other"]


def _sketches(rows: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(rows["sketch"].to_pylist()), np.uint8).reshape(len(rows), -1)


def _sure_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, edges in whole_groups(batches, KEY):
        sketches, node = _sketches(rows), rows["node"].to_numpy()
        leader = np.repeat(edges[:-1], np.diff(edges))
        unlike = (sketches == sketches[leader]).mean(1) < SURE
        for i in np.unique(np.searchsorted(edges, np.flatnonzero(unlike), "right") - 1):  # not all are like the first
            leader[edges[i] : edges[i + 1]] = edges[i] + connected(sketches[edges[i] : edges[i + 1]])
        yield _pairs(node, leader)


def _doubtful(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, edges in whole_groups(batches, KEY):
        sketches, roots = _sketches(rows), rows["root"].to_numpy()
        kept = np.concatenate([in_doubt(sketches[a:b], roots[a:b]) for a, b in zip(edges[:-1], edges[1:], strict=True)])
        yield from rows.select(["node", "root", *KEY]).filter(pa.array(kept)).to_batches()


def _shingle_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, edges in whole_groups(batches, KEY):
        node, roots = rows["node"].to_numpy(), rows["root"].to_numpy()
        units = pa.concat_arrays([unit_shingles(texts.slice(at, n))[0] for texts in rows["text"].chunks for at, n in slices(texts)])
        at, values = units.offsets.to_numpy(), units.values.to_numpy()
        link = [a + joined_by_shingles(values[at[a] : at[b]], at[a : b + 1] - at[a], roots[a:b]) for a, b in zip(edges[:-1], edges[1:], strict=True)]
        yield _pairs(node, np.concatenate(link))


def _pairs(node: np.ndarray, link: np.ndarray) -> pa.RecordBatch:
    """(a, b), a > b, for each row that is linked to another one."""
    own, other = node[link != np.arange(len(node))], node[link[link != np.arange(len(node))]]
    return pa.RecordBatch.from_arrays([pa.array(np.maximum(own, other)), pa.array(np.minimum(own, other))], names=["a", "b"])


def _in_groups(members: DataFrame, about: DataFrame, run, schema: str) -> DataFrame:
    """``run`` over whole groups of ``members`` (node and KEY), with what ``about`` has on each node."""
    return members.join(about, "node").repartition(*KEY).sortWithinPartitions(*KEY, "node").mapInArrow(run, schema)


def _open_blocks(buckets: DataFrame, roots: DataFrame) -> DataFrame:
    """(node, root, KEY): blocks in which all members of a bucket meet that have different roots.

    A large bucket's largest class is dealt over parts of its own, which meet the
    parts of all other members, but not each other.
    """
    rooted = buckets.join(roots, "node", "left").select("node", "bucket", "weight", F.coalesce("root", "node").alias("root"))
    classes = rooted.groupBy("bucket", "root").agg(F.sum("weight").alias("n"))
    top = classes.groupBy("bucket").agg(F.sum("n").alias("n"), F.max(F.struct("n", "root")).alias("top")).where("top.n < n")
    large = F.col("n") > BUCKET
    outer = F.when(large, F.ceil((F.col("n") - F.col("top.n")) / BUCKET)).otherwise(1)
    inner = F.when(large, F.ceil(F.col("top.n") / BUCKET)).otherwise(0)
    top = top.select("bucket", outer.alias("outer"), inner.alias("inner"), F.when(large, F.col("top.root")).alias("top"))
    inside, spread = F.coalesce(F.col("root") == F.col("top"), F.lit(False)), F.xxhash64("node", "bucket")
    part = F.when(inside, F.col("outer") + F.pmod(spread, F.greatest("inner", F.lit(1)))).otherwise(F.pmod(spread, F.col("outer")))
    met = F.when(inside, F.col("outer")).otherwise(F.col("outer") + F.col("inner"))
    dealt = rooted.join(top, "bucket").select("node", "root", "bucket", part.alias("p"), F.explode(F.sequence(F.lit(0).cast("long"), met - 1)).alias("o"))
    return dealt.select("node", "root", "bucket", F.least("p", "o").alias("part"), F.greatest("p", "o").alias("other"))


def link_texts(signed: DataFrame, texts: DataFrame) -> DataFrame:
    """Links (a, b), a > b, that connect all nodes of ``signed`` (node, sketch, bands, weight) that are alike. ``texts`` has their (text)."""
    signed = written(signed.where(F.size("bands") > 0).dropDuplicates(["node"]), "signatures")
    members, sketches = signed.select("node", "weight", F.explode("bands").alias("bucket")), signed.select("node", "sketch")
    sets = members.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("count"), F.sum("weight").alias("n"), F.bit_xor(F.xxhash64("node")).alias("members")
    )
    sets = sets.where("count > 1").groupBy("members", "count", "n").agg(F.min("bucket").alias("bucket"))
    buckets = written(members.join(sets, "bucket").select("node", "weight", "bucket", "n"), "buckets")
    part = F.pmod(F.xxhash64("node", "bucket"), F.ceil(F.col("n") / BUCKET))
    alone = buckets.select("node", "bucket", part.alias("part"), F.lit(0).cast("long").alias("other"))
    sure = written(_in_groups(alone, sketches, _sure_links, "a long, b long").distinct(), "sure-links")
    schema = "node long, root long, bucket long, part long, other long"
    doubtful = written(_in_groups(_open_blocks(buckets, components(sure)), sketches, _doubtful, schema), "doubtful")
    needed = written(doubtful.select("node").distinct(), "doubtful-texts")
    needed = F.broadcast(needed) if needed.count() <= 1_000_000 else needed
    own = append_columns(texts, "text", [T.StructField("node", T.LongType())], lambda: lambda t: [pa.array(_content_hashes(*hash_words(t), t).view(np.int64))])
    # Texts take half the room of their shingles' hashes in a shuffle, and come out of this one as the next join needs them.
    own = own.join(needed, "node", "left_semi").dropDuplicates(["node"])
    return sure.unionByName(_in_groups(doubtful, own, _shingle_links, "a long, b long")).distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node with a link: the smallest node that it is connected to.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours, then its smaller ones, to the smallest of all. The links shrink
    to stars, in about as many rounds as the logarithm of the longest path.
    """
    now, mark = written(links, "components"), None
    while True:
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        now = written(small.unionByName(least.withColumnRenamed("m", "b")).distinct(), "components")
        seen = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == mark:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
        mark = seen


def group_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with copy_class, the smallest id in the document's class, and copy_first, true for one document of each class.

    Null and empty texts are equal, and so form a class. Of rows with the same
    smallest id one is first.
    """
    keep = list(docs.columns if keep is None else keep)
    carried = list(dict.fromkeys([*keep, id_col]))
    row, *own = (free_name(f"_{c}", carried) for c in ("row", "node", "sketch", "bands", "weight"))
    kinds = T.LongType(), T.BinaryType(), T.ArrayType(T.LongType()), T.LongType()
    fields = [T.StructField(name, kind) for name, kind in zip(own, kinds, strict=True)]
    signed = append_columns(docs, text_col, fields, lambda: sign, carried)
    signed = written(signed.withColumn(row, F.monotonically_increasing_id()), "signed-documents")
    nodes = signed.select(*[F.col(c).alias(name) for c, name in zip(own, ("node", "sketch", "bands", "weight"), strict=True)])
    roots = components(link_texts(nodes, docs.select(F.col(f"`{text_col}`").alias("text"))))
    rows = signed.select(F.col(row).alias("row"), F.col(f"`{id_col}`").alias("id"), F.col(own[0]).alias("node")).join(roots, "node", "left")
    rows = written(rows.select("row", "id", F.coalesce("root", "node").alias("root")), "class-members")
    firsts = rows.groupBy("root").agg(F.min(F.struct("id", "row")).alias("first"), F.count(F.lit(1)).alias("n"))
    firsts = written(firsts, "class-firsts")
    # So few classes are larger than this that they fit a broadcast; no task then gets one of them whole.
    size = max(1000, (firsts.agg(F.sum("n")).first()[0] or 0) // LARGE_CLASSES)
    large = F.broadcast(firsts.where(F.col("n") > size))
    small = rows.join(large, "root", "left_anti").join(firsts.where(F.col("n") <= size), "root")
    classes = rows.join(large, "root").unionByName(small).select(
        F.col("row").alias(row), F.col("first.id").alias("copy_class"), (F.col("row") == F.col("first.row")).alias("copy_first")
    )
    kept = [c for c in keep if c.lower() not in ("copy_class", "copy_first")]
    columns = [F.col(f"`{c}`") for c in kept]
    return signed.select(row, *columns).join(classes, row).select(*columns, "copy_class", "copy_first")
