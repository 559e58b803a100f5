"""SimHash fingerprints of documents, and a search for all fingerprints within a Hamming radius."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pedalflow.llm.batches import append_columns
from pedalflow.llm.word_hashes import hash_shingles, hash_words, mix, text_bytes

BITS = 128
#: Votes of the eight bits of each byte value: +1 for a set bit, -1 for a clear one.
_VOTES = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.float64) * 2 - 1


def fingerprints(texts: pa.Array, shingle: int = 5) -> list[str]:
    """Each text's fingerprint as 32 hex digits.

    The terms are runs of ``shingle`` words, weighted by how often they occur.
    The hash of a term votes on every bit with that weight. A text without words
    votes with its bytes as one term; the empty text has the fingerprint 0.
    """
    hashes, offsets = hash_shingles(*hash_words(texts), shingle)
    n = len(texts)
    doc = np.repeat(np.arange(n), np.diff(offsets))
    votes = np.zeros((n, BITS))
    for half in range(2):
        term = mix(hashes + np.uint64(half * 0x9E3779B97F4A7C15)).view(np.uint8).reshape(-1, 8)
        for k in range(8):
            counts = np.bincount(doc * 256 + term[:, k], minlength=n * 256).reshape(n, 256)
            votes[:, 64 * half + 8 * k : 64 * half + 8 * k + 8] = counts @ _VOTES
    packed = np.packbits(votes > 0, axis=1)
    data, at = text_bytes(texts)
    for i in np.flatnonzero((np.diff(offsets) == 0) & (np.diff(at) > 0)):
        packed[i] = np.frombuffer(_digest(data[at[i] : at[i + 1]].tobytes()), np.uint8)
    return [row.tobytes().hex() for row in packed]


def _digest(data: bytes) -> bytes:
    import hashlib

    return hashlib.blake2b(data, digest_size=BITS // 8).digest()


def add_fingerprints(docs: DataFrame, columns: dict[str, str], keep: list[str] | None = None) -> DataFrame:
    """``docs`` with a fingerprint column for each text column; ``columns`` maps text columns to new names.

    One pass without a shuffle. Equal texts have equal fingerprints, and a null
    text counts as empty.
    """
    new = {name.lower() for name in columns.values()}
    keep = [c for c in (docs.columns if keep is None else keep) if c.lower() not in new or c in columns]
    for i, (text_col, name) in enumerate(columns.items()):
        rest = list(columns)[i + 1 :]
        made = list(columns.values())[:i]
        docs = append_columns(
            docs,
            text_col,
            [T.StructField(name, T.StringType())],
            lambda: lambda texts: [pa.array(fingerprints(texts), pa.string())],
            list(dict.fromkeys([*keep, *rest, *made])),
        )
    return docs.select(*[F.col(f"`{c}`") for c in dict.fromkeys([*(c for c in keep if c.lower() not in new), *columns.values()])])


def _words(fingerprint: Column) -> list[Column]:
    """The fingerprint as four 32-bit numbers."""
    return [F.conv(F.substring(fingerprint, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(BITS // 32)]


def distance(a: Column, b: Column) -> Column:
    """Bits in which two fingerprints differ."""
    return sum((F.bit_count(x.bitwiseXOR(y)) for x, y in zip(_words(a), _words(b), strict=True)), F.lit(0))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bits: 1 for equal texts, about 0.5 for unrelated ones."""
    return 1 - distance(a, b) / F.lit(float(BITS))


def find_within(queries: DataFrame, corpus: DataFrame, radius: int = 3, blocks: int | None = None, col: str = "fingerprint") -> DataFrame:
    """All pairs (query_fingerprint, fingerprint, distance) within ``radius`` bits.

    Fingerprints are cut into ``blocks`` (``radius`` + 1 by default). Two within
    the radius agree in at least ``blocks`` - ``radius`` of them, so one table for
    each choice of that many blocks, keyed by their bits, holds every pair. Both
    sides are reduced to distinct fingerprints first: copies cost nothing, and a
    caller joins the pairs back to its rows by fingerprint. Null fingerprints
    match nothing.
    """
    blocks = blocks or radius + 1
    edges = [round(i * BITS / 4 / blocks) for i in range(blocks + 1)]  # in hex digits
    chosen = list(combinations(range(blocks), blocks - radius))

    def tables(df: DataFrame, name: str) -> DataFrame:
        fp = F.col(name)
        keys = [
            F.concat(F.lit(f"{t}:"), *[F.substring(fp, 1 + edges[b], edges[b + 1] - edges[b]) for b in own])
            for t, own in enumerate(chosen)
        ]
        return df.select(F.col(f"`{col}`").alias(name)).where(fp.isNotNull()).distinct().select(name, F.explode(F.array(*keys)).alias("key"))

    pairs = tables(queries, "query_fingerprint").join(tables(corpus, "fingerprint"), "key")
    apart = distance(F.col("query_fingerprint"), F.col("fingerprint"))
    near = pairs.select("query_fingerprint", "fingerprint", apart.alias("distance")).where(F.col("distance") <= radius)
    return near.distinct()
