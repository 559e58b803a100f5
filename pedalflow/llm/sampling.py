"""Bounded, repeatable samples of labelled documents for fitting classifiers."""

from __future__ import annotations

import zlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


#: Characters that the texts of a sample have together, unless single texts are longer.
MOST_CHARS = 1 << 26


def crc_remainder(key: Column, by: int) -> Column:
    """crc32 of the key's text modulo ``by``; a null key counts as empty text."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % by


def fraction_of(key: Column, seed: str) -> Column:
    """A number in [0, 1) that depends on the key and the seed alone."""
    return F.pmod(F.xxhash64(F.lit(seed), key), F.lit(1 << 52)) / F.lit(float(1 << 52))


def sample_per_class(rows: DataFrame, class_col: str, key_col: str, per_class: int, total: int | None = None) -> DataFrame:
    """About ``per_class`` rows of each non-null class, chosen by a hash of their keys.

    With ``total``, many classes share that many rows evenly. One count per class reaches the driver.
    """
    rows = rows.where(F.col(class_col).isNotNull())
    counts = {r[0]: r[1] for r in rows.groupBy(class_col).count().collect()}
    if not counts:
        return rows.limit(0)
    each = min(per_class, total // len(counts)) if total else per_class
    share = F.create_map(*[F.lit(x) for c, n in counts.items() for x in (c, each / n)])
    return rows.where(fraction_of(F.col(key_col), "sample") < share[F.col(class_col)])


def shortest_texts(sample: DataFrame, class_col: str, key_col: str, most_chars: int = MOST_CHARS) -> DataFrame:
    """The shortest texts of each class, up to an even share of ``most_chars``, and at least one of each class.

    The length of every text in ``sample`` reaches the driver.
    """
    sample = sample.where("text is not null")
    place = F.struct(F.char_length("text").cast("long").alias("chars"), F.xxhash64(key_col).alias("turn"))
    places = {}
    for name, at in sample.select(class_col, place).collect():
        places.setdefault(name, []).append(tuple(at))
    if not places:
        return sample
    last = []
    for name, own in places.items():
        own.sort()
        held, n = own[0][0], 1
        while n < len(own) and held + own[n][0] <= most_chars // len(places):
            held, n = held + own[n][0], n + 1
        last += [F.lit(name), F.struct(*[F.lit(x).cast("long").alias(c) for x, c in zip(own[n - 1], ("chars", "turn"), strict=True)])]
    return sample.where(place <= F.create_map(*last)[F.col(class_col)])


def labelled_texts(
    docs: DataFrame, labels: DataFrame, label: str, per_class: int, most_chars: int = MOST_CHARS
) -> tuple[list[tuple[str, int]], float]:
    """(text, label) of about ``per_class`` labelled documents of each class, and the share of label 1 among all labels.

    The texts come whole and in a fixed order. If they have more than ``most_chars``
    together, the longest are left out, but each class keeps one.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("_label")).where("_label in (0, 1)")
    prior = known.agg(F.avg("_label")).first()[0] or 0.0
    chosen = sample_per_class(known, "_label", "doc_id", per_class)
    rows = shortest_texts(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "_label", "doc_id", most_chars).collect()
    spread = sorted(rows, key=lambda r: (zlib.crc32(str(r.doc_id).encode()), r.text))
    return [(r.text, r["_label"]) for r in spread], prior
