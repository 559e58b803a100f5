"""Score texts with a weighted backoff automaton built from corpus counts.

Tokens are runs of characters between ASCII white space, with A-Z in lower case,
and one end token closes every text. Counts cover every training text.

Each token is a state. A pair of tokens seen at least ``least`` times is an arc.
Where a state has no arc for the next token, its failure arc leads to the root,
which scores the token by its own count. Probabilities sum to 1 over the known
tokens and one event for all unknown ones.

Counts of tokens and arcs grow with the corpus and stay in tables. The most frequent
ones are broadcast as well, and a text is traversed where it lies: the traversal notes
what it does not find there, and one join adds it. How many are broadcast changes no
result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pedalflow.llm.batches import slices
from pedalflow.llm.kneser_ney import SortedHashes
from pedalflow.llm.tables import written
from pedalflow.llm.word_hashes import TOKENS, hash_words, mix

END = np.uint64(0x5EED0FE4DC0FFEE1)
#: Most tokens and most arcs that are broadcast.
STATES, ARCS = 1 << 19, 1 << 21
#: Pairs seen less often are left to the failure arc: they would mostly help texts to recall themselves.
LEAST = 2
#: How many observations of a state the root's distribution counts for.
STRENGTH = 1000.0
#: Tokens gathered in a task before their counts are handed on.
HELD = 1 << 22
#: Set in the keys of tokens, never in those of pairs. These leave the next bit free too.
TOKEN_KEY = np.uint64(1 << 63)


def token_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's tokens with the end token behind them, and offsets by text."""
    hashes, offsets = hash_words(texts, TOKENS)
    return np.insert(hashes, offsets[1:], END) | TOKEN_KEY, offsets + np.arange(len(offsets))


def tokens_before(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The token before each one. A text starts behind an end token."""
    before = np.empty_like(hashes)
    before[1:] = hashes[:-1]
    before[offsets[:-1]] = END | TOKEN_KEY
    return before


def pair_keys(before: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return mix(mix(before) + hashes) >> np.uint64(2)


class Held:
    """Counts and gains of the most frequent keys; place -1 finds zeros, or ``missing`` as the gain."""

    def __init__(self, rows: pa.Table, missing: float = 0.0):
        self.index = SortedHashes(rows["key"].to_numpy().view(np.uint64))
        self.counts = np.append(rows["n"].to_numpy()[self.index.order], 0)
        self.gains = np.append(rows["gain"].to_numpy()[self.index.order], missing)


@dataclass
class Automaton:
    """``unknown`` is the log10-probability of all unknown tokens together."""

    tokens: Held
    arcs: Held
    total: int
    kinds: int
    discount: float
    unknown: float


@dataclass
class CorpusModel:
    """``rest``: count and gain of each token and arc that the automaton does not hold."""

    automaton: Automaton
    rest: DataFrame


def _counted(docs: DataFrame, text_col: str, pairs: bool) -> DataFrame:
    """Count the tokens (key) or pairs (before, key) of all texts: in each task first, then over tasks."""
    names = ["before", "key"] if pairs else ["key"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def flush() -> pa.RecordBatch:
            columns = [np.concatenate(c) for c in zip(*held, strict=True)]
            if pairs:
                _, at, n = np.unique(pair_keys(*columns), return_index=True, return_counts=True)
                columns = [c[at] for c in columns]
            else:
                columns[0], n = np.unique(columns[0], return_counts=True)
            return pa.RecordBatch.from_arrays([*[pa.array(c.view(np.int64)) for c in columns], pa.array(n)], names=[*names, "n"])

        for batch in batches:
            texts = pa.compute.fill_null(batch.column(0), "")
            for at, n in slices(texts):
                hashes, offsets = token_hashes(texts.slice(at, n))
                held.append([tokens_before(hashes, offsets), hashes] if pairs else [hashes])
                size += len(hashes)
                if size > HELD:
                    yield flush()
                    held, size = [], 0
        if size:
            yield flush()

    schema = ", ".join(f"{c} long" for c in [*names, "n"])
    return docs.select(F.col(f"`{text_col}`")).mapInArrow(run, schema).groupBy(*names).agg(F.sum("n").alias("n"))


def _split(counts: DataFrame, most: int) -> tuple[pa.Table, DataFrame]:
    """The most frequent keys, ``most`` at most, and the others. Keys of about the same count stay together."""
    level = F.floor(F.log2("n") * 16)
    held, least = 0, None
    for row in sorted(counts.groupBy(level.alias("level")).count().collect(), reverse=True):
        held += row["count"]
        if held > most:
            break
        least = row["level"]
    if least is None:
        return counts.limit(0).toArrow(), counts
    return counts.where(level >= least).toArrow(), counts.where(level < least)


def fit_automaton(docs: DataFrame, text_col: str = "text", states: int = STATES, arcs: int = ARCS, least: int = LEAST) -> CorpusModel:
    """Count all tokens and pairs of ``docs`` and build the automaton. A null text counts as empty: it has the end token alone."""
    tokens = written(_counted(docs, text_col, False), "token-counts")
    once = lambda k: F.count_if(F.col("n") == k)
    total, kinds, singles, doubles = tokens.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n"), once(1), once(2)).first()
    discount = min(0.9, max(0.1, singles / max(1, singles + 2 * doubles)))
    unknown = float(np.log10(discount * kinds / total)) if total else 0.0
    pairs = written(_counted(docs, text_col, True).where(F.col("n") >= least), "pair-counts")
    alone = (F.col("n") - discount) / max(1, total)

    # Every token is also the one before another, as an end token stands before each text: its failure arc counts with it.
    leaving = pairs.groupBy(F.col("before").alias("key")).agg(F.sum("n").alias("leaving"))
    failure = F.log10(F.lit(STRENGTH) / (F.coalesce("leaving", F.lit(0)) + STRENGTH))
    scored = written(tokens.join(leaving, "key", "left").select("key", "n", (F.log10(alone) + failure).alias("gain")), "tokens")

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            before, key = (batch.column(c).to_numpy().view(np.uint64) for c in (0, 1))
            yield pa.RecordBatch.from_arrays([pa.array(pair_keys(before, key).view(np.int64)), *batch.columns[2:]], names=["key", "n", "gain"])

    gains = pairs.join(tokens.select("key", alone.alias("alone")), "key").select("before", "key", "n", F.log10(1 + F.col("n") / (STRENGTH * F.col("alone"))).alias("gain"))
    linked = written(gains.mapInArrow(keyed, "key long, n long, gain double"), "arcs")
    (top, rare), (held, others) = _split(scored, states), _split(linked, arcs)
    rest = rare.select("key", F.col("n").alias("count"), (F.col("gain") - unknown).alias("gain"))
    rest = rest.unionByName(others.select("key", F.lit(0).cast("long").alias("count"), "gain"))
    return CorpusModel(Automaton(Held(top, unknown), Held(held), total, kinds, discount, unknown), rest)


def _needed(known: Automaton, texts: pa.Array) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Sums by text (tokens, known tokens, base score, score), and (text, key, n) of what the automaton does not hold."""
    hashes, offsets = token_hashes(texts)
    pairs = pair_keys(tokens_before(hashes, offsets), hashes)
    token, arc = known.tokens.index.find(hashes), known.arcs.index.find(pairs)
    text = np.repeat(np.arange(len(texts)), np.diff(offsets))
    base = np.log10((known.tokens.counts[token] + 0.1) / (known.total + 0.1 * (known.kinds + 1)))
    sums = [np.bincount(text, v, len(texts)) for v in (token >= 0, base, known.tokens.gains[token] + known.arcs.gains[arc])]
    owner = np.concatenate([text[token < 0], text[arc < 0]])
    keys = np.concatenate([hashes[token < 0], pairs[arc < 0]]).view(np.int64)
    order = np.lexsort((keys, owner))
    owner, keys = owner[order], keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])
    at = np.flatnonzero(new)
    return [np.diff(offsets), sums[0].astype(np.int64), *sums[1:]], [owner[at], keys[at], np.diff(np.append(at, len(keys)))]


def score_texts(docs: DataFrame, model: CorpusModel, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with n_tokens, n_known, train_tokens, base_score and score.

    ``score`` is the automaton's log10-probability of the text. ``base_score`` is
    that of single tokens with 0.1 added to each count, for comparison.
    ``n_known`` counts the tokens that occur in the training texts. The columns
    in ``keep`` travel through the join, so name only those that are needed.
    """
    sums = [
        T.StructField("n_tokens", T.LongType()),
        T.StructField("n_known", T.LongType()),
        T.StructField("base_score", T.DoubleType()),
        T.StructField("score", T.DoubleType()),
    ]
    new = {f.name for f in sums} | {"train_tokens"}
    kept = [c for c in (docs.columns if keep is None else keep) if c.lower() not in new]
    shared = docs.sparkSession.sparkContext.broadcast(model.automaton)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row with ``head`` for every text, and one without for everything that it needs from the tables."""
        known, row = shared.value, TaskContext.get().partitionId() << 33
        for batch in batches:
            texts = pa.compute.fill_null(batch.column(0), "")
            for at, n in slices(texts):
                numbers, (owner, keys, times) = _needed(known, texts.slice(at, n))
                columns = [c.slice(at, n) for c in batch.columns[1:]] + [pa.array(v) for v in numbers]
                head = pa.StructArray.from_arrays(columns, names=[*kept, *[f.name for f in sums]])
                rows = np.arange(row, row + n)
                # Keys of heads match nothing, and all differ, so that they spread over the join's tasks.
                for part in ([rows, rows | (1 << 62), np.zeros(n, np.int64), head], [rows[owner], keys, times, pa.nulls(len(keys), head.type)]):
                    yield pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in part], names=["row", "key", "times", "head"])
                row += n

    schema = T.StructType(
        [T.StructField(c, T.LongType()) for c in ("row", "key", "times")] + [T.StructField("head", T.StructType([docs.schema[c] for c in kept] + sums))]
    )
    walked = docs.select(F.col(f"`{text_col}`").alias("_text"), *[F.col(f"`{c}`") for c in kept]).mapInArrow(run, schema)
    found = walked.join(model.rest, "key", "left").where("head is not null or gain is not null")
    times = F.col("times")
    whole = found.groupBy("row").agg(
        F.first("head", ignorenulls=True).alias("head"),
        F.sum(F.when(F.col("count") > 0, times).otherwise(0)).alias("known"),
        F.coalesce(F.sum(times * F.log10((F.col("count") + 0.1) / 0.1)), F.lit(0.0)).alias("base"),
        F.coalesce(F.sum(times * F.col("gain")), F.lit(0.0)).alias("gain"),
    )
    return whole.select(
        *[F.col(f"head.`{c}`") for c in kept],
        "head.n_tokens",
        (F.col("head.n_known") + F.col("known")).alias("n_known"),
        F.lit(int(model.automaton.total)).cast("long").alias("train_tokens"),
        (F.col("head.base_score") + F.col("base")).alias("base_score"),
        (F.col("head.score") + F.col("gain")).alias("score"),
    )
