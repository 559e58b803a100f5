"""Mix sources to target weights by iterative proportional fitting.

Documents fall into cells by source, language and topic. Their token counts are
summed by cell once; raking then scales the cells' weights to the target shares
of one dimension after another until all hold together. The weights become
sampling probabilities, so that the expected tokens of the sample have the target
shares.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalflow.llm.batches import free_name
from pedalflow.llm.sampling import fraction_of
from pedalflow.llm.tables import written

#: A topic for documents that match a pattern, the first that does.
TOPICS = {
    "legal": r"(?i)\b(licen[sc]ed?|copyright|warranty|terms of use|all rights reserved)\b",
    "contact": r"[\w.+-]+@[\w-]+\.\w+|\+\d[\d ()-]{7,}\d",
    "tabular": r"\|[^|\n]+\|",
}


def topic_of(text: Column, topics: dict[str, str] = TOPICS) -> Column:
    """The first topic whose pattern occurs in the text, or ``general``."""
    return reduce(lambda rest, t: F.when(F.coalesce(text.rlike(t[1]), F.lit(False)), t[0]).otherwise(rest), reversed(topics.items()), F.lit("general"))


def tempered_targets(cells: DataFrame, dimension: str, power: float) -> DataFrame:
    """(value, target): shares in proportion to the present ones raised to ``power``. 1 keeps them, 0 makes all values equal."""
    sums = cells.groupBy(F.col(dimension).alias("value")).agg(F.sum("tokens").alias("tokens")).where("tokens > 0")
    raised = sums.select("value", F.pow("tokens", F.lit(power)).alias("raised"))
    total = raised.agg(F.sum("raised")).first()[0] or 1.0
    return written(raised.select("value", (F.col("raised") / F.lit(total)).alias("target")), "targets")


def rake(cells: DataFrame, targets: dict[str, DataFrame], tolerance: float = 0.001, most_rounds: int = 50) -> DataFrame:
    """``cells`` (the dimensions, tokens) with the ``weight`` that brings their tokens to the target shares.

    ``targets`` has (value, target) for each dimension. A value without a target,
    or with 0, gets the weight 0. Rounds end when every share is within ``tolerance``
    of its target, relative to it, or after ``most_rounds``, as targets may contradict each other.
    """
    now, total = cells.withColumn("weight", F.lit(1.0)), float(cells.agg(F.sum("tokens")).first()[0] or 0)
    for _ in range(most_rounds):
        off = F.lit(0.0)
        for dimension, target in targets.items():
            mass = F.sum(F.col("tokens") * F.col("weight"))
            shares = now.groupBy(F.col(dimension).alias("value")).agg(mass.alias("mass")).where("mass > 0").join(target, "value")
            factors = shares.select(F.col("value").alias(dimension), (F.col("target") * F.lit(total) / F.col("mass")).alias("_factor"))
            factor = F.coalesce("_factor", F.lit(0.0))
            scaled = now.join(factors, dimension, "left")
            now = scaled.withColumn("weight", F.col("weight") * factor).withColumn(f"_{dimension}", F.abs(factor - 1)).drop("_factor")
            off = F.greatest(off, F.when(F.col("weight") > 0, F.col(f"_{dimension}")).otherwise(0.0))
        now = written(now.withColumn("_off", off).drop(*[f"_{d}" for d in targets]), "raked-cells")
        if (now.agg(F.max("_off")).first()[0] or 0.0) <= tolerance:
            break
        now = now.drop("_off")
    return now.drop("_off")


def full_weight(raked: DataFrame, most_missing: float) -> float:
    """The weight from which a cell is taken whole: the cells above it hold at most ``most_missing`` of the mix.

    Weights within a sixteenth of a power of 2 stay together.
    """
    level = F.floor(F.log2("weight") * 16)
    cells = raked.where("tokens > 0 and weight > 0").groupBy(level.alias("level"))
    levels = sorted(cells.agg(F.max("weight").alias("weight"), F.sum(F.col("tokens") * F.col("weight")).alias("mass")).collect(), reverse=True)
    left = most_missing * sum(r.mass for r in levels)
    for r in levels:
        left -= r.mass
        if left < 0:
            return r.weight
    return 1.0


def mix_sources(
    docs: DataFrame,
    powers: dict[str, float] | None = None,
    targets: dict[str, dict[str, float]] | None = None,
    seed: str = "mix",
    keep: list[str] | None = None,
    most_missing: float = 0.01,
) -> DataFrame:
    """``docs`` (doc_id, text, source, lang) with topic, tokens, mix_weight, mix_probability, mix_missing and mix_chosen.

    ``targets`` gives the target shares of a dimension by value. Without them a
    dimension's shares are its present ones raised to ``powers`` (0.7 by default)
    and scaled, which lifts small values. The probability is the cell's weight over
    one that few cells exceed. Those are taken whole, so that a few rare documents do
    not shrink the sample; mix_missing is the share of its target that such a cell
    lacks. In all, less than ``most_missing`` of the mix is missing. The choice
    depends on the document's id and text alone and survives a rerun. Null
    sources and languages are values of their own. Tokens are runs between white
    space; a document without any never matters to a share and is chosen like its
    cell.
    """
    keep = list(docs.columns if keep is None else keep)
    new = ("topic", "tokens", "mix_weight", "mix_probability", "mix_missing", "mix_chosen")
    kept = [c for c in keep if c.lower() not in new]
    names = {d: free_name(f"_{d}", kept) for d in ("source", "lang", "topic")}
    size, draw = free_name("_size", kept), free_name("_draw", kept)
    text = F.coalesce("text", F.lit(""))
    marks = [F.coalesce(F.col(d).cast("string"), F.lit("\x00none")).alias(names[d]) for d in ("source", "lang")]
    tokens = F.regexp_count(text, F.lit(r"\S+")).cast("long").alias(size)
    turn = fraction_of(F.struct("doc_id", F.xxhash64(text)), seed).alias(draw)
    columns = [F.col(f"`{c}`") for c in kept]
    marked = written(docs.select(*columns, *marks, topic_of(text).alias(names["topic"]), tokens, turn), "marked-documents")
    cells = written(marked.groupBy(*names.values()).agg(F.sum(size).alias("tokens")), "cells")
    wanted = {}
    for d, name in names.items():
        if targets and d in targets:
            wanted[name] = docs.sparkSession.createDataFrame(list(targets[d].items()), "value string, target double")
        else:
            wanted[name] = tempered_targets(cells, name, (powers or {}).get(d, 0.7))
    raked = rake(cells, wanted)
    needed = F.col("weight") / F.lit(full_weight(raked, most_missing))
    missing = F.when(needed > 1, 1 - 1 / needed).otherwise(0.0)
    chances = raked.select(*names.values(), F.struct(F.col("weight"), F.least(F.lit(1.0), needed).alias("probability"), missing.alias("missing")).alias(free_name("_mix", kept)))
    chance = F.col(free_name("_mix", kept))
    out = marked.join(chances, list(names.values()), "left")
    return out.select(
        *columns,
        F.col(names["topic"]).alias("topic"),
        F.col(size).alias("tokens"),
        chance["weight"].alias("mix_weight"),
        chance["probability"].alias("mix_probability"),
        chance["missing"].alias("mix_missing"),
        (F.col(draw) < chance["probability"]).alias("mix_chosen"),
    )
