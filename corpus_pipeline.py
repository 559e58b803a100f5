"""From raw documents to a training mix, stage by stage.

Each stage reads what the one before kept, and its decisions take effect: rows
that it rejects are gone. All but the last return the columns of ``documents``.

A null or empty text has no letters and goes in the first stage. Documents without
a language or source are kept and judged by their text. Rows repeated with their id
stay until copies are dropped, which leaves one of them. Without documents every
stage returns none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow.config import read_table
from pedalflow.llm import decontamination, language_id, mixing, near_copies, quality_lines
from pedalflow.llm.tables import written

#: Documents below this quality go.
LEAST_QUALITY = 0.5
#: Target shares are the present ones raised to these powers: small sources and languages gain a little.
POWERS = {"source": 0.9, "lang": 0.9, "topic": 1.0}


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without letters and those unlike every language of the corpus."""
    marked = language_id.identify_languages(docs, language_id.fit_languages(docs), keep=docs.columns)
    return marked.where("lang_known").select(*docs.columns)


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose lines are mostly bad."""
    model = quality_lines.fit_quality(docs, read_table(spark, tables_dir, "labels"))
    return quality_lines.score_quality(docs, model).where(F.col("quality_score") >= LEAST_QUALITY).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of copies and near copies."""
    return near_copies.group_near_copies(docs).where("copy_first").select(*docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    found = decontamination.find_benchmark_passages(docs, read_table(spark, tables_dir, "benchmark"))
    return found.where(F.size("hit_spans") == 0).select(*docs.columns)


def mix_to_targets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Draw the documents of the training mix, each with its topic, tokens, weight and probability."""
    return mixing.mix_sources(docs, powers=POWERS).where("mix_chosen").drop("mix_chosen")


STAGES = [
    ("language ID", keep_known_languages),
    ("quality classifier", keep_good_documents),
    ("near-duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mixing", mix_to_targets),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training mix of the ``documents`` in ``tables_dir``. Every stage but the last is written before the next one reads it."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
