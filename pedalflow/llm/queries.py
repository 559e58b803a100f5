"""Jobs over a folder of corpus tables: ``documents``, ``benchmark`` and ``labels``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow.config import new_run_folder, read_table
from pedalflow.llm import decontamination, language_id, lm_scoring, mixing, near_copies, quality_lines, token_counts, token_files, toxicity
from pedalflow.llm.sampling import crc_remainder


def run_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, those in benchmark passages, and a digest of the items found."""
    found = decontamination.find_benchmark_passages(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"), keep=["doc_id"]
    )
    hit = decontamination.count_hit_words()
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )


def run_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its size and its tokens under the 32k BPE model in TOKENIZER_DIR."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_counts.count_tokens(read_table(spark, tables_dir, "documents"), model, keep=["doc_id"])


def run_toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its toxicity, learnt from three quarters of the labels."""
    docs, held = read_table(spark, tables_dir, "documents"), crc_remainder(F.col("doc_id"), 4) == 2
    model = toxicity.fit_toxicity(docs, read_table(spark, tables_dir, "labels").where(~held))
    score = F.col("toxic_score")
    return toxicity.score_toxicity(docs, model, keep=["doc_id"]).select(
        "doc_id", held.alias("held_out"), score.alias("score"), (score >= 0.3).cast("int").alias("predicted")
    )


def run_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its quality, learnt from three quarters of the labels."""
    docs, held = read_table(spark, tables_dir, "documents"), crc_remainder(F.col("doc_id"), 4) == 2
    model = quality_lines.fit_quality(docs, read_table(spark, tables_dir, "labels").where(~held))
    score = F.col("quality_score")
    return quality_lines.score_quality(docs, model, keep=["doc_id"]).select(
        "doc_id", held.alias("held_out"), score.alias("score"), (score >= 0.7).cast("int").alias("predicted")
    )


def run_language_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its language, learnt from two thirds of the documents."""
    docs, held = read_table(spark, tables_dir, "documents"), crc_remainder(F.col("doc_id"), 3) == 1
    model = language_id.fit_languages(docs.where(~held))
    return language_id.identify_languages(docs, model, keep=["doc_id"]).select(
        "doc_id", held.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"), F.col("lang_known").alias("accepted")
    )


def run_text_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its log10-probability under a model of nine tenths of the corpus."""
    docs, held = read_table(spark, tables_dir, "documents"), crc_remainder(F.col("doc_id"), 10) == 0
    model = lm_scoring.fit_automaton(docs.where(~held))
    scored = lm_scoring.score_texts(docs, model, keep=["doc_id"])
    return scored.select("doc_id", held.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def run_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the smallest id among its copies and near copies, and whether it stands for them."""
    return near_copies.group_near_copies(read_table(spark, tables_dir, "documents"), keep=["doc_id"])


def run_source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its cell's weight and probability under tempered source, language and topic shares, and whether it is drawn."""
    return mixing.mix_sources(read_table(spark, tables_dir, "documents"), keep=["doc_id", "source", "lang"])


def run_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, read back from packed files: where its token ids begin, how many they are, and their checksum."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        tokenizer = f.read()
    path = new_run_folder(spark, "token-files")
    token_files.write_token_files(read_table(spark, tables_dir, "documents"), path, lambda: token_files.word_encoder(tokenizer).encode, end_id=2)
    return token_files.read_token_files(spark, path)
