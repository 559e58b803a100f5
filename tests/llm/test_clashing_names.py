"""Operators keep an input's columns whatever they are called, except those that they add themselves."""

from __future__ import annotations

import os

import pytest

from pedalflow.llm import decontamination, document_fingerprints, language_id, mixing, near_copies, token_counts

HELPERS = ["_row", "_node", "_sketch", "_bands", "_weight", "_text", "_TEXT_", "_id", "_first", "_source", "_lang", "_topic", "_size", "_draw", "_mix", "_label"]
MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


@pytest.mark.parametrize(
    "added, run",
    [
        (["copy_class", "copy_first"], near_copies.group_near_copies),
        (["topic", "tokens", "mix_weight", "mix_probability", "mix_missing", "mix_chosen"], mixing.mix_sources),
        (["fingerprint"], lambda df: document_fingerprints.add_fingerprints(df, {"text": "fingerprint"})),
        (["n_words", "hit_spans", "item_ids"], lambda df: decontamination.find_benchmark_passages(df, df.selectExpr("doc_id item_id", "text"))),
        (["lang_pred", "lang_score", "lang_known"], lambda df: language_id.identify_languages(df, None)),
        (["n_bytes", "n_tokens", "over_limit"], lambda df: token_counts.count_tokens(df, MODEL)),
    ],
)
def test_other_columns_stay_and_own_ones_are_replaced(spark, added, run):
    others = [*HELPERS, *(name.title() for name in added)]
    schema = "doc_id long, text string, source string, lang string, " + ", ".join(f"{c} string" for c in others)
    docs = spark.createDataFrame([(i, "some words that come again", "s", "l", *others) for i in range(3)], schema)
    out = run(docs)
    assert out.columns == ["doc_id", "text", "source", "lang", *HELPERS, *added]
    rows = out.collect()
    assert len(rows) == 3 and all([r[c] for c in HELPERS] == HELPERS for r in rows)
