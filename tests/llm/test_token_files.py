"""Packed token ids: exact round trips, and the same ids as the tokenizer gives for whole texts."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from pedalflow.llm import token_files


@pytest.fixture(scope="module")
def tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


@pytest.mark.parametrize("block", [1, 7, 64, 1 << 14])
def test_packed_ids_come_back(monkeypatch, block):
    monkeypatch.setattr(token_files, "BLOCK", block)
    pick = np.random.default_rng(block)
    for n in (0, 1, 59, 60, 61, 500):
        widths = pick.integers(0, 64, n) * (pick.random(n) < 0.3)
        for ids in (pick.integers(0, 49_408, n), np.zeros(n, int), (1 << widths.astype(np.uint64)) - np.uint64(1)):
            words, firsts, escapes = token_files.pack(np.asarray(ids, np.uint64))
            assert len(firsts) == -(-n // block)
            assert (token_files.unpack(words, firsts, escapes, n) == np.asarray(ids, np.uint64)).all()


def test_small_ids_share_a_word():
    words, _, _ = token_files.pack(np.ones(120, np.uint64))
    assert len(words) == 2


def test_words_are_encoded_like_whole_texts(tokenizer):
    whole = Tokenizer.from_str(tokenizer)
    texts = ["", " ", "Two  Words\n\tand MORE ", "it's <|endoftext|> x<|endoftext|>y", "é é ΣΑΣ 漢字 🙂", "a" * 3000, "don't 'll 12345 !!?", "A.B-c,d'S o'clock''s (x)[y]`z~", "é\u0301, e\u0301.\u0301 <|ENDOFTEXT|> É!"]
    encoder = token_files.WordEncoder(tokenizer, memo=5)
    for _ in range(3):
        got = encoder.encode(pa.array(["x", *texts]).slice(1))
        assert [g.tolist() for g in got] == [e.ids for e in whole.encode_batch(texts, add_special_tokens=False)]


def test_files_hold_all_documents_in_order(spark, tmp_path, tokenizer, monkeypatch):
    monkeypatch.setattr(token_files, "CHUNK_IDS", 10)
    monkeypatch.setattr(token_files, "PER_FILE", 2)
    rows = [(i, f"text {i} " * (i % 7), "x") for i in range(200, 0, -1)] + [(None, "no id", None), (500, None, None), (7, "text 7 again", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(5)
    path = str(tmp_path / "ids")
    token_files.write_token_files(docs, path, lambda: token_files.WordEncoder(tokenizer).encode, end_id=2)
    got = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r.start)
    assert len(got) == len(rows)
    assert [r.doc_id for r in got] == sorted((r[0] for r in rows), key=lambda i: -1 if i is None else i)
    assert [r.start for r in got] == np.cumsum([0, *(r.n_tokens for r in got)])[:-1].tolist()
    whole = Tokenizer.from_str(tokenizer)
    want = sorted(zlib.crc32(np.array([*whole.encode(t or "", add_special_tokens=False).ids, 2], "<u4")) for _, t, _ in rows)
    assert sorted(r.ids_crc32 for r in got) == want


def test_an_empty_table_gives_no_documents(spark, tmp_path, tokenizer):
    docs = spark.createDataFrame([], "doc_id long, text string")
    token_files.write_token_files(docs, str(tmp_path / "ids"), lambda: token_files.WordEncoder(tokenizer).encode, end_id=2)
    assert token_files.read_token_files(spark, str(tmp_path / "ids")).count() == 0
