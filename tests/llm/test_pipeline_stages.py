"""Each stage of the corpus pipeline on documents made up for the test: what goes, what stays, and odd and missing input."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, extra string"
LETTERS = {"aa": "bcdfgh", "bb": "klmnpr"}


def prose(seed, lang, lines=4, words=20):
    pick = random.Random(f"{lang}{seed}")
    word = lambda: "".join(pick.choice(LETTERS[lang]) + pick.choice("aeiou") for _ in range(pick.randint(1, 4)))
    return "\n".join(" ".join(word() for _ in range(words)).capitalize() + "." for _ in range(lines))


def junk(seed):
    pick = random.Random(seed)
    return "\n".join(f">> {pick.randrange(10**6)} || ba {pick.randrange(99)} $$ ## {pick.randrange(10**9)}" for _ in range(12))


GOOD = [(i, prose(i, lang), lang, f"site{i % 3}") for i, lang in enumerate(["aa", "bb"] * 60)]
BAD = [(1000 + i, junk(i), "aa", "site0") for i in range(60)]
PASSAGE = " ".join(prose("item", "aa").lower().replace(".", "").split()[:14])


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    labels = [(r[0], int(r[0] < 1000), 0) for r in GOOD + BAD if r[0] % 4 != 3]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    items = [("a", PASSAGE), ("none", None), ("empty", "")]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


@pytest.fixture(scope="module")
def kept(spark, tables):
    """Runs a stage on rows of (doc_id, text, lang, source) and returns the ids of those it keeps."""

    def run(stage, rows):
        docs = spark.createDataFrame([(*r, len(r[1] or ""), "x") for r in rows], SCHEMA)
        found = stage(spark, docs, tables)
        assert found.columns[: len(docs.columns)] == docs.columns
        return sorted((r.doc_id for r in found.collect()), key=lambda i: (i is None, i))

    return run


def ids(rows):
    return sorted(r[0] for r in rows)


def test_documents_of_known_languages_stay(kept):
    other = " ".join("".join(random.Random(i).choices("αβγδεζηθικλ", k=6)) for i in range(200))
    odd = [(500, None, None, None), (501, "", "aa", None), (502, "123 !!", "aa", "x"), (503, other, None, "x")]
    repeated = GOOD[0]
    assert kept(corpus_pipeline.keep_known_languages, [*GOOD, repeated, *odd]) == ids([*GOOD, repeated])


def test_documents_of_mostly_bad_lines_go(kept):
    assert kept(corpus_pipeline.keep_good_documents, [*GOOD, GOOD[5], *BAD]) == ids([*GOOD, GOOD[5]])


def test_one_document_of_each_group_of_copies_stays(kept):
    text = GOOD[0][1]
    near = text[:-1] + " bo."  # one word more at the end
    copies = [(600, text, None, None), (601, near, "aa", "x"), (600, text, None, None), (602, None, "aa", "x"), (603, "", "bb", None)]
    assert kept(corpus_pipeline.drop_near_copies, [*GOOD, *copies]) == ids([*GOOD, (602,)])


def test_documents_with_a_benchmark_passage_go(kept):
    inside = f"{GOOD[0][1]} {PASSAGE.upper()} {GOOD[2][1]}"
    part = " ".join(PASSAGE.split()[:9])  # too short to count
    odd = [(700, inside, "aa", "x"), (701, part, "aa", "x"), (702, None, None, None), (703, "", "aa", "x")]
    assert kept(corpus_pipeline.drop_benchmark_passages, [*GOOD, *odd]) == ids([*GOOD, (701,), (702,), (703,)])


def test_the_mix_is_drawn_from_its_input(kept):
    odd = [(800, None, None, None), (801, "", None, "x")]
    chosen = kept(corpus_pipeline.mix_to_targets, [*GOOD, *odd])
    assert len(set(chosen)) == len(chosen) > len(GOOD) / 2 and set(chosen) <= set(ids([*GOOD, *odd]))
    assert chosen == kept(corpus_pipeline.mix_to_targets, [*odd, *reversed(GOOD)])


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_a_stage_without_documents_keeps_none(kept, name, stage):
    assert kept(stage, []) == []


def test_all_stages_in_turn(spark, tables, tmp_path):
    copy, passage = (900, GOOD[0][1], "aa", "site0"), (901, f"{prose('own', 'aa')} {PASSAGE}", "aa", "site1")
    rows = [(*r, len(r[1]), "x") for r in [*GOOD, *BAD, copy, passage]]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{tables}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    chosen = [r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()]
    assert len(set(chosen)) == len(chosen) > len(GOOD) / 2 and set(chosen) <= set(ids(GOOD))
