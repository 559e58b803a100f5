"""Corpus operators on small made-up rows: brute force, exact round trips, held-out accuracy and odd input."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from pedalflow.llm import (
    dart_minhash,
    decontamination,
    document_fingerprints,
    language_id,
    legacy_archives,
    lm_scoring,
    mixing,
    near_copies,
    quality_lines,
    sampling,
    token_counts,
    toxicity,
)
from pedalflow.llm.word_hashes import hash_shingles, hash_words

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
#: Every column that an operator adds is here already, with another meaning, and must give way or stay out.
CLASHING = "doc_id long, text string, lang string, source string, n_chars long, score string, n_words string, tokens string, fingerprint string, copy_class string, lang_pred string, `odd name` int"


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def made_up(n, seed, letters="abcdefgh"):
    """``n`` invented words."""
    pick = random.Random(seed)
    return [f"{pick.choice(letters)}{pick.choice('aeiou')}{pick.choice(letters)}{pick.randrange(50)}" for _ in range(n)]


@pytest.fixture(scope="module")
def odd(spark):
    """Null, empty, blank and very long texts, a repeated row, a null id and nulls in every other column."""
    texts = [None, "", " \n", "!!!", "one", " ".join(made_up(60_000, 1)), "Ünï 漢字 \x00 x", "same text here", "same text here"]
    rows = [(i, t, None, None, None, "x", "y", None, "z", None, None, i) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[-1], (None, "no id", *[None] * 10)], CLASHING)


@pytest.fixture(scope="module")
def empty(odd):
    return odd.limit(0)


def test_word_hashes_agree_with_a_regular_expression(monkeypatch):
    monkeypatch.setattr("pedalflow.llm.word_hashes.BLOCK", 7)
    texts = ["Ab ab  AB", "", "x", "é漢 1a-2b", "longwordoverseveralblocks end", "ab"]
    hashes, offsets = hash_words(pa.array(texts))
    seen = {}
    for i, t in enumerate(texts):
        assert len(words_of(t)) == offsets[i + 1] - offsets[i]
        for w, h in zip(words_of(t), hashes[offsets[i] : offsets[i + 1]], strict=True):
            assert seen.setdefault(w, h) == h
    assert len(set(seen.values())) == len(seen)
    _, runs = hash_shingles(*hash_words(pa.array(["a b c d e f", "a b", ""])))
    assert np.diff(runs).tolist() == [2, 1, 0]


def test_benchmark_passages_match_brute_force(spark, odd, empty):
    item = made_up(25, 2)
    items = spark.createDataFrame([(1, " ".join(item)), (2, "Short ITEM"), (3, None), (4, "..."), (None, "no id")], "item_id long, text string")
    texts = ["x " + " ".join(item[3:14]) + " y", "a short item, a short item", " ".join(item[:9]), "no id"]
    docs = odd.unionByName(spark.createDataFrame(list(enumerate(texts, 100)), "doc_id long, text string"), allowMissingColumns=True)
    found = decontamination.find_benchmark_passages(docs, items).withColumn("hit", decontamination.count_hit_words())
    windows = {}
    for r in items.collect():
        w = words_of(r.text)
        k = min(10, len(w))
        for i in range(len(w) - k + 1 if w else 0):
            windows.setdefault(tuple(w[i : i + k]), set()).add(r.item_id)
    rows = found.collect()
    assert len(rows) == docs.count()
    texts = {r.doc_id: r.text for r in docs.collect()}
    for r in rows:
        own, hit, ids = words_of(texts[r.doc_id]), set(), set()
        for window, of in windows.items():
            for i in range(len(own) - len(window) + 1):
                if tuple(own[i : i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    ids |= of
        assert (r.n_words, r.hit, r.item_ids) == (len(own), len(hit), sorted(str(i) for i in ids if i is not None))
    assert decontamination.find_benchmark_passages(empty, items).count() == 0
    assert all(not r.hit_spans for r in decontamination.find_benchmark_passages(docs, items.limit(0)).collect())


def test_benchmark_larger_than_one_pass_gives_the_same(spark, monkeypatch):
    lines = [" ".join(made_up(12, s)) for s in range(6)]
    items = spark.createDataFrame(list(enumerate(lines)), "item_id long, text string")
    docs = spark.createDataFrame([(0, f"{lines[0]} x {lines[4]}"), (1, "clean")], "doc_id long, text string")
    key = lambda df: sorted((r.doc_id, r.hit, tuple(r.item_ids)) for r in df.withColumn("hit", decontamination.count_hit_words()).collect())
    once = key(decontamination.find_benchmark_passages(docs, items))
    monkeypatch.setattr(decontamination, "PASS_WINDOWS", 20)
    assert key(decontamination.find_benchmark_passages(docs, items)) == once == [(0, 24, ("0", "4")), (1, 0, ())]


def test_token_counts_equal_the_library_on_whole_texts(odd, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as f:
        model = f.read()
    texts = ["", " ", "  ", "a ", " a", "a  b   c ", "\n a", "漢字" * 90, "a▁b ▁", "x </s> y", "é" * 300, "a" * 500, " ".join(made_up(300, 3))]
    for chunk, overlap in ((32_768, 512), (64, 4), (20, 2)):
        counter = token_counts.TokenCounter(model, chunk, overlap)
        assert counter.count(texts) == [len(counter.model.encode(t)) for t in texts]
    rows = token_counts.count_tokens(odd, path, keep=["doc_id", "text"]).collect()
    assert all(r.n_tokens == len(counter.model.encode(r.text or "")) and r.n_bytes == len((r.text or "").encode()) for r in rows)
    assert token_counts.count_tokens(empty, path).count() == 0


def test_fingerprints_and_search_within_a_radius(spark, odd, empty):
    base = made_up(200, 4)
    edited = [" ".join(base[:i] + ["new"] + base[i + 1 :]) for i in range(0, 200, 10)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([" ".join(base), *edited, " ".join(made_up(200, 5))])], "doc_id long, text string")
    marked = document_fingerprints.add_fingerprints(docs, {"text": "fingerprint"})
    prints = {r.fingerprint for r in marked.collect()}
    apart = lambda a, b: (int(a, 16) ^ int(b, 16)).bit_count()
    for radius in (3, 7):
        got = {(r.query_fingerprint, r.fingerprint, r.distance) for r in document_fingerprints.find_within(marked, marked, radius).collect()}
        assert got == {(a, b, apart(a, b)) for a in prints for b in prints if apart(a, b) <= radius}
    by_text = {}
    for r in document_fingerprints.add_fingerprints(odd, {"text": "fingerprint"}).collect():
        assert by_text.setdefault(r.text or "", r.fingerprint) == r.fingerprint
    assert by_text[""] == "0" * 32
    assert document_fingerprints.add_fingerprints(empty, {"text": "fingerprint"}).count() == 0


def test_darts_estimate_weighted_similarity():
    pick = np.random.default_rng(6)
    for share in (0.5, 0.8, 0.95):
        elements = pick.integers(1, 1 << 60, 400).astype(np.uint64)
        weights = pick.uniform(0.3, 4, 400)
        other = np.where(pick.random(400) < share, weights, weights * 0.2)
        sign = dart_minhash.signatures(np.concatenate([elements, elements]), np.concatenate([weights, other]), np.array([0, 400, 800]), 1024)
        true = np.minimum(weights, other).sum() / np.maximum(weights, other).sum()
        assert abs((sign[0] == sign[1]).mean() - true) < 0.06


def test_near_copies_share_a_class(spark, odd, empty, monkeypatch):
    monkeypatch.setattr(near_copies, "BUCKET", 4)  # so that the group of copies is dealt over several tasks
    base, alone = made_up(300, 7), [" ".join(made_up(80, s)) for s in range(20, 30)]
    copies = [" ".join(base[:i] + ["new"] + base[i + 1 :]) for i in range(0, 300, 12)]
    half = " ".join(base[:150] + made_up(150, 8))
    rows = list(enumerate([*copies, copies[0], *alone, half], 100))
    got = {r.doc_id: r for r in near_copies.group_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {got[i].copy_class for i in range(100, 126)} == {100}
    assert [i for i in got if got[i].copy_first] == [i for i in got if got[i].copy_class == i]
    assert all(got[i].copy_class == i for i in range(126, 137))
    rows = near_copies.group_near_copies(odd).collect()
    assert len(rows) == odd.count()
    assert sum(r.copy_first for r in rows) == len({r.text or "" for r in rows})
    assert near_copies.group_near_copies(empty).count() == 0


def crowd(n, own, shared=400):
    """``n`` invented texts with one passage in common and ``own`` words each; every two are equally alike."""
    passage = " ".join(made_up(shared, 40))
    return [f"{passage} only{i} {' '.join(made_up(own - 1, 1000 + i))}" for i in range(n)]


def test_texts_that_share_a_passage_do_not_chain(spark):
    """396 of 496 shingles in common are 0.798, just too few; 396 of 494 are enough."""
    for own, classes in ((50, 150), (49, 1)):
        docs = spark.createDataFrame(list(enumerate(crowd(150, own))), "doc_id long, text string")
        assert near_copies.group_near_copies(docs).select("copy_class").distinct().count() == classes


def test_near_copies_in_a_divided_bucket_are_all_compared(spark, monkeypatch):
    """In each class two texts are alike, and each has near copies that are not like the other's."""
    sign = near_copies.sign
    one_bucket = lambda texts: [*sign(texts)[:2], pa.array([[7]] * len(texts), pa.list_(pa.int64())), pa.array([1] * len(texts))]
    monkeypatch.setattr(near_copies, "sign", one_bucket)
    monkeypatch.setattr(near_copies, "BUCKET", 5)
    texts = []
    for g in range(4):
        base = made_up(500, 50 + g)
        for start in (base, base[:455] + made_up(45, 90 + g)):
            edits = [random.Random(k).sample(range(0, 450, 9), 6) for k in range(len(texts) + 1, len(texts) + 13)]
            texts += [" ".join(start), *[" ".join(f"new{i}x{k}" if i in own else w for i, w in enumerate(start)) for k, own in enumerate(edits, len(texts))]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert all(r.copy_class == r.doc_id // 26 * 26 for r in near_copies.group_near_copies(docs).collect())


def test_doubtful_texts_are_shuffled_by_node_only_once(spark, monkeypatch):
    plans, components = [], near_copies.components
    monkeypatch.setattr(near_copies, "components", lambda links: plans.append(links._jdf.queryExecution().executedPlan().toString()) or components(links))
    docs = spark.createDataFrame([*enumerate([*crowd(6, 60), *crowd(6, 60)[:2], "", " "]), (20, None), (21, None)], "doc_id long, text string")
    held = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with tables too large for a broadcast
        got = {r.doc_id: r.copy_class for r in near_copies.group_near_copies(docs).collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", held)
    assert got[6] == got[0] and got[7] == got[1] and got[8] == got[20] == got[21] == 8 != got[9]
    assert plans[-1].count("Exchange hashpartitioning(node") == 2  # the texts, and the groups in which they meet


def test_components_of_a_long_path(spark):
    path = spark.createDataFrame([(i + 1, i) for i in range(40)] + [(101, 100)], "a long, b long")
    assert {r.node: r.root for r in near_copies.components(path).collect()} == {**{i: 0 for i in range(1, 41)}, 101: 100}


def test_mix_reaches_its_targets(spark, odd, empty):
    rows = [(i, "w " * (1 + i % 7), ["en", "de"][i % 5 == 0], f"s{min(i % 10, 3)}", 0) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    targets = {"lang": {"en": 0.5, "de": 0.5}, "source": {"s0": 0.25, "s1": 0.25, "s2": 0.25, "s3": 0.25}}
    mixed = mixing.mix_sources(docs, targets=targets).collect()
    mass = Counter()
    for r in mixed:
        mass[r.lang] += r.tokens * r.mix_probability
        mass[r.source] += r.tokens * r.mix_probability
    total = mass["en"] + mass["de"]
    assert all(abs(mass[v] / total - share) < 0.01 for of in targets.values() for v, share in of.items())
    again = {r.doc_id for r in mixing.mix_sources(docs, targets=targets).collect() if r.mix_chosen}
    assert again == {r.doc_id for r in mixed if r.mix_chosen}
    assert mixing.mix_sources(odd).count() == odd.count()
    assert mixing.mix_sources(empty).count() == 0


def test_one_stray_document_does_not_shrink_the_mix(spark):
    rows = [(i, "w " * 500, "en", f"s{i % 3 % 2}") for i in range(600)]
    schema = "doc_id long, text string, lang string, source string"
    drawn = []
    for more in ([], [(600, "w " * 20, "en", "stray")]):
        mixed = mixing.mix_sources(spark.createDataFrame(rows + more, schema)).collect()
        drawn.append(sum(r.tokens * r.mix_probability for r in mixed))
        assert {r.source for r in mixed if r.mix_missing > 0} == {r[3] for r in more}
    assert abs(drawn[1] / drawn[0] - 1) < 0.02


def test_languages_are_told_apart_on_held_out_texts(spark, odd, empty):
    letters = {"aa": "bcdfg", "bb": "lmnprst", "cc": "жшщцчк"}
    text = lambda lang, seed: re.sub(r"\d", "", " ".join(made_up(30, seed, letters[lang])))
    rows = [(i, text(lang, 10 * i + k), lang) for i in range(40) for k, lang in enumerate(letters)]
    model = language_id.fit_languages(spark.createDataFrame([(n, *r[1:]) for n, r in enumerate(rows)], "doc_id long, text string, lang string"))
    test = [(lang, text(lang, 9000 + i)) for i in range(10) for lang in letters]
    names, score, known = model.predict([t for _, t in test])
    assert names == [lang for lang, _ in test]
    assert known.all() and (score > 0.5).all()
    names, score, known = model.predict(["", "123 !", "日本語のテキストです" * 20])
    assert names[:2] == ["und", "und"] and score[:2].tolist() == [0, 0] and not known.any()
    for docs in (odd, empty):
        assert language_id.identify_languages(docs, model).count() == language_id.identify_languages(docs, None).count() == docs.count()
    assert language_id.fit_languages(odd) is None


def test_classes_with_only_long_texts_are_learned(spark):
    rows = [(k, " ".join(made_up(20_000, k, letters)), lang, k % 2) for k, (lang, letters) in enumerate([("aa", "bcdfg"), ("bb", "lmnprst")] * 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    assert language_id.fit_languages(docs).langs == ["aa", "bb"]
    assert language_id.fit_languages(docs, most_chars=10).langs == ["aa", "bb"]
    assert Counter(label for _, label in sampling.labelled_texts(docs, docs, "toxic", 10)[0]) == {0: 2, 1: 2}
    assert Counter(label for _, label in sampling.labelled_texts(docs, docs, "toxic", 10, 10)[0]) == {0: 1, 1: 1}


def test_toxicity_and_quality_on_held_out_texts(spark, odd, empty):
    def text(i):
        own = made_up(60, i)
        if i % 3 == 0:
            own[i % 50] = own[(i + 7) % 50] = "vilest"  # the made-up insult
        joined = " ".join(own)
        return joined.upper().replace(" ", "!! ") if i % 4 == 0 else joined

    docs = spark.createDataFrame([(i, text(i)) for i in range(400)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 != 0), int(i % 3 == 0)) for i in range(300)], "doc_id long, quality int, toxic int")
    toxic, quality = toxicity.fit_toxicity(docs, labels), quality_lines.fit_quality(docs, labels)
    for r in quality_lines.score_quality(toxicity.score_toxicity(docs.where("doc_id >= 300"), toxic), quality).collect():
        assert (r.toxic_score > 0.5) == (r.doc_id % 3 == 0)
        assert (r.quality_score > 0.5) == (r.doc_id % 4 != 0)
    for some in (odd, empty):
        rows = quality_lines.score_quality(toxicity.score_toxicity(some, toxic), quality).collect()
        assert len(rows) == some.count()
        assert all(0 <= r.toxic_score <= 1 and 0 <= r.quality_score <= 1 for r in rows)
        assert toxicity.score_toxicity(some, None).count() == quality_lines.score_quality(some, None).count() == some.count()
    assert toxicity.fit_toxicity(docs, labels.limit(0)) is None
    assert quality_lines.fit_quality(docs, labels.where("quality = 1")) is None


def test_copied_passages_and_repeated_words_do_not_mark_a_class():
    shared, insult = " ".join(made_up(40, 12)), "vilest"  # the made-up insult
    toxic = [f"{shared}\n{' '.join(made_up(40, i))} {insult}" for i in range(30)]
    plain = [" ".join(made_up(40, i)) for i in range(100, 190)]
    plain[0] += " again" * 500
    model = toxicity.ToxicityModel([*toxic, *plain], [1] * 30 + [0] * 90)
    scores = model.score(pa.array([f"{shared} {' '.join(made_up(40, 500))}", f"{' '.join(made_up(40, 501))} {insult}", " ".join(made_up(40, 502))]))
    assert scores[1] > 0.5 > max(scores[0], scores[2])
    assert toxicity.new_lines(["a\nb\na", "a\nc", ""]) == ["a\nb", "c", ""]


@pytest.mark.parametrize("held", [{"states": 1000, "arcs": 1000}, {"states": 6, "arcs": 5}, {"states": 0, "arcs": 0}])
def test_text_probabilities_match_brute_force_and_sum_to_one(spark, odd, empty, held):
    """Whatever the automaton holds itself, every count takes effect."""
    pick = random.Random(11)
    texts = [" ".join(pick.choice("abcdeF") * pick.choice([1, 1, 2]) for _ in range(30)) for _ in range(40)]
    docs = spark.createDataFrame(list(enumerate([*texts, None])), "doc_id long, text string")
    model = lm_scoring.fit_automaton(docs, **held)
    tokens = lambda t: [*(t or "").lower().split(), None]
    counts = Counter(w for t in [*texts, None] for w in tokens(t))
    total, kinds = sum(counts.values()), len(counts)
    discount = model.automaton.discount
    pairs = Counter((a, b) for t in [*texts, None] for a, b in zip([None, *tokens(t)], tokens(t)))
    pairs = {p: n for p, n in pairs.items() if n >= lm_scoring.LEAST}
    alone = lambda w: (counts[w] - discount if w in counts else discount * kinds) / total

    def chance(before, w):
        leaving = sum(n for (a, _), n in pairs.items() if a == before)
        return (pairs.get((before, w), 0) + lm_scoring.STRENGTH * alone(w)) / (leaving + lm_scoring.STRENGTH)

    for before in (None, "a", "ee", "unseen"):
        assert math.isclose(sum(chance(before, w) for w in [*counts, "unseen"]), 1, rel_tol=1e-9)
    new = spark.createDataFrame([(0, "a b zz q q"), (1, ""), (2, None), (3, "a b zz q q")], "doc_id long, text string")
    rows = lm_scoring.score_texts(new.unionByName(docs), model).collect()
    assert len(rows) == 4 + len(texts) + 1
    for r in rows:
        own = tokens(r.text)
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (kinds + 1))) for w in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9)
        assert math.isclose(r.score, sum(math.log10(chance(a, w)) for a, w in zip([None, *own], own)), rel_tol=1e-6)
    for some in (odd, empty):
        assert lm_scoring.score_texts(some, model).count() == some.count()
    nothing = lm_scoring.fit_automaton(docs.limit(0), **held)
    assert all(r.train_tokens == 0 and r.score == 0 for r in lm_scoring.score_texts(new, nothing).collect())


def arc(records, version):
    """A made-up ARC file of (url, body)."""
    more = b" 200 - - 0 x.arc" if version == 2 else b""
    block = b"%d 0 Made-up\nnames of fields\n" % version
    out = b"filedesc://x.arc 0.0.0.0 20010203 text/plain" + more + b" %d\n" % len(block) + block + b"\n"
    for url, body in records:
        out += url + b" 192.0.2.1 20010203040506 text/html" + more + b" %d\n" % len(body) + body + b"\n"
    return out


def test_legacy_archives_round_trip(spark, tmp_path):
    http = b"HTTP/1.0 200 OK\r\nX: 1\r\n\r\n"
    big, binary = b"<p>" + b"same " * 300, bytes(range(256)) * 5 + b"\r\n\r\nWARC/1.0\r\n"
    records = [(b"http://a/", http + big), (b"http://b/", http + big), (b"http://c/", binary), (b"http://d/ with space", http), (b"dns:e", b"x\n\n\n")]
    cut = arc(records, 1)[:-20]
    rows = [("one.arc", arc(records, 1)), ("two.arc", arc(records[2:], 2)), ("cut.arc", cut), ("bad.arc", b"\x1f\x8bnonsense"), ("none.arc", None)]
    read = legacy_archives.read_arc(spark.createDataFrame(rows, "path string, content binary"))
    problems = {r.archive for r in read.where("problem is not null").collect()}
    assert problems == {"cut.arc", "bad.arc", "none.arc"}
    good = read.where("archive in ('one.arc', 'two.arc')")
    out = str(tmp_path / "warc")
    legacy_archives.write_warc(good, legacy_archives.find_revisits(good, good.url), out)
    back = legacy_archives.read_warc(spark, out).collect()
    assert not [r for r in back if r.problem]
    payload = lambda body: body.removeprefix(http)
    want = Counter((u.decode(), hashlib.sha1(payload(b)).hexdigest(), len(payload(b))) for u, b in [*records, *records[2:]])
    assert Counter((r.target_uri, r.payload_digest, r.payload_bytes) for r in back) == want
    by_id = {r.record_id: r for r in back}
    revisits = [r for r in back if r.record_type == "revisit"]
    assert {(r.target_uri, by_id[r.refers_to].target_uri) for r in revisits} == {("http://a/", "http://b/"), ("http://c/", "http://c/")}
    assert all(by_id[r.refers_to].payload is not None and r.payload is None for r in revisits)
    assert {r.date for r in back} == {"2001-02-03T04:05:06Z"}
