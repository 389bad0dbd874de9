"""Corpus operators on small made-up tables, against brute force, round trips and held-out rows."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from trendline.llm import (
    fingerprints, language, licenses, mixing, ngram_join, quality, segmentation, token_files, url_filter, vector_search,
)
from trendline.llm.ranking import numbered

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
ODD_TEXTS = [None, "", "   \n", "a", "!?", "é 한국어 \U0001f600", "word " * 9000, "x" * 5000, "The cat sat.\nThe cat sat."]
SYLLABLES = {"aa": ["ka", "ro", "mi", "tu", "sel"], "bb": ["th", "er", "ing", "ou", "wh"]}


def made_up(seed, lang="aa", words=60):
    """A text of invented words in an invented language."""
    r = random.Random(seed)
    return " ".join("".join(r.choices(SYLLABLES[lang], k=r.randint(1, 4))) for _ in range(words))


def documents(spark, texts, langs=None, sources=None):
    n = len(texts)
    rows = zip(range(n), texts, langs or [None] * n, sources or [None] * n, [None] * n, strict=True)
    return spark.createDataFrame(list(rows), DOCS)


def near_copies():
    """Copies with a few words changed, exact copies and unrelated texts."""
    r, out = random.Random(1), []
    for family in range(6):
        base = made_up(family).split()
        for edits in (0, 0, 1, 2, 3, 5):
            words = list(base)
            for _ in range(edits):
                words[r.randrange(len(words))] = f"new{r.random()}"
            out.append(" ".join(words))
    return out + ODD_TEXTS + ["a  B c", "A b\tc", "b c"]


def components(texts, k, percent):
    """Brute force: every pair of word n-gram sets."""
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), t or ""))
        sets.append({tuple(w[i:i + k]) for i in range(len(w) - k + 1)} if len(w) >= k else {tuple(w)} if w else set())
    label = list(range(len(texts)))
    for i, j in itertools.combinations(range(len(texts)), 2):
        both = len(sets[i] & sets[j])
        if both and 100 * both >= percent * len(sets[i] | sets[j]):
            a, b = sorted((label[i], label[j]))
            label = [a if x == b else x for x in label]
    return [(i, len(s), label[i]) for i, s in enumerate(sets)]


@pytest.mark.parametrize(("k", "percent"), [(4, 85), (5, 80)])
def test_jaccard_components_equal_all_pairs(spark, k, percent):
    texts = near_copies()
    found = ngram_join.jaccard_components(documents(spark, texts).withColumn("node", F.lit(1)), k, percent)
    assert sorted(map(tuple, found.collect())) == components(texts, k, percent)


def test_jaccard_components_of_a_large_group(spark):
    texts = [f"{made_up(1)} end{i}" for i in range(2 * ngram_join.TASK_PAIRS + 50)] + [made_up(2), made_up(3)]
    found = ngram_join.jaccard_components(documents(spark, texts))
    assert sorted(map(tuple, found.collect())) == components(texts, 5, 80)


def test_jaccard_components_of_nothing(spark):
    assert ngram_join.jaccard_components(documents(spark, [])).count() == 0


def test_language_of_held_out_texts(spark):
    langs = ["aa", "bb"] * 40
    texts = [made_up(i, lang) for i, lang in enumerate(langs)]
    docs = documents(spark, texts, langs)
    profiles = language.learn_profiles(docs.where("doc_id < 40"))
    found = docs.where("doc_id >= 40").select("lang", language.identify(F.col("text"), profiles).alias("f")).collect()
    assert all(r.lang == r.f.lang and 0 < r.f.score <= 1 for r in found)
    odd = documents(spark, ODD_TEXTS).orderBy("doc_id").select(language.identify(F.col("text"), profiles)["lang"]).collect()
    assert [r[0] == "und" for r in odd] == [True, True, True, False, True, False, False, False, False]
    nothing = language.learn_profiles(docs.where("false"))
    assert docs.select(language.identify(F.col("text"), nothing)["lang"]).distinct().collect()[0][0] == "und"


def test_quality_of_held_out_texts(spark):
    good = [made_up(i, words=20 + i) for i in range(80)]
    bad = [" ".join(f"{w}$$$" for w in made_up(i, words=20 + i).split()) for i in range(80)]
    docs = documents(spark, [t for pair in zip(good, bad, strict=True) for t in pair])
    labels = docs.select("doc_id", (1 - F.col("doc_id") % 2).cast("int").alias("quality"))
    model = quality.learn_quality(docs.where("doc_id < 100"), labels)
    found = docs.select("doc_id", quality.quality_score(F.col("text"), model).alias("score")).where("doc_id >= 100").collect()
    assert all((r.score >= 0.3) == (r.doc_id % 2 == 0) for r in found)
    odd = documents(spark, ODD_TEXTS).select(quality.quality_score(F.col("text"), model)).collect()
    assert all(0 <= r[0] <= 1 for r in odd)
    blank = quality.learn_quality(docs, labels.where("false"))
    assert docs.select(quality.quality_score(F.col("text"), blank)).first()[0] == 0.5


def test_shared_targets():
    assert mixing.shared_targets([10, 10, 10], [1, 2, 3]) == [5, 10, 15]
    assert mixing.shared_targets([97, 1, 2], [1, 2, 3]) == [91, 3, 6]
    assert mixing.shared_targets([0, 0], [1, 1]) == [0, 0]


def test_mix_comes_near_its_targets(spark):
    texts = [made_up(i, words=1 + i % 50) for i in range(900)] + [None, ""]
    docs = documents(spark, texts, sources=[["x", "y", None][i % 3] if i % 7 else "x" for i in range(902)])
    found = mixing.mix(docs, lambda i: 1 + i % 3).collect()
    assert len(found) == 902 and max(r.copies for r in found) <= 3
    for source in ("x", "y", None):
        rows = [r for r in found if r.source == source]
        assert abs(sum(r.copies * r["size"] for r in rows) - rows[0].target) <= 50
    assert sorted(map(str, found)) == sorted(map(str, mixing.mix(docs, lambda i: 1 + i % 3).collect()))
    assert mixing.mix(docs.where("false"), lambda i: 1).count() == 0


def test_numbered_spans_tasks(spark):
    rows = spark.range(1000).select((F.col("id") % 3).alias("g"), "id").union(spark.createDataFrame([(None, 7)], "g long, id long"))
    found = numbered(rows, "g", [F.desc("id")], "place").collect()
    assert all(r.place == sum(1 for i in range(r.id, 1000) if i % 3 == r.g) for r in found if r.g is not None)
    assert [r.place for r in found if r.g is None] == [1]


def test_fingerprints_tell_edits_from_other_texts(spark):
    texts = [re.sub(r"(\w+ \w+)", r"the \1", made_up(i)) for i in range(20)] + ODD_TEXTS
    found = {r.doc_id: r for r in fingerprints.compare_with_edits(documents(spark, texts)).collect()}
    plain = [t or "" for t in texts]
    for i, t in enumerate(plain):
        edited = t[:len(t) - len(t) // 2] + plain[i - 1][:len(t) // 2]
        assert found[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest() and found[i].n_chars == len(t)
    assert all(found[i].near_edited > 0.15 > found[i].near_next for i in range(1, 20))
    alone = fingerprints.compare_with_edits(documents(spark, ["one text"])).first()
    assert alone.near_next == 1.0 and alone.fingerprint


def test_signature_search_equals_all_pairs(spark):
    texts = near_copies()
    members, pairs = fingerprints.similar_texts(documents(spark, texts), 0.6)
    signs = {r.doc_id: frozenset(r.s) for r in documents(spark, texts).select("doc_id", fingerprints.signatures(F.col("text")).alias("s")).collect() if r.s}
    first = {s: min(i for i in signs if signs[i] == s) for s in signs.values()}
    assert {r.doc_id: r.class_id for r in members.collect()} == {i: first[s] for i, s in signs.items()}
    want = {(min(first[x], first[y]), max(first[x], first[y])) for x, y in itertools.combinations(first, 2) if len(x & y) >= 0.6 * len(x | y)}
    assert {(r.a, r.b) for r in pairs.collect()} == want and want


def test_short_texts_take_no_more_memory(monkeypatch):
    import pyarrow as pa

    texts = pa.array([made_up(i)[:50] for i in range(300)] + ["", None, made_up(1) * 9])
    whole = np.concatenate(list(language.text_vectors(texts)))
    monkeypatch.setattr(language, "GRAMS", 100)
    monkeypatch.setattr(language, "CELLS", 1000)
    assert np.allclose(whole, np.concatenate(list(language.text_vectors(texts))))


def test_fingerprints_of_null_ids(spark):
    rows = [(None, "aaaa bbbb"), (1, "cccc dddd"), (2, "eeee ffff"), (None, "gggg")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    edited = {(None, "aaaa eeee"), (1, "cccc aaaa"), (2, "eeee cccc"), (None, "ggee")}
    found = [(r.doc_id, r.edited_sha256) for r in fingerprints.compare_with_edits(docs).collect()]
    assert len(found) == 4 and set(found) == {(i, hashlib.sha256(e.encode()).hexdigest()) for i, e in edited}


def test_every_word_counts_without_common_words(spark):
    words = [f"w{i}" for i in range(40)]
    texts = [" ".join(words)] + [" ".join([*words[:i], "changed", *words[i + 1:]]) for i in range(40)]
    texts += [t.replace("w20 ", "w20 the ") for t in texts if "w20 " in t]
    found = [r[0] for r in documents(spark, texts).orderBy("doc_id").select(fingerprints.signatures(F.col("text"))).collect()]
    assert len({tuple(f) for f in found}) == len(texts)
    assert all(len(set(f) & set(found[0])) > len(found[0]) / 2 for f in found[:41])


def test_licenses_in_other_clothes(spark):
    mit = dict(licenses.KNOWN[:1])["MIT"]
    texts = [f"Copyright (c) 2020 Some Body\n\n{mit.replace(chr(10), ' ').upper()}", f"{mit} And more.",
             "Some text\nReleased under the MIT licence", *ODD_TEXTS]
    found = licenses.find_licenses(documents(spark, texts).withColumn("digest", F.lit("x"))).collect()
    assert sorted((r.doc_id, r.line, r.license) for r in found) == [(0, 0, "MIT"), (2, 2, "MIT")]


def test_full_licenses_and_notices_under_any_copyright_line(spark):
    full = dict(reversed(licenses.KNOWN))
    bsd = full["BSD-3-Clause"].replace("the copyright holder nor", "Acme Inc. nor").replace("1. ", "* ").replace("2. ", "* ").replace("3. ", "* ")
    # The holders are made up for the test.
    cases = [(f"{line}\n\n{full['MIT']}", [(0, "MIT")]) for line in (
        "Copyright (c) Acme Corporation.", "Copyright Jane Doe 2020", "© 2020 Jane Doe", "(c) Jane Doe", "Copyright 2020 Acme. All rights reserved.")]
    cases += [(text, [(0, name)]) for name, text in licenses.KNOWN]
    cases += [(" ".join(full[name].split()), [(0, name)]) for name in ("MPL-2.0", "CC-BY-4.0", "BSD-2-Clause")]
    cases += [
        (f"BSD 3-Clause License\nCopyright (c) 2020, Acme Inc.\nAll rights reserved.\n\n{bsd}", [(0, "BSD-3-Clause")]),
        (full["Apache-2.0"].partition("APPENDIX")[0], [(0, "Apache-2.0")]),
        ("Copyright 2024 Acme. All rights reserved.", [(0, "all-rights-reserved")]),
        ("Some text\n© Acme. Licensed under the MIT License. All rights reserved.", [(2, "MIT"), (3, "all-rights-reserved")]),
        ("Some text\nThis project is distributed under the terms of the GNU GPL.\nSPDX-License-Identifier: GPL-2.0-or-later",
         [(3, "GPL-2.0-or-later")]),
        ("Text\nThis work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.", [(2, "CC-BY-NC-4.0")]),
        ("Copyright notice, no licence", [])]
    found = {}
    for r in licenses.find_licenses(documents(spark, [text for text, _ in cases])).collect():
        found.setdefault(r.doc_id, []).append((r.line, r.license))
    assert [sorted(found.get(i, [])) for i in range(len(cases))] == [want for _, want in cases]


def test_urls_against_rules(spark):
    rules = [("net", "/", "block"), ("b.net", "/en/", "allow"), ("com", "/d", "block"), ("a.b.net", "/en/x", "block")]
    urls = [f"{s}{h}{p}{q}" for s in ("http://", "x") for h in ("NET", "b.net", "A.b.net", "xb.net", "c.com", "")
            for p in ("", "/", "/en/", "/en/x/y", "/de") for q in ("", "?a=/en/", "#/")] + [None, "", "://", "a://b.net/://c"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = url_filter.judge_urls(pages, spark.createDataFrame(rules, "host string, path string, action string")).collect()
    for r in found:
        fits = [(len(h + p), h + p, a) for h, p, a in rules if f".{r.host}".endswith(f".{h}") and r.path.startswith(p)]
        assert (r.rule, r.verdict) == (max(fits)[1:] if fits else (None, "allow")), urls[r.page_id]
    assert len(found) == len(urls) and found[0].host == "net"


def test_cascade_is_exact(spark):
    keys = spark.range(20000).select(F.col("id").cast("string").alias("key"), (F.col("id") % 9 == 0).alias("listed"))
    cascade = url_filter.build_cascade(keys)
    rows = keys.select(F.xxhash64("key"), F.xxhash64("key", F.lit(1)), "listed").toPandas().to_numpy()
    one, two = (rows[:, i].astype(np.int64).view(np.uint64) for i in (0, 1))
    assert len(cascade.levels) > 2 and (cascade.listed(one, two) == rows[:, 2].astype(bool)).all()


def test_top_inner_products_equal_all_scores(spark):
    r = np.random.default_rng(5)
    rows = [(i, [float(x) for x in r.normal(size=8)]) for i in range(300)] + [(i, [0.5] * 8) for i in range(300, 330)]
    rows += [(400, None), (401, [None] * 8), (402, [float("nan")] * 8), (500, [0.0] * 8)]
    vectors = spark.createDataFrame(rows, "vec_id long, v array<double>").select(
        "vec_id", vector_search.whole_numbers(F.col("v")).alias("vector"))
    found = vector_search.top_inner_products(vectors.where("vec_id % 100 = 0"), vectors, 10).collect()
    whole = {i: np.floor(np.array(v) * 1024).astype(int) for i, v in rows if v and None not in v and v[0] == v[0]}
    want = [(q, k + 1, i, -s) for q in whole if q % 100 == 0 for k, (s, i) in enumerate(
        sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:10])]
    assert sorted(map(tuple, found)) == sorted(want)


def test_token_codes_round_trip():
    ranks = np.array([0, 255, 256, 65535, 65536, 2**24 - 1, 2**24, 2**32 - 1, 3], np.uint32)
    for n in range(len(ranks) + 1):
        data = token_files.pack(ranks[:n])
        back, size = token_files.unpack(np.frombuffer(data + b"\n", np.uint8), n)
        assert size == len(data) and (back == ranks[:n]).all()


@pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR names no tokenizers")
def test_token_files_hold_what_the_tokenizer_gives(spark, tmp_path):
    from tokenizers import Tokenizer

    file, texts = f"{TOKENIZERS}/word_bpe_49k.json", near_copies() + ["I'LL <|endoftext|>go", "a\x1cb \u0301x ΑΣ"]
    token_files.write_tokens(documents(spark, texts), file, str(tmp_path / "t"), end_id=2)
    found = sorted(token_files.read_tokens(spark, str(tmp_path / "t")).collect(), key=lambda r: r.doc_id)
    model, start = Tokenizer.from_file(file), 0
    for r, text in zip(found, texts, strict=True):
        ids = np.array([*model.encode(text or "", add_special_tokens=False).ids, 2], "<u4").tobytes()
        assert (r.start, r.n_tokens, r.ids_crc32, bytes(r.ids)) == (start, len(ids) // 4, zlib.crc32(ids), ids)
        start += r.n_tokens


@pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR names no tokenizers")
def test_segmentations_are_distinct_and_restore_the_text(spark):
    from sentencepiece import SentencePieceProcessor

    file, texts = f"{TOKENIZERS}/piece_bpe_32k.model", near_copies() + ["  two  spaces \n"]
    found = segmentation.sample_segmentations(documents(spark, texts), file, k=3).collect()
    model = SentencePieceProcessor(model_file=file)
    assert all(r.restored and model.decode(r.ids) == (texts[r.doc_id] or "") and 0 <= r.inclusion <= 1 for r in found)
    assert len({(r.doc_id, tuple(r.ids)) for r in found}) == len(found)
    assert {r.doc_id for r in found} == set(range(len(texts)))


@pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR names no tokenizers")
def test_inclusion_scores_make_sums_unbiased():
    with open(f"{TOKENIZERS}/piece_bpe_32k.model", "rb") as file:
        store = segmentation.Lattices(segmentation.Pieces(file.read()))
    store.add([" the"])
    n = 4000
    drawn = segmentation.draw(store.views(), [np.array([store.roots[" the"]])] * n, list(range(n)), 2)
    total = sum(np.exp(log) / share for found in drawn for _, log, share in found) / n
    assert abs(total - 1) < 0.02 and all(len(found) == 2 for found in drawn)


@pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR names no tokenizers")
def test_lattices_of_many_words_are_built_in_little_memory():
    import tracemalloc

    with open(f"{TOKENIZERS}/piece_bpe_32k.model", "rb") as file:
        lattices = segmentation.Lattices(segmentation.Pieces(file.read()))
    words = [f" {'interest' * 2}{i}" for i in range(30_000)]
    tracemalloc.start()
    lattices.add(words)
    kept, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert len(lattices.roots) == len(words) and peak < 2.5 * kept


def test_last_stage_draws_distinct_segmentations(spark):
    found = corpus_pipeline.encoded(spark, documents(spark, [made_up(i) for i in range(6)]), "").collect()
    assert sorted((r.doc_id, r.sample) for r in found) == [(i, n) for i in range(6) for n in (1, 2)]
    assert len({(r.doc_id, tuple(r.ids)) for r in found}) == 12 and all(r.restored for r in found)


def test_stages_keep_columns_of_any_name(spark):
    docs = documents(spark, [made_up(i) for i in range(6)]).withColumns({c: F.lit(c) for c in ("copies", "row", "document", "_row")})
    for stage in (corpus_pipeline.distinct, corpus_pipeline.balanced):
        found = stage(spark, docs, "")
        assert found.columns == docs.columns and sorted(found.collect()) == sorted(docs.collect())


def test_stages_keep_null_and_repeated_ids_apart(spark):
    ids = [None, None, 1, 1, 1, 2, 2, 3, None, None]
    texts = [made_up(i) for i in (0, 1, 2, 2, 2, 3, 4, 1)] + [None, None]
    docs = spark.createDataFrame([(i, t, "aa", "x", None) for i, t in zip(ids, texts, strict=True)], DOCS)
    kept = [(r.doc_id, r.text) for r in corpus_pipeline.distinct(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted(
        [(None, texts[0]), (3, texts[1]), (1, texts[2]), (2, texts[5]), (2, texts[6]), (None, None)], key=str)
    rows = docs.where("text is not null")
    same = [(r.doc_id, r.text) for r in corpus_pipeline.balanced(spark, rows, "").collect()]
    assert sorted(same, key=str) == sorted(zip(ids[:8], texts[:8], strict=True), key=str)


@pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR names no tokenizers")
def test_pipeline(spark, tmp_path):
    texts = [made_up(i) for i in range(60)] + [made_up(3), "!?"]
    docs = documents(spark, texts, ["aa"] * 62, ["x", "y"] * 31)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    docs.select("doc_id", F.lit(1).alias("quality")).write.parquet(str(tmp_path / "labels.parquet"))
    kept = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert 61 not in kept and 60 not in kept and len(kept) > 50


def test_empty_tables_give_empty_results(spark, tmp_path):
    docs = documents(spark, ["a"]).where("false")
    rules = spark.createDataFrame([("net", "/", "block")], "host string, path string, action string")
    pages = spark.createDataFrame([], "page_id long, url string")
    vectors = spark.createDataFrame([], "vec_id long, vector array<long>")
    members, pairs = fingerprints.similar_texts(docs)
    for found in (fingerprints.compare_with_edits(docs), licenses.find_licenses(docs), url_filter.judge_urls(pages, rules),
                  vector_search.top_inner_products(vectors, vectors), members, pairs):
        assert found.count() == 0
    if TOKENIZERS:
        assert segmentation.sample_segmentations(docs, f"{TOKENIZERS}/piece_bpe_32k.model").count() == 0
        token_files.write_tokens(docs, f"{TOKENIZERS}/word_bpe_49k.json", str(tmp_path / "t"), end_id=2)
        assert token_files.read_tokens(spark, str(tmp_path / "t")).count() == 0
