"""Importance resampling, byte-level BPE and phrase mining against plain Python versions, on made-up texts."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from trendline.llm import byte_bpe, collocations, importance
from trendline.llm.jobs import SPLIT_PATTERN

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
ODD_TEXTS = [None, "", "   \n", "a", "A b", "!?", "é 한국어 \U0001f600 x9", "word " * 9000, "x" * 5000, "a" * 64 + " " + "b" * 65, "end", "The the THE."]


def texts_of(words, n, seed, longest=60):
    r = random.Random(seed)
    return [" ".join(r.choices(words, k=r.randint(0, longest))) for _ in range(n)]


def table(spark, texts, ids=None):
    rows = list(zip(ids or range(len(texts)), texts, ["x"] * len(texts), strict=True))
    return spark.createDataFrame(rows, "doc_id long, text string, weight string")


def plain_features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    return [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)], len(words)


def plain_resample(texts, target, ids):
    def counts(all_texts):
        return Counter(zlib.crc32(f.encode()) % 10_000 for t in all_texts for f in plain_features(t)[0])

    s, t = counts(texts), counts(target)
    every, wanted, rows = sum(s.values()), sum(t.values()), []
    for i, text in zip(ids, texts, strict=True):
        found, words = plain_features(text)
        buckets = [zlib.crc32(f.encode()) % 10_000 for f in found]
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * (every + 10_000) / ((s[b] + 1) * (wanted + 10_000)))) for b in buckets)
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        rows.append((i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), words >= 20))
    long = sorted((r for r in rows if r[4]), key=lambda r: (-r[3], r[0]))
    rank = {r[0]: k + 1 for k, r in enumerate(long[:5 * len(long) // 100])}
    return sorted((*r[:4], rank.get(r[0])) for r in rows)


def test_resampling_equals_plain_version(spark):
    words = [f"w{i}" for i in range(40)] + ["É", "한국어", "A.b", "don't"]
    texts, target = texts_of(words, 500, 1) + ODD_TEXTS, texts_of(words[:9], 30, 2)
    ids = [7 * i for i in range(len(texts))]
    found = importance.resample(table(spark, texts, ids), table(spark, target)).collect()
    assert sorted(map(tuple, found), key=lambda r: r[0]) == plain_resample(texts, target, ids)


def test_resampling_of_nothing_and_of_repeated_rows(spark):
    nothing = table(spark, ["a"]).where("false")
    assert importance.resample(nothing, nothing).count() == 0
    same = table(spark, ["a " * 20] * 60, [1] * 30 + [None] * 30)
    found = importance.resample(same, nothing).collect()
    assert len(found) == 60 and sorted(r["rank"] for r in found if r["rank"]) == [1, 2, 3]


def test_ranks_are_exact_over_many_runs(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(importance, "SAMPLED_KEYS", 50)
    rows = spark.range(3000).select((F.col("id") * 7919 % 3000).alias("doc_id"), F.pmod(F.xxhash64("id"), F.lit(200)).alias("score"))
    rows.repartition(9).sortWithinPartitions(F.desc("score"), "doc_id").write.parquet(str(tmp_path / "runs"))
    found = importance.ranked(spark.read.parquet(str(tmp_path / "runs")), 3000).collect()
    assert [r["rank"] for r in sorted(found, key=lambda r: (-r.score, r.doc_id))] == list(range(1, 3001))


@pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR names no tokenizers")
def test_byte_tokens_equal_another_encoder(spark):
    import base64

    import tiktoken

    file = f"{TOKENIZERS}/byte_bpe_multi_50k.tiktoken"
    with open(file, "rb") as lines:
        ranks = {base64.b64decode(t): int(n) for t, n in map(bytes.split, lines)}
    other = tiktoken.Encoding("other", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = ODD_TEXTS + ["ababababa erere eseses", " two  spaces\n \n  x \t y ", "I'LL we'll 12ab <|endoftext|>", " a  b\x1c c \x85 d", "日本語 " * 50]
    docs = table(spark, texts).select("doc_id", "text", byte_bpe.encoded(F.col("text"), file, SPLIT_PATTERN).alias("ids"))
    found = docs.select("*", byte_bpe.decoded(F.col("ids"), file).alias("back"), byte_bpe.little_endian(F.col("ids")).alias("raw"),
                        byte_bpe.token_starts(F.col("text"), F.col("ids"), file).alias("starts")).collect()
    for r in found:
        text = r.text or ""
        assert r.ids == other.encode_ordinary(text) and bytes(r.back).decode() == text and len(r.raw) == 4 * len(r.ids)
        assert r.starts == (other.decode_with_offsets(r.ids)[1] if r.ids else [])
    part = spark.createDataFrame([([i],) for i in other.encode_ordinary("한")] + [(None,), ([],)], "ids array<int>")
    assert b"".join(bytes(r[0]) for r in part.select(byte_bpe.decoded(F.col("ids"), file)).collect() if r[0] is not None) == "한".encode()


def test_reading_byte_tokens_takes_little_memory():
    import tracemalloc

    import pyarrow as pa

    with open(f"{TOKENIZERS}/byte_bpe_multi_50k.tiktoken", "rb") as lines:
        table = lines.read()
    rows = pa.array([list(range(300 + i % 7)) for i in range(10_000)] + [None, []], pa.list_(pa.int32()))
    tracemalloc.start()
    found = byte_bpe.read_ids(rows, table)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 2 * found.nbytes + 20e6  # no merging model and no second copy of the texts
    assert found[0] == found[7] and len(found[0].as_py()) < len(found[1].as_py()) and found[-2:].to_pylist() == [None, b""]


def plain_phrases(rows, best, least):
    count, total = {}, Counter()
    for lang, text in rows:
        f = count.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m.group().lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            f.update(tuple(words[i:i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    out = []
    for lang, f in count.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        hidden = {q[i:j] for q, b in candidates.items() for i in range(len(q)) for j in range(i + 2, len(q) + 1)
                  if j - i < len(q) and 100 * b >= 80 * f[q[i:j]]}
        scored = []
        for p, a in candidates.items():
            if p not in hidden:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, left, right, total[lang], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(scored)[:best])]
    return sorted(out)


@pytest.mark.parametrize(("best", "least"), [(5, 3), (40, 4), (2000, 30)])
def test_phrases_equal_a_full_count(spark, best, least):
    r = random.Random(best)
    words = [f"w{i}" for i in range(30)] + ["É", "new york", "in the end of", "a b c d e f", "x, y", "U.S", "tab\tbed"]
    texts = [" ".join(r.choices(words, weights=[1 / (i + 1) for i in range(len(words))], k=r.randint(0, 50))) for _ in range(300)]
    rows = [(r.choice(["aa", "bb", None]), t) for t in texts + ODD_TEXTS]
    docs = spark.createDataFrame(rows, "lang string, text string").withColumn("phrase", F.lit(1))
    found = collocations.strongest_phrases(docs, best, least).collect()
    assert sorted(map(tuple, found)) == plain_phrases(rows, best, least)


def test_phrases_of_nothing(spark):
    assert collocations.strongest_phrases(table(spark, ["a"]).withColumn("lang", F.lit("x")).where("false")).count() == 0
