"""Judge urls against host and path rules with a cascade of Bloom filters.

The first filter holds the listed keys.  The second holds the keys of the
corpus that pass the first by chance, the third the listed keys that pass the
second, and so on until no key is left.  For every key of the corpus the level
at which it fails then tells exactly whether it is listed, without a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendline.llm.arrow_text import mix
from trendline.llm.staging import staged

#: Largest filter that is sent to the tasks.
LIMIT_BYTES = 64 << 20


@dataclass
class Cascade:
    """Bit arrays and numbers of probes, level by level."""

    levels: list[tuple[np.ndarray, int]] = field(default_factory=list)

    def listed(self, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        """Whether the keys with these two hashes are listed; exact for keys of the corpus."""
        out, left = np.zeros(len(one), bool), np.arange(len(one))
        for level, (bits, probes) in enumerate(self.levels):
            passed = np.ones(len(left), bool)
            for place in _places(one[left], two[left], level, probes, len(bits)):
                passed &= bits[place]
            out[left[~passed]] = level % 2 == 1
            left = left[passed]
        out[left] = len(self.levels) % 2 == 1
        return out


def _places(one: np.ndarray, two: np.ndarray, level: int, probes: int, size: int) -> Iterator[np.ndarray]:
    for i in range(probes):
        yield (mix(one + two * np.uint64(i + 1) + np.uint64(level << 32)) % np.uint64(size)).astype(np.int64)


def _hashes(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return tuple(batch.column(i).to_numpy().view(np.uint64) for i in (0, 1))


def _filter(keys: DataFrame, count: int, chance: float, level: int) -> tuple[np.ndarray, int]:
    """Bloom filter of ``count`` keys that lets others pass with probability ``chance``."""
    probes = max(1, round(-math.log2(chance)))
    size = max(64, math.ceil(count * -math.log2(chance) / math.log(2)))
    if size > 8 * LIMIT_BYTES:
        raise ValueError(f"the list needs {size // 8} bytes of filter; split it or raise LIMIT_BYTES")

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.zeros(size, bool)
        for batch in batches:
            for place in _places(*_hashes(batch), level, probes, size):
                bits[place] = True
        yield pa.record_batch({"place": pa.array(np.flatnonzero(bits), pa.int64())})

    bits = np.zeros(size, bool)
    bits[keys.select("one", "two").mapInArrow(mark, "place long").distinct().toArrow()["place"].to_numpy()] = True
    return bits, probes


def build_cascade(keys: DataFrame) -> Cascade:
    """Cascade for ``keys(key, listed)``, every key once; only filters reach the driver."""
    keys = staged(keys.select(F.xxhash64("key").alias("one"), F.xxhash64("key", F.lit(1)).alias("two"), "listed"), "url-keys")
    inside, outside, cascade = keys.where("listed"), keys.where("not listed"), Cascade()
    n, others = inside.count(), outside.count()
    while n:
        level = len(cascade.levels)
        chance = min(0.5, max(1e-6, n / max(1, others) * math.sqrt(0.5))) if level == 0 else 0.5
        bits, probes = _filter(inside, n, chance, level)
        cascade.levels.append((bits, probes))

        def passing(batches: Iterator[pa.RecordBatch], level: int = level, bits: np.ndarray = bits,
                    probes: int = probes) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                passed = np.ones(batch.num_rows, bool)
                for place in _places(*_hashes(batch), level, probes, len(bits)):
                    passed &= bits[place]
                yield batch.filter(pa.array(passed))

        by_chance = staged(outside.select("one", "two").mapInArrow(passing, "one long, two long"), "url-level")
        inside, outside, n, others = by_chance, inside, by_chance.count(), n
    return cascade


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host, A-Z in lower case, and path of a url; both empty for null and for a url without ``://``."""
    at = F.locate("://", url)
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), r"^[^?#]*", 0)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Per row of ``pages``: its id, ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` holds ``host``, ``path`` and ``action`` (block or allow).  A rule
    fits its host and every subdomain if the path starts with the rule's.  The
    longest rule wins, of equally long ones that with the longer host; a rule
    with both actions blocks.  A url that no rule fits is allowed.

    Each url is looked up under as many keys as the rules have shapes (number
    of host labels, length of path), which depends on how varied the rules
    are, not on how many they are.
    """
    rules = rules.groupBy("host", "path").agg(F.max("action").alias("action"))
    shapes = rules.select(F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("length")).distinct().collect()
    host, path = host_and_path(F.col(url_col))
    urls = pages.select(F.col(id_col), host.alias("host"), path.alias("path"))
    labels = F.split("host", r"\.")
    keys = [F.when((F.size(labels) >= s["labels"]) & (F.length("path") >= s["length"]), F.struct(
        F.array_join(F.slice(labels, -s["labels"], s["labels"]), ".").alias("host"),
        F.substring("path", 1, s["length"]).alias("path"))) for s in shapes]
    named = F.transform(F.array_compact(F.array(*keys)), lambda k: F.struct(
        (-F.length(k["host"]) - F.length(k["path"])).alias("size"), (-F.length(k["host"])).alias("host_size"),
        F.concat(k["host"], k["path"]).alias("key"))) if keys else F.array().cast("array<struct<size:int,host_size:int,key:string>>")
    urls = urls.withColumn("keys", F.transform(F.array_sort(named), lambda k: k["key"]))
    corpus = urls.select(F.explode("keys").alias("key"), F.lit(None).cast("string").alias("action"))
    listed = rules.select(F.concat("host", "path").alias("key"), "action")
    universe = staged(corpus.unionByName(listed).groupBy("key").agg(F.max("action").alias("action")), "url-universe")
    block, allow = (build_cascade(universe.select("key", F.coalesce(F.col("action") == a, F.lit(False)).alias("listed")))
                    for a in ("block", "allow"))

    @F.arrow_udf("place int, verdict string")
    def judge(one: pa.Array, two: pa.Array) -> pa.Array:
        sizes = one.value_lengths().to_numpy(zero_copy_only=False)
        hashes = [x.flatten().to_numpy(zero_copy_only=False).view(np.uint64) for x in (one, two)]
        bad, good = block.listed(*hashes), allow.listed(*hashes)
        row, first = np.repeat(np.arange(len(sizes)), sizes), np.cumsum(sizes) - sizes
        hits = np.flatnonzero(bad | good)
        rows, at = np.unique(row[hits], return_index=True)  # keys come longest first
        place, verdict = np.zeros(len(sizes), np.int32), np.full(len(sizes), "allow", object)
        place[rows] = hits[at] - first[rows] + 1
        verdict[rows] = np.where(bad[hits[at]], "block", "allow")
        return pa.StructArray.from_arrays([pa.array(place), pa.array(verdict, pa.string())], ["place", "verdict"])

    found = judge(F.transform("keys", lambda k: F.xxhash64(k)), F.transform("keys", lambda k: F.xxhash64(k, F.lit(1))))
    return (urls.withColumn("found", found).select(
        id_col, "host", "path", F.when(F.col("found.place") > 0, F.get("keys", F.col("found.place") - 1)).alias("rule"),
        "found.verdict"))
