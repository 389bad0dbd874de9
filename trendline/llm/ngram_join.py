"""Exact self-join of texts on the Jaccard similarity of their word n-grams.

Texts with equal n-gram sets fall into one class first.  A pair over the
threshold must share one of the rarest n-grams of either text, among the very
rarest ones of the smaller (the prefix filter), and have similar set sizes, so
classes meet only in tiles: one rare n-gram and one band of sizes.  Within a tile

1. every class is compared with the tile's first one, which joins most groups
   of copies with one comparison a member;
2. only classes that are still in different components are compared with each
   other.  A hashed parity bitmap bounds their overlap from above; the exact
   intersection of the sorted n-gram arrays decides what passes.

No pair over the threshold between two components is skipped, so components
equal those of the complete join, while a group of near copies never expands
into all its pairs.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendline.llm.arrow_text import lists, row_shingles, runs, slices, utf8, word_hashes
from trendline.llm.staging import staged
from trendline.operators.components import connected_components

#: Cells of the table of n-gram frequencies; its size does not depend on the data.
CELLS = 1 << 16
#: Bits of the parity bitmap that every set has, and of a second one for sets too large for the first.
BITS, WIDE_BITS = 1024, 8192
#: Pairs of one node that a task compares; those of a node with many more are dealt over several tasks.
TASK_PAIRS = 100


def _frequencies(rows: DataFrame, k: int) -> np.ndarray:
    """How many n-grams of all texts fall into each of CELLS hash cells."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CELLS, np.int64)
        for batch in batches:
            if batch.num_rows:
                offsets, data = utf8(batch.column(0))
                for i, j in slices(offsets):
                    words, _ = word_hashes(offsets[i:j + 1], data)
                    total += np.bincount(_cell(runs(words, k)), minlength=CELLS)
        cells = np.flatnonzero(total)
        yield pa.record_batch({"cell": pa.array(cells, pa.int32()), "n": pa.array(total[cells], pa.int64())})

    found = rows.select("text").mapInArrow(count, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    out = np.zeros(CELLS, np.int64)
    for cell, n in found.collect():
        out[cell] = n
    return out


def _parity(grams: np.ndarray, bits: int) -> np.ndarray:
    """Bitmap of the hash cells that hold an odd number of n-grams."""
    odd = np.bincount((grams >> np.uint64(65 - bits.bit_length())).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _cell(grams: np.ndarray) -> np.ndarray:
    return (grams & np.uint64(CELLS - 1)).astype(np.int64)


def _ranks(frequencies: np.ndarray) -> np.ndarray:
    """Rank of each cell from 0 to 15: by how far it exceeds what chance would put there.

    One n-gram that very many texts share lifts its cell many standard
    deviations above the usual count, however large the corpus is.
    """
    usual = max(1.0, float(np.median(frequencies)))
    excess = (frequencies - usual) / math.sqrt(usual)
    return np.clip(np.floor(np.log2(np.maximum(excess / 2, 1))), 0, 15).astype(np.uint64)


def _signed(rows: DataFrame, k: int, percent: int, ranks: np.ndarray) -> DataFrame:
    """Per text: set size, digest of the set, parity bitmap, size band and rarest n-grams."""
    width = math.log(100 / percent) * 1.0001  # sizes that can still match are at most one band apart

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, bitmaps, wide, rare, short = [], [], [], [], [], []
            for grams in row_shingles(batch.column(1), k):
                n = len(grams)
                sizes.append(n)
                digests.append(hashlib.blake2b(grams.tobytes(), digest_size=16).digest())
                bitmaps.append(_parity(grams, BITS))
                wide.append(_parity(grams, WIDE_BITS) if n > 2 * BITS else grams[:0].view(np.int64))
                keys = (ranks[_cell(grams)] << np.uint64(60)) | (grams >> np.uint64(4))
                keep = n - -(-n * percent // 100) + 1 if n else 0
                first = np.sort(np.partition(keys, keep - 1)[:keep] if keep < n else keys)
                rare.append(first.view(np.int64))
                short.append(n - -(-2 * n * percent // (100 + percent)) + 1)
            bands = [int(math.log(n) / width) if n else -1 for n in sizes]
            yield pa.record_batch({
                "doc_id": batch.column(0), "n": pa.array(sizes, pa.int64()), "band": pa.array(bands, pa.int32()),
                "digest": pa.array(digests, pa.binary()), "bits": lists(bitmaps, pa.int64()),
                "wide": lists(wide, pa.int64()), "rare": lists(rare, pa.int64()),
                "short": pa.array(short, pa.int64())})

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(sign, f"doc_id {kind}, n long, band int, digest binary, bits array<long>, "
                                 "wide array<long>, rare array<long>, short long")


def _marked(nodes: DataFrame, limit: int = 1 << 27) -> np.ndarray:
    """Bit table of the hashes of ``nodes``, of 64 bits a node and ``limit`` bits at most."""
    size = 1 << max(10, min(limit, 64 * nodes.count()).bit_length() - 1)
    place = F.pmod(F.xxhash64("node"), F.lit(size))
    words = (nodes.groupBy(F.shiftright(place, 6).alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(pmod(xxhash64(node), 64) as int))")).alias("bits")).toArrow())
    out = np.zeros(size // 64, np.int64)
    out[words["word"].to_numpy()] = words["bits"].to_numpy()
    return np.unpackbits(out.view(np.uint8), bitorder="little") > 0


def _sets(rows: DataFrame, nodes: DataFrame, k: int) -> DataFrame:
    """(node, grams): the sorted n-gram arrays of ``nodes``, and of few others.

    Texts are sifted where they are read, by a bit table of bounded size, so
    that no text is shuffled.  What the table lets through by chance meets no
    pair later on.
    """
    table = rows.sparkSession.sparkContext.broadcast(np.packbits(_marked(nodes)))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(table.value.size * 8)).alias("place")

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marked = np.unpackbits(table.value) > 0
        for batch in batches:
            batch = batch.filter(pa.array(marked[batch.column(2).to_numpy()]))
            grams = [g.view(np.int64) for g in row_shingles(batch.column(1), k)]
            yield pa.record_batch({"node": batch.column(0), "grams": lists(grams, pa.int64())})

    return rows.select("doc_id", "text", place).mapInArrow(
        build, f"node {rows.schema['doc_id'].dataType.simpleString()}, grams array<long>")


def _tasks_of_hubs(pairs: DataFrame) -> DataFrame:
    """Over how many ``tasks`` the pairs of each ``v`` with very many of them are dealt.

    Each of those nodes has over a thousandth of all pairs, so they are fewer
    than a thousand, and their sets are copied once for every TASK_PAIRS pairs at most.
    """
    most, n = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions")), F.col("n")
    hubs = pairs.groupBy("v").agg(F.count("v").alias("n")).where((n > TASK_PAIRS) & (n * 1000 > pairs.count()))
    return F.broadcast(hubs.select("v", F.least(F.lit(most), F.ceil(n / TASK_PAIRS)).cast("int").alias("tasks")))


def _linked(pairs: DataFrame, marks: DataFrame, rows: DataFrame, k: int, percent: int) -> DataFrame:
    """The pairs (u, v) whose exact similarity reaches the threshold."""
    sizes = F.struct("n", "bits", "wide")
    apart = F.aggregate(F.zip_with("x.wide", "y.wide", lambda a, b: F.bit_count(a.bitwiseXOR(b))), F.lit(0),
                        lambda total, n: total + F.coalesce(n, F.lit(0)))
    both_wide = (F.size("x.wide") > 0) & (F.size("y.wide") > 0)
    near = (pairs.join(marks.select(F.col("node").alias("u"), sizes.alias("x")), "u")
            .join(marks.select(F.col("node").alias("v"), sizes.alias("y")), "v")
            .where(_may_match(percent) & (~both_wide | _room(apart, percent))).select("u", "v"))
    pairs = staged(near, "ngram-pairs")
    nodes = pairs.select(F.explode(F.array("u", "v")).alias("node")).distinct()
    sets = staged(_sets(rows, nodes, k), "ngram-sets")
    left = sets.select(F.col("node").alias("u"), F.col("grams").alias("x"))
    right = sets.select(F.col("node").alias("v"), F.col("grams").alias("y"))
    tasks = _tasks_of_hubs(pairs)
    shared = F.coalesce("tasks", F.lit(1))
    dealt = pairs.join(tasks, "v", "left").select("u", "v", F.pmod(F.xxhash64("u"), shared).cast("int").alias("task"))
    right = right.join(tasks, "v", "left").select("v", "y", F.explode(F.sequence(F.lit(0), shared - 1)).alias("task"))
    both = F.size(F.array_intersect("x", "y"))
    return staged(dealt.join(left, "u").join(right, ["v", "task"])
                  .where(both * (100 + percent) >= percent * (F.size("x") + F.size("y"))).select("u", "v").distinct(),
                  "ngram-links")


def _room(apart: Column, percent: int) -> Column:
    """Whether the threshold is in reach if x and y differ in ``apart`` n-grams at least.

    Every bit in which two parity bitmaps differ stands for an n-gram that
    only one of the sets has.
    """
    size = F.col("x.n") + F.col("y.n")
    return (size - apart) * (100 + percent) >= size * 2 * percent


def _may_match(percent: int) -> Column:
    """Whether sizes and bitmaps of x and y leave room for the threshold."""
    apart = sum((F.bit_count(F.col("x.bits")[i].bitwiseXOR(F.col("y.bits")[i])) for i in range(BITS // 64)), F.lit(0))
    near = F.least("x.n", "y.n") * 100 >= F.greatest("x.n", "y.n") * percent
    return near & _room(apart, percent)


def jaccard_components(docs: DataFrame, k: int = 5, percent: int = 80, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_shingles`` and ``component_id``.

    Words are runs of anything but ASCII white space, with A-Z read as a-z.
    Two texts are linked when their sets of distinct k-word n-grams have a
    Jaccard similarity of ``percent`` / 100 or more; a text of fewer words is
    one n-gram.  ``component_id`` is the smallest id reachable over links.

    Null and empty texts have no n-grams, are linked with nothing and keep
    their own id.  Repeated rows are all returned.  Rows that share an id are
    one document with several texts.  Other columns of ``docs`` are ignored.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    signed = staged(_signed(rows, k, percent, _ranks(_frequencies(rows, k))), "ngram-signatures")
    filled = signed.where("n > 0")
    classes = filled.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    first = filled.join(classes, ["digest", "doc_id"], "left_semi")

    keyed = (first.select(F.col("doc_id").alias("node"), "band", "short", F.posexplode("rare").alias("place", "key"))
             .select("node", "band", "key", (F.col("place") < F.col("short")).alias("rarest")))
    shared = (keyed.groupBy("key").agg(F.min("node").alias("a"), F.max("node").alias("b"), F.max("rarest").alias("rarest"))
              .where("a < b and rarest").select("key"))
    tiles = staged(keyed.join(shared, "key"), "ngram-tiles")
    marks = first.select(F.col("doc_id").alias("node"), "n", "bits", "wide")

    heads = tiles.groupBy("key", "band").agg(F.min("node").alias("v"))
    stars = (tiles.join(heads, ["key", "band"]).where("node <> v")
             .select(F.col("node").alias("u"), "v").distinct())
    links = _linked(stars, marks, rows, k, percent)
    so_far = connected_components(links)

    placed = tiles.join(so_far, "node", "left").withColumn("component", F.coalesce("component", "node"))
    split = (placed.groupBy("key").agg(F.min("component").alias("lead"), F.max("component").alias("last"))
             .where("lead < last").select("key", "lead"))
    unsettled = staged(placed.join(split, "key").join(marks.drop("wide"), "node"), "ngram-unsettled")
    outside = unsettled.where("component <> lead").withColumn(
        "band", F.explode(F.array(F.col("band") - 1, F.col("band"), F.col("band") + 1)))
    pairs = (outside.alias("x").join(unsettled.alias("y"), ["key", "band"])
             .where((F.col("x.component") != F.col("y.component")) & _may_match(percent)
                    & F.when(F.col("x.n") < F.col("y.n"), F.col("x.rarest")).when(
                        F.col("x.n") > F.col("y.n"), F.col("y.rarest")).otherwise(F.col("x.rarest") | F.col("y.rarest")))
             .select(F.greatest("x.node", "y.node").alias("u"), F.least("x.node", "y.node").alias("v")).distinct())
    joined = connected_components(links.unionByName(_linked(pairs, marks, rows, k, percent)))

    named = (classes.join(joined.withColumnRenamed("node", "doc_id"), "doc_id", "left")
             .select("digest", F.coalesce("component", "doc_id").alias("component_id")))
    return (signed.join(named, "digest", "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")))
