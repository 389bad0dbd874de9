"""Resample a corpus towards a target: importance weights of hashed n-grams, and exact ranks.

A text's features are its runs of one to three words, hashed into buckets.  A
bucket is worth the logarithm of how much more common it is in the target than
in the corpus; a text weighs the sum over its features.  Gumbel noise from the
id turns the highest scores into a draw without replacement.

Scores are ranked by sorting with regular sampling: every sorted run gives each
so-manieth key, these keys give splitters, the runs' segments between two
splitters meet in one task, and the sizes of the segments before give each row
its exact rank.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendline.llm.arrow_text import slices, utf8, word_spans
from trendline.llm.staging import staged

#: Buckets that features are hashed into.
BUCKETS = 10_000
#: Keys that all sorted runs together give to choose splitters from.
SAMPLED_KEYS = 1 << 16
#: Longest word, in bytes, whose checksum is worked out beside that of others.
_SHORT = 64
_LOWER = np.arange(256, dtype=np.uint8) + 32 * ((np.arange(256) >= 65) & (np.arange(256) <= 90)).astype(np.uint8)
_WORD = np.isin(np.arange(256), [*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)])


def _checksum_step() -> np.ndarray:
    """What the checksum's last byte turns into when a byte follows."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    return table


_STEP = _checksum_step()


def _apply(table: np.ndarray, sums: np.ndarray) -> np.ndarray:
    return table[0][sums & 255] ^ table[1][sums >> 8 & 255] ^ table[2][sums >> 16 & 255] ^ table[3][sums >> 24]


def _shift_tables() -> list[np.ndarray]:
    """For every power of two the table that carries a checksum over so many following bytes."""
    places = np.arange(256, dtype=np.uint32) << np.array([[0], [8], [16], [24]], np.uint32)
    tables = [(places >> 8) ^ _STEP[places & 255]]
    for _ in range(31):
        tables.append(_apply(tables[-1], _apply(tables[-1], places)))
    return tables


_SHIFTS = _shift_tables()


def _joined(first: np.ndarray, second: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Checksums of two strings in a row, from their own and the second one's length."""
    first = first.copy()
    for bit in range(int(lengths.max(initial=0)).bit_length()):
        moved = np.flatnonzero(lengths >> bit & 1)
        first[moved] = _apply(_SHIFTS[bit], first[moved])
    return first ^ second


def _word_checksums(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    order = np.argsort(-lengths, kind="stable")
    starts, falling = starts[order], -lengths[order]
    sums = np.full(len(order), 0xFFFFFFFF, np.uint32)
    for i in range(min(_SHORT, -int(falling[0])) if len(order) else 0):
        going = np.searchsorted(falling, -i)  # words longer than i bytes
        now = sums[:going]
        sums[:going] = (now >> 8) ^ _STEP[(now ^ data[starts[:going] + i]) & 255]
    sums = ~sums
    for i in range(np.searchsorted(falling, -_SHORT)):
        sums[i] = zlib.crc32(data[starts[i]:starts[i] - falling[i]])
    out = np.empty_like(sums)
    out[order] = sums
    return out


def feature_buckets(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of texts in order: the bucket of every feature, and the place in the run of the text that has it."""
    offsets, data = utf8(texts)
    space = np.uint32(zlib.crc32(b" "))
    for i, j in slices(offsets):
        part = _LOWER[data[offsets[i]:offsets[j]]]
        starts, ends, first = word_spans(offsets[i:j + 1], _WORD[part])
        lengths, row = ends - starts, np.repeat(np.arange(j - i), np.diff(first))
        words = _word_checksums(part, starts, lengths)
        found, rows, run = [words], [row], words
        for n in (1, 2):
            run = _joined(run[:-1], space, np.ones(max(0, len(run) - 1), np.int64))
            run = _joined(run, words[n:], lengths[n:])
            whole = row[n:] == row[:len(run)]
            found.append(run[whole])
            rows.append(row[n:][whole])
        yield (np.concatenate(found) % np.uint32(BUCKETS)).astype(np.int64), np.concatenate(rows)


def feature_counts(texts: DataFrame, text_col: str = "text") -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for buckets, _ in feature_buckets(batch.column(0)) if batch.num_rows else ():
                total += np.bincount(buckets, minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.record_batch({"bucket": pa.array(used, pa.int32()), "n": pa.array(total[used])})

    found = texts.select(F.col(text_col)).mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n"))
    out = np.zeros(BUCKETS, np.int64)
    for bucket, n in found.collect():  # one row a bucket
        out[bucket] = n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target to that in the corpus, rounded down."""
    every, wanted = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1.0) * every / ((s + 1.0) * wanted)))
                     for s, t in zip(corpus.tolist(), target.tolist(), strict=True)], np.int64)


def noise(key: Column, seed: int) -> Column:
    """Thousandths of a Gumbel variate drawn from ``seed`` and the key, rounded down."""
    h = F.conv(F.substring(F.sha2(F.concat_ws(":", F.lit(str(seed)), key.cast("string")), 256), 1, 8), 16, 10)
    return F.floor(-1000 * F.log(-F.log((h.cast("double") + 0.5) / 2.0**32)))


def weigh(docs: DataFrame, gains: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_words``, ``n_features`` and ``weight``."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            offsets, _ = utf8(batch.column(1))
            sizes, weights = [], []
            for (i, j), (buckets, rows) in zip(slices(offsets), feature_buckets(batch.column(1)), strict=True):
                order = np.argsort(rows, kind="stable")
                upto = np.concatenate(([0], np.cumsum(gains[buckets[order]])))
                n = np.bincount(rows, minlength=j - i)
                ends = np.cumsum(n)
                sizes.append(n)
                weights.append(upto[ends] - upto[ends - n])
            n = np.concatenate(sizes)
            words = np.where(n < 3, (n + 1) // 2, n // 3 + 1)  # n words have 0, 1, 3, 6, 9 ... features
            yield pa.record_batch({"doc_id": batch.column(0), "n_words": pa.array(words), "n_features": pa.array(n),
                                   "weight": pa.array(np.concatenate(weights))})

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(
        add, "doc_id long, n_words long, n_features long, weight long")


def _order(scores: np.ndarray, ids: np.ndarray) -> np.ndarray:
    return np.lexsort((ids, -scores))


def _keys(batch: pa.RecordBatch | pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids of a batch; a null id counts as the smallest."""
    return tuple(batch.column(c).fill_null(-2**63).to_numpy(zero_copy_only=False) for c in ("score", "doc_id"))


def ranked(runs: DataFrame, n: int) -> DataFrame:
    """The ``n`` rows of ``runs`` with ``rank`` from 1, by falling ``score``, then rising ``doc_id``.

    ``runs`` is a stored table whose files are sorted by that order.  No task
    holds much more than its share of the rows, however scores are spread,
    unless rows share both score and id.
    """
    spark = runs.sparkSession
    parts, step = int(spark.conf.get("spark.sql.shuffle.partitions")), 1 + n // SAMPLED_KEYS

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        skip = TaskContext.get().partitionId() * 0x9E3779B1 % step  # so that short runs give their share too
        for batch in batches:
            if skip < batch.num_rows:
                yield batch.take(pa.array(np.arange(skip, batch.num_rows, step)))
            skip = (skip - batch.num_rows) % step if skip < batch.num_rows else skip - batch.num_rows

    keys = runs.select("score", "doc_id")
    scores, ids = _keys(keys.mapInArrow(sample, keys.schema).toArrow())
    order = _order(scores, ids)
    cuts = order[np.arange(1, parts) * len(order) // parts] if len(order) else order
    scores, ids = scores[cuts], ids[cuts]

    @F.arrow_udf("int")
    def segment(score: pa.Array, doc_id: pa.Array) -> pa.Array:
        own = _keys(pa.record_batch({"score": score, "doc_id": doc_id}))
        joint = _order(np.append(scores, own[0]), np.append(ids, own[1]))  # a splitter comes before its equals
        place = np.empty(len(joint), np.int32)
        place[joint] = np.cumsum(joint < len(scores))
        return pa.array(place[len(scores):])

    placed = runs.withColumn("_segment", segment("score", "doc_id"))
    before, total = {}, 0
    for part, size in sorted(placed.groupBy("_segment").count().collect()):  # one row a segment
        before[part], total = total, total + size

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = dict(before)
        for batch in batches:
            own, sizes = np.unique(batch.column("_segment").to_numpy(), return_counts=True)
            ranks = np.concatenate([seen[k] + 1 + np.arange(n) for k, n in zip(own.tolist(), sizes.tolist(), strict=True)] or [own])
            seen.update({k: seen[k] + n for k, n in zip(own.tolist(), sizes.tolist(), strict=True)})
            yield batch.drop_columns(["_segment"]).append_column("rank", pa.array(ranks, pa.int64()))

    merged = placed.repartitionById(parts, F.col("_segment")).sortWithinPartitions("_segment", F.desc("score"), "doc_id")
    return merged.mapInArrow(number, ", ".join(f"{c} {t}" for c, t in [*runs.dtypes, ("rank", "long")]))


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42,
             id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_features``, ``weight``, ``score`` and, if drawn, ``rank``.

    Of the texts with ``least_words`` words or more, ``percent`` are drawn,
    those with the highest scores, ties to the smaller id.  ``target`` has a
    column of the same name with texts to come near to.

    Words are runs of ASCII letters, digits and all characters beyond ASCII,
    with A-Z read as a-z.  Null and empty texts have no features, weigh 0 and
    are never drawn.  Repeated rows each count; null ids share one noise and
    rank before other ids of equal score.  Other columns are ignored.
    """
    gains = bucket_gains(feature_counts(docs, text_col), feature_counts(target, text_col))
    scored = weigh(docs, gains, id_col, text_col).withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed))
    runs = staged(scored.sortWithinPartitions(F.desc("score"), "doc_id"), "importance-scores")
    long = F.col("n_words") >= least_words
    n = runs.where(long).count()
    drawn = F.when(F.col("rank") <= percent * n // 100, F.col("rank")).alias("rank")
    columns = ["doc_id", "n_features", "weight", "score"]
    return ranked(runs.where(long).select(*columns), n).select(*columns, drawn).unionByName(
        runs.where(~long).select(*columns, F.lit(None).cast("long").alias("rank")))
