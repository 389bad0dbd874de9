"""Mine each language's strongest collocations by best-first branch and bound.

A phrase of two to four words scores by its weakest cut: its count against the
counts of the two parts.  No extension of a phrase is more frequent than the
phrase itself, so the phrase's count bounds the scores of all that grow from
it.  All pairs of words are counted; longer phrases are only counted where they
grow from a phrase whose bound reaches the scores that matter, or may displace
a phrase that does.  Those scores are lowered until as many phrases as wanted
have survived above them.

Phrases are counted where texts are read.  Which phrases matter is told there
by bit tables of bounded size; what they let through by chance is counted in
vain and does no harm.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendline.llm.arrow_text import mix, runs, slices, span_hashes, utf8, word_spans
from trendline.llm.staging import staged

#: Longest phrase.
LONGEST = 4
#: Bytes of text whose phrases are told apart at once.
SLICE = 4 << 20
#: Most bits of a table of phrases; below that it has 32 a phrase.
TABLE_BITS = 1 << 27
_LOWER = np.arange(256, dtype=np.uint8) + 32 * ((np.arange(256) >= 65) & (np.arange(256) <= 90)).astype(np.uint8)
_BREAK = np.isin(np.arange(256), [*b".,;:!?", *range(0x0A, 0x0E)])
_GAP = _BREAK | np.isin(np.arange(256), [0x20, 0x09])


class Words:
    """Words of some texts: hashes, and where they stand in ``data``, in which one byte parts them."""

    def __init__(self, offsets: np.ndarray, data: np.ndarray, seeds: np.ndarray) -> None:
        data = _LOWER[data[offsets[0]:offsets[-1]]]
        inside = ~_GAP[data]
        starts, ends, first = word_spans(offsets, inside)
        self.first, self.row = first, np.repeat(np.arange(len(first) - 1), np.diff(first))
        self.hashes, self.seeds = span_hashes(data, inside, starts), seeds[self.row]
        self.piece = np.cumsum(_BREAK[data])[starts] + self.row
        sizes = ends - starts + 1
        self.ends = np.cumsum(sizes) - 1
        self.starts = self.ends - sizes + 1
        moved = np.repeat(starts - self.starts, sizes) + np.arange(sizes.sum())
        self.data = data[np.minimum(moved, len(data) - 1)] if len(data) else data
        self.data[self.ends] = 0x20

    def keys(self, n: int) -> np.ndarray:
        """Hash of the ``n`` words from each word on, and of their language."""
        found = runs(self.hashes, n)
        return mix(found ^ self.seeds[:len(found)])

    def whole(self, n: int) -> np.ndarray:
        """Whether the ``n`` words from each word on lie in one piece of text."""
        return self.piece[n - 1:] == self.piece[:max(0, len(self.piece) - n + 1)]

    def texts(self, at: np.ndarray, n: int) -> pa.Array:
        """The ``n`` words from each word ``at`` on, joined by spaces."""
        begin = self.starts[at]
        sizes = self.ends[at + n - 1] - begin
        offsets = np.concatenate(([0], np.cumsum(sizes)))
        data = self.data[np.repeat(begin - offsets[:-1], sizes) + np.arange(offsets[-1])]
        return pa.StringArray.from_buffers(len(at), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data))


def _read(langs: pa.Array, texts: pa.Array) -> Iterator[tuple[Words, pa.Array]]:
    """The words of slices of a batch, with their rows' languages."""
    if len(texts):
        offsets, data = utf8(texts)
        seeds = np.array([zlib.crc32(x.encode()) for x in langs.to_pylist()], np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        for i, j in slices(offsets, SLICE):
            yield Words(offsets[i:j + 1], data, seeds[i:j]), langs.slice(i, j - i)


class Table:
    """Bits of the hashes of some phrases."""

    def __init__(self, bits: np.ndarray) -> None:
        self.bits = bits

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        place = keys & np.uint64(8 * len(self.bits) - 1)
        return (self.bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _table(phrases: DataFrame, n: int) -> Table:
    """Table of ``phrases`` (lang, phrase), all of ``n`` words."""
    size = 1 << max(10, min(TABLE_BITS, 32 * phrases.count()).bit_length() - 1)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, _ in _read(*batch.columns):
                at = (words.keys(n)[words.first[:-1]] & np.uint64(size - 1)).astype(np.int64)
                yield pa.record_batch({"word": pa.array(at >> 6), "bit": pa.array(np.left_shift(np.int64(1), at & 63))})

    found = (phrases.select("lang", "phrase").mapInArrow(place, "word long, bit long")
             .groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow())  # TABLE_BITS / 64 rows at most
    bits = np.zeros(size // 64, np.int64)
    bits[found["word"].to_numpy()] = found["bits"].to_numpy()
    return Table(bits.view(np.uint8))


def _counted(rows: DataFrame, n: int, wanted: Callable[[Words], np.ndarray] | None = None) -> DataFrame:
    """(lang, phrase, a): how often each phrase of ``n`` words occurs in ``rows`` (lang, text), of those ``wanted``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, langs in _read(*batch.columns):
                whole = words.whole(n)
                at = np.flatnonzero(whole & wanted(words) if wanted else whole)
                _, first, times = np.unique(words.keys(n)[at], return_index=True, return_counts=True)
                at = at[first]
                yield pa.record_batch({"lang": langs.take(pa.array(words.row[at])), "phrase": words.texts(at, n),
                                       "a": pa.array(times, pa.int64())})

    return rows.mapInArrow(count, "lang string, phrase string, a long").groupBy("lang", "phrase").agg(F.sum("a").alias("a"))


def _exact(count: Column) -> Column:
    return count.cast("decimal(20,0)")


def _score(a: Column, parts: Column) -> Column:
    """Millionths of twice the phrase's count over the sum of its parts' counts, rounded down."""
    return F.call_function("div", _exact(a) * 2_000_000, parts)


def _part(phrase: Column, first: Column, n: Column) -> Column:
    return F.array_join(F.slice(F.split(phrase, " "), first, n), " ")


def _scored(phrases: DataFrame, n: int, counts: DataFrame) -> DataFrame:
    """``phrases`` (lang, phrase, a) of ``n`` words with their weakest cut's ``l``, ``r`` and ``score``.

    ``bound`` is the most that a longer phrase that begins with this one can
    score.  Of a cut whose second part has no count, ``missing`` has that part,
    and the cut is left out.  A phrase goes if a first part has no count: that
    was not counted, as nothing that begins with it can score enough.
    """
    k = F.col("k")
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.lit(n - 1)))).select(
        "*", _part(F.col("phrase"), F.lit(1), k).alias("left"), _part(F.col("phrase"), k + 1, F.lit(n)).alias("right"))
    cuts = (cuts.join(counts.select("lang", F.col("phrase").alias("left"), F.col("a").alias("l")), ["lang", "left"])
            .join(counts.select("lang", F.col("phrase").alias("right"), F.col("a").alias("r")), ["lang", "right"], "left"))
    score = _score(F.col("a"), _exact(F.col("l")) + _exact(F.col("r")))
    return cuts.groupBy("lang", "phrase", "a").agg(
        F.min(F.when(F.col("r").isNotNull(), F.struct(score.alias("score"), "k", "l", "r"))).alias("cut"),
        F.max("l").alias("most"), F.max(F.when(F.col("r").isNull(), F.col("right"))).alias("missing"),
        F.count("l").alias("cuts")).where(F.col("cuts") == n - 1).select(
        "lang", "phrase", "a", "cut.l", "cut.r", "cut.score", "missing",
        _score(F.col("a"), _exact(F.col("most")) + _exact(F.col("a"))).alias("bound"))


def _above(phrases: DataFrame, value: str, floors: DataFrame) -> DataFrame:
    """The phrases whose ``value`` reaches their language's floor; those of other languages go."""
    return phrases.join(F.broadcast(floors), "lang").where(F.col(value) >= F.col("floor")).drop("floor")  # a row per language


def _grown(rows: DataFrame, words: DataFrame, pairs: DataFrame, floors: DataFrame, least: int) -> DataFrame:
    """Every phrase that scores its language's floor or more and is not displaced by a longer one."""
    frequent = _table(pairs, 2)
    begin, end = _table(_above(pairs, "bound", floors), 2), _table(_above(pairs, "score", floors), 2)

    def threes(w: Words) -> np.ndarray:
        two = w.keys(2)
        known = frequent(two)
        return known[:-1] & known[1:] & (begin(two[:-1]) | end(two[1:]))

    counts = words.unionByName(pairs.select("lang", "phrase", "a"))
    triples = staged(_scored(_counted(rows, 3, threes).where(F.col("a") >= least), 3, counts), "phrases-of-3")
    start, last = _table(_above(triples, "bound", floors), 3), _table(_above(triples, "score", floors), 3)

    def fours(w: Words) -> np.ndarray:
        three = w.keys(3)
        return start(three[:-1]) | last(three[1:])

    quads = staged(_counted(rows, 4, fours).where(F.col("a") >= least), "phrases-of-4")
    counts = counts.unionByName(triples.select("lang", "phrase", "a"))
    scored = _above(_scored(quads, 4, counts), "score", floors)
    absent = _table(scored.where("missing is not null").select("lang", F.col("missing").alias("phrase")), 3)
    more = _counted(rows, 3, lambda w: absent(w.keys(3))).join(triples, ["lang", "phrase"], "left_anti")
    counts = counts.unionByName(staged(more.where(F.col("a") >= least), "phrases-asked-for"))
    scored = _above(_scored(scored.select("lang", "phrase", "a"), 4, counts), "score", floors)

    longer = triples.select("lang", "phrase", "a", F.lit(3).alias("n")).unionByName(quads.withColumn("n", F.lit(4)))
    inner = F.explode(F.array(*(_part(F.col("phrase"), F.lit(i), F.col("n") - 1) for i in (1, 2))))
    within = longer.select("lang", inner.alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("b"))
    found = _above(pairs, "score", floors).unionByName(_above(triples, "score", floors)).unionByName(scored)
    return (found.join(within, ["lang", "phrase"], "left")
            .where(F.col("b").isNull() | (_exact(F.col("b")) * 100 < _exact(F.col("a")) * 80))
            .select("lang", "phrase", "a", "l", "r", "score"))


def _ranked(phrases: DataFrame, most: int) -> DataFrame:
    """The ``most`` best phrases of each language and their ``rank``.

    Parts of a language are cut down first, so that no task sorts all of its phrases.
    """
    parts = int(phrases.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = phrases.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(parts)))
    for group in (["lang", "part"], ["lang"]):
        order = Window.partitionBy(*group).orderBy(F.desc("score"), F.desc("a"), "phrase")
        found = found.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= most)
    return found.drop("part")


def strongest_phrases(docs: DataFrame, best: int = 2000, least: int = 30, text_col: str = "text",
                      lang_col: str = "lang") -> DataFrame:
    """Each language's ``best`` phrases: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    Candidates are runs of two to four words that occur ``a`` times, ``least``
    or more, within pieces of text between punctuation or line ends.  ``l`` and
    ``r`` are the counts of the two parts at the cut that scores least, the
    first such; ``n`` counts all words of the language.  A phrase within a
    longer candidate that is at least 80 % as frequent is left out.  Equal
    scores rank by falling ``a``, then by code point.

    A-Z are read as a-z.  Null and empty texts have no words; a null language
    is ``und``.  Repeated rows each count.  Other columns are ignored.
    """
    rows = docs.select(F.coalesce(lang_col, F.lit("und")).alias("lang"), F.coalesce(text_col, F.lit("")).alias("text"))
    every = staged(_counted(rows, 1), "words")
    totals = every.groupBy("lang").agg(F.sum("a").alias("n"))
    words = every.where(F.col("a") >= least)
    common = _table(words, 1)

    def twos(w: Words) -> np.ndarray:
        known = common(w.keys(1))
        return known[:-1] & known[1:]

    pairs = staged(_scored(_counted(rows, 2, twos).where(F.col("a") >= least), 2, words), "phrases-of-2")
    settled, wanted = [], 2 * best
    left = pairs.select("lang").distinct()
    while not left.isEmpty():
        top = _ranked(pairs.join(F.broadcast(left), "lang"), wanted)
        floors = staged(top.groupBy("lang").agg(F.when(F.count("rank") == wanted, F.min("score")).otherwise(0).alias("floor")), "floors")
        found = staged(_grown(rows.join(F.broadcast(floors.select("lang")), "lang", "left_semi"), words, pairs, floors, least),
                       "phrases-settled")
        enough = found.groupBy("lang").count().where(F.col("count") >= best).select("lang")
        done = floors.where("floor = 0").select("lang").unionByName(enough).distinct()
        settled.append(found.join(F.broadcast(done), "lang", "left_semi"))
        left, wanted = staged(floors.select("lang").join(F.broadcast(done), "lang", "left_anti"), "languages-left"), 4 * wanted
    out = pairs.select("lang", "phrase", "a", "l", "r", "score").limit(0)
    for found in settled:
        out = out.unionByName(found)
    return _ranked(out, best).join(F.broadcast(totals), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
