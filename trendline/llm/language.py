"""Language identification with hyperdimensional letter profiles.

Every letter owns a random vector of +1 and -1.  A trigram is the product of
its letters' vectors, each rotated by its place, so that order counts; a text
is the sum of its trigrams; a language is the sum of its texts, each scaled to
the same length.  A text belongs to the language at the smallest angle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Length of the vectors.
WIDTH = 512
#: Letters with vectors of their own: every alphabet below U+1000; later scripts share them.
LETTERS = 4096
#: Characters of text handled at once; a longer text is handled alone.
SLICE_CHARS = 1 << 19
#: Different trigrams, and cells of the table of texts by trigrams, that are worked on at once.
GRAMS, CELLS = 1 << 15, 1 << 22
#: Prediction for a text without letters.
UNKNOWN = "und"


@dataclass(frozen=True)
class Profiles:
    """One unit vector per language, languages in code-point order."""

    languages: tuple[str, ...]
    vectors: np.ndarray


@cache
def _memory() -> tuple[np.ndarray, np.ndarray]:
    """Slot of every code point (0: not a letter), and the slots' vectors; a gap has a vector too."""
    points = np.arange(0x110000)
    slots = np.where([chr(c).isalpha() for c in points], 1 + points % (LETTERS - 1), 0).astype(np.int32)
    return slots, np.random.default_rng(7).choice(np.array([-1, 1], np.int8), (LETTERS, WIDTH))


def text_vectors(texts: pa.Array) -> Iterator[np.ndarray]:
    """Matrices with one row per text, in order; the row of a text without letters is zero."""
    texts = pc.utf8_lower(pc.fill_null(texts, ""))
    lengths = pc.utf8_length(texts).to_numpy(zero_copy_only=False)
    ends = np.cumsum(lengths)
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(ends, ends[i] - lengths[i] + SLICE_CHARS, side="right")))
        yield _bundle(texts[i:j].to_pylist())
        i = j


def _bundle(texts: list[str]) -> np.ndarray:
    slots, letters = _memory()
    joined = f" {' '.join(texts)} ".encode("utf-32-le", "replace")
    found = slots[np.frombuffer(joined, np.uint32)]
    row = np.repeat(np.arange(len(texts)), [len(t) + 1 for t in texts])
    row = np.append(row, len(texts) - 1)
    keep = (found > 0) | np.append(True, found[:-1] > 0)  # one gap between words
    found, row = found[keep].astype(np.int64), row[keep]
    middle = np.flatnonzero(found[1:-1]) + 1
    out = np.zeros((len(texts), WIDTH), np.float32)
    if not len(middle):
        return out
    codes = (found[middle - 1] * LETTERS + found[middle]) * LETTERS + found[middle + 1]
    grams, which = np.unique(codes, return_inverse=True)
    first, second, third = grams // LETTERS**2, grams // LETTERS % LETTERS, grams % LETTERS
    row, n = row[middle], len(texts)
    for g in range(0, len(grams), GRAMS):  # bounded, however short or varied the texts are
        h = min(g + GRAMS, len(grams))
        vectors = (np.roll(letters, 2, 1)[first[g:h]] * np.roll(letters, 1, 1)[second[g:h]] * letters[third[g:h]]).astype(np.float32)
        own = slice(None) if h - g == len(grams) else (which >= g) & (which < h)
        rows, places, step = row[own], which[own] - g, max(1, CELLS // (h - g))
        for a in range(0, n, step):
            b = min(a + step, n)
            i, j = np.searchsorted(rows, [a, b])
            counts = np.bincount((rows[i:j] - a) * (h - g) + places[i:j], minlength=(b - a) * (h - g))
            out[a:b] += counts.reshape(b - a, -1).astype(np.float32) @ vectors
    return out


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def learn_profiles(docs: DataFrame, per_language: int = 5000, id_col: str = "doc_id", text_col: str = "text",
                   lang_col: str = "lang") -> Profiles:
    """Profiles of every non-null language of ``docs``.

    About ``per_language`` texts of each language take part, chosen by a hash of
    their id, so that reruns agree.  One count and one vector per language
    reach the driver.  No labelled text: no profiles, and every text is ``und``.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    rows = rows.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = dict(rows.groupBy("lang").count().collect())
    if not counts:
        return Profiles((), np.zeros((0, WIDTH), np.float32))
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, int(min(1.0, per_language / n) * 2**20))])
    chosen = rows.where(F.pmod(F.xxhash64("id", "text"), F.lit(2**20)) < share[F.col("lang")]).select("lang", "text")

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            langs, at = batch.column(0).to_pylist(), 0
            for rows in text_vectors(batch.column(1)):
                whole = np.rint(_unit(rows) * 1e6).astype(np.int64)  # whole numbers add up alike in any order
                for lang, row in zip(langs[at:at + len(rows)], whole, strict=True):
                    total[lang] = total.get(lang, 0) + row
                at += len(rows)
        for lang, row in total.items():
            yield pa.record_batch({"lang": [lang] * WIDTH, "i": pa.array(range(WIDTH), pa.int32()), "x": pa.array(row)})

    found = chosen.mapInArrow(bundle, "lang string, i int, x long").groupBy("lang", "i").agg(F.sum("x").alias("x"))
    languages = tuple(sorted(counts))
    vectors = np.zeros((len(languages), WIDTH))
    for lang, i, x in found.collect():
        vectors[languages.index(lang), i] = x
    return Profiles(languages, _unit(vectors).astype(np.float32))


def identify(text: Column, profiles: Profiles) -> Column:
    """Struct of ``lang`` and ``score``: the nearest language and the cosine with it, 0 at least.

    A text that is null or has no letters is ``und`` with score 0.  Of equally
    near languages the first by code point wins.  Equal texts get equal results.
    """

    @F.arrow_udf("lang string, score double")
    def nearest(texts: pa.Array) -> pa.Array:
        langs, scores = [], []
        for rows in text_vectors(texts) if len(texts) else ():
            angles = _unit(rows) @ profiles.vectors.T if profiles.languages else np.zeros((len(rows), 1))
            best = angles.argmax(1)
            for known, k, x in zip(rows.any(1), best.tolist(), angles.max(1).tolist(), strict=True):
                sure = known and bool(profiles.languages)
                langs.append(profiles.languages[k] if sure else UNKNOWN)
                scores.append(min(1.0, max(0.0, x)) if sure else 0.0)
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                                          ["lang", "score"])

    return nearest(text)
