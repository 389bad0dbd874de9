"""Quality scores from a regularised quadratic discriminant over document statistics."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendline.llm.arrow_text import lists, slices, utf8, word_hashes

_BYTES = np.arange(256)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_LETTER = _UPPER | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_GAP = np.isin(_BYTES, [0x20, *range(0x09, 0x0E)])
_STOP = np.isin(_BYTES, list(b".,;:?'\"()-"))
_SYMBOL = ~(_LETTER | _DIGIT | _GAP | _STOP)
#: Names of the statistics, in order.
STATISTICS = ("words", "symbols", "capitals", "digits", "stops", "repeats", "distinct", "word_length")


@dataclass(frozen=True)
class Discriminant:
    """Per class 0 and 1: log prior, mean and inverse Cholesky factor of the shrunken covariance."""

    priors: np.ndarray
    means: np.ndarray
    whiteners: np.ndarray

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for every row of statistics."""
        logs = []
        for prior, mean, white in zip(self.priors, self.means, self.whiteners, strict=True):
            away = (x - mean) @ white.T
            logs.append(prior + np.log(np.diag(white)).sum() - 0.5 * (away * away).sum(1))
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -700, 700)))


def _share(part: np.ndarray, whole: np.ndarray, usual: float, weight: float) -> np.ndarray:
    """Log odds of part in whole, pulled to the usual share where the text is short."""
    p = (part + weight * usual) / (whole + weight)
    return np.log(p / (1 - p))


def statistics(texts: pa.Array) -> Iterator[np.ndarray]:
    """Matrices of STATISTICS, one row per text in order; null reads as empty."""
    offsets, data = utf8(texts)
    for i, j in slices(offsets):
        at = offsets[i:j + 1]
        part = data[at[0]:at[-1]]
        edges = at - at[0]

        def count(marks: np.ndarray, edges: np.ndarray = edges) -> np.ndarray:
            return np.diff(np.concatenate(([0], np.cumsum(marks)))[edges])

        letters, solid = count(_LETTER[part]), count(~_GAP[part])
        words, first = word_hashes(at, data)
        n = np.diff(first)
        again = np.zeros(len(words), bool)
        again[1:] = words[1:] == words[:-1]
        again[first[:-1][n > 0]] = False
        distinct = np.array([len(np.unique(words[a:b])) for a, b in zip(first[:-1], first[1:], strict=True)])
        yield np.column_stack([
            np.log1p(n), _share(count(_SYMBOL[part]), solid, 0.002, 200), _share(count(_UPPER[part]), letters, 0.02, 100),
            _share(count(_DIGIT[part]), solid, 0.002, 200), _share(count(_STOP[part]), solid, 0.03, 100),
            _share(count(again, first), n, 0.01, 20), _share(distinct, n, 0.7, 20) + 0.25 * np.log1p(n),
            np.log((solid + 100) / (n + 20))])


def _moments(examples: DataFrame) -> dict[int, np.ndarray]:
    """Per class the sums of 1, of each statistic and of their products, over all labelled rows."""
    f = [F.lit(1.0), *(F.col("x")[i] for i in range(len(STATISTICS)))]
    sums = [F.sum(f[i] * f[j]) for i in range(len(f)) for j in range(i, len(f))]
    out = {}
    for label, *row in examples.groupBy("label").agg(*sums).collect():
        m = np.zeros((len(f), len(f)))
        m[np.triu_indices(len(f))] = row
        out[label] = np.triu(m) + np.triu(m, 1).T
    return out


def learn_quality(docs: DataFrame, labels: DataFrame, examples: int = 20000, shrink: float = 0.1,
                  id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> Discriminant:
    """Discriminant from texts whose id carries a label 0 or 1.

    About ``examples`` labelled texts take part, chosen by a hash of their id,
    so that reruns agree.  Class covariances are pulled by ``shrink`` towards the mean variance of
    both classes.  Statistics are computed before the join, so no text is
    shuffled.  A class without examples takes the other's shape, and without
    any label the scores are 0.5.
    """

    @F.arrow_udf("array<double>")
    def measure(texts: pa.Array) -> pa.Array:
        return lists([row for part in statistics(texts) for row in part] if len(texts) else [], pa.float64())

    marks = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where("label in (0, 1)")
    share = int(min(1.0, examples / max(1, marks.count())) * 2**20)
    rows = (docs.where(F.pmod(F.xxhash64(F.col(id_col)), F.lit(2**20)) < share)
            .select(F.col(id_col).alias("id"), measure(F.col(text_col)).alias("x")))
    found = _moments(rows.join(marks, "id"))
    d = len(STATISTICS)
    if not found:
        found = {0: np.eye(d + 1)}
    found = {c: found.get(c, found.get(1 - c)) for c in (0, 1)}
    n = np.array([found[c][0, 0] for c in (0, 1)])
    means = np.array([found[c][0, 1:] / found[c][0, 0] for c in (0, 1)])
    spread = [found[c][1:, 1:] / found[c][0, 0] - np.outer(m, m) for c, m in enumerate(means)]
    usual = np.diag(np.diag((n[0] * spread[0] + n[1] * spread[1]) / n.sum()) + 1e-3)
    white = np.array([np.linalg.inv(np.linalg.cholesky((1 - shrink) * s + shrink * usual)) for s in spread])
    return Discriminant(np.log(n / n.sum()), means, white)


def quality_score(text: Column, model: Discriminant) -> Column:
    """Probability from 0 to 1 that a text is of good quality; null reads as empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = [model.scores(part) for part in statistics(texts)] if len(texts) else []
        return pa.array(np.concatenate(parts) if parts else [], pa.float64())

    return score(text)
