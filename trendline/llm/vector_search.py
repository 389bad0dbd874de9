"""Exact top-k by inner product with the threshold algorithm.

Candidates lie in blocks, each with one list per dimension sorted by value.  A
query reads all lists from its favourable end, scores every row it meets, and
stops once no unseen row, having at best the values just read, can reach the
k-th score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows of a candidate block and of a query block.
BLOCK_ROWS, QUERY_ROWS = 2048, 1024


def whole_numbers(vector: Column, scale: int = 1024) -> Column:
    """Components times ``scale``, rounded down; null if the vector or a component is null or not finite."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _blocks(rows: DataFrame, size: int, name: str) -> DataFrame:
    """Rows (vec_id, vector) packed into (ids, values) of at most ``size`` rows; shorter vectors end in zeros."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, size):
                part = batch.slice(at, size)
                lengths = part.column(1).value_lengths().to_numpy(zero_copy_only=False)
                values = np.zeros((len(lengths), int(lengths.max())), np.int64)
                values[np.arange(values.shape[1]) < lengths[:, None]] = part.column(1).flatten().to_numpy()
                ids = part.column(0).to_numpy().astype(np.int64)
                yield pa.record_batch({f"{name}_ids": pa.array([ids.tobytes()], pa.binary()),
                                       f"{name}_values": pa.array([values.tobytes()], pa.binary())})

    return rows.mapInArrow(pack, f"{name}_ids binary, {name}_values binary")


def best_rows(values: np.ndarray, ids: np.ndarray, lists: np.ndarray, query: np.ndarray, own: int, k: int) -> np.ndarray:
    """Places of the ``k`` best rows for one query, ties to the smaller id; ``lists`` is ``values`` argsorted by column."""
    used = np.flatnonzero(query)
    lists = np.where(query[used] > 0, lists[::-1, used], lists[:, used])
    seen, scores = np.zeros(len(ids), bool), np.zeros(len(ids), values.dtype)
    depth, step = 0, 2 * k
    while depth < len(ids) and len(used):
        new = np.unique(lists[depth:depth + step])
        new = new[~seen[new]]
        seen[new], scores[new] = True, values[new] @ query
        depth, step = depth + step, 2 * step
        found = scores[seen & (ids != own)]
        if depth < len(ids) and len(found) >= k:
            bound = values[lists[depth - 1], used] @ query[used]
            if np.partition(found, -k)[-k] > bound:
                break
    rows = np.flatnonzero((seen if len(used) else ~seen) & (ids != own))
    return rows[np.lexsort((ids[rows], -scores[rows]))[:k]]


def _matrix(ids: bytes, values: bytes) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(ids, np.int64)
    return ids, np.frombuffer(values, np.int64).reshape(len(ids), -1)


def top_inner_products(queries: DataFrame, vectors: DataFrame, k: int = 10) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's ``k`` highest inner products.

    Both tables hold ``vec_id`` and ``vector``, an array of whole numbers; rows
    with a null in either take no part.  A query never meets rows of its own
    id.  Equal scores rank by id.  Vectors of different lengths are compared
    as if the shorter ended in zeros.  Query ids that repeat count once, with
    their smallest vector; repeated candidates all take part.

    Every block of queries meets every block of candidates once, so the work
    is spread over blocks whatever the vectors are.
    """
    queries = queries.dropna().groupBy("vec_id").agg(F.min("vector").alias("vector"))
    spread = int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    right = _blocks(vectors.dropna().select("vec_id", "vector"), BLOCK_ROWS, "row").withColumn(
        "part", F.pmod(F.xxhash64("row_ids"), F.lit(spread)))
    left = _blocks(queries.coalesce(1 + spread // 8), QUERY_ROWS, "query").withColumn(
        "part", F.explode(F.expr(f"sequence(0L, {spread - 1}L)")))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                (asked, wanted), (ids, values) = _matrix(*pair[:2]), _matrix(*pair[2:])
                width = min(wanted.shape[1], values.shape[1])
                wanted, values = wanted[:, :width], values[:, :width]
                largest = float(np.abs(wanted).max(initial=0)) * float(np.abs(values).max(initial=0)) * max(1, width)
                kind = np.float64 if largest < 2**53 else np.int64  # doubles are exact up to there, and faster
                wanted, values = wanted.astype(kind), values.astype(kind)
                lists = np.argsort(values, axis=0)
                for own, query in zip(asked.tolist(), wanted, strict=True):
                    rows = best_rows(values, ids, lists, query, own, k)
                    yield pa.record_batch({"query_id": pa.array([own] * len(rows), pa.int64()), "vec_id": pa.array(ids[rows]),
                                           "score": pa.array((values[rows] @ query).astype(np.int64))})

    # A number of tasks that is asked for stays, however small the blocks are: their work is not.
    found = (left.repartition(spread, "part").join(right.repartition(spread, "part"), "part").select("query_ids", "query_values", "row_ids", "row_values")
             .mapInArrow(search, "query_id long, vec_id long, score long"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
