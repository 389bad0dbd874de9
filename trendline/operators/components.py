"""Connected components of an edge table in a logarithmic number of rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendline.sources.tables import shared_root


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def _with_least(edges: DataFrame, least: DataFrame, rows: int) -> DataFrame:
    """``edges`` with ``m`` of their ``u`` from ``least`` (u, m, n), where n counts the rows of u among ``rows``.

    A node with more than a thousandth of all rows is looked up where its
    edges lie, so they stay spread over all tasks; there are under a thousand
    such nodes, whatever the graph is.
    """
    hub = F.col("n") > rows / 1000
    hubs = F.broadcast(least.where(hub).select("u", "m"))
    return edges.join(hubs, "u").unionByName(
        edges.join(hubs, "u", "left_anti").join(least.where(~hub).select("u", "m"), "u"))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges(u, v)``; a component is named by its smallest node.

    Alternates the large-star and small-star steps: every node hands its larger
    (then its smaller) neighbours to the smallest node it knows.  Paths halve,
    so the rounds grow with the logarithm of the longest one.  A step is a
    partially aggregated minimum and an equi-join; edges of nodes with very
    many neighbours are not shuffled for it.  Every round is checkpointed.  Null ends and loops are ignored.
    """
    shared_root(edges.sparkSession)
    high, low = F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")
    edges = (edges.where(F.col("u").isNotNull() & F.col("v").isNotNull() & (F.col("u") != F.col("v")))
             .select(high, low).distinct().checkpoint())
    before = _state(edges)
    while before[0]:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"), F.count("v").alias("n"))
        large = (_with_least(both.where("v > u"), least, 2 * before[0]).select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .distinct().checkpoint())
        least = large.groupBy("u").agg(F.min("v").alias("m"), F.count("v").alias("n"))
        small = _with_least(large, least, before[0]).select(F.explode(F.array(
            F.struct(F.col("u"), F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
        edges = small.select("e.u", "e.v").where("u <> v").distinct().checkpoint()
        after = _state(edges)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("v").alias("node")).distinct()
    return (edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .unionByName(roots.withColumn("component", F.col("node"))))
