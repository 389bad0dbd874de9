"""Bounded-memory estimates over the whole fact table.

Each estimate is a mergeable sketch computed map-side and combined after the
shuffle, so memory per task is fixed whatever the history length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendline.functions.text import normalized_tags


def approx_distinct_videos_by_country(facts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct videos per region (relative std. error ``rsd``)."""
    return facts.groupBy("country_code").agg(
        F.approx_count_distinct("video_id", rsd).cast("double").alias("approx_videos"))


def approx_view_quantiles_by_country(facts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of views per region from a quantile sketch.

    ``accuracy`` bounds the rank error by 1/accuracy of the region's values.
    """
    q = F.percentile_approx("views", [0.5, 0.9, 0.99], accuracy)
    return (facts.where(F.col("views").isNotNull()).groupBy("country_code")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("country_code", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def approx_top_tags(facts: DataFrame, support: float = 0.0075, counters: int = 65_536) -> DataFrame:
    """Tags used by at least ``support`` of all tag uses, with their approximate counts.

    One frequent-items sketch reads the tags once.  It keeps ``counters`` tags
    at most, however many there are, and misses a count by less than 4 /
    ``counters`` of all uses.
    """
    uses = facts.where(F.col("tags").isNotNull()).select(F.explode(normalized_tags(F.col("tags"))).alias("tag"))
    most = int(1 / support) + 1  # no more tags can have that share
    found = uses.agg(F.count("tag").alias("total"), F.call_function("approx_top_k", "tag", F.lit(2 * most), F.lit(counters)).alias("top"))
    return (found.select("total", F.explode("top").alias("t")).where(F.col("t.count") >= F.col("total") * support)
            .select(F.col("t.item").alias("tag"), F.col("t.count").alias("approx_count")))
