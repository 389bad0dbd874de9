"""Channel identity: shared display names, renames, attribute drift and tags.

The summaries group channels by display name.  These jobs show what that
merges: names shared by several channel ids, ids that changed name, and the
connected groups of ids linked through shared names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendline.functions.text import normalized_tags
from trendline.operators.components import connected_components


def channel_name_collisions(facts: DataFrame) -> DataFrame:
    """Display names used by at least two channel ids, with their row counts."""
    return (facts.where(F.col("channel_name").isNotNull()).groupBy("channel_name").agg(
        F.count_distinct("channel_id").alias("channel_ids"), F.count(F.lit(1)).alias("rows"))
        .where(F.col("channel_ids") >= 2))


def channel_renames(facts: DataFrame) -> DataFrame:
    """Ids with several display names, names ordered by first use (ties by code point)."""
    first_use = (facts.where(F.col("channel_id").isNotNull() & F.col("channel_name").isNotNull())
                 .groupBy("channel_id", "channel_name").agg(F.min("extract_date").alias("first")))
    per = first_use.groupBy("channel_id").agg(
        F.array_sort(F.collect_list(F.struct("first", "channel_name"))).alias("uses"))
    return (per.select("channel_id", F.transform("uses", lambda u: u["channel_name"]).alias("names"))
            .withColumn("n_names", F.size("names").cast("bigint")).where(F.col("n_names") >= 2))


def video_attribute_drift(facts: DataFrame) -> DataFrame:
    """Videos whose title, channel id, duration or category takes more than one value."""
    per = facts.where(F.col("video_id").isNotNull()).groupBy("video_id").agg(
        F.count_distinct("title").alias("titles"), F.count_distinct("channel_id").alias("channel_ids"),
        F.count_distinct("video_duration").alias("durations"), F.count_distinct("category_id").alias("categories"))
    return per.where((F.col("titles") > 1) | (F.col("channel_ids") > 1) | (F.col("durations") > 1)
                     | (F.col("categories") > 1))


def channel_identity_clusters(facts: DataFrame) -> DataFrame:
    """Connected components of channel ids linked by a shared display name, to any depth.

    Every id is linked to the smallest id of each of its names, which connects
    the ids of a name without listing their pairs.
    """
    ids = facts.where(F.col("channel_id").isNotNull()).select("channel_id").distinct()
    uses = (facts.where(F.col("channel_id").isNotNull() & F.col("channel_name").isNotNull())
            .select("channel_id", "channel_name").distinct())
    first = uses.groupBy("channel_name").agg(F.min("channel_id").alias("v"))
    links = uses.join(first, "channel_name").select(F.col("channel_id").alias("u"), "v")
    found = connected_components(links).withColumnRenamed("node", "channel_id")
    labels = ids.join(found, "channel_id", "left").select(
        "channel_id", F.coalesce("component", "channel_id").alias("cluster_id"))
    sizes = labels.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "cluster_id").select("channel_id", "cluster_id", "size")


def tag_frequency(facts: DataFrame) -> DataFrame:
    """Use of each normalised tag by distinct videos and by appearances (a row counts once per tag)."""
    tags = facts.where(F.col("tags").isNotNull()).select(
        "video_id", F.explode(normalized_tags(F.col("tags"))).alias("tag"))
    return tags.groupBy("tag").agg(F.count_distinct("video_id").alias("videos"),
                                   F.count(F.lit(1)).alias("appearances"))


CHANNEL_NAME_COLLISIONS_SQL = """select channel_name, count(distinct channel_id) as channel_ids, count(*) as rows
from trend_facts where channel_name is not null group by channel_name having count(distinct channel_id) >= 2"""

CHANNEL_RENAMES_SQL = """with f as (select channel_id, channel_name, min(extract_date) as first from trend_facts
  where channel_id is not null and channel_name is not null group by all)
select channel_id, list(channel_name order by first nulls last, channel_name) as names, count(*) as n_names
from f group by channel_id having count(*) >= 2"""

VIDEO_ATTRIBUTE_DRIFT_SQL = """select video_id, count(distinct title) as titles, count(distinct channel_id) as channel_ids,
  count(distinct video_duration) as durations, count(distinct category_id) as categories
from trend_facts where video_id is not null group by video_id
having count(distinct title) > 1 or count(distinct channel_id) > 1 or count(distinct video_duration) > 1
  or count(distinct category_id) > 1"""

CHANNEL_IDENTITY_CLUSTERS_SQL = """with recursive e as (select distinct channel_id, channel_name from trend_facts
  where channel_id is not null and channel_name is not null),
link as (select distinct a.channel_id as src, b.channel_id as dst from e a join e b using (channel_name)),
reach(src, dst) as (select channel_id, channel_id from (select distinct channel_id from trend_facts where channel_id is not null)
  union select r.src, l.dst from reach r join link l on l.src = r.dst),
c as (select src as channel_id, min(dst) as cluster_id from reach group by src)
select channel_id, cluster_id, count(*) over (partition by cluster_id) as size from c"""


def channel_category_mix(facts: DataFrame) -> DataFrame:
    """Share of each category in every channel id's appearances (null category a group of its own)."""
    from pyspark.sql import Window
    per = (facts.where(F.col("channel_id").isNotNull())
           .groupBy("channel_id", "category_id").agg(F.count(F.lit(1)).alias("rows")))
    return per.withColumn("share", F.col("rows") / F.sum("rows").over(Window.partitionBy("channel_id")))


CHANNEL_CATEGORY_MIX_SQL = """select channel_id, category_id, count(*) as rows,
  count(*) / sum(count(*)) over (partition by channel_id) as share
from trend_facts where channel_id is not null group by channel_id, category_id"""
