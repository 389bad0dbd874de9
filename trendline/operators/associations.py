"""What trends together: order of regions, and tags that share videos."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendline.functions.text import normalized_tags
from trendline.sources.tables import shared_root


def region_lead_lag(facts: DataFrame) -> DataFrame:
    """For every ordered pair of regions, how many shared videos ``leader`` charted first and by how many days.

    A video pairs its regions once, so it adds at most the square of the
    number of configured regions, however often it charted.
    """
    starts = facts.groupBy("video_id", "country_code").agg(F.min("extract_date").alias("start"))
    first = starts.select("video_id", F.col("country_code").alias("leader"), F.col("start").alias("led_on"))
    then = starts.select("video_id", F.col("country_code").alias("follower"), F.col("start").alias("followed_on"))
    lag = F.datediff("followed_on", "led_on")
    return (first.join(then, "video_id").where(F.col("leader") != F.col("follower")).groupBy("leader", "follower")
            .agg(F.count(F.lit(1)).alias("shared"), F.count_if(lag > 0).alias("led"),
                 F.avg(F.when(lag > 0, lag)).alias("avg_lag_days")))


def tag_associations(facts: DataFrame) -> DataFrame:
    """Pairs of tags that two or more videos share, with their lift over chance.

    Tags are compared in their normal form and count once a video.  Tags of a
    single video cannot be in a pair, so they are left out before tags are paired.
    """
    shared_root(facts.sparkSession)
    lists = facts.where("tags is not null").select("video_id", "tags").distinct()
    tags = lists.select("video_id", F.explode(normalized_tags(F.col("tags"))).alias("tag")).distinct().checkpoint()
    total = tags.select("video_id").distinct().count()
    uses = tags.groupBy("tag").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    common = tags.join(uses, "tag")
    a, b = (common.select("video_id", F.col("tag").alias(f"tag_{x}"), F.col("n").alias(f"n_{x}")) for x in "ab")
    pairs = a.join(b, "video_id").where("tag_a < tag_b").groupBy("tag_a", "tag_b").agg(
        F.count(F.lit(1)).alias("videos"), F.first("n_a").alias("n_a"), F.first("n_b").alias("n_b"))
    lift = F.col("videos") * F.lit(float(total)) / (F.col("n_a").cast("double") * F.col("n_b"))
    return pairs.where("videos > 1").select("tag_a", "tag_b", "videos", lift.alias("lift"))


REGION_LEAD_LAG_SQL = """with s as (select video_id, country_code as c, min(extract_date) as d from trend_facts group by all)
select a.c as leader, b.c as follower, count(*) as shared, count(*) filter (a.d < b.d) as led,
  avg(b.d - a.d) filter (a.d < b.d) as avg_lag_days
from s a join s b on a.video_id = b.video_id and a.c <> b.c group by all"""
