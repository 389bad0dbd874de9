"""How videos move through the charts: lifetimes, streaks, growth, churn and reach.

All of these work from small per-(video, region, day) keys: the fact table is
first reduced to distinct keys (or per-key maxima) by a partially aggregated
shuffle, and windows then run over one video's days in one region, a group
bounded by the calendar rather than by the data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendline.functions.casts import utc_date
from trendline.functions.measures import total


def _keys(facts: DataFrame) -> DataFrame:
    """Distinct (video_id, country_code, extract_date) with a non-null video."""
    return facts.where(F.col("video_id").isNotNull()).select("video_id", "country_code", "extract_date").distinct()


def video_trend_summary(facts: DataFrame) -> DataFrame:
    """First and last chart day, days, regions, region-days and best views of every video."""
    return facts.where(F.col("video_id").isNotNull()).groupBy("video_id").agg(
        F.min("extract_date").alias("first_date"), F.max("extract_date").alias("last_date"),
        F.count_distinct("extract_date").alias("days"), F.count_distinct("country_code").alias("countries"),
        F.count_distinct("country_code", "extract_date").alias("appearances"),
        F.max("views").alias("max_views"))


def trend_streaks(facts: DataFrame) -> DataFrame:
    """Maximal runs of consecutive chart days of a video in one region (gaps and islands)."""
    k = facts.where(F.col("video_id").isNotNull() & F.col("extract_date").isNotNull()).select(
        "video_id", "country_code", "extract_date").distinct()
    w = Window.partitionBy("video_id", "country_code").orderBy("extract_date")
    island = F.date_sub(F.col("extract_date"), F.row_number().over(w).cast("int"))
    return (k.withColumn("island", island).groupBy("video_id", "country_code", "island").agg(
        F.min("extract_date").alias("start_date"), F.max("extract_date").alias("end_date"),
        F.count(F.lit(1)).cast("int").alias("length")).drop("island"))


def view_growth(facts: DataFrame) -> DataFrame:
    """Each video's best views per region and day against its previous chart day in that region."""
    per_day = facts.where(F.col("video_id").isNotNull()).groupBy("video_id", "country_code", "extract_date").agg(
        F.max("views").alias("views"))
    w = Window.partitionBy("video_id", "country_code").orderBy(F.col("extract_date").asc_nulls_first())
    prev_date = F.lag("extract_date").over(w)
    prev_views = F.lag("views").over(w)
    return per_day.select("video_id", "country_code", "extract_date", "views",
                          F.when(F.col("extract_date").isNotNull(), prev_date).alias("prev_date"),
                          F.when(F.col("extract_date").isNotNull(), F.col("views") - prev_views).alias("views_delta"))


def widest_reach_videos(facts: DataFrame) -> DataFrame:
    """Per chart day, the videos charting in the most regions (all ties)."""
    reach = facts.where(F.col("video_id").isNotNull()).groupBy("extract_date", "video_id").agg(
        F.count_distinct("country_code").alias("countries"))
    # The daily maximum is an aggregate (one row per day) joined back, so a
    # day with very many videos never has to sit in one window partition.
    best = reach.groupBy(F.col("extract_date").alias("day")).agg(F.max("countries").alias("top"))
    on = F.col("extract_date").eqNullSafe(F.col("day")) & (F.col("countries") == F.col("top"))
    return reach.join(best, on).select("extract_date", "video_id", "countries")


def first_trending_country(facts: DataFrame) -> DataFrame:
    """Each video's first chart day and the sorted regions charting it that day."""
    per_day = facts.where(F.col("video_id").isNotNull() & F.col("extract_date").isNotNull()).groupBy(
        "video_id", "extract_date").agg(F.array_sort(F.collect_set("country_code")).alias("countries"))
    return per_day.groupBy("video_id").agg(
        F.min("extract_date").alias("first_date"),
        F.min_by("countries", "extract_date").alias("countries"))


def publish_to_trend_lag(facts: DataFrame) -> DataFrame:
    """Days from a video's earliest publish instant (UTC date) to its first chart day."""
    per = facts.where(F.col("video_id").isNotNull()).groupBy("video_id").agg(
        F.min("publish_time").alias("published"), F.min("extract_date").alias("first_date"))
    return per.where(F.col("published").isNotNull()).select(
        "video_id", "published", "first_date",
        F.datediff("first_date", utc_date(F.col("published"))).cast("int").alias("lag_days"))


def chart_entries_exits(facts: DataFrame) -> DataFrame:
    """Videos entering, leaving and staying in a region's chart from one day to the next."""
    days = facts.where(F.col("extract_date").isNotNull()).select("country_code", "extract_date").distinct()
    both_days = days.join(days.select("country_code", F.date_add("extract_date", 1).alias("extract_date")),
                          ["country_code", "extract_date"])
    cur = _keys(facts).select("country_code", "extract_date", "video_id", F.lit(True).alias("now"))
    prev = _keys(facts).select("country_code", F.date_add("extract_date", 1).alias("extract_date"), "video_id",
                               F.lit(True).alias("before"))
    moves = cur.join(prev, ["country_code", "extract_date", "video_id"], "full_outer").groupBy(
        "country_code", "extract_date").agg(
        F.count_if(F.col("now") & F.col("before").isNull()).alias("entered"),
        F.count_if(F.col("now").isNull() & F.col("before")).alias("exited"),
        F.count_if(F.col("now") & F.col("before")).alias("stayed"))
    return both_days.join(moves, ["country_code", "extract_date"], "left").select(
        "country_code", "extract_date", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                          for c in ("entered", "exited", "stayed")])


def country_chart_similarity(facts: DataFrame) -> DataFrame:
    """Overlap of two regions' video sets on the same day, for pairs sharing a video.

    Pairs come from joining distinct (day, video, region) keys with themselves
    on (day, video): each video-day yields at most one pair per two regions
    that listed it, so the join grows with the overlap being measured.
    """
    k = _keys(facts).where(F.col("extract_date").isNotNull())
    sizes = k.groupBy("country_code", "extract_date").agg(F.count(F.lit(1)).alias("n"))
    a = k.select("extract_date", "video_id", F.col("country_code").alias("country_a"))
    b = k.select("extract_date", "video_id", F.col("country_code").alias("country_b"))
    shared = (a.join(b, ["extract_date", "video_id"]).where(F.col("country_a") < F.col("country_b"))
              .groupBy("extract_date", "country_a", "country_b").agg(F.count(F.lit(1)).alias("shared")))
    sa = sizes.select(F.col("country_code").alias("country_a"), "extract_date", F.col("n").alias("na"))
    sb = sizes.select(F.col("country_code").alias("country_b"), "extract_date", F.col("n").alias("nb"))
    return (shared.join(sa, ["country_a", "extract_date"]).join(sb, ["country_b", "extract_date"])
            .select("extract_date", "country_a", "country_b", "shared",
                    (F.col("shared") / (F.col("na") + F.col("nb") - F.col("shared"))).alias("jaccard")))


def blocked_but_trending(facts: DataFrame) -> DataFrame:
    """Appearances that contradict the video's own region restriction lists."""
    cc = F.col("country_code")
    blocked = F.exists("blocked_regions", lambda x: x.eqNullSafe(cc))
    allowed = F.exists("allowed_regions", lambda x: x.eqNullSafe(cc))
    reasons = F.array_compact(F.array(
        F.when(F.col("blocked_regions").isNotNull() & blocked, F.lit("blocked")),
        F.when(F.col("allowed_regions").isNotNull() & ~allowed, F.lit("not_allowed"))))
    return (facts.select("video_id", "country_code", "extract_date", F.explode(reasons).alias("reason"))
            .distinct())


# Reference SQL (DuckDB) ----------------------------------------------------------------

VIDEO_TREND_SUMMARY_SQL = """select video_id, min(extract_date) as first_date, max(extract_date) as last_date,
  count(distinct extract_date) as days, count(distinct country_code) as countries,
  count(distinct (country_code, extract_date)) as appearances, max(views) as max_views
from trend_facts where video_id is not null group by video_id"""

TREND_STREAKS_SQL = """with k as (select distinct video_id, country_code, extract_date from trend_facts
  where video_id is not null and extract_date is not null),
i as (select *, extract_date - cast(row_number() over (partition by video_id, country_code order by extract_date) as integer) as g from k)
select video_id, country_code, min(extract_date) as start_date, max(extract_date) as end_date,
  cast(count(*) as integer) as length from i group by video_id, country_code, g"""

VIEW_GROWTH_SQL = """with d as (select video_id, country_code, extract_date, max(views) as views from trend_facts
  where video_id is not null group by all)
select video_id, country_code, extract_date, views,
  case when extract_date is not null then lag(extract_date) over w end as prev_date,
  case when extract_date is not null then views - lag(views) over w end as views_delta
from d window w as (partition by video_id, country_code order by extract_date nulls first)"""

WIDEST_REACH_VIDEOS_SQL = """with r as (select extract_date, video_id, count(distinct country_code) as countries
  from trend_facts where video_id is not null group by all)
select extract_date, video_id, countries from r
where countries = (select max(countries) from r r2 where r2.extract_date is not distinct from r.extract_date)"""

FIRST_TRENDING_COUNTRY_SQL = """with f as (select video_id, min(extract_date) as first_date from trend_facts
  where video_id is not null and extract_date is not null group by video_id)
select f.video_id, f.first_date, list_sort(list(distinct t.country_code)) as countries
from f join trend_facts t on t.video_id = f.video_id and t.extract_date = f.first_date group by all"""

PUBLISH_TO_TREND_LAG_SQL = """select video_id, min(publish_time) as published, min(extract_date) as first_date,
  cast(min(extract_date) - cast(timezone('UTC', min(publish_time)) as date) as integer) as lag_days
from trend_facts where video_id is not null group by video_id having min(publish_time) is not null"""

CHART_ENTRIES_EXITS_SQL = """with s as (select distinct country_code, extract_date, video_id from trend_facts
  where video_id is not null and extract_date is not null),
d as (select distinct country_code, extract_date from trend_facts where extract_date is not null)
select d.country_code, d.extract_date,
  (select count(*) from s a where a.country_code = d.country_code and a.extract_date = d.extract_date
     and not exists (select 1 from s b where b.country_code = a.country_code and b.extract_date = a.extract_date - 1
                     and b.video_id = a.video_id)) as entered,
  (select count(*) from s b where b.country_code = d.country_code and b.extract_date = d.extract_date - 1
     and not exists (select 1 from s a where a.country_code = b.country_code and a.extract_date = d.extract_date
                     and a.video_id = b.video_id)) as exited,
  (select count(*) from s a join s b on a.country_code = b.country_code and a.video_id = b.video_id
     and b.extract_date = a.extract_date - 1 where a.country_code = d.country_code and a.extract_date = d.extract_date) as stayed
from d where exists (select 1 from d p where p.country_code = d.country_code and p.extract_date = d.extract_date - 1)"""

COUNTRY_CHART_SIMILARITY_SQL = """with s as (select distinct extract_date, country_code, video_id from trend_facts
  where video_id is not null and extract_date is not null),
n as (select extract_date, country_code, count(*) as n from s group by all),
p as (select a.extract_date, a.country_code as country_a, b.country_code as country_b, count(*) as shared
      from s a join s b on a.extract_date = b.extract_date and a.video_id = b.video_id and a.country_code < b.country_code
      group by all)
select p.extract_date, country_a, country_b, shared, shared / (na.n + nb.n - shared) as jaccard
from p join n na on na.extract_date = p.extract_date and na.country_code = p.country_a
       join n nb on nb.extract_date = p.extract_date and nb.country_code = p.country_b"""

BLOCKED_BUT_TRENDING_SQL = """select distinct video_id, country_code, extract_date, 'blocked' as reason from trend_facts
where blocked_regions is not null and list_contains(blocked_regions, country_code)
union
select distinct video_id, country_code, extract_date, 'not_allowed' from trend_facts
where allowed_regions is not null and not list_contains(allowed_regions, country_code)"""


def video_region_spread(facts: DataFrame, days: int = 7) -> DataFrame:
    """How a video travelled between regions in its first ``days`` chart days.

    One row per (video, region) first reached within ``days`` days of the
    video's first chart day: the day it reached the region, the offset in
    days, and the order of arrival (regions reached the same day share it).
    Built from per-(video, region) first days, so a video's group holds at
    most one row per region.
    """
    first_in_region = (facts.where(F.col("video_id").isNotNull() & F.col("extract_date").isNotNull())
                       .groupBy("video_id", "country_code").agg(F.min("extract_date").alias("reached")))
    first = first_in_region.groupBy(F.col("video_id").alias("vid")).agg(F.min("reached").alias("first_date"))
    j = first_in_region.join(first, F.col("video_id") == F.col("vid")).withColumn(
        "offset_days", F.datediff("reached", "first_date").cast("int")).where(F.col("offset_days") < days)
    w = Window.partitionBy("video_id").orderBy("reached")
    return j.select("video_id", "country_code", "reached", "offset_days",
                    F.dense_rank().over(w).cast("int").alias("arrival"))


VIDEO_REGION_SPREAD_SQL = """with r as (select video_id, country_code, min(extract_date) as reached from trend_facts
  where video_id is not null and extract_date is not null group by all),
f as (select *, cast(reached - min(reached) over (partition by video_id) as integer) as offset_days from r)
select video_id, country_code, reached, offset_days,
  cast(dense_rank() over (partition by video_id order by reached) as integer) as arrival
from f where offset_days < 7"""


def channel_rank_history(facts: DataFrame) -> DataFrame:
    """Daily rank of every channel id by its summed views, with the change since its last charted day.

    Tied channels share a rank and the next one is skipped.  Ranks come from
    how many channels have each total, so a day's window holds one row per
    distinct total, not one per channel.
    """
    days = (facts.where(F.col("channel_id").isNotNull() & F.col("extract_date").isNotNull())
            .groupBy("channel_id", "extract_date").agg(total("views").alias("total_views")))
    above = Window.partitionBy("extract_date").orderBy(F.desc("total_views")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = (days.groupBy("extract_date", "total_views").agg(F.count(F.lit(1)).alias("n"))
             .select("extract_date", "total_views", (F.coalesce(F.sum("n").over(above), F.lit(0)) + 1).cast("int").alias("rank")))
    own = Window.partitionBy("channel_id").orderBy("extract_date")
    return (days.join(ranks, ["extract_date", "total_views"])
            .select("channel_id", "extract_date", "total_views", "rank", F.lag("extract_date").over(own).alias("prev_date"),
                    (F.lag("rank").over(own) - F.col("rank")).alias("rank_change")))


CHANNEL_RANK_HISTORY_SQL = """with d as (select channel_id, extract_date, cast(coalesce(sum(views), 0) as bigint) as total_views
  from trend_facts where channel_id is not null group by all),
r as (select *, cast(rank() over (partition by extract_date order by total_views desc) as integer) as rank from d)
select *, lag(extract_date) over w as prev_date, lag(rank) over w - rank as rank_change
from r window w as (partition by channel_id order by extract_date)"""
