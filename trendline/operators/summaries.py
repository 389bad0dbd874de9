"""Channel and region summaries of the fact table.

Every fact row is one appearance of a video in a region's chart on a day, and
every appearance counts, repeats included.  Aggregations are plain
``groupBy().agg()`` so Spark combines map-side before the shuffle: a channel
holding a tenth of all rows costs one partial row per input partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendline.functions.measures import mean_2dp, total
from trendline.schemas import CONFIGURED_REGIONS, FACT_COLUMNS

MEASURES = ["total_views", "views_on_average", "total_likes", "likes_on_average"]
CHANNEL_MEASURES = MEASURES + ["total_videos_in_trends"]


def _measures() -> list:
    return [
        total("views").alias("total_views"),
        mean_2dp("views").alias("views_on_average"),
        total("likes").alias("total_likes"),
        mean_2dp("likes").alias("likes_on_average"),
    ]


def channel_stats(facts: DataFrame) -> DataFrame:
    """Views and likes per display name; a null name is one group counting 0 videos."""
    return facts.groupBy("channel_name").agg(
        *_measures(), F.count("channel_name").alias("total_videos_in_trends"))


def country_stats(facts: DataFrame) -> DataFrame:
    """Views and likes per region code."""
    return facts.groupBy("country_code").agg(*_measures())


def global_position(df: DataFrame, order: list) -> DataFrame:
    """Number rows from 1 in the total order ``order``, without gathering them in one task.

    A range-partitioned sort splits the rows into ordered partitions; each
    partition numbers its rows, and a table of per-partition row counts (one
    row per partition, so its size is bounded by the partition count) gives
    each partition its offset.
    """
    ranged = df.orderBy(*order).withColumn("_part", F.spark_partition_id())
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order)))
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset"))
    return (local.join(F.broadcast(offsets), "_part")
            .withColumn("position", (F.col("_offset") + F.col("_local")).cast("int"))
            .drop("_part", "_local", "_offset"))


def with_position(summary: DataFrame, order: list[str], key: str) -> DataFrame:
    """Number summary rows from 1 in ascending order of ``order`` then ``key`` (nulls first).

    The position makes the order survive storage, which keeps no row order.
    """
    keys = [F.col(c).asc() for c in order] + [F.col(key).asc_nulls_first()]
    return global_position(summary, keys).select("position", *summary.columns)


def channel_stats_ordered(facts: DataFrame) -> DataFrame:
    """The channel summary with its position in ascending order of the five measures, then name."""
    return with_position(channel_stats(facts), CHANNEL_MEASURES, "channel_name")


def country_stats_ordered(facts: DataFrame) -> DataFrame:
    """The region summary with its position in ascending order of the four measures, then code."""
    return with_position(country_stats(facts), MEASURES, "country_code")


def both_summaries(facts: DataFrame) -> DataFrame:
    """Channel and region summaries from one scan, told apart by ``level``.

    ``GROUPING SETS`` aggregates both keys in one pass; ``grouping_id`` keeps a
    real null channel name apart from the rolled-up null.
    """
    agg = facts.select("channel_name", "country_code", "views", "likes").groupingSets(
        [["channel_name"], ["country_code"]], "channel_name", "country_code").agg(
        F.grouping_id("channel_name", "country_code").alias("gid"),
        *_measures(), F.count("channel_name").alias("n_named"))
    is_channel = F.col("gid") == 1
    return agg.select(
        F.when(is_channel, F.lit("channel")).otherwise(F.lit("country")).alias("level"),
        F.when(is_channel, F.col("channel_name")).alias("channel_name"),
        F.when(~is_channel, F.col("country_code")).alias("country_code"),
        *MEASURES,
        F.when(is_channel, F.col("n_named")).alias("total_videos_in_trends"),
    )


def channel_stats_by_id(facts: DataFrame) -> DataFrame:
    """Summary keyed by channel id, with the group's distinct names."""
    return facts.groupBy("channel_id").agg(
        F.array_sort(F.collect_set("channel_name")).alias("names"),
        *_measures(), F.count(F.lit(1)).alias("appearances"),
    ).select("channel_id", "names", *MEASURES, "appearances")


def channel_daily_stats(facts: DataFrame) -> DataFrame:
    """The channel summary per display name and chart day."""
    return facts.groupBy("channel_name", "extract_date").agg(
        *_measures(), F.count("channel_name").alias("total_videos_in_trends"))


def country_daily_stats(facts: DataFrame) -> DataFrame:
    """Rows, distinct videos, views and likes per region and chart day."""
    return facts.groupBy("country_code", "extract_date").agg(
        F.count(F.lit(1)).alias("appearances"),
        F.count_distinct("video_id").alias("distinct_videos"),
        total("views").alias("total_views"),
        total("likes").alias("total_likes"),
    )


def top_channels(facts: DataFrame, k: int = 10) -> DataFrame:
    """The k channel ids with the most summed views (ties by id)."""
    per = (facts.where(F.col("channel_id").isNotNull())
           .groupBy("channel_id").agg(total("views").alias("total_views"), F.count(F.lit(1)).alias("appearances")))
    top = per.orderBy(F.col("total_views").desc(), F.col("channel_id").asc()).limit(k)
    w = Window.orderBy(F.col("total_views").desc(), F.col("channel_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "channel_id", "total_views", "appearances")


def top_k_per_group(df: DataFrame, group: list[str], order: list, k: int, salts: int = 64) -> DataFrame:
    """The first k rows of every group in ``order``, with their rank, safe for hot groups.

    Each group is first split by a hash of its rows into ``salts`` parts and
    cut to k rows per part; the final ranking then sees at most k * salts
    rows per group, however large the group is.
    """
    salt = F.pmod(F.xxhash64(*df.columns), F.lit(salts))
    part = Window.partitionBy(*group, "_salt").orderBy(*order)
    local = (df.withColumn("_salt", salt).withColumn("_r", F.row_number().over(part))
             .where(F.col("_r") <= k).drop("_salt", "_r"))
    final = Window.partitionBy(*group).orderBy(*order)
    return local.withColumn("rank", F.row_number().over(final).cast("int")).where(F.col("rank") <= k)


def top_videos_per_country_day(facts: DataFrame, k: int = 10) -> DataFrame:
    """The k most-viewed videos of each region's chart on each day."""
    per = (facts.where(F.col("video_id").isNotNull() & F.col("views").isNotNull())
           .groupBy("country_code", "extract_date", "video_id").agg(F.max("views").alias("views")))
    top = top_k_per_group(per, ["country_code", "extract_date"], [F.col("views").desc(), F.col("video_id").asc()], k)
    return top.select("country_code", "extract_date", "rank", "video_id", "views")


def engagement_ratio_by_channel(facts: DataFrame) -> DataFrame:
    """Summed likes over summed views per channel id, over rows where both are known."""
    both = F.col("views").isNotNull() & F.col("likes").isNotNull()
    sv = F.sum(F.when(both, F.col("views").cast("decimal(20,0)")))
    sl = F.sum(F.when(both, F.col("likes").cast("decimal(20,0)")))
    return (facts.where(F.col("channel_id").isNotNull()).groupBy("channel_id").agg(
        F.count(F.when(both, F.lit(1))).alias("rows_used"), sv.alias("sv"), sl.alias("sl"))
        .select("channel_id", "rows_used",
                F.when(F.col("sv") != 0, F.col("sl").cast("double") / F.col("sv").cast("double")).alias("likes_per_view")))


def rolling_country_views(facts: DataFrame) -> DataFrame:
    """Daily views per region and their 7-calendar-day mean (missing days count 0).

    A range window over the day number sums the rows of the 7 days ending on
    each day, so absent days contribute nothing without being materialised.
    """
    daily = facts.groupBy("country_code", "extract_date").agg(total("views").alias("daily_views"))
    day_no = F.unix_date(F.col("extract_date"))
    w = Window.partitionBy("country_code").orderBy(day_no).rangeBetween(-6, 0)
    return daily.select("country_code", "extract_date", "daily_views",
                        (F.sum("daily_views").over(w) / 7.0).alias("avg_7d"))


def category_share_by_country(facts: DataFrame) -> DataFrame:
    """Rows per region and category with their share of the region's rows."""
    per = facts.groupBy("country_code", "category_id").agg(F.count(F.lit(1)).alias("rows"))
    w = Window.partitionBy("country_code")
    return per.select("country_code", "category_id", "rows",
                      (F.col("rows") / F.sum("rows").over(w)).alias("share"))


def channel_country_pivot(facts: DataFrame, regions: list[str] = CONFIGURED_REGIONS) -> DataFrame:
    """Appearances of each channel id in each configured region, one column per region."""
    counts = [F.count(F.when(F.col("country_code") == r, F.lit(1))).alias(r) for r in regions]
    return facts.where(F.col("channel_id").isNotNull()).groupBy("channel_id").agg(*counts)


def fact_null_profile(facts: DataFrame) -> DataFrame:
    """Null count of every fact column in one pass, unpivoted to one row per column."""
    agg = facts.agg(F.count(F.lit(1)).alias("rows"),
                    *[F.count_if(F.col(c).isNull()).alias(c) for c in FACT_COLUMNS])
    return agg.unpivot("rows", FACT_COLUMNS, "column_name", "nulls").select("column_name", "rows", "nulls")


def row_digest(columns: list[str]) -> "F.Column":
    """SHA-256 of a row's values in a fixed JSON encoding (nulls kept), as its identity.

    Timestamps are written with all six decimals, which the encoding would cut to three.
    """
    return F.sha2(F.to_json(F.struct(*columns), {
        "ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}), 256)


def chart_size_by_day(facts: DataFrame) -> DataFrame:
    """Rows, distinct videos and exact-duplicate rows of each loaded slice.

    Rows are identified by a SHA-256 digest of all 25 columns computed before
    the shuffle, so the grouping moves 32 bytes per row instead of whole rows
    with their descriptions.
    """
    slice_cols = ["extract_date", "country_code"]
    per_row = facts.select(*slice_cols, "video_id", row_digest(FACT_COLUMNS).alias("row")).groupBy(
        *slice_cols, "video_id", "row").agg(F.count(F.lit(1)).alias("copies"))
    dup = per_row.groupBy(*slice_cols).agg(
        F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"),
        F.count_distinct("video_id").alias("distinct_videos"))
    return dup.select(*slice_cols, "rows", "distinct_videos",
                      (F.col("rows") - F.col("distinct_rows")).alias("duplicate_rows"))


def localization_rate(facts: DataFrame) -> DataFrame:
    """Share of each region's rows whose localized title differs from the title (compared in NFC)."""
    from trendline.functions.text import nfc
    differs = F.col("local_title").isNotNull() & (
        F.col("title").isNull() | (nfc(F.col("local_title")) != nfc(F.col("title"))))
    return (facts.groupBy("country_code").agg(F.count(F.lit(1)).alias("rows"),
                                              F.count_if(differs).alias("localized"))
            .withColumn("rate", F.col("localized") / F.col("rows")))


# Reference SQL (DuckDB, over the tables as views) for the summaries.
MEAN_2DP_SQL = ("coalesce(cast(sign(sum({c})) * ((200 * abs(sum({c})) + count({c})) // nullif(2 * count({c}), 0))"
                " as double) / 100, 0.0)")


def _sql_measures() -> str:
    return (f"cast(coalesce(sum(views), 0) as bigint) as total_views, {MEAN_2DP_SQL.format(c='views')} as views_on_average, "
            f"cast(coalesce(sum(likes), 0) as bigint) as total_likes, {MEAN_2DP_SQL.format(c='likes')} as likes_on_average")


def dashboard_cube(facts: DataFrame) -> DataFrame:
    """Appearances, videos, channels, views and likes by region, category and month, with every subtotal.

    ``grouped_by`` names the dimensions kept.  Rows are summed per video and
    channel first, so that repeats do not go through all eight groupings.
    """
    dims = ["country_code", "category_id", "month"]
    rows = facts.groupBy("country_code", "category_id", F.trunc("extract_date", "month").alias("month"), "video_id",
                         "channel_id").agg(F.count(F.lit(1)).alias("n"), F.sum("views").alias("views"), F.sum("likes").alias("likes"))
    kept = F.concat_ws(",", *[F.when(F.grouping(d) == 0, d) for d in dims])
    return rows.cube(*dims).agg(
        kept.alias("grouped_by"), F.sum("n").alias("appearances"), F.count_distinct("video_id").alias("videos"),
        F.count_distinct("channel_id").alias("channels"), F.coalesce(F.sum("views"), F.lit(0)).alias("total_views"),
        F.coalesce(F.sum("likes"), F.lit(0)).alias("total_likes"),
    ).select("grouped_by", *dims, "appearances", "videos", "channels", "total_views", "total_likes")


CHANNEL_STATS_SQL = f"""
select channel_name, {_sql_measures()}, count(channel_name) as total_videos_in_trends
from trend_facts group by channel_name
"""

COUNTRY_STATS_SQL = f"""
select country_code, {_sql_measures()} from trend_facts group by country_code
"""

CHANNEL_STATS_ORDERED_SQL = f"""
select cast(row_number() over (order by total_views, views_on_average, total_likes, likes_on_average,
       total_videos_in_trends, channel_name nulls first) as integer) as position, *
from ({CHANNEL_STATS_SQL}) s
"""

COUNTRY_STATS_ORDERED_SQL = f"""
select cast(row_number() over (order by total_views, views_on_average, total_likes, likes_on_average,
       country_code) as integer) as position, *
from ({COUNTRY_STATS_SQL}) s
"""

AGGREGATE_STATS_SQL = f"""
select 'channel' as level, channel_name, cast(null as varchar) as country_code, total_views, views_on_average,
       total_likes, likes_on_average, total_videos_in_trends from ({CHANNEL_STATS_SQL}) c
union all
select 'country', null, country_code, total_views, views_on_average, total_likes, likes_on_average,
       cast(null as bigint) from ({COUNTRY_STATS_SQL}) k
"""

CHANNEL_STATS_BY_ID_SQL = f"""
select channel_id, list_sort(list_distinct(list(channel_name) filter (where channel_name is not null))) as names,
       {_sql_measures()}, count(*) as appearances
from trend_facts group by channel_id
"""

CHANNEL_DAILY_STATS_SQL = f"""
select channel_name, extract_date, {_sql_measures()}, count(channel_name) as total_videos_in_trends
from trend_facts group by channel_name, extract_date
"""

COUNTRY_DAILY_STATS_SQL = """
select country_code, extract_date, count(*) as appearances, count(distinct video_id) as distinct_videos,
       cast(coalesce(sum(views), 0) as bigint) as total_views, cast(coalesce(sum(likes), 0) as bigint) as total_likes
from trend_facts group by country_code, extract_date
"""

TOP_CHANNELS_SQL = """
select cast(row_number() over (order by total_views desc, channel_id) as integer) as rank, *
from (select channel_id, cast(coalesce(sum(views), 0) as bigint) as total_views, count(*) as appearances
      from trend_facts where channel_id is not null group by channel_id)
order by total_views desc, channel_id limit 10
"""

TOP_VIDEOS_PER_COUNTRY_DAY_SQL = """
select country_code, extract_date, rank, video_id, views from (
  select *, cast(row_number() over (partition by country_code, extract_date order by views desc, video_id) as integer) as rank
  from (select country_code, extract_date, video_id, max(views) as views from trend_facts
        where video_id is not null and views is not null group by all))
where rank <= 10
"""

ENGAGEMENT_RATIO_BY_CHANNEL_SQL = """
select channel_id, count(*) filter (where views is not null and likes is not null) as rows_used,
       case when sum(views) filter (where views is not null and likes is not null) <> 0
            then cast(sum(likes) filter (where views is not null and likes is not null) as double)
                 / cast(sum(views) filter (where views is not null and likes is not null) as double) end as likes_per_view
from trend_facts where channel_id is not null group by channel_id
"""

ROLLING_COUNTRY_VIEWS_SQL = """
with d as (select country_code, extract_date, cast(coalesce(sum(views), 0) as bigint) as daily_views
           from trend_facts group by all)
select a.country_code, a.extract_date, a.daily_views,
       (select sum(b.daily_views) from d b where b.country_code = a.country_code
          and b.extract_date between a.extract_date - 6 and a.extract_date) / 7.0 as avg_7d
from d a
"""

CATEGORY_SHARE_BY_COUNTRY_SQL = """
select country_code, category_id, count(*) as rows,
       count(*) / sum(count(*)) over (partition by country_code) as share
from trend_facts group by country_code, category_id
"""

CHANNEL_COUNTRY_PIVOT_SQL = ("select channel_id, "
                             + ", ".join(f"count(*) filter (where country_code = '{r}') as {r}" for r in CONFIGURED_REGIONS)
                             + " from trend_facts where channel_id is not null group by channel_id")

FACT_NULL_PROFILE_SQL = "\nunion all\n".join(
    f"select '{c}' as column_name, count(*) as rows, count(*) filter (where \"{c}\" is null) as nulls from trend_facts"
    for c in FACT_COLUMNS)

CHART_SIZE_BY_DAY_SQL = """
select extract_date, country_code, sum(copies) as rows, count(distinct video_id) as distinct_videos,
       sum(copies) - count(*) as duplicate_rows
from (select *, count(*) as copies from trend_facts group by all)
group by extract_date, country_code
"""

DASHBOARD_CUBE_SQL = """select concat_ws(',', case when grouping(country_code) = 0 then 'country_code' end,
    case when grouping(category_id) = 0 then 'category_id' end, case when grouping(month) = 0 then 'month' end) as grouped_by,
  country_code, category_id, month, count(*) as appearances, count(distinct video_id) as videos,
  count(distinct channel_id) as channels, cast(coalesce(sum(views), 0) as bigint) as total_views,
  cast(coalesce(sum(likes), 0) as bigint) as total_likes
from (select *, cast(date_trunc('month', extract_date) as date) as month from trend_facts) group by cube (country_code, category_id, month)"""
