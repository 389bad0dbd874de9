"""Fact-table summaries against their reference SQL."""

from __future__ import annotations

import pytest

from tests.compare import assert_same
from trendline import jobs
from trendline.operators import summaries as s

CASES = [
    (jobs.channel_stats, s.CHANNEL_STATS_SQL),
    (jobs.country_stats, s.COUNTRY_STATS_SQL),
    (jobs.channel_stats_ordered, s.CHANNEL_STATS_ORDERED_SQL),
    (jobs.country_stats_ordered, s.COUNTRY_STATS_ORDERED_SQL),
    (jobs.channel_stats_by_id, s.CHANNEL_STATS_BY_ID_SQL),
    (jobs.channel_daily_stats, s.CHANNEL_DAILY_STATS_SQL),
    (jobs.country_daily_stats, s.COUNTRY_DAILY_STATS_SQL),
    (jobs.top_channels, s.TOP_CHANNELS_SQL),
    (jobs.top_videos_per_country_day, s.TOP_VIDEOS_PER_COUNTRY_DAY_SQL),
    (jobs.engagement_ratio_by_channel, s.ENGAGEMENT_RATIO_BY_CHANNEL_SQL),
    (jobs.rolling_country_views, s.ROLLING_COUNTRY_VIEWS_SQL),
    (jobs.category_share_by_country, s.CATEGORY_SHARE_BY_COUNTRY_SQL),
    (jobs.channel_country_pivot, s.CHANNEL_COUNTRY_PIVOT_SQL),
    (jobs.fact_null_profile, s.FACT_NULL_PROFILE_SQL),
    (jobs.chart_size_by_day, s.CHART_SIZE_BY_DAY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_summary_matches_sql(spark, scale, job, sql):
    from tests.conftest import data_dir
    root = data_dir(scale)
    assert_same(job(spark, root), root, sql)


def test_global_position_over_many_partitions(spark):
    import random

    from pyspark.sql import functions as F

    from trendline.operators.summaries import global_position
    rng = random.Random(3)
    # Made-up measures with many ties and a null key, spread over several partitions.
    rows = [(f"c{i}" if i % 97 else None, rng.randint(0, 50), rng.random() < 0.5) for i in range(6000)]
    df = spark.createDataFrame(rows, "k string, a int, b boolean").repartition(7)
    got = global_position(df, [F.col("a").asc(), F.col("b").asc(), F.col("k").asc_nulls_first()]).collect()
    by_pos = sorted(got, key=lambda r: r.position)
    assert [r.position for r in by_pos] == list(range(1, len(rows) + 1))
    keys = [(r.a, r.b, (r.k is not None, r.k or "")) for r in by_pos]
    assert keys == sorted(keys)


def test_top_k_per_group_with_a_hot_group(spark):
    import random

    from pyspark.sql import functions as F

    from trendline.operators.summaries import top_k_per_group
    rng = random.Random(5)
    # Made-up rows: group "hot" holds most of them, with many tied scores.
    rows = [("hot" if i % 10 else f"g{i % 7}", f"v{i}", rng.randint(0, 30)) for i in range(5000)]
    df = spark.createDataFrame(rows, "g string, v string, score int")
    got = top_k_per_group(df, ["g"], [F.col("score").desc(), F.col("v").asc()], 10, salts=8).collect()
    by_group = {}
    for g, v, score in rows:
        by_group.setdefault(g, []).append((-score, v))
    want = {(g, r + 1, v) for g, items in by_group.items() for r, (_, v) in enumerate(sorted(items)[:10])}
    assert {(r.g, r.rank, r.v) for r in got} == want
