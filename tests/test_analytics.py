"""Chart dynamics, channel identity and coverage jobs against their reference SQL."""

from __future__ import annotations

import pytest

from tests.compare import assert_same
from tests.conftest import data_dir
from trendline import jobs
from trendline.operators import associations, channels, coverage, models, summaries, trends
from trendline.plans import keyed_loads

CASES = [
    (jobs.video_trend_summary, trends.VIDEO_TREND_SUMMARY_SQL),
    (jobs.trend_streaks, trends.TREND_STREAKS_SQL),
    (jobs.view_growth, trends.VIEW_GROWTH_SQL),
    (jobs.widest_reach_videos, trends.WIDEST_REACH_VIDEOS_SQL),
    (jobs.first_trending_country, trends.FIRST_TRENDING_COUNTRY_SQL),
    (jobs.publish_to_trend_lag, trends.PUBLISH_TO_TREND_LAG_SQL),
    (jobs.chart_entries_exits, trends.CHART_ENTRIES_EXITS_SQL),
    (jobs.country_chart_similarity, trends.COUNTRY_CHART_SIMILARITY_SQL),
    (jobs.blocked_but_trending, trends.BLOCKED_BUT_TRENDING_SQL),
    (jobs.channel_name_collisions, channels.CHANNEL_NAME_COLLISIONS_SQL),
    (jobs.channel_renames, channels.CHANNEL_RENAMES_SQL),
    (jobs.video_attribute_drift, channels.VIDEO_ATTRIBUTE_DRIFT_SQL),
    (jobs.channel_identity_clusters, channels.CHANNEL_IDENTITY_CLUSTERS_SQL),
    (jobs.views_age_regression, models.VIEWS_AGE_REGRESSION_SQL),
    (jobs.region_day_coverage, coverage.REGION_DAY_COVERAGE_SQL),
    (jobs.channel_category_mix, channels.CHANNEL_CATEGORY_MIX_SQL),
    (jobs.video_region_spread, trends.VIDEO_REGION_SPREAD_SQL),
    (jobs.dashboard_cube, summaries.DASHBOARD_CUBE_SQL),
    (jobs.region_lead_lag, associations.REGION_LEAD_LAG_SQL),
    (jobs.append_with_key_check, keyed_loads.APPEND_WITH_KEY_CHECK_SQL),
    (jobs.declared_table_load, keyed_loads.DECLARED_TABLE_LOAD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_analytics_job_matches_sql(spark, scale, job, sql):
    root = data_dir(scale)
    assert_same(job(spark, root), root, sql)
