"""Physical-plan checks: pruned scans, pushed filters, no shuffle or Python where none is needed."""

from __future__ import annotations

from tests.conftest import data_dir
from trendline import jobs
from trendline.operators import summaries, transform
from trendline.sources import snapshots as sn
from trendline.sources import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_summary_reads_three_columns_and_aggregates_partially(spark):
    plan = _plan(summaries.channel_stats(tables.trend_facts(spark, data_dir("sf0.01"))))
    assert "ReadSchema: struct<channel_name:string,likes:bigint,views:bigint>" in plan
    assert "partial_sum" in plan and "partial_count" in plan


def test_flatten_is_one_narrow_stage_without_python(spark):
    plan = _plan(transform.flatten_trends(tables.snapshots(spark, data_dir("sf0.01"))))
    assert "Exchange" not in plan
    assert "Python" not in plan
    assert "Generate posexplode" in plan


def test_day_filter_reaches_the_scan(spark):
    plan = _plan(transform.day_documents(tables.snapshots(spark, data_dir("sf0.01")), "2024-01-05"))
    assert "StringStartsWith(path,2024-01-05/)" in plan


def test_version_choice_reads_only_element_ids(spark):
    from trendline.sources.snapshots import chosen_doc_ids
    plan = _plan(chosen_doc_ids(tables.snapshots(spark, data_dir("sf0.01")), usable_only=True))
    assert "videos:array<struct<video_id:string>>" in plan


def test_both_summaries_scan_once(spark):
    plan = _plan(summaries.both_summaries(tables.trend_facts(spark, data_dir("sf0.01"))))
    assert plan.count("FileScan parquet") == 1 and "Expand" in plan


def test_pandas_udf_only_in_text_normalisation(spark):
    plan = _plan(jobs.tag_frequency(spark, data_dir("sf0.01")))
    assert "ArrowEvalPython" in plan and "BatchEvalPython" not in plan


def test_version_choice_shuffles_no_videos(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the table were large
    try:
        plan = _plan(sn.chosen_versions(tables.snapshots(spark, data_dir("sf0.01")), usable_only=True))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
