"""Sinks, slice loads and streams: round trips, reruns and reference SQL of final states."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same
from tests.conftest import data_dir
from trendline import jobs
from trendline.plans import daily
from trendline.schemas import FACT_COLUMNS, SNAPSHOT_TABLE
from trendline.sources import storage, tables
from trendline.streaming import landing


def _same_bag(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("job,sql", [
    (jobs.merge_fact_slices, daily.MERGE_FACT_SLICES_SQL),
    (jobs.fact_partition_write, daily.FACT_PARTITION_WRITE_SQL),
    (jobs.incremental_load, landing.STREAM_SQL["incremental_load"]),
    (jobs.stream_channel_totals, landing.STREAM_SQL["stream_channel_totals"]),
    (jobs.stream_slice_counts, landing.STREAM_SQL["stream_slice_counts"]),
    (jobs.stream_landing_windows, landing.STREAM_SQL["stream_landing_windows"]),
    (jobs.stream_page_ingest, landing.STREAM_SQL["stream_page_ingest"]),
], ids=["merge_fact_slices", "fact_partition_write", "incremental_load", "stream_channel_totals",
        "stream_slice_counts", "stream_landing_windows", "stream_page_ingest"])
def test_final_state_matches_sql(spark, job, sql):
    root = data_dir("odd")
    assert_same(job(spark, root), root, sql)


def test_fact_table_round_trip_and_slice_replacement(spark):
    facts = tables.trend_facts(spark, data_dir("odd"))
    path = os.path.join(tempfile.mkdtemp(prefix="facts-"), "facts")
    storage.write_facts(facts, path)
    back = storage.read_facts(spark, path)
    _same_bag(back, facts.select(*FACT_COLUMNS))
    # empty arrays stay empty and null arrays stay null
    assert back.where(F.col("tags").isNull()).count() == facts.where(F.col("tags").isNull()).count()
    assert back.where(F.size("tags") == 0).count() == facts.where(F.size("tags") == 0).count()
    # replacing one slice leaves every other slice as it was
    one = facts.select("extract_date", "country_code").first()
    key = (F.col("extract_date") == one["extract_date"]) & (F.col("country_code") == one["country_code"])
    new = facts.where(key).limit(1).withColumn("views", F.lit(42).cast("bigint"))
    storage.replace_fact_slices(new, path)
    after = storage.read_facts(spark, path)
    _same_bag(after.where(~key), facts.where(~key).select(*FACT_COLUMNS))
    assert after.where(key).count() == 1 and after.where(key).first()["views"] == 42


def test_landed_documents_round_trip_and_rewrite(spark):
    snaps = tables.snapshots(spark, data_dir("odd"))
    root = os.path.join(tempfile.mkdtemp(prefix="raw-"), "raw")
    latest = jobs.snapshot_sink(spark, data_dir("odd"))
    docs = snaps.join(latest.select("doc_id"), "doc_id", "left_semi").select("country_code", "extract_date", "videos")
    storage.write_documents(docs, root)
    back = storage.read_documents(spark, root).select("country_code", "extract_date", "videos")
    _same_bag(back, docs)
    # one file per document, and nothing else
    files = [f for _, _, fs in os.walk(root) for f in fs if f.endswith(".json")]
    assert len(files) == docs.count()
    assert os.listdir(os.path.dirname(root)) == ["raw"]
    assert storage.read_documents(spark, root, "1900-01-01").isEmpty()
    # null fields are written out, on one line
    full = docs.where(F.size("videos") > 0).first()
    with open(os.path.join(root, full["extract_date"], f"{full['country_code']}.json"), encoding="utf-8") as file:
        text = file.read()
    assert "null" in text and "\n" not in text.rstrip("\n")
    # rewriting one document replaces only that one
    first = docs.first()
    emptied = docs.where((F.col("country_code") == first["country_code"])
                         & (F.col("extract_date") == first["extract_date"])).withColumn(
        "videos", F.array().cast(SNAPSHOT_TABLE["videos"].dataType))
    storage.write_documents(emptied, root)
    again = storage.read_documents(spark, root)
    assert again.count() == docs.count()
    assert again.where(F.size("videos") == 0).count() == 1


def _landing(spark, rows_by_file):
    folder = tempfile.mkdtemp(prefix="landing-")
    for i, rows in enumerate(rows_by_file):
        spark.createDataFrame(rows, SNAPSHOT_TABLE).coalesce(1).write.parquet(os.path.join(folder, f"f{i:03d}"))
    return folder + "/*"


def _video(vid, channel, views):
    fields = {f.name: None for f in SNAPSHOT_TABLE["videos"].dataType.elementType.fields}
    fields.update(video_id=vid, channel_name=channel, view=views, duration="PT1M", like="1")
    return fields


def test_incremental_load_replaces_slices_and_resumes(spark):
    # Made-up documents: a path rewritten later, then an empty version of it, and a late document.
    t0 = dt.datetime(2024, 1, 1, 20, 0)
    a1 = (1, "2024-01-01/US.json", t0, "US", "2024-01-01", [_video("v1", "A", "10"), _video("v2", "B", "5")])
    b1 = (2, "2024-01-01/DE.json", t0, "DE", "2024-01-01", [_video("v1", "A", "7")])
    a2 = (3, "2024-01-01/US.json", t0 + dt.timedelta(hours=5), "US", "2024-01-01", [_video("v3", "A", "1")])
    a3 = (4, "2024-01-01/US.json", t0 + dt.timedelta(hours=9), "US", "2024-01-01", [])
    late = (5, "2024-01-02/FR.json", t0 + dt.timedelta(days=3), "FR", "2024-01-02", [_video("v9", None, "n/a")])
    source = _landing(spark, [[a1, b1], [a2], [a3, late]])
    work = tempfile.mkdtemp(prefix="inc-")
    out = landing.incremental_load(spark, source, f"{work}/t", f"{work}/c", max_files_per_trigger=1)
    got = sorted((r.country_code, r.video_id, r.views) for r in out.collect())
    assert got == [("DE", "v1", 7), ("FR", "v9", None), ("US", "v3", 1)]
    # a rerun with the same checkpoint processes nothing new and changes nothing
    again = landing.incremental_load(spark, source, f"{work}/t", f"{work}/c", max_files_per_trigger=1)
    assert sorted((r.country_code, r.video_id, r.views) for r in again.collect()) == got
    # channel totals retract the replaced slice
    totals = landing.stream_channel_totals(spark, source, f"{work}/ct", f"{work}/cc", max_files_per_trigger=1)
    rows = {r.channel_name: (r.total_views, r.total_videos_in_trends) for r in totals.collect()}
    assert rows == {"A": (8, 2), None: (0, 0)}


def test_extract_and_daily_run_are_idempotent(spark):
    root = data_dir("odd")
    run_date = jobs.latest_fetch_day(spark, root)
    targets = daily.Targets(tables.new_work_dir(spark, "test-daily"))
    storage.write_facts(tables.trend_facts(spark, root), targets.facts)
    pages, regions = tables.chart_pages(spark, root), tables.chart_regions(spark, root)
    first = daily.daily_run(spark, pages, regions, storage.read_facts(spark, targets.facts), run_date, targets)
    facts1 = storage.read_facts(spark, targets.facts).checkpoint(eager=True)
    second = daily.daily_run(spark, pages, regions, storage.read_facts(spark, targets.facts), run_date, targets)
    _same_bag(storage.read_facts(spark, targets.facts), facts1)
    a = {r.country_code: (r.status, r.rows_loaded) for r in first.collect()}
    b = {r.country_code: (r.status, r.rows_loaded, r.rows_replaced) for r in second.collect()}
    assert {k: v[:2] for k, v in b.items()} == a
    for k, (status, loaded, replaced) in b.items():
        if status == "ok":
            assert loaded == replaced
    assert set(a) == {r.country_code for r in jobs.region_list_validation(spark, root).where(
        "status = 'ok' and enabled").select(F.col("code").alias("country_code")).collect()}


def test_daily_run_report_matches_sql(spark):
    root = data_dir("odd")
    assert_same(jobs.daily_run(spark, root), root, daily.DAILY_RUN_SQL)


@pytest.mark.parametrize("job,sql", [
    (jobs.snapshot_scan, daily.SNAPSHOT_SCAN_SQL),
    (jobs.fact_append, daily.FACT_APPEND_SQL),
], ids=["snapshot_scan", "fact_append"])
def test_building_blocks_match_sql(spark, job, sql):
    root = data_dir("odd")
    assert_same(job(spark, root), root, sql)


def test_summary_overwrite_keeps_one_copy(spark):
    from trendline.operators import summaries
    root = data_dir("odd")
    assert_same(jobs.summary_overwrite(spark, root), root, summaries.CHANNEL_STATS_SQL)


def test_page_ingest_over_several_arrivals(spark):
    root = data_dir("odd")
    pages = tables.chart_pages(spark, root).orderBy("fetched_at", "page_id").collect()
    folder = tempfile.mkdtemp(prefix="pages-")
    third = len(pages) // 3 + 1
    for i in range(3):
        chunk = pages[i * third:(i + 1) * third]
        if chunk:
            spark.createDataFrame(chunk, landing.CHART_PAGE_TABLE).coalesce(1).write.parquet(f"{folder}/f{i}")
    work = tempfile.mkdtemp(prefix="ingest-")
    out = landing.stream_page_ingest(spark, folder + "/*", f"{work}/t", f"{work}/c", max_files_per_trigger=1)
    got = out.collect()
    assert len({r.run_id for r in got}) == len(got)
    assert_same(out, root, landing.STREAM_SQL["stream_page_ingest"])
    again = landing.stream_page_ingest(spark, folder + "/*", f"{work}/t", f"{work}/c", max_files_per_trigger=1)
    assert again.count() == len(got)


@pytest.mark.parametrize("name", ["stream_slice_counts", "stream_landing_windows", "incremental_load",
                                  "stream_channel_totals"])
def test_snapshot_streams_over_several_arrivals(spark, name):
    root = data_dir("odd")
    rows = tables.snapshots(spark, root).orderBy("landed_at", "doc_id").collect()
    third = len(rows) // 3 + 1
    source = _landing(spark, [rows[i * third:(i + 1) * third] for i in range(3) if rows[i * third:(i + 1) * third]])
    work = tempfile.mkdtemp(prefix="stream-")
    out = getattr(landing, name)(spark, source, f"{work}/t", f"{work}/c", max_files_per_trigger=1)
    assert_same(out, root, landing.STREAM_SQL[name])


def test_partitioned_writes_shuffle_whole_rows_once(spark):
    rows = [(i, "big" if i < 10 else None if i < 13 else "small") for i in range(15)]
    df = spark.createDataFrame(rows, "id int, slice string")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the table were large
    try:
        found = storage.dealt(df, ["slice"], rows_per_file=4)
        tasks = found.withColumn("task", F.spark_partition_id()).collect()
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert sorted((r.id, r.slice) for r in tasks) == rows
    assert plan.count("Exchange hashpartitioning") == 1 and "SortMergeJoin" not in plan
    assert 1 < len({r.task for r in tasks if r.slice == "big"}) <= 3
    assert all(len({r.task for r in tasks if r.slice == s}) == 1 for s in (None, "small"))
