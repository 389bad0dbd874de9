"""Rules that ordinary tables rarely touch, on small made-up rows with answers worked out by hand."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from trendline.functions import casts, duration, measures
from trendline.operators import approx, channels, coverage, quality, summaries, transform, trends
from trendline.operators.components import connected_components
from trendline.schemas import FACT_TABLE, SNAPSHOT_TABLE
from trendline.sources import pages as pg
from trendline.sources import storage
from trendline.streaming import landing

DAY = dt.date(2024, 3, 1)


def facts(spark, rows):
    """Fact rows from dicts, other columns null."""
    names = [f.name for f in FACT_TABLE.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], FACT_TABLE)


def values(df, *columns):
    return sorted((tuple(r[c] for c in columns) for r in df.collect()), key=str)


def column(spark, function, texts):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    return [r[0] for r in rows.orderBy("i").select(function(F.col("t"))).collect()]


def test_text_with_a_final_line_break_is_not_a_date_or_duration(spark):
    assert column(spark, casts.date_from_text, ["2024-03-01\n", "2024-03-01"]) == [None, DAY]
    assert column(spark, duration.duration_seconds, ["PT5M\n", "PT5M"]) == [None, 300]


def test_long_durations(spark):
    texts = ["PT" + "0" * 30 + "7S", "PT" + "9" * 30 + "S", "PT9007199254740993S"]
    assert column(spark, duration.duration_seconds, texts) == [7, None, 9007199254740993]
    assert column(spark, duration.duration_exact, ["PT9007199254740993S"]) == ["2501999792983:36:33"]


def test_positional_clock(spark):
    texts = ["PT4M13S", "PT5M", "PT1H2M0S", "P0D", "P1DT2H3M4S", "", None]
    assert column(spark, duration.duration_compat, texts) == [
        "04:13", "00:05", "01:02", "00:00:P0", "P1:03:04", "00:00", "00:00"]


def test_a_total_beyond_bigint_is_an_error(spark):
    rows = spark.createDataFrame([(2**62,), (2**62,)], "n long")
    with pytest.raises(Exception, match="OVERFLOW|OUT_OF_RANGE"):
        rows.agg(measures.total("n")).collect()
    assert spark.createDataFrame([(None,)], "n long").agg(measures.total("n")).first()[0] == 0


def test_rows_that_differ_by_microseconds_are_not_duplicates(spark):
    at = dt.datetime(2024, 3, 1, 12, 0, 0, 1)
    rows = [{"country_code": "DE", "extract_date": DAY, "video_id": "a", "publish_time": at + dt.timedelta(microseconds=i)}
            for i in (0, 1, 1)]
    found = summaries.chart_size_by_day(facts(spark, rows)).first().asDict()
    assert found["rows"] == 3 and 1 in [v for k, v in found.items() if "dup" in k]


def test_region_added_after_the_last_day_is_not_expected(spark):
    regions = spark.createDataFrame([(0, "DE", True, DAY), (1, "FR", True, DAY + dt.timedelta(days=9))],
                                    "list_pos long, region_code string, enabled boolean, added_on date")
    snaps = spark.createDataFrame([(1, "2024-03-01/DE.json", None, "DE", "2024-03-01", [])], SNAPSHOT_TABLE)
    assert values(coverage.region_day_coverage(snaps, regions), "country_code", "state") == [("DE", "empty")]


def page(i, body, run=1, no=0, token=None, at=0):
    return (i, run, "DE", DAY, no, token, dt.datetime(2024, 3, 1, 0, 0, at), 200, True, body)


def test_page_bodies(spark):
    bodies = ['{"items": [{"id": "a"}]} tail', '{"items": [{"id": "a"}, 7]}', '{"items": 7}', "[1]"]
    pages = spark.createDataFrame([page(i, b, run=i) for i, b in enumerate(bodies)], landing.CHART_PAGE_TABLE)
    assert values(pg.page_status(pages), "page_id", "failure", "items") == [
        (0, "bad_json", None), (1, None, 2), (2, "no_items", None), (3, "bad_json", None)]
    assert values(pg.parse_items(pages.where("page_id = 1")), "item_pos", "video_id") == [(0, "a"), (1, None)]


def test_quarantine_writes_bad_pages_and_passes_good_ones(spark, tmp_path):
    pages = spark.createDataFrame([page(0, '{"items": []}'), page(1, "nothing", run=2)], landing.CHART_PAGE_TABLE)
    good = quality.quarantine(pages, str(tmp_path / "bad"))
    assert values(good, "page_id") == [(0,)]
    assert values(spark.read.parquet(str(tmp_path / "bad")), "page_id", "reason") == [(1, "bad_json")]


def test_page_stream_stopped_between_two_pages_of_a_run(spark, tmp_path):
    source, target, checkpoint = (str(tmp_path / x) for x in ("in", "out", "ckpt"))
    first = page(0, json.dumps({"nextPageToken": "t", "items": [{"id": "a"}]}))
    second = page(1, json.dumps({"items": [{"id": "b"}]}), no=1, token="t", at=5)
    spark.createDataFrame([first], landing.CHART_PAGE_TABLE).write.parquet(f"{source}/1")
    found = landing.stream_page_ingest(spark, f"{source}/*", target, checkpoint)
    assert values(found, "run_id", "video_ids") == [(1, [])]
    spark.createDataFrame([second], landing.CHART_PAGE_TABLE).write.parquet(f"{source}/2")
    found = landing.stream_page_ingest(spark, f"{source}/*", target, checkpoint)
    assert values(found, "run_id", "video_ids") == [(1, ["a", "b"])]


def test_page_stream_lands_the_run_fetched_last(spark, tmp_path):
    source, target, checkpoint = (str(tmp_path / x) for x in ("in", "out", "ckpt"))
    runs = [page(i, json.dumps({"items": [{"id": v}]}), run=i, at=at) for i, v, at in ((1, "a", 5), (2, "b", 9), (3, "c", 7))]
    for batch in (runs[:2], runs[2:]):
        spark.createDataFrame(batch, landing.CHART_PAGE_TABLE).write.parquet(f"{source}/{len(batch)}")
        landing.stream_page_ingest(spark, f"{source}/*", target, checkpoint)
        landed = storage.read_documents(spark, f"{target}/raw", "2024-03-01")
        assert values(landed.select("country_code", "videos.video_id"), "country_code", "video_id") == [("DE", ["b"])]


def test_emptying_a_slice_leaves_the_others(spark, tmp_path):
    path = str(tmp_path / "facts")
    rows = [{"country_code": c, "extract_date": d, "video_id": "a"} for c in ("DE", "FR") for d in (DAY, None)]
    storage.write_facts(facts(spark, rows), path)
    storage.empty_fact_slice(spark, path, "2024-03-01", "DE")
    assert values(storage.read_facts(spark, path), "country_code", "extract_date") == [
        ("DE", None), ("FR", None), ("FR", DAY)]


def test_components_of_a_long_chain(spark):
    nodes = list(range(1500))
    random.Random(3).shuffle(nodes)
    edges = spark.createDataFrame([*zip(nodes, nodes[1:], strict=False), (2000, 2001), (5, 5), (None, 3)], "u long, v long")
    found = dict(connected_components(edges).collect())
    assert len(found) == 1502 and {found[n] for n in nodes} == {0} and found[2001] == 2000


def test_channels_linked_through_others(spark):
    rows = [{"channel_id": f"c{i:03}", "channel_name": f"n{i + j}"} for i in range(60) for j in (0, 1)]
    found = values(channels.channel_identity_clusters(facts(spark, [*rows, {"channel_id": "z"}])), "cluster_id", "size")
    assert set(found) == {("c000", 60), ("z", 1)}


def test_channel_ranks(spark):
    views = [("a", 0, 5), ("b", 0, 5), ("c", 0, 1), ("c", 3, 9), ("a", 3, None)]
    rows = [{"channel_id": c, "extract_date": DAY + dt.timedelta(days=d), "views": v} for c, d, v in views]
    found = trends.channel_rank_history(facts(spark, rows))
    assert values(found.where("prev_date is not null"), "channel_id", "total_views", "rank", "rank_change") == [
        ("a", 0, 2, -1), ("c", 9, 1, 2)]
    assert values(found.where("prev_date is null"), "channel_id", "rank") == [("a", 1), ("b", 1), ("c", 3)]


def test_attribute_drift_finds_a_changed_title(spark):
    rows = [{"video_id": v, "title": t} for v, t in (("a", "x"), ("a", "y"), ("b", "x"), ("b", "x"))]
    assert values(channels.video_attribute_drift(facts(spark, rows)), "video_id", "titles") == [("a", 2)]


def test_top_tags_finds_the_common_tag(spark):
    rows = [{"video_id": str(i), "tags": ["News ", f"t{i}"]} for i in range(50)]
    found = approx.approx_top_tags(facts(spark, rows)).collect()
    assert "news" in [r["tag"] for r in found]


def test_positions_moved_between_days(spark):
    video = [f.dataType.elementType for f in SNAPSHOT_TABLE.fields if f.name == "videos"][0].fieldNames()

    def snap(i, day, ids):
        videos = [tuple(v if n == "video_id" else None for n in video) for v in ids]
        return (i, f"{day}/DE.json", dt.datetime(2024, 3, i), "DE", day, videos)

    snaps = spark.createDataFrame([snap(1, "2024-03-01", "ab"), snap(2, "2024-03-02", "ba")], SNAPSHOT_TABLE)
    found = transform.chart_position_moves(snaps)
    assert found.count() == 2


def test_a_day_is_written_by_one_task_and_large_slices_by_several(spark, tmp_path, monkeypatch):
    days = [DAY + dt.timedelta(n) for n in range(8)] + [None]
    rows = [{"extract_date": d, "country_code": c, "video_id": v} for d in days for c in ("DE", "FR", "US", None) for v in "ab"]
    storage.write_facts(facts(spark, rows), str(tmp_path / "facts"))
    tasks = {}
    for file in (tmp_path / "facts").glob("*/*/*.parquet"):
        tasks.setdefault(file.parts[-3], []).append(file.name.split("-")[1])
    assert len(tasks) == len(days) and all(len(t) == 4 and len(set(t)) == 1 for t in tasks.values())

    monkeypatch.setattr(storage, "ROWS_PER_FILE", 20)
    monkeypatch.setattr(storage, "ROWS_PER_TASK", 10)
    rows += [{"extract_date": DAY, "country_code": "DE", "video_id": str(i)} for i in range(50)]
    storage.write_facts(facts(spark, rows), str(tmp_path / "more"))
    files = {d: len(list((tmp_path / "more" / f"extract_date={DAY}" / f"country_code={d}").glob("*.parquet"))) for d in ("DE", "FR")}
    assert 1 < files["DE"] <= 3 and files["FR"] == 1
    columns = ["extract_date", "country_code", "video_id"]
    assert values(storage.read_facts(spark, str(tmp_path / "more")), *columns) == values(facts(spark, rows), *columns)


def test_rows_of_one_video_lie_together_when_facts_are_dealt(spark):
    rows = [{"extract_date": DAY + dt.timedelta(i % 8), "country_code": f"C{i % 5}", "video_id": str(i % 7)} for i in range(600)]
    dealt = storage.dealt_facts(facts(spark, rows).coalesce(1)).withColumn("task", F.spark_partition_id())
    # as in a write, which sorts by slice afterwards
    plan = dealt.sortWithinPartitions("extract_date", "country_code")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [") == 2 and plan.index("Exchange shuffle") < plan.index("Sort [video_id")
    found = {}
    for r in dealt.collect():
        found.setdefault(r.task, []).append(r.video_id)
    assert all(videos == sorted(videos) for videos in found.values()) and sum(map(len, found.values())) == 600
