"""Checked appends, the declared table and tag pairs, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from trendline.operators.associations import tag_associations
from trendline.plans import keyed_loads
from trendline.schemas import FACT_TABLE
from trendline.sources import storage

DAY = dt.date(2024, 5, 1)


def facts(spark, *rows):
    """Fact rows from dicts; the other columns are null."""
    return spark.createDataFrame([tuple(r.get(f.name) for f in FACT_TABLE.fields) for r in rows],
                                 "struct<" + ",".join(f"`{f.name}`:{f.dataType.simpleString()}" for f in FACT_TABLE.fields) + ">")


def row(video, country="US", day=DAY, **more):
    return {"video_id": video, "country_code": country, "extract_date": day, "video_duration": "01:00", **more}


def test_append_adds_new_keys_once(spark, tmp_path):
    path = str(tmp_path / "facts")
    storage.append_facts(facts(spark, row("a")), path)
    batch = facts(spark, row("a"), row("A"), row("b"), row("b"), row(None)).coalesce(1).withColumn(
        "pos", F.monotonically_increasing_id().cast("int")).withColumn("doc_id", F.lit(1))
    for turn, want in enumerate((["stored", "new", "new", "repeated", "null_key"], ["stored"] * 4 + ["null_key"])):
        report = keyed_loads.append_with_key_check(batch, storage.read_facts(spark, path), path, str(tmp_path / f"r{turn}"))
        assert [r.verdict for r in report.orderBy("pos").collect()] == want
        assert sorted(r.video_id for r in storage.read_facts(spark, path).collect()) == ["A", "a", "b"]
    assert spark.read.parquet(str(tmp_path / "r0/rejected")).count() == 3


def test_declared_table_replaces_a_video_and_refuses_null_ids(spark, tmp_path):
    later = DAY + dt.timedelta(1)
    first = keyed_loads.load_declared_table(
        facts(spark, row("a", views=5), row("a", views=9), row("a", views=None), row("b", views=1)), str(tmp_path / "1"))
    assert {(r.video_id, r.views) for r in first.collect()} == {("a", 9), ("b", 1)}
    second = keyed_loads.load_declared_table(facts(spark, row("a", day=later, views=2)), str(tmp_path / "2"), first)
    assert sorted((r.video_id, r.views) for r in second.collect()) == [("a", 2), ("b", 1)]
    with pytest.raises(ValueError):
        keyed_loads.load_declared_table(facts(spark, row(None)), str(tmp_path / "3"))
    assert not (tmp_path / "3").exists()


def test_tag_pairs_count_videos_once(spark):
    rows = facts(spark, row("1", tags=["Café", " tea "]), row("1", tags=["café", "TEA", "x"]), row("2", tags=["tea", "café"]),
                 row("3", tags=["tea", "", None]), row("4", tags=["solo"]), row("5", tags=[]), row("6"))
    assert [tuple(r) for r in tag_associations(rows).collect()] == [("café", "tea", 2, 2 * 4 / (2 * 3))]
