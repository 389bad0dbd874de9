"""The live chart fetch, replayed through a made-up transport (no network)."""

from __future__ import annotations

import json

from pyspark import cloudpickle
import pytest

import trendline.sources.chart_source as cs
from trendline.plans.extract import ChartReplay

# Made-up chart pages per region and token; FR fails on its second page.
PAGES = {
    ("US", None): (200, {"items": [{"id": "a"}, {"id": "b"}], "nextPageToken": "t1"}),
    ("US", "t1"): (200, {"items": [{"id": "c"}], "nextPageToken": "t2"}),
    ("US", "t2"): (200, {"items": [{"id": "a"}]}),
    ("FR", None): (200, {"items": [{"id": "x"}], "nextPageToken": "f1"}),
    ("FR", "f1"): (500, {"error": {"code": 500}}),
}


def fake_transport(url, params, timeout):
    assert params["chart"] == "mostPopular" and params["maxResults"] == 50
    status, doc = PAGES[(params["regionCode"], params.get("pageToken"))]
    return status, json.dumps(doc)


def test_fetch_follows_tokens_and_feeds_replay(spark):
    cloudpickle.register_pickle_by_value(__import__(__name__))
    cs.register(spark, fake_transport)
    pages = (spark.read.format("chart").option("regions", "us, FR").option("run_date", "2024-01-01")
             .option("key", "made-up-key").load())
    rows = pages.collect()
    assert sorted((r.country_code, r.page_no, r.http_status) for r in rows) == [
        ("FR", 0, 200), ("FR", 1, 500), ("US", 0, 200), ("US", 1, 200), ("US", 2, 200)]
    assert all("made-up-key" not in (r.body or "") for r in rows)
    snaps = {r.country_code: list(r.video_ids) for r in ChartReplay(pages.cache()).snapshots().collect()}
    assert snaps == {"US": ["a", "b", "c", "a"], "FR": []}


@pytest.mark.parametrize("codes", [["US", " "], ["US", "USA"], ["us", "US"], []])
def test_bad_region_lists_are_rejected(codes):
    with pytest.raises(ValueError):
        cs.validate_regions(codes)
