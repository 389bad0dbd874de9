"""Page store, gap filling, forecasts, document sink and replayed stream batches, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import math

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from tests.compare import assert_same
from trendline import jobs
from trendline.operators import models
from trendline.operators.components import connected_components
from trendline.plans import daily, keyed_loads, recovery
from trendline.sources import documents, page_store, pages, storage
from trendline.streaming import landing
from tests.test_keyed_loads import DAY, facts, row

# Made-up answers per region and token; FR fails on its second page, IT names a token twice.
ANSWERS = {
    ("US", None): (200, {"items": [{"id": "a"}, {"id": "b"}], "nextPageToken": "t1"}),
    ("US", "t1"): (200, {"items": [{"id": "c"}]}),
    ("FR", None): (200, {"items": [{"id": "x"}], "nextPageToken": "f1"}),
    ("FR", "f1"): (500, {"error": {"code": 500}}),
    ("IT", None): (200, {"items": [{"id": "i"}], "nextPageToken": "i1"}),
    ("IT", "i1"): (200, {"items": [{"id": "j"}], "nextPageToken": "i1"}),
}


def made_up_transport(url, request, timeout):
    status, body = ANSWERS.get((request["regionCode"], request.get("pageToken")), (None, None))
    return status, json.dumps(body) if body else None


def silent_transport(url, request, timeout):
    raise AssertionError("a stored page was asked for again")


def test_fetched_pages_are_stored_once_and_landed(spark, tmp_path):
    cloudpickle.register_pickle_by_value(__import__(__name__, fromlist=["x"]))
    charts = spark.createDataFrame([(DAY, c) for c in ("US", "FR", "IT", "DE")], "extract_date date, country_code string")
    targets = daily.Targets(str(tmp_path))
    for transport in (made_up_transport, silent_transport):
        service = page_store.live_service("made-up-key", transport)
        found = recovery.fetch_and_land(charts, service, targets).collect()
        assert sorted((r.country_code, r.seq, r.page_token or "", r.http_status or 0) for r in found) == [
            ("DE", 0, "", 0), ("FR", 0, "", 200), ("FR", 1, "f1", 500), ("IT", 0, "", 200), ("IT", 1, "i1", 200), ("US", 0, "", 200), ("US", 1, "t1", 200)]
    landed = {p.stem: [v["video_id"] for v in json.loads(p.read_text())["videos"]] for p in (tmp_path / "raw" / "2024-05-01").glob("*.json")}
    assert landed == {"US": ["a", "b", "c"], "FR": [], "IT": [], "DE": []}
    assert {r.country_code for r in spark.read.parquet(f"{tmp_path}/failed_charts").collect()} == {"FR", "IT", "DE"}


@pytest.mark.parametrize(("job", "sql"), [(jobs.fetch_and_land, recovery.FETCH_AND_LAND_SQL), (jobs.backfill_gaps, recovery.BACKFILL_GAPS_SQL)],
                         ids=["fetch_and_land", "backfill_gaps"])
def test_recovery_jobs_match_sql(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)


def _body(*ids, token=None):
    return json.dumps({"items": [{"id": i} for i in ids]} | ({"nextPageToken": token} if token else {}))


def _page(i, run, region, no, token, body, day=DAY):
    return i, run, region, day, no, token, dt.datetime(2024, 5, 1, 20, 0, i), 200, True, body


def test_gaps_are_filled_once(spark, tmp_path):
    targets, days = daily.Targets(str(tmp_path)), [DAY + dt.timedelta(i) for i in range(3)]
    storage.write_facts(facts(spark, row("kept", day=days[0])), targets.facts)
    video = {"video_id": "v"}
    documents.write_files(spark.createDataFrame(
        [("2024-05-02/US.json", json.dumps({"country_code": "??", "extract_date": "?", "videos": [video, video]}))], "name string, document string"), targets.raw)
    fetched = spark.createDataFrame([_page(1, 1, "US", 0, None, _body("p", "q"), days[2])], landing.CHART_PAGE_TABLE)
    charts = spark.createDataFrame([(c, d) for c in ("US", "FR") for d in days], "country_code string, extract_date date")
    for loaded in ({("US", days[1]): ("document", 2), ("US", days[2]): ("pages", 2)}, {}):
        report = {(r.country_code, r.extract_date): (r.source, r.rows_loaded) for r in recovery.backfill_gaps(charts, fetched, targets).collect()}
        assert report == {("FR", d): ("none", 0) for d in days} | loaded
        held = sorted((r.video_id, r.country_code, r.extract_date) for r in storage.read_facts(spark, targets.facts).collect())
        assert held == sorted([("kept", "US", days[0]), *[("v", "US", days[1])] * 2, ("p", "US", days[2]), ("q", "US", days[2])])
    assert (tmp_path / "raw" / "2024-05-03" / "US.json").exists()


def test_forecast_halves_the_error_of_no_change(spark, sf001):
    forecast = jobs.view_forecast(spark, sf001).cache()
    errors = models.forecast_errors(forecast).first()
    assert errors.n > 100 and errors.forecast_error <= errors.unchanged_error / 2
    assert forecast.where("predicted_next is null or predicted_next < 0").count() == 0


def test_forecast_learns_from_earlier_days_only(spark):
    days = [DAY + dt.timedelta(i) for i in range(10)]
    rows = [row(v, day=d, views=100 * 2 ** i if i < 8 else 7) for v in ("a", "b") for i, d in enumerate(days)]
    found = {(r.video_id, r.extract_date): r for r in models.view_forecast(facts(spark, *rows, row("c", views=-1), row("d"))).collect()}
    assert len(found) == 20 and {r.split for r in found.values() if r.extract_date >= days[8]} == {"test"}
    assert math.isclose(found["a", days[0]].predicted_next, 200, rel_tol=0.05) and found["a", days[7]].actual_next == 7
    assert models.view_forecast(facts(spark, row("d"))).count() == 0
    assert models.view_forecast(facts(spark, row("d", views=5))).first().predicted_next == pytest.approx(5)


def test_document_names(spark, tmp_path):
    names = spark.createDataFrame([("a/b%:*",), (None,), ("é US",)], "n string").select(documents.escaped_name(F.col("n")).alias("name"), F.lit("x\n").alias("document"))
    for _ in range(2):
        documents.write_files(names, f"file:{tmp_path}/out")
    assert {p.name for p in (tmp_path / "out").iterdir()} == {"a%2Fb%25%3A%2A", "null", "é US"}


def test_a_batch_that_runs_again_changes_nothing(spark, tmp_path):
    ingest = landing.PageIngest(str(tmp_path))
    first = spark.createDataFrame([_page(1, 1, "US", 0, None, _body("a", token="t"))], landing.CHART_PAGE_TABLE)
    second = spark.createDataFrame([_page(2, 1, "US", 1, "t", _body("b")), _page(3, 2, "DE", 0, None, _body("c"))], landing.CHART_PAGE_TABLE)
    for pages_of, number in ((first, 0), (first, 0), (second, 1), (second, 1)):
        ingest(pages_of, number)
    assert sorted((r.run_id, list(r.video_ids), r.ended) for r in ingest.runs(spark).collect()) == [(1, ["a", "b"], True), (2, ["c"], True)]
    assert [v["video_id"] for v in json.loads((tmp_path / "raw/2024-05-01/US.json").read_text())["videos"]] == ["a", "b"]


def test_text_after_an_object_is_no_object(spark):
    # Deliberately corrupted bodies.
    texts = ['{"items":[]}', ' {"items":[]} ', '{"items":[]}]', '{"items":[]}] junk', '{"items":[]}} junk', '{"items":[]},"b":1', "[1]", "", None]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select(pages.is_json_object(F.col("t"))).collect()
    assert [bool(r[0]) for r in found] == [True, True] + [False] * 7


def test_older_days_do_not_replace_newer_states(spark, tmp_path):
    newer = keyed_loads.load_declared_table(facts(spark, row("a", day=DAY + dt.timedelta(1), views=3)), str(tmp_path / "1"))
    found = keyed_loads.load_declared_table(facts(spark, row("a", views=9), row("b")), str(tmp_path / "2"), newer).collect()
    assert sorted((r.video_id, r.views) for r in found) == [("a", 3), ("b", None)]


def test_components_with_hubs(spark):
    edges = [(0, i) for i in range(1, 3000)] + [(5000 + i, 5001 + i) for i in range(40)] + [(2999, 4000), (7, 7)]
    found = connected_components(spark.createDataFrame(edges, "u long, v long")).groupBy("component").count().collect()
    assert sorted(map(tuple, found)) == [(0, 3001), (5000, 41)]
