"""Fetched-page replay against a recursive reference query, and chain edge cases."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from tests.compare import assert_same
from tests.conftest import data_dir
from trendline import jobs
from trendline.operators import quality
from trendline.plans import extract
from trendline.plans.extract import ChartReplay

CASES = [
    (jobs.chart_scan, extract.CHART_SCAN_SQL),
    (jobs.failed_regions, extract.FAILED_REGIONS_SQL),
    (jobs.assemble_snapshots, extract.ASSEMBLE_SNAPSHOTS_SQL),
    (jobs.duplicate_items_within_chart, extract.DUPLICATE_ITEMS_WITHIN_CHART_SQL),
    (jobs.latest_run_per_region_day, extract.LATEST_RUN_PER_REGION_DAY_SQL),
    (jobs.region_list_validation, quality.REGION_LIST_VALIDATION_SQL),
    (jobs.quarantine_bad_pages, quality.QUARANTINE_BAD_PAGES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_page_job_matches_sql(spark, scale, job, sql):
    root = data_dir(scale)
    assert_same(job(spark, root), root, sql)


PAGE_SCHEMA = ("page_id bigint, run_id bigint, country_code string, extract_date date, page_no int, "
               "page_token string, fetched_at timestamp, http_status int, ok boolean, body string")
T0 = dt.datetime(2024, 1, 1, 20, 0, 0)


def _body(ids, token=None, items=True):
    d = {"kind": "videoListResponse"}
    if token is not None:
        d["nextPageToken"] = token
    if items:
        d["items"] = [{"id": i, "snippet": {"title": f"t-{i}"}} for i in ids]
    return json.dumps(d)


def _pages(spark, rows):
    return spark.createDataFrame(
        [(pid, run, cc, dt.date(2024, 1, 1), no, tok, T0 + dt.timedelta(seconds=sec), st, st == 200, body)
         for pid, run, cc, no, tok, sec, st, body in rows], PAGE_SCHEMA)


def test_chain_rules(spark):
    # Made-up pages covering repeats, dangling tokens, failures and blank regions.
    rows = [
        # run 1: three pages, page 1 fetched twice (earliest wins), ends without token
        (1, 1, "US", 0, None, 0, 200, _body(["a", "b"], "t1")),
        (2, 1, "US", 1, "t1", 5, 200, _body(["c"], "t2")),
        (3, 1, "US", 1, "t1", 1, 200, _body(["x"], "t2")),
        (4, 1, "US", 2, "t2", 6, 200, _body(["a"])),
        # run 2: token with no page -> missing_page at seq 1
        (5, 2, " DE", 0, None, 0, 200, _body(["d"], "zz")),
        # run 3: second page not ok -> http_error at 1
        (6, 3, "FR", 0, None, 0, 200, _body(["e"], "q")),
        (7, 3, "FR", 1, "q", 1, 500, '{"error": {"code": 500}}'),
        # run 4: blank region
        (8, 4, "  ", 0, None, 0, 400, '{"error": {}}'),
        # run 5: first page without items but with a token -> no_items at 0
        (9, 5, "JP", 0, None, 0, 200, _body([], "n", items=False)),
        # run 6: empty items and empty token -> success with zero items
        (10, 6, "GB", 0, None, 0, 200, _body([], "")),
        # run 7: cycle a -> b -> a stops after each page was used once
        (11, 7, "IT", 0, None, 0, 200, _body(["p"], "a")),
        (12, 7, "IT", 1, "a", 1, 200, _body(["q"], "b")),
        (13, 7, "IT", 2, "b", 2, 200, _body(["r"], "a")),
        # run 8: cut-off body
        (14, 8, "NL", 0, None, 0, 200, '{"items": [{"id": "x"'),
        # run 9: no response
        (15, 9, "PL", 0, None, 0, None, None),
    ]
    replay = ChartReplay(_pages(spark, rows))
    scan = {(r.run_id, r.seq): r.page_id for r in replay.chart_scan().collect()}
    assert scan == {(1, 0): 1, (1, 1): 3, (1, 2): 4, (2, 0): 5, (3, 0): 6, (3, 1): 7, (5, 0): 9, (6, 0): 10,
                    (7, 0): 11, (7, 1): 12, (7, 2): 13, (8, 0): 14, (9, 0): 15}
    failed = {r.run_id: (r.failed_seq, r.reason) for r in replay.failed_runs().collect()}
    assert failed == {2: (1, "missing_page"), 3: (1, "http_error"), 4: (0, "blank_region"), 5: (0, "no_items"),
                      7: (3, "missing_page"), 8: (0, "bad_json"), 9: (0, "no_response")}
    snaps = {r.run_id: (r.country_code, list(r.video_ids)) for r in replay.snapshots().collect()}
    assert snaps[1] == ("US", ["a", "b", "x", "a"])
    assert snaps[2] == ("DE", [])
    assert snaps[6] == ("GB", [])
    assert 4 not in snaps
    dups = {(r.run_id, r.video_id): (r.n, r.first_pos) for r in replay.duplicate_items().collect()}
    assert dups == {(1, "a"): (2, 0)}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_extract_day_matches_sql(spark, scale):
    root = data_dir(scale)
    assert_same(jobs.extract_day(spark, root), root, extract.EXTRACT_DAY_SQL)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_fetch_health_matches_sql(spark, scale):
    root = data_dir(scale)
    assert_same(jobs.fetch_health(spark, root), root, extract.FETCH_HEALTH_SQL)


def test_long_chain_is_followed_to_its_end(spark):
    # Made-up run of 1,000 pages, each naming the next, plus a second short run.
    n = 1000
    rows = [(1000 + i, 9, "US", i, None if i == 0 else f"k{i}", i, 200,
             _body([f"v{i}"], f"k{i + 1}" if i + 1 < n else None)) for i in range(n)]
    rows.append((500, 10, "DE", 0, None, 0, 200, _body(["w"])))
    replay = ChartReplay(_pages(spark, rows))
    seqs = sorted((r.run_id, r.seq) for r in replay.chart_scan().collect())
    assert seqs == [(9, i) for i in range(n)] + [(10, 0)]
    snaps = {r.run_id: list(r.video_ids) for r in replay.snapshots().collect()}
    assert snaps[9] == [f"v{i}" for i in range(n)] and snaps[10] == ["w"]
