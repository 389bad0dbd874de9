"""Jobs without reference SQL, checked against brute-force Python, error bounds or held-out accuracy."""

from __future__ import annotations

import json
import unicodedata
from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from trendline import jobs
from trendline.functions.text import normalized_tags
from trendline.sources import tables


def _facts_rows(root):
    return duckdb.sql(f"select * from read_parquet('{root}/trend_facts.parquet')").fetchall(), [
        d[0] for d in duckdb.sql(f"describe select * from read_parquet('{root}/trend_facts.parquet')").fetchall()]


def _tag_key(t):
    if t is None:
        return None
    k = unicodedata.normalize("NFC", t).strip().lower()
    return k or None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_tag_frequency_brute_force(spark, scale):
    root = data_dir(scale)
    rows, cols = _facts_rows(root)
    tags_i, vid_i = cols.index("tags"), cols.index("video_id")
    videos, appearances = defaultdict(set), Counter()
    for r in rows:
        if r[tags_i] is None:
            continue
        for k in {_tag_key(t) for t in r[tags_i]} - {None}:
            appearances[k] += 1
            if r[vid_i] is not None:
                videos[k].add(r[vid_i])
    got = {r.tag: (r.videos, r.appearances) for r in jobs.tag_frequency(spark, root).collect()}
    assert got == {k: (len(videos[k]), n) for k, n in appearances.items()}


def test_tag_normal_form_laws(spark):
    # Made-up tags: case, surrounding space and composed/decomposed accents must not matter.
    df = spark.createDataFrame([(["Café", " café ", "CAFÉ", "", None, "x"],)], "tags array<string>")
    assert df.select(normalized_tags("tags").alias("t")).first()["t"] == ["café", "x"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_localization_rate_brute_force(spark, scale):
    root = data_dir(scale)
    rows, cols = _facts_rows(root)
    cc, lt, tt = cols.index("country_code"), cols.index("local_title"), cols.index("title")
    n, loc = Counter(), Counter()
    for r in rows:
        n[r[cc]] += 1
        if r[lt] is not None and (r[tt] is None or unicodedata.normalize("NFC", r[lt]) != unicodedata.normalize("NFC", r[tt])):
            loc[r[cc]] += 1
    got = {r.country_code: (r.rows, r.localized, round(r.rate, 9)) for r in jobs.localization_rate(spark, root).collect()}
    assert got == {k: (n[k], loc[k], round(loc[k] / n[k], 9)) for k in n}


def test_approximate_estimates_within_bounds(spark):
    root = data_dir("sf0.01")
    facts = tables.trend_facts(spark, root)
    exact = {r.country_code: r.n for r in facts.groupBy("country_code").agg(
        F.count_distinct("video_id").alias("n")).collect()}
    for r in jobs.approx_distinct_videos_by_country(spark, root).collect():
        assert abs(r.approx_videos - exact[r.country_code]) <= 0.05 * exact[r.country_code]
    views = defaultdict(list)
    for r in facts.where(F.col("views").isNotNull()).select("country_code", "views").collect():
        views[r.country_code].append(r.views)
    for r in jobs.approx_view_quantiles_by_country(spark, root).collect():
        v = sorted(views[r.country_code])
        n = len(v)
        assert r.n == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            below = sum(1 for x in v if x < got)
            at_or_below = sum(1 for x in v if x <= got)
            assert below <= q * n + 0.01 * n and at_or_below >= q * n - 0.01 * n
    uses = Counter()
    for r in facts.where(F.col("tags").isNotNull()).select("tags").collect():
        for k in {_tag_key(t) for t in r.tags} - {None}:
            uses[k] += 1
    total = sum(uses.values())
    got = {r.tag: r.approx_count for r in jobs.approx_top_tags(spark, root).collect()}
    for t, f in uses.items():
        if f >= 0.01 * total:
            assert t in got
    for t, c in got.items():
        assert uses[t] >= 0.005 * total and abs(c - uses[t]) <= 0.001 * total


def test_predict_trend_days_beats_mean_on_held_out(spark):
    out = jobs.predict_trend_days(spark, data_dir("sf0.1")).toPandas()
    train, test = out[out.split == "train"], out[out.split == "test"]
    assert len(train) > 0 and len(test) > 0
    assert set(out.video_id) == set(tables.trend_facts(spark, data_dir("sf0.1")).where("video_id is not null")
                                    .select("video_id").distinct().toPandas().video_id)
    mse_model = ((test.predicted_days - test.days) ** 2).mean()
    mse_mean = ((test.days - train.days.mean()) ** 2).mean()
    assert mse_model < mse_mean


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_cast_failure_report_brute_force(spark, scale):
    import re
    root = data_dir(scale)
    snaps = duckdb.sql(f"select extract_date, videos from read_parquet('{root}/snapshots.parquet')").fetchall()
    num = re.compile(r"^[+-]?\d+$")
    inst = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$")

    def counter_ok(v):
        t = v.strip(" \t\n\r\f\v")
        return bool(num.match(t)) and -2 ** 63 <= int(t) < 2 ** 63

    def date_ok(v):
        import datetime as dt
        if not re.match(r"^\d{4}-\d{2}-\d{2}$", v):
            return False
        try:
            dt.date.fromisoformat(v)
            return True
        except ValueError:
            return False

    def instant_ok(v):
        import datetime as dt
        if not inst.match(v):
            return False
        try:
            dt.datetime.fromisoformat(v.replace("Z", "+00:00")[:19])
            return True
        except ValueError:
            return False

    checks = {"view": counter_ok, "like": counter_ok, "comment": counter_ok, "publish_time": instant_ok,
              "thumbnail_width": lambda v: -2 ** 31 <= v < 2 ** 31,
              "thumbnail_height": lambda v: -2 ** 31 <= v < 2 ** 31, "extract_date": date_ok}
    present, failed, distinct = Counter(), Counter(), defaultdict(set)
    for extract_date, videos in snaps:
        for v in videos or []:
            for f, ok in checks.items():
                raw = extract_date if f == "extract_date" else v[f]
                if raw is None:
                    continue
                present[f] += 1
                if not ok(raw):
                    failed[f] += 1
                    distinct[f].add(str(raw))
    got = {r.field: (r.present, r.failed, r.distinct_failed) for r in jobs.cast_failure_report(spark, root).collect()}
    assert got == {f: (present[f], failed[f], len(distinct[f])) for f in checks}


def _as_text(x):
    """A JSON leaf as the text a string field holds: strings as they are, other values as JSON."""
    if x is None:
        return None
    return x if isinstance(x, str) else json.dumps(x)


def _as_int(x):
    if x is None or isinstance(x, bool):
        return None
    if isinstance(x, int):
        return x
    if isinstance(x, str) and x.strip().lstrip("+-").isdigit():
        return int(x)
    return None


def _as_bool(x):
    if isinstance(x, bool):
        return x
    if isinstance(x, str) and x.strip().lower() in ("true", "false"):
        return x.strip().lower() == "true"
    return None


def _text_list(x):
    return None if x is None else [_as_text(t) for t in x]


def _record(it):
    sn = it.get("snippet") or {}
    cd = it.get("contentDetails") or {}
    st = it.get("statistics") or {}
    high = ((sn.get("thumbnails") or {}).get("high")) or {}
    loc = sn.get("localized") or {}
    rr = cd.get("regionRestriction") or {}
    return (_as_text(it.get("id")), _as_text(sn.get("publishedAt")), _as_text(sn.get("channelId")),
            _as_text(sn.get("title")), _as_text(sn.get("description")), _as_text(high.get("url")),
            _as_int(high.get("width")), _as_int(high.get("height")), _as_text(sn.get("channelTitle")),
            _text_list(sn.get("tags")), _as_text(sn.get("categoryId")), _as_text(sn.get("liveBroadcastContent")),
            _as_text(loc.get("title")), _as_text(loc.get("description")), _as_text(cd.get("duration")),
            _as_text(cd.get("dimension")), _as_text(cd.get("definition")), _as_text(cd.get("caption")),
            _as_bool(cd.get("licensedContent")), _text_list(rr.get("allowed")), _text_list(rr.get("blocked")),
            _as_text(st.get("viewCount")), _as_text(st.get("likeCount")), _as_text(st.get("dislikeCount")),
            _as_text(st.get("favoriteCount")), _as_text(st.get("commentCount")))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_normalize_items_brute_force(spark, scale):
    from trendline.schemas import VIDEO_FIELDS
    root = data_dir(scale)
    scan = {(r.run_id, r.seq): r.page_id for r in jobs.chart_scan(spark, root).collect()}
    bodies = dict(duckdb.sql(f"select page_id, body from read_parquet('{root}/chart_pages.parquet')").fetchall())
    want = {}
    for (run, seq), pid in scan.items():
        try:
            doc = json.loads(bodies[pid])
        except (TypeError, ValueError):
            continue
        if not isinstance(doc, dict) or not isinstance(doc.get("items"), list):
            continue
        for i, it in enumerate(doc["items"]):
            want[(run, seq, i)] = _record(it)
    got = {(r.run_id, r.seq, r.item_pos): tuple(list(v) if isinstance(v, list) else v
                                                for v in (r[f] for f in VIDEO_FIELDS))
           for r in jobs.normalize_items(spark, root).collect()}
    assert got.keys() == want.keys()
    bad = [k for k in want if got[k] != want[k]]
    assert not bad, (bad[:3], [(got[k], want[k]) for k in bad[:1]])


def test_snapshot_sink_documents_parse_back(spark):
    root = data_dir("odd")
    out = jobs.snapshot_sink(spark, root)
    snaps = {r.doc_id: r for r in tables.snapshots(spark, root).collect()}
    paths = {r.path for r in snaps.values()}
    rows = out.collect()
    assert {r.path for r in rows} == paths
    for r in rows:
        src = snaps[r.doc_id]
        doc = json.loads(r.document)
        assert set(doc) == {"country_code", "extract_date", "videos"}
        assert doc["country_code"] == src.country_code and doc["extract_date"] == src.extract_date
        assert len(doc["videos"]) == r.n_videos == len(src.videos)
        for got, v in zip(doc["videos"], src.videos):
            assert got == v.asDict(recursive=True)
        later = [s for s in snaps.values() if s.path == r.path and (s.landed_at, s.doc_id) > (src.landed_at, src.doc_id)]
        assert not later
