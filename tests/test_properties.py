"""Properties: exact durations round-trip, summaries agree, explode keeps rows and order."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.conftest import data_dir
from trendline.functions.duration import duration_exact, duration_seconds
from trendline.operators import summaries, transform
from trendline.sources import tables

parts = st.tuples(*[st.one_of(st.none(), st.integers(0, 10_000)) for _ in range(4)])


def _iso(d, h, m, s):
    text = "P" + (f"{d}D" if d is not None else "")
    if any(x is not None for x in (h, m, s)):
        text += "T" + "".join(f"{v}{u}" for v, u in ((h, "H"), (m, "M"), (s, "S")) if v is not None)
    return text


@settings(max_examples=5, deadline=None)
@given(st.lists(parts, min_size=1, max_size=200))
def test_exact_durations_round_trip(spark, values):
    rows = [(_iso(*v),) for v in values]
    df = spark.createDataFrame(rows, "d string").select(
        "d", duration_seconds(F.col("d")).alias("s"), duration_exact(F.col("d")).alias("clock"))
    for (d, s, clock), v in zip(df.collect(), values):
        if all(x is None for x in v):
            assert s is None and clock is None
            continue
        want = sum((x or 0) * k for x, k in zip(v, (86400, 3600, 60, 1)))
        assert s == want
        h, m, sec = clock.split(":")
        assert int(h) * 3600 + int(m) * 60 + int(sec) == want and len(m) == 2 and len(sec) == 2 and len(h) >= 2


def test_channel_and_region_totals_agree(spark):
    facts = tables.trend_facts(spark, data_dir("sf0.01"))
    ch = summaries.channel_stats(facts).agg(F.sum("total_views"), F.sum("total_likes")).first()
    co = summaries.country_stats(facts).agg(F.sum("total_views"), F.sum("total_likes")).first()
    assert tuple(ch) == tuple(co)


def test_explode_keeps_every_element_in_order(spark):
    snaps = tables.snapshots(spark, data_dir("odd"))
    exploded = transform.explode_videos(snaps)
    regrouped = (exploded.groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("pos", "video_id"))).alias("e"))
                 .select("doc_id", F.transform("e", lambda x: x["video_id"]).alias("ids")))
    original = snaps.where(F.size("videos") > 0).select("doc_id", F.col("videos.video_id").alias("ids"))
    assert regrouped.exceptAll(original).count() == 0 and original.exceptAll(regrouped).count() == 0
