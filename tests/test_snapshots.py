"""Landed-snapshot jobs against their reference SQL, plus golden duration vectors."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same
from tests.conftest import data_dir
from trendline import jobs
from trendline.functions.duration import duration_compat, duration_exact, duration_seconds
from trendline.operators import transform as t

CASES = [
    (jobs.explode_videos, t.EXPLODE_VIDEOS_SQL),
    (jobs.typed_casts, t.TYPED_CASTS_SQL),
    (jobs.flatten_trends, t.FLATTEN_TRENDS_SQL),
    (jobs.duration_compat, t.DURATION_COMPAT_SQL),
    (jobs.duration_exact, t.DURATION_EXACT_SQL),
    (jobs.duration_seconds, t.DURATION_SECONDS_SQL),
    (jobs.duration_buckets, t.DURATION_BUCKETS_SQL),
    (jobs.key_violations, t.KEY_VIOLATIONS_SQL),
    (jobs.dedupe_fact_rows, t.DEDUPE_FACT_ROWS_SQL),
    (jobs.late_documents, t.LATE_DOCUMENTS_SQL),
    (jobs.conform_table, t.CONFORM_TABLE_SQL),
    (jobs.rewritten_documents, t.REWRITTEN_DOCUMENTS_SQL),
    (jobs.load_reconciliation, t.LOAD_RECONCILIATION_SQL),
    (jobs.chart_position_moves, t.CHART_POSITION_MOVES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_snapshot_job_matches_sql(spark, scale, job, sql):
    root = data_dir(scale)
    assert_same(job(spark, root), root, sql)


# Duration vectors: input, positional clock, seconds, exact clock.
VECTORS = [
    ("PT1H2M3S", "01:02:03", 3723, "01:02:03"),
    ("PT4M13S", "04:13", 253, "00:04:13"),
    ("PT45S", "00:45", 45, "00:00:45"),
    ("PT5M", "00:05", 300, "00:05:00"),
    ("PT5S", "00:05", 5, "00:00:05"),
    ("PT2H", "00:02", 7200, "02:00:00"),
    ("PT1H30M", "01:30", 5400, "01:30:00"),
    ("PT1H5S", "01:05", 3605, "01:00:05"),
    ("PT1H2M0S", "01:02", 3720, "01:02:00"),
    ("PT0S", "00:00", 0, "00:00:00"),
    ("P0D", "00:00:P0", 0, "00:00:00"),
    ("P1DT2H3M4S", "P1:03:04", 93784, "26:03:04"),
    ("PT100H1M1S", "10:01:01", 360061, "100:01:01"),
    ("", "00:00", None, None),
    (None, "00:00", None, None),
    ("PT", "00:00", None, None),
    ("pt5m", "00:00:pt", None, None),
    ("PT99999999999999999999H", "00:99", None, None),
]


def test_duration_vectors(spark):
    df = spark.createDataFrame([(v[0],) for v in VECTORS], "d string")
    got = df.select("d", duration_compat(F.col("d")).alias("c"), duration_seconds(F.col("d")).alias("s"),
                    duration_exact(F.col("d")).alias("e")).collect()
    by_input = {r["d"]: (r["c"], r["s"], r["e"]) for r in got}
    for d, compat, seconds, exact in VECTORS:
        assert by_input[d] == (compat, seconds, exact), d


def test_snapshot_json_round_trips(spark):
    from trendline.schemas import SNAPSHOT_DOCUMENT
    from trendline.sources import tables
    root = data_dir("odd")
    snaps = tables.snapshots(spark, root)
    enc = jobs.snapshot_json(spark, root)
    assert enc.where(F.col("document").contains("\n")).count() == 0
    back = enc.select("doc_id", F.from_json("document", SNAPSHOT_DOCUMENT).alias("d")).select("doc_id", "d.*")
    a = snaps.select("doc_id", "country_code", "extract_date", "videos")
    assert back.exceptAll(a).count() == 0 and a.exceptAll(back).count() == 0
    # null fields are written out, not dropped
    assert enc.where(F.col("document").contains('"tags":null') | F.col("document").contains(':null')).count() > 0


def test_transform_day_empty_day_keeps_schema(spark):
    from trendline.schemas import FACT_TABLE
    from trendline.sources import tables
    snaps = tables.snapshots(spark, data_dir("odd"))
    out = t.transform_day(snaps, "1999-01-01")
    assert out.count() == 0
    assert [f.name for f in out.schema.fields] == [f.name for f in FACT_TABLE.fields]
    assert [f.dataType for f in out.schema.fields] == [f.dataType for f in FACT_TABLE.fields]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_transform_day_matches_sql(spark, scale):
    from trendline.plans import daily
    root = data_dir(scale)
    assert_same(jobs.transform_day(spark, root), root, daily.TRANSFORM_DAY_SQL)
