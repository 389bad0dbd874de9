"""Which configured region-days have no usable landed chart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendline.operators.quality import fetchable_regions
from trendline.sources.snapshots import n_elements, slice_date


def region_day_coverage(snaps: DataFrame, regions: DataFrame) -> DataFrame:
    """Expected region-days with no non-empty landed document: 'empty' or 'missing'.

    Expected days run from the later of the region's ``added_on`` and the
    first landed day to the last landed day; the calendar is generated with
    ``sequence`` per region, so it grows with days times regions only.
    """
    docs = snaps.select("country_code", slice_date(F.col("extract_date")).alias("extract_date"),
                        n_elements().alias("n"))
    seen = docs.where(F.col("extract_date").isNotNull()).groupBy("country_code", "extract_date").agg(
        F.max("n").alias("best"))
    lo, hi = docs.agg(F.min("extract_date"), F.max("extract_date")).first()
    added = regions.select("list_pos", "added_on")
    wanted = fetchable_regions(regions).join(added, "list_pos")
    if lo is None:
        return wanted.select("country_code", F.lit(None).cast("date").alias("extract_date"),
                             F.lit("missing").alias("state")).limit(0)
    days = wanted.where(F.col("added_on") <= F.lit(hi)).select("country_code", F.explode(F.sequence(F.greatest("added_on", F.lit(lo)), F.lit(hi)))
                         .alias("extract_date")).distinct()
    j = days.join(seen, ["country_code", "extract_date"], "left")
    return (j.where(F.col("best").isNull() | (F.col("best") == 0))
            .select("country_code", "extract_date",
                    F.when(F.col("best").isNull(), F.lit("missing")).otherwise(F.lit("empty")).alias("state")))


REGION_DAY_COVERAGE_SQL = """with r as (select list_pos, region_code, enabled, added_on,
    nullif(upper(regexp_replace(region_code, '^\\\\s+|\\\\s+$', '', 'g')), '') as code from chart_regions),
ok as (select * from r where code is not null and regexp_matches(code, '^[A-Z]{2}$') and enabled
       and not exists (select 1 from r r2 where r2.code = r.code and r2.list_pos < r.list_pos)),
d as (select country_code, case when regexp_matches(extract_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
        then try_cast(extract_date as date) end as extract_date, len(videos) as n from snapshots),
span as (select min(extract_date) as lo, max(extract_date) as hi from d),
days as (select distinct ok.code as country_code, cast(unnest(generate_series(greatest(ok.added_on, span.lo), span.hi,
           interval 1 day)) as date) as extract_date from ok, span),
seen as (select country_code, extract_date, max(n) as best from d where extract_date is not null group by all)
select days.country_code, days.extract_date, case when best is null then 'missing' else 'empty' end as state
from days left join seen using (country_code, extract_date) where best is null or best = 0"""
