"""From the chart service to landed documents, and the repair of days that never arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendline.functions.casts import date_from_text
from trendline.operators.quality import fetchable_regions
from trendline.operators.transform import fact_columns
from trendline.plans.daily import Targets, rebuild_summaries
from trendline.plans.extract import (
    PAGE_STATUS_SQL, RUN_OUTCOME_SQL, ChartReplay, day_documents, standing_runs,
)
from trendline.sources import page_store, storage
from trendline.sources.pages import page_status


def fetch_and_land(charts: DataFrame, service: page_store.Service, targets: Targets) -> DataFrame:
    """Fetch ``charts`` (extract_date, country_code) into the page store and land a document for each.

    Documents are built from stored pages only.  A chart with a failed request
    lands empty and leaves the others alone; it is reported under
    ``failed_charts`` with the reason.  Returns the stored answers.
    """
    spark = charts.sparkSession
    pages = page_store.fetch(charts, service, f"{targets.root}/pages")
    replay = ChartReplay(pages)
    storage.replace_table(replay.failed_runs().select("extract_date", "country_code", "failed_seq", "reason"), f"{targets.root}/failed_charts")
    report = replay.outcomes.select("run_id", "country_code", "extract_date", F.col("outcome").alias("status"))
    storage.write_documents(day_documents(replay, report), targets.raw)
    return spark.read.schema(page_store.STORED).parquet(f"{targets.root}/pages/round=*").select(
        "extract_date", "country_code", F.col("page_no").alias("seq"), "page_token", "http_status", "ok", "body")


def expected_charts(regions: DataFrame, *tables: DataFrame) -> DataFrame:
    """(country_code, extract_date): every day of a fetchable region since it was added.

    The calendar spans the ``extract_date`` values of all ``tables``.
    """
    span = tables[0].select("extract_date")
    for other in tables[1:]:
        span = span.unionByName(other.select("extract_date"))
    first, last = span.agg(F.min("extract_date"), F.max("extract_date")).first()
    wanted = fetchable_regions(regions).join(regions.select("list_pos", "added_on"), "list_pos")
    begin = F.greatest("added_on", F.lit(first).cast("date"))
    return (wanted.where(begin <= F.lit(last).cast("date"))
            .select("country_code", F.explode(F.sequence(begin, F.lit(last).cast("date"))).alias("extract_date")).distinct())


def _landed(spark: SparkSession, targets: Targets, charts: DataFrame) -> DataFrame:
    """Non-empty documents of ``charts`` with the region and day of their file's name."""
    days = sorted(r[0].isoformat() for r in charts.select("extract_date").distinct().collect())  # days of the calendar
    if not days:
        return storage.read_documents(spark, targets.raw, "{none}")
    docs = storage.read_documents(spark, targets.raw, "{" + ",".join(days) + "}")
    name = F.regexp_extract(F.input_file_name(), r"([^/]+/[^/]+)\.json$", 1)
    return (docs.select(date_from_text(F.split_part(name, F.lit("/"), F.lit(1))).alias("extract_date"),
                        F.split_part(name, F.lit("/"), F.lit(2)).alias("country_code"), "videos").where(F.size("videos") > 0)
            .join(charts.select("country_code", "extract_date"), ["country_code", "extract_date"], "left_semi"))


def backfill_gaps(charts: DataFrame, pages: DataFrame, targets: Targets) -> DataFrame:
    """Load the ``charts`` (country_code, extract_date) that the fact table lacks.

    A landed document fills a gap, else the fetched ``pages`` do, whose
    document is landed first.  Both summaries are rebuilt afterwards.  Loaded
    slices are replaced whole, so a run that was stopped can be repeated, and a
    second run loads nothing.  Returns each gap with its ``source`` and
    ``rows_loaded``.
    """
    spark, key = charts.sparkSession, ["country_code", "extract_date"]
    stored = storage.read_facts(spark, targets.facts)
    path = targets.report("gaps")
    storage.replace_table(charts.join(stored.select(*key).distinct(), key, "left_anti"), path)
    gaps = storage.read_parquet(spark, path)

    landed = f"{path}-documents"
    storage.replace_table(_landed(spark, targets, gaps).select(*key), landed)
    missing = gaps.join(storage.read_parquet(spark, landed), key, "left_anti")
    replay = ChartReplay(pages.join(F.broadcast(missing.select("extract_date").distinct()), "extract_date", "left_semi"))
    runs = standing_runs(replay.status).join(missing, key, "left_semi")
    usable = (replay.snapshots().where("n_videos > 0").select("run_id", F.lit("ok").alias("status")).join(runs, "run_id"))
    fetched = f"{path}-pages"
    storage.replace_table(usable.select("run_id", *key, "status"), fetched)
    usable = storage.read_parquet(spark, fetched)
    storage.write_documents(day_documents(replay, usable), targets.raw)

    source = (F.when(F.col("document"), "document").when(F.col("fetched"), "pages").otherwise("none"))
    found = (gaps.join(storage.read_parquet(spark, landed).withColumn("document", F.lit(True)), key, "left")
             .join(usable.select(*key, F.lit(True).alias("fetched")), key, "left").select(*key, source.alias("source")))
    rows = _landed(spark, targets, gaps).select("country_code", F.date_format("extract_date", "yyyy-MM-dd").alias("extract_date"),
                                                F.posexplode("videos").alias("pos", "v")).select(*fact_columns())
    loaded = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("rows_loaded"))
    report = f"{path}-report"
    storage.replace_table(found.join(loaded, key, "left").select(
        *key, "source", F.coalesce("rows_loaded", F.lit(0)).alias("rows_loaded")), report)
    storage.replace_fact_slices(rows, targets.facts)
    rebuild_summaries(spark, storage.read_facts(spark, targets.facts), targets)
    return storage.read_parquet(spark, report)


# Reference SQL (DuckDB): chains followed with a recursive query.

_REGIONS_SQL = """reg as (select list_pos, enabled, added_on, nullif(upper(regexp_replace(region_code, '^\\s+|\\s+$', '', 'g')), '') as code
        from chart_regions),
wanted as (select code as country_code, added_on from reg r where code is not null and regexp_matches(code, '^[A-Z]{2}$')
           and enabled and not exists (select 1 from reg r2 where r2.code = r.code and r2.list_pos < r.list_pos)),
starts as (select run_id, region, extract_date, max(fetched_at) filter (where page_no = 0) as p0 from flagged
           where region <> '' group by all),
chosen as (select region as country_code, extract_date, arg_max(run_id, (p0 is not null, p0, run_id)) as run_id
           from starts group by all)"""

FETCH_AND_LAND_SQL = f"""with recursive {PAGE_STATUS_SQL.rsplit("bound as (", 1)[0]}
{_REGIONS_SQL},
answers as (select f.*, p.body from (select *, row_number() over (partition by run_id, page_token order by fetched_at, page_id) as r
            from flagged) f join chart_pages p using (page_id) where r = 1),
days as (select distinct extract_date from chart_pages),
asked as (
  select d.extract_date, w.country_code, c.run_id, 0 as seq, cast(null as varchar) as page_token, a.http_status,
         coalesce(a.ok, false) as ok, a.body, a.failure, a.has_next, a.next_token, cast([] as varchar[]) as sent, a.page_id
  from days d cross join wanted w left join chosen c using (country_code, extract_date)
  left join answers a on a.run_id = c.run_id and a.page_token is null
  union all
  select q.extract_date, q.country_code, q.run_id, q.seq + 1, q.next_token, a.http_status, coalesce(a.ok, false), a.body, a.failure,
         a.has_next, a.next_token, list_append(q.sent, q.next_token), a.page_id
  from asked q left join answers a on a.run_id = q.run_id and a.page_token = q.next_token
  where q.page_id is not null and q.failure is null and q.has_next and not list_contains(q.sent, q.next_token))
select extract_date, country_code, seq, page_token, http_status, ok, body from asked"""

BACKFILL_GAPS_SQL = f"""with recursive {PAGE_STATUS_SQL}, {RUN_OUTCOME_SQL},
{_REGIONS_SQL},
docs as (select *, case when regexp_matches(extract_date, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') then try_cast(extract_date as date) end as day
         from snapshots),
span as (select min(d) as lo, max(d) as hi from (select extract_date as d from trend_facts union all select day from docs
         union all select extract_date from chart_pages)),
charts as (select distinct country_code, cast(unnest(generate_series(greatest(added_on, lo), hi, interval 1 day)) as date) as extract_date
           from wanted, span),
gaps as (select * from charts anti join trend_facts using (country_code, extract_date)),
best as (select path, arg_max(len(videos), (landed_at, doc_id)) as n from snapshots where len(videos) > 0 group by path),
ids as (select run_id, sum(coalesce(len(ids), 0)) as n from chain group by run_id),
fetched as (select c.country_code, c.extract_date, i.n from chosen c join outcome o using (run_id) join ids i using (run_id)
            where o.reason is null and i.n > 0)
select g.country_code, g.extract_date, case when b.n is not null then 'document' when f.n is not null then 'pages' else 'none' end as source,
  cast(coalesce(b.n, f.n, 0) as bigint) as rows_loaded
from gaps g left join best b on b.path = strftime(g.extract_date, '%Y-%m-%d') || '/' || g.country_code || '.json'
left join fetched f using (country_code, extract_date)"""
