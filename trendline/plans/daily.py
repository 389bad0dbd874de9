"""The daily jobs: extract, transform, aggregate, and the whole daily run.

Every job is a sequence of Spark actions in one application; each step
starts only after the previous one committed, and every load is idempotent:

* extract lands one document per region (dynamic overwrite per day and region);
* the load replaces whole (extract_date, country_code) slices of the fact table,
  and a failed or missing fetch leaves its slice untouched;
* the summaries are rebuilt from the whole fact table and replace their tables.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendline.operators import summaries
from trendline.operators.transform import fact_columns
from trendline.plans.extract import ChartReplay, day_documents, extract_day
from trendline.sources import storage
from trendline.sources.snapshots import chosen_versions, elements, slice_date


@dataclass(frozen=True)
class Targets:
    """Where the daily run keeps its data, all under one shared root."""

    root: str

    @property
    def raw(self) -> str:
        return f"{self.root}/raw"

    @property
    def facts(self) -> str:
        return f"{self.root}/facts"

    @property
    def channel_summary(self) -> str:
        return f"{self.root}/youtubers_trends_stats"

    @property
    def country_summary(self) -> str:
        return f"{self.root}/countries_stats"

    @property
    def reports(self) -> str:
        return f"{self.root}/reports"

    def report(self, name: str) -> str:
        """A fresh folder for one invocation's report, so earlier results stay readable."""
        return f"{self.reports}/{name}-{uuid.uuid4().hex[:12]}"


def rebuild_summaries(spark: SparkSession, facts: DataFrame, targets: Targets) -> DataFrame:
    """Rebuild both summaries from the whole fact table and replace both tables.

    Both come from one grouping-sets pass over the three needed columns; the
    result is staged once and then split into the two tables.
    """
    both = summaries.both_summaries(facts)
    staged = targets.report("summaries")
    storage.replace_table(both, staged)
    both = storage.read_parquet(spark, staged)
    channel = both.where(F.col("level") == "channel").select("channel_name", *summaries.CHANNEL_MEASURES)
    country = both.where(F.col("level") == "country").select("country_code", *summaries.MEASURES)
    storage.replace_table(channel, targets.channel_summary)
    storage.replace_table(country, targets.country_summary)
    return both


def aggregate_stats(spark: SparkSession, facts: DataFrame, targets: Targets) -> DataFrame:
    """The daily aggregate: both summaries rebuilt and replaced; returns them by level."""
    return rebuild_summaries(spark, facts, targets)


def land_day(spark: SparkSession, pages: DataFrame, regions: DataFrame, run_date: str,
             targets: Targets) -> DataFrame:
    """The daily extract: one document per fetchable region with a run, landed.

    Returns the per-region report (country_code, extract_date, run_id,
    n_videos, status), staged so later steps read a fixed copy.
    """
    replay = ChartReplay(pages.where(F.col("extract_date") == F.lit(run_date).cast("date")))
    report = extract_day(replay, regions, run_date)
    report_path = targets.report(f"extract-{run_date}")
    storage.replace_table(report, report_path)
    report = storage.read_parquet(spark, report_path)
    docs = day_documents(replay, report)
    storage.write_documents(docs.select("country_code", "extract_date", "videos"), targets.raw)
    return report


def transform_landed_day(spark: SparkSession, targets: Targets, run_date: str) -> DataFrame:
    """Fact rows of one day's landed documents (explicit schema; empty day gives no rows)."""
    docs = storage.read_documents(spark, targets.raw, run_date)
    return docs.select("country_code", "extract_date", F.posexplode("videos").alias("pos", "v")).select(
        *fact_columns())


def daily_run(spark: SparkSession, pages: DataFrame, regions: DataFrame, facts: DataFrame,
              run_date: str, targets: Targets) -> DataFrame:
    """Extract, land, replace the day's loaded slices, rebuild both summaries.

    ``facts`` is the current fact table; it is first stored under the
    targets (partitioned by day and region) unless it already lives there.
    Returns one row per region: country_code, run_id, status, rows_loaded,
    rows_replaced.
    """
    report = land_day(spark, pages, regions, run_date, targets)
    day = F.lit(run_date).cast("date")
    before = facts.where(F.col("extract_date") == day).groupBy("country_code").agg(
        F.count(F.lit(1)).alias("rows_replaced"))
    new_rows = transform_landed_day(spark, targets, run_date)
    ok_regions = report.where(F.col("status") == "ok").select("country_code")
    load = new_rows.join(ok_regions, "country_code", "left_semi")
    loaded = load.groupBy("country_code").agg(F.count(F.lit(1)).alias("rows_loaded"))
    out = (report.join(before, "country_code", "left").join(loaded, "country_code", "left")
           .select("country_code", "run_id", "status",
                   F.when(F.col("status") == "ok", F.coalesce("rows_loaded", F.lit(0))).otherwise(F.lit(0))
                   .cast("bigint").alias("rows_loaded"),
                   F.coalesce("rows_replaced", F.lit(0)).cast("bigint").alias("rows_replaced")))
    out_path = targets.report(f"daily-{run_date}")
    storage.replace_table(out, out_path)
    storage.replace_fact_slices(load, targets.facts)
    # A region whose fetch succeeded without videos replaces its slice with nothing.
    emptied = storage.read_parquet(spark, out_path).where("status = 'ok' and rows_loaded = 0 and rows_replaced > 0")
    for row in emptied.collect():  # at most one per configured region
        storage.empty_fact_slice(spark, targets.facts, run_date, row["country_code"])
    rebuild_summaries(spark, storage.read_facts(spark, targets.facts), targets)
    return storage.read_parquet(spark, out_path)


def usable_fact_rows(snaps: DataFrame) -> DataFrame:
    """Fact rows of each path's latest non-empty version."""
    chosen = chosen_versions(snaps, usable_only=True)
    return elements(chosen, "country_code", "extract_date").select(*fact_columns())


def merge_fact_slices(spark: SparkSession, snaps: DataFrame, facts_path: str) -> DataFrame:
    """Upsert landed documents into the stored fact table, slice by slice.

    Slices named by a usable landed path are replaced whole with that path's
    chosen version; every other slice is left as it was and not rewritten.
    """
    rows = usable_fact_rows(snaps)
    storage.replace_fact_slices(rows, facts_path)
    return storage.read_facts(spark, facts_path)


def fact_partition_write(spark: SparkSession, facts: DataFrame, path: str) -> DataFrame:
    """Store the fact table partitioned by day and region; report rows per slice written."""
    storage.write_facts(facts, path)
    return storage.read_facts(spark, path).groupBy(
        "extract_date", "country_code").agg(F.count(F.lit(1)).alias("rows"))


# Reference SQL (DuckDB) ----------------------------------------------------------------

def _fact_select_sql() -> str:
    """The 25 fact columns of the reference flatten, as a select list over ``el``."""
    from trendline.operators import transform as t
    return t.FLATTEN_TRENDS_SQL.split("select doc_id, pos, ", 1)[1].rsplit("from el", 1)[0]


def _flatten_chosen_sql() -> str:
    from trendline.operators import transform as t
    return f"""with {t.CHOSEN_CTE},
el as (select doc_id, path, landed_at, country_code, extract_date, unnest(videos) as v from chosen)
select {_fact_select_sql()} from el"""


USABLE_FACT_ROWS_SQL = _flatten_chosen_sql()

MERGE_FACT_SLICES_SQL = f"""with new_rows as ({USABLE_FACT_ROWS_SQL}),
slices as (select distinct extract_date, country_code from new_rows)
select * from trend_facts f where not exists (select 1 from slices s where s.extract_date is not distinct from f.extract_date
  and s.country_code is not distinct from f.country_code)
union all select * from new_rows"""

FACT_PARTITION_WRITE_SQL = """select extract_date, country_code, count(*) as rows from trend_facts group by all"""

TRANSFORM_DAY_SQL = f"""with run as (select strftime(max(case when regexp_matches(extract_date, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
    then try_cast(extract_date as date) end), '%Y-%m-%d') as d from snapshots),
latest as (select * from (select s.*, row_number() over (partition by path order by landed_at desc, doc_id desc) as r
    from snapshots s, run where starts_with(s.path, run.d || '/')) where r = 1),
el as (select doc_id, path, landed_at, country_code, extract_date, unnest(videos) as v from latest)
select {_fact_select_sql()} from el"""


def _daily_run_sql() -> str:
    from trendline.plans.extract import EXTRACT_DAY_SQL
    return f"""with rep as ({EXTRACT_DAY_SQL}),
held as (select country_code, count(*) as n from trend_facts where extract_date = (select max(extract_date) from chart_pages)
         group by all)
select rep.country_code, rep.run_id, rep.status,
  cast(case when rep.status = 'ok' then rep.n_videos else 0 end as bigint) as rows_loaded,
  cast(coalesce(held.n, 0) as bigint) as rows_replaced
from rep left join held using (country_code)"""


DAILY_RUN_SQL = _daily_run_sql()


def _latest_day_cte() -> str:
    return """run as (select strftime(max(case when regexp_matches(extract_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
    then try_cast(extract_date as date) end), '%Y-%m-%d') as d from snapshots)"""


SNAPSHOT_SCAN_SQL = f"""with {_latest_day_cte()},
latest as (select * from (select s.*, row_number() over (partition by path order by landed_at desc, doc_id desc) as r
    from snapshots s) where r = 1)
select country_code, extract_date, videos from latest, run where latest.extract_date = run.d"""

FACT_APPEND_SQL = f"""select * from ({TRANSFORM_DAY_SQL}) union all select * from ({TRANSFORM_DAY_SQL})"""
