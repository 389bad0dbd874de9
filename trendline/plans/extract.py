"""Daily extract: fetched pages to one landed country document per region.

The extract replays each run's page chain (:mod:`trendline.sources.pages`),
assembles the run's snapshot in chain order, empties it when the chain failed,
picks the run that stands for each configured region on the run date and
lands its document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendline.operators.quality import fetchable_regions
from trendline.schemas import VIDEO_FIELDS, VIDEO_RECORD
from trendline.sources import pages as pg


def _no_ids():
    return F.array().cast("array<string>")


class ChartReplay:
    """Page status, chains and run outcomes of one set of fetched pages.

    The chain is computed once per replay, as it takes several Spark jobs, and
    reused by every product built from it.
    """

    def __init__(self, pages: DataFrame):
        self.pages = pages
        self.status = pg.page_status(pages)
        self._chain = None
        self._outcomes = None

    @property
    def chain(self) -> DataFrame:
        if self._chain is None:
            self._chain = pg.chain_pages(self.status)
        return self._chain

    @property
    def outcomes(self) -> DataFrame:
        if self._outcomes is None:
            self._outcomes = pg.run_outcomes(self.status, self.chain)
        return self._outcomes

    def chart_scan(self) -> DataFrame:
        """One row per chain page: its place, page, status, item count and next flag."""
        return self.chain.select("run_id", "seq", "page_id", "page_no", "ok", "items", "has_next")

    def snapshots(self) -> DataFrame:
        """One row per non-blank run: its chart's video ids in chain order, empty if it failed."""
        ids = self.chain.where(F.col("failure").isNull()).groupBy("run_id").agg(
            F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("seq", F.coalesce("ids", _no_ids()).alias("ids")))),
                                  lambda x: x["ids"])).alias("ids"))
        runs = self.outcomes.where(F.col("region") != "")
        j = runs.join(ids, "run_id", "left")
        video_ids = F.when(F.col("outcome") == "ok", F.coalesce("ids", _no_ids())).otherwise(_no_ids())
        return j.select("run_id", F.col("region").alias("country_code"), "extract_date",
                        F.size(video_ids).cast("int").alias("n_videos"), video_ids.alias("video_ids"))

    def failed_runs(self) -> DataFrame:
        """Runs whose snapshot ends up empty, with the failing place and reason."""
        return self.outcomes.where(F.col("outcome") == "failed").select(
            "run_id", "country_code", "extract_date", "failed_seq", "reason")

    def items(self) -> DataFrame:
        """Every item of the chain pages that have an items array, as a flat video record."""
        chain = self.chain.where(F.col("items").isNotNull()).select("run_id", "seq", "page_id")
        bodies = self.pages.join(chain.select("page_id"), "page_id", "left_semi").select("page_id", "body")
        return chain.join(pg.parse_items(bodies), "page_id").select("run_id", "seq", "item_pos", *VIDEO_FIELDS)

    def duplicate_items(self) -> DataFrame:
        """Video ids listed more than once in a run's non-empty snapshot."""
        snaps = self.snapshots().where(F.col("n_videos") > 0)
        el = snaps.select("run_id", F.posexplode("video_ids").alias("pos", "video_id")).where(
            F.col("video_id").isNotNull())
        return el.groupBy("run_id", "video_id").agg(F.count(F.lit(1)).alias("n"),
                                                    F.min("pos").cast("int").alias("first_pos")).where(
            F.col("n") > 1)


def latest_run_per_region_day(status: DataFrame) -> DataFrame:
    """The run standing for each (region, day): the latest start, ties larger run id."""
    per_run = status.where(F.col("region") != "").groupBy("run_id", "region", "extract_date").agg(
        F.min(F.when(F.col("page_no") == 0, F.col("fetched_at"))).alias("p0"),
        F.min("fetched_at").alias("any"))
    start = F.coalesce("p0", "any")
    return per_run.groupBy(F.col("region").alias("country_code"), "extract_date").agg(
        F.max_by("run_id", F.struct(start, F.col("run_id"))).alias("run_id"),
        F.count_distinct("run_id").alias("n_runs"))


def standing_runs(status: DataFrame) -> DataFrame:
    """Per region and day the run whose document stands: first page fetched last, ties larger run id."""
    per_run = status.where(F.col("region") != "").groupBy("run_id", "region", "extract_date").agg(
        F.max(F.when(F.col("page_no") == 0, F.col("fetched_at"))).alias("p0"))
    return per_run.groupBy(F.col("region").alias("country_code"), "extract_date").agg(
        F.max_by("run_id", F.struct(F.col("p0").isNotNull(), F.col("p0"), F.col("run_id"))).alias("run_id"))


def extract_day(replay: ChartReplay, regions: DataFrame, run_date: str) -> DataFrame:
    """Status of each fetchable region on ``run_date``: ok, failed or missing.

    Columns: country_code, extract_date, run_id, n_videos, status.
    """
    wanted = fetchable_regions(regions).select("country_code").distinct()
    chosen = standing_runs(replay.status.where(F.col("extract_date") == F.lit(run_date).cast("date"))).drop("extract_date")
    snaps = replay.snapshots().select("run_id", "n_videos")
    outcome = replay.outcomes.select("run_id", "outcome")
    j = wanted.join(chosen, "country_code", "left").join(snaps, "run_id", "left").join(outcome, "run_id", "left")
    status = (F.when(F.col("run_id").isNull(), F.lit("missing"))
              .when(F.col("outcome") == "ok", F.lit("ok")).otherwise(F.lit("failed")))
    return j.select("country_code", F.lit(run_date).cast("date").alias("extract_date"), "run_id",
                    F.coalesce("n_videos", F.lit(0)).cast("int").alias("n_videos"), status.alias("status"))


def day_documents(replay: ChartReplay, report: DataFrame) -> DataFrame:
    """The documents to land for a day: one per region that has a run.

    Columns: country_code, extract_date (text), videos (26-field records in
    chain order, empty when the fetch failed), status.
    """
    landed = report.where(F.col("status") != "missing")
    items = replay.items().join(landed.where(F.col("status") == "ok").select("run_id"), "run_id", "left_semi")
    records = items.groupBy("run_id").agg(
        F.array_sort(F.collect_list(F.struct("seq", "item_pos", F.struct(*VIDEO_FIELDS).alias("v")))).alias("r"))
    j = landed.join(records, "run_id", "left")
    no_videos = F.array().cast(T.ArrayType(VIDEO_RECORD))
    videos = F.when(F.col("status") == "ok", F.transform("r", lambda x: x["v"]))
    return j.select("country_code", F.date_format("extract_date", "yyyy-MM-dd").alias("extract_date"),
                    F.coalesce(videos, no_videos).alias("videos"), "status", "run_id")


# Reference SQL (DuckDB): the chain replayed with a recursive query.

PAGE_STATUS_SQL = """
status as (
  select run_id, page_id, page_no, page_token, fetched_at, http_status, ok, country_code, extract_date,
    regexp_replace(country_code, '^\\s+|\\s+$', '', 'g') as region,
    coalesce(try(json_valid(body) and json_type(body) = 'OBJECT'), false) as is_obj,
    case when coalesce(try(json_valid(body) and json_type(body) = 'OBJECT'), false)
         and json_type(body, '$.items') = 'ARRAY' then cast(json_array_length(body, '$.items') as integer) end as items,
    case when coalesce(try(json_valid(body) and json_type(body) = 'OBJECT'), false)
         then json_extract_string(body, '$.nextPageToken') end as next_token,
    case when coalesce(try(json_valid(body) and json_type(body) = 'OBJECT'), false) and json_type(body, '$.items') = 'ARRAY'
         then json_extract_string(body, '$.items[*].id') end as ids
  from chart_pages),
flagged as (
  select *, coalesce(next_token, '') <> '' as has_next,
    case when http_status is null then 'no_response' when not coalesce(ok, false) or http_status <> 200 then 'http_error'
         when not is_obj then 'bad_json' when items is null then 'no_items' end as failure
  from status),
req as (
  select * from (select *, page_token is null as is_first, coalesce(page_token, '') as token,
    row_number() over (partition by run_id, page_token is null, coalesce(page_token, '') order by fetched_at, page_id) as r
    from flagged where region <> '') where r = 1),
bound as (select run_id, count(*) as bound from req group by run_id),
chain as (
  select req.run_id, 0 as seq, req.page_id, req.page_no, req.ok, req.items, req.has_next, req.failure, req.next_token,
         req.ids, b.bound
  from req join bound b using (run_id) where req.is_first
  union all
  select c.run_id, c.seq + 1, q.page_id, q.page_no, q.ok, q.items, q.has_next, q.failure, q.next_token, q.ids, c.bound
  from chain c join req q on q.run_id = c.run_id and not q.is_first and q.token = c.next_token
  where c.failure is null and c.has_next and c.seq + 1 < c.bound)
"""

CHART_SCAN_SQL = f"""with recursive {PAGE_STATUS_SQL}
select run_id, cast(seq as integer) as seq, page_id, page_no, ok, items, has_next from chain"""

RUN_OUTCOME_SQL = """
runs as (select run_id, arg_min(country_code, (page_no, fetched_at, page_id)) as country_code,
                arg_min(region, (page_no, fetched_at, page_id)) as region,
                arg_min(extract_date, (page_no, fetched_at, page_id)) as extract_date from flagged group by run_id),
last as (select run_id, arg_max(seq, seq) as seq, arg_max(failure, seq) as failure, arg_max(has_next, seq) as has_next
         from chain group by run_id),
outcome as (
  select r.run_id, r.country_code, r.region, r.extract_date,
    case when r.region = '' then 'blank_region' when l.run_id is null then 'missing_page'
         when l.failure is not null then l.failure when l.has_next then 'missing_page' end as reason,
    case when r.region = '' then 0 when l.run_id is null then 0 when l.failure is not null then l.seq
         when l.has_next then l.seq + 1 end as failed_seq
  from runs r left join last l using (run_id))
"""

FAILED_REGIONS_SQL = f"""with recursive {PAGE_STATUS_SQL}, {RUN_OUTCOME_SQL}
select run_id, country_code, extract_date, cast(failed_seq as integer) as failed_seq, reason from outcome
where reason is not null"""

ASSEMBLE_SNAPSHOTS_SQL = f"""with recursive {PAGE_STATUS_SQL}, {RUN_OUTCOME_SQL},
ids as (select run_id, flatten(list(coalesce(ids, []) order by seq)) as ids from chain group by run_id)
select o.run_id, o.region as country_code, o.extract_date,
  cast(len(case when o.reason is null then coalesce(i.ids, []) else [] end) as integer) as n_videos,
  case when o.reason is null then coalesce(i.ids, []) else cast([] as varchar[]) end as video_ids
from outcome o left join ids i using (run_id) where o.region <> ''"""

DUPLICATE_ITEMS_WITHIN_CHART_SQL = f"""with snaps as ({ASSEMBLE_SNAPSHOTS_SQL}),
el as (select run_id, generate_subscripts(video_ids, 1) - 1 as pos, unnest(video_ids) as video_id from snaps)
select run_id, video_id, count(*) as n, cast(min(pos) as integer) as first_pos from el
where video_id is not null group by all having count(*) > 1"""

LATEST_RUN_PER_REGION_DAY_SQL = """with p as (
  select run_id, regexp_replace(country_code, '^\\s+|\\s+$', '', 'g') as region, extract_date,
         min(fetched_at) filter (where page_no = 0) as p0, min(fetched_at) as first_fetch
  from chart_pages group by all)
select region as country_code, extract_date, arg_max(run_id, (coalesce(p0, first_fetch), run_id)) as run_id,
       count(distinct run_id) as n_runs
from p where region <> '' group by all"""

EXTRACT_DAY_SQL = f"""with recursive {PAGE_STATUS_SQL}, {RUN_OUTCOME_SQL},
run_day as (select max(extract_date) as d from chart_pages),
reg as (select list_pos, enabled, nullif(upper(regexp_replace(region_code, '^\\s+|\\s+$', '', 'g')), '') as code
        from chart_regions),
wanted as (select distinct code as country_code from reg r where code is not null and regexp_matches(code, '^[A-Z]{{2}}$')
           and enabled and not exists (select 1 from reg r2 where r2.code = r.code and r2.list_pos < r.list_pos)),
per_run as (select run_id, region, max(fetched_at) filter (where page_no = 0) as p0 from flagged, run_day
            where extract_date = run_day.d and region <> '' group by all),
chosen as (select region as country_code, arg_max(run_id, (p0 is not null, p0, run_id)) as run_id from per_run group by all),
ids as (select run_id, flatten(list(coalesce(ids, []) order by seq)) as ids from chain group by run_id)
select w.country_code, (select d from run_day) as extract_date, c.run_id,
  cast(case when o.reason is null then coalesce(len(i.ids), 0) else 0 end as integer) as n_videos,
  case when c.run_id is null then 'missing' when o.reason is null then 'ok' else 'failed' end as status
from wanted w left join chosen c using (country_code) left join outcome o on o.run_id = c.run_id
left join ids i on i.run_id = c.run_id"""


def fetch_health(replay: ChartReplay) -> DataFrame:
    """Per region and chart day: runs, pages, repeated fetches, failed runs and the standing run's fetch time.

    A repeated fetch is a page whose run, page number and body equal an
    earlier fetch.  The standing run is the one with the latest first-page
    fetch (ties larger run id); fetch_seconds spans its first to last page.
    """
    st = replay.status.where(F.col("region") != "")
    pages = st.groupBy("region", "extract_date").agg(
        F.count_distinct("run_id").alias("runs"), F.count(F.lit(1)).alias("pages"))
    body_key = replay.pages.select("page_id", F.md5(F.coalesce("body", F.lit(""))).alias("digest"))
    copies = (st.join(body_key, "page_id").groupBy("region", "extract_date", "run_id", "page_no", "digest")
              .agg(F.count(F.lit(1)).alias("n")).groupBy("region", "extract_date")
              .agg(F.sum(F.col("n") - 1).alias("repeated_pages")))
    failed = (replay.outcomes.where((F.col("region") != "") & (F.col("outcome") == "failed"))
              .groupBy("region", "extract_date").agg(F.count(F.lit(1)).alias("failed_runs")))
    per_run = st.groupBy("run_id", "region", "extract_date").agg(
        F.max(F.when(F.col("page_no") == 0, F.col("fetched_at"))).alias("p0"),
        F.min("fetched_at").alias("t0"), F.max("fetched_at").alias("t1"))
    standing = per_run.groupBy("region", "extract_date").agg(
        F.max_by(F.struct("t0", "t1"), F.struct(F.col("p0").isNotNull(), F.col("p0"), F.col("run_id"))).alias("s"))
    out = (pages.join(copies, ["region", "extract_date"], "left").join(failed, ["region", "extract_date"], "left")
           .join(standing, ["region", "extract_date"], "left"))
    span = (F.unix_micros(F.col("s.t1")) - F.unix_micros(F.col("s.t0"))).cast("double") / 1e6
    return out.select(
        F.col("region").alias("country_code"), "extract_date", "runs", "pages",
        F.coalesce("repeated_pages", F.lit(0)).cast("bigint").alias("repeated_pages"),
        F.coalesce("failed_runs", F.lit(0)).cast("bigint").alias("failed_runs"),
        span.alias("fetch_seconds"))


FETCH_HEALTH_SQL = f"""with recursive {PAGE_STATUS_SQL}, {RUN_OUTCOME_SQL},
st as (select f.*, md5(coalesce(p.body, '')) as digest from flagged f join chart_pages p using (page_id) where f.region <> ''),
pages as (select region, extract_date, count(distinct run_id) as runs, count(*) as pages from st group by all),
copies as (select region, extract_date, sum(n - 1) as repeated_pages from
           (select region, extract_date, run_id, page_no, digest, count(*) as n from st group by all) group by all),
failed as (select region, extract_date, count(*) as failed_runs from outcome where region <> '' and reason is not null
           group by all),
per_run as (select run_id, region, extract_date, max(fetched_at) filter (where page_no = 0) as p0, min(fetched_at) as t0,
            max(fetched_at) as t1 from st group by all),
standing as (select region, extract_date, arg_max((t0, t1), (p0 is not null, p0, run_id)) as s from per_run group by all)
select p.region as country_code, p.extract_date, p.runs, p.pages, cast(coalesce(c.repeated_pages, 0) as bigint) as repeated_pages,
  cast(coalesce(f.failed_runs, 0) as bigint) as failed_runs,
  (epoch_us(s.s[2]) - epoch_us(s.s[1])) / 1e6 as fetch_seconds
from pages p left join copies c using (region, extract_date) left join failed f using (region, extract_date)
left join standing s using (region, extract_date)"""
