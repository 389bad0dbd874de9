"""Validation of inputs before they are used: region list and fetched pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendline.functions.casts import strip_space
from trendline.sources.pages import PAGE_STATUS_DDL, is_json_object, page_failure

OK, BLANK, MALFORMED, DUPLICATE = "ok", "blank", "malformed", "duplicate"


def region_list_validation(regions: DataFrame) -> DataFrame:
    """Status of every configured region row: ok, blank, malformed or duplicate.

    The list is small and fixed, but the check is still a plain window over
    the normalised code: the first well-formed row of a code keeps it.
    """
    code = F.upper(strip_space(F.col("region_code")))
    base = regions.select("list_pos", "region_code", F.when(code != "", code).alias("code"), "enabled")
    well_formed = F.col("code").rlike("^[A-Z]{2}$")
    # Rows sharing a code share its form, so ranking within the code is enough.
    ranked = base.withColumn("rank_ok", F.when(well_formed, F.row_number().over(
        Window.partitionBy("code").orderBy("list_pos"))))
    status = (F.when(F.col("code").isNull(), F.lit(BLANK))
              .when(~well_formed, F.lit(MALFORMED))
              .when(F.col("rank_ok") > 1, F.lit(DUPLICATE))
              .otherwise(F.lit(OK)))
    return ranked.select("list_pos", "region_code", "code", "enabled", status.alias("status"))


def fetchable_regions(regions: DataFrame) -> DataFrame:
    """Normalised codes of enabled regions that passed validation; only these are fetched."""
    v = region_list_validation(regions)
    return v.where((F.col("status") == OK) & F.col("enabled")).select(
        F.col("code").alias("country_code"), "list_pos")


def quarantine_bad_pages(pages: DataFrame) -> DataFrame:
    """Every unusable or repeated fetched page with its reason.

    A page repeats when an earlier fetch of the same run, page number and
    identical body exists.  Bodies are checked and reduced to a SHA-256
    digest before any shuffle.  The first fetch of each group of copies is an
    aggregate (combined map-side, so a page fetched very many times stays
    cheap) joined back to the pages.
    """
    is_object = is_json_object(F.col("body"))
    has_items = is_object & F.from_json("body", PAGE_STATUS_DDL).getField("items").isNotNull()
    failure = page_failure(F.col("http_status"), F.col("ok"), is_object, has_items)
    p = pages.select("page_id", "run_id", "page_no", "fetched_at", failure.alias("failure"),
                     F.col("body").isNull().alias("no_body"), F.sha2(F.coalesce("body", F.lit("")), 256).alias("digest"))
    keys = ["run_id", "page_no", "no_body", "digest"]
    first = p.groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(
        F.min(F.struct("fetched_at", "page_id")).alias("first"))
    on = F.lit(True)
    for k in keys:
        on = on & F.col(k).eqNullSafe(F.col(f"_{k}"))
    j = p.join(first, on)
    repeat = F.struct("fetched_at", "page_id") != F.col("first")
    reason = F.coalesce(F.col("failure"), F.when(repeat, F.lit("repeat")))
    return (j.select("page_id", "run_id", "page_no", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def quarantine(pages: DataFrame, side_table: str) -> DataFrame:
    """Write the bad pages with their reason to ``side_table``; return the good pages.

    Chains are replayed from all pages, not from these, as a failed page is
    what ends a chain.
    """
    quarantine_bad_pages(pages).write.mode("append").parquet(side_table)
    bad = pages.sparkSession.read.parquet(side_table).select("page_id")
    return pages.join(bad, "page_id", "left_anti")


# Reference SQL (DuckDB).

REGION_LIST_VALIDATION_SQL = """with b as (
  select list_pos, region_code, nullif(upper(regexp_replace(region_code, '^\\s+|\\s+$', '', 'g')), '') as code, enabled
  from chart_regions)
select list_pos, region_code, code, enabled,
  case when code is null then 'blank' when not regexp_matches(code, '^[A-Z]{2}$') then 'malformed'
       when exists (select 1 from b b2 where b2.code = b.code and b2.list_pos < b.list_pos) then 'duplicate'
       else 'ok' end as status
from b"""

QUARANTINE_BAD_PAGES_SQL = """with s as (
  select page_id, run_id, page_no, fetched_at, body, http_status, ok,
    coalesce(try(json_valid(body) and json_type(body) = 'OBJECT'), false) as is_obj from chart_pages),
f as (select *, case when http_status is null then 'no_response' when not coalesce(ok, false) or http_status <> 200
      then 'http_error' when not is_obj then 'bad_json' when json_type(body, '$.items') is distinct from 'ARRAY'
      then 'no_items' end as failure from s),
r as (select *, exists (select 1 from s s2 where s2.run_id = f.run_id and s2.page_no = f.page_no
        and s2.body is not distinct from f.body and (s2.fetched_at, s2.page_id) < (f.fetched_at, f.page_id)) as is_repeat
      from f)
select page_id, run_id, page_no, coalesce(failure, case when is_repeat then 'repeat' end) as reason from r
where coalesce(failure, case when is_repeat then 'repeat' end) is not null"""
