"""From landed elements to typed fact rows, and shaping of the fact table.

The transform is a single narrow projection after ``posexplode``: no shuffle,
no Python, every cast total (bad text becomes null, never an error).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendline.functions.casts import (counter_from_text, date_from_text, instant_from_iso, int_in_range,
                                       utc_date)
from trendline.functions.duration import duration_bucket, duration_compat, duration_exact, duration_seconds
from trendline.schemas import DECLARED_TABLE, FACT_COLUMNS
from trendline.sources.snapshots import chosen_versions, elements, n_elements, slice_date


def fact_columns(country_code="country_code", extract_date="extract_date", v="v") -> list:
    """The 25 fact columns, in load order, from a document's columns and one element ``v``."""
    def e(name: str):
        return F.col(f"{v}.{name}")

    return [
        F.col(country_code).alias("country_code"),
        date_from_text(F.col(extract_date)).alias("extract_date"),
        e("allowed_region").alias("allowed_regions"),
        e("blocked_region").alias("blocked_regions"),
        e("caption").alias("caption"),
        e("category_id").alias("category_id"),
        e("channel_id").alias("channel_id"),
        e("channel_name").alias("channel_name"),
        counter_from_text(e("comment")).alias("comment"),
        e("definition").alias("definition"),
        e("description").alias("description"),
        e("dimension").alias("image_dimension"),
        duration_compat(e("duration")).alias("video_duration"),
        e("license_status").alias("license_status"),
        counter_from_text(e("like")).alias("likes"),
        e("local_description").alias("local_description"),
        e("local_title").alias("local_title"),
        instant_from_iso(e("publish_time")).alias("publish_time"),
        e("tags").alias("tags"),
        int_in_range(e("thumbnail_height")).alias("thumbnail_height"),
        e("thumbnail_url").alias("thumbnail_url"),
        int_in_range(e("thumbnail_width")).alias("thumbnail_width"),
        e("title").alias("title"),
        e("video_id").alias("video_id"),
        counter_from_text(e("view")).alias("views"),
    ]


def explode_videos(snaps: DataFrame) -> DataFrame:
    """One row per element of every document version."""
    return elements(snaps, "country_code", "extract_date").select(
        "doc_id", "pos", "country_code", "extract_date", F.col("v.video_id").alias("video_id"))


def flatten_trends(snaps: DataFrame) -> DataFrame:
    """Every element of every version as a typed fact row, keyed by ``doc_id, pos``."""
    return elements(snaps, "country_code", "extract_date").select("doc_id", "pos", *fact_columns())


def to_fact_rows(snaps: DataFrame) -> DataFrame:
    """Fact rows (25 columns) of the given document versions."""
    return elements(snaps, "country_code", "extract_date").select(*fact_columns())


def typed_casts(snaps: DataFrame) -> DataFrame:
    """The typed fields of every element, with unparsable text as null."""
    return elements(snaps, "extract_date").select(
        "doc_id", "pos",
        date_from_text(F.col("extract_date")).alias("extract_date"),
        counter_from_text(F.col("v.view")).alias("views"),
        counter_from_text(F.col("v.like")).alias("likes"),
        counter_from_text(F.col("v.comment")).alias("comment"),
        int_in_range(F.col("v.thumbnail_width")).alias("thumbnail_width"),
        int_in_range(F.col("v.thumbnail_height")).alias("thumbnail_height"),
        F.col("v.license_status").alias("license_status"),
        instant_from_iso(F.col("v.publish_time")).alias("publish_time"),
    )


CAST_FIELDS = ["view", "like", "comment", "publish_time", "thumbnail_width", "thumbnail_height", "extract_date"]


def cast_failure_report(snaps: DataFrame) -> DataFrame:
    """Per raw field: present values, values that fail to type, distinct failing values.

    One global aggregate (always one row, so all seven fields are reported even
    with no elements), then unpivoted.
    """
    el = elements(snaps, "extract_date")
    raw = {
        "view": F.col("v.view"), "like": F.col("v.like"), "comment": F.col("v.comment"),
        "publish_time": F.col("v.publish_time"),
        "thumbnail_width": F.col("v.thumbnail_width"), "thumbnail_height": F.col("v.thumbnail_height"),
        "extract_date": F.col("extract_date"),
    }
    typed = {
        "view": counter_from_text(raw["view"]), "like": counter_from_text(raw["like"]),
        "comment": counter_from_text(raw["comment"]), "publish_time": instant_from_iso(raw["publish_time"]),
        "thumbnail_width": int_in_range(raw["thumbnail_width"]),
        "thumbnail_height": int_in_range(raw["thumbnail_height"]),
        "extract_date": date_from_text(raw["extract_date"]),
    }
    aggs = []
    for f in CAST_FIELDS:
        failed = raw[f].isNotNull() & typed[f].isNull()
        aggs += [F.count(raw[f]).alias(f"{f}__present"), F.count_if(failed).alias(f"{f}__failed"),
                 F.count_distinct(F.when(failed, raw[f].cast("string"))).alias(f"{f}__distinct")]
    one = el.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f"{f}__present").alias("present"),
                              F.col(f"{f}__failed").alias("failed"),
                              F.col(f"{f}__distinct").alias("distinct_failed")) for f in CAST_FIELDS])
    return one.select(F.inline(rows))


def duration_profile(snaps: DataFrame, mode: str) -> DataFrame:
    """One row per distinct duration text with its element count and its reading.

    The reading is computed once per distinct text, after the partial
    aggregation collapsed the elements.
    """
    counts = elements(snaps).groupBy(F.col("v.duration").alias("duration")).agg(F.count(F.lit(1)).alias("n"))
    d = F.col("duration")
    if mode == "compat":
        return counts.select("duration", duration_compat(d).alias("clock"), "n")
    if mode == "exact":
        return counts.select("duration", duration_exact(d).alias("clock"), "n")
    if mode == "seconds":
        return counts.select("duration", duration_seconds(d).alias("seconds"), "n")
    raise ValueError(f"unknown duration mode {mode!r}")


def duration_buckets(snaps: DataFrame) -> DataFrame:
    """Element counts per category and length class (exact seconds)."""
    el = elements(snaps).select(F.col("v.category_id").alias("category_id"), F.col("v.duration").alias("duration"))
    per_text = el.groupBy("category_id", "duration").agg(F.count(F.lit(1)).alias("n"))
    return (per_text.select("category_id", duration_bucket(duration_seconds(F.col("duration"))).alias("bucket"), "n")
            .groupBy("category_id", "bucket").agg(F.sum("n").alias("n")))


def conform_table(facts: DataFrame) -> DataFrame:
    """Fact rows shaped to the declared table: its order, lists as JSON text, unloaded columns null."""
    as_json = {"allowed_regions", "blocked_regions", "tags"}
    cols = []
    for field in DECLARED_TABLE.fields:
        if field.name in as_json:
            cols.append(F.to_json(F.col(field.name)).alias(field.name))
        elif field.name in FACT_COLUMNS:
            cols.append(F.col(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return facts.select(*cols)


DEFAULT_KEY = ["video_id", "country_code", "extract_date"]


def key_violations(facts: DataFrame, key: list[str] = DEFAULT_KEY) -> DataFrame:
    """Key values held by more than one row, or with a null part, with their row count."""
    any_null = F.lit(False)
    for k in key:
        any_null = any_null | F.col(k).isNull()
    return (facts.groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
            .where((F.col("n") > 1) | any_null))


def dedupe_fact_rows(facts: DataFrame) -> DataFrame:
    """Drop exact duplicate rows (all 25 columns equal, nulls equal)."""
    return facts.select(*FACT_COLUMNS).dropDuplicates()


def late_documents(snaps: DataFrame) -> DataFrame:
    """Documents that landed on a UTC day after their chart day."""
    d = slice_date(F.col("extract_date"))
    landed = utc_date(F.col("landed_at"))
    return (snaps.select("doc_id", "path", d.alias("extract_date"), "landed_at", landed.alias("landed_day"))
            .where(F.col("landed_day") > F.col("extract_date"))
            .select("doc_id", "path", "extract_date", "landed_at",
                    F.datediff("landed_day", "extract_date").cast("int").alias("days_late")))


def rewritten_documents(snaps: DataFrame) -> DataFrame:
    """Paths written more than once, first against last version."""
    order = F.struct("landed_at", "doc_id")
    ids = F.col("videos.video_id")
    per = snaps.groupBy("path").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min_by(F.struct("landed_at", n_elements().alias("n"), F.to_json(ids).alias("ids")), order).alias("first"),
        F.max_by(F.struct("landed_at", n_elements().alias("n"), F.to_json(ids).alias("ids")), order).alias("last"),
    ).where(F.col("versions") >= 2)
    return per.select(
        "path", "versions", F.col("first.landed_at").alias("first_landed"), F.col("last.landed_at").alias("last_landed"),
        F.col("first.n").alias("first_n_videos"), F.col("last.n").alias("last_n_videos"),
        (~F.col("first.ids").eqNullSafe(F.col("last.ids"))).alias("changed"))


def snapshot_json(snaps: DataFrame) -> DataFrame:
    """Object name and one-line JSON document of every landed version."""
    from trendline.sources.snapshots import document_json, object_key
    return snaps.select("doc_id", object_key(F.col("extract_date"), F.col("country_code")).alias("object_key"),
                        document_json(F.col("country_code"), F.col("extract_date"), F.col("videos")).alias("document"))


def day_documents(snaps: DataFrame, run_date: str) -> DataFrame:
    """The latest version of every path of one chart day, whatever it holds.

    The path prefix filter reaches the Parquet scan as a pushed predicate.
    """
    day = snaps.where(F.col("path").startswith(f"{run_date}/"))
    return chosen_versions(day, usable_only=False)


def transform_day(snaps: DataFrame, run_date: str) -> DataFrame:
    """Fact rows of one chart day's documents; empty documents give no rows."""
    return to_fact_rows(day_documents(snaps, run_date))


def load_reconciliation(snaps: DataFrame, facts: DataFrame) -> DataFrame:
    """Each slice's chosen document against the fact rows held for it."""
    chosen = chosen_versions(snaps.select("doc_id", "path", "landed_at", "country_code", "extract_date",
                                          F.col("videos")), usable_only=True)
    docs = chosen.select(slice_date(F.col("extract_date")).alias("extract_date"), "country_code",
                         n_elements().cast("bigint").alias("n")).groupBy("extract_date", "country_code").agg(
        F.sum("n").alias("snapshot_videos"))
    held = facts.groupBy("extract_date", "country_code").agg(F.count(F.lit(1)).alias("fact_rows"))
    both = docs.join(held, ["extract_date", "country_code"], "full_outer").select(
        "extract_date", "country_code",
        F.coalesce("snapshot_videos", F.lit(0)).cast("bigint").alias("snapshot_videos"),
        F.coalesce("fact_rows", F.lit(0)).cast("bigint").alias("fact_rows"))
    sv, fr = F.col("snapshot_videos"), F.col("fact_rows")
    status = (F.when((sv == fr) & (sv > 0), "match").when(fr == 0, "not_loaded")
              .when(sv == 0, "no_document").otherwise("mismatch"))
    return both.withColumn("status", status)


def chart_position_moves(snaps: DataFrame) -> DataFrame:
    """Chart position of each video against the previous calendar day, per region."""
    chosen = chosen_versions(snaps, usable_only=True)
    el = elements(chosen, "country_code", "extract_date").where(F.col("v.video_id").isNotNull())
    pos = el.groupBy(F.col("country_code"), slice_date(F.col("extract_date")).alias("extract_date"),
                     F.col("v.video_id").alias("video_id")).agg((F.min("pos") + 1).cast("int").alias("position"))
    prev = pos.select("country_code", F.date_add("extract_date", 1).alias("extract_date"), "video_id",
                      F.col("position").alias("prev_position"))
    return (pos.join(prev, ["country_code", "extract_date", "video_id"])
            .select("country_code", "extract_date", "video_id", "position", "prev_position",
                    (F.col("prev_position") - F.col("position")).cast("int").alias("move")))


# Reference SQL (DuckDB, over the tables as views) -----------------------------------

ELEMENTS_CTE = """
el as (select doc_id, path, landed_at, country_code, extract_date,
              cast(generate_subscripts(videos, 1) - 1 as integer) as pos, unnest(videos) as v from snapshots)
"""

COUNTER_SQL = ("case when regexp_matches(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), '^[+-]?[0-9]+$') "
               "then try_cast(regexp_replace({c}, '^\\s+|\\s+$', '', 'g') as bigint) end")
INSTANT_SQL = ("case when regexp_matches({c}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}"
               "(\\.[0-9]+)?(Z|[+-][0-9]{{2}}:[0-9]{{2}})$') then try_cast({c} as timestamptz) end")
DATE_SQL = "case when regexp_matches({c}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') then try_cast({c} as date) end"
INT_SQL = "case when {c} between -2147483648 and 2147483647 then cast({c} as integer) end"


def _compat_sql(c: str) -> str:
    t = f"string_split(regexp_replace(replace({c}, 'PT', ''), '[HMS]', ':', 'g'), ':')"
    k = f"len({t})"
    h = f"lpad(case when {k} >= 3 then {t}[1] else '0' end, 2, '0')"
    m = f"lpad(case when {k} >= 3 then {t}[2] when {k} = 2 then {t}[1] else '0' end, 2, '0')"
    s = f"lpad(case when {k} >= 3 then {t}[3] when {k} = 2 then {t}[2] else {t}[1] end, 2, '0')"
    return (f"(case when {c} is null then '00:00' when {s} = '00' then {h} || ':' || {m} "
            f"else {h} || ':' || {m} || ':' || {s} end)")


_EXACT = "'^P(?:([0-9]+)D)?(?:T(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+)S)?)?$'"


def _seconds_sql(c: str) -> str:
    def g(i):
        return f"coalesce(try_cast(nullif(regexp_extract({c}, {_EXACT}, {i}), '') as hugeint), 0)"
    return (f"(case when regexp_matches({c}, {_EXACT}) and regexp_matches({c}, '[0-9]') "
            f"then try_cast({g(1)} * 86400 + {g(2)} * 3600 + {g(3)} * 60 + {g(4)} as bigint) end)")


EXPLODE_VIDEOS_SQL = f"""with {ELEMENTS_CTE}
select doc_id, pos, country_code, extract_date, v.video_id as video_id from el"""

TYPED_CASTS_SQL = f"""with {ELEMENTS_CTE}
select doc_id, pos, {DATE_SQL.format(c='extract_date')} as extract_date,
  {COUNTER_SQL.format(c='v.view')} as views, {COUNTER_SQL.format(c='v."like"')} as likes,
  {COUNTER_SQL.format(c='v.comment')} as comment,
  {INT_SQL.format(c='v.thumbnail_width')} as thumbnail_width, {INT_SQL.format(c='v.thumbnail_height')} as thumbnail_height,
  v.license_status as license_status, {INSTANT_SQL.format(c='v.publish_time')} as publish_time
from el"""

FLATTEN_TRENDS_SQL = f"""with {ELEMENTS_CTE}
select doc_id, pos, country_code, {DATE_SQL.format(c='extract_date')} as extract_date,
  v.allowed_region as allowed_regions, v.blocked_region as blocked_regions, v.caption as caption,
  v.category_id as category_id, v.channel_id as channel_id, v.channel_name as channel_name,
  {COUNTER_SQL.format(c='v.comment')} as comment, v.definition as definition, v.description as description,
  v.dimension as image_dimension, {_compat_sql('v.duration')} as video_duration, v.license_status as license_status,
  {COUNTER_SQL.format(c='v."like"')} as likes, v.local_description as local_description, v.local_title as local_title,
  {INSTANT_SQL.format(c='v.publish_time')} as publish_time, v.tags as tags,
  {INT_SQL.format(c='v.thumbnail_height')} as thumbnail_height, v.thumbnail_url as thumbnail_url,
  {INT_SQL.format(c='v.thumbnail_width')} as thumbnail_width, v.title as title, v.video_id as video_id,
  {COUNTER_SQL.format(c='v.view')} as views
from el"""

DURATION_COMPAT_SQL = f"""with {ELEMENTS_CTE}, d as (select v.duration as duration, count(*) as n from el group by 1)
select duration, {_compat_sql('duration')} as clock, n from d"""

DURATION_SECONDS_SQL = f"""with {ELEMENTS_CTE}, d as (select v.duration as duration, count(*) as n from el group by 1)
select duration, {_seconds_sql('duration')} as seconds, n from d"""

DURATION_EXACT_SQL = f"""with s as ({DURATION_SECONDS_SQL})
select duration, case when seconds is not null then
  printf('%02d:%02d:%02d', seconds // 3600, (seconds % 3600) // 60, seconds % 60) end as clock, n from s"""

DURATION_BUCKETS_SQL = f"""with {ELEMENTS_CTE}, s as (select v.category_id as category_id, {_seconds_sql('v.duration')} as sec from el)
select category_id, case when sec is null then 'unknown' when sec < 60 then 'short' when sec < 1200 then 'medium'
  when sec < 3600 then 'long' else 'very_long' end as bucket, count(*) as n from s group by all"""

KEY_VIOLATIONS_SQL = """select video_id, country_code, extract_date, count(*) as n from trend_facts
group by all having count(*) > 1 or video_id is null or country_code is null or extract_date is null"""

DEDUPE_FACT_ROWS_SQL = "select distinct * from trend_facts"

LATE_DOCUMENTS_SQL = f"""select doc_id, path, {DATE_SQL.format(c='extract_date')} as extract_date, landed_at,
  cast(cast(timezone('UTC', landed_at) as date) - {DATE_SQL.format(c='extract_date')} as integer) as days_late
from snapshots where cast(timezone('UTC', landed_at) as date) > {DATE_SQL.format(c='extract_date')}"""

CONFORM_TABLE_SQL = """select video_id, title, views, country_code, extract_date, to_json(allowed_regions) as allowed_regions,
  to_json(blocked_regions) as blocked_regions, caption, category_id, channel_id, channel_name, comment, definition,
  description, image_dimension, cast(null as bigint) as dislikes, video_duration, cast(null as varchar) as favorite,
  license_status, likes, cast(null as varchar) as live_status, local_description, local_title, publish_time,
  to_json(tags) as tags, thumbnail_height, thumbnail_url, thumbnail_width from trend_facts"""

REWRITTEN_DOCUMENTS_SQL = """with v as (select path, landed_at, doc_id, len(videos) as n, list_transform(videos, lambda x: x.video_id) as ids,
  row_number() over (partition by path order by landed_at, doc_id) as r_first,
  row_number() over (partition by path order by landed_at desc, doc_id desc) as r_last,
  count(*) over (partition by path) as versions from snapshots)
select f.path, f.versions, f.landed_at as first_landed, l.landed_at as last_landed, cast(f.n as integer) as first_n_videos,
  cast(l.n as integer) as last_n_videos, to_json(f.ids) is distinct from to_json(l.ids) as changed
from v f join v l on f.path = l.path and f.r_first = 1 and l.r_last = 1 where f.versions >= 2"""

CHOSEN_CTE = """chosen as (select * from (select *, row_number() over (partition by path order by landed_at desc, doc_id desc) as r
  from snapshots where len(videos) > 0) where r = 1)"""

LOAD_RECONCILIATION_SQL = f"""with {CHOSEN_CTE},
docs as (select {DATE_SQL.format(c='extract_date')} as extract_date, country_code, sum(len(videos)) as snapshot_videos
         from chosen group by all),
held as (select extract_date, country_code, count(*) as fact_rows from trend_facts group by all),
b as (select coalesce(d.extract_date, h.extract_date) as extract_date, coalesce(d.country_code, h.country_code) as country_code,
        cast(coalesce(snapshot_videos, 0) as bigint) as snapshot_videos, cast(coalesce(fact_rows, 0) as bigint) as fact_rows
      from docs d full join held h on d.extract_date is not distinct from h.extract_date
        and d.country_code is not distinct from h.country_code)
select *, case when snapshot_videos = fact_rows and snapshot_videos > 0 then 'match' when fact_rows = 0 then 'not_loaded'
  when snapshot_videos = 0 then 'no_document' else 'mismatch' end as status from b"""

CHART_POSITION_MOVES_SQL = f"""with {CHOSEN_CTE},
el as (select country_code, {DATE_SQL.format(c='extract_date')} as d, generate_subscripts(videos, 1) as p,
         unnest(videos).video_id as video_id from chosen),
pos as (select country_code, d, video_id, cast(min(p) as integer) as position from el where video_id is not null group by all)
select a.country_code, a.d as extract_date, a.video_id, a.position, b.position as prev_position,
  cast(b.position - a.position as integer) as move
from pos a join pos b on a.country_code = b.country_code and a.video_id = b.video_id and b.d = a.d - 1"""
