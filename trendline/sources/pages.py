"""Replay of fetched chart pages: page checks, token chains and items.

A fetch run asks for a region's chart page by page, each response naming the
token of the next page.  The recorded pages are replayed as a Spark job:

1. every page is parsed once into a narrow *page status* row (status, whether
   the body is a JSON object, the item ids and the next token);
2. among pages that answer the same request (same run and token, or two first
   pages) the earliest fetch wins;
3. chains are followed over narrow links from page to page.  Each round joins
   the links with themselves, so they span twice as many pages, and the pages
   found so far with the links: the rounds grow with the logarithm of the
   longest chain.

No run is ever collected into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendline.functions.casts import strip_space
from trendline.schemas import ITEM_DDL
from trendline.sources.tables import shared_root

# Items stay text here, so that one element of another kind does not void the array.
PAGE_STATUS_DDL = "nextPageToken STRING, items ARRAY<STRING>"

# Failure reasons, in the order they are tested on a page.
NO_RESPONSE, HTTP_ERROR, BAD_JSON, NO_ITEMS, MISSING_PAGE, BLANK_REGION = (
    "no_response", "http_error", "bad_json", "no_items", "missing_page", "blank_region")


def region_code(country_code: Column) -> Column:
    """Region code with surrounding white space removed."""
    return strip_space(country_code)


def is_json_object(body: Column) -> Column:
    """Whether the text is one JSON object and nothing else.

    Parsers stop after the first value.  What follows it cannot fit both into
    an array of one element and into an object of one key.
    """
    element = F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1
    value = F.json_object_keys(F.concat(F.lit('{"a":'), body, F.lit("}"))) == F.array(F.lit("a"))
    return F.json_object_keys(body).isNotNull() & F.coalesce(element & value, F.lit(False))


def page_failure(http_status: Column, ok: Column, is_object: Column, has_items: Column) -> Column:
    """First reason a page is unusable, or null for a usable page."""
    return (F.when(http_status.isNull(), F.lit(NO_RESPONSE))
            .when(~F.coalesce(ok, F.lit(False)) | (http_status != 200), F.lit(HTTP_ERROR))
            .when(~is_object, F.lit(BAD_JSON))
            .when(~has_items, F.lit(NO_ITEMS)))


def page_status(pages: DataFrame) -> DataFrame:
    """One narrow row per fetched page, parsed once.

    Columns: run_id, page_id, page_no, page_token, fetched_at, http_status, ok,
    country_code (as stored), region (trimmed), extract_date, is_object,
    items (item count or null), ids, next_token, has_next, failure.
    """
    body = F.from_json(F.col("body"), PAGE_STATUS_DDL)
    parsed = pages.select(
        "run_id", "page_id", "page_no", "page_token", "fetched_at", "http_status", "ok", "country_code",
        "extract_date",
        is_json_object(F.col("body")).alias("is_object"),
        body.alias("j"))
    items = F.col("j.items")
    next_token = F.col("j.nextPageToken")
    return parsed.select(
        "run_id", "page_id", "page_no", "page_token", "fetched_at", "http_status", "ok", "country_code",
        region_code(F.col("country_code")).alias("region"), "extract_date", "is_object",
        F.when(F.col("is_object") & items.isNotNull(), F.size(items)).cast("int").alias("items"),
        F.when(F.col("is_object"), F.transform(items, lambda x: F.get_json_object(x, "$.id"))).alias("ids"),
        F.when(F.col("is_object"), next_token).alias("next_token"),
        (F.col("is_object") & next_token.isNotNull() & (next_token != "")).alias("has_next"),
        page_failure(F.col("http_status"), F.col("ok"), F.col("is_object"),
                     F.col("is_object") & items.isNotNull()).alias("failure"),
    )


def _requests(status: DataFrame) -> DataFrame:
    """The one page answering each request of a non-blank run.

    A request is (run_id, is_first, token): first pages have no token; later
    pages answer the token the previous body named.  Repeated answers keep the
    earliest fetch, ties the smaller page_id.
    """
    usable = status.where(F.col("region") != "")
    keyed = usable.select(
        "run_id", F.col("page_token").isNull().alias("is_first"),
        F.coalesce("page_token", F.lit("")).alias("token"),
        F.struct("fetched_at", "page_id").alias("order"),
        F.struct("page_id", "page_no", "ok", "items", "ids", "next_token", "has_next", "failure").alias("page"))
    return keyed.groupBy("run_id", "is_first", "token").agg(F.min_by("page", "order").alias("page"))


def _checkpoint(df: DataFrame) -> DataFrame:
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def chain_pages(status: DataFrame) -> DataFrame:
    """Every page on each run's chain, with ``seq``, its 0-based place.

    Columns: run_id, seq, page_id, page_no, ok, items, ids, next_token,
    has_next, failure.  A chain stops after a failed page, after a page with
    no next token, or when no page answers the requested token.
    """
    requests = _checkpoint(_requests(status))
    asks = F.when(F.col("page.failure").isNull() & F.col("page.has_next"), F.col("page.next_token"))
    nodes = requests.select("run_id", "is_first", "token", F.col("page.page_id").alias("page_id"), asks.alias("asks"))
    answers = nodes.where(~F.col("is_first")).select("run_id", F.col("token").alias("asks"), F.col("page_id").alias("to"))
    links = _checkpoint(nodes.join(answers, ["run_id", "asks"]).select("run_id", "page_id", "to"))
    # Distinct answered requests per run bound any chain; a longer walk would revisit a page.
    bound = requests.groupBy("run_id").agg(F.count(F.lit(1)).alias("bound"))
    places = _checkpoint(nodes.where("is_first").join(bound, "run_id").select("run_id", "page_id", F.lit(0).alias("seq"), "bound"))
    span = 1
    while True:
        ahead = (places.join(links, ["run_id", "page_id"]).where(F.col("seq") + span < F.col("bound"))
                 .select("run_id", F.col("to").alias("page_id"), (F.col("seq") + span).alias("seq"), "bound"))
        ahead = _checkpoint(ahead)
        if ahead.isEmpty():
            break
        places = places.unionByName(ahead)
        onward = links.select("run_id", F.col("page_id").alias("to"), F.col("to").alias("end"))
        links = _checkpoint(links.join(onward, ["run_id", "to"]).select("run_id", "page_id", F.col("end").alias("to")))
        span *= 2
    pages = requests.select("run_id", F.col("page.page_id").alias("page_id"), "page")
    return (places.join(pages, ["run_id", "page_id"])
            .select("run_id", F.col("seq").cast("int").alias("seq"), "page.*"))


def run_outcomes(status: DataFrame, chain: DataFrame) -> DataFrame:
    """One row per run: how its chain ended.

    Columns: run_id, country_code (as stored), region (trimmed), extract_date,
    outcome ('ok' or 'failed'), failed_seq, reason, n_pages.
    """
    runs = status.groupBy("run_id").agg(
        F.min_by(F.struct("country_code", "region", "extract_date"),
                 F.struct("page_no", "fetched_at", "page_id")).alias("r"))
    ends = chain.groupBy("run_id").agg(
        F.max_by(F.struct("seq", "failure", "has_next"), "seq").alias("last"),
        F.count(F.lit(1)).alias("n_pages"))
    j = runs.join(ends, "run_id", "left")
    blank = F.col("r.region") == ""
    first_fail = F.col("last.failure")
    dangling = F.col("last.failure").isNull() & F.col("last.has_next")
    reason = (F.when(blank, F.lit(BLANK_REGION))
              .when(F.col("n_pages").isNull(), F.lit(MISSING_PAGE))
              .when(first_fail.isNotNull(), first_fail)
              .when(dangling, F.lit(MISSING_PAGE)))
    failed_seq = (F.when(blank, F.lit(0))
                  .when(F.col("n_pages").isNull(), F.lit(0))
                  .when(first_fail.isNotNull(), F.col("last.seq"))
                  .when(dangling, F.col("last.seq") + 1))
    return j.select(
        "run_id", F.col("r.country_code").alias("country_code"), F.col("r.region").alias("region"),
        F.col("r.extract_date").alias("extract_date"),
        F.when(reason.isNull(), F.lit("ok")).otherwise(F.lit("failed")).alias("outcome"),
        failed_seq.cast("int").alias("failed_seq"), reason.alias("reason"),
        F.coalesce("n_pages", F.lit(0)).alias("n_pages"))


def parse_items(pages: DataFrame) -> DataFrame:
    """Every item of the given pages as the flat 26-field video record.

    Columns: page_id, item_pos, then the record fields.  Absent objects and
    leaves give nulls; counters stay text.
    """
    body = F.from_json(F.col("body"), PAGE_STATUS_DDL)
    exploded = (pages.select("page_id", F.posexplode(body.getField("items")).alias("item_pos", "it"))
                .withColumn("it", F.from_json("it", ITEM_DDL)))
    sn = F.col("it.snippet")
    cd = F.col("it.contentDetails")
    st = F.col("it.statistics")
    high = sn.getField("thumbnails").getField("high")
    return exploded.select(
        "page_id", F.col("item_pos").cast("int").alias("item_pos"),
        F.col("it.id").alias("video_id"),
        sn.getField("publishedAt").alias("publish_time"),
        sn.getField("channelId").alias("channel_id"),
        sn.getField("title").alias("title"),
        sn.getField("description").alias("description"),
        high.getField("url").alias("thumbnail_url"),
        high.getField("width").try_cast("bigint").alias("thumbnail_width"),
        high.getField("height").try_cast("bigint").alias("thumbnail_height"),
        sn.getField("channelTitle").alias("channel_name"),
        sn.getField("tags").alias("tags"),
        sn.getField("categoryId").alias("category_id"),
        sn.getField("liveBroadcastContent").alias("live_status"),
        sn.getField("localized").getField("title").alias("local_title"),
        sn.getField("localized").getField("description").alias("local_description"),
        cd.getField("duration").alias("duration"),
        cd.getField("dimension").alias("dimension"),
        cd.getField("definition").alias("definition"),
        cd.getField("caption").alias("caption"),
        cd.getField("licensedContent").try_cast("boolean").alias("license_status"),
        cd.getField("regionRestriction").getField("allowed").alias("allowed_region"),
        cd.getField("regionRestriction").getField("blocked").alias("blocked_region"),
        st.getField("viewCount").alias("view"),
        st.getField("likeCount").alias("like"),
        st.getField("dislikeCount").alias("dislike"),
        st.getField("favoriteCount").alias("favorite"),
        st.getField("commentCount").alias("comment"),
    )
