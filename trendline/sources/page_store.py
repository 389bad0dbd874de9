"""A write-once store of chart pages between the chart service and everything that reads them.

Fetching asks for one page of every region at a time.  All answers of a round
are stored before anything looks at them; the next round asks for the pages
that the stored ones name.  A round that is complete is never asked again, so a
fetch that was stopped goes on where it left off, and each request has exactly
one stored answer.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendline.sources.chart_source import DEFAULT_URL, PAGE_SIZE, TIMEOUT_SECONDS, Transport, http_transport
from trendline.sources.pages import page_status, region_code

#: One request: a region's chart of a day, and the token of the page.
REQUEST = ["extract_date", "country_code", "page_token"]
#: What a service answers a request with.
ANSWER = "extract_date date, country_code string, page_token string, fetched_at timestamp, http_status int, ok boolean, body string"
STORED = ("run_id bigint, page_id bigint, country_code string, extract_date date, page_no int, page_token string, "
          "fetched_at timestamp, http_status int, ok boolean, body string")

#: A function from requests to their answers; a request may be left without one.
Service = Callable[[DataFrame], DataFrame]


def live_service(key: str, transport: Transport = http_transport, url: str = DEFAULT_URL,
                 timeout: float = TIMEOUT_SECONDS) -> Service:
    """The chart service itself; executors send the requests.  The key is in none of the answers."""

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for day, region, token in batch.itertuples(index=False):
                request = {"part": "snippet,contentDetails,statistics", "chart": "mostPopular", "regionCode": region,
                           "maxResults": PAGE_SIZE, "key": key} | ({} if token is None else {"pageToken": token})
                status, body = transport(url, request, timeout)
                rows.append((day, region, token, pd.Timestamp.now("UTC"), status, status == 200, body))
            out = pd.DataFrame(rows, columns=["extract_date", "country_code", "page_token", "fetched_at", "http_status", "ok", "body"])
            yield out.astype({"http_status": "Int32", "ok": "bool"})

    return lambda requests: requests.select(*REQUEST).mapInPandas(ask, ANSWER)


def recorded_service(pages: DataFrame, runs: DataFrame) -> Service:
    """A service that answers from the recorded pages of ``runs``, one run for a region and day.

    The page whose token equals the one sent is the answer, of several the one
    fetched first.
    """
    chosen = pages.join(runs.select("run_id"), "run_id", "left_semi").select(
        "extract_date", region_code(F.col("country_code")).alias("country_code"), "page_token",
        F.struct("fetched_at", "page_id").alias("order"), F.struct("fetched_at", "http_status", "ok", "body").alias("page"))
    first = chosen.groupBy(*REQUEST).agg(F.min_by("page", "order").alias("page")).select(*REQUEST, "page.*")

    def answer(requests: DataFrame) -> DataFrame:
        return requests.alias("q").join(first.alias("p"), _same_request("q", "p")).select(
            *(F.col(f"q.{c}") for c in REQUEST), "fetched_at", "http_status", "ok", "body")

    return answer


def _same_request(one: str, two: str):
    return ((F.col(f"{one}.extract_date") == F.col(f"{two}.extract_date")) & (F.col(f"{one}.country_code") == F.col(f"{two}.country_code"))
            & F.col(f"{one}.page_token").eqNullSafe(F.col(f"{two}.page_token")))


def _complete(spark: SparkSession, folder: str) -> bool:
    """Whether Spark has finished writing ``folder``."""
    mark = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/_SUCCESS")
    return mark.getFileSystem(spark._jsc.hadoopConfiguration()).exists(mark)


def stored_pages(spark: SparkSession, store: str) -> DataFrame:
    """All pages of a store, in the layout of fetched chart pages; ``page_no`` counts a chart's requests from 0."""
    return spark.read.schema(STORED).parquet(f"{store}/round=*")


def fetch(charts: DataFrame, service: Service, store: str) -> DataFrame:
    """Ask for all pages of ``charts`` (extract_date, country_code) and return the stored answers.

    A chart ends with a page that failed, has no items or names no next page,
    with a request that nothing answers, and before a token would be sent
    again.  A request without an answer is stored with a null status.
    """
    spark, turn = charts.sparkSession, 0
    requests = charts.select("extract_date", "country_code", F.lit(None).cast("string").alias("page_token")).distinct()
    while True:
        folder = f"{store}/round={turn:05d}"
        if not _complete(spark, folder):
            chart = F.xxhash64("q.extract_date", "q.country_code")
            answers = service(requests).groupBy(*REQUEST).agg(
                F.min(F.struct("fetched_at", "http_status", "ok", "body")).alias("page"))
            (requests.alias("q").join(answers.alias("p"), _same_request("q", "p"), "left").select(
                chart.alias("run_id"), F.xxhash64("q.extract_date", "q.country_code", F.lit(turn)).alias("page_id"),
                "q.country_code", "q.extract_date", F.lit(turn).alias("page_no"), "q.page_token",
                F.coalesce("page.fetched_at", F.current_timestamp()).alias("fetched_at"), "page.http_status",
                F.coalesce("page.ok", F.lit(False)).alias("ok"), "page.body").write.mode("overwrite").parquet(folder))
        answered = page_status(spark.read.schema(STORED).parquet(folder)).where("failure is null and has_next")
        wanted = answered.select("extract_date", "country_code", F.col("next_token").alias("page_token"))
        sent = stored_pages(spark, store).where("page_token is not null").select(*REQUEST)
        requests = wanted.join(sent, REQUEST, "left_anti")
        if requests.isEmpty():
            return stored_pages(spark, store)
        turn += 1
