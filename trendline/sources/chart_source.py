"""Live chart fetch as a Spark Python data source.

``spark.read.format("chart")`` asks each configured region for its
most-popular chart, 50 items a page, following ``nextPageToken`` until it is
absent or empty, and yields one row per fetched page in the ``chart_pages``
layout.  Each region is one input partition, so regions are fetched in
parallel by executors and each region's pages are fetched in order.

Fetching has side effects and costs quota: land the pages once (write them
as ``chart_pages``) and run every later step from the landed table, never
from this source directly.  The API key travels only as a request parameter;
it is never written to rows or error text.

The transport is pluggable: a callable ``(url, params, timeout) -> (status,
body)`` where status is None when no response arrived.  The default uses
``urllib`` and a 10 second timeout without retries.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import re
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

PAGE_SCHEMA = ("page_id bigint, run_id bigint, country_code string, extract_date date, page_no int, "
               "page_token string, fetched_at timestamp, http_status int, ok boolean, body string")

DEFAULT_URL = "https://www.googleapis.com/youtube/v3/videos"
PAGE_SIZE = 50
TIMEOUT_SECONDS = 10
REGION_PATTERN = re.compile(r"^[A-Z]{2}$")

Transport = Callable[[str, dict, float], tuple]


def http_transport(url: str, params: dict, timeout: float) -> tuple:
    """GET ``url`` with ``params``; (status, body text), or (None, None) without a response."""
    full = f"{url}?{urllib.parse.urlencode(params)}"
    try:
        with urllib.request.urlopen(full, timeout=timeout) as res:
            return res.status, res.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", errors="replace")
    except (urllib.error.URLError, TimeoutError, OSError):
        return None, None


def validate_regions(codes: list[str]) -> list[str]:
    """Reject blank, malformed and repeated region codes before any request is made."""
    out = []
    for raw in codes:
        code = raw.strip().upper()
        if not REGION_PATTERN.match(code):
            raise ValueError(f"region code {raw!r} is blank or malformed")
        if code in out:
            raise ValueError(f"region code {code!r} is listed twice")
        out.append(code)
    if not out:
        raise ValueError("no regions to fetch")
    return out


def _id(text: str) -> int:
    """A 56-bit id from a text key, so ids fit BIGINT and need no coordination."""
    return int.from_bytes(hashlib.sha256(text.encode()).digest()[:7], "big")


def _run_id(run_date: str, region: str, started: dt.datetime) -> int:
    return _id(f"{run_date}/{region}/{started.isoformat()}")


class RegionPartition(InputPartition):
    def __init__(self, region: str):
        super().__init__(region)
        self.region = region


class ChartReader(DataSourceReader):
    def __init__(self, options: dict, transport: Transport | None):
        self.regions = validate_regions([c for c in options.get("regions", "").split(",")])
        self.run_date = options.get("run_date") or dt.datetime.now(dt.timezone.utc).date().isoformat()
        self.url = options.get("url", DEFAULT_URL)
        self.key = options.get("key", "")
        self.timeout = float(options.get("timeout", TIMEOUT_SECONDS))
        self.transport = transport

    def partitions(self) -> list[InputPartition]:
        return [RegionPartition(r) for r in self.regions]

    def read(self, partition: RegionPartition) -> Iterator[tuple]:
        transport = self.transport or http_transport
        day = dt.date.fromisoformat(self.run_date)
        started = dt.datetime.now(dt.timezone.utc)
        run_id = _run_id(self.run_date, partition.region, started)
        token, page_no = None, 0
        while True:
            params = {"part": "snippet,contentDetails,statistics", "chart": "mostPopular",
                      "regionCode": partition.region, "maxResults": PAGE_SIZE, "key": self.key}
            if token:
                params["pageToken"] = token
            status, body = transport(self.url, params, self.timeout)
            fetched = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
            yield (_id(f"{run_id}/{page_no}"), run_id, partition.region, day, page_no, token, fetched, status,
                   status == 200, body)
            token = _next_token(status, body)
            if token is None:
                return
            page_no += 1


def _next_token(status, body) -> str | None:
    """The token of the next page, or None when the chain ends here."""
    if status != 200 or body is None:
        return None
    try:
        doc = json.loads(body)
    except ValueError:
        return None
    if not isinstance(doc, dict) or not isinstance(doc.get("items"), list):
        return None
    token = doc.get("nextPageToken")
    return token if isinstance(token, str) and token else None


class ChartDataSource(DataSource):
    """``format("chart")``: options ``regions`` (comma list), ``run_date``, ``key``, ``url``, ``timeout``."""

    transport: Transport | None = None

    @classmethod
    def name(cls) -> str:
        return "chart"

    def schema(self) -> str:
        return PAGE_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return ChartReader(self.options, type(self).transport)


def chart_source(transport: Transport | None = None) -> type[ChartDataSource]:
    """The data source class, bound to a transport (``None`` for HTTP)."""
    return type("ChartDataSource", (ChartDataSource,), {"transport": staticmethod(transport) if transport else None})


def register(spark, transport: Transport | None = None) -> None:
    """Make ``spark.read.format("chart")`` available in this session."""
    spark.dataSource.register(chart_source(transport))
