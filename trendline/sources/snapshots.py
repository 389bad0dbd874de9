"""Landed country snapshots: elements, version choice and JSON documents.

A path (``<extract_date>/<country_code>.json``) may be written several times;
every write is a row with its own ``doc_id`` and ``landed_at``.  Version choice
runs on narrow columns only (path, landed_at, doc_id and the element ids, read
through nested-column pruning) and the chosen ids, one number per path, are
broadcast back, so the wide ``videos`` arrays are not shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendline.functions.casts import date_from_text
from trendline.schemas import SNAPSHOT_DOCUMENT, VIDEO_FIELDS


def n_elements(videos: str = "videos") -> Column:
    """Element count of a videos array, read from the id leaf only; null array gives 0."""
    ids = F.col(f"{videos}.video_id")
    return F.when(ids.isNull(), F.lit(0)).otherwise(F.size(ids)).cast("int")


def elements(snaps: DataFrame, *keep: str) -> DataFrame:
    """One row per element: ``doc_id``, ``pos`` (0-based), the ``keep`` columns and ``v``."""
    return snaps.select("doc_id", *keep, F.posexplode("videos").alias("pos", "v")).withColumn(
        "pos", F.col("pos").cast("int"))


def chosen_doc_ids(snaps: DataFrame, usable_only: bool) -> DataFrame:
    """``(path, doc_id)`` of each path's latest-landed version (ties: larger doc_id).

    With ``usable_only`` only versions with at least one element compete, and
    paths whose versions are all empty have no row.
    """
    narrow = snaps.select("path", "doc_id", "landed_at", n_elements().alias("n"))
    if usable_only:
        narrow = narrow.where(F.col("n") > 0)
    return narrow.groupBy("path").agg(
        F.max_by("doc_id", F.struct("landed_at", "doc_id")).alias("doc_id"))


def chosen_versions(snaps: DataFrame, usable_only: bool) -> DataFrame:
    """The snapshot rows chosen by :func:`chosen_doc_ids`, all columns kept."""
    ids = chosen_doc_ids(snaps, usable_only).select("doc_id")
    return snaps.join(F.broadcast(ids), "doc_id", "left_semi")


def slice_date(extract_date: Column) -> Column:
    """Chart day of a document: its ``yyyy-MM-dd`` text as a date, else null."""
    return date_from_text(extract_date)


def document_json(country_code: Column, extract_date: Column, videos: Column) -> Column:
    """One-line JSON text of a country document; null fields are written as null."""
    doc = F.struct(country_code.alias("country_code"), extract_date.alias("extract_date"),
                   videos.cast(SNAPSHOT_DOCUMENT["videos"].dataType).alias("videos"))
    return F.to_json(doc, {"ignoreNullFields": "false"})


def object_key(extract_date: Column, country_code: Column) -> Column:
    """Object name ``<extract_date>/<country_code>.json``."""
    return F.concat(extract_date, F.lit("/"), country_code, F.lit(".json"))


def parse_documents(text: Column) -> Column:
    """Parse document text back into ``country_code, extract_date, videos``."""
    return F.from_json(text, SNAPSHOT_DOCUMENT)


__all__ = [
    "VIDEO_FIELDS", "chosen_doc_ids", "chosen_versions", "document_json", "elements", "n_elements",
    "object_key", "parse_documents", "slice_date",
]
