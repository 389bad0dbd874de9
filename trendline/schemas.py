"""Schemas of the chart data model.

A chart page body carries ``items``; each item is normalised into the flat
26-field *video record* that landed country snapshots hold; the transform turns
each record into a 25-column *fact row*; the declared warehouse table has 28
columns.  Leaves that the source sends as text or numbers are read as strings
and typed later, so one odd value never nulls its neighbours.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Fields of a fetched page body that the pipeline reads.  Counters and sizes
# are strings: a string schema accepts both ``12`` and ``"12"``.
ITEM_DDL = """
  id STRING,
  snippet STRUCT<
    publishedAt STRING, channelId STRING, title STRING, description STRING,
    thumbnails STRUCT<high STRUCT<url STRING, width STRING, height STRING>>,
    channelTitle STRING, tags ARRAY<STRING>, categoryId STRING, liveBroadcastContent STRING,
    localized STRUCT<title STRING, description STRING>>,
  contentDetails STRUCT<
    duration STRING, dimension STRING, definition STRING, caption STRING, licensedContent STRING,
    regionRestriction STRUCT<allowed ARRAY<STRING>, blocked ARRAY<STRING>>>,
  statistics STRUCT<
    viewCount STRING, likeCount STRING, dislikeCount STRING, favoriteCount STRING,
    commentCount STRING>
"""

# The 26 keys of a video record, in the order landed documents carry them.
VIDEO_RECORD = T.StructType([
    T.StructField("video_id", T.StringType()),
    T.StructField("publish_time", T.StringType()),
    T.StructField("channel_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("thumbnail_url", T.StringType()),
    T.StructField("thumbnail_width", T.LongType()),
    T.StructField("thumbnail_height", T.LongType()),
    T.StructField("channel_name", T.StringType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("category_id", T.StringType()),
    T.StructField("live_status", T.StringType()),
    T.StructField("local_title", T.StringType()),
    T.StructField("local_description", T.StringType()),
    T.StructField("duration", T.StringType()),
    T.StructField("dimension", T.StringType()),
    T.StructField("definition", T.StringType()),
    T.StructField("caption", T.StringType()),
    T.StructField("license_status", T.BooleanType()),
    T.StructField("allowed_region", T.ArrayType(T.StringType())),
    T.StructField("blocked_region", T.ArrayType(T.StringType())),
    T.StructField("view", T.StringType()),
    T.StructField("like", T.StringType()),
    T.StructField("dislike", T.StringType()),
    T.StructField("favorite", T.StringType()),
    T.StructField("comment", T.StringType()),
])

VIDEO_FIELDS = [f.name for f in VIDEO_RECORD.fields]

# A landed country document: one region's chart on one day.
SNAPSHOT_DOCUMENT = T.StructType([
    T.StructField("country_code", T.StringType()),
    T.StructField("extract_date", T.StringType()),
    T.StructField("videos", T.ArrayType(VIDEO_RECORD)),
])

# The landed-zone table: every written version of every document.
SNAPSHOT_TABLE = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("extract_date", T.StringType()),
    T.StructField("videos", T.ArrayType(VIDEO_RECORD)),
])

# The fact table: one row per chart appearance, 25 columns in load order.
FACT_TABLE = T.StructType([
    T.StructField("country_code", T.StringType()),
    T.StructField("extract_date", T.DateType()),
    T.StructField("allowed_regions", T.ArrayType(T.StringType())),
    T.StructField("blocked_regions", T.ArrayType(T.StringType())),
    T.StructField("caption", T.StringType()),
    T.StructField("category_id", T.StringType()),
    T.StructField("channel_id", T.StringType()),
    T.StructField("channel_name", T.StringType()),
    T.StructField("comment", T.LongType()),
    T.StructField("definition", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("image_dimension", T.StringType()),
    T.StructField("video_duration", T.StringType()),
    T.StructField("license_status", T.BooleanType()),
    T.StructField("likes", T.LongType()),
    T.StructField("local_description", T.StringType()),
    T.StructField("local_title", T.StringType()),
    T.StructField("publish_time", T.TimestampType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("thumbnail_height", T.IntegerType()),
    T.StructField("thumbnail_url", T.StringType()),
    T.StructField("thumbnail_width", T.IntegerType()),
    T.StructField("title", T.StringType()),
    T.StructField("video_id", T.StringType()),
    T.StructField("views", T.LongType()),
])

FACT_COLUMNS = [f.name for f in FACT_TABLE.fields]

# The declared warehouse table, in its declared column order.  The three list
# columns hold JSON text; dislikes, favorite and live_status are never loaded.
DECLARED_TABLE = T.StructType([
    T.StructField("video_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("views", T.LongType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("extract_date", T.DateType()),
    T.StructField("allowed_regions", T.StringType()),
    T.StructField("blocked_regions", T.StringType()),
    T.StructField("caption", T.StringType()),
    T.StructField("category_id", T.StringType()),
    T.StructField("channel_id", T.StringType()),
    T.StructField("channel_name", T.StringType()),
    T.StructField("comment", T.LongType()),
    T.StructField("definition", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("image_dimension", T.StringType()),
    T.StructField("dislikes", T.LongType()),
    T.StructField("video_duration", T.StringType()),
    T.StructField("favorite", T.StringType()),
    T.StructField("license_status", T.BooleanType()),
    T.StructField("likes", T.LongType()),
    T.StructField("live_status", T.StringType()),
    T.StructField("local_description", T.StringType()),
    T.StructField("local_title", T.StringType()),
    T.StructField("publish_time", T.TimestampType()),
    T.StructField("tags", T.StringType()),
    T.StructField("thumbnail_height", T.IntegerType()),
    T.StructField("thumbnail_url", T.StringType()),
    T.StructField("thumbnail_width", T.IntegerType()),
])

# The configured region list.
REGION_TABLE = T.StructType([
    T.StructField("list_pos", T.LongType()),
    T.StructField("region_code", T.StringType()),
    T.StructField("enabled", T.BooleanType()),
    T.StructField("added_on", T.DateType()),
])

# The 31 regions the daily fetch is configured with, in configured order.
CONFIGURED_REGIONS = [
    "AE", "AL", "AM", "AR", "AT", "AU", "AZ", "BA", "BD", "BE", "BG", "BH", "BO", "BR", "CA", "CY",
    "CZ", "DE", "ES", "GB", "GE", "IT", "FR", "JP", "KZ", "ME", "NL", "NZ", "PL", "UA", "US",
]
