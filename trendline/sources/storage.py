"""Sinks and readers for landed documents, the fact table and summary tables.

Layouts:

* **Raw zone** - one single-line JSON document per chart day and region, named
  ``<date>/<region>.json``.  Tasks write the files under these names, each
  replacing an earlier one in one step.  Null fields are written out.
* **Fact table** - Parquet partitioned by ``extract_date`` then
  ``country_code``.  Appends add files; a slice load replaces only the
  partitions it contains (dynamic overwrite), so untouched slices are never
  rewritten.
* **Summary tables** - Parquet replaced whole on every rebuild.

JDBC equivalents are provided for databases; callers supply URL and
credentials.
"""

from __future__ import annotations

import math

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendline.schemas import FACT_COLUMNS, FACT_TABLE, SNAPSHOT_DOCUMENT
from trendline.sources.documents import escaped_name, write_files
from trendline.sources.snapshots import document_json

SLICE_COLUMNS = ["extract_date", "country_code"]


# Raw zone ---------------------------------------------------------------------------


def write_documents(docs: DataFrame, root: str) -> None:
    """Land documents (country_code, extract_date text, videos) as ``<root>/<extract_date>/<country_code>.json``.

    ``docs`` holds each day and region once; documents of other names stay as
    they are.  Characters that file names cannot hold are written as %XX.
    """
    name = F.concat(escaped_name(F.col("extract_date")), F.lit("/"), escaped_name(F.col("country_code")), F.lit(".json"))
    document = document_json(F.col("country_code"), F.col("extract_date"), F.col("videos"))
    write_files(docs.select(name.alias("name"), document.alias("document")).repartition(write_tasks(docs), "name"), root)


def read_documents(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Landed documents, or those of one ``day``, whose folder alone is then listed; none if nothing has landed.

    ``day`` may also be a pattern such as ``{2024-05-01,2024-05-02}``.
    """
    folder = root.rstrip("/") if day is None else f"{root.rstrip('/')}/{day}"
    try:
        return spark.read.schema(SNAPSHOT_DOCUMENT).option("recursiveFileLookup", "true").json(folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], SNAPSHOT_DOCUMENT)


# Fact table ---------------------------------------------------------------------------


ROWS_PER_FILE = 2_000_000
#: Rows that a write task can sort in memory.
ROWS_PER_TASK = 300_000


def dealt(df: DataFrame, keys: list[str], rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Rows dealt to write tasks by ``keys``, so that no key is written by more tasks than its size needs.

    Rows per key are counted first (narrow, partially aggregated).  A small key
    stays in one task, and so in one file; one with n rows, more than
    ``rows_per_file``, is spread over ceil(n / rows_per_file) hash buckets.
    Only these few keys are looked up, so that whole rows are shuffled once.
    The tasks grow in number with the rows, so that each sorts its share in memory.
    """
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    buckets = F.ceil(F.col("_rows") / F.lit(rows_per_file)).cast("int")
    large = F.when(F.col("_rows") > rows_per_file, F.struct(*[F.col(c).alias(f"_key_{c}") for c in keys], buckets.alias("_buckets")))
    counted = sizes.agg(F.sum("_rows").alias("rows"), F.collect_list(large).alias("large"))
    rows, found = counted.first()
    tasks = max(write_tasks(df), math.ceil((rows or 0) / ROWS_PER_TASK))
    if not found:
        return df.repartition(tasks, *keys)
    split = df.sparkSession.createDataFrame(found, counted.schema["large"].dataType.elementType)
    on = F.lit(True)
    for c in keys:
        on = on & F.col(c).eqNullSafe(F.col(f"_key_{c}"))
    bucket = F.pmod(F.xxhash64(*df.columns), F.coalesce("_buckets", F.lit(1)))
    tagged = df.join(F.broadcast(split), on, "left").select(*df.columns, bucket.alias("_bucket"))
    return tagged.repartition(tasks, *keys, "_bucket").drop("_bucket")


def write_tasks(df: DataFrame) -> int:
    """Task count for partitioned writes: the larger of default parallelism and shuffle partitions."""
    spark = df.sparkSession
    return max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))


def dealt_facts(facts: DataFrame) -> DataFrame:
    """Fact rows dealt to write tasks by day, so that they take little room on their way.

    A video charts in many regions on one day, with the same long texts.  Rows
    are sorted by video where they are read and a day's regions go to one task,
    so that equal texts lie side by side and are compressed away.  Slices are
    counted first: days of more than ``ROWS_PER_TASK`` rows take several tasks,
    small ones share one, and a slice has ceil(rows / ``ROWS_PER_FILE``) files at most.
    """
    sizes = facts.groupBy(*SLICE_COLUMNS).agg(F.count(F.lit(1)).alias("rows"))
    large = F.when(F.col("rows") > ROWS_PER_FILE, F.struct("country_code", F.ceil(F.col("rows") / ROWS_PER_FILE).cast("int").alias("files")))
    days = sizes.groupBy("extract_date").agg(F.sum("rows").alias("rows"), F.collect_list(large).alias("large")).orderBy("extract_date").collect()
    if not days:
        return facts
    spark = facts.sparkSession
    share = min(ROWS_PER_TASK, math.ceil(sum(d["rows"] for d in days) / write_tasks(facts)))
    least = math.ceil(spark.sparkContext.defaultParallelism / len(days))  # few days are split to keep all cores busy
    places, tasks, room = [], 0, 0
    for day in days:
        parts = max(least, math.ceil(day["rows"] / ROWS_PER_TASK))
        if parts > 1 or day["rows"] > room:
            tasks, room = tasks + parts, share if parts == 1 else 0
        room -= day["rows"]
        places.append((day["extract_date"], tasks - parts, parts, day["large"]))
    places = spark.createDataFrame(places, "_day date, _first int, _parts int, _large array<struct<country_code: string, files: int>>")
    placed = facts.join(F.broadcast(places), F.col("extract_date").eqNullSafe(F.col("_day")), "left").sortWithinPartitions("video_id")
    files = F.get(F.filter("_large", lambda x: x["country_code"].eqNullSafe(F.col("country_code"))), F.lit(0))["files"]
    # The read task's number spreads repeated rows of a large slice.  It also keeps the sort above, which
    # the optimizer would drop in favour of the writer's own.
    file = F.pmod(F.xxhash64("video_id") + F.spark_partition_id(), F.coalesce(files, F.lit(1)))
    task = F.col("_first") + F.pmod(F.xxhash64("country_code", file), F.col("_parts")).cast("int")
    return placed.select(*facts.columns, task.alias("_task")).repartitionById(tasks, "_task").drop("_task")


def _facts_writer(facts: DataFrame):
    # Slices are small files of long texts, which zstd stores in two thirds of snappy's room.
    return dealt_facts(facts.select(*FACT_COLUMNS)).write.option("compression", "zstd").partitionBy(*SLICE_COLUMNS)


def append_facts(facts: DataFrame, path: str) -> None:
    """Add fact rows; a plain append, so loading a day twice doubles it."""
    _facts_writer(facts).mode("append").parquet(path)


def replace_fact_slices(facts: DataFrame, path: str) -> None:
    """Replace exactly the (extract_date, country_code) slices present in ``facts``."""
    _facts_writer(facts).mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)


def empty_fact_slice(spark: SparkSession, path: str, day: str, country_code: str) -> None:
    """Replace one stored slice with an empty file; a dynamic overwrite leaves slices without rows alone."""
    columns = [f for f in FACT_TABLE.fields if f.name not in SLICE_COLUMNS]
    (spark.createDataFrame([], T.StructType(columns)).coalesce(1).write.mode("overwrite")
     .option("partitionOverwriteMode", "static").parquet(f"{path}/extract_date={day}/country_code={country_code}"))


def write_facts(facts: DataFrame, path: str) -> None:
    """Write a whole fact table, partitioned by chart day and region."""
    _facts_writer(facts).mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)


def read_facts(spark: SparkSession, path: str) -> DataFrame:
    """The fact table with its declared types, columns in load order."""
    return spark.read.schema(FACT_TABLE).parquet(path).select(*FACT_COLUMNS)


# Summary tables ----------------------------------------------------------------------


def replace_table(df: DataFrame, path: str) -> None:
    """Replace a summary table whole."""
    df.write.mode("overwrite").parquet(path)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table written by these jobs."""
    return spark.read.parquet(path)


# JDBC --------------------------------------------------------------------------------


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict, partition_column: str | None = None,
              lower_bound: int | None = None, upper_bound: int | None = None,
              num_partitions: int | None = None) -> DataFrame:
    """Read a database table, in parallel ranges when a numeric partition column is given."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in properties.items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower_bound)
                  .option("upperBound", upper_bound).option("numPartitions", num_partitions))
    return reader.load()


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict, batch_size: int = 1000) -> None:
    """Append rows to a database table.

    Rows are grouped by slice first: each task then commits whole slices, so a
    failed task never leaves a slice half written.
    """
    (df.repartition(*[c for c in SLICE_COLUMNS if c in df.columns]).write.format("jdbc")
     .option("url", url).option("dbtable", table).option("batchsize", batch_size)
     .options(**properties).mode("append").save())


def replace_jdbc(df: DataFrame, url: str, table: str, properties: dict) -> None:
    """Replace a database table whole (its definition is kept with ``truncate``)."""
    (df.write.format("jdbc").option("url", url).option("dbtable", table).option("truncate", "true")
     .options(**properties).mode("overwrite").save())
