"""Structured Streaming jobs over landed documents and fetched pages.

Sources are Parquet folders (or globs) of landed snapshot rows or fetched page
rows read with ``readStream`` and an explicit schema; progress lives in the
query checkpoint, so a stopped job resumes with the files it has not seen.

Slice-keyed results are kept with an idempotent ``foreachBatch`` upsert:

* a narrow, append-only *version log* records the document version loaded for
  each path; the current version of a path is the log's latest entry, so
  replaying a batch after a failure appends nothing new in effect;
* the path's rows (fact rows, or per-channel partial sums) are written into a
  table partitioned by the path with dynamic partition overwrite, so a newer
  version replaces its slice whole and retracts the old contribution, while an
  empty version never removes rows.

Aggregations whose state is small (one row per path or per hour) use Spark's
streaming aggregation with its state store instead.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendline.functions.casts import utc_date
from trendline.functions.measures import rounded_quotient
from trendline.operators.transform import fact_columns
from trendline.schemas import FACT_COLUMNS, FACT_TABLE, SNAPSHOT_TABLE
from trendline.sources import storage
from trendline.sources.pages import page_status
from trendline.sources.snapshots import elements, n_elements, slice_date

CHART_PAGE_TABLE = T.StructType([
    T.StructField("page_id", T.LongType()), T.StructField("run_id", T.LongType()),
    T.StructField("country_code", T.StringType()), T.StructField("extract_date", T.DateType()),
    T.StructField("page_no", T.IntegerType()), T.StructField("page_token", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()), T.StructField("http_status", T.IntegerType()),
    T.StructField("ok", T.BooleanType()), T.StructField("body", T.StringType()),
])


def file_glob(path: str) -> str:
    """A glob matching exactly one file, so a single Parquet file can be a stream source."""
    return f"{path[:-1]}[{path[-1]}]"


def snapshot_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed snapshot rows as a file stream with the snapshot schema."""
    reader = spark.readStream.schema(SNAPSHOT_TABLE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def page_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Fetched page rows as a file stream with the page schema."""
    reader = spark.readStream.schema(CHART_PAGE_TABLE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _run(stream_writer, checkpoint: str) -> None:
    q = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).limit(0).collect()
        return True
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):  # nothing written yet
            return False
        raise


# Slice upserts -----------------------------------------------------------------------

VERSION_LOG = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("landed_at", T.TimestampType()),
    T.StructField("doc_id", T.LongType()), T.StructField("batch", T.LongType()),
])


@dataclass
class SliceUpsert:
    """``foreachBatch`` writer replacing each path's slice with its newest usable version."""

    target: str
    content: str  # "facts" or "channel_partials"

    @property
    def log_path(self) -> str:
        return f"{self.target}/_versions"

    @property
    def data_path(self) -> str:
        return f"{self.target}/data"

    def current_versions(self, spark: SparkSession) -> DataFrame:
        if not _exists(spark, self.log_path):
            return spark.createDataFrame([], "path string, cur struct<landed_at: timestamp, doc_id: bigint>")
        log = spark.read.schema(VERSION_LOG).parquet(self.log_path)
        return log.groupBy("path").agg(F.max_by(F.struct("landed_at", "doc_id"),
                                                F.struct("landed_at", "doc_id")).alias("cur"))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        usable = batch.select("path", "doc_id", "landed_at", n_elements().alias("n")).where(F.col("n") > 0)
        best = usable.groupBy("path").agg(F.max_by(F.struct("landed_at", "doc_id"),
                                                   F.struct("landed_at", "doc_id")).alias("best"))
        cur = self.current_versions(spark)
        newer = (best.join(cur, "path", "left")
                 .where(F.col("cur").isNull() | (F.col("best") > F.col("cur")))
                 .select("path", F.col("best.landed_at").alias("landed_at"), F.col("best.doc_id").alias("doc_id"),
                         F.lit(batch_id).cast("bigint").alias("batch")))
        staged = f"{self.target}/_staging/batch={batch_id}"
        newer.write.mode("overwrite").parquet(staged)
        newer = spark.read.schema(VERSION_LOG).parquet(staged)
        if newer.isEmpty():
            return
        docs = batch.join(newer.select("doc_id"), "doc_id", "left_semi")
        (storage.dealt(self._rows(docs), ["slice"]).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("slice").parquet(self.data_path))
        newer.write.mode("append").parquet(self.log_path)

    def _rows(self, docs: DataFrame) -> DataFrame:
        el = elements(docs, "path", "country_code", "extract_date")
        if self.content == "facts":
            return el.select(F.col("path").alias("slice"), *fact_columns())
        if self.content == "channel_partials":
            facts = el.select(F.col("path").alias("slice"), *fact_columns())
            return facts.groupBy("slice", "channel_name").agg(
                F.sum(F.col("views").cast("decimal(20,0)")).alias("sum_views"), F.count("views").alias("n_views"),
                F.sum(F.col("likes").cast("decimal(20,0)")).alias("sum_likes"), F.count("likes").alias("n_likes"),
                F.count("channel_name").alias("n_named"))
        raise ValueError(self.content)


def incremental_load(spark: SparkSession, source: str, target: str, checkpoint: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep a fact table that reflects each path's newest usable landed document.

    Returns the fact rows held after all available input was processed.
    """
    upsert = SliceUpsert(target, "facts")
    _run(snapshot_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(upsert), checkpoint)
    return incremental_facts(spark, target)


def incremental_facts(spark: SparkSession, target: str) -> DataFrame:
    """The fact rows an incremental load currently holds (empty and typed before the first batch)."""
    data = f"{target}/data"
    if not _exists(spark, data):
        return spark.createDataFrame([], FACT_TABLE)
    schema = T.StructType(list(FACT_TABLE.fields) + [T.StructField("slice", T.StringType())])
    return spark.read.schema(schema).parquet(data).select(*FACT_COLUMNS)


def stream_channel_totals(spark: SparkSession, source: str, target: str, checkpoint: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Channel summary kept current as documents land; a rewritten path retracts its old slice."""
    upsert = SliceUpsert(target, "channel_partials")
    _run(snapshot_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(upsert), checkpoint)
    partials = spark.read.parquet(f"{target}/data") if _exists(spark, f"{target}/data") else None
    if partials is None:
        return spark.createDataFrame([], "channel_name string, total_views bigint, views_on_average double, "
                                         "total_likes bigint, likes_on_average double, total_videos_in_trends bigint")
    g = partials.groupBy("channel_name").agg(
        F.sum("sum_views").alias("sv"), F.sum("n_views").alias("nv"),
        F.sum("sum_likes").alias("sl"), F.sum("n_likes").alias("nl"), F.sum("n_named").alias("nn"))
    return g.select(
        "channel_name",
        F.coalesce("sv", F.lit(0)).cast("bigint").alias("total_views"),
        F.coalesce(rounded_quotient(F.col("sv"), F.col("nv")), F.lit(0.0)).alias("views_on_average"),
        F.coalesce("sl", F.lit(0)).cast("bigint").alias("total_likes"),
        F.coalesce(rounded_quotient(F.col("sl"), F.col("nl")), F.lit(0.0)).alias("likes_on_average"),
        F.col("nn").cast("bigint").alias("total_videos_in_trends"))


# Streaming aggregations ---------------------------------------------------------------


def _complete_to_table(agg: DataFrame, target: str, checkpoint: str) -> None:
    def overwrite(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target)
    _run(agg.writeStream.outputMode("complete").foreachBatch(overwrite), checkpoint)


def stream_slice_counts(spark: SparkSession, source: str, target: str, checkpoint: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Per path: its latest version's day and region, current size, versions and late versions."""
    s = snapshot_stream(spark, source, max_files_per_trigger)
    n = n_elements()
    order = F.struct("landed_at", "doc_id")
    late = utc_date(F.col("landed_at")) > slice_date(F.col("extract_date"))
    agg = s.groupBy("path").agg(
        F.max_by(F.struct("extract_date", "country_code"), order).alias("latest"),
        F.max_by(F.when(n > 0, n), F.when(n > 0, order)).alias("n_videos"),
        F.count(F.lit(1)).alias("versions"),
        F.count_if(F.coalesce(late, F.lit(False))).alias("late_versions"))
    _complete_to_table(agg, target, checkpoint)
    out = spark.read.parquet(target)
    return out.select("path", slice_date(F.col("latest.extract_date")).alias("extract_date"),
                      F.col("latest.country_code").alias("country_code"),
                      F.coalesce("n_videos", F.lit(0)).cast("int").alias("n_videos"),
                      "versions", "late_versions")


def stream_landing_windows(spark: SparkSession, source: str, target: str, checkpoint: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Hourly landing counts by landing time; no row is dropped as late."""
    s = snapshot_stream(spark, source, max_files_per_trigger)
    n = n_elements()
    agg = s.groupBy(F.window("landed_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("documents"), F.count_if(n == 0).alias("empty_documents"),
        F.sum(n.cast("bigint")).alias("elements"))
    _complete_to_table(agg, target, checkpoint)
    return spark.read.parquet(target).select(F.col("w.start").alias("window_start"), "documents",
                                             "empty_documents", F.coalesce("elements", F.lit(0)).alias("elements"))


# Page ingest ---------------------------------------------------------------------------


@dataclass
class PageIngest:
    """``foreachBatch`` writer assembling run snapshots as their pages arrive.

    Arrived pages are stored under their batch, and so is the state of every
    run that has pages in it: its snapshot, and whether its chain has ended (a
    last page without a next token, or a failure other than a token not yet
    seen).  A run that ended is landed as its region-day document, once.  Only
    runs of the batch are replayed.

    A batch that is processed again reads earlier batches only and overwrites
    what it wrote before, so a stop at any point changes nothing.  ``target``
    therefore belongs to one stream checkpoint.
    """

    target: str

    @property
    def pages_path(self) -> str:
        return f"{self.target}/pages"

    @property
    def runs_path(self) -> str:
        return f"{self.target}/runs"

    @property
    def raw_path(self) -> str:
        return f"{self.target}/raw"

    def runs(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """The latest state of every run, as of all batches or of those ``before`` one."""
        if not _exists(spark, self.runs_path):
            return spark.createDataFrame([], RUN_STATES)
        states = spark.read.schema(RUN_STATES).parquet(self.runs_path)
        if before is not None:
            states = states.where(F.col("batch") < before)
        row = F.struct(*[c for c in RUN_STATES.names if c != "run_id"])
        return states.groupBy("run_id").agg(F.max_by(row, "batch").alias("s")).select("run_id", "s.*")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        from trendline.plans.extract import ChartReplay, day_documents, standing_runs
        spark = batch.sparkSession
        batch.write.mode("overwrite").partitionBy("extract_date").parquet(f"{self.pages_path}/batch={batch_id}")
        days = [r["extract_date"] for r in batch.select("extract_date").distinct().collect()]
        if not days:
            return
        stored = spark.read.schema(T.StructType([*CHART_PAGE_TABLE, T.StructField("batch", T.LongType())])).parquet(self.pages_path)
        stored = stored.where((F.col("batch") <= batch_id) & F.col("extract_date").isin(days)).drop("batch")
        landed = self.runs(spark, before=batch_id).where("ended").select("run_id")
        touched = batch.select("run_id").distinct().join(landed, "run_id", "left_anti")
        replay = ChartReplay(stored.join(touched, "run_id", "left_semi"))
        ended = F.col("reason").isNull() | (F.col("reason") != "missing_page")
        states = replay.snapshots().join(replay.outcomes.select("run_id", "outcome", ended.alias("ended")), "run_id")
        path = f"{self.target}/_staging/batch={batch_id}"
        states.write.mode("overwrite").parquet(path)
        states = spark.read.parquet(path)
        # Of all ended runs of a region and day, one document stands.
        done = states.where("ended").select("run_id")
        standing = standing_runs(page_status(stored.join(landed.unionByName(done), "run_id", "left_semi"))).select("run_id")
        report = states.where("ended").join(standing, "run_id", "left_semi").select(
            "run_id", "country_code", "extract_date", F.col("outcome").alias("status"))
        storage.write_documents(day_documents(replay, report), self.raw_path)
        states.drop("outcome").write.mode("overwrite").parquet(f"{self.runs_path}/batch={batch_id}")


RUN_STATES = T.StructType([
    T.StructField("run_id", T.LongType()), T.StructField("country_code", T.StringType()), T.StructField("extract_date", T.DateType()),
    T.StructField("n_videos", T.IntegerType()), T.StructField("video_ids", T.ArrayType(T.StringType())),
    T.StructField("ended", T.BooleanType()), T.StructField("batch", T.LongType()),
])


def stream_page_ingest(spark: SparkSession, source: str, target: str, checkpoint: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Snapshots assembled from pages as they arrive.

    Runs still waiting for a page show as empty in the result, but are not
    landed: a later call completes them.
    """
    ingest = PageIngest(target)
    _run(page_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(ingest), checkpoint)
    return ingest.runs(spark).select("run_id", "country_code", "extract_date", "n_videos", "video_ids")


# Reference SQL (DuckDB) for the final state of each stream -----------------------------

def _sql() -> dict[str, str]:
    from trendline.operators import summaries
    from trendline.plans.daily import USABLE_FACT_ROWS_SQL
    from trendline.plans.extract import ASSEMBLE_SNAPSHOTS_SQL
    from trendline.operators.transform import DATE_SQL
    channel = summaries.CHANNEL_STATS_SQL.replace("from trend_facts", "from incremental")
    return {
        "incremental_load": USABLE_FACT_ROWS_SQL,
        "stream_channel_totals": f"with incremental as ({USABLE_FACT_ROWS_SQL}) {channel}",
        "stream_page_ingest": ASSEMBLE_SNAPSHOTS_SQL,
        "stream_slice_counts": f"""select path,
  {DATE_SQL.format(c='arg_max(extract_date, (landed_at, doc_id))')} as extract_date,
  arg_max(country_code, (landed_at, doc_id)) as country_code,
  cast(coalesce(arg_max(len(videos), (landed_at, doc_id)) filter (where len(videos) > 0), 0) as integer) as n_videos,
  count(*) as versions,
  count(*) filter (where cast(timezone('UTC', landed_at) as date) > {DATE_SQL.format(c='extract_date')}) as late_versions
from snapshots group by path""",
        "stream_landing_windows": """select time_bucket(interval 1 hour, timezone('UTC', landed_at)) as window_start,
  count(*) as documents, count(*) filter (where len(videos) = 0) as empty_documents, sum(len(videos)) as elements
from snapshots group by 1""",
    }


STREAM_SQL = _sql()
