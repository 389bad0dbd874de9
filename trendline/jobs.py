"""Runnable jobs over a folder of chart tables.

Each function takes a SparkSession and the folder holding the chart tables
(``chart_pages``, ``snapshots``, ``trend_facts``, ``chart_regions`` as
``<name>.parquet``), reads what it needs and returns the job's result as a
lazy DataFrame.  Jobs that write (sinks, loads, streams) write under a fresh
folder of the cluster's shared ``spark.checkpoint.dir`` and return what they
wrote or a description of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendline.operators import approx, associations, channels, coverage, models, quality, summaries, transform, trends
from trendline.plans import daily, extract, keyed_loads, recovery
from trendline.sources import snapshots as sn
from trendline.sources import page_store, storage, tables
from trendline.sources.documents import write_files
from trendline.sources.pages import page_status
from trendline.sources.snapshots import slice_date
from trendline.streaming import landing

# Summaries of the fact table ---------------------------------------------------


def channel_stats(spark: SparkSession, root: str) -> DataFrame:
    """Views and likes per channel display name over every appearance."""
    return summaries.channel_stats(tables.trend_facts(spark, root))


def country_stats(spark: SparkSession, root: str) -> DataFrame:
    """Views and likes per region over every appearance."""
    return summaries.country_stats(tables.trend_facts(spark, root))


def channel_stats_ordered(spark: SparkSession, root: str) -> DataFrame:
    """The channel summary with its ascending position."""
    return summaries.channel_stats_ordered(tables.trend_facts(spark, root))


def country_stats_ordered(spark: SparkSession, root: str) -> DataFrame:
    """The region summary with its ascending position."""
    return summaries.country_stats_ordered(tables.trend_facts(spark, root))


def channel_stats_by_id(spark: SparkSession, root: str) -> DataFrame:
    """Channel summary keyed by channel id, with the names each id used."""
    return summaries.channel_stats_by_id(tables.trend_facts(spark, root))


def channel_daily_stats(spark: SparkSession, root: str) -> DataFrame:
    """Channel summary per chart day."""
    return summaries.channel_daily_stats(tables.trend_facts(spark, root))


def country_daily_stats(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct videos, views and likes per region and chart day."""
    return summaries.country_daily_stats(tables.trend_facts(spark, root))


def top_channels(spark: SparkSession, root: str) -> DataFrame:
    """The ten channel ids with the most summed views."""
    return summaries.top_channels(tables.trend_facts(spark, root), 10)


def top_videos_per_country_day(spark: SparkSession, root: str) -> DataFrame:
    """The ten most-viewed videos of each region's chart each day."""
    return summaries.top_videos_per_country_day(tables.trend_facts(spark, root), 10)


def engagement_ratio_by_channel(spark: SparkSession, root: str) -> DataFrame:
    """Likes per view of each channel id where both counts are known."""
    return summaries.engagement_ratio_by_channel(tables.trend_facts(spark, root))


def rolling_country_views(spark: SparkSession, root: str) -> DataFrame:
    """Daily views per region with a seven-day moving mean."""
    return summaries.rolling_country_views(tables.trend_facts(spark, root))


def category_share_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Share of each category among a region's appearances."""
    return summaries.category_share_by_country(tables.trend_facts(spark, root))


def channel_country_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Appearances of each channel id per configured region, as columns."""
    return summaries.channel_country_pivot(tables.trend_facts(spark, root))


def fact_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Null count of every fact column."""
    return summaries.fact_null_profile(tables.trend_facts(spark, root))


def chart_size_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct videos and duplicate rows per loaded slice."""
    return summaries.chart_size_by_day(tables.trend_facts(spark, root))


def localization_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of a region's appearances with a localized title."""
    return summaries.localization_rate(tables.trend_facts(spark, root))


# Landed snapshots ---------------------------------------------------------------


def latest_chart_day(snaps: DataFrame) -> str | None:
    """The latest valid chart day among landed documents, as ``yyyy-MM-dd``."""
    row = snaps.select(F.max(slice_date(F.col("extract_date"))).alias("d")).first()
    return None if row is None or row["d"] is None else row["d"].isoformat()


def explode_videos(spark: SparkSession, root: str) -> DataFrame:
    """One row per element of every landed document version."""
    return transform.explode_videos(tables.snapshots(spark, root))


def flatten_trends(spark: SparkSession, root: str) -> DataFrame:
    """Every landed element as a typed 25-column fact row, keyed by document and position."""
    return transform.flatten_trends(tables.snapshots(spark, root))


def typed_casts(spark: SparkSession, root: str) -> DataFrame:
    """Typed counters, sizes, licence flag, publish instant and chart day of every element."""
    return transform.typed_casts(tables.snapshots(spark, root))


def cast_failure_report(spark: SparkSession, root: str) -> DataFrame:
    """Present and untypable values per raw field."""
    return transform.cast_failure_report(tables.snapshots(spark, root))


def duration_compat(spark: SparkSession, root: str) -> DataFrame:
    """Positional clock text of every distinct duration."""
    return transform.duration_profile(tables.snapshots(spark, root), "compat")


def duration_exact(spark: SparkSession, root: str) -> DataFrame:
    """Unit-named HH:MM:SS clock of every distinct duration."""
    return transform.duration_profile(tables.snapshots(spark, root), "exact")


def duration_seconds(spark: SparkSession, root: str) -> DataFrame:
    """Seconds of every distinct duration."""
    return transform.duration_profile(tables.snapshots(spark, root), "seconds")


def duration_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Element counts per category and length class."""
    return transform.duration_buckets(tables.snapshots(spark, root))


def late_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents that landed after their chart day."""
    return transform.late_documents(tables.snapshots(spark, root))


def rewritten_documents(spark: SparkSession, root: str) -> DataFrame:
    """Paths written more than once and whether their chart changed."""
    return transform.rewritten_documents(tables.snapshots(spark, root))


def snapshot_json(spark: SparkSession, root: str) -> DataFrame:
    """Object name and JSON text of every landed version."""
    return transform.snapshot_json(tables.snapshots(spark, root))


def transform_day(spark: SparkSession, root: str, run_date: str | None = None) -> DataFrame:
    """Fact rows of one chart day (default: the latest day landed), appended to a fact table."""
    snaps = tables.snapshots(spark, root)
    run_date = run_date or latest_chart_day(snaps) or "1970-01-01"
    rows = transform.transform_day(snaps, run_date)
    storage.append_facts(rows, f"{tables.new_work_dir(spark, 'transform_day')}/facts")
    return rows


def load_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Landed documents against the fact rows of each slice."""
    return transform.load_reconciliation(tables.snapshots(spark, root), tables.trend_facts(spark, root))


def chart_position_moves(spark: SparkSession, root: str) -> DataFrame:
    """Day-over-day chart position changes from the landed chart order."""
    return transform.chart_position_moves(tables.snapshots(spark, root))


# Fact-table shaping and quality --------------------------------------------------


def conform_table(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows shaped to the declared 28-column table."""
    return transform.conform_table(tables.trend_facts(spark, root))


def key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Repeated or partly null values of the default three-column key."""
    return transform.key_violations(tables.trend_facts(spark, root))


def dedupe_fact_rows(spark: SparkSession, root: str) -> DataFrame:
    """The fact table without exact duplicate rows."""
    return transform.dedupe_fact_rows(tables.trend_facts(spark, root))


# Fetched chart pages ---------------------------------------------------------------


def _replay(spark: SparkSession, root: str) -> extract.ChartReplay:
    return extract.ChartReplay(tables.chart_pages(spark, root))


def latest_fetch_day(spark: SparkSession, root: str) -> str | None:
    """The latest chart day among fetched pages, as ``yyyy-MM-dd``."""
    row = tables.chart_pages(spark, root).select(F.max("extract_date").alias("d")).first()
    return None if row is None or row["d"] is None else row["d"].isoformat()


def chart_scan(spark: SparkSession, root: str) -> DataFrame:
    """Replay every run's next-page-token chain, one row per chain page."""
    return _replay(spark, root).chart_scan()


def normalize_items(spark: SparkSession, root: str) -> DataFrame:
    """Every item of the replayed chains as a flat 26-field video record."""
    return _replay(spark, root).items()


def assemble_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Each run's video ids in chain order; empty when its chain failed."""
    return _replay(spark, root).snapshots()


def failed_regions(spark: SparkSession, root: str) -> DataFrame:
    """Runs that end with an empty snapshot, with failing place and reason."""
    return _replay(spark, root).failed_runs()


def duplicate_items_within_chart(spark: SparkSession, root: str) -> DataFrame:
    """Videos listed more than once in one run's chart."""
    return _replay(spark, root).duplicate_items()


def latest_run_per_region_day(spark: SparkSession, root: str) -> DataFrame:
    """The run that stands for each region and day."""
    return extract.latest_run_per_region_day(page_status(tables.chart_pages(spark, root)))


def region_list_validation(spark: SparkSession, root: str) -> DataFrame:
    """Status of every configured region row."""
    return quality.region_list_validation(tables.chart_regions(spark, root))


def quarantine_bad_pages(spark: SparkSession, root: str) -> DataFrame:
    """Unusable or repeated fetched pages with their reason; the good ones are stored for later steps."""
    work = tables.new_work_dir(spark, "quarantine")
    good = quality.quarantine(tables.chart_pages(spark, root), f"{work}/bad_pages")
    storage.replace_table(good, f"{work}/good_pages")
    return storage.read_parquet(spark, f"{work}/bad_pages")


def channel_rank_history(spark: SparkSession, root: str) -> DataFrame:
    """Each channel's rank by views on every day it charted, and its move since the day before that."""
    return trends.channel_rank_history(tables.trend_facts(spark, root))


def dashboard_cube(spark: SparkSession, root: str) -> DataFrame:
    """Every subtotal by region, category and month."""
    return summaries.dashboard_cube(tables.trend_facts(spark, root))


def region_lead_lag(spark: SparkSession, root: str) -> DataFrame:
    """Which regions chart shared videos before which others."""
    return associations.region_lead_lag(tables.trend_facts(spark, root))


def tag_associations(spark: SparkSession, root: str) -> DataFrame:
    """Tags that videos use together, with their lift over chance."""
    return associations.tag_associations(tables.trend_facts(spark, root))


# Sinks and daily jobs -----------------------------------------------------------------


def snapshot_sink(spark: SparkSession, root: str) -> DataFrame:
    """Land the latest version of every path as one JSON document; report what was written."""

    latest = sn.chosen_versions(tables.snapshots(spark, root), usable_only=False)
    storage.write_documents(latest.select("country_code", "extract_date", "videos"),
                            f"{tables.new_work_dir(spark, 'snapshot_sink')}/raw")
    return latest.select("path", "doc_id", sn.n_elements().alias("n_videos"),
                         sn.document_json(F.col("country_code"), F.col("extract_date"), F.col("videos"))
                         .alias("document"))


def fact_partition_write(spark: SparkSession, root: str) -> DataFrame:
    """Store the fact table partitioned by chart day and region; rows per slice written."""
    path = f"{tables.new_work_dir(spark, 'fact_partition_write')}/facts"
    return daily.fact_partition_write(spark, tables.trend_facts(spark, root), path)


def merge_fact_slices(spark: SparkSession, root: str) -> DataFrame:
    """Upsert every usable landed document into a stored copy of the fact table."""
    path = f"{tables.new_work_dir(spark, 'merge_fact_slices')}/facts"
    storage.write_facts(tables.trend_facts(spark, root), path)
    return daily.merge_fact_slices(spark, tables.snapshots(spark, root), path)


def aggregate_stats(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild and replace both summary tables; both summaries by level."""
    targets = daily.Targets(tables.new_work_dir(spark, "aggregate_stats"))
    return daily.aggregate_stats(spark, tables.trend_facts(spark, root), targets)


def extract_day(spark: SparkSession, root: str, run_date: str | None = None) -> DataFrame:
    """Land one document per fetchable region for a day (default: the latest fetched day)."""
    run_date = run_date or latest_fetch_day(spark, root) or "1970-01-01"
    targets = daily.Targets(tables.new_work_dir(spark, "extract_day"))
    return daily.land_day(spark, tables.chart_pages(spark, root), tables.chart_regions(spark, root),
                          run_date, targets)


def daily_run(spark: SparkSession, root: str, run_date: str | None = None) -> DataFrame:
    """Whole daily run over a stored copy of the fact table (default: the latest fetched day)."""
    run_date = run_date or latest_fetch_day(spark, root) or "1970-01-01"
    targets = daily.Targets(tables.new_work_dir(spark, "daily_run"))
    storage.write_facts(tables.trend_facts(spark, root), targets.facts)
    return daily.daily_run(spark, tables.chart_pages(spark, root), tables.chart_regions(spark, root),
                           storage.read_facts(spark, targets.facts), run_date, targets)


def append_with_key_check(spark: SparkSession, root: str) -> DataFrame:
    """Add the landed rows whose key a stored copy of the fact table lacks; verdict on every landed row."""
    work = tables.new_work_dir(spark, "append_with_key_check")
    storage.write_facts(tables.trend_facts(spark, root), f"{work}/facts")
    batch = transform.flatten_trends(sn.chosen_versions(tables.snapshots(spark, root), usable_only=True))
    return keyed_loads.append_with_key_check(batch, storage.read_facts(spark, f"{work}/facts"), f"{work}/facts", f"{work}/report")


def declared_table_load(spark: SparkSession, root: str) -> DataFrame:
    """The declared video table: each video once, in its newest known state."""
    return keyed_loads.load_declared_table(tables.trend_facts(spark, root), f"{tables.new_work_dir(spark, 'declared')}/table")


def fetch_and_land(spark: SparkSession, root: str) -> DataFrame:
    """Fetch every chart day of all regions into a page store and land the documents; the stored answers.

    Recorded pages answer in place of the chart service, from the run that
    stands for each region and day.
    """
    pages = tables.chart_pages(spark, root)
    regions = quality.fetchable_regions(tables.chart_regions(spark, root)).select("country_code").distinct()
    charts = pages.select("extract_date").distinct().join(F.broadcast(regions))
    service = page_store.recorded_service(pages, extract.standing_runs(page_status(pages)))
    return recovery.fetch_and_land(charts, service, daily.Targets(tables.new_work_dir(spark, "fetch_and_land")))


def backfill_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Fill the region-days that a stored copy of the fact table lacks; what filled each, if anything."""
    facts, pages, snaps = tables.trend_facts(spark, root), tables.chart_pages(spark, root), tables.snapshots(spark, root)
    targets = daily.Targets(tables.new_work_dir(spark, "backfill_gaps"))
    storage.write_facts(facts, targets.facts)
    document = sn.document_json(F.col("country_code"), F.col("extract_date"), F.col("videos")).alias("document")
    write_files(sn.chosen_versions(snaps, usable_only=True).select(F.col("path").alias("name"), document), targets.raw)
    charts = recovery.expected_charts(tables.chart_regions(spark, root), facts, pages,
                                      snaps.select(slice_date(F.col("extract_date")).alias("extract_date")))
    return recovery.backfill_gaps(charts, pages, targets)


def view_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Next day's views of every charted video; the errors on the latest days are stored beside it."""
    work = tables.new_work_dir(spark, "view_forecast")
    storage.replace_table(models.view_forecast(tables.trend_facts(spark, root)), f"{work}/forecast")
    forecast = storage.read_parquet(spark, f"{work}/forecast")
    storage.replace_table(models.forecast_errors(forecast), f"{work}/errors")
    return forecast


# Streams --------------------------------------------------------------------------------


def _stream_dirs(spark: SparkSession, job: str) -> tuple[str, str]:
    base = tables.new_work_dir(spark, job)
    return f"{base}/out", f"{base}/checkpoint"


def _snapshot_source(root: str) -> str:
    return landing.file_glob(tables.table_path(root, tables.SNAPSHOTS))


def incremental_load(spark: SparkSession, root: str) -> DataFrame:
    """Stream landed documents into a fact table keeping each path's newest usable version."""
    target, checkpoint = _stream_dirs(spark, "incremental_load")
    return landing.incremental_load(spark, _snapshot_source(root), target, checkpoint)


def stream_channel_totals(spark: SparkSession, root: str) -> DataFrame:
    """Channel summary maintained as documents land, with retraction of rewritten paths."""
    target, checkpoint = _stream_dirs(spark, "stream_channel_totals")
    return landing.stream_channel_totals(spark, _snapshot_source(root), target, checkpoint)


def stream_slice_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per-path current size, versions and late versions, kept in streaming state."""
    target, checkpoint = _stream_dirs(spark, "stream_slice_counts")
    return landing.stream_slice_counts(spark, _snapshot_source(root), target, checkpoint)


def stream_landing_windows(spark: SparkSession, root: str) -> DataFrame:
    """Hourly counts of landed documents, empty documents and elements."""
    target, checkpoint = _stream_dirs(spark, "stream_landing_windows")
    return landing.stream_landing_windows(spark, _snapshot_source(root), target, checkpoint)


def stream_page_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Snapshots assembled from fetched pages as they arrive."""
    target, checkpoint = _stream_dirs(spark, "stream_page_ingest")
    source = landing.file_glob(tables.table_path(root, tables.CHART_PAGES))
    return landing.stream_page_ingest(spark, source, target, checkpoint)


# Chart dynamics, channel identity, estimates and models ---------------------------------


def video_trend_summary(spark: SparkSession, root: str) -> DataFrame:
    """First and last chart day, days, regions and best views of every video."""
    return trends.video_trend_summary(tables.trend_facts(spark, root))


def trend_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Runs of consecutive chart days of a video in one region."""
    return trends.trend_streaks(tables.trend_facts(spark, root))


def view_growth(spark: SparkSession, root: str) -> DataFrame:
    """Change in a video's views since its previous chart day in the region."""
    return trends.view_growth(tables.trend_facts(spark, root))


def widest_reach_videos(spark: SparkSession, root: str) -> DataFrame:
    """The videos charting in the most regions on each day."""
    return trends.widest_reach_videos(tables.trend_facts(spark, root))


def first_trending_country(spark: SparkSession, root: str) -> DataFrame:
    """Each video's first chart day and the regions charting it that day."""
    return trends.first_trending_country(tables.trend_facts(spark, root))


def publish_to_trend_lag(spark: SparkSession, root: str) -> DataFrame:
    """Days from publication to a video's first chart day."""
    return trends.publish_to_trend_lag(tables.trend_facts(spark, root))


def chart_entries_exits(spark: SparkSession, root: str) -> DataFrame:
    """Videos entering, leaving and staying in each region's chart day over day."""
    return trends.chart_entries_exits(tables.trend_facts(spark, root))


def country_chart_similarity(spark: SparkSession, root: str) -> DataFrame:
    """Shared videos and Jaccard overlap of two regions' charts on a day."""
    return trends.country_chart_similarity(tables.trend_facts(spark, root))


def blocked_but_trending(spark: SparkSession, root: str) -> DataFrame:
    """Appearances contradicting the video's own region restriction."""
    return trends.blocked_but_trending(tables.trend_facts(spark, root))


def channel_name_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Display names used by several channel ids."""
    return channels.channel_name_collisions(tables.trend_facts(spark, root))


def channel_renames(spark: SparkSession, root: str) -> DataFrame:
    """Channel ids seen under several names, in order of first use."""
    return channels.channel_renames(tables.trend_facts(spark, root))


def video_attribute_drift(spark: SparkSession, root: str) -> DataFrame:
    """Videos whose title, channel, duration or category changes between appearances."""
    return channels.video_attribute_drift(tables.trend_facts(spark, root))


def channel_identity_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Connected groups of channel ids linked by shared display names."""
    return channels.channel_identity_clusters(tables.trend_facts(spark, root))


def tag_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Videos and appearances per normalised tag."""
    return channels.tag_frequency(tables.trend_facts(spark, root))


def approx_distinct_videos_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct videos per region."""
    return approx.approx_distinct_videos_by_country(tables.trend_facts(spark, root))


def approx_view_quantiles_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Approximate view percentiles per region."""
    return approx.approx_view_quantiles_by_country(tables.trend_facts(spark, root))


def approx_top_tags(spark: SparkSession, root: str) -> DataFrame:
    """Most used normalised tags."""
    return approx.approx_top_tags(tables.trend_facts(spark, root))


def views_age_regression(spark: SparkSession, root: str) -> DataFrame:
    """Per category, least-squares line of log views on age in days."""
    return models.views_age_regression(tables.trend_facts(spark, root))


def predict_trend_days(spark: SparkSession, root: str) -> DataFrame:
    """Predicted chart days of every video from its first chart day."""
    return models.predict_trend_days(tables.trend_facts(spark, root))


def region_day_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Configured region-days with no usable landed chart."""
    return coverage.region_day_coverage(tables.snapshots(spark, root), tables.chart_regions(spark, root))


def fetch_health(spark: SparkSession, root: str) -> DataFrame:
    """Runs, pages, repeated fetches, failed runs and fetch time per region and day."""
    return extract.fetch_health(_replay(spark, root))


def channel_category_mix(spark: SparkSession, root: str) -> DataFrame:
    """Share of each category in every channel id's appearances."""
    return channels.channel_category_mix(tables.trend_facts(spark, root))


def snapshot_scan(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Land the latest version of every document, then scan one day of the raw zone back.

    The scan uses the explicit document schema and lists only that day's
    folder (default: the latest chart day).
    """
    snaps = tables.snapshots(spark, root)
    day = day or latest_chart_day(snaps) or "1970-01-01"
    raw = f"{tables.new_work_dir(spark, 'snapshot_scan')}/raw"
    latest = sn.chosen_versions(snaps, usable_only=False)
    storage.write_documents(latest.select("country_code", "extract_date", "videos"), raw)
    return storage.read_documents(spark, raw, day)


def fact_append(spark: SparkSession, root: str) -> DataFrame:
    """Append the latest day's fact rows to a fact table twice, as a rerun would, and read it back.

    The append sink is a plain append: loading the same day again adds its
    rows again, which is why the daily run replaces slices instead.
    """
    snaps = tables.snapshots(spark, root)
    day = latest_chart_day(snaps) or "1970-01-01"
    path = f"{tables.new_work_dir(spark, 'fact_append')}/facts"
    rows = transform.transform_day(snaps, day)
    storage.append_facts(rows, path)
    storage.append_facts(rows, path)
    return storage.read_facts(spark, path)


def summary_overwrite(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the channel summary twice into the same table; the table holds one copy."""
    targets = daily.Targets(tables.new_work_dir(spark, "summary_overwrite"))
    facts = tables.trend_facts(spark, root)
    daily.rebuild_summaries(spark, facts, targets)
    daily.rebuild_summaries(spark, facts, targets)
    return storage.read_parquet(spark, targets.channel_summary)


def video_region_spread(spark: SparkSession, root: str) -> DataFrame:
    """Order in which regions picked each video up during its first week."""
    return trends.video_region_spread(tables.trend_facts(spark, root))
