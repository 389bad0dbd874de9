"""Models of chart life: views against age, and how long a video keeps trending."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendline.functions.casts import utc_date


def views_age_regression(facts: DataFrame) -> DataFrame:
    """Per category, the least-squares line of ln(1 + views) on days since publication."""
    x = F.datediff("extract_date", utc_date(F.col("publish_time"))).cast("double")
    used = facts.where(F.col("views").isNotNull() & F.col("publish_time").isNotNull()
                       & F.col("category_id").isNotNull()).select(
        "category_id", x.alias("x"), F.log1p(F.col("views").cast("double")).alias("y")).where(F.col("x") >= 0)
    return used.groupBy("category_id").agg(
        F.count(F.lit(1)).alias("n"), F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"))


def first_appearance_features(facts: DataFrame) -> DataFrame:
    """One row per video: what is known on its first chart day, and how many days it trended.

    Features: regions charting it on the first day, its best views, likes and
    comments that day, days since publication, category, and whether its
    duration exceeds 20 minutes.  Label: distinct chart days overall.
    """
    v = facts.where(F.col("video_id").isNotNull() & F.col("extract_date").isNotNull())
    # Two partially aggregated passes and no join: per video and day, then the
    # first day's figures per video with min_by, so a hot video costs nothing extra.
    per_day = v.groupBy("video_id", "extract_date").agg(
        F.count_distinct("country_code").alias("regions"),
        F.max("views").alias("views"), F.max("likes").alias("likes"), F.max("comment").alias("comments"),
        F.min("publish_time").alias("published"), F.min("category_id").alias("category_id"),
        F.max(F.length("video_duration") > 5).alias("long_clock"))
    day1 = per_day.groupBy("video_id").agg(
        F.min("extract_date").alias("first_date"), F.count(F.lit(1)).alias("days"),
        F.min_by(F.struct("regions", "views", "likes", "comments", "published", "category_id", "long_clock"),
                 "extract_date").alias("d")).select("video_id", "first_date", "days", "d.*")
    return day1.select(
        "video_id", "first_date", "days",
        F.col("regions").cast("double").alias("regions"),
        F.log1p(F.coalesce(F.col("views"), F.lit(0)).cast("double")).alias("log_views"),
        F.log1p(F.coalesce(F.col("likes"), F.lit(0)).cast("double")).alias("log_likes"),
        F.log1p(F.coalesce(F.col("comments"), F.lit(0)).cast("double")).alias("log_comments"),
        F.coalesce(F.datediff("first_date", utc_date(F.col("published"))), F.lit(0)).cast("double").alias("age"),
        F.coalesce(F.col("category_id").try_cast("double"), F.lit(-1.0)).alias("category"),
        F.coalesce(F.col("long_clock").cast("double"), F.lit(0.0)).alias("long_clock"))


FEATURES = ["regions", "log_views", "log_likes", "log_comments", "age", "long_clock"]


def predict_trend_days(facts: DataFrame, holdout_fraction: float = 0.2, seed: int = 7) -> DataFrame:
    """Predicted days in the charts for every video, from its first chart day.

    A regularised linear regression (Spark ML, trained on executors over
    standardised features) is fit on most videos; a ``holdout_fraction`` of them, chosen by a hash of the
    video id so the split is stable across runs, is held out for evaluation.
    Returns video_id, first_date, days (observed), predicted_days and split.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    data = first_appearance_features(facts)
    bucket = F.pmod(F.xxhash64("video_id", F.lit(seed)), F.lit(1000))
    data = data.withColumn(
        "split", F.when(bucket >= int(holdout_fraction * 1000), F.lit("train")).otherwise(F.lit("test")))
    data = data.withColumn("label", F.col("days").cast("double"))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="label", regParam=0.01, elasticNetParam=0.0,
                         standardization=True),
    ]).fit(data.where(F.col("split") == "train"))
    scored = model.transform(data)
    return scored.select("video_id", "first_date", "days",
                         F.greatest(F.lit(1.0), F.col("prediction")).alias("predicted_days"), "split")


def daily_views(facts: DataFrame) -> DataFrame:
    """Views of each video in a region on each day, the next day's, and the days since it first charted there.

    Only rows with views of 0 or more count; of several the largest.
    """
    views = facts.where("views is not null").groupBy("video_id", "country_code", "extract_date").agg(F.max("views").alias("views"))
    days = Window.partitionBy("video_id", "country_code").orderBy("extract_date")
    following = F.when(F.lead("extract_date").over(days) == F.date_add("extract_date", 1), F.lead("views").over(days))
    return views.where("views >= 0").select(
        "*", following.alias("actual_next"), F.datediff("extract_date", F.first("extract_date").over(days)).alias("age"))


def view_forecast(facts: DataFrame, held_out: float = 0.2) -> DataFrame:
    """Next day's views of every charted video in each region, from how views usually grow.

    A video gains most when it is new in a region's charts.  The usual growth
    for each number of days since then is the mean change in log views, learned
    from days before the latest ``held_out`` of all chart days; few examples
    are drawn towards the mean of all.  Without any, views stay as they are.
    """
    chart_days = sorted(r[0] for r in facts.select("extract_date").distinct().collect() if r[0])  # days of the calendar
    tested = math.ceil(len(chart_days) * held_out)
    first = F.lit(chart_days[-tested] if tested else None).cast("date")
    rows = daily_views(facts)
    growth = F.log1p(F.col("actual_next").cast("double")) - F.log1p(F.col("views").cast("double"))
    known = rows.where(F.col("actual_next").isNotNull() & (F.date_add("extract_date", 1) < first)).select("age", growth.alias("growth"))
    sums = known.groupBy("age").agg(F.sum("growth").alias("sum"), F.count("growth").alias("n")).collect()  # one row a day of age
    mean = sum(r["sum"] for r in sums) / max(1, sum(r["n"] for r in sums))
    usual = facts.sparkSession.createDataFrame(
        [(r["age"], (r["sum"] + 10 * mean) / (r["n"] + 10)) for r in sums], "age int, growth double")
    old = usual.where(F.col("age") >= 14).agg(F.avg("growth")).first()[0]
    expected = F.coalesce("growth", F.when(F.col("age") >= 14, F.lit(old).cast("double")), F.lit(mean))
    return rows.join(F.broadcast(usual), "age", "left").select(
        "video_id", "country_code", "extract_date", "views", "actual_next",
        F.when(F.col("extract_date") >= first, "test").otherwise("train").alias("split"),
        F.greatest(F.lit(0.0), F.expm1(F.log1p(F.col("views").cast("double")) + expected)).alias("predicted_next"))


def forecast_errors(forecast: DataFrame) -> DataFrame:
    """Mean squared error in log views over the test days: ``forecast_error``, and ``unchanged_error`` of predicting no change."""
    def error(guess: str):
        return F.avg(F.pow(F.log1p(F.col(guess).cast("double")) - F.log1p(F.col("actual_next").cast("double")), 2))

    tested = forecast.where("split = 'test' and actual_next is not null")
    return tested.agg(F.count(F.lit(1)).alias("n"), error("predicted_next").alias("forecast_error"), error("views").alias("unchanged_error"))


# Reference SQL (DuckDB) ----------------------------------------------------------------

VIEWS_AGE_REGRESSION_SQL = """with u as (select category_id,
    cast(extract_date - cast(timezone('UTC', publish_time) as date) as double) as x, ln(1 + views) as y
  from trend_facts where views is not null and publish_time is not null and category_id is not null)
select category_id, count(*) as n, regr_slope(y, x) as slope, regr_intercept(y, x) as intercept
from u where x >= 0 group by category_id"""
