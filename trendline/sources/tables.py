"""Readers for the chart tables and the shared work folder.

Tables are Parquet files named ``<name>.parquet`` under a root folder given by
the caller.  Scans are lazy: callers select columns and filter, and Catalyst
pushes both into the Parquet reader.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHART_PAGES = "chart_pages"
SNAPSHOTS = "snapshots"
TREND_FACTS = "trend_facts"
CHART_REGIONS = "chart_regions"


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Lazy scan of one chart table under ``root``."""
    return spark.read.parquet(table_path(root, name))


def chart_pages(spark: SparkSession, root: str) -> DataFrame:
    """Fetched chart pages."""
    return read_table(spark, root, CHART_PAGES)


def snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Landed country documents, every version."""
    return read_table(spark, root, SNAPSHOTS)


def trend_facts(spark: SparkSession, root: str) -> DataFrame:
    """The fact table of chart appearances."""
    return read_table(spark, root, TREND_FACTS)


def chart_regions(spark: SparkSession, root: str) -> DataFrame:
    """The configured region list."""
    return read_table(spark, root, CHART_REGIONS)


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``.

    Jobs that cut lineage or write intermediate tables put them here, never in
    a machine-local folder.  Raises ValueError if the session names none.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder name under the shared root for one run of ``job``."""
    return f"{shared_root(spark)}/trendline/{job}-{uuid.uuid4().hex[:12]}"
