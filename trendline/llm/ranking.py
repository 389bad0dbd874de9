"""Row numbers over a whole table without a single-task window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendline.sources.tables import shared_root


def numbered(df: DataFrame, group: str, order: list[Column], name: str) -> DataFrame:
    """``df`` with ``name``, the place from 1 of each row within its ``group`` under ``order``.

    Rows are sorted by range over all tasks, so a group may span many of them;
    each task numbers its own rows and adds what earlier tasks hold of the
    group, one row per task and group.  The sorted rows are checkpointed,
    which fixes the tasks' contents.  A null group counts as a group.
    """
    shared_root(df.sparkSession)
    keys = [F.col(group).asc_nulls_last(), *order]
    placed = df.repartitionByRange(*keys).withColumn("_task", F.spark_partition_id()).checkpoint()
    held = placed.groupBy("_task", F.col(group).alias("_group")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("_group").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    held = held.select("_task", "_group", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    own = F.row_number().over(Window.partitionBy("_task", group).orderBy(*order))
    return (placed.withColumn("_own", own).alias("a").join(
        F.broadcast(held).alias("b"), (F.col("a._task") == F.col("b._task")) & F.col(group).eqNullSafe(F.col("_group")))
        .select(*(F.col(f"a.{c}") for c in df.columns), (F.col("_own") + F.col("_before")).alias(name)))
