"""Loads that keep a table's key: checked appends, and one current row per video."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendline.operators.transform import CHOSEN_CTE, CONFORM_TABLE_SQL, DEFAULT_KEY, FLATTEN_TRENDS_SQL, conform_table, key_violations
from trendline.schemas import FACT_COLUMNS
from trendline.sources import storage
from trendline.sources.tables import shared_root


def key_verdicts(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """``batch`` (``doc_id``, ``pos`` and fact columns) with a ``verdict`` on each row's key.

    ``null_key``, ``stored`` (the table has the key), ``repeated`` (an earlier
    row of the batch has it) or ``new``.  Keys are compared exactly.
    """
    row = F.struct("doc_id", "pos")
    whole = batch.dropna(subset=DEFAULT_KEY)
    firsts = whole.groupBy(*DEFAULT_KEY).agg(F.min(row).alias("first"))
    held = stored.select(*DEFAULT_KEY, F.lit(True).alias("held")).distinct()
    known = firsts.join(held, DEFAULT_KEY, "left")
    verdict = (F.when(F.col("first").isNull(), "null_key").when(F.col("held"), "stored")
               .when(F.col("first") != row, "repeated").otherwise("new"))
    return batch.join(known, DEFAULT_KEY, "left").select("doc_id", "pos", *FACT_COLUMNS, verdict.alias("verdict"))


def append_with_key_check(batch: DataFrame, stored: DataFrame, facts_path: str, report_path: str) -> DataFrame:
    """Append the rows of ``batch`` whose key is new to the facts at ``facts_path``; returns every row's verdict.

    The verdicts are written under ``report_path`` before anything is
    appended, and rows set aside stay there whole, under ``rejected``.
    Appended keys count as stored, so a rerun appends nothing.
    """
    key_verdicts(batch, stored).write.parquet(f"{report_path}/checked")
    checked = batch.sparkSession.read.parquet(f"{report_path}/checked")
    checked.where("verdict <> 'new'").write.parquet(f"{report_path}/rejected")
    storage.append_facts(checked.where("verdict = 'new'").select(*FACT_COLUMNS), facts_path)
    return checked.select("doc_id", "pos", *DEFAULT_KEY, "verdict")


def newest_states(rows: DataFrame) -> DataFrame:
    """One whole row per video: the latest day's, then the most viewed, then the smallest row.

    ``rows`` has the fact columns and perhaps others, which go along.
    """
    order = [F.col("extract_date").isNull(), -F.unix_date("extract_date"), F.col("views").isNull(), F.bitwise_not("views")]
    columns = [*FACT_COLUMNS, *(c for c in rows.columns if c not in FACT_COLUMNS)]
    ranked = F.struct(*[c.alias(f"_{i}") for i, c in enumerate(order)], *columns)
    best = rows.groupBy(F.col("video_id").alias("key")).agg(F.min(ranked).alias("row"))
    return best.select(*[F.col("row")[c].alias(c) for c in rows.columns])


def load_declared_table(facts: DataFrame, target: str, stored: DataFrame | None = None) -> DataFrame:
    """Write the declared video table, keyed by ``video_id``, to the new folder ``target``.

    Rows of ``stored``, an earlier version of the table, compete with those of
    ``facts``: a video's row is replaced by a newer state, never by an older
    one.  The files of ``stored`` stay as they are.  Raises ValueError, and
    writes nothing, if a video id is null or repeated.
    """
    shared_root(facts.sparkSession)
    rows = conform_table(newest_states(facts))
    if stored is not None:
        rows = newest_states(rows.unionByName(stored))
    rows = rows.checkpoint()
    if not key_violations(rows, ["video_id"]).isEmpty():
        raise ValueError("the declared table needs one row per video id, and none without an id")
    rows.write.parquet(target)
    return facts.sparkSession.read.parquet(target)


APPEND_WITH_KEY_CHECK_SQL = f"""with {CHOSEN_CTE},
batch as (select * from ({FLATTEN_TRENDS_SQL}) where doc_id in (select doc_id from chosen)),
ranked as (select *, row_number() over (partition by video_id, country_code, extract_date order by doc_id, pos) as r from batch)
select doc_id, pos, video_id, country_code, extract_date,
  case when video_id is null or country_code is null or extract_date is null then 'null_key'
       when (video_id, country_code, extract_date) in (select (video_id, country_code, extract_date) from trend_facts) then 'stored'
       when r > 1 then 'repeated' else 'new' end as verdict from ranked"""

DECLARED_TABLE_LOAD_SQL = CONFORM_TABLE_SQL.replace("from trend_facts", f"""from (select * from trend_facts
  qualify row_number() over (partition by video_id order by extract_date desc, views desc nulls last,
    {', '.join(f'{c} nulls first' for c in FACT_COLUMNS)}) = 1)""")
