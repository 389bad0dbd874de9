"""Clean a corpus and turn it into training tokens, stage by stage.

``run`` applies STAGES in order.  Each stage reads what its predecessor wrote
and returns a DataFrame; all but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendline.llm import language, mixing, ngram_join, quality, segmentation
from trendline.llm.staging import staged
from trendline.sources.tables import read_table


def identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the corpus names; those without any letters go."""
    profiles = language.learn_profiles(docs)
    return docs.where(language.identify(F.col("text"), profiles)["lang"] != language.UNKNOWN)


def good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality labels speak for."""
    model = quality.learn_quality(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(quality.quality_score(F.col("text"), model) >= 0.3)


def distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near copies: the one with the smallest id, null ids last.

    Texts without words are copies only of those with the same id.
    """
    rows = _told_apart(docs)
    texts = rows.select("row", "document.doc_id", "document.text")
    groups = ngram_join.jaccard_components(texts, id_col="row").withColumnRenamed("doc_id", "row")
    empty = F.col("n_shingles") == 0
    kept = (texts.select("row", "doc_id").join(groups, "row")
            .groupBy(F.when(~empty, F.col("component_id")).alias("group"), F.when(empty, F.col("doc_id")).alias("id"))
            .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))["row"].alias("row")))
    return rows.join(kept.select("row"), "row", "left_semi").select("document.*")


def balanced(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sources brought to equal shares; a row may leave or come up to three times."""
    rows = _told_apart(docs)
    texts = rows.select("row", "document.doc_id", "document.text", "document.source")
    copies = mixing.mix(texts, lambda i: 1, keep=("row",)).select("row", "copies").where("copies > 0")
    return rows.join(copies, "row").withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select("document.*")


def _told_apart(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` as ``document``, with ``row``, a number of its own, as ids may be null or repeated.

    The rows are written, since the numbers would change if they were computed anew.
    """
    document = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("document")
    return staged(docs.select(document, F.monotonically_increasing_id().alias("row")), "numbered-rows")


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Two distinct sampled segmentations of each document as token ids, checked against the text."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return segmentation.sample_segmentations(docs, model, k=2)


STAGES = [
    ("language ID", identified),
    ("quality classifier", good),
    ("n-gram Jaccard join", distinct),
    ("mixing sources to target weights", balanced),
    ("SentencePiece encoding and decoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The result of the last stage over the whole ``documents`` table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-").lower())
    return STAGES[-1][1](spark, docs, sf_dir)
