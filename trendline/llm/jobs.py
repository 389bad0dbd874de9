"""Runnable jobs over a folder of corpus tables: (spark, tables_folder) -> DataFrame.

The tables are ``documents``, ``labels``, ``pages``, ``embeddings`` and
``benchmark``, each ``<name>.parquet``.  The modules beside this one hold the operators; these jobs
apply them to whole tables.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendline.llm import (
    byte_bpe, collocations, fingerprints, importance, language, licenses, mixing, ngram_join, quality, segmentation,
    token_files, url_filter, vector_search,
)
from trendline.sources.tables import new_work_dir, read_table


def _fold(folds: int) -> Column:
    """Fixed fold of a document, from the checksum of its id."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds)), F.lit(-1))


def language_id(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones.

    Fold 2 of 4 is held out of the learning, so that accuracy can be measured on it.
    """
    docs = read_table(spark, root, "documents")
    profiles = language.learn_profiles(docs.where(_fold(4) != 2))
    found = docs.select("doc_id", (_fold(4) == 2).alias("held_out"),
                        language.identify(F.col("text"), profiles).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """Words each document gives to a mix of the sources weighted 1, 2, 3, 1, 2, 3 and so on."""
    mix = mixing.mix(read_table(spark, root, "documents"), lambda i: 1 + i % 3)
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labelled ones; fold 0 of 5 is held out."""
    docs = read_table(spark, root, "documents")
    model = quality.learn_quality(docs.where(_fold(5) != 0), read_table(spark, root, "labels"))
    scored = docs.select("doc_id", (_fold(5) == 0).alias("held_out"), quality.quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group of near copies of every document: four-word n-grams, Jaccard similarity of 0.85 or more."""
    return ngram_join.jaccard_components(read_table(spark, root, "documents"), k=4, percent=85)


def edited_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of every document, and its likeness to an edited copy and to the next document."""
    return fingerprints.compare_with_edits(read_table(spark, root, "documents"))


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Known licence texts and notices in all documents."""
    return licenses.find_licenses(read_table(spark, root, "documents"))


def sampled_segmentations(spark: SparkSession, root: str) -> DataFrame:
    """Two distinct sampled segmentations of every document."""
    return segmentation.sample_segmentations(read_table(spark, root, "documents"), _tokenizer("piece_bpe_32k.model"))


#: Host, path and action of the rules for crawled pages.
URL_RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))


def judged_urls(spark: SparkSession, root: str) -> DataFrame:
    """Whether each crawled page may be used, by the rules for its host and path."""
    rules = spark.createDataFrame(list(URL_RULES), "host string, path string, action string")
    return url_filter.judge_urls(read_table(spark, root, "pages"), rules)


def token_index(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token files, each ending in token 2, and index what the files hold."""
    folder = new_work_dir(spark, "token-files")
    token_files.write_tokens(read_table(spark, root, "documents"), _tokenizer("word_bpe_49k.json"), folder, end_id=2)
    return token_files.read_tokens(spark, folder, ids=False)


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten vectors with the highest inner product for every hundredth vector."""
    rows = read_table(spark, root, "embeddings")
    vectors = rows.select("vec_id", vector_search.whole_numbers(F.col("embedding")).alias("vector"))
    return vector_search.top_inner_products(vectors.where("vec_id % 100 = 0"), vectors, k=10)


def importance_resampling(spark: SparkSession, root: str) -> DataFrame:
    """The twentieth of the longer documents that comes nearest to the benchmark's texts, drawn and ranked."""
    return importance.resample(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


#: How texts are split before bytes are merged.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's byte-level tokens and of what they decode to."""
    ranks, docs = _tokenizer("byte_bpe_multi_50k.tiktoken"), read_table(spark, root, "documents")
    found = docs.select("doc_id", byte_bpe.encoded(F.col("text"), ranks, SPLIT_PATTERN).alias("ids"))
    return found.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(byte_bpe.little_endian(F.col("ids")), 256).alias("ids_sha256"),
        F.sha2(byte_bpe.decoded(F.col("ids"), ranks), 256).alias("decoded_sha256"))


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 strongest phrases of two to four words in each language."""
    return collocations.strongest_phrases(read_table(spark, root, "documents"))


def _tokenizer(name: str) -> str:
    """File of a public tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
