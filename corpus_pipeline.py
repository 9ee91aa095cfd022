"""From raw documents to packed training sequences, one filter after another.

Every stage reads what its predecessor kept, decides with one operator of
``scholarlake.llm``, and returns the documents that stay; the last one packs them.
A decision holds for a document's id and text together, so rows that share an id,
or have none, are judged each by its own text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scholarlake.llm.decontaminate import benchmark_matches
from scholarlake.llm.exact import NO_ID, exact_duplicates
from scholarlake.llm.packing import pack, read_vocabulary
from scholarlake.llm.simhash import near_duplicate_groups
from scholarlake.llm.toxicity import toxicity_scores
from scholarlake.session import new_job_dir, read_table


KEY = ["_id", "_text"]


def _key(text: Column | str) -> list[Column]:
    """A document's id and a digest of its text; a null id is an id like any other."""
    return [F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("_id"),
            (F.col(text) if isinstance(text, str) else text).alias("_text")]


def _keyed(docs: DataFrame, text: Column) -> DataFrame:
    """Each document as a whole in the column ``row``, so that no column of it meets the keys."""
    return docs.select(F.struct("*").alias("row"), *_key(text))


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """All documents but the rejected ones, which are few and told by id and ``text_hash``."""
    return _keyed(docs, F.xxhash64("text")).join(
        rejected.select(_key("text_hash")), KEY, "left_anti").select("row.*")


def _one_of_each(docs: DataFrame, digest: Column, kept: DataFrame, kept_digest: str) -> DataFrame:
    """One row for each document in ``kept``, however often it is repeated."""
    return _keyed(docs, digest).join(
        kept.select(_key(kept_digest)), KEY, "left_semi").dropDuplicates(KEY).select("row.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier does not call toxic."""
    scores = toxicity_scores(docs, read_table(spark, sf_dir, "labels"))
    return _without(docs, scores.where("toxic"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    digest = F.sha2(F.coalesce(F.col("text"), F.lit("")), 256)
    return _one_of_each(docs, digest, exact_duplicates(docs).where("kept"), "text_sha256")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near duplicates, by id and then by text; a missing id is the last."""
    first = near_duplicate_groups(docs, shingle_words=3, max_distance=2).groupBy("component").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "text_hash")).alias("first"))
    return _one_of_each(docs, F.xxhash64("text"), first.select("first.*"), "text_hash")


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of a benchmark item."""
    found = benchmark_matches(docs, read_table(spark, sf_dir, "benchmark"))
    return _without(docs, found.where(F.size("spans") > 0))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The tokens of all documents, placed in sequences of 2048."""
    return pack(docs, read_vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_text),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each stage's result is written and read again."""
    docs, folder = read_table(spark, sf_dir, "documents"), new_job_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
