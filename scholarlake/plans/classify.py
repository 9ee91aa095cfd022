"""Predicting a work's main topic from its title and abstract with Spark ML.

Features are word counts hashed into a fixed-width vector (title words and
abstract words, each abstract word once per position), weighted by inverse
document frequency; the model is multinomial naive Bayes. It learns every label
from that label's own documents, so the labels are dealt into blocks with a model
each, and a document gets the best label of all blocks: the same one that a single
model would give, but only one block's weights are in memory at a time.
Everything runs in the JVM.

Ids whose last character is 0 form the held-out test set and never reach
training. The fitted pipeline is saved for reuse; test accuracy and the
majority-label rate of the training labels are reported with it.
"""

from __future__ import annotations

import functools
import json
import logging
import math
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.feature import HashingTF, IDF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scholarlake.plans.works import newest_versions
from scholarlake.session import new_job_dir, read_table, stored

log = logging.getLogger(__name__)

# Hashed vocabulary width, and labels in a block. Naive Bayes keeps a number for
# each label and feature, so a block takes 32 MB.
NUM_FEATURES = 1 << 14
BLOCK_LABELS = 256
SMOOTHING = 0.1


@dataclass(frozen=True)
class ClassifierReport:
    test_accuracy: float
    majority_label_rate: float
    test_size: int
    model_path: str


def labelled_documents(works: DataFrame) -> DataFrame:
    """(work_id, text, label, is_test) for every distinct id's newest version."""
    latest = newest_versions(works, ("title", "abstract_inverted_index", "topics"))
    words = F.flatten(F.transform(
        F.map_entries("abstract_inverted_index"),
        lambda e: F.array_repeat(e["key"], F.coalesce(F.array_size(e["value"]), F.lit(0)))))
    abstract = F.coalesce(F.array_join(words, " "), F.lit(""))
    first_topic = F.get(F.filter("topics", lambda t: t.isNotNull() & t["id"].isNotNull()), 0)["id"]
    return latest.select(
        F.col("id").alias("work_id"),
        F.concat_ws(" ", F.coalesce("title", F.lit("")), abstract).alias("text"),
        first_topic.alias("label"),
        F.col("id").endswith("0").alias("is_test"),
    )


@dataclass(frozen=True)
class TopicClassifier:
    """A fitted classifier: the steps that make features, and for each block of labels where its
    model lies and what to add to the model's scores to compare them with other blocks'."""

    features: PipelineModel
    labels: list[str]
    blocks: list[tuple[str, float]]
    block_labels: int

    def predict(self, docs: DataFrame) -> DataFrame:
        """``docs``, with ``work_id`` and ``text``, and the ``topic_id`` of each."""
        ready = self.features.transform(docs.select("work_id", "text")).select("work_id", "features").persist()
        best = []
        for number, (path, offset) in enumerate(self.blocks):
            scored = NaiveBayesModel.load(path).transform(ready)
            index = F.col("prediction") + number * self.block_labels
            best.append(stored(scored.select("work_id", F.struct(
                (F.array_max(vector_to_array("rawPrediction")) + offset).alias("score"),
                (-index).alias("before")).alias("best"))))
        ready.unpersist()
        found = functools.reduce(DataFrame.unionByName, best).groupBy("work_id").agg(
            (-F.max("best")["before"]).alias("prediction"))
        to_label = IndexToString(inputCol="prediction", outputCol="topic_id", labels=self.labels)
        return docs.join(to_label.transform(found), "work_id").drop("prediction")


def _feature_steps() -> Pipeline:
    return Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"[^\p{L}\p{N}]+",
                       toLowercase=True, minTokenLength=1),
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=NUM_FEATURES),
        IDF(inputCol="tf", outputCol="features"),
    ])


def _fit(train: DataFrame, model_path: str, block_labels: int) -> TopicClassifier:
    """Fit on ``text`` and ``label``, and save everything below ``model_path``."""
    indexer = StringIndexer(inputCol="label", outputCol="label_index", handleInvalid="error").fit(train)
    features = _feature_steps().fit(train)
    features.write().overwrite().save(f"{model_path}/features")
    ready = features.transform(indexer.transform(train)).select("label_index", "features").persist()
    bayes = NaiveBayes(featuresCol="features", labelCol="in_block", modelType="multinomial", smoothing=SMOOTHING)
    blocks = []
    for first in range(0, len(indexer.labels), block_labels):
        # a fresh column: the indexer's own describes the labels of all blocks
        block = ready.where(F.col("label_index").between(first, first + block_labels - 1)).select(
            "features", (F.col("label_index") - first).alias("in_block"))
        path = f"{model_path}/labels-{first}"
        bayes.fit(block).write().overwrite().save(path)
        size = min(block_labels, len(indexer.labels) - first)
        blocks.append((path, math.log(block.count() + SMOOTHING * size)))  # a model divides by its own documents
    ready.unpersist()
    spark = train.sparkSession
    spark.createDataFrame([(indexer.labels, blocks, block_labels)],
                          "labels array<string>, blocks array<struct<path: string, offset: double>>, block_labels int"
                          ).write.mode("overwrite").parquet(f"{model_path}/blocks")
    return TopicClassifier(features, indexer.labels, blocks, block_labels)


def train_topic_classifier(works: DataFrame, model_path: str, *,
                           block_labels: int = BLOCK_LABELS) -> tuple[DataFrame, ClassifierReport]:
    """Fit on labelled non-test ids, save the model, predict a topic for every id."""
    docs = labelled_documents(works).persist()
    train = docs.where(F.col("label").isNotNull() & ~F.col("is_test"))
    predicted = _fit(train, model_path, block_labels).predict(docs)
    stats = predicted.agg(
        F.count_if(F.col("is_test") & F.col("label").isNotNull()).alias("n"),
        F.count_if(F.col("is_test") & (F.col("label") == F.col("topic_id"))).alias("hits"),
    ).first()
    sizes = train.groupBy("label").count().agg(
        F.max("count").alias("top"), F.sum("count").alias("all")).first()
    majority = (sizes["top"] or 0) / max(sizes["all"] or 0, 1)
    accuracy = stats["hits"] / stats["n"] if stats["n"] else 0.0
    report = ClassifierReport(accuracy, majority, stats["n"], model_path)
    log.info("topic classifier: %s", json.dumps(report.__dict__))
    return predicted.select("work_id", "topic_id"), report


def load_topic_classifier(spark: SparkSession, model_path: str) -> TopicClassifier:
    """The saved classifier, to predict topics of new works."""
    saved = spark.read.parquet(f"{model_path}/blocks").first()
    return TopicClassifier(PipelineModel.load(f"{model_path}/features"), saved["labels"],
                           [tuple(b) for b in saved["blocks"]], saved["block_labels"])


def topic_classifier(works: DataFrame, model_path: str) -> DataFrame:
    """One predicted topic per distinct work id (see ``train_topic_classifier``)."""
    return train_topic_classifier(works, model_path)[0]


def _topic_classifier_run(spark: SparkSession, root: str) -> DataFrame:
    return topic_classifier(read_table(spark, root, "works"),
                            new_job_dir(spark, "topic-model"))


topic_classifier.run = _topic_classifier_run
