"""The topic classifier learns only from training ids and beats the majority label."""

import os

from pyspark.sql import functions as F

from scholarlake.plans import classify


def test_quality_and_coverage_at_sf01(spark, data_dir, tmp_path):
    works = spark.read.parquet(f"{data_dir}/sf0.1/works.parquet")
    predicted, report = classify.train_topic_classifier(works, str(tmp_path / "model"))
    assert os.path.isdir(report.model_path)
    assert report.test_size > 0
    assert report.test_accuracy >= 3 * report.majority_label_rate, report

    docs = classify.labelled_documents(works)
    ids = works.where(F.col("id").isNotNull()).select("id").distinct()
    assert predicted.count() == ids.count()
    assert predicted.select("work_id").distinct().count() == ids.count()
    train_labels = {r[0] for r in docs.where(F.col("label").isNotNull() & ~F.col("is_test"))
                    .select("label").distinct().collect()}
    seen = {r[0] for r in predicted.select("topic_id").distinct().collect()}
    assert seen <= train_labels

    # identical text gives identical predictions
    by_text = docs.join(predicted, "work_id").groupBy("text").agg(
        F.count_distinct("topic_id").alias("n"))
    assert by_text.where(F.col("n") > 1).count() == 0


def test_test_ids_never_train(spark):
    # Works invented for the test: the id ending in 0 carries a label that no
    # training work has, so a model that saw it could predict it.
    rows = [("W11", "alpha beta", "T1"), ("W12", "alpha gamma", "T1"),
            ("W13", "delta beta", "T2"), ("W20", "omega omega", "T9")]
    works = spark.createDataFrame(
        [(i, t, [{"id": topic, "display_name": None, "score": 1.0}], None, "2026-01-01")
         for i, t, topic in rows],
        "id string, title string, topics array<struct<id:string,display_name:string,"
        "score:double>>, abstract_inverted_index map<string,array<bigint>>, "
        "updated_date string").withColumn("cited_by_count", F.lit(1).cast("bigint")) \
        .withColumn("publication_year", F.lit(2020))
    docs = classify.labelled_documents(works)
    train = docs.where(F.col("label").isNotNull() & ~F.col("is_test"))
    assert {r[0] for r in train.select("label").collect()} == {"T1", "T2"}


def test_blocks_of_labels_predict_as_one_model_does(spark, data_dir, tmp_path):
    works = spark.read.parquet(f"{data_dir}/sf0.01/works.parquet")
    whole, _ = classify.train_topic_classifier(works, str(tmp_path / "whole"))
    parts, _ = classify.train_topic_classifier(works, str(tmp_path / "parts"), block_labels=8)
    want = sorted(whole.collect())
    assert sorted(parts.collect()) == want
    docs = classify.labelled_documents(works).select("work_id", "text")
    loaded = classify.load_topic_classifier(spark, str(tmp_path / "parts")).predict(docs)
    assert sorted(loaded.select("work_id", "topic_id").collect()) == want
