"""Forecasting how often works will be cited after their next update.

Works that the next snapshot updates show how far citation counts have moved.
A linear model (Spark ML, Huber loss, since a few works grow far more than the
rest) learns that growth from what the works table says: the present count, the
publication year, and how long ago the work was updated. Ids whose last digit is
0 are held out to measure the error.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scholarlake.functions.columns import updated_ts
from scholarlake.plans.lines import clean_works_records
from scholarlake.session import checkpointed, new_job_dir, read_table

log = logging.getLogger(__name__)

FEATURES = ("log_count", "year", "no_year", "months_since_update")


@dataclass(frozen=True)
class ForecastReport:
    """Mean absolute errors over the held-out works, and where the model is kept."""

    test_error: float | None
    no_change_error: float | None
    test_size: int
    model_path: str


def work_features(works: DataFrame) -> DataFrame:
    """(work_id, old_count, ...) with the features of every work id; none of them is NULL.

    Years count from 2000 and are held within 1900 and 2100, since a few are typing errors.
    """
    rows = works.where(F.col("id").isNotNull())
    latest = rows.agg(F.max(updated_ts()).alias("latest"))
    found = rows.groupBy("id").agg(
        F.coalesce(F.max("cited_by_count"), F.lit(0).cast("long")).alias("old_count"),
        F.min("publication_year").alias("publication_year"), F.max(updated_ts()).alias("updated"))
    months = F.months_between("latest", "updated")
    return found.crossJoin(F.broadcast(latest)).select(
        F.col("id").alias("work_id"), "old_count",
        F.log1p(F.greatest("old_count", F.lit(0))).alias("log_count"),
        ((F.least(F.greatest(F.coalesce("publication_year", F.lit(2000)), F.lit(1900)), F.lit(2100)) - 2000) / 10).alias("year"),
        F.col("publication_year").isNull().cast("double").alias("no_year"),
        F.coalesce(months, F.lit(0.0)).alias("months_since_update"))


def train_forecast(works: DataFrame, work_lines: DataFrame, model_path: str) -> tuple[DataFrame, ForecastReport]:
    """Learn growth from the updated works, store the model, forecast every work.

    Returns (work_id, old_count, forecast) and the error beside that of
    forecasting no change. Without any updated work to learn from, no change is
    forecast and no model stored.
    """
    features = checkpointed(work_features(works))
    new = clean_works_records(work_lines).groupBy(F.col("id").alias("work_id")).agg(
        F.max("cited_by_count").alias("new_count")).where(F.col("new_count").isNotNull())
    labelled = checkpointed(features.join(new, "work_id").withColumn("growth", (F.col("new_count") - F.col("old_count")).cast("double")))
    held_out = F.col("work_id").endswith("0")
    train = labelled.where(~held_out)
    if train.isEmpty():
        return features.select("work_id", "old_count", F.greatest("old_count", F.lit(0)).cast("double").alias("forecast")), \
            ForecastReport(None, None, 0, "")
    model = Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        LinearRegression(labelCol="growth", loss="huber", regParam=0.01, maxIter=50)]).fit(train)
    model.write().save(model_path)
    error = forecast_counts(model, labelled.where(held_out), "new_count").agg(
        F.avg(F.abs(F.col("forecast") - F.col("new_count"))), F.avg(F.abs(F.col("old_count") - F.col("new_count"))),
        F.count(F.lit(1))).first()
    report = ForecastReport(*error, model_path)
    log.info("citation forecast: %s", report)
    return forecast_counts(model, features), report


def forecast_counts(model: PipelineModel, features: DataFrame, *keep: str) -> DataFrame:
    """(work_id, old_count, forecast) for rows of ``work_features``, by a model just trained or loaded."""
    return model.transform(features).select(
        "work_id", "old_count", *keep, F.greatest(F.col("old_count") + F.col("prediction"), F.lit(0.0)).alias("forecast"))


def citation_forecast(works: DataFrame, work_lines: DataFrame, model_path: str) -> DataFrame:
    """The expected citation count of every work after its next update."""
    return train_forecast(works, work_lines, model_path)[0]


citation_forecast.run = lambda spark, root: citation_forecast(
    read_table(spark, root, "works"), read_table(spark, root, "work_lines"), new_job_dir(spark, "forecast-model"))
