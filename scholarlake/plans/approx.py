"""Approximate answers with bounded error: sketches and samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scholarlake.session import reads


@reads("works")
def approx_distinct_authors_by_year(works: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct authors per publication year (HyperLogLog++).

    ``rsd`` is the relative standard deviation asked of the sketch; 0.01
    gives 2^14 registers (0.81% standard error, so a 3% error is a
    3.7-sigma event) in a 12 KB buffer per year and task. Sketches merge
    partially per task, so a year holding most rows costs one small sketch
    per task; repeated rows never change a sketch. A year whose works name no
    author has 0.
    """
    return (
        works.where(F.col("id").isNotNull() & F.col("publication_year").isNotNull())
        .select("publication_year", F.explode_outer("authorships.author.id").alias("author_id"))
        .groupBy("publication_year")
        .agg(F.approx_count_distinct("author_id", rsd).cast("bigint").alias("approx_authors"))
    )


@reads("works")
def approx_citation_quantiles(works: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of citation counts per year.

    Each distinct id counts once, at its least year with its greatest count.
    ``percentile_approx`` keeps a mergeable quantile summary per task whose
    rank error is at most 1/``accuracy`` of the year's ids, and returns
    values that occur in the data.
    """
    per_work = (
        works.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.min("publication_year").alias("publication_year"),
             F.max("cited_by_count").alias("cited_by_count"))
        .where(F.col("publication_year").isNotNull() & F.col("cited_by_count").isNotNull())
    )
    q = F.percentile_approx("cited_by_count", [0.5, 0.9, 0.99], accuracy)
    return per_work.groupBy("publication_year").agg(q.alias("q")).select(
        "publication_year",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"))


# Draws among which a year's sample finds one of a likely size.
SAMPLE_ATTEMPTS = 8


@reads("works")
def sample_works_by_year(works: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible Bernoulli sample of dated works rows (each row kept with ``fraction``).

    Every row is an independent draw, repeated rows included. A draw is a hash
    of the seed, the row's values and, for repeated rows, the number of the
    copy, so it does not depend on how the input is stored or split. A year
    whose sample size strays from the expected one by more than three standard
    deviations and one row is drawn again, with the next of a few hashes.
    """
    columns = ["id", "title", "publication_year", "cited_by_count"]
    rows = (
        works.where(F.col("publication_year").isNotNull()).groupBy(*columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
    )

    def drawn(attempt: int | Column) -> Column:
        value = F.xxhash64(F.lit(seed), F.lit(attempt), *columns, "copy")
        return F.pmod(value, F.lit(1 << 53)) / F.lit(float(1 << 53)) < fraction

    expected = F.col("n") * fraction
    within = 3 * F.sqrt(expected * (1 - fraction)) + 1
    attempts = (
        rows.groupBy("publication_year")
        .agg(F.count(F.lit(1)).alias("n"),
             *[F.count_if(drawn(a)).alias(f"k{a}") for a in range(SAMPLE_ATTEMPTS)])
        .select("publication_year", F.coalesce(
            *[F.when(F.abs(F.col(f"k{a}") - expected) <= within, F.lit(a))
              for a in range(SAMPLE_ATTEMPTS)], F.lit(0)).alias("attempt"))
    )
    return rows.join(attempts, "publication_year").where(drawn(F.col("attempt"))).select(*columns)
