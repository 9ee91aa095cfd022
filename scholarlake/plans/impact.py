"""Citation impact compared fairly: per source and year, and per field and year."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scholarlake.operators.flatten import citation_edges
from scholarlake.plans.works import work_year_and_citations
from scholarlake.session import reads


@reads("works")
def source_impact_factor(works: DataFrame) -> DataFrame:
    """Two-year impact factor of every source in every year that some work has.

    Citations made in a year to the source's works of the two years before it,
    divided by the number of those works. Self-citations of a work do not
    count; citations within the source do.
    """
    years = work_year_and_citations(works).where("publication_year is not null").select(
        "id", F.col("publication_year").cast("long").alias("year"))
    source = F.col("primary_location.source.id")
    placed = works.where(F.col("id").isNotNull() & source.isNotNull()).select(
        "id", source.alias("source_id")).distinct().join(years, "id")
    items = (
        placed.groupBy("source_id", "year").agg(F.count(F.lit(1)).alias("n"))
        .select("source_id", F.explode(F.array(F.col("year") + 1, F.col("year") + 2)).alias("year"), "n")
        .groupBy("source_id", "year").agg(F.sum("n").alias("items"))
        .join(years.select("year").distinct(), "year", "left_semi")
    )
    # A work cited from everywhere goes on as one row for each citing year.
    cited = (
        citation_edges(works, drop_self=True)
        .join(years.select(F.col("id").alias("citing_work_id"), F.col("year").alias("citing_year")),
              "citing_work_id")
        .groupBy("cited_work_id", "citing_year").agg(F.count(F.lit(1)).alias("n"))
        .join(placed.withColumnRenamed("id", "cited_work_id"), "cited_work_id")
        .where((F.col("citing_year") - F.col("year")).isin(1, 2))
        .groupBy("source_id", F.col("citing_year").alias("year")).agg(F.sum("n").alias("n"))
    )
    citations = F.coalesce("n", F.lit(0))
    return items.join(cited, ["source_id", "year"], "left").select(
        "source_id", F.col("year").cast("int").alias("year"), "items",
        citations.cast("long").alias("citations"), (citations / F.col("items")).alias("impact_factor"))


SOURCE_IMPACT_FACTOR_SQL = """
WITH y AS (SELECT id, min(publication_year)::BIGINT AS year FROM works WHERE id IS NOT NULL
           GROUP BY id HAVING min(publication_year) IS NOT NULL),
p AS (SELECT DISTINCT w.id, w.primary_location.source.id AS source_id, y.year
      FROM works w JOIN y ON y.id = w.id WHERE w.primary_location.source.id IS NOT NULL),
e AS (SELECT DISTINCT id AS citing, r AS cited
      FROM (SELECT id, unnest(referenced_works) AS r FROM works WHERE id IS NOT NULL)
      WHERE r <> id),
i AS (SELECT source_id, t.year, count(*) AS items
      FROM p JOIN (SELECT DISTINCT year FROM y) t ON t.year - p.year IN (1, 2) GROUP BY ALL),
c AS (SELECT source_id, y.year, count(*) AS n
      FROM e JOIN y ON y.id = citing JOIN p ON p.id = cited WHERE y.year - p.year IN (1, 2) GROUP BY ALL)
SELECT source_id, year::INTEGER AS year, items, coalesce(n, 0) AS citations,
       coalesce(n, 0)::DOUBLE / items AS impact_factor
FROM i LEFT JOIN c USING (source_id, year)
"""


@reads("works", "topics")
def field_normalized_citations(works: DataFrame, topics: DataFrame) -> DataFrame:
    """Each work's citations over the mean of its field and year, once for every field it has."""
    counted = work_year_and_citations(works).where("publication_year is not null")
    fields = (
        works.where("id is not null").select("id", F.explode("topics.id").alias("topic"))
        .join(topics.select(F.col("id").alias("topic"), F.col("field.id").alias("field_id")), "topic")
        .where("field_id is not null").select("id", "field_id").distinct()
    )
    rows = fields.join(counted, "id")
    expected = rows.groupBy("field_id", "publication_year").agg(F.avg("citations").alias("expected"))
    return rows.join(expected, ["field_id", "publication_year"]).select(
        F.col("id").alias("work_id"), "field_id", "publication_year", "citations",
        "expected", F.try_divide("citations", "expected").alias("impact"))


FIELD_NORMALIZED_CITATIONS_SQL = """
WITH w AS (SELECT id, min(publication_year) AS publication_year,
                  coalesce(max(cited_by_count), 0) AS citations
           FROM works WHERE id IS NOT NULL GROUP BY id HAVING min(publication_year) IS NOT NULL),
f AS (SELECT DISTINCT x.id, t.field.id AS field_id
      FROM (SELECT id, unnest(topics).id AS topic FROM works WHERE id IS NOT NULL) x
      JOIN topics t ON t.id = x.topic WHERE t.field.id IS NOT NULL)
SELECT id AS work_id, field_id, publication_year, citations,
       avg(citations) OVER g AS expected, citations / nullif(avg(citations) OVER g, 0) AS impact
FROM f JOIN w USING (id) WINDOW g AS (PARTITION BY field_id, publication_year)
"""
