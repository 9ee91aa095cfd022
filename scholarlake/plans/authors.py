"""Author analytics: productivity, citations, h-index, careers, co-authorship."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scholarlake.functions.text import name_key, normalized_key
from scholarlake.operators.flatten import authorship_pairs
from scholarlake.operators.pairs import pair_counts
from scholarlake.plans.works import work_year_and_citations
from scholarlake.session import read_table, reads


def author_works(works: DataFrame) -> DataFrame:
    """Distinct (author_id, work_id) pairs from authorships with both ids."""
    return authorship_pairs(works).select("author_id", "work_id").distinct()


def work_citations(works: DataFrame) -> DataFrame:
    """Per work id: greatest non-null citation count, 0 when none."""
    return work_year_and_citations(works).select(F.col("id").alias("work_id"), "citations")


@reads("works", "authors")
def author_work_counts(works: DataFrame, authors: DataFrame) -> DataFrame:
    """Distinct works per author id, with the name from the authors table."""
    counts = author_works(works).groupBy("author_id").agg(F.count(F.lit(1)).alias("works"))
    names = authors.select(F.col("id").alias("author_id"), "display_name")
    return counts.join(names, "author_id", "left").select("author_id", "display_name", "works")


AUTHOR_WORK_COUNTS_SQL = """
WITH p AS (SELECT DISTINCT a.author.id AS author_id, id AS work_id
           FROM (SELECT id, unnest(authorships) AS a FROM works WHERE id IS NOT NULL)
           WHERE a.author.id IS NOT NULL)
SELECT p.author_id, au.display_name, count(*) AS works
FROM p LEFT JOIN authors au ON au.id = p.author_id
GROUP BY p.author_id, au.display_name
"""


def _author_citations(works: DataFrame) -> DataFrame:
    return author_works(works).join(work_citations(works), "work_id")


@reads("works")
def author_citation_totals(works: DataFrame) -> DataFrame:
    """Distinct works and the sum of their citation counts per author."""
    return _author_citations(works).groupBy("author_id").agg(
        F.count(F.lit(1)).alias("works"), F.sum("citations").cast("bigint").alias("citations"))


AUTHOR_CITATION_TOTALS_SQL = """
WITH p AS (SELECT DISTINCT a.author.id AS author_id, id AS work_id
           FROM (SELECT id, unnest(authorships) AS a FROM works WHERE id IS NOT NULL)
           WHERE a.author.id IS NOT NULL),
c AS (SELECT id, coalesce(max(cited_by_count), 0) AS c FROM works WHERE id IS NOT NULL GROUP BY id)
SELECT author_id, count(*) AS works, CAST(sum(c.c) AS BIGINT) AS citations
FROM p JOIN c ON c.id = p.work_id GROUP BY author_id
"""


@reads("works")
def author_h_index(works: DataFrame) -> DataFrame:
    """Each author's h-index over their distinct works.

    h = max over the author's distinct citation values v of min(v, number of
    works cited at least v times). Works are first reduced to a histogram
    (author, citations, works), so the per-author window runs over distinct
    citation values, never over all works of a prolific author.
    """
    hist = _author_citations(works).groupBy("author_id", "citations").agg(
        F.count(F.lit(1)).alias("n"))
    at_least = F.sum("n").over(
        Window.partitionBy("author_id").orderBy(F.col("citations").desc())
        .rowsBetween(Window.unboundedPreceding, 0))
    return (
        hist.select("author_id", F.least(F.col("citations"), at_least).alias("h"))
        .groupBy("author_id").agg(F.max("h").cast("int").alias("h_index"))
    )


AUTHOR_H_INDEX_SQL = """
WITH p AS (SELECT DISTINCT a.author.id AS author_id, id AS work_id
           FROM (SELECT id, unnest(authorships) AS a FROM works WHERE id IS NOT NULL)
           WHERE a.author.id IS NOT NULL),
c AS (SELECT id, coalesce(max(cited_by_count), 0) AS c FROM works WHERE id IS NOT NULL GROUP BY id),
r AS (SELECT author_id, c.c,
             row_number() OVER (PARTITION BY author_id ORDER BY c.c DESC) AS rn
      FROM p JOIN c ON c.id = p.work_id)
SELECT author_id, CAST(max(CASE WHEN c >= rn THEN rn ELSE 0 END) AS INTEGER) AS h_index
FROM r GROUP BY author_id
"""


@reads("works")
def author_career_span(works: DataFrame) -> DataFrame:
    """First and latest publication year of each author, and their dated works."""
    return (
        authorship_pairs(works).where(F.col("publication_year").isNotNull())
        .groupBy("author_id")
        .agg(F.min("publication_year").alias("first_year"),
             F.max("publication_year").alias("last_year"),
             F.count_distinct("work_id").alias("works"))
    )


AUTHOR_CAREER_SPAN_SQL = """
SELECT a.author.id AS author_id, min(publication_year) AS first_year,
       max(publication_year) AS last_year, count(DISTINCT id) AS works
FROM (SELECT id, publication_year, unnest(authorships) AS a FROM works
      WHERE id IS NOT NULL AND publication_year IS NOT NULL)
WHERE a.author.id IS NOT NULL GROUP BY 1
"""


@reads("works")
def coauthor_pairs(works: DataFrame) -> DataFrame:
    """Distinct shared works of every pair of co-authors (author_a < author_b).

    No cap on author lists: a work with hundreds of authors is split into
    blocks by ``pairs_within_groups`` instead of landing in one task.
    """
    return pair_counts(author_works(works), "work_id", "author_id",
                       "author_a", "author_b", "shared_works")


COAUTHOR_PAIRS_SQL = """
WITH p AS (SELECT DISTINCT a.author.id AS author_id, id AS work_id
           FROM (SELECT id, unnest(authorships) AS a FROM works WHERE id IS NOT NULL)
           WHERE a.author.id IS NOT NULL)
SELECT x.author_id AS author_a, y.author_id AS author_b, count(*) AS shared_works
FROM p x JOIN p y ON x.work_id = y.work_id AND x.author_id < y.author_id
GROUP BY 1, 2
"""


@reads("works", "authors")
def dangling_authorships(works: DataFrame, authors: DataFrame) -> DataFrame:
    """Author ids used in works that the authors table does not know."""
    known = authors.select(F.col("id").alias("author_id"))
    return (
        authorship_pairs(works).join(known, "author_id", "left_anti")
        .groupBy("author_id")
        .agg(F.count_distinct("work_id").alias("works"), F.min("author_name").alias("sample_name"))
    )


DANGLING_AUTHORSHIPS_SQL = """
SELECT a.author.id AS author_id, count(DISTINCT id) AS works,
       min(a.author.display_name) AS sample_name
FROM (SELECT id, unnest(authorships) AS a FROM works WHERE id IS NOT NULL)
WHERE a.author.id IS NOT NULL AND a.author.id NOT IN (SELECT id FROM authors)
GROUP BY 1
"""


@reads("authors")
def author_name_collisions(authors: DataFrame) -> DataFrame:
    """Name keys (NFKC, lower case, single spaces) held by several author ids."""
    return (
        authors.select(normalized_key(F.col("display_name")).alias("name_key"), "id")
        .where(F.col("name_key").isNotNull() & (F.col("name_key") != ""))
        .groupBy("name_key").agg(F.count_distinct("id").alias("authors"))
        .where(F.col("authors") >= 2)
    )


def author_rank_in_institution(authors: DataFrame, works: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most productive authors of each institution by last known affiliation.

    The rank filter plans as a partial group limit before the shuffle, so a
    large institution sends at most ``k`` rows per task.
    """
    members = authors.select(
        F.col("id").alias("author_id"),
        F.explode(F.array_distinct("last_known_institutions")).alias("institution_id"),
    ).where(F.col("institution_id").isNotNull())
    counts = author_works(works).groupBy("author_id").agg(F.count(F.lit(1)).alias("works"))
    scored = members.join(counts, "author_id", "left").select(
        "institution_id", "author_id", F.coalesce("works", F.lit(0)).cast("bigint").alias("works"))
    ranked = scored.withColumn("rank", F.row_number().over(
        Window.partitionBy("institution_id").orderBy(F.col("works").desc(), F.col("author_id"))))
    return ranked.where(F.col("rank") <= k).select(
        "institution_id", F.col("rank").cast("int").alias("rank"), "author_id", "works")


def _author_rank_in_institution_run(spark: SparkSession, root: str) -> DataFrame:
    return author_rank_in_institution(read_table(spark, root, "authors"),
                                      read_table(spark, root, "works"))


author_rank_in_institution.run = _author_rank_in_institution_run

AUTHOR_RANK_IN_INSTITUTION_SQL = """
WITH m AS (SELECT DISTINCT id AS author_id, unnest(last_known_institutions) AS institution_id
           FROM authors),
p AS (SELECT DISTINCT a.author.id AS author_id, id AS work_id
      FROM (SELECT id, unnest(authorships) AS a FROM works WHERE id IS NOT NULL)
      WHERE a.author.id IS NOT NULL),
c AS (SELECT author_id, count(*) AS works FROM p GROUP BY 1),
s AS (SELECT m.institution_id, m.author_id, CAST(coalesce(c.works, 0) AS BIGINT) AS works
      FROM m LEFT JOIN c ON c.author_id = m.author_id WHERE m.institution_id IS NOT NULL),
r AS (SELECT institution_id,
             CAST(row_number() OVER (PARTITION BY institution_id
                                     ORDER BY works DESC, author_id) AS INTEGER) AS rank,
             author_id, works FROM s)
SELECT * FROM r WHERE rank <= 3
"""


@reads("authors")
def author_alias_groups(authors: DataFrame) -> DataFrame:
    """Author ids that share a name key with other ids: candidates for the same person."""
    keys = (
        authors.where("id is not null and display_name is not null")
        .select(F.col("id").alias("author_id"), name_key(F.col("display_name")).alias("name_key"))
        .where("name_key is not null").distinct()
    )
    shared = keys.groupBy("name_key").agg(F.count(F.lit(1)).alias("authors")).where("authors > 1")
    return keys.join(shared, "name_key").select("author_id", "name_key", "authors")


AUTHORS_OF_HIGHLY_CITED_WORKS_SQL = """
SELECT author_id, count(DISTINCT id) AS highly_cited_works
FROM (SELECT id, a.author.id AS author_id
      FROM (SELECT id, {explode}(authorships) AS a FROM works
            WHERE id IS NOT NULL AND cited_by_count > 1000) AS t) AS u
WHERE author_id IS NOT NULL GROUP BY author_id
"""
