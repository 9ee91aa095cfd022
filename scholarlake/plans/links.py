"""The link tables of works and their row-count checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scholarlake.model import LINK_TABLES
from scholarlake.operators import flatten
from scholarlake.session import reads


@reads("works")
def works_authorships(works: DataFrame) -> DataFrame:
    """Who wrote what: one row per authorship of every works row."""
    return flatten.link(works, "works_authorships")


@reads("works")
def works_locations(works: DataFrame) -> DataFrame:
    """Where works are hosted: one row per location."""
    return flatten.link(works, "works_locations")


@reads("works")
def works_topics(works: DataFrame) -> DataFrame:
    """Scored topics: one row per topic element."""
    return flatten.link(works, "works_topics")


@reads("works")
def works_concepts(works: DataFrame) -> DataFrame:
    """Scored legacy concepts: one row per concept element."""
    return flatten.link(works, "works_concepts")


@reads("works")
def works_citations(works: DataFrame) -> DataFrame:
    """Citation edges from the citing work; repeats and dangling targets stay."""
    return flatten.link(works, "works_citations")


@reads("works")
def works_grants(works: DataFrame) -> DataFrame:
    """Funding: one row per grant element."""
    return flatten.link(works, "works_grants")


@reads("works")
def works_authorship_institutions(works: DataFrame) -> DataFrame:
    """Affiliations: one row per institution of each authorship."""
    return flatten.authorship_institutions(works)


@reads("works")
def link_row_counts(works: DataFrame) -> DataFrame:
    """Row count of each of the six link tables, from one pass over works.

    A link table has one row per element of its array, so its count is the
    sum of the array sizes (a NULL array counts 0); no table is unnested.
    """
    totals = works.agg(*[
        F.coalesce(F.sum(F.coalesce(F.array_size(spec.array), F.lit(0))), F.lit(0))
        .cast("bigint").alias(spec.name) for spec in LINK_TABLES])
    stacked = ", ".join(f"'{spec.name}', `{spec.name}`" for spec in LINK_TABLES)
    return totals.select(F.expr(f"stack({len(LINK_TABLES)}, {stacked}) AS (tbl, rows)"))


WORKS_AUTHORSHIPS_SQL = """
SELECT id AS work_id, publication_year, a.author.id AS author_id,
       a.author.display_name AS author_name, a.author_position, a.raw_affiliation_string
FROM (SELECT id, publication_year, unnest(authorships) AS a FROM works)
"""

WORKS_LOCATIONS_SQL = """
SELECT id AS work_id, publication_year, l.source.id AS source_id,
       l.source.display_name AS source_name, l.is_oa, l.landing_page_url, l.pdf_url
FROM (SELECT id, publication_year, unnest(locations) AS l FROM works)
"""

WORKS_TOPICS_SQL = """
SELECT id AS work_id, publication_year, t.id AS topic_id, t.display_name AS topic_name,
       t.score AS topic_score
FROM (SELECT id, publication_year, unnest(topics) AS t FROM works)
"""

WORKS_CONCEPTS_SQL = """
SELECT id AS work_id, publication_year, c.id AS concept_id, c.display_name AS concept_name,
       c.level AS concept_level, c.score AS concept_score
FROM (SELECT id, publication_year, unnest(concepts) AS c FROM works)
"""

WORKS_CITATIONS_SQL = """
SELECT id AS citing_work_id, publication_year, r AS cited_work_id
FROM (SELECT id, publication_year, unnest(referenced_works) AS r FROM works)
"""

WORKS_GRANTS_SQL = """
SELECT id AS work_id, publication_year, g.funder AS funder_id,
       g.funder_display_name AS funder_name, g.award_id
FROM (SELECT id, publication_year, unnest(grants) AS g FROM works)
"""

WORKS_AUTHORSHIP_INSTITUTIONS_SQL = """
SELECT id AS work_id, publication_year, author_id, i.id AS institution_id,
       i.display_name AS institution_name, i.country_code
FROM (SELECT id, publication_year, a.author.id AS author_id, unnest(a.institutions) AS i
      FROM (SELECT id, publication_year, unnest(authorships) AS a FROM works)
      WHERE a IS NOT NULL)
"""

LINK_ROW_COUNTS_SQL = """
SELECT 'works_authorships' AS tbl, CAST(coalesce(sum(len(authorships)), 0) AS BIGINT) AS rows FROM works
UNION ALL SELECT 'works_locations', CAST(coalesce(sum(len(locations)), 0) AS BIGINT) FROM works
UNION ALL SELECT 'works_topics', CAST(coalesce(sum(len(topics)), 0) AS BIGINT) FROM works
UNION ALL SELECT 'works_concepts', CAST(coalesce(sum(len(concepts)), 0) AS BIGINT) FROM works
UNION ALL SELECT 'works_citations', CAST(coalesce(sum(len(referenced_works)), 0) AS BIGINT) FROM works
UNION ALL SELECT 'works_grants', CAST(coalesce(sum(len(grants)), 0) AS BIGINT) FROM works
"""
