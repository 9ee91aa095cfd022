"""Institution, country, source, funder, topic and concept analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scholarlake.functions.text import word_key
from scholarlake.operators.flatten import authorship_institutions
from scholarlake.operators.pairs import pair_counts
from scholarlake.plans.works import work_year_and_citations
from scholarlake.session import checkpointed, reads


def _affiliations(works: DataFrame) -> DataFrame:
    return authorship_institutions(works.where(F.col("id").isNotNull()))


@reads("works")
def institution_works_by_year(works: DataFrame) -> DataFrame:
    """Distinct works per (institution, publication year) from affiliations."""
    return (
        _affiliations(works).where(F.col("institution_id").isNotNull())
        .groupBy("institution_id", "publication_year")
        .agg(F.count_distinct("work_id").alias("works"))
    )


_AFFIL_SQL = """
aff AS (SELECT id AS work_id, publication_year, i.id AS institution_id, i.country_code
        FROM (SELECT id, publication_year, unnest(a.institutions) AS i
              FROM (SELECT id, publication_year, unnest(authorships) AS a FROM works
                    WHERE id IS NOT NULL)
              WHERE a IS NOT NULL))"""

INSTITUTION_WORKS_BY_YEAR_SQL = f"""
WITH {_AFFIL_SQL}
SELECT institution_id, publication_year, count(DISTINCT work_id) AS works
FROM aff WHERE institution_id IS NOT NULL GROUP BY 1, 2
"""


@reads("works")
def country_collaboration_pairs(works: DataFrame) -> DataFrame:
    """Works co-produced by institutions of each pair of countries."""
    members = _affiliations(works).select("work_id", "country_code")
    return pair_counts(members, "work_id", "country_code", "country_a", "country_b", "works")


COUNTRY_COLLABORATION_PAIRS_SQL = f"""
WITH {_AFFIL_SQL},
c AS (SELECT DISTINCT work_id, country_code FROM aff WHERE country_code IS NOT NULL)
SELECT x.country_code AS country_a, y.country_code AS country_b, count(*) AS works
FROM c x JOIN c y ON x.work_id = y.work_id AND x.country_code < y.country_code
GROUP BY 1, 2
"""


def institution_citation_impact(works: DataFrame, institutions: DataFrame) -> DataFrame:
    """Distinct affiliated works, their citations and the mean, per institution."""
    links = (
        _affiliations(works).where(F.col("institution_id").isNotNull())
        .select("institution_id", "work_id").distinct()
    )
    cites = work_year_and_citations(works).select(F.col("id").alias("work_id"), "citations")
    per_inst = links.join(cites, "work_id").groupBy("institution_id").agg(
        F.count(F.lit(1)).alias("works"), F.sum("citations").cast("bigint").alias("citations"))
    names = institutions.select(F.col("id").alias("institution_id"), "display_name")
    return per_inst.join(names, "institution_id", "left").select(
        "institution_id", "display_name", "works", "citations",
        (F.col("citations") / F.col("works")).alias("mean_citations"))


institution_citation_impact = reads("works", "institutions")(institution_citation_impact)

INSTITUTION_CITATION_IMPACT_SQL = f"""
WITH {_AFFIL_SQL},
l AS (SELECT DISTINCT institution_id, work_id FROM aff WHERE institution_id IS NOT NULL),
c AS (SELECT id, coalesce(max(cited_by_count), 0) AS c FROM works WHERE id IS NOT NULL GROUP BY id),
s AS (SELECT institution_id, count(*) AS works, CAST(sum(c.c) AS BIGINT) AS citations
      FROM l JOIN c ON c.id = l.work_id GROUP BY 1)
SELECT s.institution_id, i.display_name, s.works, s.citations,
       CAST(s.citations AS DOUBLE) / s.works AS mean_citations
FROM s LEFT JOIN institutions i ON i.id = s.institution_id
"""


@reads("works", "sources")
def source_work_counts(works: DataFrame, sources: DataFrame) -> DataFrame:
    """Distinct works and open-access works per primary source, with its name."""
    loc = F.col("primary_location")
    per_source = (
        works.where(F.col("id").isNotNull() & loc["source"]["id"].isNotNull())
        .select(loc["source"]["id"].alias("source_id"), "id",
                (loc["is_oa"] == F.lit(True)).alias("oa"))
        .groupBy("source_id")
        .agg(F.count_distinct("id").alias("works"),
             F.count_distinct(F.when(F.col("oa"), F.col("id"))).alias("oa_works"))
    )
    names = sources.select(F.col("id").alias("source_id"), "display_name")
    return per_source.join(names, "source_id", "left").select(
        "source_id", "display_name", "works", "oa_works")


def source_apc_by_year(works: DataFrame, sources: DataFrame) -> DataFrame:
    """Article processing charges at list price per primary source and year.

    Per (source, year): works = distinct works whose primary location names
    the source; apc_usd = the source's list price in the sources table (NULL
    when unknown); apc_total_usd = works * apc_usd. The works are counted
    first, so the join with the small sources table sees one row per
    (source, year).
    """
    src = F.col("primary_location")["source"]["id"]
    per_year = (
        works.where(F.col("id").isNotNull() & F.col("publication_year").isNotNull()
                    & src.isNotNull())
        .select(src.alias("source_id"), "publication_year", "id")
        .groupBy("source_id", "publication_year")
        .agg(F.count_distinct("id").alias("works"))
    )
    prices = sources.select(F.col("id").alias("source_id"), "apc_usd")
    return per_year.join(prices, "source_id", "left").select(
        "source_id", "publication_year", "works", "apc_usd",
        (F.col("works") * F.col("apc_usd")).cast("bigint").alias("apc_total_usd"))


source_apc_by_year = reads("works", "sources")(source_apc_by_year)

SOURCE_APC_BY_YEAR_SQL = """
WITH w AS (SELECT primary_location.source.id AS source_id, publication_year,
                  count(DISTINCT id) AS works
           FROM works
           WHERE id IS NOT NULL AND publication_year IS NOT NULL
             AND primary_location.source.id IS NOT NULL
           GROUP BY 1, 2)
SELECT w.source_id, w.publication_year, w.works, s.apc_usd,
       CAST(w.works * s.apc_usd AS BIGINT) AS apc_total_usd
FROM w LEFT JOIN sources s ON s.id = w.source_id
"""


SOURCE_WORK_COUNTS_SQL = """
WITH w AS (SELECT primary_location.source.id AS source_id, id,
                  primary_location.is_oa AS oa FROM works
           WHERE id IS NOT NULL AND primary_location.source.id IS NOT NULL),
s AS (SELECT source_id, count(DISTINCT id) AS works,
             count(DISTINCT CASE WHEN oa THEN id END) AS oa_works FROM w GROUP BY 1)
SELECT s.source_id, so.display_name, s.works, s.oa_works
FROM s LEFT JOIN sources so ON so.id = s.source_id
"""


@reads("works", "funders")
def funder_award_counts(works: DataFrame, funders: DataFrame) -> DataFrame:
    """Funded works and distinct award ids per funder, with its name."""
    grants = (
        works.where(F.col("id").isNotNull())
        .select("id", F.explode(F.arrays_zip(F.col("grants.funder").alias("funder"),
                                             F.col("grants.award_id").alias("award_id"))).alias("g"))
        .select("id", F.col("g.funder").alias("funder_id"), F.col("g.award_id").alias("award_id"))
        .where(F.col("funder_id").isNotNull())
    )
    per_funder = grants.groupBy("funder_id").agg(
        F.count_distinct("id").alias("works"), F.count_distinct("award_id").alias("awards"))
    names = funders.select(F.col("id").alias("funder_id"), "display_name")
    return per_funder.join(names, "funder_id", "left").select(
        "funder_id", "display_name", "works", "awards")


FUNDER_AWARD_COUNTS_SQL = """
WITH g AS (SELECT id, x.funder AS funder_id, x.award_id
           FROM (SELECT id, unnest(grants) AS x FROM works WHERE id IS NOT NULL)
           WHERE x.funder IS NOT NULL),
s AS (SELECT funder_id, count(DISTINCT id) AS works, count(DISTINCT award_id) AS awards
      FROM g GROUP BY 1)
SELECT s.funder_id, f.display_name, s.works, s.awards
FROM s LEFT JOIN funders f ON f.id = s.funder_id
"""


@reads("works")
def topic_trends_by_year(works: DataFrame) -> DataFrame:
    """Yearly distinct works per topic and its share of that year's tagged works."""
    tagged = (
        works.where(F.col("id").isNotNull() & F.col("publication_year").isNotNull())
        .select("id", "publication_year", F.explode("topics.id").alias("topic_id"))
        .where(F.col("topic_id").isNotNull())
        .select("topic_id", "publication_year", "id").distinct()
    )
    per_topic = tagged.groupBy("topic_id", "publication_year").agg(F.count(F.lit(1)).alias("works"))
    per_year = tagged.groupBy("publication_year").agg(F.count_distinct("id").alias("_year_works"))
    return per_topic.join(per_year, "publication_year").select(
        "topic_id", "publication_year", "works",
        (F.col("works") / F.col("_year_works")).alias("share"))


TOPIC_TRENDS_BY_YEAR_SQL = """
WITH t AS (SELECT DISTINCT x.id AS topic_id, publication_year, id
           FROM (SELECT id, publication_year, unnest(topics) AS x FROM works
                 WHERE id IS NOT NULL AND publication_year IS NOT NULL)
           WHERE x.id IS NOT NULL),
y AS (SELECT publication_year, count(DISTINCT id) AS n FROM t GROUP BY 1)
SELECT t.topic_id, t.publication_year, count(*) AS works,
       CAST(count(*) AS DOUBLE) / any_value(y.n) AS share
FROM t JOIN y USING (publication_year) GROUP BY 1, 2
"""


@reads("works")
def concept_cooccurrence(works: DataFrame) -> DataFrame:
    """Works tagged with both concepts of every concept pair."""
    members = (
        works.where(F.col("id").isNotNull())
        .select("id", F.explode("concepts.id").alias("concept_id"))
    )
    return pair_counts(members, "id", "concept_id", "concept_a", "concept_b", "works")


CONCEPT_COOCCURRENCE_SQL = """
WITH c AS (SELECT DISTINCT id, x.id AS concept_id
           FROM (SELECT id, unnest(concepts) AS x FROM works WHERE id IS NOT NULL)
           WHERE x.id IS NOT NULL)
SELECT a.concept_id AS concept_a, b.concept_id AS concept_b, count(*) AS works
FROM c a JOIN c b ON a.id = b.id AND a.concept_id < b.concept_id
GROUP BY 1, 2
"""


def names_within(texts: DataFrame, names: DataFrame) -> DataFrame:
    """(text, name) for the names that occur in a text as whole consecutive words.

    Both columns hold words one space apart. Every run of words as long as some
    name is looked up among the names by equality, so the work grows with the
    texts and not with texts times names. Spark sends the names to all tasks when
    they are small, else the runs are shuffled. Names within a longer name that
    was found too are left out.
    """
    sizes = [r["n"] for r in names.select(F.size(F.split("name", " ")).alias("n")).distinct().collect()]
    runs = (
        texts.select("text", F.split("text", " ").alias("words"))
        .select("text", "words", F.explode(F.array(*map(F.lit, sizes)).cast("array<int>")).alias("n"))
        .where(F.size("words") >= F.col("n"))
        .select("text", F.explode(F.transform(
            F.sequence(F.lit(1), F.size("words") - F.col("n") + 1),
            lambda at: F.array_join(F.slice("words", at, F.col("n")), " "))).alias("name")))
    found = runs.join(names.select("name").distinct(), "name").groupBy("text").agg(F.collect_set("name").alias("names"))
    padded = F.transform("names", lambda name: F.concat(F.lit(" "), name, F.lit(" ")))
    longest = F.filter("names", lambda name: ~F.exists(
        F.col("padded"), lambda other: (F.length(other) > F.length(name) + 2)
        & F.contains(other, F.concat(F.lit(" "), name, F.lit(" ")))))
    return found.withColumn("padded", padded).select("text", F.explode(longest).alias("name"))


@reads("works", "institutions")
def match_affiliations(works: DataFrame, institutions: DataFrame) -> DataFrame:
    """Institutions named in the affiliations printed on works, with the works that carry each.

    Affiliations and names are compared word by word in lower case. An
    affiliation that names no known institution has one row without one, and
    institutions of the same name are all listed.
    """
    printed = (
        works.where(F.col("id").isNotNull())
        .select("id", F.explode(F.array_distinct("authorships.raw_affiliation_string")).alias("printed"))
        .where(F.col("printed").isNotNull())
        .select("id", word_key(F.col("printed")).alias("text")).where(F.col("text") != ""))
    affiliations = checkpointed(printed.groupBy("text").agg(F.count_distinct("id").alias("works")))
    named = institutions.select(word_key(F.col("display_name")).alias("name"), F.col("id").alias("institution_id")).where(
        F.col("name") != "").distinct()
    matches = names_within(affiliations, named).join(named, "name").select("text", "institution_id")
    return affiliations.join(matches, "text", "left").select(F.col("text").alias("affiliation"), "institution_id", "works")
