"""Queries over the works table alone: counts, search, ranking, profiles.

Each query is a function from DataFrames to a DataFrame; ``run(spark, root)``
reads the snapshot tables it needs from ``root``. The ``*_SQL`` constants
state the same results in plain SQL over tables of the same names; the tests
compare both.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scholarlake.functions.columns import newest_version_key, project_nested, squash_spaces
from scholarlake.functions.text import normalized_key
from scholarlake.session import new_job_dir, read_table, reads
from scholarlake.sinks.parquet import write_parquet

SEARCH_COLUMNS = ("id", "title", "publication_year", "cited_by_count")


@reads("works")
def works_by_year(works: DataFrame, limit: int = 20) -> DataFrame:
    """Works per publication year, latest years first, NULL year last.

    Counting by the partition column reads no data column of a
    year-partitioned table; the limit sits next to the sort (top-k).
    """
    return (
        works.groupBy("publication_year")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.col("publication_year").desc_nulls_last())
        .limit(limit)
    )


WORKS_BY_YEAR_SQL = """
SELECT publication_year, COUNT(*) AS count
FROM works GROUP BY publication_year
ORDER BY publication_year DESC NULLS LAST LIMIT 20
"""


@reads("works")
def search_title(works: DataFrame, phrase: str = "attention is all you need",
                 limit: int = 5) -> DataFrame:
    """Up to ``limit`` works whose title contains ``phrase``, case-sensitively.

    ``contains`` reaches the Parquet scan as a pushed ``StringContains``
    filter. Matches are ordered by all four columns so the choice is stable.
    """
    return (
        works.where(F.col("title").contains(phrase))
        .select(*SEARCH_COLUMNS)
        .orderBy(*[F.col(c).asc_nulls_first() for c in SEARCH_COLUMNS])
        .limit(limit)
    )


SEARCH_TITLE_SQL = """
SELECT id, title, publication_year, cited_by_count FROM works
WHERE contains(title, 'attention is all you need')
ORDER BY id NULLS FIRST, title NULLS FIRST, publication_year NULLS FIRST,
         cited_by_count NULLS FIRST
LIMIT 5
"""


@reads("works")
def search_title_ignore_case(works: DataFrame,
                             phrase: str = "attention is all you need") -> DataFrame:
    """Every work whose lower-cased title contains the lower-cased phrase."""
    return works.where(F.lower("title").contains(phrase.lower())).select(*SEARCH_COLUMNS)


SEARCH_TITLE_IGNORE_CASE_SQL = """
SELECT id, title, publication_year, cited_by_count FROM works
WHERE contains(lower(title), 'attention is all you need')
"""


@reads("works")
def highly_cited_works(works: DataFrame, threshold: int = 1000) -> DataFrame:
    """Works cited strictly more than ``threshold`` times; NULL counts drop out."""
    return works.where(F.col("cited_by_count") > threshold).select(*SEARCH_COLUMNS)


HIGHLY_CITED_WORKS_SQL = """
SELECT id, title, publication_year, cited_by_count FROM works WHERE cited_by_count > 1000
"""


@reads("works")
def top_cited(works: DataFrame, threshold: int = 1000, k: int = 20) -> DataFrame:
    """The ``k`` most cited works above ``threshold``; ties go to the smaller id.

    Sort and limit together plan as a top-k (``TakeOrderedAndProject``): each
    partition keeps its own k rows, so no full sort or shuffle of the table.
    """
    return (
        works.where(F.col("cited_by_count") > threshold)
        .orderBy(F.col("cited_by_count").desc(), F.col("id").asc_nulls_last(),
                 F.col("title").asc_nulls_last(), F.col("publication_year").asc_nulls_last())
        .limit(k)
        .select("title", "cited_by_count", "publication_year")
    )


TOP_CITED_SQL = """
SELECT title, cited_by_count, publication_year FROM works
WHERE cited_by_count > 1000
ORDER BY cited_by_count DESC, id ASC NULLS LAST, title ASC NULLS LAST,
         publication_year ASC NULLS LAST
LIMIT 20
"""


def _work_max_citations(works: DataFrame) -> DataFrame:
    """One row per (year, id) with the greatest non-null citation count."""
    return (
        works.where(F.col("id").isNotNull() & F.col("publication_year").isNotNull()
                    & F.col("cited_by_count").isNotNull())
        .groupBy("publication_year", "id")
        .agg(F.max("cited_by_count").alias("cited_by_count"))
    )


@reads("works")
def top_cited_per_year(works: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most cited distinct works of every publication year.

    A rank filter over a window plans with a partial group limit before the
    shuffle, so a year holding most works sends only k rows per task.
    """
    ranked = _work_max_citations(works).withColumn(
        "rank",
        F.row_number().over(
            Window.partitionBy("publication_year")
            .orderBy(F.col("cited_by_count").desc(), F.col("id").asc())))
    return ranked.where(F.col("rank") <= k).select(
        "publication_year", F.col("rank").cast("int").alias("rank"), "id", "cited_by_count")


TOP_CITED_PER_YEAR_SQL = """
WITH m AS (
  SELECT publication_year, id, max(cited_by_count) AS cited_by_count FROM works
  WHERE id IS NOT NULL AND publication_year IS NOT NULL AND cited_by_count IS NOT NULL
  GROUP BY publication_year, id),
r AS (
  SELECT publication_year,
         CAST(row_number() OVER (PARTITION BY publication_year
                                 ORDER BY cited_by_count DESC, id) AS INTEGER) AS rank,
         id, cited_by_count
  FROM m)
SELECT * FROM r WHERE rank <= 10
"""


@reads("works")
def works_by_type_and_year(works: DataFrame) -> DataFrame:
    """Distinct works per (type, year); type is trimmed and lower-cased."""
    return (
        works.where(F.col("id").isNotNull())
        .select(F.lower(squash_spaces(F.col("type"))).alias("type"), "publication_year", "id")
        .groupBy("type", "publication_year")
        .agg(F.count_distinct("id").alias("works"))
    )


WORKS_BY_TYPE_AND_YEAR_SQL = r"""
SELECT lower(regexp_replace(type, '^\s+|\s+$', '', 'g')) AS type, publication_year,
       count(DISTINCT id) AS works
FROM works WHERE id IS NOT NULL GROUP BY 1, 2
"""


@reads("works")
def works_by_language_and_year(works: DataFrame) -> DataFrame:
    """Distinct works per (language, year); language is trimmed and lower-cased.

    A coverage report: which languages the snapshot holds and how that
    changes over the years. NULL language and NULL year are groups of their
    own.
    """
    return (
        works.where(F.col("id").isNotNull())
        .select(F.lower(squash_spaces(F.col("language"))).alias("language"),
                "publication_year", "id")
        .groupBy("language", "publication_year")
        .agg(F.count_distinct("id").alias("works"))
    )


WORKS_BY_LANGUAGE_AND_YEAR_SQL = r"""
SELECT lower(regexp_replace(language, '^\s+|\s+$', '', 'g')) AS language, publication_year,
       count(DISTINCT id) AS works
FROM works WHERE id IS NOT NULL GROUP BY 1, 2
"""


@reads("works")
def open_access_share_by_year(works: DataFrame) -> DataFrame:
    """Per year: distinct works, those with an open-access location, and the share."""
    per_work = (
        works.where(F.col("id").isNotNull() & F.col("publication_year").isNotNull())
        .select("publication_year", "id",
                F.coalesce(F.exists("locations", lambda loc: loc["is_oa"] == F.lit(True)),
                           F.lit(False)).cast("int").alias("oa"))
        .groupBy("publication_year", "id").agg(F.max("oa").alias("oa"))
    )
    return (
        per_work.groupBy("publication_year")
        .agg(F.count(F.lit(1)).alias("works"), F.sum("oa").cast("bigint").alias("oa_works"))
        .withColumn("oa_share", F.col("oa_works") / F.col("works"))
    )


OPEN_ACCESS_SHARE_BY_YEAR_SQL = """
WITH w AS (
  SELECT publication_year, id,
         max(CASE WHEN coalesce(len(list_filter(locations, lambda x: x.is_oa = true)), 0) > 0
                  THEN 1 ELSE 0 END) AS oa
  FROM works WHERE id IS NOT NULL AND publication_year IS NOT NULL GROUP BY 1, 2)
SELECT publication_year, count(*) AS works, CAST(sum(oa) AS BIGINT) AS oa_works,
       CAST(sum(oa) AS DOUBLE) / count(*) AS oa_share
FROM w GROUP BY 1
"""


@reads("works")
def abstract_text(works: DataFrame) -> DataFrame:
    """Readable abstracts rebuilt from the word-to-positions index.

    Done inside each row with higher-order functions: (position, word) pairs
    are sorted and joined, so no shuffle and no Python.
    """
    placed = F.flatten(F.transform(
        F.map_entries("abstract_inverted_index"),
        lambda e: F.transform(
            F.filter(F.coalesce(e["value"], F.array().cast("array<bigint>")),
                     lambda p: p.isNotNull()),
            lambda p: F.struct(p.alias("pos"), e["key"].alias("word")))))
    words = F.transform(F.array_sort(placed), lambda s: s["word"])
    return (
        works.where(F.col("id").isNotNull() & F.col("abstract_inverted_index").isNotNull())
        .select(F.col("id").alias("work_id"), F.array_join(words, " ").alias("abstract"))
    )


@reads("works")
def abstract_word_search(works: DataFrame, word: str = "neural") -> DataFrame:
    """Works whose abstract uses ``word`` (any case), with its number of positions."""
    target = word.lower()
    occurrences = F.aggregate(
        F.filter(F.map_entries("abstract_inverted_index"),
                 lambda e: F.lower(e["key"]) == F.lit(target)),
        F.lit(0).cast("bigint"),
        lambda acc, e: acc + F.coalesce(F.array_size(e["value"]), F.lit(0)).cast("bigint"))
    matched = F.exists(F.map_keys("abstract_inverted_index"),
                       lambda k: F.lower(k) == F.lit(target))
    return (
        works.where(F.col("id").isNotNull() & matched)
        .groupBy(F.col("id").alias("work_id"))
        .agg(F.max(occurrences).alias("occurrences"))
    )


ABSTRACT_WORD_SEARCH_SQL = """
WITH r AS (
  SELECT id,
         list_filter(map_entries(abstract_inverted_index),
                     lambda e: lower(e.key) = 'neural') AS hits
  FROM works WHERE id IS NOT NULL AND abstract_inverted_index IS NOT NULL)
SELECT id AS work_id,
       max(CAST(coalesce(list_sum(list_transform(hits, lambda e: coalesce(len(e.value), 0))), 0)
                AS BIGINT)) AS occurrences
FROM r WHERE len(hits) > 0 GROUP BY id
"""


@reads("works")
def works_in_years(works: DataFrame, years: Iterable[int] = (2024, 2025)) -> DataFrame:
    """Works of the chosen years only.

    On the year-partitioned table the predicate becomes a partition filter,
    so folders of other years are never listed or read.
    """
    return works.where(F.col("publication_year").isin(list(years))).select(*SEARCH_COLUMNS)


WORKS_IN_YEARS_SQL = """
SELECT id, title, publication_year, cited_by_count FROM works
WHERE publication_year IN (2024, 2025)
"""


@reads("works")
def preview_works(works: DataFrame, n: int = 5) -> DataFrame:
    """Any ``n`` rows of works, to eyeball the converted table."""
    return works.select(*SEARCH_COLUMNS).limit(n)


@reads("works")
def works_primary_location(works: DataFrame) -> DataFrame:
    """The nested primary location as plain columns, one row per works row."""
    return project_nested(works, {
        "work_id": "id",
        "source_id": "primary_location.source.id",
        "source_name": "primary_location.source.display_name",
        "is_oa": "primary_location.is_oa",
        "landing_page_url": "primary_location.landing_page_url",
        "pdf_url": "primary_location.pdf_url",
    })


WORKS_PRIMARY_LOCATION_SQL = """
SELECT id AS work_id, primary_location.source.id AS source_id,
       primary_location.source.display_name AS source_name,
       primary_location.is_oa AS is_oa,
       primary_location.landing_page_url AS landing_page_url,
       primary_location.pdf_url AS pdf_url
FROM works
"""

# Top-level columns of the converted works table, in table order.
WORKS_COLUMNS = (
    "id", "doi", "title", "publication_year", "publication_date", "type", "language",
    "cited_by_count", "is_retracted", "updated_date", "primary_location", "authorships",
    "locations", "topics", "concepts", "referenced_works", "grants",
    "abstract_inverted_index",
)


@reads("works")
def works_null_profile(works: DataFrame) -> DataFrame:
    """NULL count of every top-level column, in one pass over the table."""
    cols = [c for c in works.columns if not c.startswith("_")]
    counts = works.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}") for i, c in enumerate(cols)])
    stacked = F.expr(
        "stack({n}, {pairs}) AS (column_name, nulls)".format(
            n=len(cols),
            pairs=", ".join(f"'{c}', n{i}" for i, c in enumerate(cols))))
    return counts.select(stacked, F.col("__rows").alias("rows"))


WORKS_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
    f"count(*) AS rows FROM works" for c in WORKS_COLUMNS)


@reads("works")
def duplicate_work_ids(works: DataFrame) -> DataFrame:
    """Ids held by two or more rows, with their number of distinct versions.

    A version is the combination (title, year, citations, update date), NULL
    equal to NULL: counting distinct structs gives exactly that.
    """
    version = F.struct("title", "publication_year", "cited_by_count", "updated_date")
    return (
        works.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(version).alias("versions"))
        .where(F.col("rows") >= 2)
    )


DUPLICATE_WORK_IDS_SQL = """
SELECT id, count(*) AS rows,
       count(DISTINCT {'t': title, 'y': publication_year, 'c': cited_by_count,
                       'u': updated_date}) AS versions
FROM works WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2
"""


# Columns that order the versions of one work (see ``newest_version_key``).
VERSION_KEY_COLUMNS = ("updated_date", "cited_by_count", "title", "publication_year")


def newest_versions(works: DataFrame, columns: tuple[str, ...] | None = None) -> DataFrame:
    """One row per non-null id: the newest version of each work.

    With ``columns``, only those (and the ordering columns) are carried, so
    the scan reads just them: the aggregate's struct is opaque to column
    pruning. Without, every column is kept. ``max_by`` over a total
    ordering key aggregates partially before the shuffle, so an id repeated
    in a third of the rows costs one row per task.
    """
    if columns is not None:
        keep = dict.fromkeys(("id",) + tuple(columns) + VERSION_KEY_COLUMNS)
        works = works.select(*[F.col(f"`{c}`") for c in keep])
    cols = [c for c in works.columns if c != "id"]
    best = F.max_by(F.struct(*[F.col(f"`{c}`") for c in cols]), newest_version_key())
    return (
        works.where(F.col("id").isNotNull())
        .groupBy("id").agg(best.alias("v"))
        .select("id", *[F.col("v")[c].alias(c) for c in cols])
    )


VERSION_COLUMNS = ("id", "title", "publication_year", "cited_by_count", "updated_date")


@reads("works")
def latest_work_versions(works: DataFrame) -> DataFrame:
    """The newest version of every work id (see ``newest_versions``)."""
    return newest_versions(works, VERSION_COLUMNS).select(*VERSION_COLUMNS)


def write_latest_work_versions(works: DataFrame, output_path: str) -> DataFrame:
    """Write the deduplicated works table, every column of the chosen rows, and read it back."""
    write_parquet(newest_versions(works), output_path)
    return works.sparkSession.read.parquet(output_path)


def _latest_work_versions_run(spark: SparkSession, root: str) -> DataFrame:
    written = write_latest_work_versions(read_table(spark, root, "works"),
                                         new_job_dir(spark, "latest-works"))
    return written.select(*VERSION_COLUMNS)


latest_work_versions.run = _latest_work_versions_run


LATEST_WORK_VERSIONS_SQL = """
WITH r AS (
  SELECT id, title, publication_year, cited_by_count, updated_date,
         row_number() OVER (PARTITION BY id ORDER BY
           try_cast(updated_date AS TIMESTAMP) DESC NULLS LAST,
           cited_by_count DESC NULLS LAST, title DESC NULLS LAST,
           publication_year DESC NULLS LAST, updated_date DESC NULLS LAST) AS rn
  FROM works WHERE id IS NOT NULL)
SELECT id, title, publication_year, cited_by_count, updated_date FROM r WHERE rn = 1
"""


@reads("works")
def title_duplicate_groups(works: DataFrame) -> DataFrame:
    """(normalised title, year) groups held by two or more distinct ids."""
    return (
        works.where(F.col("id").isNotNull() & F.col("title").isNotNull())
        .select(normalized_key(F.col("title")).alias("norm_title"), "publication_year", "id")
        .where(F.col("norm_title") != "")
        .groupBy("norm_title", "publication_year")
        .agg(F.count_distinct("id").alias("works"))
        .where(F.col("works") >= 2)
    )


def work_year_and_citations(works: DataFrame) -> DataFrame:
    """Per distinct id: least non-null year and greatest non-null count (0 if none)."""
    return (
        works.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.min("publication_year").alias("publication_year"),
             F.coalesce(F.max("cited_by_count"), F.lit(0).cast("bigint")).alias("citations"))
    )


@reads("works")
def yearly_citation_running_total(works: DataFrame) -> DataFrame:
    """Works and citations per year with running totals, oldest year first.

    The running sum is a window over the per-year aggregate, which has one
    row per year, so its single partition stays small at any scale.
    """
    per_year = (
        work_year_and_citations(works).where(F.col("publication_year").isNotNull())
        .groupBy("publication_year")
        .agg(F.count(F.lit(1)).alias("works"), F.sum("citations").cast("bigint").alias("citations"))
    )
    upto = Window.orderBy("publication_year").rowsBetween(Window.unboundedPreceding, 0)
    return per_year.select(
        "publication_year", "works", "citations",
        F.sum("works").over(upto).cast("bigint").alias("cumulative_works"),
        F.sum("citations").over(upto).cast("bigint").alias("cumulative_citations"),
    )


YEARLY_CITATION_RUNNING_TOTAL_SQL = """
WITH w AS (
  SELECT id, min(publication_year) AS y, coalesce(max(cited_by_count), 0) AS c
  FROM works WHERE id IS NOT NULL GROUP BY id),
p AS (SELECT y AS publication_year, count(*) AS works, CAST(sum(c) AS BIGINT) AS citations
      FROM w WHERE y IS NOT NULL GROUP BY y)
SELECT publication_year, works, citations,
       CAST(sum(works) OVER (ORDER BY publication_year) AS BIGINT) AS cumulative_works,
       CAST(sum(citations) OVER (ORDER BY publication_year) AS BIGINT) AS cumulative_citations
FROM p
"""
