"""Disruption of works: do later works cite a work instead of its references, or together with them?

Whoever cites something that a work cites has to be counted once, however many
references the two share. Every work carries its references in one fixed order, and
two works are counted where they meet at the first reference they share: the
part of both lists before it has nothing in common. So no pair of works is
ever shuffled to remove repeats.

Works that cite a heavily cited reference do not meet one by one. They are first
counted by year and by the heavily cited references they have, and only these
counts meet. Such references come first in the order (their numbers are negative),
so the same rule keeps the two ways of counting apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scholarlake.operators.flatten import citation_edges
from scholarlake.plans.citations import work_years
from scholarlake.session import checkpointed, reads

# A reference with more citing works than this is heavily cited.
HEAVILY_CITED = 1000
# Rows on one side of a task in which the counts of a heavily cited reference meet.
BLOCK_ROWS = 1000


def reference_lists(works: DataFrame, heavily_cited: int) -> DataFrame:
    """(id, work, year, refs): dated works that cite dated works, all by number, references in order."""
    dated = checkpointed(work_years(works).where(F.col("year").isNotNull()).select(
        "id", "year", (F.monotonically_increasing_id() + 1).alias("work")))
    cites = checkpointed(
        citation_edges(works, drop_self=True)
        .join(dated.withColumnRenamed("id", "citing_work_id"), "citing_work_id")
        .join(dated.select(F.col("id").alias("cited_work_id"), F.col("work").alias("ref")), "cited_work_id")
        .select(F.col("citing_work_id").alias("id"), "work", "year", "ref"))
    heavy = checkpointed(cites.groupBy("ref").count().where(F.col("count") > heavily_cited).select("ref", F.lit(-1).alias("sign")))
    return checkpointed(
        cites.join(heavy, "ref", "left")
        .groupBy("id", "work", "year")
        .agg(F.sort_array(F.collect_list(F.col("ref") * F.coalesce("sign", F.lit(1)))).alias("refs")))


def _at_references(rows: DataFrame, *keep: str) -> DataFrame:
    """One row per reference, with the part of the list before it."""
    return rows.select(*keep, "year", "refs", F.posexplode("refs").alias("at", "ref")).select(
        *keep, "year", "ref", F.slice("refs", 1, F.col("at")).alias("before"))


def _meet(earlier: DataFrame, later: DataFrame, on: list[str]) -> DataFrame:
    """Pairs that share a reference, each once; the second is not older than the first."""
    later = later.withColumnRenamed("year", "later_year").withColumnRenamed("before", "later_before")
    return earlier.join(later, on).where(
        (F.col("later_year") >= F.col("year")) & ~F.arrays_overlap("before", "later_before"))


def citing_references_of(lists: DataFrame) -> DataFrame:
    """(work, sharing): works not older than ``work`` that cite something it cites, itself included."""
    rare = _at_references(lists, "work").where("ref > 0")
    one_by_one = _meet(rare, rare.drop("work"), ["ref"]).groupBy("work").agg(F.count(F.lit(1)).alias("single"))

    heads = lists.select("work", "year", F.filter("refs", lambda r: r < 0).alias("refs")).where(F.size("refs") > 0)
    kinds = checkpointed(heads.groupBy("refs", "year").agg(F.count(F.lit(1)).alias("works")).withColumn(
        "kind", F.monotonically_increasing_id()))
    at = _at_references(kinds, "kind", "works")
    blocks = checkpointed(at.groupBy("ref").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("blocks")))
    at = at.join(blocks, "ref")
    met = _meet(
        at.drop("works").withColumn("block", F.pmod(F.xxhash64("kind"), "blocks").cast("int")).drop("blocks"),
        at.drop("kind").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).drop("blocks"),
        ["ref", "block"]).groupBy("kind").agg(F.sum("works").alias("grouped"))
    grouped = heads.join(checkpointed(kinds.join(met, "kind").select("refs", "year", "grouped")), ["refs", "year"])
    return (
        lists.select("work").join(one_by_one, "work", "left").join(grouped.select("work", "grouped"), "work", "left")
        .select("work", (F.coalesce("single", F.lit(0)) + F.coalesce("grouped", F.lit(0))).alias("sharing")))


@reads("works")
def disruption_index(works: DataFrame, heavily_cited: int = HEAVILY_CITED) -> DataFrame:
    """Per work with references: how later works cite it and them, and the balance from -1 to 1.

    ``only_work`` counts those that cite the work alone, ``with_references`` those
    that cite one of its references too, ``only_references`` those that cite
    only the references. Works of the same year count as later; works without a
    year take no part. ``heavily_cited`` changes the way of counting, not the result.
    """
    lists = reference_lists(works, heavily_cited)
    citing = lists.select(F.col("year").alias("later_year"), F.col("refs").alias("their_refs"),
                          F.explode(F.transform("refs", F.abs)).alias("work"))
    both = F.arrays_overlap("refs", "their_refs")
    direct = citing.join(lists, "work").where("later_year >= year").groupBy("work").agg(
        F.count_if(~both).alias("only_work"), F.count_if(both).alias("with_references"))
    counts = (
        lists.select("id", "work").join(citing_references_of(lists), "work").join(direct, "work", "left")
        .select(F.col("id").alias("work_id"), F.coalesce("only_work", F.lit(0)).alias("only_work"),
                F.coalesce("with_references", F.lit(0)).alias("with_references"), "sharing")
        # the work itself cites its references
        .withColumn("only_references", F.col("sharing") - 1 - F.col("with_references")))
    everyone = F.col("only_work") + F.col("with_references") + F.col("only_references")
    return counts.where(everyone > 0).select(
        "work_id", "only_work", "with_references", "only_references",
        ((F.col("only_work") - F.col("with_references")) / everyone).alias("disruption"))


DISRUPTION_INDEX_SQL = """
WITH y AS (SELECT id, min(publication_year) AS year FROM works WHERE id IS NOT NULL GROUP BY id
           HAVING min(publication_year) IS NOT NULL),
e AS (SELECT DISTINCT c.id AS citing, c.year AS citing_year, d.id AS cited, d.year AS cited_year
      FROM (SELECT id, unnest(referenced_works) AS r FROM works) w
      JOIN y c ON c.id = w.id JOIN y d ON d.id = w.r WHERE c.id <> d.id),
found AS (
  SELECT cited AS work_id, citing AS other, true AS cites_work, false AS cites_reference
  FROM e WHERE citing_year >= cited_year
  UNION ALL
  SELECT a.citing, b.citing, false, true FROM e a JOIN e b ON b.cited = a.cited
  WHERE a.citing <> b.citing AND b.citing_year >= a.citing_year),
pairs AS (SELECT work_id, other, bool_or(cites_work) AS w, bool_or(cites_reference) AS r
          FROM found WHERE work_id IN (SELECT citing FROM e) GROUP BY ALL),
n AS (SELECT work_id, count(*) FILTER (w AND NOT r) AS only_work, count(*) FILTER (w AND r) AS with_references,
             count(*) FILTER (r AND NOT w) AS only_references FROM pairs GROUP BY work_id)
SELECT work_id, only_work, with_references, only_references,
       (only_work - with_references) / (only_work + with_references + only_references) AS disruption
FROM n
"""
