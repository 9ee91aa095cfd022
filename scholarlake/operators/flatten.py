"""Lateral unnest of works' nested arrays into flat link tables.

Semantics: one row per array element; a NULL or empty array gives no row, a
NULL element gives a row whose element fields are NULL, duplicates stay, no
position is kept. That is ``explode`` (not ``explode_outer``).

To let the Parquet scan read only the leaf fields used, each field is first
selected as its own array (``authorships.author.id`` is an array of ids) and
the arrays are zipped back together before unnesting: Spark prunes nested
columns this way even when several fields of one element are needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scholarlake.model import LINK_TABLES, LINKS_BY_NAME, YEAR, LinkSpec


def _field(base: str, path: str):
    c = F.col(base)
    for part in path.split("."):
        c = c.getField(part)
    return c


def unnest_array(df: DataFrame, array: str, keep: list[tuple[str, str]],
                 fields: list[tuple[str, str]]) -> DataFrame:
    """One row per element of ``array``: ``keep`` columns repeated, element fields projected.

    ``keep`` and ``fields`` are (output name, source path) pairs; an empty
    field path is the element itself.
    """
    keep_cols = [F.col(src).alias(name) for name, src in keep]
    if len(fields) == 1 and fields[0][1] == "":
        return df.select(*keep_cols, F.explode(array).alias(fields[0][0]))
    leaves = [_field(array, path).alias(f"_f{i}") for i, (_, path) in enumerate(fields)]
    zipped = F.arrays_zip(*[F.col(f"_f{i}") for i in range(len(fields))])
    return (
        df.select(*keep_cols, *leaves)
        .select(*[F.col(name) for name, _ in keep], F.explode(zipped).alias("_e"))
        .select(*[F.col(name) for name, _ in keep],
                *[F.col("_e").getField(f"_f{i}").alias(name) for i, (name, _) in enumerate(fields)])
    )


def link_table(works: DataFrame, spec: LinkSpec) -> DataFrame:
    """The link table described by ``spec``: id, year, then the element fields."""
    return unnest_array(works, spec.array, [(spec.id_alias, "id"), (YEAR, YEAR)], list(spec.fields))


def link(works: DataFrame, name: str) -> DataFrame:
    return link_table(works, LINKS_BY_NAME[name])


def all_link_tables(works: DataFrame) -> dict[str, DataFrame]:
    return {spec.name: link_table(works, spec) for spec in LINK_TABLES}


def authorship_institutions(works: DataFrame) -> DataFrame:
    """One row per institution of each authorship: two nested unnests.

    A NULL authorship element or a NULL or empty institutions list gives no
    row; a NULL institution element gives a row of NULL institution fields.
    """
    per_author = works.select(
        F.col("id").alias("work_id"), YEAR,
        F.explode(F.arrays_zip(
            F.col("authorships.author.id").alias("author_id"),
            F.col("authorships.institutions").alias("institutions"))).alias("a"))
    return per_author.select(
        "work_id", YEAR, F.col("a.author_id").alias("author_id"),
        F.explode("a.institutions").alias("i"),
    ).select(
        "work_id", YEAR, "author_id",
        F.col("i.id").alias("institution_id"),
        F.col("i.display_name").alias("institution_name"),
        F.col("i.country_code").alias("country_code"),
    )


def authorship_pairs(works: DataFrame) -> DataFrame:
    """(work_id, author_id, author_name, year) for authorships with both ids non-null."""
    return (
        works.where(F.col("id").isNotNull())
        .select(F.col("id").alias("work_id"), YEAR,
                F.explode(F.arrays_zip(F.col("authorships.author.id").alias("author_id"),
                                       F.col("authorships.author.display_name").alias("author_name")))
                .alias("a"))
        .select("work_id", YEAR, "a.author_id", "a.author_name")
        .where(F.col("author_id").isNotNull())
    )


def citation_edges(works: DataFrame, *, drop_self: bool = False) -> DataFrame:
    """Distinct (citing_work_id, cited_work_id) pairs, both non-null."""
    edges = (
        works.where(F.col("id").isNotNull())
        .select(F.col("id").alias("citing_work_id"),
                F.explode("referenced_works").alias("cited_work_id"))
        .where(F.col("cited_work_id").isNotNull())
    )
    if drop_self:
        edges = edges.where(F.col("citing_work_id") != F.col("cited_work_id"))
    return edges.distinct()
