"""Comparing and merging snapshots: the converted tables against the next one's lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scholarlake.functions.columns import newest_version_key, updated_ts
from scholarlake.functions.lines import OK, parse_lines, record_texts
from scholarlake.model import entity_core_schema
from scholarlake.plans.lines import clean_works_records, entity_of_path, fields_of_both
from scholarlake.plans.works import newest_versions
from scholarlake.session import new_job_dir, read_table, reads
from scholarlake.sinks.parquet import write_parquet, write_partitioned

HISTORY_COLUMNS = ("id", "version", "title", "publication_year", "cited_by_count", "updated_date", "replaced_date")
# Entities whose ids and names are compared between snapshots.
DIFF_ENTITIES = ("authors", "institutions", "sources", "topics", "concepts", "funders")


def snapshot_diff_works(works: DataFrame, work_lines: DataFrame) -> DataFrame:
    """Works the next snapshot adds or changes, with old and new citation counts."""
    old = newest_versions(works, ("cited_by_count",)).select(
        "id", F.col("cited_by_count").alias("old_cited_by_count"))
    new = newest_versions(clean_works_records(work_lines), ("cited_by_count",))
    return (
        new.select("id", F.col("cited_by_count").alias("new_cited_by_count"))
        .join(old.withColumn("_known", F.lit(True)), "id", "left")
        .select("id",
                F.when(F.col("_known"), F.lit("updated")).otherwise(F.lit("new")).alias("change"),
                "old_cited_by_count", "new_cited_by_count")
    )


snapshot_diff_works = reads("works", "work_lines")(snapshot_diff_works)


def upsert_candidates(works: DataFrame, work_lines: DataFrame) -> DataFrame:
    """Previous rows and next-snapshot records with a non-null id, tagged by origin."""
    fields, as_text = fields_of_both(works, work_lines)
    nested = {f.name for f in works.schema if isinstance(f.dataType, (T.StructType, T.ArrayType, T.MapType))}
    previous = works.where(F.col("id").isNotNull()).withColumns({
        name: F.to_json(name) if name in nested else F.col(name).cast("string") for name in as_text})
    return previous.withColumn("origin", F.lit("previous")).unionByName(
        clean_works_records(work_lines, fields).withColumn("origin", F.lit("next")), allowMissingColumns=True)


def merge_by_id(works: DataFrame, work_lines: DataFrame) -> DataFrame:
    """The newest version of every work across both snapshots, all fields kept.

    Newest = greatest update time, then the next snapshot before the
    previous one, then greatest citation count, then greatest title. The
    choice is a partial ``max_by`` aggregation keyed by id, so repeated ids
    never gather in one task before being reduced.
    """
    cands = upsert_candidates(works, work_lines)
    cols = [c for c in cands.columns if c != "id"]
    origin_rank = (F.col("origin") == "next").cast("int")
    best = F.max_by(F.struct(*[F.col(f"`{c}`") for c in cols]), newest_version_key(origin_rank))
    return cands.groupBy("id").agg(best.alias("v")).select(
        "id", *[F.col("v").getField(c).alias(c) for c in cols])


def upsert_works(works: DataFrame, work_lines: DataFrame) -> DataFrame:
    """One row per id: the version chosen by ``merge_by_id``, with its origin."""
    return merge_by_id(works, work_lines).select(
        "id", "title", "publication_year", "cited_by_count", "updated_date", "origin")


upsert_works = reads("works", "work_lines")(upsert_works)


def write_upserted_works(works: DataFrame, work_lines: DataFrame, output_path: str) -> DataFrame:
    """Write the merged works table (all fields of the chosen records) and read it back.

    The table goes to a folder of its own, split by year, so a failed run
    leaves any previous table untouched and can simply be repeated.
    """
    write_partitioned(merge_by_id(works, work_lines), output_path)
    return works.sparkSession.read.parquet(output_path)


def _upsert_works_run(spark: SparkSession, root: str) -> DataFrame:
    written = write_upserted_works(read_table(spark, root, "works"),
                                   read_table(spark, root, "work_lines"),
                                   new_job_dir(spark, "upserted-works"))
    return written.select("id", "title", F.col("publication_year").cast("int"),
                          "cited_by_count", "updated_date", "origin")


upsert_works.run = _upsert_works_run


def version_history(works: DataFrame, work_lines: DataFrame) -> DataFrame:
    """Every known version of each work, all fields kept, numbered from the oldest.

    A version is one update time of an id; of several candidates with the same
    time the one that ``merge_by_id`` prefers stays, so a record sent again
    changes nothing. Candidates without a readable time are one version, the
    oldest. ``replaced_date`` is the update date of the next version, NULL for
    the current one.
    """
    candidates = upsert_candidates(works, work_lines)
    key = newest_version_key((F.col("origin") == "next").cast("int"))
    fields = [F.col(f"`{c}`") for c in candidates.columns]
    kept = candidates.groupBy("id", key["ts"].alias("_time")).agg(F.max_by(F.struct(*fields), key).alias("v"))
    order = Window.partitionBy("id").orderBy("_time")
    return kept.select(
        "v.*", F.row_number().over(order).alias("version"),
        F.lead(F.col("v.updated_date")).over(order).alias("replaced_date"))


def works_as_of(history: DataFrame, date: str) -> DataFrame:
    """The version of each work that was current at ``date`` (ISO date or time).

    A version without a readable time was current until it was replaced.
    """
    at = F.lit(date).cast("timestamp")
    begun, replaced = updated_ts(), updated_ts("replaced_date")
    return history.where((begun.isNull() | (begun <= at)) & (replaced.isNull() | (replaced > at)))


@reads("works", "work_lines")
def work_version_history(works: DataFrame, work_lines: DataFrame) -> DataFrame:
    """When each version of a work was replaced (see ``version_history``)."""
    return version_history(works, work_lines).select(*HISTORY_COLUMNS)


def write_version_history(works: DataFrame, work_lines: DataFrame, output_path: str) -> DataFrame:
    """Write the history table, all fields of each version kept, and read it back."""
    write_parquet(version_history(works, work_lines), output_path)
    return works.sparkSession.read.parquet(output_path)


work_version_history.run = lambda spark, root: write_version_history(
    read_table(spark, root, "works"), read_table(spark, root, "work_lines"),
    new_job_dir(spark, "work-history")).select(*HISTORY_COLUMNS)


def entity_names_from_lines(entity_lines: DataFrame, entities=DIFF_ENTITIES) -> DataFrame:
    """(entity, id, display_name) of well-formed entity records with an id."""
    recs = parse_lines(entity_lines.select("path", "line_no", "line"), entity_core_schema())
    return (
        recs.where((F.col("status") == OK) & F.col("id").isNotNull())
        .select(entity_of_path().alias("entity"), "id", "display_name")
        .where(F.col("entity").isin(list(entities)))
    )


def entity_snapshot_diff(tables: dict[str, DataFrame], entity_lines: DataFrame) -> DataFrame:
    """New, removed and renamed ids per entity between the tables and the next lines.

    Renamed means the set of names (NULL being a value) differs. Both sides
    are reduced to one row per (entity, id) before the full outer join.
    """
    current = None
    for entity, table in tables.items():
        part = table.select(F.lit(entity).alias("entity"), "id", "display_name")
        current = part if current is None else current.unionByName(part)
    names = F.array_sort(F.collect_set(F.struct("display_name")))
    old = current.where(F.col("id").isNotNull()).groupBy("entity", "id").agg(names.alias("old"))
    new = entity_names_from_lines(entity_lines, tuple(tables)).groupBy("entity", "id").agg(
        names.alias("new"))
    change = (
        F.when(F.col("old").isNull(), F.lit("new"))
        .when(F.col("new").isNull(), F.lit("removed"))
        .when(F.col("old") != F.col("new"), F.lit("renamed"))
    )
    return (
        old.join(new, ["entity", "id"], "full")
        .select("entity", "id", change.alias("change"))
        .where(F.col("change").isNotNull())
    )


def _entity_snapshot_diff_run(spark: SparkSession, root: str) -> DataFrame:
    return entity_snapshot_diff({e: read_table(spark, root, e) for e in DIFF_ENTITIES},
                                read_table(spark, root, "entity_lines"))


entity_snapshot_diff.run = _entity_snapshot_diff_run


def entity_row_counts(tables: dict[str, DataFrame], entity_lines: DataFrame,
                      from_lines=("publishers", "keywords")) -> DataFrame:
    """Row counts of the nine checked entities in one result.

    Converted tables are counted as they are; entities only present as raw
    lines count their records, malformed included (what their conversion
    would write).
    """
    spark = entity_lines.sparkSession
    parts = [t.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("entity"), "rows")
             for name, t in tables.items()]
    wanted = spark.createDataFrame([(e,) for e in from_lines], "entity string")
    counted = (
        record_texts(entity_lines.select("path", "line"))
        .select(entity_of_path().alias("entity"))
        .where(F.col("entity").isin(list(from_lines)))
        .groupBy("entity").agg(F.count(F.lit(1)).alias("rows"))
    )
    parts.append(
        wanted.join(counted, "entity", "left")
        .select("entity", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _entity_row_counts_run(spark: SparkSession, root: str) -> DataFrame:
    given = ("works", "authors", "institutions", "sources", "topics", "funders", "concepts")
    return entity_row_counts({e: read_table(spark, root, e) for e in given},
                             read_table(spark, root, "entity_lines"))


entity_row_counts.run = _entity_row_counts_run
