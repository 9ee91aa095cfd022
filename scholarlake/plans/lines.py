"""Checks on raw snapshot lines: parsing, malformed counts, quarantine, drift.

These read a line table (path, line_no, line), as produced by reading the
gzipped files as text or as landed by an ingestion system, and apply the
same record rules as the file reader (see ``scholarlake.functions.lines``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scholarlake.functions.lines import (
    BLANK, OK, line_status, parse_lines, parse_records, record_texts,
)
from scholarlake.model import CORRUPT_COLUMN, works_core_schema
from scholarlake.session import new_job_dir, read_table, reads
from scholarlake.sources.shapes import WIDE_INTEGER, leaf_fields


def works_records(work_lines: DataFrame) -> DataFrame:
    """Typed works records of a line table, with ``status`` per record."""
    return parse_lines(work_lines, works_core_schema())


def clean_works_records(work_lines: DataFrame, fields: T.StructType | None = None) -> DataFrame:
    """Well-formed works records with a non-null id (the usable updates).

    A record is well-formed when its core fields are. With ``fields`` those are
    returned in place of the core ones; a value that fits none of its types is
    NULL there.
    """
    usable = (F.col("status") == OK) & F.col("id").isNotNull()
    if fields is None:
        return works_records(work_lines).where(usable)
    texts = record_texts(work_lines).withColumn("_json", F.col("record_text"))
    return parse_records(texts, works_core_schema()).where(usable).select(
        F.from_json("_json", fields).alias("_record")).select("_record.*")


def fields_of_both(works: DataFrame, work_lines: DataFrame) -> tuple[T.StructType, list[str]]:
    """Fields that hold the rows of ``works`` and the records of ``work_lines``.

    Fields have their types in ``works``, inside arrays too. Fields that only the
    records carry are strings. Also returns the fields of ``works`` that must
    become strings, since some record holds another kind of value there.
    """
    core, held = works_core_schema(), works.schema.fieldNames()
    known = T.StructType(works.schema.fields + [f for f in core if f.name not in held])
    extra = [f for f in known if f.name not in core.fieldNames()]
    records = record_texts(work_lines).where(F.col("shape") == "object").select("record_text")
    broken = T.StructField(CORRUPT_COLUMN, T.StringType())
    misfit = [F.from_json("record_text", T.StructType([f, broken]),
                          {"columnNameOfCorruptRecord": CORRUPT_COLUMN})[CORRUPT_COLUMN].isNotNull() for f in extra]
    unfit = records.agg(F.count(F.lit(1)), *map(F.bool_or, misfit)).first()[1:]
    as_text = [f.name for f, unfits in zip(extra, unfit) if unfits]
    names = (
        records.select(F.explode(F.json_object_keys("record_text")).alias("name")).distinct()
        .where(~F.col("name").isin(known.fieldNames())).orderBy("name"))
    return T.StructType(
        [T.StructField(f.name, T.StringType()) if f.name in as_text else f for f in known]
        + [T.StructField(r["name"], T.StringType()) for r in names.collect()]), as_text


@reads("work_lines")
def infer_works_schema(work_lines: DataFrame) -> DataFrame:
    """Path and type of every leaf field that occurs in a works record."""
    return leaf_fields(record_texts(work_lines)).select(
        F.array_join("keys", ".").alias("path"), F.replace("type", F.lit(WIDE_INTEGER), F.lit("bigint")).alias("type"))


@reads("work_lines")
def parse_work_lines(work_lines: DataFrame) -> DataFrame:
    """One typed row per record, malformed ones kept as flagged NULL rows."""
    return works_records(work_lines).select(
        "path", "line_no", "id", "title", "publication_year", "cited_by_count",
        "updated_date", (F.col("status") != OK).alias("is_corrupt"))


@reads("work_lines")
def corrupt_line_counts(work_lines: DataFrame) -> DataFrame:
    """Per raw file: its lines, the records they hold, and the malformed ones."""
    lines = work_lines.groupBy("path").agg(F.count(F.lit(1)).alias("lines"))
    records = (
        works_records(work_lines.select("path", "line_no", "line"))
        .groupBy("path")
        .agg(F.count(F.lit(1)).alias("records"),
             F.count_if(F.col("status") != OK).alias("corrupt_records"))
    )
    return (
        lines.join(records, "path", "left")
        .select("path", "lines",
                F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
                F.coalesce("corrupt_records", F.lit(0)).cast("bigint").alias("corrupt_records"))
    )


def bad_lines(work_lines: DataFrame) -> DataFrame:
    """Every line that does not yield only clean records, with the reason.

    Reasons: blank, malformed (not valid JSON), not_an_object (valid JSON
    but not an object or array of objects), type_mismatch (an object whose
    typed field holds a value of the wrong kind). Each line is classified
    within its own row: no shuffle.
    """
    return (
        line_status(work_lines.select("path", "line_no", "line"), works_core_schema())
        .where(F.col("status") != OK)
        .select("path", "line_no", "line", F.col("status").alias("reason"))
    )


@reads("work_lines")
def quarantine_bad_lines(work_lines: DataFrame) -> DataFrame:
    """Lines to set aside for inspection or resending (see ``bad_lines``)."""
    return bad_lines(work_lines)


def write_quarantine(work_lines: DataFrame, output_path: str) -> DataFrame:
    """Write the bad lines as Parquet at ``output_path``, apart from any table.

    Returns the written table read back.
    """
    bad_lines(work_lines).write.mode("overwrite").parquet(output_path)
    return work_lines.sparkSession.read.parquet(output_path)


def _quarantine_run(spark: SparkSession, root: str) -> DataFrame:
    return write_quarantine(read_table(spark, root, "work_lines"),
                            new_job_dir(spark, "quarantine"))


quarantine_bad_lines.run = _quarantine_run


@reads("work_lines")
def schema_drift_by_folder(work_lines: DataFrame) -> DataFrame:
    """Per snapshot folder, how many object records carry each top-level key."""
    objects = record_texts(work_lines.select("path", "line"))
    return (
        objects.where(F.col("shape") == "object")
        .select(F.regexp_replace("path", "/[^/]*$", "").alias("folder"),
                F.explode(F.array_distinct(F.json_object_keys("record_text"))).alias("field"))
        .groupBy("folder", "field")
        .agg(F.count(F.lit(1)).alias("records"))
    )


def entity_of_path(path: str = "path"):
    """The entity folder of a raw file path: its first segment."""
    return F.split(F.col(path), "/").getItem(0)


def entity_record_counts(entity_lines: DataFrame) -> DataFrame:
    """Records (malformed included) per entity folder of an entity line table."""
    return (
        record_texts(entity_lines.select("path", "line"))
        .groupBy(entity_of_path().alias("entity"))
        .agg(F.count(F.lit(1)).alias("records"))
    )


__all__ = [
    "BLANK", "parse_work_lines", "corrupt_line_counts", "quarantine_bad_lines",
    "schema_drift_by_folder", "works_records", "clean_works_records", "bad_lines",
    "write_quarantine", "entity_record_counts", "entity_of_path",
]
