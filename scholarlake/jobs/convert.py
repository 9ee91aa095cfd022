"""Converting a snapshot's gzipped JSON Lines into Parquet tables.

One read pass infers the schema (skipped when a schema is given); one write
pass converts and, through ``observe``, also counts records and malformed
records, so the data is never scanned just to count it.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scholarlake.model import (
    CORRUPT_COLUMN, SNAPSHOT_ENTITIES, YEAR, entity_core_schema, table_name,
    works_core_schema,
)
from scholarlake.sinks.catalog import (
    create_database, partition_schema, recover_partitions, register_table,
)
from scholarlake.sinks.parquet import rebalanced, write_parquet, write_partitioned
from scholarlake.sources.jsonl import infer_schema, jsonl_path, overlay_schema, scan_jsonl_gz

log = logging.getLogger(__name__)

REPORT_SCHEMA = "entity string, records bigint, corrupt_records bigint, status string"


@dataclass(frozen=True)
class ConversionReport:
    entity: str
    records: int | None
    corrupt_records: int | None
    status: str


class SnapshotConversionError(RuntimeError):
    """Some entities of a snapshot were missing or failed; ``report`` has every outcome."""

    def __init__(self, problems: list[str], report: list[ConversionReport]):
        super().__init__("entities missing or failed: " + ", ".join(problems))
        self.problems = problems
        self.report = report


def observe_counts(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    """Count records and malformed records while ``df`` is written, not in a pass of their own.

    The counts are read from the returned ``Observation`` after the action.
    """
    obs = Observation(name)
    counted = df.observe(
        obs,
        F.count(F.lit(1)).alias("records"),
        F.count(F.col(CORRUPT_COLUMN)).alias("corrupt_records"),
    )
    return counted, obs


def drop_corrupt_column(df: DataFrame) -> DataFrame:
    """Remove the malformed-text column if present; malformed rows stay as NULL rows."""
    return df.drop(CORRUPT_COLUMN)


def read_works(spark: SparkSession, source_path: str, *, schema: T.StructType | None = None,
               recursive: bool = False) -> DataFrame:
    """Works records of the files with the core types overlaid, malformed text kept."""
    core = works_core_schema()
    if schema is None:
        keyed_by_data = [f.name for f in core if isinstance(f.dataType, T.MapType)]
        schema = infer_schema(spark, source_path, recursive=recursive, skip=keyed_by_data)
    return scan_jsonl_gz(spark, source_path, overlay_schema(schema, core), recursive=recursive)


def convert_works(spark: SparkSession, source_path: str, output_path: str, *,
                  database: str | None = None, table: str = "works",
                  schema: T.StructType | None = None, recursive: bool = False) -> ConversionReport:
    """Raw works files to Parquet split by publication year.

    Every field of every record is kept (extra fields too, NULL where
    absent) with the core types overlaid. A malformed line stays as a row of
    NULLs in the NULL-year partition. With ``database`` the table is
    registered with the written schema and all its year partitions made
    visible.
    """
    raw = read_works(spark, source_path, schema=schema, recursive=recursive)
    counted, obs = observe_counts(raw, "convert_works")
    out = drop_corrupt_column(counted)
    write_partitioned(out, output_path)
    metrics = obs.get
    report = ConversionReport("works", metrics["records"], metrics["corrupt_records"], "converted")
    if report.corrupt_records:
        log.warning("%d malformed works records", report.corrupt_records)
    if database:
        create_database(spark, database)
        full = register_table(spark, database, table, output_path,
                              schema=partition_schema(out), partition_by=YEAR, replace=True)
        recover_partitions(spark, full)
    return report


def convert_entity(spark: SparkSession, entity: str, source_path: str, output_path: str, *,
                   database: str | None = None, schema: T.StructType | None = None,
                   recursive: bool = False) -> ConversionReport:
    """Any entity other than works to Parquet, with the same counts."""
    inferred = schema if schema is not None else infer_schema(spark, source_path, recursive=recursive)
    raw = scan_jsonl_gz(spark, source_path, overlay_schema(inferred, entity_core_schema()),
                        recursive=recursive)
    counted, obs = observe_counts(raw, f"convert_{table_name(entity)}")
    out = drop_corrupt_column(counted)
    write_parquet(rebalanced(out), output_path)
    metrics = obs.get
    report = ConversionReport(entity, metrics["records"], metrics["corrupt_records"], "converted")
    if report.corrupt_records:
        log.warning("%d malformed %s records", report.corrupt_records, entity)
    if database:
        create_database(spark, database)
        register_table(spark, database, table_name(entity), output_path,
                       schema=out.schema, replace=True)
    return report


def has_files(spark: SparkSession, pattern: str) -> bool:
    """True when the Hadoop glob ``pattern`` matches at least one file."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(pattern)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(path)
    return found is not None and len(found) > 0


def convert_snapshot(spark: SparkSession, source_root: str, output_root: str, *,
                     database: str | None = None,
                     entities: tuple[str, ...] = SNAPSHOT_ENTITIES,
                     recursive: bool = False, parallelism: int = 4) -> list[ConversionReport]:
    """Convert every listed entity folder of a snapshot in one session.

    Refuses to start when no listed folder has files. Otherwise attempts
    every entity, then raises ``SnapshotConversionError`` naming each one
    that was missing or failed (its ``report`` holds all outcomes).

    Up to ``parallelism`` conversions run at once as concurrent jobs of the
    one session, so the many small entities fill the cores that a single
    small job leaves idle; reports come back in the order of ``entities``.
    """
    source_root = source_root.rstrip("/")
    output_root = output_root.rstrip("/")
    present = {e for e in entities
               if has_files(spark, jsonl_path(f"{source_root}/{e}", recursive) if not recursive
                            else f"{source_root}/{e}")}
    if not present:
        raise FileNotFoundError(f"no listed entity folder under {source_root}")
    if database:
        create_database(spark, database)

    def convert_one(entity: str) -> ConversionReport:
        if entity not in present:
            return ConversionReport(entity, None, None, "missing")
        src, dst = f"{source_root}/{entity}", f"{output_root}/{entity}"
        try:
            if entity == "works":
                return convert_works(spark, src, dst, database=database, recursive=recursive)
            return convert_entity(spark, entity, src, dst, database=database,
                                  recursive=recursive)
        except Exception as exc:  # whatever stops one entity, the others still convert
            log.error("converting %s failed: %s", entity, exc)
            return ConversionReport(entity, None, None, "failed")

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        reports = list(pool.map(convert_one, entities))
    problems = [r.entity for r in reports if r.status != "converted"]
    if problems:
        raise SnapshotConversionError(problems, reports)
    return reports


def report_frame(spark: SparkSession, reports: list[ConversionReport]) -> DataFrame:
    """Conversion outcomes as a DataFrame (entity, records, corrupt_records, status)."""
    return spark.createDataFrame(
        [(r.entity, r.records, r.corrupt_records, r.status) for r in reports], REPORT_SCHEMA)


def counts_frame(spark: SparkSession, report: ConversionReport) -> DataFrame:
    """One conversion's counts as a one-row DataFrame (records, corrupt_records)."""
    return spark.createDataFrame([(report.records, report.corrupt_records)],
                                 "records bigint, corrupt_records bigint")
