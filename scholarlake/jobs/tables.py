"""Jobs that store and register tables: catalog setup, link tables, refresh."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from scholarlake.model import LINK_TABLES, YEAR, table_name
from scholarlake.operators.flatten import link_table
from scholarlake.plans.snapshots import merge_by_id
from scholarlake.sinks.catalog import (
    add_partition, create_database, materialize_table, partition_schema, recover_partitions, register_table,
)
from scholarlake.session import new_job_dir, read_table
from scholarlake.sinks.parquet import write_parquet, write_partitioned


def _list_folders(spark: SparkSession, root: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(
        s.getPath().getName() for s in fs.listStatus(path)
        if s.isDirectory() and not s.getPath().getName().startswith(("_", ".")))


def register_tables(spark: SparkSession, database: str, output_root: str) -> DataFrame:
    """Create ``database`` and one table per converted folder under ``output_root``.

    Table names are folder names with hyphens made underscores. ``works`` is
    partitioned by publication year and its partitions on storage are synced
    (stale ones dropped); no other table is partitioned. Existing entries are
    kept, so running it again changes nothing. Returns (table_name,
    partition_column, rows) per table.
    """
    create_database(spark, database)
    output_root = output_root.rstrip("/")
    rows = []
    for folder in _list_folders(spark, output_root):
        name = table_name(folder)
        location = f"{output_root}/{folder}"
        if name == "works":
            full = register_table(spark, database, name, location, partition_by=YEAR)
            recover_partitions(spark, full)
            rows.append((name, YEAR, full))
        else:
            full = register_table(spark, database, name, location)
            spark.catalog.refreshTable(full)
            rows.append((name, None, full))
    counts = None
    for name, part, full in rows:
        one = spark.table(full).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), F.lit(part).cast("string").alias("partition_column"),
            "rows")
        counts = one if counts is None else counts.unionByName(one)
    return counts


def flatten_works(spark: SparkSession, works: DataFrame, output_root: str,
                  database: str | None = None) -> DataFrame:
    """Write the six link tables as unpartitioned Parquet and register them.

    Each table goes to ``<output_root>/<name>``; its row count is observed
    during the write. An existing table of the same name is replaced.
    """
    output_root = output_root.rstrip("/")
    if database:
        create_database(spark, database)
    counts = []
    for spec in LINK_TABLES:
        obs = Observation(spec.name)
        table = link_table(works, spec).observe(obs, F.count(F.lit(1)).alias("rows"))
        location = f"{output_root}/{spec.name}"
        if database:
            materialize_table(table, f"`{database}`.`{spec.name}`", location)
        else:
            write_parquet(table, location)
        counts.append((spec.name, obs.get["rows"]))
    return spark.createDataFrame(counts, "tbl string, rows bigint")


def write_works_table(spark: SparkSession, works: DataFrame, location: str, database: str,
                      table: str = "works", recover: bool = True) -> str:
    """Write ``works`` split by year at ``location`` and register it there."""
    write_partitioned(works, location)
    create_database(spark, database)
    full = register_table(spark, database, table, location, schema=partition_schema(works),
                          partition_by=YEAR, replace=True)
    if recover:
        recover_partitions(spark, full)
    return full


def attach_year_partition(spark: SparkSession, full_table: str, year: int,
                          location: str) -> DataFrame:
    """Attach one year's folder by hand and report the visible rows per year.

    Adding is skipped when the partition exists, and no other partition is
    touched.
    """
    add_partition(spark, full_table, year, location)
    return spark.table(full_table).groupBy(YEAR).agg(F.count(F.lit(1)).alias("rows"))


def refresh_snapshot(spark: SparkSession, database: str, work_lines: DataFrame,
                     output_root: str) -> DataFrame:
    """Apply the next snapshot's works lines to ``database.works``.

    The merged table (newest version per id, see ``merge_by_id``) is
    written to a new folder, then the catalog entry is switched to it and
    its partitions synced, so a failed run leaves the previous table intact
    and can simply be run again; the previous folder is left for the caller
    to remove. The six link tables are rebuilt from the new table. Returns
    works per publication year of the new table.
    """
    output_root = output_root.rstrip("/")
    current = spark.table(f"`{database}`.`works`")
    merged = merge_by_id(current, work_lines).drop("origin")
    location = f"{output_root}/works.{uuid.uuid4().hex[:12]}"
    full = write_works_table(spark, merged, location, database)
    spark.catalog.refreshTable(full)
    new_table = spark.table(full)
    flatten_works(spark, new_table, output_root, database)
    return new_table.groupBy(YEAR).agg(F.count(F.lit(1)).alias("works"))


def _flatten_works_run(spark: SparkSession, root: str) -> DataFrame:
    return flatten_works(spark, read_table(spark, root, "works"), new_job_dir(spark, "links"),
                         database=f"links_{uuid.uuid4().hex[:8]}")


flatten_works.run = _flatten_works_run
