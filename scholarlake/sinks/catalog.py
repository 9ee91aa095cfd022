"""Catalog tables over Parquet folders: registration, partitions, SQL access."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scholarlake.model import YEAR


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def create_database(spark: SparkSession, database: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_q(database)}")


def register_table(spark: SparkSession, database: str, table: str, location: str, *,
                   schema: T.StructType | None = None, partition_by: str | None = None,
                   replace: bool = False) -> str:
    """Expose the Parquet folder ``location`` as ``database.table``; safe to repeat.

    With ``schema`` the table is declared with it (needed when every
    partition value is NULL or the folder is empty, where inference fails);
    otherwise Spark infers columns and partitions from the files. A
    partitioned table shows no rows until its partitions are discovered
    (``recover_partitions``). ``replace`` drops an existing entry first
    (the files stay: the table is external).
    """
    full = f"{_q(database)}.{_q(table)}"
    if replace:
        spark.sql(f"DROP TABLE IF EXISTS {full}")
    cols = ""
    if schema is not None:
        cols = "(" + ", ".join(f"{_q(f.name)} {f.dataType.simpleString()}" for f in schema.fields) + ")"
    # Without a column list Spark infers the partition columns from the folders.
    part = f" PARTITIONED BY ({_q(partition_by)})" if partition_by and schema is not None else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {full} {cols} USING parquet{part} "
        f"OPTIONS (compression 'snappy') LOCATION '{location}'")
    return full


def recover_partitions(spark: SparkSession, full_table: str) -> None:
    """Make the partition folders on storage visible, dropping vanished ones."""
    spark.sql(f"MSCK REPAIR TABLE {full_table} SYNC PARTITIONS")
    spark.catalog.refreshTable(full_table)


def add_partition(spark: SparkSession, full_table: str, year: int, location: str) -> None:
    """Attach one year's folder by hand; nothing happens if it is attached already."""
    spark.sql(
        f"ALTER TABLE {full_table} ADD IF NOT EXISTS PARTITION ({YEAR}={int(year)}) "
        f"LOCATION '{location}'")
    spark.catalog.refreshTable(full_table)


def partition_schema(df: DataFrame, by: str = YEAR) -> T.StructType:
    """Schema of a table written partitioned by ``by``: that column moves last."""
    fields = [f for f in df.schema.fields if f.name != by]
    return T.StructType(fields + [df.schema[by]])


def scan_parquet_table(spark: SparkSession, full_table: str, years=None) -> DataFrame:
    """Read a registered table; with ``years`` only those year partitions are listed and read."""
    df = spark.table(full_table)
    if years is not None:
        df = df.where(F.col(YEAR).isin(list(years)))
    return df


def materialize_table(df: DataFrame, full_table: str, location: str) -> None:
    """Store ``df`` as Snappy Parquet at ``location`` and register it as ``full_table``.

    An existing table or non-empty folder of that name is replaced, so the
    statement can be re-run (unlike a plain CREATE TABLE AS SELECT).
    """
    (
        df.write.mode("overwrite").format("parquet").option("compression", "snappy")
        .option("path", location).saveAsTable(full_table)
    )


def run_sql(spark: SparkSession, database: str, sql: str, args: dict | None = None) -> DataFrame:
    """Run a caller's SQL with ``database`` as the current database during the call."""
    before = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(database)
    try:
        return spark.sql(sql, args=args)
    finally:
        spark.catalog.setCurrentDatabase(before)


def store_query_result(spark: SparkSession, database: str, sql: str, table: str,
                       location: str) -> DataFrame:
    """Store the rows of a SQL statement over ``database`` as its table ``table``, and read it back."""
    full = f"{_q(database)}.{_q(table)}"
    materialize_table(run_sql(spark, database, sql), full, location)
    return scan_parquet_table(spark, full)
