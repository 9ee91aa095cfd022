"""Rewriting the many small files that appended batches leave in a table.

Only years with more files than their volume needs are rewritten. Their rows go
to new files beside the old ones, both are compared, and only then does the
catalog point a year to its new folder. Until that moment, and after a failure,
readers see the old files, which stay where they are for the caller to remove.
"""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scholarlake.model import YEAR

# Bytes that a data file should hold at most, and at least where a year has as many.
LARGEST_FILE = 256 << 20
SMALLEST_FILE = 128 << 20


class RowsDiffer(RuntimeError):
    """The rewritten files do not hold the rows of the old ones; the table was left as it was."""


def year_files(table: DataFrame) -> DataFrame:
    """(publication_year, rows, files, bytes) of a table's data files, from their metadata."""
    each = table.groupBy(YEAR, "_metadata.file_path", "_metadata.file_size").agg(F.count(F.lit(1)).alias("rows"))
    return each.groupBy(F.col(YEAR).cast("int").alias(YEAR)).agg(
        F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("files"), F.sum("file_size").alias("bytes"))


def row_digest(table: DataFrame) -> Column:
    """A 64-bit digest of a whole row; maps, which cannot be hashed, count by their JSON."""
    return F.xxhash64(*[F.to_json(F.struct(f"`{f.name}`")) if "map<" in f.dataType.simpleString() else F.col(f"`{f.name}`")
                        for f in table.schema])


def _contents(table: DataFrame) -> dict[int | None, tuple]:
    """Rows and digest of each year; the same rows give the same digest in any order."""
    found = table.groupBy(YEAR).agg(F.count(F.lit(1)), F.sum(row_digest(table).cast("decimal(38,0)")))
    return {year: (rows, digest) for year, rows, digest in found.collect()}


def compact_table(spark: SparkSession, full_table: str, output_root: str, *,
                  largest_file: int = LARGEST_FILE, smallest_file: int = SMALLEST_FILE) -> DataFrame:
    """Rewrite the small files of a table split by year; returns (publication_year, rows, files).

    A year gets as few files of up to ``largest_file`` bytes as hold it. One that
    has no more files than it would have at ``smallest_file`` bytes each is left
    alone, so running the job again changes nothing. New files go to
    ``output_root``, a new folder. Every row is kept as often as it was, in its
    own year.
    """
    spark.catalog.refreshTable(full_table)
    table = spark.table(full_table)
    pieces = {r[YEAR]: math.ceil(r["bytes"] / largest_file) for r in year_files(table).collect()
              if r["files"] > max(1, math.ceil(r["bytes"] / smallest_file))}
    if pieces:
        columns = table.columns
        # every new file has a task of its own: by a hash, the rows of several would meet in one
        firsts = accumulate(pieces.values(), initial=0)
        plan = spark.createDataFrame([(*year, first) for year, first in zip(pieces.items(), firsts)],
                                     "_year int, _pieces int, _first int")
        small = table.join(F.broadcast(plan), F.col(YEAR).eqNullSafe(F.col("_year")))
        piece = (F.col("_first") + F.pmod(row_digest(table), F.col("_pieces"))).cast("int")
        dealt = small.repartitionById(sum(pieces.values()), piece).select(columns)
        dealt.write.option("compression", "snappy").partitionBy(YEAR).parquet(output_root)
        written = spark.read.schema(table.schema).parquet(output_root).select(columns)
        if _contents(written) != _contents(small.select(columns)):
            raise RowsDiffer(f"{full_table} keeps its old files; {output_root} can be removed")
        for year in pieces:
            folder = "__HIVE_DEFAULT_PARTITION__" if year is None else year
            spark.sql(f"ALTER TABLE {full_table} PARTITION ({YEAR} = {'null' if year is None else year}) "
                      f"SET LOCATION '{output_root.rstrip('/')}/{YEAR}={folder}'")
        spark.catalog.refreshTable(full_table)
    return year_files(spark.table(full_table)).select(YEAR, "rows", F.col("files").cast("int"))
