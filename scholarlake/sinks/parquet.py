"""Writing tables as Snappy Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame

from scholarlake.model import YEAR


def rebalanced(df: DataFrame) -> DataFrame:
    """Rows dealt into partitions of the advisory size, so files are few and even at any volume."""
    return df.hint("rebalance")


def write_parquet(df: DataFrame, output_path: str) -> None:
    """Replace ``output_path`` with Snappy Parquet."""
    df.write.mode("overwrite").option("compression", "snappy").parquet(output_path)


def write_partitioned(df: DataFrame, output_path: str, by: str = YEAR) -> None:
    """Replace ``output_path`` with Parquet split into one folder per ``by`` value.

    Rows are rebalanced by the partition column first, so each year gets
    files of the advisory size rather than one file per year per input task;
    adaptive execution splits a year that holds a large share of the rows.
    The overwrite is static: years absent from ``df`` disappear.
    """
    (
        df.hint("rebalance", by)
        .write.mode("overwrite")
        .option("compression", "snappy")
        .option("partitionOverwriteMode", "static")
        .partitionBy(by)
        .parquet(output_path)
    )
