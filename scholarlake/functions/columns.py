"""Column expressions shared by the queries; all run inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _no_time() -> Column:
    """Lower bound used when an update time is missing or unreadable."""
    return F.lit("0001-01-01 00:00:00").cast("timestamp")


def updated_ts(col: str | Column = "updated_date") -> Column:
    """``updated_date`` as a timestamp: ISO date-time or date only (midnight); NULL if unreadable."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(r"^\s*\d{4}-\d{2}-\d{2}([T ].*)?\s*$"), F.try_to_timestamp(c))


def not_null_key(c: Column, low: Column) -> Column:
    """An ordering component that ranks NULL below every value."""
    return F.coalesce(c, low)


def newest_version_key(origin_rank: Column | None = None) -> Column:
    """Ordering of versions of one work, greatest first wins.

    Greatest update time (missing lowest), then ``origin_rank`` when given,
    then greatest citation count (NULL lowest), then greatest title by code
    point (NULL lowest). Year and the raw date text break the remaining ties
    so the choice is deterministic. Every component is non-null, so struct
    comparison is plain lexicographic order.
    """
    parts = [
        F.coalesce(updated_ts(), _no_time()).alias("ts"),
    ]
    if origin_rank is not None:
        parts.append(origin_rank.alias("origin_rank"))
    parts += [
        F.col("cited_by_count").isNotNull().alias("has_cites"),
        F.coalesce(F.col("cited_by_count"), F.lit(0).cast("bigint")).alias("cites"),
        F.col("title").isNotNull().alias("has_title"),
        F.coalesce(F.col("title"), F.lit("")).alias("title"),
        F.col("publication_year").isNotNull().alias("has_year"),
        F.coalesce(F.col("publication_year"), F.lit(0)).alias("year"),
        F.coalesce(F.col("updated_date"), F.lit("")).alias("raw_date"),
    ]
    return F.struct(*parts)


def squash_spaces(c: Column) -> Column:
    """Trim white space at both ends (not only blanks)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def project_nested(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Select ``{alias: "a.b.c"}`` paths; a NULL parent struct gives NULL, not an error."""
    return df.select(*[F.col(path).alias(alias) for alias, path in columns.items()])
