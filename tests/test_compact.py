"""Compaction of a year-partitioned table that was appended to in small batches."""

import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from scholarlake.jobs import compact
from scholarlake.sinks.catalog import create_database, partition_schema, recover_partitions, register_table


@pytest.fixture()
def table(spark, data_dir, scratch):
    works = spark.read.parquet(f"{data_dir}/odd/works.parquet")
    for batch in range(3):
        works.where(F.pmod(F.xxhash64("id", "title"), F.lit(3)) == batch).repartition(2).write.mode("append").partitionBy(
            "publication_year").parquet(f"{scratch}/works")
    database = f"compact_{uuid.uuid4().hex[:8]}"
    create_database(spark, database)
    full = register_table(spark, database, "works", f"{scratch}/works", schema=partition_schema(works),
                          partition_by="publication_year")
    recover_partitions(spark, full)
    return full


def _rows(spark, full):
    rows = spark.table(full)
    return Counter(map(tuple, rows.select(compact.row_digest(rows), "publication_year").collect()))


def test_every_row_stays_and_years_get_one_file(spark, table, scratch):
    before = _rows(spark, table)
    assert compact.year_files(spark.table(table)).agg(F.max("files")).first()[0] > 2
    found = compact.compact_table(spark, table, f"{scratch}/new").collect()
    assert {r["files"] for r in found} == {1} and None in {r["publication_year"] for r in found}
    assert sum(r["rows"] for r in found) == before.total()
    assert _rows(spark, table) == before
    files = set(spark.table(table).inputFiles())
    assert sorted(compact.compact_table(spark, table, f"{scratch}/again").collect(), key=str) == sorted(found, key=str)
    assert set(spark.table(table).inputFiles()) == files


def test_each_new_file_has_a_task_of_its_own(spark, table, scratch):
    found = compact.compact_table(spark, table, f"{scratch}/new").collect()
    assert {r["files"] for r in found} == {1}
    tasks = [path.rsplit("/", 1)[1].split("-")[1] for path in spark.table(table).inputFiles() if "/new/" in path]
    assert len(set(tasks)) == len(tasks) > 5


def test_large_years_get_several_files(spark, table, scratch):
    size = compact.year_files(spark.table(table)).agg(F.max("bytes")).first()[0]
    found = compact.compact_table(spark, table, f"{scratch}/new", largest_file=size // 2, smallest_file=size // 3)
    assert 2 <= found.agg(F.max("files")).first()[0] <= 4


def test_failed_run_leaves_the_table_readable(spark, table, scratch, monkeypatch):
    before, digests = set(spark.table(table).inputFiles()), iter([{1: (1, 1)}, {}])
    monkeypatch.setattr(compact, "_contents", lambda rows: next(digests))
    with pytest.raises(compact.RowsDiffer):
        compact.compact_table(spark, table, f"{scratch}/new")
    spark.catalog.refreshTable(table)
    assert set(spark.table(table).inputFiles()) == before and spark.table(table).count() > 0
