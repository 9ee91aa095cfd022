"""Small operators: nested projection, malformed-column handling, counts on write, tables."""

import gzip
import os
import uuid

import pytest
from pyspark.sql import functions as F

from scholarlake.functions.columns import project_nested
from scholarlake.jobs.convert import (
    SnapshotConversionError, convert_snapshot, drop_corrupt_column, observe_counts, read_works,
)
from scholarlake.sinks.catalog import (
    create_database, materialize_table, register_table, recover_partitions, scan_parquet_table,
)
from scholarlake.sinks.parquet import write_partitioned


def test_project_nested_gives_null_under_null_parent(spark):
    df = spark.createDataFrame(
        [("W1", {"source": {"id": "S1", "display_name": "Src"}, "is_oa": True}), ("W2", None)],
        "id string, primary_location struct<source:struct<id:string,display_name:string>,"
        "is_oa:boolean>")
    got = project_nested(df, {"work_id": "id", "source_id": "primary_location.source.id",
                              "is_oa": "primary_location.is_oa"}).collect()
    assert [tuple(r) for r in got] == [("W1", "S1", True), ("W2", None, None)]


def test_counts_observed_on_the_write_and_rows_kept(spark, tmp_path):
    # Lines made up for the test: one good record, one wrong-typed year, one cut-off line,
    # a blank line and an array of two records.
    folder = tmp_path / "works" / "updated_date=2026-12-01"
    os.makedirs(folder)
    with gzip.open(folder / "part-0.gz", "wt") as f:
        f.write('{"id":"W1","publication_year":2020}\n')
        f.write('{"id":"W2","publication_year":"oops"}\n')
        f.write('{"id":"W3",\n')
        f.write('   \n')
        f.write('[{"id":"W4"},{"id":"W5","cited_by_count":3}]\n')
    raw = read_works(spark, str(tmp_path / "works"))
    counted, obs = observe_counts(raw, f"test_{uuid.uuid4().hex[:6]}")
    out = drop_corrupt_column(counted)
    out.write.mode("overwrite").parquet(str(tmp_path / "out"))
    assert obs.get == {"records": 5, "corrupt_records": 2}
    written = spark.read.parquet(str(tmp_path / "out"))
    assert "_corrupt_record" not in written.columns
    ids = sorted((r["id"] is None, r["id"] or "") for r in written.select("id").collect())
    # the cut-off line stays as a row of nulls; the wrong-typed year keeps its id
    assert ids == [(False, "W1"), (False, "W2"), (False, "W4"), (False, "W5"), (True, "")]


def test_materialize_and_scan_years(spark, data_dir, tmp_path):
    database = f"ops_{uuid.uuid4().hex[:8]}"
    create_database(spark, database)
    works = spark.read.parquet(f"{data_dir}/sf0.01/works.parquet").select(
        "id", "title", "publication_year", "cited_by_count")
    write_partitioned(works, str(tmp_path / "works"))
    full = register_table(spark, database, "works", str(tmp_path / "works"),
                          partition_by="publication_year")
    assert scan_parquet_table(spark, full).count() == 0   # partitions not discovered yet
    recover_partitions(spark, full)
    picked = scan_parquet_table(spark, full, years=[2024])
    assert picked.count() == works.where("publication_year = 2024").count()
    plan = picked._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan
    cited = works.where(F.col("cited_by_count") > 100)
    materialize_table(cited, f"`{database}`.`cited`", str(tmp_path / "cited"))
    materialize_table(cited, f"`{database}`.`cited`", str(tmp_path / "cited"))   # re-runnable
    assert spark.table(f"`{database}`.`cited`").count() == cited.count()


def test_snapshot_conversion_names_missing_entities(spark, tmp_path):
    # A made-up snapshot: works and authors folders only.
    for entity, line in (("works", '{"id":"W1","publication_year":2021}'),
                         ("authors", '{"id":"A1","display_name":"Ann"}')):
        folder = tmp_path / "src" / entity / "updated_date=2026-12-01"
        os.makedirs(folder)
        with gzip.open(folder / "part-0.gz", "wt") as f:
            f.write(line + "\n")
    with pytest.raises(FileNotFoundError):
        convert_snapshot(spark, str(tmp_path / "empty"), str(tmp_path / "out0"),
                         entities=("works",))
    with pytest.raises(SnapshotConversionError) as failure:
        convert_snapshot(spark, str(tmp_path / "src"), str(tmp_path / "out"),
                         entities=("works", "funders", "authors"))
    assert failure.value.problems == ["funders"]
    report = {r.entity: (r.records, r.corrupt_records, r.status) for r in failure.value.report}
    assert report == {"works": (1, 0, "converted"), "funders": (None, None, "missing"),
                      "authors": (1, 0, "converted")}
    assert spark.read.parquet(str(tmp_path / "out" / "authors")).count() == 1
