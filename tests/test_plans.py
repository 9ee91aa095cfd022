"""Plan properties the result rows cannot show: pruned partitions, pushed filters, read columns."""

from scholarlake.plans import works as W
from scholarlake.sinks.parquet import write_partitioned


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _scan_line(plan: str, marker: str) -> str:
    return [line for line in plan.splitlines() if marker in line][0]


def test_years_read_only_their_partitions(spark, data_dir, scratch):
    works = spark.read.parquet(f"{data_dir}/sf0.01/works.parquet")
    write_partitioned(works, f"{scratch}/works")
    table = spark.read.parquet(f"{scratch}/works")
    df = W.works_in_years(table, (2024, 2025))
    scan = _scan_line(_plan(df), "PartitionFilters")
    partition_filters = scan.split("PartitionFilters: [")[1].split("]")[0]
    assert "publication_year" in partition_filters and "IN (2024,2025)" in partition_filters
    assert df.count() == works.where("publication_year in (2024, 2025)").count()


def test_threshold_and_phrase_reach_the_scan(spark, data_dir):
    works = spark.read.parquet(f"{data_dir}/sf0.01/works.parquet")
    cited = _scan_line(_plan(W.highly_cited_works(works)), "PushedFilters")
    assert "GreaterThan(cited_by_count,1000)" in cited
    title = _scan_line(_plan(W.search_title(works)), "PushedFilters")
    assert "StringContains(title,attention is all you need)" in title


def test_counting_years_reads_one_column(spark, data_dir):
    works = spark.read.parquet(f"{data_dir}/sf0.01/works.parquet")
    read = _scan_line(_plan(W.works_by_year(works)), "ReadSchema")
    assert "ReadSchema: struct<publication_year:int>" in read


def test_newest_versions_read_only_needed_columns(spark, data_dir):
    works = spark.read.parquet(f"{data_dir}/sf0.01/works.parquet")
    read = _scan_line(_plan(W.latest_work_versions(works)), "ReadSchema")
    assert "authorships" not in read and "abstract_inverted_index" not in read
    assert "ReadSchema: struct<id:string,title:string,publication_year:int," in read
