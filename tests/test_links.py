import pytest

from scholarlake.plans import links as L

from .oracle import assert_same_rows, duckdb_over

CASES = [
    (L.works_authorships, L.WORKS_AUTHORSHIPS_SQL),
    (L.works_locations, L.WORKS_LOCATIONS_SQL),
    (L.works_topics, L.WORKS_TOPICS_SQL),
    (L.works_concepts, L.WORKS_CONCEPTS_SQL),
    (L.works_citations, L.WORKS_CITATIONS_SQL),
    (L.works_grants, L.WORKS_GRANTS_SQL),
    (L.works_authorship_institutions, L.WORKS_AUTHORSHIP_INSTITUTIONS_SQL),
    (L.link_row_counts, L.LINK_ROW_COUNTS_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_dir, sf, query, sql):
    folder = f"{data_dir}/{sf}"
    assert_same_rows(query.run(spark, folder), duckdb_over(folder), sql)


def test_link_counts_equal_unnested_rows(spark, data_dir):
    folder = f"{data_dir}/odd"
    counts = {r.tbl: r.rows for r in L.link_row_counts.run(spark, folder).collect()}
    for name in counts:
        assert getattr(L, name).run(spark, folder).count() == counts[name]


def test_flatten_prunes_nested_fields(spark, data_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    plan = L.works_authorships.run(spark, f"{data_dir}/sf0.01")._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "raw_affiliation_string" in scan and "institutions" not in scan
