import pytest

from scholarlake.plans import works as W

from .oracle import assert_same_rows, duckdb_over

CASES = [
    (W.works_by_year, W.WORKS_BY_YEAR_SQL),
    (W.search_title, W.SEARCH_TITLE_SQL),
    (W.search_title_ignore_case, W.SEARCH_TITLE_IGNORE_CASE_SQL),
    (W.highly_cited_works, W.HIGHLY_CITED_WORKS_SQL),
    (W.top_cited, W.TOP_CITED_SQL),
    (W.top_cited_per_year, W.TOP_CITED_PER_YEAR_SQL),
    (W.works_by_type_and_year, W.WORKS_BY_TYPE_AND_YEAR_SQL),
    (W.works_by_language_and_year, W.WORKS_BY_LANGUAGE_AND_YEAR_SQL),
    (W.open_access_share_by_year, W.OPEN_ACCESS_SHARE_BY_YEAR_SQL),
    (W.abstract_word_search, W.ABSTRACT_WORD_SEARCH_SQL),
    (W.works_in_years, W.WORKS_IN_YEARS_SQL),
    (W.works_primary_location, W.WORKS_PRIMARY_LOCATION_SQL),
    (W.works_null_profile, W.WORKS_NULL_PROFILE_SQL),
    (W.duplicate_work_ids, W.DUPLICATE_WORK_IDS_SQL),
    (W.latest_work_versions, W.LATEST_WORK_VERSIONS_SQL),
    (W.yearly_citation_running_total, W.YEARLY_CITATION_RUNNING_TOTAL_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_dir, sf, query, sql):
    folder = f"{data_dir}/{sf}"
    assert_same_rows(query.run(spark, folder), duckdb_over(folder), sql)
