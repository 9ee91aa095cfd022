"""The disruption index against SQL, with heavily cited references counted either way."""

import pytest

from scholarlake.plans import disruption

from .oracle import assert_same_rows, duckdb_over


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("heavily_cited", [disruption.HEAVILY_CITED, 14, 0])
def test_disruption_matches_sql(spark, data_dir, sf, heavily_cited, monkeypatch):
    monkeypatch.setattr(disruption, "BLOCK_ROWS", 7)
    works = spark.read.parquet(f"{data_dir}/{sf}/works.parquet")
    assert_same_rows(disruption.disruption_index(works, heavily_cited), duckdb_over(f"{data_dir}/{sf}"),
                     disruption.DISRUPTION_INDEX_SQL)


def test_small_network(spark):
    """F cites R. A cites F only, B both, C only R, D is older than F, and E has no year."""
    rows = [("R", 1990, None), ("F", 2000, ["R", "F", "unknown"]), ("A", 2001, ["F"]), ("B", 2000, ["F", "R", "R"]),
            ("C", 2005, ["R"]), ("D", 1999, ["R", "F"]), ("E", None, ["F"]), (None, 2001, ["F"])]
    works = spark.createDataFrame(rows, "id string, publication_year int, referenced_works array<string>")
    found = {r["work_id"]: tuple(r)[1:] for r in disruption.disruption_index(works).collect()}
    assert found["F"] == (1, 1, 1, 0.0)
    assert "R" not in found and "E" not in found
