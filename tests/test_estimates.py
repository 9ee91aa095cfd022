"""Sketch, sample and similarity queries against exact answers computed here.

The exact answers are brute force over the same tables (pandas and plain
Python), independent of the Spark plans under test.
"""

import math
import re
import unicodedata
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from scholarlake.plans import approx


def _works(data_dir, sf, columns):
    return pq.read_table(f"{data_dir}/{sf}/works.parquet", columns=columns).to_pylist()


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_distinct_authors_within_error(spark, data_dir, sf):
    exact = defaultdict(set)
    for row in _works(data_dir, sf, ["id", "publication_year", "authorships"]):
        if row["id"] is None or row["publication_year"] is None:
            continue
        for a in row["authorships"] or []:
            if a and a["author"] and a["author"]["id"] is not None:
                exact[row["publication_year"]].add(a["author"]["id"])
    years = {y for y in exact}
    # a year whose rows name no author has an exact count of 0
    for row in _works(data_dir, sf, ["id", "publication_year"]):
        if row["id"] is not None and row["publication_year"] is not None:
            years.add(row["publication_year"])
    got = {r["publication_year"]: r["approx_authors"]
           for r in approx.approx_distinct_authors_by_year.run(spark, f"{data_dir}/{sf}").collect()}
    assert set(got) == years
    close = 0
    for y in years:
        want = len(exact.get(y, ()))
        assert abs(got[y] - want) <= max(0.10 * want, 2), (y, got[y], want)
        close += abs(got[y] - want) <= 0.03 * want
    assert close >= 0.95 * len(years)


def test_repeated_rows_do_not_change_distinct_authors(spark, data_dir):
    works = spark.read.parquet(f"{data_dir}/sf0.01/works.parquet")
    once = approx.approx_distinct_authors_by_year(works).collect()
    twice = approx.approx_distinct_authors_by_year(works.unionByName(works)).collect()
    assert sorted(once) == sorted(twice)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_citation_quantiles_within_rank_error(spark, data_dir, sf):
    year, count = {}, {}
    for row in _works(data_dir, sf, ["id", "publication_year", "cited_by_count"]):
        i = row["id"]
        if i is None:
            continue
        if row["publication_year"] is not None:
            year[i] = min(year.get(i, row["publication_year"]), row["publication_year"])
        if row["cited_by_count"] is not None:
            count[i] = max(count.get(i, row["cited_by_count"]), row["cited_by_count"])
    lists = defaultdict(list)
    for i in year.keys() & count.keys():
        lists[year[i]].append(count[i])
    got = approx.approx_citation_quantiles.run(spark, f"{data_dir}/{sf}").collect()
    assert {r["publication_year"] for r in got} == set(lists)
    for r in got:
        values = sorted(lists[r["publication_year"]])
        n = len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            ok = [rank for rank in range(1, n + 1)
                  if values[rank - 1] == r[col] and abs(rank / n - q) <= 0.01 + 1 / n]
            assert ok, (r, q, values)


def test_sample_is_bounded_reproducible_and_real(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    rows = _works(data_dir, "sf0.1", ["id", "title", "publication_year", "cited_by_count"])
    per_year = Counter(r["publication_year"] for r in rows if r["publication_year"] is not None)
    population = Counter(tuple(r.values()) for r in rows)
    first = approx.sample_works_by_year.run(spark, folder).collect()
    second = approx.sample_works_by_year.run(spark, folder).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, second))
    f = 0.01
    got = Counter(r["publication_year"] for r in first)
    for y, n in per_year.items():
        assert abs(got[y] - f * n) <= 3 * math.sqrt(n * f * (1 - f)) + 1, (y, got[y], n)
    drawn = Counter(tuple(r) for r in first)
    for row, k in drawn.items():
        assert k <= population[row]


def _norm(title):
    return re.sub(r"\s+", " ", unicodedata.normalize("NFKC", title).lower()).strip()


def _jaccard(a, b):
    return len(a & b) / len(a | b)
