"""Merging duplicate works, their history, affiliations and refreshes, against plain Python."""

import gzip
import json
import os
import re
import unicodedata
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from scholarlake.jobs import convert, tables
from scholarlake.plans import graphs, institutions, snapshots
from tests.test_snapshot_queries import _clean_work_records, _table, _ts

SFS = ["sf0.01", "odd"]


def _words(text):
    folded = unicodedata.normalize("NFKC", text).lower()
    return "".join(c if unicodedata.category(c)[0] in "LM" or unicodedata.category(c) == "Nd" else " "
                   for c in folded).split()


@pytest.mark.parametrize("sf", SFS)
def test_duplicate_works_are_merged(spark, data_dir, sf, scratch):
    rows = [r for r in _table(data_dir, sf, "works") if r["id"] is not None]
    root, cites, keys = {r["id"]: r["id"] for r in rows}, defaultdict(int), {}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for r in rows:
        cites[r["id"]] = max(cites[r["id"]], r["cited_by_count"] or 0)
        own = [("doi", (r["doi"] or "").strip().lower())] if (r["doi"] or "").strip() else []
        title = " ".join(unicodedata.normalize("NFKC", r["title"] or "").lower().split())
        if title and r["publication_year"] is not None:
            own += [(title, r["publication_year"], a["author"]["id"]) for a in r["authorships"] or ()
                    if a and a["author"] and a["author"]["id"] is not None]
        for key in own:
            a, b = sorted((find(keys.setdefault(key, r["id"])), find(r["id"])))
            root[b] = a
    groups = defaultdict(list)
    for x in root:
        groups[find(x)].append(x)
    want = {x: (min(g, key=lambda y: (-cites[y], y)), len(g)) for g in groups.values() for x in g}
    works = spark.read.parquet(f"{data_dir}/{sf}/works.parquet")
    found = graphs.write_merged_duplicates(spark, works, scratch).collect()
    assert len(found) == len(want) and {r["work_id"]: (r["canonical_id"], r["records"]) for r in found} == want
    assert sf != "odd" or any(n > 1 for _, n in want.values())
    kept = {c for c, _ in want.values()}
    assert {x["id"] for x in pq.read_table(f"{scratch}/works", columns=["id"]).to_pylist()} == kept
    edges = {(want[r["id"]][0], want.get(c, (c,))[0]) for r in rows for c in r["referenced_works"] or () if c}
    assert sorted(map(tuple, (x.values() for x in pq.read_table(f"{scratch}/works_citations").to_pylist()))) == sorted(
        e for e in edges if e[0] != e[1])


@pytest.mark.parametrize("sf", SFS)
def test_version_history(spark, data_dir, sf):
    rows = [dict(r, next=False) for r in _table(data_dir, sf, "works") if r["id"] is not None]
    versions = defaultdict(lambda: defaultdict(list))
    for r in rows + [dict(r, next=True) for r in _clean_work_records(data_dir, sf)]:
        versions[r["id"]][_ts(r["updated_date"])].append(r)

    def rank(r):
        return [r["next"]] + [(r[c] is not None, r[c] if r[c] is not None else 0) for c in (
            "cited_by_count", "title", "publication_year", "updated_date")]

    want = set()
    for work, times in versions.items():
        kept = [max(times[t], key=rank) for t in sorted(times, key=lambda t: (t is not None, t or 0))]
        after = [r["updated_date"] for r in kept[1:]] + [None]
        want |= {(work, i, r["title"], r["publication_year"], r["cited_by_count"], r["updated_date"], end)
                 for i, (r, end) in enumerate(zip(kept, after), 1)}
    found = snapshots.work_version_history.run(spark, f"{data_dir}/{sf}").collect()
    assert len(found) == len(want) and set(map(tuple, found)) == want
    upserted = snapshots.upsert_works.run(spark, f"{data_dir}/{sf}").collect()
    assert {tuple(r)[:5] for r in upserted} == {(r[0], *r[2:6]) for r in found if r["replaced_date"] is None}


def test_past_states_of_works(spark):
    history = spark.createDataFrame(
        [("W1", None, "2026-01-01"), ("W1", "2026-01-01", "2026-03-01"), ("W1", "2026-03-01", None),
         ("W2", "2026-02-01T10:00:00", None)], "id string, updated_date string, replaced_date string")
    found = {date: sorted((r["id"], r["updated_date"]) for r in snapshots.works_as_of(history, date).collect())
             for date in ("2025-01-01", "2026-01-01", "2026-04-01")}
    assert found == {"2025-01-01": [("W1", None)], "2026-01-01": [("W1", "2026-01-01")],
                     "2026-04-01": [("W1", "2026-03-01"), ("W2", "2026-02-01T10:00:00")]}


def _matches(affiliations, names):
    """(affiliation, institution id) by comparing every name with every affiliation."""
    out = set()
    for text in affiliations:
        met = {n for n in names if f" {n} " in f" {text} "}
        met = {n for n in met if not any(n != m and f" {n} " in f" {m} " for m in met)}
        out |= {(text, i) for n in met for i in names[n]} or {(text, None)}
    return out


@pytest.mark.parametrize("sf", SFS)
def test_affiliations_are_matched(spark, data_dir, sf):
    names, works = defaultdict(set), defaultdict(set)
    for r in _table(data_dir, sf, "institutions"):
        if words := _words(r["display_name"] or ""):
            names[" ".join(words)].add(r["id"])
    for r in _table(data_dir, sf, "works", ["id", "authorships"]):
        for a in r["authorships"] or () if r["id"] is not None else ():
            if a and (words := _words(a["raw_affiliation_string"] or "")):
                works[" ".join(words)].add(r["id"])
    found = institutions.match_affiliations.run(spark, f"{data_dir}/{sf}").collect()
    assert {(r["affiliation"], r["institution_id"]) for r in found} == _matches(works, names)
    assert len(found) == len(_matches(works, names)) and all(r["works"] == len(works[r["affiliation"]]) for r in found)


def test_shorter_names_inside_longer_ones_are_dropped(spark):
    known = ["city college", "college", "city", "north city college", "college of art", "ﬁne art", "..."]
    table = spark.createDataFrame([(f"I{i}", n) for i, n in enumerate(known)] + [("I9", "COLLEGE!")],
                                  "id string, display_name string")
    printed = ["Dept, City-College of Art", "North  City College", "The Colleges", "Fine Art; College", None, "-"]
    works = spark.createDataFrame(
        [("W1", [(p,) for p in printed]), ("W2", [(printed[1].upper(),)]), (None, [("x",)]), ("W3", None)],
        "id string, authorships array<struct<raw_affiliation_string: string>>")
    found = {tuple(r) for r in institutions.match_affiliations(works, table).collect()}
    assert found == {
        ("dept city college of art", "I0", 1), ("dept city college of art", "I4", 1),
        ("north city college", "I3", 2), ("the colleges", None, 1), ("fine art college", "I5", 1),
        ("fine art college", "I1", 1), ("fine art college", "I9", 1)}


def test_converted_table_with_more_fields_is_refreshed(spark, scratch):
    # Records made up for the test: an object, a number and a field inside authorships that the core schema lacks.
    old = [{"id": f"W{i}", "publication_year": 2020, "updated_date": "2026-01-01", "ids": {"doi": f"d{i}"}, "pages": i,
            "authorships": [{"author": {"id": "A1"}, "is_first": True}]} for i in range(3)]
    new = [{**old[1], "updated_date": "2026-02-01", "ids": {"doi": "new"}, "pages": "ii", "note": "added"},
           {**old[2], "updated_date": "2026-02-01", "authorships": [{"author": {"id": "A2"}, "is_first": False}]}]
    os.makedirs(f"{scratch}/works/day")
    with gzip.open(f"{scratch}/works/day/part.gz", "wt") as file:
        file.write("\n".join(map(json.dumps, old)))
    database = "refresh_" + re.sub(r"\W", "", scratch)[-20:].lower()
    convert.convert_works(spark, f"{scratch}/works", f"{scratch}/table", database=database)
    lines = spark.createDataFrame([("p", i, json.dumps(r)) for i, r in enumerate(new)],
                                  "path string, line_no long, line string")
    tables.refresh_snapshot(spark, database, lines, f"{scratch}/next")
    found = {r["id"]: r for r in spark.table(f"{database}.works").collect()}
    assert {k: (r["ids"]["doi"], r["pages"], r["note"], r["authorships"][0]["author"]["id"],
                r["authorships"][0]["is_first"]) for k, r in found.items()} == {
        "W0": ("d0", "0", None, "A1", True), "W1": ("new", "ii", "added", "A1", True), "W2": ("d2", "2", None, "A2", False)}
