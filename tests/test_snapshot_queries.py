"""Queries with no SQL statement, checked against plain-Python versions of their rules.

Raw lines are parsed with the ``json`` module: a blank line holds no record,
an object is one record, an array of objects one record per object, and
anything else one malformed record. A record whose publication_year or
cited_by_count is not an integer is malformed too.
"""

import json
import re
import unicodedata
from collections import Counter, defaultdict
from datetime import datetime, timezone

import pyarrow.parquet as pq
import pytest

from scholarlake.plans import authors as A
from scholarlake.plans import snapshots as S
from scholarlake.plans import works as W

SFS = ["sf0.01", "odd"]
ENTITIES = ("authors", "institutions", "sources", "topics", "concepts", "funders")


def _table(data_dir, sf, name, columns=None):
    return pq.read_table(f"{data_dir}/{sf}/{name}.parquet", columns=columns).to_pylist()


def _text(v):
    """A string field's value as Spark's reader keeps it: other JSON values as their text."""
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))


def _records(line):
    """(record or None, malformed) for each record a raw line holds."""
    if line.strip(" \t\r\n") == "":
        return []
    try:
        v = json.loads(line)
    except ValueError:
        return [(None, True)]
    if isinstance(v, dict):
        objs = [v]
    elif isinstance(v, list) and all(isinstance(x, dict) for x in v):
        objs = v
    else:
        return [(None, True)]
    out = []
    for o in objs:
        bad = any(o.get(k) is not None and (isinstance(o[k], bool) or not isinstance(o[k], int))
                  for k in ("publication_year", "cited_by_count"))
        out.append((o, bad))
    return out


def _clean_work_records(data_dir, sf):
    rows = []
    for r in _table(data_dir, sf, "work_lines", ["line"]):
        for o, bad in _records(r["line"]):
            if not bad and _text(o.get("id")) is not None:
                rows.append({"id": _text(o.get("id")), "title": _text(o.get("title")),
                             "publication_year": o.get("publication_year"),
                             "cited_by_count": o.get("cited_by_count"),
                             "updated_date": _text(o.get("updated_date"))})
    return rows


def _ts(text):
    if text is None:
        return None
    try:
        t = datetime.fromisoformat(text.strip())
    except ValueError:
        return None
    if t.tzinfo is not None:
        t = t.astimezone(timezone.utc).replace(tzinfo=None)
    return t


def _version_key(row, origin_rank=0):
    ts = _ts(row["updated_date"])
    return (ts is not None, ts or datetime.min, origin_rank,
            row["cited_by_count"] is not None, row["cited_by_count"] or 0,
            row["title"] is not None, row["title"] or "",
            row["publication_year"] is not None, row["publication_year"] or 0,
            row["updated_date"] or "")


COLS = ("id", "title", "publication_year", "cited_by_count", "updated_date")


def _newest(rows, rank=lambda r: 0):
    best = {}
    for r in rows:
        if r["id"] is None:
            continue
        if r["id"] not in best or _version_key(r, rank(r)) > _version_key(best[r["id"]], rank(best[r["id"]])):
            best[r["id"]] = r
    return best


def _sorted(rows):
    return sorted((tuple(r) for r in rows), key=repr)


@pytest.mark.parametrize("sf", SFS)
def test_upsert_works(spark, data_dir, sf):
    previous = [dict(r, origin="previous") for r in _table(data_dir, sf, "works", list(COLS))]
    nxt = [dict(r, origin="next") for r in _clean_work_records(data_dir, sf)]
    best = _newest(previous + nxt, rank=lambda r: 1 if r["origin"] == "next" else 0)
    want = _sorted([tuple(r[c] for c in COLS + ("origin",)) for r in best.values()])
    got = _sorted(S.upsert_works.run(spark, f"{data_dir}/{sf}").collect())
    assert got == want


@pytest.mark.parametrize("sf", SFS)
def test_snapshot_diff_works(spark, data_dir, sf):
    old = _newest(_table(data_dir, sf, "works", list(COLS)))
    new = _newest(_clean_work_records(data_dir, sf))
    want = _sorted([(i, "updated" if i in old else "new",
                     old[i]["cited_by_count"] if i in old else None, r["cited_by_count"])
                    for i, r in new.items()])
    got = _sorted(S.snapshot_diff_works.run(spark, f"{data_dir}/{sf}").collect())
    assert got == want


def _entity_records(data_dir, sf):
    """(entity folder, record or None, malformed) for every record of entity_lines."""
    out = []
    for r in _table(data_dir, sf, "entity_lines", ["path", "line"]):
        entity = r["path"].split("/")[0]
        for o, bad in _records(r["line"]):
            out.append((entity, o, bad))
    return out


@pytest.mark.parametrize("sf", SFS)
def test_entity_row_counts(spark, data_dir, sf):
    want = {e: len(_table(data_dir, sf, e, ["id"]))
            for e in ("works",) + ENTITIES}
    per_folder = Counter(e for e, _, _ in _entity_records(data_dir, sf))
    want["publishers"] = per_folder["publishers"]
    want["keywords"] = per_folder["keywords"]
    got = {r["entity"]: r["rows"] for r in S.entity_row_counts.run(spark, f"{data_dir}/{sf}").collect()}
    assert got == want


@pytest.mark.parametrize("sf", SFS)
def test_entity_snapshot_diff(spark, data_dir, sf):
    old, new = defaultdict(set), defaultdict(set)
    for e in ENTITIES:
        for r in _table(data_dir, sf, e, ["id", "display_name"]):
            old[(e, r["id"])].add(r["display_name"])
    for e, o, bad in _entity_records(data_dir, sf):
        if e in ENTITIES and not bad and _text(o.get("id")) is not None:
            new[(e, _text(o.get("id")))].add(_text(o.get("display_name")))
    want = []
    for key in old.keys() | new.keys():
        if key not in old:
            want.append(key + ("new",))
        elif key not in new:
            want.append(key + ("removed",))
        elif old[key] != new[key]:
            want.append(key + ("renamed",))
    got = _sorted(S.entity_snapshot_diff.run(spark, f"{data_dir}/{sf}").collect())
    assert got == _sorted(want)


def _norm(text):
    return re.sub(r"\s+", " ", unicodedata.normalize("NFKC", text).lower()).strip()


@pytest.mark.parametrize("sf", SFS)
def test_title_duplicate_groups(spark, data_dir, sf):
    ids = defaultdict(set)
    for r in _table(data_dir, sf, "works", ["id", "title", "publication_year"]):
        if r["id"] is not None and r["title"] is not None and _norm(r["title"]):
            ids[(_norm(r["title"]), r["publication_year"])].add(r["id"])
    want = _sorted([k + (len(v),) for k, v in ids.items() if len(v) >= 2])
    got = _sorted(W.title_duplicate_groups.run(spark, f"{data_dir}/{sf}").collect())
    assert got == want


@pytest.mark.parametrize("sf", SFS)
def test_author_name_collisions(spark, data_dir, sf):
    ids = defaultdict(set)
    for r in _table(data_dir, sf, "authors", ["id", "display_name"]):
        if r["display_name"] is not None and _norm(r["display_name"]):
            ids[_norm(r["display_name"])].add(r["id"])
    want = _sorted([(k, len(v)) for k, v in ids.items() if len(v) >= 2])
    got = _sorted(A.author_name_collisions.run(spark, f"{data_dir}/{sf}").collect())
    assert got == want


@pytest.mark.parametrize("sf", SFS)
def test_abstract_text(spark, data_dir, sf):
    want = []
    for r in _table(data_dir, sf, "works", ["id", "abstract_inverted_index"]):
        if r["id"] is None or r["abstract_inverted_index"] is None:
            continue
        placed = sorted((p, w) for w, ps in r["abstract_inverted_index"] for p in (ps or [])
                        if p is not None)
        want.append((r["id"], " ".join(w for _, w in placed)))
    got = _sorted(W.abstract_text.run(spark, f"{data_dir}/{sf}").collect())
    assert got == _sorted(want)


def test_preview_rows_are_real_rows(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    works = spark.read.parquet(f"{folder}/works.parquet").select(*W.SEARCH_COLUMNS)
    got = W.preview_works.run(spark, folder)
    assert got.columns == list(W.SEARCH_COLUMNS)
    rows = got.collect()
    assert len(rows) == 5
    # no row comes back more often than it occurs in works
    assert spark.createDataFrame(rows, got.schema).exceptAll(works).count() == 0
