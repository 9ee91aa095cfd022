"""Graph queries against plain-Python answers on the same rows."""

import datetime as dt
from collections import defaultdict, deque

import numpy as np
import pandas as pd
import pytest

from scholarlake.plans import graphs as G


def _works(data_dir, sf):
    return pd.read_parquet(f"{data_dir}/{sf}/works.parquet")


def _find_components(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for n in nodes:
        groups[find(n)].append(n)
    return {n: min(members) for members in groups.values() for n in members}


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_coauthor_components(spark, data_dir, sf):
    works = _works(data_dir, sf)
    sets = defaultdict(set)
    for wid, auths in zip(works["id"], works["authorships"]):
        if wid is None or auths is None:
            continue
        for a in auths:
            if a is not None and a["author"] is not None and a["author"]["id"] is not None:
                sets[wid].add(a["author"]["id"])
    nodes = set().union(*sets.values())
    edges = [(min(s), x) for s in sets.values() for x in s]
    want = _find_components(nodes, edges)
    got = {r.author_id: r.component_id for r in G.coauthor_components.run(spark, f"{data_dir}/{sf}").collect()}
    assert got == want


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_citation_weak_components(spark, data_dir, sf):
    works = _works(data_dir, sf)
    ids = {w for w in works["id"] if w is not None}
    edges = [(w, r) for w, refs in zip(works["id"], works["referenced_works"])
             if w is not None and refs is not None for r in refs if r in ids and r != w]
    want = _find_components(ids, edges)
    got = {r.work_id: r.component_id
           for r in G.citation_weak_components.run(spark, f"{data_dir}/{sf}").collect()}
    assert got == want


def test_citation_pagerank_solves_the_equation(spark, data_dir):
    works = _works(data_dir, "sf0.01")
    edges = {(w, r) for w, refs in zip(works["id"], works["referenced_works"])
             if w is not None and refs is not None for r in refs if r is not None and r != w}
    nodes = sorted({w for w in works["id"] if w is not None} | {r for _, r in edges})
    index = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    out = defaultdict(list)
    for a, b in edges:
        out[index[a]].append(index[b])
    m = np.zeros((n, n))
    for a, targets in out.items():
        for b in targets:
            m[b, a] += 1.0 / len(targets)
    dangling = np.array([0.0 if i in out else 1.0 for i in range(n)])
    d = 0.85
    # rank = (1-d)/N + d (M rank + (dangling . rank)/N), solved exactly
    a = np.eye(n) - d * m - d * np.outer(np.ones(n), dangling) / n
    want = np.linalg.solve(a, np.full(n, (1 - d) / n))
    got = {r.work_id: r.rank for r in G.citation_pagerank.run(spark, f"{data_dir}/sf0.01").collect()}
    assert set(got) == set(nodes)
    err = max(abs(got[k] - want[index[k]]) for k in nodes)
    assert err < 1e-9
    assert abs(sum(got.values()) - 1.0) < 1e-9


def _bfs_all(starts, parents):
    out = {}
    for s in starts:
        dist = {}
        q = deque([(p, 1) for p in parents.get(s, ())])
        while q:
            node, d = q.popleft()
            if node in dist:
                continue
            dist[node] = d
            q.extend((p, d + 1) for p in parents.get(node, ()))
        for node, d in dist.items():
            out[(s, node)] = d
    return out


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_concept_ancestors(spark, data_dir, sf):
    concepts = pd.read_parquet(f"{data_dir}/{sf}/concepts.parquet")
    parents = {c: {p for p in ps if p is not None} for c, ps in
               zip(concepts["id"], concepts["parent_ids"]) if ps is not None}
    want = _bfs_all(list(concepts["id"]), parents)
    got = {(r.concept_id, r.ancestor_id): r.distance
           for r in G.concept_ancestors.run(spark, f"{data_dir}/{sf}").collect()}
    assert got == want


def test_concept_cycle_is_its_own_ancestor(spark):
    # made-up hierarchy: C1 -> C2 -> C1 loops, C3 -> C1, C4 names an unknown parent
    rows = [("C1", ["C2"]), ("C2", ["C1", None]), ("C3", ["C1", "C1"]), ("C4", ["CX"])]
    df = spark.createDataFrame(rows, "id string, parent_ids array<string>")
    got = {(r.concept_id, r.ancestor_id): r.distance for r in G.concept_ancestors(df).collect()}
    assert got == {("C1", "C2"): 1, ("C1", "C1"): 2, ("C2", "C1"): 1, ("C2", "C2"): 2,
                   ("C3", "C1"): 1, ("C3", "C2"): 2, ("C4", "CX"): 1}


def test_institution_roots_with_loops(spark):
    # made-up parent links: I2 -> I1 (root), I3 -> I2 and I3 -> IX (unknown root),
    # I4 <-> I5 loop forever, I6 only has a 'related' link
    rows = [("I1", []), ("I2", [("I1", "parent")]), ("I3", [("I2", "parent"), ("IX", "parent")]),
            ("I4", [("I5", "parent")]), ("I5", [("I4", "parent")]), ("I6", [("I1", "related")])]
    df = spark.createDataFrame(
        rows, "id string, associated_institutions array<struct<id:string,relationship:string>>")
    got = {(r.institution_id, r.root_id): r.depth for r in G.institution_roots(df).collect()}
    assert got == {("I1", "I1"): 0, ("I2", "I1"): 1, ("I3", "I1"): 2, ("I3", "IX"): 1,
                   ("I6", "I6"): 0}


def test_merge_chains_and_redirects(spark):
    t = dt.datetime
    # made-up merges: W1 -> W2 -> W3 chain, W5 has two targets (the later wins),
    # W7 <-> W8 loop, W9 leads into the loop
    rows = [(t(2026, 1, 1), "W1", "W2"), (t(2026, 1, 2), "W2", "W3"), (t(2026, 1, 2), "W2", "W3"),
            (t(2026, 1, 1), "W5", "W1"), (t(2026, 2, 1), "W5", "W6"),
            (t(2026, 1, 1), "W7", "W8"), (t(2026, 1, 1), "W8", "W7"), (t(2026, 1, 1), "W9", "W7")]
    merged = spark.createDataFrame(rows, "merge_date timestamp, id string, merge_into_id string")
    got = {r.id: (r.final_id, r.hops) for r in G.resolve_merge_chains(merged).collect()}
    assert got == {"W1": ("W3", 2), "W2": ("W3", 1), "W5": ("W6", 1), "W7": (None, None),
                   "W8": (None, None), "W9": (None, None)}
    works = spark.createDataFrame(
        [("W3", 2020, ["W1", "W1", None, "W7", "W4"]), ("W1", 2019, ["W3"]), (None, 2018, ["W1"])],
        "id string, publication_year int, referenced_works array<string>")
    kept, cites = G.redirected_citations(works, merged)
    assert sorted(r.id for r in kept.collect()) == ["W3"]
    assert sorted((r.cited_work_id or "") for r in cites.collect()) == ["", "W3", "W3", "W4", "W7"]
