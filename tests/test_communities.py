"""Communities of a graph: their modularity, names and bounds."""

from collections import Counter, defaultdict

import pytest

from scholarlake.operators.communities import _move, communities
from scholarlake.plans import graphs

from .oracle import duckdb_over

LINKS_SQL = """
SELECT DISTINCT least(id, r), greatest(id, r) FROM (SELECT id, unnest(referenced_works) AS r FROM works)
WHERE id <> r AND r IN (SELECT id FROM works WHERE id IS NOT NULL)
"""


def modularity_of(community, links):
    inside, ends = Counter(), Counter()
    for a, b in links:
        ends[community[a]] += 1
        ends[community[b]] += 1
        inside[community[a]] += community[a] == community[b]
    return sum(inside[c] / len(links) - (ends[c] / 2 / len(links)) ** 2 for c in ends)


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01", "odd"])
def test_works_fall_into_communities(spark, data_dir, sf):
    works = spark.read.parquet(f"{data_dir}/{sf}/works.parquet")
    found, modularity = graphs.works_by_community(works)
    rows = found.collect()
    community = dict(map(tuple, rows))
    con = duckdb_over(f"{data_dir}/{sf}")
    assert len(rows) == len(community)
    assert set(community) == {i for i, in con.execute("SELECT id FROM works WHERE id IS NOT NULL").fetchall()}
    members = defaultdict(list)
    for node, name in community.items():
        members[name].append(node)
    assert all(name == min(group) for name, group in members.items())
    exact = modularity_of(community, con.execute(LINKS_SQL).fetchall())
    assert modularity == pytest.approx(exact) and exact >= 0.1


def test_two_cliques_and_loners(spark):
    """Two groups of five joined by one link; a pair apart; a node with only a link to itself."""
    edges = [(g + str(i), g + str(j)) for g in "ab" for i in range(5) for j in range(i)]
    edges += [("a0", "b0"), ("b0", "a0"), ("x", "y"), ("z", "z")]
    nodes = spark.createDataFrame([(n,) for n in sorted({n for e in edges for n in e})] + [(None,)], "node string")
    found, modularity = communities(nodes, spark.createDataFrame(edges, "src string, dst string"))
    community = dict(map(tuple, found.collect()))
    assert community == {n: "x" if n in "xy" else "z" if n == "z" else n[0] + "0" for n in community}
    assert modularity == pytest.approx(modularity_of(community, set(edges) - {("b0", "a0"), ("z", "z")}))


def test_no_edges(spark):
    found, modularity = communities(spark.createDataFrame([("a",), ("b",)], "node string"),
                                    spark.createDataFrame([], "src string, dst string"))
    assert sorted(map(tuple, found.collect())) == [("a", "a"), ("b", "b")] and modularity == 0


def test_nodes_move_only_in_their_turns(spark):
    links = spark.createDataFrame([(1, 2, 1.0), (2, 1, 1.0)], "src long, dst long, weight double")
    placed = spark.createDataFrame([(1, 1.0, 0, 1), (2, 1.0, 1, 2)], "node long, strength double, turns int, community long")
    assert {r["node"]: r["community"] for r in _move(links, placed, 2.0).collect()} == {1: 1, 2: 1}
