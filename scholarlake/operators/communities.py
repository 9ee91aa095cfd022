"""Communities of a graph: groups of nodes with more links inside than chance would give.

Nodes move to the neighbouring community that raises modularity most, then every
community becomes one node of a smaller graph, and so on (the Louvain method,
Blondel et al. 2008). All nodes decide at once from the state of the round
before; only half of them, chosen by a hash, may move in one round, since two
neighbours that swap places for ever would gain nothing. Each round is one join
of the links with the communities of their ends and sums that are combined before
they are shuffled, so a hub sends on one row for each community around it.

Nodes are numbered in their order, since numbers take less room than ids in every
round, and only the links of nodes that may move are looked at.
"""

from __future__ import annotations

import logging
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scholarlake.session import stored

log = logging.getLogger(__name__)

ROUNDS = 3
LEAST_GAIN = 0.001


def _strengths(links: DataFrame) -> DataFrame:
    """(node, strength): the sum of the weights of a node's links."""
    return links.groupBy(F.col("src").alias("node")).agg(F.sum("weight").alias("strength"))


def _ready(strengths: DataFrame, names: DataFrame, level: int) -> DataFrame:
    """``strengths`` with ``turns``, whose bit n is set if the node may move in round n of a level."""
    turns = [F.when(F.pmod(F.xxhash64("name", F.lit(level), F.lit(turn)), F.lit(2)) == 0, 1 << turn).otherwise(0)
             for turn in range(ROUNDS)]
    return strengths.join(names.select("node", sum(turns, F.lit(0)).alias("turns")), "node")


def _move(links: DataFrame, placed: DataFrame, total: float) -> DataFrame:
    """``placed`` (node, strength, turns, community) after a few rounds of moves along ``links``."""
    between = stored(links.where("src != dst").join(
        placed.select(F.col("node").alias("src"), "strength", "turns"), "src"))
    for turn in range(ROUNDS):
        sizes = stored(placed.groupBy("community").agg(F.sum("strength").alias("size")))
        sized = placed.join(sizes, "community")
        # a node that may not move now meets its own community alone, and stays
        around = (
            between.where(F.col("turns").bitwiseAND(F.lit(1 << turn)) != 0)
            .join(sized.select(F.col("node").alias("dst"), "community", "size"), "dst")
            .select(F.col("src").alias("node"), "community", "size", "strength", "turns", "weight", F.lit(False).alias("own"))
            .unionByName(sized.select("node", "community", "size", "strength", "turns", F.lit(0.0).alias("weight"), F.lit(True).alias("own")))
            .groupBy("node", "community").agg(
                F.sum("weight").alias("weight"), F.max("own").alias("own"),
                *[F.max(c).alias(c) for c in ("size", "strength", "turns")]))
        others = F.col("size") - F.when(F.col("own"), F.col("strength")).otherwise(0.0)
        gain = F.col("weight") - F.col("strength") * others / total
        placed = stored(
            around.groupBy("node").agg(
                F.max("strength").alias("strength"), F.max("turns").alias("turns"),
                F.max(F.struct(gain.alias("gain"), "own", "community")).alias("best"))
            .select("node", "strength", "turns", F.col("best.community").alias("community")))
    return placed


def _contract(links: DataFrame, placed: DataFrame) -> DataFrame:
    """The links between communities; those inside one become its link to itself."""
    ends = placed.select(F.col("node").alias("src"), F.col("community").alias("a"))
    other = placed.select(F.col("node").alias("dst"), F.col("community").alias("b"))
    return stored(links.join(ends, "src").join(other, "dst").groupBy(
        F.col("a").alias("src"), F.col("b").alias("dst")).agg(F.sum("weight").alias("weight")))


def _modularity(links: DataFrame, total: float) -> float:
    """Modularity of a contracted graph in which every node is a community."""
    inside = F.sum(F.when(F.col("src") == F.col("dst"), F.col("weight")).otherwise(0.0))
    return links.groupBy("src").agg(inside.alias("inside"), F.sum("weight").alias("size")).agg(
        F.sum(F.col("inside") / total - (F.col("size") / total) ** 2)).first()[0]


def communities(nodes: DataFrame, edges: DataFrame) -> tuple[DataFrame, float]:
    """((node, community), modularity) of an undirected graph.

    ``nodes`` holds ``node``, ``edges`` holds ``src`` and ``dst``, both among the
    nodes; repeated edges, either way round, count once and self-loops not at all.
    A community is named by its least node and never spans two components, since
    nodes only join neighbours. A node without edges is alone. Without any edge
    the modularity is 0.
    """
    found = nodes.where(F.col("node").isNotNull()).select(F.col("node").alias("name")).distinct()
    names = stored(found.orderBy("name").withColumn("node", F.monotonically_increasing_id()))
    numbered = edges.where("src != dst").select(F.col("src").alias("a"), F.col("dst").alias("b"))
    for end, number in (("a", "src"), ("b", "dst")):
        numbered = numbered.join(names.select(F.col("name").alias(end), F.col("node").alias(number)), end)
    one_way = numbered.select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).distinct()
    links = stored(one_way.select(F.explode(F.array(
        F.struct("src", "dst"), F.struct(F.col("dst").alias("src"), F.col("src").alias("dst")))).alias("e")).select(
        "e.src", "e.dst", F.lit(1.0).alias("weight")))
    total = float(links.count())
    if not total:
        return names.select(F.col("name").alias("node"), F.col("name").alias("community")), 0.0
    strengths = stored(_strengths(links))
    member = strengths.select("node", F.col("node").alias("community"))
    small, reached = links, _modularity(links, total)
    for level in count(1):
        alone = stored(_ready(_strengths(small), names, level).withColumn("community", F.col("node")))
        placed = _move(small, alone, total)
        contracted = _contract(small, placed)
        modularity = _modularity(contracted, total)
        if modularity < reached + LEAST_GAIN:
            break
        moved = placed.select(F.col("node").alias("community"), F.col("community").alias("next"))
        member = stored(member.join(moved, "community").select("node", F.col("next").alias("community")))
        small, reached = contracted, modularity
        log.info("modularity %.4f", reached)
    # single nodes may fit better elsewhere now that the communities have grown
    refined = _move(links, stored(_ready(strengths, names, 0).join(member, "node")), total)
    modularity = _modularity(_contract(links, refined), total)
    if modularity > reached:
        member, reached = refined, modularity
    # numbers follow the order of names, so the least number has the least name
    least = member.groupBy("community").agg(F.min("node").alias("least"))
    placed = member.join(least, "community").select("node", "least")
    named = names.join(placed, "node", "left").select("name", F.coalesce("least", "node").alias("node")).join(
        names.select("node", F.col("name").alias("community")), "node")
    return named.select(F.col("name").alias("node"), "community"), reached
