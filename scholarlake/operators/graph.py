"""Iterative graph algorithms on DataFrames of edges.

Every algorithm is a loop of joins and aggregations; each round's result is
checkpointed to the shared checkpoint folder, which cuts the lineage (so the
plan does not grow with the rounds) and lets a lost executor's work be read
back instead of recomputed from the first round. Nothing is collected to
Spark's driver except one or two numbers per round to decide when to stop.
"""

from __future__ import annotations

from itertools import count

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scholarlake.session import checkpointed as _cut


def _undirected(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Distinct (u, v) with u < v; self-loops and NULL ends removed."""
    return (
        edges.select(F.least(src, dst).alias("u"), F.greatest(src, dst).alias("v"))
        .where(F.col("u").isNotNull() & F.col("v").isNotNull() & (F.col("u") != F.col("v")))
        .distinct()
    )


def _fingerprint(edges: DataFrame) -> tuple:
    """(rows, sum of 64-bit row hashes) of an edge set: one pass, no shuffle."""
    row = edges.agg(F.count(F.lit(1)).alias("n"),
                    F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")).alias("h")).first()
    return row["n"], row["h"]


def _differ(a: DataFrame, b: DataFrame) -> bool:
    """True when two distinct edge sets differ: one full outer join on the edge."""
    joined = a.select("u", "v", F.lit(True).alias("_a")).join(
        b.select("u", "v", F.lit(True).alias("_b")), ["u", "v"], "full")
    return joined.where(F.col("_a").isNull() | F.col("_b").isNull()).limit(1).count() > 0


def connected_components(nodes: DataFrame, edges: DataFrame, *, node: str = "node",
                         src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, component) where component is the least node id of its component.

    Alternates the large-star and small-star operations (Kiveris et al.,
    "Connected Components in MapReduce and Beyond", 2014) until the edge set
    stops changing; then every component is a star around its least id.
    Edges are undirected; a node without edges is its own component. The
    rounds grow with the logarithm of the longest path, and the loop runs
    until nothing changes.

    The least neighbour of every node is checkpointed before it is joined
    back to the edges: both sides of that join then come straight from a
    shuffle, and adaptive execution splits the edges of a hub.

    Change is first detected by a fingerprint of each round's edge set
    (row count and hash sum, no shuffle); only when two fingerprints agree
    is the exact comparison run, which happens about once per job.
    """
    e = _cut(_undirected(edges, src, dst))
    e_print = _fingerprint(e)
    while e_print[0]:
        both = e.select(F.col("u").alias("x"), F.col("v").alias("y")).unionByName(
            e.select(F.col("v").alias("x"), F.col("u").alias("y")))
        # large star: link every larger neighbour of x to the least id around x
        least_near = _cut(both.groupBy("x").agg(F.least(F.min("y"), F.first("x")).alias("m")))
        large = (
            both.where(F.col("y") > F.col("x")).join(least_near, "x")
            .select(F.col("y").alias("a"), F.col("m").alias("b"))
        )
        large = _cut(_undirected(large, "a", "b"))
        # small star: link x and its smaller neighbours to the least of them
        least_below = _cut(large.groupBy(F.col("v").alias("x")).agg(F.min("u").alias("m")))
        small = (
            large.select(F.col("v").alias("x"), F.col("u").alias("y"))
            .join(least_below, "x")
            .select(F.col("y").alias("a"), F.col("m").alias("b"))
            .unionByName(least_below.select(F.col("x").alias("a"), F.col("m").alias("b")))
        )
        new = _cut(_undirected(small, "a", "b"))
        new_print = _fingerprint(new)
        changed = new_print != e_print or _differ(new, e)
        e, e_print = new, new_print
        if not changed:
            break
    centre = _cut(e.groupBy(F.col("v").alias(node)).agg(F.min("u").alias("component")))
    return (
        nodes.select(node).where(F.col(node).isNotNull()).distinct()
        .join(centre, node, "left")
        .select(node, F.coalesce("component", F.col(node)).alias("component"))
    )


def pagerank(nodes: DataFrame, edges: DataFrame, *, node: str = "node", src: str = "src",
             dst: str = "dst", damping: float = 0.85, tol: float = 1e-10,
             max_rounds: int = 300) -> DataFrame:
    """(node, rank): PageRank by power iteration until the L1 change is below ``tol``.

    rank(v) = (1-d)/N + d * (sum over u->v of rank(u)/outdeg(u) + D/N), D the
    rank held by nodes without out-edges. Repeated edges count once and
    self-loops not at all; every end of an edge must be among ``nodes``.

    Nodes are numbered, since numbers take less room than ids in every round.
    The weighted edges are checkpointed once, then hash-partitioned and sorted by
    source and cached; a cached plan keeps both, so each round's join shuffles
    only the rank state (one row per node) towards the edges and neither shuffles
    nor sorts the edge list again. A lost cached block is rebuilt from the
    checkpoint. Contributions are summed partially per task before their
    shuffle, so a node cited from everywhere receives one partial sum per
    task. The state is checkpointed every round, which keeps the plan from
    growing with the rounds.
    """
    spark = nodes.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    names = _cut(nodes.select(F.col(node).alias("name")).where(F.col("name").isNotNull()).distinct()
                 .withColumn("node", F.monotonically_increasing_id()))
    n = names.count()
    if n == 0:
        return spark.createDataFrame([], "node string, rank double").withColumnRenamed("node", node)
    e = _cut(
        edges.select(F.col(src).alias("_s"), F.col(dst).alias("_d"))
        .where(F.col("_s") != F.col("_d")).distinct()
        .join(names.select(F.col("name").alias("_s"), F.col("node").alias("src")), "_s")
        .join(names.select(F.col("name").alias("_d"), F.col("node").alias("dst")), "_d").select("src", "dst"))
    outdeg = _cut(e.groupBy("src").agg(F.count(F.lit(1)).alias("deg")))
    weighted = _cut(
        e.join(outdeg, "src").select("src", "dst", (F.lit(1.0) / F.col("deg")).alias("w")))
    weighted = weighted.repartition(parts, "src").sortWithinPartitions("src").persist(StorageLevel.MEMORY_AND_DISK)
    state = _cut(
        names.select("node").join(outdeg.select(F.col("src").alias("node"), F.lit(False).alias("_has_out")),
               "node", "left")
        .select("node", F.col("_has_out").isNull().alias("dangling"),
                F.lit(1.0 / n).alias("rank")))
    dangling_mass = state.where("dangling").agg(F.sum("rank")).first()[0] or 0.0
    base = (1.0 - damping) / n
    for _ in range(max_rounds):
        contrib = (
            weighted.join(state.select(F.col("node").alias("src"), "rank"), "src")
            .groupBy(F.col("dst").alias("node")).agg(F.sum(F.col("rank") * F.col("w")).alias("c"))
        )
        new = _cut(
            state.join(contrib, "node", "left").select(
                "node", "dangling",
                (F.lit(base) + F.lit(damping) * (F.coalesce("c", F.lit(0.0))
                                                 + F.lit(dangling_mass / n))).alias("rank"),
                F.col("rank").alias("_old")))
        stats = new.agg(F.sum(F.abs(F.col("rank") - F.col("_old"))).alias("delta"),
                        F.sum(F.when(F.col("dangling"), F.col("rank")).otherwise(0.0)).alias("dm"),
                        ).first()
        state = new.drop("_old")
        dangling_mass = stats["dm"] or 0.0
        if stats["delta"] < tol:
            break
    else:
        raise RuntimeError(f"ranks still change after {max_rounds} rounds")
    weighted.unpersist()
    return state.join(names, "node").select(F.col("name").alias(node), "rank")


def reachable_with_distance(starts: DataFrame, edges: DataFrame) -> DataFrame:
    """Breadth-first closure: (start, node, distance) for every node reachable in >= 1 step.

    ``starts`` holds (start, node) pairs at distance 0 to expand from;
    ``edges`` holds (child, parent). Each round joins the newest level with
    the edges and keeps pairs not seen before, so the least distance wins and
    cycles end (a start on a cycle reaches itself). The result grows only by
    new pairs per round.
    """
    frontier = _cut(starts.select("start", "node").distinct())
    seen = None
    result = None
    for level in count(1):
        step = (
            frontier.join(edges, frontier["node"] == edges["child"])
            .select("start", F.col("parent").alias("node")).distinct()
        )
        new = _cut(step if seen is None else step.join(seen, ["start", "node"], "left_anti"))
        if new.limit(1).count() == 0:
            break
        tagged = new.withColumn("distance", F.lit(level))
        result = tagged if result is None else result.unionByName(tagged)
        seen = new if seen is None else _cut(seen.unionByName(new))
        frontier = new
    if result is None:
        spark = starts.sparkSession
        return spark.createDataFrame([], "start string, node string, distance int")
    return result


def resolve_pointers(pointers: DataFrame, *, max_rounds: int = 64) -> DataFrame:
    """Follow (id, next) pointers to their end by pointer doubling.

    Returns (id, final_id, hops): the first id reached that has no pointer,
    and the steps taken. Each round every unresolved id jumps to where its
    target points, doubling the distance covered; when a round resolves
    nothing new, the unresolved ids lie on or lead into a cycle and get
    NULL final_id and hops.
    """
    p = pointers.select("id", "next")
    merged = p.select("id")
    state = _cut(
        p.join(merged.select(F.col("id").alias("next"), F.lit(False).alias("_end")), "next", "left")
        .select("id", F.col("next").alias("cur"), F.lit(1).alias("hops"),
                F.col("_end").isNull().alias("done")))
    pending = state.where(~F.col("done")).count()
    for _ in range(max_rounds):
        if pending == 0:
            break
        b = state.select(F.col("id").alias("cur"), F.col("cur").alias("b_cur"),
                         F.col("hops").alias("b_hops"), F.col("done").alias("b_done"))
        new = _cut(
            state.join(b, "cur", "left").select(
                "id",
                F.when(F.col("done"), F.col("cur")).otherwise(F.col("b_cur")).alias("cur"),
                F.when(F.col("done"), F.col("hops"))
                .otherwise(F.col("hops") + F.col("b_hops")).alias("hops"),
                F.when(F.col("done"), F.lit(True)).otherwise(F.col("b_done")).alias("done")))
        now_pending = new.where(~F.col("done")).count()
        state = new
        if now_pending == pending:
            break
        pending = now_pending
    return state.select(
        "id",
        F.when(F.col("done"), F.col("cur")).alias("final_id"),
        F.when(F.col("done"), F.col("hops")).cast("int").alias("hops"))


__all__ = ["connected_components", "pagerank", "reachable_with_distance", "resolve_pointers"]
