"""Graph queries: PageRank, components, hierarchies and merge chains."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scholarlake.functions.columns import squash_spaces
from scholarlake.functions.text import normalized_key
from scholarlake.operators.communities import communities
from scholarlake.operators.flatten import authorship_pairs, citation_edges
from scholarlake.operators.graph import (
    connected_components, pagerank, reachable_with_distance, resolve_pointers,
)
from scholarlake.plans.works import work_year_and_citations
from scholarlake.session import checkpointed, new_job_dir, read_table, reads

log = logging.getLogger(__name__)


@reads("works")
def citation_pagerank(works: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank of every work id and every cited id over distinct citation edges."""
    edges = checkpointed(citation_edges(works, drop_self=True))
    nodes = (
        works.where(F.col("id").isNotNull()).select(F.col("id").alias("node"))
        .unionByName(edges.select(F.col("cited_work_id").alias("node")))
    )
    ranks = pagerank(nodes, edges, src="citing_work_id", dst="cited_work_id", damping=damping)
    return ranks.select(F.col("node").alias("work_id"), "rank")


@reads("works")
def coauthor_components(works: DataFrame) -> DataFrame:
    """Connected components of the co-authorship graph, named by least author id.

    A work links its authors as a star around its least author id: n - 1
    edges per work instead of every pair, with the same components.
    """
    pairs = authorship_pairs(works).select("work_id", "author_id").distinct()
    hub = pairs.groupBy("work_id").agg(F.min("author_id").alias("hub"))
    edges = pairs.join(hub, "work_id").select(F.col("author_id").alias("src"),
                                             F.col("hub").alias("dst"))
    nodes = pairs.select(F.col("author_id").alias("node"))
    return connected_components(nodes, edges).select(
        F.col("node").alias("author_id"), F.col("component").alias("component_id"))


def known_citation_graph(works: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes (node) and edges (src, dst) of the citations among known works."""
    ids = works.where(F.col("id").isNotNull()).select(F.col("id").alias("node")).distinct()
    edges = (
        citation_edges(works, drop_self=True)
        .join(works.select(F.col("id").alias("cited_work_id")), "cited_work_id", "left_semi")
        .select(F.col("citing_work_id").alias("src"), F.col("cited_work_id").alias("dst"))
    )
    return ids, edges


@reads("works")
def citation_weak_components(works: DataFrame) -> DataFrame:
    """Weakly connected components of the citation graph among known works."""
    return connected_components(*known_citation_graph(works)).select(
        F.col("node").alias("work_id"), F.col("component").alias("component_id"))


def works_by_community(works: DataFrame) -> tuple[DataFrame, float]:
    """((work_id, community_id), modularity) of the citation graph among known works."""
    found, modularity = communities(*known_citation_graph(works))
    log.info("citation communities: modularity %.4f", modularity)
    return found.select(F.col("node").alias("work_id"), F.col("community").alias("community_id")), modularity


@reads("works")
def citation_communities(works: DataFrame) -> DataFrame:
    """Research communities: works that cite each other more than the rest; the log tells the modularity."""
    return works_by_community(works)[0]


@reads("concepts")
def concept_ancestors(concepts: DataFrame) -> DataFrame:
    """Every ancestor of every concept, with the least number of steps to it."""
    edges = (
        concepts.select(F.col("id").alias("child"), F.explode("parent_ids").alias("parent"))
        .where(F.col("parent").isNotNull()).distinct()
    )
    starts = concepts.select(F.col("id").alias("start"), F.col("id").alias("node"))
    return reachable_with_distance(starts, edges).select(
        F.col("start").alias("concept_id"), F.col("node").alias("ancestor_id"),
        F.col("distance").cast("int").alias("distance"))


@reads("institutions")
def institution_roots(institutions: DataFrame) -> DataFrame:
    """Top-level parent organisation(s) of every institution, with the depth."""
    edges = (
        institutions.select(F.col("id").alias("child"), F.explode("associated_institutions").alias("a"))
        .where((F.col("a.relationship") == "parent") & F.col("a.id").isNotNull())
        .select("child", F.col("a.id").alias("parent")).distinct()
    )
    starts = institutions.select(F.col("id").alias("start"), F.col("id").alias("node"))
    reached = starts.withColumn("distance", F.lit(0)).unionByName(
        reachable_with_distance(starts, edges))
    has_parent = edges.select(F.col("child").alias("node")).distinct()
    return (
        reached.join(has_parent, "node", "left_anti")
        .select(F.col("start").alias("institution_id"), F.col("node").alias("root_id"),
                F.col("distance").cast("int").alias("depth"))
    )


def merge_targets(merged_works: DataFrame) -> DataFrame:
    """(id, next): each merged id's target, the latest merge winning, then the least target."""
    m = merged_works.select("id", "merge_into_id", "merge_date").distinct()
    latest = m.groupBy("id").agg(F.max("merge_date").alias("merge_date"))
    return (
        m.join(latest, ["id", "merge_date"])
        .groupBy("id").agg(F.min("merge_into_id").alias("next"))
    )


@reads("merged_works")
def resolve_merge_chains(merged_works: DataFrame) -> DataFrame:
    """The surviving work at the end of every merge chain and the hops to it."""
    return resolve_pointers(merge_targets(merged_works))


def shared_keys(works: DataFrame) -> DataFrame:
    """(key, id): what a work is recognised by besides its id.

    A key is a DOI, or a title with its year and one of the authors. Keys are
    128-bit digests, so that long titles are not shuffled once per author.
    """
    rows = works.where(F.col("id").isNotNull())
    doi = F.lower(squash_spaces(F.col("doi")))
    dois = rows.where(doi != "").select(F.concat(F.lit("doi "), doi).alias("key"), "id")
    titles = (
        rows.where(F.col("title").isNotNull() & F.col("publication_year").isNotNull())
        .select("id", "publication_year", normalized_key(F.col("title")).alias("title"),
                F.explode(F.array_distinct("authorships.author.id")).alias("author"))
        .where((F.col("title") != "") & F.col("author").isNotNull())
        .select(F.to_json(F.struct("title", "publication_year", "author")).alias("key"), "id"))
    return dois.unionByName(titles).select(F.md5("key").alias("key"), "id").distinct()


@reads("works")
def merge_duplicate_works(works: DataFrame) -> DataFrame:
    """The id to keep for every work id: (work_id, canonical_id, records).

    Ids that share a key (see ``shared_keys``), directly or through other ids,
    are one work. The most cited id stays, then the least. Every id is linked to
    the least id of each of its keys, so a key that many ids share costs one
    link for each of them, not one for each pair.
    """
    keys = shared_keys(works)
    first = checkpointed(
        keys.groupBy("key").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last"))
    links = keys.join(first, "key").select(F.col("id").alias("src"), F.col("first").alias("dst"))
    cited = work_year_and_citations(works)
    found = checkpointed(connected_components(cited.select(F.col("id").alias("node")), links).join(
        cited.select(F.col("id").alias("node"), "citations"), "node"))
    chosen = checkpointed(found.groupBy("component").agg(
        F.min(F.struct(-F.col("citations"), "node"))["node"].alias("canonical_id"),
        F.count(F.lit(1)).alias("records")))
    return found.join(chosen, "component").select(F.col("node").alias("work_id"), "canonical_id", "records")


def write_merged_duplicates(spark: SparkSession, works: DataFrame, output_root: str) -> DataFrame:
    """Write the works whose ids stay, and the citations between works after merging.

    ``<output_root>/ids`` holds the result of ``merge_duplicate_works``, which is
    returned, ``works`` the rows of the ids that stay, and ``works_citations``
    each pair of a citing and a cited id once, both replaced by the id that
    stays: references that only a given-up record lists are kept. Citations
    between records of one work go.
    """
    merge_duplicate_works(works).write.mode("overwrite").parquet(f"{output_root}/ids")
    ids = spark.read.parquet(f"{output_root}/ids")
    gone = ids.where("work_id != canonical_id")
    works.where(F.col("id").isNotNull()).join(gone.select(F.col("work_id").alias("id")), "id", "left_anti").write.mode(
        "overwrite").parquet(f"{output_root}/works")
    edges = citation_edges(works, drop_self=True)
    for end in ("citing_work_id", "cited_work_id"):
        moved = gone.select(F.col("work_id").alias(end), "canonical_id")
        edges = edges.join(moved, end, "left").withColumn(end, F.coalesce("canonical_id", end)).drop("canonical_id")
    edges.where("citing_work_id != cited_work_id").select("citing_work_id", "cited_work_id").distinct().write.mode(
        "overwrite").parquet(f"{output_root}/works_citations")
    return ids


merge_duplicate_works.run = lambda spark, root: write_merged_duplicates(
    spark, read_table(spark, root, "works"), new_job_dir(spark, "merged-duplicates"))


def redirected_citations(works: DataFrame, merged_works: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(works without merged ids, their citation edges with targets redirected).

    Edges keep repeats and NULL targets; a target that was merged is
    replaced by its final id when its chain ends (not on a cycle).
    """
    finals = resolve_merge_chains(merged_works)
    merged_ids = merged_works.select("id").distinct()
    kept = works.where(F.col("id").isNotNull()).join(merged_ids, "id", "left_anti")
    redirect = finals.where(F.col("final_id").isNotNull()).select(
        F.col("id").alias("cited_work_id"), "final_id")
    edges = kept.select(F.col("id").alias("citing_work_id"), "publication_year",
                        F.explode("referenced_works").alias("cited_work_id"))
    redirected = edges.join(redirect, "cited_work_id", "left").select(
        "citing_work_id", "publication_year",
        F.coalesce("final_id", "cited_work_id").alias("cited_work_id"))
    return kept, redirected


def apply_work_merges(spark: SparkSession, works: DataFrame, merged_works: DataFrame,
                      output_root: str) -> DataFrame:
    """Write works without merged ids and the redirected citation table.

    Tables go to ``<output_root>/works`` and ``<output_root>/works_citations``;
    returns the citation table read back.
    """
    kept, redirected = redirected_citations(works, merged_works)
    kept.write.mode("overwrite").parquet(f"{output_root}/works")
    redirected.write.mode("overwrite").parquet(f"{output_root}/works_citations")
    return spark.read.parquet(f"{output_root}/works_citations")


def _apply_work_merges_run(spark: SparkSession, root: str) -> DataFrame:
    return apply_work_merges(spark, read_table(spark, root, "works"),
                             read_table(spark, root, "merged_works"),
                             new_job_dir(spark, "merges"))


apply_work_merges.run = _apply_work_merges_run
