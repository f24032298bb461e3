"""Connected components of the duplicate graph, with the large-star / small-star algorithm.

Kiveris, Lattanzi, Mirrokni, Rastogi, Vassilvitskii: "Connected Components in MapReduce and
Beyond" (SoCC 2014). Both steps are a min-aggregate per node plus a join, so a hub node (a master
row duplicated by thousands of records) is combined map-side instead of collected in one group.
Each round is written to the shared checkpoint folder, which keeps plans short and survives lost
executors; rounds repeat until the edge set stops changing, however many that takes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from firmmatch.plans.materialize import materialize


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every neighbour larger than u to the smallest of u and its neighbours."""
    nb = _both_ways(edges)
    mins = nb.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    out = nb.where(F.col("v") > F.col("u")).join(mins, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return out.where(F.col("u") != F.col("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect u and every neighbour not larger than u to the smallest of them."""
    nb = _both_ways(edges).where(F.col("v") <= F.col("u"))
    mins = nb.groupBy("u").agg(F.min("v").alias("m"))
    linked = nb.join(mins, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    linked = linked.unionByName(mins.select("u", F.col("m").alias("v")))
    return linked.where(F.col("u") != F.col("v")).distinct()


def _canonical(edges: DataFrame) -> DataFrame:
    """Each undirected edge once, as (larger, smaller)."""
    return edges.select(
        F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")
    ).where(F.col("u") != F.col("v")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node with an edge; component = smallest node id.

    ``edges`` has columns ``u`` and ``v`` of one type; string ids compare as binary.
    """
    current = materialize(_canonical(edges), "cc")
    same = False
    while not same:
        nxt = materialize(_canonical(_small_star(_canonical(_large_star(current)))), "cc")
        # both edge sets are distinct, so equal sizes and no new edge mean no change
        same = nxt.count() == current.count() and nxt.join(current, ["u", "v"], "left_anti").limit(1).count() == 0
        current = nxt
    # converged: every component is a star around its smallest node
    stars = current.select(F.col("u").alias("node"), F.col("v").alias("component"))
    centers = current.select(F.col("v").alias("node"), F.col("v").alias("component"))
    return stars.unionByName(centers).groupBy("node").agg(F.min("component").alias("component"))


def duplicate_clusters(duplicates: DataFrame) -> DataFrame:
    """Master ids and record keys linked, directly or through others, by duplicate pairs."""
    edges = duplicates.select(F.col("record_key").alias("u"), F.col("matched_id").alias("v"))
    kinds = duplicates.select(F.col("record_key").alias("node"), F.lit("purchased").alias("node_kind")).unionByName(
        duplicates.select(
            F.col("matched_id").alias("node"),
            F.when(F.col("matched_kind") == "crm", "crm").otherwise("purchased").alias("node_kind"),
        )
    ).distinct()
    comp = connected_components(edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comp.join(sizes, "component").join(kinds, "node").select(
        F.col("node").alias("node_id"), "node_kind", F.col("component").alias("cluster_id"), "cluster_size"
    )
