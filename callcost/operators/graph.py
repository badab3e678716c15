"""Connected components by alternating large-star and small-star steps.

Every step hands each node's neighbours over to the smallest node seen next to it, so trees of
links flatten into stars in a number of rounds that grows with the logarithm of the longest
path, not with its length. Each half-step is one aggregation with map-side partial minima and
one equi-join; the links are checkpointed to the shared folder every round, so lineage stays one
round long and a lost executor recomputes at most one round. Only two numbers per round (the
count and a checksum of the links) reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drop_hub_keys(membership: DataFrame, node: str, key: str, max_nodes: int) -> DataFrame:
    """Remove keys held by more than ``max_nodes`` distinct nodes (shared placeholders).

    Hubs would otherwise glue unrelated people together.
    """
    pairs = membership.select(node, key).where(F.col(key).isNotNull()).distinct()
    small = pairs.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") <= max_nodes)
    return pairs.join(small.select(key), key, "left_semi")


def _hand_over(links: DataFrame) -> DataFrame:
    """``(u, v, least)``: every link with the smallest neighbour of ``u``, ``u`` itself included."""
    least = links.groupBy("u").agg(F.min("v").alias("least"))
    return links.join(least, "u").withColumn("least", F.least("u", "least"))


def _downward(links: DataFrame) -> DataFrame:
    """Links that point from the larger to the smaller node."""
    return links.where(F.col("u") != F.col("v")).select(
        F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")
    )


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return _downward(
        _hand_over(both).where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("least").alias("v"))
    )


def _small_star(links: DataFrame) -> DataFrame:
    handed = _hand_over(links)
    return _downward(
        handed.select(F.col("v").alias("u"), F.col("least").alias("v"))
        .unionByName(handed.select("u", F.col("least").alias("v")))
    )


def linked_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``(node, component)`` for every node that has a link to another node.

    ``component`` is the smallest node reachable; a component's smallest node itself is listed
    too. Links from a node to itself and links with a null end are ignored.
    """
    pairs = _downward(links.select(F.col(left).alias("u"), F.col(right).alias("v"))).distinct().checkpoint(eager=True)
    seen = None
    while True:
        state = pairs.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))
        ).first()
        if state == seen or state[0] == 0:
            break
        seen = state
        pairs = _small_star(_large_star(pairs)).distinct().checkpoint(eager=True)
    roots = pairs.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return pairs.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)


def connected_components(nodes: DataFrame, membership: DataFrame, node: str, key: str) -> DataFrame:
    """``(node, component, component_size)``: component is the smallest node of its component.

    ``nodes`` lists every node (isolated ones included); ``membership`` holds ``(node, key)``,
    and nodes that share a key are linked: each to the smallest node of the key, so a key with
    many nodes adds as many links as it has nodes. Nodes without a link never enter the rounds.
    """
    pairs = membership.select(node, key).where(F.col(key).isNotNull()).distinct()
    first = pairs.groupBy(key).agg(F.min(node).alias("_first"))
    found = linked_components(pairs.join(first, key), node, "_first")
    labels = (
        nodes.select(node).distinct()
        .join(found.select(F.col("node").alias(node), "component"), node, "left")
        .withColumn("component", F.coalesce("component", F.col(node)))
    )
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select(
        node, "component", F.col("component_size").cast("bigint")
    )
