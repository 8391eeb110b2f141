"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def next_edges(edges: DataFrame) -> DataFrame:
    """One round over ``edges(u, v)``, u > v: every node hands its larger neighbours, then its
    smaller ones, to the smallest node it knows.

    Nodes are looked up by a merge join, so no table of them is sent to the driver."""
    least = edges.groupBy(F.col("u").alias("v")).agg(F.min("v").alias("m"))
    large = edges.join(least.hint("merge"), "v", "left").select("u", F.coalesce("m", "v").alias("v"))
    small = large.withColumn("m", F.min("v").over(Window.partitionBy("u")))
    return (small.select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v"))
            .where("u != v").distinct())


def all_stars(edges: DataFrame) -> bool:
    """Whether every component of ``edges(u, v)`` is a star around its smallest node: a node with
    a smaller neighbour has no other one."""
    ends = edges.select(F.explode(F.create_map("u", F.lit(True), "v", F.lit(False)))
                        .alias("node", "larger"))
    nodes = ends.groupBy("node").agg((F.bool_or("larger") & (F.count("*") > 1)).alias("open"))
    return nodes.agg(F.count_if("open")).first()[0] == 0


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``: the smallest node that it
    reaches. An empty table gives an empty result.

    Rounds of large-star and small-star steps go on until every component is a star around its
    smallest node. Each round is written to the checkpoint folder."""
    edges = (links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
             .distinct().checkpoint())
    while not all_stars(edges):
        edges = next_edges(edges).checkpoint()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        edges.select("v", "v").distinct())
