"""Graph jobs on DataFrames: connected components and following chains of links.

Both repeat joins until nothing changes, in a number of rounds that grows with the logarithm of the
graph's depth. Every round's result is checkpointed to the session's reliable checkpoint folder, so
lineage stays short and a lost executor only redoes one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _cut(df: DataFrame) -> DataFrame:
    return df.checkpoint(eager=True)


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Link neighbours of each node to the least node among it and its neighbours: its larger
    neighbours, or else itself and its smaller ones. `edges` has `src` > `dst`; so has the result."""
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))) if larger else edges
    least = both.groupBy("src").agg(F.min("dst").alias("least"))
    least = least.select("src", F.least("src", "least").alias("least"))
    near = both.join(least, "src")
    if larger:
        moved = near.filter(F.col("dst") > F.col("src")).select(F.col("dst").alias("src"), F.col("least").alias("dst"))
    else:
        moved = near.select(F.col("dst").alias("src"), F.col("least").alias("dst")).unionByName(
            least.withColumnRenamed("least", "dst")
        )
    return moved.filter(F.col("src") > F.col("dst")).distinct()


def connected_components(spark: SparkSession, nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node id of its connected component.

    `nodes` has column `node`, `edges` has `src`, `dst` (undirected, between such nodes). Links are
    moved towards smaller nodes in alternating star steps until every component is a star around its
    smallest node. A node with very many links is never gathered in one task: its least neighbour is
    pre-aggregated, and the join on it can be split.
    """
    links = edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
    links = _cut(links.filter(F.col("src") > F.col("dst")).distinct())
    state = None
    while True:
        links = _cut(_star(_star(links, larger=True), larger=False))
        now = links.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    found = links.select(F.col("src").alias("node"), F.col("dst").alias("label"))
    return nodes.select("node").distinct().join(found, "node", "left").select("node", F.coalesce("label", "node").alias("label"))


def follow_links(spark: SparkSession, nodes: DataFrame, links: DataFrame) -> DataFrame:
    """For every node, the last node reached by following `links` (`src` -> `dst`, at most one
    per src) and the number of steps. Where links lead back to a node already passed, the last node is
    the one before that repetition. Returns `node`, `end`, `steps`."""
    state = _jump(nodes, links)
    done, moving = state.filter(~F.col("moving")).select("node", "end", "steps"), state.filter("moving")
    if moving.isEmpty():
        return done
    # After so many steps, those still moving have reached all nodes of their cycles and no others.
    cycle = _cut(moving.select(F.col("end").alias("src")).distinct().join(links, "src"))
    label = connected_components(spark, cycle.select(F.col("src").alias("node")), cycle)
    length = label.groupBy("label").agg(F.count(F.lit(1)).alias("length"))
    # A chain that enters a cycle passes all of it, up to the node that links to its entry.
    before = cycle.select(F.col("dst").alias("entry"), F.col("src").alias("end")).join(label, F.col("entry") == F.col("node")).join(length, "label")
    entered = _jump(moving.select("node"), links.join(cycle.select("src"), "src", "left_anti"))
    ends = entered.select("node", F.col("end").alias("entry"), "steps").join(before.select("entry", "end", "length"), "entry")
    return done.unionByName(ends.select("node", "end", (F.col("steps") + F.col("length") - 1).alias("steps")))


def _jump(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Follow links by pointer jumping, where each round doubles the distance covered, until nothing moves
    or more steps are done than there are nodes. Nodes in `links` alone are followed too."""
    nodes = nodes.select("node").unionByName(links.select(F.col("src").alias("node"))).unionByName(links.select(F.col("dst").alias("node")))
    state = nodes.select("node").distinct().join(links.withColumnRenamed("src", "node"), "node", "left").select(
        "node", F.coalesce("dst", "node").alias("end"), F.when(F.col("dst").isNotNull(), 1).otherwise(0).cast("long").alias("steps"),
        F.col("dst").isNotNull().alias("moving"),
    )
    state = _cut(state)
    total, reach = state.count(), 1
    while state.filter("moving").limit(1).count() and reach <= total:
        nxt = state.select(F.col("node").alias("end"), F.col("end").alias("_end2"), F.col("steps").alias("_s2"),
                           F.col("moving").alias("_m2"))
        state = _cut(
            state.join(nxt, "end", "left").select(
                "node",
                F.when(F.col("moving"), F.col("_end2")).otherwise(F.col("end")).alias("end"),
                F.when(F.col("moving"), F.col("steps") + F.col("_s2")).otherwise(F.col("steps")).alias("steps"),
                (F.col("moving") & F.col("_m2")).alias("moving"),
            )
        )
        reach *= 2
    return state
