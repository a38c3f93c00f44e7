"""Connected components of a graph given as a table of edges.

Every round merges each node into the lowest-ranked node within two steps and
keeps only the edges between merged nodes. Ranks are hashes of the node ids, so
long chains shrink by a constant factor per round whatever the order of their
ids. Each round aggregates before it shuffles, and its tables go to the
session's checkpoint folder, so a lost executor costs one round. They are dropped
when the components are known.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.session import Scratch


def _parents(edges: DataFrame) -> DataFrame:
    """``(node, parent)``: each node's lowest-ranked neighbour (or itself), followed for a second step."""
    both = edges.select("a", "b").union(edges.select("b", "a")).toDF("node", "next")
    lowest = both.groupBy("node").agg(F.min(F.struct(F.xxhash64("next").alias("rank"), "next")).alias("low"))
    own = F.struct(F.xxhash64("node").alias("rank"), F.col("node").alias("next"))
    step = lowest.select("node", F.least("low", own)["next"].alias("parent"))
    second = step.select(F.col("node").alias("parent"), F.col("parent").alias("grandparent"))
    return step.join(second, "parent").select("node", F.col("grandparent").alias("parent"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges``; a component is named by its smallest node.

    ``edges`` has two columns of one type; direction, repeats and loops do not
    matter, and edges with a null end are ignored.
    """
    scratch = Scratch(edges.sparkSession, "components")
    edges = scratch.write(edges.toDF("a", "b").dropna(), "edges")
    nodes = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    rest = scratch.write(edges.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "rest-0")
    rounds = []
    while not rest.isEmpty():
        parents = scratch.write(_parents(rest), f"parents-{len(rounds)}")
        rounds.append(parents)
        merged = (
            rest.join(parents.toDF("a", "pa"), "a")
            .join(parents.toDF("b", "pb"), "b")
            .where("pa != pb")
            .select(F.least("pa", "pb").alias("a"), F.greatest("pa", "pb").alias("b"))
        )
        rest = scratch.write(merged.distinct(), f"rest-{len(rounds)}")
        scratch.drop(f"rest-{len(rounds) - 1}")
    if not rounds:
        return nodes.select("node", F.col("node").alias("component"))

    def follow(labels: DataFrame, parents: DataFrame) -> DataFrame:
        step = parents.toDF("parent", "next")
        return labels.join(step, "parent", "left").select("node", F.coalesce("next", "parent").alias("parent"))

    labels = scratch.write(reduce(follow, rounds, nodes.select("node", F.col("node").alias("parent"))), "labels")
    scratch.drop(*scratch.names - {"labels"})
    names = labels.groupBy("parent").agg(F.min("node").alias("component"))
    return labels.join(names, "parent").select("node", "component")
