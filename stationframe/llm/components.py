"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationframe.llm.storage import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``links`` has two columns of one type, in any direction, with repeats and
    self-links allowed. Returns ``node`` and ``component``; a node without a link to
    another node is not listed.

    Randomised contraction: in each round every node merges into the neighbour that
    comes first in an order drawn anew for that round, and the links between merged
    nodes go on. The expected number of nodes falls by a constant factor, so chains
    and stars alike need a number of rounds that grows with the logarithm of their
    size. A node with very many links costs one partial minimum per task.
    """
    a, b = links.columns
    one_way = links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b")
    edges = materialize(
        one_way.union(one_way.select("b", "a")).distinct(), "component-links"
    )
    merges: list[DataFrame] = []
    while not edges.isEmpty():
        turn = F.lit(len(merges))
        first = F.min(F.struct(F.xxhash64("b", turn).alias("turn"), "b"))
        merged = materialize(
            edges.groupBy("a")
            .agg(first.alias("next"))
            .select(
                F.col("a").alias("node"),
                F.when(F.col("next.turn") < F.xxhash64("a", turn), F.col("next.b"))
                .otherwise(F.col("a"))
                .alias("into"),
            ),
            "component-merges",
        )
        merges.append(merged)
        left = merged.select(F.col("node").alias("a"), F.col("into").alias("new_a"))
        right = merged.select(F.col("node").alias("b"), F.col("into").alias("new_b"))
        edges = materialize(
            edges.join(left, "a")
            .join(right, "b")
            .select(F.col("new_a").alias("a"), F.col("new_b").alias("b"))
            .where("a <> b")
            .distinct(),
            "component-links",
        )
    if not merges:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))

    found = merges[0]
    for merged in merges[1:]:
        step = merged.select(F.col("node").alias("into"), F.col("into").alias("further"))
        found = found.join(step, "into", "left").select(
            "node", F.coalesce("further", "into").alias("into")
        )
    found = materialize(found, "component-members")
    smallest = materialize(
        found.groupBy("into").agg(F.min("node").alias("component")), "component-labels"
    )
    return found.join(smallest, "into").select("node", "component")
