"""Connected components of a graph that is held in a table."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.llm.common import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node of ``edges`` (``a``, ``b``); nodes have equal roots if a path joins them.

    Each round puts the nodes in a new random order, moves every node to the
    first one that is at most two edges away and keeps the edges between the
    places that remain. So a star is one place after a round, however many nodes
    it has, and a path a third as long, whatever the order of its ids. All rounds
    are joins and aggregations over stored tables.
    """
    edges = stored(edges.select("a", "b").where("a <> b").distinct(), "components")
    result = edges.select(F.explode(F.array("a", "b")).alias("root")).distinct().withColumn("node", F.col("root"))
    for turn in count():
        if edges.isEmpty():
            break
        own, other = (F.struct(F.xxhash64(node, F.lit(turn)).alias("rank"), F.col(node).alias("node")) for node in ("a", "b"))
        both = edges.union(edges.select("b", "a"))
        near = both.groupBy("a").agg(F.min(other).alias("first")).select(F.col("a").alias("b"), F.least(own, "first").alias("first"))
        moves = stored(both.join(near, "b").groupBy("a").agg(F.min("first")["node"].alias("to")), "components")
        result = result.join(moves.toDF("root", "to"), "root", "left").select("node", F.coalesce("to", "root").alias("root"))
        ends = edges.join(moves.toDF("a", "to_a"), "a").join(moves.toDF("b", "to_b"), "b")
        edges = stored(
            ends.where("to_a <> to_b").select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct(),
            "components",
        )
    return stored(result.select("node", "root"), "components")
