"""Connected components of a graph that only Spark holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.llm.storage import stored


def connected(edges: DataFrame) -> DataFrame:
    """Components of an undirected graph given as pairs ``a``, ``b`` of 64-bit integers.

    Returns ``node`` and ``root``: one row per node that an edge touches, with a node
    that stands for its component. Each round merges every node into the neighbour
    (or itself) that comes first in a random order, which shrinks the graph by a
    constant factor on average, whatever its shape; the merges are then followed back
    from the last round. Every round is a table in the shared folder, and only its row
    count reaches the driver.
    """
    rounds: list[DataFrame] = []
    edges = stored(edges.where("a <> b").select("a", "b"), "components-edges")
    while not edges.isEmpty():
        salt = F.lit(len(rounds))
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first = F.min(F.struct(F.xxhash64("b", salt).alias("order"), F.col("b").alias("node")))
        picked = both.groupBy(F.col("a").alias("node")).agg(first.alias("best"))
        own = F.struct(F.xxhash64("node", salt).alias("order"), F.col("node").alias("node"))
        merged = stored(picked.select("node", F.least("best", own)["node"].alias("root")), "components-merges")
        rounds.append(merged)
        edges = stored(
            edges.join(merged.toDF("a", "a2"), "a")
            .join(merged.toDF("b", "b2"), "b")
            .where("a2 <> b2")
            .select(F.least("a2", "b2").alias("a"), F.greatest("a2", "b2").alias("b"))
            .distinct(),
            "components-edges",
        )
    if not rounds:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    found = rounds.pop()
    while rounds:
        later = found.toDF("root", "final")
        found = rounds.pop().join(later, "root", "left").select("node", F.coalesce("final", "root").alias("root"))
    return found
