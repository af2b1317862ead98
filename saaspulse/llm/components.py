"""Connected components of a graph of any size, by joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saaspulse.llm.storage import stored


def _star(edges: DataFrame, only_smaller: bool) -> DataFrame:
    """Tie each node's neighbours to the smallest node among them and itself.

    Edges run from ``a`` to the smaller ``b``. The smallest is found by a pre-aggregated
    minimum, so a node with very many neighbours is not gathered in one task.
    """
    known = edges if only_smaller else edges.union(edges.select("b", "a"))
    low = known.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    tied = known.join(low, "a")
    if only_smaller:
        pairs = tied.select(F.col("b").alias("a"), F.col("low").alias("b")).union(low.toDF("a", "b"))
    else:
        pairs = tied.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return pairs.where("a > b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) of every node that is not the smallest of its component.

    Takes pairs ``a`` and ``b`` in any order. Each step ties neighbours to smaller nodes
    until every component is a star, which takes about as many steps as the logarithm of
    the longest path.
    """
    ordered = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges, state = stored(ordered.where("a > b").distinct(), "edges"), None
    while True:
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state or not now[0]:
            return edges.toDF("node", "component")
        edges, state = stored(_star(stored(_star(edges, only_smaller=False), "edges"), only_smaller=True), "edges"), now
