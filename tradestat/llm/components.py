"""Connected components of a graph given as a table of edges.

Alternates two steps that hang every node under the smallest node it knows of
(the star algorithm of Kiveris and others, 2014). Each step is an aggregation
and a join on the edges, so that a node with very many neighbours is never
gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradestat.llm.storage import written


def _stars(edges: DataFrame) -> DataFrame:
    """Hang the larger neighbours of every node under its smallest neighbour."""
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _smaller(edges: DataFrame) -> DataFrame:
    """Hang every node and its smaller neighbours under the smallest of them."""
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("least"))
    moved = down.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least.select("a", F.col("least").alias("b")))


def components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node that is not the smallest of its component.

    ``edges`` has the columns ``a`` and ``b`` of type long, in any direction and
    number; edges from a node to itself and null ends count for nothing.
    """
    edges, before = written(edges.where("a != b").select("a", "b").distinct(), "edges"), None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        edges, before = written(_smaller(_stars(edges).distinct()).distinct(), "edges"), state
