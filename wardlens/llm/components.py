"""Connected components of a graph given as a table of edges.

Alternating star contraction: every node first hands its larger neighbours to
its smallest one, then its smaller neighbours to that one, until only stars
remain. Rounds grow with the logarithm of the longest chain, and no step brings
a node's whole neighbourhood into one task: minima combine before the shuffle and
the joins are plain equality joins that adaptive execution may split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.llm.text import settled


def _state(edges: DataFrame):
    return edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b) that is not itself the smallest of its component."""
    stars = settled(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .distinct())
    state = _state(stars)
    while state[0]:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lowest, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        stars = settled(small.unionByName(lowest.select("a", F.col("m").alias("b"))).distinct())
        before, state = state, _state(stars)
        if state == before:
            break
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
