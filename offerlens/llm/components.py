"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.llm.text import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """node and component (its smallest reachable node) for every node of ``links`` (columns a, b).

    Each pass hangs all neighbours of a node under the smallest one, first the
    larger neighbours and then the smaller ones, until every component is a
    star.  The number of passes grows with the logarithm of a component's size.
    Minima are aggregated before the shuffle, so a node with very many links
    isn't gathered in one task.
    """
    edges = _oriented(links)
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        larger = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = _oriented(larger)
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
            least.select("a", F.col("m").alias("b")))
        edges = checkpointed(_oriented(smaller))
        last, state = state, edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == last:
            roots = edges.select(F.col("b").alias("node")).distinct()
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                roots.select("node", F.col("node").alias("component")))


def _oriented(links: DataFrame) -> DataFrame:
    """Each link between different nodes once, from the larger to the smaller."""
    return (links.filter(F.col("a") != F.col("b"))
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
