"""Connected components of a table of links, by alternating star contractions.

Each round replaces links so that nodes point to smaller neighbours, until every node points to the smallest of
its component. Links stay distributed; each round's result is checkpointed, so lineage stays short and a lost
executor costs one round at most. The smallest node of a large component gathers the links of all others; the links of
such a crowded node are dealt to several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.config import reuse
from tidemark.llm.tables import CROWD, join_spread


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def _with_least(links: DataFrame, crowd: int) -> DataFrame:
    """``links`` with ``low``, the smallest ``b`` of each ``a``."""
    least = links.groupBy("a").agg(F.min("b").alias("low"), F.count("*").alias("held"))
    return join_spread(links, least, "a", "b", crowd)


def connected_components(links: DataFrame, crowd: int = CROWD) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``links`` (longs ``a`` and ``b``).

    Links may repeat, run either way or lead from a node to itself. No links give no rows. A task joins about ``crowd``
    links of one node.
    """
    spark = links.sparkSession
    links = reuse(spark, links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while (now := _state(links)) != before:
        before = now
        # Every larger neighbour of a node is linked to the node's smallest neighbour.
        both = _with_least(links.union(links.select("b", "a")), crowd)
        links = reuse(spark, both.where("b >= a").select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct())
        # Every smaller neighbour of a node, and the node, are linked to the smallest of them.
        down = _with_least(links, crowd)
        down = down.select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        links = reuse(spark, down.where("a >= b").distinct())
    return links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
