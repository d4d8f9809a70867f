"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turfline.llm.storage import saved


def components(links: DataFrame) -> DataFrame:
    """The component of every node that has a link: (node, component), where ``component`` is
    the smallest node reachable.

    ``links`` has the long columns ``a`` and ``b``; loops, repeats and either direction are
    allowed, NULL ends are ignored. Each round hangs a node's larger neighbours under its
    smallest one, then its smaller ones (the large-star and small-star steps), until every
    component is a star. Only minima per node are aggregated, so a node with very many links
    never gathers them in one task, and the links stay in saved tables.
    """
    edges = links.where("a IS NOT NULL AND b IS NOT NULL").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")) \
        .where("a > b").distinct()
    edges = saved(edges, "links")
    state = _state(edges)
    while True:
        edges = saved(_small_star(_large_star(edges)), "links")
        previous, state = state, _state(edges)
        if state == previous:
            break
    roots = edges.select(F.col("b").alias("node")).distinct() \
        .select("node", F.col("node").alias("component"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def _state(edges: DataFrame) -> tuple:
    """A count and checksum that tell whether a round has changed the links."""
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("m")) \
        .select(F.col("a").alias("centre"), F.least("a", "m").alias("m"))
    return edges.join(least, F.col("b") == F.col("centre")) \
        .select("a", F.col("m").alias("b")).where("a <> b").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least.withColumnRenamed("a", "centre"), F.col("a") == F.col("centre")) \
        .select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b")
    return moved.union(least.select("a", F.col("m").alias("b"))).distinct()
