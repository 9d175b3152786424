"""Connected components of a graph whose edges are a Spark table."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from kohyo.llm.common import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``id, component`` for every node of ``edges(a, b)``; the component is its smallest node.

    Alternates two steps until nothing changes: every node hangs its larger
    neighbours on the smallest node it knows, then itself and its smaller
    neighbours likewise. The edges never outnumber those given, and the rounds
    grow with the logarithm of the longest path. Each round is a stored table,
    and the joins are planned so that a node with very many edges can be split.
    """
    pairs = stored(_larger_first(edges), "edges")
    before = _state(pairs)
    while before[0]:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = _smallest(both)
        stars = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        stars = stored(_larger_first(stars), "edges")
        low = _smallest(stars)
        pairs = (stars.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .unionByName(low.select("a", F.col("low").alias("b"))))
        pairs = stored(_larger_first(pairs), "edges")
        after = _state(pairs)
        if after == before:
            break
        before = after
    roots = pairs.select(F.col("b").alias("id")).distinct()
    return pairs.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        roots.withColumn("component", F.col("id")))


def _larger_first(pairs: DataFrame) -> DataFrame:
    return pairs.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _smallest(pairs: DataFrame) -> DataFrame:
    """The smallest of each node ``a`` and its neighbours."""
    return stored(pairs.groupBy("a").agg(F.min(F.least("a", "b")).alias("low")), "smallest")


def _state(pairs: DataFrame) -> tuple:
    """Number of edges and a checksum over them, to see whether a round changed anything."""
    return tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
