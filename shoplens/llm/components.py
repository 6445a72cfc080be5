"""Connected components of a distributed edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.session import checkpoint_root


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of an edge that is not its component's least node.

    ``edges`` has two long columns, in either direction, repeats and loops allowed. Alternates the
    large-star and small-star steps until every edge points at its component's least node: union-find
    as joins and grouped minima, in a number of rounds that grows with the logarithm of the longest
    path. No node's edges are ever gathered in one place, and each round is checkpointed.
    """
    checkpoint_root(edges.sparkSession)
    a, b = (F.col(f"`{name}`") for name in edges.columns)
    now = edges.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where("high > low").distinct().checkpoint()
    state = _state(now)
    while state[0]:
        both = now.select(F.col("high").alias("node"), F.col("low").alias("other")).union(now.select("low", "high"))
        least = both.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least"))
        large = both.where("other > node").join(least, "node").select(F.col("other").alias("high"), F.col("least").alias("low")).distinct()
        roots = large.groupBy("high").agg(F.min("low").alias("root"))
        small = large.join(roots, "high").where("low > root").select("low", "root")
        following = small.union(roots).toDF("high", "low").distinct().checkpoint()
        before, state, now = state, _state(following), following
        if state == before:
            break
    return now.toDF("node", "component")


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(high, low))"), F.expr("bit_xor(xxhash64(low, high))")).first())
