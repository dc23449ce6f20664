"""Connected components of a graph that is a table of links."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, functions as F

from starlens.llm.texts import staged


def components(links: DataFrame, rounds: int | None = None) -> DataFrame:
    """``(node, component)`` for every node in the links ``(a, b)``, the
    component being its smallest node.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest one, then its smaller ones. Each needs only a
    minimum per node and a join, and writes its result, so no group of
    neighbours ever has to fit in one task. With ``rounds`` given, a graph that
    needs more is an error.
    """
    pairs = staged(links.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    for done in count():
        if done == rounds:
            raise RuntimeError(f"components are not complete after {rounds} rounds")
        both = pairs.union(pairs.select("b", "a"))
        least = both.groupBy(F.col("a").alias("of")).agg(F.least(F.min("b"), F.first("a")).alias("to"))
        large = staged(both.join(least, F.col("a") == F.col("of")).where("b > a")
                       .select(F.col("b").alias("a"), F.col("to").alias("b")).distinct(), "links")
        least = large.groupBy(F.col("a").alias("of")).agg(F.min("b").alias("to"))
        small = large.join(least, F.col("a") == F.col("of"))
        pairs = staged(small.where("b != to").select(F.col("b").alias("a"), F.col("to").alias("b"))
                       .union(least.select("of", "to")).distinct(), "links")
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        pairs.select("b", "b").distinct())
