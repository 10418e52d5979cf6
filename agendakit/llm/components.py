"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agendakit.llm.store import saved


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``component`` (the smallest node it is linked with, directly or not).

    Each round, every node moves to the one among itself and its neighbours with the lowest
    hash for that round, and links are redrawn between the places reached.  The graph shrinks
    by a constant factor whatever its shape, so rounds grow with the logarithm of its size.
    Links may repeat and may point at their own start; nodes without a link are not returned.
    """
    left = saved(links.select(F.col(a).cast("long").alias("a"), F.col(b).cast("long").alias("b"))
                 .where("a <> b").distinct(), "links")
    moves: list[DataFrame] = []
    while not left.isEmpty():
        drawn = len(moves)
        rank = lambda c: F.struct(F.xxhash64(F.lit(drawn), c).alias("h"), c.alias("node"))
        both = left.unionByName(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        move = saved(both.groupBy("a").agg(F.min(rank(F.col("b"))).alias("best"))
                     .select(F.col("a").alias("node"), F.least("best", rank(F.col("a")))["node"].alias("to")), "moves")
        moves.append(move)
        left = saved(left.join(move.select(F.col("node").alias("a"), F.col("to").alias("x")), "a")
                     .join(move.select(F.col("node").alias("b"), F.col("to").alias("y")), "b")
                     .where("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
                     .distinct(), "links")
    if not moves:
        return left.select(F.col("a").alias("node"), F.col("b").alias("component"))
    ends = moves[0]
    for move in moves[1:]:
        ends = ends.join(move.select(F.col("node").alias("to"), F.col("to").alias("next")), "to", "left").select(
            "node", F.coalesce("next", "to").alias("to"))
    ends = saved(ends, "ends")
    names = ends.groupBy("to").agg(F.min("node").alias("component"))
    return ends.join(names, "to").select("node", "component")
