"""Connected components of a link table, without gathering the links anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagelake.llm.tables import small, stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected with.

    ``links`` has the columns ``a`` and ``b``, in any direction, repeated or
    not. In each round every node moves to its smallest neighbour and the links
    between the places moved to are kept; they vanish after a number of rounds
    that grows with the logarithm of the longest path. Only linked nodes are
    returned; links with a null end are left out.
    """
    edges = stored(links.where("a <> b").select("a", "b").distinct(), "links")
    moves = []
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lower = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("lower"))
        moves.append(stored(lower.select("node", F.least("node", "lower").alias("to")), "moves"))
        step = small(moves[-1])
        edges = (
            edges.join(step.select(F.col("node").alias("a"), F.col("to").alias("new_a")), "a")
            .join(step.select(F.col("node").alias("b"), F.col("to").alias("new_b")), "b")
            .where("new_a <> new_b")
            .select(F.greatest("new_a", "new_b").alias("a"), F.least("new_a", "new_b").alias("b"))
            .distinct()
        )
        edges = stored(edges, "links")
    if not moves:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component")).where("false")
    found = moves[0].select("node", F.col("to").alias("component"))
    for move in moves[1:]:
        step = small(move).select(F.col("node").alias("component"), "to")
        found = found.join(step, "component", "left").select("node", F.coalesce("to", "component").alias("component"))
    return found
