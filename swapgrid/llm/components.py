"""Connected components of an undirected graph, as Spark joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swapgrid.session import Scratch


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """``(node, root)`` for every node of ``edges(a, b)``: the smallest node it is linked to.

    Alternates two steps until nothing moves: every node hangs its larger
    neighbours, then its smaller ones, on the smallest neighbour it sees.  Each
    step is a partial aggregate and a join, so a node with very many neighbours
    is spread over tasks.  The number of steps grows with the logarithm of the
    longest chain.  An empty graph gives no rows.
    """
    links = scratch.save(edges.select("a", "b").where("a <> b").distinct(), "links-0")
    before, turn = None, 0
    while True:
        both = links.union(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        hung = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        hung = hung.where("a <> b").distinct()
        lowest = hung.groupBy("a").agg(F.min("b").alias("m"))
        stars = (hung.join(lowest, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
                 .where("a <> b").distinct())
        turn += 1
        links = scratch.save(stars, f"links-{turn}")
        scratch.drop(f"links-{turn - 1}")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.union(roots.select(F.col("root").alias("node"), "root").distinct())
