"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamelens.session import cut_lineage, release


def _relink(links: DataFrame, both_ways: bool) -> DataFrame:
    """Link every neighbour of a vertex to the smallest of them, the vertex included.

    With ``both_ways`` only larger neighbours move (they keep a way to the
    smallest); otherwise the smaller ones and the vertex itself do.
    """
    near = links.union(links.select("b", "a")).toDF("v", "n") if both_ways else links.toDF("v", "n")
    near = cut_lineage(near)
    least = cut_lineage(near.groupBy("v").agg(F.least(F.min("n"), F.col("v")).alias("m")))
    moved = near.join(least.hint("merge"), "v").where("n > v" if both_ways else "n != m").select(F.col("n").alias("a"), F.col("m").alias("b"))
    if not both_ways:
        moved = moved.union(least.select("v", "m"))
    new = cut_lineage(moved.where("a != b").distinct())
    release(near)
    release(least)
    return new


def connected_components(links: DataFrame) -> DataFrame:
    """vertex and component (its smallest vertex) for every vertex of ``links`` (a, b).

    Alternates between moving larger and smaller neighbours to the smallest
    vertex in reach, until each component is a star. Links stay in tables; a
    vertex with many links is summed up before it is shuffled. Joins are by merging,
    as a broadcast in every round would pass the vertices through the driver each time.
    """
    links = cut_lineage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .where("a != b").distinct())
    while True:
        halfway = _relink(links, True)
        new = _relink(halfway, False)
        release(halfway)
        # In stars no centre hangs from another vertex, and every vertex hangs from one centre.
        unfinished = (new.groupBy("a").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("a")
                      .union(new.select("b").join(new.select("a").hint("merge"), F.col("b") == F.col("a"), "left_semi")))
        release(links)
        links = new
        if unfinished.isEmpty():
            break
    return links.select(F.col("a").alias("vertex"), F.col("b").alias("component"))
