"""Influence of players in the chat: PageRank over the interaction graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamelens.session import cut_lineage

# Steps planned as one job; their result is written.
STEPS = 5


def player_influence(interactions: DataFrame, damping: float = 0.85, tolerance: float = 2e-5) -> DataFrame:
    """user_id, influence: high for players to whom influential players reply. It sums to 1.

    Parallel edges are merged into one with a weight, so two players meet once
    per step. Players who reply to nobody spread their influence evenly, just
    as the part outside the damping is spread; so both are left to the division
    by the total at the end. Scores start where they end in an even graph, and
    every step shrinks the error by ``damping`` or more. It ends when no score
    changes by more than ``tolerance`` of itself in five steps.
    """
    links = cut_lineage(interactions.where("src <> dst").groupBy("src", "dst").agg(F.count(F.lit(1)).alias("links")))
    leaving = links.groupBy("src").agg(F.sum("links").alias("n_out"))
    edges = cut_lineage(links.join(leaving, "src")
                        .select("src", "dst", (damping * F.col("links") / F.col("n_out")).alias("share")))
    scores = cut_lineage(edges.select(F.explode(F.array("src", "dst")).alias("user_id")).distinct()
                         .select("user_id", F.lit(1 / (1 - damping)).alias("score")))
    change = 1.0
    while change > tolerance:
        now = scores
        for _ in range(STEPS):
            passed = edges.join(now, edges["src"] == now["user_id"]).select(
                F.col("dst").alias("user_id"), (F.col("score") * F.col("share")).alias("gain"),
                F.lit(None).cast("double").alias("before"))
            now = (passed.union(scores.select("user_id", F.lit(1.0), "score")).groupBy("user_id")
                   .agg(F.sum("gain").alias("score"), F.max("before").alias("before")))
        scores = cut_lineage(now, replaces=scores)
        change = scores.agg(F.max(F.abs(F.col("score") / F.col("before") - 1))).first()[0] or 0.0
    return scores.select("user_id", (F.col("score") / scores.agg(F.sum("score")).scalar()).alias("influence"))
