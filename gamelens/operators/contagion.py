"""Whether buying spreads between players who talk to each other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamelens.operators.graph import interaction_edges
from gamelens.session import cut_lineage


def buying_through_chat(responses: DataFrame, items: DataFrame, buys: DataFrame, cut: str) -> DataFrame:
    """partners, buying_partners, players, new_buyers and share: who starts to buy, by the partners who already do.

    Two players are partners when one replied to the other before the UTC time
    ``cut``. Counted are players with a partner who had not bought by then; new
    buyers are those of them who bought later. ``share`` is new_buyers / players.
    """
    moment = F.lit(f"{cut}Z").cast("timestamp")
    edges = interaction_edges(responses.where(F.col("ts") < moment), items).where("src <> dst")
    links = edges.select(F.inline(F.array(
        F.struct(F.col("src").alias("user_id"), F.col("dst").alias("partner")),
        F.struct(F.col("dst").alias("user_id"), F.col("src").alias("partner"))))).distinct()
    # Written, so that the links of a player with very many partners can be split over tasks.
    buyers = cut_lineage(buys.where("user_id is not null and ts is not null").groupBy("user_id").agg(
        (F.min("ts") < moment).alias("early"), (F.max("ts") >= moment).alias("late")))
    partners = links.join(buyers.select(F.col("user_id").alias("partner"), "early"), "partner", "left")
    players = partners.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("partners"), F.count_if("early").alias("buying_partners"))
    return (players.join(buyers, "user_id", "left").where("early is null or not early")
            .groupBy("partners", "buying_partners").agg(F.count(F.lit(1)).alias("players"), F.count_if("late").alias("new_buyers"))
            .withColumn("share", F.col("new_buyers") / F.col("players")))
