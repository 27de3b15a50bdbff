"""Team-level engagement across gameplay, purchases, ads and chat."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamelens.functions import usable_price
from gamelens.operators import dedup

_METRICS = ("game_clicks", "hits", "purchases", "revenue", "ad_clicks", "chat_messages")


def _row(key: str, **values) -> list:
    cols = [F.col(key)]
    for name in _METRICS:
        v = values.get(name)
        default = F.lit(None).cast("double") if name == "revenue" else F.lit(0).cast("bigint")
        cols.append((v if v is not None else default).alias(name))
    return cols


def messages_per_team(items: DataFrame, chat_sessions: DataFrame) -> DataFrame:
    """Messages per team, through the team that owns each message's room.

    Messages are counted per room first, so the join with the room table
    carries one row per room. A room listed twice counts its messages twice.
    """
    per_room = dedup.messages(items).groupBy("session_id").agg(F.count(F.lit(1)).alias("n"))
    return (per_room.join(chat_sessions.select("session_id", "team_id"), "session_id")
            .groupBy("team_id").agg(F.sum("n").alias("chat_messages")))


def team_engagement(teams: DataFrame, assignments: DataFrame, clicks: DataFrame, buys: DataFrame,
                    ads: DataFrame, chat_sessions: DataFrame, items: DataFrame) -> DataFrame:
    """One row per team in ``teams`` with members and activity totals (0 when none).

    Activity rows of all tables are stacked into one narrow table of
    per-team contributions and summed in a single aggregation; the hot team of
    an automated player is absorbed by the partial (map-side) aggregation.
    """
    one = F.lit(1).cast("bigint")
    frames = [
        dedup.game_clicks(clicks).select(*_row(
            "team_id", game_clicks=one,
            hits=F.when(F.col("is_hit") == 1, 1).otherwise(0).cast("bigint"))),
        dedup.purchases(buys).select(*_row("team_id", purchases=one, revenue=usable_price("price"))),
        dedup.ad_clicks(ads).select(*_row("team_id", ad_clicks=one)),
        messages_per_team(items, chat_sessions).select(*_row("team_id", chat_messages=F.col("chat_messages"))),
    ]
    activity = reduce(lambda a, b: a.unionByName(b), frames).groupBy("team_id").agg(
        *[F.sum(m).alias(m) for m in _METRICS])
    members = assignments.groupBy("team_id").agg(F.count_distinct("user_id").alias("members"))
    out = (teams.select("team_id").distinct()
           .join(members, "team_id", "left").join(activity, "team_id", "left"))
    return out.select(
        "team_id",
        F.coalesce("members", F.lit(0)).cast("bigint").alias("members"),
        *[F.coalesce(m, F.lit(0.0) if m == "revenue" else F.lit(0)).cast(
            "double" if m == "revenue" else "bigint").alias(m) for m in _METRICS])
