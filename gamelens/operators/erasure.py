"""Removal of players from all tables, as privacy rules demand."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamelens.session import cut_lineage

CLICK_TABLES = ("game_clicks", "buy_clicks", "ad_clicks")
PLAYER_TABLES = ("users", "team_assignments", "user_sessions", *CLICK_TABLES, "chat_items")
ERASED_TABLES = (*PLAYER_TABLES, "chat_sessions", "chat_responses")


def _clicks_without(clicks: DataFrame, players: DataFrame, sessions: DataFrame) -> DataFrame:
    """Clicks of nobody in ``players``; a click without a player belongs to that of its session.

    Both rules are one join, so that the largest tables are read and moved once.
    """
    gone = (players.select(F.lit(False).alias("_by_session"), F.col("user_id").alias("_owner"))
            .union(sessions.select(F.lit(True), "user_session_id")))
    return (clicks.withColumn("_by_session", F.col("user_id").isNull())
            .withColumn("_owner", F.coalesce("user_id", "user_session_id"))
            .join(gone, ["_by_session", "_owner"], "left_anti").select(*clicks.columns))


def erase_players(tables: dict[str, DataFrame], players: DataFrame) -> dict[str, DataFrame]:
    """The nine tables that hold players or their messages, without the ``user_id`` values of ``players``.

    Rows of these players go, and so do clicks without a player in one of their
    sessions, and replies from or to their messages. Chat rooms belong to teams: they
    stay, without their creator. All other rows stay as they are, repeated ones too.
    """
    # Written, so that the planner knows the size of each list, and can split a busy player's rows.
    players = cut_lineage(players.where("user_id is not null").select("user_id").distinct())
    owned = lambda name, key: cut_lineage(tables[name].join(players, "user_id", "left_semi").select(key).distinct())
    sessions, messages = owned("user_sessions", "user_session_id"), owned("chat_items", "item_id")
    left = {name: tables[name].join(players, "user_id", "left_anti").select(*tables[name].columns)
            for name in PLAYER_TABLES if name not in CLICK_TABLES}
    left |= {name: _clicks_without(tables[name], players, sessions) for name in CLICK_TABLES}
    rooms = tables["chat_sessions"]
    creator = F.when(F.col("_gone").isNull(), F.col("user_id")).alias("user_id")
    left["chat_sessions"] = (rooms.join(players.select(F.col("user_id").alias("_gone")), F.col("user_id") == F.col("_gone"), "left")
                             .select(*[creator if c == "user_id" else c for c in rooms.columns]))
    replies = tables["chat_responses"]
    for column in ("item_id", "parent_item_id"):
        replies = replies.join(messages.select(F.col("item_id").alias(column)), column, "left_anti")
    left["chat_responses"] = replies.select(*tables["chat_responses"].columns)
    return left
