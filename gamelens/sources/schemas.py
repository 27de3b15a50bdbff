"""Declared schemas of the raw tables, as the event collectors deliver them.

Declaring the schema avoids an inference pass over the data and pins the
types that every job relies on. All columns are nullable: the collectors
deliver at-least-once and do not validate.
"""

from __future__ import annotations

from pyspark.sql.types import (DateType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, StructType] = {
    "users": _schema(("user_id", LongType()), ("ts", TimestampType()), ("nick", StringType()),
                     ("twitter", StringType()), ("dob", DateType()), ("country", StringType())),
    "teams": _schema(("team_id", LongType()), ("name", StringType()), ("created_ts", TimestampType()),
                     ("end_ts", TimestampType()), ("strength", DoubleType()),
                     ("current_level", IntegerType())),
    "team_assignments": _schema(("assignment_id", LongType()), ("ts", TimestampType()),
                                ("team_id", LongType()), ("user_id", LongType())),
    "user_sessions": _schema(("user_session_id", LongType()), ("ts", TimestampType()),
                             ("user_id", LongType()), ("team_id", LongType()),
                             ("assignment_id", LongType()), ("session_type", StringType()),
                             ("team_level", IntegerType()), ("platform", StringType())),
    "level_events": _schema(("event_id", LongType()), ("ts", TimestampType()), ("team_id", LongType()),
                            ("team_level", IntegerType()), ("event_type", StringType())),
    "game_clicks": _schema(("click_id", LongType()), ("ts", TimestampType()), ("user_id", LongType()),
                           ("user_session_id", LongType()), ("is_hit", IntegerType()),
                           ("team_id", LongType()), ("team_level", IntegerType())),
    "buy_clicks": _schema(("tx_id", LongType()), ("ts", TimestampType()), ("user_session_id", LongType()),
                          ("team_id", LongType()), ("user_id", LongType()), ("buy_id", LongType()),
                          ("price", DoubleType())),
    "ad_clicks": _schema(("tx_id", LongType()), ("ts", TimestampType()), ("user_session_id", LongType()),
                         ("team_id", LongType()), ("user_id", LongType()), ("ad_id", LongType()),
                         ("ad_category", StringType())),
    "chat_sessions": _schema(("session_id", LongType()), ("team_id", LongType()), ("user_id", LongType()),
                             ("ts", TimestampType()), ("end_ts", TimestampType())),
    "chat_items": _schema(("item_id", LongType()), ("session_id", LongType()), ("user_id", LongType()),
                          ("ts", TimestampType())),
    "chat_responses": _schema(("item_id", LongType()), ("parent_item_id", LongType()),
                              ("ts", TimestampType())),
}

# The eight tables of the game itself, and the three of its team chat.
GAME_TABLES = ("users", "teams", "team_assignments", "user_sessions", "level_events",
               "game_clicks", "buy_clicks", "ad_clicks")
CHAT_TABLES = ("chat_sessions", "chat_items", "chat_responses")
ALL_TABLES = GAME_TABLES + CHAT_TABLES

# The column that identifies a row; rows sharing it are re-sent copies
# (for user_sessions, a session has one start and one end row).
ID_COLUMNS: dict[str, tuple[str, ...]] = {
    "users": ("user_id",),
    "teams": ("team_id",),
    "team_assignments": ("assignment_id",),
    "user_sessions": ("user_session_id", "session_type"),
    "level_events": ("event_id",),
    "game_clicks": ("click_id",),
    "buy_clicks": ("tx_id",),
    "ad_clicks": ("tx_id",),
    "chat_sessions": ("session_id",),
    "chat_items": ("item_id",),
    "chat_responses": ("item_id",),
}
