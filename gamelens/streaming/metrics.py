"""The streaming metrics: each builds a windowed aggregate over a stream, and a
matching ``*_result`` turns the rows of closed windows into result rows.

Streams group by the whole window, whose end tells Spark when to drop it from the state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamelens.functions import normalise_category, ratio_half_up, usable_price, utc_date

LATENESS = "3 days"


def revenue_by_item(buys: DataFrame) -> DataFrame:
    """Hourly purchases and revenue per item; a re-sent purchase counts once."""
    once = buys.withWatermark("ts", LATENESS).dropDuplicatesWithinWatermark(["tx_id"])
    return (once.groupBy(F.window("ts", "1 hour"), "buy_id")
            .agg(F.count(F.lit(1)).alias("purchases"), F.sum(usable_price("price")).alias("revenue")))


def revenue_by_item_result(rows: DataFrame) -> DataFrame:
    return rows.select(F.col("window.start").alias("window_start"), "buy_id", "purchases",
                       F.coalesce("revenue", F.lit(0.0)).alias("revenue"))


def hit_ratio(clicks: DataFrame) -> DataFrame:
    """Daily clicks and hits per player; a re-sent click counts once."""
    once = (clicks.withWatermark("ts", LATENESS).dropDuplicatesWithinWatermark(["click_id"])
            .where(F.col("user_id").isNotNull()))
    return (once.groupBy("user_id", F.window("ts", "1 day"))
            .agg(F.count(F.lit(1)).alias("clicks"), F.count_if(F.col("is_hit") == 1).alias("hits")))


def hit_ratio_result(rows: DataFrame) -> DataFrame:
    return rows.select("user_id", utc_date("window.start").alias("day"), "clicks", "hits",
                       ratio_half_up("hits", "clicks", 4).alias("hit_ratio"))


def ad_clicks_windowed(ads: DataFrame) -> DataFrame:
    """Ad clicks per ten-minute window, normalised category and player.

    Keeping the player in the key makes the distinct clicker count exact: all
    players of a window close with it and are counted then. The state holds
    one row per window, category and player.
    """
    once = ads.withWatermark("ts", LATENESS).dropDuplicatesWithinWatermark(["tx_id"])
    clicks = once.select("ts", "user_id", normalise_category("ad_category").alias("category")) \
        .where(F.col("category").isNotNull())
    return (clicks.groupBy(F.window("ts", "10 minutes"), "category", "user_id")
            .agg(F.count(F.lit(1)).alias("ad_clicks")))


def ad_clicks_windowed_result(rows: DataFrame) -> DataFrame:
    return (rows.groupBy(F.col("window.start").alias("window_start"), "category")
            .agg(F.sum("ad_clicks").alias("ad_clicks"), F.count("user_id").alias("users")))


def chat_activity(items: DataFrame, chat_sessions: DataFrame) -> DataFrame:
    """Hourly messages per team and author (author may be null), from the
    message stream joined with the static room table.

    Only the hour of a message goes into the join: it takes less room in a shuffle
    than the exact time.
    """
    once = items.withWatermark("ts", LATENESS).dropDuplicatesWithinWatermark(["item_id"])
    rooms = chat_sessions.select("session_id", "team_id")
    hourly = (once.select("session_id", "user_id", F.window("ts", "1 hour"))
              .select("session_id", "user_id", F.window_time("window").alias("ts")))
    joined = hourly.join(rooms, "session_id")
    return (joined.groupBy(F.window("ts", "1 hour"), "team_id", "user_id")
            .agg(F.count(F.lit(1)).alias("messages")))


def chat_activity_result(rows: DataFrame) -> DataFrame:
    return (rows.groupBy(F.col("window.start").alias("window_start"), "team_id")
            .agg(F.sum("messages").alias("messages"), F.count("user_id").alias("authors")))


# Markers are kept in state per session and UTC day of this length.
SESSION_SLICE = "1 day"


def session_durations(sessions: DataFrame) -> DataFrame:
    """Per session: player, platform and the times of its start and end markers.

    Markers are grouped by session id and UTC day, so a session's state is
    dropped once the watermark passes the end of its day. A session that runs
    past midnight has a row for each day; the result merges them.
    """
    marked = sessions.withWatermark("ts", LATENESS)
    return (marked.groupBy("user_session_id", F.window("ts", SESSION_SLICE))
            .agg(F.min("user_id").alias("user_id"), F.min("platform").alias("platform"),
                 F.min(F.when(F.col("session_type") == "start", F.col("ts"))).alias("start_ts"),
                 F.min(F.when(F.col("session_type") == "end", F.col("ts"))).alias("end_ts")))


def session_durations_result(days: DataFrame) -> DataFrame:
    """One row per session, from the rows of its days."""
    out = days.groupBy("user_session_id").agg(
        F.min("user_id").alias("user_id"), F.min("platform").alias("platform"),
        F.min("start_ts").alias("start_ts"), F.min("end_ts").alias("end_ts"))
    return out.withColumn("duration_seconds", F.floor(
        (F.unix_micros("end_ts") - F.unix_micros("start_ts")) / 1_000_000).cast("bigint"))


# A marker up to and including seven days after the one before it belongs to the same spell of activity.
SILENCE = "7 days 1 microsecond"


def idle_players(sessions: DataFrame) -> DataFrame:
    """Players who fall silent: last_seen, and silent_at seven days later, once no earlier activity can arrive any more.

    A player's markers form a session window that closes after a week without one. Only
    the open spell of each player is kept in state; repeated markers fall into their spell.
    """
    marked = sessions.where("user_id is not null").withWatermark("ts", LATENESS)
    spells = marked.groupBy("user_id", F.session_window("ts", SILENCE)).agg(F.max("ts").alias("last_seen"))
    return spells.select("user_id", "last_seen", (F.col("last_seen") + F.expr("interval 168 hours")).alias("silent_at"))
