"""Dashboard figures: daily KPIs, weekly cohort retention, time to first purchase, the wide
per-player profile, hot-key shares."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamelens.functions import age_years, normalise_country, usable_price, utc_date, utc_week_start
from gamelens.operators import dedup
from gamelens.operators.purchases import player_purchases
from gamelens.operators.sessions import whole_seconds_between

_DAILY = ("active_users", "sessions", "purchases", "revenue", "ad_clicks", "chat_messages")


def _daily_row(**values) -> list:
    cols = [F.col("day")]
    for name in _DAILY:
        v = values.get(name)
        default = F.lit(None).cast("double") if name == "revenue" else F.lit(0).cast("bigint")
        cols.append((v if v is not None else default).alias(name))
    return cols


def daily_kpis(clicks: DataFrame, sessions: DataFrame, buys: DataFrame, ads: DataFrame,
               items: DataFrame) -> DataFrame:
    """Per UTC day: active players, sessions started, purchases, revenue, ad clicks, messages.

    Distinct counts need no deduplication (a copy adds no new value). Each
    table is reduced to per-day figures first; the per-day rows are stacked
    and summed, so no join is needed and every missing figure is 0.
    """
    day = utc_date("ts").alias("day")
    active = (clicks.where(F.col("user_id").isNotNull()).groupBy(day)
              .agg(F.count_distinct("user_id").alias("v")))
    started = (sessions.where(F.col("session_type") == "start").groupBy(day)
               .agg(F.count_distinct("user_session_id").alias("v")))
    bought = (dedup.purchases(buys).groupBy(day)
              .agg(F.count(F.lit(1)).alias("v"), F.sum(usable_price("price")).alias("r")))
    adc = dedup.ad_clicks(ads).groupBy(day).agg(F.count(F.lit(1)).alias("v"))
    chat = dedup.messages(items).groupBy(day).agg(F.count(F.lit(1)).alias("v"))
    frames = [
        active.select(*_daily_row(active_users=F.col("v"))),
        started.select(*_daily_row(sessions=F.col("v"))),
        bought.select(*_daily_row(purchases=F.col("v"), revenue=F.col("r"))),
        adc.select(*_daily_row(ad_clicks=F.col("v"))),
        chat.select(*_daily_row(chat_messages=F.col("v"))),
    ]
    out = reduce(lambda a, b: a.unionByName(b), frames).groupBy("day").agg(
        *[F.sum(m).alias(m) for m in _DAILY])
    return out.select("day", *[
        (F.coalesce(F.col(m), F.lit(0.0)) if m == "revenue" else F.col(m).cast("bigint")).alias(m)
        for m in _DAILY])


def time_to_first_purchase(users: DataFrame, buys: DataFrame) -> DataFrame:
    """user_id, signup_ts, first_purchase_ts, seconds_to_first_purchase,
    days_to_first_purchase, purchases: for every player with a user row and a purchase.

    The delay is in whole seconds (and whole days, rounded down) from sign-up
    to the earliest purchase; a purchase stamped before the sign-up gives a
    negative delay, kept as it is. Purchases are reduced to one row per player
    (a partial minimum and count) before the join with the sign-ups.
    """
    first = (player_purchases(buys).groupBy("user_id")
             .agg(F.min("ts").alias("first_purchase_ts"), F.count(F.lit(1)).alias("purchases")))
    signed = dedup.users(users.select("user_id", "ts")).select("user_id", F.col("ts").alias("signup_ts"))
    seconds = whole_seconds_between("signup_ts", "first_purchase_ts")
    return (signed.join(first, "user_id")
            .select("user_id", "signup_ts", "first_purchase_ts", seconds.alias("seconds_to_first_purchase"),
                    F.floor(seconds / 86_400).cast("bigint").alias("days_to_first_purchase"), "purchases"))


def weekly_retention(users: DataFrame, sessions: DataFrame) -> DataFrame:
    """cohort_week, week_offset, cohort_players, active_players, retention.

    A cohort is the players who signed up in one UTC week (weeks start on
    Monday). A player is active in a week when one of their game sessions
    starts in it; week_offset counts whole weeks from the sign-up week (0 is
    the sign-up week itself, activity before the sign-up week is left out).
    Each cohort gets a row for every offset with at least one active player;
    retention is active_players / cohort_players.

    Activity is first reduced to distinct (player, week) pairs, a hash
    aggregation whose partial step absorbs a player with very many sessions;
    the join with the one-row-per-player sign-ups then carries at most one row
    per player and week. The sign-ups are deduplicated on user_id, so they are
    already partitioned for that join. Cohort sizes are one row per week.
    """
    signed = dedup.users(users.select("user_id", "ts")).select("user_id", utc_week_start("ts").alias("cohort_week"))
    active = (sessions.where(F.col("session_type") == "start")
              .select("user_id", utc_week_start("ts").alias("week")).distinct())
    offset = (F.datediff("week", "cohort_week") / 7).cast("int")
    per_offset = (active.join(signed, "user_id")
                  .where(F.col("week") >= F.col("cohort_week"))
                  .groupBy("cohort_week", offset.alias("week_offset"))
                  .agg(F.count(F.lit(1)).alias("active_players")))
    sizes = signed.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_players"))
    return (per_offset.join(sizes, "cohort_week")
            .select("cohort_week", "week_offset", "cohort_players", "active_players",
                    (F.col("active_players") / F.col("cohort_players")).alias("retention")))


def main_platform(sessions: DataFrame) -> DataFrame:
    """Per player, the platform of most of their distinct sessions (ties to the smallest).

    Sessions are first counted per player and platform (a hash aggregation
    that reduces a player with very many sessions map-side); the best of a
    player's few platform counts is then the minimum of (-sessions, platform).
    The list collected per player holds one entry per platform value, so its
    size is bounded by the number of platforms, whatever the player's activity.
    """
    per_platform = (sessions.where(F.col("platform").isNotNull())
                    .groupBy("user_id", "platform")
                    .agg(F.count_distinct("user_session_id").alias("n")))
    return (per_platform.groupBy("user_id")
            .agg(F.array_min(F.collect_list(
                F.struct((-F.col("n")).alias("neg_n"), F.col("platform").alias("platform")))).alias("best"))
            .select("user_id", F.col("best.platform").alias("platform")))


_PLAYER = ("purchases", "total_spent", "ad_clicks", "game_clicks", "hits", "chat_messages")


def _player_row(**values) -> list:
    cols = [F.col("user_id")]
    for name in _PLAYER:
        v = values.get(name)
        default = F.lit(None).cast("double") if name == "total_spent" else F.lit(0).cast("bigint")
        cols.append((v if v is not None else default).alias(name))
    return cols


def player_activity(clicks: DataFrame, buys: DataFrame, ads: DataFrame, items: DataFrame) -> DataFrame:
    """Per player: purchases, spend, ad clicks, game clicks, hits and messages, in one aggregation."""
    one = F.lit(1).cast("bigint")
    frames = [
        dedup.purchases(buys).select(*_player_row(purchases=one, total_spent=usable_price("price"))),
        dedup.ad_clicks(ads).select(*_player_row(ad_clicks=one)),
        dedup.game_clicks(clicks).select(*_player_row(
            game_clicks=one, hits=F.when(F.col("is_hit") == 1, 1).otherwise(0).cast("bigint"))),
        dedup.messages(items).select(*_player_row(chat_messages=one)),
    ]
    return (reduce(lambda a, b: a.unionByName(b), frames).where(F.col("user_id").isNotNull())
            .groupBy("user_id").agg(*[F.sum(m).alias(m) for m in _PLAYER]))


def user_activity_profile(users: DataFrame, sessions: DataFrame, clicks: DataFrame, buys: DataFrame,
                          ads: DataFrame, items: DataFrame) -> DataFrame:
    """One wide row per player in ``users``; activity counts and spend are 0 when none."""
    base = dedup.users(users, ["ts", "dob", "country"]).select(
        "user_id",
        F.when(F.col("dob").isNotNull(), age_years("ts", "dob")).alias("age"),
        normalise_country("country").alias("country"))
    out = (base.join(main_platform(sessions), "user_id", "left")
           .join(player_activity(clicks, buys, ads, items), "user_id", "left"))
    return out.select(
        "user_id", "age", "country", "platform",
        *[(F.coalesce(F.col(m), F.lit(0.0)) if m == "total_spent"
           else F.coalesce(F.col(m), F.lit(0)).cast("bigint")).alias(m) for m in _PLAYER])


def hot_key_share(df: DataFrame, id_col: str, table_name: str) -> DataFrame:
    """The player holding most rows of a table (once per id), and their share of all rows."""
    per_user = dedup.once_per_id(df, id_col).groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    top = F.min(F.when(F.col("user_id").isNotNull(),
                       F.struct((-F.col("n")).alias("neg_n"), F.col("user_id").alias("user_id"))))
    return (per_user.agg(top.alias("top"), F.sum("n").alias("n_rows"))
            .select(F.lit(table_name).alias("table_name"),
                    F.col("top.user_id").alias("top_user_id"),
                    (-F.col("top.neg_n")).alias("top_rows"),
                    F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
                    F.try_divide((-F.col("top.neg_n")).cast("double"), F.col("n_rows")).alias("share")))


def hot_key_report(clicks: DataFrame, buys: DataFrame, ads: DataFrame, items: DataFrame) -> DataFrame:
    frames = [hot_key_share(clicks, "click_id", "game_clicks"), hot_key_share(buys, "tx_id", "buy_clicks"),
              hot_key_share(ads, "tx_id", "ad_clicks"), hot_key_share(items, "item_id", "chat_items")]
    return reduce(lambda a, b: a.unionByName(b), frames)
