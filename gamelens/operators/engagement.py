"""Ad and gameplay engagement: ad clicks per player and session, hit ratios."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gamelens.functions import normalise_category, ratio_half_up, usable_price
from gamelens.operators import dedup
from gamelens.operators.purchases import session_platforms
from gamelens.operators.ranking import top_n
from gamelens.session import cut_lineage


def ad_clicks_per_user(ads: DataFrame) -> DataFrame:
    return dedup.ad_clicks(ads).groupBy("user_id").agg(F.count(F.lit(1)).alias("ad_clicks"))


def ad_clicks_per_session(ads: DataFrame) -> DataFrame:
    """Ad clicks grouped by the session id alone."""
    return (dedup.ad_clicks(ads).groupBy("user_session_id")
            .agg(F.count(F.lit(1)).alias("ad_clicks")))


def top_ad_clickers(ads: DataFrame, n: int = 5) -> DataFrame:
    return top_n(ad_clicks_per_user(ads).where(F.col("user_id").isNotNull()),
                 "ad_clicks", "user_id", n)


def top_ad_sessions(ads: DataFrame, n: int = 15) -> DataFrame:
    return top_n(ad_clicks_per_session(ads), "ad_clicks", "user_session_id", n)


def _hit_counts(clicks: DataFrame, *keys) -> DataFrame:
    return (clicks.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("clicks"),
                 F.count_if(F.col("is_hit") == 1).alias("hits"))
            .withColumn("hit_ratio", ratio_half_up("hits", "clicks", 4)))


def hit_ratio(clicks: DataFrame) -> DataFrame:
    """Per player: clicks (a null hit flag still counts), hits, and hits / clicks
    rounded half up to four decimals. One aggregation computes all three."""
    once = dedup.game_clicks(clicks).where(F.col("user_id").isNotNull())
    return _hit_counts(once, "user_id")


def hit_ratio_by_level(clicks: DataFrame) -> DataFrame:
    """Clicks, hits and hit ratio per team level, over all clicks."""
    return _hit_counts(dedup.game_clicks(clicks), "team_level")


def ad_category_by_platform(ads: DataFrame, sessions: DataFrame) -> DataFrame:
    """Ad clicks and distinct clickers per session platform and normalised ad category."""
    clicks = (dedup.ad_clicks(ads, ["user_session_id", "user_id", "ad_category"])
              .select("user_session_id", "user_id", normalise_category("ad_category").alias("category"))
              .where(F.col("category").isNotNull()))
    # Both sides are written, so that a session with very many clicks can be split.
    joined = cut_lineage(clicks).join(cut_lineage(session_platforms(sessions)), "user_session_id")
    return (joined.groupBy("platform", "category")
            .agg(F.count(F.lit(1)).alias("ad_clicks"), F.count_distinct("user_id").alias("users")))


def ad_to_purchase_sessions(ads: DataFrame, buys: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per platform: sessions, sessions with an ad click, those of them with a
    purchase, and the purchase rate of sessions with and without an ad click.

    Each session's two flags come from one aggregation over the stacked
    session ids of both tables (a distinct set needs no deduplication of
    copies), matched to the session platforms.
    """
    flags = (ads.select("user_session_id", F.lit(1).alias("ad"), F.lit(0).alias("buy"))
             .unionByName(buys.select("user_session_id", F.lit(0).alias("ad"), F.lit(1).alias("buy")))
             .groupBy("user_session_id").agg(F.max("ad").alias("ad"), F.max("buy").alias("buy")))
    per_session = session_platforms(sessions).join(flags, "user_session_id", "left") \
        .select("platform", F.coalesce("ad", F.lit(0)).alias("ad"), F.coalesce("buy", F.lit(0)).alias("buy"))
    out = per_session.groupBy("platform").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("ad") == 1).alias("ad_sessions"),
        F.count_if((F.col("ad") == 1) & (F.col("buy") == 1)).alias("ad_sessions_with_purchase"),
        F.count_if(F.col("ad") == 0).alias("other_sessions"),
        F.count_if((F.col("ad") == 0) & (F.col("buy") == 1)).alias("other_sessions_with_purchase"))
    return out.select(
        "platform", "sessions", "ad_sessions", "ad_sessions_with_purchase",
        F.try_divide(F.col("ad_sessions_with_purchase").cast("double"), F.col("ad_sessions"))
        .alias("purchase_rate_with_ad"),
        F.try_divide(F.col("other_sessions_with_purchase").cast("double"), F.col("other_sessions"))
        .alias("purchase_rate_without_ad"))


def spend_after_ad_click(buys: DataFrame, ads: DataFrame, minutes: int = 10) -> DataFrame:
    """Per player, purchases and spend within ``minutes`` after an ad click, and all others.

    Time is cut into windows of that length. A purchase follows an ad if the
    first ad click of its window isn't later, or the last one of the window
    before is recent enough. So a player's ad clicks are first summed up to one
    row per window, and no click is paired with every purchase.
    """
    length = minutes * 60_000_000
    window = F.floor(F.unix_micros("ts") / length)
    clicks = ads.where("user_id is not null").select("user_id", window.alias("window"), F.unix_micros("ts").alias("at"))
    near = (clicks.groupBy("user_id", "window").agg(F.min("at").alias("first"), F.max("at").alias("last"))
            .select("user_id", F.inline(F.array(
                F.struct("window", "first", F.lit(None).cast("bigint").alias("last")),
                F.struct((F.col("window") + 1).alias("window"), F.lit(None).cast("bigint").alias("first"), "last"))))
            .groupBy("user_id", "window").agg(F.min("first").alias("first"), F.max("last").alias("last")))
    bought = (dedup.purchases(buys, ["user_id", "ts", "price"]).where("user_id is not null")
              .select("user_id", window.alias("window"), F.unix_micros("ts").alias("at"), usable_price("price").alias("price")))
    follows = F.coalesce(F.col("first") <= F.col("at"), F.lit(False)) | F.coalesce(
        F.col("last") >= F.col("at") - length, F.lit(False))
    spend = lambda on: F.coalesce(F.sum(F.when(on, F.col("price"))), F.lit(0.0))
    return (cut_lineage(bought).join(cut_lineage(near), ["user_id", "window"], "left").withColumn("follows", follows)
            .groupBy("user_id").agg(
                F.count_if("follows").alias("purchases_after_ad"), spend(F.col("follows")).alias("spend_after_ad"),
                F.count_if(~F.col("follows")).alias("other_purchases"), spend(~F.col("follows")).alias("other_spend")))


def ad_revenue_attribution(buys: DataFrame, ads: DataFrame) -> DataFrame:
    """Per ad category: its ad clicks, and the purchases and revenue credited to them.

    A purchase goes to the last ad click before it in its session, or at the
    same time. Sessions are cut into hours: the last click is looked up within
    the purchase's hour, and else among one row per earlier hour. So a session
    with very many clicks is spread over tasks.
    """
    hour = F.date_trunc("hour", "ts").alias("hour")
    clicks = dedup.ad_clicks(ads, ["user_session_id", "ts", "ad_category"]).select(
        "user_session_id", hour, "ts",
        F.struct("ts", "tx_id", normalise_category("ad_category").alias("category")).alias("ad"),
        F.lit(None).cast("double").alias("price"))
    bought = dedup.purchases(buys, ["user_session_id", "ts", "price"]).select(
        "user_session_id", hour, "ts", F.lit(None).cast(clicks.schema["ad"].dataType).alias("ad"),
        usable_price("price").alias("price"))
    events = cut_lineage(clicks.withColumn("is_purchase", F.lit(False)).union(bought.withColumn("is_purchase", F.lit(True))))
    earlier_hours = Window.partitionBy("user_session_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = cut_lineage(events.groupBy("user_session_id", "hour").agg(F.max("ad").alias("ad"))
                          .select("user_session_id", "hour", F.max("ad").over(earlier_hours).alias("carried")))
    # The default frame ends with all rows of the same time.
    so_far = Window.partitionBy("user_session_id", "hour").orderBy("ts")
    credited = (events.withColumn("ad", F.max("ad").over(so_far)).where("is_purchase")
                .join(carried, ["user_session_id", "hour"], "left")
                .groupBy(F.coalesce("ad", "carried")["category"].alias("category"))
                .agg(F.count(F.lit(1)).alias("purchases"), F.sum("price").alias("revenue")))
    return (events.where("not is_purchase and ad.category is not null").groupBy(F.col("ad.category").alias("category"))
            .agg(F.count(F.lit(1)).alias("ad_clicks")).join(credited, "category", "left")
            .select("category", "ad_clicks", F.coalesce("purchases", F.lit(0)).alias("purchases"),
                    F.coalesce("revenue", F.lit(0.0)).alias("revenue")))
