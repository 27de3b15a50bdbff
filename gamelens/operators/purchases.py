"""Purchase metrics over buy_clicks: counts, spend, pivots, timelines, revenue.

Every metric counts a purchase once per tx_id and, unless it says otherwise,
leaves out purchases without a player. Sums and means use usable prices only
(neither null nor NaN); a purchase without one still counts as a purchase.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamelens.functions import usable_price, utc_date, utc_month_start
from gamelens.operators import dedup
from gamelens.operators.ranking import top_n
from gamelens.session import cut_lineage


def player_purchases(buys: DataFrame) -> DataFrame:
    """Purchases once per tx_id that have a player."""
    return dedup.purchases(buys).where(F.col("user_id").isNotNull())


def purchases_per_day(buys: DataFrame, by_year: bool = False) -> DataFrame:
    """Purchases per UTC month and day of month; the year is ignored unless ``by_year``.

    Purchases without a player count too.
    """
    day = utc_date("ts")
    keys = [F.month(day).alias("month"), F.dayofmonth(day).alias("day")]
    if by_year:
        keys = [F.year(day).alias("year")] + keys
    return dedup.purchases(buys).groupBy(*keys).agg(F.count(F.lit(1)).alias("purchases"))


def purchases_per_user(buys: DataFrame) -> DataFrame:
    return player_purchases(buys).groupBy("user_id").agg(F.count(F.lit(1)).alias("purchases"))


def purchases_per_session(buys: DataFrame) -> DataFrame:
    return (player_purchases(buys).groupBy("user_id", "user_session_id")
            .agg(F.count(F.lit(1)).alias("purchases")))


def price_column_name(price: float) -> str:
    """Column name of a price in the spend pivot: 2.0 becomes price_2_0."""
    return "price_" + repr(float(price)).replace(".", "_")


def distinct_prices(buys: DataFrame) -> list[float]:
    """The usable prices present, ascending: a distributed distinct, of which the
    driver gets one value per column of the pivot."""
    rows = buys.select(usable_price("price").alias("p")).where(F.col("p").isNotNull()).distinct().collect()
    return sorted(r.p for r in rows)


def spend_by_price(buys: DataFrame, prices=None) -> DataFrame:
    """Spend per player and item, one column per price holding that price's sum.

    A cell is null, not zero, when the player bought the item at no such price.
    Pass ``prices`` to skip the job that discovers them. Each column is a
    conditional sum, so the whole pivot is one aggregation pass.
    """
    if prices is None:
        prices = distinct_prices(buys)
    p = usable_price("price")
    cols = [F.sum(F.when(p == F.lit(float(v)), p)).alias(price_column_name(v))
            for v in sorted(float(v) for v in prices)]
    grouped = player_purchases(buys).groupBy("user_id", "buy_id")
    if not cols:
        return grouped.agg(F.count(F.lit(1)).alias("_n")).drop("_n")
    return grouped.agg(*cols)


def spend_by_price_head(buys: DataFrame, n: int = 15, prices=None) -> DataFrame:
    """The first n rows of the spend pivot by player, then item."""
    return spend_by_price(buys, prices).orderBy("user_id", "buy_id").limit(n)


def purchase_timeline(buys: DataFrame, n: int = 15) -> DataFrame:
    """The first n purchases by player, session, time, item and transaction."""
    return (player_purchases(buys)
            .select("tx_id", "user_id", "user_session_id", "ts", "buy_id", "price")
            .orderBy("user_id", "user_session_id", "ts", "buy_id", "tx_id").limit(n))


def total_spent(buys: DataFrame) -> DataFrame:
    """Sum of usable prices per player with a purchase (0.0 when none is usable)."""
    return (player_purchases(buys).groupBy("user_id")
            .agg(F.coalesce(F.sum(usable_price("price")), F.lit(0.0)).alias("total_spent")))


def top_spenders(buys: DataFrame, n: int = 5) -> DataFrame:
    return top_n(total_spent(buys), "total_spent", "user_id", n)


def top_buyers(buys: DataFrame, n: int = 15) -> DataFrame:
    return top_n(purchases_per_user(buys), "purchases", "user_id", n)


def top_purchase_sessions(buys: DataFrame, n: int = 5) -> DataFrame:
    """Sessions with most purchases, sorted on count, player and session, all descending."""
    return (purchases_per_session(buys)
            .orderBy(F.col("purchases").desc(), F.col("user_id").desc(),
                     F.col("user_session_id").desc())
            .limit(n))


def spend_by_period(buys: DataFrame, period: str = "month") -> DataFrame:
    """Each player's spend per UTC calendar month (or year)."""
    if period == "month":
        start = utc_month_start("ts")
    elif period == "year":
        start = F.trunc(utc_date("ts"), "year")
    else:
        raise ValueError(f"period must be 'month' or 'year', not {period!r}")
    return (player_purchases(buys).groupBy("user_id", start.alias("period_start"))
            .agg(F.coalesce(F.sum(usable_price("price")), F.lit(0.0)).alias("total_spent")))


def purchase_frequency(buys: DataFrame) -> DataFrame:
    """Purchases, distinct UTC days with a purchase, and purchases per such day."""
    return (player_purchases(buys).groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("purchases"),
                 F.count_distinct(utc_date("ts")).alias("active_days"))
            .withColumn("per_active_day", F.col("purchases") / F.col("active_days")))


def revenue_by_item(buys: DataFrame) -> DataFrame:
    """Per item: purchases (with or without a player), distinct buyers and revenue."""
    return (dedup.purchases(buys).groupBy("buy_id")
            .agg(F.count(F.lit(1)).alias("purchases"),
                 F.count_distinct("user_id").alias("buyers"),
                 F.coalesce(F.sum(usable_price("price")), F.lit(0.0)).alias("revenue")))


def smallest_platform(platform="platform"):
    """Aggregate: the smallest non-null platform of a group.

    Taken as the minimum of the group's set of platforms, which Spark
    aggregates with hashing (a plain minimum of strings needs a sort); the set
    is bounded by the handful of platform values.
    """
    return F.array_min(F.collect_set(platform))


def session_platforms(sessions: DataFrame) -> DataFrame:
    """One row per game session with a platform: the smallest non-null one of its rows."""
    return (sessions.where(F.col("platform").isNotNull())
            .groupBy("user_session_id").agg(smallest_platform().alias("platform")))


def avg_price_by_platform(buys: DataFrame, sessions: DataFrame) -> DataFrame:
    """Purchases and mean usable price per device platform of the purchase's session.

    Purchases are first reduced to per-session partial sums, so the join with
    the session table carries one row per session, not one per purchase; both
    sides arrive hash-partitioned on the session id and join without a further
    exchange.
    """
    per_session = (dedup.purchases(buys).groupBy("user_session_id")
                   .agg(F.count(F.lit(1)).alias("n"),
                        F.sum(usable_price("price")).alias("s"),
                        F.count(usable_price("price")).alias("c")))
    joined = per_session.join(session_platforms(sessions), "user_session_id")
    return (joined.groupBy("platform")
            .agg(F.sum("n").alias("purchases"),
                 F.try_divide(F.sum("s"), F.sum("c")).alias("avg_price")))


def revenue_by_team_level(buys: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per team level of the game session: sessions, sessions with a purchase,
    purchases, revenue, distinct paying players and revenue per session.

    A session's level and player are the smallest over its marker rows. A
    purchase belongs to its session whether or not its own player column is
    set; purchases of sessions without markers have no level and are left out.
    Purchases are reduced to one row per session before the join, and both
    sides of the join are one row per session.
    """
    per_session = (dedup.purchases(buys).groupBy("user_session_id")
                   .agg(F.count(F.lit(1)).alias("n"), F.sum(usable_price("price")).alias("s")))
    levels = (sessions.groupBy("user_session_id")
              .agg(F.min("team_level").alias("team_level"), F.min("user_id").alias("user_id")))
    joined = levels.join(per_session, "user_session_id", "left")
    out = joined.groupBy("team_level").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count("n").alias("paying_sessions"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("purchases"),
        F.coalesce(F.sum("s"), F.lit(0.0)).alias("revenue"),
        F.count_distinct(F.when(F.col("n").isNotNull(), F.col("user_id"))).alias("buyers"))
    return out.withColumn("revenue_per_session", F.col("revenue") / F.col("sessions"))


def items_bought_together(buys: DataFrame) -> DataFrame:
    """Pairs of items bought by the same players: how many, and how much more often than by chance.

    Players with the same set of items are counted first, so the pairs of a
    set are listed once, however many players share it.
    """
    baskets = cut_lineage(
        buys.where("user_id is not null and buy_id is not null").groupBy("user_id")
        .agg(F.array_sort(F.collect_set("buy_id")).alias("items"))
        .groupBy("items").agg(F.count(F.lit(1)).alias("players")))
    buyers = cut_lineage(baskets.select(F.explode("items").alias("item"), "players")
                         .groupBy("item").agg(F.sum("players").alias("buyers")))
    pairs = (baskets.select(F.posexplode("items").alias("at", "item_a"), "items", "players")
             .select("item_a", F.explode(F.expr("slice(items, at + 2, size(items))")).alias("item_b"), "players")
             .groupBy("item_a", "item_b").agg(F.sum("players").alias("players")))
    total = baskets.agg(F.sum("players")).scalar()
    return (pairs.join(buyers.toDF("item_a", "buyers_a"), "item_a").join(buyers.toDF("item_b", "buyers_b"), "item_b")
            .select("item_a", "item_b", "players", (F.col("players") / total).alias("support"),
                    (F.col("players") / F.col("buyers_a")).alias("confidence_a_to_b"),
                    (F.col("players") / F.col("buyers_b")).alias("confidence_b_to_a"),
                    (F.col("players") / F.col("buyers_a") * total / F.col("buyers_b")).alias("lift")))
