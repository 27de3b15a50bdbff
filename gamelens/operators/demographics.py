"""Player demographics: age at sign-up and continent of the country code."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamelens.functions import age_years, normalise_country, usable_price
from gamelens.functions.geo import continent_lookup
from gamelens.operators import dedup
from gamelens.operators.purchases import player_purchases


def user_age(users: DataFrame) -> DataFrame:
    """Age in whole years (half up) at the sign-up timestamp; users without dob left out."""
    return (dedup.users(users).where(F.col("dob").isNotNull())
            .select("user_id", age_years("ts", "dob").alias("age")))


def with_continent(users: DataFrame, lookup: DataFrame | None = None, keep_unmapped: bool = False) -> DataFrame:
    """Attach country (trimmed, upper-case), continent_code and continent.

    The country table (by default the ISO 3166-1 assignment, about 250 rows)
    is broadcast to a hash join with the players. A caller's ``lookup``
    (country, continent_code, continent) replaces it; how to join it is left to
    the planner.
    Unmapped users are dropped unless ``keep_unmapped``.
    """
    base = dedup.users(users, ["country"]).select("user_id", normalise_country("country").alias("country"))
    if lookup is None:
        table = F.broadcast(continent_lookup(users.sparkSession))
    else:
        table = lookup.select("country", "continent_code", "continent")
    how = "left" if keep_unmapped else "inner"
    return base.join(table, "country", how).select("user_id", "country", "continent_code", "continent")


def users_per_continent(users: DataFrame) -> DataFrame:
    return with_continent(users).groupBy("continent").agg(F.count(F.lit(1)).alias("n_users"))


def continent_coverage(users: DataFrame) -> DataFrame:
    """n_users, and how many of them map to a continent and how many do not."""
    mapped = with_continent(users, keep_unmapped=True)
    return (mapped.agg(F.count(F.lit(1)).alias("n_users"),
                       F.count("continent_code").alias("n_mapped"))
            .withColumn("n_unmapped", F.col("n_users") - F.col("n_mapped")))


def revenue_by_continent(users: DataFrame, buys: DataFrame) -> DataFrame:
    """Buyers, purchases and revenue per continent of the buyer.

    Purchases are reduced to one row per buyer before the join, so the join
    matches one row per user on each side.
    """
    per_user = (player_purchases(buys).groupBy("user_id")
                .agg(F.count(F.lit(1)).alias("purchases"),
                     F.sum(usable_price("price")).alias("revenue")))
    joined = per_user.join(with_continent(users), "user_id")
    return (joined.groupBy("continent")
            .agg(F.count(F.lit(1)).alias("buyers"), F.sum("purchases").alias("purchases"),
                 F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue")))
