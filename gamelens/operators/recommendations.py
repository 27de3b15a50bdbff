"""Ads that players are likely to click, learnt from which players clicked which ads."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gamelens.operators import dedup
from gamelens.session import cut_lineage

SHORT = (-(1 << 31), (1 << 31) - 1)  # the ids that a model can hold


def click_counts(ads: DataFrame) -> DataFrame:
    """user_id, ad_id and clicks, a re-sent click counted once."""
    return dedup.ad_clicks(ads, ["user_id", "ad_id"]).groupBy("user_id", "ad_id").agg(F.count(F.lit(1)).alias("clicks"))


def _places(ids: DataFrame) -> DataFrame:
    """id and number: the place of each distinct id in their order, from 0."""
    rows = cut_lineage(ids.orderBy("id").select("id", F.monotonically_increasing_id().alias("at")))
    # The upper bits of ``at`` name the part of the sorted table, the lower 33 the row in it.
    rows = rows.select("id", F.shiftright("at", 33).alias("part"), F.col("at").bitwiseAND((1 << 33) - 1).alias("row"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("part").agg(F.count(F.lit(1)).alias("n")).select(
        "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return rows.join(parts, "part").select("id", (F.col("before") + F.col("row")).alias("number"))


def shorten_ids(clicks: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """The clicks with ids that fit 32 bits, and per renumbered column the table of its ids and numbers.

    A column whose ids all fit stays as it is.
    """
    numbers = {}
    for column in ("user_id", "ad_id"):
        if not clicks.where(~F.col(column).between(*SHORT)).isEmpty():
            numbers[column] = cut_lineage(_places(clicks.select(F.col(column).alias("id")).distinct()))
            clicks = (clicks.join(numbers[column].withColumnRenamed("id", column), column)
                      .withColumn(column, F.col("number")).drop("number"))
    return (cut_lineage(clicks) if numbers else clicks), numbers


def restore_ids(found: DataFrame, numbers: dict[str, DataFrame]) -> DataFrame:
    """Rows with the ids that ``shorten_ids`` numbered in place of their numbers."""
    columns = found.columns
    for column, ids in numbers.items():
        found = found.join(ids.withColumnRenamed("number", column), column).withColumn(column, F.col("id")).drop("id")
    return found.select(*columns)


def fit_preferences(clicks: DataFrame, rank: int = 16, seed: int = 1) -> ALSModel:
    """Factors of players and ads by alternating least squares on implicit feedback.

    A click is a sign of interest, its number of repeats how sure that is. Ids must fit 32 bits (see ``shorten_ids``).
    """
    return ALS(userCol="user_id", itemCol="ad_id", ratingCol="clicks", implicitPrefs=True, rank=rank, regParam=0.1,
               alpha=5.0, seed=seed, coldStartStrategy="drop").fit(clicks)


def recommend_ads(model: ALSModel, clicks: DataFrame, n: int = 10) -> DataFrame:
    """user_id, rank, ad_id and score: the ``n`` likeliest ads per player that the player never clicked.

    Among a player's best n + c ads are n new ones if c were clicked before. So
    players are asked for in groups of similar c, each with as many as it needs.
    """
    seen = clicks.groupBy("user_id").agg(F.ceil(F.log2(F.count(F.lit(1)))).cast("int").alias("size"))
    groups = [r[0] for r in seen.select("size").distinct().collect()]  # a few dozen at most
    best = reduce(DataFrame.union, [model.recommendForUserSubset(seen.where(F.col("size") == size), n + 2 ** size)
                                    for size in sorted(groups)])
    each = best.select(F.col("user_id").cast("bigint"), F.inline("recommendations")).select(
        "user_id", F.col("ad_id").cast("bigint"), F.col("rating").cast("double").alias("score"))
    order = Window.partitionBy("user_id").orderBy(F.desc("score"), "ad_id")
    return (each.join(clicks, ["user_id", "ad_id"], "left_anti").withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= n).select("user_id", "rank", "ad_id", "score"))


def clicked_later(recommended: DataFrame, later: DataFrame) -> DataFrame:
    """How many ads were recommended, and how many of them their player clicked afterwards."""
    hits = later.select("user_id", "ad_id").distinct().withColumn("hit", F.lit(1))
    return recommended.join(hits, ["user_id", "ad_id"], "left").agg(
        F.count(F.lit(1)).alias("recommended"), F.count("hit").alias("clicked"))
