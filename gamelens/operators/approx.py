"""Approximate answers with bounded error, for figures that are costly to get exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamelens.functions import utc_date
from gamelens.operators import dedup
from gamelens.operators.purchases import total_spent
from gamelens.session import cut_lineage


def approx_daily_active_users(clicks: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct active players per UTC day with a click, by HyperLogLog++ (relative error ``rsd``).

    Sketches merge map-side, so neither repeats nor a hot day need a shuffle
    of raw rows.
    """
    return (clicks.groupBy(utc_date("ts").alias("day"))
            .agg(F.approx_count_distinct("user_id", rsd).alias("active_users")))


def approx_spend_quantiles(buys: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Exact number of buying players, and approximate quantiles of their total spend.

    ``percentile_approx`` keeps a mergeable summary whose rank error is at most
    1 / accuracy of the count.
    """
    spend = total_spent(buys)
    return spend.agg(F.count(F.lit(1)).alias("n_users"),
                     F.percentile_approx("total_spent", list(quantiles), accuracy).alias("q")) \
        .select("n_users", *[F.col("q")[i].alias(f"p{round(q * 100)}") for i, q in enumerate(quantiles)])


def approx_top_clickers(clicks: DataFrame, share: float = 0.01) -> DataFrame:
    """Players making at least ``share`` of all clicks, with their click counts.

    Counts per player are exact (partial aggregation makes them cheap); the
    cut is placed at three quarters of ``share``, so every player at or above
    ``share`` is kept and none below half of it can appear. The per-player
    counts are written once to the checkpoint folder, so the total and the
    filter both read that small table instead of reading and deduplicating
    the click table twice.
    """
    once = dedup.game_clicks(clicks)
    per_user = cut_lineage(once.groupBy("user_id").agg(F.count(F.lit(1)).alias("clicks")))
    n_all = per_user.agg(F.sum("clicks")).scalar()
    return (per_user.where(F.col("user_id").isNotNull())
            .where(F.col("clicks") >= n_all * (0.75 * share))
            .select("user_id", "clicks"))
