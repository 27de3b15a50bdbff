"""Ad-click and gameplay queries over ad_clicks and game_clicks."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamelens.operators import engagement as ops
from gamelens.operators import recommendations, sequences
from gamelens.session import cut_lineage, scratch_dir
from gamelens.sources import read_table, write_table

_ADS = "a AS (SELECT DISTINCT ON (tx_id) * FROM ad_clicks)"
_CLICKS = "g AS (SELECT DISTINCT ON (click_id) * FROM game_clicks)"
# hits / clicks rounded half up to four decimals, in exact integer arithmetic.
_RATIO = "((20000 * hits + clicks) // (2 * clicks)) / 10000.0"


def ad_clicks_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.ad_clicks_per_user(read_table(spark, data_dir, "ad_clicks"))


AD_CLICKS_PER_USER_SQL = f"WITH {_ADS} SELECT user_id, count(*) AS ad_clicks FROM a GROUP BY user_id"


def ad_clicks_per_session(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.ad_clicks_per_session(read_table(spark, data_dir, "ad_clicks"))


AD_CLICKS_PER_SESSION_SQL = (f"WITH {_ADS} SELECT user_session_id, count(*) AS ad_clicks "
                             "FROM a GROUP BY user_session_id")


def top_ad_clickers(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    return ops.top_ad_clickers(read_table(spark, data_dir, "ad_clicks"), n)


TOP_AD_CLICKERS_SQL = (f"WITH {_ADS} SELECT user_id, count(*) AS ad_clicks FROM a "
                       "WHERE user_id IS NOT NULL GROUP BY user_id ORDER BY ad_clicks DESC, user_id LIMIT 5")


def top_ad_sessions(spark: SparkSession, data_dir: str, n: int = 15) -> DataFrame:
    return ops.top_ad_sessions(read_table(spark, data_dir, "ad_clicks"), n)


TOP_AD_SESSIONS_SQL = f"{AD_CLICKS_PER_SESSION_SQL} ORDER BY ad_clicks DESC, user_session_id LIMIT 15"


def hit_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.hit_ratio(read_table(spark, data_dir, "game_clicks"))


HIT_RATIO_SQL = f"""
WITH {_CLICKS},
c AS (SELECT user_id, count(*) AS clicks, count(*) FILTER (WHERE is_hit = 1) AS hits
      FROM g WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT user_id, clicks, hits, {_RATIO} AS hit_ratio FROM c
"""


def hit_ratio_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.hit_ratio_by_level(read_table(spark, data_dir, "game_clicks"))


HIT_RATIO_BY_LEVEL_SQL = f"""
WITH {_CLICKS},
c AS (SELECT team_level, count(*) AS clicks, count(*) FILTER (WHERE is_hit = 1) AS hits
      FROM g GROUP BY team_level)
SELECT team_level, clicks, hits, {_RATIO} AS hit_ratio FROM c
"""


def ad_category_by_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.ad_category_by_platform(read_table(spark, data_dir, "ad_clicks"),
                                       read_table(spark, data_dir, "user_sessions"))


AD_CATEGORY_BY_PLATFORM_SQL = f"""
WITH {_ADS},
sp AS (SELECT user_session_id, min(platform) AS platform FROM user_sessions
       WHERE platform IS NOT NULL GROUP BY user_session_id)
SELECT sp.platform, lower(trim(a.ad_category)) AS category, count(*) AS ad_clicks,
       count(DISTINCT a.user_id) AS users
FROM a JOIN sp USING (user_session_id)
WHERE a.ad_category IS NOT NULL
GROUP BY 1, 2
"""


def ad_to_purchase_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether sessions with an ad click also hold a purchase, per platform."""
    return ops.ad_to_purchase_sessions(read_table(spark, data_dir, "ad_clicks"),
                                       read_table(spark, data_dir, "buy_clicks"),
                                       read_table(spark, data_dir, "user_sessions"))


AD_TO_PURCHASE_SESSIONS_SQL = """
WITH sp AS (SELECT user_session_id, min(platform) AS platform FROM user_sessions
            WHERE platform IS NOT NULL GROUP BY user_session_id),
f AS (SELECT sp.platform,
             user_session_id IN (SELECT user_session_id FROM ad_clicks) AS ad,
             user_session_id IN (SELECT user_session_id FROM buy_clicks) AS buy
      FROM sp)
SELECT platform, count(*) AS sessions, count(*) FILTER (WHERE ad) AS ad_sessions,
       count(*) FILTER (WHERE ad AND buy) AS ad_sessions_with_purchase,
       (count(*) FILTER (WHERE ad AND buy)) / nullif(count(*) FILTER (WHERE ad), 0) AS purchase_rate_with_ad,
       (count(*) FILTER (WHERE NOT ad AND buy)) / nullif(count(*) FILTER (WHERE NOT ad), 0)
         AS purchase_rate_without_ad
FROM f GROUP BY platform
"""


def spend_after_ad_click(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases and spend within ten minutes after an ad click, against each player's others."""
    return ops.spend_after_ad_click(read_table(spark, data_dir, "buy_clicks"), read_table(spark, data_dir, "ad_clicks"))


SPEND_AFTER_AD_CLICK_SQL = """
WITH b AS (SELECT DISTINCT ON (tx_id) * FROM buy_clicks), f AS (
  SELECT user_id, CASE WHEN price IS NULL OR isnan(price) THEN 0 ELSE price END AS price, EXISTS (
    SELECT 1 FROM ad_clicks a WHERE a.user_id = b.user_id AND a.ts BETWEEN b.ts - INTERVAL 10 MINUTE AND b.ts) AS follows
  FROM b WHERE user_id IS NOT NULL)
SELECT user_id, count(*) FILTER (WHERE follows) AS purchases_after_ad,
       coalesce(sum(price) FILTER (WHERE follows), 0.0) AS spend_after_ad,
       count(*) FILTER (WHERE NOT follows) AS other_purchases,
       coalesce(sum(price) FILTER (WHERE NOT follows), 0.0) AS other_spend
FROM f GROUP BY user_id"""


def ad_revenue_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which ad categories bring revenue: purchases credited to the last ad clicked before them in the session."""
    return ops.ad_revenue_attribution(read_table(spark, data_dir, "buy_clicks"), read_table(spark, data_dir, "ad_clicks"))


AD_REVENUE_ATTRIBUTION_SQL = f"""
WITH {_ADS}, b AS (SELECT DISTINCT ON (tx_id) * FROM buy_clicks),
latest AS (SELECT DISTINCT ON (user_session_id, ts) * FROM a ORDER BY user_session_id, ts, tx_id DESC),
credited AS (SELECT lower(trim(ad_category)) AS category, count(*) AS purchases,
                    sum(CASE WHEN NOT isnan(price) THEN price END) AS revenue
             FROM b ASOF JOIN latest l ON b.user_session_id = l.user_session_id AND b.ts >= l.ts GROUP BY 1),
shown AS (SELECT lower(trim(ad_category)) AS category, count(*) AS ad_clicks FROM a
          WHERE ad_category IS NOT NULL GROUP BY 1)
SELECT category, ad_clicks, coalesce(purchases, 0) AS purchases, coalesce(revenue, 0.0) AS revenue
FROM shown LEFT JOIN credited USING (category)"""


CUT = dt.datetime(2025, 6, 2, tzinfo=dt.timezone.utc)  # recommendations are learnt from clicks before it


def ad_recommendations(spark: SparkSession, data_dir: str, out_dir: str | None = None, cut: dt.datetime = CUT) -> DataFrame:
    """The ten ads each player is likeliest to click, learnt from the clicks before ``cut``.

    Writes to ``out_dir``: ``recommendations``; ``model``, the fitted factors, for
    reuse; and ``report``, how many recommended ads were clicked from the cut on.
    The model numbers players or ads whose ids exceed 32 bits; ``numbers/user_id``
    and ``numbers/ad_id`` then say which id each number stands for.
    """
    out_dir = out_dir or scratch_dir(spark, "ad_recommendations")
    ads = read_table(spark, data_dir, "ad_clicks")
    at = F.unix_micros("ts")
    limit = int(cut.timestamp()) * 1_000_000
    clicks = cut_lineage(recommendations.click_counts(ads.where(at < limit)))
    path = os.path.join(out_dir, "recommendations")
    if clicks.isEmpty():
        write_table(spark.createDataFrame([], "user_id bigint, rank int, ad_id bigint, score double"), path)
    else:
        clicks, numbers = recommendations.shorten_ids(clicks)
        for column, ids in numbers.items():
            write_table(ids, os.path.join(out_dir, "numbers", column))
        model = recommendations.fit_preferences(clicks)
        model.write().overwrite().save(os.path.join(out_dir, "model"))
        write_table(recommendations.restore_ids(recommendations.recommend_ads(model, clicks), numbers), path)
    found = spark.read.parquet(path)
    write_table(recommendations.clicked_later(found, ads.where(at >= limit)), os.path.join(out_dir, "report"))
    return found


def paths_to_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders of levels, ads and earlier purchases that lead to a purchase in the same session."""
    return sequences.paths_to_purchase(sequences.session_steps(
        *(read_table(spark, data_dir, name) for name in ("user_sessions", "ad_clicks", "buy_clicks"))))
