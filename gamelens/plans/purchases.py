"""Purchase queries over buy_clicks (and user_sessions for platforms)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gamelens.operators import change_points
from gamelens.operators import purchases as ops
from gamelens.sources import read_table

# Shared SQL pieces: purchases once per tx_id, and a price that is neither null nor NaN.
_PURCHASES = "p AS (SELECT DISTINCT ON (tx_id) * FROM buy_clicks)"
_USABLE = "CASE WHEN NOT isnan(price) THEN price END"


def _buys(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "buy_clicks")


def purchases_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.purchases_per_day(_buys(spark, data_dir))


PURCHASES_PER_DAY_SQL = f"""
WITH {_PURCHASES}
SELECT CAST(month(ts) AS INT) AS month, CAST(day(ts) AS INT) AS day, count(*) AS purchases
FROM p GROUP BY 1, 2
"""


def purchases_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.purchases_per_user(_buys(spark, data_dir))


PURCHASES_PER_USER_SQL = f"""
WITH {_PURCHASES}
SELECT user_id, count(*) AS purchases FROM p WHERE user_id IS NOT NULL GROUP BY user_id
"""


def purchases_per_session(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.purchases_per_session(_buys(spark, data_dir))


PURCHASES_PER_SESSION_SQL = f"""
WITH {_PURCHASES}
SELECT user_id, user_session_id, count(*) AS purchases
FROM p WHERE user_id IS NOT NULL GROUP BY user_id, user_session_id
"""


def spend_by_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.spend_by_price(_buys(spark, data_dir))


_SPEND_BY_PRICE_BODY = f"""
SELECT user_id, buy_id,
  sum(CASE WHEN price = 1 THEN price END) AS price_1_0,
  sum(CASE WHEN price = 2 THEN price END) AS price_2_0,
  sum(CASE WHEN price = 3 THEN price END) AS price_3_0,
  sum(CASE WHEN price = 5 THEN price END) AS price_5_0,
  sum(CASE WHEN price = 10 THEN price END) AS price_10_0,
  sum(CASE WHEN price = 20 THEN price END) AS price_20_0
FROM p WHERE user_id IS NOT NULL GROUP BY user_id, buy_id
"""

# Written for the six list prices of the item catalogue.
SPEND_BY_PRICE_SQL = f"WITH {_PURCHASES} {_SPEND_BY_PRICE_BODY}"


def spend_by_price_head(spark: SparkSession, data_dir: str, n: int = 15) -> DataFrame:
    return ops.spend_by_price_head(_buys(spark, data_dir), n)


SPEND_BY_PRICE_HEAD_SQL = f"WITH {_PURCHASES} {_SPEND_BY_PRICE_BODY} ORDER BY user_id, buy_id LIMIT 15"


def purchase_timeline(spark: SparkSession, data_dir: str, n: int = 15) -> DataFrame:
    return ops.purchase_timeline(_buys(spark, data_dir), n)


PURCHASE_TIMELINE_SQL = f"""
WITH {_PURCHASES}
SELECT tx_id, user_id, user_session_id, ts, buy_id, price FROM p WHERE user_id IS NOT NULL
ORDER BY user_id, user_session_id, ts, buy_id, tx_id LIMIT 15
"""


def total_spent(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.total_spent(_buys(spark, data_dir))


TOTAL_SPENT_SQL = f"""
WITH {_PURCHASES}
SELECT user_id, coalesce(sum({_USABLE}), 0.0) AS total_spent
FROM p WHERE user_id IS NOT NULL GROUP BY user_id
"""


def top_spenders(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    return ops.top_spenders(_buys(spark, data_dir), n)


TOP_SPENDERS_SQL = f"{TOTAL_SPENT_SQL} ORDER BY total_spent DESC, user_id LIMIT 5"


def top_buyers(spark: SparkSession, data_dir: str, n: int = 15) -> DataFrame:
    return ops.top_buyers(_buys(spark, data_dir), n)


TOP_BUYERS_SQL = f"{PURCHASES_PER_USER_SQL} ORDER BY purchases DESC, user_id LIMIT 15"


def top_purchase_sessions(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    return ops.top_purchase_sessions(_buys(spark, data_dir), n)


TOP_PURCHASE_SESSIONS_SQL = (f"{PURCHASES_PER_SESSION_SQL} "
                             "ORDER BY purchases DESC, user_id DESC, user_session_id DESC LIMIT 5")


def spend_by_period(spark: SparkSession, data_dir: str, period: str = "month") -> DataFrame:
    return ops.spend_by_period(_buys(spark, data_dir), period)


SPEND_BY_PERIOD_SQL = f"""
WITH {_PURCHASES}
SELECT user_id, CAST(date_trunc('month', ts) AS DATE) AS period_start,
       coalesce(sum({_USABLE}), 0.0) AS total_spent
FROM p WHERE user_id IS NOT NULL GROUP BY 1, 2
"""


def purchase_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.purchase_frequency(_buys(spark, data_dir))


PURCHASE_FREQUENCY_SQL = f"""
WITH {_PURCHASES}
SELECT user_id, count(*) AS purchases, count(DISTINCT CAST(ts AS DATE)) AS active_days,
       count(*) / count(DISTINCT CAST(ts AS DATE)) AS per_active_day
FROM p WHERE user_id IS NOT NULL GROUP BY user_id
"""


def revenue_by_item(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.revenue_by_item(_buys(spark, data_dir))


REVENUE_BY_ITEM_SQL = f"""
WITH {_PURCHASES}
SELECT buy_id, count(*) AS purchases, count(DISTINCT user_id) AS buyers,
       coalesce(sum({_USABLE}), 0.0) AS revenue
FROM p GROUP BY buy_id
"""


def avg_price_by_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.avg_price_by_platform(_buys(spark, data_dir),
                                     read_table(spark, data_dir, "user_sessions"))


AVG_PRICE_BY_PLATFORM_SQL = f"""
WITH {_PURCHASES},
sp AS (SELECT user_session_id, min(platform) AS platform FROM user_sessions
       WHERE platform IS NOT NULL GROUP BY user_session_id)
SELECT sp.platform, count(*) AS purchases, avg({_USABLE}) AS avg_price
FROM p JOIN sp USING (user_session_id) GROUP BY sp.platform
"""


def revenue_by_team_level(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.revenue_by_team_level(_buys(spark, data_dir), read_table(spark, data_dir, "user_sessions"))


REVENUE_BY_TEAM_LEVEL_SQL = f"""
WITH {_PURCHASES},
ps AS (SELECT user_session_id, count(*) AS n, sum({_USABLE}) AS s FROM p GROUP BY 1),
lv AS (SELECT user_session_id, min(team_level) AS team_level, min(user_id) AS user_id
       FROM user_sessions GROUP BY 1)
SELECT team_level, count(*) AS sessions, count(n) AS paying_sessions, coalesce(sum(n), 0) AS purchases,
       coalesce(sum(s), 0.0) AS revenue, count(DISTINCT CASE WHEN n IS NOT NULL THEN user_id END) AS buyers,
       coalesce(sum(s), 0.0) / count(*) AS revenue_per_session
FROM lv LEFT JOIN ps USING (user_session_id) GROUP BY team_level
"""


def purchases_per_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases per UTC calendar date with the year kept."""
    return ops.purchases_per_day(_buys(spark, data_dir), by_year=True)


PURCHASES_PER_DATE_SQL = f"""
WITH {_PURCHASES}
SELECT CAST(year(ts) AS INT) AS year, CAST(month(ts) AS INT) AS month, CAST(day(ts) AS INT) AS day,
       count(*) AS purchases
FROM p GROUP BY 1, 2, 3
"""


def items_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items that the same players buy, to plan bundles and offers."""
    return ops.items_bought_together(read_table(spark, data_dir, "buy_clicks"))


ITEMS_BOUGHT_TOGETHER_SQL = """
WITH o AS (SELECT DISTINCT user_id, buy_id FROM buy_clicks WHERE user_id IS NOT NULL AND buy_id IS NOT NULL),
n AS (SELECT count(DISTINCT user_id) AS n FROM o), i AS (SELECT buy_id, count(*) AS buyers FROM o GROUP BY 1),
c AS (SELECT a.buy_id AS item_a, b.buy_id AS item_b, count(*) AS players
      FROM o a JOIN o b ON a.user_id = b.user_id AND a.buy_id < b.buy_id GROUP BY 1, 2)
SELECT item_a, item_b, players, players / n AS support, players / x.buyers AS confidence_a_to_b,
       players / y.buyers AS confidence_b_to_a, players * n / (x.buyers * y.buyers) AS lift
FROM c JOIN i x ON x.buy_id = item_a JOIN i y ON y.buy_id = item_b, n"""


def revenue_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a team's daily revenue moves to a new level."""
    return change_points.revenue_change_points(read_table(spark, data_dir, "buy_clicks"))
