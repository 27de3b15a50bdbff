"""Purchase, ad and gameplay metrics against their SQL statements, at sf0.01 and
on the odd tables (nulls, NaN prices, repeated rows)."""

import pytest

from gamelens.plans import engagement, purchases
from tests.conftest import assert_matches_sql

CASES = [
    (purchases.purchases_per_day, purchases.PURCHASES_PER_DAY_SQL),
    (purchases.purchases_per_user, purchases.PURCHASES_PER_USER_SQL),
    (purchases.purchases_per_session, purchases.PURCHASES_PER_SESSION_SQL),
    (purchases.spend_by_price, purchases.SPEND_BY_PRICE_SQL),
    (purchases.spend_by_price_head, purchases.SPEND_BY_PRICE_HEAD_SQL),
    (purchases.purchase_timeline, purchases.PURCHASE_TIMELINE_SQL),
    (purchases.total_spent, purchases.TOTAL_SPENT_SQL),
    (purchases.top_spenders, purchases.TOP_SPENDERS_SQL),
    (purchases.top_buyers, purchases.TOP_BUYERS_SQL),
    (purchases.top_purchase_sessions, purchases.TOP_PURCHASE_SESSIONS_SQL),
    (purchases.spend_by_period, purchases.SPEND_BY_PERIOD_SQL),
    (purchases.purchase_frequency, purchases.PURCHASE_FREQUENCY_SQL),
    (purchases.revenue_by_item, purchases.REVENUE_BY_ITEM_SQL),
    (purchases.avg_price_by_platform, purchases.AVG_PRICE_BY_PLATFORM_SQL),
    (purchases.revenue_by_team_level, purchases.REVENUE_BY_TEAM_LEVEL_SQL),
    (engagement.ad_clicks_per_user, engagement.AD_CLICKS_PER_USER_SQL),
    (engagement.ad_clicks_per_session, engagement.AD_CLICKS_PER_SESSION_SQL),
    (engagement.top_ad_clickers, engagement.TOP_AD_CLICKERS_SQL),
    (engagement.top_ad_sessions, engagement.TOP_AD_SESSIONS_SQL),
    (engagement.hit_ratio, engagement.HIT_RATIO_SQL),
    (engagement.hit_ratio_by_level, engagement.HIT_RATIO_BY_LEVEL_SQL),
    (engagement.ad_category_by_platform, engagement.AD_CATEGORY_BY_PLATFORM_SQL),
    (purchases.purchases_per_date, purchases.PURCHASES_PER_DATE_SQL),
    (engagement.ad_to_purchase_sessions, engagement.AD_TO_PURCHASE_SESSIONS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, sf_dir, duck, query, sql):
    assert_matches_sql(query(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, query, sql):
    assert_matches_sql(query(spark, odd_dir), duck_odd, sql)
