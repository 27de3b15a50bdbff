"""Queries whose text forms or estimates are open: checked by their laws."""

import math
from collections import Counter

from gamelens.plans import activity, profiling
from gamelens.sources import GAME_TABLES, SCHEMAS


def test_profile_counts_means_and_deviations(spark, sf_dir, duck):
    rows = {(r.table_name, r.column_name): r for r in profiling.profile_game_tables(spark, sf_dir).collect()}
    assert len(rows) == sum(len(SCHEMAS[t]) for t in GAME_TABLES)
    for table in GAME_TABLES:
        for field in SCHEMAS[table].fields:
            r = rows[(table, field.name)]
            assert r.data_type == field.dataType.simpleString()
            numeric = r.data_type in ("bigint", "int", "double")
            sql = (f"SELECT count({field.name}), avg({field.name}), stddev_samp({field.name}) FROM {table}"
                   if numeric else f"SELECT count({field.name}) FROM {table}")
            expected = duck.sql(sql).fetchall()[0]
            assert r["count"] == expected[0]
            if numeric:
                for got, want in ((r.mean, expected[1]), (r.stddev, expected[2])):
                    if want is None or (isinstance(want, float) and math.isnan(want)):
                        assert got is None or math.isnan(got)
                    else:
                        assert math.isclose(got, want, rel_tol=1e-9)
            else:
                assert r.mean is None and r.stddev is None


def test_profile_nan_ranks_above_numbers(spark, odd_dir, duck_odd):
    rows = {(r.table_name, r.column_name): r for r in profiling.profile_game_tables(spark, odd_dir).collect()}
    price = rows[("buy_clicks", "price")]
    has_nan = duck_odd.sql("SELECT count(*) FROM buy_clicks WHERE isnan(price)").fetchall()[0][0] > 0
    if has_nan:
        assert price.max.lower() == "nan"
        assert math.isnan(price.mean)


def test_preview_is_a_sub_multiset(spark, sf_dir):
    df = profiling.preview_rows(spark, sf_dir)
    got = Counter(tuple(r) for r in df.collect())
    assert sum(got.values()) == 15
    full = Counter(tuple(r) for r in spark.read.parquet(f"{sf_dir}/game_clicks.parquet").collect())
    assert all(full[k] >= v for k, v in got.items())


def test_approx_daily_active_users_within_five_percent(spark, sf_dir, duck):
    got = {r.day: r.active_users for r in activity.approx_daily_active_users(spark, sf_dir).collect()}
    exact = dict(duck.sql("SELECT CAST(ts AS DATE), count(DISTINCT user_id) FROM game_clicks GROUP BY 1").fetchall())
    assert got.keys() == exact.keys()
    for day, value in exact.items():
        assert abs(got[day] - value) <= 0.05 * value


def test_approx_spend_quantiles_rank_error(spark, sf_dir, duck):
    r = activity.approx_spend_quantiles(spark, sf_dir).collect()[0]
    spend = sorted(v for (v,) in duck.sql(
        "SELECT coalesce(sum(CASE WHEN NOT isnan(price) THEN price END), 0.0) FROM "
        "(SELECT DISTINCT ON (tx_id) * FROM buy_clicks) WHERE user_id IS NOT NULL GROUP BY user_id").fetchall())
    n = len(spend)
    assert r.n_users == n
    for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
        rank = math.ceil(q * n)
        ranks = [i + 1 for i, v in enumerate(spend) if v == got]
        assert ranks and min(abs(k - rank) for k in ranks) <= 0.01 * n


def test_approx_top_clickers_bounds(spark, sf_dir, duck):
    got = {r.user_id: r.clicks for r in activity.approx_top_clickers(spark, sf_dir).collect()}
    counts = dict(duck.sql("SELECT user_id, count(*) FROM (SELECT DISTINCT ON (click_id) * FROM game_clicks) "
                           "WHERE user_id IS NOT NULL GROUP BY 1").fetchall())
    n = duck.sql("SELECT count(DISTINCT click_id) FROM game_clicks").fetchall()[0][0]
    for user, c in counts.items():
        if c >= 0.01 * n:
            assert user in got
        if c < 0.005 * n:
            assert user not in got
    for user, c in got.items():
        assert abs(c - counts[user]) <= 0.001 * n
