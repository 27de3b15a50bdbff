"""Exact results on a few rows made up for the test, where the generated tables can't tell right from wrong."""

import datetime as dt

from pyspark.sql import functions as F

from gamelens.operators import approx, engagement, kpis, paths, profiling, purchases, segmentation

NOON = dt.datetime(2025, 6, 1, 12)


def test_thread_roots_with_a_cycle(spark):
    items = spark.createDataFrame([(i,) for i in range(1, 9)], "item_id long")
    # 1 <- 2 <- 3 <- 4 is a thread, 5 and 6 answer each other, 7 answers 6, 8 stands alone.
    replies = spark.createDataFrame([(2, 1), (3, 2), (4, 3), (5, 6), (6, 5), (7, 6)], "item_id long, parent_item_id long")
    found = {r.item_id: (r.root_item, r.depth) for r in paths.thread_roots(items, replies).collect()}
    assert found == {1: (1, 0), 2: (1, 1), 3: (1, 2), 4: (1, 3), 5: (None, None), 6: (None, None), 7: (None, None), 8: (8, 0)}


def test_a_day_of_unknown_players_counts(spark):
    clicks = spark.createDataFrame([(None, NOON), (1, NOON + dt.timedelta(days=1))], "user_id long, ts timestamp")
    assert sorted(r.active_users for r in approx.approx_daily_active_users(clicks).collect()) == [0, 1]


def test_hot_key_share_of_an_empty_table(spark):
    empty = spark.createDataFrame([], "click_id long, user_id long")
    assert kpis.hot_key_share(empty, "click_id", "t").collect()[0].n_rows == 0


def test_every_delivered_column_is_counted(spark):
    table = spark.createDataFrame([(1, None)], "a long, extra string")
    assert profiling.table_shapes({"t": table}).collect()[0].n_columns == 2
    assert profiling.completeness_report({"t": table}).collect()[0].n_complete == 0


def test_more_prices_than_a_default_pivot_takes(spark):
    buys = spark.range(10_500).select(F.col("id").alias("tx_id"), (F.col("id") / 4).alias("price"))
    assert len(purchases.distinct_prices(buys)) == 10_500


def test_spend_after_ad_click(spark):
    at = lambda seconds: NOON + dt.timedelta(seconds=seconds)
    ads = spark.createDataFrame([(1, 1, at(0)), (2, 1, at(500)), (3, 2, at(700))], "tx_id long, user_id long, ts timestamp")
    buys = spark.createDataFrame([
        (1, 1, at(0), 1.0), (2, 1, at(1100), 2.0), (3, 1, at(1101), 4.0), (4, 2, at(699), 8.0), (5, 3, at(1), None),
        (5, 3, at(1), None), (6, None, at(1), 1.0)], "tx_id long, user_id long, ts timestamp, price double")
    found = {r.user_id: tuple(r)[1:] for r in engagement.spend_after_ad_click(buys, ads).collect()}
    assert found == {1: (2, 3.0, 1, 4.0), 2: (0, 0.0, 1, 8.0), 3: (0, 0.0, 1, 0.0)}


def test_cost_is_that_of_the_final_assignment(spark):
    points = spark.range(300).select(F.col("id").alias("user_id"), (F.col("id") % 17).alias("age"),
                                     (F.col("id") * 7 % 31).alias("total_spent"), (F.col("id") % 5).alias("ad_clicks"))
    cost = segmentation.sweep_k(points, ks=(4,)).collect()[0].cost
    segments = segmentation.fit_segments(points, k=4)
    centers = dict(segments.centers())
    rows = segmentation.cluster_points(points, segments).collect()
    assert abs(cost - sum(sum((r[i + 1] - z) ** 2 for i, z in enumerate(centers[r.cluster])) for r in rows)) < 1e-6 * cost
