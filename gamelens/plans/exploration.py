"""The whole exploratory analysis of the game tables as one job."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamelens.operators import dedup, demographics, engagement, profiling, purchases
from gamelens.session import scratch_dir
from gamelens.sources import GAME_TABLES, read_tables, write_table


# Reports are independent jobs; this many are written at the same time.
WRITE_THREADS = 8


def exploration_reports(tables: dict[str, DataFrame], buys: DataFrame | None = None,
                        ads: DataFrame | None = None, clicks: DataFrame | None = None) -> dict[str, DataFrame]:
    """Every exploratory result, by report name.

    ``buys``, ``ads`` and ``clicks`` may be once-per-id copies of the raw
    tables; the profiles always read the raw tables.
    """
    buys = tables["buy_clicks"] if buys is None else buys
    ads = tables["ad_clicks"] if ads is None else ads
    clicks = tables["game_clicks"] if clicks is None else clicks
    users = tables["users"]
    return {
        "table_shapes": profiling.table_shapes(tables),
        "column_profiles": profiling.profile_tables(tables),
        "completeness": profiling.completeness_report(tables),
        "purchases_per_day": purchases.purchases_per_day(buys),
        "purchases_per_user": purchases.purchases_per_user(buys),
        "purchases_per_session": purchases.purchases_per_session(buys),
        "spend_by_price": purchases.spend_by_price(buys),
        "total_spent": purchases.total_spent(buys),
        "spend_by_period": purchases.spend_by_period(buys),
        "purchase_frequency": purchases.purchase_frequency(buys),
        "revenue_by_item": purchases.revenue_by_item(buys),
        "avg_price_by_platform": purchases.avg_price_by_platform(buys, tables["user_sessions"]),
        "ad_clicks_per_user": engagement.ad_clicks_per_user(ads),
        "ad_clicks_per_session": engagement.ad_clicks_per_session(ads),
        "hit_ratio": engagement.hit_ratio(clicks),
        "hit_ratio_by_level": engagement.hit_ratio_by_level(clicks),
        "user_age": demographics.user_age(users),
        "users_per_continent": demographics.users_per_continent(users),
        "continent_coverage": demographics.continent_coverage(users),
    }


def exploration_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Profiles, purchase, ad, gameplay and demographic metrics of the eight game tables.

    Each result is written to ``out_dir/<report>`` (default: a new folder under
    the session's checkpoint folder). Returns one row per report: report,
    n_rows (rows written) and path.

    The click tables are deduplicated once and written to ``out_dir/clean/``;
    the metrics read those copies and are told that they are once per id
    (``mark_unique``), so no report deduplicates again. A written copy, unlike
    a cache, needs no executor memory, survives the loss of an executor, and
    lets each report read only its own columns. Writes run concurrently.
    """
    out_dir = out_dir or scratch_dir(spark, "exploration")
    tables = read_tables(spark, data_dir, GAME_TABLES)
    clean = {"buys": ("buy_clicks", dedup.purchases), "ads": ("ad_clicks", dedup.ad_clicks),
             "clicks": ("game_clicks", dedup.game_clicks)}

    def write_clean(item):
        key, (table, once_per_id) = item
        path = os.path.join(out_dir, "clean", table)
        write_table(once_per_id(tables[table]), path)
        return key, dedup.mark_unique(spark.read.parquet(path))

    def write(item):
        name, df = item
        path = os.path.join(out_dir, name)
        write_table(df, path)
        return (spark.read.parquet(path).agg(F.count(F.lit(1)).alias("n_rows"))
                .select(F.lit(name).alias("report"), "n_rows", F.lit(path).alias("path")))

    with ThreadPoolExecutor(WRITE_THREADS) as pool:
        once = dict(pool.map(write_clean, clean.items()))
        frames = list(pool.map(write, exploration_reports(tables, **once).items()))
    return reduce(lambda a, b: a.unionByName(b), frames)
