"""Demographic queries: ages and continents of players, revenue by continent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gamelens.operators import demographics as ops
from gamelens.plans.sql_parts import AGE, PURCHASES, USABLE, USERS, continent_views
from gamelens.sources import read_table


def user_age(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.user_age(read_table(spark, data_dir, "users"))


USER_AGE_SQL = f"WITH {USERS} SELECT user_id, {AGE} AS age FROM u WHERE dob IS NOT NULL"


def users_with_continent(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.with_continent(read_table(spark, data_dir, "users"))


_MAPPED = f"""{USERS}, {continent_views()},
mu AS (SELECT u.user_id, cc.country, cc.continent_code, cn.continent
       FROM u JOIN cc ON upper(trim(u.country)) = cc.country JOIN cn USING (continent_code))"""

USERS_WITH_CONTINENT_SQL = f"WITH {_MAPPED} SELECT user_id, country, continent_code, continent FROM mu"


def users_per_continent(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.users_per_continent(read_table(spark, data_dir, "users"))


USERS_PER_CONTINENT_SQL = f"WITH {_MAPPED} SELECT continent, count(DISTINCT user_id) AS n_users FROM mu GROUP BY 1"


def continent_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.continent_coverage(read_table(spark, data_dir, "users"))


CONTINENT_COVERAGE_SQL = f"""WITH {_MAPPED}
SELECT (SELECT count(*) FROM u) AS n_users, (SELECT count(*) FROM mu) AS n_mapped,
       (SELECT count(*) FROM u) - (SELECT count(*) FROM mu) AS n_unmapped"""


def revenue_by_continent(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.revenue_by_continent(read_table(spark, data_dir, "users"),
                                    read_table(spark, data_dir, "buy_clicks"))


REVENUE_BY_CONTINENT_SQL = f"""WITH {_MAPPED}, {PURCHASES}
SELECT mu.continent, count(DISTINCT p.user_id) AS buyers, count(*) AS purchases,
       coalesce(sum({USABLE}), 0.0) AS revenue
FROM p JOIN mu USING (user_id) GROUP BY 1"""
