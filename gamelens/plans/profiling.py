"""Table-level queries: shapes, column profiles, completeness, clean rows, previews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gamelens.operators import profiling as ops
from gamelens.operators.ranking import preview
from gamelens.plans.sql_parts import complete_condition
from gamelens.sources import ALL_TABLES, GAME_TABLES, SCHEMAS, read_delivered, read_table


def table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and columns of all eleven raw tables."""
    return ops.table_shapes(read_delivered(spark, data_dir, ALL_TABLES))


TABLE_SHAPES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS n_rows, CAST({len(SCHEMAS[t])} AS INT) AS n_columns FROM {t}"
    for t in ALL_TABLES)


def profile_game_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, non-null count, mean, stddev, min and max of every column of the game tables."""
    return ops.profile_tables(read_delivered(spark, data_dir, GAME_TABLES))


def completeness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete rows and rows a drop of incomplete rows would remove, per table."""
    return ops.completeness_report(read_delivered(spark, data_dir, ALL_TABLES))


COMPLETENESS_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS n_rows, "
    f"count(*) FILTER (WHERE {complete_condition(t)}) AS n_complete, "
    f"count(*) - count(*) FILTER (WHERE {complete_condition(t)}) AS n_dropped FROM {t}"
    for t in ALL_TABLES)


def drop_incomplete_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase rows with no null and no NaN, repeats kept."""
    return ops.drop_incomplete(read_table(spark, data_dir, "buy_clicks"))


DROP_INCOMPLETE_PURCHASES_SQL = f"SELECT * FROM buy_clicks WHERE {complete_condition('buy_clicks')}"


def preview_rows(spark: SparkSession, data_dir: str, n: int = 15) -> DataFrame:
    """n game clicks, in no set order."""
    return preview(read_table(spark, data_dir, "game_clicks"), n)
