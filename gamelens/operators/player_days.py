"""Daily activity per player, computed at once or kept up to date as rows arrive.

A re-sent row is identical to the first copy, so it falls on the same day. To
refresh the stored table, a batch's rows are first filed by day; then only the
days that the batch touches are computed again, from all rows filed for them.
Late rows and copies need no special case, and a batch that is replayed after
a stop files and computes the same rows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamelens.functions import usable_price, utc_date

# The tables that show a player's activity, and the column that identifies a row.
ACTIVITY_TABLES = {"game_clicks": "click_id", "buy_clicks": "tx_id", "ad_clicks": "tx_id", "chat_items": "item_id"}
ROWS_PER_TASK = 500_000  # rows that a task sorts or sums up together
_ROWS = "kind string, id bigint, user_id bigint, is_hit boolean, price double, day date"
_DAYS = ("user_id bigint, game_clicks bigint, hits bigint, purchases bigint, revenue double, ad_clicks bigint, "
         "chat_messages bigint, day date")


def activity_rows(name: str, table: DataFrame) -> DataFrame:
    """Rows of one of the activity tables, in the form that all of them share."""
    return table.where(F.col("user_id").isNotNull()).select(
        F.lit(name).alias("kind"), F.col(ACTIVITY_TABLES[name]).alias("id"), "user_id",
        (F.col("is_hit") == 1 if name == "game_clicks" else F.lit(None).cast("boolean")).alias("is_hit"),
        (usable_price("price") if name == "buy_clicks" else F.lit(None).cast("double")).alias("price"),
        utc_date("ts").alias("day"))


def _tasks(rows: DataFrame) -> int:
    """Into how many tasks rows are dealt, so that the memory of one doesn't grow with the table."""
    return 1 + rows.count() // ROWS_PER_TASK


def player_days(rows: DataFrame) -> DataFrame:
    """What each player did on each day; every row counts once."""
    of = lambda kind: F.count_if(F.col("kind") == kind)
    return rows.repartition(_tasks(rows), "user_id", "day").distinct().groupBy("user_id", "day").agg(
        of("game_clicks").alias("game_clicks"), F.count_if("is_hit").alias("hits"),
        of("buy_clicks").alias("purchases"), F.coalesce(F.sum("price"), F.lit(0.0)).alias("revenue"),
        of("ad_clicks").alias("ad_clicks"), of("chat_items").alias("chat_messages"))


def refresh(batch: DataFrame, batch_id: int, folder: str) -> None:
    """File the batch's rows by day, then replace the days it touches in the stored table."""
    spark = batch.sparkSession
    arrived = f"{folder}/rows/batch={batch_id}"
    batch.repartitionByRange(_tasks(batch), "day", "id").write.mode("overwrite").partitionBy("day").parquet(arrived)
    # One value per calendar day in the batch.
    days = [r.day for r in spark.read.schema(_ROWS).parquet(arrived).select("day").distinct().collect()]
    filed = (spark.read.schema(f"{_ROWS}, batch bigint").parquet(f"{folder}/rows")
             .where(F.col("day").isin(days) & (F.col("batch") <= batch_id)).drop("batch"))
    (player_days(filed).hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(f"{folder}/days"))


def stored_days(spark: SparkSession, folder: str) -> DataFrame:
    """The stored table after the last batch."""
    return spark.read.schema(_DAYS).parquet(f"{folder}/days").select(
        "user_id", "day", "game_clicks", "hits", "purchases", "revenue", "ad_clicks", "chat_messages")
