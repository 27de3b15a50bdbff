"""Distinct players of any period, estimated from one stored summary per day."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gamelens.functions import utc_date
from gamelens.session import cut_lineage

PRECISION = 14  # 2**14 counters: an estimate is off by 0.8% as a rule


def daily_summaries(clicks: DataFrame) -> DataFrame:
    """day and players, a HyperLogLog sketch of the day's players. Copies of a player don't count."""
    return (clicks.where("user_id is not null and ts is not null").groupBy(utc_date("ts").alias("day"))
            .agg(F.hll_sketch_agg("user_id", PRECISION).alias("players")))


def stored_summaries(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """The latest summary of each day, or of those written before a batch; None if there is none yet."""
    root = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not root.getFileSystem(spark._jsc.hadoopConfiguration()).exists(root):
        return None
    rows = spark.read.schema("day date, players binary, _batch bigint").parquet(path)
    if before is not None:
        rows = rows.where(F.col("_batch") < before)
    return rows.groupBy("day").agg(F.max_by("players", "_batch").alias("players"))


def merge_clicks(batch: DataFrame, number: int, path: str) -> None:
    """Bring the summaries of the batch's days up to date, without the clicks behind them.

    The batch writes its own folder anew, so one that runs twice changes nothing.
    """
    new = daily_summaries(batch)
    old = stored_summaries(batch.sparkSession, path, number)
    if old is not None:
        new = new.join(old.withColumnRenamed("players", "known"), "day", "left").select(
            "day", F.when(F.col("known").isNull(), F.col("players")).otherwise(F.hll_union("players", "known")).alias("players"))
    new.write.mode("overwrite").parquet(f"{path}/_batch={number}")


def active_players(summaries: DataFrame) -> DataFrame:
    """first_day, last_day and active_players for every two days with players, the first not after the last.

    A period is covered by two stretches of 1, 2, 4, ... days, which may overlap: a
    player in both counts once. So each answer merges two sketches, however long the period.
    """
    days = cut_lineage(summaries.select((F.row_number().over(Window.orderBy("day")) - 1).alias("at"), "day", "players"))
    n = days.count()  # one row per day
    stretch = days.select("at", "players")
    stretches, size = [stretch.withColumn("size", F.lit(1))], 1
    while 2 * size <= n:
        later = stretch.select((F.col("at") - size).alias("at"), F.col("players").alias("later"))
        stretch, size = cut_lineage(stretch.join(later, "at").select("at", F.hll_union("players", "later").alias("players"))), 2 * size
        stretches.append(stretch.withColumn("size", F.lit(size)))
    known = reduce(DataFrame.union, stretches)
    first = days.select(F.col("at").alias("a"), F.col("day").alias("first_day"))
    periods = first.withColumn("b", F.explode(F.sequence("a", F.lit(max(n, 1) - 1)))).join(
        days.select(F.col("at").alias("b"), F.col("day").alias("last_day")), "b")
    length = F.col("b") - F.col("a") + 1
    periods = periods.withColumn("size", F.pow(F.lit(2), F.floor(F.log2(length + 0.5))).cast("int"))
    left = known.select(F.col("at").alias("a"), "size", F.col("players").alias("left"))
    right = known.select((F.col("at") + F.col("size") - 1).alias("b"), "size", F.col("players").alias("right"))
    return periods.join(left, ["a", "size"]).join(right, ["b", "size"]).select(
        "first_day", "last_day", F.hll_sketch_estimate(F.hll_union("left", "right")).cast("double").alias("active_players"))
