"""The stored table of daily activity per player, and the churn job built on it."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from gamelens.operators import churn, forecast, periods, player_days
from gamelens.operators.classification import split_train_test
from gamelens.plans.sql_parts import ADS, CLICKS, MESSAGES, PURCHASES, USABLE
from gamelens.session import scratch_dir
from gamelens.sources import read_table, write_table
from gamelens.streaming.runner import table_stream


def refresh_player_days(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                        files_per_batch: int | None = None) -> DataFrame:
    """Bring the table under ``work_dir`` up to date with all files that have arrived, and return it.

    The stream commits its progress per batch under ``work_dir``; run again, it
    goes on after the last committed batch.
    """
    base = work_dir or scratch_dir(spark, "player_days")
    arriving = reduce(DataFrame.union, [
        player_days.activity_rows(name, table_stream(spark, data_dir, name, files_per_batch=files_per_batch))
        for name in player_days.ACTIVITY_TABLES])
    table = os.path.join(base, "table")
    (arriving.writeStream.foreachBatch(lambda batch, number: player_days.refresh(batch, number, table))
     .option("checkpointLocation", os.path.join(base, "checkpoint")).trigger(availableNow=True).start()
     .awaitTermination())
    return player_days.stored_days(spark, table)


REFRESH_PLAYER_DAYS_SQL = f"""WITH {CLICKS}, {PURCHASES}, {ADS}, {MESSAGES},
e AS (SELECT user_id, ts, 1 AS g, is_hit = 1 AS hit, 0 AS b, NULL AS price, 0 AS a, 0 AS m FROM g
      UNION ALL SELECT user_id, ts, 0, false, 1, {USABLE}, 0, 0 FROM p
      UNION ALL SELECT user_id, ts, 0, false, 0, NULL, 1, 0 FROM a
      UNION ALL SELECT user_id, ts, 0, false, 0, NULL, 0, 1 FROM m)
SELECT user_id, CAST(ts AS DATE) AS day, sum(g) AS game_clicks, count(*) FILTER (WHERE hit) AS hits,
       sum(b) AS purchases, coalesce(sum(price), 0.0) AS revenue, sum(a) AS ad_clicks, sum(m) AS chat_messages
FROM e WHERE user_id IS NOT NULL GROUP BY 1, 2"""


def churn_prediction(spark: SparkSession, data_dir: str, out_dir: str | None = None, cut: str = "2025-06-02") -> DataFrame:
    """Learn from activity before ``cut`` (UTC) who stops playing, and score the held-out players.

    Writes the labelled players with their predictors (``out_dir/players``), the
    fitted model (``out_dir/model``) and the scores (``out_dir/scores``).
    """
    out_dir = out_dir or scratch_dir(spark, "churn")
    rows = reduce(DataFrame.union, [player_days.activity_rows(name, read_table(spark, data_dir, name))
                                    for name in player_days.ACTIVITY_TABLES])
    table = churn.churn_table(read_table(spark, data_dir, "user_sessions"), player_days.player_days(rows), cut)
    path = os.path.join(out_dir, "players")
    write_table(split_train_test(table), path)
    players = spark.read.parquet(path)
    model = churn.fit_churn(players.where("split = 'train'").drop("split"))
    model.write().overwrite().save(os.path.join(out_dir, "model"))
    write_table(churn.score_churn(model, players.where("split = 'test'")), os.path.join(out_dir, "scores"))
    return spark.read.parquet(os.path.join(out_dir, "scores"))


def active_players_any_period(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                              files_per_batch: int | None = None) -> DataFrame:
    """Players active in any period of days, estimated from the daily summaries under ``work_dir``.

    Game clicks that have arrived since the last run, late ones too, are first merged
    into the summaries of their days; older clicks are not read again.
    """
    base = work_dir or scratch_dir(spark, "active_players")
    summaries = os.path.join(base, "summaries")
    stream = table_stream(spark, data_dir, "game_clicks", files_per_batch=files_per_batch)
    (stream.writeStream.foreachBatch(lambda batch, number: periods.merge_clicks(batch, number, summaries))
     .option("checkpointLocation", os.path.join(base, "checkpoint")).trigger(availableNow=True).start().awaitTermination())
    stored = periods.stored_summaries(spark, summaries)
    return periods.active_players(spark.createDataFrame([], "day date, players binary") if stored is None else stored)


def spend_forecast(spark: SparkSession, data_dir: str, out_dir: str | None = None, cut: str = "2025-06-02") -> DataFrame:
    """Learn from activity before ``cut`` (UTC) how much players spend afterwards, and predict it for the held-out ones.

    Writes the players with their predictors (``out_dir/players``), the fitted model
    (``out_dir/model``) and the predictions (``out_dir/predictions``).
    """
    out_dir = out_dir or scratch_dir(spark, "spend")
    rows = reduce(DataFrame.union, [player_days.activity_rows(name, read_table(spark, data_dir, name))
                                    for name in player_days.ACTIVITY_TABLES])
    table = forecast.spend_table(read_table(spark, data_dir, "user_sessions"), player_days.player_days(rows),
                                 read_table(spark, data_dir, "buy_clicks"), cut)
    path = os.path.join(out_dir, "players")
    write_table(split_train_test(table), path)
    players = spark.read.parquet(path)
    model = forecast.fit_spend(players.where("split = 'train'").drop("split"))
    model.write().overwrite().save(os.path.join(out_dir, "model"))
    write_table(forecast.predict_spend(model, players.where("split = 'test'")), os.path.join(out_dir, "predictions"))
    return spark.read.parquet(os.path.join(out_dir, "predictions"))


# The players and what each pays after the default cut.
SPEND_AFTER_SQL = f"""WITH {PURCHASES},
s AS (SELECT DISTINCT user_id FROM user_sessions WHERE session_type = 'start' AND user_id IS NOT NULL AND ts < '2025-06-02 00:00:00Z'),
later AS (SELECT user_id, sum({USABLE}) AS paid FROM p WHERE ts >= '2025-06-02 00:00:00Z' GROUP BY 1)
SELECT user_id, coalesce(paid, 0.0) AS spend_after FROM s LEFT JOIN later USING (user_id)"""
