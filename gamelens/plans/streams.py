"""Streaming queries run over a table's files until the input is consumed.

Each function starts (or resumes) the stream with its checkpoint and result
table under ``work_dir`` (default: a new folder under the session's
checkpoint folder) and returns the result so far: every closed window, and those
still open when the input ended. Late rows within the
three-day watermark are counted, so over a whole input the result equals the
batch answer stated by the SQL beside each query.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from gamelens.plans.sql_parts import ADS, CLICKS, MESSAGES, PURCHASES, USABLE, seconds_between
from gamelens.session import scratch_dir
from gamelens.sources import read_table
from gamelens.streaming import metrics
from gamelens.streaming.runner import run_stream, table_stream


def _paths(spark: SparkSession, work_dir: str | None, name: str) -> tuple[str, str]:
    base = work_dir or scratch_dir(spark, name)
    return os.path.join(base, "windows"), os.path.join(base, "checkpoint")


def stream_revenue_by_item(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    table, checkpoint = _paths(spark, work_dir, "stream_revenue_by_item")
    stream = metrics.revenue_by_item(table_stream(spark, data_dir, "buy_clicks"))
    return run_stream(stream, table, checkpoint, metrics.revenue_by_item_result)


STREAM_REVENUE_BY_ITEM_SQL = f"""WITH {PURCHASES}
SELECT date_trunc('hour', ts) AS window_start, buy_id, count(*) AS purchases,
       coalesce(sum({USABLE}), 0.0) AS revenue FROM p GROUP BY 1, 2"""


def stream_hit_ratio(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    table, checkpoint = _paths(spark, work_dir, "stream_hit_ratio")
    stream = metrics.hit_ratio(table_stream(spark, data_dir, "game_clicks"))
    return run_stream(stream, table, checkpoint, metrics.hit_ratio_result)


STREAM_HIT_RATIO_SQL = f"""WITH {CLICKS},
c AS (SELECT user_id, CAST(ts AS DATE) AS day, count(*) AS clicks, count(*) FILTER (WHERE is_hit = 1) AS hits
      FROM g WHERE user_id IS NOT NULL GROUP BY 1, 2)
SELECT user_id, day, clicks, hits, ((20000 * hits + clicks) // (2 * clicks)) / 10000.0 AS hit_ratio FROM c"""


def stream_ad_clicks_windowed(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    table, checkpoint = _paths(spark, work_dir, "stream_ad_clicks_windowed")
    stream = metrics.ad_clicks_windowed(table_stream(spark, data_dir, "ad_clicks"))
    return run_stream(stream, table, checkpoint, metrics.ad_clicks_windowed_result)


STREAM_AD_CLICKS_WINDOWED_SQL = f"""WITH {ADS}
SELECT time_bucket(INTERVAL 10 MINUTE, ts) AS window_start, lower(trim(ad_category)) AS category,
       count(*) AS ad_clicks, count(DISTINCT user_id) AS users
FROM a WHERE ad_category IS NOT NULL GROUP BY 1, 2"""


def stream_chat_activity(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    table, checkpoint = _paths(spark, work_dir, "stream_chat_activity")
    stream = metrics.chat_activity(table_stream(spark, data_dir, "chat_items"),
                                   read_table(spark, data_dir, "chat_sessions"))
    return run_stream(stream, table, checkpoint, metrics.chat_activity_result)


STREAM_CHAT_ACTIVITY_SQL = f"""WITH {MESSAGES}
SELECT date_trunc('hour', m.ts) AS window_start, cs.team_id, count(*) AS messages,
       count(DISTINCT m.user_id) AS authors
FROM m JOIN chat_sessions cs USING (session_id) GROUP BY 1, 2"""


def stream_session_durations(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    table, checkpoint = _paths(spark, work_dir, "stream_session_durations")
    stream = metrics.session_durations(table_stream(spark, data_dir, "user_sessions"))
    return metrics.session_durations_result(run_stream(stream, table, checkpoint))


STREAM_SESSION_DURATIONS_SQL = f"""WITH b AS (
  SELECT user_session_id, min(user_id) AS user_id, min(platform) AS platform,
         min(ts) FILTER (WHERE session_type = 'start') AS start_ts,
         min(ts) FILTER (WHERE session_type = 'end') AS end_ts
  FROM user_sessions GROUP BY 1)
SELECT user_session_id, user_id, platform, start_ts, end_ts,
       {seconds_between('start_ts', 'end_ts')} AS duration_seconds FROM b"""


def stream_idle_players(spark: SparkSession, data_dir: str, work_dir: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Players who started or ended no session for a week, each silence reported once."""
    table, checkpoint = _paths(spark, work_dir, "stream_idle_players")
    stream = table_stream(spark, data_dir, "user_sessions", files_per_batch=files_per_batch)
    return run_stream(metrics.idle_players(stream), table, checkpoint, add_open=False)


STREAM_IDLE_PLAYERS_SQL = """WITH s AS (
  SELECT user_id, ts, lead(ts) OVER (PARTITION BY user_id ORDER BY ts) AS following
  FROM (SELECT DISTINCT user_id, ts FROM user_sessions WHERE user_id IS NOT NULL))
SELECT user_id, ts AS last_seen, ts + INTERVAL 168 HOUR AS silent_at FROM s
WHERE (following IS NULL OR following > ts + INTERVAL 168 HOUR)
  AND ts + INTERVAL 168 HOUR < (SELECT max(ts) FROM user_sessions) - INTERVAL 3 DAY"""
