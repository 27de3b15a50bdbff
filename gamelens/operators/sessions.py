"""Game sessions, level timings and team membership intervals."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gamelens.functions import usable_price
from gamelens.operators import dedup
from gamelens.operators.purchases import smallest_platform
from gamelens.session import cut_lineage


def whole_seconds_between(start, end):
    """end - start in whole seconds, rounded down; null if either is null."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.floor((F.unix_micros(e) - F.unix_micros(s)) / 1_000_000).cast("bigint")


def session_bounds(sessions: DataFrame) -> DataFrame:
    """One row per game session: user_id, platform (smallest non-null), start_ts,
    end_ts and duration_seconds. Copies of a marker row do not matter: the
    aggregation takes minima, so no separate deduplication pass is needed."""
    return (sessions.groupBy("user_session_id")
            .agg(F.min("user_id").alias("user_id"),
                 smallest_platform().alias("platform"),
                 F.min(F.when(F.col("session_type") == "start", F.col("ts"))).alias("start_ts"),
                 F.min(F.when(F.col("session_type") == "end", F.col("ts"))).alias("end_ts"))
            .withColumn("duration_seconds", whole_seconds_between("start_ts", "end_ts")))


def _activity_per_session(clicks: DataFrame, buys: DataFrame, ads: DataFrame) -> DataFrame:
    zero = F.lit(0).cast("bigint")
    frames = [
        dedup.game_clicks(clicks).select(
            "user_session_id", F.lit(1).cast("bigint").alias("game_clicks"),
            F.when(F.col("is_hit") == 1, 1).otherwise(0).cast("bigint").alias("hits"),
            zero.alias("purchases"), F.lit(None).cast("double").alias("revenue"), zero.alias("ad_clicks")),
        dedup.purchases(buys).select(
            "user_session_id", zero.alias("game_clicks"), zero.alias("hits"),
            F.lit(1).cast("bigint").alias("purchases"), usable_price("price").alias("revenue"),
            zero.alias("ad_clicks")),
        dedup.ad_clicks(ads).select(
            "user_session_id", zero.alias("game_clicks"), zero.alias("hits"), zero.alias("purchases"),
            F.lit(None).cast("double").alias("revenue"), F.lit(1).cast("bigint").alias("ad_clicks")),
    ]
    stacked = reduce(lambda a, b: a.unionByName(b), frames)
    return stacked.groupBy("user_session_id").agg(
        F.sum("game_clicks").alias("game_clicks"), F.sum("hits").alias("hits"),
        F.sum("purchases").alias("purchases"), F.sum("revenue").alias("revenue"),
        F.sum("ad_clicks").alias("ad_clicks"))


def session_summary(sessions: DataFrame, clicks: DataFrame, buys: DataFrame, ads: DataFrame) -> DataFrame:
    """One row per game session with its bounds and what happened in it.

    The three activity tables are stacked and summed per session in a single
    aggregation (one shuffle for all three), then matched to the session
    bounds; both sides are partitioned by session id for the join.
    """
    activity = _activity_per_session(clicks, buys, ads)
    out = session_bounds(sessions).join(activity, "user_session_id", "left")
    return out.select(
        "user_session_id", "user_id", "platform", "start_ts", "end_ts", "duration_seconds",
        F.coalesce("game_clicks", F.lit(0)).cast("bigint").alias("game_clicks"),
        F.coalesce("hits", F.lit(0)).cast("bigint").alias("hits"),
        F.coalesce("purchases", F.lit(0)).cast("bigint").alias("purchases"),
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
        F.coalesce("ad_clicks", F.lit(0)).cast("bigint").alias("ad_clicks"))


def level_durations(level_events: DataFrame) -> DataFrame:
    """Per team and level: earliest start, earliest end, and whole seconds between."""
    return (level_events.groupBy("team_id", "team_level")
            .agg(F.min(F.when(F.col("event_type") == "start", F.col("ts"))).alias("start_ts"),
                 F.min(F.when(F.col("event_type") == "end", F.col("ts"))).alias("end_ts"))
            .withColumn("duration_seconds", whole_seconds_between("start_ts", "end_ts")))


def level_funnel(level_events: DataFrame) -> DataFrame:
    """Per team level: teams_started (a start event at the level), teams_finished
    (an end event), teams_started_next (started the level and also the level
    after it) and finish_rate (finished / started).

    Events are first reduced to one row per team and level; the next level is
    an equi-join on (team, level), so the work grows with the team-levels and a
    team with very many events is one row per level.
    """
    per_level = (level_events.groupBy("team_id", "team_level")
                 .agg(F.max(F.col("event_type") == "start").alias("started"),
                      F.max(F.col("event_type") == "end").alias("finished")))
    next_started = (per_level.where(F.col("started"))
                    .select("team_id", (F.col("team_level") - 1).alias("team_level"),
                            F.lit(True).alias("started_next")))
    joined = per_level.join(next_started, ["team_id", "team_level"], "left")
    out = joined.groupBy("team_level").agg(
        F.count_if(F.col("started")).alias("teams_started"),
        F.count_if(F.col("finished")).alias("teams_finished"),
        F.count_if(F.col("started") & F.col("started_next")).alias("teams_started_next"))
    return out.withColumn("finish_rate", F.try_divide(F.col("teams_finished").cast("double"),
                                                      F.col("teams_started").cast("double")))


def next_in_order(df: DataFrame, key: str, order: list[str], value: str, out: str,
                  partitions: int | None = None) -> DataFrame:
    """Adds ``out``: ``value`` of the next row of the same ``key`` in ``order``
    (null for a key's last row).

    A ranking window partitioned by ``key`` would sort all rows of a key in one
    task. Instead the rows are range-partitioned on (key, order), which splits
    a hot key across several partitions, and the next row is found within
    each (key, partition) slice. A slice's last row takes the first value of
    the key's next slice; that lookup table has one row per slice, at most
    one per partition for any key. The slice numbers come from partition ids,
    so the sliced rows are checkpointed once and both uses read the same copy.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = cut_lineage(df.repartitionByRange(n, key, *order).withColumn("_slice", F.spark_partition_id()))
    in_slice = Window.partitionBy(key, "_slice").orderBy(*order)
    rows = ranged.withColumn(out, F.lead(value).over(in_slice))
    first = F.min(value) if value == order[0] else F.min_by(value, F.struct(*order))
    slices = ranged.groupBy(key, "_slice").agg(first.alias("_first"))
    next_slice = (slices.withColumn("_next_first", F.lead("_first").over(Window.partitionBy(key).orderBy("_slice")))
                  .select(key, "_slice", "_next_first"))
    return (rows.join(next_slice, [key, "_slice"], "left")
            .withColumn(out, F.coalesce(F.col(out), F.col("_next_first")))
            .drop("_slice", "_next_first"))


def team_membership_history(assignments: DataFrame) -> DataFrame:
    """Membership intervals: each assignment is valid until the same player's next
    one, ordered by time, then id; the last is open (null)."""
    out = next_in_order(assignments, "user_id", ["ts", "assignment_id"], "ts", "valid_to")
    return out.select("assignment_id", "user_id", "team_id", F.col("ts").alias("valid_from"), "valid_to")


def team_level_progress(level_events: DataFrame, teams: DataFrame) -> DataFrame:
    """Per team in ``teams``: strength, levels started, levels finished and the
    median seconds of a finished level.

    The median is exact: it is taken over a team's per-level durations, at
    most one per level, so no group grows with the event volume.
    """
    per_level = level_durations(level_events)
    per_team = per_level.groupBy("team_id").agg(
        F.count("start_ts").alias("levels_started"),
        F.count("end_ts").alias("levels_finished"),
        F.percentile(F.col("duration_seconds").cast("double"), F.lit(0.5)).alias("median_level_seconds"))
    out = teams.select("team_id", "strength").dropDuplicates(["team_id"]).join(per_team, "team_id", "left")
    return out.select("team_id", "strength",
                      F.coalesce("levels_started", F.lit(0)).cast("bigint").alias("levels_started"),
                      F.coalesce("levels_finished", F.lit(0)).cast("bigint").alias("levels_finished"),
                      "median_level_seconds")
