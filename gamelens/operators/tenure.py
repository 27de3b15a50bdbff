"""How long players stay, and how many sessions are open at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gamelens.functions.time import MICROS_PER_DAY, utc_date
from gamelens.session import cut_lineage

MINUTE = 60_000_000


def player_survival(sessions: DataFrame, silent_days: int = 14) -> DataFrame:
    """day, at_risk, stopped and survival: the share of players who still play that many days after their first session.

    The Kaplan-Meier estimate. A player has stopped when the last session started over
    ``silent_days`` before the newest one of all; the others may still be playing, so
    they count as long as they were seen. Days on which nobody stopped have a row too.
    """
    started = F.unix_micros("ts")
    players = cut_lineage(sessions.where("session_type = 'start' and user_id is not null and ts is not null").groupBy("user_id")
                          .agg(F.min(started).alias("first"), F.max(started).alias("last")))
    newest = players.agg(F.max("last")).first()[0]
    if newest is None:
        return players.sparkSession.createDataFrame([], "day int, at_risk bigint, stopped bigint, survival double")
    tenure = F.floor((F.col("last") - F.col("first")) / MICROS_PER_DAY).cast("int")
    ended = players.groupBy(tenure.alias("day")).agg(
        F.count(F.lit(1)).alias("players"), F.count_if(F.col("last") < newest - silent_days * MICROS_PER_DAY).alias("stopped"))
    # From here on there is one row per day of tenure.
    days = ended.agg(F.explode(F.sequence(F.lit(0), F.max("day"))).alias("day")).join(ended, "day", "left").select(
        "day", F.coalesce("players", F.lit(0)).alias("players"), F.coalesce("stopped", F.lit(0)).alias("stopped"))
    up, down = Window.orderBy("day"), Window.orderBy(F.desc("day"))
    at_risk = days.withColumn("at_risk", F.sum("players").over(down))
    return at_risk.select("day", "at_risk", "stopped", F.product(1 - F.col("stopped") / F.col("at_risk")).over(up).alias("survival"))


def peak_concurrency(sessions: DataFrame) -> DataFrame:
    """day, peak_sessions and peak_ts: the most sessions open at once on each UTC day, and the first moment of it.

    A session is open from its start up to, not including, its end. Changes are summed
    up per moment. Running sums take two steps, over the minutes of a day and within
    each minute, so that no task gets all changes of a busy day.
    """
    markers = sessions.groupBy("user_session_id").agg(
        F.min(F.when(F.col("session_type") == "start", F.unix_micros("ts"))).alias("first"),
        F.min(F.when(F.col("session_type") == "end", F.unix_micros("ts"))).alias("end"))
    number = lambda at: F.floor(at / MICROS_PER_DAY)
    daily = markers.where("first < end").select("first", "end", F.explode(
        F.sequence(number(F.col("first")), number(F.col("end") - 1))).alias("day"))
    midnight = F.col("day") * MICROS_PER_DAY
    changes = daily.select("day", F.inline(F.array(
        F.struct(F.greatest("first", midnight).alias("at"), F.lit(1).alias("change")),
        F.struct(F.least("end", midnight + MICROS_PER_DAY).alias("at"), F.lit(-1).alias("change")))))
    moments = cut_lineage(changes.where(F.col("at") < midnight + MICROS_PER_DAY).groupBy("day", "at")
                          .agg(F.sum("change").alias("change")).withColumn("minute", F.floor(F.col("at") / MINUTE)))
    before = Window.partitionBy("day").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = moments.groupBy("day", "minute").agg(F.sum("change").alias("total")).select(
        "minute", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("open"))
    within = Window.partitionBy("minute").orderBy("at")
    levels = moments.join(minutes, "minute").select("day", "at", (F.col("open") + F.sum("change").over(within)).alias("level"))
    peak = levels.groupBy("day").agg(F.max(F.struct("level", (-F.col("at")).alias("earlier"))).alias("peak"))
    moment = F.timestamp_micros(-F.col("peak.earlier"))
    return peak.select(utc_date(moment).alias("day"), F.col("peak.level").alias("peak_sessions"), moment.alias("peak_ts"))
