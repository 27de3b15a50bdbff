"""Orders of levels, ads and purchases within sessions that lead to a purchase."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamelens.functions import normalise_category
from gamelens.operators import dedup
from gamelens.session import cut_lineage

LONGEST = 1 << 30  # steps of a path; no session has as many


def session_steps(sessions: DataFrame, ads: DataFrame, buys: DataFrame) -> DataFrame:
    """user_session_id, ts and step: "level N" when a session starts, "ad C" per click, "item N" per purchase."""
    starts = dedup.session_markers(sessions, ["ts", "team_level"]).where("session_type = 'start'")
    level = starts.select("user_session_id", "ts", F.concat(F.lit("level "), "team_level").alias("step"))
    clicks = dedup.ad_clicks(ads, ["user_session_id", "ts", "ad_category"])
    ad = clicks.select("user_session_id", "ts", F.concat(F.lit("ad "), normalise_category("ad_category")).alias("step"))
    items = dedup.purchases(buys, ["user_session_id", "ts", "buy_id"])
    item = items.select("user_session_id", "ts", F.concat(F.lit("item "), "buy_id").alias("step"))
    return level.union(ad).union(item).where("user_session_id is not null and ts is not null and step is not null")


def paths_to_purchase(steps: DataFrame, percent: int = 1) -> DataFrame:
    """path, buy_id, sessions and conversion of every list of steps that ends with a purchase.

    A session contains a list if it has its steps in that order, each later than the
    one before. Lists in at least ``percent`` of a hundred sessions are returned.
    ``conversion`` is the share of the sessions with the path in which the purchase follows.
    """
    moments = steps.groupBy("user_session_id", "ts").agg(F.collect_set("step").alias("steps"))
    sequences = cut_lineage(moments.groupBy("user_session_id").agg(F.array_sort(F.collect_list(F.struct("ts", "steps"))).alias("all"))
                            .select(F.col("all.steps").alias("sequence")))
    n = sequences.count()
    if not n:
        return steps.sparkSession.createDataFrame([], "path string, buy_id bigint, sessions bigint, conversion double")
    # Between two whole numbers, so that rounding can't move the limit.
    least = (-(-n * percent // 100) - 0.5) / n
    found = PrefixSpan(minSupport=least, maxPatternLength=LONGEST).findFrequentSequentialPatterns(sequences)
    # A pattern may hold several steps of one moment; a path has one at a time.
    lists = cut_lineage(found.where(F.forall("sequence", lambda x: F.size(x) == 1))
                        .select(F.flatten("sequence").alias("steps"), F.col("freq").alias("sessions")))
    ends = lists.where((F.size("steps") > 1) & F.element_at("steps", -1).startswith("item ")).select(
        F.slice("steps", F.lit(1), F.size("steps") - 1).alias("before"), F.element_at("steps", -1).alias("item"), "sessions")
    whole = lists.select(F.col("steps").alias("before"), F.col("sessions").alias("with_path"))
    return ends.join(whole, "before").select(
        F.array_join("before", " > ").alias("path"), F.substring("item", 6, 20).cast("bigint").alias("buy_id"), "sessions",
        (F.col("sessions") / F.col("with_path")).alias("conversion"))
