"""Which players stop playing: predictors from their past activity, and the classifier."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamelens.functions import utc_date
from gamelens.operators import dedup

COUNTS = ("game_clicks", "hits", "purchases", "revenue", "ad_clicks", "chat_messages")
RECENT_DAYS = 14


def churn_table(sessions: DataFrame, days: DataFrame, cut: str) -> DataFrame:
    """One row per player with a session start before the date ``cut``: predictors and ``churned``.

    ``churned`` is 1 when no session starts from ``cut`` on. The predictors look
    at earlier days only: totals, totals of the last two weeks, active days, and
    the days since the first and last session start. ``days`` is the daily
    activity per player.
    """
    end = F.lit(cut).cast("date")
    age = F.date_diff(end, "day")
    starts = (dedup.session_markers(sessions, ["user_id", "ts"]).where("session_type = 'start' and user_id is not null")
              .select("user_id", utc_date("ts").alias("day")))
    early = F.col("day") < end
    recent = age <= RECENT_DAYS
    played = starts.groupBy("user_id").agg(
        F.count_if(early).alias("sessions"), F.count_if(early & recent).alias("recent_sessions"),
        F.min(F.when(early, age)).alias("days_since_last_session"),
        F.max(F.when(early, age)).alias("days_since_first_session"),
        F.when(F.count_if(~early) > 0, 0).otherwise(1).alias("churned")).where("sessions > 0")
    did = days.where(early).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("active_days"), *[F.sum(c).alias(c) for c in COUNTS],
        *[F.sum(F.when(recent, F.col(c))).alias(f"recent_{c}") for c in COUNTS])
    return played.join(did, "user_id", "left").na.fill(0)


def fit_churn(train: DataFrame) -> PipelineModel:
    """A logistic regression on all predictors, standardised."""
    names = [c for c in train.columns if c not in ("user_id", "churned")]
    return Pipeline(stages=[
        VectorAssembler(inputCols=names, outputCol="_features"),
        LogisticRegression(featuresCol="_features", labelCol="churned", probabilityCol="_probability",
                           predictionCol="_prediction", rawPredictionCol="_raw", regParam=0.01),
    ]).fit(train)


def score_churn(model: PipelineModel, players: DataFrame) -> DataFrame:
    """user_id, churned and the estimated probability of churning."""
    return model.transform(players).select("user_id", "churned", vector_to_array("_probability")[1].alias("risk"))
