"""How much each player will spend: the training table and the regression."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamelens.functions import usable_price
from gamelens.operators import dedup
from gamelens.operators.churn import churn_table


def spend_table(sessions: DataFrame, days: DataFrame, buys: DataFrame, cut: str) -> DataFrame:
    """One row per player with a session start before the UTC date ``cut``: predictors and ``spend_after``.

    The predictors describe earlier days only; ``days`` is the daily activity per
    player. ``spend_after`` is what the player pays from ``cut`` on, 0.0 if nothing.
    """
    moment = F.lit(f"{cut} 00:00:00Z").cast("timestamp")
    later = (dedup.purchases(buys, ["ts", "user_id", "price"]).where(F.col("ts") >= moment)
             .groupBy("user_id").agg(F.sum(usable_price("price")).alias("spend_after")))
    return churn_table(sessions, days, cut).drop("churned").join(later, "user_id", "left").na.fill(0.0, ["spend_after"])


def fit_spend(train: DataFrame) -> PipelineModel:
    """A ridge regression on all predictors and their logarithms, as the effect of one more click shrinks with their number."""
    if train.isEmpty():
        raise ValueError("no training rows")
    names = [c for c in train.columns if c not in ("user_id", "spend_after")]
    logs = SQLTransformer(statement=f"SELECT *, {', '.join(f'log1p({c}) AS _log_{c}' for c in names)} FROM __THIS__")
    return Pipeline(stages=[
        logs, VectorAssembler(inputCols=[*names, *(f"_log_{c}" for c in names)], outputCol="_features"),
        LinearRegression(featuresCol="_features", labelCol="spend_after", predictionCol="_prediction", regParam=1.0,
                         solver="normal"),
    ]).fit(train)


def predict_spend(model: PipelineModel, players: DataFrame) -> DataFrame:
    """user_id, spend_after and predicted_spend, which is never below 0."""
    return model.transform(players).select("user_id", "spend_after", F.greatest("_prediction", F.lit(0.0)).alias("predicted_spend"))
