"""Spender classification: labels from average purchase price, a training table
of device and activity predictors, a seeded hash split, a decision tree chosen
by validation accuracy (standing in for pruning) and its confusion matrix.

Price, spend and item columns are never predictors (the label is made from
them), and neither is the player id.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamelens.functions import hash_split_flag, usable_price
from gamelens.operators.engagement import ad_clicks_per_user
from gamelens.operators.kpis import main_platform
from gamelens.operators.purchases import player_purchases
from gamelens.operators import dedup

CATEGORICAL = ("platform",)
NUMERIC = ("game_clicks", "ad_clicks")
TRAIN_CUT = "b333"       # first four md5 hex digits below this: about 70% train
VALIDATION_CUT = "4ccc"  # of the train users, about 30% validate
GRID_DEPTHS = (2, 3, 5, 8)
GRID_MIN_INSTANCES = (1, 10, 50)


def label_spenders(buys: DataFrame, threshold: float = 5.0) -> DataFrame:
    """user_id, avg_price (mean usable price) and label = 1 when avg_price > threshold."""
    return (player_purchases(buys).groupBy("user_id")
            .agg(F.avg(usable_price("price")).alias("avg_price"))
            .where(F.col("avg_price").isNotNull())
            .withColumn("label", (F.col("avg_price") > threshold).cast("int")))


def prepare_training(labels: DataFrame, sessions: DataFrame, clicks: DataFrame, ads: DataFrame) -> DataFrame:
    """One complete row per labelled player with a platform: user_id, platform,
    game_clicks, ad_clicks (0 when none) and label."""
    game = (dedup.game_clicks(clicks).where(F.col("user_id").isNotNull())
            .groupBy("user_id").agg(F.count(F.lit(1)).alias("game_clicks")))
    out = (labels.join(main_platform(sessions), "user_id")
           .join(game, "user_id", "left").join(ad_clicks_per_user(ads), "user_id", "left"))
    return out.select("user_id", "platform",
                      F.coalesce("game_clicks", F.lit(0)).cast("bigint").alias("game_clicks"),
                      F.coalesce("ad_clicks", F.lit(0)).cast("bigint").alias("ad_clicks"),
                      "label")


def split_train_test(df: DataFrame, key: str = "user_id", seed: int = 1, cut: str = TRAIN_CUT) -> DataFrame:
    """Adds ``split``: 'train' when md5('<seed>:<key>') starts below ``cut``, else 'test'.
    A row's side depends on its key only."""
    return df.withColumn("split", F.when(hash_split_flag(key, seed, cut), "train").otherwise("test"))


# Concurrent model fits; each is a distributed Spark job of its own.
FIT_THREADS = 4


def _prep_stages() -> list:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in CATEGORICAL]
    assembler = VectorAssembler(inputCols=[f"{c}_idx" for c in CATEGORICAL] + list(NUMERIC),
                                outputCol="features")
    return indexers + [assembler]


def _tree(max_depth: int, min_instances: int, seed: int = 1) -> DecisionTreeClassifier:
    return DecisionTreeClassifier(labelCol="label", featuresCol="features", predictionCol="_prediction",
                                  maxDepth=max_depth, minInstancesPerNode=min_instances, seed=seed)


def tree_pipeline(max_depth: int = 5, min_instances: int = 1, seed: int = 1) -> Pipeline:
    """Platform indexed as a category, assembled with the counts, then a decision tree."""
    return Pipeline(stages=_prep_stages() + [_tree(max_depth, min_instances, seed)])


def fit_tree(train: DataFrame, max_depth: int = 5, min_instances: int = 1) -> PipelineModel:
    if train.isEmpty():
        raise ValueError("no training rows")
    return tree_pipeline(max_depth, min_instances).fit(train)


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """user_id, label and prediction (0 or 1)."""
    return (model.transform(rows)
            .select("user_id", "label", F.col("_prediction").cast("int").alias("prediction")))


def accuracy(scored: DataFrame) -> float | None:
    row = scored.agg(F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("a")).first()
    return row.a


def classify_spenders(training: DataFrame, max_depth: int = 5, min_instances: int = 1) -> DataFrame:
    """Fit a tree on the train split and score the test split."""
    split = split_train_test(training)
    train = split.where(F.col("split") == "train").drop("split").persist()
    try:
        model = fit_tree(train, max_depth, min_instances)
    finally:
        train.unpersist()
    return score(model, split.where(F.col("split") == "test").drop("split"))


def tune_tree(train: DataFrame, depths=GRID_DEPTHS, min_instances=GRID_MIN_INSTANCES) -> DataFrame:
    """Validation accuracy and size of a tree per grid point; ``selected`` marks the
    best accuracy, then fewest nodes, then smaller depth, then larger leaf size.

    Validation rows are a seeded hash split of the train rows (seed 2), so the
    test rows are never seen. The feature preparation is fitted once on the fitting rows; the prepared
    rows are cached and the grid's trees are fitted concurrently.
    """
    parts = train.withColumn("_validate", hash_split_flag("user_id", 2, VALIDATION_CUT))
    fit_rows = parts.where(~F.col("_validate")).drop("_validate")
    if fit_rows.isEmpty():
        raise ValueError("no rows to fit the tree on")
    prep = Pipeline(stages=_prep_stages()).fit(fit_rows)
    fit_vec = prep.transform(fit_rows).select("label", "features").persist()
    val_vec = prep.transform(parts.where(F.col("_validate"))).select("label", "features").persist()

    def one(point):
        depth, leaf = point
        tree = _tree(depth, leaf).fit(fit_vec)
        scored = tree.transform(val_vec).select("label", F.col("_prediction").cast("int").alias("prediction"))
        return (int(depth), int(leaf), int(tree.numNodes), accuracy(scored))

    try:
        with ThreadPoolExecutor(FIT_THREADS) as pool:
            rows = list(pool.map(one, [(d, m) for d in depths for m in min_instances]))
    finally:
        fit_vec.unpersist()
        val_vec.unpersist()
    best = min(rows, key=lambda r: (-(r[3] if r[3] is not None else -1.0), r[2], r[0], -r[1]))
    out = [r + (r == best,) for r in rows]
    return train.sparkSession.createDataFrame(
        out, "max_depth int, min_instances int, n_nodes int, accuracy double, selected boolean")


def confusion_matrix(scored: DataFrame) -> DataFrame:
    """label, prediction, n for all four pairs of classes (0 when none)."""
    pairs = scored.sparkSession.createDataFrame([(a, b) for a in (0, 1) for b in (0, 1)],
                                                "label int, prediction int")
    counts = scored.groupBy("label", "prediction").agg(F.count(F.lit(1)).alias("n"))
    return (pairs.join(counts, ["label", "prediction"], "left")
            .select("label", "prediction", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


@dataclass
class TreeChoice:
    max_depth: int
    min_instances: int


def selected(grid: DataFrame) -> TreeChoice:
    row = grid.where(F.col("selected")).first()
    return TreeChoice(row.max_depth, row.min_instances)


def majority_label(train: DataFrame) -> int:
    """The training majority label, ties to 0."""
    row = train.agg(F.count_if(F.col("label") == 1).alias("ones"), F.count(F.lit(1)).alias("n")).first()
    return 1 if row.ones * 2 > row.n else 0
