"""Spender classification queries and the whole classification job."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamelens.operators import classification as clf
from gamelens.plans.sql_parts import ADS, CLICKS, PURCHASES, USABLE
from gamelens.session import cut_lineage, scratch_dir
from gamelens.sources import read_table, write_table


def _labels(spark, data_dir):
    return clf.label_spenders(read_table(spark, data_dir, "buy_clicks"))


def _training(spark, data_dir):
    return clf.prepare_training(_labels(spark, data_dir), read_table(spark, data_dir, "user_sessions"),
                                read_table(spark, data_dir, "game_clicks"), read_table(spark, data_dir, "ad_clicks"))


def _written_training(spark, data_dir):
    """The training table, written once to the checkpoint folder.

    Fitting, validating and scoring each read the table again; it holds one
    row per labelled buyer, far less than the click tables it is built from.
    """
    return cut_lineage(_training(spark, data_dir))


def label_spenders(spark: SparkSession, data_dir: str) -> DataFrame:
    return _labels(spark, data_dir)


_LABELS = f"""{PURCHASES},
l AS (SELECT user_id, avg({USABLE}) AS avg_price FROM p WHERE user_id IS NOT NULL GROUP BY 1
      HAVING avg({USABLE}) IS NOT NULL)"""

LABEL_SPENDERS_SQL = f"WITH {_LABELS} SELECT user_id, avg_price, CAST(avg_price > 5.0 AS INT) AS label FROM l"


def prepare_training(spark: SparkSession, data_dir: str) -> DataFrame:
    return _training(spark, data_dir)


_TRAINING = f"""{_LABELS}, {CLICKS}, {ADS},
pp AS (SELECT user_id, platform, count(DISTINCT user_session_id) AS n FROM user_sessions
       WHERE platform IS NOT NULL GROUP BY 1, 2),
mp AS (SELECT user_id, platform FROM pp QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY n DESC, platform) = 1),
gc AS (SELECT user_id, count(*) AS n FROM g WHERE user_id IS NOT NULL GROUP BY 1),
ac AS (SELECT user_id, count(*) AS n FROM a GROUP BY 1),
t AS (SELECT l.user_id, mp.platform, coalesce(gc.n, 0) AS game_clicks, coalesce(ac.n, 0) AS ad_clicks,
             CAST(l.avg_price > 5.0 AS INT) AS label
      FROM l JOIN mp USING (user_id) LEFT JOIN gc USING (user_id) LEFT JOIN ac USING (user_id))"""

PREPARE_TRAINING_SQL = f"WITH {_TRAINING} SELECT * FROM t"


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return clf.split_train_test(_training(spark, data_dir)).select("user_id", "label", "split")


SPLIT_TRAIN_TEST_SQL = f"""WITH {_TRAINING}
SELECT user_id, label, CASE WHEN substr(md5('1:' || CAST(user_id AS VARCHAR)), 1, 4) < 'b333'
                            THEN 'train' ELSE 'test' END AS split FROM t"""


def classify_spenders(spark: SparkSession, data_dir: str) -> DataFrame:
    return clf.classify_spenders(_written_training(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return clf.confusion_matrix(clf.classify_spenders(_written_training(spark, data_dir)))


def _train_rows(spark, data_dir):
    split = clf.split_train_test(_written_training(spark, data_dir))
    return split.where(F.col("split") == "train").drop("split")


def tune_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    return clf.tune_tree(_train_rows(spark, data_dir))


def spender_classification(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole classification job.

    Labels buyers, builds and splits the training table, chooses the tree size
    on validation rows inside the train split, refits on all train rows and
    scores the test rows. Writes into ``out_dir`` (default: a new folder under
    the session's checkpoint folder) ``training`` (the labelled, split table),
    ``scored`` (test predictions), ``confusion`` and the fitted ``model``.
    Returns n_train, n_test, accuracy and the accuracy of always predicting
    the training majority label.
    """
    out_dir = out_dir or scratch_dir(spark, "classification")
    training_path = os.path.join(out_dir, "training")
    write_table(clf.split_train_test(_training(spark, data_dir)), training_path)
    split = spark.read.parquet(training_path)
    train = split.where(F.col("split") == "train").drop("split")
    test = split.where(F.col("split") == "test").drop("split")
    choice = clf.selected(clf.tune_tree(train))
    model = clf.fit_tree(train, choice.max_depth, choice.min_instances)
    model.write().overwrite().save(os.path.join(out_dir, "model"))
    write_table(clf.score(model, test), os.path.join(out_dir, "scored"))
    scored = spark.read.parquet(os.path.join(out_dir, "scored"))
    write_table(clf.confusion_matrix(scored), os.path.join(out_dir, "confusion"))
    majority = clf.majority_label(train)
    return (scored.agg(F.count(F.lit(1)).alias("n_test"),
                       F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("accuracy"),
                       F.avg((F.col("label") == majority).cast("double")).alias("baseline_accuracy"))
            .select(F.lit(train.count()).cast("bigint").alias("n_train"), "n_test", "accuracy",
                    "baseline_accuracy"))
