"""Classification: label, training table and split against SQL; model quality and laws."""

import pytest

from gamelens.operators import classification as clf
from gamelens.plans import classification as plans
from tests.conftest import assert_matches_sql

CASES = [
    (plans.label_spenders, plans.LABEL_SPENDERS_SQL),
    (plans.prepare_training, plans.PREPARE_TRAINING_SQL),
    (plans.split_train_test, plans.SPLIT_TRAIN_TEST_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, sf_dir, duck, query, sql):
    assert_matches_sql(query(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, query, sql):
    assert_matches_sql(query(spark, odd_dir), duck_odd, sql)


def test_tree_beats_majority_on_held_out_players(spark, sf_dir):
    scored = plans.classify_spenders(spark, sf_dir)
    split = plans.split_train_test(spark, sf_dir)
    train = split.where("split = 'train'")
    test_ids = {r.user_id for r in split.where("split = 'test'").collect()}
    rows = scored.collect()
    assert {r.user_id for r in rows} == test_ids
    assert not test_ids & {r.user_id for r in train.collect()}
    majority = clf.majority_label(train)
    acc = sum(r.label == r.prediction for r in rows) / len(rows)
    base = sum(r.label == majority for r in rows) / len(rows)
    assert acc >= base


def test_confusion_matrix_laws(spark, sf_dir):
    cm = {(r.label, r.prediction): r.n for r in plans.confusion_matrix(spark, sf_dir).collect()}
    assert set(cm) == {(0, 0), (0, 1), (1, 0), (1, 1)}
    test = plans.split_train_test(spark, sf_dir).where("split = 'test'").collect()
    for label in (0, 1):
        assert cm[(label, 0)] + cm[(label, 1)] == sum(r.label == label for r in test)


def test_confusion_matrix_of_a_fixed_rule(spark):
    scored = spark.createDataFrame([(1, 0, 0), (2, 0, 1), (3, 1, 1), (4, 1, 1)],
                                   "user_id bigint, label int, prediction int")
    got = {(r.label, r.prediction): r.n for r in clf.confusion_matrix(scored).collect()}
    assert got == {(0, 0): 1, (0, 1): 1, (1, 0): 0, (1, 1): 2}


def test_planted_rule_is_learned(spark):
    # Made-up players: label is 1 exactly on iphone and mac.
    rows = [(i, p, i % 7, i % 5, int(p in ("iphone", "mac")))
            for i, p in enumerate(["iphone", "android", "mac", "windows", "linux"] * 40)]
    df = spark.createDataFrame(rows, "user_id bigint, platform string, game_clicks bigint, ad_clicks bigint, label int")
    scored = clf.classify_spenders(df).collect()
    assert all(r.label == r.prediction for r in scored)


def test_tune_tree_selects_one(spark, sf_dir):
    grid = plans.tune_tree(spark, sf_dir).collect()
    assert len(grid) == 12 and sum(r.selected for r in grid) == 1
    best = [r for r in grid if r.selected][0]
    assert best.accuracy == max(r.accuracy for r in grid)
    assert best.n_nodes == min(r.n_nodes for r in grid if r.accuracy == best.accuracy)


def test_spender_classification_job(spark, sf_dir, tmp_path):
    row = plans.spender_classification(spark, sf_dir, str(tmp_path / "clf")).collect()[0]
    assert row.n_train > 0 and row.n_test > 0
    assert row.accuracy >= row.baseline_accuracy
    assert spark.read.parquet(str(tmp_path / "clf" / "confusion")).count() == 4
