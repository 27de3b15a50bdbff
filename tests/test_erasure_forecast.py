"""Erasing players from all tables, buying that spreads through the chat, and the spend forecast."""

import datetime as dt

import pytest

from gamelens.operators.contagion import buying_through_chat
from gamelens.operators.erasure import ERASED_TABLES
from gamelens.plans import chat, ingest, player_days
from gamelens.sources import SCHEMAS, read_delivered
from tests.conftest import assert_matches_sql, assert_rows_equal


def ids(spark, *users):
    return spark.createDataFrame([(u,) for u in users], "user_id bigint")


@pytest.fixture
def small(spark, tmp_path):
    """Made-up tables of players 1, 2 and 3; every row not named is empty."""
    rows = {
        "users": [dict(user_id=1, nick="a"), dict(user_id=2, nick="b"), dict(user_id=2, nick="b"), dict()],
        "team_assignments": [dict(user_id=1), dict(user_id=3)],
        "user_sessions": [dict(user_id=1, user_session_id=10), dict(user_id=2, user_session_id=20), dict(user_session_id=30)],
        "game_clicks": [dict(click_id=1, user_session_id=10), dict(click_id=2, user_session_id=20), dict(click_id=3),
                        dict(click_id=4, user_id=2, user_session_id=10), dict(click_id=5, user_id=1, user_session_id=20),
                        dict(click_id=6, user_session_id=1)],
        "buy_clicks": [], "ad_clicks": [dict(tx_id=1, user_id=1)] * 2,
        "chat_sessions": [dict(session_id=1, user_id=1), dict(session_id=2, user_id=3), dict(session_id=3)],
        "chat_items": [dict(item_id=1, user_id=1), dict(item_id=2, user_id=2), dict(item_id=3)],
        "chat_responses": [dict(item_id=2, parent_item_id=1), dict(item_id=1, parent_item_id=3), dict(item_id=3, parent_item_id=2),
                           dict(item_id=3), dict()],
    }
    folder = str(tmp_path / "raw")
    for name, held in rows.items():
        full = [tuple(r.get(c) for c in SCHEMAS[name].fieldNames()) for r in held]
        spark.createDataFrame(full, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_erased_players_leave_nothing_behind(spark, small, tmp_path):
    out = str(tmp_path / "out")
    report = {r.table_name: tuple(r)[1:] for r in ingest.erase_players(spark, small, ids(spark, 1, 1, None, 99), out).collect()}
    assert report == {
        "users": (4, 1, 0, 3), "team_assignments": (2, 1, 0, 1), "user_sessions": (3, 1, 0, 2), "game_clicks": (6, 2, 0, 4),
        "buy_clicks": (0, 0, 0, 0), "ad_clicks": (2, 2, 0, 0), "chat_sessions": (3, 0, 1, 3), "chat_items": (3, 1, 0, 2),
        "chat_responses": (5, 2, 0, 3)}
    left = read_delivered(spark, out, ERASED_TABLES)
    assert sorted(r.click_id for r in left["game_clicks"].collect()) == [2, 3, 4, 6]
    assert sorted((r.session_id, r.user_id) for r in left["chat_sessions"].fillna(0).collect()) == [(1, 0), (2, 3), (3, 0)]


def test_erasing_again_changes_nothing(spark, odd_dir, tmp_path):
    asked = spark.range(0, 200_000, 50).toDF("user_id")
    first, again = str(tmp_path / "first"), str(tmp_path / "again")
    for _ in range(2):  # the second run replaces what the first has written
        report = ingest.erase_players(spark, odd_dir, asked, first).collect()
    assert all(r.n_deleted + r.n_left == r.n_rows for r in report) and sum(r.n_deleted for r in report) > 0
    assert all(r.n_deleted == r.n_cleared == 0 for r in ingest.erase_players(spark, first, asked, again).collect())
    before, after = (read_delivered(spark, folder, ERASED_TABLES) for folder in (first, again))
    for name in ERASED_TABLES:
        assert before[name].columns == after[name].columns == read_delivered(spark, odd_dir, [name])[name].columns
        assert_rows_equal(before[name].collect(), after[name].collect())


def test_new_buyers_by_partners(spark, odd_dir, duck_odd):
    assert_matches_sql(chat.buying_through_chat(spark, odd_dir), duck_odd, chat.BUYING_THROUGH_CHAT_SQL)


def test_partners_count_once_and_only_before_the_cut(spark):
    day = lambda n: dt.datetime(2025, 6, n)
    items = spark.createDataFrame([(i, None, u, None) for i, u in enumerate([1, 2, 3, 4, None])], SCHEMAS["chat_items"])
    replies = spark.createDataFrame([
        (0, 1, day(1)), (0, 1, day(1)), (1, 0, day(1)),   # players 1 and 2, three times
        (2, 1, day(1)), (3, 0, day(2)), (4, 0, day(1)), (0, 0, day(1)), (3, 2, None)], SCHEMAS["chat_responses"])
    bought = spark.createDataFrame([(1, day(1), None, None, 2, None, None), (2, day(2), None, None, 1, None, float("nan")),
                                    (3, None, None, None, 3, None, 1.0)], SCHEMAS["buy_clicks"])
    rows = buying_through_chat(replies, items, bought, "2025-06-02 00:00:00").collect()
    assert list(map(tuple, rows)) == [(1, 1, 2, 1, 0.5)]
    assert buying_through_chat(replies.limit(0), items, bought, "2025-06-02 00:00:00").collect() == []


def test_forecast_finds_big_spenders(spark, sf_dir, tmp_path):
    rows = sorted(player_days.spend_forecast(spark, sf_dir, str(tmp_path)).collect(), key=lambda r: -r.predicted_spend)
    top, rest = rows[:len(rows) // 10], rows[len(rows) // 10:]
    mean = lambda part: sum(r.spend_after for r in part) / len(part)
    assert all(r.predicted_spend >= 0 for r in rows)
    assert mean(top) > 1.5 * mean(rest)
    assert 0.5 < sum(r.predicted_spend for r in rows) / sum(r.spend_after for r in rows) < 2


def test_forecast_labels_match_the_purchases(spark, odd_dir, duck_odd, tmp_path):
    player_days.spend_forecast(spark, odd_dir, str(tmp_path))
    labels = spark.read.parquet(f"{tmp_path}/players").select("user_id", "spend_after")
    assert_matches_sql(labels, duck_odd, player_days.SPEND_AFTER_SQL)
