"""Streams, loading jobs and the incremental merge: results against SQL, and
the laws on batch cuts, stops and reruns."""

import datetime as dt
import os
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gamelens.plans import ingest, streams
from gamelens.sources import SCHEMAS, read_table
from gamelens.streaming import metrics
from gamelens.streaming.runner import table_stream
from tests.conftest import assert_matches_sql, assert_rows_equal

STREAMS = [
    (streams.stream_revenue_by_item, streams.STREAM_REVENUE_BY_ITEM_SQL),
    (streams.stream_hit_ratio, streams.STREAM_HIT_RATIO_SQL),
    (streams.stream_ad_clicks_windowed, streams.STREAM_AD_CLICKS_WINDOWED_SQL),
    (streams.stream_chat_activity, streams.STREAM_CHAT_ACTIVITY_SQL),
    (streams.stream_session_durations, streams.STREAM_SESSION_DURATIONS_SQL),
    (streams.stream_idle_players, streams.STREAM_IDLE_PLAYERS_SQL),
]


@pytest.mark.parametrize("query,sql", STREAMS, ids=[q.__name__ for q, _ in STREAMS])
def test_stream_matches_sql(spark, sf_dir, duck, query, sql, tmp_path):
    assert_matches_sql(query(spark, sf_dir, str(tmp_path / "work")), duck, sql)


def land_in_pieces(src_dir, table, dst_dir, pieces, first=None):
    """Copy a table into a landing folder as ``pieces`` files in row order; with
    ``first``, only the first that many files are written now."""
    data = pq.read_table(os.path.join(src_dir, f"{table}.parquet"))
    folder = os.path.join(dst_dir, f"{table}.parquet")
    os.makedirs(folder, exist_ok=True)
    step = -(-data.num_rows // pieces)
    written = []
    for i in range(pieces):
        if first is not None and i >= first:
            break
        path = os.path.join(folder, f"part-{i:04d}.parquet")
        if not os.path.exists(path):
            pq.write_table(data.slice(i * step, step), path)
            stamp = 1_700_000_000 + i
            os.utime(path, (stamp, stamp))
        written.append(path)
    return written


@pytest.mark.parametrize("query,sql,table", [
    (streams.stream_revenue_by_item, streams.STREAM_REVENUE_BY_ITEM_SQL, "buy_clicks"),
    (streams.stream_session_durations, streams.STREAM_SESSION_DURATIONS_SQL, "user_sessions"),
    (streams.stream_ad_clicks_windowed, streams.STREAM_AD_CLICKS_WINDOWED_SQL, "ad_clicks"),
    (streams.stream_hit_ratio, streams.STREAM_HIT_RATIO_SQL, "game_clicks"),
    (streams.stream_idle_players, streams.STREAM_IDLE_PLAYERS_SQL, "user_sessions"),
    (streams.stream_chat_activity, streams.STREAM_CHAT_ACTIVITY_SQL, "chat_items"),
], ids=["revenue_by_item", "session_durations", "ad_clicks_windowed", "hit_ratio", "idle_players", "chat_activity"])
def test_stream_survives_stop_and_restart(spark, sf_dir, duck, tmp_path, query, sql, table):
    landing = str(tmp_path / "landing")
    work = str(tmp_path / "work")
    land_in_pieces(sf_dir, table, landing, 5, first=2)
    land_in_pieces(sf_dir, "chat_sessions", landing, 1)
    query(spark, landing, work)
    land_in_pieces(sf_dir, table, landing, 5)
    query(spark, landing, work)
    again = query(spark, landing, work)
    assert_matches_sql(again, duck, sql)
    windows = spark.read.parquet(f"{work}/windows").drop("_batch")
    assert windows.count() == windows.distinct().count()


def test_stream_of_an_empty_table(spark, sf_dir, tmp_path):
    folder = tmp_path / "landing" / "ad_clicks.parquet"
    folder.mkdir(parents=True)
    for _ in range(2):
        assert streams.stream_ad_clicks_windowed(spark, str(tmp_path / "landing"), str(tmp_path / "work")).isEmpty()
        pq.write_table(pq.read_table(os.path.join(sf_dir, "ad_clicks.parquet")).slice(0, 0), folder / "part-0.parquet")


def test_chat_activity_joins_rooms_by_the_hour(spark, tmp_path):
    # Made-up messages: repeated ones, some without an author, and one in a room that isn't known.
    hour = dt.datetime(2025, 5, 1, 10)
    rows = [(1, 7, 1, 0), (1, 7, 1, 0), (2, 7, 1, 59.99), (3, 8, 2, 5), (4, 8, None, 5), (5, 9, 1, 5), (6, 7, None, 60), (7, 6, 1, 5)]
    items = [(i, room, user, hour + dt.timedelta(minutes=m)) for i, room, user, m in rows]
    folder = str(tmp_path / "landing")
    spark.createDataFrame(items, SCHEMAS["chat_items"]).write.parquet(f"{folder}/chat_items.parquet")
    rooms = [(7, 1, 1, hour, None), (8, 1, 1, hour, None), (9, 2, 1, hour, None)]
    spark.createDataFrame(rooms, SCHEMAS["chat_sessions"]).write.parquet(f"{folder}/chat_sessions.parquet")
    found = streams.stream_chat_activity(spark, folder, str(tmp_path / "work"))
    assert sorted(map(tuple, found.collect())) == [(hour, 1, 4, 2), (hour, 2, 1, 1), (hour + dt.timedelta(hours=1), 1, 1, 0)]
    plan = metrics.chat_activity(table_stream(spark, folder, "chat_items"), read_table(spark, folder, "chat_sessions"))
    plan = plan._jdf.queryExecution().analyzed()
    while plan.nodeName() != "Join":
        plan = plan.children().head()
    assert "window_time" in plan.children().head().toString()


def test_each_silence_is_written_once(spark, tmp_path):
    start = dt.datetime(2025, 5, 1)
    seen = [(1, 0), (2, 0), (3, 0), (1, 7), (2, 7.001), (1, 7), (3, 9), (9, 20), (2, 7.001), (3, 30), (9, 41), (9, 52)]
    rows = [(user, start + dt.timedelta(days=day)) for user, day in seen]
    for i in range(0, len(rows), 3):
        path = tmp_path / "landing" / "user_sessions.parquet" / f"part-{i:02d}.parquet"
        path.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(pa.table({"user_id": [r[0] for r in rows[i:i + 3]], "ts": pa.array([r[1] for r in rows[i:i + 3]], pa.timestamp("us", "UTC"))}), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        if i == 3:
            streams.stream_idle_players(spark, str(tmp_path / "landing"), str(tmp_path / "work"), files_per_batch=1)
    found = streams.stream_idle_players(spark, str(tmp_path / "landing"), str(tmp_path / "work"), files_per_batch=1)
    days = sorted((r.user_id, round((r.last_seen - start) / dt.timedelta(days=1), 3)) for r in found.collect())
    assert days == [(1, 7), (2, 0), (2, 7.001), (3, 0), (3, 9), (3, 30), (9, 20), (9, 41)]
    assert spark.read.parquet(str(tmp_path / "work" / "windows")).count() == len(days)


def test_incremental_merge_ignores_batch_cuts_and_reruns(spark, sf_dir, duck, tmp_path):
    expected = duck.sql(ingest.INCREMENTAL_CLICK_MERGE_SQL).fetchall()
    for pieces in (1, 4):
        landing = str(tmp_path / f"landing{pieces}")
        work = str(tmp_path / f"work{pieces}")
        land_in_pieces(sf_dir, "game_clicks", landing, pieces, first=max(1, pieces // 2))
        ingest.incremental_click_merge(spark, landing, work)
        land_in_pieces(sf_dir, "game_clicks", landing, pieces)
        ingest.incremental_click_merge(spark, landing, work)
        result = ingest.incremental_click_merge(spark, landing, work)
        assert_rows_equal([tuple(r) for r in result.collect()], expected)


def test_merge_replay_of_a_batch_changes_nothing(spark, tmp_path):
    from gamelens.operators.merge import merge_batch, merged_table
    target = str(tmp_path / "t")
    a = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b")], "click_id bigint, v string")
    b = spark.createDataFrame([(2, "b"), (3, "c")], "click_id bigint, v string")
    merge_batch(a, 0, target, "click_id")
    merge_batch(b, 1, target, "click_id")
    merge_batch(b, 1, target, "click_id")
    assert sorted(tuple(r) for r in merged_table(spark, target).collect()) == [(1, "a"), (2, "b"), (3, "c")]


JOBS = [
    (ingest.load_game_tables, ingest.LOAD_GAME_TABLES_SQL),
    (ingest.ingest_click_tables, ingest.INGEST_CLICK_TABLES_SQL),
    (ingest.ingest_chat_graph, ingest.INGEST_CHAT_GRAPH_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_job_report_and_rerun(spark, odd_dir, duck_odd, job, sql, tmp_path):
    out = str(tmp_path / "out")
    assert_matches_sql(job(spark, odd_dir, out), duck_odd, sql)
    assert_matches_sql(job(spark, odd_dir, out), duck_odd, sql)


def test_loaded_tables_keep_every_row(spark, odd_dir, tmp_path):
    out = str(tmp_path / "out")
    ingest.load_game_tables(spark, odd_dir, out)
    for name in ("users", "buy_clicks"):
        src = sorted(map(repr, spark.read.parquet(f"{odd_dir}/{name}.parquet").collect()))
        dst = sorted(map(repr, spark.read.parquet(f"{out}/{name}").collect()))
        assert src == dst


def test_quarantine_holds_incomplete_rows(spark, odd_dir, duck_odd, tmp_path):
    out = str(tmp_path / "out")
    ingest.ingest_click_tables(spark, odd_dir, out)
    q = spark.read.parquet(f"{out}/quarantine/buy_clicks")
    expected = duck_odd.sql("SELECT * FROM buy_clicks WHERE NOT (tx_id IS NOT NULL AND ts IS NOT NULL AND "
                            "user_session_id IS NOT NULL AND team_id IS NOT NULL AND user_id IS NOT NULL AND "
                            "buy_id IS NOT NULL AND price IS NOT NULL AND NOT isnan(price))").fetchall()
    assert_rows_equal([tuple(r) for r in q.collect()], expected)
