"""Attribution, baskets, reference checks, daily activity, churn, new players, influence and CSV exports."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gamelens.operators import engagement as ads_ops
from gamelens.operators import player_days as days
from gamelens.operators.influence import player_influence
from gamelens.operators.merge import merge_batch, merged_table
from gamelens.plans import engagement, ingest, player_days, purchases
from gamelens.sources import SCHEMAS, read_export
from tests.conftest import assert_matches_sql, assert_rows_equal
from tests.test_streams_ingest import land_in_pieces

JOBS = [
    (engagement.ad_revenue_attribution, engagement.AD_REVENUE_ATTRIBUTION_SQL),
    (purchases.items_bought_together, purchases.ITEMS_BOUGHT_TOGETHER_SQL),
    (ingest.reference_check, ingest.REFERENCE_CHECK_SQL),
    (player_days.refresh_player_days, player_days.REFRESH_PLAYER_DAYS_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_job_matches_sql(spark, odd_dir, duck_odd, job, sql):
    assert_matches_sql(job(spark, odd_dir), duck_odd, sql)


def at(hour, minute=0):
    return dt.datetime(2025, 5, 1, hour, minute)


def test_purchases_go_to_the_last_ad_before_them(spark):
    ads = spark.createDataFrame([
        (1, at(9, 50), 7, 1, 1, 1, " Toys "), (2, at(12), 7, 1, 1, 1, "games"), (3, at(12), 7, 1, 1, 1, "TOYS"),
        (4, at(20), 8, 1, 1, 1, "music"), (5, at(13), 7, 1, 1, 1, None)], SCHEMAS["ad_clicks"])
    buys = spark.createDataFrame([
        (1, at(11), 7, 1, 1, 1, 2.0),       # two hours after the first ad
        (2, at(12), 7, 1, None, 1, 3.0),    # same time as two ads: the larger tx_id
        (3, at(14), 7, 1, 1, 1, 5.0),       # an ad without a category
        (4, at(19), 8, 1, 1, 1, 7.0),       # before any ad
        (5, at(9), 9, 1, 1, 1, None)], SCHEMAS["buy_clicks"])
    rows = ads_ops.ad_revenue_attribution(buys.union(buys), ads.union(ads)).collect()
    assert sorted(map(tuple, rows)) == [("games", 1, 0, 0.0), ("music", 1, 0, 0.0), ("toys", 2, 2, 5.0)]


def test_orphans_are_quarantined_whole(spark, odd_dir, duck_odd, tmp_path):
    ingest.reference_check(spark, odd_dir, str(tmp_path))
    expected = duck_odd.sql("""SELECT * FROM chat_responses r WHERE NOT EXISTS (SELECT 1 FROM chat_items i WHERE
        i.item_id = r.item_id) OR NOT EXISTS (SELECT 1 FROM chat_items i WHERE i.item_id = r.parent_item_id)""")
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/chat_responses").collect(), expected.fetchall())


def test_player_days_survive_stop_late_rows_and_rerun(spark, odd_dir, duck_odd, tmp_path):
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    tables = ("game_clicks", "buy_clicks", "ad_clicks", "chat_items")
    for first in (2, None, None):
        for table in tables:
            land_in_pieces(odd_dir, table, landing, 3, first=first)
        result = player_days.refresh_player_days(spark, landing, work, files_per_batch=4)
    assert_matches_sql(result, duck_odd, player_days.REFRESH_PLAYER_DAYS_SQL)


def test_merge_by_day_keeps_each_key_once(spark, tmp_path):
    rows = lambda *ids: spark.createDataFrame([(i, i // 2) for i in ids], "click_id bigint, n int")
    day = F.date_add(F.lit("2025-01-01").cast("date"), F.when(F.col("n") < 3, F.col("n")))
    for number, ids in enumerate([(1, 2, 2, 7), (2, 3, 4, 7), (1, 8, 9)]):
        merge_batch(rows(*ids), number, str(tmp_path / "t"), "click_id", day)
    assert sorted(r.click_id for r in merged_table(spark, str(tmp_path / "t")).collect()) == [1, 2, 3, 4, 7, 8, 9]


def test_churn_scores_rank_leavers_higher(spark, sf_dir):
    rows = player_days.churn_prediction(spark, sf_dir).collect()
    left, stayed = ([r.risk for r in rows if r.churned == c] for c in (1, 0))
    wins = sum((a > b) + (a == b) / 2 for a in left for b in stayed)
    assert all(0 <= r.risk <= 1 for r in rows)
    assert wins > 0.55 * len(left) * len(stayed)


def test_influence_solves_the_pagerank_equation(spark):
    links = [(1, 2), (1, 2), (1, 3), (2, 3), (3, 1), (4, 3), (5, 4), (3, 6), (7, 7)]
    found = dict(map(tuple, player_influence(spark.createDataFrame(links, "src bigint, dst bigint")).collect()))
    links = [x for x in links if x[0] != x[1]]
    out = {v: sum(s == v for s, _ in links) for v in found}
    lost = sum(found[v] for v in found if not out[v])
    assert sorted(found) == [1, 2, 3, 4, 5, 6] and sum(found.values()) == pytest.approx(1)
    for v in found:
        passed = sum(found[s] / out[s] for s, d in links if d == v)
        assert found[v] == pytest.approx(0.15 / 6 + 0.85 * (passed + lost / 6), rel=1e-3)
    assert player_influence(spark.createDataFrame([], "src bigint, dst bigint")).collect() == []


def test_export_keeps_text_and_sets_damaged_records_apart(spark, tmp_path):
    # Made-up records, some of them damaged on purpose.
    (tmp_path / "teams.csv").write_text(
        'name,teamId,createdTs,endTs,strength,currentLevel\n'
        '" a, ""b"" \\\nc ",1,2025-05-01T10:00:00.000001Z,,0.5,3\n'
        '"",2,2025-05-01T10:00:00Z,,NaN,3\n'
        ',3,2025-05-01T10:00:00Z,,,\n'
        'x,4,n/a,,0.5,3\n'
        'x,5,2025-05-01T10:00:00Z,,0.5,3000000000\n'
        'x,6\n', newline="")
    good, bad = read_export(spark, str(tmp_path / "teams.csv"), "teams")
    assert good.schema == SCHEMAS["teams"]
    assert {r.team_id: r.name for r in good.collect()} == {1: ' a, "b" \\\nc ', 2: "", 3: None}
    assert good.where("team_id = 1").first().created_ts.microsecond == 1
    assert sorted(r.teamId for r in bad.collect()) == ["4", "5", "6"]


def test_long_tables_of_activity_are_dealt_to_more_tasks(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(days, "ROWS_PER_TASK", 20)
    rows = spark.range(400).selectExpr("'ad_clicks' kind", "id", "id % 50 user_id", "cast(null as boolean) is_hit",
                                       "cast(null as double) price", "date_add(date'2025-05-05', int(id % 2)) day")
    found = days.player_days(rows)
    assert found.rdd.getNumPartitions() == 21 and {r.ad_clicks for r in found.collect()} == {8}
    days.refresh(rows, 0, str(tmp_path))
    sizes = spark.read.parquet(f"{tmp_path}/rows").groupBy(F.input_file_name()).count().collect()
    assert len(sizes) > 10 and sum(r["count"] for r in sizes) == 400


def test_records_of_an_export_are_parsed_once(spark, tmp_path):
    (tmp_path / "teams.csv").write_text("teamId,name\n1,a\nx,b\n")
    good, bad = read_export(spark, str(tmp_path / "teams.csv"), "teams")
    assert not any("from_csv" in df._jdf.queryExecution().optimizedPlan().toString() for df in (good, bad))
    assert (good.count(), bad.count()) == (1, 1)
