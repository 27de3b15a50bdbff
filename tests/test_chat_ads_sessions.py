"""Communities, cores, recommendations, purchase paths, survival and concurrency, on small cases and against SQL."""

import csv
import datetime as dt
import io
import os
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from gamelens.operators import change_points, communities, components, outliers, recommendations, sequences, tenure
from gamelens.plans import activity, chat, engagement, player_days, purchases
from gamelens.session import cut_lineage
from gamelens.sources import tables
from gamelens.sources.tables import read_records
from tests.conftest import assert_matches_sql
from tests.test_streams_ingest import land_in_pieces

WITH_SQL = [(activity.player_survival, activity.PLAYER_SURVIVAL_SQL), (activity.peak_concurrency, activity.PEAK_CONCURRENCY_SQL),
            (chat.reply_thread_roots, chat.REPLY_THREAD_ROOTS_SQL)]


@pytest.mark.parametrize("query,sql", WITH_SQL, ids=[q.__name__ for q, _ in WITH_SQL])
def test_query_matches_sql(spark, sf_dir, duck, odd_dir, duck_odd, query, sql):
    assert_matches_sql(query(spark, sf_dir), duck, sql)
    assert_matches_sql(query(spark, odd_dir), duck_odd, sql)


def at(day, hour=0, minute=0):
    return dt.datetime(2025, 5, day, hour, minute)


def test_sessions_open_over_midnight_and_end_to_start(spark):
    rows = [(1, at(1, 22), "start"), (1, at(3, 1), "end"), (2, at(1, 23), "start"), (2, at(1, 23, 30), "end"), (3, at(1, 23, 30), "start"),
            (3, at(2), "end"), (4, at(5), "start"), (5, at(5, 2), "start"), (5, at(5, 2), "end"), (1, at(1, 22), "start")]
    found = tenure.peak_concurrency(spark.createDataFrame(rows, "user_session_id long, ts timestamp, session_type string"))
    assert sorted(map(tuple, found.collect())) == [
        (dt.date(2025, 5, 1), 2, at(1, 23)), (dt.date(2025, 5, 2), 1, at(2)), (dt.date(2025, 5, 3), 1, at(3))]
    assert tenure.peak_concurrency(found.selectExpr("peak_sessions user_session_id", "peak_ts ts", "'x' session_type")).count() == 0


def test_survival_allows_for_players_not_seen_to_stop(spark):
    rows = [(1, at(1)), (1, at(3)), (2, at(1)), (3, at(1)), (3, at(29)), (4, at(28)), (5, at(1)), (5, at(3, 1)), (5, at(1))]
    found = tenure.player_survival(spark.createDataFrame([(u, t, "start") for u, t in rows], "user_id long, ts timestamp, session_type string"))
    found = sorted(map(tuple, found.collect()))
    assert [r[0] for r in found] == list(range(29))
    assert found[0] == (0, 5, 1, 0.8) and found[2][:3] == (2, 3, 2) and found[28][1:3] == (1, 0)
    assert found[2][3] == pytest.approx(0.8 / 3) and found[28][3] == found[2][3]


def random_links(seed, n, links):
    rnd = random.Random(seed)
    return [(rnd.randrange(n), rnd.randrange(n)) for _ in range(links)]


def peel(pairs):
    near = defaultdict(set)
    for a, b in pairs:
        if a != b:
            near[a].add(b)
            near[b].add(a)
    core, k, left = {}, 0, {v: set(x) for v, x in near.items()}
    while left:
        v = min(left, key=lambda x: len(left[x]))
        k = max(k, len(left[v]))
        core[v] = k
        for u in left.pop(v):
            left[u].discard(v)
    return {(v, len(near[v]), core[v]) for v in near}


def test_cores_match_peeling(spark):
    pairs = random_links(1, 40, 120) + [(100 + i, 101 + i) for i in range(9)] + [(a, b) for a, b in combinations(range(200, 206), 2)] * 2
    found = communities.chat_cores(spark.createDataFrame(pairs, "src long, dst long"))
    assert {tuple(r) for r in found.collect()} == peel(pairs)


def modularity(pairs, community):
    inside, ends = 0, Counter()
    for a, b in pairs:
        inside += community[a] == community[b]
        ends[community[a]] += 1
        ends[community[b]] += 1
    return inside / len(pairs) - sum((e / (2 * len(pairs))) ** 2 for e in ends.values())


def test_planted_communities_are_found(spark):
    rnd = random.Random(2)
    groups = [range(g * 12, g * 12 + 12) for g in range(6)]
    pairs = [(a, b) for g in groups for a, b in combinations(g, 2) if rnd.random() < 0.6]
    pairs += [(g[0], groups[(i + 1) % 6][5]) for i, g in enumerate(groups)]
    apart = [(1_000, 1_001), (1_001, 1_000), (1_001, 1_001), (2_000, 2_000)]
    found = {r.user_id: r for r in communities.chat_communities(spark.createDataFrame(pairs + apart, "src long, dst long")).collect()}
    own = {v: r.community for v, r in found.items()}
    assert {own[v] for v in (1_000, 1_001)} == {1_000} and 2_000 not in own
    assert modularity(pairs, own) >= modularity(pairs, {v: g for g, members in enumerate(groups) for v in members}) - 0.02
    sizes = Counter(own.values())
    assert all(r.members == sizes[r.community] and r.community == min(v for v in own if own[v] == r.community) for r in found.values())


def contains(moments, steps):
    """Whether the steps stand in this order, each at a later moment: the earliest fit is the best."""
    rest = list(steps)
    for _, here in moments:
        if rest and rest[0] in here:
            rest.pop(0)
    return not rest


def test_purchase_paths_match_brute_force(spark):
    rnd = random.Random(3)
    kinds = ["level 1", "ad toys", "ad cars", "item 1", "item 12"]
    rows = [(s, t, rnd.choice(kinds)) for s in range(60) for t in (rnd.randrange(5) for _ in range(rnd.randint(1, 6)))]
    found = sequences.paths_to_purchase(spark.createDataFrame(rows + rows[:20], "user_session_id long, ts int, step string"), percent=10)
    moments = defaultdict(lambda: defaultdict(set))
    for s, t, step in rows:
        moments[s][t].add(step)
    moments = [sorted(m.items()) for m in moments.values()]
    count = lambda steps: sum(contains(m, steps) for m in moments)
    expected, todo = {}, [(k,) for k in kinds]
    while todo:
        steps = todo.pop()
        n = count(steps)
        if 10 * n >= len(moments):
            todo += [(*steps, k) for k in kinds]
            if len(steps) > 1 and steps[-1].startswith("item"):
                expected[" > ".join(steps[:-1]), int(steps[-1][5:])] = (n, n / count(steps[:-1]))
    assert {(r.path, r.buy_id): (r.sessions, r.conversion) for r in found.collect()} == expected and len(expected) > 5
    assert sequences.paths_to_purchase(spark.createDataFrame([], "user_session_id long, ts int, step string")).count() == 0


def test_recommended_ads_are_new_and_clicked_more_often(spark, sf_dir, tmp_path):
    found = engagement.ad_recommendations(spark, sf_dir, str(tmp_path)).cache()
    ads = spark.read.parquet(f"{sf_dir}/ad_clicks.parquet").where("user_id is not null")
    before, later = ads.where(F.col("ts") < engagement.CUT), ads.where(F.col("ts") >= engagement.CUT)
    assert found.join(before, ["user_id", "ad_id"]).isEmpty()
    players, n_ads = before.select("user_id").distinct().count(), before.select("ad_id").distinct().count()
    assert found.count() == 10 * players == found.select("user_id", "ad_id").distinct().count()
    for ranks in found.groupBy("user_id").agg(F.array_sort(F.collect_list(F.struct("rank", "score"))).alias("r")).limit(50).collect():
        assert [x.rank for x in ranks.r] == list(range(1, 11))
        assert all(a.score >= b.score for a, b in zip(ranks.r, ranks.r[1:]))
    report = spark.read.parquet(f"{tmp_path}/report").first()
    pairs = later.select("user_id", "ad_id").distinct().join(before.select("user_id").distinct(), "user_id").join(
        before.select("ad_id").distinct(), "ad_id").join(before, ["user_id", "ad_id"], "left_anti").count()
    others = players * n_ads - before.select("user_id", "ad_id").distinct().count() - report.recommended
    assert report.clicked / report.recommended > (pairs - report.clicked) / others
    assert os.path.isdir(f"{tmp_path}/model")


def test_players_with_few_ads_left_get_them_all(spark):
    clicks = spark.createDataFrame([(1, a, 1) for a in range(5)] + [(2, 0, 3), (3, 1, 1)], "user_id long, ad_id long, clicks long")
    found = recommendations.recommend_ads(recommendations.fit_preferences(clicks), clicks).collect()
    assert Counter(r.user_id for r in found) == {2: 4, 3: 4}


def test_one_export_is_read_by_several_tasks(spark, tmp_path):
    # Texts with quotes and line breaks, made up for the test.
    rnd = random.Random(5)
    rows = [[str(i), rnd.choice(["plain", 'say "hi"', "two\nlines", '"\n"\n\n,', "a,b", "ends\n", "é" * rnd.randint(0, 60)])] for i in range(3_000)]
    with open(tmp_path / "texts.csv", "w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator="\n").writerows([["id", "text"], *rows])
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        assert spark.read.text(str(tmp_path / "texts.csv")).rdd.getNumPartitions() > 5
        found = read_records(spark, str(tmp_path / "texts.csv")).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert sorted(next(csv.reader(io.StringIO(r.record, newline=""))) for r in found) == sorted(rows)


def test_only_lines_near_records_over_several_lines_are_sorted(spark, tmp_path, monkeypatch):
    # Records made up for the test: blank lines, a Windows line end and a quote that is never closed.
    monkeypatch.setattr(tables, "LINES_PER_PIECE", 3)
    (tmp_path / "a.csv").write_text('id,text\n1,a\n2,b\n\n3,"c\n\n4,d\n5,e\n6,f"\n7,g\r\n8,"h ""\n"\n9,i\n', newline="")
    (tmp_path / "b.csv").write_text("id,text\n1,a\n1,a\n  \n" + "2,b\n" * 9 + '3,"c\n4,d\n', newline="")
    found = read_records(spark, str(tmp_path))
    assert Counter(r.record for r in found.collect()) == Counter(
        ["1,a", "2,b", '3,"c\n\n4,d\n5,e\n6,f"', "7,g", '8,"h ""\n"', "9,i", "1,a", "1,a", *["2,b"] * 9, '3,"c\n4,d'])
    plan = found._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() != "Union":
        plan = plan.children().head()
    assert "Window" not in plan.children().head().toString()


def test_players_of_any_period_within_five_percent(spark, sf_dir, tmp_path):
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    land_in_pieces(sf_dir, "game_clicks", landing, 3, first=1)
    player_days.active_players_any_period(spark, landing, work)
    land_in_pieces(sf_dir, "game_clicks", landing, 3)
    found = player_days.active_players_any_period(spark, landing, work, files_per_batch=1).collect()
    clicks = spark.read.parquet(f"{landing}/game_clicks.parquet").where("user_id is not null")
    players = {r.day: set(r.players) for r in clicks.groupBy(F.to_date("ts").alias("day")).agg(F.collect_set("user_id").alias("players")).collect()}
    days = sorted(players)
    assert len(found) == len({(r.first_day, r.last_day) for r in found}) == len(days) * (len(days) + 1) // 2
    for r in found:
        exact = len(set().union(*(players[d] for d in days if r.first_day <= d <= r.last_day)))
        assert r.first_day <= r.last_day and abs(r.active_players - exact) <= 0.05 * exact


def test_levels_match_all_divisions():
    rnd = np.random.default_rng(6)
    for _ in range(60):
        n = int(rnd.integers(1, 13))
        series = rnd.integers(0, 4, n) + 5.0 * (np.arange(n) > rnd.integers(0, 13))
        options = []
        for k in range(n // 2):
            for cuts in combinations(range(1, n), k):
                levels = np.split(series, cuts)
                if min(map(len, levels)) >= 2:
                    cost = sum(((x - x.mean()) ** 2).sum() for x in levels) + 2 * k * (series.var(ddof=1) * np.log(n) if k else 0)
                    options.append((round(cost, 7), k, cuts))
        assert change_points.level_changes(series, 2) == list(min(options)[2] if options else [])


def test_revenue_levels_of_teams(spark, sf_dir):
    start = dt.datetime(2025, 5, 1, 12)
    rows = [(i, start + dt.timedelta(days=i), 1, 10.0 if i < 15 else 40.0) for i in range(30)] + [(99, start, 2, 5.0), (99, start, 2, 5.0)]
    found = change_points.revenue_change_points(spark.createDataFrame(rows, "tx_id long, ts timestamp, team_id long, price double"))
    assert [tuple(r) for r in found.collect()] == [(1, dt.date(2025, 5, 16), 10.0, 40.0)]
    assert purchases.revenue_change_points(spark, sf_dir).select("team_id", "day").distinct().count() > 0


def test_the_busiest_player_stands_apart(spark, sf_dir):
    found = {r.user_id: r.score for r in activity.unusual_players(spark, sf_dir).collect()}
    clicks = spark.read.parquet(f"{sf_dir}/game_clicks.parquet").where("user_id is not null").groupBy("user_id").count()
    busiest = clicks.orderBy(F.desc("count")).first().user_id
    assert len(found) == clicks.count() >= 500 and all(0 <= s <= 1 for s in found.values())
    assert sum(s >= found[busiest] for s in found.values()) <= len(found) / 20


def test_equal_and_few_players_have_scores(spark):
    rows = [(i, 1, 5, 2, 0, 0, 0) for i in range(40)] + [(99, 30, 9_000, 9_000, 0, 0, 50)]
    figures = spark.createDataFrame(rows, ["user_id", *outliers.FIGURES])
    found = {r.user_id: r.score for r in outliers.unusual_players(figures).collect()}
    assert len({found[i] for i in range(40)}) == 1 and found[99] > found[0]
    for n in (0, 1):
        assert outliers.unusual_players(figures.limit(n)).count() == n


@pytest.mark.parametrize("find", [communities.chat_cores, communities.chat_communities])
def test_steps_over_the_chat_graph_broadcast_nothing(spark, monkeypatch, find):
    plans = []

    def cut(df, *args, **kwargs):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return cut_lineage(df, *args, **kwargs)

    monkeypatch.setattr(communities, "cut_lineage", cut)
    monkeypatch.setattr(components, "cut_lineage", cut)
    find(spark.createDataFrame(random_links(3, 8, 12), "src long, dst long")).collect()
    assert any("Join" in plan for plan in plans) and not any("Broadcast" in plan for plan in plans)


def test_ads_are_recommended_to_players_with_long_ids(spark, tmp_path):
    rnd = random.Random(7)
    far = 1 << 40
    rows = [(tx, at(1), far * rnd.randrange(-20, 20), far + rnd.randrange(15)) for tx in range(200)]
    clicks = spark.createDataFrame(rows, "tx_id long, ts timestamp, user_id long, ad_id long")
    clicks.write.parquet(str(tmp_path / "ad_clicks.parquet"))
    seen, ads = defaultdict(set), {r[3] for r in rows}
    for _, _, user, ad in rows:
        seen[user].add(ad)
    found = defaultdict(set)
    for r in engagement.ad_recommendations(spark, str(tmp_path), str(tmp_path / "out")).collect():
        found[r.user_id].add(r.ad_id)
    assert {u: len(a) for u, a in found.items()} == {u: min(10, len(ads - a)) for u, a in seen.items()}
    assert all(a <= ads - seen[u] for u, a in found.items())
    numbers = spark.read.parquet(str(tmp_path / "out/numbers/user_id")).orderBy("id").collect()
    assert [tuple(r) for r in numbers] == [(u, n) for n, u in enumerate(sorted(seen))]
