"""Profiling, demographics, sessions, teams and daily figures against their SQL statements."""

import pytest

from gamelens.plans import activity, demographics, profiling
from tests.conftest import assert_matches_sql

CASES = [
    (profiling.table_shapes, profiling.TABLE_SHAPES_SQL),
    (profiling.completeness_report, profiling.COMPLETENESS_REPORT_SQL),
    (profiling.drop_incomplete_purchases, profiling.DROP_INCOMPLETE_PURCHASES_SQL),
    (demographics.user_age, demographics.USER_AGE_SQL),
    (demographics.users_with_continent, demographics.USERS_WITH_CONTINENT_SQL),
    (demographics.users_per_continent, demographics.USERS_PER_CONTINENT_SQL),
    (demographics.continent_coverage, demographics.CONTINENT_COVERAGE_SQL),
    (demographics.revenue_by_continent, demographics.REVENUE_BY_CONTINENT_SQL),
    (activity.session_summary, activity.SESSION_SUMMARY_SQL),
    (activity.level_durations, activity.LEVEL_DURATIONS_SQL),
    (activity.team_membership_history, activity.TEAM_MEMBERSHIP_HISTORY_SQL),
    (activity.team_engagement, activity.TEAM_ENGAGEMENT_SQL),
    (activity.daily_kpis, activity.DAILY_KPIS_SQL),
    (activity.user_activity_profile, activity.USER_ACTIVITY_PROFILE_SQL),
    (activity.hot_key_report, activity.HOT_KEY_REPORT_SQL),
    (activity.team_level_progress, activity.TEAM_LEVEL_PROGRESS_SQL),
    (activity.weekly_retention, activity.WEEKLY_RETENTION_SQL),
    (activity.time_to_first_purchase, activity.TIME_TO_FIRST_PURCHASE_SQL),
    (activity.level_funnel, activity.LEVEL_FUNNEL_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, sf_dir, duck, query, sql):
    assert_matches_sql(query(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, query, sql):
    assert_matches_sql(query(spark, odd_dir), duck_odd, sql)


def test_next_in_order_splits_a_hot_key(spark):
    from gamelens.operators.sessions import next_in_order
    # Made-up rows: key 1 holds most rows and spans several range partitions.
    rows = [(1, t, t) for t in range(200)] + [(2, 5, 1000), (2, 3, 1001), (3, 7, 1002)]
    df = spark.createDataFrame(rows, "k bigint, t bigint, id bigint")
    got = {r.id: r.nxt for r in next_in_order(df, "k", ["t", "id"], "t", "nxt", partitions=7).collect()}
    expected = {t: (t + 1 if t < 199 else None) for t in range(200)}
    expected.update({1000: None, 1001: 5, 1002: None})
    assert got == expected


def test_caller_lookup_replaces_the_built_in_map(spark):
    from gamelens.operators.demographics import with_continent
    from gamelens.functions.geo import continent_lookup
    # Made-up players; the caller's lookup moves Turkey to Europe.
    users = spark.createDataFrame([(1, None, "n", None, None, " tr"), (2, None, "n", None, None, "ZZ")],
                                  "user_id bigint, ts timestamp, nick string, twitter string, dob date, country string")
    lookup = continent_lookup(spark).where("country <> 'TR'").unionByName(
        spark.createDataFrame([("TR", "EU", "Europe")], "country string, continent_code string, continent string"))
    got = [tuple(r) for r in with_continent(users, lookup).collect()]
    assert got == [(1, "TR", "EU", "Europe")]
    assert [tuple(r) for r in with_continent(users).collect()] == [(1, "TR", "AS", "Asia")]


def test_weekly_retention_small_case(spark):
    from gamelens.operators.kpis import weekly_retention
    import datetime as dt
    t = dt.datetime
    # Made-up players: 1 and 2 sign up in the week of Monday 2025-05-05, 3 a week later.
    users = spark.createDataFrame(
        [(1, t(2025, 5, 5, 9)), (2, t(2025, 5, 11, 23)), (2, t(2025, 5, 11, 23)), (3, t(2025, 5, 12, 0))],
        "user_id bigint, ts timestamp")
    # Player 1 plays twice in the sign-up week and once two weeks later; player 2
    # only has an end marker; player 3 starts a session before signing up and
    # two in its sign-up week.
    sessions = spark.createDataFrame(
        [(1, "start", t(2025, 5, 5, 10)), (1, "start", t(2025, 5, 6, 10)), (1, "end", t(2025, 5, 13, 1)),
         (1, "start", t(2025, 5, 19, 0)), (2, "end", t(2025, 5, 12, 1)),
         (3, "start", t(2025, 5, 4, 12)), (3, "start", t(2025, 5, 12, 1)), (3, "start", t(2025, 5, 18, 23))],
        "user_id bigint, session_type string, ts timestamp")
    got = {(r.cohort_week, r.week_offset): (r.cohort_players, r.active_players, r.retention)
           for r in weekly_retention(users, sessions).collect()}
    assert got == {(dt.date(2025, 5, 5), 0): (2, 1, 0.5), (dt.date(2025, 5, 5), 2): (2, 1, 0.5),
                   (dt.date(2025, 5, 12), 0): (1, 1, 1.0)}


def test_level_funnel_small_case(spark):
    import datetime as dt
    from gamelens.operators.sessions import level_funnel
    t = dt.datetime(2025, 5, 5)
    # Made-up level events: team 1 starts level 1 twice, finishes it and starts
    # level 2; team 2 starts level 1 only and has an end row at level 3 without a
    # start; team 3 starts level 1 and then level 3, skipping level 2.
    rows = [(1, 1, "start"), (1, 1, "start"), (1, 1, "end"), (1, 2, "start"),
            (2, 1, "start"), (2, 3, "end"), (3, 1, "start"), (3, 3, "start")]
    events = spark.createDataFrame([(i, t, team, level, kind) for i, (team, level, kind) in enumerate(rows)],
                                   "event_id bigint, ts timestamp, team_id bigint, team_level int, event_type string")
    got = {r.team_level: (r.teams_started, r.teams_finished, r.teams_started_next, r.finish_rate)
           for r in level_funnel(events).collect()}
    assert got == {1: (3, 1, 1, 1 / 3), 2: (1, 0, 0, 0.0), 3: (1, 1, 0, 1.0)}
