"""Session, level, team and daily queries, and the wide per-player profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gamelens.operators import approx, kpis, outliers, sessions, teams, tenure
from gamelens.plans.sql_parts import ADS, AGE, CLICKS, MESSAGES, PURCHASES, USABLE, USERS, seconds_between
from gamelens.sources import read_table


def _t(spark, data_dir, name):
    return read_table(spark, data_dir, name)


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.session_summary(_t(spark, data_dir, "user_sessions"), _t(spark, data_dir, "game_clicks"),
                                    _t(spark, data_dir, "buy_clicks"), _t(spark, data_dir, "ad_clicks"))


SESSION_SUMMARY_SQL = f"""
WITH {CLICKS}, {PURCHASES}, {ADS},
b AS (SELECT user_session_id, min(user_id) AS user_id, min(platform) AS platform,
             min(ts) FILTER (WHERE session_type = 'start') AS start_ts,
             min(ts) FILTER (WHERE session_type = 'end') AS end_ts
      FROM user_sessions GROUP BY user_session_id),
gs AS (SELECT user_session_id, count(*) AS n, count(*) FILTER (WHERE is_hit = 1) AS hits FROM g GROUP BY 1),
ps AS (SELECT user_session_id, count(*) AS n, sum({USABLE}) AS revenue FROM p GROUP BY 1),
ads AS (SELECT user_session_id, count(*) AS n FROM a GROUP BY 1)
SELECT b.user_session_id, b.user_id, b.platform, b.start_ts, b.end_ts,
       {seconds_between('b.start_ts', 'b.end_ts')} AS duration_seconds,
       coalesce(gs.n, 0) AS game_clicks, coalesce(gs.hits, 0) AS hits,
       coalesce(ps.n, 0) AS purchases, coalesce(ps.revenue, 0.0) AS revenue,
       coalesce(ads.n, 0) AS ad_clicks
FROM b LEFT JOIN gs USING (user_session_id) LEFT JOIN ps USING (user_session_id)
       LEFT JOIN ads USING (user_session_id)
"""


def level_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.level_durations(_t(spark, data_dir, "level_events"))


LEVEL_DURATIONS_SQL = f"""
WITH l AS (SELECT team_id, team_level, min(ts) FILTER (WHERE event_type = 'start') AS start_ts,
                  min(ts) FILTER (WHERE event_type = 'end') AS end_ts
           FROM level_events GROUP BY 1, 2)
SELECT team_id, team_level, start_ts, end_ts, {seconds_between('start_ts', 'end_ts')} AS duration_seconds
FROM l
"""


def team_membership_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.team_membership_history(_t(spark, data_dir, "team_assignments"))


TEAM_MEMBERSHIP_HISTORY_SQL = """
SELECT assignment_id, user_id, team_id, ts AS valid_from,
       lead(ts) OVER (PARTITION BY user_id ORDER BY ts, assignment_id) AS valid_to
FROM team_assignments
"""


def team_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    return teams.team_engagement(*[_t(spark, data_dir, n) for n in (
        "teams", "team_assignments", "game_clicks", "buy_clicks", "ad_clicks", "chat_sessions", "chat_items")])


TEAM_ENGAGEMENT_SQL = f"""
WITH {CLICKS}, {PURCHASES}, {ADS}, {MESSAGES},
mem AS (SELECT team_id, count(DISTINCT user_id) AS n FROM team_assignments GROUP BY 1),
gt AS (SELECT team_id, count(*) AS n, count(*) FILTER (WHERE is_hit = 1) AS hits FROM g GROUP BY 1),
pt AS (SELECT team_id, count(*) AS n, sum({USABLE}) AS revenue FROM p GROUP BY 1),
adt AS (SELECT team_id, count(*) AS n FROM a GROUP BY 1),
ct AS (SELECT cs.team_id, count(*) AS n FROM m JOIN chat_sessions cs USING (session_id) GROUP BY 1)
SELECT t.team_id, coalesce(mem.n, 0) AS members, coalesce(gt.n, 0) AS game_clicks,
       coalesce(gt.hits, 0) AS hits, coalesce(pt.n, 0) AS purchases, coalesce(pt.revenue, 0.0) AS revenue,
       coalesce(adt.n, 0) AS ad_clicks, coalesce(ct.n, 0) AS chat_messages
FROM (SELECT DISTINCT team_id FROM teams) t
LEFT JOIN mem USING (team_id) LEFT JOIN gt USING (team_id) LEFT JOIN pt USING (team_id)
LEFT JOIN adt USING (team_id) LEFT JOIN ct USING (team_id)
"""


def daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.daily_kpis(*[_t(spark, data_dir, n) for n in (
        "game_clicks", "user_sessions", "buy_clicks", "ad_clicks", "chat_items")])


DAILY_KPIS_SQL = f"""
WITH {PURCHASES}, {ADS}, {MESSAGES},
x AS (
  SELECT CAST(ts AS DATE) AS day, count(DISTINCT user_id) AS au, 0 AS s, 0 AS pu, NULL::DOUBLE AS r, 0 AS ac, 0 AS cm
  FROM game_clicks WHERE user_id IS NOT NULL GROUP BY 1
  UNION ALL SELECT CAST(ts AS DATE), 0, count(DISTINCT user_session_id), 0, NULL, 0, 0
  FROM user_sessions WHERE session_type = 'start' GROUP BY 1
  UNION ALL SELECT CAST(ts AS DATE), 0, 0, count(*), sum({USABLE}), 0, 0 FROM p GROUP BY 1
  UNION ALL SELECT CAST(ts AS DATE), 0, 0, 0, NULL, count(*), 0 FROM a GROUP BY 1
  UNION ALL SELECT CAST(ts AS DATE), 0, 0, 0, NULL, 0, count(*) FROM m GROUP BY 1)
SELECT day, CAST(sum(au) AS BIGINT) AS active_users, CAST(sum(s) AS BIGINT) AS sessions,
       CAST(sum(pu) AS BIGINT) AS purchases, coalesce(sum(r), 0.0) AS revenue,
       CAST(sum(ac) AS BIGINT) AS ad_clicks, CAST(sum(cm) AS BIGINT) AS chat_messages
FROM x GROUP BY day
"""


def user_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.user_activity_profile(*[_t(spark, data_dir, n) for n in (
        "users", "user_sessions", "game_clicks", "buy_clicks", "ad_clicks", "chat_items")])


USER_ACTIVITY_PROFILE_SQL = f"""
WITH {USERS}, {CLICKS}, {PURCHASES}, {ADS}, {MESSAGES},
pp AS (SELECT user_id, platform, count(DISTINCT user_session_id) AS n FROM user_sessions
       WHERE platform IS NOT NULL GROUP BY 1, 2),
mp AS (SELECT user_id, platform FROM pp
       QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY n DESC, platform) = 1),
pu AS (SELECT user_id, count(*) AS n, sum({USABLE}) AS s FROM p GROUP BY 1),
au AS (SELECT user_id, count(*) AS n FROM a GROUP BY 1),
gu AS (SELECT user_id, count(*) AS n, count(*) FILTER (WHERE is_hit = 1) AS hits FROM g GROUP BY 1),
cu AS (SELECT user_id, count(*) AS n FROM m GROUP BY 1)
SELECT u.user_id, CASE WHEN dob IS NOT NULL THEN {AGE} END AS age,
       nullif(upper(trim(country)), '') AS country, mp.platform,
       coalesce(pu.n, 0) AS purchases, coalesce(pu.s, 0.0) AS total_spent, coalesce(au.n, 0) AS ad_clicks,
       coalesce(gu.n, 0) AS game_clicks, coalesce(gu.hits, 0) AS hits, coalesce(cu.n, 0) AS chat_messages
FROM u LEFT JOIN mp USING (user_id) LEFT JOIN pu USING (user_id) LEFT JOIN au USING (user_id)
LEFT JOIN gu USING (user_id) LEFT JOIN cu USING (user_id)
"""


def level_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.level_funnel(_t(spark, data_dir, "level_events"))


LEVEL_FUNNEL_SQL = """
WITH pl AS (SELECT team_id, team_level, bool_or(event_type = 'start') AS started,
                   bool_or(event_type = 'end') AS finished
            FROM level_events GROUP BY 1, 2),
j AS (SELECT a.*, b.team_id IS NOT NULL AS started_next FROM pl a
      LEFT JOIN pl b ON b.team_id = a.team_id AND b.team_level = a.team_level + 1 AND b.started)
SELECT team_level, count(*) FILTER (WHERE started) AS teams_started,
       count(*) FILTER (WHERE finished) AS teams_finished,
       count(*) FILTER (WHERE started AND started_next) AS teams_started_next,
       CAST(count(*) FILTER (WHERE finished) AS DOUBLE) / nullif(count(*) FILTER (WHERE started), 0) AS finish_rate
FROM j GROUP BY team_level
"""


def time_to_first_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.time_to_first_purchase(_t(spark, data_dir, "users"), _t(spark, data_dir, "buy_clicks"))


TIME_TO_FIRST_PURCHASE_SQL = f"""
WITH {USERS}, {PURCHASES},
f AS (SELECT user_id, min(ts) AS first_purchase_ts, count(*) AS purchases FROM p
      WHERE user_id IS NOT NULL GROUP BY 1),
j AS (SELECT u.user_id, u.ts AS signup_ts, f.first_purchase_ts, f.purchases,
             {seconds_between('u.ts', 'f.first_purchase_ts')} AS seconds_to_first_purchase
      FROM u JOIN f USING (user_id))
SELECT user_id, signup_ts, first_purchase_ts, seconds_to_first_purchase,
       CAST(floor(seconds_to_first_purchase / 86400) AS BIGINT) AS days_to_first_purchase, purchases
FROM j
"""


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.weekly_retention(_t(spark, data_dir, "users"), _t(spark, data_dir, "user_sessions"))


WEEKLY_RETENTION_SQL = f"""
WITH {USERS},
s AS (SELECT user_id, CAST(date_trunc('week', ts) AS DATE) AS cohort_week FROM u),
w AS (SELECT DISTINCT user_id, CAST(date_trunc('week', ts) AS DATE) AS week
      FROM user_sessions WHERE session_type = 'start'),
c AS (SELECT cohort_week, count(*) AS cohort_players FROM s GROUP BY 1),
a AS (SELECT cohort_week, CAST((week - cohort_week) / 7 AS INTEGER) AS week_offset, count(*) AS active_players
      FROM w JOIN s USING (user_id) WHERE week >= cohort_week GROUP BY 1, 2)
SELECT cohort_week, week_offset, cohort_players, active_players,
       active_players / cohort_players AS retention
FROM a JOIN c USING (cohort_week)
"""


def hot_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.hot_key_report(*[_t(spark, data_dir, n) for n in (
        "game_clicks", "buy_clicks", "ad_clicks", "chat_items")])


def _hot_key_sql(table: str, id_col: str) -> str:
    return f"""SELECT * FROM (
  WITH c AS (SELECT user_id, count(*) AS n FROM (SELECT DISTINCT ON ({id_col}) * FROM {table}) GROUP BY 1),
  top AS (SELECT user_id, n FROM c WHERE user_id IS NOT NULL ORDER BY n DESC, user_id LIMIT 1)
  SELECT '{table}' AS table_name, top.user_id AS top_user_id, top.n AS top_rows,
         (SELECT sum(n) FROM c)::BIGINT AS n_rows, top.n / (SELECT sum(n) FROM c) AS share FROM top)"""


HOT_KEY_REPORT_SQL = " UNION ALL ".join(_hot_key_sql(t, i) for t, i in (
    ("game_clicks", "click_id"), ("buy_clicks", "tx_id"), ("ad_clicks", "tx_id"), ("chat_items", "item_id")))


def approx_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_daily_active_users(_t(spark, data_dir, "game_clicks"))


def approx_spend_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_spend_quantiles(_t(spark, data_dir, "buy_clicks"))


def approx_top_clickers(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_top_clickers(_t(spark, data_dir, "game_clicks"))


def team_level_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Levels started and finished and median level time per team, beside its strength."""
    return sessions.team_level_progress(_t(spark, data_dir, "level_events"), _t(spark, data_dir, "teams"))


TEAM_LEVEL_PROGRESS_SQL = """
WITH l AS (SELECT team_id, team_level, min(ts) FILTER (WHERE event_type = 'start') AS start_ts,
                  min(ts) FILTER (WHERE event_type = 'end') AS end_ts
           FROM level_events GROUP BY 1, 2),
d AS (SELECT team_id, count(start_ts) AS levels_started, count(end_ts) AS levels_finished,
             quantile_cont(floor((epoch_us(end_ts) - epoch_us(start_ts)) / 1000000), 0.5) AS median_level_seconds
      FROM l GROUP BY 1)
SELECT t.team_id, t.strength, coalesce(d.levels_started, 0) AS levels_started,
       coalesce(d.levels_finished, 0) AS levels_finished, d.median_level_seconds
FROM (SELECT DISTINCT ON (team_id) team_id, strength FROM teams) t LEFT JOIN d USING (team_id)
"""


def player_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of players who still play N days after their first session."""
    return tenure.player_survival(_t(spark, data_dir, "user_sessions"))


PLAYER_SURVIVAL_SQL = """WITH p AS (SELECT epoch_us(min(ts)) AS first, epoch_us(max(ts)) AS last FROM user_sessions
  WHERE session_type = 'start' AND user_id IS NOT NULL GROUP BY user_id),
t AS (SELECT (last - first) // 86400000000 AS tenure, last < (SELECT max(last) FROM p) - 14 * 86400000000 AS gone FROM p),
d AS (SELECT unnest(range((SELECT max(tenure) + 1 FROM t))) AS day),
r AS (SELECT day, (SELECT count(*) FROM t WHERE tenure >= day) AS at_risk,
             (SELECT count(*) FROM t WHERE tenure = day AND gone) AS stopped FROM d)
SELECT CAST(day AS INT) AS day, at_risk, stopped, product(1 - stopped / at_risk) OVER (ORDER BY day) AS survival FROM r"""


def peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most sessions open at once on each day, and when."""
    return tenure.peak_concurrency(_t(spark, data_dir, "user_sessions"))


PEAK_CONCURRENCY_SQL = """WITH s AS (
  SELECT min(ts) FILTER (WHERE session_type = 'start') AS a, min(ts) FILTER (WHERE session_type = 'end') AS b
  FROM user_sessions GROUP BY user_session_id HAVING a < b),
d AS (SELECT unnest(generate_series(date_trunc('day', a), b - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS day, a, b FROM s),
e AS (SELECT day, greatest(a, day) AS ts, 1 AS n FROM d
      UNION ALL SELECT day, b, -1 FROM d WHERE b < day + INTERVAL 1 DAY),
c AS (SELECT day, ts, sum(sum(n)) OVER (PARTITION BY day ORDER BY ts) AS level FROM e GROUP BY day, ts)
SELECT CAST(day AS DATE) AS day, CAST(max(level) AS BIGINT) AS peak_sessions, arg_max(ts, (level, -epoch_us(ts))) AS peak_ts
FROM c GROUP BY 1"""


def unusual_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """How unusual each player's behaviour is, to find likely bots."""
    return outliers.unusual_players(outliers.player_figures(
        *(_t(spark, data_dir, name) for name in ("user_sessions", "game_clicks", "buy_clicks", "ad_clicks", "chat_items"))))
