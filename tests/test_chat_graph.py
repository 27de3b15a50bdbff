"""Chat-graph queries against their SQL statements, at sf0.01 and on the odd tables."""

import pytest

from gamelens.plans import chat
from tests.conftest import assert_matches_sql

CASES = [
    (chat.chattiest_users, chat.CHATTIEST_USERS_SQL),
    (chat.chattiest_teams, chat.CHATTIEST_TEAMS_SQL),
    (chat.interaction_edges, chat.INTERACTION_EDGES_SQL),
    (chat.neighbourhood_sizes, chat.NEIGHBOURHOOD_SIZES_SQL),
    (chat.interaction_strength, chat.INTERACTION_STRENGTH_SQL),
    (chat.clustering_coefficients_all, chat.CLUSTERING_COEFFICIENTS_ALL_SQL),
    (chat.clustering_coefficients, chat.CLUSTERING_COEFFICIENTS_SQL),
    (chat.chat_session_summary, chat.CHAT_SESSION_SUMMARY_SQL),
    (chat.reply_chains, chat.REPLY_CHAINS_SQL),
    (chat.chain_participants, chat.CHAIN_PARTICIPANTS_SQL),
    (chat.longest_chains, chat.LONGEST_CHAINS_SQL),
    (chat.reply_thread_roots, chat.REPLY_THREAD_ROOTS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, sf_dir, duck, query, sql):
    assert_matches_sql(query(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, query, sql):
    assert_matches_sql(query(spark, odd_dir), duck_odd, sql)


def _exact_delays(conn):
    """Per team, the sorted exact reply delays in seconds."""
    rows = conn.sql("""
        WITH m AS (SELECT DISTINCT ON (item_id) item_id, session_id, ts FROM chat_items),
        r AS (SELECT DISTINCT ON (item_id) item_id, parent_item_id FROM chat_responses)
        SELECT cs.team_id, (epoch_us(a.ts) - epoch_us(b.ts)) / 1e6 AS seconds
        FROM r JOIN m a ON a.item_id = r.item_id JOIN m b ON b.item_id = r.parent_item_id
        JOIN chat_sessions cs ON cs.session_id = a.session_id""").fetchall()
    out = {}
    for team, seconds in rows:
        out.setdefault(team, []).append(seconds)
    return {t: sorted(v) for t, v in out.items()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_reply_delays_counts_mean_and_quantile_ranks(spark, scale):
    import math
    from tests.conftest import duck_for, scale_dir
    folder = scale_dir(scale)
    exact = _exact_delays(duck_for(folder))
    got = {r.team_id: r for r in chat.reply_delays(spark, folder).collect()}
    assert set(got) == set(exact)
    for team, values in exact.items():
        r = got[team]
        n = len(values)
        assert r.replies == n
        assert math.isclose(r.avg_reply_seconds, sum(values) / n, rel_tol=1e-9, abs_tol=1e-6)
        for q, value in ((0.5, r.p50_reply_seconds), (0.9, r.p90_reply_seconds)):
            # The estimate is a delay of the team whose rank is within the summary's error.
            assert any(math.isclose(value, v, abs_tol=1e-6) for v in values)
            below = sum(v < value - 1e-6 for v in values)
            at_or_below = sum(v <= value + 1e-6 for v in values)
            target = math.ceil(q * n)
            slack = max(1, n / 10_000)
            assert below - slack <= target <= at_or_below + slack
