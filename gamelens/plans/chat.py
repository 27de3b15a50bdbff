"""Chat-graph queries: rankings, interaction graph, coefficients, reply paths, threads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gamelens.operators import communities, contagion, graph, influence, paths
from gamelens.plans.sql_parts import MESSAGES
from gamelens.sources import read_table


def _items(spark, data_dir):
    return read_table(spark, data_dir, "chat_items")


def _responses(spark, data_dir):
    return read_table(spark, data_dir, "chat_responses")


def _edges(spark, data_dir):
    return graph.interaction_edges(_responses(spark, data_dir), _items(spark, data_dir))


# Author of each message, and the interaction edges (one per reply row with both authors).
_AUTHORS = f"{MESSAGES}, au AS (SELECT item_id, user_id FROM m WHERE user_id IS NOT NULL)"
_INTERACTIONS = (f"{_AUTHORS}, ie AS (SELECT a.user_id AS src, b.user_id AS dst FROM chat_responses r "
                 "JOIN au a ON a.item_id = r.item_id JOIN au b ON b.item_id = r.parent_item_id)")


def chattiest_users(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return graph.chattiest_users(_items(spark, data_dir), n)


CHATTIEST_USERS_SQL = (f"WITH {_AUTHORS} SELECT user_id, count(*) AS chats FROM au GROUP BY 1 "
                       "ORDER BY chats DESC, user_id LIMIT 10")


def chattiest_teams(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return graph.chattiest_teams(_items(spark, data_dir), read_table(spark, data_dir, "chat_sessions"), n)


CHATTIEST_TEAMS_SQL = (f"WITH {MESSAGES} SELECT cs.team_id, count(*) AS chats FROM m "
                       "JOIN chat_sessions cs USING (session_id) GROUP BY 1 ORDER BY chats DESC, team_id LIMIT 10")


def interaction_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return _edges(spark, data_dir)


INTERACTION_EDGES_SQL = f"WITH {_INTERACTIONS} SELECT src, dst FROM ie"


def neighbourhood_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.neighbourhood_sizes(_edges(spark, data_dir))


NEIGHBOURHOOD_SIZES_SQL = (f"WITH {_INTERACTIONS} SELECT src AS user_id, count(*) AS k, "
                           "count(DISTINCT dst) AS n_neighbours FROM ie WHERE src <> dst GROUP BY 1")


def interaction_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.interaction_strength(_edges(spark, data_dir))


INTERACTION_STRENGTH_SQL = f"""WITH {_INTERACTIONS}
SELECT least(src, dst) AS user_a, greatest(src, dst) AS user_b,
       count(*) FILTER (WHERE src < dst) AS a_to_b, count(*) FILTER (WHERE src > dst) AS b_to_a,
       count(*) AS total
FROM ie WHERE src <> dst GROUP BY 1, 2"""


def clustering_coefficients_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Directed clustering coefficient of every player with at least one link."""
    return graph.clustering_coefficients(_edges(spark, data_dir))


def clustering_coefficients(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Coefficients of the ten chattiest players, highest first."""
    items = _items(spark, data_dir)
    seeds = graph.chattiest_users(items, 10).select("user_id")
    return graph.clustering_coefficients(graph.interaction_edges(_responses(spark, data_dir), items),
                                         seeds=seeds, n=n)


_COEFFICIENTS = f"""{_INTERACTIONS},
se AS (SELECT DISTINCT src, dst FROM ie WHERE src <> dst),
kk AS (SELECT src AS user_id, count(*) AS k FROM ie WHERE src <> dst GROUP BY 1),
li AS (SELECT n1.src AS user_id, count(*) AS links
       FROM se n1 JOIN se e ON e.src = n1.dst JOIN se n2 ON n2.src = n1.src AND n2.dst = e.dst
       GROUP BY 1),
co AS (SELECT user_id, k, links, links / (k * (k - 1)) AS coef FROM li JOIN kk USING (user_id))"""

CLUSTERING_COEFFICIENTS_ALL_SQL = f"WITH {_COEFFICIENTS} SELECT user_id, k, links, coef FROM co"

CLUSTERING_COEFFICIENTS_SQL = f"""WITH {_COEFFICIENTS},
seeds AS (SELECT user_id FROM au GROUP BY 1 ORDER BY count(*) DESC, user_id LIMIT 10)
SELECT user_id, k, links, coef FROM co WHERE user_id IN (SELECT user_id FROM seeds)
ORDER BY coef DESC, user_id LIMIT 10"""


def chat_session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.chat_session_summary(read_table(spark, data_dir, "chat_sessions"), _items(spark, data_dir),
                                      _responses(spark, data_dir))


CHAT_SESSION_SUMMARY_SQL = f"""WITH {MESSAGES},
r AS (SELECT DISTINCT item_id FROM chat_responses),
pr AS (SELECT m.session_id, count(*) AS messages, count(DISTINCT m.user_id) AS authors,
              count(r.item_id) AS replies, min(m.ts) AS first_ts, max(m.ts) AS last_ts
       FROM m LEFT JOIN r USING (item_id) GROUP BY 1)
SELECT cs.session_id, cs.team_id, coalesce(pr.messages, 0) AS messages, coalesce(pr.authors, 0) AS authors,
       coalesce(pr.replies, 0) AS replies, pr.first_ts, pr.last_ts
FROM chat_sessions cs LEFT JOIN pr USING (session_id)"""


def reply_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.reply_delays(read_table(spark, data_dir, "chat_sessions"), _items(spark, data_dir),
                              _responses(spark, data_dir))


def reply_chains(spark: SparkSession, data_dir: str, length: int = 9) -> DataFrame:
    return paths.reply_chains(_responses(spark, data_dir), length)


# Every path as a list of edge ids (one id per reply row) and of messages.
_WALKS = """e AS (SELECT row_number() OVER () AS eid, item_id AS src, parent_item_id AS dst FROM chat_responses),
walk(eids, items, last) AS (
  SELECT [eid], [src, dst], dst FROM e
  UNION ALL
  SELECT list_append(w.eids, e.eid), list_append(w.items, e.dst), e.dst
  FROM walk w JOIN e ON e.src = w.last WHERE NOT list_contains(w.eids, e.eid))"""

REPLY_CHAINS_SQL = f"""WITH RECURSIVE {_WALKS}
SELECT items[1] AS start_item, items[-1] AS end_item, CAST(len(eids) AS INT) AS length, items
FROM walk WHERE len(eids) = 9"""


def chain_participants(spark: SparkSession, data_dir: str, length: int = 9) -> DataFrame:
    return paths.chain_participants(_responses(spark, data_dir), _items(spark, data_dir), length)


CHAIN_PARTICIPANTS_SQL = f"""WITH RECURSIVE {_WALKS}, {_AUTHORS},
ch AS (SELECT row_number() OVER () AS pid, items FROM walk WHERE len(eids) = 9),
on_path AS (SELECT pid, items, unnest(list_distinct(items)) AS item_id FROM ch)
SELECT items, item_id, au.user_id FROM on_path JOIN au USING (item_id)"""


def longest_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    return paths.longest_chains(_responses(spark, data_dir), _items(spark, data_dir))


LONGEST_CHAINS_SQL = f"""WITH RECURSIVE {_WALKS}, {_AUTHORS},
top AS (SELECT row_number() OVER () AS pid, items, len(eids) AS length FROM walk
        WHERE len(eids) = (SELECT max(len(eids)) FROM walk)),
on_path AS (SELECT pid, unnest(list_distinct(items)) AS item_id FROM top),
nu AS (SELECT pid, count(DISTINCT au.user_id) AS n_users FROM on_path JOIN au USING (item_id) GROUP BY 1)
SELECT items, CAST(length AS INT) AS length, coalesce(n_users, 0) AS n_users FROM top LEFT JOIN nu USING (pid)"""


def reply_thread_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    return paths.thread_roots(_items(spark, data_dir), _responses(spark, data_dir))


REPLY_THREAD_ROOTS_SQL = """WITH RECURSIVE
par AS (SELECT item_id, min(parent_item_id) AS parent FROM chat_responses WHERE parent_item_id IS NOT NULL GROUP BY 1),
nodes AS (SELECT item_id FROM (SELECT item_id FROM chat_items UNION SELECT item_id FROM chat_responses
          UNION SELECT parent_item_id FROM chat_responses) WHERE item_id IS NOT NULL),
up(item_id, cur, depth) AS (
  SELECT item_id, item_id, 0 FROM nodes
  UNION ALL
  SELECT up.item_id, par.parent, up.depth + 1 FROM up JOIN par ON par.item_id = up.cur
  WHERE up.depth < (SELECT count(*) FROM nodes)),
roots AS (SELECT up.item_id, up.cur AS root_item, up.depth FROM up
          WHERE up.cur NOT IN (SELECT item_id FROM par))
SELECT n.item_id, r.root_item, CAST(r.depth AS INT) AS depth FROM nodes n LEFT JOIN roots r USING (item_id)"""


def player_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players ranked by who replies to them, as PageRank of the interaction graph."""
    return influence.player_influence(_edges(spark, data_dir))


def chat_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of players who mostly reply to each other."""
    return communities.chat_communities(_edges(spark, data_dir))


def chat_cores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How deep in the chat graph each player sits."""
    return communities.chat_cores(_edges(spark, data_dir))


def buying_through_chat(spark: SparkSession, data_dir: str, cut: str = "2025-06-02 00:00:00") -> DataFrame:
    """Whether players start to buy when their chat partners buy."""
    return contagion.buying_through_chat(_responses(spark, data_dir), _items(spark, data_dir),
                                         read_table(spark, data_dir, "buy_clicks"), cut)


BUYING_THROUGH_CHAT_SQL = f"""WITH {_AUTHORS},
e AS (SELECT a.user_id AS u, b.user_id AS v FROM chat_responses r JOIN au a ON a.item_id = r.item_id
      JOIN au b ON b.item_id = r.parent_item_id WHERE a.user_id <> b.user_id AND r.ts < '2025-06-02 00:00:00Z'),
l AS (SELECT u, v FROM e UNION SELECT v, u FROM e),
early AS (SELECT DISTINCT user_id FROM buy_clicks WHERE user_id IS NOT NULL AND ts < '2025-06-02 00:00:00Z'),
late AS (SELECT DISTINCT user_id FROM buy_clicks WHERE user_id IS NOT NULL AND ts >= '2025-06-02 00:00:00Z'),
p AS (SELECT u, count(*) AS partners, count(*) FILTER (WHERE v IN (SELECT user_id FROM early)) AS buying_partners
      FROM l WHERE u NOT IN (SELECT user_id FROM early) GROUP BY u)
SELECT partners, buying_partners, count(*) AS players, count(*) FILTER (WHERE u IN (SELECT user_id FROM late)) AS new_buyers,
       count(*) FILTER (WHERE u IN (SELECT user_id FROM late)) / count(*) AS share
FROM p GROUP BY 1, 2"""
