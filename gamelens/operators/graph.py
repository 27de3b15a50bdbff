"""The chat graph: typed relationship tables, rankings, interaction edges,
neighbourhoods, pair strengths and directed clustering coefficients.

Nodes are players, messages, chat rooms and teams; every relationship is an
edge table (one row per relationship, parallel edges kept):

* create_chat(user_id, item_id)      player wrote message
* part_of(item_id, session_id)       message belongs to room
* owned_by(session_id, team_id)      room belongs to team
* response_to(item_id, parent_item_id)  reply to an earlier message
* interacts_with(src, dst)           reply author to parent author
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamelens.operators import dedup
from gamelens.operators.ranking import top_n
from gamelens.session import cut_lineage


# ---------------------------------------------------------------- relationships

def create_chat(items: DataFrame) -> DataFrame:
    """Author edges: one per distinct message with a known author."""
    return dedup.messages(items).where(F.col("user_id").isNotNull()).select("user_id", "item_id")


def part_of(items: DataFrame) -> DataFrame:
    return dedup.messages(items).select("item_id", "session_id")


def owned_by(chat_sessions: DataFrame) -> DataFrame:
    return chat_sessions.select("session_id", "team_id")


def response_to(responses: DataFrame) -> DataFrame:
    """Reply edges, one per row: a re-sent row is a second, parallel edge."""
    return responses.select("item_id", "parent_item_id")


def interaction_edges(responses: DataFrame, items: DataFrame) -> DataFrame:
    """One edge per reply whose reply and parent both have an author: reply author to
    parent author. Self-loops are kept; parallel replies give parallel edges.

    Two equi-joins with the author table. A much-replied message is a hot key
    on the reply side only (the author side has one row per message). The author
    table is written first: adaptive execution splits a skewed partition only
    where the join's stage does nothing else with it.
    """
    authors = cut_lineage(create_chat(items))
    src = authors.select(F.col("item_id").alias("a_item"), F.col("user_id").alias("src"))
    dst = authors.select(F.col("item_id").alias("b_item"), F.col("user_id").alias("dst"))
    return (response_to(responses)
            .join(src, F.col("item_id") == F.col("a_item"))
            .join(dst, F.col("parent_item_id") == F.col("b_item"))
            .select("src", "dst"))


# ---------------------------------------------------------------- rankings

def messages_per_user(items: DataFrame) -> DataFrame:
    return create_chat(items).groupBy("user_id").agg(F.count(F.lit(1)).alias("chats"))


def chattiest_users(items: DataFrame, n: int = 10) -> DataFrame:
    """Players with most messages written, ties to the smaller id."""
    return top_n(messages_per_user(items), "chats", "user_id", n)


def messages_per_team(items: DataFrame, chat_sessions: DataFrame) -> DataFrame:
    """Message-to-room-to-team matches per team, without removing doubles.

    Messages are counted per room before the join, so the join carries one
    row per room.
    """
    per_room = part_of(items).groupBy("session_id").agg(F.count(F.lit(1)).alias("n"))
    return (per_room.join(owned_by(chat_sessions), "session_id")
            .groupBy("team_id").agg(F.sum("n").alias("chats")))


def chattiest_teams(items: DataFrame, chat_sessions: DataFrame, n: int = 10) -> DataFrame:
    return top_n(messages_per_team(items, chat_sessions), "chats", "team_id", n)


# ---------------------------------------------------------------- rooms and pairs

def chat_session_summary(chat_sessions: DataFrame, items: DataFrame, responses: DataFrame) -> DataFrame:
    """Per room row: owner team, messages, distinct authors, replies, first and last message time."""
    is_reply = responses.select("item_id").distinct().withColumn("is_reply", F.lit(1))
    msgs = dedup.messages(items).join(is_reply, "item_id", "left")
    per_room = msgs.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("messages"), F.count_distinct("user_id").alias("authors"),
        F.count("is_reply").alias("replies"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    out = chat_sessions.select("session_id", "team_id").join(per_room, "session_id", "left")
    return out.select("session_id", "team_id",
                      F.coalesce("messages", F.lit(0)).cast("bigint").alias("messages"),
                      F.coalesce("authors", F.lit(0)).cast("bigint").alias("authors"),
                      F.coalesce("replies", F.lit(0)).cast("bigint").alias("replies"),
                      "first_ts", "last_ts")


def reply_delays(chat_sessions: DataFrame, items: DataFrame, responses: DataFrame,
                 accuracy: int = 10_000) -> DataFrame:
    """Per team: replies, mean, approximate median and 90th percentile of the
    seconds from a message to a reply to it.

    A reply counts once per reply message; its delay is the reply's message
    time minus the parent's message time (microsecond precision, negative
    when the clocks disagree), and its team owns the reply's room. Replies
    whose message, parent or room is unknown are left out.

    The quantiles come from ``percentile_approx``: a mergeable summary built
    map-side, with a rank error of at most 1 / ``accuracy`` of a team's
    replies, so a team that writes most messages never has its delays
    gathered in one place. The mean is exact.
    """
    # Written once, so that the replies to one popular message can be split.
    msgs = cut_lineage(dedup.messages(items, ["session_id", "ts"]))
    reply = msgs.select("item_id", "session_id", F.col("ts").alias("reply_ts"))
    parent = msgs.select(F.col("item_id").alias("parent_item_id"), F.col("ts").alias("parent_ts"))
    delays = (responses.select("item_id", "parent_item_id").dropDuplicates(["item_id"])
              .join(reply, "item_id").join(parent, "parent_item_id")
              .join(owned_by(chat_sessions), "session_id")
              .select("team_id", ((F.unix_micros("reply_ts") - F.unix_micros("parent_ts")) / 1e6)
                      .alias("seconds")))
    quantiles = F.percentile_approx("seconds", [0.5, 0.9], accuracy)
    return (delays.groupBy("team_id")
            .agg(F.count(F.lit(1)).alias("replies"), F.avg("seconds").alias("avg_reply_seconds"),
                 quantiles.alias("q"))
            .select("team_id", "replies", "avg_reply_seconds", F.col("q")[0].alias("p50_reply_seconds"),
                    F.col("q")[1].alias("p90_reply_seconds")))


def interaction_strength(edges: DataFrame) -> DataFrame:
    """Per unordered pair of different players: edges each way and in total."""
    e = edges.where(F.col("src") != F.col("dst"))
    lo, hi = F.least("src", "dst"), F.greatest("src", "dst")
    return (e.groupBy(lo.alias("user_a"), hi.alias("user_b"))
            .agg(F.count_if(F.col("src") == lo).alias("a_to_b"), F.count_if(F.col("src") == hi).alias("b_to_a"))
            .withColumn("total", F.col("a_to_b") + F.col("b_to_a")))


# ---------------------------------------------------------------- neighbourhoods

def _from_seeds(edges: DataFrame, seeds: DataFrame | None) -> DataFrame:
    if seeds is None:
        return edges
    return edges.join(seeds.select(F.col("user_id").alias("src")).distinct(), "src", "left_semi")


def neighbourhood_sizes(edges: DataFrame, seeds: DataFrame | None = None) -> DataFrame:
    """Per player with an edge to someone else: k (such edges, parallel counted)
    and n_neighbours (distinct targets). Self-loops are ignored. With ``seeds``
    (a DataFrame of user_id), only those players."""
    return (_from_seeds(edges, seeds).where(F.col("src") != F.col("dst")).groupBy(F.col("src").alias("user_id"))
            .agg(F.count(F.lit(1)).alias("k"), F.count_distinct("dst").alias("n_neighbours")))


def _simple_edges(edges: DataFrame) -> DataFrame:
    return edges.where(F.col("src") != F.col("dst")).select("src", "dst").distinct()


def _links_for_seeds(simple: DataFrame, seeds: DataFrame) -> DataFrame:
    """links(u) for the seed players: edges a->b with both ends among u's out-neighbours.

    Each seed's neighbours are joined to the edges leaving them (work linear in
    the edges per seed, never all neighbour pairs), then kept only where the
    edge's head is also a neighbour of the same seed (a semi-join on (u, b)).
    """
    nb = simple.join(seeds.select(F.col("user_id").alias("src")).distinct(), "src", "left_semi") \
        .select(F.col("src").alias("u"), F.col("dst").alias("a"))
    out_of_nb = nb.join(simple.select(F.col("src").alias("a"), F.col("dst").alias("b")), "a")
    closing = nb.select("u", F.col("a").alias("b"))
    return (out_of_nb.join(closing, ["u", "b"], "left_semi")
            .groupBy(F.col("u").alias("user_id")).agg(F.count(F.lit(1)).alias("links")))


def _links_all(simple: DataFrame) -> DataFrame:
    """links(u) for every player, by directed triangle listing.

    The distinct directed edges are folded into undirected edges {x, y} that
    remember which directions exist. Each undirected edge is oriented from the
    endpoint of lower (degree, id) rank to the higher one, and wedges are
    formed only from a node's higher-ranked neighbours: a node then pairs at
    most about sqrt(2m) neighbours, so a hub never forms all pairs of its
    neighbourhood (Suri and Vassilvitskii, WWW 2011). A wedge closes into a
    triangle by an equi-join with the undirected edges. Each triangle then
    credits each of its corners u with the edges between the other two
    corners, when u points to both.
    """
    lo, hi = F.least("src", "dst"), F.greatest("src", "dst")
    und = (simple.groupBy(lo.alias("x"), hi.alias("y"))
           .agg(F.max(F.col("src") == lo).alias("xy"), F.max(F.col("src") == hi).alias("yx")))
    und = cut_lineage(und)
    ends = und.select(F.col("x").alias("v")).unionAll(und.select(F.col("y").alias("v")))
    degree = cut_lineage(ends.groupBy("v").agg(F.count(F.lit(1)).alias("d")))
    ranked = (und.join(degree.select(F.col("v").alias("x"), F.col("d").alias("dx")), "x")
              .join(degree.select(F.col("v").alias("y"), F.col("d").alias("dy")), "y"))
    x_first = F.struct("dx", "x") < F.struct("dy", "y")
    # Oriented edge lo_node -> hi_node; out_ = lo points to hi, in_ = hi points to lo.
    oriented = ranked.select(
        F.when(x_first, F.col("x")).otherwise(F.col("y")).alias("p"),
        F.when(x_first, F.col("y")).otherwise(F.col("x")).alias("q"),
        F.when(x_first, F.col("dy")).otherwise(F.col("dx")).alias("dq"),
        F.when(x_first, F.col("xy")).otherwise(F.col("yx")).alias("pq"),
        F.when(x_first, F.col("yx")).otherwise(F.col("xy")).alias("qp"))
    left = oriented.select(F.col("p").alias("v"), F.col("q").alias("a"), F.col("dq").alias("da"),
                           F.col("pq").alias("va"), F.col("qp").alias("av"))
    right = oriented.select(F.col("p").alias("v"), F.col("q").alias("b"), F.col("dq").alias("db"),
                            F.col("pq").alias("vb"), F.col("qp").alias("bv"))
    wedges = left.join(right, "v").where(F.struct("da", "a") < F.struct("db", "b"))
    closing = und.select(F.col("x").alias("a"), F.col("y").alias("b"), F.col("xy").alias("ab"),
                         F.col("yx").alias("ba"))
    # Wedge ends (a, b) are ordered by rank, not id; match both id orders.
    tri = wedges.join(
        closing.unionAll(closing.select(F.col("b").alias("a"), F.col("a").alias("b"),
                                        F.col("ba").alias("ab"), F.col("ab").alias("ba"))),
        ["a", "b"])

    def credit(points_1, points_2, between_1, between_2):
        return F.when(points_1 & points_2, between_1.cast("int") + between_2.cast("int")).otherwise(0)

    per_corner = tri.select(F.explode(F.array(
        F.struct(F.col("v").alias("u"), credit(F.col("va"), F.col("vb"), F.col("ab"), F.col("ba")).alias("c")),
        F.struct(F.col("a").alias("u"), credit(F.col("av"), F.col("ab"), F.col("vb"), F.col("bv")).alias("c")),
        F.struct(F.col("b").alias("u"), credit(F.col("bv"), F.col("ba"), F.col("va"), F.col("av")).alias("c")),
    )).alias("t")).select("t.u", "t.c")
    return (per_corner.where(F.col("c") > 0).groupBy(F.col("u").alias("user_id"))
            .agg(F.sum("c").cast("bigint").alias("links")))


def clustering_coefficients(edges: DataFrame, seeds: DataFrame | None = None, n: int | None = None,
                            simple: bool = False) -> DataFrame:
    """Directed local clustering coefficient per player: links / (k (k - 1)).

    k counts the player's edges to other players (parallel edges counted);
    links counts distinct ordered pairs (a, b) of different out-neighbours
    with an edge a -> b. Players with no link get no row. With ``seeds``
    (a DataFrame of user_id), only those players are scored; with ``n``, the
    n highest coefficients are kept, ties to the smaller id.

    With ``simple``, k is the number of distinct out-neighbours and every
    player with a neighbour gets a row, 0.0 when there is no link.
    """
    distinct_edges = _simple_edges(edges)
    links = _links_all(distinct_edges) if seeds is None else _links_for_seeds(distinct_edges, seeds)
    sizes = neighbourhood_sizes(edges, seeds)
    if simple:
        out = (sizes.join(links, "user_id", "left")
               .select("user_id", F.col("n_neighbours").alias("k"),
                       F.coalesce("links", F.lit(0)).cast("bigint").alias("links")))
    else:
        out = links.join(sizes.select("user_id", "k"), "user_id").select("user_id", "k", "links")
    ratio = F.try_divide(F.col("links").cast("double"), (F.col("k") * (F.col("k") - 1)).cast("double"))
    out = out.withColumn("coef", F.when(F.col("links") == 0, F.lit(0.0)).otherwise(ratio))
    if n is not None:
        out = out.orderBy(F.col("coef").desc(), F.col("user_id").asc()).limit(n)
    return out
