"""Groups of players in the chat graph: communities by modularity, and cores by numbers of partners.

Both take many steps, and each step joins tables that grow with the players. These
joins are by merging: a broadcast would pass the players through the driver in every step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gamelens.operators.components import connected_components
from gamelens.session import cut_lineage, release

# A level ends when no more than this share of its nodes would gain by moving.
SETTLED = 0.01


def partners(interactions: DataFrame) -> DataFrame:
    """a, b and links of every two players who reply to each other, a before b; replies to oneself are left out."""
    return (interactions.where("src <> dst").groupBy(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
            .agg(F.count(F.lit(1)).alias("links")))


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select("a", "b", "links").union(links.select("b", "a", "links")).toDF("node", "other", "links")


def _move(edges: DataFrame, nodes: DataFrame, turn: int) -> DataFrame:
    """Find every node's best neighbouring community by modularity, and let half of those that gain by it move.

    All nodes choose at once. As only every other one moves, picked by a hash, two
    nodes can't change places for ever, and few meet where they didn't expect it.
    """
    where = nodes.select(F.col("node").alias("other"), "community")
    links = (edges.join(where.hint("merge"), "other").select("node", "community", "links")
             .union(nodes.select("node", "community", F.lit(0).cast("bigint")))
             .groupBy("node", "community").agg(F.sum("links").alias("links")))
    totals = nodes.groupBy("community").agg(F.sum("ends").alias("total"))
    own = nodes.select("node", F.col("community").alias("own"), "ends", "all_ends")
    stays = F.col("community") == F.col("own")
    gain = F.col("links") - F.col("ends") * (F.col("total") - F.when(stays, F.col("ends")).otherwise(0)) / F.col("all_ends")
    choice = F.struct(F.round(gain, 9).alias("gain"), stays.alias("stays"), (-F.col("community")).alias("number"))
    best = (links.join(totals.hint("merge"), "community").join(own.hint("merge"), "node")
            .groupBy("node", "own", "ends", "all_ends").agg(F.max(choice).alias("best")))
    goes = ~F.col("best.stays") & (F.xxhash64("node", F.lit(turn)) % 2 == 0)
    return best.select("node", F.when(goes, -F.col("best.number")).otherwise(F.col("own")).alias("community"), "ends", "all_ends",
                       (~F.col("best.stays")).alias("gains"))


def chat_communities(interactions: DataFrame) -> DataFrame:
    """user_id, community (its smallest player) and members, for every player who replies to another or is replied to.

    Each connected part of the graph is divided so that links lie within communities
    more often than by chance (modularity). As in the Louvain method, nodes move to
    the neighbouring community that gains most, communities become the nodes of a
    smaller graph, and so on until none moves. Members of a community reach each
    other over links between members.
    """
    links = cut_lineage(partners(interactions))
    edges = cut_lineage(_both_ways(links))
    parts = connected_components(links).toDF("node", "part")
    ends = edges.groupBy("node").agg(F.sum("links").alias("ends")).join(parts.hint("merge"), "node", "left").select(
        "node", "ends", F.coalesce("part", "node").alias("part"))
    ends = cut_lineage(ends)
    in_part = cut_lineage(ends.groupBy("part").agg(F.sum("ends").alias("all_ends")))
    nodes = cut_lineage(ends.join(in_part.hint("merge"), "part").select("node", F.col("node").alias("community"), "ends", "all_ends"))
    players = cut_lineage(nodes.select(F.col("node").alias("user_id"), "node"))
    turn, count = 0, nodes.count()
    while True:
        gaining = count
        while gaining > SETTLED * count:
            nodes = cut_lineage(_move(edges, nodes, turn), replaces=nodes)
            gaining, turn = nodes.where("gains").count(), turn + 1
        players = cut_lineage(players.join(nodes.hint("merge"), "node").select("user_id", F.col("community").alias("node")), replaces=players)
        where = nodes.select("node", "community")
        shrunk = (edges.join(where.hint("merge"), "node").withColumnRenamed("community", "from")
                  .join(where.toDF("other", "to").hint("merge"), "other").where("from <> to")
                  .groupBy(F.col("from").alias("node"), F.col("to").alias("other")).agg(F.sum("links").alias("links")))
        edges = cut_lineage(shrunk, replaces=edges)
        nodes = cut_lineage(nodes.groupBy("community").agg(F.sum("ends").alias("ends"), F.max("all_ends").alias("all_ends"))
                            .select(F.col("community").alias("node"), "community", "ends", "all_ends"), replaces=nodes)
        before, count = count, nodes.count()
        if count == before:
            break
    inner = (links.join(players.toDF("a", "of_a").hint("merge"), "a").join(players.toDF("b", "of_b").hint("merge"), "b").where("of_a = of_b"))
    whole = connected_components(inner).toDF("user_id", "community")
    found = cut_lineage(players.select("user_id").join(whole.hint("merge"), "user_id", "left")
                        .select("user_id", F.coalesce("community", "user_id").alias("community")))
    sizes = found.groupBy("community").agg(F.count(F.lit(1)).alias("members"))
    return found.join(sizes.hint("merge"), "community").select("user_id", "community", "members")


def chat_cores(interactions: DataFrame) -> DataFrame:
    """user_id, partners and core of every player with a chat partner.

    A player's core is the largest k for which a group exists that includes the player
    and in which everyone has k partners or more. It starts at the number of partners
    and falls to the largest h for which h partners have a core of h or more, until no
    core falls. Partners are counted by their core, never listed.
    """
    edges = cut_lineage(_both_ways(partners(interactions)).select("node", "other"))
    cores = cut_lineage(edges.groupBy("node").agg(F.count(F.lit(1)).alias("partners"))
                        .select("node", "partners", F.col("partners").alias("core"), F.lit(True).alias("fell")))
    falling = Window.partitionBy("node").orderBy(F.desc("at_least"))
    while True:
        counts = (edges.join(cores.select(F.col("node").alias("other"), F.col("core").alias("its_core")).hint("merge"), "other")
                  .join(cores.hint("merge"), "node").groupBy("node", "partners", "core", F.least("its_core", "core").alias("at_least"))
                  .agg(F.count(F.lit(1)).alias("n")))
        reached = counts.withColumn("h", F.least("at_least", F.sum("n").over(falling)))
        new = (reached.groupBy("node", "partners", "core").agg(F.max("h").alias("h"))
               .select("node", "partners", F.col("h").alias("core"), (F.col("h") < F.col("core")).alias("fell")))
        cores = cut_lineage(new, replaces=cores)
        if cores.where("fell").isEmpty():
            break
    release(edges)
    return cores.select(F.col("node").alias("user_id"), "partners", "core")
