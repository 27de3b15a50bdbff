"""Reply paths in the chat graph, and the root of every message's thread.

A reply edge runs from a reply (item_id) to the message it answers
(parent_item_id); a re-sent row is a second, parallel edge. A path follows
edges from reply to parent, may revisit a message but never uses the same
edge twice, and its length is its number of edges.

Parallel edges are folded into one edge with a multiplicity ``m``. A path is
kept as its node sequence ``items`` with the multiplicity of each step
(``ms``); the number of distinct edge-level paths behind a sequence is
recomputed whenever two paths are joined end to start: a step over an edge
already used c times on the path has m - c unused copies left, and a
sequence with no copy left is dropped.

Paths of length L are built by path doubling: paths of length 1, 2, 4, ...
are each the join of the previous length with itself, and L is assembled
from its binary digits, so L edges take about 2 log2(L) joins instead of L.
The longest length is found by doubling until no path is left, then binary
search. Every intermediate length is checkpointed into the session's
checkpoint folder, which bounds lineage and recomputation after a lost
executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamelens.operators.graph import create_chat
from gamelens.session import cut_lineage


def folded_edges(responses: DataFrame) -> DataFrame:
    """Distinct reply edges with their multiplicity."""
    return (responses.groupBy(F.col("item_id").alias("src"), F.col("parent_item_id").alias("dst"))
            .agg(F.count(F.lit(1)).alias("m")))


def _cut(df: DataFrame) -> DataFrame:
    return cut_lineage(df)


# Product over the steps of the copies still unused when the step is taken
# (0 when some step has none left).
_EDGE_PATHS = ("aggregate(sequence(0, size(ms) - 1), CAST(1 AS BIGINT), (acc, i) -> "
               "acc * greatest(ms[i] - IF(i = 0, 0, size(filter(sequence(0, i - 1), "
               "j -> items[j] = items[i] AND items[j + 1] = items[i + 1]))), 0))")


def _single_edges(edges: DataFrame) -> DataFrame:
    return edges.select(F.array("src", "dst").alias("items"), F.array(F.col("m").cast("bigint")).alias("ms"),
                        F.col("src").alias("start"), F.col("dst").alias("end"),
                        F.col("m").cast("bigint").alias("mult"))


def _join_paths(first: DataFrame, second: DataFrame) -> DataFrame:
    """Every path made of a path of ``first`` followed by a path of ``second``.

    A much-replied message is a hot join key on the side of paths ending
    there only; adaptive execution splits that skewed partition.
    """
    a = first.select(F.col("items").alias("a_items"), F.col("ms").alias("a_ms"), "start",
                     F.col("end").alias("mid"))
    b = second.select(F.col("items").alias("b_items"), F.col("ms").alias("b_ms"),
                      F.col("start").alias("mid"), "end")
    joined = a.join(b, "mid").select(
        F.concat("a_items", F.slice("b_items", 2, F.size("b_items") - 1)).alias("items"),
        F.concat("a_ms", "b_ms").alias("ms"), "start", "end")
    return joined.withColumn("mult", F.expr(_EDGE_PATHS)).where(F.col("mult") > 0)


def paths_of_length(responses: DataFrame, length: int) -> DataFrame:
    """Node sequences of every path with exactly ``length`` edges, with ``mult``,
    the number of distinct edge-level paths behind each sequence."""
    if length < 1:
        raise ValueError("length must be at least 1")
    power = _cut(_single_edges(folded_edges(responses)))
    result, remaining = None, length
    while True:
        if remaining & 1:
            result = power if result is None else _cut(_join_paths(result, power))
        remaining >>= 1
        if not remaining or power.isEmpty():
            break
        power = _cut(_join_paths(power, power))
    if remaining:
        result = power.limit(0)
    return result.select("items", "mult")


def _expand(paths: DataFrame) -> DataFrame:
    """One output row per edge-level path."""
    return paths.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("mult")))).drop("_copy", "mult")


def reply_chains(responses: DataFrame, length: int = 9) -> DataFrame:
    """Every reply path of exactly ``length`` edges, anywhere in the graph:
    start_item, end_item, length, items. Paths over parallel edges repeat."""
    paths = paths_of_length(responses, length)
    return _expand(paths).select(F.col("items")[0].alias("start_item"),
                                 F.element_at("items", -1).alias("end_item"),
                                 F.lit(length).cast("int").alias("length"), "items")


def _authored(paths: DataFrame, items: DataFrame) -> DataFrame:
    """One row per node sequence and distinct authored message on it."""
    on_path = paths.select("*", F.explode(F.array_distinct("items")).alias("item_id"))
    # A root lies on very many paths; against written authors its rows can be split.
    return on_path.join(cut_lineage(create_chat(items)), "item_id")


def chain_participants(responses: DataFrame, items: DataFrame, length: int = 9) -> DataFrame:
    """Authors of the messages on every ``length``-edge path: items, item_id, user_id."""
    authored = _authored(paths_of_length(responses, length), items)
    return _expand(authored).select("items", "item_id", "user_id")


def longest_paths(responses: DataFrame) -> tuple[DataFrame, int]:
    """Node sequences of the longest paths and their length L (0 without edges).

    Doubles the path length until no path is left, then fixes the remaining
    binary digits of L from the largest down. Each step ends with one
    emptiness check, the loop's only driver-side action.
    """
    powers = [_cut(_single_edges(folded_edges(responses)))]
    if powers[0].isEmpty():
        return powers[0].select("items", "mult"), 0
    while True:
        nxt = _cut(_join_paths(powers[-1], powers[-1]))
        if nxt.isEmpty():
            break
        powers.append(nxt)
    best, length = powers[-1], 2 ** (len(powers) - 1)
    for j in range(len(powers) - 2, -1, -1):
        candidate = _cut(_join_paths(best, powers[j]))
        if not candidate.isEmpty():
            best, length = candidate, length + 2 ** j
    return best.select("items", "mult"), length


def longest_chains(responses: DataFrame, items: DataFrame) -> DataFrame:
    """The longest reply paths: items, length, n_users (distinct authors on the path)."""
    paths, length = longest_paths(responses)
    paths = _cut(paths.withColumn("path", F.monotonically_increasing_id()))
    users = _authored(paths, items).groupBy("path").agg(F.count_distinct("user_id").alias("n_users"))
    scored = (paths.join(users, "path", "left")
              .select("items", "mult", F.coalesce("n_users", F.lit(0)).cast("bigint").alias("n_users")))
    return _expand(scored).select("items", F.lit(length).cast("int").alias("length"), "n_users")


def thread_roots(items: DataFrame, responses: DataFrame) -> DataFrame:
    """For every message, the root of its reply thread and its depth below it.

    Pointer doubling: every message points to an ancestor at a known distance,
    and each round adds the ancestor's own pointer to it. Messages that reach a
    root are written once; only the others go on, for about log2(depth) rounds.

    After a round the unfinished messages are those deeper than the distance
    covered. A message of some depth has ancestors of every smaller depth, so
    a round that finishes none leaves only messages whose parents run into a
    cycle. These get a null root and depth.
    """
    parent = cut_lineage(responses.where("item_id is not null and parent_item_id is not null")
                         .groupBy("item_id").agg(F.min("parent_item_id").alias("anc")))
    roots = cut_lineage(items.select("item_id").unionAll(responses.select(F.explode(F.array("item_id", "parent_item_id"))))
                        .where("item_id is not null").distinct().join(parent, "item_id", "left_anti")
                        .select("item_id", F.col("item_id").alias("anc"), F.lit(0).cast("bigint").alias("depth")))
    done, active = roots, cut_lineage(parent.withColumn("depth", F.lit(1).cast("bigint")))
    while True:
        reached = done.withColumn("done", F.lit(True)).unionAll(active.withColumn("done", F.lit(False)))
        step = reached.select(F.col("item_id").alias("anc"), F.col("anc").alias("next"), F.col("depth").alias("more"), "done")
        moved = cut_lineage(active.join(step, "anc").select(
            "item_id", F.col("next").alias("anc"), (F.col("depth") + F.col("more")).alias("depth"), "done"))
        finished = moved.where("done").drop("done")
        if finished.isEmpty():
            break
        done, active = done.unionAll(finished), moved.where("not done").drop("done")
    lost = active.select("item_id", F.lit(None).cast("bigint").alias("anc"), F.lit(None).cast("bigint").alias("depth"))
    return done.unionAll(lost).select("item_id", F.col("anc").alias("root_item"), F.col("depth").cast("int").alias("depth"))
