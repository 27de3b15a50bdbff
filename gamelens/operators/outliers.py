"""Players whose behaviour is unusual in several figures at once: isolation trees built on a sample."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from gamelens.operators import dedup
from gamelens.session import cut_lineage

FIGURES = ["sessions", "clicks", "hits", "purchases", "ad_clicks", "messages"]
SAMPLE = 4_096  # players that trees are built from, those of the smallest hashed ids
TREES, LEAVES = 200, 256


def player_figures(sessions: DataFrame, clicks: DataFrame, buys: DataFrame, ads: DataFrame, items: DataFrame) -> DataFrame:
    """user_id and the six figures of every player with a game click; what a player never did is 0."""
    def counted(rows: DataFrame, **figures) -> DataFrame:
        return rows.where("user_id is not null").groupBy("user_id").agg(
            *[figures.get(name, F.lit(0).cast("bigint")).alias(name) for name in FIGURES])

    n = F.count(F.lit(1))
    parts = [counted(sessions.select("user_id", "user_session_id").distinct(), sessions=n),
             counted(dedup.game_clicks(clicks, ["user_id", "is_hit"]), clicks=n, hits=F.count_if(F.col("is_hit") == 1)),
             counted(dedup.purchases(buys, ["user_id"]), purchases=n), counted(dedup.ad_clicks(ads, ["user_id"]), ad_clicks=n),
             counted(dedup.messages(items, ["user_id"]), messages=n)]
    return reduce(DataFrame.union, parts).groupBy("user_id").agg(*[F.sum(c).alias(c) for c in FIGURES]).where("clicks > 0")


def _usual_depth(n: np.ndarray) -> np.ndarray:
    """Mean depth at which a search among n values ends."""
    n = np.maximum(n, 1.0)
    return np.where(n > 2, 2 * (np.log(np.maximum(n - 1, 1)) + np.euler_gamma) - 2 * (n - 1) / n, n - 1)


def build_tree(rows: np.ndarray, rnd: np.random.Generator) -> np.ndarray:
    """A tree that parts the rows at random places of random figures; node i has the children 2 i + 1 and 2 i + 2.

    Columns: the figure (-1 at a leaf), the place, and a leaf's depth with what its rows would add.
    """
    depth = int(np.ceil(np.log2(max(len(rows), 2))))
    tree = np.full((2 ** (depth + 1) - 1, 3), -1.0)
    todo = [(0, 0, rows)]
    while todo:
        node, level, own = todo.pop()
        apart = np.flatnonzero(np.ptp(own, axis=0)) if len(own) > 1 else ()
        if level == depth or not len(apart):
            tree[node, 2] = level + _usual_depth(np.array(float(len(own))))
            continue
        figure = rnd.choice(apart)
        place = rnd.uniform(own[:, figure].min(), own[:, figure].max())
        left = own[:, figure] <= place
        tree[node, :2] = figure, place
        todo += [(2 * node + 1, level + 1, own[left]), (2 * node + 2, level + 1, own[~left])]
    return tree


def isolation(rows: np.ndarray, trees: list[np.ndarray], size: int) -> np.ndarray:
    """From 0, ordinary, to 1: how few steps part a row from the others."""
    total, every = np.zeros(len(rows)), np.arange(len(rows))
    for tree in trees:
        node = np.zeros(len(rows), int)
        while (inner := tree[node, 0] >= 0).any():
            figure, place = tree[node, 0].astype(int), tree[node, 1]
            node = np.where(inner, 2 * node + 1 + (rows[every, figure] > place), node)
        total += tree[node, 2]
    return 2.0 ** (-total / len(trees) / max(float(_usual_depth(np.array(float(size)))), 1e-9))


def unusual_players(figures: DataFrame, seed: int = 1) -> DataFrame:
    """user_id and score: how far each player stands apart from the others in all figures together, from 0 to 1.

    Trees are built from a sample of at most ``SAMPLE`` players; every player is scored.
    """
    figures = cut_lineage(figures)
    sample = figures.orderBy(F.xxhash64("user_id"), "user_id").limit(SAMPLE).select(*FIGURES).toPandas().to_numpy(float)
    rnd, size = np.random.default_rng(seed), min(LEAVES, len(sample))
    trees = [build_tree(sample[rnd.choice(len(sample), size, replace=False)], rnd) for _ in range(TREES)] if size else []

    @pandas_udf("double")
    def score(*columns: pd.Series) -> pd.Series:
        return pd.Series(isolation(np.column_stack(columns).astype(float), trees, size))

    return figures.select("user_id", score(*FIGURES).alias("score"))
