"""Days on which a team's daily revenue moves to a new level."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamelens.functions import usable_price, utc_date
from gamelens.operators import dedup
from gamelens.session import cut_lineage

SHORTEST = 7  # days of a level


def daily_revenue(buys: DataFrame) -> DataFrame:
    """team_id, number (days since the first purchase of all), revenue; n, the days to the last one; and first, as a number."""
    sales = cut_lineage(dedup.purchases(buys, ["team_id", "ts", "price"]).groupBy("team_id", utc_date("ts").alias("day"))
                        .agg(F.coalesce(F.sum(usable_price("price")), F.lit(0.0)).alias("revenue")))
    first, last = sales.agg(F.min("day"), F.max("day")).first()
    return sales.where("team_id is not null").select(
        "team_id", F.datediff("day", F.lit(first)).alias("number"), "revenue",
        (F.datediff(F.lit(last), F.lit(first)) + 1).alias("n"), F.unix_date(F.lit(first)).alias("first"))


def level_changes(series: np.ndarray, shortest: int = SHORTEST) -> list[int]:
    """Where the best division into levels changes.

    Smallest is the sum of squared differences from each level's mean, plus 2 V ln(n)
    per change, V being the variance. Of equally good divisions, the one with fewest
    changes counts, then the one that changes earliest.
    """
    n = len(series)
    if n < 2 * shortest:
        return []
    penalty = 2 * series.var(ddof=1) * np.log(n)
    centred = series - series.mean()  # smaller sums are more exact
    sums, squares = (np.append(0, np.cumsum(x)) for x in (centred, centred ** 2))
    slack = 1e-9 * max(squares[-1], 1e-300)
    # best[i]: cost and changes from day i on, and the end of its first level.
    best: list[tuple[float, int, int] | None] = [None] * (n + 1)
    for i in range(n - shortest, -1, -1):
        end = np.arange(i + shortest, n + 1)
        costs = squares[end] - squares[i] - (sums[end] - sums[i]) ** 2 / (end - i)
        options = [(costs[-1], 0, n)] + [(c + penalty + best[j][0], best[j][1] + 1, j)
                                         for c, j in zip(costs.tolist(), end.tolist()) if j < n and best[j]]
        least = min(o[0] for o in options) + slack
        best[i] = min((o for o in options if o[0] <= least), key=lambda o: o[1:])
    changes, at = [], best[0][2]
    while at < n:
        changes.append(at)
        at = best[at][2]
    return changes


def revenue_change_points(buys: DataFrame) -> DataFrame:
    """team_id, day, mean_before and mean_after of every change of level.

    A day without purchases has no revenue; the days are those from the first to the
    last purchase of all teams. A team's series, one number per day, is searched in one task.
    """
    def search(rows: pd.DataFrame) -> pd.DataFrame:
        series = np.zeros(int(rows["n"].iloc[0]))
        series[rows["number"]] = rows["revenue"]
        edges = [0, *level_changes(series), len(series)]
        means = [series[a:b].mean() for a, b in zip(edges, edges[1:])]
        return pd.DataFrame({"team_id": rows["team_id"].iloc[0], "day": rows["first"].iloc[0] + np.array(edges[1:-1], int),
                             "mean_before": means[:-1], "mean_after": means[1:]})

    found = daily_revenue(buys).groupBy("team_id").applyInPandas(
        search, "team_id bigint, day int, mean_before double, mean_after double")
    return found.withColumn("day", F.date_from_unix_date("day"))
