"""Exact k-means over integer vectors with a table of pivot distances.

The distances of every vector to a few fixed pivots are worked out once and stored
beside it. In each round the centroids' distances to the same pivots bound how near
each centroid can be (the triangle inequality), and only centroids that may still be
the nearest get an exact distance.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamelens.llm.buffers import add_columns
from gamelens.session import cut_lineage, release

LARGEST = 1 << 27  # components beyond it count as this, so that squared distances fit a long
PIVOTS = 8
ROWS = 1_000  # vectors compared at a time


def usable(vector: Column, size: int) -> Column:
    """Whether a vector has exactly ``size`` components, none of them null, NaN or infinite."""
    return (F.size(vector) == size) & F.coalesce(
        F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def whole_numbers(vector: Column, scale: int) -> Column:
    """Each component times ``scale``, rounded down."""
    return F.transform(vector, lambda x: F.floor(
        F.greatest(F.least(x.cast("double") * scale, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))).cast("int"))


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances of the vectors of a to those of b, pair by pair."""
    apart = a - b
    return np.einsum("...i,...i->...", apart, apart)


def choose_pivots(centroids: np.ndarray, n: int = PIVOTS) -> np.ndarray:
    """Centroids far from each other: each the farthest from all chosen before, taken together."""
    chosen, total = [0], np.zeros(len(centroids))
    while len(chosen) < min(n, len(centroids)):
        total += np.sqrt(squared(centroids, centroids[chosen[-1]]))
        total[chosen] = -1
        chosen.append(int(total.argmax()))
    return centroids[chosen]


def nearest(vectors: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and exact squared distance of each vector's nearest centroid; of equally near ones the first."""
    between = np.sqrt(squared(centroids[:, None], pivots[None]))
    least = np.zeros((len(vectors), len(centroids)))
    for p in range(len(pivots)):
        np.maximum(least, np.abs(to_pivots[:, p, None] - between[:, p]), out=least)
    # Square roots are rounded; a bound must not be too high.
    least = np.maximum(least - 1e-14 * (to_pivots.max(initial=0) + between.max()), 0)
    guess = squared(vectors, centroids[least.argmin(axis=1)])
    row, centroid = np.nonzero(least * least * (1 - 1e-14) <= guess[:, None])
    exact = np.full(least.shape, np.iinfo(np.int64).max)
    exact[row, centroid] = squared(vectors[row], centroids[centroid])
    best = exact.argmin(axis=1)
    return best, exact[np.arange(len(best)), best]


def _matrix(column: pa.Array, rows: int, kind: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(rows, -1 if rows else 0)


def _sums(centroids: np.ndarray, pivots: np.ndarray):
    """Per task and centroid, how many vectors are nearest to it and the sums of their components."""
    def run(batches):
        count = np.zeros(len(centroids), np.int64)
        total = np.zeros(centroids.shape, np.int64)
        for whole in batches:
            for start in range(0, len(whole), ROWS):
                batch = whole.slice(start, ROWS)
                vectors = _matrix(batch["vector"], len(batch), np.int64)
                own, _ = nearest(vectors, _matrix(batch["to_pivots"], len(batch), float), centroids, pivots)
                count += np.bincount(own, minlength=len(centroids))
                np.add.at(total, own, vectors)
        full = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays([pa.array(full), pa.array(count[full]), pa.array(list(total[full]), pa.list_(pa.int64()))],
                                         names=["cluster", "n", "total"])
    return run


def cluster(vectors: DataFrame, start: Column, k: int = 40, rounds: int = 5, size: int = 64, scale: int = 256) -> DataFrame:
    """Add cluster, distance, cluster_inertia, inertia and centroid_sha256 to every usable row of ``vectors``.

    Components of ``embedding`` count as whole numbers, floor(scale * x). The first
    ``k`` rows in the order of ``start`` are the first centroids 0, 1, ...; rows of
    equal ``start`` come in the order of their vectors. In each round every vector
    goes to its nearest centroid (on a tie the smaller number), and each centroid
    moves to the floor of its vectors' mean; one without vectors stays. ``distance``
    is squared; the inertias are its sums over the cluster and over all rows.

    Rows whose vector is null, of another size, or holds a null, NaN or infinity are
    left out. Repeated rows each count. With fewer than ``k`` rows there are as many
    centroids as rows.
    """
    spark = vectors.sparkSession
    rows = vectors.where(usable(F.col("embedding"), size)).select(
        F.struct(*[F.col(f"`{c}`") for c in vectors.columns]).alias("row"), start.alias("start"),
        whole_numbers(F.col("embedding"), scale).alias("vector"))
    first = rows.orderBy("start", "vector").select("vector").limit(k).collect()
    new = {"cluster": "int", "distance": "long", "cluster_inertia": "long", "inertia": "long", "centroid_sha256": "string"}
    kept = [F.col(f"row.`{c}`") for c in vectors.columns if c.lower() not in new]
    if not first:
        return rows.select(*kept, *[F.lit(None).cast(kind).alias(c) for c, kind in new.items()])
    centroids = np.array([r.vector for r in first], np.int64)
    pivots = choose_pivots(centroids)

    def measure(batch):
        points = _matrix(batch["vector"], len(batch), np.int64)
        return [pa.array(list(np.sqrt(squared(points[:, None], pivots[None]))), pa.list_(pa.float64()))]

    stored = cut_lineage(add_columns(rows.select("row", "vector"), "to_pivots array<double>", lambda: measure))
    for _ in range(rounds):
        # One row per task and centroid is shuffled, one per centroid returns.
        sums = (stored.select("vector", "to_pivots").mapInArrow(_sums(centroids, pivots), "cluster long, n long, total array<long>")
                .groupBy("cluster").agg(F.sum("n").alias("n"), F.array(*[F.sum(F.col("total")[i]) for i in range(size)]).alias("total")))
        for r in sums.collect():
            centroids[r.cluster] = [x // r.n for x in r.total]

    def assign(batch):
        own, distance = nearest(_matrix(batch["vector"], len(batch), np.int64), _matrix(batch["to_pivots"], len(batch), float),
                                centroids, pivots)
        return [pa.array(own.astype(np.int32)), pa.array(distance)]

    assigned = cut_lineage(add_columns(stored, "cluster int, distance long", lambda: assign).select("row", "cluster", "distance"))
    release(stored)
    inertia = {r.cluster: r.inertia for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    clusters = spark.createDataFrame([(i, n, sum(inertia.values()), digests[i]) for i, n in inertia.items()],
                                     "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(clusters), "cluster").select(*kept, *new)  # k rows at most
