"""Player segmentation: per-player features, standardisation, k-means segments,
and the tables that describe the segments.

Features are age at sign-up, total spend and ad clicks, for players who have a
birth date, a purchase and an ad click (inner joins; no zero is filled in).
The model is a Spark ML pipeline (vector assembly, standard scaling with
mean and sample deviation, k-means), so it can be saved and reapplied.
Clusters are numbered by their centres in sorted order, which makes the
numbering independent of the initialisation. The numbering is the pipeline's
last stage, so a saved and reloaded model gives the same numbers.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import SQLTransformer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gamelens.functions import utc_month_start
from gamelens.operators import dedup
from gamelens.operators.demographics import user_age
from gamelens.operators.engagement import ad_clicks_per_user
from gamelens.operators.purchases import spend_by_period, total_spent

FEATURES = ("age", "total_spent", "ad_clicks")
# K-means runs until its centres stand still, however many iterations that takes.
UNTIL_CONVERGED = 2 ** 31 - 1
# Concurrent k-means fits in a sweep; each is a distributed Spark job of its own.
FIT_THREADS = 8


def user_features(users: DataFrame, buys: DataFrame, ads: DataFrame) -> DataFrame:
    """user_id, age, total_spent, ad_clicks for players with a dob, a purchase and an ad click.

    All three inputs are aggregated to one row per player before the joins,
    and each aggregate is hash-partitioned on user_id, so the joins add no
    further shuffle.
    """
    return (user_age(users)
            .join(total_spent(buys), "user_id")
            .join(ad_clicks_per_user(ads).where(F.col("user_id").isNotNull()), "user_id")
            .select("user_id", "age", "total_spent", "ad_clicks"))


def monthly_features(users: DataFrame, buys: DataFrame, ads: DataFrame) -> DataFrame:
    """user_id, month, age, total_spent, ad_clicks: one row per player and UTC calendar
    month in which the player bought and clicked an ad, for players with a dob.

    The same three features as ``user_features``, with spend and ad clicks
    counted within the month. Both monthly aggregates are keyed by
    (user_id, month) and join without a further shuffle; the age (one row per
    player) joins last.
    """
    month = utc_month_start("ts").alias("month")
    spend = spend_by_period(buys, "month").withColumnRenamed("period_start", "month")
    clicks = (dedup.ad_clicks(ads).where(F.col("user_id").isNotNull()).groupBy("user_id", month)
              .agg(F.count(F.lit(1)).alias("ad_clicks")))
    return (spend.join(clicks, ["user_id", "month"]).join(user_age(users), "user_id")
            .select("user_id", "month", "age", "total_spent", "ad_clicks"))


def _z(name: str) -> str:
    return f"{name}_z"


def scaler_pipeline(cols=FEATURES) -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=list(cols), outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_scaled", withMean=True, withStd=True),
    ])


def _flatten_scaled(df: DataFrame, cols) -> DataFrame:
    arr = vector_to_array("_scaled")
    return df.select(*df.columns, *[arr[i].alias(_z(c)) for i, c in enumerate(cols)])


def scale_features(features: DataFrame, cols=FEATURES) -> DataFrame:
    """user_id and one z-score column per feature: (x - mean) / sample deviation,
    0 where the deviation is 0."""
    model = scaler_pipeline(cols).fit(features)
    scaled = _flatten_scaled(model.transform(features), cols)
    return scaled.select("user_id", *[_z(c) for c in cols])


@dataclass
class Segments:
    """A fitted segmentation: the pipeline, which ends with the numbering of clusters, and the feature names."""

    model: PipelineModel
    cols: tuple
    spark: object

    @property
    def scaler(self):
        return self.model.stages[1]

    @property
    def kmeans(self):
        return self.model.stages[2]

    def centers(self) -> list[tuple[int, list[float]]]:
        """(cluster, centre in z-scores), in cluster order."""
        return list(enumerate(sorted([float(v) for v in c] for c in self.kmeans.clusterCenters())))

    def assign(self, features: DataFrame) -> DataFrame:
        """The features with their z-scores and ``cluster``."""
        return _flatten_scaled(self.model.transform(features), self.cols).drop("_raw", "_scaled", "_cluster")


def _numbering(model: PipelineModel, cols) -> SQLTransformer:
    """Adds ``cluster``: the nearest of the sorted centres, the lower number on a tie."""
    mean, std = model.stages[1].mean.toArray(), model.stages[1].std.toArray()
    z = [f"(`{c}` - {float(m)!r}D) / {float(s)!r}D" if s else "0D" for c, m, s in zip(cols, mean, std)]
    away = ", ".join(" + ".join(f"pow({x} - ({float(v)!r}D), 2)" for x, v in zip(z, center))
                     for center in sorted(c.tolist() for c in model.stages[2].clusterCenters()))
    return SQLTransformer(statement=f"SELECT *, CAST(array_position(array({away}), array_min(array({away}))) - 1 AS INT)"
                                    " AS cluster FROM __THIS__")


def fit_segments(features: DataFrame, cols=FEATURES, k: int = 3, seed: int = 1) -> Segments:
    """Fit scaler and k-means on the features (cached for the iterations, released after)."""
    cached = features.select("user_id", *cols).persist()
    try:
        if cached.isEmpty():
            raise ValueError("no player has all segmentation features")
        pipeline = Pipeline(stages=scaler_pipeline(cols).getStages() + [
            KMeans(featuresCol="_scaled", predictionCol="_cluster", k=k, seed=seed, maxIter=UNTIL_CONVERGED)])
        model = pipeline.fit(cached)
    finally:
        cached.unpersist()
    return Segments(PipelineModel(model.stages + [_numbering(model, cols)]), tuple(cols), features.sparkSession)


def segment_users(features: DataFrame, segments: Segments) -> DataFrame:
    """user_id, the raw features and cluster."""
    return segments.assign(features).select("user_id", *segments.cols, "cluster")


def segment_transitions(monthly: DataFrame, segments: Segments) -> DataFrame:
    """month, next_month, from_cluster, to_cluster, n_players, share.

    Each player-month of ``monthly`` is assigned to its segment; a player seen
    in a month and in the calendar month after it counts once for the pair
    (segment then, segment next), staying in the same segment included.
    ``share`` is the part of the month's from_cluster players seen again in
    the next month who are then in to_cluster.

    The next month of a player is a ``lead`` over the player's rows: one
    shuffle on user_id, and a player holds at most one row per month, so even
    the most active player is a handful of rows in its partition.
    """
    assigned = segments.assign(monthly).select("user_id", "month", "cluster")
    by_player = Window.partitionBy("user_id").orderBy("month")
    moves = (assigned
             .select("month", F.col("cluster").alias("from_cluster"),
                     F.lead("month").over(by_player).alias("next_month"),
                     F.lead("cluster").over(by_player).alias("to_cluster"))
             .where(F.col("next_month") == F.add_months("month", 1))
             .groupBy("month", "next_month", "from_cluster", "to_cluster")
             .agg(F.count(F.lit(1)).alias("n_players")))
    # This window runs over the aggregated moves: months x k x k rows.
    leaving = F.sum("n_players").over(Window.partitionBy("month", "from_cluster"))
    return moves.withColumn("share", F.col("n_players") / leaving)


def cluster_points(features: DataFrame, segments: Segments) -> DataFrame:
    """user_id, the z-scores and cluster: the data of the cluster scatter plots."""
    return segments.assign(features).select("user_id", *[_z(c) for c in segments.cols], "cluster")


def cluster_centers(segments: Segments) -> DataFrame:
    """Centres in z-scores and in original units (z x deviation + mean)."""
    mean = segments.scaler.mean.toArray()
    std = segments.scaler.std.toArray()
    rows = []
    for cluster, z in segments.centers():
        rows.append(tuple([cluster] + z + [float(z[i] * std[i] + mean[i]) for i in range(len(z))]))
    schema = ", ".join(["cluster int"] + [f"{_z(c)} double" for c in segments.cols]
                       + [f"{c} double" for c in segments.cols])
    return segments.spark.createDataFrame(rows, schema)


def cluster_sizes(segmented: DataFrame, segments: Segments) -> DataFrame:
    """cluster, n_users, and the centre in z-scores."""
    sizes = segmented.groupBy("cluster").agg(F.count(F.lit(1)).alias("n_users"))
    centers = cluster_centers(segments).select("cluster", *[_z(c) for c in segments.cols])
    return sizes.join(centers, "cluster").select("cluster", "n_users", *[_z(c) for c in segments.cols])


def cluster_profile(segmented: DataFrame, cols=FEATURES) -> DataFrame:
    """Per cluster: n_users and, per feature, mean, sample stddev, min and max."""
    aggs = [F.count(F.lit(1)).alias("n_users")]
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"{c}_mean"), F.stddev_samp(x).alias(f"{c}_stddev"),
                 F.min(x).alias(f"{c}_min"), F.max(x).alias(f"{c}_max")]
    return segmented.groupBy("cluster").agg(*aggs)


def segment_revenue(segmented: DataFrame) -> DataFrame:
    """Per cluster: members, their revenue, and its share of all featured players' revenue."""
    total = segmented.agg(F.sum("total_spent")).scalar()
    return (segmented.groupBy("cluster")
            .agg(F.count(F.lit(1)).alias("n_users"), F.sum("total_spent").alias("revenue"))
            .withColumn("revenue_share", F.try_divide(F.col("revenue"), total)))


def feature_density(features: DataFrame, cols=FEATURES, bins: int = 10) -> DataFrame:
    """Players per combination of equal-width bins of each feature (1..bins).

    The minima and maxima are one small aggregate; the bin of a value is then
    a column expression, and the counts one aggregation.
    """
    bounds = features.agg(*[F.min(F.col(c).cast("double")).alias(f"lo_{c}") for c in cols],
                          *[F.max(F.col(c).cast("double")).alias(f"hi_{c}") for c in cols]).first()
    keys = []
    for c in cols:
        lo, hi = bounds[f"lo_{c}"], bounds[f"hi_{c}"]
        if lo is None or hi == lo:
            b = F.lit(1)
        else:
            b = F.least(F.floor((F.col(c).cast("double") - lo) / (hi - lo) * bins) + 1, F.lit(bins))
        keys.append(b.cast("int").alias(f"{c}_bin"))
    return features.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_users"))


def sweep_k(features: DataFrame, ks=(2, 3, 4, 5, 6, 7, 8), cols=FEATURES, seed: int = 1) -> DataFrame:
    """k-means cost and silhouette (squared Euclidean, on z-scores) for each k.

    The scaled features are cached once and shared by every fit; the fits run
    concurrently, each as distributed jobs of its own.
    """
    scaled = scaler_pipeline(cols).fit(features).transform(features).select("_scaled").persist()
    evaluator = ClusteringEvaluator(featuresCol="_scaled", predictionCol="_cluster",
                                    metricName="silhouette", distanceMeasure="squaredEuclidean")

    def one(k):
        model = KMeans(featuresCol="_scaled", predictionCol="_cluster", k=k, seed=seed, maxIter=UNTIL_CONVERGED).fit(scaled)
        assigned = model.transform(scaled)
        # The cost of the final assignment; the fit reports that before its last step.
        z = vector_to_array("_scaled")
        away = [sum((F.pow(z[i] - float(v), 2) for i, v in enumerate(center)), F.lit(0.0))
                for center in model.clusterCenters()]
        cost = assigned.agg(F.sum(F.array_min(F.array(*away)))).first()[0]
        return (int(k), float(cost), float(evaluator.evaluate(assigned)))

    try:
        with ThreadPoolExecutor(FIT_THREADS) as pool:
            rows = list(pool.map(one, ks))
    finally:
        scaled.unpersist()
    return features.sparkSession.createDataFrame(rows, "k int, cost double, silhouette double")
