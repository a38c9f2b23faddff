"""Unsupervised clustering of addresses by traffic profile."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count_distinct, lit, log1p

from fleetweave.learning.training import reached_max_iterations
from fleetweave.session import run_concurrently
from fleetweave.storage.scratch import materialize, save

NUM_CLUSTERS = 8
FEATURE_COLUMNS = ["clients", "ports_served", "servers", "ports_used"]
MAX_ITERATIONS = 100

_NUM_INITIALISATIONS = 3


def cluster_by_behaviour(
    traffic: DataFrame,
    clusters: int = NUM_CLUSTERS,
    seed: int = 0,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Return each address with its :data:`FEATURE_COLUMNS` and its k-means cluster.

    Features are log-transformed for clustering. K-means can converge to a poor local optimum, so
    the lowest-cost model from several initialisations is used. A warning is logged if that model
    has not converged after ``max_iterations``.
    """
    services = materialize(traffic.select("client", "server", "port").distinct())
    server_features = services.groupBy(col("server").alias("ip")).agg(
        count_distinct("client").alias("clients"),
        count_distinct("port").alias("ports_served"),
    )
    client_features = services.groupBy(col("client").alias("ip")).agg(
        count_distinct("server").alias("servers"),
        count_distinct("port").alias("ports_used"),
    )
    addresses = save(server_features.join(client_features, "ip", "full").fillna(0))
    if not addresses.rows:
        return addresses.frame.withColumn("cluster_id", lit(0))

    feature_vector = array_to_vector(array(*map(log1p, FEATURE_COLUMNS)))
    points = addresses.frame.withColumn("features", feature_vector)
    fit = partial(_fit_kmeans, points, clusters, max_iterations)
    fit_tasks = [partial(fit, seed + i) for i in range(_NUM_INITIALISATIONS)]
    models = run_concurrently(points.sparkSession, *fit_tasks)
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    reached_max_iterations("The clustering", best_model.summary.numIter, max_iterations)
    return best_model.transform(points).drop("features")


def _fit_kmeans(
    points: DataFrame, clusters: int, max_iterations: int, seed: int
) -> KMeansModel:
    # The block solver fails when there are fewer distinct points than clusters.
    return KMeans(
        k=clusters,
        predictionCol="cluster_id",
        maxIter=max_iterations,
        seed=seed,
        solver="row",
    ).fit(points)
