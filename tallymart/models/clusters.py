"""K-means clustering of products by seasonal sales profile."""

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart.functions.constants import constant
from tallymart.functions.draws import DEFAULT_SEED
from tallymart.operators.star import join_dimensions
from tallymart.schemas import DATE
from tallymart.session import run_concurrently
from tallymart.sources.scratch import stage
from tallymart.sources.warehouse import Warehouse

_MONTHS = range(12)
_PROFILES_PER_TASK = 100_000
_NUM_INITIALISATIONS = 4
_CONVERGENCE_PERCENT = 98

Centroids = Sequence[Sequence[float]]


def build_seasonal_profiles(warehouse: Warehouse, min_orders: int) -> DataFrame:
    """Return `orders` and `profile` (share by calendar month) for products with enough orders."""
    counts = [F.count_if(F.month("order_date") == month + 1) for month in _MONTHS]
    shares = F.array(*(count / F.count("*") for count in counts))
    return (
        join_dimensions(warehouse.fact, warehouse, DATE)
        .groupBy("product_id")
        .agg(F.count("*").alias("orders"), shares.alias("profile"))
        .filter(F.col("orders") >= min_orders)
    )


def _centroid_distances(centroids: Centroids) -> Column:
    """Return the Euclidean distance from a row's `profile` to each centroid."""

    def distance_to(centroid: Column) -> Column:
        return F.sqrt(
            sum((F.col("profile")[month] - centroid[month]) ** 2 for month in _MONTHS)
        )

    return F.transform(constant(centroids, "array<array<double>>"), distance_to)


def _assign_clusters(profiles: DataFrame, centroids: Centroids) -> DataFrame:
    """Add the nearest centroid's 1-based index as `nearest` and the distance to it as `gap`."""
    with_distances = profiles.withColumn("distances", _centroid_distances(centroids))
    with_distances = with_distances.withColumn("gap", F.array_min("distances"))
    return with_distances.withColumn(
        "nearest", F.array_position("distances", F.col("gap"))
    )


def _k_means(profiles: DataFrame, clusters: int, seed: int) -> Centroids:
    """Return the best centroids of several runs, as one often converges to a poor local optimum."""
    # K-means initialisation samples per partition, so partitioning must depend only on the data.
    num_partitions = profiles.count() // _PROFILES_PER_TASK + 2
    points = profiles.repartition(num_partitions, "product_id").sortWithinPartitions(
        "product_id"
    )
    points = points.select(array_to_vector("profile").alias("features"))
    estimators = [
        KMeans(k=clusters, seed=seed + run, maxIter=200, tol=1e-4, solver="row")
        for run in range(_NUM_INITIALISATIONS)
    ]
    models = run_concurrently(
        points.sparkSession,
        [partial(estimator.fit, points) for estimator in estimators],
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return [centroid.round(12).tolist() for centroid in best_model.clusterCenters()]


def _summarize_clusters(assigned: DataFrame) -> list:
    """Collect each non-empty cluster's mean and farthest member, sorted by lowest product id."""
    exact_sums = [
        F.sum(F.col("profile")[month].cast("decimal(18,16)")) for month in _MONTHS
    ]
    mean = F.array(
        *(month_sum.cast("double") / F.count("*") for month_sum in exact_sums)
    )
    clusters = assigned.groupBy("nearest").agg(
        F.min("product_id").alias("first"),
        mean.alias("mean"),
        F.max(F.struct("gap", "profile")).alias("farthest"),
        (F.min("profile") != F.max("profile")).alias("mixed"),
    )
    return sorted(clusters.collect(), key=lambda cluster: cluster["first"])


def cluster_by_seasonality(
    warehouse: Warehouse,
    clusters: int = 5,
    min_orders: int = 24,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return each product's `cluster_no` and the `distance` from its profile to the cluster mean.

    Fewer clusters than requested are returned only if there are too few distinct profiles. At least
    98% of the products are assigned to the cluster with the nearest mean, allowing for ties.
    """
    profiles = stage(build_seasonal_profiles(warehouse, min_orders))
    centroids = [] if profiles.isEmpty() else _k_means(profiles, clusters, seed)
    while True:
        assigned = _assign_clusters(profiles, centroids)
        summaries = _summarize_clusters(assigned)
        farthest_points = [
            cluster["farthest"] for cluster in summaries if cluster["mixed"]
        ]
        if len(summaries) < clusters and farthest_points:
            # K-means left an empty cluster. Reseed it with the profile farthest from its centroid.
            active_centroids = [
                centroids[cluster["nearest"] - 1] for cluster in summaries
            ]
            centroids = [*active_centroids, max(farthest_points)["profile"]]
            continue

        centroids = [cluster["mean"] for cluster in summaries]
        cluster_order = F.lit([cluster["nearest"] for cluster in summaries]).cast(
            "array<bigint>"
        )
        cluster_no = F.array_position(cluster_order, F.col("nearest")).cast("int")
        distance = F.get(_centroid_distances(centroids), cluster_no - 1)
        is_stable = distance <= F.array_min(_centroid_distances(centroids))
        num_stable, num_products = assigned.agg(
            F.count_if(is_stable), F.count("*")
        ).first()
        if num_stable * 100 >= _CONVERGENCE_PERCENT * num_products:
            return assigned.select(
                "product_id",
                "orders",
                cluster_no.alias("cluster_no"),
                distance.alias("distance"),
            )
