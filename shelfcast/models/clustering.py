"""Cluster stores by their day-of-week sales distribution."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.calendar import WEEKDAY_NAMES
from shelfcast.functions.values import sum_or_zero
from shelfcast.sources.scratch import materialize

WEEKDAY_SHARE_COLUMNS = tuple(f"share_{day}" for day in WEEKDAY_NAMES)

# Differences beyond this many decimals are floating-point noise from the summation order.
_PROFILE_DECIMALS = 12
_MAX_ITERATIONS = 300

Centroid = list[float]


def weekly_profiles(history: DataFrame) -> DataFrame:
    """Compute each weekday's share of positive sales per store."""
    weekday_sales = (
        history.filter(F.col("sales") > 0)
        .groupBy("store_nbr", F.weekday("date").alias("weekday"))
        .agg(F.sum("sales").alias("sales"))
    )
    shares = [
        (
            sum_or_zero(F.when(F.col("weekday") == day, F.col("sales")))
            / F.sum("sales")
        ).alias(name)
        for day, name in enumerate(WEEKDAY_SHARE_COLUMNS)
    ]
    return weekday_sales.groupBy("store_nbr").agg(*shares)


def _squared_distance(centre: Column) -> Column:
    squared_diffs = F.zip_with(
        "profile", centre, lambda share, mean: (share - mean) ** 2
    )
    return F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)


def _assign_clusters(stores: DataFrame, centroids: list[Centroid]) -> DataFrame:
    distances = F.transform(F.lit(centroids), _squared_distance)
    return stores.withColumn("distances", distances).withColumns(
        {
            "gap": F.array_min("distances"),
            "nearest": F.array_position("distances", F.array_min("distances")),
        }
    )


def _summarize_clusters(assignments: DataFrame) -> list[tuple[int, int, Centroid]]:
    """Return sorted (lowest store number, 1-based centroid index, mean) per non-empty cluster."""
    means = F.array([F.avg(name) for name in WEEKDAY_SHARE_COLUMNS])
    clusters = assignments.groupBy("nearest").agg(F.min("store_nbr"), means).collect()
    return sorted((min_store, nearest, mean) for nearest, min_store, mean in clusters)


def _fit_centroids(profiles: DataFrame, n_groups: int, seed: int) -> list[Centroid]:
    distinct_profiles = profiles.distinct().take(n_groups + 1)
    if len(distinct_profiles) <= n_groups:
        return [row.profile for row in distinct_profiles]
    # An init step may sample only one outlier, and MLlib fails with too few initial centroids.
    k_means = KMeans(
        k=n_groups, seed=seed, initSteps=n_groups + 1, tol=0, maxIter=_MAX_ITERATIONS
    )
    model = k_means.fit(profiles.select(array_to_vector("profile").alias("features")))
    return [centroid.tolist() for centroid in model.clusterCenters()]


def cluster_stores(history: DataFrame, n_groups: int = 4, seed: int = 67) -> DataFrame:
    """Assign stores to ``n_groups`` k-means clusters, capped at the number of distinct profiles.

    Clusters are numbered from 0 by lowest store number; ``distance`` is to the cluster mean.
    """
    profile = F.array(
        [F.round(name, _PROFILE_DECIMALS) for name in WEEKDAY_SHARE_COLUMNS]
    )
    stores = materialize(weekly_profiles(history).withColumn("profile", profile))
    centroids = _fit_centroids(stores.select("profile"), n_groups, seed)
    if not centroids:
        return stores.drop("profile").withColumns(
            {"group_nbr": F.lit(0), "distance": F.lit(0.0)}
        )

    clusters = _summarize_clusters(_assign_clusters(stores, centroids))
    # k-means can leave a cluster empty. Reseed it with the store farthest from its own centroid.
    while len(clusters) < n_groups:
        farthest = (
            _assign_clusters(stores, centroids)
            .orderBy(F.desc("gap"), "store_nbr")
            .first()
        )
        if farthest["gap"] < 10 ** (-2 * _PROFILE_DECIMALS):
            break
        centroids = [centroids[nearest - 1] for _, nearest, _ in clusters] + [
            farthest["profile"]
        ]
        clusters = _summarize_clusters(_assign_clusters(stores, centroids))

    _, cluster_order, means = map(list, zip(*clusters, strict=True))
    group_nbr = (
        F.array_position(F.lit(cluster_order).cast("array<long>"), F.col("nearest")) - 1
    )
    return (
        _assign_clusters(stores, centroids)
        .withColumn("group_nbr", group_nbr.cast("int"))
        .withColumn("profile", F.array(*WEEKDAY_SHARE_COLUMNS))
        .withColumn(
            "distance", F.sqrt(_squared_distance(F.lit(means)[F.col("group_nbr")]))
        )
        .select("store_nbr", *WEEKDAY_SHARE_COLUMNS, "group_nbr", "distance")
    )
