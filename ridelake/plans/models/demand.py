"""Segment rides from all parks by demand, clustering on their distribution of wait categories."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_position, col, count, count_if, lit

from ridelake.functions import waits
from ridelake.registry import job
from ridelake.sources.datasets import read_dataset
from ridelake.sources.workspace import checkpoint

SHARE_COLUMNS = {
    f"{category.lower()}_share": category
    for category in waits.CATEGORIES
    if category != "Unknown"
}


def build_demand_profiles(readings: DataFrame, min_readings: int = 20) -> DataFrame:
    """Return the share of each wait category per ride, for rides with at least ``min_readings`` valid waits."""
    shares = (
        (count_if(waits.categorize_wait() == label) / count("*")).alias(name)
        for name, label in SHARE_COLUMNS.items()
    )
    return (
        waits.filter_valid_waits(readings, *waits.RIDE_KEY)
        .groupBy(*waits.RIDE_KEY)
        .agg(count("*").alias("readings"), *shares)
        .filter(col("readings") >= min_readings)
        .drop("readings")
    )


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = 4, seed: int = 1
) -> DataFrame:
    """Add each profile's k-means ``cluster``, numbered from the shortest waits to the longest."""
    feature_vectors = checkpoint(profiles).withColumn(
        "features", array_to_vector(array(*SHARE_COLUMNS))
    )
    if feature_vectors.isEmpty():
        return profiles.withColumn("cluster", lit(0))
    model = KMeans(k=num_clusters, seed=seed, maxIter=100, tol=1e-3).fit(
        feature_vectors
    )

    demand_scores = [
        sum(rank * share for rank, share in enumerate(centroid))
        for centroid in model.clusterCenters()
    ]
    clusters_by_demand = sorted(
        range(len(demand_scores)), key=demand_scores.__getitem__
    )
    cluster_rank = array_position(lit(clusters_by_demand), col("prediction")) - 1
    return model.transform(feature_vectors).select(
        *profiles.columns, cluster_rank.cast("int").alias("cluster")
    )


@job
def ride_demand_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group rides into four clusters, from lowest demand (0) to highest (3)."""
    return cluster_profiles(
        build_demand_profiles(read_dataset(spark, data_dir, "ride_history"))
    )
