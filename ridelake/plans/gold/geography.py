"""Geospatial analysis of parks: nearest neighbours and resort clustering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count

from ridelake.functions.geo import is_valid_coordinate
from ridelake.functions.waits import filter_valid_waits
from ridelake.operators.keyed import null_safe_join
from ridelake.operators.proximity import cluster_by_distance, find_nearest_neighbours
from ridelake.plans.gold.parks import get_latest_values
from ridelake.registry import job
from ridelake.sources.datasets import read_dataset


def get_park_coordinates(parks_df: DataFrame) -> DataFrame:
    """Return each park's ``id`` and latest valid coordinates, ignoring (0, 0), the feed's placeholder for unknown."""
    valid_df = parks_df.filter(is_valid_coordinate()).filter(
        "latitude <> 0 OR longitude <> 0"
    )
    return get_latest_values(valid_df, "latitude", "longitude").withColumnRenamed(
        "park_id", "id"
    )


def find_nearby_parks(
    parks_df: DataFrame, readings_df: DataFrame, k: int = 3, radius_km: float = 50
) -> DataFrame:
    """Find each park's ``k`` nearest neighbours within ``radius_km``, with their mean wait."""
    mean_waits_df = (
        filter_valid_waits(readings_df, "park_id")
        .groupBy(col("park_id").alias("neighbour_id"))
        .agg(avg("wait_time").alias("neighbour_mean_wait"))
    )
    neighbours_df = find_nearest_neighbours(
        get_park_coordinates(parks_df), k, radius_km
    ).withColumnRenamed("id", "park_id")
    return null_safe_join(neighbours_df, mean_waits_df, ["neighbour_id"], "left")


def cluster_into_resorts(parks_df: DataFrame, radius_km: float = 5) -> DataFrame:
    """Cluster parks with valid coordinates into resorts: connected components with edges of at most ``radius_km``."""
    clusters_df = cluster_by_distance(get_park_coordinates(parks_df), radius_km).toDF(
        "park_id", "resort_id"
    )
    return null_safe_join(
        clusters_df,
        clusters_df.groupBy("resort_id").agg(count("*").alias("resort_size")),
        ["resort_id"],
    )


@job
def nearby_parks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each park's three nearest neighbours within 50 km, with their mean wait."""
    return find_nearby_parks(
        *(
            read_dataset(spark, data_dir, name)
            for name in ("park_history", "ride_history")
        )
    )


@job
def resort_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster neighbouring parks into resorts."""
    return cluster_into_resorts(read_dataset(spark, data_dir, "park_history"))
