"""Ride dimension, derived from ride readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, struct, when

from ridelake.functions.waits import RIDE_KEY, filter_not_null
from ridelake.operators.components import with_component
from ridelake.operators.keyed import null_safe_join
from ridelake.registry import job
from ridelake.sources.datasets import read_dataset
from ridelake.sources.workspace import checkpoint


def build_ride_catalogue(readings_df: DataFrame) -> DataFrame:
    """Return one row per ride with its latest name and land.

    Includes when the ride was first seen, last seen and last open, and whether it is in its park's latest snapshot.
    """
    variants_df = (
        filter_not_null(readings_df, *RIDE_KEY)
        .groupBy(*RIDE_KEY, "ride_name", "land_id", "land_name")
        .agg(
            F.min("timestamp").alias("since"),
            F.max("timestamp").alias("until"),
            F.max(when(col("is_open"), col("timestamp"))).alias("open_until"),
        )
    )
    latest_name = F.max(
        when(col("ride_name").isNotNull(), struct("until", "ride_name"))
    )
    latest_land = F.max(struct("until", "land_id", "land_name"))
    rides_df = variants_df.groupBy(*RIDE_KEY).agg(
        latest_name["ride_name"].alias("ride_name"),
        latest_land["land_id"].alias("land_id"),
        latest_land["land_name"].alias("land_name"),
        F.min("since").alias("first_seen"),
        F.max("until").alias("last_seen"),
        F.max("open_until").alias("last_open"),
        count_distinct("ride_name").alias("name_count"),
    )
    rides_df = checkpoint(rides_df)
    park_last_seen_df = rides_df.groupBy("park_id").agg(
        F.max("last_seen").alias("park_last_seen")
    )
    return (
        null_safe_join(rides_df, park_last_seen_df, ["park_id"])
        .withColumn("in_latest_snapshot", col("last_seen") == col("park_last_seen"))
        .drop("park_last_seen")
    )


def resolve_canonical_ride_ids(readings_df: DataFrame) -> DataFrame:
    """Map each ride ID to a canonical ID, using connected components of IDs that share a name within a park.

    Linking each ID only to the smallest ID with the same name yields the same components as linking every pair.
    """
    ride_names_df = checkpoint(
        filter_not_null(readings_df, *RIDE_KEY)
        .groupBy(*RIDE_KEY, "ride_name")
        .agg(F.min("timestamp").alias("since"), F.max("timestamp").alias("until"))
    )
    named_rides_df = ride_names_df.filter("ride_name <> ''").withColumnRenamed(
        "ride_id", "a"
    )
    min_ids_df = named_rides_df.groupBy("park_id", "ride_name").agg(
        F.min("a").alias("b")
    )
    edges_df = null_safe_join(named_rides_df, min_ids_df, ["park_id", "ride_name"])

    rides_df = ride_names_df.groupBy(*RIDE_KEY).agg(
        F.min("since").alias("since"), F.max("until").alias("until")
    )
    rides_df = with_component(
        rides_df, edges_df, "ride_id", "lasting_ride_id", scope=["park_id"]
    )
    components_df = rides_df.groupBy("park_id", "lasting_ride_id").agg(
        count("*").alias("id_count"),
        F.min("since").alias("first_seen"),
        F.max("until").alias("last_seen"),
    )
    return null_safe_join(
        rides_df.drop("since", "until"), components_df, ["park_id", "lasting_ride_id"]
    )


@job
def ride_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the directory of all rides ever seen."""
    return build_ride_catalogue(read_dataset(spark, data_dir, "ride_history"))


@job
def ride_identity_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each ride ID to a canonical ID that is shared across name and ID changes."""
    return resolve_canonical_ride_ids(read_dataset(spark, data_dir, "ride_history"))
