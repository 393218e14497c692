"""Wait times and opening hours in each park's local time zone, accounting for daylight saving time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    from_utc_timestamp,
    row_number,
    substring,
    weekday,
)

from ridelake.functions.clock import utc_day, utc_hour, to_local_time
from ridelake.functions.waits import RIDE_KEY, filter_not_null, filter_valid_waits
from ridelake.operators.id_sets import build_id_bitmaps, bitmap_cardinality
from ridelake.operators.keyed import null_safe_join
from ridelake.plans.bronze.snapshots import SNAPSHOT_KEY
from ridelake.plans.gold.parks import get_park_timezones
from ridelake.registry import job
from ridelake.sources.datasets import read_dataset


def with_zone_or_utc(df: DataFrame, parks_df: DataFrame) -> DataFrame:
    """Add the park's time zone as a ``zone`` column, defaulting to ``UTC`` when unknown."""
    return null_safe_join(df, get_park_timezones(parks_df), ["park_id"], "left").fillna(
        {"zone": "UTC"}
    )


def compute_weekly_pattern(waits_df: DataFrame) -> DataFrame:
    """Compute each ride's mean wait per local ``weekday`` (1 is Monday) and hour from valid waits with a ``zone``."""
    return (
        waits_df.withColumn("local", from_utc_timestamp("timestamp", col("zone")))
        .withColumns(
            {"weekday": weekday(utc_day("local")) + 1, "local_hour": utc_hour("local")}
        )
        .groupBy(*RIDE_KEY, "weekday", "local_hour")
        .agg(count("*").alias("readings"), avg("wait_time").alias("mean_wait"))
    )


def compute_hourly_profile(readings_df: DataFrame, parks_df: DataFrame) -> DataFrame:
    """Compute the weekly wait pattern for rides with a known time zone and flag each weekday's quietest hour."""
    pattern_df = compute_weekly_pattern(
        null_safe_join(
            filter_valid_waits(readings_df, *RIDE_KEY),
            get_park_timezones(parks_df),
            ["park_id"],
        )
    )
    wait_rank_window = Window.partitionBy(*RIDE_KEY, "weekday").orderBy(
        "mean_wait", "local_hour"
    )
    return pattern_df.withColumn(
        "is_quietest", row_number().over(wait_rank_window) == 1
    )


def infer_opening_hours(readings_df: DataFrame, parks_df: DataFrame) -> DataFrame:
    """Return the first and last time any ride was seen open and the peak open ride count per park and local day."""
    open_rides_df = filter_not_null(readings_df, *RIDE_KEY).filter("is_open")
    bitmaps_df = build_id_bitmaps(
        open_rides_df, SNAPSHOT_KEY, "ride_id", {"open": col("is_open")}
    )
    snapshots_df = bitmaps_df.groupBy(*SNAPSHOT_KEY).agg(
        bitmap_cardinality("open").alias("open_rides")
    )
    first_open = F.min("timestamp")
    last_open = F.max("timestamp")
    return (
        with_zone_or_utc(snapshots_df, parks_df)
        .groupBy(
            "park_id",
            to_local_time("timestamp", "zone").cast("date").alias("local_day"),
            "zone",
        )
        .agg(
            first_open.alias("first_open"),
            last_open.alias("last_open"),
            substring(to_local_time(first_open, "zone").cast("string"), 12, 5).alias(
                "opens_local"
            ),
            substring(to_local_time(last_open, "zone").cast("string"), 12, 5).alias(
                "closes_local"
            ),
            F.max("open_rides").alias("peak_open_rides"),
        )
    )


@job
def local_hour_wait_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ride's mean wait by local weekday and hour, flagging the quietest hour of each weekday."""
    return compute_hourly_profile(
        *(
            read_dataset(spark, data_dir, name)
            for name in ("ride_history", "park_history")
        )
    )


@job
def park_opening_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each park's opening and closing times, which the feed does not provide."""
    return infer_opening_hours(
        *(
            read_dataset(spark, data_dir, name)
            for name in ("ride_history", "park_history")
        )
    )
