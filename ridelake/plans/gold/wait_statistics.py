"""Wait time statistics by location, ride and day. Readings are always pre-aggregated before joins and windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    unix_date,
)

from ridelake.functions.clock import utc_day, week_start, whole
from ridelake.functions.waits import RIDE_KEY, is_long_wait, filter_valid_waits
from ridelake.operators.keyed import top_n_per_key
from ridelake.operators.timeline import join_as_of
from ridelake.plans.gold.parks import get_latest_values
from ridelake.registry import job
from ridelake.sources.datasets import read_dataset
from ridelake.sources.workspace import checkpoint

PERCENTILES = (50, 90, 99)
CROWD_LEVELS = 10


def _aggregate_park_waits(readings: DataFrame, *extra_keys: str) -> DataFrame:
    return (
        filter_valid_waits(readings, "park_id")
        .groupBy("park_id", *extra_keys)
        .agg(
            count("*").alias("count"),
            F.sum(col("wait_time").cast("double")).alias("total"),
            F.max("wait_time").alias("longest"),
            count_if(is_long_wait()).alias("long_count"),
        )
    )


def roll_up_by_geography(readings: DataFrame, parks: DataFrame) -> DataFrame:
    """Roll up waits by park, country, continent and overall. Missing locations are grouped under ``Unknown``."""
    level = expr(
        "element_at(array('park', 'country', 'continent', 'all'), bit_count(grouping_id()) + 1)"
    )
    totals = (
        _aggregate_park_waits(readings)
        .join(get_latest_values(parks, "continent", "country"), "park_id", "left")
        .fillna("Unknown", ["continent", "country"])
        .rollup("continent", "country", "park_id")
        .agg(
            count("*").alias("parks"),
            F.sum("count").alias("readings"),
            (F.sum("total") / F.sum("count")).alias("mean_wait"),
            F.max("longest").alias("max_wait"),
            (F.sum("long_count") / F.sum("count")).alias("long_share"),
            level.alias("level"),
        )
    )
    return totals.select("level", *totals.columns[:-1])


def compute_owner_totals(readings: DataFrame, parks: DataFrame) -> DataFrame:
    """Aggregate waits by UTC day and the park's owner as of each reading; ``company_id`` is null if it had none."""
    owners = parks.select("park_id", "loaded_at", "company_id")
    return (
        join_as_of(
            checkpoint(_aggregate_park_waits(readings, "timestamp")),
            owners,
            ["park_id"],
            "timestamp",
            "loaded_at",
        )
        .groupBy("company_id", utc_day("timestamp").alias("day"))
        .agg(
            count_distinct("park_id").alias("parks"),
            F.sum("count").alias("readings"),
            (F.sum("total") / F.sum("count")).alias("mean_wait"),
            (F.sum("long_count") / F.sum("count")).alias("long_share"),
        )
    )


def rank_longest_waits_by_week(
    readings: DataFrame, top_n: int = 5, min_readings: int = 12
) -> DataFrame:
    """Return the ``top_n`` rides by mean wait per park and UTC week, among those with at least ``min_readings``."""
    weekly = (
        filter_valid_waits(readings, *RIDE_KEY)
        .groupBy(*RIDE_KEY, week_start(utc_day("timestamp")).alias("week_start"))
        .agg(count("*").alias("readings"), avg("wait_time").alias("mean_wait"))
        .filter(col("readings") >= min_readings)
    )
    ranked = top_n_per_key(
        weekly, ["park_id", "week_start"], [desc("mean_wait"), "ride_id"], top_n
    )
    return ranked.select(
        "park_id", "week_start", "rank", "ride_id", "readings", "mean_wait"
    )


def compute_exact_percentiles(readings: DataFrame) -> DataFrame:
    """Compute each ride's nearest-rank percentiles from a histogram with one row per distinct wait time."""
    histogram = (
        filter_valid_waits(readings, *RIDE_KEY).groupBy(*RIDE_KEY, "wait_time").count()
    )
    ride_window = Window.partitionBy(*RIDE_KEY)
    cumulative = histogram.withColumns(
        {
            "so_far": F.sum("count").over(ride_window.orderBy("wait_time")),
            "readings": F.sum("count").over(ride_window),
        }
    )
    return cumulative.groupBy(*RIDE_KEY, "readings").agg(
        *(
            expr(
                f"min(IF(so_far * 100 >= readings * {pct}, wait_time, NULL)) AS p{pct}"
            )
            for pct in PERCENTILES
        ),
        F.max("wait_time").alias("max_wait"),
    )


def compute_crowd_levels(readings: DataFrame) -> DataFrame:
    """Compute the mean wait per park and UTC day, its decile within the park, and the mean seven days earlier."""
    daily = (
        filter_valid_waits(readings, "park_id")
        .groupBy("park_id", utc_day("timestamp").alias("day"))
        .agg(count("*").alias("readings"), avg("wait_time").alias("mean_wait"))
    )
    park_window = Window.partitionBy("park_id")
    total_days = count("*").over(park_window)
    cumulative_days = count("*").over(park_window.orderBy("mean_wait"))
    week_lag_window = park_window.orderBy(unix_date("day")).rangeBetween(-7, -7)
    return daily.withColumns(
        {
            "crowd_level": whole(
                cumulative_days * CROWD_LEVELS + total_days - 1, total_days
            ).cast("int"),
            "week_before_mean": F.max("mean_wait").over(week_lag_window),
        }
    )


@job
def wait_rollup_by_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up wait times by geography, from individual parks to the grand total."""
    return roll_up_by_geography(
        *(
            read_dataset(spark, data_dir, name)
            for name in ("ride_history", "park_history")
        )
    )


@job
def company_daily_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily wait times per company using point-in-time park ownership."""
    return compute_owner_totals(
        *(
            read_dataset(spark, data_dir, name)
            for name in ("ride_history", "park_history")
        )
    )


@job
def top_rides_per_park(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five rides with the longest mean wait per park and week."""
    return rank_longest_waits_by_week(read_dataset(spark, data_dir, "ride_history"))


@job
def ride_wait_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact p50, p90, p99 and maximum wait time for each ride."""
    return compute_exact_percentiles(read_dataset(spark, data_dir, "ride_history"))


@job
def park_crowd_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each park a daily crowd level from 1 (quietest) to 10 (busiest)."""
    return compute_crowd_levels(read_dataset(spark, data_dir, "ride_history"))
