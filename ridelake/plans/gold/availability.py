"""Ride availability metrics: downtime episodes, daily uptime and park-wide closures."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lead,
    least,
    lit,
    max_by,
    struct,
    try_divide,
    when,
)

from ridelake.functions.clock import MINUTE, SECOND, elapsed_micros, utc_day, whole
from ridelake.functions.waits import RIDE_KEY, filter_not_null, is_valid_wait
from ridelake.operators.id_sets import BLOCK, build_id_bitmaps, bitmap_cardinality
from ridelake.operators.timeline import merge_intervals, with_bounded_window
from ridelake.plans.bronze.snapshots import SNAPSHOT_KEY
from ridelake.registry import job
from ridelake.sources.datasets import read_dataset
from ridelake.sources.feed import POLL_INTERVAL

# A ride's state is treated as unknown between readings further apart than this.
MAX_READING_GAP = 15 * MINUTE
MIN_RIDES_CLOSING = 3


def compute_ride_states(readings_df: DataFrame) -> DataFrame:
    """Aggregate to one row per ride and ``timestamp``: open if any row is open, with the maximum valid wait."""
    return (
        filter_not_null(readings_df, *RIDE_KEY, "is_open")
        .groupBy(*RIDE_KEY, "timestamp")
        .agg(
            F.max("is_open").alias("is_open"),
            F.max(when(is_valid_wait(), col("wait_time"))).alias("wait_time"),
        )
    )


def _adjacent_reading(window: WindowSpec, offset: int, *columns: str) -> Column:
    """Return the timestamp and ``columns`` of the previous (-1) or next (1) row, or null beyond ``MAX_READING_GAP``."""
    adjacent = lead(struct("timestamp", *columns), offset).over(window)
    return when(
        F.abs(elapsed_micros("timestamp", adjacent["timestamp"])) <= MAX_READING_GAP,
        adjacent,
    )


def find_closure_episodes(readings_df: DataFrame) -> DataFrame:
    """Group each ride's consecutive closed readings into episodes.

    ``down_minutes`` is null unless the reopening was observed.
    """
    adjacent_df = with_bounded_window(
        compute_ride_states(readings_df),
        RIDE_KEY,
        "timestamp",
        lambda window: {
            "earlier": _adjacent_reading(window, -1, "is_open"),
            "later": _adjacent_reading(window, 1, "is_open"),
        },
        before=MAX_READING_GAP,
        after=MAX_READING_GAP,
    )
    # Extend each closed reading to the next one if that is also closed, so an episode's intervals are contiguous.
    intervals_df = adjacent_df.filter("NOT is_open").selectExpr(
        *RIDE_KEY,
        "timestamp AS closed_from",
        "IF(NOT later.is_open, later.timestamp, timestamp) AS closed_until",
        "1L AS readings",
        "earlier.is_open IS TRUE AS was_open_before",
        "IF(later.is_open, later.timestamp, NULL) AS reopened_at",
    )
    aggregations = {"readings": F.sum, "was_open_before": F.max, "reopened_at": F.max}
    episodes_df = merge_intervals(
        intervals_df, RIDE_KEY, "closed_from", "closed_until", aggregations
    )
    return episodes_df.withColumn(
        "down_minutes", whole(elapsed_micros("closed_from", "reopened_at"), MINUTE)
    )


def compute_daily_uptime(readings_df: DataFrame) -> DataFrame:
    """Compute time-weighted uptime and mean wait per ride and UTC day.

    Each reading is weighted by the time until the next one, capped at one poll interval.
    """

    def build_duration_column(window: WindowSpec) -> dict[str, Column]:
        micros_until_next = elapsed_micros("timestamp", lead("timestamp").over(window))
        return {"micros": least(micros_until_next, lit(POLL_INTERVAL))}

    durations_df = with_bounded_window(
        compute_ride_states(readings_df),
        RIDE_KEY,
        "timestamp",
        build_duration_column,
        after=POLL_INTERVAL,
    )
    seconds = whole(col("micros"), SECOND)
    wait = col("wait_time").cast("double")
    observed_seconds = F.sum(seconds)
    open_seconds = F.sum(when(col("is_open"), seconds).otherwise(0))
    return durations_df.groupBy(*RIDE_KEY, utc_day("timestamp").alias("day")).agg(
        observed_seconds.alias("observed_seconds"),
        open_seconds.alias("open_seconds"),
        try_divide(open_seconds, observed_seconds).alias("uptime"),
        try_divide(F.sum(wait * seconds), F.sum(when(wait.isNotNull(), seconds))).alias(
            "weighted_wait"
        ),
    )


def _with_previous_reading(
    df: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    return with_bounded_window(
        df,
        keys,
        "timestamp",
        lambda window: {"earlier": _adjacent_reading(window, -1, column)},
        before=MAX_READING_GAP,
    )


def detect_mass_closures(readings_df: DataFrame) -> DataFrame:
    """Find snapshots where at least three, and at least half, of the rides open in the previous snapshot are closed."""
    bitmap_conditions = {"open": col("is_open"), "shut": ~col("is_open")}
    bitmaps_df = build_id_bitmaps(
        filter_not_null(readings_df, *RIDE_KEY, "is_open"),
        SNAPSHOT_KEY,
        "ride_id",
        bitmap_conditions,
    )
    # Only the most recently seen bitmap blocks can belong to the park's previous snapshot.
    counts_by_last_seen_df = (
        _with_previous_reading(bitmaps_df, ["park_id", BLOCK], "open")
        .groupBy(*SNAPSHOT_KEY, col("earlier.timestamp").alias("last_seen"))
        .agg(
            bitmap_cardinality("open").alias("open"),
            bitmap_cardinality(expr("earlier.open & shut & ~open")).alias("closed"),
        )
    )
    snapshots_df = counts_by_last_seen_df.groupBy(*SNAPSHOT_KEY).agg(
        F.max("last_seen").alias("previous_time"),
        max_by("closed", "last_seen").alias("newly_closed"),
        F.sum("open").alias("open_now"),
    )
    return (
        _with_previous_reading(snapshots_df, ["park_id"], "open_now")
        .filter("previous_time = earlier.timestamp")
        .withColumn("open_before", col("earlier.open_now"))
        .select(
            "park_id",
            "timestamp",
            "previous_time",
            "open_before",
            "newly_closed",
            "open_now",
        )
        .filter(
            f"newly_closed >= {MIN_RIDES_CLOSING} AND 2 * newly_closed >= open_before"
        )
    )


@job
def ride_downtime_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every closure of every ride, and whether its start and end were observed."""
    return find_closure_episodes(read_dataset(spark, data_dir, "ride_history"))


@job
def ride_uptime_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ride's daily uptime and mean wait, time-weighted to avoid polling frequency bias."""
    return compute_daily_uptime(read_dataset(spark, data_dir, "ride_history"))


@job
def park_wide_closures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect when a park closed most of its rides at once, e.g. for bad weather or at closing time."""
    return detect_mass_closures(read_dataset(spark, data_dir, "ride_history"))
