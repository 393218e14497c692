"""Time series analysis of wait times: resampling, spike detection and correlation between rides."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    covar_pop,
    explode,
    lead,
    least,
    lit,
    sequence,
    stddev_pop,
    timestamp_micros,
    try_divide,
    when,
)

from ridelake.functions.clock import (
    HOUR,
    MINUTE,
    elapsed_micros,
    time_bucket_index,
    add_micros,
)
from ridelake.functions.waits import RIDE_KEY, filter_not_null, filter_valid_waits
from ridelake.operators.keyed import null_safe_join
from ridelake.operators.timeline import with_bounded_window
from ridelake.registry import job
from ridelake.sources.datasets import read_dataset
from ridelake.sources.feed import POLL_INTERVAL
from ridelake.sources.workspace import checkpoint

# Spike thresholds: minimum ratio to the baseline, minimum minutes above it, and minimum baseline sample size.
SPIKE_FACTOR = 2
SPIKE_MINUTES = 30
MIN_BASELINE_READINGS = 3


def resample(
    readings: DataFrame, step: int = POLL_INTERVAL, max_age: int = 30 * MINUTE
) -> DataFrame:
    """Resample each ride at multiples of ``step``, forward-filling readings less than ``max_age`` old."""
    deduplicated = (
        filter_not_null(readings, *RIDE_KEY)
        .select(*RIDE_KEY, "timestamp", "is_open", "wait_time")
        .distinct()
    )

    # On timestamp ties, only the row with the greatest (is_open, wait_time) is used; the others expire immediately.
    def build_expiry_column(window: WindowSpec) -> dict[str, Column]:
        next_timestamp = lead("timestamp").over(
            window.orderBy("timestamp", "is_open", "wait_time")
        )
        return {"expires": least(next_timestamp, add_micros("timestamp", max_age))}

    first_tick = time_bucket_index(add_micros("timestamp", step - 1), step)
    last_tick = time_bucket_index(add_micros("expires", -1), step)
    grid_time = timestamp_micros(col("tick") * step)
    return (
        with_bounded_window(
            deduplicated, RIDE_KEY, "timestamp", build_expiry_column, after=max_age
        )
        .withColumn(
            "tick",
            explode(when(first_tick <= last_tick, sequence(first_tick, last_tick))),
        )
        .select(
            *RIDE_KEY,
            grid_time.alias("grid_time"),
            col("timestamp").alias("reading_time"),
            "is_open",
            "wait_time",
            (elapsed_micros("timestamp", grid_time) >= step).alias("filled"),
        )
    )


def detect_spikes(readings: DataFrame, lookback: int = HOUR) -> DataFrame:
    """Return readings that spike above the ride's rolling mean over the preceding ``lookback`` period.

    The baseline is the difference of two running totals, so its cost does not grow with the polling rate. The
    totals are decimals to avoid rounding errors when a wait falls exactly on a threshold.
    """
    waits = (
        filter_valid_waits(readings, *RIDE_KEY)
        .groupBy(*RIDE_KEY, "timestamp")
        .agg(F.max("wait_time").alias("wait_time"))
    )
    wait = col("wait_time").cast("decimal(19)")

    def build_baseline_columns(window: WindowSpec) -> dict[str, Column]:
        before_current, before_lookback = (
            window.rangeBetween(Window.unboundedPreceding, -offset - 1)
            for offset in (0, lookback)
        )
        return {
            "baseline_readings": F.count("*").over(before_current)
            - F.count("*").over(before_lookback),
            "baseline_total": F.sum(wait).over(before_current)
            - coalesce(F.sum(wait).over(before_lookback), lit(0)),
        }

    count = col("baseline_readings")
    total = col("baseline_total")
    return (
        with_bounded_window(
            waits, RIDE_KEY, "timestamp", build_baseline_columns, before=lookback
        )
        .filter(count >= MIN_BASELINE_READINGS)
        .filter(
            (wait * count >= total * SPIKE_FACTOR)
            & ((wait - SPIKE_MINUTES) * count >= total)
        )
        .withColumn("baseline_mean", total.cast("double") / count)
        .drop("baseline_total")
    )


def compute_land_correlations(
    readings: DataFrame, min_hours: int = 6, block_rides: int = 256
) -> DataFrame:
    """Correlate hourly mean waits for each pair of rides in a land with at least ``min_hours`` hours in common.

    The self-join key is land, hour and a pair of hash blocks of about ``block_rides`` rides each. This limits each key
    to roughly ``block_rides`` squared pairs regardless of land size. Series too short to qualify are dropped first.
    """
    land_key = ["park_id", "land_id"]
    hourly = checkpoint(
        filter_valid_waits(readings, *land_key, "ride_id")
        .groupBy(
            *land_key, "ride_id", time_bucket_index("timestamp", HOUR).alias("hour")
        )
        .agg(avg("wait_time").alias("wait"))
        .withColumn(
            "hours", F.count("*").over(Window.partitionBy(*land_key, "ride_id"))
        )
        .filter(col("hours") >= min_hours)
    )
    block_counts = hourly.groupBy(*land_key, "hour").agg(
        ceil(F.count("*") / block_rides).alias("blocks")
    )
    left, right = (
        null_safe_join(hourly, block_counts, [*land_key, "hour"]).selectExpr(
            *land_key,
            "hour",
            f"ride_id AS ride_{side}",
            f"wait AS wait_{side}",
            f"pmod(xxhash64(ride_id), blocks) AS block_{side}",
            f"explode(sequence(0, blocks - 1)) AS block_{other_side}",
        )
        for side, other_side in ("ab", "ba")
    )
    stddev_product = stddev_pop("wait_a") * stddev_pop("wait_b")
    both_have_variance = (F.min("wait_a") < F.max("wait_a")) & (
        F.min("wait_b") < F.max("wait_b")
    )
    return (
        left.join(right, [*land_key, "hour", "block_a", "block_b"])
        .filter("ride_a < ride_b")
        .groupBy(*land_key, "ride_a", "ride_b")
        .agg(
            F.count("*").alias("shared_hours"),
            when(
                both_have_variance,
                try_divide(covar_pop("wait_a", "wait_b"), stddev_product),
            ).alias("correlation"),
        )
        .filter(col("shared_hours") >= min_hours)
    )


@job
def five_minute_wait_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample irregular polls to a five-minute series per ride, forward-filling only short gaps."""
    return resample(read_dataset(spark, data_dir, "ride_history"))


@job
def wait_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect wait time spikes relative to each ride's mean over the previous hour."""
    return detect_spikes(read_dataset(spark, data_dir, "ride_history"))


@job
def ride_wait_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise wait time correlations between rides in the same land."""
    return compute_land_correlations(read_dataset(spark, data_dir, "ride_history"))
