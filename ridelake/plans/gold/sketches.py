"""Approximate aggregates from mergeable sketches, for histories too large to aggregate exactly on every run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    pmod,
    when,
    xxhash64,
)

from ridelake.functions.clock import utc_day, week_start
from ridelake.functions.waits import (
    RIDE_KEY,
    filter_not_null,
    is_long_wait,
    filter_valid_waits,
)
from ridelake.plans.gold.wait_statistics import PERCENTILES
from ridelake.registry import job
from ridelake.sources.datasets import read_dataset
from ridelake.sources.day_table import DayTable, TableLayout
from ridelake.sources.workspace import new_workspace

SKETCH_LAYOUT = TableLayout(
    "day DATE, row_count BIGINT, ride_sketch BINARY, update_sketch BINARY",
    partition_by="day",
)

# The relative rank error is 1 / accuracy.
_QUANTILE_ACCURACY = 2000
# 2**15 registers: a standard error of 0.6 percent in at most 32 KB.
_DISTINCT_PRECISION = 15
# Keeps the error of each count below 0.1 percent of the total row count.
_FREQUENT_ITEMS_COUNTERS = 4096
_SKETCH_MERGE_FAN_IN = 256


def estimate_quantiles(readings_df: DataFrame) -> DataFrame:
    """Estimate each park's median and tail waits within a small rank error; every estimate is an observed value."""
    quantiles = percentile_approx(
        "wait_time", [pct / 100 for pct in PERCENTILES], _QUANTILE_ACCURACY
    )
    return (
        filter_valid_waits(readings_df, "park_id")
        .groupBy("park_id")
        .agg(
            count("*").alias("readings"),
            *(quantiles[i].alias(f"p{pct}") for i, pct in enumerate(PERCENTILES)),
        )
    )


def build_daily_sketches(readings_df: DataFrame) -> DataFrame:
    """Compute the row count and HyperLogLog sketches of rides and feed updates for each UTC day."""
    update_hash = when(
        col("last_updated").isNotNull(), xxhash64(*RIDE_KEY, "last_updated")
    )
    return (
        filter_not_null(readings_df, *RIDE_KEY)
        .groupBy(utc_day("timestamp").alias("day"))
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg(xxhash64(*RIDE_KEY), _DISTINCT_PRECISION).alias(
                "ride_sketch"
            ),
            hll_sketch_agg(update_hash, _DISTINCT_PRECISION).alias("update_sketch"),
        )
    )


def estimate_distinct_counts(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct rides and updates per day and per week using only the daily sketches."""
    periods = create_map(lit("day"), "day", lit("week"), week_start("day"))
    return (
        sketches_df.select("*", explode(periods).alias("level", "period_start"))
        .groupBy("level", "period_start")
        .agg(
            F.sum("row_count").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("ride_sketch")).alias("rides"),
            hll_sketch_estimate(hll_union_agg("update_sketch")).alias("updates"),
        )
    )


def find_long_wait_heavy_hitters(
    readings_df: DataFrame, min_share: float = 0.01
) -> DataFrame:
    """Find parks with more than ``min_share`` of all long waits; parks slightly below it may also be returned.

    Builds fixed-size frequent-items sketches in a single pass and merges them in two stages, so that no task
    receives a sketch from every other task.
    """
    if min_share * _FREQUENT_ITEMS_COUNTERS < 16:
        raise ValueError(
            f"a share of {min_share} is below what the sketch can tell apart"
        )
    relaxed_min_share = 0.75 * min_share
    partial_sketches_df = (
        filter_valid_waits(readings_df, "park_id")
        .filter(is_long_wait())
        .groupBy(pmod(xxhash64(utc_day("timestamp")), lit(_SKETCH_MERGE_FAN_IN)))
        .agg(
            count("*").alias("rows"),
            expr(
                f"approx_top_k_accumulate(park_id, {_FREQUENT_ITEMS_COUNTERS}) AS sketch"
            ),
        )
    )
    merged_sketch_df = partial_sketches_df.groupBy(lit("all").alias("scope")).agg(
        F.sum("rows").alias("total_long_readings"),
        expr(f"approx_top_k_combine(sketch, {_FREQUENT_ITEMS_COUNTERS}) AS sketch"),
    )
    return merged_sketch_df.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {int(2 / min_share)})) AS (park_id, long_readings)",
        "total_long_readings",
    ).filter(col("long_readings") >= col("total_long_readings") * relaxed_min_share)


@job
def approx_wait_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each park's median and tail wait percentiles in a single pass."""
    return estimate_quantiles(read_dataset(spark, data_dir, "ride_history"))


@job
def approx_distinct_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches to a table and estimate distinct ride and update counts from it."""
    table = DayTable(spark, new_workspace(spark, "day_sketches"), SKETCH_LAYOUT)
    table.replace(build_daily_sketches(read_dataset(spark, data_dir, "ride_history")))
    return estimate_distinct_counts(table.read())


@job
def approx_long_wait_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which parks account for the largest share of long waits."""
    return find_long_wait_heavy_hitters(read_dataset(spark, data_dir, "ride_history"))
