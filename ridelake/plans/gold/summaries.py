"""Materialised summary tables: daily aggregates per park and hourly aggregates per ride."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, count_if, expr, when

from ridelake.functions.clock import (
    HOUR,
    from_micros,
    get_max_timestamp,
    period_start,
    to_micros,
    utc_day,
)
from ridelake.functions.waits import (
    CATEGORIES,
    RIDE_KEY,
    filter_not_null,
    is_long_wait,
    is_valid_wait,
    filter_valid_waits,
)
from ridelake.plans.bronze.snapshots import (
    filter_partitions_after,
    with_valid_partition_time,
)
from ridelake.plans.silver.transform import QUEUE_TRANSFORM
from ridelake.registry import job
from ridelake.sources.datasets import read_dataset, read_documents
from ridelake.sources.day_table import DayTable, TableLayout, JobProgress
from ridelake.sources.workspace import new_workspace

DAILY_LAYOUT = TableLayout(
    "park_id BIGINT, day DATE, snapshots BIGINT, rides BIGINT, readings BIGINT, open_readings BIGINT,"
    " mean_wait DOUBLE, max_wait BIGINT, "
    + ", ".join(f"{category.lower()}_count BIGINT" for category in CATEGORIES),
    partition_by="day",
)
# Store the sum instead of the mean so that an hour can be updated incrementally.
HOURLY_LAYOUT = TableLayout(
    "park_id BIGINT, ride_id BIGINT, hour_start TIMESTAMP, readings BIGINT, wait_sum DOUBLE, min_wait BIGINT,"
    " max_wait BIGINT, long_readings BIGINT",
    partition_by="hour_start",
)

_HOURLY_JOB = "hourly_waits"


def compute_daily_park_totals(readings_df: DataFrame) -> DataFrame:
    """Aggregate the queue table per park and UTC day into coverage, wait statistics and row counts by category."""
    valid_wait = when(is_valid_wait(), col("wait_time"))
    return (
        filter_not_null(readings_df, "park_id")
        .groupBy("park_id", utc_day("timestamp").alias("day"))
        .agg(
            count_distinct("timestamp").alias("snapshots"),
            count_distinct("ride_id").alias("rides"),
            count("*").alias("readings"),
            count_if("is_open").alias("open_readings"),
            avg(valid_wait).alias("mean_wait"),
            F.max(valid_wait).alias("max_wait"),
            *(
                count_if(col("wait_time_category") == category).alias(
                    f"{category.lower()}_count"
                )
                for category in CATEGORIES
            ),
        )
    )


def compute_hourly_ride_totals(readings_df: DataFrame) -> DataFrame:
    """Aggregate valid waits per ride and hour, matching the hourly table's schema."""
    return (
        filter_valid_waits(readings_df, *RIDE_KEY)
        .groupBy(*RIDE_KEY, period_start("timestamp", HOUR).alias("hour_start"))
        .agg(
            count("*").alias("readings"),
            F.sum(col("wait_time").cast("double")).alias("wait_sum"),
            F.min("wait_time").alias("min_wait"),
            F.max("wait_time").alias("max_wait"),
            count_if(is_long_wait()).alias("long_readings"),
        )
    )


def build_hourly_waits(readings_df: DataFrame, table: DayTable) -> None:
    """Rebuild the hourly table from ``readings_df`` and set its watermark to the latest reading timestamp."""
    watermark = get_max_timestamp(readings_df, "timestamp")
    progress = JobProgress(_HOURLY_JOB, to_micros(watermark)) if watermark else None
    table.replace(compute_hourly_ride_totals(readings_df), progress=progress)


def update_hourly_waits(bronze_df: DataFrame, table: DayTable) -> None:
    """Incrementally merge snapshots newer than the watermark into the hourly table.

    The watermark advances in the same commit. Previously processed readings are not scanned.
    """
    new_snapshots_df = filter_partitions_after(
        bronze_df, from_micros(table.position(_HOURLY_JOB))
    )
    if watermark := get_max_timestamp(
        with_valid_partition_time(new_snapshots_df), "timestamp"
    ):
        totals_df = compute_hourly_ride_totals(
            QUEUE_TRANSFORM.good_rows(new_snapshots_df)
        )
        table.merge(
            totals_df, _merge_totals, JobProgress(_HOURLY_JOB, to_micros(watermark))
        )


def read_hourly_waits(table: DayTable) -> DataFrame:
    """Read the hourly table, replacing ``wait_sum`` with ``mean_wait``."""
    return (
        table.read()
        .withColumn("wait_sum", expr("wait_sum / readings"))
        .withColumnRenamed("wait_sum", "mean_wait")
    )


def _merge_totals(stored: DataFrame, new: DataFrame) -> DataFrame:
    aggregations = {
        "readings": F.sum,
        "wait_sum": F.sum,
        "min_wait": F.min,
        "max_wait": F.max,
        "long_readings": F.sum,
    }
    grouped = stored.unionByName(new).groupBy(*RIDE_KEY, "hour_start")
    return grouped.agg(
        *(agg_func(column).alias(column) for column, agg_func in aggregations.items())
    )


@job
def park_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the bronze snapshots per park and day, write the summary table, and return its contents."""
    table = DayTable(spark, new_workspace(spark, "park_days"), DAILY_LAYOUT)
    table.replace(
        compute_daily_park_totals(
            QUEUE_TRANSFORM.good_rows(read_documents(spark, data_dir, "bronze_queue"))
        )
    )
    return table.read()


@job
def ride_hourly_waits_upkeep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill hourly waits from the ride history, update them incrementally from bronze, and return the result."""
    table = DayTable(spark, new_workspace(spark, "ride_hours"), HOURLY_LAYOUT)
    build_hourly_waits(read_dataset(spark, data_dir, "ride_history"), table)
    update_hourly_waits(read_documents(spark, data_dir, "bronze_queue"), table)
    return read_hourly_waits(table)
