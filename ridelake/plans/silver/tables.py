"""Layouts of the two silver tables, and helpers to backfill them from historical data."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ridelake.functions import waits
from ridelake.registry import job
from ridelake.session import enable_concurrent_writers
from ridelake.sources.datasets import read_dataset
from ridelake.sources.day_table import DayTable, TableLayout
from ridelake.sources.workspace import new_workspace

QUEUE_LAYOUT = TableLayout(
    "timestamp TIMESTAMP, park_id BIGINT, land_id BIGINT, land_name STRING, ride_id BIGINT, ride_name STRING,"
    " is_open BOOLEAN, wait_time BIGINT, wait_time_category STRING, last_updated TIMESTAMP",
    partition_by="timestamp",
)
PARK_FIELDS = (
    "company_id BIGINT, company_name STRING, park_id BIGINT, park_name STRING, continent STRING,"
    " country STRING, latitude DOUBLE, longitude DOUBLE, timezone STRING, loaded_at TIMESTAMP,"
    " has_coordinates BOOLEAN, has_timezone BOOLEAN"
)
PARKS_LAYOUT = TableLayout(
    f"{PARK_FIELDS}, processed_at TIMESTAMP",
    partition_by="loaded_at",
    cluster_by=("company_id", "park_id"),
)


def create_queue_table(spark: SparkSession) -> DayTable:
    """Create an empty queue table for a single run."""
    return DayTable(spark, new_workspace(spark, "queue"), QUEUE_LAYOUT)


def create_parks_table(spark: SparkSession) -> DayTable:
    """Create an empty parks table for a single run."""
    return DayTable(spark, new_workspace(spark, "parks"), PARKS_LAYOUT)


def create_queue_table_from_history(spark: SparkSession, data_dir: str) -> DayTable:
    """Create a queue table from ``ride_history``, adding the wait time category.

    The input splits are already evenly sized, so each task writes the rows it reads without a shuffle.
    """
    table = create_queue_table(spark)
    history_df = read_dataset(spark, data_dir, "ride_history").withColumn(
        "wait_time_category", waits.categorize_wait()
    )
    enable_concurrent_writers(spark)
    table.commit(table.write(history_df, rebalance=False).folders)
    return table


def create_parks_table_from_history(spark: SparkSession, data_dir: str) -> DayTable:
    """Create a parks table from ``park_history``, adding data quality flags and a null ``processed_at``."""
    derived_columns = {
        "has_coordinates": col("latitude").isNotNull() & col("longitude").isNotNull(),
        "has_timezone": col("timezone").isNotNull(),
        "processed_at": lit(None).cast("timestamp"),
    }
    table = create_parks_table(spark)
    table.replace(
        read_dataset(spark, data_dir, "park_history").withColumns(derived_columns)
    )
    return table


@job
def silver_time_range_read(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2025, 3, 14, 18, tzinfo=UTC),
    end: datetime = datetime(2025, 3, 18, 6, tzinfo=UTC),
) -> DataFrame:
    """Publish the ride history and read a time range from it, pruning partitions outside the range."""
    return create_queue_table_from_history(spark, data_dir).read_range(start, end)
