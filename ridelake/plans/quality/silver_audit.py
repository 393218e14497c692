"""Data quality checks on the output, quarantined rows and assumptions of the silver loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    lit,
    when,
    zeroifnull,
)

from ridelake.functions.clock import utc_day
from ridelake.functions.geo import is_valid_coordinate
from ridelake.functions.records import INTEGER, parse_records
from ridelake.operators.keyed import null_safe_join
from ridelake.plans.bronze.snapshots import SNAPSHOT_KEY, with_valid_partition_time
from ridelake.plans.silver.merge import ROW_KEY
from ridelake.plans.silver.transform import PARKS_TRANSFORM, QUEUE_TRANSFORM, Transform
from ridelake.registry import job
from ridelake.sources.datasets import read_dataset, read_documents
from ridelake.sources.feed import PARKS_SOURCE, QUEUE_SOURCE
from ridelake.sources.workspace import checkpoint


def count_invalid_values(bronze: DataFrame, transform: Transform) -> DataFrame:
    """Count quarantined rows by column and invalid raw value."""
    return (
        transform.apply(bronze)
        .select(explode("raw_values").alias("column_name", "raw_value"))
        .filter("raw_value IS NOT NULL")
        .groupBy("column_name", "raw_value")
        .agg(count("*").alias("row_count"))
    )


def compute_parks_completeness(parks: DataFrame) -> DataFrame:
    """Count park rows with a missing id, coordinates or time zone, per UTC day and company."""
    has_coordinates = col("has_coordinates")
    has_timezone = col("has_timezone")
    return parks.groupBy(utc_day("loaded_at").alias("day"), "company_id").agg(
        count("*").alias("row_count"),
        count_distinct("park_id").alias("park_count"),
        count_if(col("park_id").isNull()).alias("missing_id"),
        count_if(~has_coordinates).alias("missing_coordinates"),
        count_if(~has_timezone).alias("missing_timezone"),
        count_if(has_coordinates & ~is_valid_coordinate()).alias("off_globe"),
        (count_if(has_coordinates & has_timezone) / count("*")).alias("complete_share"),
    )


def reconcile(bronze: DataFrame, readings: DataFrame) -> DataFrame:
    """Compare bronze ride counts with silver row counts per snapshot, over the period that both tables cover."""
    bronze = with_valid_partition_time(bronze)
    start = bronze.agg(F.min("timestamp")).scalar()
    end = readings.agg(F.max("timestamp")).scalar()

    ride_schema = {"id": INTEGER}
    lands_sql = parse_records("lands", {"rides": ride_schema})
    nested_count_sql = f"aggregate({lands_sql}, 0L, (total, land) -> total + zeroifnull(array_size(land.rides)))"
    top_level_count_sql = f"array_size({parse_records('rides', ride_schema)})"
    bronze_counts = bronze.filter(col("timestamp") <= end).selectExpr(
        *SNAPSHOT_KEY,
        "1 AS bronze_rows",
        f"zeroifnull({nested_count_sql}) + zeroifnull({top_level_count_sql}) AS bronze_rides",
    )
    silver_counts = readings.filter(col("timestamp") >= start).selectExpr(
        *SNAPSHOT_KEY, "1 AS silver_rows"
    )

    status = (
        when(col("bronze_rides") == col("silver_rows"), "match")
        .when(col("silver_rows") == 0, "not_loaded")
        .when(col("bronze_rows") == 0, "no_source")
        .otherwise("count_differs")
    )
    return (
        bronze_counts.unionByName(silver_counts, allowMissingColumns=True)
        .groupBy(*SNAPSHOT_KEY)
        .agg(
            *(
                zeroifnull(F.sum(name)).alias(name)
                for name in ("bronze_rows", "bronze_rides", "silver_rows")
            )
        )
        .withColumn("status", status)
    )


def find_duplicate_keys(readings: DataFrame) -> DataFrame:
    """Find duplicate row keys and flag those whose readings have conflicting values.

    Nearly all keys are unique, so partial aggregation would not reduce the shuffle. Instead, readings are shuffled
    once by snapshot, whose rows compress well together, and only rows with duplicate keys are aggregated.
    """
    rows_per_key = count("*").over(Window.partitionBy(*ROW_KEY))
    return (
        readings.repartition(*SNAPSHOT_KEY)
        .withColumn("holders", rows_per_key)
        .filter("holders > 1")
        .groupBy(*readings.columns)
        .count()
        .groupBy(*ROW_KEY)
        .agg(
            F.sum("count").alias("row_count"),
            count("*").alias("variant_count"),
            (count("*") > 1).alias("conflicting"),
            F.min("wait_time").alias("min_wait"),
            F.max("wait_time").alias("max_wait"),
        )
    )


def find_unmatched_parks(readings: DataFrame, parks: DataFrame) -> DataFrame:
    """Return parks present in only one of the two tables, with row counts, for each UTC day that both cover."""
    park_records = readings.select(
        utc_day("timestamp").alias("day"), "park_id", lit(True).alias("polled")
    ).union(parks.select(utc_day("loaded_at"), "park_id", lit(False)))
    park_days = checkpoint(
        park_records.groupBy("day", "park_id").agg(
            count("*").alias("row_count"),
            expr("any(polled) AS is_polled"),
            expr("any(NOT polled) AS is_listed"),
        )
    )
    shared_days = (
        park_days.groupBy("day")
        .agg(expr("any(is_polled) AND any(is_listed) AS is_shared"))
        .filter("is_shared")
    )
    return null_safe_join(
        park_days.filter("park_id IS NOT NULL AND is_polled <> is_listed"),
        shared_days,
        ["day"],
    ).selectExpr(
        "day",
        "park_id",
        "IF(is_polled, 'not_listed', 'not_polled') AS problem",
        "row_count",
    )


@job
def silver_cast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the values that would fail a strict load of either silver table."""
    queue_errors, parks_errors = (
        count_invalid_values(
            read_documents(spark, data_dir, dataset), transform
        ).select(lit(source).alias("source"), "*")
        for source, dataset, transform in (
            (QUEUE_SOURCE, "bronze_queue", QUEUE_TRANSFORM),
            (PARKS_SOURCE, "bronze_parks", PARKS_TRANSFORM),
        )
    )
    return queue_errors.unionByName(parks_errors)


@job
def parks_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily completeness of each company's park records."""
    return compute_parks_completeness(
        PARKS_TRANSFORM.good_rows(read_documents(spark, data_dir, "bronze_parks"))
    )


@job
def bronze_silver_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile bronze with silver, flagging snapshots that were not loaded or have mismatched ride counts."""
    return reconcile(
        read_dataset(spark, data_dir, "bronze_queue"),
        read_dataset(spark, data_dir, "ride_history"),
    )


@job
def merge_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate merge keys in the ride history, which an upsert must handle."""
    return find_duplicate_keys(read_dataset(spark, data_dir, "ride_history"))


@job
def park_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find parks that an inner join of the two silver tables would drop: polled but not listed, or vice versa."""
    return find_unmatched_parks(
        *(
            read_dataset(spark, data_dir, name)
            for name in ("ride_history", "park_history")
        )
    )
