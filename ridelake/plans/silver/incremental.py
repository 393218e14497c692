"""Incremental loads, whose cost scales with the new data rather than the full history."""

from __future__ import annotations

import logging
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from ridelake.functions.clock import (
    from_micros,
    to_utc,
    get_max_timestamp,
    to_micros,
    utc_day,
)
from ridelake.plans.bronze.snapshots import (
    partition_date,
    folder_time,
    filter_partitions_after,
    with_valid_partition_time,
)
from ridelake.plans.silver.tables import (
    create_parks_table_from_history,
    create_queue_table_from_history,
)
from ridelake.plans.silver.transform import PARKS_TRANSFORM, QUEUE_TRANSFORM, Transform
from ridelake.registry import job
from ridelake.sources.datasets import read_dataset, read_documents
from ridelake.sources.day_table import (
    HIDDEN_FIELDS,
    QUARANTINE,
    DayRange,
    DayTable,
    JobProgress,
    WriteResult,
)

log = logging.getLogger(__name__)

_UPLOADS_JOB = "uploads"


class LoadReport(NamedTuple):
    """The starting watermark of a load and the number of rows it added and quarantined."""

    watermark: datetime | None
    rows_added: int
    rows_quarantined: int


def load_after_watermark(
    bronze: DataFrame, transform: Transform, table: DayTable
) -> LoadReport:
    """Append the bronze rows newer than the table's watermark, without rewriting existing valid rows.

    Invalid rows do not advance the watermark, so a later load may reprocess them. Their existing quarantine entries
    are therefore replaced to avoid duplicates.
    """
    watermark = table.watermark()
    written = table.write(transform.apply(filter_partitions_after(bronze, watermark)))
    quarantine_folders = table.folders(
        DayRange(watermark.date()) if watermark else None, QUARANTINE
    )
    retained_folders = []
    if watermark and quarantine_folders:
        at_or_before_watermark = col(table.layout.partition_by) <= watermark
        retained_folders = table.write(
            table.scan(quarantine_folders, HIDDEN_FIELDS).filter(at_or_before_watermark)
        ).folders
    table.commit(written.folders + retained_folders, quarantine_folders)
    log.info(
        "%s: added %d rows after %s, quarantined %d",
        table.path,
        written.rows,
        watermark,
        written.quarantined,
    )
    return LoadReport(watermark, written.rows, written.quarantined)


def load_new_uploads(
    bronze: DataFrame, transform: Transform, table: DayTable, cutoff: datetime
) -> WriteResult:
    """Append the rows uploaded since the last load and up to ``cutoff``, regardless of their partition time.

    ``bronze`` must be complete up to ``cutoff``. The cutoff is committed atomically with the rows,
    so an interrupted load is safe to retry.
    """
    progress = JobProgress(_UPLOADS_JOB, to_micros(cutoff))
    if table.has_reached(progress):
        return WriteResult([])
    new_uploads = bronze.filter(col("uploaded_at") <= to_utc(cutoff))
    if previous_cutoff := from_micros(table.position(_UPLOADS_JOB)):
        new_uploads = new_uploads.filter(col("uploaded_at") > previous_cutoff)
    return table.append(transform.apply(new_uploads), progress)


def backfill(
    bronze: DataFrame,
    transform: Transform,
    table: DayTable,
    first_day: date,
    last_day: date,
) -> WriteResult:
    """Overwrite UTC days ``first_day`` through ``last_day`` from bronze; days with no bronze rows are cleared."""
    in_range_df = bronze.filter(
        partition_date().between(first_day, last_day) & folder_time().isNotNull()
    )
    return table.replace(transform.apply(in_range_df), DayRange(first_day, last_day))


def compute_backlog(bronze: DataFrame, watermark: datetime | None) -> DataFrame:
    """Summarize the bronze rows newer than ``watermark`` per UTC day, without reading any JSON."""
    return (
        with_valid_partition_time(filter_partitions_after(bronze, watermark))
        .groupBy(utc_day("timestamp").alias("day"))
        .agg(
            lit(watermark).cast("timestamp").alias("watermark"),
            count("*").alias("snapshot_rows"),
            count_distinct("timestamp").alias("folder_count"),
            count_distinct("park_id").alias("park_count"),
            F.min("timestamp").alias("first_minute"),
            F.max("timestamp").alias("last_minute"),
        )
    )


@job
def silver_queue_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append snapshots newer than the watermark to the ride history and return the table."""
    table = create_queue_table_from_history(spark, data_dir)
    load_after_watermark(
        read_documents(spark, data_dir, "bronze_queue"), QUEUE_TRANSFORM, table
    )
    return table.read()


@job
def silver_parks_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append park lists newer than the watermark to the park history and return the table."""
    table = create_parks_table_from_history(spark, data_dir)
    load_after_watermark(
        read_documents(spark, data_dir, "bronze_parks"), PARKS_TRANSFORM, table
    )
    return table.read()


@job
def silver_queue_day_backfill(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2025, 3, 30),
    last_day: date = date(2025, 4, 1),
) -> DataFrame:
    """Backfill a date range of the ride history from bronze and return the table."""
    table = create_queue_table_from_history(spark, data_dir)
    backfill(
        read_documents(spark, data_dir, "bronze_queue"),
        QUEUE_TRANSFORM,
        table,
        first_day,
        last_day,
    )
    return table.read()


@job
def watermark_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the backlog for the next incremental load."""
    watermark = get_max_timestamp(
        read_dataset(spark, data_dir, "ride_history"), "timestamp"
    )
    return compute_backlog(read_dataset(spark, data_dir, "bronze_queue"), watermark)
