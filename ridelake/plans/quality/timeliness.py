"""Data timeliness checks: late uploads, missed polls and stale feeds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_set,
    count,
    count_if,
    explode,
    inline,
    lit,
    map_from_entries,
    struct,
)

from ridelake.functions.clock import (
    MINUTE,
    SECOND,
    elapsed_micros,
    add_micros,
    utc_day,
    whole,
)
from ridelake.functions.waits import filter_not_null
from ridelake.operators.keyed import null_safe_join
from ridelake.operators.timeline import with_previous_time, with_running_aggregates
from ridelake.plans.bronze.snapshots import with_valid_partition_time
from ridelake.registry import job
from ridelake.sources.datasets import read_dataset
from ridelake.sources.feed import POLL_INTERVAL
from ridelake.sources.workspace import checkpoint

LOOKBACK_MINUTES = (0, 15, 60, 6 * 60, 24 * 60, 7 * 24 * 60)
STALE_AFTER_SECONDS = 1800
# Snapshot timestamps are truncated to the minute, so a valid update can appear to be in the future by less than this.
_CLOCK_SKEW_TOLERANCE_SECONDS = 60


def _get_first_upload_times(uploads: DataFrame) -> DataFrame:
    return checkpoint(
        uploads.groupBy("timestamp").agg(F.min("uploaded_at").alias("first_upload"))
    )


def _with_watermark_passed_at(first_uploads: DataFrame, exclusive: bool) -> DataFrame:
    """Add the earliest upload time over each minute and all later ones; ``exclusive`` uses later minutes only."""
    aggregates = {"passed_at": (F.min, col("first_upload"))}
    return with_running_aggregates(
        first_uploads, [], "timestamp", aggregates, exclusive=exclusive, backwards=True
    )


def compute_upload_delays(bronze: DataFrame) -> DataFrame:
    """Compute upload delay metrics per UTC day of partition time.

    A row counts as *overtaken* if a load one poll interval before its upload could already have advanced the watermark
    to or past its minute. A load without lookback never picks up such a row. The time at which the watermark passed
    each minute is computed on one row per minute, which avoids sorting the full dataset by time.
    """
    uploads = with_valid_partition_time(bronze)
    watermark_times = _with_watermark_passed_at(
        _get_first_upload_times(uploads), exclusive=False
    )
    delay = elapsed_micros("timestamp", "uploaded_at")
    return (
        null_safe_join(uploads, watermark_times, ["timestamp"])
        .groupBy(utc_day("timestamp").alias("day"))
        .agg(
            count("*").alias("snapshot_rows"),
            count_if(delay > POLL_INTERVAL).alias("late_rows"),
            count_if(elapsed_micros("passed_at", "uploaded_at") >= POLL_INTERVAL).alias(
                "overtaken_rows"
            ),
            whole(F.max(delay), SECOND).alias("max_delay_seconds"),
        )
    )


def compute_lookback_losses(
    bronze: DataFrame, lookback_minutes: Sequence[int] = LOOKBACK_MINUTES
) -> DataFrame:
    """For each lookback window, count the rows that a merge run after every poll would never have loaded.

    A row is missed if, one poll before its upload, the watermark was already more than the lookback past its minute.
    """
    uploads = with_valid_partition_time(bronze)
    first_uploads = _get_first_upload_times(uploads)
    cutoffs = first_uploads.select(
        col("timestamp").alias("own_minute"),
        explode(lit(list(lookback_minutes))).alias("lookback_minutes"),
    ).withColumn(
        "timestamp",
        add_micros("own_minute", col("lookback_minutes").cast("bigint") * MINUTE),
    )
    deadlines = (
        _with_watermark_passed_at(
            first_uploads.unionByName(cutoffs, allowMissingColumns=True), exclusive=True
        )
        .filter("own_minute IS NOT NULL")
        .groupBy(col("own_minute").alias("timestamp"))
        .agg(
            map_from_entries(
                collect_set(struct("lookback_minutes", "passed_at"))
            ).alias("passed_at")
        )
    )
    losses = (
        struct(
            lit(lookback).alias("lookback_minutes"),
            count("*").alias("snapshot_rows"),
            count_if(
                elapsed_micros(col("passed_at")[lookback], "uploaded_at")
                >= POLL_INTERVAL
            ).alias("missed_rows"),
        )
        for lookback in lookback_minutes
    )
    return (
        null_safe_join(uploads, deadlines, ["timestamp"])
        .agg(array(*losses).alias("losses"))
        .select(inline("losses"))
        .filter("snapshot_rows > 0")
        .withColumn("missed_share", col("missed_rows") / col("snapshot_rows"))
    )


def find_polling_gaps(readings: DataFrame) -> DataFrame:
    """Return each park's pairs of consecutive polls that have at least one missed poll between them."""
    polls = (
        filter_not_null(readings, "park_id")
        .select("park_id", col("timestamp").alias("gap_end"))
        .distinct()
    )
    missed_polls = whole(elapsed_micros("gap_start", "gap_end"), POLL_INTERVAL) - 1
    return (
        with_previous_time(polls, ["park_id"], "gap_end", "gap_start")
        .select("park_id", "gap_start", "gap_end", missed_polls.alias("missed_polls"))
        .filter("missed_polls >= 1")
    )


def compute_feed_freshness(readings: DataFrame) -> DataFrame:
    """Compute freshness metrics per park and UTC day from the age of ``last_updated`` at poll time."""
    age = col("age")
    return (
        filter_not_null(readings, "park_id")
        .withColumn("age", whole(elapsed_micros("last_updated", "timestamp"), SECOND))
        .groupBy("park_id", utc_day("timestamp").alias("day"))
        .agg(
            count("*").alias("row_count"),
            count_if(age.isNull()).alias("no_update_rows"),
            count_if(age > STALE_AFTER_SECONDS).alias("stale_rows"),
            count_if(age <= -_CLOCK_SKEW_TOLERANCE_SECONDS).alias("future_rows"),
            F.max(age).alias("max_age_seconds"),
            avg(age).alias("mean_age_seconds"),
        )
    )


@job
def late_upload_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure upload delays to help choose the merge lookback window."""
    return compute_upload_delays(read_dataset(spark, data_dir, "bronze_queue"))


@job
def lookback_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many late snapshots a merge would miss for lookback windows from zero to one week."""
    return compute_lookback_losses(read_dataset(spark, data_dir, "bronze_queue"))


@job
def snapshot_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the polling gaps for each park."""
    return find_polling_gaps(read_dataset(spark, data_dir, "ride_history"))


@job
def stale_feed_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report feed freshness to identify parks with a stale feed or a clock that runs ahead."""
    return compute_feed_freshness(read_dataset(spark, data_dir, "ride_history"))
