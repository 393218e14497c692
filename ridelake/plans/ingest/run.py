"""End-to-end ingestion: land the park lists and the listed parks' snapshots, then publish the silver tables."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    count_distinct,
    explode_outer,
    unix_micros,
    when,
)

from ridelake.functions.clock import (
    MINUTE,
    SECOND,
    TimeRange,
    elapsed_micros,
    from_micros,
    time_bucket_index,
    period_start,
    to_micros,
    whole,
)
from ridelake.operators.keyed import null_safe_join
from ridelake.operators.timeline import with_running_aggregates
from ridelake.plans.ingest.landing import land_candidates, select_landing_candidates
from ridelake.plans.ingest.park_lists import (
    filter_park_list_responses,
    explode_listed_parks,
    get_latest_list_per_run,
)
from ridelake.plans.ingest.responses import IS_VALID_SNAPSHOT
from ridelake.plans.silver.lake_loads import load_changes, rebuild
from ridelake.plans.silver.refresh import StepReport
from ridelake.plans.warehouse import Warehouse
from ridelake.registry import job
from ridelake.sources.datasets import read_dataset
from ridelake.sources.day_table import JobProgress
from ridelake.sources.feed import POLL_INTERVAL
from ridelake.sources.lake import Lake
from ridelake.sources.replay import compute_wave_end_times, wave_number
from ridelake.sources.workspace import cached, checkpoint, new_workspace

log = logging.getLogger(__name__)

SAMPLE_SIZE = 5

# Progress key under which the parks table stores the earliest minute that has been landed but not yet published.
_UNPUBLISHED_FROM_KEY = "unpublished_from"
_MAX_TIME_MICROS = to_micros(TimeRange.end)


class IngestReport(NamedTuple):
    """Totals over the ingested runs, and one report per published table."""

    parks_found: int
    valid_snapshots: int
    steps: list[StepReport]


def _get_run_start_times(responses: DataFrame) -> DataFrame:
    return responses.groupBy("run_id").agg(F.min("fetched_at").alias("started_at"))


def summarise_runs(responses: DataFrame) -> DataFrame:
    """Return each run's start time, counts of listed parks and valid snapshots, and whether it can be published."""
    outcome = (
        when(col("valid_snapshots") > 0, "transform")
        .when(col("sample_ids").isNotNull(), "no_valid_snapshot")
        .otherwise("no_list")
    )
    return (
        _get_run_start_times(responses)
        .join(
            _compute_park_coverage(
                get_latest_list_per_run(responses), responses.filter(IS_VALID_SNAPSHOT)
            ),
            "run_id",
            "left",
        )
        .withColumn("outcome", outcome)
        .fillna({"parks_found": 0, "sample_ids": "", "valid_snapshots": 0})
        .select(
            "run_id",
            "started_at",
            "parks_found",
            "sample_ids",
            "valid_snapshots",
            "outcome",
        )
    )


def _compute_park_coverage(
    park_lists: DataFrame, valid_snapshots: DataFrame
) -> DataFrame:
    """Count each list's parks and those with a valid snapshot. ``sample_ids`` is null iff the list is invalid."""
    sample_ids = array_join(
        F.slice("listed.park_id", 1, SAMPLE_SIZE).cast("array<string>"), ","
    )
    expected_parks = park_lists.withColumn("sample_ids", sample_ids).withColumn(
        "park_id", explode_outer("listed.park_id")
    )
    snapshot_counts = valid_snapshots.groupBy("run_id", "park_id").count()
    return (
        null_safe_join(
            expected_parks.drop("listed"),
            snapshot_counts,
            ["run_id", "park_id"],
            "left",
        )
        .groupBy("run_id", "sample_ids")
        .agg(
            count("park_id").alias("parks_found"),
            count("count").alias("valid_snapshots"),
        )
    )


def compute_run_timings(responses: DataFrame) -> DataFrame:
    """Compute each run's duration and minute partition count, flagging overruns and overlaps with earlier runs."""
    runs = responses.groupBy("run_id").agg(
        F.min("fetched_at").alias("started_at"),
        F.max("fetched_at").alias("ended_at"),
        count_distinct(time_bucket_index("fetched_at", MINUTE)).alias("minute_folders"),
    )
    duration = elapsed_micros("started_at", "ended_at")
    return with_running_aggregates(
        runs, [], "started_at", {"busy_until": (F.max, col("ended_at"))}, exclusive=True
    ).select(
        *runs.columns,
        whole(duration, SECOND).alias("seconds"),
        (duration >= POLL_INTERVAL).alias("overran"),
        (col("busy_until") > col("started_at"))
        .eqNullSafe(True)
        .alias("overlaps_earlier"),
    )


def land_runs(responses: DataFrame, lake: Lake) -> IngestReport:
    """Land all park lists, and the snapshots of parks listed in the same run."""
    park_lists = checkpoint(get_latest_list_per_run(responses))
    listed_parks = (
        explode_listed_parks(park_lists).select("run_id", "park_id").distinct()
    )
    with cached(responses.filter(IS_VALID_SNAPSHOT)) as snapshots:
        matched_snapshots = null_safe_join(
            snapshots, listed_parks, ["run_id", "park_id"], "left_semi"
        )
        land_candidates(
            select_landing_candidates(
                filter_park_list_responses(responses)
            ).unionByName(matched_snapshots),
            lake,
        )
        totals = (
            _compute_park_coverage(park_lists, snapshots)
            .agg(F.sum("parks_found"), F.sum("valid_snapshots"))
            .first()
        )
    parks_found, valid_snapshots = (total or 0 for total in totals)
    log.info(
        "%d of %d listed parks delivered a valid snapshot", valid_snapshots, parks_found
    )
    return IngestReport(parks_found, valid_snapshots, [])


def ingest(
    responses: DataFrame,
    lake: Lake,
    warehouse: Warehouse,
    strict: bool = False,
    incremental: bool = False,
) -> IngestReport:
    """Land the ``responses`` of complete runs and rebuild both silver tables from the lake.

    With ``incremental``, load only files changed since the earliest unpublished minute, regardless of history size.
    If there are no valid snapshots, the tables are left unchanged and the next run with a valid snapshot publishes
    the pending data. A load failure fails the run, and its data is picked up in the same way.
    """
    progress_table = warehouse.parks_table(lake.spark)
    first_minute = responses.agg(
        unix_micros(period_start(F.min("fetched_at"), MINUTE))
    ).first()[0]
    unpublished_from = min(
        time
        for time in (
            first_minute,
            progress_table.position(_UNPUBLISHED_FROM_KEY),
            _MAX_TIME_MICROS,
        )
        if time is not None
    )
    progress_table.commit(
        [], progress=JobProgress(_UNPUBLISHED_FROM_KEY, unpublished_from)
    )

    report = land_runs(responses, lake)
    if not report.valid_snapshots:
        log.warning("nothing new to publish; the silver tables stay as they are")
        return report
    if incremental:
        steps = load_changes(
            lake, warehouse, TimeRange(from_micros(unpublished_from)), strict
        )
    else:
        steps = rebuild(lake, warehouse, strict=strict)
    progress_table.commit(
        [], progress=JobProgress(_UNPUBLISHED_FROM_KEY, _MAX_TIME_MICROS)
    )
    return report._replace(steps=steps)


@job
def ingest_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each collector run and report whether it has data to publish."""
    return summarise_runs(read_dataset(spark, data_dir, "api_responses"))


@job
def ingest_run_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each collector run finishes within the polling interval."""
    return compute_run_timings(read_dataset(spark, data_dir, "api_responses"))


@job
def ingest_run_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all responses through a new lake into both silver tables, and return the queue table."""
    warehouse = Warehouse.for_one_run(spark)
    ingest(
        read_dataset(spark, data_dir, "api_responses"),
        Lake(spark, new_workspace(spark, "lake")),
        warehouse,
    )
    return warehouse.queue_table(spark).read()


@job
def ingest_run_incremental(
    spark: SparkSession, data_dir: str, batches: int = 2
) -> DataFrame:
    """Ingest the runs batch by batch, loading only each batch's files, and return the queue table."""
    responses = read_dataset(spark, data_dir, "api_responses")
    lake = Lake(spark, new_workspace(spark, "lake"))
    warehouse = Warehouse.for_one_run(spark)
    runs = checkpoint(_get_run_start_times(responses))
    run_batch_id = wave_number(
        "started_at", compute_wave_end_times(runs, "started_at", batches)
    )
    for batch_id in range(batches):
        batch_responses = null_safe_join(
            responses, runs.filter(run_batch_id == batch_id), ["run_id"], "left_semi"
        )
        ingest(batch_responses, lake, warehouse, incremental=True)
    return warehouse.queue_table(spark).read()
