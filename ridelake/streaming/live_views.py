"""Live dashboard tables: current parks and rides, deduplicated feed updates, and one-hour sliding windows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from ridelake.functions import waits
from ridelake.functions.clock import MINUTE, period_start
from ridelake.functions.waits import RIDE_KEY, filter_not_null, filter_valid_waits
from ridelake.operators.keyed import greatest_per_key, null_safe_join, with_join_hint
from ridelake.plans.gold.parks import ATTRIBUTES, get_latest_values
from ridelake.plans.silver.tables import PARK_FIELDS
from ridelake.plans.silver.transform import PARKS_TRANSFORM
from ridelake.registry import job
from ridelake.sources.datasets import read_dataset
from ridelake.sources.day_table import ROWS, DayTable, TableLayout, JobProgress
from ridelake.sources.replay import replay
from ridelake.sources.workspace import cached
from ridelake.streaming.runner import run_available, run_into_new_table

# Every poll covers all parks and rides, so a batch is as large as these two tables and fully overwrites them.
CURRENT_PARKS_LAYOUT = TableLayout(PARK_FIELDS, partition_by=None)
RIDE_BOARD_LAYOUT = TableLayout(
    "park_id BIGINT, ride_id BIGINT, timestamp TIMESTAMP, ride_name STRING, is_open BOOLEAN, wait_time BIGINT,"
    " wait_time_category STRING, last_updated TIMESTAMP",
    partition_by=None,
)
# Duplicates share the same last_updated, so a batch is only compared against stored updates with matching timestamps.
UPDATES_LAYOUT = TableLayout(
    "park_id BIGINT, ride_id BIGINT, last_updated TIMESTAMP, is_open BOOLEAN, wait_time BIGINT,"
    " wait_time_category STRING",
    partition_by="last_updated",
    cluster_by=("last_updated",),
)
WINDOWS_LAYOUT = TableLayout(
    "park_id BIGINT, window_start TIMESTAMP, readings BIGINT, wait_sum DOUBLE, max_wait BIGINT",
    partition_by="window_start",
)

WINDOW_MINUTES = 60
SLIDE_MINUTES = 15

_UPDATE_KEY = (*RIDE_KEY, "last_updated", "is_open", "wait_time")
_RIDE_PRECEDENCE = ("timestamp", "last_updated", "is_open", "wait_time", "ride_name")
_PARK_PRECEDENCE = ("loaded_at", *ATTRIBUTES, "has_coordinates", "has_timezone")


def _merge_latest_records(
    rows: DataFrame, table: DayTable, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    return greatest_per_key(
        rows.select(*keys, *order).unionByName(table.read().select(*keys, *order)),
        keys,
        order,
    )


def keep_current_parks(bronze: DataFrame, table: DayTable, checkpoint: str) -> None:
    """Upsert the latest record for each park from a stream of bronze park groups and quarantine invalid rows."""
    run_available(bronze, checkpoint, (table, _upsert_parks))


def _upsert_parks(batch: DataFrame, table: DayTable, progress: JobProgress) -> None:
    rows = PARKS_TRANSFORM.apply(batch)
    replaced_folders = table.folders(part=ROWS)
    valid_rows = rows.filter("raw_values IS NULL AND park_id IS NOT NULL")
    current = _merge_latest_records(valid_rows, table, ["park_id"], _PARK_PRECEDENCE)
    write_result = table.write(
        current.unionByName(
            rows.filter("raw_values IS NOT NULL"), allowMissingColumns=True
        )
    )
    table.commit(write_result.folders, replaced_folders, progress)


def keep_ride_board(readings: DataFrame, table: DayTable, checkpoint: str) -> None:
    """Upsert the latest reading for each ride from a stream of readings."""
    run_available(
        filter_not_null(readings, *RIDE_KEY), checkpoint, (table, _upsert_rides)
    )


def _upsert_rides(batch: DataFrame, table: DayTable, progress: JobProgress) -> None:
    """Upsert the latest readings, prefiltering to each ride's max timestamp because comparing full rows needs a sort."""
    with cached(
        batch.groupBy(*RIDE_KEY).agg(F.max("timestamp").alias("timestamp"))
    ) as max_times:
        latest = null_safe_join(
            batch,
            with_join_hint(max_times, max_times.count()),
            max_times.columns,
            "left_semi",
        )
        ride_status = _merge_latest_records(latest, table, RIDE_KEY, _RIDE_PRECEDENCE)
        table.replace(
            ride_status.withColumn("wait_time_category", waits.categorize_wait()),
            progress=progress,
        )


def keep_distinct_updates(
    readings: DataFrame, table: DayTable, checkpoint: str
) -> None:
    """Deduplicate the feed updates in a stream of readings and append only the new ones."""
    run_available(
        filter_not_null(readings, *RIDE_KEY, "last_updated"),
        checkpoint,
        (table, _append_new_updates),
    )


def _append_new_updates(
    batch: DataFrame, table: DayTable, progress: JobProgress
) -> None:
    """Append new updates. Semi joining the stored updates first bounds the anti join's shuffle by the batch size."""
    with cached(batch.select(*_UPDATE_KEY).distinct()) as incoming:
        existing = table.read_near(incoming.select("last_updated")).select(*_UPDATE_KEY)
        new_updates = null_safe_join(
            incoming,
            null_safe_join(existing, incoming, _UPDATE_KEY, "left_semi"),
            _UPDATE_KEY,
            "left_anti",
        )
        table.append(
            new_updates.withColumn("wait_time_category", waits.categorize_wait()),
            progress,
        )


def keep_wait_windows(readings: DataFrame, table: DayTable, checkpoint: str) -> None:
    """Maintain wait time aggregates per park and one-hour sliding window from a stream of readings."""
    run_available(
        filter_valid_waits(readings, "park_id"), checkpoint, (table, _add_to_windows)
    )


def _aggregate_windows(parts: DataFrame) -> DataFrame:
    return parts.groupBy("park_id", "window_start").agg(
        F.sum("readings").alias("readings"),
        F.sum("wait_sum").alias("wait_sum"),
        F.max("max_wait").alias("max_wait"),
    )


def _add_to_windows(batch: DataFrame, table: DayTable, progress: JobProgress) -> None:
    """Merge a batch into the stored window aggregates.

    Readings are pre-aggregated per slide interval, so only partial aggregates are expanded into overlapping windows.
    Affected windows are written separately from the rest, so the next batch rewrites little else.
    """
    slide_aggs = batch.groupBy(
        "park_id", period_start("timestamp", SLIDE_MINUTES * MINUTE).alias("slide")
    ).agg(
        count("*").alias("readings"),
        F.sum(col("wait_time").cast("double")).alias("wait_sum"),
        F.max("wait_time").alias("max_wait"),
    )
    window = F.window("slide", f"{WINDOW_MINUTES} minutes", f"{SLIDE_MINUTES} minutes")
    with cached(
        _aggregate_windows(slide_aggs.withColumn("window_start", window["start"]))
    ) as deltas:
        affected = table.without_keys(deltas.select("park_id", "window_start"))
        write_result = table.write(
            _aggregate_windows(
                deltas.unionByName(affected.rows().select(*deltas.columns))
            )
        )
    table.commit(write_result.folders + affected.remainder, affected.replaced, progress)


def read_labelled_windows(table: DayTable, parks: DataFrame) -> DataFrame:
    """Return the stored windows with their mean wait time and each park's current name."""
    park_names = get_latest_values(filter_not_null(parks, "park_name"), "park_name")
    return null_safe_join(table.read(), park_names, ["park_id"], "left").selectExpr(
        "park_id",
        "window_start",
        "park_name",
        "readings",
        "wait_sum / readings AS mean_wait",
        "max_wait",
    )


@job
def stream_current_parks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the bronze park lists and return the current record for each park."""
    bronze = replay(spark, data_dir, "bronze_parks")
    return run_into_new_table(
        spark, bronze, CURRENT_PARKS_LAYOUT, keep_current_parks
    ).read()


@job
def stream_current_ride_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the ride history and return the last known status of each ride."""
    readings = replay(spark, data_dir, "ride_history", [*RIDE_KEY, *_RIDE_PRECEDENCE])
    return run_into_new_table(
        spark, readings, RIDE_BOARD_LAYOUT, keep_ride_board
    ).read()


@job
def stream_ride_update_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the ride history and return the deduplicated feed updates."""
    readings = replay(spark, data_dir, "ride_history", _UPDATE_KEY)
    return run_into_new_table(
        spark, readings, UPDATES_LAYOUT, keep_distinct_updates
    ).read()


@job
def stream_park_wait_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the ride history and return each park's wait statistics over one-hour windows sliding every 15 minutes."""
    readings = replay(
        spark,
        data_dir,
        "ride_history",
        ["timestamp", "park_id", "is_open", "wait_time"],
    )
    table = run_into_new_table(spark, readings, WINDOWS_LAYOUT, keep_wait_windows)
    return read_labelled_windows(table, read_dataset(spark, data_dir, "park_history"))
