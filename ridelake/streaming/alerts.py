"""Streaming alerts for sustained long waits and for listed parks with missing snapshots."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, expr, when

from ridelake.functions.clock import (
    MINUTE,
    get_distinct_days,
    elapsed_micros,
    time_bucket_index,
    add_micros,
    utc_day,
)
from ridelake.functions.waits import RIDE_KEY, is_long_wait, filter_valid_waits
from ridelake.operators.keyed import null_safe_join
from ridelake.operators.timeline import merge_intervals
from ridelake.plans.ingest.park_lists import (
    filter_park_list_responses,
    explode_listed_parks,
    with_listed_parks,
)
from ridelake.plans.ingest.responses import IS_VALID_SNAPSHOT
from ridelake.registry import job
from ridelake.sources.day_table import DayRange, DayTable, TableLayout, JobProgress
from ridelake.sources.feed import POLL_INTERVAL
from ridelake.sources.replay import replay
from ridelake.sources.workspace import cached, new_workspace
from ridelake.streaming.runner import run_available, run_into_new_table

SPELL_MAX_GAP = 15 * MINUTE
ALERT_MIN_DURATION = 30 * MINUTE

# A spell is a continuous period of long waits. Those too short for an alert are also stored,
# since later rows may extend or merge them.
SPELLS_LAYOUT = TableLayout(
    "park_id BIGINT, ride_id BIGINT, started_at TIMESTAMP, ended_at TIMESTAMP, peak_wait BIGINT, readings BIGINT,"
    " is_alert BOOLEAN",
    partition_by="ended_at",
)
DELIVERIES_LAYOUT = TableLayout(
    "run_id BIGINT, park_id BIGINT, fetched_at TIMESTAMP", partition_by="fetched_at"
)
MISSING_SNAPSHOTS_LAYOUT = TableLayout(
    "list_response_id BIGINT, park_id BIGINT, run_id BIGINT, listed_at TIMESTAMP",
    partition_by="listed_at",
)


def keep_long_wait_spells(
    readings: DataFrame, spells: DayTable, checkpoint: str
) -> None:
    """Sessionize streamed readings into long-wait spells per ride, and flag the sustained ones as alerts."""
    run_available(
        filter_valid_waits(readings, *RIDE_KEY).filter(is_long_wait()),
        checkpoint,
        (spells, _merge_spells),
    )


def read_alerts(spells: DayTable) -> DataFrame:
    """Return the spells lasting at least ``ALERT_MIN_DURATION``, including ongoing ones."""
    return spells.read().filter("is_alert").drop("is_alert")


def _merge_spells(batch: DataFrame, spells: DayTable, progress: JobProgress) -> None:
    """Merge a batch into ``spells``, updating only those within ``SPELL_MAX_GAP`` of the same ride's new readings."""
    points_df = (
        batch.groupBy(*RIDE_KEY, col("timestamp").alias("started_at"))
        .agg(F.max("wait_time").alias("peak_wait"), count("*").alias("readings"))
        .withColumn("ended_at", col("started_at"))
    )
    with cached(points_df):
        first_day = points_df.agg(
            utc_day(add_micros(F.min("started_at"), -SPELL_MAX_GAP))
        ).first()[0]
        if first_day is None:
            return
        merge_windows_df = points_df.groupBy(*RIDE_KEY, utc_day("started_at")).agg(
            add_micros(F.min("started_at"), -SPELL_MAX_GAP).alias("since"),
            add_micros(F.max("ended_at"), SPELL_MAX_GAP).alias("until"),
        )
        overlaps_window = expr("ended_at >= since AND started_at <= until")
        affected = spells.without(
            spells.folders(DayRange(first_day)),
            lambda df: null_safe_join(
                df, merge_windows_df, RIDE_KEY, "left_semi", overlaps_window
            ),
            lambda df: null_safe_join(
                df, merge_windows_df, RIDE_KEY, "left_anti", overlaps_window
            ),
        )
        intervals_df = points_df.unionByName(affected.rows().select(*points_df.columns))
        aggregations = {"peak_wait": F.max, "readings": F.sum}
        merged_df = merge_intervals(
            intervals_df,
            RIDE_KEY,
            "started_at",
            "ended_at",
            aggregations,
            SPELL_MAX_GAP,
        )
        written = spells.write(
            merged_df.withColumn(
                "is_alert",
                elapsed_micros("started_at", "ended_at") >= ALERT_MIN_DURATION,
            )
        )
    spells.commit(written.folders + affected.remainder, affected.replaced, progress)


def keep_missing_snapshots(
    responses: DataFrame, missing: DayTable, deliveries: DayTable, checkpoint: str
) -> None:
    """Track listed parks with no valid snapshot in the same run within one poll interval of fetching the list.

    A late-arriving snapshot that was fetched on time removes its park from ``missing``.
    """
    steps = (deliveries, _record_deliveries), (
        missing,
        partial(_reconcile_deliveries, deliveries),
    )
    run_available(responses, checkpoint, *steps)


def _record_deliveries(
    batch: DataFrame, deliveries: DayTable, progress: JobProgress
) -> None:
    deliveries.append(batch.filter(IS_VALID_SNAPSHOT), progress)


def _reconcile_deliveries(
    deliveries: DayTable, batch: DataFrame, missing: DayTable, progress: JobProgress
) -> None:
    """Recompute ``missing`` for the batch's runs, reading only the deliveries near their park lists' fetch times."""
    candidate_listed_at = explode(
        array("fetched_at", add_micros("fetched_at", -POLL_INTERVAL))
    ).alias("listed_at")
    with cached(
        batch.select("run_id", candidate_listed_at).distinct()
    ) as candidate_times_df:
        runs_df = candidate_times_df.select("run_id").distinct()
        affected = missing.without(
            missing.folders(get_distinct_days(candidate_times_df, "listed_at")),
            lambda df: null_safe_join(df, runs_df, ["run_id"], "left_semi"),
            lambda df: null_safe_join(df, runs_df, ["run_id"], "left_anti"),
        )
        park_lists_df = (
            filter_park_list_responses(batch)
            .drop("park_id")
            .dropDuplicates(["response_id"])
        )
        listed_df = explode_listed_parks(with_listed_parks(park_lists_df))
        listed_df = listed_df.selectExpr(
            "response_id AS list_response_id",
            "park_id",
            "run_id",
            "fetched_at AS listed_at",
        )
        with cached(
            listed_df.unionByName(affected.rows().select(*listed_df.columns)).distinct()
        ) as expected_df:
            deliveries_df = deliveries.read_near(
                expected_df.select("listed_at"), after=POLL_INTERVAL
            )
            written = missing.write(
                _find_missing_deliveries(
                    expected_df,
                    null_safe_join(deliveries_df, runs_df, ["run_id"], "left_semi"),
                )
            )
    missing.commit(written.folders + affected.remainder, affected.replaced, progress)


def _find_missing_deliveries(expected: DataFrame, delivered: DataFrame) -> DataFrame:
    """Return the ``expected`` rows with no delivery within one poll interval after ``listed_at``.

    With time buckets one poll interval wide, that window spans the end of one bucket and the start of the next. Only the
    last delivery in the current bucket and the first in the next matter, so each expected row joins at most one row.
    """
    bucket = time_bucket_index("fetched_at", POLL_INTERVAL)
    is_current_bucket = col("period") == bucket
    boundary_deliveries_df = (
        delivered.withColumn("period", explode(array(bucket, bucket - 1)))
        .groupBy("run_id", "park_id", "period")
        .agg(
            F.max(when(is_current_bucket, col("fetched_at"))).alias("last_in_own"),
            F.min(when(~is_current_bucket, col("fetched_at"))).alias("first_in_next"),
        )
    )
    bucketed_df = expected.withColumn(
        "period", time_bucket_index("listed_at", POLL_INTERVAL)
    )
    is_delivered = (col("last_in_own") >= col("listed_at")) | (
        elapsed_micros("listed_at", "first_in_next") <= POLL_INTERVAL
    )
    return (
        null_safe_join(
            bucketed_df, boundary_deliveries_df, ["run_id", "park_id", "period"], "left"
        )
        .filter(~is_delivered.eqNullSafe(True))
        .select(*expected.columns)
    )


@job
def stream_long_wait_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the ride history and return one alert for each long-wait spell lasting at least 30 minutes."""
    reading_streams = replay(
        spark,
        data_dir,
        "ride_history",
        ["timestamp", *RIDE_KEY, "is_open", "wait_time"],
    )
    return read_alerts(
        run_into_new_table(spark, reading_streams, SPELLS_LAYOUT, keep_long_wait_spells)
    )


@job
def stream_missing_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the API responses and return, for each fetched park list, the parks without an on-time snapshot."""
    workspace = new_workspace(spark, "missing_snapshots")
    missing = DayTable(spark, f"{workspace}/missing", MISSING_SNAPSHOTS_LAYOUT)
    deliveries = DayTable(spark, f"{workspace}/deliveries", DELIVERIES_LAYOUT)
    for responses_df in replay(spark, data_dir, "api_responses"):
        keep_missing_snapshots(
            responses_df, missing, deliveries, f"{workspace}/checkpoint"
        )
    return missing.read()
