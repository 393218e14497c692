"""Stream API responses into the lake, handling out-of-order arrivals."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from ridelake.plans.bronze.snapshots import folder_time
from ridelake.plans.ingest.landing import (
    FILE_KEY,
    get_landing_log,
    land_candidates,
    select_landing_candidates,
    get_latest_per_file,
)
from ridelake.registry import job
from ridelake.sources.day_table import DayTable, JobProgress
from ridelake.sources.feed import SOURCES
from ridelake.sources.lake import Lake
from ridelake.sources.replay import replay
from ridelake.sources.workspace import cached, new_workspace
from ridelake.streaming.runner import run_available


def land_stream(responses: DataFrame, lake: Lake, checkpoint: str) -> None:
    """Land a stream of responses, skipping any that are older than the response already in their target file."""

    def land_batch(
        batch: DataFrame, landing_log: DayTable, progress: JobProgress
    ) -> None:
        with cached(select_landing_candidates(batch)) as candidates:
            land_candidates(candidates, lake, landing_log, progress)

    run_available(responses, checkpoint, (get_landing_log(lake), land_batch))


@job
def stream_land_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the responses into a new lake and return the response ID and record count of each non-empty file."""
    workspace = new_workspace(spark, "landing")
    lake = Lake(spark, f"{workspace}/lake")
    for responses in replay(spark, data_dir, "api_responses"):
        land_stream(responses, lake, f"{workspace}/checkpoint")

    record_counts = (
        reduce(DataFrame.unionByName, map(lake.lines, SOURCES))
        .groupBy("source", folder_time().alias("folder_time"), "file_name")
        .agg(count("*").alias("record_count"))
    )
    latest_responses = get_latest_per_file(get_landing_log(lake).read())
    return record_counts.join(latest_responses, list(FILE_KEY), "left").select(
        *FILE_KEY, "response_id", "record_count"
    )
