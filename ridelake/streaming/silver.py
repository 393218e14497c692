"""Update the queue table incrementally from a stream instead of running a full refresh every five minutes."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest

from ridelake.operators.keyed import null_safe_join
from ridelake.plans.bronze.snapshots import (
    SNAPSHOT_KEY,
    folder_time,
    with_valid_partition_time,
)
from ridelake.plans.bronze.uploads import get_live_files_for_source
from ridelake.plans.silver.lake_loads import load_files
from ridelake.plans.silver.merge import delete_and_insert_snapshots
from ridelake.plans.silver.tables import QUEUE_LAYOUT
from ridelake.plans.warehouse import Step, Warehouse
from ridelake.registry import job
from ridelake.sources.datasets import read_dataset
from ridelake.sources.day_table import DayTable, TableLayout, JobProgress
from ridelake.sources.feed import QUEUE_SOURCE
from ridelake.sources.lake import Lake
from ridelake.sources.replay import replay, compute_wave_end_times, wave_number
from ridelake.sources.workspace import cached, new_workspace
from ridelake.streaming.runner import run_available

# Tracks processed uploads. These can't be derived from the queue table, since an upload with no rides adds no rows.
UPLOADS_LAYOUT = TableLayout(
    "timestamp TIMESTAMP, park_id BIGINT, uploaded_at TIMESTAMP",
    partition_by="timestamp",
)


def load_lake_incrementally(lake: Lake, step: Step, checkpoint: str) -> None:
    """Load files added or overwritten since the last run with this ``checkpoint``, retaining their malformed lines.

    Each file replaces any rows previously loaded from its path, by any load, so no duplicates are created. The stream
    does not detect uploads from other collectors; use ``load_changed_files`` to pick those up.
    """

    def load_batch(
        arrivals: DataFrame, ledger: DayTable, progress: JobProgress
    ) -> None:
        load_files(
            lake.files_at(step.bronze.source, arrivals),
            step._replace(ledger=ledger),
            progress=progress,
        )

    run_available(
        lake.stream_arrivals(step.bronze.source), checkpoint, (step.ledger, load_batch)
    )


def merge_snapshots(
    bronze: DataFrame, table: DayTable, uploads: DayTable, checkpoint: str
) -> None:
    """Merge a stream of bronze rows, keeping the latest upload of each snapshot regardless of arrival order.

    New snapshots are appended. Existing rows are rewritten only if they were loaded along with a replaced snapshot.
    """
    run_available(
        bronze,
        checkpoint,
        (table, partial(_merge_batch, uploads)),
        (uploads, _record_uploads),
    )


def _get_latest_upload_times(rows: DataFrame, name: str) -> DataFrame:
    return (
        rows.filter("park_id IS NOT NULL")
        .groupBy(*SNAPSHOT_KEY)
        .agg(F.max("uploaded_at").alias(name))
    )


def _merge_batch(
    uploads: DayTable, batch: DataFrame, table: DayTable, progress: JobProgress
) -> None:
    timestamped = with_valid_partition_time(batch)
    known_uploads = _get_latest_upload_times(
        uploads.read_near(timestamped.select("timestamp")), "known"
    )
    with cached(
        _get_latest_upload_times(timestamped, "offered").join(
            known_uploads, list(SNAPSHOT_KEY), "left"
        )
    ) as snapshots:
        latest_uploads = snapshots.select(
            *SNAPSHOT_KEY, greatest("offered", "known").alias("latest")
        )
        inserts = (
            null_safe_join(
                batch.withColumn("timestamp", folder_time()),
                latest_uploads,
                SNAPSHOT_KEY,
                "left",
            )
            .filter("latest IS NULL OR uploaded_at = latest")
            .select(*batch.columns)
        )
        delete_and_insert_snapshots(
            snapshots.filter("offered > known").select(*SNAPSHOT_KEY),
            inserts,
            table,
            progress,
        )


def _record_uploads(batch: DataFrame, uploads: DayTable, progress: JobProgress) -> None:
    uploads.append(
        _get_latest_upload_times(with_valid_partition_time(batch), "uploaded_at"),
        progress,
    )


@job
def stream_lake_to_silver(
    spark: SparkSession, data_dir: str, waves: int = 2
) -> DataFrame:
    """Write snapshot files to a new lake in waves, load each wave incrementally, and return the queue table."""
    workspace = new_workspace(spark, "lake_to_silver")
    lake, (queue_step, _) = Lake(spark, f"{workspace}/lake"), Warehouse(
        workspace
    ).steps(spark)
    uploads = read_dataset(spark, data_dir, "lake_files")
    wave_col = wave_number(
        "uploaded_at", compute_wave_end_times(uploads, "uploaded_at", waves)
    )
    with cached(
        get_live_files_for_source(uploads, QUEUE_SOURCE).select(
            "path", "content", "uploaded_at"
        )
    ) as files:
        for wave_index in range(waves):
            lake.store(files.filter(wave_col == wave_index))
            load_lake_incrementally(lake, queue_step, f"{workspace}/checkpoint")
    return queue_step.table.read()


@job
def stream_snapshot_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the bronze snapshots into a new queue table, keeping the latest upload of each, and return the table."""
    workspace = new_workspace(spark, "snapshot_merge")
    table = DayTable(spark, f"{workspace}/queue", QUEUE_LAYOUT)
    uploads = DayTable(spark, f"{workspace}/uploads", UPLOADS_LAYOUT)
    for bronze in replay(spark, data_dir, "bronze_queue"):
        merge_snapshots(bronze, table, uploads, f"{workspace}/checkpoint")
    return table.read()
