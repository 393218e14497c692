"""Snapshot-level and row-level merges into the queue table. Unaffected day partitions are not rewritten."""

from __future__ import annotations

import logging
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, lit, struct, when

from ridelake.errors import DataQualityError
from ridelake.functions.clock import from_micros, to_micros
from ridelake.operators.keyed import greatest_per_key, null_safe_join
from ridelake.plans.bronze.snapshots import (
    SNAPSHOT_KEY,
    folder_time,
    filter_partitions_after,
)
from ridelake.plans.silver.tables import create_queue_table_from_history
from ridelake.plans.silver.transform import QUEUE_TRANSFORM
from ridelake.registry import job
from ridelake.sources.datasets import read_documents
from ridelake.sources.day_table import ROWS, DayTable, JobProgress, WriteResult
from ridelake.sources.workspace import cached

log = logging.getLogger(__name__)

ROW_KEY = (*SNAPSHOT_KEY, "land_id", "ride_id")
DEFAULT_LOOKBACK = timedelta(minutes=60)

_LOOKBACK_JOB = "lookback"
# When source rows share a key, deduplication keeps the one that sorts highest by these columns.
_DEDUP_ORDER = (
    "uploaded_at",
    "last_updated",
    "wait_time",
    "is_open",
    "ride_name",
    "land_name",
)


class UpsertReport(NamedTuple):
    """Updated and inserted row counts, and the full table with the ``action`` taken on each row."""

    updated: int
    inserted: int
    rows: DataFrame


def delete_and_insert_snapshots(
    delete_keys: DataFrame,
    bronze: DataFrame,
    table: DayTable,
    progress: JobProgress | None,
) -> WriteResult:
    """Delete the snapshots matching ``delete_keys`` and insert the rides from ``bronze`` in a single commit."""
    staged_delete = table.without_keys(delete_keys)
    written = table.write(QUEUE_TRANSFORM.apply(bronze))
    table.commit(
        written.folders + staged_delete.remainder, staged_delete.replaced, progress
    )
    return written


def replace_snapshots(
    bronze: DataFrame, table: DayTable, progress: JobProgress | None = None
) -> WriteResult:
    """Overwrite every snapshot present in ``bronze``, even if its new version contains no rides."""
    bronze = bronze.filter(folder_time().isNotNull())
    with cached(
        bronze.select(folder_time().alias("timestamp"), "park_id").distinct()
    ) as snapshot_keys:
        return delete_and_insert_snapshots(snapshot_keys, bronze, table, progress)


def merge_with_lookback(
    bronze: DataFrame, table: DayTable, lookback: timedelta = DEFAULT_LOOKBACK
) -> WriteResult:
    """Merge snapshots starting ``lookback`` before the watermark, to pick up late-arriving data.

    A merge may empty the table's latest snapshot, so the watermark is persisted to keep it from moving backwards.
    """
    watermark = max(
        filter(None, (table.watermark(), from_micros(table.position(_LOOKBACK_JOB)))),
        default=None,
    )
    if watermark is None:
        return replace_snapshots(bronze, table)
    recent_df = filter_partitions_after(
        bronze, watermark - lookback - timedelta.resolution
    )
    return replace_snapshots(
        recent_df, table, JobProgress(_LOOKBACK_JOB, to_micros(watermark))
    )


def upsert_rows(
    bronze: DataFrame, table: DayTable, strict: bool = False
) -> UpsertReport:
    """Upsert bronze rows into the table: update matching keys and insert new ones. No rows are deleted.

    With ``strict``, raise an error and leave the table unchanged if multiple source rows match an existing key.
    """
    # Duplicate keys are rare, so map-side deduplication before the shuffle would sort and spill all rows for no gain.
    source_df = QUEUE_TRANSFORM.good_rows(bronze, "uploaded_at").repartition(
        *SNAPSHOT_KEY
    )
    deduped_df = greatest_per_key(
        source_df,
        ROW_KEY,
        [*_DEDUP_ORDER, "wait_time_category"],
        count("*").alias("claims"),
    )
    staged = table.write(
        _with_action(deduped_df, "inserted"), extra_columns=["action", "claims"]
    )

    # For days not yet in the table, the staged rows are final and need no merge.
    target_folders = table.folders(staged.days, ROWS)
    overlapping_days = {folder.day for folder in target_folders}
    added_folders = [
        folder for folder in staged.folders if folder.day not in overlapping_days
    ]
    if overlapping_days:
        deduped_df = table.scan(
            set(staged.folders) - set(added_folders), "claims BIGINT"
        )
        merged_df = _apply_upsert(table.scan(target_folders), deduped_df, strict)
        added_folders += table.write(merged_df, extra_columns=["action"]).folders
    table.commit(added_folders, target_folders)

    affected_df = table.scan(added_folders, "action STRING")
    updated, inserted = affected_df.agg(
        *(count_if(col("action") == action) for action in ("updated", "inserted"))
    ).first()
    log.info("%s: updated %d rows, inserted %d", table.path, updated, inserted)
    unaffected_df = table.scan(set(table.folders(part=ROWS)) - set(added_folders))
    return UpsertReport(
        updated, inserted, affected_df.unionByName(_with_action(unaffected_df, "kept"))
    )


def _apply_upsert(
    target_df: DataFrame, source_df: DataFrame, strict: bool
) -> DataFrame:
    """Upsert with a left join and an anti join, because Spark cannot split skewed keys in a full outer join."""
    target_keys = target_df.select(*ROW_KEY).distinct()
    if strict and (
        conflict := null_safe_join(
            source_df.filter("claims > 1"), target_keys, ROW_KEY, "left_semi"
        ).first()
    ):
        key = {column: conflict[column] for column in ROW_KEY}
        raise DataQualityError(
            f"{conflict.claims} source rows match the stored key {key}"
        )

    row_struct = struct(*target_df.columns)
    joined_df = null_safe_join(
        target_df,
        source_df.select(*ROW_KEY, row_struct.alias("winner")),
        ROW_KEY,
        "left",
    ).select(
        coalesce("winner", row_struct).alias("row"),
        when(col("winner").isNull(), "kept").otherwise("updated").alias("action"),
    )
    unmatched_df = null_safe_join(
        source_df.drop("claims"), target_keys, ROW_KEY, "left_anti"
    )
    return joined_df.select("row.*", "action").unionByName(
        _with_action(unmatched_df, "inserted")
    )


def _with_action(df: DataFrame, action: str) -> DataFrame:
    return df.withColumn("action", lit(action))


@job
def silver_queue_late_merge(
    spark: SparkSession, data_dir: str, lookback: timedelta = DEFAULT_LOOKBACK
) -> DataFrame:
    """Merge new and late-arriving snapshots into the ride history and return the table."""
    table = create_queue_table_from_history(spark, data_dir)
    merge_with_lookback(
        read_documents(spark, data_dir, "bronze_queue"), table, lookback
    )
    return table.read()


@job
def silver_queue_row_upsert(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Upsert bronze into the ride history and return every row with the action taken on it."""
    table = create_queue_table_from_history(spark, data_dir)
    return upsert_rows(
        read_documents(spark, data_dir, "bronze_queue"), table, strict
    ).rows
