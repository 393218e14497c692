"""Crash recovery scenarios: inject a failure at a load's most critical point, retry it and report what readers saw."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager, suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, struct, zeroifnull

from ridelake.functions.clock import utc_day
from ridelake.plans.bronze.uploads import with_partition_columns
from ridelake.plans.silver.incremental import load_new_uploads
from ridelake.plans.silver.lake_loads import load_changed_files
from ridelake.plans.silver.refresh import publish
from ridelake.plans.silver.tables import (
    create_queue_table,
    create_queue_table_from_history,
)
from ridelake.plans.silver.transform import QUEUE_TRANSFORM
from ridelake.plans.warehouse import Warehouse
from ridelake.registry import job
from ridelake.session import pickle_module_by_value
from ridelake.sources.datasets import read_dataset, read_documents
from ridelake.sources.day_table import HIDDEN_FIELDS, ROWS, SOURCE_FILE, DayTable
from ridelake.sources.feed import QUEUE_SOURCE
from ridelake.sources.lake import Lake
from ridelake.sources.objects import ObjectStore, limit_arrow_batch_size, write_files
from ridelake.sources.replay import compute_wave_end_times
from ridelake.sources.workspace import checkpoint, new_workspace

pickle_module_by_value(__name__)


class _SimulatedCrash(Exception):
    """Raised to simulate a crash during a load."""


class _CrashBeforeCommitTable(DayTable):
    def commit(self, *args, **kwargs) -> None:
        raise _SimulatedCrash


class _CrashMidWriteTable(ObjectStore):
    """Object store that simulates a crash by writing half of the files and leaving the next one half-written."""

    def replace_all(self, files: Sequence[tuple[str, bytes]]) -> None:
        super().replace_all(files[: len(files) // 2])
        path, content = files[len(files) // 2]
        self.draft(path, content[: len(content) // 2])


@contextmanager
def stopping_before_commit(table: DayTable) -> Iterator[DayTable]:
    """Yield a handle on ``table`` that aborts the ``with`` block after a load writes its files but before it commits."""
    with suppress(_SimulatedCrash):
        yield _CrashBeforeCommitTable(table.spark, table.path, table.layout)


def _compute_daily_totals(table: DayTable, phase: str) -> DataFrame:
    return (
        table.read()
        .groupBy(lit(phase).alias("phase"), utc_day("timestamp").alias("day"))
        .agg(
            count("*").alias("row_count"),
            count_distinct("park_id").alias("park_count"),
            zeroifnull(F.sum("wait_time")).alias("wait_sum"),
        )
    )


@job
def silver_refresh_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash a full refresh before it commits, retry it and return the table's daily totals after each attempt."""
    table = create_queue_table_from_history(spark, data_dir)
    transformed_df = QUEUE_TRANSFORM.apply(
        read_documents(spark, data_dir, "bronze_queue")
    )
    with stopping_before_commit(table) as failing_table:
        publish(transformed_df, failing_table)
    totals_after_crash = _compute_daily_totals(table, "after_stop")
    publish(transformed_df, table)
    return totals_after_crash.unionByName(_compute_daily_totals(table, "after_restart"))


@job
def incremental_load_restart(
    spark: SparkSession, data_dir: str, loads: int = 3, stopped: int = 1
) -> DataFrame:
    """Load bronze in batches by upload time, crashing and retrying the one at index ``stopped``; return the table."""
    bronze = read_documents(spark, data_dir, "bronze_queue")
    table = create_queue_table(spark)
    for batch_index, cutoff in enumerate(
        compute_wave_end_times(
            read_dataset(spark, data_dir, "bronze_queue"), "uploaded_at", loads
        )
    ):
        if batch_index == stopped:
            with stopping_before_commit(table) as failing_table:
                load_new_uploads(bronze, QUEUE_TRANSFORM, failing_table, cutoff)
        load_new_uploads(bronze, QUEUE_TRANSFORM, table, cutoff)
    return table.read()


@job
def lake_replace_and_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash while replacing loaded files, retry and reload the queue table; report file contents and counts by stage."""
    lake, (queue_step, _) = Lake(
        spark, new_workspace(spark, "lake")
    ), Warehouse.for_one_run(spark).steps(spark)
    uploads = with_partition_columns(
        read_dataset(spark, data_dir, "lake_files")
    ).filter(col("source") == QUEUE_SOURCE)
    old_content, new_content = (
        agg_fn(struct("upload_id", "content"))["content"] for agg_fn in (F.min, F.max)
    )
    file_versions = checkpoint(
        uploads.groupBy("path").agg(
            count("*").alias("uploads"),
            old_content.alias("old"),
            new_content.alias("new"),
        )
    )

    def snapshot_contents(content_col: str) -> DataFrame:
        return checkpoint(
            lake.files(QUEUE_SOURCE).select("path", col("content").alias(content_col))
        )

    def load_and_summarize(count_col: str) -> DataFrame:
        load_changed_files(lake, queue_step)
        loaded_df = queue_step.table.scan(
            queue_step.table.folders(part=ROWS), HIDDEN_FIELDS
        )
        wait_sum = F.sum("wait_time").alias("wait_sum")
        return loaded_df.groupBy(col(SOURCE_FILE).alias("path")).agg(
            count("*").alias(count_col), wait_sum
        )

    lake.store(file_versions.withColumnRenamed("old", "content"))
    counts_before = load_and_summarize("rows_before").drop("wait_sum")
    replacements = file_versions.filter("uploads > 1").select(
        "path", col("new").alias("content")
    )
    with limit_arrow_batch_size(spark):
        write_files(replacements, _CrashMidWriteTable(lake.objects.root)).count()
    contents_after_crash = snapshot_contents("content_at_stop")
    lake.store(replacements)

    # Force sort-merge joins: Spark estimates a lake scan's size from its few day folders and would broadcast every file.
    report = file_versions.select("path", "uploads")
    for stage_df in (
        contents_after_crash,
        snapshot_contents("content"),
        counts_before,
        load_and_summarize("rows_after"),
    ):
        report = report.join(stage_df.hint("merge"), "path", "left")
    return report.fillna(0)
