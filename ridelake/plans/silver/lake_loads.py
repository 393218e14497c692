"""Load the silver tables directly from lake files, recording per-file results in a ledger.

Every row records its source file, and a load first deletes the existing rows of the files it reads. The loads are thus
idempotent: they can run in any order or be retried after a failure, and the result matches a full rebuild.
The ledger is committed after the data, so a crash between the two commits only makes the next load reread those files.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    expr,
    inline,
    isnull,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from ridelake.errors import DataQualityError
from ridelake.functions.clock import TimeRange
from ridelake.plans.bronze.snapshots import folder_time
from ridelake.plans.bronze.tables import IS_BAD_LINE
from ridelake.plans.bronze.uploads import get_live_files, with_partition_columns
from ridelake.plans.silver.merge import DEFAULT_LOOKBACK
from ridelake.plans.silver.refresh import StepReport, raise_if_quarantined
from ridelake.plans.warehouse import Step, Warehouse
from ridelake.registry import job
from ridelake.sources.datasets import read_dataset
from ridelake.sources.day_table import (
    HIDDEN_FIELDS,
    RAW_VALUES,
    SOURCE_FILE,
    DayTable,
    JobProgress,
    StagedDelete,
    WriteResult,
)
from ridelake.sources.lake import FOLDER_COLUMNS, Lake, split_lines
from ridelake.sources.workspace import checkpoint, new_workspace

log = logging.getLogger(__name__)

_FILE_VERSION_KEY = ["path", "size", "modified"]
_PACKS_JOB = "packs"


def rebuild(
    lake: Lake,
    warehouse: Warehouse,
    period: TimeRange | None = None,
    strict: bool = False,
) -> list[StepReport]:
    """Rebuild the queue table and then the parks table from the lake, optionally limited to ``period``.

    Partitions with an invalid timestamp fall outside every period. With ``strict``, an invalid line or row raises an
    error and leaves its table unchanged. An error aborts the run at the failing step.
    """

    def stage_delete(table: DayTable, _: DataFrame) -> StagedDelete:
        return table.without_period(period) if period else table.without_anything()

    def load_step(step: Step) -> StepReport:
        return _load(lake.files(step.bronze.source, period), step, stage_delete, strict)

    return _load_all_steps(lake, warehouse, load_step)


def load_changes(
    lake: Lake,
    warehouse: Warehouse,
    period: TimeRange | None = None,
    strict: bool = False,
) -> list[StepReport]:
    """Load new and replaced files into both tables, optionally limited to ``period``."""
    return _load_all_steps(
        lake, warehouse, lambda step: load_changed_files(lake, step, period, strict)
    )


def catch_up(
    lake: Lake,
    warehouse: Warehouse,
    lookback: timedelta = DEFAULT_LOOKBACK,
    strict: bool = False,
) -> list[StepReport]:
    """Load changed files starting ``lookback`` before each table's watermark. Older partitions are not listed."""

    def load_recent_changes(step: Step) -> StepReport:
        watermark = step.table.watermark()
        return load_changed_files(
            lake, step, watermark and TimeRange(watermark - lookback), strict
        )

    return _load_all_steps(lake, warehouse, load_recent_changes)


def load_changed_files(
    lake: Lake, step: Step, period: TimeRange | None = None, strict: bool = False
) -> StepReport:
    """Load files whose path, size and modification time are not in the ledger. If there are none, write no data.

    Unchanged standalone files are not opened, nor are packs already processed by a run over the whole lake.
    """
    pack_watermark = step.ledger.position(_PACKS_JOB) or 0
    standalone_files = checkpoint(lake.listing(step.bronze.source, period))
    packs = {
        name: timestamp
        for name, timestamp in lake.packs(step.bronze.source, period).items()
        if timestamp >= pack_watermark
    }

    def filter_unprocessed(files: DataFrame) -> DataFrame:
        ledger_df = step.ledger.read_near(files.select(folder_time()))
        return files.join(
            ledger_df.select(*_FILE_VERSION_KEY).hint("merge"),
            _FILE_VERSION_KEY,
            "left_anti",
        )

    num_partitions = lake.spark.sparkContext.defaultParallelism
    files_to_read = checkpoint(
        filter_unprocessed(standalone_files).repartition(num_partitions, "path")
    )
    changed_files = lake.read(files_to_read)
    is_up_to_date = files_to_read.isEmpty()
    if packs:
        packed_files = checkpoint(
            filter_unprocessed(
                lake.unpack(packs, standalone_files, period).drop("pack")
            )
        )
        changed_files = changed_files.unionByName(packed_files)
        is_up_to_date = is_up_to_date and packed_files.isEmpty()
    report = (
        StepReport(step.source, step.name)
        if is_up_to_date
        else load_files(changed_files, step, strict)
    )
    if packs and period is None:
        step.ledger.commit(
            [], progress=JobProgress(_PACKS_JOB, max(packs.values()) + 1)
        )
    return report


def load_files(
    files: DataFrame,
    step: Step,
    strict: bool = False,
    progress: JobProgress | None = None,
) -> StepReport:
    """Load ``files``, replacing any table rows and ledger entries previously loaded from the same paths."""

    def stage_delete(table: DayTable, loaded_files: DataFrame) -> StagedDelete:
        path_col = "path" if table is step.ledger else SOURCE_FILE
        return table.without_keys(
            loaded_files.toDF(table.layout.partition_by, path_col)
        )

    return _load(files, step, stage_delete, strict, progress)


def bad_lines(ledger: DayTable) -> DataFrame:
    """Return the rejected lines in the ledger: ``path``, ``line_no``, the raw ``line`` and its ``problem``."""
    return ledger.read().select("path", inline("bad_lines"))


def _load_all_steps(
    lake: Lake, warehouse: Warehouse, load_step: Callable[[Step], StepReport]
) -> list[StepReport]:
    reports = []
    for step in warehouse.steps(lake.spark):
        reports.append(load_step(step))
        warehouse.expose(step)
    return reports


def _load(
    files: DataFrame,
    step: Step,
    stage_delete: Callable[[DayTable, DataFrame], StagedDelete],
    strict: bool,
    progress: JobProgress | None = None,
) -> StepReport:
    """Load ``files`` into both the table and its ledger, reading each file and validating each line only once."""
    bad_line = when(expr(IS_BAD_LINE), struct("line_no", "line", "problem")).alias(
        "bad_line"
    )
    validated_df = step.bronze.judged(split_lines(files))
    lines = checkpoint(
        validated_df.select(
            *_FILE_VERSION_KEY,
            *FOLDER_COLUMNS,
            *step.bronze.shape,
            "line_no",
            "problem",
            bad_line,
        )
    )
    bad_line_count = lines.filter(IS_BAD_LINE).count()
    if strict and bad_line_count:
        first_bad_line = lines.filter(IS_BAD_LINE).first()
        raise DataQualityError(
            f"line {first_bad_line.line_no} of {first_bad_line.path} is bad: {first_bad_line.problem}"
        )

    transformed_df = step.transform.apply(
        lines.filter("problem IS NULL"), "path", "line_no"
    )
    table_write = step.table.write(
        transformed_df.withColumnRenamed("path", SOURCE_FILE), extra_columns=["line_no"]
    )
    if strict:
        raise_if_quarantined(table_write, step.table)
    ledger_write = step.ledger.write(
        _build_ledger_entries(lines, step.table, table_write)
    )

    ledger_entries = step.ledger.scan(ledger_write.folders)
    for table, written, commit_progress in (
        (step.table, table_write, None),
        (step.ledger, ledger_write, progress),
    ):
        staged_delete = stage_delete(
            table, ledger_entries.select("folder_time", "path")
        )
        table.commit(
            written.folders + staged_delete.remainder,
            staged_delete.replaced,
            commit_progress,
        )

    report = StepReport(
        step.source,
        step.name,
        table_write.rows,
        table_write.quarantined,
        len(table_write.days),
        bad_line_count,
    )
    log.info(
        "%s: loaded %d rows, quarantined %d rows and %d lines",
        step.name,
        *report[2:4],
        report.bad_lines,
    )
    return report


def _build_ledger_entries(
    lines: DataFrame, table: DayTable, written: WriteResult
) -> DataFrame:
    """Build one ledger entry per file. Row counts come from the written output, reading only three columns."""
    row_counts = (
        table.scan(written.folders, f"{HIDDEN_FIELDS}, line_no BIGINT")
        .groupBy(col(SOURCE_FILE).alias("path"), "line_no")
        .agg(
            count_if(isnull(RAW_VALUES)).alias("loaded"),
            count(RAW_VALUES).alias("quarantined"),
        )
    )
    source_lines = lines.select(
        *_FILE_VERSION_KEY,
        folder_time().alias("folder_time"),
        isnull("problem").alias("is_good"),
        "bad_line",
    )
    return (
        source_lines.unionByName(row_counts, allowMissingColumns=True)
        .groupBy("path")
        .agg(
            *(
                F.max(column).alias(column)
                for column in ("size", "modified", "folder_time")
            ),
            (count_if("is_good") + count("bad_line")).alias("line_count"),
            (count_if("is_good") - count("loaded")).alias("lines_without_rows"),
            *(
                zeroifnull(F.sum(status)).alias(f"rows_{status}")
                for status in ("loaded", "quarantined")
            ),
            sort_array(collect_list("bad_line")).alias("bad_lines"),
        )
    )


@job
def lake_load_ledger(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Write the uploads to a new lake, load both silver tables from it and return per-file load metrics."""
    lake = Lake(spark, new_workspace(spark, "lake"))
    warehouse = Warehouse.for_one_run(spark)
    uploads = read_dataset(spark, data_dir, "lake_files")
    lake.store(get_live_files(uploads).filter("source IS NOT NULL"))
    rebuild(lake, warehouse, strict=strict)

    queue_ledger, parks_ledger = (step.ledger.read() for step in warehouse.steps(spark))
    entries = with_partition_columns(queue_ledger.unionByName(parks_ledger)).withColumn(
        "bad_lines", size("bad_lines").cast("bigint")
    )
    count_cols = (
        "line_count",
        "bad_lines",
        "lines_without_rows",
        "rows_loaded",
        "rows_quarantined",
    )
    latest_uploads = uploads.groupBy("path").agg(F.max("upload_id").alias("upload_id"))
    return entries.join(latest_uploads, "path").select(
        "path", "source", "upload_id", *count_cols
    )
