"""Full refreshes: rebuild a silver table from bronze so that parsing fixes also apply to historical data."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from ridelake.errors import DataQualityError
from ridelake.functions.sql_functions import register_sql_functions
from ridelake.plans.silver.tables import create_parks_table, create_queue_table
from ridelake.plans.silver.transform import PARKS_TRANSFORM, QUEUE_TRANSFORM
from ridelake.plans.warehouse import Step, Warehouse
from ridelake.registry import job
from ridelake.sources.catalog import define_view, ensure_namespace
from ridelake.sources.datasets import documents_query, read_documents
from ridelake.sources.day_table import HIDDEN_FIELDS, QUARANTINE, DayTable, WriteResult

log = logging.getLogger(__name__)


class StepReport(NamedTuple):
    """Load metrics for one SQL script run against the ``source`` table."""

    source: str
    table_name: str
    rows_loaded: int = 0
    rows_quarantined: int = 0
    day_count: int = 0
    bad_lines: int = 0


def publish(df: DataFrame, table: DayTable, strict: bool = False) -> WriteResult:
    """Atomically overwrite ``table`` with the transform output ``df``.

    With ``strict``, any invalid row raises an error and leaves the table unchanged.
    """
    existing_folders = table.folders()
    write_result = table.write(df)
    if strict:
        raise_if_quarantined(write_result, table)
    table.commit(write_result.folders, existing_folders)
    log.info(
        "%s: loaded %d rows, quarantined %d",
        table.path,
        write_result.rows,
        write_result.quarantined,
    )
    return write_result


def raise_if_quarantined(write_result: WriteResult, table: DayTable) -> None:
    """Raise ``DataQualityError`` with a sample of the invalid values if the write quarantined any rows."""
    if write_result.quarantined:
        quarantine_folders = [
            folder for folder in write_result.folders if folder.part == QUARANTINE
        ]
        sample_row = table.scan(quarantine_folders, HIDDEN_FIELDS).first()
        invalid_values = {
            column: value
            for column, value in sample_row.raw_values.items()
            if value is not None
        }
        raise DataQualityError(
            f"{write_result.quarantined} rows do not convert, such as {invalid_values}"
        )


def refresh_all(
    spark: SparkSession, warehouse: Warehouse, strict: bool = False
) -> list[StepReport]:
    """Rebuild the queue table and then the parks table from the bronze tables registered in the catalog.

    The run stops at the first step that fails.
    """
    register_sql_functions(spark)
    return [
        _publish_step(
            spark.sql(step.transform.query(step.source)), warehouse, step, strict
        )
        for step in warehouse.steps(spark)
    ]


def _publish_step(
    df: DataFrame, warehouse: Warehouse, step: Step, strict: bool
) -> StepReport:
    write_result = publish(df, step.table, strict)
    warehouse.expose(step)
    return StepReport(
        step.source,
        step.name,
        write_result.rows,
        write_result.quarantined,
        len(write_result.days),
    )


@job
def silver_queue_refresh(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Flatten and cast all bronze snapshots, publish them as a queue table and return its rows."""
    table = create_queue_table(spark)
    publish(
        QUEUE_TRANSFORM.apply(read_documents(spark, data_dir, "bronze_queue")),
        table,
        strict,
    )
    return table.read()


@job
def silver_parks_refresh(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Flatten and cast all bronze park lists, publish them as a parks table and return its rows."""
    table = create_parks_table(spark)
    publish(
        PARKS_TRANSFORM.apply(read_documents(spark, data_dir, "bronze_parks")),
        table,
        strict,
    )
    return table.read()


@job
def silver_refresh_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the bronze datasets as catalog views, run both SQL scripts and return metrics for each step."""
    warehouse = Warehouse.for_one_run(spark)
    ensure_namespace(spark, warehouse.raw_namespace, warehouse.folder)
    for view_name, dataset in (
        (warehouse.raw_queue, "bronze_queue"),
        (warehouse.raw_parks, "bronze_parks"),
    ):
        define_view(
            spark,
            warehouse.raw_namespace,
            view_name,
            documents_query(spark, data_dir, dataset),
        )

    queue_report_df, parks_report_df = (
        spark.table(report.source).agg(
            lit(step_number).alias("step"),
            lit(report.table_name).alias("table_name"),
            count("*").alias("source_rows"),
            lit(report.rows_loaded).cast("bigint").alias("rows_loaded"),
            lit(report.rows_quarantined).cast("bigint").alias("rows_quarantined"),
            lit(report.day_count).cast("bigint").alias("day_count"),
        )
        for step_number, report in enumerate(refresh_all(spark, warehouse), start=1)
    )
    return queue_report_df.unionByName(parks_report_df)
