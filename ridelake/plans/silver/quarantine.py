"""Reprocess quarantined rides by correcting their raw values, without rereading bronze."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, exists, lit, map_filter, map_values, when

from ridelake.functions import waits
from ridelake.plans.silver.refresh import publish
from ridelake.plans.silver.tables import create_queue_table
from ridelake.plans.silver.transform import QUEUE_TRANSFORM
from ridelake.registry import job
from ridelake.sources.datasets import read_documents
from ridelake.sources.day_table import (
    QUARANTINE,
    RAW_VALUES,
    DayRange,
    DayTable,
    WriteResult,
)

log = logging.getLogger(__name__)

# Column name -> {raw string: corrected value}.
Corrections = Mapping[str, Mapping[str, object]]

DEFAULT_CORRECTIONS: Corrections = {
    "is_open": {"yes": True, "1": True},
    "wait_time": {"n/a": None, "": None},
}


class ReplayReport(NamedTuple):
    """The ``rows`` a replay added to the table, their count, and the number of rows still quarantined."""

    rows: DataFrame
    released: int
    held: int


def replay_quarantined(table: DayTable, corrections: Corrections) -> ReplayReport:
    """Move quarantined rides whose raw values all have corrections into the queue table in a single commit.

    Raw values must match exactly. Rows with an unmapped raw value or an invalid partition time stay quarantined.
    Existing valid rows and quarantine folders with no correctable rows are never rewritten, so replay is idempotent.
    """
    uncorrected = col(RAW_VALUES)
    corrected_cols = {}
    for column, replacements in corrections.items():
        corrected_cols[column] = col(column)
        for raw, value in replacements.items():
            replacement = lit(value).cast(table.layout.fields[column].dataType)
            corrected_cols[column] = when(
                col(RAW_VALUES)[column] == raw, replacement
            ).otherwise(corrected_cols[column])
        uncorrected = map_filter(
            uncorrected, lambda name, raw: (name != column) | ~raw.isin(*replacements)
        )
    is_correctable = ~exists(map_values(uncorrected), lambda raw: raw.isNotNull())

    dated_folders = table.folders(DayRange(), QUARANTINE)
    staged_delete = table.without(
        dated_folders,
        lambda df: df.filter(is_correctable),
        lambda df: df.filter(~is_correctable),
    )
    corrected_df = (
        staged_delete.rows()
        .withColumns(corrected_cols)
        .withColumn("wait_time_category", waits.categorize_wait())
    )
    written = WriteResult([])
    if staged_delete.replaced:
        written = table.write(corrected_df.drop(RAW_VALUES))
        table.commit(written.folders + staged_delete.remainder, staged_delete.replaced)

    report = ReplayReport(
        table.scan(written.folders), written.rows, table.quarantine().count()
    )
    log.info(
        "%s: released %d rows, still holding %d",
        table.path,
        report.released,
        report.held,
    )
    return report


@job
def silver_quarantine_replay(
    spark: SparkSession, data_dir: str, corrections: Corrections = DEFAULT_CORRECTIONS
) -> DataFrame:
    """Load the queue table, replay its quarantine with ``corrections`` and flag the released rows in the result."""
    table = create_queue_table(spark)
    publish(
        QUEUE_TRANSFORM.apply(read_documents(spark, data_dir, "bronze_queue")), table
    )
    loaded_df = table.read().withColumn("released", lit(False))
    return loaded_df.unionByName(
        replay_quarantined(table, corrections).rows.withColumn("released", lit(True))
    )
