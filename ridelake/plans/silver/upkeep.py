"""Table maintenance: compact the small files left by incremental loads."""

from __future__ import annotations

import logging
from collections import Counter
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ridelake.plans.silver.incremental import load_new_uploads
from ridelake.plans.silver.tables import create_queue_table
from ridelake.plans.silver.transform import QUEUE_TRANSFORM
from ridelake.registry import job
from ridelake.sources.datasets import read_dataset, read_documents
from ridelake.sources.day_table import HIDDEN_FIELDS, DayTable
from ridelake.sources.replay import compute_wave_end_times

log = logging.getLogger(__name__)


def compact_table(table: DayTable, before: date = date.max) -> set[date | None]:
    """Compact day partitions earlier than ``before`` that were written by multiple loads, and return their dates.

    The data is unchanged, and concurrent appends are not lost.
    """
    folders = [
        folder
        for folder in table.folders()
        if folder.day is None or folder.day < before
    ]
    folder_counts = Counter((folder.day, folder.part) for folder in folders)
    fragmented_days = {day for (day, _), count in folder_counts.items() if count > 1}
    if fragmented_days:
        folders_to_compact = [
            folder for folder in folders if folder.day in fragmented_days
        ]
        table.commit(
            table.write(table.scan(folders_to_compact, HIDDEN_FIELDS)).folders,
            folders_to_compact,
        )
    log.info("%s: compacted %d days", table.path, len(fragmented_days))
    return fragmented_days


@job
def silver_queue_compaction(
    spark: SparkSession, data_dir: str, loads: int = 3
) -> DataFrame:
    """Load bronze incrementally in upload order, compact the fragmented partitions and return the table's rows."""
    bronze_df = read_documents(spark, data_dir, "bronze_queue")
    table = create_queue_table(spark)
    for end_time in compute_wave_end_times(
        read_dataset(spark, data_dir, "bronze_queue"), "uploaded_at", loads
    ):
        load_new_uploads(bronze_df, QUEUE_TRANSFORM, table, end_time)
    compact_table(table)
    return table.read()
