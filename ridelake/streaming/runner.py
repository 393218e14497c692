"""Write a stream to tables with exactly-once semantics for each micro-batch."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import Future

from pyspark.sql import DataFrame, SparkSession

from ridelake.sources.day_table import DayTable, TableLayout, JobProgress
from ridelake.sources.workspace import new_workspace

# Applies one micro-batch to a table and records the given progress in the same commit.
BatchHandler = Callable[[DataFrame, DayTable, JobProgress], object]


def run_available(
    stream: DataFrame, checkpoint: str, *sinks: tuple[DayTable, BatchHandler]
) -> None:
    """Process all data that has arrived since the last run with this ``checkpoint``, then stop.

    Each micro-batch is applied to the sinks in order. On restart, Spark replays the unfinished batch, and sinks
    whose table has already committed it are skipped. Progress is keyed by query ID, which is unique to the
    checkpoint, so batch IDs from another checkpoint are not mistaken for replays.
    """
    query_id: Future[str] = Future()

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        progress = JobProgress(query_id.result(), batch_id)
        for table, handler in sinks:
            if not table.has_reached(progress):
                handler(batch, table, progress)

    writer = stream.writeStream.foreachBatch(apply_batch).option(
        "checkpointLocation", checkpoint
    )
    query = writer.trigger(availableNow=True).start()
    query_id.set_result(query.id)
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_into_new_table(
    spark: SparkSession,
    streams: Iterable[DataFrame],
    layout: TableLayout,
    run_job: Callable[[DataFrame, DayTable, str], None],
) -> DayTable:
    """Call ``run_job`` on each of ``streams`` in order, sharing one new table and checkpoint, and return the table."""
    workspace = new_workspace(spark, "stream")
    table = DayTable(spark, f"{workspace}/table", layout)
    for stream in streams:
        run_job(stream, table, f"{workspace}/checkpoint")
    return table
