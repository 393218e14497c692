"""Storage locations and catalog names for a deployment's tables."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import SparkSession

from ridelake.functions.sql_text import identifier
from ridelake.plans.bronze.tables import BRONZE_PARKS, BRONZE_QUEUE, BronzeTable
from ridelake.plans.silver.transform import PARKS_TRANSFORM, QUEUE_TRANSFORM, Transform
from ridelake.sources.catalog import ensure_namespace, register_partitions
from ridelake.sources.day_table import DayTable, TableLayout
from ridelake.sources.feed import PARKS_SOURCE, QUEUE_SOURCE
from ridelake.sources.workspace import generate_unique_name, new_workspace

# One row per ingested lake file, recording the file version and its load results.
LEDGER_LAYOUT = TableLayout(
    "path STRING, folder_time TIMESTAMP, size BIGINT, modified BIGINT, line_count BIGINT, lines_without_rows BIGINT,"
    " rows_loaded BIGINT, rows_quarantined BIGINT,"
    " bad_lines ARRAY<STRUCT<line_no: BIGINT, line: STRING, problem: STRING>>",
    partition_by="folder_time",
)


class Step(NamedTuple):
    """A pipeline step that loads the bronze table ``source`` into the silver table ``name``."""

    source: str
    bronze: BronzeTable
    transform: Transform
    table: DayTable
    name: str
    ledger: DayTable


@dataclass(frozen=True)
class Warehouse:
    """The root folder of the silver tables, and the catalog names of the bronze and silver layers."""

    folder: str
    raw_namespace: str = "raw"
    silver_namespace: str = "silver"
    raw_queue: str = QUEUE_SOURCE
    raw_parks: str = PARKS_SOURCE
    silver_queue: str = "queue_times_cleaned"
    silver_parks: str = "parks_metadata_cleaned"

    @classmethod
    def for_one_run(cls, spark: SparkSession) -> Warehouse:
        """Create an isolated warehouse with a unique folder and namespaces."""
        return cls(
            new_workspace(spark, "warehouse"),
            generate_unique_name("raw"),
            generate_unique_name("silver"),
        )

    def queue_table(self, spark: SparkSession) -> DayTable:
        return DayTable(
            spark, f"{self.folder}/{self.silver_queue}", QUEUE_TRANSFORM.layout
        )

    def parks_table(self, spark: SparkSession) -> DayTable:
        return DayTable(
            spark, f"{self.folder}/{self.silver_parks}", PARKS_TRANSFORM.layout
        )

    def steps(self, spark: SparkSession) -> tuple[Step, Step]:
        """Return the queue and parks steps in execution order."""
        raw_queue, raw_parks = (
            identifier(self.raw_namespace, name)
            for name in (self.raw_queue, self.raw_parks)
        )
        queue_ledger, parks_ledger = (
            DayTable(spark, f"{self.folder}/{name}_ledger", LEDGER_LAYOUT)
            for name in (self.silver_queue, self.silver_parks)
        )
        return (
            Step(
                raw_queue,
                BRONZE_QUEUE,
                QUEUE_TRANSFORM,
                self.queue_table(spark),
                self.silver_queue,
                queue_ledger,
            ),
            Step(
                raw_parks,
                BRONZE_PARKS,
                PARKS_TRANSFORM,
                self.parks_table(spark),
                self.silver_parks,
                parks_ledger,
            ),
        )

    def expose(self, step: Step) -> None:
        """Point the silver table's catalog entry at the files of its latest commit."""
        spark = step.table.spark
        ensure_namespace(spark, self.silver_namespace, self.folder)
        subquery = register_partitions(
            step.table, self.silver_namespace, f"{step.name}_folders"
        )
        for statement in step.transform.follow_up(
            identifier(self.silver_namespace, step.name), subquery
        ):
            spark.sql(statement)
