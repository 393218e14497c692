"""The two bronze tables: the lake's JSON lines parsed into declared columns, with nested fields as JSON strings."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, when

from ridelake.functions import json_sql
from ridelake.functions.clock import TimeRange
from ridelake.functions.records import RecordSchema, get_array_fields, get_scalar_fields
from ridelake.functions.sql_text import bind, identifier, run_query
from ridelake.plans.bronze.uploads import get_live_files, get_live_files_for_source
from ridelake.registry import job
from ridelake.sources.catalog import define_view, ensure_namespace
from ridelake.sources.datasets import read_dataset
from ridelake.sources.day_table import DayTable, TableLayout
from ridelake.sources.feed import (
    GROUP,
    PARKS_SOURCE,
    QUEUE_SOURCE,
    SNAPSHOT_SHAPE,
    SOURCES,
)
from ridelake.sources.lake import FOLDER_COLUMNS, IS_NOT_BLANK, Lake
from ridelake.sources.workspace import checkpoint, generate_unique_name, new_workspace

log = logging.getLogger(__name__)

BAD_LINE_COLUMNS = ("path", "line_no", "line", "problem")
BAD_LINES_LAYOUT = TableLayout(
    "path STRING, line_no BIGINT, line STRING, problem STRING", partition_by=None
)
IS_BAD_LINE = "problem <> 'blank'"


def validated_lines_query(lines_relation: str, schema: RecordSchema) -> str:
    """Build SQL that adds the ``schema`` fields and a ``problem`` column (null if valid) to ``lines_relation``.

    The single-element explode prevents Spark from re-parsing a line for every field reference.
    """
    columns = {
        name: kind.from_node(_field(name))
        for name, kind in get_scalar_fields(schema).items()
    }
    columns |= {
        name: json_sql.to_json_text(_field(name)) for name in get_array_fields(schema)
    }
    return f"""
        SELECT * EXCEPT (fields), {_validation_error_sql(schema)} AS problem,
            {", ".join(f"{expr} AS {identifier(name)}" for name, expr in columns.items())}
        FROM {lines_relation} LATERAL VIEW explode(array({json_sql.parse_object("line", schema)})) AS fields"""


def valid_lines_query(
    validated_relation: str, columns: Iterable[str], strict: bool
) -> str:
    """Build SQL that selects ``columns`` from the valid lines. With ``strict``, a bad line fails the query."""
    raise_if_bad = f"IF({IS_BAD_LINE}, raise_error(concat('line ', line_no, ' of ', path, ' is bad: ', problem)), false)"
    is_valid = (
        f"IF(problem IS NULL, true, {raise_if_bad})" if strict else "problem IS NULL"
    )
    return f"SELECT {', '.join(columns)} FROM {validated_relation} WHERE {is_valid}"


def store_bad_lines(bad_lines_df: DataFrame) -> DayTable:
    """Write bad lines to a new quarantine table in the shared folder."""
    table = DayTable(
        bad_lines_df.sparkSession,
        new_workspace(bad_lines_df.sparkSession, "bad_lines"),
        BAD_LINES_LAYOUT,
    )
    log.info("%s: set %d lines aside", table.path, table.replace(bad_lines_df).rows)
    return table


def _field(name: str) -> str:
    return f"fields.{identifier(name)}"


def _validation_error_sql(schema: RecordSchema) -> str:
    """Build SQL for a line's error code. Failed conversions yield ``bad_id`` for id fields, else ``bad_value``."""
    conversion_error_cases = (
        f"WHEN {_field(name)} IS NOT NULL AND {kind.from_node(_field(name))} IS NULL"
        f" THEN '{'bad_id' if name.rpartition('_')[2] == 'id' else 'bad_value'}'"
        for name, kind in get_scalar_fields(schema).items()
        if kind.conversion
    )
    return f"""CASE
        WHEN NOT {IS_NOT_BLANK} THEN 'blank'
        WHEN fields IS NULL THEN IF({json_sql.is_valid_json("line")}, 'not_object', 'malformed_json')
        {" ".join(conversion_error_cases)} END"""


@dataclass(frozen=True)
class BronzeTable:
    """Defines how one source's lines are parsed into rows. ``counts`` maps each array field to its length column."""

    source: str
    shape: RecordSchema
    counts: Mapping[str, str]

    def problem(self) -> str:
        """Build a SQL expression for the validation error of a ``line``, which is null if the line is valid."""
        return bind(
            "fields",
            json_sql.parse_object("line", get_scalar_fields(self.shape)),
            _validation_error_sql(self.shape),
        )

    def judged(self, lines_df: DataFrame) -> DataFrame:
        """Parse and validate every line, adding its fields and a ``problem`` column."""
        return run_query(
            lines_df, lambda relation: validated_lines_query(relation, self.shape)
        )

    def rows(self, validated_df: DataFrame, strict: bool = False) -> DataFrame:
        """Return one row per valid line. With ``strict``, a bad line fails the query."""
        return run_query(
            validated_df, lambda relation: self.rows_query(relation, strict)
        )

    def read(
        self, lake: Lake, period: TimeRange | None = None, strict: bool = False
    ) -> DataFrame:
        """Read the table from ``lake``, optionally restricted to ``period``."""
        return self.rows(self.judged(lake.lines(self.source, period)), strict)

    def rows_query(self, validated_relation: str, strict: bool = False) -> str:
        count_exprs = (
            f"{json_sql.array_length(name)} AS {column}"
            for name, column in self.counts.items()
        )
        return valid_lines_query(
            validated_relation, [*self.shape, *FOLDER_COLUMNS, *count_exprs], strict
        )


BRONZE_QUEUE = BronzeTable(
    QUEUE_SOURCE, SNAPSHOT_SHAPE, {"lands": "land_count", "rides": "root_ride_count"}
)
BRONZE_PARKS = BronzeTable(PARKS_SOURCE, GROUP, {"parks": "park_count"})


def set_up_bronze(
    lake: Lake,
    namespace: str,
    queue_name: str = QUEUE_SOURCE,
    parks_name: str = PARKS_SOURCE,
    strict: bool = False,
) -> None:
    """Define both tables in ``namespace`` as views over the lake's files, including files that arrive later."""
    ensure_namespace(lake.spark, namespace, lake.home.root)
    for table, name in ((BRONZE_QUEUE, queue_name), (BRONZE_PARKS, parks_name)):
        validated_sql = validated_lines_query(
            f"({lake.lines_query(table.source, namespace)})", table.shape
        )
        define_view(
            lake.spark, namespace, name, table.rows_query(f"({validated_sql})", strict)
        )


def _store_and_read(
    spark: SparkSession, data_dir: str, table: BronzeTable, strict: bool
) -> DataFrame:
    lake = Lake(spark, new_workspace(spark, "lake"))
    lake.store(
        get_live_files_for_source(
            read_dataset(spark, data_dir, "lake_files"), table.source
        )
    )
    bad_line_text = when(F.expr(IS_BAD_LINE), col("line"))
    validated_df = checkpoint(
        table.judged(lake.lines(table.source)).withColumn("line", bad_line_text)
    )
    store_bad_lines(validated_df.filter(IS_BAD_LINE))
    return table.rows(validated_df, strict)


@job
def bronze_queue_table(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Store the uploaded snapshot files in a new lake, quarantine bad lines and return the valid rows."""
    return _store_and_read(spark, data_dir, BRONZE_QUEUE, strict)


@job
def bronze_parks_table(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Store the uploaded park lists in a new lake, quarantine bad lines and return the valid rows."""
    return _store_and_read(spark, data_dir, BRONZE_PARKS, strict)


@job
def bronze_layer_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set up the raw namespace over a new lake, and query its tables by name for daily row counts."""
    lake = Lake(spark, new_workspace(spark, "lake"))
    namespace = generate_unique_name("raw")
    lake.store(
        get_live_files(read_dataset(spark, data_dir, "lake_files")).filter(
            "source IS NOT NULL"
        )
    )
    set_up_bronze(lake, namespace)
    queue_df, parks_df = (
        spark.table(identifier(namespace, name)).select(
            lit(name).alias("table_name"), *FOLDER_COLUMNS
        )
        for name in SOURCES
    )
    return (
        queue_df.unionByName(parks_df)
        .groupBy("table_name", "year", "month", "day")
        .agg(
            count("*").alias("row_count"),
            count_distinct("hour", "minute").alias("folder_count"),
        )
    )
