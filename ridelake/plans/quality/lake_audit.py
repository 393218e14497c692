"""Audit uploaded files for records and fields that the bronze tables cannot parse or silently ignore."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    inline,
    posexplode,
    split,
    when,
)

from ridelake.functions import json_sql
from ridelake.functions.records import RecordSchema, get_array_fields
from ridelake.functions.sql_text import bind, literal
from ridelake.plans.bronze.snapshots import folder_time
from ridelake.plans.bronze.tables import BRONZE_PARKS, BRONZE_QUEUE, BronzeTable
from ridelake.plans.bronze.uploads import get_live_files
from ridelake.registry import job
from ridelake.sources.datasets import read_dataset
from ridelake.sources.feed import PARKS_SOURCE, QUEUE_SOURCE
from ridelake.sources.lake import IS_NOT_BLANK

# Maps each source or array field to the level name reported for its JSON objects.
_LEVELS = {
    QUEUE_SOURCE: "snapshot",
    PARKS_SOURCE: "group",
    "lands": "land",
    "rides": "ride",
    "parks": "park",
}


def _by_source(build_sql: Callable[[BronzeTable], str]) -> Column:
    """Build a CASE expression with one ``build_sql`` branch per table, so both sources are handled in one scan."""
    branches = (
        f"WHEN {literal(table.source)} THEN {build_sql(table)}"
        for table in (BRONZE_QUEUE, BRONZE_PARKS)
    )
    return expr(f"CASE source {' '.join(branches)} END")


def find_bad_records(uploads: DataFrame) -> DataFrame:
    """Return misplaced or empty live files (``line_no`` 0) and malformed lines, each with its ``problem``."""
    file_problem = (
        when(col("source").isNull(), "stray_path")
        .when(folder_time().isNull(), "bad_folder_time")
        .when(~col("content").rlike(r"\S"), "empty_file")
    )
    # Line 0 represents the file itself and is the only row emitted for a file-level problem.
    lines = expr(r"IF(file_problem IS NULL, split('\n' || content, '\n'), array(''))")
    problem = when(expr(IS_NOT_BLANK), _by_source(BronzeTable.problem)).otherwise(
        col("file_problem")
    )
    return (
        get_live_files(uploads)
        .withColumn("file_problem", file_problem)
        .select(
            "path", "source", "file_problem", posexplode(lines).alias("line_no", "line")
        )
        .select("path", col("line_no").cast("bigint"), problem.alias("problem"))
        .filter("problem IS NOT NULL")
    )


class _JsonParser(NamedTuple):
    """SQL builders that parse a JSON value as a map or an array; each expression is NULL on a type mismatch."""

    fields: Callable[[str], str]
    elements: Callable[[str], str]
    field_name: Callable[[str], str]


_VARIANT_PARSER = _JsonParser(
    "try_cast({} AS MAP<STRING, VARIANT>)".format,
    "try_cast({} AS ARRAY<VARIANT>)".format,
    str,
)
_NODE_PARSER = _JsonParser(json_sql.all_members, json_sql.elements, json_sql.scalar)


def _unknown_fields(
    level: str, schema: RecordSchema, fields_sql: str, parser: _JsonParser
) -> str:
    """Build SQL listing unknown ``(level, field_name)`` pairs in a field map, recursing into known array fields."""
    fields_alias = f"{level}_fields"
    unknown_names_sql = f"array_except(map_keys({fields_alias}), array({', '.join(map(literal, schema))}))"
    parts = [
        f"transform({unknown_names_sql}, name -> struct('{level}' AS level, {parser.field_name('name')} AS field_name))"
    ]
    for name, element_schema in get_array_fields(schema).items():
        nested_sql = _unknown_fields(
            _LEVELS[name], element_schema, parser.fields("item"), parser
        )
        elements_sql = parser.elements(f"{fields_alias}[{literal(name)}]")
        parts.append(
            f"coalesce(flatten(array_compact(transform({elements_sql}, item -> {nested_sql}))), array())"
        )
    return bind(fields_alias, fields_sql, f"concat({', '.join(parts)})")


def _unknown_fields_of_line(table: BronzeTable) -> str:
    """Build SQL listing the unknown fields of a valid line.

    VARIANT is twice as fast to traverse but does not support duplicate keys, so the node parser is the fallback.
    """
    level = _LEVELS[table.source]
    variant_sql = _unknown_fields(
        level,
        table.shape,
        _VARIANT_PARSER.fields("try_parse_json(line)"),
        _VARIANT_PARSER,
    )
    node_sql = _unknown_fields(
        level, table.shape, json_sql.parse_map("line"), _NODE_PARSER
    )
    return f"IF({table.problem()} IS NULL, coalesce({variant_sql}, {node_sql}), NULL)"


def find_unknown_fields(uploads: DataFrame) -> DataFrame:
    """Return the object count and the first and last upload time for each undeclared field, per level."""
    return (
        get_live_files(uploads)
        .select("source", "uploaded_at", explode(split("content", "\n")).alias("line"))
        .filter(IS_NOT_BLANK)
        .select("uploaded_at", inline(_by_source(_unknown_fields_of_line)))
        .groupBy("level", "field_name")
        .agg(
            count("*").alias("object_count"),
            F.min("uploaded_at").alias("first_seen"),
            F.max("uploaded_at").alias("last_seen"),
        )
    )


@job
def bronze_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files and lines that a strict read of the lake would fail on or skip."""
    return find_bad_records(read_dataset(spark, data_dir, "lake_files"))


@job
def unknown_field_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List JSON fields that are not in the table schemas; a new one is an early sign of schema drift in the feed."""
    return find_unknown_fields(read_dataset(spark, data_dir, "lake_files"))
