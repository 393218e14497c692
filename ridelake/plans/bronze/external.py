"""User-defined external tables over any lake prefix, with declared partition and data columns."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ridelake.functions.records import INTEGER, TEXT, Kind, RecordSchema
from ridelake.functions.sql_text import identifier, literal
from ridelake.plans.bronze.tables import (
    BAD_LINE_COLUMNS,
    IS_BAD_LINE,
    valid_lines_query,
    validated_lines_query,
    store_bad_lines,
)
from ridelake.plans.bronze.uploads import get_live_files
from ridelake.registry import job
from ridelake.sources.catalog import define_view, ensure_namespace
from ridelake.sources.datasets import read_dataset
from ridelake.sources.feed import QUEUE_SOURCE
from ridelake.sources.lake import FOLDER_COLUMNS, BRONZE_LAYER, Lake, split_lines_query
from ridelake.sources.workspace import generate_unique_name, new_workspace

BAD_LINES_SUFFIX = "_bad_lines"


def define_external_table(
    lake: Lake,
    namespace: str,
    name: str,
    prefix: str,
    data_columns: RecordSchema,
    partition_columns: Mapping[str, Kind],
    strict: bool = False,
) -> None:
    """Create or replace a table over current and future files at ``<prefix>/<column>=<value>/.../<file>.json``.

    A path must have exactly one folder per partition column, in order. Other files, and those whose partition values
    fail type conversion, are skipped. Lines that are not JSON objects, or have a declared field that fails conversion,
    appear in the ``<name>_bad_lines`` view instead. With ``strict``, reading such a line fails the query. No files are
    copied or modified.
    """
    ensure_namespace(lake.spark, namespace, lake.home.root)
    partition_pattern = "".join(
        f"{re.escape(column)}=([^/]+)/" for column in partition_columns
    )
    path_pattern = literal(
        rf"^{re.escape(prefix.strip('/'))}/{partition_pattern}[^/]+\.json\z"
    )
    partition_exprs = {
        identifier(column): kind.from_text(
            f"regexp_extract(path, {path_pattern}, {group})"
        )
        for group, (column, kind) in enumerate(partition_columns.items(), start=1)
    }
    files_sql = f"""(
        SELECT {", ".join(["path", "content", *(f"{expr} AS {column}" for column, expr in partition_exprs.items())])}
        FROM ({lake.files_query(prefix, len(partition_columns), namespace)})
        WHERE {" AND ".join([f"path RLIKE {path_pattern}", *(f"{expr} IS NOT NULL" for expr in partition_exprs.values())])})"""
    validated_sql = (
        f"({validated_lines_query(f'({split_lines_query(files_sql)})', data_columns)})"
    )

    columns = [*partition_exprs, *map(identifier, data_columns)]
    define_view(
        lake.spark, namespace, name, valid_lines_query(validated_sql, columns, strict)
    )
    bad_lines_sql = (
        f"SELECT {', '.join(BAD_LINE_COLUMNS)} FROM {validated_sql} WHERE {IS_BAD_LINE}"
    )
    define_view(lake.spark, namespace, name + BAD_LINES_SUFFIX, bad_lines_sql)


@job
def lake_custom_tables(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Define one table over all sources and one over hourly partitioned files, and query both by name."""
    lake = Lake(spark, new_workspace(spark, "lake"))
    namespace = generate_unique_name("own")
    uploads_df = read_dataset(spark, data_dir, "lake_files")
    lake.store(
        get_live_files(
            uploads_df.filter(col("path").rlike(rf"^{BRONZE_LAYER}(?:/[^/]+)+\.json\z"))
        )
    )

    hourly_partition_cols = dict.fromkeys(FOLDER_COLUMNS[:4], INTEGER)
    all_partition_cols = {"source": TEXT, **hourly_partition_cols, "minute": INTEGER}
    group_fields = {"id": INTEGER, "name": TEXT}
    tables = {
        "all_sources": (
            BRONZE_LAYER,
            {"park_id": INTEGER, **group_fields},
            all_partition_cols,
        ),
        "hourly_snapshots": (
            f"{BRONZE_LAYER}/source={QUEUE_SOURCE}",
            {"park_id": INTEGER},
            hourly_partition_cols,
        ),
    }
    for name, definition in tables.items():
        define_external_table(lake, namespace, name, *definition, strict)

    def union_tables(suffix: str = "") -> DataFrame:
        all_sources_df, hourly_df = (
            spark.table(identifier(namespace, name + suffix)).select(
                lit(name).alias("table_name"), "*"
            )
            for name in tables
        )
        return all_sources_df.unionByName(hourly_df, allowMissingColumns=True)

    store_bad_lines(union_tables(BAD_LINES_SUFFIX))
    return union_tables()
