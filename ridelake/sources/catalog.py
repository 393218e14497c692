"""Register the lake and the published tables in the Spark catalog."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import SparkSession

from ridelake.functions.sql_text import identifier, literal
from ridelake.sources.day_table import ROWS, DayTable


def ensure_namespace(spark: SparkSession, namespace: str, base_dir: str) -> None:
    """Create the namespace if it does not exist.

    It manages no files and gets its own empty location under ``base_dir``, so dropping it deletes no data.
    """
    location = literal(f"{base_dir}/_namespaces/{namespace}")
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {identifier(namespace)} LOCATION {location}"
    )


def define_view(spark: SparkSession, namespace: str, name: str, query: str) -> None:
    """Create or replace a view without copying or modifying any data files."""
    spark.sql(f"CREATE OR REPLACE VIEW {identifier(namespace, name)} AS {query}")


def register_partitions(table: DayTable, namespace: str, name: str) -> str:
    """Register the table's folders as partitions of an external table and return a subquery for its current rows.

    Only new folders are added and no files are listed, so the cost does not grow with table history. The subquery names
    its folders explicitly, so a view can switch between commits atomically. It includes the partition column ``dt``.
    """
    spark = table.spark
    external_table = identifier(namespace, name)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {external_table} ({table.layout.schema}, write STRING, dt DATE, part STRING)"
        f" USING parquet PARTITIONED BY (write, dt, part) LOCATION {literal(table.path)}"
    )
    registered = {
        row.partition
        for row in spark.sql(f"SHOW PARTITIONS {external_table}").collect()
    }
    current = {folder.name for folder in table.folders(part=ROWS)}
    if added := current - registered:
        spark.sql(
            f"ALTER TABLE {external_table} ADD {' '.join(_build_partition_specs(added))}"
        )
    # Keep the previous commit's partitions registered for in-flight queries.
    if (
        stale := registered
        - current
        - {folder.name for folder in table.previous_folders()}
    ):
        spark.sql(
            f"ALTER TABLE {external_table} DROP {', '.join(_build_partition_specs(stale))}"
        )
    in_list = ", ".join(map(literal, sorted(current))) or "NULL"
    return f"(SELECT * FROM {external_table} WHERE concat('write=', write, '/dt=', dt, '/part=', part) IN ({in_list}))"


def _build_partition_specs(paths: Iterable[str]) -> list[str]:
    specs = ((segment.split("=") for segment in path.split("/")) for path in paths)
    return [
        f"PARTITION ({', '.join(f'{key} = {literal(value)}' for key, value in spec)})"
        for spec in specs
    ]
